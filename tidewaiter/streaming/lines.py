"""Idempotent streaming jobs over incoming manifest lines. Redelivered lines have no effect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewaiter.clearance.consignments import with_freight
from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.functions.dates import time_bucket, utc_day
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.manifests.lines import (
    cleaned_cells,
    is_valid,
    rejected_lines,
    valid_lines,
    value_per_kg,
)
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import CONSIGNMENT_KEY, LINE_KEY, MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Change, Store
from tidewaiter.streaming.history import (
    deduplicate_across_batches,
    read_history,
    append_history,
)
from tidewaiter.streaming.runner import start_store_stream
from tidewaiter.tariff.table import (
    HS_CODE_KEY,
    get_current_tariff,
    is_anti_dumping,
    is_undervalued,
)

# A manifest's delivery session ends when the gap between lines exceeds this duration.
SESSION_GAP_SECONDS = 30 * 60

# Line columns persisted for recomputing consignment metrics.
METRIC_INPUT_COLUMNS = [
    *LINE_KEY,
    "vat_no",
    "carton_id",
    "unit_price",
    "quantity",
    "gross_kg",
    "hs_code",
]


def raise_alerts(
    lines: DataFrame, tariff: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each alert to `alerts` once per waybill and HS code, when it is first detected."""
    item_key = [*MANIFEST_KEY, "waybill_no", *HS_CODE_KEY]
    tariff_lookup = checkpoint(
        get_current_tariff(tariff).select(
            *HS_CODE_KEY, "import_eur_kg", is_anti_dumping().alias("flagged")
        )
    )
    alert_types = F.array(
        F.when(F.col("flagged").isNull(), "unknown_code"),
        F.when(F.col("flagged"), "anti_dumping"),
        F.when(is_undervalued(), "undervalued"),
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        min_values_df = batch_df.groupBy(item_key).agg(
            F.min(value_per_kg()).alias("value_per_kg")
        )
        # Read back in the store's session so the join uses AQE, which handles skewed HS codes.
        items_df = checkpoint(min_values_df, store.spark)
        alerts_df = (
            lookup(items_df, tariff_lookup, HS_CODE_KEY)
            .select(*item_key, F.explode(alert_types).alias("alert"), "import_eur_kg")
            .dropna(subset=["alert"])
        )
        if "alerts" in change:
            alerts_df = alerts_df.join(
                read_history(change, "alerts", items_df),
                [*item_key, "alert"],
                "left_anti",
            )
        append_history(change, "alerts", alerts_df, "waybill_no", *HS_CODE_KEY)

    return start_store_stream(valid_lines(lines), store, process_batch, interval)


def keep_daily_intake(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_intake`: accepted/rejected counts, value and weight by day and destination."""
    key = ["day", "dest_country"]
    accepted = F.col("accepted")
    typed_cols = cleaned_cells()
    amount_cols = ["declared_value", "gross_kg"]
    validated_df = lines.withColumn("accepted", is_valid()).select(
        *LINE_KEY,
        utc_day("received_at").alias("day"),
        typed_cols["dest_country"].alias("dest_country"),
        accepted,
        *(F.when(accepted, typed_cols[name]).alias(name) for name in amount_cols),
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_df = deduplicate_across_batches(batch_df, change)
        daily_df = new_df.groupBy(key).agg(
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"),
            *sum_columns(*amount_cols),
        )
        if "daily_intake" in change:
            combined_df = daily_df.union(change.read("daily_intake"))
            daily_df = combined_df.groupBy(key).agg(
                *sum_columns("accepted", "rejected", *amount_cols)
            )
        daily_df = daily_df.withColumn(
            "gross_kg", F.col("gross_kg").cast("decimal(28,3)")
        )
        change.replace({"daily_intake": daily_df})

    return start_store_stream(validated_df, store, process_batch, interval)


def keep_deliveries(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each manifest's lines into `deliveries`. A late line may merge two sessions."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        # Pre-aggregate by time bucket: lines in the same bucket always belong to the same session.
        sessions_df = checkpoint(
            deduplicate_across_batches(batch_df, change)
            .groupBy(
                *MANIFEST_KEY,
                time_bucket("received_at", SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("line_count"),
            )
            .drop("slot")
        )
        if "deliveries" in change:
            sessions_df = sessions_df.union(
                read_history(change, "deliveries", sessions_df).select(
                    sessions_df.columns
                )
            )
        change.upsert(
            "deliveries",
            _merge_sessions(sessions_df).orderBy(*MANIFEST_KEY, "first_at"),
            MANIFEST_KEY,
        )

    return start_store_stream(
        lines.select(*LINE_KEY, "received_at"), store, process_batch, interval
    )


def keep_consignments(
    lines: DataFrame, params: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `consignments`: house numbers, totals and freight.

    A new line changes the tare and freight allocation across its whole manifest, so each manifest
    affected by a batch is recomputed from all of its stored lines.
    """
    settings = checkpoint(get_clearance_settings(params))
    unused_fields = lines.drop(*METRIC_INPUT_COLUMNS).schema
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in unused_fields
    }

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        valid_df, _ = run_concurrently(
            lambda: checkpoint(
                batch_df.filter(is_valid()).select(METRIC_INPUT_COLUMNS), store.spark
            ),
            lambda: change.upsert("rejected_lines", rejected_lines(batch_df), LINE_KEY),
        )
        append_history(change, "lines", valid_df, "line_no")
        affected_cargo = Cargo(
            read_history(change, "lines", valid_df).withColumns(null_cols)
        )
        change.upsert(
            "consignments",
            compute_consignment_metrics(affected_cargo, settings),
            MANIFEST_KEY,
        )

    return start_store_stream(lines, store, process_batch, interval)


def compute_consignment_metrics(cargo: Cargo, settings: DataFrame) -> DataFrame:
    """Compute the `consignments` rows. `cargo` must contain complete manifests."""
    metric_cols = ["line_count", "cartons", "declared_value", "gross_kg", "net_kg"]
    totals_df = cargo.weighed.groupBy(*CONSIGNMENT_KEY, "manifest_gross_kg").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("carton_id").alias("cartons"),
        *sum_columns("declared_value", "gross_kg", "net_kg"),
    )
    house_no_window = Windows(
        MANIFEST_KEY, ["vat_no"], {"house_no": windows.row_number()}
    )
    return with_freight(
        house_no_window.apply(totals_df, cargo.giants), settings
    ).select(*CONSIGNMENT_KEY, "house_no", *metric_cols, "freight_eur")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each manifest's sessions that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    # A manifest has at most two rows per time bucket, so its time range bounds the partition size.
    window = Window.partitionBy(MANIFEST_KEY).orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(max_prev_end)
    return (
        sessions_df.withColumn(
            "after_quiet", gap_micros > SESSION_GAP_SECONDS * 1_000_000
        )
        .withColumn("delivery_no", F.count_if("after_quiet").over(window))
        .groupBy(*MANIFEST_KEY, "delivery_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns("line_count"),
            (F.col("delivery_no") > 0).alias("is_addition"),
        )
        .drop("delivery_no")
    )
