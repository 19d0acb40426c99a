"""Duty change history and point-in-time lookups, derived from repeated page fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import cn8
from tidewaiter.functions.dates import SECONDS_PER_DAY, time_bucket
from tidewaiter.manifests.lines import accepted_lines
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.operators.picks import get_last_per_key
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import LINE_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.pages import PAGE_KEY, get_latest_pages, parse_pages
from tidewaiter.tariff.statistics import CN8_KEY, import_benchmarks
from tidewaiter.tariff.table import HS_CODE_KEY, get_current_tariff, is_anti_dumping

# A benchmark is stale once its relative change exceeds 1 / BENCHMARK_TOLERANCE.
BENCHMARK_TOLERANCE = 10


def get_duty_observations(pages: DataFrame) -> DataFrame:
    """Return the duty and anti-dumping flag from usable pages, one row per code and fetch time."""
    usable_pages = parse_pages(repartition_if_small(pages)).filter("usable")
    observations = usable_pages.select(
        *HS_CODE_KEY, *PAGE_KEY, "fetched_at", "duty", "anti_dumping"
    )
    return checkpoint(
        get_last_per_key(observations, [*HS_CODE_KEY, "fetched_at"], PAGE_KEY)
    )


def duty_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code's duty and flag; the last version is open-ended."""
    observations = get_duty_observations(pages).withColumn(
        "terms", F.struct("duty", "anti_dumping")
    )
    hot_keys = HotKeys.find(observations, HS_CODE_KEY)
    terms_changed = ~F.col("terms").eqNullSafe(F.col("earlier_terms"))
    version_windows = Windows(
        HS_CODE_KEY,
        ["fetched_at"],
        {
            "earlier_terms": windows.lag("terms"),
            "next_at": windows.following("fetched_at"),
        },
        {"changed": terms_changed.cast("int")},
        {"version": windows.running_sum("changed")},
    )
    return (
        version_windows.apply(observations, hot_keys)
        .groupBy(*HS_CODE_KEY, "version", "duty", "anti_dumping")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_at", "fetched_at").alias("valid_to"),
            F.count("*").alias("pages"),
        )
    )


def duty_at_receipt(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each accepted line to the latest usable page as of its `received_at`.

    Lines are never grouped by code. They are joined to their code's latest page, and by code and
    day to the validity intervals of earlier pages.
    """
    validity_windows = Windows(
        HS_CODE_KEY, ["fetched_at"], {"until": windows.following("fetched_at")}
    )
    page = F.struct(*PAGE_KEY, "fetched_at", "duty", "anti_dumping").alias("page")
    days = F.explode_outer(F.sequence(_day("fetched_at"), _day("until"))).alias("day")
    intervals = checkpoint(
        validity_windows.apply(get_duty_observations(pages)).select(
            *HS_CODE_KEY, page, "until", days
        )
    )
    latest_pages = intervals.filter("until IS NULL").select(
        *HS_CODE_KEY, F.col("page").alias("latest")
    )
    earlier_pages = intervals.filter("until IS NOT NULL").withColumnRenamed(
        "hs_code", "page_code"
    )
    received_at = F.col("received_at")
    same_code_and_day = (F.col("hs_code") == F.col("page_code")) & (
        _day("received_at") == F.col("day")
    )
    in_interval = (F.col("page.fetched_at") <= received_at) & (
        received_at < F.col("until")
    )
    page_at_receipt = F.when(
        F.col("latest.fetched_at") <= received_at, F.col("latest")
    ).otherwise(F.col("page"))
    return (
        lookup(
            accepted_lines(lines).select(*LINE_KEY, *HS_CODE_KEY, received_at),
            latest_pages,
            HS_CODE_KEY,
        )
        .join(earlier_pages, same_code_and_day & in_interval, "left")
        .withColumn("page", page_at_receipt)
        .select(*LINE_KEY, *HS_CODE_KEY, received_at, "page.*")
    )


def tariff_drift(tariff: DataFrame, pages: DataFrame, stats: DataFrame) -> DataFrame:
    """Report which stored values are stale for each listed code whose latest page is usable."""
    stored_tariff = get_current_tariff(tariff).select(
        *HS_CODE_KEY,
        cn8("hs_code").alias("cn8"),
        F.col("duty").alias("stored_duty"),
        F.col("import_eur_kg").alias("stored_eur_kg"),
        F.col("anti_dumping").alias("stored_flag"),
    )
    latest_benchmarks = import_benchmarks(stats).select(
        *CN8_KEY, F.col("import_eur_kg").alias("fresh_eur_kg")
    )
    old_price = F.col("stored_eur_kg")
    new_price = F.col("fresh_eur_kg")
    price_drifted = old_price.isNull() | (
        F.abs(new_price - old_price) * BENCHMARK_TOLERANCE > F.abs(old_price)
    )
    return (
        parse_pages(
            repartition_if_small(get_latest_pages(pages)).join(
                stored_tariff, HS_CODE_KEY
            )
        )
        .filter("usable")
        .join(latest_benchmarks, CN8_KEY, "left")
        .select(
            *HS_CODE_KEY,
            "stored_duty",
            F.col("duty").alias("page_duty"),
            old_price,
            new_price,
            (~F.trim("duty").eqNullSafe(F.trim("stored_duty"))).alias("duty_changed"),
            (is_anti_dumping() != is_anti_dumping("stored_flag")).alias("flag_changed"),
            (new_price.isNotNull() & price_drifted).alias("benchmark_changed"),
        )
    )


def _day(timestamp_col: str) -> Column:
    return time_bucket(timestamp_col, SECONDS_PER_DAY)
