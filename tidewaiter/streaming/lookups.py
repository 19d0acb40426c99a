"""Streaming jobs over fetched tariff pages and trade statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewaiter.functions.codes import cn8
from tidewaiter.functions.dates import time_bucket
from tidewaiter.operators.asof import asof_join
from tidewaiter.operators.joins import filter_by_keys
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.operators.picks import get_last_per_key, deduplicate_by_key
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Change, Store
from tidewaiter.streaming.runner import start_store_stream
from tidewaiter.tariff.pages import FETCH_ORDER, PAGE_KEY, parse_pages
from tidewaiter.tariff.statistics import CN8_KEY
from tidewaiter.tariff.table import HS_CODE_KEY

# Maximum delay between a page fetch and its matching statistics response.
JOIN_WINDOW_SECONDS = 60

# Size of the time buckets used to look up stored fetches.
_PERIOD_SECONDS = 3_600


def keep_current_duties(
    pages: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each code's latest usable page into `current_duties` and record `unusable_pages`."""
    columns = [
        *HS_CODE_KEY,
        *PAGE_KEY,
        "fetched_at",
        "duty",
        "anti_dumping",
        "description_en",
    ]
    reason = F.when(~F.col("complete"), "incomplete").when(~F.col("usable"), "no_duty")
    parsed_pages = parse_pages(pages).select(*columns, reason.alias("reason"))

    def process_batch(batch: DataFrame, change: Change) -> None:
        batch_pages = checkpoint(batch, store.spark)
        unusable = deduplicate_by_key(batch_pages.dropna(subset=["reason"]), PAGE_KEY)
        usable = batch_pages.filter(F.col("reason").isNull()).select(columns)
        if "current_duties" in change:
            existing = change.read("current_duties").join(
                usable.select(HS_CODE_KEY).distinct(), HS_CODE_KEY
            )
            usable = usable.unionByName(existing)
        run_concurrently(
            lambda: change.upsert(
                "current_duties",
                get_last_per_key(usable, HS_CODE_KEY, FETCH_ORDER),
                HS_CODE_KEY,
            ),
            lambda: change.upsert("unusable_pages", unusable, PAGE_KEY),
        )

    return start_store_stream(parsed_pages, store, process_batch, interval)


def keep_lookup_pairs(
    pages: DataFrame, stats: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `lookup_pairs`: each page and the first response in its join window, if any.

    A stream-stream join could only emit unmatched pages by dropping late data. Instead, fetches
    are stored and each micro-batch recomputes the pairs for the hourly buckets it affects.
    """
    fetches = pages.select(
        *PAGE_KEY, *HS_CODE_KEY, cn8("hs_code").alias("cn8"), "fetched_at"
    ).unionByName(
        stats.select("response_id", *CN8_KEY, "fetched_at"), allowMissingColumns=True
    )
    join_window = F.make_dt_interval(secs=F.lit(JOIN_WINDOW_SECONDS))
    is_page = F.col("page_id").isNotNull()
    fetched_at = F.col("fetched_at")
    earliest_page_at = F.when(is_page, fetched_at).otherwise(fetched_at - join_window)
    # Assign each response to every time bucket that could contain a matching page.
    periods = F.sequence(
        time_bucket(earliest_page_at, _PERIOD_SECONDS),
        time_bucket(fetched_at, _PERIOD_SECONDS),
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        new_fetches = checkpoint(
            batch.distinct().sortWithinPartitions("period"), store.spark
        )
        change.append({"fetches": new_fetches})
        affected = filter_by_keys(change.read("fetches"), new_fetches, "period")
        page_fetches = (
            affected.filter(is_page)
            .select(*PAGE_KEY, *HS_CODE_KEY, "fetched_at", *CN8_KEY, "period")
            .distinct()
        )
        responses = affected.filter(~is_page).select(
            *CN8_KEY, "response_id", fetched_at.alias("responded_at")
        )
        pairs = asof_join(
            page_fetches,
            responses,
            CN8_KEY,
            "fetched_at",
            ["responded_at", "response_id"],
            "forward",
        )
        in_window = F.col("responded_at") <= fetched_at + join_window
        response_columns = {
            name: F.when(in_window, F.col(name))
            for name in ("response_id", "responded_at")
        }
        change.upsert(
            "lookup_pairs",
            pairs.withColumns(response_columns).drop(*CN8_KEY),
            ["period"],
        )

    return start_store_stream(
        fetches.withColumn("period", F.explode(periods)), store, process_batch, interval
    )
