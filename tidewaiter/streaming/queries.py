"""Query entry points that run the streaming jobs on a folder of input tables.

Each replays its stored input as a stream, waits for the job to finish and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.sinks.store import Store
from tidewaiter.sources.tables import load
from tidewaiter.streaming import lines, lookups, uploads
from tidewaiter.streaming.runner import replay


def stream_workbook_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploaded workbooks, keep each manifest's latest usable one and return a summary."""
    store = Store.scratch(spark, "stream")
    uploads.keep_current_lines(
        replay(spark, folder, "manifest_files"), store
    ).awaitTermination()
    return uploads.summarize_intake(store.snapshot())


def stream_audit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per waybill and code for incoming undervalued, flagged or unlisted goods."""
    store = Store.scratch(spark, "stream")
    tariff = load(spark, folder, "tariff")
    lines.raise_alerts(
        replay(spark, folder, "manifest_lines"), tariff, store
    ).awaitTermination()
    return store.read("alerts")


def stream_clearance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Update each consignment's house number, totals and freight as lines arrive."""
    store = Store.scratch(spark, "stream")
    params = load(spark, folder, "manifest_params")
    line_stream = replay(spark, folder, "manifest_lines")
    lines.keep_consignments(line_stream, params, store).awaitTermination()
    return store.read("consignments")


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming accepted and rejected lines, value and weight by day and destination."""
    store = Store.scratch(spark, "stream")
    lines.keep_daily_intake(
        replay(spark, folder, "manifest_lines"), store
    ).awaitTermination()
    return store.read("daily_intake")


def stream_manifest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each manifest's lines to show what was added after an inactivity gap."""
    store = Store.scratch(spark, "stream")
    lines.keep_deliveries(
        replay(spark, folder, "manifest_lines"), store
    ).awaitTermination()
    return store.read("deliveries")


def stream_current_duties(spark: SparkSession, folder: str) -> DataFrame:
    """Track each code's latest usable duty, anti-dumping flag and description as pages arrive."""
    store = Store.scratch(spark, "stream")
    lookups.keep_current_duties(
        replay(spark, folder, "tariff_pages"), store
    ).awaitTermination()
    return store.read("current_duties")


def stream_lookup_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each page to the statistics response that followed it, to find incomplete lookups."""
    store = Store.scratch(spark, "stream")
    pages = replay(spark, folder, "tariff_pages")
    stats = replay(spark, folder, "trade_stats")
    lookups.keep_lookup_pairs(pages, stats, store).awaitTermination()
    return store.read("lookup_pairs").drop("period")
