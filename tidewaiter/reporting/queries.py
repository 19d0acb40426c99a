"""Predefined reporting queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.manifests.queries import accepted_lines
from tidewaiter.reporting import quality, senders, trade, traffic
from tidewaiter.sinks.store import Store
from tidewaiter.sources.tables import load, load_all


def trade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate imports by month, destination and commodity code level, with subtotals."""
    return trade.trade_rollup(accepted_lines(spark, folder))


def destination_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare declared prices with import prices for the destination and for all countries."""
    stats = load(spark, folder, "trade_stats")
    return trade.destination_price_gap(accepted_lines(spark, folder), stats)


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent product names, to prioritize naming and code checks."""
    return trade.frequent_products(accepted_lines(spark, folder))


def approx_distinct_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct cartons, waybills and importers per destination from daily sketches."""
    summaries = traffic.daily_summaries(accepted_lines(spark, folder))
    snapshot = Store.scratch(spark, "traffic").publish({"daily_summaries": summaries})
    return traffic.estimate_monthly_traffic(snapshot.read("daily_summaries"))


def sender_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Total each sender's manifests, cartons, value and freight by month, with cumulative freight."""
    lines, params, address_book = load_all(
        spark, folder, "manifest_lines", "manifest_params", "senders"
    )
    return senders.build_monthly_statements(
        Cargo(lines).weighed, get_clearance_settings(params, address_book)
    )


def manifest_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the data quality of every manifest column by month to detect drift in the input."""
    return quality.profile_cells(load(spark, folder, "manifest_lines"))
