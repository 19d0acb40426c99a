"""Shipment totals and freight charges per sender (exporter)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.clearance.consignments import MANIFEST_TOTAL_COLUMNS, with_freight
from tidewaiter.functions.dates import utc_month
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY


def build_monthly_statements(
    lines_with_weights: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute monthly totals per sender, assigning each manifest to its earliest line's month."""
    consignments = lines_with_weights.groupBy(
        *CONSIGNMENT_KEY, *MANIFEST_TOTAL_COLUMNS
    ).agg(
        F.min("received_at").alias("first_at"),
        *sum_columns("gross_kg", "declared_value"),
    )
    manifests = (
        with_freight(consignments, settings)
        .dropna(subset=["sender_code"])
        .groupBy(*MANIFEST_KEY, *MANIFEST_TOTAL_COLUMNS, "sender_code", "sender_name")
        .agg(
            utc_month(F.min("first_at")).alias("month"),
            F.count("*").alias("consignments"),
            *sum_columns("declared_value", "freight_eur"),
        )
    )
    # Each sender has one row per month, so window partitions stay small.
    cumulative_window = Window.partitionBy("sender_code").orderBy("month")
    return (
        manifests.groupBy("sender_code", "month", "sender_name")
        .agg(
            F.count("*").alias("manifests"),
            *sum_columns("consignments"),
            F.sum("manifest_cartons").alias("cartons"),
            F.sum("manifest_gross_kg").cast("decimal(28,3)").alias("gross_kg"),
            *sum_columns("declared_value", "freight_eur"),
        )
        .withColumn("freight_to_date", F.sum("freight_eur").over(cumulative_window))
    )
