"""Approximate distinct cartons, waybills and importers over any date range, using daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.dates import utc_day
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.functions.text import non_blank
from tidewaiter.reporting.trade import ALL_MONTHS

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

DISTINCT_COUNT_COLUMNS = ["cartons", "waybills", "importers"]


def daily_summaries(accepted_df: DataFrame) -> DataFrame:
    """Compute a line count and HLL sketches for `DISTINCT_COUNT_COLUMNS` per day and destination."""
    sketch_inputs = [
        F.xxhash64("manifest_id", "carton_id"),
        non_blank("waybill_no"),
        non_blank("vat_no"),
    ]
    return accepted_df.groupBy(utc_day("received_at").alias("day"), "dest_country").agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in zip(DISTINCT_COUNT_COLUMNS, sketch_inputs)
        ),
    )


def estimate_monthly_traffic(summaries: DataFrame) -> DataFrame:
    """Merge sketches into monthly and overall estimates per destination without rescanning lines."""
    months = F.array(F.date_format("day", "yyyy-MM"), F.lit(ALL_MONTHS))
    return (
        summaries.withColumn("month", F.explode(months))
        .groupBy("dest_country", "month")
        .agg(
            *sum_columns("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
    )
