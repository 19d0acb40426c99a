"""Data quality profiling for the raw manifest data that shippers submit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.dates import utc_month
from tidewaiter.functions.numbers import sum_or_zero
from tidewaiter.manifests.lines import deduplicate_lines
from tidewaiter.operators.parallel import repartition_by_keys
from tidewaiter.operators.skew import HotKeys
from tidewaiter.schemas import CELL_COLUMNS, LINE_KEY, MANIFEST_KEY


def profile_cells(lines: DataFrame) -> DataFrame:
    """Count null, blank, padded and distinct values in the raw lines by month and column.

    Most values repeat within a manifest, so partitioning by manifest lets each task pre-aggregate
    them before the next shuffle. Skewed manifests are partitioned by line key instead.
    """
    deduplicated_lines = HotKeys.find(lines, MANIFEST_KEY).route(
        lines,
        lambda regular_lines: deduplicate_lines(
            repartition_by_keys(regular_lines, MANIFEST_KEY)
        ),
        lambda skewed_lines: deduplicate_lines(
            repartition_by_keys(skewed_lines, LINE_KEY)
        ),
    )
    cell, count = F.col("cell"), F.col("count")
    trimmed = F.trim(cell)
    return (
        deduplicated_lines.withColumn("month", utc_month("received_at"))
        .unpivot("month", CELL_COLUMNS, "field", "cell")
        .groupBy("month", "field", "cell")
        .count()
        .groupBy("month", "field")
        .agg(
            F.sum(count).alias("line_count"),
            sum_or_zero(F.when(cell.isNull(), count)).alias("null_cells"),
            sum_or_zero(F.when(trimmed == "", count)).alias("blank_cells"),
            sum_or_zero(F.when((trimmed != "") & (trimmed != cell), count)).alias(
                "padded_cells"
            ),
            F.count(cell).alias("distinct_values"),
            F.max(F.length(cell)).alias("max_length"),
        )
    )
