"""Exact medians that never hold a group's values in one task, as `median` would."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators import windows
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], value: str, hot: HotKeys | None = None
) -> DataFrame:
    """Each key's `median` and total `count`, from rows that give a value and its `count`.

    The median of an even count is the mean of the two middle values.
    """
    counting = Windows(
        keys,
        [value],
        {"through": windows.running_sum("count"), "all": windows.total("count")},
    )
    before = F.col("through") - F.col("count")
    return (
        counting.apply(histogram, hot)
        .filter(F.col("all").between(2 * before, 2 * F.col("through")))
        .groupBy(*keys)
        .agg(
            ((F.min(value) + F.max(value)) / 2).alias("median"),
            F.max("all").alias("count"),
        )
    )
