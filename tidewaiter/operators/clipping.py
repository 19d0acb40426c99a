"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

# Relative tolerance that keeps values on the threshold from being clipped by rounding error.
TIE_TOLERANCE = 1e-9


def clip_outliers(
    histogram: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Sigma-clip each key's values, given a histogram of distinct values `x` and their `count`.

    Each pass drops values more than `num_stddevs` sample standard deviations from the mean of the
    remaining values. For each key, the result has the number of `observations`, the number `kept`,
    their `mean`, and the number of `passes` that dropped values. Each pass reads only the keys
    changed by the previous pass.
    """
    remaining, pass_stats = histogram, []
    while True:
        bounds = checkpoint(_compute_clip_bounds(remaining, keys, num_stddevs))
        pass_stats.append(bounds.withColumn("passes", F.lit(len(pass_stats))))
        unconverged = bounds.filter("clips")
        if unconverged.isEmpty():
            break
        inliers = lookup(remaining, unconverged, keys, "inner").filter(
            "abs(x - mean) <= reach"
        )
        remaining = checkpoint(inliers.select(histogram.columns))
    return (
        reduce(DataFrame.union, pass_stats)
        .groupBy(*keys)
        .agg(
            F.max("kept").alias("observations"),
            F.min("kept").alias("kept"),
            F.max("passes").alias("passes"),
            F.max_by("mean", "passes").alias("mean"),
        )
    )


def _compute_clip_bounds(
    histogram: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Return each key's `mean`, deviation threshold (`reach`) and has-outliers flag (`clips`)."""
    weight = F.col("count")
    deviation = F.abs(F.col("x") - F.col("mean"))
    total_count = F.sum(weight)
    # Compute the mean first so that a small variance is not lost to floating-point cancellation.
    means = histogram.groupBy(*keys).agg(
        (F.sum(weight * F.col("x")) / total_count).alias("mean")
    )
    variance = F.try_divide(F.sum(weight * deviation * deviation), total_count - 1)
    threshold = num_stddevs * (1 + TIE_TOLERANCE) * F.sqrt(variance)
    has_outliers = (F.min("x") < F.max("x")) & (F.max(deviation) > threshold)
    return (
        lookup(histogram, means, keys)
        .groupBy(*keys, "mean")
        .agg(
            total_count.alias("kept"),
            threshold.alias("reach"),
            has_outliers.alias("clips"),
        )
    )
