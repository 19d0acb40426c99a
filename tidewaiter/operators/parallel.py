"""Helpers for concurrent actions, partition sizing and avoiding recomputation."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default minimum split size for file scans.
MIN_SPLIT_BYTES = 4 << 20

# Target input file bytes per task. Manifests decompress to about 20 times this size.
TASK_BYTES_SETTING = "spark.tidewaiter.taskInputBytes"
DEFAULT_TASK_BYTES = 4 << 20

# A task may take up to this multiple of the target size if that lets Spark bypass the shuffle sort.
MAX_SHARES_PER_TASK = 4

# Estimates this large derive from the planner's placeholder for an unknown size.
_UNKNOWN_BYTES = 1 << 45


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition expensive-to-decode rows if the input is too small for one split per core."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(documents) < cores * MIN_SPLIT_BYTES
    return documents.repartition(cores) if is_small else documents


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size."""
    return repartition_if_large(df, keys, _estimate_task_count(df))


def is_large(df: DataFrame) -> bool:
    """Return whether the estimated scan size per core exceeds the target task size."""
    return _estimate_task_count(df) > df.sparkSession.sparkContext.defaultParallelism


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], estimated_tasks: float
) -> DataFrame:
    """Repartition by `keys`, setting the partition count if `estimated_tasks` exceeds the cores.

    By default Spark sizes tasks by compressed bytes, and repetitive rows decompress to far more.
    """
    sc = df.sparkSession.sparkContext
    cores = sc.defaultParallelism
    if estimated_tasks <= cores:
        return df.repartition(*keys)
    num_partitions = math.ceil(estimated_tasks / cores) * cores
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        cores <= bypass_threshold
        and estimated_tasks <= bypass_threshold * MAX_SHARES_PER_TASK
    ):
        num_partitions = min(num_partitions, bypass_threshold)
    return df.repartition(num_partitions, *keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`. For a scan, this is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the source tables of `df`. Joins do not inflate this estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so the planner does not inline it into each filter using it."""
    return F.explode(F.array(expr))


def _estimate_task_count(df: DataFrame) -> float:
    bytes_per_task = int(
        df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    return estimate_scan_bytes(df) / bytes_per_task
