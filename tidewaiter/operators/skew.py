"""Skew handling: detect keys with too many rows for one task and process them separately."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

HOT_ROWS_SETTING = "spark.tidewaiter.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Maximum hot keys to inline in the query plan. Above this, they are checkpointed and joined.
MAX_HOT_KEYS = 1_000

# Use several slices per task to smooth out uneven hash partitioning.
SLICES_PER_TASK = 4

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The keys whose groups exceed a size threshold, and the number of slices to split them into.

    `tag` identifies a group. Hot tags are held on the driver in `listed`, or checkpointed in
    `stored` if there are too many.
    """

    tag: Column
    listed: Sequence[object]
    stored: DataFrame | None
    slices: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        threshold: int | None = None,
        size_col: str | None = None,
    ) -> Self:
        """Detect hot keys by counting rows or summing `size_col`, reading no other columns.

        `threshold` defaults to the session setting, which only affects how work is distributed.
        """
        conf = df.sparkSession.conf
        threshold = threshold or int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        tag = F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)
        count = (F.sum(size_col) if size_col else F.count("*")).alias("count")
        hot_counts = (
            df.groupBy(tag.alias("_tag"))
            .agg(count)
            .dropna()
            .filter(F.col("count") > threshold)
        )
        sizes = dict(hot_counts.orderBy("count").limit(MAX_HOT_KEYS + 1).collect())
        stored = None
        hot_row_count = sum(sizes.values())
        if len(sizes) > MAX_HOT_KEYS:
            sizes, stored = {}, checkpoint(hot_counts)
            (hot_row_count,) = stored.agg(F.sum("count")).first()
        num_tasks = min(
            math.ceil(hot_row_count / threshold),
            int(conf.get("spark.sql.shuffle.partitions")),
        )
        return cls(tag, list(sizes), stored, num_tasks * SLICES_PER_TASK)

    def attach(
        self, hot_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join `lookup_df` (one row per hot key), broadcasting it if the keys are `listed`."""
        if self.stored is not None:
            return lookup(hot_df, lookup_df, keys)
        return hot_df.join(F.broadcast(lookup_df), list(keys), "left")

    def route(self, df: DataFrame, normal_step: Step, hot_step: Step) -> DataFrame:
        """Apply `hot_step` to hot-key rows and `normal_step` to the rest, and union the results."""
        if self.stored is not None:
            tagged_df = df.withColumn("_tag", self.tag)
            normal_df, hot_df = (
                lookup(tagged_df, self.stored, ["_tag"], how).drop("_tag")
                for how in ("left_anti", "left_semi")
            )
        elif self.listed:
            is_hot = self.tag.isin(list(self.listed))
            normal_df = df.filter(~is_hot | self.tag.isNull())
            hot_df = df.filter(is_hot)
        else:
            return normal_step(df)
        return normal_step(normal_df).unionByName(hot_step(hot_df))
