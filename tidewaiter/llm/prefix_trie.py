"""A prefix trie over conversation turns, used to measure how much text conversations share.

1. Each turn is hashed to a 128-bit id, and each conversation becomes a *path* of ids, which avoids
   shuffling the text.
2. Spark range-partitions the paths into shards of bounded size, and a task builds each shard's trie
   from a padded matrix (`trie_shard`). Identical paths are split across shards by conversation id.
3. Only the nodes on a shard's first and last path can span shards. These partial nodes are merged
   by key.

The matrix has a fixed maximum height. A longer conversation continues as a path in the next *tier*,
under a *stem*: a single id for all its preceding turns. Deeper tiers are aggregated first, in one
pass, and each total is rolled up through a single conversation to avoid double counting.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewaiter.llm.columns import or_empty
from tidewaiter.llm.rows import sifted
from tidewaiter.llm.trie_shard import (
    DESCENDANT_COUNTS,
    COUNTS,
    PARTIAL_NODE_SCHEMA,
    shard_nodes,
)
from tidewaiter.operators import windows
from tidewaiter.operators.expand import BATCH_ROWS
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up

ID_BYTES = 16
NODE_KEYS = ["conv_id", "depth"]
PATH_KEYS = ["conv_id", "tier"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, whose members are the conversations sharing it.

    `nodes` is keyed by `conv_id`, the smallest member, and `depth`, so a node's last turn is that
    conversation's turn at that position. It also has `parent_conv_id` (null for the root),
    `n_convs`, `n_children` and two totals over the subtree including the node itself: `n_leaves`,
    and `saved_tokens`, the size of the turns that need not be stored or processed again.

    `ends` lists the nodes at which conversations end, with those `members` in sorted order. A long
    list is split into several rows of consecutive ranges.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        Each shard serializes its own range of ids. SHA-256 digests cannot be merged, so a single
        task then streams through a node's ranges in constant memory.
        """
        digests = (
            self.ends.selectExpr(
                *NODE_KEYS, "members[0] AS first", "array_join(members, ',') AS ids"
            )
            .repartition(*NODE_KEYS)
            .sortWithinPartitions(*NODE_KEYS, "first")
            .mapInArrow(_digest_members, "conv_id long, depth long, ends_sha256 string")
        )
        return self.nodes.join(digests, NODE_KEYS, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: Callable[[Column], Column] = F.length,
    tier_turns: int = 32,
    shard_paths: int = 1 << 15,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    `conversations` may supply additional `conv_id` values; those without turns end at the root.
    `size` measures a text, by default in code points. A task holds about `shard_paths` paths of at
    most `tier_turns` turns. Neither setting affects the result.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and texts are never truncated.
    Rows with a null `conv_id` are dropped. With no conversations, the trie has no nodes, not even a
    root. Other columns are ignored.
    """
    if tier_turns < 1 or shard_paths < 1:
        raise ValueError("tier_turns and shard_paths must be positive")

    def build_shard_tries(paths: DataFrame, path_count: int) -> DataFrame:
        parallelism = paths.sparkSession.sparkContext.defaultParallelism
        return (
            paths.repartitionByRange(
                max(math.ceil(path_count / shard_paths), parallelism), "ids", "conv_id"
            )
            .withColumn("shard", F.spark_partition_id().cast("long"))
            .mapInArrow(
                partial(shard_nodes, tier_turns + 1),
                from_arrow_schema(PARTIAL_NODE_SCHEMA),
            )
        )

    def build_partial_nodes() -> DataFrame:
        paths = checkpoint_and_clean_up(
            lambda: _build_paths(
                checkpoint(_group_turns_by_tier(turns, size, tier_turns)),
                conversations,
                tier_turns,
            )
        )
        path_count, deep_count = paths.agg(
            F.count("*"), F.count_if(F.col("tier") > 0)
        ).first()
        zeroed_paths = paths.withColumns(dict.fromkeys(DESCENDANT_COUNTS, F.lit(0)))
        if not deep_count:
            return build_shard_tries(zeroed_paths, path_count)
        deep_paths = zeroed_paths.where("tier > 0")
        deep_nodes, _ = _merge_shard_parts(
            checkpoint(build_shard_tries(deep_paths, deep_count))
        )
        totals = checkpoint(
            _roll_up_stem_totals(deep_paths, deep_nodes.where("level = 0"))
        )
        return build_shard_tries(
            paths.join(totals, PATH_KEYS, "left").fillna(0, DESCENDANT_COUNTS),
            path_count,
        )

    nodes, ends = _merge_shard_parts(checkpoint_and_clean_up(build_partial_nodes))
    depth = (F.col("tier") * tier_turns + F.col("level")).alias("depth")
    return PrefixTrie(
        nodes.where("level > 0 or tier = 0").select(
            "conv_id", depth, "parent_conv_id", *COUNTS
        ),
        ends.select("conv_id", depth, "members"),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * ID_BYTES))


def _group_turns_by_tier(
    turns: DataFrame, size: Callable[[Column], Column], tier_turns: int
) -> DataFrame:
    """Collect the ordered turn `ids` and `sizes` for each conversation and `tier`.

    Text is shuffled only when it may be needed as a tiebreaker for duplicate turn numbers.
    """
    role, text = or_empty("role"), or_empty("text")
    df = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    df = df.dropna(subset=["conv_id"]).withColumn(
        "place", F.xxhash64("conv_id", "turn")
    )
    hashed_turns = sifted(
        df, "place", df.groupBy("place").count().where("count > 1")
    ).select(
        "conv_id",
        "turn",
        F.when(F.col("suspect"), F.array(role, text)).alias("tie"),
        _digest(F.concat_ws(":", F.length(role), role, text)).alias("id"),
        size(text).cast("long").alias("size"),
    )
    numbering = Windows(["conv_id"], ["turn", "tie"], {"n": windows.row_number()})
    return (
        numbering.apply(hashed_turns, HotKeys.find(df, ["conv_id"]))
        .groupBy("conv_id", F.expr(f"(n - 1) div {tier_turns:d}").alias("tier"))
        .agg(F.sort_array(F.collect_list(F.struct("n", "id", "size"))).alias("turns"))
        .selectExpr(*PATH_KEYS, "turns.id AS ids", "turns.size AS sizes")
    )


def _build_paths(
    tiers: DataFrame, conversations: DataFrame | None, tier_turns: int
) -> DataFrame:
    """Prepend a stem to each tier's turns. A full tier is followed by another, possibly stem-only."""
    conv_ids = tiers.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    roots = conv_ids.distinct().withColumns(
        {"tier": F.lit(0), "stem": F.lit(bytes(ID_BYTES))}
    )
    hashes = {
        name: F.xxhash64(F.lit(name), "tier", "ids").cast("decimal(20)")
        for name in "ab"
    }
    full_tiers = (
        tiers.where(F.size("ids") == tier_turns)
        .withColumns(hashes)
        .drop("ids", "sizes")
    )
    running_sums = Windows(
        ["conv_id"], ["tier"], {f"sum_{n}": windows.running_sum(n) for n in hashes}
    )
    stem = _digest(F.concat_ws(":", "tier", "sum_a", "sum_b"))
    stems = running_sums.apply(full_tiers).select("conv_id", F.col("tier") + 1, stem)
    return (
        roots.union(stems)
        .join(tiers, PATH_KEYS, "left")
        .selectExpr(
            *PATH_KEYS,
            "array(stem) || coalesce(ids, array()) AS ids",
            "array(0L) || coalesce(sizes, array()) AS sizes",
        )
    )


def _roll_up_stem_totals(deep_paths: DataFrame, stems: DataFrame) -> DataFrame:
    """Roll up each stem's totals to the earlier-tier paths of its smallest member conversation."""
    stem_totals = deep_paths.select(PATH_KEYS).join(stems, PATH_KEYS, "left")
    stem_totals = stem_totals.selectExpr(
        "conv_id",
        "tier - 1 AS tier",
        "-tier AS upwards",
        "zeroifnull(n_children) AS children_below",
        "zeroifnull(n_leaves - 1) AS more_leaves",
        "zeroifnull(saved_tokens) AS saved",
    )
    sum_columns = {"leaves_below": "more_leaves", "saved_below": "saved"}
    running_sums = {
        name: windows.running_sum(source) for name, source in sum_columns.items()
    }
    summed = Windows(["conv_id"], ["upwards"], running_sums).apply(
        stem_totals, HotKeys.find(deep_paths, ["conv_id"])
    )
    return summed.select(*PATH_KEYS, *DESCENDANT_COUNTS)


def _merge_shard_parts(partial_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge per-shard partial nodes, returning the complete nodes and the conversation ends."""
    boundary_nodes = checkpoint(
        _correct_boundary_counts(partial_nodes.where("key IS NOT NULL").drop("ends"))
    )
    merged = boundary_nodes.groupBy(
        F.col("smallest").alias("conv_id"), "tier", "level"
    ).agg(
        F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(n).alias(n) for n in COUNTS),
    )
    nodes = partial_nodes.where("key IS NULL").select(merged.columns).union(merged)
    ends = partial_nodes.where(F.size("ends") > 0).select(
        *PATH_KEYS, "level", F.col("ends").alias("members")
    )

    def remap_ids(df: DataFrame, id_col: str, level_offset: int) -> DataFrame:
        """Map shard-local node ids to global ones.

        Each shard identifies a node by its own smallest member, so no join key has more rows than
        one shard.
        """
        id_mapping = boundary_nodes.where("smallest != conv_id").selectExpr(
            f"conv_id AS {id_col}",
            "tier",
            f"level + {level_offset} AS level",
            "smallest",
        )
        joined = df.join(id_mapping, [id_col, "tier", "level"], "left")
        return joined.withColumn(id_col, F.coalesce("smallest", id_col))

    return remap_ids(nodes, "parent_conv_id", 1), remap_ids(ends, "conv_id", 0)


def _correct_boundary_counts(boundary_nodes: DataFrame) -> DataFrame:
    """Adjust boundary nodes' partial counts so they sum correctly, and add their `smallest` member.

    The nodes that continue from the previous shard form a chain from the tier's root. The current
    shard counted each as a new child with a turn to store, and the previous shard may have counted
    the deepest as a leaf. Each window partition holds only one row per shard or one per level.
    """
    node_window = Window.partitionBy("key")
    was_leaf = F.col("was_leaf")
    is_continued = was_leaf.isNotNull()
    bottom_up_window = Window.partitionBy("shard", is_continued).orderBy(
        F.desc("level")
    )
    corrections = {
        "n_children": F.when(F.row_number().over(bottom_up_window) > 1, -1).otherwise(
            0
        ),
        "n_leaves": -F.count_if(was_leaf).over(bottom_up_window),
        "saved_tokens": F.sum("size").over(bottom_up_window),
    }
    return boundary_nodes.withColumns(
        {
            "was_leaf": F.lag("childless").over(node_window.orderBy("shard")),
            "smallest": F.min("conv_id").over(node_window),
        }
    ).withColumns(
        {
            name: F.col(name) + F.when(is_continued, delta).otherwise(0)
            for name, delta in corrections.items()
        }
    )


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, ranges in groupby(rows, itemgetter(0, 1)):
            digest, separator = sha256(), ""
            for *_, ids in ranges:
                digest.update(f"{separator}{ids}".encode())
                separator = ","
            yield *node_key, digest.hexdigest()

    for chunk in batched(iter_digests(), BATCH_ROWS):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], [*NODE_KEYS, "ends_sha256"]
        )
