"""Corpus sharding with a two-pass external shuffle.

The first pass partitions records into memory-sized buckets by a seeded hash. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of the corpus (Rao 1961, Sandelius 1962), which is split into shards. Records cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.llm.columns import bind, iterate_doubling, or_empty, drop_first
from tidewaiter.llm.rows import slice_count, with_random_keys, with_exclusive_prefix_sum
from tidewaiter.sinks.scratch import checkpoint

# Estimated bytes of memory per record, excluding its text. Limits the tiny records per bucket.
RECORD_OVERHEAD = 128


def record_size(text: Column | str) -> Column:
    """Return the size of a text in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(or_empty(text)).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign rows of `doc_id` and `text` a `shard` and a consecutive `slot` in it, both zero-based.

    Shard row counts differ by at most one. The result depends on the rows, the seed and the bucket
    size, but not on partitioning. Every row is assigned individually, including null ids, null and
    empty texts, and duplicate rows. A text larger than `bucket_bytes` makes its bucket oversized.
    Empty input returns no rows. Other columns are preserved, except `shard` and `slot`.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(record_size("text") + RECORD_OVERHEAD)
    ).first()
    num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)
    bucketed = with_random_keys(docs, f"shards {seed}").withColumn(
        "bucket", F.pmod("draw", num_buckets)
    )

    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("draw", "doc.doc_id")
    )
    # The permutations hold one entry per corpus row, so they must never be broadcast.
    permuted = (
        bucketed.withColumn("arrival", row_number)
        .join(
            _compute_bucket_permutations(bucketed, num_buckets, seed).hint("merge"),
            "bucket",
        )
        .select(
            "doc",
            (F.col("before") + F.element_at("places", F.col("arrival"))).alias("place"),
        )
    )
    shard = F.expr(f"place * {num_shards} div {max(num_rows, 1)}").cast("int")
    slot = F.expr(f"place - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
    sharded = permuted.withColumns(
        {"doc": F.col("doc").dropFields("shard", "slot"), "shard": shard}
    )
    return sharded.select("doc.*", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by shard with files in slot order. No shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_bucket_permutations(
    bucketed: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Return each bucket's global row offset (`before`) and its rows' new positions (`places`)."""
    counts = checkpoint(bucketed.groupBy("bucket").count())
    slice_no = F.expr(f"bucket * {slice_count(counts)} div {num_buckets}")
    swap_indices = F.transform(
        F.sequence(F.lit(0), F.col("count") - 1),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast(
            "int"
        ),
    )
    return (
        with_exclusive_prefix_sum(counts, F.col("count"), [], ["bucket"], slice_no)
        .repartition("bucket")
        .select("bucket", "before", bind(swap_indices, fisher_yates).alias("places"))
    )


def fisher_yates(picks: Column) -> Column:
    """Return each element's final index when step i = 0, 1, ... swaps i and `picks[i]` <= i.

    Spark arrays are immutable, so swapping would copy the array at each step. The swaps are traced
    instead. Step i puts element i at `picks[i]`. The next step j that picks the same index moves
    it to index j, where it stays until j is picked in turn. Sorting the steps by picked index
    makes these moves adjacent, and pointer doubling resolves each chain to its final index.
    """

    def make_event(position: Column, step: Column, displaced: bool) -> Column:
        return F.struct(
            position.alias("place"),
            step.alias("step"),
            F.lit(displaced).alias("displaced"),
        )

    def with_next_move(event: Column, next_event: Column) -> Column:
        return event.withField(
            "moves_to",
            F.when(next_event["place"] == event["place"], next_event["step"]),
        )

    def resolve_positions(events: Column) -> Column:
        displacements = F.filter(events, lambda e: e["displaced"])
        insertions = F.array_sort(
            F.filter(events, lambda e: ~e["displaced"]),
            lambda a, b: a["step"] - b["step"],
        )
        next_positions = F.transform(
            displacements, lambda e: F.coalesce(e["moves_to"], e["place"])
        )
        final_positions = bind(
            next_positions.cast("array<int>"),
            lambda moves: iterate_doubling(moves, _compose_with_self),
        )
        return bind(
            final_positions,
            lambda positions: F.transform(
                insertions, lambda e: F.coalesce(positions[e["moves_to"]], e["place"])
            ),
        )

    swaps = F.transform(
        picks,
        lambda swap_index, step: F.array(
            make_event(swap_index, step, False), make_event(step, step, True)
        ),
    )
    sorted_events = F.sort_array(F.flatten(swaps))
    moves = bind(
        sorted_events,
        lambda events: F.zip_with(events, drop_first(events, 1), with_next_move),
    )
    return bind(moves, resolve_positions)


def _compose_with_self(moves: Column, reach: Column) -> Column:
    return F.transform(moves, lambda position: moves[position])
