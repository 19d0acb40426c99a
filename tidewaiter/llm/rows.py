"""Helpers for identifying, ordering and replicating rows whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

# Maximum number of 64-bit keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000
# A Bloom filter has at most 2**SIEVE_BITS words.
SIEVE_BITS = 20
MAX_COPIES_PER_GROUP = 10_000
SLICES_PER_TASK = 8
TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def doc_ref() -> Column:
    """Build a compact, non-null document lookup key that sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("ref")


def row_struct() -> Column:
    """Pack all columns into a `doc` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("doc")


def with_random_keys(docs: DataFrame, seed: str) -> DataFrame:
    """Return each row as `doc`, with its own deterministic 64-bit pseudorandom key, `draw`.

    The key is a hash of the id. For duplicate ids the hash also covers the text and a copy number,
    so even a million identical rows are distributed like distinct ones.
    """
    copy_groups, doc = _build_copy_groups(docs)
    return explode_copies(copy_groups, seed).select(doc, "draw")


def group_identical_rows(docs: DataFrame) -> DataFrame:
    """Return one `doc` per group (`lot`) of up to `MAX_COPIES_PER_GROUP` identical rows.

    Expensive work can then run once per group, and `explode_copies` can replicate the results.
    """
    copy_groups, doc = _build_copy_groups(docs)
    return copy_groups.select(doc, "lot")


def explode_copies(copy_groups: DataFrame, seed: str) -> DataFrame:
    """Explode each `lot` into one row per copy, with the same `draw` as `with_random_keys`."""
    copies = copy_groups.withColumn(
        "copy", F.explode_outer(F.sequence("lot.first", "lot.last"))
    )
    return copies.withColumn("draw", F.xxhash64(F.lit(seed), "lot.key", "copy")).drop(
        "lot", "copy"
    )


def _build_copy_groups(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return the copy groups with safe column aliases, and a struct that restores the names."""
    aliases = {name: f"column_{index}" for index, name in enumerate(docs.columns)}
    doc = F.struct(
        *(F.col(alias).alias(name) for name, alias in aliases.items())
    ).alias("doc")
    id_col = aliases["doc_id"]
    text_col = aliases["text"]
    data_cols = list(aliases.values())
    rows = docs.toDF(*data_cols).withColumn("id", F.xxhash64(id_col))
    singleton_group = F.expr(
        "struct(id AS key, bigint(NULL) AS first, bigint(NULL) AS last) AS lot"
    )
    duplicate_ids = checkpoint(
        rows.groupBy("id").count().filter("count > 1").select("id")
    )
    if not (duplicate_id_count := duplicate_ids.count()):
        return rows.select(*data_cols, singleton_group), doc

    duplicate_id_rows = _filter_by_keys(
        rows, duplicate_ids, duplicate_id_count, "left_semi"
    ).drop("id")
    row_counts = _count_identical_rows(duplicate_id_rows).withColumn(
        "key", F.xxhash64(id_col, text_col)
    )
    group_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(MAX_COPIES_PER_GROUP))
    groups = row_counts.withColumn("first", F.explode(group_starts))
    is_hot = F.col("count") > MAX_COPIES_PER_GROUP
    groups = groups.filter(~is_hot).union(
        groups.filter(is_hot).repartition("key", "first")
    )
    group_end = (F.least(F.col("first") + MAX_COPIES_PER_GROUP, "count") - 1).alias(
        "last"
    )
    unique_id_rows = _filter_by_keys(
        rows, duplicate_ids, duplicate_id_count, "left_anti"
    ).select(*data_cols, singleton_group)
    return (
        unique_id_rows.union(
            groups.select(*data_cols, F.struct("key", "first", group_end))
        ),
        doc,
    )


def _count_identical_rows(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their `count`. Variants are not groupable, so use their JSON."""
    variant_cols = [
        field.name for field in rows.schema if _contains_variant(field.dataType)
    ]
    json_options = {
        "timestampFormat": f"{TIMESTAMP_MICROS_FORMAT}XXX",
        "timestampNTZFormat": TIMESTAMP_MICROS_FORMAT,
    }
    keys = (
        (
            F.sha2(F.to_json(F.struct(name), json_options), 256)
            if name in variant_cols
            else name
        )
        for name in rows.columns
    )
    values = (F.any_value(name).alias(name) for name in variant_cols)
    row_counts = rows.groupBy(*keys).agg(F.count("*").alias("count"), *values)
    return row_counts.select(*rows.columns, "count")


def _contains_variant(kind: DataType) -> bool:
    match kind:
        case StructType():
            return any(_contains_variant(field.dataType) for field in kind)
        case ArrayType(elementType=inner) | MapType(valueType=inner):
            return _contains_variant(inner)
    return isinstance(kind, VariantType)


def semi_join(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key`, a number or small numeric struct, is in `keys_df`."""
    keys = checkpoint(keys_df.select(key).distinct())
    return _filter_by_keys(rows, keys, keys.count(), "left_semi")


def anti_join(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key`, a number or small numeric struct, is not in `keys_df`."""
    keys = checkpoint(keys_df.select(key).distinct())
    return _filter_by_keys(rows, keys, keys.count(), "left_anti")


def flagged(rows: DataFrame, key: str, keys_df: DataFrame, flag: str) -> DataFrame:
    """Add a `flag` marking the rows `semi_join` would keep. Only candidate matches are shuffled."""
    keys = checkpoint(keys_df.select(key).distinct())
    flags = keys.withColumn(flag, F.lit(True))
    if keys.count() <= MAX_BROADCAST_KEYS:
        joined = rows.join(F.broadcast(flags), key, "left")
    else:
        probed = sifted(rows, key, keys)
        joined_candidates = lookup(probed.filter("suspect"), flags, [key])
        joined = joined_candidates.unionByName(
            probed.filter("not suspect"), allowMissingColumns=True
        )
    return joined.select(*rows.columns, F.col(flag).isNotNull().alias(flag))


def sifted(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add `suspect`, which is true wherever `key` may be in `keys`, without shuffling the rows.

    Uses a Bloom filter stored as a bounded table of 64-bit words. The false positive rate is about
    1 in 2,000 with a million keys, and 1 in 17 with ten million.
    """
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - SIEVE_BITS})").alias(
        "_word"
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int({hash_sql} >> {6 * n} & 63))" for n in range(4))
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    bits = F.col("_bits")
    return (
        rows.select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn("suspect", bits.isNotNull() & (bits.bitwiseAND(mask) == mask))
        .drop("_word", "_bits")
    )


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Semi- or anti-join to `keys`: broadcast a small set, or shuffle only Bloom filter matches."""
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, how).select(rows.columns)
    probed = sifted(rows, *keys.columns, keys)
    joined_candidates = lookup(probed.filter("suspect"), keys, keys.columns, how)
    filtered = (
        joined_candidates.union(probed.filter("not suspect"))
        if how == "left_anti"
        else joined_candidates
    )
    return filtered.drop("suspect")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a `table` with one row per `key`, salting to spread skewed keys across all tasks."""
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), slice_count(rows))
    )
    salted_table = table.join(salted_rows.select(key, "salt").distinct(), key)
    return salted_rows.join(salted_table, [key, "salt"], how).drop("salt")


def slice_count(rows: DataFrame) -> int:
    """Return how many slices to split ordered data into to balance the load across tasks."""
    return SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_no: Column,
) -> DataFrame:
    """Add `before`, the sum of `amount` over all preceding rows with the same keys.

    `slice_no` must be non-decreasing when sorted by `order_by`. Each window covers one slice, or
    one row per slice, which avoids sending all of a key's rows to a single task. `rows` is read
    twice, and keys must not be null.
    """
    sliced = rows.withColumns({"amount": amount, "slice_no": slice_no})
    slice_keys = [*keys, "slice_no"]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - F.col("amount")

    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum("amount").alias("amount"))
    slice_offsets = slice_totals.select(
        *slice_keys, sum_preceding(keys, ["slice_no"]).alias("before")
    )
    return (
        sliced.join(slice_offsets, slice_keys)
        .withColumn("before", F.col("before") + sum_preceding(slice_keys, order_by))
        .drop("amount", "slice_no")
    )
