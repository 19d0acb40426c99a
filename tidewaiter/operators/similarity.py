"""Exact similarity joins that use signature-based blocking to limit comparisons."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

# Buckets with more sets than this are split by a longer signature, or into tiles of this size.
MAX_BUCKET_SETS = 256
MAX_SIGNATURE_TOKENS = 5

_BUCKET_KEY = ["signature"]


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Join two single-column DataFrames of short strings on edit `distance` <= `max_distance`.

    Matching strings become equal after deleting up to `max_distance` characters from each, so
    these deletion variants serve as the join key. Only a bounded number of distinct strings of a
    given length can share a variant.
    """
    (a,), (b,) = left.columns, right.columns
    return (
        left.select(a, F.explode(_deletion_variants(a, max_distance)).alias("_short"))
        .join(
            right.select(
                b, F.explode(_deletion_variants(b, max_distance)).alias("_short")
            ),
            "_short",
        )
        .select(a, b, F.levenshtein(a, b).alias("distance"))
        .filter(F.col("distance") <= max_distance)
        .distinct()
    )


def _deletion_variants(col_name: str, max_deletions: int) -> Column:
    def delete_up_to_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    variants = F.array(col_name)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, delete_up_to_one_char))
        )
    return variants


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, max_bucket_size: int = MAX_BUCKET_SETS
) -> DataFrame:
    """Return all `id` pairs `a` < `b` whose `tokens` have a Jaccard `similarity` >= `threshold`.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With tokens sorted by ascending frequency, similar sets have their first
    common token in a short prefix, so sets are bucketed by each prefix token. The same holds for
    subsequent common tokens, so oversized buckets can be split without losing pairs. Buckets of
    highly similar sets do not benefit from this and are distributed across tasks in tiles instead.
    """
    sorted_sets = checkpoint(_sort_tokens_by_frequency(sets))
    initial_members = sorted_sets.withColumns(
        dict.fromkeys(["signature", "shared", "place"], F.lit(0))
    )
    members = _extend_signatures(initial_members, threshold)
    oversized = checkpoint(
        members.groupBy(_BUCKET_KEY).count().filter(F.col("count") > max_bucket_size)
    )
    finalized = []
    while len(finalized) + 1 < MAX_SIGNATURE_TOKENS and not oversized.isEmpty():
        with_counts = lookup(members, oversized, _BUCKET_KEY)
        splits = checkpoint(
            _find_buckets_to_split(with_counts.dropna(), threshold, max_bucket_size)
        )
        finalized.append(lookup(with_counts, splits, _BUCKET_KEY, "left_anti"))
        members = _extend_signatures(
            lookup(members, splits, _BUCKET_KEY, "left_semi"), threshold
        )
        oversized = splits.select(F.inline("crowded"))
    buckets = reduce(
        DataFrame.union, finalized, lookup(members, oversized, _BUCKET_KEY)
    )
    return _verify_pairs(
        _generate_candidate_pairs(buckets, threshold, max_bucket_size).distinct(),
        sorted_sets,
        threshold,
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens rarest first and add `parity`, a 64-bit XOR bitmap of the tokens."""
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    return (
        lookup(tokens, tokens.groupBy("token").count(), ["token"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).token.alias(
                "tokens"
            ),
            F.bit_xor(F.expr("shiftleft(1L, pmod(hash(token), 64))")).alias("parity"),
        )
    )


def _extend_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Extend each signature with every token that could be the next one shared with a similar set.

    The position after the last token is a sentinel for having no more tokens in common.
    """
    size = F.size("tokens")
    max_skipped = size - F.ceil(
        size * threshold.numerator / threshold.denominator
    ).cast("int")
    positions = F.sequence(F.col("place") + 1, F.col("shared") + max_skipped + 1)
    return members.withColumn("place", F.explode(positions)).withColumns(
        {
            "signature": F.xxhash64("signature", F.try_element_at("tokens", "place")),
            "shared": F.col("shared") + 1,
        }
    )


def _find_buckets_to_split(
    members: DataFrame, threshold: Fraction, max_bucket_size: int
) -> DataFrame:
    """Return buckets that yield fewer pairs when split, with oversized sub-buckets in `crowded`."""
    size = F.col("count")
    bucket = F.struct("signature", size)
    sub_buckets = _extend_signatures(members.withColumn("whole", bucket), threshold)
    return (
        sub_buckets.groupBy("whole", "signature")
        .count()
        .groupBy("whole")
        .agg(
            F.sum(size**2).alias("work"),
            F.collect_list(F.when(size > max_bucket_size, bucket)).alias("crowded"),
        )
        .filter(F.col("work") < F.col("whole.count") ** 2)
        .select("whole.signature", "crowded")
    )


def _generate_candidate_pairs(
    members: DataFrame, threshold: Fraction, max_bucket_size: int
) -> DataFrame:
    """Generate candidate pairs with a tiled self-join of each bucket.

    Pairs are pruned by the Hamming distance between their parity bitmaps, which is a lower bound
    on the size of their symmetric difference.
    """
    members = checkpoint(
        members.select(
            "signature",
            F.coalesce(F.ceil(F.col("count") / max_bucket_size), F.lit(1)).alias(
                "tiles"
            ),
            F.struct("id", F.size("tokens").alias("size"), "parity").alias("a"),
        )
    )
    assigned_tile = F.pmod(F.xxhash64("a.id"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = members.select(
        "signature", assigned_tile.alias("x"), all_tiles.alias("y"), "a"
    )
    right = left.toDF("signature", "y", "x", "b")
    total_size = F.col("a.size") + F.col("b.size")
    hamming_dist = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    return (
        left.join(right, ["signature", "x", "y"])
        .filter(
            _meets_threshold(
                total_size - hamming_dist, total_size + hamming_dist, threshold
            )
        )
        .filter(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup(
            pairs, sets.select("id", "tokens").toDF(side, f"tokens_{side}"), [side]
        )
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    return pairs.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select("a", "b", (intersection_size / union_size).alias("similarity"))


def _meets_threshold(
    intersection_size: Column, union_size: Column, threshold: Fraction
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator
