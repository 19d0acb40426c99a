"""Candidate generation for text similarity. Groups texts by pivot to avoid materializing pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.hashing import map_texts
from tidewaiter.llm.minhash import shingle_sets
from tidewaiter.llm.rows import semi_join
from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint


def build_neighbourhoods(nodes_df: DataFrame, keys_col: str) -> DataFrame:
    """Return `pivot`, `node` and `n_shingles` rows in which nodes with a common key share a pivot.

    A bucket's pivot is its most central node, measured by the total size of that node's buckets.
    The original of a near-duplicate cluster thus becomes the pivot of all the cluster's large
    buckets, and is similar to most members.
    """
    keyed_df = nodes_df.select("node", "n_shingles", F.explode(keys_col).alias("key"))
    candidates_df = checkpoint(
        _filter_shared_keys(keyed_df)
        .groupBy("node", "n_shingles")
        .agg(F.sum("count").alias("meetings"), F.collect_list("key").alias("keys"))
    ).withColumn("key", F.explode("keys"))
    most_central = F.max(F.struct("meetings", -F.col("n_shingles"), "node"))[
        "node"
    ].alias("pivot")
    with_pivots_df = lookup(
        candidates_df, candidates_df.groupBy("key").agg(most_central), ["key"]
    )
    return with_pivots_df.select("pivot", "node", "n_shingles").distinct()


def rarest_shingles(texts_df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each `node` with `n_shingles` and its `rarest` shingles; similar texts share at least one.

    Applies the prefix and positional filters of PPJoin (Xiao et al., 2008). The overlap of two
    texts is limited to their rarest shared shingle and those ranked after it, which gives an upper
    bound (`afford`) on the size of a match at that position. The smaller text's size must be within
    its own bound. A shingle is therefore kept only if some text meets that condition, and only for
    texts that could match such a text. As a result, templated texts below the similarity threshold
    keep none of their template's shingles.
    """

    def compute_signed_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [hashes.view(np.int64) for hashes in shingle_sets(batch, width)]

    shingles = map_texts(F.col("text"), compute_signed_shingles, pa.list_(pa.int64()))
    n_shingles = F.size("keys").cast("long").alias("n_shingles")
    key = F.explode_outer("keys")
    keyed_df = texts_df.select("node", shingles.alias("keys")).select(
        "node", n_shingles, key.alias("key")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = F.expr(
        f"rest * {numerator + denominator}L div {numerator} - n_shingles"
    ).alias("afford")
    prefixes_df = checkpoint(
        _filter_shared_keys(keyed_df)
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")), asc=False).alias(
                "ranked"
            )
        )
        .select(
            "node", "n_shingles", F.posexplode("ranked.key").alias("commoner", "key")
        )
        .withColumn("rest", F.col("commoner") + 1)
        .filter(f"rest * {denominator}L >= n_shingles * {numerator}")
        .select("node", "n_shingles", "key", max_match_size)
    )
    size_bounds_df = (
        prefixes_df.filter("n_shingles <= afford")
        .groupBy("key")
        .agg(F.min("n_shingles").alias("smallest"), F.max("afford").alias("afforded"))
    )
    return (
        lookup(prefixes_df, size_bounds_df, ["key"], "inner")
        .filter("smallest <= afford and n_shingles <= afforded")
        .groupBy("node", "n_shingles")
        .agg(F.collect_list("key").alias("rarest"))
    )


def _filter_shared_keys(keyed_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding its frequency as `count`."""
    shared_keys_df = checkpoint(keyed_df.groupBy("key").count().filter("count > 1"))
    return lookup(
        semi_join(keyed_df, "key", shared_keys_df), shared_keys_df, ["key"], "inner"
    )
