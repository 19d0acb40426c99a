"""Verify exact Jaccard similarity within neighbourhoods of any size, without enumerating pairs.

Each neighbourhood is split into blocks of bounded size, and edges are first found within each
block. This resolves all small neighbourhoods, and also huge ones of near-duplicates, whose blocks
are connected through the pivot. If several components remain, the nodes outside the largest are
compared with every block. Members of the largest component are never compared with each other
again.

Dissimilar texts that share a long passage form a large group in which nearly all nodes are outside
the largest component. Such groups are first regrouped by their texts' rarest shingles (prefix
filtering), which separates those texts without losing any edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.candidates import build_neighbourhoods, rarest_shingles
from tidewaiter.llm.hashing import text_chunks
from tidewaiter.llm.minhash import overlaps, shingle_sets
from tidewaiter.llm.rows import semi_join
from tidewaiter.operators.components import connected_components
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up

EDGE_SCHEMA = "node long, root long"
# Approximate maximum texts per block, however short they are. Blocks in the cross-block pass are
# larger, because each text is then shuffled once for every block it is compared with.
FIRST_BLOCK_TEXTS = 128
LATER_BLOCK_TEXTS = 1024
# With more blocks than this outside the largest component, counting shingles is cheaper than
# comparing blocks.
LARGE_GROUP_BLOCKS = 8
LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class Verifier:
    """Verifies near-duplicate candidates. `texts` holds each candidate `node` and its `text`."""

    texts: DataFrame
    shingle_words: int
    similarity: Fraction
    block_shingles: int

    def components(self, neighbourhoods: DataFrame, regroup: bool = True) -> DataFrame:
        """Map each connected `node` to `root`, the lowest in its component. Roots are omitted."""
        n_blocks = F.ceil(F.sum(self._share(FIRST_BLOCK_TEXTS))).alias("blocks")
        block_counts = neighbourhoods.groupBy("pivot").agg(n_blocks)
        members = checkpoint(lookup(neighbourhoods, block_counts, ["pivot"]))

        roots = _compute_components(self._links(_build_intra_block_tiles(members)))
        multi_block = members.filter("blocks > 1").withColumn(
            "share", self._share(LATER_BLOCK_TEXTS)
        )
        if multi_block.isEmpty():
            return roots
        labelled = multi_block.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        labelled = checkpoint(labelled)
        layouts = checkpoint(_compute_block_layouts(labelled))
        is_large = F.col("outside") > LARGE_GROUP_BLOCKS
        if regroup and not layouts.filter(is_large).isEmpty():
            large_groups = semi_join(labelled, "pivot", layouts.filter(is_large))
            regrouped = checkpoint_and_clean_up(
                partial(self._by_rarest_shingles, large_groups)
            )
            roots = roots.union(self.components(regrouped, regroup=False))
            layouts = layouts.filter(~is_large)
        return _compute_components(
            roots.union(self._links(_build_cross_block_tiles(labelled, layouts)))
        )

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        texts = repartition_if_small(semi_join(self.texts, "node", members))
        rarest = checkpoint(rarest_shingles(texts, self.shingle_words, self.similarity))
        return build_neighbourhoods(rarest, "rarest")

    def _share(self, texts_per_block: int) -> Column:
        """Return the fraction of a block that a text fills, capped so that any two texts fit."""
        share = F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / texts_per_block)
        )
        return F.least(share, F.lit(0.5))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find spanning edges within each tile, given rows of `pivot`, `node` and its `tiles`."""
        return (
            lookup(tiles, self.texts, ["node"], "inner")
            .select("pivot", F.explode("tiles").alias("tile"), "node", "text")
            .repartition("pivot", "tile")
            .sortWithinPartitions("pivot", "tile", "node")
            .mapInArrow(
                partial(_find_tile_edges, self.shingle_words, self.similarity),
                EDGE_SCHEMA,
            )
        )


def _hash_block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), F.col(count))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot into each."""
    assigned = members.filter("node != pivot").select(
        "pivot", "node", F.array(_hash_block_id("blocks")).alias("tiles")
    )
    return assigned.union(assigned.withColumn("node", F.col("pivot")).distinct())


def _compute_block_layouts(labelled: DataFrame) -> DataFrame:
    """Count blocks `inside` and `outside` the `largest` component of each unresolved `pivot`."""
    return (
        labelled.groupBy("pivot", "root")
        .agg(F.sum("share").alias("share"))
        .groupBy("pivot")
        .agg(
            F.max_by("root", "share").alias("largest"),
            F.ceil(F.max("share")).alias("inside"),
            F.ceil(F.sum("share") - F.max("share")).alias("outside"),
        )
        .filter("outside > 0")
    )


def _build_cross_block_tiles(labelled: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles pairing each `outside` block with each later block; `inside` blocks come last."""
    n_outside = F.col("outside")
    n_blocks = F.col("outside") + F.col("inside")
    is_inside = F.col("root") == F.col("largest")
    block_id = F.when(is_inside, n_outside + _hash_block_id("inside")).otherwise(
        _hash_block_id("outside")
    )
    paired_ids = F.sequence(
        F.lit(0), F.when(is_inside, n_outside).otherwise(n_blocks) - 1
    )
    tiles = F.transform(
        F.array_remove(paired_ids, block_id),
        lambda other_id: F.least(block_id, other_id) * n_blocks
        + F.greatest(block_id, other_id),
    )
    with_layouts = lookup(labelled, layouts, ["pivot"], "inner")
    return with_layouts.select("pivot", "node", tiles.alias("tiles"))


def _find_tile_edges(
    width: int, similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                keys = batch[chunk].drop_columns("text").to_pydict().values()
                yield from zip(*keys, shingle_sets(batch["text"][chunk], width))

    for _, tile in groupby(iter_shingled_rows(), itemgetter(0, 1)):
        *_, nodes, shingles = zip(*tile)
        intersection = overlaps(list(shingles))
        union = (
            intersection.diagonal() + intersection.diagonal()[:, None] - intersection
        )
        is_similar = (
            intersection * similarity.denominator >= union * similarity.numerator
        )
        yield _build_star_edges(np.array(nodes), *np.nonzero(np.triu(is_similar, 1)))


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first merging locally within bounded partitions of edges."""
    checkpointed = checkpoint(edges)
    partitioned = checkpointed.repartition(checkpointed.count() // LINKS_PER_TASK + 1)
    return connected_components(
        partitioned.mapInArrow(_merge_local_components, EDGE_SCHEMA)
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, node_indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        yield _build_star_edges(nodes, *node_indexes.reshape(2, -1))


def _build_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Link the sorted `nodes` to their component's lowest node. Input edges are index pairs."""
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )
