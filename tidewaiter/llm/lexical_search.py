"""BM25 top-k retrieval for a set of query items, using a full corpus scan instead of an index.

1. Compile the query terms into one automaton (`term_automaton`) and broadcast it. Count those
   terms in each document in a single pass, and checkpoint the counts.
2. Aggregate the counts into corpus statistics, with one row per term.
3. In each task, map a document's terms to the items that contain them, sum the scores, and keep
   the partition's top k documents per item. Only these rows are shuffled.

Document texts and postings are never shuffled. Items are processed in blocks of bounded size, with
one scan per block, which bounds the data that is collected or broadcast.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.llm.columns import words
from tidewaiter.llm.hashing import concat_ranges, map_texts
from tidewaiter.llm.rows import slice_count, with_exclusive_prefix_sum
from tidewaiter.llm.term_automaton import (
    HITS_TYPE,
    TERM_PATTERN,
    build_automaton,
    count_terms,
)
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up

RANKED_SCHEMA = "item_id long, rank int, doc_id long, score long"
# Limits the items in a block so that a task keeps at most this many results across all of them.
MAX_RESULTS_PER_BLOCK = 1 << 19
# Number of salt buckets used to pre-merge each item's per-partition top-k results.
MERGE_GROUPS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that summation order cannot affect scores or ties.

    `saturation` is k1 in tenths and `length_percent` is b in hundredths.
    """

    saturation: int = 20
    length_percent: int = 50

    @staticmethod
    def weight(n_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def saturated(
        self, counts: np.ndarray, doc_len: int, n_docs: int, n_tokens: int
    ) -> np.ndarray:
        """Return saturated, length-normalized term frequencies, scaled by 1,000,000."""
        norm = (
            100
            - self.length_percent
            + self.length_percent * doc_len * n_docs // n_tokens
        )
        return 10**9 * counts // (1000 * counts + self.saturation * norm)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    *,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the top `k` documents (`doc_id`, `text`) for each query item (`item_id`, `text`).

    The output has `item_id`, a 1-based `rank`, `doc_id` and a positive `score`. Each item's terms
    are deduplicated, and ties go to the smaller `doc_id`. A block holds at most `block_bytes` of
    terms plus those of one more item; this setting does not affect the results.

    Null and empty texts have no terms and are excluded from the corpus statistics. Long texts and
    terms are not truncated. Duplicate rows in `docs` are separate documents, and null ids rank last
    in ties. Rows with the same `item_id`, including null, are merged into one item. The result is
    empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    terms = checkpoint_and_clean_up(lambda: _assign_item_blocks(items, k, block_bytes))
    ranked = [
        checkpoint_and_clean_up(
            partial(
                _search_block, texts, terms.filter(F.col("block") == block), k, scoring
            )
        )
        for (block,) in terms.select("block").distinct().collect()
    ]
    return reduce(
        DataFrame.union,
        ranked or [docs.sparkSession.createDataFrame([], RANKED_SCHEMA)],
    )


def _assign_item_blocks(items: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """Return the distinct (`item_id`, `term`) pairs with the `block` assigned to each item."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    item = F.struct(F.col("item_id").cast("long").alias("item_id")).alias("item")
    terms = checkpoint(
        items.select(
            item, F.explode(words(lowered, TERM_PATTERN)).alias("term")
        ).distinct()
    )
    min_size = F.lit(math.ceil(block_bytes * k / MAX_RESULTS_PER_BLOCK))
    sizes = terms.groupBy("item").agg(F.sum(F.octet_length("term")).alias("size"))
    slice_id = F.pmod(F.xxhash64("item"), slice_count(items))
    offsets = with_exclusive_prefix_sum(
        sizes, F.greatest("size", min_size), [], ["item"], slice_id
    )
    return terms.join(offsets, "item").selectExpr(
        "item.item_id", "binary(term) AS term", f"before div {block_bytes:d} AS block"
    )


def _search_block(
    texts: DataFrame, block: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    pairs = block.toArrow()
    terms, items = (
        pairs[name].combine_chunks().dictionary_encode("encode")
        for name in ("term", "item_id")
    )
    automaton = sc.broadcast(build_automaton(terms.dictionary.to_pylist()))
    counts = map_texts(
        F.col("text"), lambda chunk: count_terms(automaton.value, chunk), HITS_TYPE
    )
    hits = checkpoint(
        texts.select("doc_id", counts.alias("hits")).select("doc_id", "hits.*")
    )
    automaton.unpersist()

    corpus_stats = tuple(
        hits.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    )
    idf = np.zeros(len(terms.dictionary), np.int64)
    for term, doc_freq in (
        hits.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        idf[term] = scoring.weight(corpus_stats[0], doc_freq)
    term_ids = terms.indices.to_numpy()
    items_by_term = items.indices.to_numpy()[np.argsort(term_ids)]
    lookup_tables = sc.broadcast(
        (idf, np.bincount(term_ids), items_by_term, items.dictionary)
    )

    top_k = hits.filter(F.size("terms") > 0).mapInArrow(
        lambda batches: _partition_top_k(
            batches, k, scoring, corpus_stats, *lookup_tables.value
        ),
        "item_id long, doc_id long, score long",
    )
    top_k = top_k.withColumn("lot", F.pmod(F.xxhash64("doc_id"), MERGE_GROUPS))
    for keys in (["item_id", "lot"], ["item_id"]):
        window = Window.partitionBy(keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        top_k = top_k.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    return top_k.select("item_id", "rank", "doc_id", "score")


def _partition_top_k(
    batches: Iterator[pa.RecordBatch],
    k: int,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
    idf: np.ndarray,
    item_counts: np.ndarray,
    items_by_term: np.ndarray,
    item_ids: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top `k` documents per item.

    `items_by_term` holds item indices grouped by term, with the group sizes in `item_counts`.
    """
    offsets = np.cumsum(item_counts) - item_counts
    top_k = _TopKAccumulator(len(item_ids), k)
    for batch in batches:
        ends = np.cumsum(batch["terms"].value_lengths().to_numpy())
        hits = (
            np.split(np.asarray(batch[c].flatten(), int), ends)
            for c in ("terms", "counts")
        )
        documents = zip(batch["doc_id"].to_pylist(), batch["length"].to_pylist(), *hits)
        for doc_id, doc_len, terms, counts in documents:
            term_scores = idf[terms] * scoring.saturated(counts, doc_len, *corpus_stats)
            fanout = item_counts[terms]
            scores = np.zeros(len(item_ids), np.int64)
            matched_items = items_by_term[
                np.repeat(offsets[terms], fanout) + concat_ranges(fanout)
            ]
            np.add.at(scores, matched_items, np.repeat(term_scores, fanout))
            top_k.offer(doc_id, scores)
    item_idx, neg_scores, is_null, doc_id = top_k.trim()
    columns = [
        item_ids.take(item_idx),
        pa.array(doc_id, mask=is_null == 1),
        pa.array(-neg_scores),
    ]
    yield pa.record_batch(columns, ["item_id", "doc_id", "score"])


class _TopKAccumulator:
    """Tracks the top `k` documents per item, skipping those below the item's k-th best score."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.ones(n_items, np.int64)
        self._held = np.empty((4, (2 * k + 1) * n_items), np.int64)
        self._count = 0

    def offer(self, doc_id: int | None, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self._floors)
        if self._count + len(items) > self._held.shape[1]:
            self.trim()
        added = self._held[:, self._count : self._count + len(items)]
        added[0], added[1], added[2], added[3] = (
            items,
            -scores[items],
            doc_id is None,
            doc_id or 0,
        )
        self._count += len(items)

    def trim(self) -> np.ndarray:
        """Prune to the top k and return item indices, negated scores, null-id flags and doc ids."""
        entries = self._held[:, np.lexsort(self._held[::-1, : self._count])]
        ranks = np.arange(self._count) - np.searchsorted(entries[0], entries[0])
        top_k = entries[:, ranks < self._k]
        kth_best = entries[:, ranks == self._k - 1]
        self._floors[kth_best[0]] = -kth_best[1]
        self._count = top_k.shape[1]
        self._held[:, : self._count] = top_k
        return top_k
