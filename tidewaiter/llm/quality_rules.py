"""Quality filtering with heuristics and a hashed n-gram likelihood ratio, in pure Spark SQL.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023): one multinomial over hashed unigrams and bigrams is fitted on trusted texts, another on the
raw corpus. A text's score is the mean of log(trusted / raw) over its n-grams, so n-grams that are
common in the corpus but absent from trusted texts lower the score.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.columns import (
    WORD_PATTERN,
    bind,
    ngram_hash,
    explode_ngrams,
    or_empty,
    drop_first,
    words,
)
from tidewaiter.operators.parallel import prevent_inlining

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Log ratios are stored as integer multiples of this unit, so their sums are exact.
RATIO_UNIT = 1e-3
# Enough bits to hold any array index.
POSITION_BITS = 31


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log(trusted / raw) ratio of each hash bucket, in multiples of `RATIO_UNIT`."""

    ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted: DataFrame | Column,
        *,
        buckets: int = 1 << 15,
        smoothing: float = 4.0,
    ) -> Self:
        """Fit on all n-grams in the `text` of both inputs. Only bucket totals are collected.

        `trusted` is either a separate DataFrame or a predicate on `raw_df`, where null counts as
        false. With a predicate, both models are fitted in a single scan.

        The trusted counts get `smoothing` pseudo-counts per bucket, distributed like the raw
        corpus. Sparse data therefore gives ratios near 0, and all are 0 without trusted texts.
        """
        if isinstance(trusted, Column):
            raw_counts, trusted_counts = _bucket_counts(raw_df, trusted, buckets)
        else:
            raw_counts, _ = _bucket_counts(raw_df, F.lit(False), buckets)
            trusted_counts, _ = _bucket_counts(trusted, F.lit(False), buckets)
        raw_total = sum(raw_counts) + buckets
        trusted_total = sum(trusted_counts)
        pseudo_count = smoothing * buckets

        def log_ratio(raw_count: int, trusted_count: int) -> int:
            raw_prob = (raw_count + 1) / raw_total
            trusted_prob = (trusted_count + pseudo_count * raw_prob) / (
                trusted_total + pseudo_count
            )
            return round(math.log(trusted_prob / raw_prob) / RATIO_UNIT)

        return cls(tuple(map(log_ratio, raw_counts, trusted_counts)))

    def score(self, hashes: Column) -> Column:
        """Return a text's mean n-gram log ratio from its word hashes, or 0 if it has no words."""
        ratio_lookup = F.from_json(F.lit(json.dumps(self.ratios)), "array<int>")

        def add_ratio(acc: Column, ngram: Column) -> Column:
            return acc + F.get(ratio_lookup, _bucket(ngram, len(self.ratios)))

        first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
        bigrams = F.zip_with(
            first_hashes,
            drop_first(hashes, 1),
            lambda left, right: ngram_hash(left, right),
        )
        total = F.aggregate(
            bigrams, F.aggregate(hashes, F.lit(0.0), add_ratio), add_ratio
        )
        return total * RATIO_UNIT / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_ratio: float = -0.1,
) -> DataFrame:
    """Compute quality metrics and filter flags for rows of `doc_id` and `text`, without a shuffle.

    Returns `doc_id`; `n_words`; `word_chars`, the code points in words; `n_symbols`;
    `n_dup_lines`, the lines that contain a word and duplicate an earlier line; `n_repeat_words`,
    the words covered by repeated trigrams; `base_failed`, true for too few words or too much
    repetition; `kept`, true for other rows with a ratio of at least `min_ratio`; and `log_ratio`.

    Values equal to a threshold pass. Null and empty texts get 0 for every metric, and long texts
    are not truncated. Rows with null or duplicate ids are evaluated individually. Empty input
    returns no rows. Other columns are ignored.
    """
    text = F.col("text")
    tokens = F.col("tokens")
    hashes = F.col("hashes")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(tokens, F.col("windows")),
    }
    metrics = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        model.score(hashes).alias("log_ratio"),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * n_words
    base_failed = (n_words < min_words) | is_repetitive
    passed = ~base_failed & (F.col("log_ratio") >= min_ratio)
    return (
        docs.select(
            "doc_id", or_empty("text").alias("text"), words("text").alias("tokens")
        )
        .withColumn("hashes", F.transform(tokens, lambda word: F.xxhash64(word)))
        .withColumn("windows", _sorted_windows(hashes))
        .select("doc_id", prevent_inlining(metrics).alias("measures"))
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            *counts,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            "log_ratio",
        )
    )


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, buckets).cast("int")


def _bucket_counts(
    docs: DataFrame, predicate: Column, buckets: int
) -> tuple[list[int], list[int]]:
    """Count the n-grams per bucket, over all texts and over those matching `predicate`."""
    ngrams = explode_ngrams(
        docs.select("text", predicate.alias("picked")), words("text"), "picked"
    )
    by_bucket = ngrams.groupBy(_bucket(F.col("ngram"), buckets))
    total_counts = [0] * buckets
    matched_counts = [0] * buckets
    for bucket, *counts in by_bucket.agg(F.count("*"), F.count_if("picked")).collect():
        total_counts[bucket], matched_counts[bucket] = counts
    return total_counts, matched_counts


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _sorted_windows(hashes: Column) -> Column:
    """Sort the trigrams, each packed into a long for speed: truncated hash, then position."""

    def pack_trigram(word_hash: Column, index: Column) -> Column:
        key = ngram_hash(word_hash, hashes[index + 1], hashes[index + 2])
        return F.shiftleft(key, POSITION_BITS).bitwiseOR(index)

    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_hashes, pack_trigram))


def _count_repeated_words(tokens: Column, windows: Column) -> Column:
    """Count the words in repeated trigrams, verifying the few hash matches word by word."""

    def unpack_trigram(window: Column) -> Column:
        index = window.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        trigram = [tokens[index + offset] for offset in range(3)]
        return F.struct(F.concat_ws(" ", *trigram).alias("words"), index.alias("at"))

    candidates = _find_adjacent_duplicates(
        windows, lambda window: F.shiftright(window, POSITION_BITS)
    )
    unpacked = F.sort_array(F.transform(candidates, unpack_trigram))
    starts = bind(
        unpacked,
        lambda trigrams: _find_adjacent_duplicates(
            trigrams, lambda window: window["words"]
        ),
    )["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(current: Column, index: Column) -> Column:
        previous = F.get(sorted_array, index - 1)
        following = F.get(sorted_array, index + 1)
        return (key(current) == key(previous)) | (key(current) == key(following))

    return F.filter(sorted_array, is_duplicate)
