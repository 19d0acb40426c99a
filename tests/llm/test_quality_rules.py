import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.quality_rules import LikelihoodRatio, evaluate_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = LikelihoodRatio((0,))


def reference_metrics(text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_buckets(text: str, num_buckets: int) -> list[int]:
    """Hash unigrams and bigrams into buckets, using seed 42 to match Spark's `xxhash64`."""
    unigram_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in corpus.words(text)
    ]
    bigram_hashes = [
        left << 1 ^ right for left, right in zip(unigram_hashes, unigram_hashes[1:])
    ]
    return [value % num_buckets for value in [*unigram_hashes, *bigram_hashes]]


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<|>",
        "😀",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(300)]
    result = evaluate_quality(corpus.documents_from_texts(spark, texts), NEUTRAL_MODEL)
    assert sorted_tuples(result, "doc_id", *METRIC_COLUMNS) == [
        (n, *reference_metrics(t)) for n, t in enumerate(texts)
    ]


def test_thresholds_are_inclusive(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_unique)), *["again"] * num_repeated])

    docs = corpus.documents_from_texts(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
    )
    actual = sorted_tuples(
        evaluate_quality(docs, NEUTRAL_MODEL, min_ratio=0), "doc_id", "kept"
    )
    assert actual == [(0, False), (1, True), (2, True), (3, False)]


def test_likelihood_ratio_matches_formula_and_rejects_out_of_distribution_texts(spark):
    texts = [
        (corpus.spoiled if n % 5 == 0 else corpus.prose)(n, 200) for n in range(500)
    ]
    trusted_texts = [text for n, text in enumerate(texts[:250]) if n % 5]
    docs = corpus.documents_from_texts(spark, texts)
    num_buckets = 4096
    model = LikelihoodRatio.fit(
        docs,
        corpus.documents_from_texts(spark, trusted_texts),
        buckets=num_buckets,
        smoothing=1,
    )
    raw_counts = Counter(
        bucket for text in texts for bucket in reference_buckets(text, num_buckets)
    )
    target_counts = Counter(
        bucket
        for text in trusted_texts
        for bucket in reference_buckets(text, num_buckets)
    )
    log_ratios = {}
    for bucket in range(num_buckets):
        q = (raw_counts[bucket] + 1) / (raw_counts.total() + num_buckets)
        log_ratios[bucket] = math.log(
            (target_counts[bucket] + num_buckets * q)
            / (target_counts.total() + num_buckets)
            / q
        )
    actual = sorted_tuples(evaluate_quality(docs, model), "doc_id", "log_ratio", "kept")
    for (doc_id, log_ratio, is_kept), text in zip(actual, texts, strict=True):
        doc_buckets = reference_buckets(text, num_buckets)
        assert log_ratio == pytest.approx(
            sum(map(log_ratios.get, doc_buckets)) / len(doc_buckets), abs=5e-4
        )
        assert is_kept == bool(doc_id % 5)


def test_fit_with_predicate_matches_fit_with_filtered_dataframe(spark):
    rows = [
        (n, (corpus.prose if n % 3 else corpus.spoiled)(n, 80), "web")
        for n in range(60)
    ]
    docs = corpus.documents(spark, [*rows, *corpus.EDGE_CASE_ROWS])
    docs = corpus.with_conflicting_columns(docs, "picked")
    predicate = F.col("doc_id") % 3 > 0
    model = LikelihoodRatio.fit(docs, predicate, buckets=512)
    assert any(model.ratios) and model == LikelihoodRatio.fit(
        docs, docs.filter(predicate), buckets=512
    )


def test_edge_case_rows_are_evaluated_and_empty_trusted_set_gives_neutral_model(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS), *METRIC_COLUMNS
    )
    result = evaluate_quality(docs, LikelihoodRatio.fit(docs, docs.limit(0))).toArrow()
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in corpus.EDGE_CASE_ROWS
    ]
    assert Counter(sorted_tuples(result, "doc_id", *METRIC_COLUMNS)) == Counter(
        expected
    )
    outcomes = set(sorted_tuples(result, "log_ratio", "base_failed", "kept"))
    assert outcomes == {(0, True, False), (0, False, True)}


def test_metrics_cover_entire_long_repetitive_text(spark):
    result = evaluate_quality(
        corpus.documents_from_texts(spark, ["over and over\n" * 100_000]), NEUTRAL_MODEL
    )
    assert sorted_tuples(result, *METRIC_COLUMNS) == [
        (300_000, 1_100_000, 0, 99_999, 300_000, True)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        sorted_tuples(
            evaluate_quality(empty_df, LikelihoodRatio.fit(empty_df, empty_df))
        )
        == []
    )
