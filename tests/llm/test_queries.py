"""Check the built-in queries against brute-force reference implementations on the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import (
    assert_results_equal,
    records,
    run_reference_sql,
    sorted_tuples,
)
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_personal_data import REFERENCE_RULES, seeds
from tests.llm.test_quality_rules import METRIC_COLUMNS, reference_metrics
from tests.llm.test_secret_scan import known_forms
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tidewaiter.llm import queries


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    return sorted_tuples(
        pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text", "source"
    )


@pytest.fixture(scope="module")
def held_out_labels(sample) -> dict[int, int]:
    labels = sorted_tuples(
        pq.read_table(f"{sample}/labels.parquet"), "doc_id", "quality"
    )
    return {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }


def test_shuffled_shards(spark, sample, rows):
    result = queries.shuffled_shards(spark, sample)
    assert_balanced_and_contiguous(sorted_tuples(result, "shard", "slot"), 8)
    assert sorted_tuples(result, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text, _ in rows
    ]


def test_nearest_neighbours(spark, sample):
    embeddings = sorted_tuples(
        pq.read_table(f"{sample}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in embeddings])
    query_ids = range(0, len(vectors), 100)
    exact = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in brute_force_neighbours(vectors, query_id)
    }
    actual = sorted_tuples(
        queries.nearest_neighbours(spark, sample), "query_id", "vec_id"
    )
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.9 * len(
        exact
    )


def test_quality_scores(spark, sample, rows, held_out_labels):
    predictions = sorted_tuples(
        queries.quality_scores(spark, sample), "doc_id", "held_out", "predicted"
    )
    correct = {
        (doc_id, True, label) for doc_id, label in held_out_labels.items()
    }.intersection(predictions)
    assert len(predictions) == len(rows) and len(correct) >= 0.97 * len(held_out_labels)


def test_source_mix(spark, sample, rows):
    assert_meets_targets(records(queries.source_mix(spark, sample)), rows)


def test_near_duplicate_groups(spark, sample, rows):
    result = queries.near_duplicate_groups(spark, sample).toArrow()
    assert sorted_tuples(result) == brute_force_groups(
        [text for _, text, _ in rows], 3, 85
    )
    assert_results_equal(result, run_reference_sql("near_duplicate_groups", sample))


def test_quality_verdicts(spark, sample, rows, held_out_labels):
    result = queries.quality_verdicts(spark, sample).toArrow()
    assert sorted_tuples(result, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in rows
    ]
    label_matches = [
        is_kept == held_out_labels[doc_id]
        for doc_id, base_failed, is_kept in sorted_tuples(
            result, "doc_id", "base_failed", "kept"
        )
        if doc_id in held_out_labels and not base_failed
    ]
    assert np.mean(label_matches) >= 0.95


@pytest.mark.parametrize(
    "query, search, kinds",
    [
        (queries.secret_findings, known_forms, ["assign", "access", "hex"]),
        (queries.personal_data_findings, seeds, list(REFERENCE_RULES)),
    ],
)
def test_findings(spark, sample, rows, query, search, kinds):
    actual = sorted_tuples(query(spark, sample))
    for (doc_id, *counts, digest, spans), (expected_id, text, _) in zip(
        actual, rows, strict=True
    ):
        expected = search(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (doc_id, digest) == (
            expected_id,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert counts == [sum(span[0] == kind for span in expected) for kind in kinds]
        assert [
            span for span in spans.split(",") if span.split(":")[0] in kinds
        ] == serialized_spans


def test_packed_sequences(spark, sample, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokens = [np.array([*tokenizer.encode(text).ids, 1], "<u4") for _, text, _ in rows]
    chunks = records(queries.packed_sequences(spark, sample))
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, tokens))
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    for chunk in chunks:
        ids = tokens[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(ids)


@pytest.mark.parametrize("query", [queries.archived_pages, queries.ranked_documents])
def test_query_matches_reference_sql(spark, sample, query):
    expected = run_reference_sql(query.__name__, sample)
    assert expected.num_rows > 0
    assert_results_equal(query(spark, sample), expected)
