"""All credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import spans
from tidewaiter.llm.secret_scan import CHARACTER_CLASSES, find_secrets

KEY = "q7Zp2Lx9Vb4Nk8Rw1Ty6Hs3Df5Gj0McU"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def known_forms(text: str) -> list[tuple]:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    findings = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(findings, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def scan_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_df = find_secrets(
        corpus.documents_from_texts(spark, texts), **options
    ).orderBy("doc_id")
    return [
        [tuple(span.values()) for span in row["spans"]] for row in records(spans_df)
    ]


def test_known_secret_formats_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFG",
        "😀",
    ]
    fragments += ["0123abcd", "deadbeef", "0", "\n", "é", "."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(400)]
    expected = list(map(known_forms, texts))
    assert {kind for doc_spans in expected for kind, *_ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_spans(spark, texts, classes=[]) == expected


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=["hex", "base32", "base64"]
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[:num_symbols], k=window_size + extra))
        for num_symbols in (1, 2, 9, 99)
        for extra in (0, 1, 7, 300)
    ]
    entropy_df = corpus.documents_from_texts(spark, texts).select(
        "text", characters.peak_entropy(F.col("text"))
    )
    for text, peak_entropy in sorted_tuples(entropy_df):
        windows = (
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        )
        assert peak_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_detects_nearly_all_random_keys_without_flagging_prose(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.printable[:62],
    ]
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in alphabets * 100]
    actual = scan_spans(spark, [f"😀 {key}." for key in keys] + [corpus.prose(0, 5000)])
    assert actual.pop() == []
    assert sum(("entropy", 2, 42) in doc_spans for doc_spans in actual) >= 294


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "X" * 400 + KEY + "X" * 400
    assert entropy(padded) < 1
    assert scan_spans(spark, [padded]) == [[("entropy", 0, 832)]]


def test_allowlist_suppresses_only_entropy_findings(spark):
    allowlisted_texts = [
        "3f2b8c1e-9a4d-4e7f-b605-d1c2a3e4f596",
        f"sha256-{KEY}",
        f"{KEY}EXAMPLE",
        "src/main/QuickBrownFoxJumpsOverLazyDog",
        string.ascii_letters,
    ]
    assert scan_spans(spark, allowlisted_texts) == [[]] * 5
    assert all(scan_spans(spark, allowlisted_texts, allowed=[]))
    assert scan_spans(spark, [f"token={KEY}"], allowed=[KEY]) == [[("assign", 0, 38)]]


def test_redaction_merges_overlapping_spans(spark):
    texts = [f'\ufeffé token = "{"0f" * 10}" and 😀 {KEY}\ufeff.', "nothing", None]
    spans_df = find_secrets(corpus.documents_from_texts(spark, texts))
    assert sorted_tuples(
        spans_df.select("doc_id", spans.redact(F.col("text"), F.col("spans")))
    ) == [
        (0, '\ufeffé [ASSIGN]" and 😀 [ENTROPY]\ufeff.'),
        (1, "nothing"),
        (2, None),
    ]


def test_long_texts_are_fully_scanned(spark):
    many_secrets = "é 0000000000000000" * 30_000
    long_secret = "ab" * 50_000 + " " * 100_000 + "token"
    assert scan_spans(spark, [many_secrets, long_secret]) == [
        known_forms(many_secrets),
        known_forms(long_secret),
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    result = find_secrets(corpus.with_conflicting_columns(docs, "spans")).toArrow()
    assert sorted_tuples(result, *docs.columns) == sorted_tuples(docs)
    assert all(
        corpus.has_clashing_columns(row) and row["spans"] == []
        for row in records(result)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_spans(spark, []) == []
