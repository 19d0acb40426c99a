import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import verification
from tidewaiter.llm.candidates import rarest_shingles
from tidewaiter.llm.minhash import (
    UNIVERSE_SIZE,
    CirculantMinHash,
    overlaps,
    shingle_sets,
)
from tidewaiter.llm.near_duplicates import find_near_duplicates
from tidewaiter.sinks.scratch import checkpoint


def shingles(text: str | None, width: int) -> set[tuple]:
    words = corpus.words((text or "").encode().lower().decode())
    ngrams = {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }
    return ngrams or {tuple(words)} - {()}


def brute_force_groups(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(sets[n]), group_ids[n], group_ids[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@given(
    st.lists(
        st.none() | st.text("aAbÉé😀\x00 \t\n\x0b\x1c\xa0", max_size=40), min_size=1
    )
)
def test_hashed_shingle_overlaps_match_exact_intersections(texts):
    exact_sets = [shingles(text, 3) for text in texts]
    overlap_counts = overlaps(shingle_sets(pa.array(texts, pa.string()), 3))
    assert overlap_counts.tolist() == [
        [len(a & b) for b in exact_sets] for a in exact_sets
    ]


def test_signature_holds_minimum_for_each_circular_shift():
    minhash = CirculantMinHash(0.8, 6, 1e-6, seed=0)
    first, second = minhash.permutations
    members = np.append(np.arange(0, 3_000_000, 1000), np.argsort(first)[:3]).astype(
        np.uint64
    )
    positions = first[members % UNIVERSE_SIZE].astype(int)
    shifts = range(1, minhash.coordinates + 1)
    assert minhash.signature(members).tolist() == [
        second[positions - k].min() for k in shifts
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(0.8, 6, 1e-6, seed=0)
    assert (1 - 0.8**6) ** minhash.bands <= 1e-6 < (1 - 0.8**6) ** (minhash.bands - 1)
    pairs = np.random.default_rng(0).integers(2**63, size=(50, 200), dtype=np.uint64)
    agreement = [
        minhash.signature(union[:180]) == minhash.signature(union[20:])
        for union in pairs
    ]
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize(
    "block_shingles", [1 << 18, 1500], ids=["one block", "many blocks"]
)
def test_groups_match_brute_force(spark, block_shingles, monkeypatch):
    monkeypatch.setattr(verification, "LINKS_PER_TASK", block_shingles // 20)
    rng = random.Random(0)
    variants = [
        apply_random_edits(corpus.prose(0, 150), rng.randint(0, 8), rng)
        for _ in range(250)
    ]
    chain = [corpus.prose(1, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    with_footer = [
        f"{corpus.prose(n, n % 9)} {corpus.prose(2, 40)}" for n in range(10, 90)
    ]
    texts = [
        *variants,
        *chain,
        *with_footer,
        *(corpus.prose(n, 60) for n in range(100, 130)),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        corpus.documents_from_texts(spark, texts),
        shingle_words=3,
        similarity=0.85,
        block_shingles=block_shingles,
    )
    assert sorted_tuples(result.groups()) == brute_force_groups(texts, 3, 85)


def get_rarest_shingles(spark, texts: list[str]) -> list[set[int]]:
    nodes = corpus.documents_from_texts(spark, texts).withColumnRenamed(
        "doc_id", "node"
    )
    rows = records(rarest_shingles(nodes, 3, Fraction(85, 100)))
    by_node = {row["node"]: set(row["rarest"]) for row in rows}
    return [by_node.get(node, set()) for node in range(len(texts))]


def test_texts_at_or_above_similarity_threshold_share_a_rare_shingle(spark):
    spans = [range(start, stop) for start in range(5) for stop in range(start + 1, 45)]
    texts = [" ".join(map(str, span)) for span in spans]
    sets = [shingles(text, 3) for text in texts]
    rarest = get_rarest_shingles(spark, texts)
    margins = {
        (a, b): 100 * len(sets[a] & sets[b]) - 85 * len(sets[a] | sets[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    assert 0 in margins.values()
    assert all(
        rarest[a] & rarest[b] for (a, b), margin in margins.items() if margin >= 0
    )


def test_rarest_shingles_exclude_shared_boilerplate(spark):
    texts = [f"{corpus.prose(0, 30)} a{n} b{n} c{n} d{n} e{n} f{n}" for n in range(20)]
    assert not any(get_rarest_shingles(spark, texts))


def form_letter(number: int, own_words: int) -> str:
    return " ".join(
        [*map(str, range(90)), *(f"{number}-{n}" for n in range(own_words))]
    )


def test_template_shingles_are_kept_only_when_a_match_is_possible(spark):
    assert not any(get_rarest_shingles(spark, [form_letter(n, 10) for n in range(20)]))
    lengths = [5, 5, 10, 11, 13, 13]
    rarest = get_rarest_shingles(spark, list(map(form_letter, range(6), lengths)))
    assert list(map(bool, rarest)) == [
        100 * 88 >= 85 * (88 + 5 + length) for length in lengths
    ]


def test_shuffle_size_scales_linearly_for_templated_texts(spark, monkeypatch):
    original_links = verification.Verifier._links
    shuffle_counts = []

    def links_spy(verifier, tiles):
        shuffle_counts[-1] += tiles.selectExpr("explode(tiles)").count()
        return original_links(verifier, tiles)

    monkeypatch.setattr(verification.Verifier, "_links", links_spy)
    for count in (10_000, 20_000):
        shuffle_counts.append(0)
        docs = checkpoint(
            corpus.documents_from_texts(
                spark, [form_letter(n, 10) for n in range(count)]
            )
        )
        result = find_near_duplicates(docs, shingle_words=3, similarity=0.85)
        assert result.groups().filter("kept").count() == count
    assert (
        shuffle_counts[1] <= 2.5 * shuffle_counts[0] and shuffle_counts[1] <= 5 * 20_000
    )


def test_regrouping_oversized_candidate_group_preserves_matches(spark, monkeypatch):
    input_counts = []

    def rarest_shingles_spy(texts, *args):
        input_counts.append(texts.count())
        return rarest_shingles(texts, *args)

    monkeypatch.setattr(verification, "rarest_shingles", rarest_shingles_spy)
    rng = random.Random(0)
    texts = [
        f"{corpus.prose(0, 100)} {corpus.prose(n, 5 + n % 40)}" for n in range(1, 200)
    ]
    texts += [apply_random_edits(text, rng.randint(1, 4), rng) for text in texts[::3]]
    texts += [apply_random_edits(corpus.prose(500, 150), 3, rng) for _ in range(30)]
    result = find_near_duplicates(
        corpus.documents_from_texts(spark, texts),
        shingle_words=3,
        similarity=0.85,
        block_shingles=1500,
    )
    assert len(input_counts) == 1 and input_counts[0] > 200
    assert sorted_tuples(result.groups()) == brute_force_groups(texts, 3, 85)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_text("a", 22),
        make_text("a", 19),
        make_text("b", 22),
        make_text("b", 18),
    ]
    texts += ["Two words", "two\tWORDS\n", "two", "É", "é", "", "", None, None]
    result = find_near_duplicates(
        corpus.documents_from_texts(spark, texts), shingle_words=3, similarity=0.85
    )
    groups = sorted_tuples(result.groups())
    assert groups == brute_force_groups(texts, 3, 85)
    assert [n for n, _, _, is_kept in groups if not is_kept] == [1, 5]


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    *_, (_, longest_text, _) = corpus.EDGE_CASE_ROWS
    duplicates = [
        (8, f"{longest_text} and more", "web"),
        (9, "A text without an id", "web"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*corpus.EDGE_CASE_ROWS, *duplicates])
    )
    result = find_near_duplicates(docs)
    dropped_df = result.groups().filter("not kept")
    assert result.groups().count() == 12
    assert sorted_tuples(dropped_df, "doc_id", "component_id") == [
        (None, 9),
        (2**63 - 1, 8),
    ]
    deduplicated = result.survivors().toArrow()
    assert sorted_tuples(deduplicated, "doc_id") == [
        (n,) for n in (None, -5, 1, 2, 3, 4, 4, 8, 9)
    ]
    assert all(map(corpus.has_clashing_columns, records(deduplicated)))


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(corpus.documents(spark, []))
    assert sorted_tuples(result.groups()) == sorted_tuples(result.survivors()) == []
