import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.compare import records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.mixing import cyclic_weights, mix_sources
from tidewaiter.llm.rows import with_random_keys

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, max_copies: int = 3) -> dict:
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if weight * scale > max_copies * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(allocation: list[dict], rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.words(text))
    assert len(allocation) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in allocation if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(0 <= row["taken"] <= 3 * row["size"] for row in source_rows)
        error = abs(sum(row["taken"] for row in source_rows) - target)
        assert error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    shares = {
        "B": 900,
        "a": 400,
        "b": 5,
        "z": 60,
        "é": 120,
        "😀": 200,
        "～": 100,
        None: 150,
    }
    sources = rng.choices(list(shares), list(shares.values()), k=2000)
    rows = [(n, "w " * rng.randint(0, 80), source) for n, source in enumerate(sources)]
    docs = corpus.documents(spark, rows)
    allocation = mix_sources(docs, cyclic_weights(docs)).allocation().toArrow()
    assert_meets_targets(records(allocation), rows)
    assert {copies for (copies,) in sorted_tuples(allocation, "copies")} == {0, 1, 2, 3}
    repartitioned = mix_sources(docs.repartition(7), cyclic_weights(docs))
    assert sorted_tuples(repartitioned.allocation()) == sorted_tuples(allocation)
    copy_counts = Counter(
        doc_id for (doc_id,) in sorted_tuples(repartitioned.documents(), "doc_id")
    )
    assert copy_counts == Counter(dict(sorted_tuples(allocation, "doc_id", "copies")))


def reference_pareto_copies(
    sizes: dict[int, int], uniforms: dict[int, float], target: float
) -> dict:
    """Return copies per document for a source: full epochs, plus one at the lowest Pareto ranks."""
    full_epochs, remainder = divmod(target, sum(sizes.values()))
    low, high = 0.0, 1.0
    for _ in range(80):
        scale = (low + high) / 2
        expected = sum(
            size * min(1, scale * math.sqrt(size)) for size in sizes.values()
        )
        low, high = (scale, high) if expected < remainder else (low, scale)

    def pareto_rank(doc_id: int) -> float:
        uniform = uniforms[doc_id]
        inclusion_prob = min(1, scale * math.sqrt(sizes[doc_id]))
        return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

    ranking = sorted(sizes, key=pareto_rank)
    errors = [
        abs(total - remainder)
        for total in accumulate(map(sizes.get, ranking), initial=0)
    ]
    sampled_ids = ranking[: errors.index(min(errors))]
    return {doc_id: full_epochs + (doc_id in sampled_ids) for doc_id in sizes}


def test_allocation_matches_reference_pareto_sampling(spark):
    rng = random.Random(1)
    sources = rng.choices("abcde", [50, 20, 14, 1, 15], k=1500)
    sizes = [rng.choice([1, 5, 30, 200]) + n % 7 for n in range(1500)]
    docs = corpus.documents(
        spark, [(n, "w " * sizes[n], sources[n]) for n in range(1500)]
    )
    draws = sorted_tuples(with_random_keys(docs, "mix 0").select("doc.doc_id", "draw"))
    uniforms = {doc_id: draw % 2**64 / 2**64 for doc_id, draw in draws}
    strata = {s: {n: sizes[n] for n in range(1500) if sources[n] == s} for s in "abcde"}
    targets = reference_targets(
        {s: sum(stratum.values()) for s, stratum in strata.items()}
    )
    expected = {}
    for source, stratum in strata.items():
        expected |= reference_pareto_copies(stratum, uniforms, targets[source])
    allocation = mix_sources(docs, cyclic_weights(docs)).allocation()
    assert set(expected.values()) == {0, 1, 2, 3}
    assert dict(sorted_tuples(allocation, "doc_id", "copies")) == expected


@pytest.mark.parametrize(
    "power, chances",
    [(0.0, [0.8, 0.8, 0.8]), (1.0, [1 / 17, 4 / 17, 1])],
    ids=["equal", "by size"],
)
def test_sampling_rates_match_inclusion_probabilities(spark, power, chances):
    docs = corpus.documents(
        spark, [(n, "w " * [1, 4, 15][n % 3], "web") for n in range(9000)]
    )
    weights = spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    allocation = mix_sources(docs, weights, share=0.8, length_power=power).allocation()
    sampling_rates = [
        rate for _, rate in sorted_tuples(allocation.groupBy("size").avg("copies"))
    ]
    assert sampling_rates == pytest.approx(chances, abs=0.025)


def test_drops_sources_with_zero_or_missing_weight_and_caps_others(spark):
    rows = [(1, "a b", "wanted"), (2, "w " * 50, "zero"), (3, "c", "other")]
    docs = corpus.documents(spark, rows)
    weights = spark.createDataFrame(
        [("wanted", 1.0), ("zero", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    allocation = mix_sources(docs, weights).allocation()
    assert sorted_tuples(allocation, "doc_id", "target", "taken") == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_mixes_edge_case_rows_and_samples_duplicates_individually(spark):
    rows = [*corpus.EDGE_CASE_ROWS, *[(9, "w " * 50, "copies")] * 3000]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    mixture = mix_sources(docs, cyclic_weights(docs))
    allocation = records(mixture.allocation())
    mixed = records(mixture.documents())
    assert_meets_targets(allocation, rows)
    assert len(mixed) == sum(row["copies"] for row in allocation)
    assert list(mixed[0]) == docs.columns and all(
        map(corpus.has_clashing_columns, mixed)
    )


@pytest.mark.parametrize("rows", [[], [(1, "", "web")]], ids=["no rows", "no words"])
def test_empty_corpus_has_zero_allocation(spark, rows):
    docs = corpus.documents(spark, rows)
    mixture = mix_sources(docs, cyclic_weights(docs))
    assert sorted_tuples(mixture.allocation(), "target", "taken") == [(0, 0)] * len(
        rows
    )
