import math

import numpy as np
import pytest

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.kdtree import KdTree, Splits
from tidewaiter.llm.neighbours import ProjectionIndex, chi_square_quantile

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def brute_force_neighbours(vectors, query, k=10):
    distances = np.linalg.norm(vectors - vectors[query], axis=1)
    return sorted(
        (d, neighbour) for neighbour, d in enumerate(distances) if neighbour != query
    )[:k]


@pytest.mark.parametrize(
    "probability, degrees, tabled",
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("count", [1, 3, 65, 3000])
def test_kdtree_yields_each_point_once_in_distance_order(count):
    points = np.random.default_rng(count).normal(size=(count, 3)).round(1)
    query = np.array([0.3, -1.0, 0.2])
    indexes, distances = map(np.concatenate, zip(*KdTree(points).nearest_first(query)))
    assert sorted(indexes) == list(range(count))
    assert distances == pytest.approx(np.sort(((points - query) ** 2).sum(axis=1)))


def test_prunes_only_leaves_with_no_points_in_radius():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    splits, leaves = Splits.fit(points[:256], 4)
    for query in points[:20]:
        in_radius = ((points - query) ** 2).sum(axis=1) <= 0.2
        visited = set(splits.leaves_near(query, 0.2))
        assert (
            set(splits.leaf_of(points[in_radius])) <= visited
            and len(visited) < len(leaves) / 2
        )


@pytest.mark.parametrize("spread_of_centres", [0, 10], ids=["uniform", "clustered"])
def test_recall_against_brute_force_over_many_cells(spark, spread_of_centres):
    rng = np.random.default_rng(1)
    centres = spread_of_centres * rng.normal(size=(30, 48))
    vectors = rng.normal(size=(3000, 48)) + centres[rng.integers(30, size=3000)]
    df = table(spark, vectors)
    index = ProjectionIndex.build(df, task_rows=400)
    result = sorted_tuples(index.search(df.filter("vec_id % 50 = 0")))
    queries = range(0, 3000, 50)
    assert [row[:2] for row in result] == [
        (q, rank) for q in queries for rank in range(1, 11)
    ]
    for query, _, neighbour, score in result:
        assert score == pytest.approx(
            math.dist(vectors[query], vectors[neighbour]), rel=1e-14
        )
    exact = {
        (query, neighbour)
        for query in queries
        for _, neighbour in brute_force_neighbours(vectors, query)
    }
    assert len(
        exact & {(query, neighbour) for query, _, neighbour, _ in result}
    ) >= 0.97 * len(exact)


def test_hot_vector_is_split_across_tasks_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    df = table(spark, vectors)
    result = ProjectionIndex.build(df, task_rows=50).search(
        df.filter("vec_id % 3 = 0"), 3
    )
    assert sorted_tuples(result) == [
        (query, rank, neighbour, 0.0)
        for query in range(0, 600, 3)
        for rank, (_, neighbour) in enumerate(
            brute_force_neighbours(vectors, query, 3), 1
        )
    ]


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        *[(2, [4.0, 4.0])] * 2,
        (2, [9.0, 9.0]),
        (3, [1.0, 2.0, 3.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows], SCHEMA
    )
    df = corpus.with_conflicting_columns(df)
    assert sorted_tuples(ProjectionIndex.build(df).search(df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    queries = table(spark, np.ones((2, 4)))
    assert sorted_tuples(ProjectionIndex.build(queries.limit(0)).search(queries)) == []
