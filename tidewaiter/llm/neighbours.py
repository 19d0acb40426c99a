"""Approximate nearest neighbour search using random projections (Sun et al., "SRS", 2014).

Under m Gaussian projections, a squared distance is scaled by a chi-square variable with m degrees
of freedom. A search therefore traverses a kd-tree of the projected points in order of distance and
computes each candidate's exact distance. It stops early once a point closer than the current k-th
nearest is unlikely to have such a large projected distance.

The top levels of the tree are fitted on a bounded sample and partition the table into *cells*.
Each cell's subtree is built by the tasks that search it. A query probes its own cell first, then
only the cells that the same stopping test cannot prune. Queries are shuffled, never broadcast.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.llm.kdtree import KdTree, Splits, squared_norms
from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint

TILE_KEYS = ["dimensions", "cell", "part", "block"]
MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Projections of equal vectors can differ by rounding error. Relative to a point's squared norm.
ROUNDING_TOLERANCE = 1e-24
MIN_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class Projection:
    """Gaussian (2-stable) random projections for vectors of any dimension."""

    count: int
    seed: int

    def apply(self, embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        points = np.empty((len(lengths), self.count))
        for length in np.unique(lengths):
            matrix = np.random.RandomState(self.seed).standard_normal(
                (length, self.count)
            )
            points[lengths == length] = (
                _to_matrix(embeddings.filter(lengths == length)) @ matrix
            )
        return pa.array(list(points), pa.list_(pa.float64()))


@dataclass(frozen=True)
class ProjectionIndex:
    """A Euclidean nearest neighbour index over rows of `vec_id` and `embedding`.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null, NaN or
    infinity, are dropped from both the index and the queries. Rows are deduplicated by id, keeping
    the vector that sorts first. Only vectors of the same dimension are compared. Other columns are
    ignored.
    """

    points: DataFrame
    projection: Projection
    top: Splits
    task_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        projections: int = 24,
        task_rows: int = 16_384,
        sample_rows: int = 65_536,
        seed: int = 0,
    ) -> Self:
        """Build the index, collecting at most `sample_rows` projected points to fit the cells.

        A task holds up to roughly `task_rows` points and as many queries. Oversized cells, such as
        those caused by a very frequent vector, are split across tasks.
        """
        projection = Projection(projections, seed)
        points = _project_vectors(vectors, projection)
        sample_df = points.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(sample_rows)
        sample = _to_matrix(sample_df.select("point").toArrow()["point"]).reshape(
            -1, projections
        )
        samples_per_cell = task_rows / 2 * len(sample) / max(points.count(), 1)
        splits, _ = Splits.fit(sample, max(samples_per_cell, MIN_SAMPLES_PER_CELL))
        return cls(_with_cells(points, splits), projection, splits, task_rows)

    def search(
        self, queries: DataFrame, k: int = 10, *, confidence: float = 0.95
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact distance in double
        precision. Ties are broken by the smaller id. Each true neighbour is found with probability
        at least `confidence`. A query with fewer than `k` candidates returns all of them, and one
        with no candidates returns no rows.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive and confidence must lie in (0, 1)")
        stop_test = StoppingTest(
            k, chi_square_quantile(confidence, self.projection.count)
        )
        query_points = _with_cells(_project_vectors(queries, self.projection), self.top)
        initial_matches = self._probe(
            query_points.withColumn("bound", F.lit(math.inf)), stop_test
        )
        initial_matches = checkpoint(_rank_top_k(initial_matches, k))

        bounds = initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id vec_id", "score bound"
        )
        bounded = query_points.join(bounds, "vec_id", "left").fillna(
            math.inf, ["bound"]
        )
        extra_matches = self._probe(
            _expand_to_candidate_cells(bounded, self.top, stop_test), stop_test
        )
        return _rank_top_k(initial_matches.drop("rank").unionByName(extra_matches), k)

    def _probe(self, probes: DataFrame, stop_test: "StoppingTest") -> DataFrame:
        """Search each probed cell in tiles that pair a `part` of its points with a query `block`."""
        cell_keys = TILE_KEYS[:2]

        def count_chunks(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy(*cell_keys).agg(
                F.ceil(F.count("*") / self.task_rows).alias(name)
            )

        layout = checkpoint(
            count_chunks(self.points, "part").join(
                count_chunks(probes, "block"), cell_keys
            )
        )

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            return (
                lookup(df, layout, cell_keys, "inner")
                .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), F.col(salt_col)))
                .withColumn(
                    replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
                )
            )

        points = assign_tiles(self.points, "part", "block")
        queries = assign_tiles(probes, "block", "part")
        tiles = queries.unionByName(points, allowMissingColumns=True).groupBy(
            *TILE_KEYS
        )
        return tiles.applyInArrow(
            lambda tile: stop_test.search_tile(tile), MATCH_SCHEMA
        )


@dataclass(frozen=True)
class StoppingTest:
    """Early stopping criterion for the search.

    Stops once the squared projected distance exceeds `quantile` times the squared k-th best distance.
    """

    k: int
    quantile: float

    def reach(self, point: np.ndarray, kth_distance: float) -> float:
        return self.quantile * kth_distance**2 + ROUNDING_TOLERANCE * (point @ point)

    def search_tile(self, tile: pa.Table) -> pa.Table:
        """Find each query's nearest points within a tile. Query rows have a non-null `bound`."""
        is_query = tile["bound"].is_valid()
        points = tile.filter(pc.invert(is_query)).sort_by("vec_id")
        queries = tile.filter(is_query)
        ids = points["vec_id"].to_numpy()
        vectors = _to_matrix(points["embedding"])
        tree = KdTree(_to_matrix(points["point"]))

        def find_nearest(
            query_id: int, vector: np.ndarray, point: np.ndarray, bound: float
        ) -> tuple:
            best_ids, scores = ids[:0], np.empty(0)
            for batch, projected_sq_dists in tree.nearest_first(point):
                in_range = batch[projected_sq_dists <= self.reach(point, bound)]
                if not len(in_range):
                    break
                candidates = in_range[ids[in_range] != query_id]
                best_ids = np.append(best_ids, ids[candidates])
                scores = np.append(
                    scores, np.sqrt(squared_norms(vectors[candidates] - vector))
                )
                in_bound = np.flatnonzero(scores <= bound)
                top_k = in_bound[
                    np.lexsort([best_ids[in_bound], scores[in_bound]])[: self.k]
                ]
                best_ids, scores = best_ids[top_k], scores[top_k]
                bound = scores[-1] if len(scores) == self.k else bound
            return np.full(len(best_ids), query_id), best_ids, scores

        matches = map(
            find_nearest,
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["embedding"]),
            _to_matrix(queries["point"]),
            queries["bound"].to_numpy(),
        )
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma function's power series."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _project_vectors(vectors: DataFrame, projection: Projection) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and add `dimensions` and the projected `point`."""

    def project(embeddings: pa.Array) -> pa.Array:
        return projection.apply(embeddings)

    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    point = F.arrow_udf(project, "array<double>")("embedding")
    return checkpoint(
        vectors.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumns({"dimensions": F.size("embedding"), "point": point})
    )


def _with_cells(points: DataFrame, splits: Splits) -> DataFrame:
    def assign_cells(projected: pa.Array) -> pa.Array:
        return pa.array(splits.leaf_of(_to_matrix(projected)))

    return points.withColumn("cell", F.arrow_udf(assign_cells, "long")("point"))


def _expand_to_candidate_cells(
    queries: DataFrame, splits: Splits, stop_test: StoppingTest
) -> DataFrame:
    """Replicate each query to the cells, other than its own, that may hold a point within `bound`."""

    def find_cells(points: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(_to_matrix(points), bounds.to_numpy())
        cells = [
            splits.leaves_near(point, stop_test.reach(point, bound))
            for point, bound in pairs
        ]
        return pa.array(cells, pa.list_(pa.int64()))

    cells = F.array_remove(
        F.arrow_udf(find_cells, "array<long>")("point", "bound"), F.col("cell")
    )
    return checkpoint(queries.withColumn("cell", cells)).withColumn(
        "cell", F.explode("cell")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists), np.float64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))
