"""Estimate each importer's price level relative to other importers of the same goods.

The log price per importer and HS code is modelled as an importer effect plus a code effect, fitted
by least squares with a ridge penalty on the importer effects. Eliminating the code effects leaves
one linear equation per importer. The conjugate gradient method solves this system, joining to the
observations on each iteration. The variant used (Chronopoulos and Gear, 1989) needs only one
checkpoint per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.numbers import safe_divide
from tidewaiter.operators.joins import lookup
from tidewaiter.screening.importers import IMPORTER_KEY
from tidewaiter.screening.prices import get_importer_purchases
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.table import HS_CODE_KEY

RIDGE_PENALTY = 5.0

# Maximum absolute error in any effect, which is roughly the relative error of its price factor.
TOLERANCE = 0.005

MAX_ITERATIONS = 500


def importer_price_effects(
    accepted: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each importer's `price_factor`, controlling for product mix.

    A factor below 1 means lower prices than other importers.
    """
    observations = checkpoint(
        get_importer_purchases(accepted)
        .groupBy(*IMPORTER_KEY, *HS_CODE_KEY)
        .agg(F.log(safe_divide(F.sum("declared_value"), F.sum("gross_kg"))).alias("x"))
    )
    state = checkpoint(
        _join_code_means(observations)
        .groupBy(IMPORTER_KEY)
        .agg(
            F.count("*").alias("codes"),
            (F.sum(1 - 1 / F.col("buyers")) + RIDGE_PENALTY).alias("diagonal"),
            F.sum(F.col("x") - F.col("code_mean")).alias("residual"),
        )
    ).withColumns(dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0)))
    pairs = observations.drop("x")
    residual = F.col("residual")
    preconditioned = F.col("x")
    prev_norm = prev_step = None
    for _ in range(MAX_ITERATIONS):
        state = checkpoint(
            _with_matvec_product(
                state.withColumn("x", residual / F.col("diagonal")), pairs
            )
        )
        max_residual, norm, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned),
            F.sum(F.col("image") * preconditioned),
        ).first()
        # The system is diagonally dominant by a margin of RIDGE_PENALTY, which bounds the error.
        if max_residual is None or max_residual / RIDGE_PENALTY <= tolerance:
            return state.select(
                *IMPORTER_KEY, "codes", F.exp("effect").alias("price_factor")
            )
        beta = norm / prev_norm if prev_norm else 0.0
        step = norm / (curvature - (beta * norm / prev_step if prev_step else 0.0))
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * direction_matvec,
            }
        )
        prev_norm, prev_step = norm, step
    raise ArithmeticError(f"price effects did not settle in {MAX_ITERATIONS} steps")


def _compute_code_means(observations: DataFrame) -> DataFrame:
    return observations.groupBy(HS_CODE_KEY).agg(
        F.avg("x").alias("code_mean"), F.count("*").alias("buyers")
    )


def _join_code_means(observations: DataFrame) -> DataFrame:
    return lookup(observations, _compute_code_means(observations), HS_CODE_KEY, "inner")


def _with_matvec_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `image`, the product of the system matrix and the per-importer vector `x`."""
    means = _compute_code_means(
        lookup(pairs, state.select(*IMPORTER_KEY, "x"), IMPORTER_KEY, "inner")
    )
    pairs_with_means = lookup(pairs, means, HS_CODE_KEY, "inner")
    code_mean_sums = pairs_with_means.groupBy(IMPORTER_KEY).agg(
        F.sum("code_mean").alias("pull")
    )
    matvec = (F.col("codes") + RIDGE_PENALTY) * F.col("x") - F.col("pull")
    return (
        state.join(code_mean_sums, IMPORTER_KEY)
        .withColumn("image", matvec)
        .drop("pull")
    )
