"""Predict a product's weight per piece.

The prediction is the median weight of the most specific peer group with enough historical lines.
It starts from lines with the same code and name, then falls back to broader groups. Medians are
robust to the data errors that the model is meant to detect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import heading, subheading
from tidewaiter.functions.numbers import safe_divide, sum_columns
from tidewaiter.functions.text import plain_name
from tidewaiter.operators.joins import lookup
from tidewaiter.schemas import LINE_KEY

INPUT_COLUMNS = ["hs_code", "name_en", "name_zh", "material"]

MIN_PEER_GROUP_LINES = 3

# Flag piece weights that are above or below the prediction by more than this factor.
OUTLIER_FACTOR = 3

_PEER_GROUP_KEY = ["width", "circle"]


def compute_piece_weights(accepted: DataFrame) -> DataFrame:
    """Compute `piece_kg` for lines with a positive quantity and weight."""
    quantity = F.col("quantity")
    weight = F.col("gross_kg")
    return accepted.filter((quantity > 0) & (weight > 0)).select(
        *LINE_KEY,
        "received_at",
        *INPUT_COLUMNS,
        safe_divide(weight, quantity).alias("piece_kg")
    )


def fit(lines: DataFrame) -> DataFrame:
    """Fit the model, returning the `median_kg` of each peer group with enough lines."""
    # Binning in 0.7% steps leaves about 7,000 possible values, which bounds each median's state.
    log_weight_bin = F.round(F.log2("piece_kg"), 2)
    return (
        lines.groupBy(INPUT_COLUMNS)
        .agg(F.median(log_weight_bin).alias("log_kg"), F.count("*").alias("lines"))
        .select(
            F.posexplode(_peer_group_keys()).alias(*_PEER_GROUP_KEY), "log_kg", "lines"
        )
        .groupBy(_PEER_GROUP_KEY)
        .agg(
            (2 ** F.percentile("log_kg", 0.5, F.col("lines"))).alias("median_kg"),
            *sum_columns("lines")
        )
        .filter((F.col("lines") >= MIN_PEER_GROUP_LINES) | (F.size("circle") == 0))
    )


def score(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's actual and predicted piece weight. Each distinct input is scored once."""
    peer_groups = (
        lines.select(INPUT_COLUMNS)
        .distinct()
        .select("*", F.posexplode(_peer_group_keys()).alias(*_PEER_GROUP_KEY))
    )
    predictions = (
        lookup(peer_groups, model, _PEER_GROUP_KEY, "inner")
        .groupBy(INPUT_COLUMNS)
        .agg(F.min_by("median_kg", "width").alias("predicted_kg"))
    )
    actual = F.col("piece_kg")
    predicted = F.col("predicted_kg")
    is_outlier = (actual > predicted * OUTLIER_FACTOR) | (
        actual < predicted / OUTLIER_FACTOR
    )
    return lookup(lines, predictions, INPUT_COLUMNS, "inner").select(
        *LINE_KEY, actual, predicted, is_outlier.alias("doubtful")
    )


def quality(scores: DataFrame) -> dict[str, float]:
    """Return the approximate median absolute log ratio of predicted to actual weight."""
    error = F.abs(F.log(F.col("predicted_kg") / F.col("piece_kg")))
    return (
        scores.agg(F.percentile_approx(error, 0.5).alias("median_log_error"))
        .first()
        .asDict()
    )


def _peer_group_keys() -> Column:
    """Return a line's peer group keys, ordered from the most specific to the global fallback."""
    grouping_sets = [
        ["hs_code", "name_zh"],
        ["hs_code"],
        [heading("hs_code"), "name_zh"],
        [subheading("hs_code")],
        [heading("hs_code"), plain_name("material")],
        ["name_zh", plain_name("name_en")],
        [heading("hs_code")],
        ["name_zh"],
        [],
    ]
    return F.array(*(F.array(*group_cols) for group_cols in grouping_sets))
