"""Predefined model queries. Each reads a folder of input tables.

The predictive models are trained on lines received before `TRAIN_CUTOFF_DATE` and saved. The saved
model scores the remaining lines, and its evaluation metrics are published with the scores.
"""

import logging
from collections.abc import Callable
from datetime import date
from types import ModuleType

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.functions.dates import utc_day
from tidewaiter.manifests.queries import accepted_lines
from tidewaiter.models import (
    headings,
    piece_weights,
    price_effects,
    segments,
    undervaluation,
)
from tidewaiter.schemas import LINE_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Change, Store
from tidewaiter.sources.tables import load

TRAIN_CUTOFF_DATE = date(2022, 6, 1)

log = logging.getLogger(__name__)


def suggest_hs_heading(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new line's heading from its description and flag mismatched declarations."""
    lines = accepted_lines(spark, folder).select(
        *LINE_KEY, "received_at", "hs_code", *headings.TEXT_COLUMNS
    )
    return _backtest_table_model(headings, lines)


def predict_piece_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new line's piece weight and flag implausible quantities and weights."""
    lines = piece_weights.compute_piece_weights(accepted_lines(spark, folder))
    return _backtest_table_model(piece_weights, lines)


def predict_undervaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new line's undervaluation probability from its importer and product alone."""
    tariff = load(spark, folder, "tariff")
    train_df, test_df = _train_test_split(
        undervaluation.label_lines(accepted_lines(spark, folder), tariff)
    )
    with Store.scratch(spark, "model").change() as change:
        model = undervaluation.fit(train_df)
        if model is not None:
            change.notes["iterations"] = model.summary.totalIterations
            log.info(
                "the fit converged after %d iterations", change.notes["iterations"]
            )
            change.notes["model"] = change.folder("model")
            model.save(change.notes["model"])
            model = LogisticRegressionModel.load(change.notes["model"])
        return _publish_scores(
            change, undervaluation.score(model, test_df), undervaluation.quality
        )


def segment_importers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster importers by product mix and publish the segment centroids."""
    assignments = segments.assign_segments(
        segments.build_importer_profiles(accepted_lines(spark, folder))
    )
    stored = Store.scratch(spark, "model").publish(
        {"segments": segments.compute_segment_centroids(assignments)}
    )
    return segments.with_distance(assignments, stored.read("segments"))


def importer_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each importer's price level relative to other importers of the same goods."""
    return price_effects.importer_price_effects(accepted_lines(spark, folder))


def _train_test_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = checkpoint(lines)
    is_train = utc_day("received_at") < F.lit(TRAIN_CUTOFF_DATE)
    return lines.filter(is_train), lines.filter(~is_train)


def _backtest_table_model(model: ModuleType, lines: DataFrame) -> DataFrame:
    train_df, test_df = _train_test_split(lines)
    with Store.scratch(lines.sparkSession, "model").change() as change:
        change.replace({"model": model.fit(train_df)})
        return _publish_scores(
            change, model.score(change.read("model"), test_df), model.quality
        )


def _publish_scores(
    change: Change, scores: DataFrame, evaluate: Callable[[DataFrame], dict[str, float]]
) -> DataFrame:
    change.replace({"scores": scores})
    change.notes["quality"] = evaluate(change.read("scores"))
    log.info(
        "quality on lines since %s: %s", TRAIN_CUTOFF_DATE, change.notes["quality"]
    )
    return change.read("scores")
