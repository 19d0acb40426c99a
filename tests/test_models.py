"""Tests that evaluate the ML models on held-out manifest lines."""

import logging

import numpy as np
import pandas as pd
import pytest

from tests import build
from tests.compare import run_reference_sql, sorted_tuples
from tidewaiter.models import queries, segments

PREDICTORS = [
    queries.suggest_hs_heading,
    queries.predict_piece_weight,
    queries.predict_undervaluation,
]
LATER = build.at(days=100)


@pytest.fixture(scope="module")
def lines(sample) -> pd.DataFrame:
    rated = run_reference_sql("rated_lines", sample).to_pandas()
    return rated.assign(
        is_later=rated.received_at >= pd.Timestamp(queries.TRAIN_CUTOFF_DATE, tz="UTC")
    )


@pytest.fixture
def reported(caplog):
    """Return a function that retrieves the most recently logged evaluation metrics."""
    caplog.set_level(logging.INFO, "tidewaiter")
    return lambda: caplog.records[-1].args[-1]


def test_heading_classifier_meets_accuracy_threshold(spark, sample, lines, reported):
    scores = queries.suggest_hs_heading(spark, sample).toPandas()
    assert len(scores) == lines.is_later.sum()
    assert scores.disagrees.equals(scores.declared_heading != scores.suggested_heading)
    assert reported()["accuracy"] == pytest.approx(1 - scores.disagrees.mean())
    assert scores.disagrees.mean() <= 0.2
    assert scores.confidence.between(0, 1).all()
    assert (
        scores.confidence[scores.disagrees].mean()
        < scores.confidence[~scores.disagrees].mean()
    )


def test_piece_weight_model_halves_median_baseline_error(
    spark, sample, lines, reported
):
    lines = lines[(lines.quantity > 0) & (lines.gross_kg > 0)]
    baseline_kg = (lines.gross_kg.astype(float) / lines.quantity)[
        ~lines.is_later
    ].median()
    scores = queries.predict_piece_weight(spark, sample).toPandas()
    errors = np.log(scores.predicted_kg / scores.piece_kg).abs()
    assert len(scores) == lines.is_later.sum()
    assert errors.median() <= np.log(baseline_kg / scores.piece_kg).abs().median() / 2
    assert reported()["median_log_error"] == pytest.approx(errors.median(), rel=0.01)
    assert errors[scores.doubtful].min() > np.log(2.999)
    assert errors[~scores.doubtful].max() < np.log(3.001)


def test_undervaluation_model_meets_auc_threshold(spark, sample, lines, reported):
    scores = queries.predict_undervaluation(spark, sample).toPandas()
    assert len(scores) == lines.is_later.sum()
    assert scores.probability.between(0, 1).all()
    positives, negatives = (
        scores.probability[scores.undervalued == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert reported()["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_undervaluation_model_raises_if_not_converged(spark, odd, monkeypatch):
    monkeypatch.setattr(queries.undervaluation, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        queries.predict_undervaluation(spark, odd)


@pytest.mark.parametrize("predict", PREDICTORS)
def test_no_predictions_without_training_data(spark, tmp_path, predict):
    folder = build.folder(tmp_path, manifest_lines=[build.line(1, received_at=LATER)])
    assert predict(spark, folder).count() == 0


def test_predictions_for_unseen_goods_use_only_training_data(spark, tmp_path):
    unseen = {"received_at": LATER, "hs_code": "99", "gross_kg": "500", "vat_no": None}
    holdout = [
        build.line(2, name_en=None, name_zh=None, **unseen),
        *(
            build.line(n, name_en="Kite 😀", name_zh="风筝", **unseen)
            for n in range(3, 9)
        ),
    ]
    tariff = [build.tariff_row(1, "6109100010", "1"), build.tariff_row(2, "99", "1")]
    folder = build.folder(
        tmp_path, manifest_lines=[build.line(1), *holdout], tariff=tariff
    )
    headings, weights, risks = (predict(spark, folder) for predict in PREDICTORS)
    assert (
        sorted_tuples(headings, "suggested_heading", "disagrees")
        == [("6109", True)] * 7
    )
    assert sorted_tuples(weights, "predicted_kg", "doubtful") == [(0.5, True)] * 7
    assert sorted_tuples(risks, "undervalued", "probability") == [(True, 0.0)] * 7


def test_segments_are_compact_and_assign_importers_to_nearest_centroid(
    spark, sample, lines
):
    lines = lines[lines.vat_no != ""]
    profiles = pd.crosstab(lines.vat_no, lines.hs_code.str[:2], normalize="index")
    result = (
        queries.segment_importers(spark, sample)
        .toPandas()
        .set_index("vat_no")
        .sort_index()
    )
    assert result.index.equals(profiles.index) and result.segment.between(0, 11).all()
    assert (result.main_chapter == profiles.idxmax(axis=1)).all()
    centroids = profiles.groupby(result.segment).mean()
    assigned_dist = np.linalg.norm(
        profiles - centroids.loc[result.segment].to_numpy(), axis=1
    )
    min_dist = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result.distance.to_numpy() == pytest.approx(assigned_dist)
    assert (assigned_dist <= min_dist + 1e-12).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("importers", [0, 1, 3])
def test_identical_profiles_share_one_segment(spark, tmp_path, importers):
    rows = [build.line(n, vat_no=f"V{n}") for n in range(importers)]
    result = queries.segment_importers(
        spark, build.folder(tmp_path, manifest_lines=rows)
    )
    assert (
        sorted_tuples(result, "main_chapter", "segment", "distance")
        == [("61", 0, 0.0)] * importers
    )


def test_segmentation_raises_if_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    rows = [
        build.line(n, vat_no=f"V{n}", hs_code=f"{n}09100010") for n in range(10, 40)
    ]
    with pytest.raises(RuntimeError, match="still moving"):
        queries.segment_importers(spark, build.folder(tmp_path, manifest_lines=rows))
