import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import nbsvm
from tidewaiter.llm.classifier import QualityClassifier, features, is_held_out

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    (corpus.spoiled if n % 5 == 0 else corpus.prose)(n, 20 + n % 90) for n in range(400)
]
TRUE_LABELS = [(n, int(n % 5 != 0)) for n in range(400)]


def scores(classifier, docs):
    return sorted_tuples(docs.select("doc_id", classifier.score(F.col("text"))))


def test_log_count_ratios_match_hand_computed_values():
    doc_features = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = nbsvm.log_count_ratios(doc_features, np.array([True, True, False]), 4)
    pos_probs = np.array([3, 2, 1]) / 6
    neg_probs = np.array([1, 2, 2]) / 5
    assert ratios == pytest.approx([*np.log(pos_probs / neg_probs), 0])


def test_coordinate_descent_reaches_grid_search_minimum():
    rng = np.random.default_rng(0)
    signs = np.where(rng.random(60) < 0.7, 1, -1)
    samples = rng.normal(size=(60, 2)) + 0.6 * signs[:, None]

    def objective(weights, bias):
        losses = np.maximum(
            1 - signs * (weights @ samples.T + np.expand_dims(bias, -1)), 0
        )
        return (
            (weights**2).sum(-1) + (bias / nbsvm.INTERCEPT) ** 2
        ) / 2 + losses.sum(-1)

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    solution = nbsvm.dual_coordinate_descent(
        [np.arange(2)] * 60, samples, signs, 2, cost=1.0
    )
    assert objective(*solution) <= 1.005 * objective(grid[:, :2], grid[:, 2]).min()


def test_coordinate_descent_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(nbsvm, "MAX_SWEEPS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        nbsvm.dual_coordinate_descent(
            [np.arange(2)] * 2, np.eye(2), np.array([1, -1]), 2, 1.0
        )


def reference_margins(
    indicators: np.ndarray, labels: np.ndarray, train_idx: np.ndarray
) -> np.ndarray:
    """Fit an NBSVM on `train_idx` by projected gradient ascent and return margins for all rows."""
    active = indicators[:, indicators[train_idx].any(axis=0)]
    p, q = (
        active[train_idx[labels[train_idx] == label]].sum(axis=0) + 1
        for label in (True, False)
    )
    scaled = active * np.log(p / p.sum() / (q / q.sum()))
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    signs = np.where(labels[train_idx], 1, -1)
    kernel = (scaled @ scaled[train_idx].T + nbsvm.INTERCEPT**2) * signs
    hessian = kernel[train_idx] * signs[:, None]
    duals = np.zeros(len(train_idx))
    step = 1 / np.linalg.eigvalsh(hessian)[-1]
    for _ in range(20_000):
        duals = np.clip(duals + step * (1 - hessian @ duals), 0, 1)
    return kernel @ duals


def test_scores_match_dense_nbsvm_reference(spark):
    docs = corpus.documents_from_texts(spark, TEXTS[:200])
    doc_features = features(pa.array(TEXTS[:200]))
    # Add label noise so that the scores span the full range.
    is_positive = np.array(
        [bool(label) != (n % 7 == 3) for n, label in TRUE_LABELS[:120]]
    )
    feature_ids = np.unique(np.concatenate(doc_features))
    indicators = np.array([np.isin(feature_ids, indices) for indices in doc_features])
    hashed_ids = sorted_tuples(
        docs.filter("doc_id < 120").select(F.xxhash64("doc_id"), "doc_id")
    )
    train_idx = np.array(sorted((n for _, n in hashed_ids), key=is_positive.item))
    cv_margins = np.zeros(120)
    for fold in (train_idx[start :: nbsvm.FOLDS] for start in range(nbsvm.FOLDS)):
        cv_margins[fold] = reference_margins(
            indicators, is_positive, np.setdiff1d(train_idx, fold)
        )[fold]
    slope, offset = nbsvm.platt_scaling(cv_margins, is_positive)
    expected = 1 / (
        1
        + np.exp(
            -slope * reference_margins(indicators, is_positive, train_idx) - offset
        )
    )

    labels = spark.createDataFrame(enumerate(map(int, is_positive)), LABELS_SCHEMA)
    actual = [score for _, score in scores(QualityClassifier.fit(docs, labels), docs)]
    assert np.ptp(expected) > 0.5 and actual == pytest.approx(expected, abs=0.01)


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(2 * margins + 1)))
    assert nbsvm.platt_scaling(margins, labels) == pytest.approx((2, 1), abs=0.1)


def test_features_are_independent_of_batching():
    texts = ["one two two", None, "two", "", "two three"]
    unbatched = [features(pa.array([text], pa.string()))[0].tolist() for text in texts]
    assert [indices.tolist() for indices in features(pa.array(texts))] == unbatched


def test_classifies_held_out_texts_accurately(spark):
    docs = corpus.documents_from_texts(spark, TEXTS)
    classifier = QualityClassifier.fit(
        docs, spark.createDataFrame(TRUE_LABELS[:200], LABELS_SCHEMA)
    )
    predictions = [(n, int(score >= 0.5)) for n, score in scores(classifier, docs)]
    assert len(set(predictions[200:]) & set(TRUE_LABELS)) >= 196


def test_holdout_split_uses_crc32_of_id(spark):
    ids = spark.range(-20, 20).select("id", is_held_out(F.col("id")))
    assert sorted_tuples(ids) == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in range(-20, 20)
    ]


@pytest.mark.parametrize(
    "bound, examples", [({"max_examples": 8}, 8), ({"max_features": 19}, 3)]
)
def test_training_sample_respects_size_limits(spark, bound, examples):
    docs = corpus.documents_from_texts(spark, ["word"] * 50)
    labels = spark.createDataFrame([(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert len(features(pa.array(["word"]))[0]) == 5
    (_, score), *_ = scores(QualityClassifier.fit(docs, labels, **bound), docs)
    assert score == pytest.approx((examples + 1) / (examples + 2))


def test_ignores_invalid_labels_and_scores_all_edge_case_rows(spark):
    docs = corpus.documents(
        spark, [*enumerate(TEXTS[:100], 100), *corpus.EDGE_CASE_ROWS]
    )
    clean_labels = [(n + 100, label) for n, label in TRUE_LABELS[:100]]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:9],
        (None, 0),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (999, 0),
    ]
    labels = corpus.with_conflicting_columns(
        spark.createDataFrame(dirty_labels, "doc_id long, label int")
    )
    labels = labels.withColumn("quality", F.col("label")).withColumn(
        "text", F.lit("unused")
    )
    actual = scores(
        QualityClassifier.fit(corpus.with_conflicting_columns(docs), labels), docs
    )
    assert actual == scores(
        QualityClassifier.fit(docs, spark.createDataFrame(clean_labels, LABELS_SCHEMA)),
        docs,
    )
    assert len(actual) == 110 and all(0 <= score <= 1 for _, score in actual)
    by_id = dict(actual)
    assert by_id[1] == by_id[2] == by_id[3] and by_id[2**63 - 1] > 0.5


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = corpus.documents(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert scores(classifier, empty_df) == []
    assert scores(classifier, corpus.documents_from_texts(spark, ["anything"])) == [
        (0, 0.5)
    ]
