"""Predict undervaluation from importer and product features, before prices are known."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import cn8, heading
from tidewaiter.functions.text import importer_key, extract_shop_host
from tidewaiter.manifests.lines import value_per_kg
from tidewaiter.schemas import LINE_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.table import is_undervalued, with_tariff

INPUT_COLUMNS = [
    "vat_no",
    "hs_code",
    "product_url",
    "dest_country",
    "incoterm",
    "regime",
]

# Number of hash buckets, regardless of input size. Full product URLs are not used as features:
# their cardinality grows with the data and would cause collisions with importers and codes.
NUM_HASH_FEATURES = 2**17

# Training stops when the relative loss improvement falls below this tolerance. The iteration
# limit is only a safeguard.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2_000

# L2 regularization strength, expressed as an equivalent number of lines.
PRIOR_LINES = 1.0


def label_lines(accepted: DataFrame, tariff: DataFrame) -> DataFrame:
    """Return each line's `INPUT_COLUMNS` and its `undervalued` label, which is null if unknown."""
    return with_tariff(
        accepted.withColumn("value_per_kg", value_per_kg()), tariff, "import_eur_kg"
    ).select(
        *LINE_KEY, "received_at", *INPUT_COLUMNS, is_undervalued().alias("undervalued")
    )


def fit(lines: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on hashed features to convergence. Return None without labels."""
    train_df = checkpoint(
        lines.dropna(subset=["undervalued"])
        .groupBy(*INPUT_COLUMNS, F.col("undervalued").cast("double").alias("label"))
        .count()
    )
    (line_count,) = train_df.agg(F.sum("count")).first()
    if not line_count:
        return None
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=PRIOR_LINES / line_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(_hash_features(train_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return model


def score(model: LogisticRegressionModel | None, lines: DataFrame) -> DataFrame:
    """Return each line's `probability` of being undervalued, or no rows if `model` is None."""
    if model is None:
        return lines.select(
            *LINE_KEY, "undervalued", F.lit(0.0).alias("probability")
        ).filter("false")
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    scored = model.transform(_hash_features(lines))
    return scored.select(*LINE_KEY, "undervalued", probability)


def quality(scores: DataFrame) -> dict[str, float]:
    """Return the area under the ROC curve for the labelled lines."""
    labelled = scores.select(
        "probability", F.col("undervalued").cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {"area_under_roc": evaluator.evaluate(labelled.dropna())}


def _hash_features(rows: DataFrame) -> DataFrame:
    importer = importer_key("vat_no")
    features = {
        "importer": [importer],
        "code": ["hs_code"],
        "cn8": [cn8("hs_code")],
        "importer and heading": [importer, heading("hs_code")],
        "shop": [extract_shop_host("product_url")],
        "terms": ["dest_country", "incoterm", "regime"],
    }
    tokens = F.array(
        *(F.concat_ws("|", F.lit(name), *cols) for name, cols in features.items())
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.transform(rows.withColumn("traits", tokens))
