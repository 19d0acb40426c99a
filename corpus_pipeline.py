"""Five-stage pipeline that turns raw documents into training sequences with `tidewaiter.llm`.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last preserve the input columns, including any extra ones. Every stage accepts an empty
DataFrame, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.llm.classifier import QualityClassifier
from tidewaiter.llm.mixing import cyclic_weights, mix_sources
from tidewaiter.llm.near_duplicates import find_near_duplicates
from tidewaiter.llm.packing import pack
from tidewaiter.llm.personal_data import find_personal_data
from tidewaiter.llm.queries import (
    EOS_TOKEN_ID,
    QUALITY_THRESHOLD,
    read,
    training_labels,
)
from tidewaiter.llm.secret_scan import secret_spans
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.sinks.scratch import checkpoint_and_clean_up

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table.

    Scores depend only on the text, and null text is treated as empty. If there are no labels, all
    rows are kept.
    """
    _set_default_arrow_batch_size(spark)
    classifier = QualityClassifier.fit(docs, training_labels(spark, sf_dir))
    return docs.filter(classifier.score(F.col("text")) >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id.

    Exact duplicate rows are kept once. Null and blank texts are not duplicates of each other.
    """
    _set_default_arrow_batch_size(spark)
    return find_near_duplicates(docs).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders, and recompute `n_chars` for redacted texts.

    No rows are dropped. Texts with no matches, including null and empty ones, are unchanged.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return find_personal_data(docs).redacted(length_column, also=secret_spans)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match cyclic source weights of 1, 2, 3.

    The total word count is roughly preserved. Copies keep their id, and a null source sorts last.
    """
    return mix_sources(docs, cyclic_weights(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences whose lengths are powers of two up to 2048.

    Every copy of a document is packed. A null or empty text produces only the EOS token.
    """
    _set_default_arrow_batch_size(spark)
    return pack(docs, end_id=EOS_TOKEN_ID).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage's output is checkpointed to the shared checkpoint directory, so losing an executor
    does not recompute earlier stages. A checkpoint is deleted once the next one is written. The
    session configuration is restored on exit.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return repartition_if_small(read(spark, sf_dir, "documents"))
        _, stage = STAGES[num_stages - 1]
        return checkpoint_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF, None)
    try:
        return run_stages(len(STAGES))
    finally:
        if original_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Spark defaults to 64 MB, which both the JVM and Python hold off-heap and are slow to release.
    Stage outputs are evaluated lazily, so `run` is responsible for unsetting the limit.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")
