"""Predefined queries for the corpus operators. Each takes a SparkSession and a folder of tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.llm import spans
from tidewaiter.llm.classifier import QualityClassifier, is_held_out
from tidewaiter.llm.columns import or_empty
from tidewaiter.llm.lexical_search import rank_documents
from tidewaiter.llm.mixing import cyclic_weights, mix_sources
from tidewaiter.llm.near_duplicates import find_near_duplicates
from tidewaiter.llm.neighbours import ProjectionIndex
from tidewaiter.llm.packing import bucket_by_length, decompose
from tidewaiter.llm.personal_data import SEED_RULES, find_personal_data
from tidewaiter.llm.quality_rules import LikelihoodRatio, evaluate_quality
from tidewaiter.llm.rows import flagged
from tidewaiter.llm.secret_scan import KNOWN_SECRET_RULES, find_secrets
from tidewaiter.llm.sharding import record_size, shuffle_into_shards, write_shards
from tidewaiter.llm.warc import read_warc, write_warc
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.sinks.folders import Folder
from tidewaiter.sinks.scratch import new_scratch_path
from tidewaiter.sources.tables import table_path

# Minimum classifier score for a document to count as high quality.
QUALITY_THRESHOLD = 0.3
# The token that ends each packed document.
EOS_TOKEN_ID = 1
# Placeholder capture timestamp, since the pages table has none.
CAPTURED_AT = datetime(2022, 7, 15, tzinfo=UTC)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels, excluding the 20% held out for testing."""
    return read(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write eight shuffled shards of equal row counts, then read back and list their documents."""
    sharded = shuffle_into_shards(read(spark, folder, "documents"), 8)
    path = new_scratch_path(spark, "shards")
    write_shards(sharded, path)
    Folder(spark, path).remove_at_exit()
    written = spark.read.schema(sharded.schema).parquet(path)
    return written.select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read(spark, folder, "embeddings")
    return ProjectionIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), 10
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read(spark, folder, "documents")
    classifier = QualityClassifier.fit(docs, training_labels(spark, folder))
    scored = repartition_if_small(docs).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        classifier.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mix with cyclic source weights of 1, 2, 3."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, cyclic_weights(docs)).allocation()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by linking texts that share 85% of their three-word shingles."""
    return find_near_duplicates(
        _texts(spark, folder), shingle_words=3, similarity=0.85
    ).groups()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and filter flags, using texts labelled as good as the trusted set."""
    docs = _texts(spark, folder)
    positive_labels = training_labels(spark, folder).filter("quality = 1")
    model = LikelihoodRatio.fit(
        flagged(docs, "doc_id", positive_labels, "trusted"), F.col("trusted")
    )
    return evaluate_quality(docs, model)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the credentials found in each document."""
    return _summarize_spans(find_secrets(_texts(spark, folder)), KNOWN_SECRET_RULES)


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the personal data (PII) found in each document."""
    return _summarize_spans(
        find_personal_data(_texts(spark, folder)).with_spans(), SEED_RULES
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return training sequences of up to 2048 tokens, with a checksum in place of the token ids."""
    chunks = decompose(_texts(spark, folder), end_id=EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    digests = chunks.select("doc_id", "draw", "start", "length", checksum, "doc_tokens")
    return bucket_by_length(digests)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and list them."""
    path = new_scratch_path(spark, "warc")
    archives = write_warc(
        repartition_if_small(read(spark, folder, "pages")), path, CAPTURED_AT
    )
    Folder(spark, path).remove_at_exit()
    pages = read_warc(archives).pages(
        payload_bytes=F.length("payload").cast("long"), payload_digest=F.sha1("payload")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to check for contamination."""
    return rank_documents(_texts(spark, folder), read(spark, folder, "benchmark"), 50)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read(spark, folder, "documents")).select(
        "doc_id", "text"
    )


def _summarize_spans(findings: DataFrame, rules: Sequence[spans.Rule]) -> DataFrame:
    """Return a span count per given rule, a digest of those spans, and a list of all spans."""
    all_spans = F.col("spans")
    kinds = [rule.kind for rule in rules]
    return findings.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.filter_by_kind(all_spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(all_spans).alias("spans"),
    )
