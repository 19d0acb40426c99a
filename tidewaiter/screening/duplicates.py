"""Detect cargo that is declared more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.numbers import sum_columns
from tidewaiter.manifests.lines import deduplicate_lines
from tidewaiter.operators.joins import lookup
from tidewaiter.schemas import CELL_COLUMNS, LINE_KEY, MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint

# Carton IDs are reused, so the key must also include the waybill number.
CARTON_KEY = ["waybill_no", "carton_id"]


def redeclared_cartons(valid_df: DataFrame) -> DataFrame:
    """Find cartons that appear on multiple manifests, with the range of their declared values."""
    lines = valid_df.filter(F.col("waybill_no") != "")
    duplicate_keys = checkpoint(
        lines.groupBy(CARTON_KEY)
        .agg((F.min("manifest_id") < F.max("manifest_id")).alias("repeated"))
        .filter("repeated")
        .select(CARTON_KEY)
    )
    arrival_order = F.struct("received_at", "manifest_id")
    lines = checkpoint(
        deduplicate_lines(
            lookup(lines, duplicate_keys, CARTON_KEY, "left_semi")
        ).select(
            *CARTON_KEY,
            *MANIFEST_KEY,
            "vat_no",
            "declared_value",
            arrival_order.alias("arrival"),
        )
    )
    history = lines.groupBy(CARTON_KEY).agg(
        F.count_distinct("manifest_id").alias("manifests"),
        F.count_distinct("vat_no").alias("importers"),
        F.min("arrival").manifest_id.alias("first_manifest_id"),
        F.max("arrival").manifest_id.alias("last_manifest_id"),
    )
    value_ranges = (
        lines.groupBy(*CARTON_KEY, *MANIFEST_KEY)
        .agg(*sum_columns("declared_value"))
        .groupBy(CARTON_KEY)
        .agg(
            F.min("declared_value").alias("min_value"),
            F.max("declared_value").alias("max_value"),
        )
    )
    return history.join(value_ranges, CARTON_KEY)


def duplicate_manifests(lines: DataFrame) -> DataFrame:
    """Find manifests with the same raw lines as an earlier manifest, ignoring line order.

    Each manifest is fingerprinted by summing 180 bits of each line's SHA-256 hash. The sum is
    order-independent, counts repeated lines and supports partial aggregation, so a manifest's lines
    never need to be collected in one partition.
    """
    digest = F.sha2(F.to_json(F.array(*CELL_COLUMNS)), 256)
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 16, 31)
    ]
    fingerprint = F.struct(
        *(
            F.sum(chunk.cast("decimal(28,0)")).alias(f"sum_{i}")
            for i, chunk in enumerate(digest_chunks)
        )
    )
    manifests = checkpoint(
        deduplicate_lines(
            lines.select(*LINE_KEY, "received_at", digest.alias("digest"))
        )
        .groupBy(MANIFEST_KEY)
        .agg(
            fingerprint.alias("content"),
            F.count("*").alias("line_count"),
            F.min("received_at").alias("first_at"),
        )
    )
    content_key = ["content", "line_count"]
    groups = manifests.groupBy(content_key).agg(
        F.min_by("manifest_id", F.struct("first_at", "manifest_id")).alias(
            "original_manifest_id"
        ),
        F.count("*").alias("group_size"),
    )
    return (
        lookup(manifests, groups.filter(F.col("group_size") > 1), content_key, "inner")
        .filter(F.col("manifest_id") != F.col("original_manifest_id"))
        .select(*MANIFEST_KEY, "original_manifest_id", "line_count", "group_size")
    )
