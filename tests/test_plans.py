"""Physical plan checks that ensure the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests import build
from tests.compare import get_query_plan, sorted_tuples
from tidewaiter.catalogue import all_queries
from tidewaiter.clearance.consignments import house_bills
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.operators import skew
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.skew import HOT_ROWS_SETTING
from tidewaiter.plans.audit import run_audit
from tidewaiter.sources.tables import load, load_all
from tidewaiter.tariff.enrichment import Lookups

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "prepare_lines",
        "invoice_lines",
        "packing_list",
        "hs_summary",
        "consignment_totals",
        "manifest_totals",
        "invoice_pages",
        "audit_items",
        "consignment_field_conflicts",
        "inspection_sample",
    ],
)
def test_unskewed_manifests_use_one_scan_and_one_shuffle(spark, sample, name):
    plan = get_query_plan(QUERIES[name](spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan


def test_house_bills_use_one_scan_and_one_shuffle(spark, sample):
    cargo = Cargo(load(spark, sample, "manifest_lines"))
    plan = get_query_plan(house_bills(cargo.prepared_with_parties, cargo.giants))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_scan_prunes_unused_columns(spark, sample):
    plan = get_query_plan(QUERIES["approx_price_quantiles"](spark, sample))
    columns = re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    assert (
        columns
        == "manifest_id line_no carton_id unit_price quantity gross_kg hs_code".split()
    )


@pytest.mark.parametrize(
    "name, limit", [("accepted_lines", 1), ("top_undervalued_waybills", 20)]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, name, limit):
    assert f"row_number(), {limit}, Partial" in get_query_plan(
        QUERIES[name](spark, sample)
    )


def test_pages_are_parsed_once(spark, sample):
    assert (
        get_query_plan(QUERIES["tariff_drift"](spark, sample)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("payload", ["html", "body"])
def test_archive_scan_is_filtered_by_broadcast_semi_join(spark, sample, payload):
    inputs = load_all(spark, sample, "manifest_lines", "tariff")
    plan = get_query_plan(Lookups.load(spark, sample).resolve(*inputs, build.AS_OF))
    nodes = [line.lstrip(" :+-") for line in plan.splitlines()]
    nodes = [node for node in nodes if not node.startswith(("Project", "Filter"))]
    (scan_index,) = (
        n for n, node in enumerate(nodes) if re.match(rf"FileScan.*,{payload}#", node)
    )
    assert re.match(r"BroadcastHashJoin \[\w+_id#.*LeftSemi", nodes[scan_index - 1])


def test_lines_are_never_windowed_by_hs_code(spark, sample):
    windows = re.findall(
        r"Window.*", get_query_plan(QUERIES["duty_at_receipt"](spark, sample))
    )
    assert not any("hs_code" in window for window in windows)


@pytest.mark.parametrize(
    "name, exchanges",
    [
        ("freight_allocation", 2),
        ("declaration_items", 5),
        ("invoice_headers", 6),
        ("consignment_release_check", 10),
    ],
)
def test_document_shuffle_count_with_auto_broadcast_disabled(
    spark, sample, setting, name, exchanges
):
    """In queries that include the sender, requests and the address book take four shuffles."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert get_query_plan(QUERIES[name](spark, sample)).count("Exchange") == exchanges


def test_unskewed_manifest_detail_is_written_to_one_file(spark, sample, setting, store):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    inputs = load_all(spark, sample, "manifest_lines", "tariff")
    detail = run_audit(*inputs, Lookups.load(spark, sample), build.AS_OF, store).read(
        "detail"
    )
    manifests, files = zip(
        *sorted_tuples(detail.select("manifest_id", "_metadata.file_name").distinct())
    )
    assert len(set(files)) > 1 and len(manifests) == len(set(manifests))


def test_skewed_manifest_is_split_across_partitions(spark, sample, setting):
    setting(HOT_ROWS_SETTING, 1000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    prepared = QUERIES["prepare_lines"](spark, sample).withColumn(
        "task", F.spark_partition_id()
    )
    lines = prepared.select("manifest_id", "position", "task").toPandas()
    largest_manifest = lines[lines.manifest_id == lines.manifest_id.mode()[0]]
    assert len(largest_manifest) > 1000
    assert largest_manifest.task.value_counts().max() < len(largest_manifest) / 2


def test_lookup_uses_skew_join_with_auto_broadcast_disabled(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = spark.range(100_000).select(
        F.when(F.col("id") < 80_000, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("x"),
    )
    key_counts = skewed_df.groupBy("key").count()
    result = (
        lookup(skewed_df, key_counts, ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("x"))
    )
    assert len(result.collect()) == 20_001
    assert "skew=true" in get_query_plan(result)
