"""Dispatch each manifest to the audit and clearance jobs requested for it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.audit.report import Audit
from tidewaiter.clearance.requests import (
    AUDIT,
    CLEARANCE,
    get_clearance_settings,
    parse_requested_job,
    get_latest_requests,
)
from tidewaiter.manifests.lines import rejected_lines, valid_lines
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.plans.audit import write_report
from tidewaiter.plans.clearance import write_pack
from tidewaiter.schemas import MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Snapshot, Store
from tidewaiter.sources.tables import load_all
from tidewaiter.tariff.enrichment import Lookups

STATUS_DONE = "done"
STATUS_NO_LINES = "no_lines"


def get_request_statuses(params: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each request's `job` and `status`: "done" if it will run, otherwise a skip reason."""
    valid_manifests = (
        valid_lines(lines)
        .select(*MANIFEST_KEY, F.lit(STATUS_DONE).alias("status"))
        .distinct()
    )
    latest_statuses = (
        get_latest_requests(params)
        .join(valid_manifests, MANIFEST_KEY, "left")
        .select(
            "request_id", F.coalesce("status", F.lit(STATUS_NO_LINES)).alias("status")
        )
    )
    skip_reason = F.when(F.col("job").isNull(), "bad_option").otherwise("superseded")
    return (
        params.select("request_id", *MANIFEST_KEY, parse_requested_job().alias("job"))
        .join(latest_statuses, "request_id", "left")
        .withColumn("status", F.coalesce("status", skip_reason))
    )


@temporary_checkpoints()
def run_requests(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> Snapshot:
    """Publish the requested audits and clearance packs together with a `request_log`.

    All inputs are validated before anything is written, and a rerun overwrites the previous output.
    """
    lines, params, senders, tariff = load_all(
        spark, input_dir, "manifest_lines", "manifest_params", "senders", "tariff"
    )
    lookups = Lookups.load(spark, input_dir)
    requests = checkpoint(get_request_statuses(params, lines))
    job = F.col("job")
    should_run = F.col("status") == STATUS_DONE

    def filter_lines(request_filter: Column) -> DataFrame:
        return lookup(
            lines,
            requests.filter(request_filter).select(MANIFEST_KEY),
            MANIFEST_KEY,
            "left_semi",
        )

    audit_lines = filter_lines(should_run & (job == AUDIT))
    clearance_lines = filter_lines(should_run & (job == CLEARANCE))
    settings = get_clearance_settings(params, senders)
    rejected = rejected_lines(
        filter_lines(F.col("status").isin(STATUS_DONE, STATUS_NO_LINES))
    )
    with Store(spark, output_dir).change() as change:
        run_concurrently(
            lambda: write_report(Audit(audit_lines, tariff, lookups, as_of), change),
            lambda: write_pack(
                clearance_lines, settings, as_of, change, rejected_lines=rejected
            ),
        )
        output_counts = (
            change.read("detail")
            .select(*MANIFEST_KEY, F.lit(AUDIT).alias("job"))
            .union(
                change.read("declaration_items").select(*MANIFEST_KEY, F.lit(CLEARANCE))
            )
            .groupBy(*MANIFEST_KEY, "job", F.lit(STATUS_DONE).alias("status"))
            .agg(F.count("*").alias("output_rows"))
        )
        change.replace(
            {
                "request_log": lookup(
                    requests, output_counts, [*MANIFEST_KEY, "job", "status"]
                )
            }
        )
    return change
