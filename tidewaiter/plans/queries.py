"""End-to-end jobs exposed as predefined queries over a folder of input tables.

Each query publishes to a new store in the session's scratch folder and reads its result from there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.audit.report import Audit
from tidewaiter.clearance import queries as documents
from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.functions.dates import REPORT_DATE
from tidewaiter.manifests.lines import valid_lines
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.plans import audit, clearance, dispatch, fetch, intake, resumable
from tidewaiter.schemas import CONSIGNMENT_KEY, TARIFF_COLUMNS
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Snapshot, Store
from tidewaiter.sources.services import (
    PAGE_LOOKUP,
    STATISTICS_LOOKUP,
    TRANSLATION_LOOKUP,
    ArchiveLookupService,
)
from tidewaiter.sources.tables import load, load_all, load_if_present
from tidewaiter.tariff.enrichment import Lookups, new_tariff_rows


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every manifest, publish the six report tables and return the detail table."""
    lines, tariff = load_all(spark, folder, "manifest_lines", "tariff")
    lookups = Lookups.load(spark, folder)
    store = Store.scratch(spark, "audit")
    return audit.run_audit(lines, tariff, lookups, REPORT_DATE, store).read("detail")


def audit_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the uploaded workbooks against the updated tariff and count the findings per file."""
    inputs = load_all(spark, folder, "manifest_files", "tariff", "tariff_files")
    lookups = Lookups.load(spark, folder)
    store = Store.scratch(spark, "audit")
    report = audit.run_audit_from_files(*inputs, lookups, REPORT_DATE, store)
    return audit.summarize_file_audit(report)


def clearance_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clearance documents for every consignment and return an index of the output."""
    inputs = load_all(spark, folder, "manifest_lines", "manifest_params", "senders")
    pack = clearance.run_clearance(
        *inputs, REPORT_DATE, Store.scratch(spark, "clearance")
    )
    return clearance.build_pack_index(pack)


def clearance_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clearance documents and return each manifest's control totals and notices."""
    inputs = load_all(spark, folder, "manifest_lines", "manifest_params", "senders")
    store = Store.scratch(spark, "clearance")
    return clearance.run_clearance(*inputs, REPORT_DATE, store).read("run_report")


def clearance_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish clearance documents for the uploaded workbooks and return their bill summaries."""
    inputs = load_all(
        spark, folder, "manifest_files", "manifest_params", "sender_files"
    )
    store = Store.scratch(spark, "clearance")
    return clearance.run_clearance_from_files(*inputs, REPORT_DATE, store).read(
        "bill_summary"
    )


def run_requested_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the requested audit and clearance jobs and return the full request log."""
    output_root = Store.scratch(spark, "requests").root
    return dispatch.run_requests(spark, folder, output_root, REPORT_DATE).read(
        "request_log"
    )


def resume_clearance_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: interrupt a clearance run before its last commit, then resume."""
    inputs = load_all(spark, folder, "manifest_lines", "manifest_params", "senders")
    store = Store.scratch(spark, "clearance")
    interrupted_job = resumable.ResumableClearance(*inputs, REPORT_DATE, store)
    staged_changes = run_concurrently(
        *(partial(interrupted_job.write, batch) for batch in interrupted_job.begin(2))
    )
    for change in staged_changes[:-1]:
        change.commit()
    resumed_job = resumable.ResumableClearance(
        *inputs, REPORT_DATE, Store(spark, store.root)
    )
    return resumable.summarize_progress(resumed_job.run(waves=1))


def upsert_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the tariff files into the stored tariff and return it with one row per code."""
    tariff, tariff_files = load_all(spark, folder, "tariff", "tariff_files")
    store = Store.scratch(spark, "tariff")
    intake.store_tariff(tariff, store)
    snapshot = intake.merge_tariff_files(tariff_files, store)
    return snapshot.read("tariff").select(*TARIFF_COLUMNS, "file_id", "action")


def enrich_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build tariff rows for unknown codes from stored lookups and export them as tariff files."""
    lines, tariff = load_all(spark, folder, "manifest_lines", "tariff")
    resolutions = Lookups.load(spark, folder).resolve(
        valid_lines(lines), tariff, REPORT_DATE
    )
    store = Store.scratch(spark, "hand-over")
    return intake.publish_tariff_rows(new_tariff_rows(resolutions), store).read(
        "new_tariff_rows"
    )


def fetch_missing_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch lookup responses from the archive once per unknown code and report failures."""
    lines, tariff = load_all(spark, folder, "manifest_lines", "tariff")
    tables = [
        lookup_spec.table
        for lookup_spec in (PAGE_LOOKUP, STATISTICS_LOOKUP, TRANSLATION_LOOKUP)
    ]
    archive = ArchiveLookupService(dict(zip(tables, load_all(spark, folder, *tables))))
    snapshot = fetch.Fetcher(archive, Store.scratch(spark, "lookups")).fetch_missing(
        lines, tariff
    )
    requested_codes = snapshot.read(PAGE_LOOKUP.table)
    resolutions = fetch.load_fetched_lookups(snapshot).resolve(
        requested_codes, tariff, REPORT_DATE
    )
    return fetch.build_fetch_report(snapshot, resolutions)
