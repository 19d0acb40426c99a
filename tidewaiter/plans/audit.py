"""The audit job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.audit.report import (
    Audit,
    filter_antidumping_items,
    price_comparison,
    filter_tariff_by_declared_codes,
    summarize_undervaluation,
)
from tidewaiter.manifests.lines import rejected_lines
from tidewaiter.manifests.uploads import Uploads
from tidewaiter.operators.parallel import run_concurrently, repartition_by_keys
from tidewaiter.schemas import MANIFEST_KEY, enforce_schema
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Change, Snapshot, Store
from tidewaiter.sources.tariff_files import read_tariff_files
from tidewaiter.tariff.enrichment import Lookups
from tidewaiter.tariff.table import (
    AT_RISK,
    HS_CODE_KEY,
    apply_updates,
    find_invalid_rows,
    is_anti_dumping,
    build_initial_table,
)

# Report tables, in the order clerks read them.
REPORT_TABLES = [
    "detail",
    "price_comparison",
    "unresolved",
    "antidumping",
    "undervaluation",
    "new_tariff_rows",
]


def write_report(audit: Audit, change: Change, **extra_tables: DataFrame) -> None:
    """Write the six report tables and `extra_tables`, basing summaries on the written detail."""

    def sort_by_manifest(**tables: DataFrame) -> dict[str, DataFrame]:
        # Sorted files enable data skipping when filtering by manifest.
        return {
            name: df.sortWithinPartitions(*MANIFEST_KEY, *HS_CODE_KEY)
            for name, df in tables.items()
        }

    change.replace(
        sort_by_manifest(detail=audit.detail, unresolved=audit.unresolved)
        | extra_tables
    )
    detail = change.read("detail")
    new_rows = filter_tariff_by_declared_codes(audit.resolved, detail)
    change.replace(
        sort_by_manifest(**_build_summaries(detail)) | {"new_tariff_rows": new_rows}
    )


def build_report_tables(audit: Audit) -> dict[str, DataFrame]:
    """Checkpoint the six report tables so they can be exported without being published."""
    detail = checkpoint(audit.detail)
    other_tables = _build_summaries(detail) | {
        "unresolved": audit.unresolved,
        "new_tariff_rows": filter_tariff_by_declared_codes(audit.resolved, detail),
    }
    checkpointed = run_concurrently(
        *(partial(checkpoint, df) for df in other_tables.values())
    )
    return {"detail": detail, **dict(zip(other_tables, checkpointed))}


def _build_summaries(detail: DataFrame) -> dict[str, DataFrame]:
    partitioned_df = repartition_by_keys(detail, [*MANIFEST_KEY, *HS_CODE_KEY])
    return {
        "price_comparison": price_comparison(partitioned_df),
        "antidumping": filter_antidumping_items(detail),
        "undervaluation": summarize_undervaluation(partitioned_df),
    }


@temporary_checkpoints()
def run_audit(
    lines: DataFrame, tariff: DataFrame, lookups: Lookups, as_of: date, store: Store
) -> Snapshot:
    """Audit all manifests and publish the report and rejected lines, overwriting the last run."""
    audit = Audit(lines, tariff, lookups, as_of)
    with store.change() as change:
        write_report(audit, change, rejected_lines=rejected_lines(lines))
    return change


@temporary_checkpoints()
def run_audit_from_files(
    manifest_files: DataFrame,
    tariff: DataFrame,
    tariff_files: DataFrame,
    lookups: Lookups,
    as_of: date,
    store: Store,
) -> Snapshot:
    """Audit each manifest's current workbook against the tariff as updated by the tariff files."""
    base_tariff = build_initial_table(tariff)
    updates = read_tariff_files(tariff_files)
    manifest_files = enforce_schema(manifest_files, "manifest_files")
    uploads, merged_tariff = run_concurrently(
        lambda: Uploads(manifest_files),
        lambda: checkpoint(apply_updates(base_tariff, updates)),
    )
    lines = checkpoint(uploads.current_lines)
    line_counts = lines.groupBy(MANIFEST_KEY).agg(F.count("*").alias("line_count"))
    with store.change() as change:
        write_report(
            Audit(lines, merged_tariff, lookups, as_of),
            change,
            audited_files=uploads.current.join(
                line_counts, MANIFEST_KEY, "left"
            ).fillna(0),
            bad_files=uploads.bad_files,
            rejected_lines=rejected_lines(lines),
            bad_tariff_rows=find_invalid_rows(tariff),
            bad_tariff_updates=updates.dropna(subset=["problem"]),
        )
    return change


def summarize_file_audit(report: Snapshot) -> DataFrame:
    """Return line and finding counts for each workbook audited by `run_audit_from_files`."""
    rejected = (
        report.read("rejected_lines")
        .groupBy(MANIFEST_KEY)
        .agg(F.count("*").alias("rejected"))
    )
    unresolved = (
        report.read("unresolved")
        .groupBy(MANIFEST_KEY)
        .agg(F.count("*").alias("unresolved"))
    )
    findings = (
        report.read("detail")
        .groupBy(MANIFEST_KEY)
        .agg(
            F.count("*").alias("detail_rows"),
            F.count_if(F.col("risk") == AT_RISK).alias("undervalued_rows"),
            F.count_if(is_anti_dumping()).alias("antidumping_rows"),
        )
    )
    return (
        report.read("audited_files")
        .select(*MANIFEST_KEY, "file_id", F.col("line_count").alias("accepted"))
        .join(rejected, MANIFEST_KEY, "left")
        .join(findings, MANIFEST_KEY, "left")
        .join(unresolved, MANIFEST_KEY, "left")
        .fillna(0)
        .withColumn("accepted", F.col("accepted") - F.col("rejected"))
    )


def get_manifest_report(report: Snapshot, manifest_id: int) -> dict[str, DataFrame]:
    """Return the published report tables filtered to one manifest and sorted by HS code."""
    manifest_filter = F.col("manifest_id") == manifest_id
    tables = {
        name: report.read(name).filter(manifest_filter)
        for name in REPORT_TABLES
        if name != "new_tariff_rows"
    }
    new_rows = report.read("new_tariff_rows").join(
        tables["detail"], HS_CODE_KEY, "left_semi"
    )
    tables["new_tariff_rows"] = new_rows
    return {name: df.orderBy(HS_CODE_KEY) for name, df in tables.items()}
