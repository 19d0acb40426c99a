"""Ingest uploaded files into the stored manifest lines and tariff tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.manifests.lines import deduplicate_loaded_lines
from tidewaiter.manifests.uploads import Uploads
from tidewaiter.schemas import (
    CELL_COLUMNS,
    LINE_KEY,
    MANIFEST_KEY,
    TARIFF_HEADERS,
    enforce_schema,
)
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Snapshot, Store
from tidewaiter.sources.tariff_files import read_tariff_files
from tidewaiter.tariff.table import (
    apply_updates,
    find_invalid_rows,
    build_initial_table,
)


def store_lines(lines: DataFrame, store: Store) -> Snapshot:
    """Initialize the `manifest_lines` table from lines that have no associated upload."""
    lines = enforce_schema(lines, "manifest_lines")
    deduplicated = deduplicate_loaded_lines(lines, lines)
    null_file_id = F.lit(None).cast("long").alias("file_id")
    return store.publish(
        {
            "manifest_lines": deduplicated.select(
                *LINE_KEY, null_file_id, "received_at", *CELL_COLUMNS
            )
        }
    )


def merge_uploads(uploads: Uploads, store: Store) -> Snapshot:
    """Replace each uploaded manifest's lines from its current workbook without rewriting others."""
    with store.change() as change:
        change.upsert(
            "manifest_lines", uploads.current_lines, MANIFEST_KEY, scope=uploads.current
        )
        change.upsert("bad_files", uploads.bad_files, ["file_id"])
    return change


def store_tariff(tariff: DataFrame, store: Store) -> Snapshot:
    """Initialize the `tariff` table with one row per code, quarantining rows without a code."""
    return store.publish(
        {
            "tariff": build_initial_table(tariff),
            "bad_tariff_rows": find_invalid_rows(tariff),
        }
    )


@temporary_checkpoints()
def merge_tariff_files(files: DataFrame, store: Store) -> Snapshot:
    """Merge tariff files into the stored tariff. The merge is idempotent and order-independent."""
    updates = checkpoint(read_tariff_files(files))
    with store.change() as change:
        change.replace({"tariff": apply_updates(change.read("tariff"), updates)})
        change.upsert(
            "bad_tariff_updates", updates.dropna(subset=["problem"]), ["file_id"]
        )
    return change


def publish_tariff_rows(new_rows: DataFrame, store: Store) -> Snapshot:
    """Publish new tariff rows and export them as TSV tariff files to `notes["files"]`."""
    with store.change() as change:
        change.replace({"new_tariff_rows": new_rows})
        change.notes["files"] = change.folder("tariff_files")
        export_df = change.read("new_tariff_rows").select(
            [
                F.col(name).alias(header_aliases[0])
                for name, header_aliases in TARIFF_HEADERS.items()
            ]
        )
        export_df.write.csv(
            change.notes["files"],
            sep="\t",
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return change
