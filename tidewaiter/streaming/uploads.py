"""Streaming ingestion of uploaded manifest workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewaiter.functions.numbers import sum_columns
from tidewaiter.manifests.lines import rejected_lines, valid_lines
from tidewaiter.manifests.uploads import UPLOAD_ORDER, Uploads
from tidewaiter.operators.joins import filter_by_keys
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.operators.picks import get_last_per_key
from tidewaiter.schemas import MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Change, Snapshot, Store
from tidewaiter.sources.workbooks import OK
from tidewaiter.streaming.runner import start_store_stream


def keep_current_lines(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the accepted lines of each manifest's latest usable workbook into `current_lines`.

    Every file is logged in `uploads`. Invalid data is quarantined in `bad_files` and
    `rejected_lines`.
    """

    def process_batch(batch: DataFrame, change: Change) -> None:
        uploads = Uploads(batch)
        latest_files = uploads.current
        if "uploads" in change:
            upload_history = filter_by_keys(
                change.read("uploads"), uploads.verdicts, "manifest_id"
            )
            prior_files = upload_history.filter(F.col("status") == OK).select(
                latest_files.columns
            )
            latest_files = get_last_per_key(
                latest_files.union(prior_files), MANIFEST_KEY, UPLOAD_ORDER
            ).subtract(prior_files)
        latest_files = checkpoint(latest_files)
        lines = valid_lines(uploads.lines_of(latest_files))
        log_tables = {
            "uploads": uploads.verdicts,
            "bad_files": uploads.bad_files,
            "rejected_lines": rejected_lines(uploads.lines, ["file_id", "line_no"]),
        }
        run_concurrently(
            lambda: change.upsert(
                "current_lines", lines, MANIFEST_KEY, scope=latest_files
            ),
            lambda: change.append(log_tables),
        )

    return start_store_stream(files, store, process_batch, interval)


def summarize_intake(snapshot: Snapshot) -> DataFrame:
    """Return each manifest's upload counts, current file and current line totals."""
    is_usable = F.col("status") == OK
    totals = (
        snapshot.read("current_lines")
        .groupBy(MANIFEST_KEY)
        .agg(
            F.count("*").alias("line_count"), *sum_columns("declared_value", "gross_kg")
        )
    )
    return (
        snapshot.read("uploads")
        .groupBy(MANIFEST_KEY)
        .agg(
            F.count("*").alias("uploads"),
            F.count_if(~is_usable).alias("bad_uploads"),
            F.max(F.when(is_usable, F.struct(*UPLOAD_ORDER))).file_id.alias("file_id"),
        )
        .join(totals, MANIFEST_KEY, "left")
        .fillna(0, totals.columns)
    )
