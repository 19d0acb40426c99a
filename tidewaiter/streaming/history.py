"""Persisted state for the line streams. Each micro-batch reads only its own manifests' history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.manifests.lines import deduplicate_lines
from tidewaiter.operators.joins import filter_by_keys
from tidewaiter.schemas import MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Change

SEEN_LINES_TABLE = "seen_lines"


def append_history(change: Change, table: str, df: DataFrame, *order_by: str) -> None:
    """Append rows sorted by manifest to enable data skipping in scans that filter by manifest."""
    change.append({table: df.orderBy(*MANIFEST_KEY, *order_by)})


def read_history(change: Change, table: str, batch_df: DataFrame) -> DataFrame:
    """Read the stored rows for the manifests in a batch."""
    return filter_by_keys(change.read(table), batch_df, "manifest_id")


def deduplicate_across_batches(batch_df: DataFrame, change: Change) -> DataFrame:
    """Deduplicate lines within the batch and against all earlier batches, with no lateness limit.

    Seen line numbers are stored as bitmaps per manifest, with one row for each bucket of 64.
    """
    bucket_key = [*MANIFEST_KEY, "run"]
    bitmap_cols = {
        "run": F.shiftright("line_no", 6),
        "bit": F.expr("shiftleft(1L, int(line_no & 63))"),
    }
    new_df = checkpoint(deduplicate_lines(batch_df), change.store.spark).withColumns(
        bitmap_cols
    )
    if SEEN_LINES_TABLE in change:
        seen_df = (
            read_history(change, SEEN_LINES_TABLE, new_df)
            .groupBy(bucket_key)
            .agg(F.bit_or("bits").alias("bits"))
        )
        new_df = checkpoint(
            new_df.join(seen_df, bucket_key, "left").filter(
                "(zeroifnull(bits) & bit) = 0"
            )
        )
    append_history(
        change,
        SEEN_LINES_TABLE,
        new_df.groupBy(bucket_key).agg(F.bit_or("bit").alias("bits")),
        "run",
    )
    return new_df.select(batch_df.columns)
