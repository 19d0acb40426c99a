"""File-based streaming sources and exactly-once micro-batch writes to a store."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewaiter.schemas import INPUT_SCHEMAS
from tidewaiter.sinks.folders import Folder
from tidewaiter.sinks.scratch import new_scratch_path, temporary_checkpoints
from tidewaiter.sinks.store import Change, Store
from tidewaiter.sources.tables import load, table_path

FILES_PER_BATCH = 1_000

# Target number of micro-batches per replay, and files per batch if the table has to be split.
REPLAY_BATCHES = 3
REPLAY_FILES_PER_BATCH = 4


def arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream from the Parquet files that arrive in a folder."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replay a stored input table as several micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few files is first split into more.
    """
    df = load(spark, folder, table)
    path = table_path(folder, table)
    if _count_input_files(df) < REPLAY_BATCHES:
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (REPLAY_BATCHES * REPLAY_FILES_PER_BATCH)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        Folder(spark, path).remove_at_exit()
        df = spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    files_per_batch = math.ceil(_count_input_files(df) / REPLAY_BATCHES)
    return arrivals(spark, path, table, min(files_per_batch, FILES_PER_BATCH))


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM, as `DataFrame.inputFiles` would copy every path to Python."""
    return len(df._jdf.inputFiles())


def start_store_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Change], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to the store in a single commit.

    Without a trigger `interval` such as "1 minute", the query processes the available data and
    stops. Each commit records its batch ID, so a batch replayed after a restart is skipped.
    The stream must be stateless: any job state must be written to the store in the same commit.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        change = store.change()
        last_batch_id = change.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} is ahead of the progress recorded for its stream"
            )
        if batch_id == last_batch_id:
            return
        with temporary_checkpoints():
            process_batch(batch, change)
        change.notes["batch_id"] = batch_id
        change.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", f"{store.root}/progress")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
