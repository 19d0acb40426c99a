"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[Folder]] = ContextVar("checkpoints")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder configured by `spark.checkpoint.dir`."""
    return f"{_get_shared_folder(spark)}/tidewaiter/{prefix}-{uuid4().hex}"


def checkpoint(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage and return a DataFrame that reads it back.

    Unlike `DataFrame.checkpoint`, Parquet allows downstream column pruning and gives the planner
    size statistics for choosing join strategies. The result is read in `spark`, which defaults to
    the input's session. The files are kept until the application exits.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    folder = Folder(spark, path)
    folder.remove_at_exit()
    _scoped_checkpoints.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `compute` and delete its intermediate checkpoints."""
    caller_context = copy_context()
    with temporary_checkpoints():
        return caller_context.run(checkpoint, compute())


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created within a block or decorated function when it exits."""
    folders: list[Folder] = []
    token = _scoped_checkpoints.set(folders)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for folder in folders:
            folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    """Return a temporary folder to use in local mode when no checkpoint folder is configured."""
    return Path(tempfile.mkdtemp(prefix="tidewaiter-")).as_uri()
