"""Input tables stored as `<folder>/<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.schemas import INPUT_SCHEMAS, SchemaError, enforce_schema
from tidewaiter.sinks.folders import Folder


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load an input table, validating that it exists and matches the declared schema."""
    path = table_path(folder, table)
    if not Folder(spark, path).exists():
        raise SchemaError(f"{table}: there is no {table}.parquet in {folder}")
    return enforce_schema(spark.read.parquet(path), table)


def load_if_present(spark: SparkSession, folder: str | None, table: str) -> DataFrame:
    """Load an optional input table, or return an empty DataFrame if it or the folder is missing."""
    if folder and Folder(spark, table_path(folder, table)).exists():
        return load(spark, folder, table)
    return spark.createDataFrame([], INPUT_SCHEMAS[table]).limit(0)


def load_all(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return run_concurrently(*(partial(load, spark, folder, table) for table in tables))
