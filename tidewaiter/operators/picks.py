"""Select one row per key. Rows are reduced map-side first, so large groups add no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.operators.joins import lookup


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, for tables where rows with the same key are duplicates.

    Spark plans this as a window group limit on both sides of the shuffle, which on string-heavy
    rows is much faster than the aggregate used by `dropDuplicates`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def get_latest_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the id of its last row by `order_by`, which must end with the id column.

    Use with `select_rows_by_id` in place of `get_last_per_key` when rows are too large to sort.
    """
    return get_last_per_key(df.select(*keys, *order_by), keys, order_by).select(
        *keys, order_by[-1]
    )


def select_rows_by_id(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose id appears in `ids_df`, deduplicated by id.

    If `ids_df` is materialized, Spark knows its size and filters out other rows during the scan.
    """
    return deduplicate_by_key(
        lookup(df, ids_df.select(id_col), [id_col], "left_semi"), [id_col]
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected.selectExpr(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
