"""Joins between a large, skewed table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys worth pushing down to a scan as an IN filter.
MAX_LISTED_KEYS = 10_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if no adjacent aggregate shares the join's shuffle. Adding a hash
    to the join keys gives the join its own shuffle.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"keys of different types would hash differently: {', '.join(mismatched)}"
        )
    key_hash = F.xxhash64(*keys).alias("_route")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), [*keys, "_route"], how
    )
    output_cols = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.selectExpr([f"`{name}`" for name in output_cols if name != "_route"])


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` appears in `keys_df`.

    A short key list is pushed down as an IN filter, so the scan can skip files. A longer list is
    applied with a semi join, and only its min/max range is pushed down.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    collected_keys = distinct_keys.limit(MAX_LISTED_KEYS + 1).collect()
    if len(collected_keys) > MAX_LISTED_KEYS:
        in_range = F.col(key).between(
            *distinct_keys.agg(F.min(key), F.max(key)).first()
        )
        return lookup(rows.filter(in_range), distinct_keys, [key], "left_semi")
    in_list = ", ".join(f"{row[key]:d}L" for row in collected_keys)
    return rows.filter(f"`{key}` IN ({in_list})" if collected_keys else "false")
