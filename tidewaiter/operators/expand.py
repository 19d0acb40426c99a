"""Flat-map a column with a Python function, for formats that Spark cannot read natively."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000


def flat_map_column(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Flat-map `func` over `column`, replacing the column with the record fields in `schema`."""
    output_schema = StructType([*df.drop(column).schema, *schema])
    arrow_types = to_arrow_schema(schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (index, *record)
                for index, value in enumerate(batch[column])
                for record in func(value.as_py())
            )
            for chunk in batched(records, BATCH_ROWS):
                indexes, *new_cols = zip(*chunk)
                passthrough = batch.drop_columns(column).take(list(indexes)).columns
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, new_cols, arrow_types)],
                    output_schema.names,
                )

    return df.mapInArrow(map_batches, output_schema)
