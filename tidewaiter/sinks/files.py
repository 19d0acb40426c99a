"""Executor-side file I/O with one file per group of rows.

Spark's built-in writers cannot set file names or produce workbooks, and they list and rename every
file in one process. Here each task streams its groups to files and emits one index row per file.
"""

import io
import posixpath
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidewaiter.operators.expand import BATCH_ROWS, flat_map_column
from tidewaiter.operators.parallel import repartition_if_small

Writer = Callable[[BinaryIO, Iterator[tuple]], None]


def safe_file_name(text: Column | str) -> Column:
    """Build a readable file name, with a hash suffix to avoid collisions, even case-only ones."""
    slug = F.substring(F.regexp_replace(text, r"[^A-Za-z0-9]+", "_"), 1, 40)
    return F.format_string("%s-%016x", slug, F.xxhash64(text))


def format_csv_record(columns: Iterable[Column]) -> Column:
    """Format a CSV record without a line terminator. Nulls are empty; text is quoted as needed."""

    def format_field(column: Column) -> Column:
        text = F.coalesce(column.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]|^\s|\s\z'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, columns))


def write_files(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    writer: Writer,
    folder: str = "",
) -> DataFrame:
    """Write one file per `path` under `folder` and return each file's `keys`, `path` and `sha256`.

    `writer` receives the open file and the remaining columns of its rows, sorted by `order_by`.
    Files are written lazily, when the result is evaluated. Writes are atomic, so retries are safe.
    """
    sorted_df = df.repartition("path").sortWithinPartitions(
        F.xxhash64("path"), "path", *order_by
    )
    payload_cols = [
        name for name in df.columns if name not in {*keys, "path", *order_by}
    ]
    return write_sorted_files(
        sorted_df, keys, F.lit(True), payload_cols, writer, folder
    )


def write_sorted_files(
    df: DataFrame,
    keys: Sequence[str],
    has_path: Column,
    payload_cols: Sequence[str],
    writer: Writer,
    folder: str = "",
) -> DataFrame:
    """Like `write_files`, but each file's rows must be contiguous, sorted and in one partition.

    A row where `has_path` is false is written to the same file as the previous row.
    """
    index_cols = [*keys, "path"]
    index_schema = StructType(
        [*df.select(index_cols).schema, StructField("sha256", StringType())]
    )
    arrow_schema = to_arrow_schema(index_schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entry = None
        for batch in batches:
            entries = zip(
                *map(
                    _to_pylist,
                    batch.select(index_cols).filter(batch["_has_path"]).columns,
                )
            )
            for row in zip(*map(_to_pylist, batch.columns[len(index_cols) :])):
                if row[0]:
                    entry = next(entries)
                yield entry, row[1:]

    def write_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry, group in groupby(iter_records(batches), itemgetter(0)):
            with whole_file(posixpath.join(folder, entry[-1])) as file:
                sink = _ChecksumWriter(file)
                writer(sink, map(itemgetter(1), group))
            yield *entry, sink.digest.hexdigest()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(write_groups(batches), BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*entries)], schema=arrow_schema
            )

    return df.select(
        *index_cols, has_path.alias("_has_path"), *payload_cols
    ).mapInArrow(write_partition, index_schema)


def read_files(
    index_df: DataFrame,
    parse: Callable[[bytes], Iterable[tuple]],
    schema: StructType,
    folder: str = "",
) -> DataFrame:
    """Expand each row of `index_df` into one row per record parsed from the file at its `path`."""

    def read_file(path: str) -> Iterable[tuple]:
        with open_file(posixpath.join(folder, path)) as source:
            return parse(source.read())

    return flat_map_column(
        repartition_if_small(index_df).withColumn("_file", F.col("path")),
        "_file",
        read_file,
        schema,
    )


def copy_files(index_df: DataFrame, source: str, target: str) -> DataFrame:
    """Copy the file at each row's `path` from `source` to `target` when the result is evaluated."""

    def copy_file(path: str) -> Iterator[tuple]:
        with open_file(f"{source}/{path}") as src, whole_file(
            f"{target}/{path}"
        ) as dst:
            shutil.copyfileobj(src, dst)
        yield (path,)

    return flat_map_column(
        repartition_if_small(index_df),
        "path",
        copy_file,
        StructType().add("path", StringType()),
    )


def list_files(df: DataFrame, subfolder: Column, folder: str) -> DataFrame:
    """List the non-hidden files under each row's subfolder, adding `path` relative to `folder`."""

    def list_paths(name: str) -> Iterator[tuple]:
        filesystem, root = _resolve_filesystem(folder)
        selector = fs.FileSelector(
            f"{root}/{name}", allow_not_found=True, recursive=True
        )
        for file_info in filesystem.get_file_info(selector):
            if file_info.is_file and not file_info.base_name.startswith("."):
                yield (file_info.path.removeprefix(f"{root}/"),)

    subfolders_df = repartition_if_small(df).withColumn(
        "_subfolder", subfolder.cast("string")
    )
    return flat_map_column(
        subfolders_df, "_subfolder", list_paths, StructType().add("path", StringType())
    )


@contextmanager
def whole_file(location: str) -> Iterator[BinaryIO]:
    """Write a file atomically from a task, using a hidden temp file that is renamed on success."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, buffer_size=2**16) as sink:
            yield sink
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reading from a task."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _to_pylist(column: pa.Array) -> list:
    """Like `to_pylist`, but much faster for types that convert losslessly through NumPy."""
    is_int_or_bool = pa.types.is_integer(column.type) or pa.types.is_boolean(
        column.type
    )
    if pa.types.is_string(column.type) or (is_int_or_bool and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


class _ChecksumWriter(io.RawIOBase):
    """File wrapper that computes a SHA-256 checksum of the bytes written."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.digest = sha256()

    def write(self, data: bytes) -> int:
        self.digest.update(data)
        return self._file.write(data)


_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a file system and path, reusing cached connections."""
    scheme, is_uri, rest = location.partition("://")
    if not is_uri:
        return fs.LocalFileSystem(), location
    host, _, path = rest.partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base = _filesystem_cache[root]
    return filesystem, f"{base.rstrip('/')}/{path}"
