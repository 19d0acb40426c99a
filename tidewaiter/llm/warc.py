"""Write web pages to WARC archives, and read records from archives that may be corrupt.

The writer deduplicates payloads using only their digests. Each payload is stored once, and its
duplicates become *revisit* records. Payloads go from the scan straight into one archive per task.

The reader tolerates corruption (`warc_records`): anything that fails validation is quarantined as a
gap, and all valid records after it are recovered. The same search lets several tasks split a large
archive, each starting at the first valid record in its byte range.
"""

import hashlib
import io
import logging
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from tidewaiter.llm.columns import or_empty
from tidewaiter.llm.hashing import text_chunks
from tidewaiter.llm.rows import semi_join, salted_join, anti_join
from tidewaiter.llm.warc_records import Entry, encode, format_sha1_digest, salvage, scan
from tidewaiter.operators.expand import flat_map_column
from tidewaiter.operators.picks import get_last_per_key
from tidewaiter.schemas import build_schema
from tidewaiter.sinks.files import open_file, whole_file
from tidewaiter.sinks.folders import Folder
from tidewaiter.sinks.scratch import checkpoint, checkpoint_and_clean_up

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n"
# A custom header field, which other readers ignore.
PAGE_FIELD = "Page-ID"

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "stop": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "inner_offset": pa.int64(),
        "inner_length": pa.int64(),
    }
)
BUFFER_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ENTRY_BYTES = 512

log = logging.getLogger(__name__)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 4,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` in a new folder; return each file's `path` and `length`.

    The payload is the UTF-8 encoded HTML. Among identical payloads of at least `min_revisit_bytes`,
    the largest `page_id` is the response and the others are revisits. If `gzip_level` is None, the
    files are uncompressed. Each is written atomically under its partition id, so task retries are
    idempotent.

    Every row produces one record. Null HTML is treated as empty, and long pages are not truncated.
    A null URL becomes `about:blank`, and characters invalid in a URI are percent-encoded. A null id
    sorts first. Rows that tie for the largest id are all responses, and duplicate rows share a
    record id. An empty table produces no files. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} is there already")
    payload = or_empty("html").cast("binary").alias("payload")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "ref", F.struct("page_id", F.xxhash64("payload").alias("hash"))
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, target.uri, date, gzip_level)

    def write_archives() -> DataFrame:
        revisits = checkpoint(
            _find_revisits(rows.where(F.length("payload") >= min_revisit_bytes))
        )
        records = anti_join(rows, "ref", revisits).unionByName(
            revisits, allowMissingColumns=True
        )
        return records.drop("ref").mapInArrow(
            write_partition, "path string, length long"
        )

    return checkpoint_and_clean_up(write_archives)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` and `length` of each `.warc` and `.warc.gz` file under a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"), "length")


@dataclass(frozen=True)
class WarcReadResult:
    """Parsed archive contents. Every input byte is accounted for in `records` or in `gaps`."""

    entries: DataFrame

    def records(self) -> DataFrame:
        """Return valid records: `path`, `offset`, `length`, `headers`, `http_head` and `payload`.

        Header names are lowercased. Records that share a gzip member all have its offset and length.
        """
        return self.entries.where("problem IS NULL").drop("problem")

    def gaps(self) -> DataFrame:
        """Return the `path`, `offset`, `length` and `problem` of each quarantined byte range.

        `problem` is the first failed check: `no_record`, `bad_gzip`, `bad_header`, `bad_length`,
        `bad_digest`, `truncated` or `too_large`. A gap that shares a gzip member with valid records
        has that member's offset and length, and its own `inner_offset` and `inner_length` in
        decompressed bytes.
        """
        return self.entries.where("problem IS NOT NULL").drop(
            "headers", "http_head", "payload"
        )

    def pages(self, **derived_columns: Column) -> DataFrame:
        """Return responses and revisits: `page_id`, `url`, `record_type` and the `refers_to` page.

        `derived_columns` are computed from the full `payload`; a revisit uses its response's. They
        and `refers_to` are null if that response is lost or in another archive. An identical-payload
        revisit may omit the record reference. It then resolves to the response with the same
        payload digest and the largest `page_id`. Only revisited responses are shuffled.
        """
        headers = F.col("headers")
        record_type = F.col("record_type")
        digest = F.lower(headers["warc-payload-digest"])
        is_identical = headers["warc-profile"].contains("/identical-payload-digest")
        records = self.records().select(
            headers[PAGE_FIELD.lower()].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], F.when(is_identical, digest)).alias(
                "stored_as"
            ),
            F.array_compact(F.array(headers["warc-record-id"], digest)).alias(
                "known_as"
            ),
            *(column.alias(name) for name, column in derived_columns.items()),
        )
        responses, revisits = (
            records.where(record_type == name) for name in ("response", "revisit")
        )
        candidates = responses.select(
            F.explode("known_as").alias("stored_as"),
            F.col("page_id").alias("refers_to"),
            *derived_columns,
        )
        key_hash = F.xxhash64("stored_as").alias("stored_hash")
        referenced = semi_join(
            candidates.select("*", key_hash), "stored_hash", revisits.select(key_hash)
        )
        resolved = salted_join(
            revisits.drop(*derived_columns),
            get_last_per_key(
                referenced.drop("stored_hash"), ["stored_as"], ["refers_to"]
            ),
            "stored_as",
            salt_by=["page_id", "url"],
        )
        combined = responses.unionByName(resolved, allowMissingColumns=True)
        return combined.drop("stored_as", "known_as")


def read_warc(
    archives: DataFrame,
    *,
    split_bytes: int = 128 << 20,
    max_record_bytes: int = 256 << 20,
) -> WarcReadResult:
    """Read the plain or gzipped files listed by `path` and `length`, and warn about any gaps.

    Each task reads about `split_bytes`, which does not affect the result, and quarantines records
    larger than `max_record_bytes`. A gzip member may be of any size, but a single task streams it.
    A member that is truncated or contains a bad record still yields its other records; one whose
    compressed bytes are corrupt yields none. A file that is listed twice is read once. Empty files,
    null rows and an empty listing produce no entries.
    """
    files = checkpoint(
        archives.groupBy("path").agg(F.max("length").alias("length")).dropna()
    )
    split_offsets = checkpoint(
        _find_split_offsets(files, split_bytes, max_record_bytes)
    )
    entries = checkpoint(_read_splits(split_offsets, split_bytes, max_record_bytes))
    while True:
        # If a record spans a split boundary, that boundary was in an archive nested in its payload.
        invalid_offsets = entries.where("offset + length > stop").selectExpr(
            "path", "stop AS start"
        )
        if invalid_offsets.isEmpty():
            break
        affected = split_offsets.join(invalid_offsets, "path", "left_semi")
        split_offsets = checkpoint(
            affected.join(invalid_offsets, ["path", "start"], "left_anti")
        )
        reread_entries = checkpoint(
            _read_splits(split_offsets, split_bytes, max_record_bytes)
        )
        entries = entries.join(split_offsets, "path", "left_anti").unionByName(
            reread_entries
        )
    result = WarcReadResult(entries.drop("stop"))
    size = F.coalesce("inner_length", "length")
    n_gaps, gap_bytes = result.gaps().agg(F.count("*"), F.sum(size)).first()
    if n_gaps:
        log.warning(
            "quarantined %d bytes of the archives, in %d gaps", gap_bytes, n_gaps
        )
    return result


def _find_revisits(large_pages: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload, with its `sha1`, `size` and `original` page."""
    sha1 = F.unhex(F.sha1("payload")).alias("sha1")
    size = F.length("payload").alias("size")
    # SHA-1 collisions can be crafted, so a second hash must match too.
    content_key = F.struct(sha1, size, "ref.hash").alias("content")
    page_digests = checkpoint(large_pages.select("page_id", "url", "ref", content_key))
    originals = (
        page_digests.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    return (
        salted_join(
            page_digests, originals, "content", salt_by=["page_id", "url"], how="inner"
        )
        .where("NOT page_id <=> original.page_id")
        .select("page_id", "url", "ref", "content.sha1", "content.size", "original")
    )


def _write_archive(
    folder: str, date: str, level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["payload"])
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if first := list(islice(pages, 1)):
        extension = "warc" if level is None else "warc.gz"
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.{extension}"
        with whole_file(path) as file:
            length = sum(
                file.write(_encode_page_record(page, date, level))
                for page in chain(first, pages)
            )
        yield pa.record_batch({"path": [path], "length": [length]})


def _encode_page_record(page: dict, date: str, level: int | None) -> bytes:
    original = page["original"]
    payload = page["payload"] or b""
    sha1 = page["sha1"] or hashlib.sha1(payload).digest()

    def encode_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(row: dict) -> str:
        name = f"{date} {row['page_id']} {sha1.hex()} {row['url']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": format_sha1_digest(sha1),
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode(
        headers, HTTP_HEAD % (page["size"] or len(payload)) + b"\r\n" + payload, level
    )


def _read_file_entries(
    reader: Callable[..., Iterator[Entry]],
    path: str,
    start: int,
    stop: int,
    max_bytes: int,
) -> Iterator[Entry]:
    with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
        yield from reader(file, start, stop, max_bytes)


def _find_split_offsets(
    files: DataFrame, split_bytes: int, max_bytes: int
) -> DataFrame:
    """Find each file's split `start` offsets: 0, and the first valid record of each later range."""

    def find_first_record(byte_range: dict) -> Iterable[tuple]:
        entries = _read_file_entries(scan, **byte_range, max_bytes=max_bytes)
        return islice(((entry.offset,) for entry in entries if not entry.problem), 1)

    start = F.col("start")
    step = F.lit(split_bytes).cast("long")
    byte_range = F.struct("path", start, F.least(start + step, "length").alias("stop"))
    ranges = (
        files.where(F.col("length") > step)
        .withColumn("start", F.explode(F.sequence(step, F.col("length") - 1, step)))
        .select(*files.columns, byte_range.alias("within"))
        .repartition(files.sparkSession.sparkContext.defaultParallelism)
    )
    later_offsets = flat_map_column(
        ranges, "within", find_first_record, build_schema(start=LongType())
    )
    return files.withColumn("start", F.lit(0)).unionByName(later_offsets)


def _read_splits(
    split_offsets: DataFrame, split_bytes: int, max_bytes: int
) -> DataFrame:
    next_start = F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    splits = split_offsets.select(
        "path", "start", F.coalesce(next_start, "length").alias("stop")
    )
    (total_bytes,) = split_offsets.where("start = 0").agg(F.sum("length")).first()
    n_partitions = max(
        (total_bytes or 0) // split_bytes,
        split_offsets.sparkSession.sparkContext.defaultParallelism,
    )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=ENTRY_SCHEMA
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for entry in _read_file_entries(salvage, **split, max_bytes=max_bytes):
                rows.append((split["path"], split["stop"], *entry))
                size = entry.inner_length or max(
                    entry.length, len(entry.payload or b"")
                )
                buffered_bytes += ENTRY_BYTES + size
                if buffered_bytes >= BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return splits.repartition(n_partitions).mapInArrow(
        read_partition, from_arrow_schema(ENTRY_SCHEMA)
    )
