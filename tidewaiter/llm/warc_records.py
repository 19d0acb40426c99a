"""Byte-level encoding, validation and recovery of WARC records (ISO 28500) inside Python tasks."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from tidewaiter.llm.gzip_member import GzipMember

MANDATORY_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
DIGESTS = {"md5", "sha1", "sha256", "sha512"}
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_BYTES = len(_VERSIONS[0])
_RECORD_START = re.compile(b"|".join(map(re.escape, [_GZIP_MAGIC, *_VERSIONS])))
_FIELD = re.compile(r"([!-9;-~]+):(.*)\r\n")
_READ_BYTES = 1 << 13


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


class Entry(NamedTuple):
    """A byte range of an archive: a valid record, or a gap with the `problem` found at its start.

    An entry recovered from within a gzip member has that member's `offset` and `length`, and its
    own `inner_offset` and `inner_length` in the decompressed bytes.
    """

    offset: int
    length: int
    problem: str | None
    headers: dict[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    inner_offset: int | None = None
    inner_length: int | None = None


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def encode(headers: Mapping[str, object], block: bytes, level: int | None) -> bytes:
    """Encode a record, omitting null headers, as its own gzip member unless `level` is None."""
    integrity_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **integrity_headers}.items()
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields if value is not None
    )
    record = b"".join(
        [_VERSIONS[-1], header_text.encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return record if level is None else gzip.compress(record, level, mtime=0)


def salvage(file: BinaryIO, start: int, end: int, max_bytes: int) -> Iterator[Entry]:
    """Yield the valid records that start in a byte range of an archive, and the gaps between them.

    Gaps reported by `scan` are rescanned for gzip members that failed as a whole but still contain
    valid records, such as an archive that was compressed as a single member.
    """
    for entry in scan(file, start, end, max_bytes):
        yield from (
            _recover_gap_entries(file, entry, max_bytes) if entry.problem else [entry]
        )


def scan(file: BinaryIO, start: int, end: int, max_bytes: int) -> Iterator[Entry]:
    """Yield the entries that start in a byte range. A gzip member passes or fails as a whole."""
    return _scan_records(file, start, end, lambda: _read_next_records(file, max_bytes))


def _scan_records(
    file: BinaryIO, start: int, end: int, read_records: Callable[[], list[tuple]]
) -> Iterator[Entry]:
    """Call `read_records` at each offset where a record may start.

    After a failed check, none of the record's metadata is trusted. The scan resumes from its second
    byte, trying each gzip member or version line in turn until one passes all checks.
    """
    offset, gap = start, None
    while offset < end:
        file.seek(offset)
        try:
            records = read_records()
        except CorruptRecordError as error:
            gap = gap or Entry(offset, end - offset, str(error))
            offset = _find_next_record_start(file, offset + 1, end)
            continue
        length = file.tell() - offset
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (Entry(offset, length, None, *record) for record in records)
        offset, gap = offset + length, None
    if gap:
        yield gap


def _recover_gap_entries(file: BinaryIO, gap: Entry, max_bytes: int) -> Iterator[Entry]:
    """Yield entries from a gap's gzip members that contain a valid record, and remaining gaps."""
    offset = gap.offset
    emitted_end = gap.offset
    end = gap.offset + gap.length
    while offset < end:
        member_entries = _scan_gzip_member(file, offset, end, max_bytes)
        # Gaps are never consecutive, so two entries are enough to tell whether any record is valid.
        first_entries = list(islice(member_entries, 2))
        if all(entry.problem for entry in first_entries):
            offset = _find_next_record_start(file, offset + 1, end)
            continue
        yield from chain(
            scan(file, emitted_end, offset, max_bytes), first_entries, member_entries
        )
        offset = emitted_end = offset + first_entries[0].length
    yield from (
        [gap] if emitted_end == gap.offset else scan(file, emitted_end, end, max_bytes)
    )


def _scan_gzip_member(
    file: BinaryIO, offset: int, end: int, max_bytes: int
) -> Iterator[Entry]:
    """Scan a gzip member like a plain archive, unless its compressed bytes are known to be corrupt.

    One corrupt byte there propagates into later headers, which no digest covers. In a member that
    is only truncated, a record is accepted if the next record's version line follows it, so the
    truncation is reported as a gap.
    """
    probe = GzipMember(file, offset, end)
    member = GzipMember(file, offset, end)
    try:
        probe.skip_to_end()
    except zlib.error:
        return

    def read_records() -> list[tuple]:
        record = _parse_record(member, max_bytes)
        if not probe.is_whole and member.peek(_VERSION_BYTES) not in _VERSIONS:
            raise CorruptRecordError("truncated")
        return [record]

    member_range = {"offset": offset, "length": probe.packed_bytes}
    for entry in _scan_records(member, 0, probe.tell(), read_records):
        yield entry._replace(
            **member_range, inner_offset=entry.offset, inner_length=entry.length
        )


def _find_next_record_start(file: BinaryIO, offset: int, end: int) -> int:
    for chunk_start in range(offset, end, _READ_BYTES):
        file.seek(chunk_start)
        if match := _RECORD_START.search(file.read(_READ_BYTES + _VERSION_BYTES)):
            return chunk_start + match.start()
    return end


def _read_next_records(file: BinaryIO, max_bytes: int) -> list[tuple]:
    """Read one uncompressed record, or all the records in one gzip member."""
    magic = file.read(len(_GZIP_MAGIC))
    file.seek(-len(magic), io.SEEK_CUR)
    if magic != _GZIP_MAGIC:
        return [_parse_record(file, max_bytes)]
    content = _decompress_member(file, max_bytes)
    member = io.BytesIO(content)
    records = [_parse_record(member, max_bytes)]
    while member.tell() < len(content):
        records.append(_parse_record(member, max_bytes))
    return records


def _decompress_member(file: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error as error:
            raise CorruptRecordError("bad_gzip") from error
        if content.tell() > max_bytes:
            raise CorruptRecordError("too_large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content.getvalue()


def _parse_record(
    stream: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], bytes | None, bytes]:
    if stream.read(_VERSION_BYTES) not in _VERSIONS:
        raise CorruptRecordError("no_record")
    headers = _parse_headers(stream, max_bytes)
    if (length := int(headers["content-length"])) > max_bytes:
        raise CorruptRecordError("too_large")
    block = stream.read(length)
    trailer = stream.read(len(BLANK_LINE))
    if trailer != BLANK_LINE:
        raise CorruptRecordError(
            "bad_length" if len(trailer) == len(BLANK_LINE) else "truncated"
        )
    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    # The payload digest of a revisit or a segment covers bytes stored in other records.
    has_external_payload = (
        headers["warc-type"] == "revisit" or "warc-segment-number" in headers
    )
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and not has_external_payload:
        _check_digest(headers["warc-payload-digest"], payload)
    return headers, http_head, payload


def _parse_headers(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    """Parse fields by lowercase name. A duplicate mandatory one means two records ran together."""
    headers, name = {}, None
    while (raw := stream.readline(max_bytes)) != b"\r\n":
        max_bytes -= len(raw)
        line = raw.decode(errors="replace")
        if not line.endswith("\n"):
            raise CorruptRecordError("truncated" if max_bytes else "too_large")
        if field := _FIELD.fullmatch(line):
            name, value = field[1].lower(), field[2].strip()
            if name in headers and name in MANDATORY_HEADERS:
                raise CorruptRecordError("bad_header")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            raise CorruptRecordError("bad_header")
    if not (
        MANDATORY_HEADERS <= headers.keys()
        and re.fullmatch("[0-9]{1,18}", headers["content-length"])
    ):
        raise CorruptRecordError("bad_header")
    return headers


def _check_digest(labelled_digest: str, content: bytes) -> None:
    """Verify a base32 or hexadecimal digest. Digests with an unknown algorithm are skipped."""
    label, _, value = labelled_digest.lower().partition(":")
    if (algorithm := label.replace("-", "")) in DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError("bad_digest")
