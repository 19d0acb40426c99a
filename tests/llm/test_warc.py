"""WARC read and write tests using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import random
import re
import tracemalloc
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1, sha256
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tests.llm import corpus
from tidewaiter.llm import rows
from tidewaiter.llm.warc import REVISIT_PROFILE, list_archives, read_warc, write_warc
from tidewaiter.llm.warc_records import Entry, salvage

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2022, 3, 1, 12, tzinfo=UTC)


def plain_record(block: bytes, more: str = "") -> bytes:
    """Build an uncompressed WARC record as a third-party tool would write it."""
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Date: 2022-03-01T12:00:00Z\r\n"
        f"WARC-Record-ID: <urn:test:{len(block)}>\r\n{more}"
        f"WARC-Block-Digest: SHA-256:{sha256(block).hexdigest()}\r\n"
        f"content-length:{len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def member(block: bytes, level: int = 6) -> bytes:
    return gzip.compress(plain_record(block), level)


def read_entries(archive: bytes, max_bytes: int = 1 << 20) -> list[Entry]:
    return list(salvage(io.BytesIO(archive), 0, len(archive), max_bytes))


DAMAGED = [
    (b"\0" * 20_000, "no_record"),
    (b"WARC/9.9\r\n" + plain_record(b"x")[10:], "no_record"),
    (gzip.compress(b"not a record"), "no_record"),
    (member(b"x")[:-8] + b"\0" * 8, "bad_gzip"),
    (gzip.compress(plain_record(b"x" * 50)[:-10]), "truncated"),
    (plain_record(b"x", "no colon\r\n"), "bad_header"),
    (plain_record(b"x").replace(b"WARC-Date", b"Date"), "bad_header"),
    (plain_record(b"x").replace(b"length:1", b"length:-1"), "bad_header"),
    (plain_record(b"x")[:25], "bad_header"),
    (plain_record(b"x").replace(b"length:1", b"length:9"), "bad_length"),
    (plain_record(b"right").replace(b"right", b"wrong"), "bad_digest"),
    (plain_record(b"x").replace(b"length:1", b"length:99999999999"), "too_large"),
    (member(b"\0" * 3_000_000), "too_large"),
]


@pytest.mark.parametrize("pack", [plain_record, member])
@pytest.mark.parametrize(
    "damaged, problem", DAMAGED, ids=[problem for _, problem in DAMAGED]
)
def test_validation_failure_quarantines_only_corrupt_bytes(pack, damaged, problem):
    before, after = pack(b"before"), pack(b"after")
    first, gap, last = read_entries(before + damaged + after)
    assert (first.payload, last.payload) == (b"before", b"after")
    assert gap == Entry(len(before), len(damaged), problem)


@pytest.mark.parametrize("pack", [plain_record, member])
def test_recovers_from_truncation_at_any_offset(pack):
    complete = pack(b"some text")
    for prefix_len in range(1, len(complete) - 4):
        _, gap = read_entries(complete + complete[:prefix_len])
        assert gap[:2] == (len(complete), prefix_len)
        gap, record = read_entries(complete[:prefix_len] + complete)
        assert (gap.length, record.payload) == (prefix_len, b"some text")


def test_finds_record_start_across_search_window_boundary():
    for junk_len in range(8170, 8210):
        gap, record = read_entries(b"W" * junk_len + plain_record(b"x"))
        assert (gap.length, record.payload) == (junk_len, b"x")


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=60), min_size=1, max_size=8), st.booleans(), st.data()
)
def test_recovers_intact_records_and_accounts_for_every_byte(blocks, compressed, data):
    serialized = list(map(member if compressed else plain_record, blocks))
    archive = bytearray(b"".join(serialized))
    corrupt_offsets = data.draw(st.sets(st.integers(0, len(archive) - 1), max_size=4))
    for offset in corrupt_offsets:
        archive[offset] ^= data.draw(st.integers(1, 255))
    entries = read_entries(archive)
    ends = accumulate((entry.length for entry in entries), initial=0)
    assert list(ends) == [*(entry.offset for entry in entries), len(archive)]
    recovered = {entry.offset: entry.payload for entry in entries if not entry.problem}
    starts = list(accumulate(map(len, serialized), initial=0))
    assert recovered.items() <= dict(zip(starts, blocks)).items()
    for start, end in zip(starts, starts[1:]):
        assert start in recovered or not corrupt_offsets.isdisjoint(range(start, end))


def test_parses_folded_and_repeated_headers_in_multi_record_member():
    fields = (
        "Note: one\r\n\ttwo\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
    )
    first, second = read_entries(
        gzip.compress(plain_record(b"1", fields) + plain_record(b"2"))
    )
    assert (first.headers["note"], first.headers["warc-concurrent-to"]) == (
        "one two",
        "<a>, <b>",
    )
    assert (first.payload, second.payload, first[:2]) == (b"1", b"2", second[:2])


@pytest.mark.parametrize(
    "damaged, problem", [case for case in DAMAGED if case[0][0] != 0x1F]
)
def test_quarantines_only_corrupt_record_in_multi_record_member(damaged, problem):
    before = plain_record(b"before")
    gzipped = gzip.compress(before + damaged + plain_record(b"after"))
    junk, first, gap, second, more_junk, last = read_entries(
        b"junk" + gzipped + b"?" + member(b"z")
    )
    assert (first.payload, second.payload, last.payload) == (b"before", b"after", b"z")
    assert (gap[:3], gap[-2:]) == (
        (4, len(gzipped), problem),
        (len(before), len(damaged)),
    )
    assert (junk, more_junk) == (
        Entry(0, 4, "no_record"),
        Entry(4 + len(gzipped), 1, "no_record"),
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=60), min_size=1, max_size=8), st.data())
def test_corrupt_archive_yields_same_entries_after_whole_file_gzip(blocks, data):
    archive = bytearray(b"".join(map(plain_record, blocks)))
    for offset in data.draw(st.sets(st.integers(0, len(archive) - 1), max_size=4)):
        archive[offset] ^= data.draw(st.integers(1, 255))
    archive = plain_record(b"sound") + b"junk" + archive
    unpacked = [
        Entry(*entry[-2:], *entry[2:-2])
        for entry in read_entries(gzip.compress(archive))
    ]
    assert unpacked == read_entries(archive)


def test_truncated_multi_record_member_yields_preceding_records():
    blocks = [corpus.prose(n, 20).encode() for n in range(5)]
    gzipped = gzip.compress(b"".join(map(plain_record, blocks)))
    for prefix_len in range(1, len(gzipped)):
        decompressed = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
            gzipped[:prefix_len]
        )
        *records, gap, last = read_entries(gzipped[:prefix_len] + member(b"resumed"))
        assert [record.payload for record in records] == blocks[
            : decompressed.count(b"WARC/1.0\r\n")
        ][:-1]
        assert gap.problem and (gap[:2], last.payload) == ((0, prefix_len), b"resumed")


def test_rejects_multi_record_member_with_bad_checksum():
    damaged = gzip.compress(plain_record(b"1") + plain_record(b"2"))[:-8] + bytes(8)
    assert read_entries(damaged) == [Entry(0, len(damaged), "bad_gzip")]


def test_streams_oversized_member_with_bounded_memory():
    rng, limit = random.Random(0), 100_000
    records = (plain_record(rng.randbytes(10_000).hex().encode()) for _ in range(500))
    archive = gzip.compress(b"".join(records), 1)
    tracemalloc.start()
    sizes = [
        len(entry.payload)
        for entry in salvage(io.BytesIO(archive), 0, len(archive), limit)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [20_000] * 500 and peak < 5 * limit


def test_recovers_member_spanning_multiple_splits(spark, tmp_path, caplog):
    blocks = [corpus.prose(n, 200).encode() for n in range(20)]
    first, *middle, last = map(plain_record, blocks)
    gzipped = gzip.compress(first + b"junk" + b"".join(middle))
    (path := tmp_path / "whole.warc.gz").write_bytes(gzipped + gzip.compress(last))
    result = read_warc(
        list_archives(spark, str(tmp_path)), split_bytes=len(gzipped) // 4
    )
    assert sorted_tuples(result.records(), "payload") == sorted(zip(blocks))
    assert sorted_tuples(result.gaps()) == [
        (str(path), 0, len(gzipped), "no_record", len(first), 4)
    ]
    assert "quarantined 4 bytes of the archives, in 1 gaps" in caplog.messages


def test_parallel_read_of_corrupt_archives_matches_sequential_read(
    spark, tmp_path, caplog
):
    rng, folder, expected = random.Random(0), tmp_path / "old crawl 档案", []
    folder.mkdir()
    for name, pack in {
        "a.warc": plain_record,
        "b.warc.gz": lambda block: member(block, 0),
    }.items():
        chunks = [pack(corpus.prose(n, 40).encode()) for n in range(30)]
        # A nested archive long enough to cross a split boundary must remain its page's payload.
        chunks += [pack(b"".join(chunks)), rng.randbytes(12_000), chunks[0][:-40]]
        rng.shuffle(chunks)
        (folder / name).write_bytes(b"".join(chunks))
        expected += [
            (str(folder / name), entry) for entry in read_entries(b"".join(chunks))
        ]
    (folder / "empty.warc").touch()

    archives = list_archives(spark, str(folder))
    result = read_warc(archives.union(archives), split_bytes=5000)
    valid = [
        (path, *entry[:2], entry.payload)
        for path, entry in expected
        if not entry.problem
    ]
    gaps = [(path, *entry[:3], None, None) for path, entry in expected if entry.problem]
    assert len(valid) == 62
    assert (
        sorted_tuples(result.records(), "path", "offset", "length", "payload") == valid
    )
    assert sorted_tuples(result.gaps()) == gaps
    gap_bytes = sum(length for _, _, length, *_ in gaps)
    assert (
        f"quarantined {gap_bytes} bytes of the archives, in {len(gaps)} gaps"
        in caplog.messages
    )


@pytest.mark.parametrize("gzip_level, broadcast_keys", [(4, 1000), (None, 0)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, gzip_level, broadcast_keys
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", broadcast_keys)
    large = "é" * 500
    small = "é" * 499 + "e"
    longest = corpus.prose(0, 150_000)
    url = "https://example.org/?a=%20#b"
    pages = [
        ((3, url, large), "revisit", 8),
        ((8, url, large), "response", None),
        ((8, url, large), "response", None),
        ((None, url, large), "revisit", 8),
        ((3, url, small), "response", None),
        ((4, url, small), "response", None),
        ((5, None, None), "response", None),
        ((6, "http://example.org/é\r\nWARC-Type: x", ""), "response", None),
        ((7, url, plain_record(b"inside").decode()), "response", None),
        ((-(2**63), url, longest), "revisit", 2**63 - 1),
        ((2**63 - 1, url, longest), "response", None),
        *(((n, url, "x" * 1000), "revisit", 400) for n in range(100, 400)),
        ((400, url, "x" * 1000), "response", None),
    ]
    pages_df = spark.createDataFrame([page for page, *_ in pages], SCHEMA)
    pages_df = corpus.with_conflicting_columns(pages_df, "payload", "original", "path")
    archives = write_warc(pages_df, f"{tmp_path}/out", NOON, gzip_level=gzip_level)
    assert sorted_tuples(archives) == sorted_tuples(
        list_archives(spark, f"{tmp_path}/out")
    )

    result = read_warc(archives)
    actual = result.pages(html=F.col("payload").cast("string")).toArrow()
    assert sorted_tuples(result.gaps()) == []
    assert sorted(
        sorted_tuples(actual, "page_id", "html", "record_type", "refers_to"), key=repr
    ) == sorted(
        ((page_id, html or "", *metadata) for (page_id, _, html), *metadata in pages),
        key=repr,
    )
    urls = dict(sorted_tuples(actual, "page_id", "url"))
    assert (urls[4], urls[5]) == (url, "about:blank")
    assert urls[6] == "http://example.org/%C3%A9%0D%0AWARC-Type:%20x"


def test_output_follows_warc_spec_and_revisit_is_kept_if_original_is_corrupt(
    spark, tmp_path
):
    html = "<p>" * 400
    pages = spark.createDataFrame(
        [(n, f"http://example.org/{n}", html) for n in (1, 2)], SCHEMA
    )
    archives = write_warc(pages, f"{tmp_path}/out", NOON)
    paths = [Path(path) for path, _ in sorted_tuples(archives)]
    written = [
        gzip.decompress(path.read_bytes()).decode().split("\r\n\r\n") for path in paths
    ]
    (response, http_header, body, _), (
        revisit,
        revisit_http_header,
        revisit_body,
        _,
    ) = written
    response, revisit = (
        dict(re.findall(r"\n(.+?): ([^\r]+)", header)) for header in (response, revisit)
    )
    digest = f"sha1:{b32encode(sha1(html.encode()).digest()).decode()}"
    assert (body, revisit_body, revisit_http_header) == (html, "", http_header)
    assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"] == digest
    assert int(response["Content-Length"]) == len(http_header) + 4 + len(html)
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/2"
    assert revisit["WARC-Date"] == "2022-03-01T12:00:00Z"

    paths[0].write_bytes(paths[0].read_bytes()[::-1])
    actual = read_warc(archives).pages(size=F.length("payload"))
    assert sorted_tuples(actual, "page_id", "refers_to", "size") == [(1, None, None)]
    with pytest.raises(FileExistsError):
        write_warc(pages, f"{tmp_path}/out", NOON)


def test_revisit_without_refers_to_is_resolved_by_payload_digest(spark, tmp_path):
    def build_record(page_id: int, payload: bytes, profile: str = "") -> bytes:
        fields = f"Page-ID: {page_id}\r\nWARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}\r\n"
        if not profile:
            return plain_record(payload, fields).replace(b"resource", b"response")
        revisit = plain_record(b"", f"{fields.upper()}WARC-Profile: {profile}\r\n")
        return revisit.replace(b"resource", b"revisit")

    records = [
        build_record(1, b"same"),
        build_record(2, b"same"),
        build_record(3, b"same", REVISIT_PROFILE),
        build_record(4, b"stored elsewhere", REVISIT_PROFILE),
        build_record(
            5, b"same", REVISIT_PROFILE.rpartition("/")[0] + "/server-not-modified"
        ),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    actual = read_warc(list_archives(spark, str(tmp_path))).pages(
        content=F.col("payload")
    )
    assert sorted_tuples(actual, "page_id", "refers_to", "content") == [
        (1, None, b"same"),
        (2, None, b"same"),
        (3, 2, b"same"),
        (4, None, None),
        (5, None, None),
    ]


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives = write_warc(spark.createDataFrame([], SCHEMA), f"{tmp_path}/out", NOON)
    assert sorted_tuples(archives) == sorted_tuples(read_warc(archives).pages()) == []
