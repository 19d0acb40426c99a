"""Check that streaming matches batch results despite late rows, duplicates and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import build
from tests.compare import get_query_plan, sorted_tuples
from tidewaiter.sources.tables import load
from tidewaiter.streaming import history, lines, queries, uploads
from tidewaiter.streaming.runner import arrivals, replay


def deliver(landing_dir: Path, table: str, rows: list[dict], suffix: str = "") -> None:
    folder = landing_dir / f"{table}{suffix}"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        build.arrow(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def test_late_line_merges_two_deliveries(spark, tmp_path, store):
    def process_batch(*minutes):
        rows = [
            build.line(minute, received_at=build.at(minutes=minute))
            for minute in minutes
        ]
        deliver(tmp_path, "manifest_lines", rows)
        stream = arrivals(spark, str(tmp_path / "manifest_lines"), "manifest_lines")
        lines.keep_deliveries(stream, store).awaitTermination()
        return sorted_tuples(store.read("deliveries"), "is_addition", "line_count")

    assert process_batch(0, 60, 91) == [(False, 1), (True, 1), (True, 1)]
    assert process_batch(30, 60) == [(False, 3), (True, 1)]


def test_deduplication_history_is_compact_and_filtered_by_manifest(
    spark, tmp_path, store
):
    line_numbers = [*range(1, 640), -1, -64, 2**63 - 1]
    for batch in (line_numbers[::2], line_numbers):
        deliver(
            tmp_path,
            "manifest_lines",
            [build.line(n, m) for n in batch for m in (1, 2)],
        )
        stream = arrivals(spark, str(tmp_path / "manifest_lines"), "manifest_lines")
        query = lines.keep_daily_intake(stream, store)
        query.awaitTermination()
    assert sorted_tuples(store.read("daily_intake"), "accepted") == [
        (2 * len(line_numbers),)
    ]
    assert query.lastProgress["stateOperators"] == []
    seen_lines = history.read_history(
        store.change(), history.SEEN_LINES_TABLE, spark.sql("SELECT 2L manifest_id")
    )
    assert seen_lines.count() <= 2 * 12
    assert "EqualTo(manifest_id,2)" in get_query_plan(seen_lines)


def test_stale_or_unreadable_workbook_does_not_overwrite_latest(spark, tmp_path, store):
    def make_upload(file_id, manifest_id, line_count):
        rows = [
            *(build.line(n) for n in range(line_count)),
            build.line(9, quantity="x"),
        ]
        return build.upload_row(file_id, build.manifest_workbook(rows), manifest_id)

    batches = [
        [
            make_upload(5, 1, 2),
            make_upload(6, 2, 3),
            make_upload(1, 3, 1),
            build.upload_row(2, None, 4),
        ],
        [
            make_upload(4, 1, 9),
            build.upload_row(8, None, 1),
            make_upload(7, 2, 0),
            make_upload(9, 3, 4),
        ],
    ]
    for files in batches:
        deliver(tmp_path, "manifest_files", files)
        stream = arrivals(spark, str(tmp_path / "manifest_files"), "manifest_files")
        uploads.keep_current_lines(stream, store).awaitTermination()
    assert sorted_tuples(uploads.summarize_intake(store.snapshot())) == [
        (1, 3, 1, 5, 2, 40, 10),
        (2, 2, 0, 7, 0, 0, 0),
        (3, 2, 0, 9, 4, 80, 20),
        (4, 1, 1, None, 0, 0, 0),
    ]
    assert sorted_tuples(store.read("bad_files"), "file_id") == [(2,), (8,)]
    assert store.read("rejected_lines").count() == 6


@pytest.mark.parametrize("row_count, batches", [(0, 1), (60, 3)])
def test_replay_splits_input_into_micro_batches(
    spark, tmp_path, store, row_count, batches
):
    folder = build.folder(
        tmp_path / "input", manifest_lines=list(map(build.line, range(row_count)))
    )
    stream = replay(spark, folder, "manifest_lines")
    lines.keep_daily_intake(stream, store).awaitTermination()
    assert store.version == batches
    assert (
        sum(count for (count,) in sorted_tuples(store.read("daily_intake"), "accepted"))
        == row_count
    )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, store):
    for n in range(6):
        deliver(tmp_path, "manifest_lines", [build.line(n)], suffix=".parquet")
    query = lines.keep_deliveries(replay(spark, str(tmp_path), "manifest_lines"), store)
    query.awaitTermination()
    assert str(tmp_path) in query.lastProgress["sources"][0]["description"]
    assert (store.version, sorted_tuples(store.read("deliveries"), "line_count")) == (
        3,
        [(6,)],
    )
