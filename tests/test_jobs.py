"""End-to-end job tests covering published output, invalid input, reruns and interruptions."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import build
from tests.compare import run_reference_sql, sorted_tuples
from tidewaiter.plans import audit, clearance, dispatch, fetch, queries
from tidewaiter.schemas import SchemaError
from tidewaiter.sources.services import (
    PAGE_LOOKUP,
    STATISTICS_LOOKUP,
    TRANSLATION_LOOKUP,
    ArchiveLookupService,
    WebLookupService,
)


@pytest.fixture
def uploaded(tmp_path) -> str:
    lines = [
        build.line(1, hs_code="11"),
        build.line(2, hs_code="22", vat_no="FR02"),
        build.line(3, hs_code="33"),
        build.line(4, carton_id=None),
    ]
    return build.folder(
        tmp_path / "input",
        manifest_files=[
            build.upload_row(1, build.manifest_workbook(lines[:1])),
            build.upload_row(2, build.manifest_workbook(lines)),
            build.upload_row(3, None),
            build.upload_row(4, build.manifest_workbook([]), 2),
            build.upload_row(5, None, 3),
        ],
        tariff=[
            build.tariff_row(1, "11", "1"),
            build.tariff_row(2, "22", anti_dumping="anti-dumping"),
        ],
        tariff_files=[build.upload_row(1, "hscode\timport_euro_kg\n11\t100")],
        manifest_params=[build.request_row(1, sender_code=7)],
        sender_files=[
            build.upload_row(
                n, build.address_book([{"sender_code": "7.0", "sender_name": name}])
            )
            for n, name in enumerate(["Old Ltd", "New Ltd"])
        ],
    )


def test_audit_from_files_uses_current_workbooks_and_updated_tariff(spark, uploaded):
    assert sorted_tuples(queries.audit_from_files(spark, uploaded)) == [
        (1, 2, 3, 1, 3, 1, 1, 1),
        (2, 4, 0, 0, 0, 0, 0, 0),
    ]


def test_clearance_from_files_uses_current_workbooks_and_latest_address_book(
    spark, uploaded
):
    summary = queries.clearance_from_files(spark, uploaded)
    assert sorted_tuples(
        summary, "manifest_id", "house_bill", "cartons", "sender_name"
    ) == [
        (1, "", 3, None),
        (1, "784-1-HBL-1", 2, "New Ltd"),
        (1, "784-1-HBL-2", 1, "New Ltd"),
    ]


def test_only_completed_requests_produce_output_and_rerun_is_idempotent(
    spark, tmp_path, store
):
    folder = build.folder(
        tmp_path / "input",
        manifest_lines=[
            *(build.line(1, n) for n in (1, 2, 3)),
            build.line(1, 4, quantity=None),
        ],
        manifest_params=[
            build.request_row(1, 1, "1"),
            build.request_row(2, 1, " 1 "),
            build.request_row(3, 2, "2"),
            build.request_row(4, 3, "１"),
            build.request_row(5, 4, "2"),
        ],
    )
    for _ in range(2):
        output = dispatch.run_requests(spark, folder, store.root, build.AS_OF)
    assert sorted_tuples(output.read("request_log")) == [
        (1, 1, "audit", "superseded", None),
        (2, 1, "audit", "done", 1),
        (3, 2, "clearance", "done", 1),
        (4, 3, None, "bad_option", None),
        (5, 4, "clearance", "no_lines", None),
    ]
    for table, manifest_id in {
        "detail": 1,
        "invoice_lines": 2,
        "rejected_lines": 4,
    }.items():
        assert sorted_tuples(output.read(table), "manifest_id") == [(manifest_id,)]


def test_invalid_inputs_raise_schema_error_before_any_write(spark, tmp_path, store):
    with pytest.raises(SchemaError, match="no manifest_lines.parquet"):
        dispatch.run_requests(spark, str(tmp_path), store.root, build.AS_OF)
    folder = build.folder(tmp_path / "input")
    invalid_table = build.arrow("tariff_pages", []).rename_columns({"page_id": "cn8"})
    pq.write_table(invalid_table, f"{folder}/trade_stats.parquet")
    with pytest.raises(
        SchemaError, match="response_id is missing; column cn8 is bigint"
    ):
        dispatch.run_requests(spark, folder, store.root, build.AS_OF)
    assert not Path(store.root).exists()


def test_resumed_clearance_processes_two_manifests_across_two_attempts(spark, tmp_path):
    lines = [
        build.line(1, 5),
        build.line(1, 6),
        *(build.line(1, n, quantity="x") for n in (1, 2, 9)),
    ]
    result = queries.resume_clearance_pack(
        spark, build.folder(tmp_path, manifest_lines=lines)
    )
    assert sorted_tuples(result) == [
        (5, 1, 1, 1, 20, 1300, 1),
        (6, 1, 1, 1, 20, 1300, 2),
    ]


def test_archive_fetch_resolves_same_codes_as_audit(spark, sample):
    report = queries.fetch_missing_lookups(spark, sample).toArrow()
    failed = set(
        sorted_tuples(
            run_reference_sql("unresolved_codes", sample), "hs_code", "failed_step"
        )
    )
    resolved = {
        (code, None)
        for (code,) in sorted_tuples(
            run_reference_sql("enrich_missing_codes", sample), "hs_code"
        )
    }
    assert sorted_tuples(report, "hs_code", "failed_step") == sorted(failed | resolved)
    assert ("page", "not in the archive") in sorted_tuples(
        report, "failed_step", "page_error"
    )


def test_resumed_fetch_requests_only_missing_keys(spark, store):
    class FlakyService:
        def __init__(self, calls_left):
            self.calls_left = calls_left

        def ask(self, lookup, keys):
            self.calls_left -= 1
            if self.calls_left < 0:
                raise ConnectionError
            requested.extend((lookup.table, key) for (key,) in sorted_tuples(keys))
            return archive.ask(lookup, keys)

    requested = []
    codes = [f"95030070{n}0" for n in range(8)]
    responses = {
        PAGE_LOOKUP: [build.page(n, code) for n, code in enumerate(codes)],
        STATISTICS_LOOKUP: [],
        TRANSLATION_LOOKUP: [],
    }
    archive = ArchiveLookupService(
        {
            lookup.table: build.table(spark, lookup.table, rows)
            for lookup, rows in responses.items()
        }
    )
    lines = [
        build.line(n, hs_code=code) for n, code in enumerate([*codes, *codes, "11"])
    ]
    inputs = (
        build.table(spark, "manifest_lines", lines),
        build.table(spark, "tariff", [build.tariff_row(1, "11")]),
    )
    with pytest.raises(ConnectionError):
        fetch.Fetcher(FlakyService(1), store, answers_per_commit=4).fetch_missing(
            *inputs
        )
    assert 0 < len(requested) < len(codes)
    fetch.Fetcher(FlakyService(3), store).fetch_missing(*inputs)
    fetch.Fetcher(FlakyService(0), store).fetch_missing(*inputs)
    assert sorted(requested) == [
        *(("tariff_pages", code) for code in codes),
        ("trade_stats", "95030070"),
        ("translations", "Toys"),
    ]


def test_url_fetch_records_failures_and_can_retry_them(spark, tmp_path, store):
    (tmp_path / "tariff_pages-11").write_text(build.page_html("Toys &amp; kites"))
    (tmp_path / "translations-Toys & kites").write_text(
        json.dumps({"segments": [{"dst": "玩具"}]})
    )
    urls = {
        lookup.table: f"{tmp_path.as_uri()}/{lookup.table}-{{}}"
        for lookup in (PAGE_LOOKUP, STATISTICS_LOOKUP, TRANSLATION_LOOKUP)
    }
    lines = build.table(
        spark, "manifest_lines", [build.line(n, hs_code=str(n)) for n in (11, 22)]
    )
    tariff = build.table(spark, "tariff", [])

    def run_fetch(**options):
        fetcher = fetch.Fetcher(
            WebLookupService(urls, pause_seconds=0), store, **options
        )
        fetched = fetcher.fetch_missing(lines, tariff)
        resolutions = fetch.load_fetched_lookups(fetched).resolve(
            lines, tariff, build.AS_OF
        )
        return sorted_tuples(fetch.build_fetch_report(fetched, resolutions).drop("cn8"))

    page_failure = ("22", False, "page", "URLError", None, None)
    assert run_fetch() == [
        ("11", False, "statistics", None, None, "URLError"),
        page_failure,
    ]
    (tmp_path / "trade_stats-11").write_text(build.import_statistics_body(("BE", 1, 1)))
    assert run_fetch(retry_failures=True) == [
        ("11", True, None, None, None, None),
        page_failure,
    ]
