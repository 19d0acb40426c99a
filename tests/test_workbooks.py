"""Tests for reading workbooks. The invalid files are synthetic."""

import io
import zipfile

import pytest

from tests import build
from tests.compare import sorted_tuples
from tidewaiter.clearance import queries as clearance
from tidewaiter.clearance.address_book import AddressBooks
from tidewaiter.schemas import SENDER_HEADERS
from tidewaiter.sources.xlsx import Workbook
from tidewaiter.streaming.queries import stream_workbook_intake

VALID_WORKBOOK = build.manifest_workbook([build.line(1)])


def test_reads_stored_text_for_every_cell_type():
    shared_strings = (
        '<si><t xml:space="preserve"> shared </t><rPh><t>reading</t></rPh></si>'
        "<si><r><rPr><b/></rPr><t>bold </t></r><r><t>plain</t></r></si><si><t/></si>"
    )
    rows_xml = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        '<c r="E3"><v>5.0000000000000003E-2</v></c><c r="F3"><f>1+1</f><v>2</v></c><c r="G3"/>'
        '<c r="Z3" t="e"><v>#REF!</v></c><c r="AB3" t="inlineStr"><is><t>a_x000D_b</t></is></c>'
        "</row><row/>"
    )
    cells = {
        1: " shared ",
        2: "bold plain",
        5: "5.0000000000000003E-2",
        6: "2",
        26: "#REF!",
    }
    workbook = Workbook(build.workbook({"One": rows_xml}, shared_strings))
    assert list(workbook.rows("One")) == [(3, cells | {28: "a\rb"}), (4, {})]


def test_address_books_use_last_sender_sheet(spark, tmp_path):
    def make_sheet(*codes):
        rows = [{"sender_code": code, "sender_postcode": "518000.0"} for code in codes]
        return build.sheet_data_with_header(SENDER_HEADERS, rows)

    current_sheet = make_sheet("7.0", "7", "7.5", "seven", "1" * 19)
    files = [
        build.upload_row(1, build.workbook({"发件人": make_sheet("1")})),
        build.upload_row(
            2,
            build.workbook(
                {"发件人(旧)": make_sheet("2"), "新发件人": current_sheet, "收件人": ""}
            ),
        ),
        build.upload_row(3, build.workbook({"发件人": make_sheet()})),
        build.upload_row(
            4, build.workbook({"发件人": make_sheet("4"), "发件人备注": ""})
        ),
        build.upload_row(5, build.workbook({"收件人": make_sheet("5")})),
        build.upload_row(6, None),
    ]
    senders = clearance.read_sender_workbooks(
        spark, build.folder(tmp_path, sender_files=files)
    )
    assert sorted_tuples(
        senders, "file_id", "row_no", "sender_code", "sender_postcode"
    ) == [
        (1, 1, 1, "518000"),
        *((2, n, code, "518000") for n, code in enumerate([7, 7, None, None, None], 1)),
    ]
    address_books = AddressBooks(build.table(spark, "sender_files", files))
    assert sorted_tuples(address_books.current, "file_id") == [(2,)] * 5
    assert sorted_tuples(address_books.bad_files, "file_id", "status") == [
        (4, "missing_columns"),
        (5, "no_sheet"),
        (6, "unreadable"),
    ]


def test_amendments_list_items_changed_by_corrected_workbook(spark, tmp_path):
    original = [
        build.line(n, hs_code=code) for n, code in enumerate(["11", "22", "33"])
    ]
    corrected = [
        build.line(1, hs_code="44"),
        build.line(2, hs_code="22", quantity="11"),
        build.line(3, hs_code="11.0", quantity="10.0"),
    ]
    folder = build.folder(
        tmp_path,
        manifest_lines=[
            *original,
            *original,
            build.line(1, 2),
            build.line(1, 3),
            build.line(1, 5, quantity="x"),
        ],
        manifest_files=[
            build.upload_row(1, build.manifest_workbook(corrected)),
            build.upload_row(2, build.manifest_workbook([]), 2),
            build.upload_row(3, None, 3),
            build.upload_row(4, VALID_WORKBOOK, 4),
            build.upload_row(5, VALID_WORKBOOK, 5),
        ],
    )
    assert sorted_tuples(
        clearance.declaration_amendments(spark, folder).drop("vat_no")
    ) == [
        (1, "22", "changed", 10, 11, 20, 22, 5, 5),
        (1, "33", "removed", 10, None, 20, None, 5, None),
        (1, "44", "added", None, 10, None, 20, None, 5),
        (2, "6109100010", "removed", 10, None, 20, None, 5, None),
        (5, "6109100010", "added", None, 10, None, 20, None, 5),
    ]
