"""Builders for small test inputs. All companies, numbers, addresses and pages are fictitious."""

import io
import json
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidewaiter.schemas import INPUT_SCHEMAS, MANIFEST_HEADERS, SENDER_HEADERS

AS_OF = date(2022, 7, 15)

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(**offset: float) -> datetime:
    """Return 2022-03-01 20:00 UTC plus a `timedelta` offset such as `days` or `minutes`."""
    return datetime(2022, 3, 1, 20, tzinfo=UTC) + timedelta(**offset)


def arrow(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named input table. Missing columns default to null."""
    return spark.createDataFrame(arrow(name, rows), INPUT_SCHEMAS[name])


def folder(path: Path, **tables: list[dict]) -> str:
    """Write all input tables to `path` as Parquet. Tables that are not provided are empty."""
    path.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(arrow(name, tables.get(name, [])), path / f"{name}.parquet")
    return str(path)


def line(line_no: int, manifest_id: int = 1, **cells) -> dict:
    """Build a manifest line with valid defaults, overridden by `cells`."""
    return {
        "manifest_id": manifest_id,
        "line_no": line_no,
        "received_at": at(),
        "carton_id": f"CTN{line_no:04d}",
        "unit_price": "2",
        "quantity": "10",
        "gross_kg": "5",
        "hs_code": "6109100010",
        "name_en": "T-shirt",
        "name_zh": "T恤",
        "waybill_no": "WB1",
        "vat_no": "BE01",
        "master_bill": "784-1",
        "consignee": "Example BV",
        "eori": "BEX01",
    } | cells


def tariff_row(
    row_no: int, hs_code: str | None, price: str | None = None, **overrides
) -> dict:
    benchmark = None if price is None else Decimal(price)
    return {
        "row_no": row_no,
        "hs_code": hs_code,
        "import_eur_kg": benchmark,
    } | overrides


def request_row(
    request_id: int, manifest_id: int = 1, job_option: str | None = "2", **overrides
) -> dict:
    return {
        "request_id": request_id,
        "manifest_id": manifest_id,
        "entered_at": at(),
        "job_option": job_option,
    } | overrides


def section(title: str, *measures: tuple[str, str, str]) -> str:
    """Build the HTML for a tariff page section from (area, type, rate) measures."""
    rows = "".join(
        f"{area}\n\n{measure_type}\n\n<b>{rate}</b>" + "\n" * 16
        for area, measure_type, rate in measures
    )
    return (
        f'<div class="panel meas-header">{title}'
        + "\n" * 19
        + f"<div>{rows}</div></div>"
    )


def page_html(
    description: str = "Toys", duty: str | None = "4.70 %", china: bool = False
) -> str:
    measures = [("ERGA OMNES", "Third country duty" + " " * 8, duty)] if duty else []
    measures += [("CN - China", "Additional duty", "48.50 %")] * china
    return (
        '<span class="smaller-title">9503 00 7000</span>'
        f'<ul class="nostyle"><li>{description}</li></ul>'
        '<table class="table-nopadding"><td>Footnotes:TN701</td></table>'
        '<table class="table-nopadding bottom-aligned"><td>Supplementary unit:p/st</td></table>'
        + section("Tariff measures", *measures)
    )


def page(page_id: int, hs_code: str, fetched_at: datetime = at(), **content) -> dict:
    html = content["html"] if "html" in content else page_html(**content)
    return {
        "page_id": page_id,
        "hs_code": hs_code,
        "fetched_at": fetched_at,
        "html": html,
    }


def import_statistics_body(*entries: tuple) -> str:
    """Build an import statistics JSON response body from (country, value, weight) entries."""
    rows = [
        {
            "country": country,
            "samples": {"2021": {"importValue": value, "importQuantity": weight}},
        }
        for country, value, weight in entries
    ]
    return json.dumps({"rows": rows})


def response(
    response_id: int, cn8: str, body: str | None, fetched_at: datetime = at()
) -> dict:
    return {
        "response_id": response_id,
        "cn8": cn8,
        "fetched_at": fetched_at,
        "body": body,
    }


def translation(translation_id: int, text: str, *translated_texts: str | None) -> dict:
    segments = [{"src": text, "dst": translated} for translated in translated_texts]
    return {"translation_id": translation_id, "text_en": text, "segments": segments}


def upload_row(
    file_id: int, content: bytes | str | None, manifest_id: int = 1, **overrides
) -> dict:
    """Build a row for any of the file upload tables."""
    return {
        "file_id": file_id,
        "manifest_id": manifest_id,
        "received_at": at(minutes=file_id),
        "file_name": f"file {file_id}",
        "content": content,
    } | overrides


def sheet_data(rows: list[list]) -> str:
    """Build worksheet row XML with inline strings, omitting the optional cell references."""
    return "".join(
        "<row>"
        + "".join(
            f'<c t="inlineStr"><is><t>{escape(cell or "")}</t></is></c>' for cell in row
        )
        + "</row>"
        for row in rows
    )


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML. Parts are numbered in reverse tab order."""

    def build_rels_xml(targets: list[tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    parts = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    rels = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/strings.xml"),
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", build_rels_xml([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
        )
        archive.writestr("xl/_rels/workbook.xml.rels", build_rels_xml(rels))
        archive.writestr("xl/strings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
        for part, rows in zip(parts, sheets.values()):
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def sheet_data_with_header(headers: dict[str, str], rows: list[dict]) -> str:
    """Build worksheet row XML starting with a header row."""
    return sheet_data(
        [list(headers.values()), *([row.get(name) for name in headers] for row in rows)]
    )


def corrupt_workbooks(headers: dict[str, str]) -> list[bytes]:
    """Build workbooks with valid headers but corrupt LZMA data or a huge or duplicate row index."""
    header_xml = sheet_data_with_header(headers, [])
    cell = '<c t="inlineStr"><is><t>1</t></is></c>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", header_xml)
    corrupt = buffer.getvalue()[:45] + b"\xff" * 20 + buffer.getvalue()[65:]
    rows = [f'<row r="{"9" * 20}">{cell}</row>', f'<row r="2">{cell}</row>' * 2]
    return [corrupt, *(workbook({"发件人": header_xml + row_xml}) for row_xml in rows)]


def manifest_workbook(lines: list[dict]) -> bytes:
    return workbook({"清单": sheet_data_with_header(MANIFEST_HEADERS, lines)})


def address_book(senders: list[dict]) -> bytes:
    return workbook({"发件人": sheet_data_with_header(SENDER_HEADERS, senders)})
