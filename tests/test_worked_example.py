"""Tests for a small manifest with hand-calculated expected values, plus related edge cases."""

from decimal import Decimal as D

import pytest

from tests import build
from tests.compare import sorted_tuples
from tidewaiter.audit import queries as audit
from tidewaiter.clearance import consignments, documents
from tidewaiter.clearance import queries as clearance
from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.manifests import queries as manifests
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.plans import queries as jobs

COLUMNS = "waybill_no carton_id vat_no hs_code name_en unit_price quantity gross_kg regime".split()
MANIFEST = [
    (
        "WB1",
        "CTN0001",
        "BE01",
        "6109100010",
        "T-shirt",
        "2.00",
        "30",
        "6",
        "GVR deferred",
    ),
    (
        "WB1",
        "CTN0001",
        "BE01",
        "6109100010.0",
        "Polo",
        "3.00",
        "7",
        "4",
        "GVR deferred",
    ),
    (
        "WB2",
        "CTN0002",
        "BE01",
        "871200300099",
        "Bicycle",
        "40.00",
        "3",
        "25",
        "GVR deferred",
    ),
    ("WB3", "C3", "FR02", "9503007000", "Toy", "1.50", "11", "10", "4200"),
    ("WB3", "CTN0004", "FR02", "9999999999", "Gadget", "5.00", "6.9", "5", "4200"),
    ("WB4", None, "FR02", "9503007000", "Toy", "1.00", "1", "99", "4200"),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    stats_body = build.import_statistics_body(("BE", 12.5, 2.5), ("FR", 7.125, 1.5))
    return build.folder(
        tmp_path_factory.mktemp("example"),
        manifest_lines=[
            build.line(n, **dict(zip(COLUMNS, row)))
            for n, row in enumerate(MANIFEST, 1)
        ],
        tariff=[
            build.tariff_row(1, "6109100010", "10"),
            build.tariff_row(2, "8712003000", "9.5", anti_dumping="anti-dumping"),
        ],
        tariff_pages=[build.page(1, "9503007000", china=True)],
        trade_stats=[build.response(1, "95030070", stats_body)],
        translations=[build.translation(1, "Toys", "玩具")],
    )


def test_net_weights_and_value_per_kilogram(spark, example):
    columns = (
        "line_no declared_value gross_share unit_net_kg net_kg value_per_kg".split()
    )
    assert sorted_tuples(manifests.prepare_lines(spark, example), *columns) == [
        (1, 60, 0.12, D("0.18"), D("5.40"), 10),
        (2, 21, 0.08, D("0.52"), D("3.64"), D("5.25")),
        (3, 120, 0.5, D("7.66"), D("22.98"), D("4.80")),
        (4, 16.5, 0.2, D("0.83"), D("9.13"), D("1.65")),
        (5, 30, 0.1, D("0.76"), D("4.56"), 6),
    ]


def test_audit_verdicts(spark, example):
    columns = ["name_en", "price_gap", "risk", "anti_dumping"]
    assert sorted_tuples(jobs.audit_report(spark, example), *columns) == [
        ("Bicycle", D("-4.70"), "有", "anti-dumping"),
        ("Gadget", None, None, None),
        ("Polo", D("-4.75"), "有", None),
        ("T-shirt", 0, "无", None),
        ("Toy", D("-3.26"), "有", "anti-dumping"),
    ]
    assert sorted_tuples(audit.unresolved_codes(spark, example)) == [
        (1, "9999999999", "未找到，人工核实", "page", 1)
    ]


def test_bill_summary(spark, example):
    columns = "house_bill cartons net_kg gross_kg hs_count declared_value descriptions".split()
    assert sorted_tuples(clearance.bill_summary(spark, example), *columns) == [
        ("", 4, D("45.71"), 50, None, 247.5, None),
        ("784-1-HBL-1", 2, D("32.02"), 35, 2, 201, "Bicycle, Polo, T-shirt"),
        ("784-1-HBL-2", 2, D("13.69"), 15, 2, 46.5, "Gadget, Toy"),
    ]


def test_default_freight_and_carton_marks(spark, example):
    freight = clearance.freight_allocation(spark, example)
    assert sorted_tuples(freight, "vat_no", "freight_eur") == [
        ("BE01", 910),
        ("FR02", 390),
    ]
    marks = sorted_tuples(
        clearance.packing_list(spark, example), "vat_no", "position", "carton_mark"
    )
    assert [mark for *_, mark in marks] == [1, None, 1, 0, 1]


def test_declaration(spark, example):
    columns = "track_trace hscode numberofpackages netweight grossweight value or_4000_4200".split()
    items = clearance.declaration_items(spark, example).filter("vat_no = 'BE01'")
    assert sorted_tuples(items, *columns) == [
        (1, "6109100010", 37, D("9.04"), 10, 81, "4000"),
        (2, "8712003000", 3, D("22.98"), 25, 120, "4000"),
    ]


def test_zero_divisors_yield_nulls_and_light_cartons_yield_negative_weights(spark):
    lines = [
        build.line(1, 1, quantity="0"),
        build.line(2, 1, gross_kg="0"),
        build.line(1, 2, gross_kg="0"),
        build.line(1, 3, gross_kg="0.333", quantity="1"),
    ]
    lines_with_weights = Cargo(build.table(spark, "manifest_lines", lines)).weighed
    assert sorted_tuples(
        lines_with_weights, "manifest_id", "line_no", "net_kg", "value_per_kg"
    ) == [
        (1, 1, None, 0),
        (1, 2, 0, None),
        (2, 1, None, None),
        (3, 1, D("-0.67"), D("6.01")),
    ]


def test_freight_rounds_half_to_even_and_leaves_remainder_unallocated(spark):
    lines = [
        build.line(n, count, vat_no=f"BE01-{n}")
        for count in (2, 3)
        for n in range(count)
    ]
    lines_with_weights = Cargo(build.table(spark, "manifest_lines", lines)).weighed
    params = build.table(
        spark, "manifest_params", [build.request_row(1, 2, eu_freight="5")]
    )
    allocations = consignments.freight_allocation(
        consignments.compute_consignment_weights(lines_with_weights),
        get_clearance_settings(params),
    )
    assert (
        sorted_tuples(allocations, "manifest_id", "freight_eur")
        == [(2, 2)] * 2 + [(3, 433)] * 3
    )


def test_waybill_runs_and_invoice_pagination(spark, either_way):
    lines = [build.line(n, waybill_no=waybill) for n, waybill in enumerate("AABAA")]
    prepared = Cargo(build.table(spark, "manifest_lines", lines)).prepared
    runs = sorted_tuples(documents.invoice_lines(prepared), "run_start", "run_end")
    assert runs == [(1, 2), (1, 2), (3, 3), (4, 5), (4, 5)]
    pages = documents.invoice_pages(prepared, page_lines=2)
    assert sorted_tuples(pages.drop("manifest_id", "vat_no")) == [
        (1, 3, 1, 2, 40, 10, 0, 0),
        (2, 3, 3, 4, 40, 10, 40, 10),
        (3, 3, 5, 5, 20, 5, 80, 20),
    ]
