"""Tests for tariff files, pages and statistics. The malformed inputs are synthetic."""

import json
import random
from contextlib import suppress
from datetime import date
from decimal import Decimal as D
from html.parser import HTMLParser

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import build
from tests.compare import sorted_tuples
from tidewaiter.plans import intake
from tidewaiter.schemas import TARIFF_COLUMNS
from tidewaiter.sources.markup import select_texts
from tidewaiter.sources.tariff_files import read_tariff_files, load_tariff_folder
from tidewaiter.tariff import pages, statistics
from tidewaiter.tariff.enrichment import Lookups


class ReferenceHtmlParser(HTMLParser):
    """Extract the text of elements matching a selector using the standard library parser."""

    def __init__(self, page: str, selector: str):
        super().__init__()
        self.wanted, *self.classes = selector.split(".")
        self.texts, self.inside = [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == self.wanted:
            matches = set(self.classes) <= set(
                (dict(attrs[::-1]).get("class") or "").split()
            )
            self.inside.append(len(self.texts) if matches else None)
            self.texts += [""] * matches

    def handle_endtag(self, tag):
        if tag == self.wanted and self.inside:
            self.inside.pop()

    def handle_data(self, data):
        for index in set(self.inside) - {None}:
            self.texts[index] += data


FRAGMENTS = [
    *(
        '<div class="a">',
        "<DIV id=x CLASS='b  a'>",
        "<div class=a>",
        '<div class="ab">',
        "<div>",
    ),
    *(
        '<div data-class="a">',
        '<div class="a"/>',
        "</div>",
        "</DIV >",
        "<divide>",
        "<br>",
        "</p>",
    ),
    *(
        '<a title="1 > <div>">',
        "<!-- </div> -->",
        "<script>'</div>&lt;'</script>",
        "<!DOCTYPE x>",
    ),
    *("text", " \n", "1 < 2", "&amp;lt;", "&nbsp;", "&#178;", "&lt;div&gt;", "R&D "),
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_select_texts_matches_reference_parser(page):
    selectors = ["div.a", "div.a.b"]
    assert select_texts(page, selectors) == [
        ReferenceHtmlParser(page, s).texts for s in selectors
    ]


def test_select_texts_matches_reference_parser_on_sample_pages(sample):
    for page in (
        pq.read_table(f"{sample}/tariff_pages.parquet")["html"].drop_null().to_pylist()
    ):
        expected = [
            ReferenceHtmlParser(page, selector).texts
            for selector in pages.ELEMENT_SELECTORS
        ]
        assert select_texts(page, pages.ELEMENT_SELECTORS) == expected


def test_drops_incomplete_measures_and_counts_empty_sections(spark):
    section = build.section("Second", ("A", "Kind", "1 %"), ("B", "Kind", "2 %"))
    truncated = section[: section.index("2 %")]
    page_rows = [
        build.page(1, "01", html=build.section("First") + truncated),
        build.page(2, "02", html=None),
    ]
    pages_df = build.table(spark, "tariff_pages", page_rows * 2)
    assert sorted_tuples(pages.explode_page_measures(pages_df)) == [
        (1, "01", 1, 0, "Second", "A  ", "Kind  ", "1 %  ")
    ]
    assert sorted_tuples(
        pages.page_fields(pages_df), "page_id", "page_code", "sections", "complete"
    ) == [
        (1, None, 2, False),
        (2, None, 0, False),
    ]


def test_benchmark_requires_complete_valid_response(spark):
    valid = build.import_statistics_body(("BE", 12.5, 12), ("BE", "1.2345675", 1e-3))
    malformed = [None, "", "<html>", '{"rows":null}', '{"rows":{}}', "{'rows':[]}"]
    malformed += [valid[:-1], valid + "}", valid + " x", valid + ',"a":1', f"[{valid}]"]
    malformed += [
        valid + ',{"end":true}] junk',
        valid + ",{}",
        '{"rows":[{"a":tru}]}',
        "null",
    ]
    incomplete = [
        build.import_statistics_body(("BE", None, 1)),
        build.import_statistics_body(("BE", "1,5", 1)),
        '{"rows":[7]}',
    ]
    expected = {
        valid: ("ok", D("13734.568"), 12001, D("1.14")),
        valid.replace("{", '{"note":1,"note":2,', 1): (
            "ok",
            D("13734.568"),
            12001,
            D("1.14"),
        ),
        valid.replace("{", '{"end":1,"end":[],'): (
            "ok",
            D("13734.568"),
            12001,
            D("1.14"),
        ),
        build.import_statistics_body(): ("ok", 0, 0, 0),
        build.import_statistics_body(("BE", 5, 0)): ("ok", 5000, 0, 0),
        valid.replace("2021", "2020"): ("incomplete", None, None, None),
        **dict.fromkeys(incomplete, ("incomplete", None, None, None)),
        **dict.fromkeys(malformed, ("malformed", None, None, None)),
    }
    responses = [build.response(n, str(n), body) for n, body in enumerate(expected)]
    responses += [
        build.response(n + 100, str(n), valid, build.at(days=-1))
        for n in range(len(expected))
    ]
    result = statistics.import_benchmarks(build.table(spark, "trade_stats", responses))
    columns = [
        "response_id",
        "status",
        "import_value_eur",
        "import_kg",
        "import_eur_kg",
    ]
    assert (
        dict(zip(expected, (row[1:] for row in sorted_tuples(result, *columns))))
        == expected
    )


def test_json_encoded_string_is_not_parsed_as_entry(spark):
    (entry,) = json.loads(build.import_statistics_body(('B"E\\": {', 3, 2)))["rows"]
    string_entries = [json.dumps(entry), f" {json.dumps(entry)}", repr(entry), 'x":']
    body = json.dumps(
        {"note": '\\"[', "rows": [*string_entries, entry]}, separators=(" , ", " : ")
    )
    escaped = json.dumps({"rows": string_entries[:1]}).replace('"{', '"\\u007b')
    responses = [build.response(1, "11", body), build.response(2, "22", escaped)]
    stats = build.table(spark, "trade_stats", responses)
    assert sorted_tuples(statistics.extract_stat_rows(stats)) == [
        *((1, row_pos, "11", None, None, None) for row_pos in range(4)),
        (1, 4, "11", entry["country"], 3000, 2000),
        (2, 0, "22", None, None, None),
    ]
    benchmarks = statistics.import_benchmarks(stats)
    assert (
        sorted_tuples(benchmarks, "status", "import_eur_kg")
        == [("incomplete", None)] * 2
    )


def test_errors_are_reported_once_and_only_latest_response_is_blocking(spark):
    figures = [("BE", 1, 1), ("FR", "1,5", 1), ("DE", 1, None), ("IT", None, None)]
    mixed_body = build.import_statistics_body(*figures).replace(
        "[", '[null, "{}", {}, '
    )
    bodies = [None, "<html>", "[]", '{"rows": 1}', mixed_body]
    responses = [build.response(n, "11", body) for n, body in enumerate(bodies)]
    responses += [
        build.response(5, "22", ""),
        build.response(6, "22", build.import_statistics_body()),
    ]
    assert sorted_tuples(
        statistics.find_stat_errors(build.table(spark, "trade_stats", responses * 2))
    ) == [
        (0, "11", None, None, "no_body", False),
        (1, "11", None, None, "no_json_object", False),
        (2, "11", None, None, "no_json_object", False),
        (3, "11", None, None, "no_rows", False),
        (4, "11", 0, None, "no_object", True),
        (4, "11", 1, None, "no_object", True),
        (4, "11", 2, None, "no_figures", True),
        (4, "11", 4, "FR", "no_value", True),
        (4, "11", 5, "DE", "no_weight", True),
        (4, "11", 6, "IT", "no_figures", True),
        (5, "22", None, None, "no_json_object", False),
    ]


def test_fuzzed_responses_match_strict_json_parser(spark):
    rng = random.Random(0)

    def mutate(value):
        if rng.random() < 0.08:
            return rng.choice(
                [None, 7, "", "x", True, [], [{}], {}, json.dumps(value), [value]]
            )
        if isinstance(value, dict):
            return {key: mutate(child) for key, child in value.items()}
        return list(map(mutate, value)) if isinstance(value, list) else value

    def parse_weights(body):
        def get_nested(value, *keys):
            for key in keys:
                value = value.get(key) if isinstance(value, dict) else None
            return value

        with suppress(ValueError):
            if isinstance(rows := get_nested(json.loads(body), "rows"), list):
                quantities = [
                    get_nested(row, "samples", "2021", "importQuantity") for row in rows
                ]
                return [
                    int(qty) * 1000 if str(qty).isdigit() else None
                    for qty in quantities
                ]
        return []

    valid_payload = json.loads(
        build.import_statistics_body(("BE", 1, 2), ("FR", 3, 4), ("DE", 5, 6))
    )
    bodies = [json.dumps(mutate(valid_payload)) for _ in range(1000)]
    for body in bodies[:1000]:
        offset = rng.randrange(len(body))
        bodies.append(
            body[:offset] + rng.choice(["", *'{}[],:"x ']) + body[offset + 1 :]
        )
    responses = [build.response(n, "11", body) for n, body in enumerate(bodies)]
    result = statistics.extract_stat_rows(build.table(spark, "trade_stats", responses))
    assert sorted_tuples(result, "response_id", "row_pos", "import_kg") == [
        (n, *entry)
        for n, body in enumerate(bodies)
        for entry in enumerate(parse_weights(body))
    ]


def test_failed_step_is_first_lookup_without_valid_latest_response(spark):
    page_rows = [
        build.page(1, "11"),
        build.page(2, "22"),
        build.page(3, "22", duty=None),
        build.page(4, "33", description="Kites"),
        build.page(5, "44"),
    ]
    texts = [("Toys", "玩具"), ("Kites", "风筝"), ("Kites", None, "later piece")]
    lookups = Lookups(
        build.table(spark, "tariff_pages", page_rows),
        build.table(
            spark,
            "trade_stats",
            [build.response(1, "11", build.import_statistics_body())],
        ),
        build.table(
            spark,
            "translations",
            [build.translation(n, *t) for n, t in enumerate(texts)],
        ),
    )
    codes = spark.createDataFrame(
        [(str(n) * 2,) for n in range(1, 7)], "hs_code string"
    )
    tariff = build.table(spark, "tariff", [build.tariff_row(1, "66.0")])
    assert sorted_tuples(
        lookups.resolve(codes, tariff, build.AS_OF), "hs_code", "failed_step"
    ) == [
        ("11", None),
        ("22", "page"),
        ("33", "translation"),
        ("44", "statistics"),
        ("55", "page"),
    ]


def test_tariff_columns_are_mapped_by_each_file_header(spark):
    content = (
        '\N{BYTE ORDER MARK}\r\nremark\tdate_search\t"hscode"\tanti_dumping\tanti-dumping\tDuty\r\n'
        'x\t2022-01-31\t901210000.0\tleft\tright\t"a\t""b"" "\tsurplus\r\n'
        "\r\n"
        'x\t2022-1-31\t22\t""\n'
        "x"
    )
    files = [
        build.upload_row(1, content),
        build.upload_row(2, "import_euro_kg\thscode\n1,5\t33\n"),
    ]
    result = read_tariff_files(
        build.table(spark, "tariff_files", [*files, build.upload_row(3, "")])
    )
    columns = [
        "file_id",
        "row_no",
        "hs_code",
        "date_search",
        "anti_dumping",
        "duty",
        "problem",
    ]
    assert sorted_tuples(result, *columns) == [
        (1, 1, "0901210000", date(2022, 1, 31), "left", 'a\t"b" ', None),
        (1, 2, "22", None, None, None, "bad_date"),
        (1, 3, None, None, None, None, "bad_code"),
        (2, 1, "33", None, None, None, "bad_price"),
    ]


def test_published_tariff_rows_round_trip(spark, store):
    text_fields = {
        "duty": "4.70 %  ",
        "description_en": ' "Quoted"\tand tabbed',
        "description_zh": "玩具",
    }
    rows = [
        build.tariff_row(1, "0901210000", "0", date_search=build.AS_OF, **text_fields)
    ]
    new_rows = build.table(spark, "tariff", rows).select(TARIFF_COLUMNS)
    files = intake.publish_tariff_rows(new_rows, store).notes["files"]
    reloaded = read_tariff_files(load_tariff_folder(spark, files))
    assert sorted_tuples(reloaded, *TARIFF_COLUMNS) == sorted_tuples(new_rows)


def test_tariff_merge_is_order_independent_and_idempotent(spark, store):
    initial_rows = [
        build.tariff_row(n, code, str(n))
        for n, code in enumerate(["11", "11", "22", "x"])
    ]
    older = build.upload_row(1, "hscode\timport_euro_kg\n22\t5\n33\t5\n11\tbad")
    newer = build.upload_row(2, "hscode\timport_euro_kg\n22\t6\n22\t\n33\t7")
    intake.store_tariff(build.table(spark, "tariff", initial_rows), store)
    for files in ([newer], [older], [older]):
        merged = intake.merge_tariff_files(
            build.table(spark, "tariff_files", files), store
        )
    assert sorted_tuples(
        merged.read("tariff"), "hs_code", "import_eur_kg", "file_id", "action"
    ) == [
        ("11", 1, None, "kept"),
        ("22", None, 2, "replaced"),
        ("33", 7, 2, "inserted"),
    ]
    assert sorted_tuples(merged.read("bad_tariff_rows"), "hs_code") == [("x",)]
    assert sorted_tuples(merged.read("bad_tariff_updates"), "raw_line") == [
        ("11\tbad",)
    ]
