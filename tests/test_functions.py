import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.build import at
from tidewaiter.functions import codes, dates, numbers, text


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return dict(
        zip(values, (row[0] for row in df.select(function(F.col("value"))).collect()))
    )


def assert_evaluates_to(spark, function, expected, data_type="string"):
    assert evaluate(spark, function, list(expected), data_type) == expected


def test_number_parsing_matches_python_decimal(spark):
    rng = random.Random(1)
    cells = [
        "".join(rng.choices("0459.e-+ ", k=rng.randint(1, 6))) for _ in range(3000)
    ] + [
        *(
            None,
            "",
            "NaN",
            "Infinity",
            "2,50",
            "12kg",
            "５",
            "5\n",
            "\t5",
            "5d",
            "0x1F",
            "1e9",
        ),
        *(
            "999999999.99996",
            "-999999999." + "9" * 30,
            "2." + "9" * 40,
            "0" * 50 + "7.5",
        ),
        *(
            "0.00005",
            "-0.00005",
            "0.00004" + "9" * 40,
            "1e-999999999",
            "0e99",
            "1E400",
            "5E-2",
        ),
    ]

    def parse_with_python(cell):
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        if (
            cell is None
            or not re.fullmatch(pattern, cell)
            or Decimal(cell).copy_abs() >= 10**9
        ):
            return None
        return Decimal(cell).quantize(Decimal("0.0001"), ROUND_HALF_UP), int(
            Decimal(cell)
        )

    def parse_with_spark(cell):
        parsed = F.struct(numbers.to_decimal(cell, 18, 4), numbers.to_count(cell))
        return F.when(numbers.is_number(cell), parsed)

    assert_evaluates_to(
        spark, parse_with_spark, {cell: parse_with_python(cell) for cell in cells}
    )


def test_round2_scales_then_rounds_half_to_even(spark):
    assert_evaluates_to(
        spark,
        numbers.round2,
        {1.015: 1.01, 0.125: 0.12, 0.375: 0.38, -0.125: -0.12},
        "double",
    )


def test_clean_hs_code_truncates_to_ten_digits_and_restores_leading_zero(spark):
    assert_evaluates_to(
        spark,
        codes.clean_hs_code,
        {
            "0901210000": "0901210000",
            "901210000": "0901210000",
            "901210000.00": "0901210000",
            "84713000.0": "84713000",
            "871200300099": "8712003000",
            "8712003000 ": "8712003000",
            "0": "00",
        }
        | dict.fromkeys(
            [None, "", ".0", "8471.30.00", "84713000.", "84713000 ", "8471\n", "待查"]
        ),
    )


def test_importer_key_normalizes_vat_number_variants(spark):
    assert_evaluates_to(
        spark,
        text.importer_key,
        {
            "be 01 - 2": "BE01",
            "BE01-12": "BE01",
            "BE01-123": "BE01-123",
            "é1-1-2": "é1-1",
            "-1": "",
        },
    )


def test_extracts_product_url_and_shop_host(spark):
    assert_evaluates_to(
        spark,
        lambda url: F.struct(
            text.extract_product_url(url), text.extract_shop_host(url)
        ),
        {
            "https://a.example/p/1?x=1#y": ("https://a.example/p/1", "a.example"),
            "http://b.example#top": ("http://b.example", "b.example"),
            "https:///p": ("https:///p", None),
            "HTTP://a.example": (None, None),
        },
    )


def test_plain_name_normalizes_only_spaces_and_ascii_case(spark):
    assert_evaluates_to(
        spark, text.plain_name, {"  Men's   POLO ": "men's polo", "ÉTUI\tA": "Étui\ta"}
    )


def test_ngrams_count_code_points(spark):
    assert_evaluates_to(
        spark,
        lambda name: text.ngrams(name, 3),
        {"ab": [], "aaaa": ["aaa"], "a😀\nb": ["a😀\n", "😀\nb"]},
    )


def test_days_and_months_are_in_utc(spark):
    assert_evaluates_to(
        spark,
        lambda timestamp: F.struct(
            dates.utc_day(timestamp), dates.utc_month(timestamp)
        ),
        {
            at(days=30, hours=4, microseconds=-1): (date(2022, 3, 31), "2022-03"),
            at(days=30, hours=4): (date(2022, 4, 1), "2022-04"),
        },
        "timestamp",
    )
