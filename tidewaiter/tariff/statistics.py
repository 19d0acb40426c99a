"""Compute average import prices from stored trade statistics responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.numbers import parse_decimal, safe_divide, round2
from tidewaiter.functions.reuse import built_once
from tidewaiter.operators.parallel import prevent_inlining, repartition_if_small
from tidewaiter.operators.picks import (
    get_latest_ids,
    deduplicate_by_key,
    select_rows_by_id,
)
from tidewaiter.schemas import enforce_schema
from tidewaiter.sinks.scratch import checkpoint

BENCHMARK_YEAR = 2021

CN8_KEY = ["cn8"]
RESPONSE_KEY = ["response_id"]
RESPONSE_ORDER = ["fetched_at", "response_id"]


@built_once
def entries(year: int) -> Column:
    """Parse `body` into imports by country, in euros and kilograms; null if it is malformed."""
    sample_schema = "struct<importValue: string, importQuantity: string>"
    entry_schema = (
        f"struct<country: string, samples: struct<`{year:d}`: {sample_schema}>>"
    )
    parsed_array = F.from_json("body", f"rows array<{entry_schema}>").rows
    # A non-object entry nulls the whole array, so fall back to parsing each object separately.
    rows = F.coalesce(
        parsed_array,
        F.transform(
            _extract_json_objects("body"), lambda text: F.from_json(text, entry_schema)
        ),
    )

    def parse_entry(row: Column, position: Column) -> Column:
        sample = row.samples[str(year)]
        return F.struct(
            position.alias("row_pos"),
            row.country.alias("country"),
            _parse_thousands(sample.importValue).alias("import_value_eur"),
            _parse_thousands(sample.importQuantity).alias("import_kg"),
        )

    return F.transform(F.when(_is_json_object("body"), rows), parse_entry)


def extract_stat_rows(stats: DataFrame, year: int = BENCHMARK_YEAR) -> DataFrame:
    """Explode the stored responses into one row per response and country."""
    return (
        deduplicate_by_key(enforce_schema(stats, "trade_stats"), RESPONSE_KEY)
        .select(*RESPONSE_KEY, *CN8_KEY, F.inline(entries(year)))
        .select(
            *RESPONSE_KEY,
            "row_pos",
            *CN8_KEY,
            "country",
            "import_value_eur",
            "import_kg",
        )
    )


def find_stat_errors(stats: DataFrame, year: int = BENCHMARK_YEAR) -> DataFrame:
    """Report why responses yield no price, with one row per malformed body or incomplete entry.

    For a body, `fault` is `no_body`, `no_json_object` or `no_rows`. For an entry, it is
    `no_object`, `no_figures`, `no_value` or `no_weight`; unparseable amounts count as missing.
    `blocks_benchmark` marks errors in a code's latest response, which should be fetched again.
    """
    responses = enforce_schema(stats, "trade_stats")
    rows = F.col("entries")

    def validate_entry(row: Column, entry_json: Column) -> Column:
        no_value = row.import_value_eur.isNull()
        no_weight = row.import_kg.isNull()
        error_code = (
            F.when(entry_json.isNull(), "no_object")
            .when(no_value & no_weight, "no_figures")
            .when(no_value, "no_value")
            .when(no_weight, "no_weight")
        )
        return build_error(row.row_pos, row.country, error_code)

    def build_error(row_pos: Column, country: Column, error_code: Column) -> Column:
        return F.struct(
            row_pos.alias("row_pos"),
            country.alias("country"),
            error_code.alias("fault"),
        )

    body_error_code = (
        F.when(F.col("body").isNull(), "no_body")
        .when(_is_json_object("body"), "no_rows")
        .otherwise("no_json_object")
    )
    errors = F.when(
        rows.isNull(), F.array(build_error(F.lit(None), F.lit(None), body_error_code))
    ).when(
        _has_null_amounts(rows),
        F.zip_with(rows, _extract_json_objects("body"), validate_entry),
    )
    error_rows = (
        responses.withColumn("entries", prevent_inlining(entries(year)))
        .select(*RESPONSE_KEY, *CN8_KEY, F.inline(errors))
        .dropna(subset=["fault"])
        .distinct()
    )
    latest_ids = get_latest_ids(responses, CN8_KEY, RESPONSE_ORDER).withColumn(
        "blocks_benchmark", F.lit(True)
    )
    return error_rows.join(latest_ids, [*RESPONSE_KEY, *CN8_KEY], "left").fillna(
        {"blocks_benchmark": False}
    )


def get_latest_responses(stats: DataFrame) -> DataFrame:
    """Return the latest raw response for each CN8 code, whether or not it is valid."""
    responses = enforce_schema(stats, "trade_stats")
    return select_rows_by_id(
        responses,
        checkpoint(get_latest_ids(responses, CN8_KEY, RESPONSE_ORDER)),
        *RESPONSE_KEY,
    )


def parse_responses(responses: DataFrame, year: int = BENCHMARK_YEAR) -> DataFrame:
    """Replace `body` with parsed `entries`, a `status` and, if it is ok, totals and average price.

    Goods with no imports get a price of 0, so they are never flagged as undervalued.
    """
    rows = F.col("entries")
    status = (
        F.when(rows.isNull(), "malformed")
        .when(_has_null_amounts(rows), "incomplete")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    totals = {
        name: F.when(is_ok, sum_amounts(rows[name]))
        for name in ("import_value_eur", "import_kg")
    }
    avg_price = F.coalesce(
        round2(safe_divide(F.col("import_value_eur"), F.col("import_kg"))), F.lit(0)
    )
    return (
        responses.withColumn("entries", prevent_inlining(entries(year)))
        .withColumn("status", status)
        .withColumns(totals)
        .withColumn("import_eur_kg", F.when(is_ok, avg_price).try_cast("decimal(18,4)"))
        .drop("body")
    )


def import_benchmarks(stats: DataFrame, year: int = BENCHMARK_YEAR) -> DataFrame:
    """Return one benchmark row per CN8 code, computed from its latest response."""
    return parse_responses(repartition_if_small(get_latest_responses(stats)), year)


def sum_amounts(amounts: Column) -> Column:
    """Sum an array of import values or weights using exact decimal arithmetic."""
    sum_type = "decimal(28,3)"
    return F.aggregate(
        amounts, F.lit(0).cast(sum_type), lambda acc, x: (acc + x).cast(sum_type)
    )


def _has_null_amounts(rows: Column) -> Column:
    return F.exists(
        rows, lambda row: row.import_value_eur.isNull() | row.import_kg.isNull()
    )


def _extract_json_objects(body_col: str) -> Column:
    """Extract each entry's JSON text from a well-formed body, with null for non-object entries.

    When parsed as text, an object is indistinguishable from a string containing a serialized one.
    To tell them apart, the body is parsed again with all strings except the keys emptied.
    """
    string_tail_pattern = r'(?:[^"\\]++|\\.)*+"'
    masked_body = F.regexp_replace(
        body_col, rf'("{string_tail_pattern}\s*+:)|("){string_tail_pattern}', "$1$2$2"
    )
    raw_entries, masked_entries = (
        F.from_json(text, "rows array<string>").rows for text in (body_col, masked_body)
    )
    return F.zip_with(
        raw_entries,
        masked_entries,
        lambda raw, masked: F.when(masked.startswith("{"), raw),
    )


def _is_json_object(text_col: str) -> Column:
    """Check whether a column holds exactly one well-formed JSON object and nothing else.

    The parser stops after the first value, so the text is wrapped in an array with a sentinel after
    it to detect trailing content. The sentinel is the text's own hash, which it cannot contain.
    """
    sentinel = F.sha2(text_col, 256)
    values = F.from_json(
        F.concat(F.lit("["), text_col, F.lit(',{"end":"'), sentinel, F.lit('"}]')),
        "array<struct<end: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.get(values, 1).end == sentinel


def _parse_thousands(text: Column) -> Column:
    return (parse_decimal(text, 18, 6) * 1000).cast("decimal(18,3)")
