"""Parse each code's description, duty and measures from stored tariff site pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.reuse import built_once
from tidewaiter.functions.text import remove_substring
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.operators.picks import (
    get_latest_ids,
    deduplicate_by_key,
    select_rows_by_id,
)
from tidewaiter.schemas import enforce_schema
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sources.markup import extract_element_texts
from tidewaiter.tariff.table import ANTI_DUMPING, HS_CODE_KEY

# The site's page layout. The selectors match, in order: code, description, footnotes,
# supplementary unit and measure sections.
ELEMENT_SELECTORS = (
    "span.smaller-title",
    "ul.nostyle",
    "table.table-nopadding",
    "table.table-nopadding.bottom-aligned",
    "div.meas-header",
)
DESCRIPTION_INDENT = " " * 35
FOOTNOTES_LABEL = "Footnotes:"
UNIT_LABEL = "Supplementary unit:"
LINES_BEFORE_MEASURES = 19
LINES_PER_MEASURE = 20

# The site's exact labels, including padding, for the standard duty and measures against China.
DUTY_SECTION = "Tariff measures"
DUTY_MEASURE = "Third country duty          "
CHINA = "CN - China  "

PAGE_KEY = ["page_id"]
FETCH_ORDER = ["fetched_at", "page_id"]
FIELDS = ["page_code", "description_en", "footnotes", "supplementary_unit"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with the parsed page fields, `measures`, `duty` and anti-dumping flag.

    A page is `complete` if it has all four fields, and `usable` if it also has a duty. Any
    measure targeting China sets the anti-dumping flag, so that a clerk reviews the goods.
    """
    return (
        pages.withColumn(
            "_texts", extract_element_texts(F.col("html"), ELEMENT_SELECTORS)
        )
        .withColumns(_build_field_columns())
        .withColumns(_build_duty_columns())
        .withColumn("usable", F.col("complete") & F.col("duty").isNotNull())
        .drop("html", "_texts")
    )


def parse_all_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate all stored pages. HTML is only shuffled to repartition small inputs."""
    return deduplicate_by_key(
        parse_pages(repartition_if_small(enforce_schema(pages, "tariff_pages"))),
        PAGE_KEY,
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest raw page for each code, whether or not it is usable."""
    raw_pages = enforce_schema(pages, "tariff_pages")
    return select_rows_by_id(
        raw_pages,
        checkpoint(get_latest_ids(raw_pages, HS_CODE_KEY, FETCH_ORDER)),
        *PAGE_KEY,
    )


def page_fields(pages: DataFrame) -> DataFrame:
    return parse_all_pages(pages).select(
        *PAGE_KEY, *HS_CODE_KEY, *FIELDS, "sections", "complete"
    )


def explode_page_measures(pages: DataFrame) -> DataFrame:
    return parse_all_pages(pages).select(*PAGE_KEY, *HS_CODE_KEY, F.inline("measures"))


def extract_page_duties(pages: DataFrame) -> DataFrame:
    """Return each page's duty and anti-dumping flag, and whether it is the latest for its code."""
    latest_ids = get_latest_ids(pages, HS_CODE_KEY, FETCH_ORDER)
    return (
        parse_all_pages(pages)
        .join(
            latest_ids.select(*PAGE_KEY, F.lit(True).alias("is_newest")),
            PAGE_KEY,
            "left",
        )
        .fillna({"is_newest": False})
        .select(
            *PAGE_KEY,
            *HS_CODE_KEY,
            "fetched_at",
            "duty",
            "anti_dumping",
            "usable",
            "is_newest",
        )
    )


@built_once
def _build_field_columns() -> dict[str, Column]:
    code, description, footnotes, unit, sections = (
        F.col("_texts")[i] for i in range(5)
    )
    return {
        "page_code": remove_substring(F.get(code, 0), " "),
        "description_en": F.replace(
            remove_substring(F.get(description, 0), "\n"),
            F.lit(DESCRIPTION_INDENT),
            F.lit(" /"),
        ),
        "footnotes": _strip_label(F.get(footnotes, 0), FOOTNOTES_LABEL),
        "supplementary_unit": _strip_label(F.get(unit, 0), UNIT_LABEL),
        "sections": F.size(sections),
        "measures": F.flatten(
            F.transform(
                F.transform(sections, lambda text: F.split(text, "\n")), _parse_measures
            )
        ),
    }


@built_once
def _build_duty_columns() -> dict[str, Column]:
    duties = F.filter(
        "measures",
        lambda measure: (measure.section == DUTY_SECTION)
        & (measure.measure_type == DUTY_MEASURE),
    )
    has_china_measure = F.exists("measures", lambda measure: measure.area == CHINA)
    return {
        "complete": F.forall(F.array(*FIELDS), F.isnotnull),
        "duty": F.get(duties, 0).rate,
        "anti_dumping": F.when(has_china_measure, ANTI_DUMPING).otherwise(""),
    }


def _strip_label(text: Column, label: str) -> Column:
    trimmed = F.regexp_replace(
        remove_substring(text, "\n"), r"(?U)^\s+|(?<!\s)\s+\z", ""
    )
    return remove_substring(trimmed, label)


def _parse_measures(lines: Column, section_pos: Column) -> Column:
    """Parse the measures in one section, where each measure spans a fixed number of lines."""
    measure_count = F.floor(
        (F.size(lines) - LINES_BEFORE_MEASURES) / LINES_PER_MEASURE
    ).cast("int")

    def parse_measure(row_pos: Column) -> Column:
        start = LINES_BEFORE_MEASURES + row_pos * LINES_PER_MEASURE
        cells = [
            F.concat_ws("  ", lines[start + 2 * i], lines[start + 2 * i + 1]).alias(
                name
            )
            for i, name in enumerate(["area", "measure_type", "rate"])
        ]
        return F.struct(
            section_pos.alias("section_pos"),
            row_pos.alias("row_pos"),
            lines[0].alias("section"),
            *cells,
        )

    row_positions = F.when(
        measure_count > 0, F.sequence(F.lit(0), measure_count - 1)
    ).otherwise(F.array())
    return F.transform(row_positions, parse_measure)
