"""Resolve codes missing from the tariff using stored pages, translations and statistics."""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.functions.codes import cn8
from tidewaiter.manifests.lines import deduplicate_lines
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import repartition_if_small
from tidewaiter.operators.picks import (
    get_last_per_key,
    get_latest_ids,
    select_rows_by_id,
)
from tidewaiter.schemas import TARIFF_COLUMNS, enforce_schema
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sources.tables import load_all
from tidewaiter.tariff.pages import FETCH_ORDER, PAGE_KEY, get_latest_pages, parse_pages
from tidewaiter.tariff.statistics import (
    BENCHMARK_YEAR,
    CN8_KEY,
    RESPONSE_KEY,
    RESPONSE_ORDER,
    parse_responses,
)
from tidewaiter.tariff.table import HS_CODE_KEY, clean_tariff, get_listed_codes


def filter_unlisted_codes(rows: DataFrame, tariff: DataFrame) -> DataFrame:
    """Return the rows whose HS code is not in the tariff."""
    return lookup(rows, get_listed_codes(tariff), HS_CODE_KEY, "left_anti")


def find_missing_codes(valid_lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Return the unlisted codes on valid lines, with usage counts, as the lookup backlog."""
    return (
        deduplicate_lines(filter_unlisted_codes(valid_lines, tariff))
        .groupBy(*HS_CODE_KEY, cn8("hs_code").alias("cn8"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("manifest_id").alias("manifests"),
            F.min("received_at").alias("first_seen"),
        )
    )


def translate(rows: DataFrame, translations: DataFrame) -> DataFrame:
    """Add `description_zh`, the first segment of the latest translation of `description_en`."""
    descriptions = enforce_schema(translations, "translations").select(
        F.col("text_en").alias("description_en"),
        "translation_id",
        F.get("segments", 0).dst.alias("description_zh"),
    )
    join_key = ["description_en"]
    return lookup(
        rows, get_last_per_key(descriptions, join_key, ["translation_id"]), join_key
    )


def translated_descriptions(pages: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the description on each code's latest page, with its Chinese translation if any."""
    descriptions = (
        parse_pages(repartition_if_small(get_latest_pages(pages)))
        .select(*HS_CODE_KEY, "description_en")
        .dropna()
    )
    return translate(descriptions, translations)


class Lookups:
    """Stored responses from the tariff site and the statistics and translation services."""

    def __init__(
        self,
        pages: DataFrame,
        stats: DataFrame,
        translations: DataFrame,
        year: int = BENCHMARK_YEAR,
    ):
        self.pages = enforce_schema(pages, "tariff_pages")
        self.stats = enforce_schema(stats, "trade_stats")
        self.translations = enforce_schema(translations, "translations")
        self.year = year

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            *load_all(spark, folder, "tariff_pages", "trade_stats", "translations")
        )

    def resolve(self, rows: DataFrame, tariff: DataFrame, as_of: date) -> DataFrame:
        """Build a candidate tariff row for each code in `rows` that is missing from the tariff.

        `failed_step` names the first lookup whose latest response is missing or unusable, and is
        null when all three succeed. Responses are selected by key and timestamp alone, so only the
        selected payloads are shuffled and parsed.
        """
        latest_ids = checkpoint(
            filter_unlisted_codes(rows.select(HS_CODE_KEY).distinct(), tariff)
            .withColumn("cn8", cn8("hs_code"))
            .join(
                get_latest_ids(self.pages, HS_CODE_KEY, FETCH_ORDER),
                HS_CODE_KEY,
                "left",
            )
            .join(get_latest_ids(self.stats, CN8_KEY, RESPONSE_ORDER), CN8_KEY, "left")
        )
        failed_step = (
            F.when(~F.col("usable").eqNullSafe(True), "page")
            .when(F.col("description_zh").isNull(), "translation")
            .when(~F.col("status").eqNullSafe("ok"), "statistics")
        )
        pages = select_rows_by_id(
            self.pages.select(*PAGE_KEY, "html"), latest_ids, *PAGE_KEY
        )
        responses = select_rows_by_id(
            self.stats.select(*RESPONSE_KEY, "body"), latest_ids, *RESPONSE_KEY
        )
        return (
            latest_ids.join(parse_pages(repartition_if_small(pages)), PAGE_KEY, "left")
            .join(
                parse_responses(repartition_if_small(responses), self.year),
                RESPONSE_KEY,
                "left",
            )
            .transform(translate, self.translations)
            .withColumns({"date_search": F.lit(as_of), "link": F.lit("")})
            .select(*TARIFF_COLUMNS, failed_step.alias("failed_step"))
        )


def new_tariff_rows(resolutions: DataFrame) -> DataFrame:
    """Return the rows from `Lookups.resolve` for which every lookup succeeded."""
    return resolutions.filter(F.col("failed_step").isNull()).select(TARIFF_COLUMNS)


def get_failed_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return the codes that `Lookups.resolve` could not resolve, with their `failed_step`."""
    return resolutions.filter(F.col("failed_step").isNotNull()).select(
        *HS_CODE_KEY, "failed_step"
    )


def extend_tariff(tariff: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append the new rows to the stored tariff without deduplicating codes."""
    return (
        clean_tariff(tariff)
        .withColumn("is_new", F.lit(False))
        .unionByName(
            new_rows.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
    )
