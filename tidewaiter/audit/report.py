"""Build the audit report tables."""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.functions.codes import clean_hs_code
from tidewaiter.functions.numbers import exact_mean
from tidewaiter.manifests.lines import deduplicate_lines, valid_lines, value_per_kg
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import run_concurrently, repartition_by_keys
from tidewaiter.operators.skew import HotKeys
from tidewaiter.schemas import MANIFEST_KEY, TARIFF_COLUMNS, enforce_schema
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sources.tables import load_all
from tidewaiter.tariff.enrichment import (
    Lookups,
    extend_tariff,
    get_failed_resolutions,
    new_tariff_rows,
)
from tidewaiter.tariff.table import AT_RISK, HS_CODE_KEY, is_anti_dumping, risk

# Columns used to deduplicate manifest lines into audit items.
ITEM_KEYS = [
    "manifest_id",
    "waybill_no",
    "hs_code",
    "value_per_kg",
    "name_en",
    "name_zh",
]

# Status label for unresolved HS codes. Chinese for "not found, verify manually".
MANUAL_REVIEW_LABEL = "未找到，人工核实"


class Audit:
    """Audits raw manifest lines against the tariff.

    HS codes missing from the tariff are resolved on initialization, once for all manifests.
    """

    def __init__(
        self, lines: DataFrame, tariff: DataFrame, lookups: Lookups, as_of: date
    ):
        lines = enforce_schema(lines, "manifest_lines")
        self._valid = valid_lines(lines)
        self._stored = enforce_schema(tariff, "tariff")
        # Resolving the codes of rejected lines too is cheaper than filtering those lines out.
        hs_codes = (
            lines.select(HS_CODE_KEY)
            .distinct()
            .withColumn("hs_code", clean_hs_code(F.col("hs_code")))
        )
        self._resolutions, self._giants = run_concurrently(
            lambda: checkpoint(lookups.resolve(hs_codes, self._stored, as_of)),
            lambda: HotKeys.find(lines, MANIFEST_KEY),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, as_of: date) -> Self:
        """Create an audit from the input tables in `folder`."""
        lines, tariff = load_all(spark, folder, "manifest_lines", "tariff")
        return cls(lines, tariff, Lookups.load(spark, folder), as_of)

    @property
    def tariff(self) -> DataFrame:
        """The stored tariff extended with the `resolved` rows."""
        return extend_tariff(self._stored, self.resolved)

    @property
    def detail(self) -> DataFrame:
        """Distinct items joined to all tariff rows for their HS code, with price gap and risk.

        Each non-skewed manifest is deduplicated in one task, so its items are written together.
        """
        items = self._giants.route(
            self._valid.withColumn("value_per_kg", value_per_kg()).select(ITEM_KEYS),
            lambda regular_lines: repartition_by_keys(
                regular_lines, MANIFEST_KEY
            ).distinct(),
            lambda skewed_lines: repartition_by_keys(
                skewed_lines, ITEM_KEYS
            ).distinct(),
        )
        price_gap = F.col("value_per_kg") - F.col("import_eur_kg")
        return lookup(
            items, self.tariff.select(TARIFF_COLUMNS), HS_CODE_KEY
        ).withColumns({"price_gap": price_gap.cast("decimal(38,4)"), "risk": risk()})

    @property
    def unresolved(self) -> DataFrame:
        """HS codes per manifest that are neither in the tariff nor resolved, with the failed step."""
        return (
            deduplicate_lines(
                lookup(
                    self._valid,
                    get_failed_resolutions(self._resolutions),
                    HS_CODE_KEY,
                    "inner",
                )
            )
            .groupBy(
                *MANIFEST_KEY,
                *HS_CODE_KEY,
                F.lit(MANUAL_REVIEW_LABEL).alias("status"),
                "failed_step"
            )
            .agg(F.count("*").alias("line_count"))
        )

    @property
    def resolved(self) -> DataFrame:
        """New tariff rows returned by the lookups, including those for codes on rejected lines."""
        return new_tariff_rows(self._resolutions)


def filter_tariff_by_declared_codes(
    tariff: DataFrame, detail: DataFrame, *keys: str
) -> DataFrame:
    """Return the tariff rows whose HS code is in `detail`, once per distinct value of `keys`."""
    return lookup(
        detail.select(*keys, *HS_CODE_KEY), tariff, HS_CODE_KEY, "inner"
    ).distinct()


def filter_antidumping_items(detail: DataFrame) -> DataFrame:
    return detail.filter(is_anti_dumping())


def filter_undervalued_items(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("risk") == AT_RISK)


def summarize_undervaluation(detail: DataFrame) -> DataFrame:
    """Aggregate undervalued items by manifest and product, using unweighted means."""
    return (
        filter_undervalued_items(detail)
        .groupBy(*MANIFEST_KEY, *HS_CODE_KEY, "name_en", "name_zh", "risk")
        .agg(
            F.count("*").alias("detail_rows"),
            exact_mean("import_eur_kg").alias("mean_import_eur_kg"),
            exact_mean("value_per_kg").alias("mean_value_per_kg"),
            exact_mean("price_gap").alias("mean_price_gap"),
        )
    )


def price_comparison(detail: DataFrame) -> DataFrame:
    """Compare declared names and mean prices with the tariff, for codes that have a description."""
    return (
        detail.dropna(subset=["description_zh"])
        .dropna("all", subset=["import_eur_kg", "value_per_kg"])
        .groupBy(*MANIFEST_KEY, *HS_CODE_KEY, "description_zh", "name_zh")
        .agg(
            exact_mean("import_eur_kg").alias("mean_import_eur_kg"),
            exact_mean("value_per_kg").alias("mean_value_per_kg"),
        )
    )
