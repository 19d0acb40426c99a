"""Predefined audit queries, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.audit import exposure, items, report
from tidewaiter.audit.report import Audit
from tidewaiter.functions.dates import REPORT_DATE
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.manifests.queries import accepted_lines
from tidewaiter.sources.tables import load
from tidewaiter.sources.tariff_files import read_tariff_files
from tidewaiter.tariff.table import apply_updates, build_initial_table


def audit_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's distinct audit items, numbered in HS code order."""
    return items.audit_items(Cargo(load(spark, folder, "manifest_lines")))


def unresolved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's HS codes not resolved by the tariff or lookups, for manual review."""
    return Audit.load(spark, folder, REPORT_DATE).unresolved


def antidumping_items(spark: SparkSession, folder: str) -> DataFrame:
    """The audited items whose code falls under an anti-dumping measure."""
    return report.filter_antidumping_items(
        Audit.load(spark, folder, REPORT_DATE).detail
    )


def undervalued_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return audited items declared below the average import price, with their waybills."""
    return report.filter_undervalued_items(
        Audit.load(spark, folder, REPORT_DATE).detail
    )


def undervaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each manifest's products declared below the average import price."""
    return report.summarize_undervaluation(
        Audit.load(spark, folder, REPORT_DATE).detail
    )


def price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare declared names and prices with tariff descriptions and benchmarks."""
    return report.price_comparison(Audit.load(spark, folder, REPORT_DATE).detail)


def reaudit_after_tariff_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return audited items whose verdict changes after merging the tariff files."""
    old_tariff = build_initial_table(load(spark, folder, "tariff"))
    new_tariff = apply_updates(
        old_tariff, read_tariff_files(load(spark, folder, "tariff_files"))
    )
    return items.find_changed_verdicts(
        audit_items(spark, folder), old_tariff, new_tariff
    )


def importer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each importer's volume, undervalued share, anti-dumping goods and unknown codes."""
    tariff = load(spark, folder, "tariff")
    return exposure.build_importer_risk_profile(accepted_lines(spark, folder), tariff)


def duty_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duty per consignment and the extra duty if revalued at benchmark prices."""
    return exposure.compute_duty_exposure(
        accepted_lines(spark, folder), load(spark, folder, "tariff")
    )


def top_undervalued_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 waybills per month by value shortfall against benchmark prices."""
    tariff = load(spark, folder, "tariff")
    return exposure.top_undervalued_waybills(accepted_lines(spark, folder), tariff)
