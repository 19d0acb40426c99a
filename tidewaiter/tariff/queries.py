"""Query entry points for the tariff and its lookups, each reading a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.functions.dates import REPORT_DATE
from tidewaiter.manifests.lines import valid_lines
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Store
from tidewaiter.sources import tariff_files
from tidewaiter.sources.tables import load, load_all
from tidewaiter.tariff import enrichment, history, pages, statistics
from tidewaiter.tariff.enrichment import Lookups


def read_tariff_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed tariff file rows. Invalid rows are also quarantined with their raw line."""
    parsed_rows = checkpoint(
        tariff_files.read_tariff_files(load(spark, folder, "tariff_files"))
    )
    invalid_rows = parsed_rows.dropna(subset=["problem"])
    Store.scratch(spark, "quarantine").publish({"bad_tariff_updates": invalid_rows})
    return parsed_rows.drop("received_at", "raw_line")


def missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared codes that are missing from the tariff and need to be looked up."""
    lines = valid_lines(load(spark, folder, "manifest_lines"))
    return enrichment.find_missing_codes(lines, load(spark, folder, "tariff"))


def extract_tariff_page_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the code, description, footnotes and supplementary unit from each stored page."""
    return pages.page_fields(load(spark, folder, "tariff_pages"))


def extract_tariff_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the area, type and rate of every measure from each stored page."""
    return pages.explode_page_measures(load(spark, folder, "tariff_pages"))


def page_duties(spark: SparkSession, folder: str) -> DataFrame:
    """The third-country duty and anti-dumping flag that every stored page gives."""
    return pages.extract_page_duties(load(spark, folder, "tariff_pages"))


def extract_trade_stat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the import value and weight per country from each stored statistics response."""
    return statistics.extract_stat_rows(load(spark, folder, "trade_stats"))


def find_trade_stat_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report the errors in unusable statistics responses and whether they block a benchmark."""
    return statistics.find_stat_errors(load(spark, folder, "trade_stats"))


def compute_import_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average import price per CN8 code, used as the undervaluation benchmark."""
    return statistics.import_benchmarks(load(spark, folder, "trade_stats")).select(
        "cn8", "response_id", "status", "import_value_eur", "import_kg", "import_eur_kg"
    )


def translate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each looked-up code's description and its Chinese translation, null if missing."""
    inputs = load_all(spark, folder, "tariff_pages", "translations")
    return enrichment.translated_descriptions(*inputs)


def extend_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows resolved by lookups to the stored tariff, for use in the audit join."""
    tariff = load(spark, folder, "tariff")
    lines = valid_lines(load(spark, folder, "manifest_lines"))
    resolutions = Lookups.load(spark, folder).resolve(lines, tariff, REPORT_DATE)
    return enrichment.extend_tariff(tariff, enrichment.new_tariff_rows(resolutions))


def tariff_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored tariff with the latest pages and statistics to flag stale rows."""
    return history.tariff_drift(
        *load_all(spark, folder, "tariff", "tariff_pages", "trade_stats")
    )


def build_duty_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's periods of constant duty and anti-dumping status."""
    return history.duty_history(load(spark, folder, "tariff_pages"))


def duty_at_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duty and flag known when each line was received, for retrospective audits."""
    return history.duty_at_receipt(
        *load_all(spark, folder, "manifest_lines", "tariff_pages")
    )
