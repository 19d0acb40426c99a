"""Predefined screening queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.manifests.lines import valid_lines
from tidewaiter.manifests.queries import accepted_lines
from tidewaiter.screening import codes, duplicates, importers, prices
from tidewaiter.sources.tables import load


def redeclared_cartons(spark: SparkSession, folder: str) -> DataFrame:
    """Find cartons declared on multiple manifests, with the range of their declared values."""
    return duplicates.redeclared_cartons(_valid(spark, folder))


def duplicate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifests reloaded under a different ID, to avoid clearing the same cargo twice."""
    return duplicates.duplicate_manifests(load(spark, folder, "manifest_lines"))


def product_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find products declared under multiple codes, with the most frequent code for each."""
    return codes.product_code_conflicts(accepted_lines(spark, folder))


def nearest_known_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest tariff codes as corrections for each unlisted code, to speed up manual review."""
    return codes.nearest_known_codes(
        _valid(spark, folder), load(spark, folder, "tariff")
    )


def antidumping_code_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Importers who move a product from an anti-dumping code to an unflagged one."""
    return codes.antidumping_code_switches(
        _valid(spark, folder), load(spark, folder, "tariff")
    )


def peer_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines whose value per kilogram is an outlier among declarations with the same code."""
    return prices.peer_price_outliers(_valid(spark, folder))


def trailing_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each importer's daily price per code with its own trailing 30-day price."""
    return prices.trailing_price_drops(accepted_lines(spark, folder))


def clipped_peer_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a peer price per code, excluding outliers, as a fallback for missing statistics."""
    return prices.clipped_peer_benchmarks(_valid(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of declared value per kilogram by code."""
    return prices.price_bands(accepted_lines(spark, folder))


def importer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group VAT numbers linked directly or transitively by a shared customs ID or address."""
    return importers.importer_groups(_valid(spark, folder))


def importer_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate undervaluation risk between importers that buy from the same online shops."""
    return importers.importer_risk_spread(
        _valid(spark, folder), load(spark, folder, "tariff")
    )


def similar_consignee_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match importer names to find typos and similarly named companies."""
    return importers.similar_consignee_names(_valid(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_lines(load(spark, folder, "manifest_lines"))
