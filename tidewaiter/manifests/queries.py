"""Predefined manifest queries. Each reads a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.manifests import lines
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.schemas import CELL_COLUMNS, LINE_KEY, MANIFEST_KEY
from tidewaiter.sinks.store import Store
from tidewaiter.sources.tables import load


def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid lines, typed, cleaned and deduplicated, for all downstream processing."""
    return lines.accepted_lines(load(spark, folder, "manifest_lines"))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines with their reject reason, so a bad value does not fail the job."""
    rejected = lines.rejected_lines(load(spark, folder, "manifest_lines"))
    quarantine = Store.scratch(spark, "quarantine").publish(
        {"rejected_lines": rejected}
    )
    return quarantine.read("rejected_lines").select(
        *LINE_KEY, "waybill_no", "vat_no", "reject_reason", "bad_value"
    )


def prepare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted line with its net weights, value per kilogram and document position."""
    return Cargo(load(spark, folder, "manifest_lines")).prepared.select(
        *LINE_KEY,
        "vat_no",
        "position",
        "carton_id",
        "waybill_no",
        "hs_code",
        "name_en",
        "name_zh",
        "unit_price",
        "quantity",
        "gross_kg",
        "declared_value",
        "gross_share",
        "unit_net_kg",
        "net_kg",
        "value_per_kg",
    )
