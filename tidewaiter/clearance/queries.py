"""Predefined clearance queries, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidewaiter.audit.report import Audit
from tidewaiter.clearance import consignments, controls, documents
from tidewaiter.clearance.address_book import AddressBooks
from tidewaiter.clearance.requests import get_clearance_settings, with_settings
from tidewaiter.functions.dates import REPORT_DATE
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.schemas import MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.sinks.store import Store
from tidewaiter.sources.tables import load, load_all


def read_sender_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exporters from every saved address book and quarantine files that yield none."""
    address_books = AddressBooks(load(spark, folder, "sender_files"))
    Store.scratch(spark, "quarantine").publish(
        {"bad_sender_files": address_books.bad_files}
    )
    return address_books.rows


def manifest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's master bill, control totals and invoice line limit flag."""
    return consignments.manifest_totals(_load_cargo(spark, folder).weighed)


def manifest_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's sender and EU freight from its latest clearance request."""
    manifests = load(spark, folder, "manifest_lines").select(MANIFEST_KEY).distinct()
    return with_settings(manifests, _settings(spark, folder)).drop("sender_known")


def consignment_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consignment's house bill, importer and delivery terms."""
    return consignments.get_consignment_parties(_load_cargo(spark, folder))


def consignment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the footer totals and goods description for each consignment's documents."""
    return consignments.consignment_totals(_load_cargo(spark, folder).prepared)


def freight_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each manifest's EU freight to its consignments, in whole euros."""
    weights = consignments.compute_consignment_weights(
        _load_cargo(spark, folder).weighed
    )
    settings = get_clearance_settings(load(spark, folder, "manifest_params"))
    return consignments.freight_allocation(weights, settings)


def invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the commercial invoice header for each consignment."""
    parties = consignment_parties(spark, folder)
    return documents.invoice_headers(parties, _settings(spark, folder), REPORT_DATE)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build each consignment's invoice lines in carton order, with the ranges sharing a waybill."""
    return documents.invoice_lines(_load_cargo(spark, folder).prepared)


def packing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build each consignment's packing list, with every carton marked once."""
    return documents.packing_list(_load_cargo(spark, folder).prepared)


def hs_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consignment's totals and product names by HS code, plus a total row."""
    return documents.hs_summary(
        consignments.code_totals(_load_cargo(spark, folder).weighed)
    )


def declaration_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 27 customs declaration columns for each consignment and HS code."""
    cargo = _load_cargo(spark, folder)
    code_totals = consignments.code_totals(cargo.weighed)
    return documents.declaration_items(
        code_totals, _settings(spark, folder), cargo.giants
    )


def bill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest's house bills with totals and addresses, plus a grand total row."""
    cargo = _load_cargo(spark, folder)
    house_bills = checkpoint(
        consignments.house_bills(cargo.prepared_with_parties, cargo.giants)
    )
    return documents.bill_summary(house_bills, _settings(spark, folder))


def invoice_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each invoice to avoid truncation, carrying totals forward between pages."""
    cargo = _load_cargo(spark, folder)
    return documents.invoice_pages(cargo.prepared, cargo.giants)


def reconcile_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report shared cartons and weight and freight discrepancies between house and master bills."""
    settings = get_clearance_settings(load(spark, folder, "manifest_params"))
    return controls.reconcile_documents(_load_cargo(spark, folder), settings)


def declaration_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Find declaration items to amend after a corrected workbook arrives for a loaded manifest."""
    inputs = load_all(spark, folder, "manifest_lines", "manifest_files")
    return controls.find_declaration_amendments(*inputs)


def consignment_release_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each consignment is ready to file and report audit or document blockers."""
    tariff = Audit.load(spark, folder, REPORT_DATE).tariff
    return controls.check_release_readiness(
        _load_cargo(spark, folder), tariff, _settings(spark, folder)
    )


def consignment_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields with conflicting values in a consignment, where the documents print only one."""
    return _load_cargo(spark, folder).summarise(controls.field_conflicts)


def vat_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find house bills whose VAT number has a split suffix or formatting error to fix before filing."""
    return controls.find_vat_corrections(_load_cargo(spark, folder))


def inspection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unbiased, reproducible 5% sample of each consignment's cartons for inspection."""
    return controls.inspection_sample(_load_cargo(spark, folder))


def _load_cargo(spark: SparkSession, folder: str) -> Cargo:
    return Cargo(load(spark, folder, "manifest_lines"))


def _settings(spark: SparkSession, folder: str) -> DataFrame:
    return get_clearance_settings(
        *load_all(spark, folder, "manifest_params", "senders")
    )
