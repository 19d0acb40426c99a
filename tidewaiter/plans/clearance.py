"""The clearance job."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.clearance import consignments, documents
from tidewaiter.clearance.address_book import AddressBooks
from tidewaiter.clearance.consignments import FOOTER_FIELDS, MAX_INVOICE_LINES
from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.clearance.run_report import received_lines, run_report, warn_of_problems
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.manifests.lines import rejected_lines
from tidewaiter.manifests.uploads import Uploads
from tidewaiter.operators.parallel import run_concurrently, repartition_by_keys
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY, enforce_schema
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Change, Snapshot, Store

# The six documents and their two footers, mapped to their sort columns within a consignment.
DOCUMENTS = {
    "invoice_headers": [],
    "invoice_lines": ["position"],
    "packing_list": ["position"],
    "hs_summary": ["is_total", "hs_code"],
    "declaration_items": ["track_trace"],
    "bill_summary": [],
}
FOOTERS = {"consignment_totals": [], "freight_allocation": []}

log = logging.getLogger(__name__)


class ClearancePack:
    """Builds the clearance documents for all consignments from one pass over the lines.

    Tables are sorted to enable data skipping when filtering by consignment.
    """

    def __init__(self, lines: DataFrame, settings: DataFrame, as_of: date):
        cargo = Cargo(lines)
        self._prepared, self.settings = run_concurrently(
            lambda: _checkpoint_compressed(cargo.prepared_with_parties),
            lambda: checkpoint(settings),
        )
        self._giants = cargo.giants
        self._as_of = as_of

    def tables(self) -> dict[str, DataFrame]:
        return self.line_tables() | self.total_tables()

    def line_tables(self) -> dict[str, DataFrame]:
        """Build the line-level documents. Prepared lines are already in document order."""
        return {
            "invoice_lines": documents.invoice_lines(self._prepared),
            "packing_list": documents.packing_list(self._prepared),
        }

    def total_tables(self) -> dict[str, DataFrame]:
        """Build the aggregate documents and footers, and list manifests too long for one form."""
        code_totals, house_bills = run_concurrently(
            lambda: _checkpoint_compressed(self._numbered_codes()),
            lambda: _checkpoint_compressed(
                consignments.house_bills(self._prepared, self._giants)
            ),
        )
        line_counts = house_bills.groupBy(MANIFEST_KEY).agg(*sum_columns("line_count"))
        return _sort_in_document_order(
            invoice_headers=documents.invoice_headers(
                house_bills, self.settings, self._as_of
            ),
            hs_summary=documents.hs_summary(code_totals, stored=True),
            declaration_items=documents.declaration_items(
                code_totals, self.settings, self._giants
            ),
            bill_summary=documents.bill_summary(house_bills, self.settings),
            consignment_totals=house_bills.select(*CONSIGNMENT_KEY, *FOOTER_FIELDS),
            freight_allocation=consignments.freight_allocation(
                house_bills, self.settings
            ),
        ) | {
            "long_manifests": line_counts.filter(
                F.col("line_count") >= MAX_INVOICE_LINES
            )
        }

    def _numbered_codes(self) -> DataFrame:
        """Aggregate and number the HS codes, using a single shuffle for non-skewed manifests."""
        numbering = documents.item_numbering_windows()
        aggregate_by_code = consignments.code_totals
        return self._giants.route(
            self._prepared,
            lambda normal_df: numbering.apply_whole(
                aggregate_by_code(repartition_by_keys(normal_df, MANIFEST_KEY))
            ),
            lambda hot_df: numbering.apply_sliced(
                aggregate_by_code(hot_df), self._giants.slices
            ),
        )


def _checkpoint_compressed(df: DataFrame) -> DataFrame:
    """Checkpoint with zstd, since the pack's intermediate tables are mostly compressible text."""
    return checkpoint(df, compression="zstd")


def _sort_in_document_order(**tables: DataFrame) -> dict[str, DataFrame]:
    sort_cols = DOCUMENTS | FOOTERS
    return {
        name: df.sortWithinPartitions(*CONSIGNMENT_KEY, *sort_cols[name])
        for name, df in tables.items()
    }


def write_pack(
    lines: DataFrame,
    settings: DataFrame,
    as_of: date,
    change: Change,
    **extra_tables: DataFrame
) -> None:
    """Write the documents, rejected lines and any `extra_tables`, followed by the run report."""
    lines = enforce_schema(lines, "manifest_lines")
    pack, received, _ = run_concurrently(
        lambda: ClearancePack(lines, settings, as_of),
        lambda: checkpoint(received_lines(lines)),
        lambda: change.replace(
            {"rejected_lines": rejected_lines(lines)} | extra_tables
        ),
    )
    run_concurrently(
        lambda: change.replace(pack.total_tables()),
        lambda: change.replace(pack.line_tables()),
    )
    write_run_report(received, pack.settings, change)


def write_run_report(received: DataFrame, settings: DataFrame, change: Change) -> None:
    """Write `run_report` from the written pack and log warnings for issues that need review."""
    change.replace({"run_report": run_report(received, change, settings)})
    warn_of_problems(change.read("run_report"))
    log.info("the documents and their run_report are in %s", change.store.root)


@temporary_checkpoints()
def run_clearance(
    lines: DataFrame, params: DataFrame, senders: DataFrame, as_of: date, store: Store
) -> Snapshot:
    """Publish all manifests' documents, rejected lines and report, overwriting the last pack."""
    settings = get_clearance_settings(params, senders)
    with store.change() as change:
        write_pack(lines, settings, as_of, change)
    return change


@temporary_checkpoints()
def run_clearance_from_files(
    manifest_files: DataFrame,
    params: DataFrame,
    sender_files: DataFrame,
    as_of: date,
    store: Store,
) -> Snapshot:
    """Publish the documents for each manifest's current workbook, using the latest address book."""
    manifest_files = enforce_schema(manifest_files, "manifest_files")
    sender_files = enforce_schema(sender_files, "sender_files")
    params = enforce_schema(params, "manifest_params")
    uploads, address_books = run_concurrently(
        lambda: Uploads(manifest_files), lambda: AddressBooks(sender_files)
    )
    lines = checkpoint(uploads.current_lines)
    with store.change() as change:
        write_pack(
            lines,
            get_clearance_settings(params, address_books.current),
            as_of,
            change,
            cleared_files=uploads.current,
            bad_files=uploads.bad_files,
            bad_sender_files=address_books.bad_files,
        )
    return change


def build_pack_index(pack: Snapshot) -> DataFrame:
    """Return row counts and total weights per consignment and published document."""

    def read_weights(document: str) -> DataFrame:
        df = pack.read(document).withColumnsRenamed(
            {"grossweight": "gross_kg", "netweight": "net_kg"}
        )
        if "is_total" in df.columns:
            df = df.filter(~F.col("is_total"))
        weight_cols = [name for name in ("gross_kg", "net_kg") if name in df.columns]
        weight_exprs = [F.zeroifnull(name).alias(name) for name in weight_cols]
        return df.select(
            *CONSIGNMENT_KEY, F.lit(document).alias("document"), *weight_exprs
        )

    return (
        reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            map(read_weights, DOCUMENTS),
        )
        .groupBy(*CONSIGNMENT_KEY, "document")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("gross_kg").cast("decimal(28,3)").alias("gross_kg"),
            F.sum("net_kg").alias("net_kg"),
        )
    )


def get_consignment_pack(
    pack: Snapshot, manifest_id: int, vat_no: str
) -> dict[str, DataFrame]:
    """Return one consignment's sorted documents and footers, plus its manifest's run report."""
    consignment_filter = (F.col("manifest_id") == manifest_id) & (
        F.col("vat_no") == vat_no
    )
    tables = {
        name: pack.read(name)
        .filter(consignment_filter)
        .orderBy(*CONSIGNMENT_KEY, *sort_cols)
        for name, sort_cols in (DOCUMENTS | FOOTERS).items()
    }
    tables["bill_summary"] = tables["bill_summary"].filter(~F.col("is_total"))
    if "run_report" in pack:
        tables["run_report"] = pack.read("run_report").filter(
            F.col("manifest_id") == manifest_id
        )
    return tables
