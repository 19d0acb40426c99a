"""A clearance job that can resume after an interruption without losing or repeating work."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.clearance.requests import get_clearance_settings
from tidewaiter.clearance.run_report import received_lines
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.manifests.lines import is_valid, rejected_lines
from tidewaiter.operators.joins import lookup
from tidewaiter.plans.clearance import ClearancePack, write_run_report
from tidewaiter.schemas import MANIFEST_KEY, enforce_schema
from tidewaiter.sinks.scratch import temporary_checkpoints
from tidewaiter.sinks.store import Change, Snapshot, Store

DEFAULT_WAVES = 8

FINISHED_TABLE = "finished_manifests"


class ResumableClearance:
    """A single attempt to process the manifests not yet marked as finished in the store.

    Manifests are processed in batches (waves). Each batch's documents and completion records are
    committed atomically, so an interruption loses at most the batch in progress.
    """

    def __init__(
        self,
        lines: DataFrame,
        params: DataFrame,
        senders: DataFrame,
        as_of: date,
        store: Store,
    ):
        self._lines = self._pending = enforce_schema(lines, "manifest_lines")
        self._settings = get_clearance_settings(params, senders)
        self._as_of = as_of
        self._store = store
        snapshot = store.snapshot()
        self.attempt = snapshot.notes.get("attempt", 0) + 1
        if FINISHED_TABLE in snapshot:
            self._pending = lookup(
                self._pending, snapshot.read(FINISHED_TABLE), MANIFEST_KEY, "left_anti"
            )
        elif "invoice_lines" in snapshot:
            raise ValueError(f"{store.root} holds a pack that was not written in waves")

    def run(self, waves: int = DEFAULT_WAVES) -> Snapshot:
        """Process and commit the pending batches, then write the run report for all manifests."""
        for batch in self.begin(waves):
            self.write(batch).commit()
        change = self._store.change()
        if change.notes.get("reported_attempt") != change.notes["attempt"]:
            write_run_report(received_lines(self._lines), self._settings, change)
            change.notes["reported_attempt"] = change.notes["attempt"]
            change.commit()
        return self._store.snapshot()

    def begin(self, waves: int) -> list[DataFrame]:
        """Split the pending lines into batches and, if there are any, record the attempt."""
        batches = self._plan(waves)
        if batches:
            with self._store.change() as change:
                change.notes["attempt"] = self.attempt
        return batches

    @temporary_checkpoints()
    def write(self, batch: DataFrame) -> Change:
        """Stage a batch's documents. They are not visible until the returned change is committed."""
        finished_manifests = batch.select(
            *MANIFEST_KEY, F.lit(self.attempt).alias("attempt")
        ).distinct()
        change = self._store.change()
        change.append(
            ClearancePack(batch, self._settings, self._as_of).tables()
            | {
                "rejected_lines": rejected_lines(batch),
                FINISHED_TABLE: finished_manifests,
            }
        )
        return change

    def _plan(self, max_batches: int) -> list[DataFrame]:
        """Split pending lines into up to `max_batches` manifest ID ranges to allow data skipping."""
        manifest_id = F.col("manifest_id")
        id_with_documents = F.when(F.col("has_documents"), manifest_id)
        min_id, max_id, quantiles = (
            self._pending.groupBy(MANIFEST_KEY)
            .agg(F.bool_or(is_valid()).alias("has_documents"))
            .agg(
                F.min(manifest_id),
                F.max(manifest_id),
                F.percentile_approx(
                    id_with_documents,
                    [i / max_batches for i in range(1, max_batches + 1)],
                ),
            )
            .first()
        )
        if min_id is None:
            return [] if FINISHED_TABLE in self._store.snapshot() else [self._pending]
        split_points = {
            point for point in (quantiles or [])[:-1] if min_id <= point < max_id
        }
        bounds = [min_id - 1, *sorted(split_points), max_id]
        return [
            self._pending.filter(manifest_id.between(lower + 1, upper))
            for lower, upper in pairwise(bounds)
        ]


def summarize_progress(pack: Snapshot) -> DataFrame:
    """Return published totals for each manifest with documents and the `attempt` that finished it."""

    def aggregate_by_manifest(table: str, *aggregates: Column) -> DataFrame:
        return pack.read(table).groupBy(MANIFEST_KEY).agg(*aggregates)

    row_count = F.count("*")
    invoice_totals = aggregate_by_manifest(
        "invoice_lines", row_count.alias("invoice_rows"), *sum_columns("declared_value")
    )
    return (
        aggregate_by_manifest("invoice_headers", row_count.alias("consignments"))
        .join(invoice_totals, MANIFEST_KEY)
        .join(
            aggregate_by_manifest(
                "declaration_items", row_count.alias("declaration_rows")
            ),
            MANIFEST_KEY,
        )
        .join(
            aggregate_by_manifest("freight_allocation", *sum_columns("freight_eur")),
            MANIFEST_KEY,
        )
        .join(pack.read(FINISHED_TABLE), MANIFEST_KEY)
        .select(
            *MANIFEST_KEY,
            "consignments",
            "invoice_rows",
            "declaration_rows",
            "declared_value",
            "freight_eur",
            "attempt",
        )
    )
