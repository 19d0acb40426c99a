"""Compute the line values that depend on the whole manifest: tare allocation and position."""

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.functions.numbers import safe_divide, round2
from tidewaiter.manifests.lines import accepted_lines, valid_lines, value_per_kg
from tidewaiter.operators import windows
from tidewaiter.operators.parallel import repartition_by_keys
from tidewaiter.operators.skew import HotKeys, Step
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY, enforce_schema

TARE_KG_PER_CARTON = Decimal(1)

# The order of a consignment's lines on its documents.
LINE_ORDER = ["carton_id", "line_no"]

# The delivery terms and importer details, which the documents print once per consignment.
PARTY_FIELDS = [
    "incoterm",
    "incoterm_city",
    "dest_country",
    "regime",
    "consignee",
    "eori",
    "street",
    "postcode",
    "city",
    "country_code",
    "country_name",
]

_UNPRINTED_COLUMNS = ["tracking_no", "received_at"]


class Cargo:
    """The lines of any number of manifests, at each processing stage.

    A regular manifest is shuffled once, into one partition, and every later step that groups within
    manifests reuses that shuffle. The lines of a skewed manifest stay distributed over the cluster.
    """

    def __init__(self, lines: DataFrame, tare_kg: Decimal = TARE_KG_PER_CARTON):
        self.lines = enforce_schema(lines, "manifest_lines")
        self.tare_kg = tare_kg

    @cached_property
    def giants(self) -> HotKeys:
        """The keys of skewed manifests, which are too large for one task."""
        return HotKeys.find(self.lines, MANIFEST_KEY)

    @cached_property
    def valid(self) -> DataFrame:
        """The valid lines, including duplicates; see `valid_lines`."""
        return valid_lines(self.lines)

    @cached_property
    def accepted(self) -> DataFrame:
        """The deduplicated valid lines. To group them within manifests, use `summarise`."""
        return self.summarise(lambda lines: lines)

    @cached_property
    def weighed(self) -> DataFrame:
        """Accepted lines with net weights, value per kilogram and their manifest's totals."""
        with_totals = self.giants.route(
            self.lines,
            _accept_and_add_totals,
            lambda lines: self._total_giants(accepted_lines(lines)),
        )
        return self._spread_tare(with_totals)

    @cached_property
    def prepared(self) -> DataFrame:
        """The printed columns of each `weighed` line, and its `position` in the consignment.

        `waybill_no_start` and `waybill_no_end` are the first and last position of the consecutive
        lines that share the line's waybill. `carton_id_start` and `carton_id_end` are analogous.
        """
        return self._prepare(*_UNPRINTED_COLUMNS, *PARTY_FIELDS, "master_bill")

    @cached_property
    def prepared_with_parties(self) -> DataFrame:
        """`prepared` plus the master bill and, on a consignment's first line only, `PARTY_FIELDS`."""
        party_columns = {
            name: F.expr(f"if(position = 1, {name}, NULL)") for name in PARTY_FIELDS
        }
        return self._prepare(*_UNPRINTED_COLUMNS).withColumns(party_columns)

    def summarise(self, step: Step, group_windows: Windows | None = None) -> DataFrame:
        """Apply a `step` that groups accepted lines within manifests, then apply `group_windows`.

        Regular manifests are fully processed within their partitions. Unioning them with skewed
        manifests first would reshuffle them all, into a number of partitions that does not scale
        with the input.
        """

        def process_regular(lines: DataFrame) -> DataFrame:
            groups = step(accepted_lines(lines, by_manifest=True))
            return group_windows.apply_whole(groups) if group_windows else groups

        def process_skewed(lines: DataFrame) -> DataFrame:
            groups = step(accepted_lines(lines))
            return (
                group_windows.apply_sliced(groups, self.giants.slices)
                if group_windows
                else groups
            )

        return self.giants.route(self.lines, process_regular, process_skewed)

    def _prepare(self, *drop_columns: str) -> DataFrame:
        document_windows = _build_document_windows("waybill_no", "carton_id")

        def process_regular(lines: DataFrame) -> DataFrame:
            return document_windows.apply_whole(
                _accept_and_add_totals(lines).drop(*drop_columns)
            )

        def process_skewed(lines: DataFrame) -> DataFrame:
            projected = accepted_lines(lines).drop(*drop_columns)
            return self._total_giants(
                document_windows.apply_sliced(projected, self.giants.slices)
            )

        return self._spread_tare(
            self.giants.route(self.lines, process_regular, process_skewed)
        )

    def _total_giants(self, accepted: DataFrame) -> DataFrame:
        totals = accepted.groupBy(MANIFEST_KEY).agg(
            F.sum("gross_kg").alias("manifest_gross_kg"),
            F.count_distinct("carton_id").alias("manifest_cartons"),
        )
        return self.giants.attach(accepted, totals, MANIFEST_KEY)

    def _spread_tare(self, lines: DataFrame) -> DataFrame:
        """Subtract a manifest's carton tare from its lines, in proportion to gross weight.

        The unit net weight is rounded down to 10 g and the line's net weight is derived from it, so
        that the packing list reconciles. Cartons lighter than the tare get negative weights.
        """
        gross = F.col("gross_kg").cast("double")
        quantity = F.col("quantity")
        tare = F.col("manifest_cartons") * float(self.tare_kg) * F.col("gross_share")
        return (
            lines.withColumn(
                "gross_share", safe_divide(gross, F.col("manifest_gross_kg"))
            )
            .withColumn(
                "unit_net_kg", round2(safe_divide(gross - tare, quantity) - 0.005)
            )
            .withColumns(
                {
                    "unit_net_kg": F.col("unit_net_kg").cast("decimal(28,2)"),
                    "net_kg": round2(F.col("unit_net_kg") * quantity).cast(
                        "decimal(28,2)"
                    ),
                    "value_per_kg": value_per_kg(),
                }
            )
        )


def _accept_and_add_totals(lines: DataFrame) -> DataFrame:
    """Validate and deduplicate regular manifests' raw lines and add totals, using a single sort."""
    manifest_window = Window.partitionBy(MANIFEST_KEY)

    def differs_from_previous(name: str) -> Column:
        return ~F.col(name).eqNullSafe(
            F.lag(name).over(manifest_window.orderBy(LINE_ORDER))
        )

    return (
        valid_lines(repartition_by_keys(lines, MANIFEST_KEY))
        .withColumns(
            {
                "_new_line": differs_from_previous("line_no"),
                "_new_carton": differs_from_previous("carton_id"),
            }
        )
        .filter("_new_line")
        .withColumns(
            {
                "manifest_gross_kg": F.sum("gross_kg").over(manifest_window),
                "manifest_cartons": F.count_if("_new_carton").over(manifest_window),
            }
        )
        .drop("_new_line", "_new_carton")
    )


def _build_document_windows(*run_columns: str) -> Windows:
    functions = {"position": windows.row_number()}
    for name in run_columns:
        functions |= {
            f"{name}_start": windows.run_start(name),
            f"{name}_end": windows.run_end(name),
        }
    return Windows(CONSIGNMENT_KEY, LINE_ORDER, functions)
