"""Number each manifest's audit items and detect verdict changes between tariff versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.audit.report import ITEM_KEYS
from tidewaiter.manifests.cargo import Cargo
from tidewaiter.manifests.lines import value_per_kg
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.table import HS_CODE_KEY, is_anti_dumping, risk

ITEM_ORDER = ["hs_code", "waybill_no", "value_per_kg", "name_en", "name_zh"]

# Maximum number of changed HS codes to broadcast. Each takes about 100 bytes once broadcast.
MAX_BROADCAST_CODES = 500_000


def audit_items(cargo: Cargo) -> DataFrame:
    """Return each manifest's distinct items with line counts, numbered in HS code order."""

    def count_item_lines(accepted_lines: DataFrame) -> DataFrame:
        priced_lines = accepted_lines.withColumn("value_per_kg", value_per_kg())
        return priced_lines.groupBy(ITEM_KEYS).agg(F.count("*").alias("line_count"))

    item_window = Windows(MANIFEST_KEY, ITEM_ORDER, {"item_no": windows.row_number()})
    return cargo.summarise(count_item_lines, item_window).select(
        *MANIFEST_KEY, "item_no", *ITEM_KEYS[1:], "line_count"
    )


def find_changed_verdicts(
    items: DataFrame, old_tariff: DataFrame, new_tariff: DataFrame
) -> DataFrame:
    """Return items whose risk or anti-dumping flag differs between two tariff versions.

    Each tariff must have one row per HS code. Only changed codes are held on the build side of
    the hash join. Items are the streamed side, so they are never sorted by code.
    """

    def select_terms(tariff: DataFrame, prefix: str) -> DataFrame:
        return tariff.select(
            *HS_CODE_KEY,
            F.col("import_eur_kg").alias(f"{prefix}_eur_kg"),
            is_anti_dumping().alias(f"{prefix}_antidumping"),
        )

    joined = (
        select_terms(old_tariff, "old")
        .join(select_terms(new_tariff, "new"), HS_CODE_KEY, "full")
        .fillna(False)
    )
    flag_changed = F.col("old_antidumping") != F.col("new_antidumping")
    changed_codes = checkpoint(
        joined.filter(flag_changed | _is_distinct_from("old_eur_kg", "new_eur_kg"))
    )
    join_strategy = (
        "broadcast" if changed_codes.count() <= MAX_BROADCAST_CODES else "shuffle_hash"
    )
    return (
        lookup(items, changed_codes.hint(join_strategy), HS_CODE_KEY, "inner")
        .select(
            *MANIFEST_KEY,
            "item_no",
            *HS_CODE_KEY,
            "value_per_kg",
            "old_eur_kg",
            "new_eur_kg",
            risk("old_eur_kg").alias("old_risk"),
            risk("new_eur_kg").alias("new_risk"),
            "old_antidumping",
            "new_antidumping",
        )
        .filter(flag_changed | _is_distinct_from("old_risk", "new_risk"))
    )


def _is_distinct_from(old_col: str, new_col: str) -> Column:
    return ~F.col(old_col).eqNullSafe(F.col(new_col))
