"""Clean and update the stored tariff table, and check declared lines against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import clean_hs_code, is_hs_code
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.picks import get_last_per_key
from tidewaiter.schemas import TARIFF_COLUMNS, enforce_schema

ANTI_DUMPING = "anti-dumping"

# Price risk labels shown to clerks in the audit: at risk and no risk.
AT_RISK = "有"
NO_RISK = "无"

HS_CODE_KEY = ["hs_code"]

# Sort order that determines the latest update for a code.
UPDATE_ORDER = ["received_at", "file_id", "row_no"]


def is_anti_dumping(flag_col: str = "anti_dumping") -> Column:
    """Check whether an anti-dumping flag column is set; never null."""
    return F.col(flag_col).eqNullSafe(ANTI_DUMPING)


def is_undervalued(benchmark_col: str = "import_eur_kg") -> Column:
    """Check whether `value_per_kg` is below the benchmark (no tolerance); null if either is null."""
    return F.col("value_per_kg") < F.col(benchmark_col)


def risk(benchmark_col: str = "import_eur_kg") -> Column:
    undervalued = is_undervalued(benchmark_col)
    return F.when(undervalued, AT_RISK).when(~undervalued, NO_RISK)


def clean_tariff(tariff: DataFrame) -> DataFrame:
    """Normalize HS codes as on manifests, keeping all rows and setting invalid codes to null."""
    return enforce_schema(tariff, "tariff").withColumn(
        "hs_code", clean_hs_code(F.col("hs_code"))
    )


def find_invalid_rows(tariff: DataFrame) -> DataFrame:
    return tariff.filter(~is_hs_code(F.col("hs_code")))


def get_listed_codes(tariff: DataFrame) -> DataFrame:
    return clean_tariff(tariff).select(HS_CODE_KEY).dropna().distinct()


def get_current_tariff(tariff: DataFrame) -> DataFrame:
    """Return one row per valid code, keeping the one with the highest `row_no`."""
    return get_last_per_key(
        clean_tariff(tariff).dropna(subset=HS_CODE_KEY), HS_CODE_KEY, ["row_no"]
    )


def with_tariff(lines: DataFrame, tariff: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from each code's current tariff row, plus an `is_listed` flag."""
    current_tariff = get_current_tariff(tariff).select(
        *HS_CODE_KEY, *columns, F.lit(True).alias("is_listed")
    )
    return lookup(lines, current_tariff, HS_CODE_KEY).fillna({"is_listed": False})


def build_initial_table(tariff: DataFrame) -> DataFrame:
    """Prepare the current tariff rows for `apply_updates`.

    They have no source file, so they sort before any update.
    """
    return get_current_tariff(tariff).withColumns(
        {
            "received_at": F.lit(None).cast("timestamp"),
            "file_id": F.lit(None).cast("long"),
            "action": F.lit("kept"),
        }
    )


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update for each code, replacing the entire row.

    Each row tracks its source update, so the result does not depend on how files are ordered or
    batched. `action` is always relative to the initial table.
    """
    valid_updates = updates.filter(F.col("problem").isNull()).withColumn(
        "action", F.lit("inserted")
    )
    value_columns = [
        name for name in (*TARIFF_COLUMNS, *UPDATE_ORDER) if name not in HS_CODE_KEY
    ]
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("row.file_id").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        target.unionByName(valid_updates.select(target.columns))
        .groupBy(HS_CODE_KEY)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*UPDATE_ORDER)).alias("row"),
            F.bool_and(F.col("action") == "inserted").alias("is_new"),
        )
        .select(*HS_CODE_KEY, "row.*", action.alias("action"))
    )
