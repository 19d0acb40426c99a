"""Validation, type casting and deduplication of manifest lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import is_hs_code, to_hs_code
from tidewaiter.functions.numbers import (
    is_number,
    safe_divide,
    round2,
    to_count,
    to_decimal,
)
from tidewaiter.functions.reuse import built_once
from tidewaiter.functions.text import before_dot, or_blank
from tidewaiter.operators.parallel import repartition_by_keys, is_large
from tidewaiter.operators.picks import deduplicate_by_key
from tidewaiter.schemas import CELL_COLUMNS, LINE_KEY, MANIFEST_KEY
from tidewaiter.sinks.scratch import checkpoint

# Number of 64-bit words in the duplicate bitmap. This bounds its broadcast size.
DUPLICATE_BITMAP_WORDS = 1 << 18


def _is_non_empty(cell: Column) -> Column:
    return cell.isNotNull() & (cell != "")


# Maps each reject reason to a (column name, validator) pair, in evaluation order.
VALIDATION_RULES = {
    "no_carton": ("carton_id", _is_non_empty),
    "bad_price": ("unit_price", is_number),
    "bad_quantity": ("quantity", is_number),
    "bad_weight": ("gross_kg", is_number),
    "bad_code": ("hs_code", is_hs_code),
}


@built_once
def is_valid() -> Column:
    """Return a predicate for raw lines that pass every validation rule. It is never null."""
    all_passed = F.lit(True)
    for col_name, validator in VALIDATION_RULES.values():
        all_passed &= validator(F.col(col_name))
    return all_passed


@built_once
def cleaned_cells() -> dict[str, Column]:
    """Return typed, non-null column expressions for a valid raw line, plus `declared_value`."""
    price = to_decimal(F.col("unit_price"), 18, 4)
    quantity = to_count(F.col("quantity"))
    return {name: or_blank(name) for name in CELL_COLUMNS} | {
        "unit_price": price,
        "quantity": quantity,
        "gross_kg": to_decimal(F.col("gross_kg"), 18, 3),
        "tracking_no": before_dot(or_blank("tracking_no")),
        "hs_code": to_hs_code(F.col("hs_code")),
        "postcode": before_dot(or_blank("postcode")),
        "declared_value": (price * quantity).cast("decimal(28,4)"),
    }


def value_per_kg() -> Column:
    """Return a typed line's declared euros per gross kilogram, or null if its weight is zero."""
    return round2(safe_divide(F.col("declared_value"), F.col("gross_kg"))).cast(
        "decimal(28,2)"
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, typed and cleaned but not deduplicated.

    This needs no shuffle, so it is the base for streams and for results unaffected by duplicates.
    """
    return lines.filter(is_valid()).withColumns(cleaned_cells())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by manifest and line number. Rows that share this key are identical."""
    return deduplicate_by_key(lines, LINE_KEY)


def deduplicate_loaded_lines(lines: DataFrame, source_df: DataFrame) -> DataFrame:
    """Deduplicate wide `lines` that come directly from a scan of `source_df`.

    For a large table, candidate duplicates are found from the key columns alone. Only those go
    through `deduplicate_lines`; the remaining lines skip the sort and shuffle.
    """
    if not is_large(source_df):
        return deduplicate_lines(lines)
    bitmap = F.broadcast(checkpoint(_build_duplicate_bitmap(source_df)))
    joined = lines.withColumn("_word", _word(_line_bucket())).join(
        bitmap, "_word", "left"
    )
    is_unique = F.zeroifnull("_marks").bitwiseAND(_line_bit()).eqNullSafe(0)
    unique, candidates = (
        joined.filter(cond).select(lines.columns) for cond in (is_unique, ~is_unique)
    )
    return unique.union(deduplicate_lines(candidates))


def accepted_lines(lines: DataFrame, by_manifest: bool = False) -> DataFrame:
    """Return the valid lines, typed, cleaned and deduplicated, with their `declared_value`.

    `by_manifest` partitions the result by manifest, for downstream steps that group within one.
    """
    if by_manifest:
        return deduplicate_lines(valid_lines(repartition_by_keys(lines, MANIFEST_KEY)))
    return deduplicate_loaded_lines(valid_lines(lines), lines)


def rejected_lines(lines: DataFrame, key: Sequence[str] = tuple(LINE_KEY)) -> DataFrame:
    """Return the invalid raw lines, deduplicated by `key`, with `reject_reason` and `bad_value`."""
    violations = [
        F.when(
            ~validator(F.col(col_name)),
            F.struct(
                F.lit(reason).alias("reject_reason"), F.col(col_name).alias("bad_value")
            ),
        )
        for reason, (col_name, validator) in VALIDATION_RULES.items()
    ]
    return (
        deduplicate_by_key(lines.filter(~is_valid()), key)
        .withColumn("_fault", F.coalesce(*violations))
        .select(*lines.columns, "_fault.*")
    )


def _build_duplicate_bitmap(lines: DataFrame) -> DataFrame:
    """Build the bitmap words that flag every duplicated line. False positives are possible.

    Lines are counted in buckets of 64. Unless lines that occur exactly twice account for all the
    excess rows in a bucket, all of its lines are flagged.
    """
    buckets = lines.groupBy("manifest_id", _line_bucket().alias("run")).agg(
        F.count("*").alias("rows"),
        F.bit_or(_line_bit()).alias("seen"),
        F.bit_xor(_line_bit()).alias("odd"),
    )
    even_mask = F.col("seen").bitwiseXOR(F.col("odd"))
    excess_rows = F.col("rows") - F.bit_count("seen")
    mask = F.when(excess_rows == F.bit_count(even_mask), even_mask).otherwise(
        F.col("seen")
    )
    return (
        buckets.filter(excess_rows > 0)
        .groupBy(_word(F.col("run")).alias("_word"))
        .agg(F.bit_or(mask).alias("_marks"))
    )


def _line_bucket() -> Column:
    return F.shiftright("line_no", 6)


def _line_bit() -> Column:
    """Return a line's bit mask, salted by manifest so short manifests don't all use low bits."""
    return F.expr("shiftleft(1L, int((line_no ^ xxhash64(manifest_id)) & 63))")


def _word(bucket: Column) -> Column:
    return F.pmod(F.xxhash64("manifest_id", bucket), F.lit(DUPLICATE_BITMAP_WORDS))
