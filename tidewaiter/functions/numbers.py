"""Parsing of manually entered numbers, and rounding and summing rules for customs documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MAGNITUDE = 1e9

_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_NINE_DIGIT_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,9}(?:\.[0-9]*)? *\z"


def is_number(cell: Column) -> Column:
    """Check whether a cell is an ASCII decimal number below 1e9 in magnitude. Never returns null.

    A sign, an exponent and surrounding spaces are allowed. Commas, units and `NaN` are not.
    """
    in_range = cell.rlike(_NUMBER_PATTERN) & (
        F.abs(cell.try_cast("double")) < MAX_MAGNITUDE
    )
    return cell.isNotNull() & (cell.rlike(_NINE_DIGIT_NUMBER_PATTERN) | in_range)


def to_decimal(cell: Column, precision: int, scale: int) -> Column:
    """Cast a cell that passed `is_number` to a decimal, rounding half away from zero."""
    # A decimal cast cannot handle extreme exponents, as in 1e-999999999. Such values are zero anyway.
    normalized = F.when(cell.try_cast("double") == 0, "0").otherwise(cell)
    return normalized.try_cast(f"decimal({precision},{scale})")


def to_count(cell: Column) -> Column:
    """Cast a cell that passed `is_number` to a long, truncating toward zero."""
    without_fraction = F.regexp_replace(cell, r"\.[0-9]* *\z", ".0")
    return F.coalesce(
        cell.try_cast("long"), to_decimal(without_fraction, 38, 28).cast("long")
    )


def parse_decimal(cell: Column, precision: int, scale: int) -> Column:
    """Parse a cell as a decimal, returning null if it is not a valid number."""
    return F.when(is_number(cell), to_decimal(cell, precision, scale))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide in double precision, returning null on division by zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def round2(value: Column) -> Column:
    """Round a double to two places: scale by 100, round half to even and scale back.

    `round` and `bround` use the decimal representation instead, and turn 1.015 into 1.02, not 1.01.
    """
    return F.rint(value * 100) / 100


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Build a `sum_or_zero` aggregate for each column, aliased to the column's name."""
    return [sum_or_zero(col_name).alias(col_name) for col_name in col_names]


def exact_mean(col_name: str) -> Column:
    """Compute the mean of a decimal column as a double, independent of row order."""
    return safe_divide(F.sum(col_name), F.count(col_name))
