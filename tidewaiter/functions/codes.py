"""Commodity (HS) code parsing. Codes are kept as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten digits followed by anything, or fewer digits with an optional spreadsheet ".0" suffix.
_HS_CODE_PATTERN = r"^(?:[0-9]{10}|[0-9]{1,9}(?:\.0+)?\z)"


def is_hs_code(cell: Column) -> Column:
    """Check whether the cell can be parsed as an HS code. Never returns null."""
    return cell.isNotNull() & cell.rlike(_HS_CODE_PATTERN)


def to_hs_code(cell: Column) -> Column:
    """Extract the HS code from a cell that passed `is_hs_code`.

    Codes have an even number of digits, so odd-length values get their leading zero restored.
    """
    digits = F.substring_index(F.substring(cell, 1, 10), ".", 1)
    return F.concat(F.repeat(F.lit("0"), F.length(digits) % 2), digits)


def clean_hs_code(cell: Column) -> Column:
    """Parse a cell as an HS code, returning null if it is invalid."""
    return F.when(is_hs_code(cell), to_hs_code(cell))


def chapter(code: Column | str) -> Column:
    return F.substring(code, 1, 2)


def heading(code: Column | str) -> Column:
    return F.substring(code, 1, 4)


def subheading(code: Column | str) -> Column:
    return F.substring(code, 1, 6)


def cn8(code: Column | str) -> Column:
    """Return the eight-digit CN code, the level at which trade statistics are published."""
    return F.substring(code, 1, 8)
