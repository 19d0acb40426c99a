"""String cleaning and concatenation. Comparisons are exact and sorting is by code point."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_blank(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def non_blank(text: Column | str) -> Column:
    """Replace empty strings with null, so that counts and sketches skip them."""
    return F.nullif(text, F.lit(""))


def remove_substring(text: Column | str, substring: str) -> Column:
    return F.replace(text, F.lit(substring))


def before_dot(text: Column | str) -> Column:
    """Strip the decimal suffix from postcodes and tracking numbers that a spreadsheet read as floats."""
    return F.substring_index(text, ".", 1)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def plain_name(name: Column | str) -> Column:
    """Normalize a product name: trim, collapse repeated spaces and lowercase ASCII letters."""
    return ascii_lower(F.regexp_replace(F.trim(name), " {2,}", " "))


def join_sorted(distinct_values: Column | str) -> Column:
    """Sort an array and join it into a comma-separated string."""
    return F.array_join(F.sort_array(distinct_values), ", ")


def ngrams(text: Column, size: int) -> Column:
    """Return the distinct n-grams of `size` code points, or an empty array if the text is shorter."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def importer_key(vat_no: Column | str) -> Column:
    """Uppercase a VAT number and strip spaces and the "-1" style suffix that splits a consignment."""
    return ascii_upper(
        F.regexp_replace(remove_substring(vat_no, " "), r"-[0-9]{1,2}\z", "")
    )


def extract_product_url(url: Column) -> Column:
    """Strip the query and fragment from a product URL, returning null if the value is not a URL."""
    return F.when(url.startswith("http"), F.regexp_extract(url, r"^[^?#]*", 0))


def extract_shop_host(url: Column | str) -> Column:
    """Extract the host from a product URL, returning null if it has none."""
    return non_blank(F.regexp_extract(url, r"^https?://([^/?#]*)", 1))
