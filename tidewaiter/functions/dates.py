"""UTC date functions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed date that the predefined queries use for invoices and new tariff rows, so that their
# results are reproducible. Jobs take the date as an argument.
REPORT_DATE = date(2022, 7, 15)

SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals of `seconds` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as `yyyy-MM`."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)
