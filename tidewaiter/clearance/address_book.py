"""Read the exporter address book from workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.text import before_dot
from tidewaiter.operators.joins import lookup
from tidewaiter.schemas import SENDER_HEADERS, enforce_schema
from tidewaiter.sources.workbooks import OK, Sheets

# Substring that identifies a sender sheet by its name. Chinese for "sender".
SENDER_SHEET = "发件人"


class AddressBooks:
    """Reads the last sender sheet of each workbook in `sender_files`, parsing each file once."""

    def __init__(self, files: DataFrame):
        self._sheets = Sheets(
            enforce_schema(files, "sender_files"), SENDER_HEADERS, _find_sender_sheet
        )

    @property
    def rows(self) -> DataFrame:
        """Senders from all address book versions. Codes that are not whole numbers become null."""
        sender_code = F.regexp_extract("sender_code", r"^([0-9]{1,18})(?:\.0+)?\z", 1)
        return self._sheets.rows.withColumns(
            {
                "sender_code": sender_code.try_cast("long"),
                "sender_postcode": before_dot("sender_postcode"),
            }
        ).select("file_id", "row_no", *SENDER_HEADERS)

    @property
    def current(self) -> DataFrame:
        """Senders from the latest non-empty version, usable in place of the `senders` table."""
        latest_file = self._sheets.rows.agg(
            F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")
        )
        return lookup(self.rows, latest_file, ["file_id"], "left_semi")

    @property
    def bad_files(self) -> DataFrame:
        return self._sheets.verdicts.filter(F.col("status") != OK)


def _find_sender_sheet(names: Sequence[str]) -> str | None:
    return next((name for name in reversed(names) if SENDER_SHEET in name), None)
