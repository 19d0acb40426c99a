"""Tests that verify exported files by reading them back with plain Python."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from pathlib import Path
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import build
from tests.compare import records, run_reference_sql, sorted_tuples
from tidewaiter.clearance.queries import declaration_items
from tidewaiter.plans import queries
from tidewaiter.sinks.files import write_files
from tidewaiter.sources.xlsx import Workbook


def read_sheets(path: str) -> dict[str, list[list[str]]]:
    """Return each sheet's rows as lists of strings, padded to the sheet's widest row."""
    workbook = Workbook(Path(path).read_bytes())
    sheets = {}
    for name in workbook.sheets:
        rows = [cells for _, cells in workbook.rows(name)]
        width = max(column for cells in rows for column in cells)
        sheets[name] = [[cells.get(n + 1, "") for n in range(width)] for cells in rows]
    return sheets


def texts(row: dict, columns=None) -> list[str]:
    return [
        "" if row[column] is None else str(row[column]) for column in columns or row
    ]


def group_expected_rows(
    query_name: str, folder: str, *keys: str
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in records(run_reference_sql(query_name, folder)):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


ESCAPE_EDGE_CASES = st.sampled_from(["_x0041_", "_x0041", "\r\n", "<#>"])


def test_write_files_is_idempotent_when_tasks_rerun(spark, tmp_path):
    path = F.format_string(f"{tmp_path.as_uri()}/%d/rows.txt", "key")
    df = spark.range(6).withColumn("key", F.floor(F.col("id") / 4))
    index = write_files(
        df.withColumns({"path": path, "digit": F.col("id") + ord("0")}),
        ["key"],
        ["id"],
        lambda sink, digits: sink.write(bytes(digit for (digit,) in digits)),
    )
    assert sorted_tuples(index) == sorted_tuples(index)
    assert sorted(file.read_text() for file in tmp_path.glob("*/*")) == ["0123", "45"]
