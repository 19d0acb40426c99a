"""Tests for repeated delivery of the same manifests."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import build
from tidewaiter.plans import queries
from tidewaiter.plans.clearance import run_clearance
from tidewaiter.sinks.files import whole_file


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    (target := tmp_path / "paper").write_bytes(b"earlier")
    with pytest.raises(RuntimeError), whole_file(str(target)) as sink:
        sink.write(b"half")
        raise RuntimeError("the task is stopped here")
    assert (list(tmp_path.iterdir()), target.read_bytes()) == ([target], b"earlier")
