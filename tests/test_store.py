from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import sorted_tuples
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.sinks import store as store_module
from tidewaiter.sinks.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    new_scratch_path,
    temporary_checkpoints,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key long, value string"
    ).coalesce(1)


def test_publish_replaces_only_given_tables_and_preserves_snapshots(store, rows):
    store.publish({"a": rows((1, "old")), "b": rows((1, "stays"))})
    old_snapshot = store.snapshot()
    store.publish({"a": rows()})
    assert {
        name: sorted_tuples(df) for name, df in store.snapshot().read_all().items()
    } == {
        "a": [],
        "b": [(1, "stays")],
    }
    assert sorted_tuples(old_snapshot.read("a")) == [(1, "old")]
    with pytest.raises(KeyError, match="no table c"):
        store.read("c")


def test_failed_publish_leaves_tables_unchanged(store, rows):
    store.publish({"a": rows((1, "old"))})
    failing_df = rows((1, "x")).withColumn(
        "value", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException):
        store.publish({"a": rows((1, "new")), "b": failing_df})
    assert store.version == 1
    assert sorted_tuples(store.read("a")) == [(1, "old")]


def test_conflicting_commit_is_rejected(store, rows):
    first, second = store.change(), store.change()
    first.replace({"a": rows((1, "first"))})
    second.replace({"a": rows((1, "second"))})
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert sorted_tuples(store.read("a")) == [(1, "first")]


@pytest.mark.parametrize("per_merge", [8, 2])
def test_upsert_replaces_rows_by_key_regardless_of_compaction(
    store, rows, monkeypatch, per_merge
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", per_merge)
    batches = [
        (rows((1, "a"), (1, "b"), (2, "c"), (3, "d")), None),
        (rows((1, "e"), (4, "f")), None),
        (rows(), rows((2, ""), (4, ""))),
        (rows((4, "g"), (4, "g")), None),
        (rows((5, "h")), None),
    ]
    for updates, scope in batches:
        with store.change() as transaction:
            transaction.upsert("table", updates, ["key"], scope)
            transaction.append({"log": updates})
    assert sorted_tuples(store.read("table")) == [
        (1, "e"),
        (3, "d"),
        (4, "g"),
        (4, "g"),
        (5, "h"),
    ]
    assert sorted_tuples(store.read("log"), "value") == [
        (value,) for value in "abcdefggh"
    ]
    assert len({Path(file).parent for file in store.read("log").inputFiles()}) == min(
        per_merge, 5
    )
    with pytest.raises(ValueError, match="only upserts"):
        store.change().append({"table": rows()})


def test_finds_latest_version_for_any_commit_count(store):
    for count in range(1, 19):
        with store.change() as transaction:
            transaction.notes["count"] = count
        assert (store.version, store.snapshot().notes) == (count, {"count": count})


def test_only_checkpoints_created_inside_context_are_removed(rows):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    persistent_df = checkpoint(rows((1, "a")))
    with temporary_checkpoints():
        (temporary_df,) = run_concurrently(lambda: checkpoint(persistent_df))
        assert exists(temporary_df)
    assert exists(persistent_df) and not exists(temporary_df)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith(
        "hdfs:///shared/tidewaiter/step-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_cluster_session({}), "step")
