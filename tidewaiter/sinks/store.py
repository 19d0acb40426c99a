"""Atomic multi-table commits for a job's Parquet output.

Each transaction writes to a new folder, then adds a small numbered commit file listing the folders
that make up each table. Readers use the latest commit, so they never see partial output, and a
failed run leaves the existing tables unchanged. Files are never overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewaiter.operators.joins import lookup
from tidewaiter.operators.parallel import run_concurrently
from tidewaiter.sinks.folders import Folder
from tidewaiter.sinks.scratch import new_scratch_path

# Tiered compaction merges this many parts once they each span the same number of commits. This
# keeps the part count low and rewrites a row only when the commit count grows by this factor.
PARTS_PER_MERGE = 8


class Part(NamedTuple):
    """One data folder of a table, plus the folder of keys whose earlier rows it supersedes."""

    rows: str
    replaces: str | None
    commits: int


class Store:
    """A folder of versioned tables that are committed together. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._commits = Folder(spark, f"{self.root}/commits")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Create a store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_commit(n)
        )

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the current version, isolated from later commits."""
        return Snapshot(self, self.version)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def change(self) -> "Change":
        """Start a transaction. As a context manager, it commits unless the block raises."""
        return Change(self, self.version)

    def publish(self, tables: Mapping[str, DataFrame]) -> "Snapshot":
        """Replace the given tables in one commit."""
        with self.change() as change:
            change.replace(tables)
        return change

    def load_commit(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._commits.read_text(f"{version}.json"))

    def save_commit(self, version: int, commit: Mapping[str, Any]) -> None:
        self._commits.create_text(f"{version}.json", json.dumps(commit))

    def _has_commit(self, version: int) -> bool:
        return self._commits.has(f"{version}.json")


class Snapshot:
    """A store's tables as of one commit, with the writer's commit metadata in `notes`."""

    def __init__(self, store: Store, version: int):
        commit = store.load_commit(version)
        self.store = store
        self.version = version
        self.notes: dict[str, Any] = commit["notes"]
        self._tables: dict[str, dict[str, Any]] = commit["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read_all(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in sorted(self._tables)}

    def read(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"{self.store.root} has no table {table}")
        return self._read_parts(table, self._parts(table))

    def _parts(self, table: str) -> list[Part]:
        return (
            [Part(*part) for part in self._tables[table]["parts"]]
            if table in self
            else []
        )

    def _scan(self, table: str, *folders: str) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        return reader.parquet(*(f"{self.store.root}/{folder}" for folder in folders))

    def _read_parts(self, table: str, parts: Sequence[Part]) -> DataFrame:
        key = self._tables[table]["key"]
        if not key or len(parts) == 1:
            return self._scan(table, *(part.rows for part in parts))
        part_dfs, key_dfs = [], []
        for part_index, part in enumerate(parts):
            part_dfs.append(
                self._scan(table, part.rows).withColumn("_part", F.lit(part_index))
            )
            if part_index:
                replaced_keys = self._scan(table, part.replaces)
                key_dfs.append(
                    replaced_keys.select(*key, F.lit(part_index).alias("_owner"))
                )
        latest_part_by_key = (
            reduce(DataFrame.union, key_dfs)
            .groupBy(key)
            .agg(F.max("_owner").alias("_owner"))
        )
        return (
            lookup(reduce(DataFrame.union, part_dfs), latest_part_by_key, key)
            .filter(F.col("_part") >= F.zeroifnull("_owner"))
            .drop("_part", "_owner")
        )


class Change(Snapshot):
    """A transaction that reads its own writes, which other readers cannot see until `commit`."""

    def __init__(self, store: Store, version: int):
        super().__init__(store, version)
        self._folder = f"v{version + 1:06d}-{uuid4().hex[:8]}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def commit(self) -> None:
        self.store.save_commit(
            self.version + 1, {"tables": self._tables, "notes": self.notes}
        )
        self.version += 1

    def folder(self, name: str) -> str:
        """Return the path of `name` within this transaction's output folder."""
        return f"{self.store.root}/{self._folder}/{name}"

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        for table in tables:
            self._tables.pop(table, None)
        self.append(tables)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            *(partial(self.upsert, table, rows, ()) for table, rows in tables.items())
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same `key`. Only new rows are written.

        Pass `scope` to list the keys to replace explicitly; any not present in `rows` are deleted.
        """
        parts = self._parts(table)
        if len(parts) > 1 and self._tables[table]["key"] != list(key):
            raise ValueError(
                f"{table} takes only upserts by {self._tables[table]['key']}"
            )
        data_path = keys_path = self._write(table, rows)
        if parts and scope is not None:
            keys_path = self._write(f"{table}.keys", scope.select(*key))
        # The first part may hold a full history, so a commit count of 0 exempts it from compaction.
        parts.append(Part(data_path, keys_path if key else None, 1 if parts else 0))
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "parts": parts,
        }
        while (
            len(parts) > PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE].commits == parts[-1].commits
        ):
            parts[-PARTS_PER_MERGE:] = [
                self._merge(table, parts[-PARTS_PER_MERGE:], key)
            ]

    def _merge(self, table: str, parts: Sequence[Part], key: Sequence[str]) -> Part:
        commit_count = sum(part.commits for part in parts)
        keys_path = None
        if key:
            replaced_keys = self._scan(
                table, *(part.replaces for part in parts)
            ).select(*key)
            keys_path = self._write(
                f"{table}.{commit_count}.keys", replaced_keys.distinct()
            )
        data_path = self._write(
            f"{table}.{commit_count}", self._read_parts(table, parts)
        )
        return Part(data_path, keys_path, commit_count)

    def _write(self, name: str, rows: DataFrame) -> str:
        rows.write.parquet(self.folder(name))
        return f"{self._folder}/{name}"
