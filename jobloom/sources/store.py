"""Transactional table store built on plain Spark output directories and JSON commit manifests.

A job writes its results to new directories and then publishes one versioned manifest. Readers use
the latest manifest, so commits are atomic across tables and a failed job leaves only unreferenced
directories. Nothing is overwritten or deleted: updates are copy-on-write, and the manifest lists
the rewritten files in place of the originals. Reads are plain file scans.

    <root>/_commits/000000000007.json
    <root>/<table>/batch=<commit>-<random>/part-*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import CORE_TABLES, Table
from jobloom.sources import files
from jobloom.sources.files import path_with_ancestors
from jobloom.sources.inputs import input_path
from jobloom.sources.operation_log import logged
from jobloom.sources.scratch import new_scratch_path

# Parts smaller than SMALL_PART_BYTES are compacted once PARTS_PER_MERGE of them accumulate.
SMALL_PART_BYTES = 64 << 20
PARTS_PER_MERGE = 8

Transform = Callable[[DataFrame], DataFrame]


class MissingTablesError(LookupError):
    """Raised when required tables are missing from the store."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"the store lacks the tables: {', '.join(self.names)}")


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job committed first. Nothing was published, so rerun the job."""


def _new_manifest_entry(table: Table, parts: dict[str, int]) -> dict[str, Any]:
    layout = {
        name: getattr(table, name)
        for name in ("columns", "key", "format", "partition_by")
    }
    return {"layout": layout, "parts": parts}


class Snapshot:
    """A read-only view of the store as of one commit."""

    def __init__(self, spark: SparkSession, version: int, manifest: dict[str, Any]):
        self.spark = spark
        self.version = version
        self._commit = manifest

    def tables(self) -> list[Table]:
        """Return the existing tables, with the layouts recorded when they were created."""
        entries = sorted(self._commit["tables"].items())
        return [Table(name, **entry["layout"]) for name, entry in entries]

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._commit["tables"]

    def parts(self, table: Table) -> dict[str, int]:
        """Return the table's parts (directories or single files), mapped to their sizes in bytes."""
        return dict(self._entry(table)["parts"])

    def progress(self, name: str) -> Any:
        """Return the progress marker that a completed job recorded under `name`, or None."""
        return self._commit["progress"].get(name)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot."""
        return self._scan(table, self.parts(table))

    def column_names(self, table: Table) -> list[str]:
        """Return the table's column names, using the physical schema for adopted Parquet files."""
        adopted_path = self._entry(table).get("adopted")
        if adopted_path in self.parts(table) and table.format == "parquet":
            return self.spark.read.parquet(adopted_path).columns
        return list(table.columns)

    def _entry(self, table: Table) -> dict[str, Any]:
        if not self.has(table):
            raise MissingTablesError([table.name])
        return self._commit["tables"][table.name]

    def _scan(
        self, table: Table, paths: Iterable[str], located: bool = False
    ) -> DataFrame:
        """Union one scan of store-managed files with one of adopted (external) files, if any."""
        adopted_path = self._entry(table).get("adopted")
        paths_by_base = {}
        for path in paths:
            is_adopted = adopted_path and f"{path}/".startswith(f"{adopted_path}/")
            base = adopted_path if is_adopted else path.rpartition("/batch=")[0]
            paths_by_base.setdefault(base, []).append(path)
        scans = (
            files.read_files(self.spark, table, *scan_paths, base=base, located=located)
            for base, scan_paths in paths_by_base.items()
        )
        return (
            reduce(DataFrame.union, scans) if paths_by_base else table.empty(self.spark)
        )


class Transaction(Snapshot):
    """A snapshot plus uncommitted writes, with read-your-writes semantics.

    Each write returns its rows as read back from the files. Writes to different tables may run
    concurrently.
    """

    def __init__(self, root: str, start: Snapshot):
        super().__init__(start.spark, start.version + 1, start._commit)
        self._root = root

    def create(self, table: Table) -> bool:
        """Create an empty table if it doesn't exist, and return whether it was created."""
        is_new = not self.has(table)
        self._commit["tables"].setdefault(table.name, _new_manifest_entry(table, {}))
        return is_new

    def adopt(self, table: Table, path: str) -> None:
        """Register external files as the table's data. They are not copied and never modified."""
        path = files.qualify_path(self.spark, path)
        entry = _new_manifest_entry(
            table, {path: files.get_size_bytes(self.spark, path)}
        )
        self._commit["tables"][table.name] = entry | {"adopted": path}

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's entire contents with the given rows."""
        self._commit["tables"][table.name] = _new_manifest_entry(table, {})
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without validation; `plans.loading` checks keys and other constraints first."""
        self.create(table)
        return self._swap(table, [], self._write(table, df))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by primary key. The input must have at most one row per key."""
        self.create(table)
        new_parts = self._write(table, df)
        self.delete(table, self._scan(table, new_parts))
        return self._swap(table, [], new_parts)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows with the given primary keys."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to change rows by")
        join_keys = list(table.key)
        self.rewrite(
            table,
            lambda df: df.join(keys_df, join_keys, "semi"),
            lambda df: df.join(keys_df, join_keys, "anti"),
        )

    def rewrite(
        self, table: Table, filter_fn: Transform, transform_fn: Transform
    ) -> None:
        """Rewrite files with rows matching `filter_fn`, applying `transform_fn` to all their rows."""
        if not (parts := self.parts(table)):
            return
        matches = (
            filter_fn(self._scan(table, parts, located=True))
            .select("file")
            .distinct()
            .collect()
        )
        matched_parts, matched_files, unmatched_files = (
            files.split_parts_by_scanned_files(
                self.spark, parts, [row.file for row in matches]
            )
        )
        if matched_parts:
            rewritten_df = transform_fn(self._scan(table, matched_files))
            self._swap(
                table, matched_parts, unmatched_files | self._write(table, rewritten_df)
            )

    def record(self, name: str, value: Any) -> None:
        """Record a small JSON progress marker, such as a completed stage, to commit with the writes."""
        self._commit["progress"][name] = value

    def _swap(
        self, table: Table, old_parts: list[str], new_parts: dict[str, int]
    ) -> DataFrame:
        """Swap parts and compact small ones. Compaction at least doubles part size, so rows are rarely rewritten."""
        parts = self._entry(table)["parts"]
        for path in old_parts:
            del parts[path]
        small_parts = sorted(
            (path for path in parts if parts[path] < SMALL_PART_BYTES), key=parts.get
        )
        parts |= {path: size for path, size in new_parts.items() if size}
        while small_parts and 2 * parts[small_parts[-1]] > sum(
            map(parts.get, small_parts)
        ):
            small_parts.pop()
        if len(small_parts) >= PARTS_PER_MERGE and table.format == "parquet":
            compacted_df = self._scan(table, small_parts).hint(
                "rebalance", *table.partition_by
            )
            self._swap(table, small_parts, self._write(table, compacted_df))
        return self._scan(table, new_parts)

    def _write(self, table: Table, df: DataFrame) -> dict[str, int]:
        batch_dir = (
            f"{self._root}/{table.name}/batch={self.version:012d}-{uuid4().hex[:12]}"
        )
        with logged(f"write_{table.name}", batch_dir):
            files.write_files(df, table, batch_dir)
        return {batch_dir: files.get_size_bytes(self.spark, batch_dir)}


class Store:
    """A set of versioned tables under one root directory.

    Write conflicts are detected on file systems where rename fails if the target exists, such as
    HDFS. Elsewhere, run one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, 0, {"tables": {}, "progress": {}})
        manifest = json.loads(files.read_text(self.spark, self._commit_path(version)))
        return Snapshot(self.spark, version, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction. Other readers don't see its writes until `publish` is called."""
        return Transaction(self.root, self.snapshot())

    def publish(self, transaction: Transaction) -> None:
        """Atomically commit all of a transaction's writes."""
        path = self._commit_path(transaction.version)
        try:
            files.write_text_atomically(
                self.spark, path, json.dumps(transaction._commit, indent=1)
            )
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self.root} changed while the job ran"
            ) from error

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        transaction = self.begin()
        yield transaction
        self.publish(transaction)

    def adopt_inputs(
        self, data_dir: str, tables: Iterable[Table] = CORE_TABLES
    ) -> None:
        """Initialize missing tables from an input directory, where their files exist."""
        with self.transaction() as transaction:
            for table in tables:
                path = input_path(data_dir, table)
                if not transaction.has(table) and files.exists(self.spark, path):
                    transaction.adopt(table, path)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by rewrites or failed jobs, for a retention policy to delete."""
        snapshot = self.snapshot()
        tables = snapshot.tables()
        referenced_paths = {
            ancestor
            for t in tables
            for part in snapshot.parts(t)
            for ancestor in path_with_ancestors(part)
        }
        return [
            batch_dir
            for table in tables
            for batch_name in files.list_names(self.spark, f"{self.root}/{table.name}")
            if batch_name < f"batch={snapshot.version + 1:012d}"
            and path_with_ancestors(
                batch_dir := f"{self.root}/{table.name}/{batch_name}"
            )[0]
            not in referenced_paths
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._known_version, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in scratch storage, seeded with the given tables from an input directory."""
    store = Store(spark, new_scratch_path(spark, "store"))
    if tables:
        store.adopt_inputs(data_dir, tables)
    return store
