"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder leaves it unreadable if the job fails, and multiple folders cannot be
overwritten atomically. Every write therefore goes to a new folder, and a small manifest, written
last, records which folders make up each table::

    <root>/tables/fact_orders-<unique>/
    <root>/manifests/version-0000000007.json

Readers see a snapshot of the version they opened. Jobs that write different tables may run
concurrently; if two write the same table, the second fails on commit. This module never deletes
committed folders: ``superseded_folders`` lists those that are no longer referenced.
"""

import json
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.joins import join_null_safe, semi_join
from tillwright.sources.files import Location, OwnFolder, VersionedFolder
from tillwright.sources.tables import LazyTables, Tables

# Streaming queries in the same application commit from separate threads.
_PUBLISH_LOCK = threading.Lock()


class WriteConflictError(RuntimeError):
    """Raised when another job changed a table while this one was writing it."""


class Batch(NamedTuple):
    """A batch identifier used for idempotent writes. Batch numbers increase within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableManifestEntry:
    """A table's manifest entry: the base folder of its last full write and any later increments.

    If ``keys`` is set, rows in later folders replace earlier rows with the same key. ``batches``
    maps each source to its last applied batch number. The first ``folds`` increments are each the
    result of merging multiple increments.
    """

    schema: dict
    base: str
    increments: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    folds: int = 0


class Warehouse:
    """A folder of named tables. New increments are merged once they exceed ``max_increments``."""

    def __init__(self, spark: SparkSession, root: str, max_increments: int = 32):
        self.spark = spark
        self.root = Location(spark, root)
        self.data = self.root / "tables"
        self.max_increments = max_increments
        self._manifests = VersionedFolder(self.root / "manifests", ".json")

    def tables(self) -> Tables:
        """Return a snapshot of all tables. Later updates are not visible in the result."""
        _, entries = self._current()
        return LazyTables(entries, lambda name: self.scan(entries[name]))

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``matching``, a DataFrame of key columns."""
        _, entries = self._current()
        if name not in entries:
            raise KeyError(f"The warehouse at {self.root} has no table {name}")
        return self.scan(entries[name], matching)

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        _, entries = self._current()
        last_applied = (
            entry.batches.get(batch.source, -1) for entry in entries.values()
        )
        return any(number >= batch.number for number in last_applied)

    @contextmanager
    def update(self, batch: Batch | None = None) -> Iterator["Update"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        _, snapshot = self._current()
        update = Update(self, dict(snapshot), batch)
        try:
            yield update
        except Exception:
            for folder in update.written:
                folder.remove()
            raise
        self._publish(snapshot, update.entries)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders. They are safe to delete once no job is using the warehouse."""
        _, entries = self._current()
        in_use = {
            name
            for entry in entries.values()
            for name in (entry.base, *entry.increments)
        }
        return [
            f"{self.data}/{name}" for name in self.data.names() if name not in in_use
        ]

    def scan(
        self, entry: TableManifestEntry, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a manifest entry's rows. The query plan does not grow with the increment count."""

        def read_folders(*folders: str) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(entry.schema))
            df = reader.parquet(*(f"{self.data}/{folder}" for folder in folders))
            # Increment folders are unpartitioned, and their names end in a unique suffix.
            folder_id = F.regexp_extract("_metadata.file_path", r"-(\w+)/[^/]*$", 1)
            write_order = F.lit([name.rpartition("-")[2] for name in folders])
            df = df.withColumn("_write", F.array_position(write_order, folder_id))
            return df if matching is None else semi_join(df, matching, matching.columns)

        df = read_folders(entry.base)
        if entry.increments:
            increments_df = read_folders(*entry.increments)
            if entry.keys:
                df = join_null_safe(
                    df, increments_df.select(entry.keys), entry.keys, "left_anti"
                )
            if entry.keys and len(entry.increments) > 1:
                increments_df = _get_latest_records(increments_df, entry.keys)
            df = df.unionByName(increments_df)
        return df.drop("_write")

    def _current(self) -> tuple[int, dict[str, TableManifestEntry]]:
        version = self._manifests.current()
        manifest = (
            json.loads(self._manifests.at(version).read_text()) if version else {}
        )
        return version, {
            name: TableManifestEntry(**entry) for name, entry in manifest.items()
        }

    def _publish(
        self,
        before: dict[str, TableManifestEntry],
        after: dict[str, TableManifestEntry],
    ) -> None:
        changed = [
            name for name in before | after if before.get(name) != after.get(name)
        ]
        if not changed:
            return
        with _PUBLISH_LOCK:
            version, current = self._current()
            if conflicts := [
                name for name in changed if current.get(name) != before.get(name)
            ]:
                raise WriteConflictError(
                    f"Another job has changed {', '.join(conflicts)}"
                )
            entries = current | {name: after.get(name) for name in changed}
            manifest = {name: asdict(entry) for name, entry in entries.items() if entry}
            self._manifests.at(version + 1).create_text(json.dumps(manifest))


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as ordered by ``_write``."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_write"))
    )
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


class Update:
    """Writes staged on disk but not yet committed. Each write returns the resulting table."""

    def __init__(
        self,
        warehouse: Warehouse,
        entries: dict[str, TableManifestEntry],
        batch: Batch | None,
    ):
        self.spark = warehouse.spark
        self.entries = entries
        self.written: list[OwnFolder] = []
        self._warehouse = warehouse
        self._applied = dict([batch]) if batch else {}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and reset its record of applied batches."""
        entry = TableManifestEntry(
            schema=df.schema.jsonValue(),
            base=self._write(name, df, partition_by),
            partition_by=list(partition_by),
            batches=self._applied,
        )
        return self._enter(name, entry)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table without keys, creating it if it does not exist."""
        return self.upsert(name, df, keys=())

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df``, which must be unique on ``keys``, replacing stored rows that match.

        Only ``df`` is written. It may add new columns, which are null for existing rows.
        """
        old_entry = self.entries.get(name)
        if old_entry is None:
            return self.replace(name, df)
        if old_entry.increments and old_entry.keys != list(keys):
            raise ValueError(
                f"Table {name} has been added to on keys {old_entry.keys}, not {list(keys)}"
            )
        stored_schema = StructType.fromJson(old_entry.schema)
        stored_columns = {
            (column.name, column.dataType.simpleString()) for column in stored_schema
        }
        if missing := stored_columns - set(df.dtypes):
            raise ValueError(
                f"The rows for table {name} lack its columns {sorted(missing)}"
            )
        entry = replace(
            old_entry,
            schema=df.schema.jsonValue(),
            increments=[*old_entry.increments, self._write(name, df)],
            keys=list(keys),
            batches=old_entry.batches | self._applied,
        )
        if len(entry.increments) - entry.folds > self._warehouse.max_increments:
            # Skip already merged increments, so no row is rewritten twice before a compaction.
            oldest, *newer = entry.increments[entry.folds :]
            merged_df = self._warehouse.scan(
                replace(entry, base=oldest, increments=newer)
            )
            folders = [
                *entry.increments[: entry.folds],
                self._write(name, merged_df.hint("rebalance")),
            ]
            entry = replace(entry, increments=folders, folds=len(folders))
        return self._enter(name, entry)

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table and its increments as one folder to avoid merging them on read."""
        entry = self.entries[name]
        if entry.increments:
            base = self._write(name, self._warehouse.scan(entry), entry.partition_by)
            entry = replace(entry, base=base, increments=[])
        return self._enter(name, entry)

    def forget(self, *names: str) -> None:
        """Drop tables from the manifest if they exist, without deleting their data files."""
        for name in names:
            self.entries.pop(name, None)

    def _enter(self, name: str, entry: TableManifestEntry) -> DataFrame:
        self.entries[name] = entry
        return self._warehouse.scan(entry)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._warehouse.data.new_folder(name)
        self.written.append(folder)
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        df.write.mode("append").partitionBy(*partition_by).parquet(str(folder))
        return folder.name
