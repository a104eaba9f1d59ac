"""A versioned Parquet warehouse with atomic multi-table transactions.

Every write goes to a new directory, `LOCATION/TABLE/ID`. After writing all of its tables, a job commits
a small version manifest listing each table's data paths. As a result, a job can read the table it rewrites,
a failed job's output is never visible to readers, and data files are never overwritten or deleted.
Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, substring_index

from gesso.functions.literals import sql_string
from gesso.functions.names import name_key
from gesso.operators.joins import update_matched
from gesso.schemas import COUNTER_COLUMNS, TABLE_SCHEMAS
from gesso.sources.files import Location
from gesso.sources.scratch import write_table


class Snapshot:
    """A view of all tables as of one version. A table that was never written is empty.

    `loads` lists each table's data paths: whole directories, or their remaining files after a partial rewrite.
    `last_ids` holds each table's id or `seq` high-water mark, so inserts don't need to scan for it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        loads: dict[str, list[str]],
        last_ids: dict[str, int],
    ):
        self.spark = spark
        self.location = location
        self.loads = loads
        self.last_ids = last_ids

    def table(self, name: str) -> DataFrame:
        return self._read(name, self.loads.get(name, []))

    def has_rows(self, name: str) -> bool:
        return bool(self.loads.get(name))

    def last_id(self, name: str) -> int:
        """Return the table's high-water mark, after which new ids are assigned."""
        return self.last_ids.get(name, 0)

    def table_location(self, name: str) -> str:
        """Return a path matching only the table's current data, as a glob if it has multiple data paths."""
        loads = self.loads.get(name) or ["empty"]
        return self._path(
            name, loads[0] if len(loads) == 1 else "{" + ",".join(loads) + "}"
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by older versions or failed jobs, for a retention job to remove."""
        referenced_folders = {
            (name, _get_load_folder(load))
            for name, loads in self.loads.items()
            for load in loads
        }
        return [
            self._path(name, folder)
            for name in TABLE_SCHEMAS
            for folder in Location(self.spark, f"{self.location}/{name}").children()
            if folder != "empty" and (name, folder) not in referenced_folders
        ]

    def _path(self, name: str, load: str) -> str:
        return f"{self.location}/{name}/{load}"

    def _read(self, name: str, loads: Sequence[str]) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        if not loads:
            return self.spark.range(1).limit(0).to(schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(name, load) for load in loads)
        )


class Transaction(Snapshot):
    """A writable snapshot. Different tables may be written from different threads."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.location, dict(base.loads), dict(base.last_ids)
        )
        self._appended: set[str] = set()

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return the written rows. Missing columns are null."""
        new_loads = self._write(name, rows)
        self._appended.update(new_loads)
        return self._read(name, new_loads)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the result. `rows` may be derived from the same table."""
        self.loads.pop(name, None)
        self.last_ids.pop(name, None)
        return self.append(name, rows)

    def rewrite(
        self,
        name: str,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the files containing rows matched by `filter_affected`, applying `transform` to their contents."""
        if not self.has_rows(name):
            return
        with_file_df = self.table(name).withColumn(
            "_file", substring_index("_metadata.file_path", "/", -2)
        )
        affected_files = {
            file
            for (file,) in filter_affected(with_file_df)
            .select("_file")
            .distinct()
            .collect()
        }
        if affected_files:
            affected_folders = set(map(_get_load_folder, affected_files))
            path_groups = (
                self._files(name, load) if load in affected_folders else [load]
                for load in self.loads[name]
            )
            self.loads[name] = [
                path
                for paths in path_groups
                for path in paths
                if path not in affected_files
            ]
            self._write(name, transform(self._read(name, sorted(affected_files))))

    def update(self, name: str, updates: DataFrame, key: str) -> None:
        """Update rows matched on `key` with the columns of `updates`, which must be materialized and unique on `key`."""
        apply_updates = partial(update_matched, updates=updates, key=key)
        self.rewrite(name, lambda rows: rows.join(updates, key, "semi"), apply_updates)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete rows that match the materialized DataFrame `keys` on all of its columns."""
        join_keys = keys.columns
        self.rewrite(
            name,
            lambda rows: rows.join(keys, join_keys, "semi"),
            lambda rows: rows.join(keys, join_keys, "anti"),
        )

    def compact(self, name: str) -> None:
        """Compact the small directories from repeated appends into one, leaving the oldest untouched."""
        loads = self.loads.get(name, [])
        newer_loads = [
            load
            for load in loads
            if _get_load_folder(load) != _get_load_folder(loads[0])
        ]
        if len(newer_loads) > 1:
            self.loads[name] = loads[: -len(newer_loads)]
            self._write(name, self._read(name, newer_loads).hint("rebalance"))

    def added(self, name: str) -> DataFrame:
        """Return the rows appended in this transaction. Call before updating or deleting any of them."""
        return self._read(
            name, [load for load in self.loads.get(name, []) if load in self._appended]
        )

    def earlier(self, name: str) -> DataFrame:
        """Return the rows that were not appended in this transaction (the complement of `added`)."""
        return self._read(
            name,
            [load for load in self.loads.get(name, []) if load not in self._appended],
        )

    def has_added(self, name: str) -> bool:
        return not self._appended.isdisjoint(self.loads.get(name, []))

    def _write(self, name: str, rows: DataFrame) -> list[str]:
        """Write rows to a new table directory and return the added loads. Empty writes are discarded."""
        schema = TABLE_SCHEMAS[name]
        load = uuid.uuid4().hex[-12:]
        if (
            "artist_key" in schema.names
            and "artist_key" not in rows.columns
            and "artist_name" in rows.columns
        ):
            rows = rows.withColumn("artist_key", name_key("artist_name"))
        metrics = {"count": count("*")}
        if name in COUNTER_COLUMNS:
            metrics["last_id"] = greatest(
                F.max(COUNTER_COLUMNS[name]), lit(self.last_ids.get(name))
            )
        _, observed_metrics = write_table(
            rows.to(schema), self._path(name, load), **metrics
        )
        if not observed_metrics["count"]:
            Location(self.spark, self._path(name, load)).remove()
            return []
        self.loads[name] = [*self.loads.get(name, []), load]
        if name in COUNTER_COLUMNS:
            self.last_ids[name] = observed_metrics["last_id"]
        return [load]

    def _files(self, name: str, folder: str) -> list[str]:
        children = Location(self.spark, self._path(name, folder)).children()
        return [
            f"{folder}/{file}" for file in sorted(children) if file.endswith(".parquet")
        ]


class Warehouse:
    """Versioned tables stored under `location`. `database` is the default catalog database for `register`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location).qualified()
        self.database = (
            f"gesso_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return self._load_version(self._latest_version())

    def table(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().table(name)

    @contextmanager
    def change(self, *, reset: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        With `reset`, the transaction starts from empty tables and replaces the entire warehouse.
        """
        version = self._latest_version()
        previous_snapshot = self._load_version(version)
        change = Transaction(self._load_version(0) if reset else previous_snapshot)
        yield change
        changed_tables = [
            name
            for name in TABLE_SCHEMAS
            if change.loads.get(name) != previous_snapshot.loads.get(name)
        ]
        if changed_tables:
            self._save_version(version + 1, change)
            for database in Location(
                self.spark, f"{self.location}/_databases"
            ).children():
                for name in changed_tables:
                    if self.spark.catalog.tableExists(f"{database}.{name}"):
                        self._point_at(change, database, name)

    def register(self, table_names: Sequence[str], database: str | None = None) -> None:
        """Register tables in a Spark catalog database. Later commits keep their locations up to date."""
        database = database or self.database
        if not database.isidentifier():
            raise ValueError(f"{database!r} is no plain name for a database.")
        database_dir = f"{self.location}/_databases/{database}"
        Location(self.spark, database_dir).make_folder()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string(database_dir)}"
        )
        snapshot = self.snapshot()
        for name in table_names:
            empty_dir = f"{self.location}/{name}/empty"
            Location(self.spark, empty_dir).make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} ({TABLE_SCHEMAS[name].toDDL()}) "
                f"USING parquet LOCATION {sql_string(empty_dir)}"
            )
            self._point_at(snapshot, database, name)

    def _point_at(self, snapshot: Snapshot, database: str, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {database}.{name} SET LOCATION {sql_string(snapshot.table_location(name))}"
        )

    def _versions(self, file_name: str = "") -> Location:
        return Location(self.spark, f"{self.location}/_versions/{file_name}")

    def _latest_version(self) -> int:
        versions = (
            name.removesuffix(".json")
            for name in self._versions().children()
            if name.endswith(".json")
        )
        return max(map(int, versions), default=0)

    def _load_version(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self._versions(f"{version}.json").read_text()) if version else {}
        )
        return Snapshot(
            self.spark,
            self.location,
            manifest.get("loads", {}),
            manifest.get("last_ids", {}),
        )

    def _save_version(self, version: int, snapshot: Snapshot) -> None:
        manifest_json = json.dumps(
            {"loads": snapshot.loads, "last_ids": snapshot.last_ids}, indent=1
        )
        self._versions(f"{version}.json").create_text(
            manifest_json, draft=self._versions(f"{uuid.uuid4().hex}.draft")
        )


def _get_load_folder(load: str) -> str:
    return load.partition("/")[0]
