"""Warehouse storage: each layer is a catalog schema containing external Parquet tables.

Plain Parquet has no transactions, so data files are never overwritten or deleted. New data is
written to a new directory before the catalog entry is updated to point to it. A failed job leaves
the previous snapshot intact, and a running query keeps reading the files it started with.

Each commit is also recorded in a small manifest next to the data, so a session without a persistent
metastore can re-register the tables and views. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from starhouse.functions.sql import with_columns, literal, aliased_columns, quoted
from starhouse.runtime import register_cleanup, new_scratch_path, unsorted_writes
from starhouse.sources import files
from starhouse.sources.schemas import Schema, conform_to_schema, to_ddl

DATA_LAYERS = ("bronze", "silver", "gold")

_MANIFEST_DIR = "_published"
_SIDE_COLUMN = "dwh_side"

# Every change writes new files and retains the old ones, so better compression is worth the CPU.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Snapshot:
    """The files of one table version. The partition column, if any, must be last and an integer."""

    columns: Schema
    location: str
    partition_by: str | None = None
    partitions: Mapping[int, str] = field(default_factory=dict)
    rows_written: int = 0

    def only(self, names: Iterable[str]) -> Snapshot:
        """Return a snapshot of the same files, projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read staged rows before they are published."""
        return spark.read.schema(to_ddl(self.columns)).parquet(self.location)


def get_partition_values(rows: DataFrame, column: str) -> list[int]:
    """Return the distinct values of the partition column."""
    return [value for (value,) in rows.select(column).distinct().collect()]


class Layer(Mapping[str, DataFrame]):
    """A warehouse schema, exposed as a mapping from table and view names to DataFrames."""

    def __init__(self, spark: SparkSession, schema: str, folder: str):
        self.spark = spark
        self.schema = schema
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.schema} has no table or view {name}")
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def __contains__(self, name: object) -> bool:
        return self.spark.catalog.tableExists(self.full_name(str(name)))

    def __iter__(self) -> Iterator[str]:
        return iter(self._listed("TABLES"))

    def __len__(self) -> int:
        return len(self._listed("TABLES"))

    def views(self) -> list[str]:
        """Return the names of the views in this layer."""
        return self._listed("VIEWS")

    def full_name(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quoted(self.schema)}.{quoted(name)}"

    def open(self) -> None:
        """Create the schema if needed and restore missing catalog entries from their manifests."""
        schema = quoted(self.schema)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(self.folder)}"
        )
        actual_location = self.spark.catalog.getDatabase(self.schema).locationUri
        if actual_location != self.folder:
            raise ValueError(
                f"Schema {self.schema} is stored in {actual_location}, not {self.folder}"
            )
        missing = [
            name
            for name in files.list_directory(self.spark, self.folder)
            if name not in self
        ]
        for name in missing:
            if snapshot := self.snapshot(name):
                self._point(name, snapshot, None)
        for name in missing:
            # View SQL uses qualified table names, so it is only valid under the same schema names.
            if (manifest := self._latest_note(name)).get("schema") == self.schema:
                self.spark.sql(
                    f"CREATE VIEW {self.full_name(name)} AS {manifest['view']}"
                )

    def define(self, name: str, columns: Schema) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if name not in self:
            location = self._new_location(name)
            files.make_directory(self.spark, location)
            self.publish(name, Snapshot(columns, location))

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> Snapshot:
        """Stage rows for a table. They are not visible to readers until published."""
        location = self._new_location(name)
        observation = Observation()
        with unsorted_writes(rows.sparkSession):
            rows.observe(observation, *aliased_columns(rows="count(*)")).write.parquet(
                location, partitionBy=partition_by, compression=_COMPRESSION
            )
        partitions = {
            int(entry.partition("=")[2]): f"{location}/{entry}"
            for entry in (
                files.list_directory(self.spark, location) if partition_by else ()
            )
            if entry.startswith(f"{partition_by}=")
        }
        return Snapshot(
            dict(rows.dtypes),
            location,
            partition_by,
            partitions,
            observation.get["rows"],
        )

    def write_split(
        self, name: str, rows: DataFrame, aside: str
    ) -> tuple[Snapshot, Snapshot]:
        """Stage two snapshots in one pass: accepted rows, and rejected rows matching ``aside``."""
        observation = Observation()
        flagged_df = with_columns(rows, **{_SIDE_COLUMN: f"if({aside}, 1, 0)"})
        flagged_df = flagged_df.observe(
            observation, *aliased_columns(aside=f"count_if({_SIDE_COLUMN} = 1)")
        )
        staged = self.write(name, flagged_df, partition_by=_SIDE_COLUMN)
        row_counts = (
            staged.rows_written - observation.get["aside"],
            observation.get["aside"],
        )
        accepted, rejected = (
            Snapshot(
                dict(rows.dtypes),
                f"{staged.location}/{_SIDE_COLUMN}={flag}",
                rows_written=count,
            )
            for flag, count in enumerate(row_counts)
        )
        for snapshot in (accepted, rejected):
            files.make_directory(self.spark, snapshot.location)
        return accepted, rejected

    def publish(self, name: str, snapshot: Snapshot) -> None:
        """Commit a snapshot as the table's current version, rolling back on failure."""
        previous = self.snapshot(name) if name in self else None
        try:
            self._point(name, snapshot, previous)
            self._note(name, table=asdict(snapshot))
        except Exception:
            if previous:
                self._point(name, previous, None)
            raise

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Overwrite a table and return the row count. ``rows`` may be read from the same table."""
        snapshot = self.write(name, rows, partition_by)
        self.publish(name, snapshot)
        return snapshot.rows_written

    def write_partitions(
        self, name: str, rows: DataFrame, values: Iterable[int]
    ) -> Snapshot:
        """Stage a snapshot in which ``rows`` replace the partitions ``values``, reusing the rest."""
        current = self.snapshot(name)
        staged = self.write(
            name, conform_to_schema(rows, current.columns), current.partition_by
        )
        unchanged = current.partitions.keys() - set(values)
        partitions = {
            value: current.partitions[value] for value in unchanged
        } | staged.partitions
        return replace(staged, location=current.location, partitions=partitions)

    def replace_partitions(
        self, name: str, rows: DataFrame, values: Iterable[int]
    ) -> None:
        """Overwrite the partitions ``values`` with ``rows``, leaving the others unchanged."""
        self.publish(name, self.write_partitions(name, rows, values))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, resolving columns by name. Create the table if needed."""
        current = self.snapshot(name)
        if current is None:
            self.replace(name, rows)
            return
        if column := current.partition_by:
            location = self._new_location(name)
            partitions = dict(current.partitions)
            for value in set(get_partition_values(rows, column)) - partitions.keys():
                partitions[value] = f"{location}/{column}={value}"
                files.make_directory(self.spark, partitions[value])
            self.publish(name, replace(current, partitions=partitions))
        conform_to_schema(rows, current.columns).write.insertInto(self.full_name(name))

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        self._note(name, view=query, schema=self.schema)

    def drop(self, name: str) -> None:
        """Drop a table or view published by the warehouse. Its data files are retained."""
        if manifest := self._latest_note(name):
            object_type = "VIEW" if "view" in manifest else "TABLE"
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.full_name(name)}")
            self._note(name)

    def snapshot(self, name: str) -> Snapshot | None:
        """Return the table's latest published snapshot, or None if there is no such table."""
        table = self._latest_note(name).get("table")
        if table is None:
            return None
        partitions = {
            int(value): folder for value, folder in table["partitions"].items()
        }
        return Snapshot(**table | {"partitions": partitions})

    def used_folders(self) -> set[str]:
        """Return the data directories, in any layer, referenced by this layer's tables."""
        snapshots = filter(
            None, map(self.snapshot, files.list_directory(self.spark, self.folder))
        )
        paths = (
            path
            for snapshot in snapshots
            for path in (snapshot.location, *snapshot.partitions.values())
        )
        return {re.sub(r"/\w+=-?\d+$", "", path) for path in paths}

    def data_folders(self) -> Iterator[str]:
        """Yield every data directory in this layer, whether or not it is still referenced."""
        for name in files.list_directory(self.spark, self.folder):
            for entry in files.list_directory(self.spark, f"{self.folder}/{name}"):
                if entry.startswith("data_"):
                    yield f"{self.folder}/{name}/{entry}"

    def _new_location(self, name: str) -> str:
        return f"{self.folder}/{name}/data_{uuid.uuid4().hex}"

    def _listed(self, object_type: str) -> list[str]:
        listing = self.spark.sql(
            f"SHOW {object_type} IN {quoted(self.schema)}"
        ).collect()
        return sorted(name for _, name, is_temporary in listing if not is_temporary)

    def _note_path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/{_MANIFEST_DIR}/{version:010}.json"

    def _note_count(self, name: str) -> int:
        """Count manifests by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._note_path(name, version))

        low = high = 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=is_missing)

    def _latest_note(self, name: str) -> dict[str, Any]:
        if count := self._note_count(name):
            return json.loads(
                files.read_text(self.spark, self._note_path(name, count - 1))
            )
        return {}

    def _note(self, name: str, **manifest: Any) -> None:
        """Write the object's next manifest version. An empty manifest marks it as dropped."""
        path = self._note_path(name, self._note_count(name))
        files.write_text(self.spark, path, json.dumps(manifest))

    def _point(self, name: str, new: Snapshot, old: Snapshot | None) -> None:
        """Update the catalog entry from snapshot ``old`` to ``new``.

        The table is recreated only if ``old`` is None or the schema or partition column changed.
        """
        table, sql = self.full_name(name), self.spark.sql
        if (
            not old
            or to_ddl(old.columns) != to_ddl(new.columns)
            or old.partition_by != new.partition_by
        ):
            partition_clause = (
                f"PARTITIONED BY ({quoted(new.partition_by)})"
                if new.partition_by
                else ""
            )
            sql(f"DROP TABLE IF EXISTS {table}")
            sql(
                f"CREATE TABLE {table} ({to_ddl(new.columns)}) USING parquet {partition_clause}"
                f" LOCATION {literal(new.location)}"
            )
            old = replace(new, partitions={})
        if old.location != new.location:
            sql(f"ALTER TABLE {table} SET LOCATION {literal(new.location)}")
        added_partitions = []
        for value in sorted(old.partitions.keys() | new.partitions.keys()):
            partition_spec = f"PARTITION ({quoted(new.partition_by)} = {value})"
            old_location = old.partitions.get(value)
            new_location = new.partitions.get(value)
            if old_location is None:
                added_partitions.append(
                    f"{partition_spec} LOCATION {literal(new_location)}"
                )
            elif new_location is None:
                sql(f"ALTER TABLE {table} DROP IF EXISTS {partition_spec}")
            elif old_location != new_location:
                sql(
                    f"ALTER TABLE {table} {partition_spec} SET LOCATION {literal(new_location)}"
                )
        if added_partitions:
            sql(f"ALTER TABLE {table} ADD {' '.join(added_partitions)}")


class Warehouse:
    """The bronze, silver, gold and control layers under one root directory.

    The control layer holds the audit trail, quarantine tables and findings. Schemas are named
    ``<prefix>bronze`` and so on; the prefix defaults to the directory name plus an underscore.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        if prefix is None:
            prefix = (
                re.sub(r"[^a-z0-9]", "_", self.root.rpartition("/")[2].lower()) + "_"
            )
        self.layers = {
            name: Layer(spark, prefix + name, f"{self.root}/{name}")
            for name in (*DATA_LAYERS, "control")
        }
        self.bronze, self.silver, self.gold, self.control = self.layers.values()
        for layer in self.layers.values():
            layer.open()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in shared scratch space, dropped when the scratch scope exits."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for layer in warehouse.layers.values():
            register_cleanup(
                partial(spark.sql, f"DROP SCHEMA {quoted(layer.schema)} CASCADE")
            )
        return warehouse

    @staticmethod
    def is_at(spark: SparkSession, folder: str) -> bool:
        """Return whether a warehouse exists in ``folder``."""
        return all(files.exists(spark, f"{folder}/{name}") for name in DATA_LAYERS)

    def reset(self) -> None:
        """Drop all tables and views in the data layers. The control layer keeps its history.

        Streams get new checkpoints, so they rebuild their tables from all files that have landed.
        """
        files.make_directory(self.spark, f"{self.root}/streams/{self._resets() + 1}")
        for layer in (self.gold, self.silver, self.bronze):
            for name in layer:
                layer.drop(name)

    def checkpoint(self, stream: str) -> str:
        """Return a stream's checkpoint location, which changes when the warehouse is reset."""
        return f"{self.root}/streams/{self._resets()}/{stream}"

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories, which can be expired once no job is using them."""
        referenced = set().union(
            *(layer.used_folders() for layer in self.layers.values())
        )
        all_folders = (
            folder for layer in self.layers.values() for folder in layer.data_folders()
        )
        return [folder for folder in all_folders if folder not in referenced]

    def _resets(self) -> int:
        return max(
            map(int, files.list_directory(self.spark, f"{self.root}/streams")),
            default=0,
        )
