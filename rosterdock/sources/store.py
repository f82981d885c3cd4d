"""Versioned Parquet table store with atomic multi-table commits.

Every write goes to a new directory, and nothing is overwritten or deleted. A commit is a small JSON manifest, written
last, that lists each table's directories. Commits are therefore atomic, files from failed attempts are never read, and
earlier versions stay readable. A store supports only one writer at a time.

Reads are plain scans. Updates and deletes are copy-on-write: a commit stores its change rows as the change feed and
rewrites only the affected partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from rosterdock.operators.joins import build_key_filter
from rosterdock.schema import (
    ADDITION_CHANGE_TYPES,
    DELETE,
    INSERT,
    POSTIMAGE,
    REMOVAL_CHANGE_TYPES,
)
from rosterdock.session import (
    PARQUET_CODEC,
    run_concurrently,
    estimated_bytes,
    input_bytes,
)
from rosterdock.sources.files import HadoopFolder, escape_glob

# Below this size, shuffling the whole table is cheaper than pre-filtering it by the batch's keys.
LARGE_TABLE_BYTES = 256 * 2**20
# Pre-filtering is also not worthwhile when the batch exceeds this fraction of the table's size.
LARGE_BATCH_SHARE = 0.2

_PARTITION = "_partition"
# Metadata columns on change rows. A null change type indicates a plain append.
_COMMIT_COLUMNS = (
    StructType()
    .add("_commit_version", "long")
    .add("_commit_time", "timestamp")
    .add("_change_type", "string")
)
_COUNTED = {"inserted": INSERT, "updated": POSTIMAGE, "deleted": DELETE}
_HISTORY_SCHEMA = (
    "commit_version bigint, commit_time timestamp, operation string, run_id string, run_user string, "
    "table_name string, inserted bigint, updated bigint, deleted bigint"
)


def new_run_id() -> str:
    """Generate a unique ID for a job run."""
    return str(uuid.uuid4())


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


@dataclass
class Table:
    """A table's schema and data directories. Columns prefixed with an underscore are hidden from readers.

    partitions: the directory of each non-empty partition, with ``partitioned_by`` hashed into ``n_partitions`` buckets.
    appended: the directories appended since the last partition rewrite.
    stored_as: the logical-to-physical name mapping for renamed columns.
    """

    schema: StructType
    n_rows: int = 0
    partitioned_by: str | None = None
    n_partitions: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)
    stored_as: dict[str, str] = field(default_factory=dict)

    @property
    def shown_columns(self) -> list[str]:
        return [name for name in self.schema.names if not name.startswith("_")]

    def partition(self) -> Column:
        return pmod(xxhash64(self.partitioned_by), lit(self.n_partitions)).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        return df.agg(collect_set(self.partition())).first()[0]


class Snapshot:
    """A store's tables as of one version. ``marks`` holds the progress markers recorded by jobs."""

    def __init__(self, store: TableStore, manifest: Mapping) -> None:
        self.spark = store.spark
        self.root = store.root
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, int] = dict(manifest.get("marks", {}))
        self.tables = {name: Table(schema) for name, schema in store.declared.items()}
        for name, table in manifest.get("tables", {}).items():
            self.tables[name] = Table(
                **{**table, "schema": StructType.fromJson(table["schema"])}
            )

    def has_rows(self, name: str) -> bool:
        """Return whether a table exists and is non-empty, using metadata only."""
        return name in self.tables and self.tables[name].n_rows > 0

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding hidden columns."""
        return self._read_partitions(name, self.tables[name].partitions).selectExpr(
            *self.tables[name].shown_columns
        )

    def dwarfs(self, name: str, batch: DataFrame) -> bool:
        """Return whether a table is both large and much larger than the batch's inputs, using metadata only."""
        table_bytes = estimated_bytes(
            self._read_partitions(name, self.tables[name].partitions)
        )
        return (
            table_bytes > LARGE_TABLE_BYTES
            and input_bytes(batch) < LARGE_BATCH_SHARE * table_bytes
        )

    def read_for_update(
        self, name: str, incoming_df: DataFrame | None = None, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read a superset of the rows whose keys occur in ``incoming_df``, including hidden columns.

        Large tables are filtered during the scan so that a small batch does not shuffle the whole table. Partitions
        are pruned if the table is partitioned by one of the keys. ``incoming_df`` should ideally be cached; if it is
        omitted, all rows are read.
        """
        table = self.tables[name]
        df = self._read_partitions(name, table.partitions)
        if incoming_df is None or estimated_bytes(df) <= LARGE_TABLE_BYTES:
            return df
        if table.partitioned_by in keys:
            df = self._read_partitions(name, table.partitions_of(incoming_df))
        return build_key_filter(incoming_df.select(*keys))(df)

    def read_changes(
        self, name: str, folders: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Read a table's change rows from the given directories."""
        commit_exprs = [
            f"_{column} AS {column}" for column in ("commit_version", "commit_time")
        ]
        change_type_expr = f"coalesce(_change_type, '{INSERT}') AS change_type"
        return self._scan(name, folders, _COMMIT_COLUMNS).selectExpr(
            *commit_exprs, change_type_expr, *columns
        )

    def _read_partitions(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table, plus all appended rows."""
        table = self.tables[name]
        folders = [
            table.partitions[partition]
            for partition in partitions
            if partition in table.partitions
        ]
        return self._scan(name, [*folders, *table.appended])

    def _scan(
        self,
        name: str,
        folders: Sequence[str],
        extra_fields: Iterable[StructField] = (),
    ) -> DataFrame:
        """Read all rows in the given directories. Columns missing from older files are read as null."""
        table = self.tables[name]
        physical_fields = [
            StructField(table.stored_as.get(col.name, col.name), col.dataType)
            for col in table.schema
        ]
        reader = self.spark.read.schema(StructType([*physical_fields, *extra_fields]))
        df = reader.parquet(
            *[escape_glob(f"{self.root}/{folder}") for folder in folders]
        )
        return df.withColumnsRenamed(
            {physical: logical for logical, physical in table.stored_as.items()}
        )


class Transaction(Snapshot):
    """An uncommitted version that reads its own writes. Different tables may be written from separate threads."""

    def __init__(
        self, store: TableStore, manifest: Mapping, operation: str, run_id: str
    ) -> None:
        super().__init__(store, manifest)
        self.version += 1
        self.operation = operation
        self.run_id = run_id
        self.user: str = self.spark.sparkContext.sparkUser()
        self.time = datetime.now(UTC)
        self._written: list[dict] = []

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it with their schema if it does not exist."""
        log_entry = self._log(name, df)
        if log_entry["inserted"]:
            self.tables[name].appended.append(log_entry["folder"])

    def change(
        self,
        name: str,
        changes: DataFrame,
        partition_by: str = "client_id",
        key: Sequence[str] = (),
        unchanged: DataFrame | None = None,
    ) -> DataFrame:
        """Apply change rows according to their ``change_type`` and return them as written.

        A pre-image or delete removes every stored row that matches on ``key``, or on all columns if no key is given,
        so each removed row needs its own change row. The first change to a table fixes its partitioning: a hash of
        the ``partition_by`` column into ``spark.sql.shuffle.partitions`` buckets.

        If the caller already has all the stored rows to retain, passing them as ``unchanged`` skips the anti-join.
        """
        changes = changes.withColumnRenamed("change_type", "_change_type")
        table = self._table_for(name, changes)
        if not table.partitioned_by:
            table.partitioned_by = partition_by
            table.n_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        log_entry = self._log(name, changes, partitions=collect_set(table.partition()))
        columns = [column for column in table.schema.names if column in changes.columns]
        written_df = self.read_changes(name, [log_entry["folder"]], columns)
        affected = set(log_entry.pop("partitions"))
        if log_entry["updated"] or log_entry["deleted"]:
            self._rewrite(name, written_df, key or columns, affected, unchanged)
        elif log_entry["inserted"]:
            table.appended.append(log_entry["folder"])
        return written_df

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Overwrite a table with ``df``, partitioned by the ``partition_by`` columns.

        The change feed cannot be read across an overwrite. ``gather`` first rebalances the rows by the partition
        columns, which is unnecessary if every task already has many rows for each partition.
        """
        if partition_by and gather:
            # Rebalancing writes few files per partition while still splitting partitions too large for one task.
            df = df.hint("rebalance", *partition_by)
        log_entry = self._log(name, df, partition_by)
        table = self.tables[name]
        log_entry["replaces"] = True
        table.n_rows, table.partitions, table.appended = (
            log_entry["inserted"],
            {},
            [log_entry["folder"]],
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. See ``replace``."""
        run_concurrently(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def gather(self, name: str) -> None:
        """Compact a table's appended files into one directory without changing the data."""
        self.tables[name].appended = [
            self._write(name, self._read_partitions(name, ()).hint("rebalance"))
        ]

    def add_columns(self, name: str, columns: StructType) -> None:
        """Add any missing columns to a table's schema. They are null for existing rows; no data is rewritten."""
        table = self.tables[name]
        new_fields = [
            StructField(col.name, col.dataType)
            for col in columns
            if col.name not in table.schema.names
        ]
        table.schema = StructType([*table.schema, *new_fields])

    def hand_over_column(self, name: str, column: str, replacement: str) -> None:
        """Drop ``column`` and give ``replacement`` its name and position. No data is rewritten."""
        table = self.tables[name]
        renamed_field = StructField(column, table.schema[replacement].dataType)
        remaining_fields = [col for col in table.schema if col.name != replacement]
        table.schema = StructType(
            [renamed_field if col.name == column else col for col in remaining_fields]
        )
        table.stored_as[column] = table.stored_as.pop(replacement, replacement)

    def as_record(self) -> dict:
        """Return the commit manifest as a JSON-serializable dict."""
        return {
            "version": self.version,
            "time": self.time.isoformat(),
            "operation": self.operation,
            "run_id": self.run_id,
            "user": self.user,
            "marks": self.marks,
            "written": self._written,
            "tables": {
                name: {**vars(tbl), "schema": tbl.schema.jsonValue()}
                for name, tbl in self.tables.items()
            },
        }

    def _table_for(self, name: str, df: DataFrame) -> Table:
        """Get or create the target table. ``df`` may omit columns, but may not add any or change their types."""
        fields = [
            StructField(col.name, col.dataType)
            for col in df.schema
            if col.name not in _COMMIT_COLUMNS.names
        ]
        table = self.tables.setdefault(name, Table(StructType(fields)))
        if unknown := {col.simpleString() for col in fields} - {
            col.simpleString() for col in table.schema
        }:
            raise ValueError(
                f"Table {name} has no columns {sorted(unknown)}; add or migrate them first."
            )
        return table

    def _log(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict:
        """Write rows with commit metadata, and log their directory and counts for the change feed and history."""
        table = self._table_for(name, df)
        observation = Observation()
        change_type = "_change_type" if "_change_type" in df.columns else f"'{INSERT}'"
        metrics |= {
            label: expr(f"count_if({change_type} = '{value}')")
            for label, value in _COUNTED.items()
        }
        df = df.withColumns(
            {
                "_commit_version": expr(f"{self.version}L"),
                "_commit_time": lit(self.time),
            }
        )
        df = df.observe(
            observation, *[metric.alias(label) for label, metric in metrics.items()]
        )
        log_entry = {
            "table": name,
            "folder": self._write(name, df, partition_by),
            **observation.get,
        }
        table.n_rows += log_entry["inserted"] - log_entry["deleted"]
        self._written.append(log_entry)
        return log_entry

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"{name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        writer = df.withColumnsRenamed(self.tables[name].stored_as).write
        writer.partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}", compression=PARQUET_CODEC
        )
        return folder

    def _rewrite(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        affected: set[str],
        unchanged: DataFrame | None,
    ) -> None:
        """Rewrite the ``affected`` partitions with the changes applied, merging appended rows into their partitions."""
        table = self.tables[name]
        change_type = F.col("change_type")
        join_key = expr(f"struct({', '.join(key)})")
        if table.appended and table.partitions.keys() - affected:
            affected = affected.union(
                table.partitions_of(self._read_partitions(name, ()))
            )
        if unchanged is None:
            removed_df = changes.filter(change_type.isin(*REMOVAL_CHANGE_TYPES)).select(
                join_key.alias("_removed")
            )
            df = self._read_partitions(name, affected).join(
                removed_df, join_key == F.col("_removed"), "left_anti"
            )
        else:
            df = unchanged.filter(
                ~table.partition().isin(list(table.partitions.keys() - affected))
            )
        added_df = changes.filter(change_type.isin(*ADDITION_CHANGE_TYPES)).drop(
            "commit_version", "commit_time", "change_type"
        )
        df = df.unionByName(added_df, allowMissingColumns=True).withColumn(
            _PARTITION, table.partition()
        )
        folder, table.appended = (
            self._write(name, df.hint("rebalance", _PARTITION), [_PARTITION]),
            [],
        )
        table.partitions = {
            part: path
            for part, path in table.partitions.items()
            if part not in affected
        }
        for subfolder in HadoopFolder(self.spark, f"{self.root}/{folder}").names():
            if subfolder.startswith(f"{_PARTITION}="):
                table.partitions[subfolder.removeprefix(f"{_PARTITION}=")] = (
                    f"{folder}/{subfolder}"
                )


class TableStore:
    """Versioned tables under one root. Tables in ``declared`` (name to DDL) exist, empty, before the first commit."""

    transaction_type = Transaction

    def __init__(
        self, spark: SparkSession, root: str, declared: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.declared = {
            name: StructType.fromDDL(schema)
            for name, schema in (declared or {}).items()
        }
        self._log = HadoopFolder(spark, f"{self.root}/_versions")
        self._latest = 0

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none. The full commit log is listed only once."""
        latest = self._latest or self._log.count("*.json")
        while self._log.exists(_commit_file_name(latest + 1)):
            latest += 1
        self._latest = latest
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version``, which defaults to the latest."""
        latest = self.latest_version()
        if version is not None and not 0 <= version <= latest:
            raise ValueError(
                f"{self.root} has no version {version}; the latest is {latest}."
            )
        return Snapshot(self, self._record(latest if version is None else version))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table at ``version``, which defaults to the latest."""
        return self.snapshot(version).read(name)

    @contextmanager
    def transaction(
        self, operation: str, run_id: str | None = None
    ) -> Iterator[Transaction]:
        """Atomically commit all writes in the block as one version. Nothing is committed if the block fails."""
        manifest = self._record(self.latest_version())
        transaction = self.transaction_type(
            self, manifest, operation, run_id or new_run_id()
        )
        yield transaction
        self._log.publish(
            _commit_file_name(transaction.version), json.dumps(transaction.as_record())
        )

    def import_tables(self, **tables: DataFrame) -> None:
        """Import external tables as-is in a single commit. The target tables must be empty."""
        with self.transaction("import") as transaction:
            if non_empty_tables := list(filter(transaction.has_rows, tables)):
                raise ValueError(
                    f"The tables {non_empty_tables} of {self.root} already have rows."
                )
            run_concurrently(
                self.spark,
                *[partial(transaction.append, name, df) for name, df in tables.items()],
            )

    def changes(self, name: str, first: int = 1, last: int | None = None) -> DataFrame:
        """Read a table's change feed from version ``first`` through ``last``, scanning only those commits' files."""
        snapshot, folders = self.snapshot(last), []
        for manifest in map(self._record, range(max(first, 1), snapshot.version + 1)):
            table_writes = [
                write for write in manifest["written"] if write["table"] == name
            ]
            if any(write.get("replaces") for write in table_writes):
                raise ValueError(
                    f"Table {name} was replaced in version {manifest['version']}; start anew from there."
                )
            folders += [write["folder"] for write in table_writes]
        return snapshot.read_changes(name, folders, snapshot.tables[name].shown_columns)

    def history(self) -> DataFrame:
        """Return one row per commit and changed table, with the timestamp, user, run ID and row counts."""
        entries = []
        for manifest in map(self._record, range(1, self.latest_version() + 1)):
            commit_time = datetime.fromisoformat(manifest["time"])
            commit = (
                manifest["version"],
                commit_time,
                manifest["operation"],
                manifest["run_id"],
                manifest["user"],
            )
            entries += [
                (*commit, write["table"], *map(write.get, _COUNTED))
                for write in manifest["written"]
            ]
        return self.spark.createDataFrame(entries, _HISTORY_SCHEMA)

    def _record(self, version: int) -> dict:
        return json.loads(self._log.read(_commit_file_name(version))) if version else {}
