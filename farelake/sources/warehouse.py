"""Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and overwriting a folder deletes the old rows before the
new ones exist. A job therefore first *stages* its rows in new folders, invisible to readers, and
then *publishes* them by adding one small catalog file that lists every table's current folders.
A job that fails in between leaves the tables unchanged. Files are never overwritten.
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.columns import conform_to_schema
from farelake.operators.merge import (
    SIGN,
    compute_changelog,
    deduplicate_by_precedence,
    collapse_changelog,
)
from farelake.schemas import Table
from farelake.session import observe_metrics
from farelake.sources.filesystem import Folder, FolderManager

# In a table with a precedence, the partition of rows not yet deduplicated against existing rows.
PENDING = "pending"

# Tap records are mostly ids and card numbers, which the default codec compresses poorly.
COMPRESSION = "zstd"

_UNKNOWN_DAY = "unknown"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PUBLISH_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has published a table since this job read it."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but not yet published.

    ``folders`` maps each new folder to its partition: a day, a run id or an empty string.
    ``replacing`` lists the partitions to overwrite; None overwrites the whole table.
    """

    table: Table
    folders: Mapping[str, str] = field(default_factory=dict)
    replacing: Collection[str] | None = None
    measured: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.measured.get("rows", 0)

    @property
    def partitions(self) -> set[str]:
        """The partitions that receive rows or are explicitly overwritten."""
        return {*self.folders.values(), *(self.replacing or ())}


def combine_staged_writes(table: Table, writes: Collection[StagedWrite]) -> StagedWrite:
    """Combine staged partition writes for one table into a single write."""
    folders = {
        folder: name for write in writes for folder, name in write.folders.items()
    }
    return StagedWrite(
        table, folders, {name for write in writes for name in write.replacing}
    )


class Warehouse:
    """A snapshot of the tables under a root folder, updated on publish or refresh."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written = FolderManager(spark, self.root)
        self._catalogs = Folder(spark, f"{self.root}/catalog")
        catalog_files = [
            name for name in self._catalogs.names() if name.endswith(".json")
        ]
        self._version = (
            int(catalog_files[-1].removesuffix(".json")) if catalog_files else 0
        )
        self._tables: dict[str, dict] = {}
        self._notes: dict[str, Any] = {}
        self.refresh()

    def reopened(self) -> Warehouse:
        """Return a new handle to this warehouse that another thread can refresh independently."""
        warehouse = Warehouse(self.spark, self.root)
        warehouse._written = self._written
        return warehouse

    def refresh(self) -> None:
        """Load the latest catalog version to pick up changes published by other jobs."""
        while self._catalogs.has(_catalog_file_name(self._version + 1)):
            self._version += 1
        if self._version:
            catalog = json.loads(
                self._catalogs.read_text(_catalog_file_name(self._version))
            )
            self._tables, self._notes = catalog["tables"], catalog["notes"]

    def tables(self) -> list[Table]:
        """Return every existing table with its stored schema and layout."""
        layouts = [entry["layout"] for entry in self._tables.values()]
        return [Table(**layout | {"key": tuple(layout["key"])}) for layout in layouts]

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._tables

    def folders(self, table: Table) -> dict[str, str]:
        """Map each of the table's folders to its partition. Folder contents are immutable."""
        return dict(self._folders(table.name))

    def partitions(self, table: Table) -> Counter[str]:
        """Return the folder count per partition (day or run id), in order of creation."""
        return Counter(self._folders(table.name).values())

    def notes(self, topic: str) -> dict[str, Any]:
        """Return the metadata that jobs published under a topic alongside their tables."""
        return dict(self._notes.get(topic, {}))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or only the given partitions. Pruned partitions are not listed."""
        return self._rows(table, self._folders(table.name), partitions)

    def preview(
        self, staged: StagedWrite, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the table as :meth:`read` will see it once the staged write is published."""
        return self._rows(staged.table, self._folders_after(staged), partitions)

    def register_views(self, tables: Iterable[Table] | None = None) -> None:
        """Register the current snapshot of the given tables (default: all) as temporary views."""
        for table in self.tables() if tables is None else tables:
            self.read(table).createOrReplaceTempView(table.name)

    def create_missing(self, tables: Iterable[Table]) -> list[Table]:
        """Create any missing tables as empty tables and return them."""
        missing = [table for table in tables if not self.has(table)]
        if missing:
            self.publish(*map(StagedWrite, missing))
        return missing

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] | None = None,
        **metrics: Column,
    ) -> StagedWrite:
        """Stage an overwrite of the whole table, or only the day partitions in ``replacing``.

        Rows for other days are appended to their partitions. ``metrics`` are aggregates to
        observe during the write.
        """
        return self._write(
            table, conform_to_schema(rows, table.types), replacing, metrics
        )

    def stage_in_place(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str],
        **metrics: Column,
    ) -> StagedWrite:
        """Like :meth:`stage`, but skip the shuffle for rows already partitioned by day."""
        return self._write(
            table,
            conform_to_schema(rows, table.types),
            replacing,
            metrics,
            gather=False,
        )

    def stage_run(
        self, table: Table, rows: DataFrame, run_id: str, **metrics: Column
    ) -> StagedWrite:
        """Stage an overwrite of one run's rows in a table partitioned by run id."""
        staged = self.stage(table, rows, **metrics)
        return StagedWrite(
            table, dict.fromkeys(staged.folders, run_id), [run_id], staged.measured
        )

    def stage_changes(
        self, table: Table, before_df: DataFrame, after_df: DataFrame
    ) -> StagedWrite:
        """Stage the diff from ``before_df`` to ``after_df`` as an append to a changelog table."""
        changes_df = compute_changelog(
            conform_to_schema(before_df, table.types),
            conform_to_schema(after_df, table.types),
        )
        return self._write(table, changes_df, (), {})

    def stage_rivals(self, table: Table, rows: DataFrame) -> StagedWrite:
        """Stage pending upserts for a table with a precedence, without reading the table."""
        deduped_df = deduplicate_by_precedence(
            conform_to_schema(rows, table.types), table.key, table.precedence
        )
        staged = self.stage(Table(table.name, table.columns), deduped_df)
        return StagedWrite(
            table, dict.fromkeys(staged.folders, PENDING), (), staged.measured
        )

    def stage_settled(self, table: Table) -> StagedWrite:
        """Merge pending upserts into day partitions, rewriting only those with superseded rows."""
        base_df, pending_df = self._filed_and_pending(table, self._folders(table.name))
        matched_df = base_df.join(pending_df, list(table.key), "semi")
        merged_df = deduplicate_by_precedence(
            matched_df.unionByName(pending_df), table.key, table.precedence
        )
        changes_df = compute_changelog(matched_df, merged_df)
        superseded_df = changes_df.filter(F.col(SIGN) < 0)
        days = collect_day_partitions(superseded_df, table.partition_day)
        to_rewrite = [
            folder for folder, day in self._folders(table.name).items() if day in days
        ]
        unchanged_df = self._scan(table, to_rewrite).join(
            superseded_df, list(table.key), "anti"
        )
        output_df = unchanged_df.unionByName(
            changes_df.filter(F.col(SIGN) > 0).drop(SIGN)
        )
        return self.stage(table, output_df, {PENDING, *days})

    def publish(
        self, *staged: StagedWrite, notes: Mapping[str, Mapping] | None = None
    ) -> None:
        """Atomically commit staged writes to distinct tables, along with ``notes`` by topic."""
        with _PUBLISH_LOCK:
            snapshot = {
                write.table.name: self._folders(write.table.name) for write in staged
            }
            while not self._try_publish(staged, notes or {}):
                self.refresh()
                conflicts = [
                    name for name in snapshot if self._folders(name) != snapshot[name]
                ]
                if conflicts:
                    raise ConcurrentModificationError(
                        f"changed by another job: {', '.join(conflicts)}"
                    )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows as stored."""
        self.publish(self.stage(table, rows))
        return self.read(table)

    def folders_in_use(self) -> list[str]:
        """Return the current tables' data folders, which a retention policy must not delete."""
        return [
            f"{self.root}/{folder}"
            for name in self._tables
            for folder in self._folders(name)
        ]

    def discard_old_versions(self, table: Table) -> list[str]:
        """Delete the unreferenced versions of a table that this instance wrote.

        Versions written by other processes are never deleted; their paths are returned for
        external cleanup. Only call this while no job is using the table.
        """
        self.refresh()
        active_folders = self._folders(table.name)
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in Folder(self.spark, f"{self.root}/{parent}").names():
                if (folder := f"{parent}/{name}") in active_parents:
                    yield from find_unreferenced(folder)
                elif folder not in active_folders and "=" in name:
                    yield folder

        stale = list(find_unreferenced(f"tables/{table.name}"))
        return [
            f"{self.root}/{path}"
            for path in stale
            if not self._written.remove_if_own(path)
        ]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] | None,
        metrics: Mapping[str, Column],
        gather: bool = True,
    ) -> StagedWrite:
        folder = self._written.new_name(f"tables/{table.name}/version=")
        location = f"{self.root}/{folder}"
        partition_col = _get_partition_column(table)
        if partition_col:
            rows = rows.withColumn(
                partition_col, F.to_date(F.expr(table.partition_day))
            )
            # Rebalance to write few files per day while still splitting skewed days across tasks.
            rows = rows.hint("rebalance", partition_col) if gather else rows
        rows, observation = observe_metrics(rows, rows=F.count("*"), **metrics)
        rows.write.parquet(location, partitionBy=partition_col, compression=COMPRESSION)
        folders = {folder: ""}
        if partition_col:
            names = [
                name
                for name in Folder(self.spark, location).names()
                if name.startswith(partition_col)
            ]
            days = [
                name.split("=")[1].replace(_HIVE_DEFAULT_PARTITION, _UNKNOWN_DAY)
                for name in names
            ]
            folders = {f"{folder}/{name}": day for name, day in zip(names, days)}
        return StagedWrite(table, folders, replacing, observation.get)

    def _try_publish(
        self, staged: Iterable[StagedWrite], notes: Mapping[str, Mapping]
    ) -> bool:
        tables = dict(self._tables)
        for write in staged:
            folders = self._folders_after(write)
            tables[write.table.name] = {
                "layout": asdict(write.table),
                "folders": folders,
            }
        all_notes = self._notes | {
            topic: {**self.notes(topic), **notes[topic]} for topic in notes
        }
        name = _catalog_file_name(self._version + 1)
        if self._catalogs.create_text(
            name, json.dumps({"tables": tables, "notes": all_notes})
        ):
            self._version, self._tables, self._notes = (
                self._version + 1,
                tables,
                all_notes,
            )
            return True
        if not self._catalogs.has(name):
            raise OSError(f"could not write {self._catalogs.path}/{name}")
        return False

    def _folders(self, table_name: str) -> dict[str, str]:
        return self._tables.get(table_name, {}).get("folders", {})

    def _folders_after(self, staged: StagedWrite) -> dict[str, str]:
        existing = {} if staged.replacing is None else self._folders(staged.table.name)
        retained = {
            folder: part
            for folder, part in existing.items()
            if part not in staged.replacing
        }
        order = {
            part: index for index, part in enumerate(dict.fromkeys(existing.values()))
        }
        folders = {**retained, **staged.folders}
        return dict(
            sorted(folders.items(), key=lambda entry: order.get(entry[1], len(order)))
        )

    def _rows(
        self,
        table: Table,
        folders: Mapping[str, str],
        partitions: Collection[str] | None,
    ) -> DataFrame:
        """Merge pending upserts and changelog entries on read; scan all other rows directly."""
        if table.precedence and PENDING in folders.values():
            base_df, pending_df = self._filed_and_pending(table, folders)
            candidates_df = base_df.join(
                pending_df, list(table.key), "semi"
            ).unionByName(pending_df)
            df = base_df.join(pending_df, list(table.key), "anti")
            df = df.unionByName(
                deduplicate_by_precedence(candidates_df, table.key, table.precedence)
            )
            if partitions is not None:
                df = df.filter(in_day_partitions(table.partition_day, partitions))
            return df
        if partitions is not None:
            folders = {
                folder: part for folder, part in folders.items() if part in partitions
            }
        folder_counts = Counter(folders.values())
        uncompacted = {
            path
            for path in folders
            if table.is_change_log and folder_counts[folders[path]] > 1
        }
        df = self._scan(table, folders.keys() - uncompacted)
        if uncompacted:
            df = df.union(
                collapse_changelog(self._scan(table, uncompacted, {SIGN: "bigint"}))
            )
        return df

    def _filed_and_pending(
        self, table: Table, folders: Mapping[str, str]
    ) -> list[DataFrame]:
        pending = {folder for folder in folders if folders[folder] == PENDING}
        return [
            self._scan(table, paths) for paths in (folders.keys() - pending, pending)
        ]

    def _scan(
        self,
        table: Table,
        folders: Collection[str],
        extra_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Scan Parquet folders, setting ``basePath`` to enable partition discovery and pruning."""
        types = {**table.types, **(extra_types or {})}
        if not folders:
            return conform_to_schema(self.spark.sql("SELECT 1 LIMIT 0"), types)
        reader = self.spark.read.schema(
            Table(table.name, {**types, "version": "string"}).ddl
        )
        reader = reader.option("basePath", f"{self.root}/tables/{table.name}")
        return reader.parquet(
            *(f"{self.root}/{path}" for path in sorted(folders))
        ).selectExpr(*types)


def collect_day_partitions(rows: DataFrame, *columns: Column | str) -> set[str]:
    """Collect the distinct day partitions of date or timestamp columns (at most one per day)."""
    days_df = rows.select(F.explode(F.array(*map(_day_partition_value, columns))))
    return {day for (day,) in days_df.distinct().collect()}


def in_day_partitions(column: Column | str, days: Collection[str]) -> Column:
    """Return a predicate for whether a date or timestamp falls in one of the day partitions."""
    return _day_partition_value(column).isin(sorted(days))


def _get_partition_column(table: Table) -> str | None:
    """Return the partition column, if any: the table's own date column or ``day_partition``."""
    if table.types.get(table.partition_day) == "date":
        return table.partition_day
    return table.partition_day and "day_partition"


def _day_partition_value(column: Column | str) -> Column:
    time_col = F.expr(column) if isinstance(column, str) else column
    return F.coalesce(F.to_date(time_col).cast("string"), F.lit(_UNKNOWN_DAY))


def _catalog_file_name(version: int) -> str:
    return f"{version:012d}.json"
