"""A partitioned Parquet table with atomic commits.

Overwriting plain Parquet in place is not atomic: a job that fails midway can lose or duplicate
rows. Here Spark always writes to a new directory, and a small manifest then lists the directories
that make up the table:

    <table>/data/<write>/month=2026-01/part-*.parquet
    <table>/_versions/0000000007.json

Readers see only directories in the manifest, so a failed write needs no cleanup and is safe to retry.
Files are never modified or deleted. `Table.unused_folders` lists what a retention tool can remove.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow.operators.bounded import collect_bounded
from stockflow.sources.schemas import conform
from stockflow.storage import Folder

Partition = tuple[str | None, ...]

# Spark writes null and empty strings to the same partition directory, so use sentinel labels to separate them.
_SPECIAL_LABELS = {"~null": None, "~empty": ""}


def _label_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN '~null' WHEN ({expr}) = '' THEN '~empty' ELSE url_encode({expr}) END"


def _parse_partition(folder: str) -> Partition:
    labels = [
        unquote(part.split("=", 1)[1]) for part in folder.split("/") if "=" in part
    ]
    return tuple(_SPECIAL_LABELS.get(label, unquote_plus(label)) for label in labels)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. This write was not committed, and the job can be retried."""


class Table:
    """A versioned Parquet table. It is created by its first write and reads as empty until then.

    `partition_by` maps each partition column name to a SQL string expression over the table's columns.
    If `rebalance` is false, rows are not shuffled before a write. Each task then writes one file per
    partition it holds rows for, which suits tables with a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = dict(partition_by or {})
        self.rebalance = rebalance
        if name_conflicts := sorted(set(self.partition_by) & set(self.schema.names)):
            raise ValueError(
                f"Partition levels must not be named like columns: {name_conflicts}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the schema and partitioning in its manifest."""
        manifest = _read_latest_manifest(Folder(spark, path))
        if manifest is None:
            raise FileNotFoundError(f"No table at {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    @property
    def partition_columns(self) -> list[str]:
        """Aliased SQL expressions, one per partition column."""
        return [f"{expr} AS {name}" for name, expr in self.partition_by.items()]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest table version."""
        manifest = _read_latest_manifest(self.folder)
        if manifest is None:
            return Snapshot(self)
        stored_spec = (
            StructType.fromJson(manifest["schema"]).simpleString(),
            manifest["partition_by"],
        )
        if stored_spec != (self.schema.simpleString(), self.partition_by):
            raise ValueError(
                f"{self.folder.path} holds another table: {stored_spec[0]} partitioned by {stored_spec[1]}"
            )
        return Snapshot(
            self, manifest["version"], tuple(manifest["folders"]), manifest["marks"]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.snapshot().read()

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder.path}/{name}" for name in folders]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` belong to."""
        partition_values = df.selectExpr(*self.partition_columns).distinct()
        return {
            tuple(row)
            for row in collect_bounded(
                partition_values, f"partitions of {self.folder.path}"
            )
        }

    def stage(self, df: DataFrame) -> list[str]:
        """Write `df` to new, uncommitted directories, matching columns by name."""
        write_dir = f"data/{uuid.uuid4().hex}"
        df = conform(df, self.schema, self.folder.path)
        if self.partition_by:
            label_exprs = [
                f"{_label_sql(expr)} AS {name}"
                for name, expr in self.partition_by.items()
            ]
            df = df.selectExpr("*", *label_exprs)
            if self.rebalance:
                # Rebalancing gives a small partition one file, and spreads a large one over many tasks.
                df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self.folder.path}/{write_dir}"
        )
        return self._leaf_folders(write_dir)

    def unused_folders(self) -> list[str]:
        """List directories that were replaced or orphaned by a failed write. Includes those of in-progress writes."""
        referenced = set(self.snapshot().folders)
        referenced_write_dirs = {
            "/".join(folder.split("/")[:2]) for folder in referenced
        }
        unused = set(self.folder.glob("data/*")) - referenced_write_dirs
        unused |= {
            folder
            for write_dir in referenced_write_dirs
            for folder in self._leaf_folders(write_dir)
        } - referenced
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def _leaf_folders(self, write_dir: str) -> list[str]:
        return self.folder.glob(
            "/".join([write_dir, *(f"{name}=*" for name in self.partition_by)])
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. `marks` holds the progress markers that a job commits along with its rows."""

    table: Table
    version: int = 0
    folders: tuple[str, ...] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[Partition]:
        return {_parse_partition(folder) for folder in self.folders}

    @property
    def scattered_partitions(self) -> set[Partition]:
        """Partitions fragmented across multiple directories by appends."""
        return {
            partition
            for partition, count in Counter(map(_parse_partition, self.folders)).items()
            if count > 1
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before file listing."""
        selected = self.partitions if partitions is None else set(partitions)
        return self.table.read_folders(
            folder for folder in self.folders if _parse_partition(folder) in selected
        )

    def commit(
        self,
        df: DataFrame | None,
        drop_partitions: Iterable[Partition] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> WriteResult:
        """Atomically drop partitions, add rows and update progress markers on top of this version."""
        table, dropped = self.table, set(drop_partitions)
        new_folders = [] if df is None else table.stage(df)
        manifest = {
            "version": self.version + 1,
            "schema": table.schema.jsonValue(),
            "partition_by": table.partition_by,
            "folders": [
                folder
                for folder in self.folders
                if _parse_partition(folder) not in dropped
            ]
            + new_folders,
            "marks": {**self.marks, **(marks or {})},
        }
        try:
            table.folder.create_text(
                f"_versions/{manifest['version']:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{table.folder.path} changed after version {self.version}"
            ) from error
        return WriteResult(table, tuple(new_folders))


@dataclass(frozen=True)
class WriteResult:
    """The directories that a single write added to a table."""

    table: Table
    folders: tuple[str, ...] = ()

    def rows_written(self) -> int:
        """Count rows from the written files, so that task retries cannot inflate the result."""
        return self.table.read_folders(self.folders).count()


def _read_latest_manifest(folder: Folder) -> dict[str, Any] | None:
    manifest_path = folder.last_match("_versions/*.json")
    return json.loads(folder.read_text(manifest_path)) if manifest_path else None
