"""The catalog of input tables that every plan reads from."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.functions.times import timestamp_ntz_literal
from stockflow.operators.bounded import collect_bounded
from stockflow.session import run_concurrently
from stockflow.sinks.table import Table
from stockflow.sources.schemas import (
    DOCUMENT_TABLES,
    LISTS,
    MOVEMENT_TABLES,
    SCHEMAS,
    conform,
)
from stockflow.storage import Folder

Loader = Callable[[], DataFrame]

# Modification time of each Parquet input when it last passed schema validation.
_checked_at: dict[str, int] = {}


def scan_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read an input table with its declared schema from `<name>.parquet` or a stored table in `<name>`.

    Raises SchemaError if a column is missing or has the wrong type. Validation triggers a small Spark
    job, so it is not repeated while the Parquet input's modification time is known and unchanged.
    """
    schema = SCHEMAS[name]
    filename = f"{name}.parquet"
    if not folder.has(filename):
        return conform(Table.open(spark, f"{folder.path}/{name}").read(), schema, name)
    path = f"{folder.path}/{filename}"
    modified_at = folder.modified_at(filename)
    if not modified_at or _checked_at.get(path) != modified_at:
        conform(spark.read.parquet(path), schema, name)
        _checked_at[path] = modified_at
    return spark.read.schema(schema).parquet(path)


class Warehouse:
    """Provides input and lookup tables by name, e.g. `warehouse["picks"]` or `warehouse["zones"]`.

    Tables are loaded and validated on first access. Methods that filter or replace tables return a new Warehouse.
    """

    def __init__(
        self, spark: SparkSession, loaders: Mapping[str, Loader] | None = None
    ):
        self.spark = spark
        self._loaders = dict(loaders or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Create a Warehouse backed by the tables under `path`."""
        folder = Folder(spark, path)
        return cls(
            spark, {name: partial(scan_table, spark, folder, name) for name in SCHEMAS}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in self._loaders:
                self._opened[name] = self._loaders[name]()
            else:
                master_table, columns = LISTS[name]
                self._opened[name] = (
                    self[master_table].filter(f"kind = '{name}'").selectExpr(*columns)
                )
        return self._opened[name]

    def online_sites(self) -> list[str]:
        """Return the sorted, distinct codes of the online sites."""
        sites = self["sites"].filter("site IS NOT NULL").distinct()
        return sorted(row.site for row in collect_bounded(sites, "online sites"))

    def with_loaders(self, loaders: Mapping[str, Loader]) -> Warehouse:
        """Return a copy with the given table loaders overridden."""
        inherited_loaders = {
            name: partial(self.__getitem__, name) for name in self._loaders
        }
        return Warehouse(self.spark, {**inherited_loaders, **loaders})

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy with the given input or lookup tables replaced."""
        return self.with_loaders(
            {name: lambda df=df: df for name, df in tables.items()}
        )

    def transformed(
        self, names: Iterable[str], transform: Callable[[str, DataFrame], DataFrame]
    ) -> Warehouse:
        """Return a copy that lazily applies `transform(name, df)` to the named tables."""
        return self.with_loaders(
            {name: lambda name=name: transform(name, self[name]) for name in names}
        )

    def only_store(self, store: str) -> Warehouse:
        """Return a copy with the document tables filtered to one store, live or archive."""
        return self.transformed(
            DOCUMENT_TABLES, lambda _, df: df.filter(col("store") == store)
        )

    def loaded_before(self, cutoff: datetime) -> Warehouse:
        """Return a copy with postings and picks filtered to those loaded before `cutoff`."""
        return self.transformed(
            MOVEMENT_TABLES,
            lambda _, df: df.filter(col("loaded_at") < timestamp_ntz_literal(cutoff)),
        )

    def verified(self, names: Iterable[str]) -> Warehouse:
        """Eagerly open the named tables, raising if any is missing or fails schema validation."""
        names = list(names)
        tables = run_concurrently(
            self.spark, lambda name: conform(self[name], SCHEMAS[name], name), names
        )
        return self.with_tables(**dict(zip(names, tables)))
