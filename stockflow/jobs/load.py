"""Load source extracts into stored tables, quarantining invalid rows so that none are lost."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from stockflow.config import ARCHIVE
from stockflow.session import run_concurrently
from stockflow.sinks.table import Table
from stockflow.sinks.writes import replace_rows
from stockflow.sources.dump import read_dump
from stockflow.sources.schemas import DOCUMENT_TABLES, SCHEMAS
from stockflow.sources.shards import ArchiveShards
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize, scratch_scope

ACCEPTED = "accepted"
_KEY_COLUMNS = (
    "site",
    "header_id",
    "line_id",
    "lot",
    "batch",
    "item_code",
    "owner_code",
)


def with_validation_outcome(documents: DataFrame) -> DataFrame:
    """Add an `outcome` column with each row's first validation failure, or 'accepted' if it is valid."""
    blank_key_checks = [
        f"coalesce(trim({column}), '') = ''"
        for column in _KEY_COLUMNS
        if column in documents.columns
    ]
    outcome = f"""CASE WHEN {" OR ".join(blank_key_checks)} THEN 'missing_key'
                       WHEN store = '{ARCHIVE}' AND NOT shard_site <=> site THEN 'wrong_shard'
                       WHEN {"qty IS NULL" if "qty" in documents.columns else "false"} THEN 'missing_qty'
                       ELSE '{ACCEPTED}' END"""
    return documents.selectExpr("*", f"{outcome} AS outcome")


def load_documents(warehouse: Warehouse, target_dir: str) -> DataFrame:
    """Store each document table's usable rows under its name, and all others in `quarantine/documents`.

    All schemas are checked before the first write. Returns the rows per table, store and outcome,
    counted from what was written.
    """
    spark = warehouse.spark
    source = warehouse.verified(DOCUMENT_TABLES)
    validated = {
        name: with_validation_outcome(source[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in DOCUMENT_TABLES
    }
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        validated.values(),
    )

    tables = {
        name: Table(spark, f"{target_dir}/{name}", SCHEMAS[name])
        for name in DOCUMENT_TABLES
    }
    quarantine = Table(spark, f"{target_dir}/quarantine/documents", combined.schema)
    writes = [
        (validated[name].filter(f"outcome = '{ACCEPTED}'"), table)
        for name, table in tables.items()
    ]
    writes.append((combined.filter(f"outcome != '{ACCEPTED}'"), quarantine))
    run_concurrently(spark, lambda write: replace_rows(*write), writes)

    group_columns = ["table_name", "store", "outcome"]
    accepted = [
        table.read().selectExpr(f"'{name}'", "store", f"'{ACCEPTED}'")
        for name, table in tables.items()
    ]
    written = reduce(
        DataFrame.union, accepted, quarantine.read().select(*group_columns)
    )
    return written.groupBy(*group_columns).agg(expr("count(*) AS row_count"))


def write_archive_shards(warehouse: Warehouse, shards: ArchiveShards) -> None:
    """Write each document table's archived rows as one shard per online site."""
    sites = warehouse.online_sites()
    run_concurrently(
        warehouse.spark,
        lambda name: shards.write(name, warehouse[name], sites),
        DOCUMENT_TABLES,
    )


def count_shard_rows(warehouse: Warehouse, shards: ArchiveShards) -> DataFrame:
    """Count the rows in each online site's shards, and how many match the shard's site. Empty shards report zeros."""
    sites = warehouse.online_sites()
    expected_shards = (
        warehouse["sites"]
        .filter("site IS NOT NULL")
        .select(
            explode(lit(list(DOCUMENT_TABLES))).alias("table_name"),
            expr("site AS shard_site"),
            expr("boolean(NULL) AS is_own"),
        )
    )
    shard_dfs = [
        shards.scan_shards(name, sites).selectExpr(
            f"'{name}'", "shard_site", "site <=> shard_site"
        )
        for name in DOCUMENT_TABLES
    ]
    return (
        reduce(DataFrame.union, shard_dfs, expected_shards)
        .groupBy("table_name", "shard_site")
        .agg(
            expr("count(is_own) AS rows_read"),
            expr("count_if(is_own) AS rows_kept"),
            expr("count_if(NOT is_own) AS rows_misfiled"),
        )
    )


@scratch_scope()
def import_dump(
    spark: SparkSession, dump_dir: str, name: str, target_dir: str
) -> Table:
    """Load one input table from a text dump, writing malformed records to `quarantine/<name>`."""
    # Parse once, with all columns, so that both writes agree on which records are malformed.
    records = materialize(read_dump(spark, dump_dir, SCHEMAS[name]), "dump")
    table = Table(spark, f"{target_dir}/{name}", SCHEMAS[name])
    quarantine = Table(spark, f"{target_dir}/quarantine/{name}", "problem string")
    replace_rows(records.filter("problem IS NOT NULL"), quarantine)
    replace_rows(records.filter("problem IS NULL"), table)
    return table
