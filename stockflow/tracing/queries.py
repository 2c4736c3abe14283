"""Batch tracing queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.warehouse import Warehouse
from stockflow.tracing import batches


def batch_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches that are transitively linked by shared work orders and must be reconciled together."""
    return batches.families(Warehouse.open(spark, data_dir)["batches"])


def recall_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches exposed to a reworked batch through work orders or stock lots, with hop counts."""
    return batches.exposed_batches(Warehouse.open(spark, data_dir))
