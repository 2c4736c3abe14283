"""Dry runs of the load jobs: each writes to a scratch directory and reports what it wrote."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.config import ARCHIVE
from stockflow.jobs import archive, load
from stockflow.operators.totals import inbound_measures
from stockflow.plans.summary import summary_per_store
from stockflow.session import run_concurrently
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_rows
from stockflow.sources.schemas import DOCUMENT_TABLES, SCHEMAS
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import scratch_path


def load_document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven document tables, and count the accepted and quarantined rows of each."""
    return load.load_documents(
        Warehouse.open(spark, data_dir), scratch_path(spark, "documents")
    )
