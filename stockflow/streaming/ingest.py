"""Streaming ingestion of receipt postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from stockflow.session import run_concurrently
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_deduplicated_rows
from stockflow.sources.schemas import SCHEMAS
from stockflow.streaming.runner import (
    Grain,
    MicroBatch,
    StreamRunner,
    partition_by_period,
)

_REQUIRED = ("line_id", "site", "item_code", "qty", "posted_at")
_KEY = ["store", "posting_id"]


class PostingIngest:
    """Writes each posting exactly once: to `accepted`, or to `quarantine` if a required column is null.

    Postings are deduplicated against the target tables, so arbitrarily late duplicates are detected
    without accumulating streaming state.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day"):
        schema = SCHEMAS["receipt_postings"]
        partitioning = partition_by_period("loaded_at", grain)
        quarantine_schema = StructType([*schema, StructField("outcome", StringType())])
        self.accepted = Table(spark, f"{path}/accepted", schema, partitioning)
        self.quarantine = Table(
            spark, f"{path}/quarantine", quarantine_schema, partitioning
        )

    def start(self, postings: DataFrame, runner: StreamRunner) -> StreamingQuery:
        null_checks = " ".join(
            f"WHEN {column} IS NULL THEN 'missing_{column}'" for column in _REQUIRED
        )
        return runner.start(
            postings.selectExpr("*", f"CASE {null_checks} END AS outcome"), self._land
        )

    def result(self) -> DataFrame:
        """Return all accepted and quarantined postings with their validation `outcome`."""
        ingested = (
            self.accepted.read()
            .selectExpr("*", "'accepted' AS outcome")
            .unionByName(self.quarantine.read())
        )
        return ingested.select(
            *_KEY, *(column for column in ingested.columns if column not in _KEY)
        )

    def _land(self, batch: MicroBatch) -> None:
        routes = {
            "outcome IS NULL": self.accepted,
            "outcome IS NOT NULL": self.quarantine,
        }
        run_concurrently(
            self.accepted.spark,
            lambda predicate: append_deduplicated_rows(
                batch.rows.filter(predicate), routes[predicate], _KEY
            ),
            routes,
        )
