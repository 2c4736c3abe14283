"""Shared streaming utilities: file ingestion and exactly-once micro-batch processing.

Result tables are updated after every micro-batch, so the latest hours, runs and lines are visible
immediately. Deduplication state is also persisted in a table, so the queries need neither Spark's
state store nor a watermark that could drop late-arriving data.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import LIVE
from stockflow.functions.times import month_sql
from stockflow.sinks.table import Table
from stockflow.sinks.writes import ProgressMarkers, append_rows
from stockflow.sources.schemas import SCHEMAS
from stockflow.storage import materialize, scratch_scope

Grain = Literal["day", "month"]

MAX_DELAY = "INTERVAL 24 HOURS"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def partition_by_period(time_column: str, grain: Grain) -> dict[str, str]:
    """Return a time-based partition spec, so a micro-batch scans or rewrites only the periods it affects."""
    return {
        "period": {
            "day": f"string(date({time_column}))",
            "month": month_sql(time_column),
        }[grain]
    }


def live_postings(postings: DataFrame) -> DataFrame:
    return postings.filter(f"store = '{LIVE}'")


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. The most recent batch may be replayed after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    def write_once(
        self, table: Table, write: Callable[[ProgressMarkers], object]
    ) -> None:
        """Call `write` unless this batch is already committed. `write` must commit the markers with its rows.

        Batch IDs restart at 0 with a new checkpoint, so it cannot resume a table written under an older one.
        """
        markers = table.snapshot().marks
        if markers.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.folder.path} was begun by another stream, with another checkpoint"
            )
        if markers.get("micro_batch", -1) < self.number:
            write({"stream_id": self.stream_id, "micro_batch": self.number})


class DeduplicationState:
    """Persists the IDs a stream has processed, to detect duplicates no matter how late they arrive.

    Duplicates share the same `time_column` value, so only the partitions a micro-batch touches are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str,
        time_column: str,
        grain: Grain,
    ):
        schema = f"{id_column} bigint, {time_column} timestamp_ntz, micro_batch bigint"
        self.table = Table(spark, path, schema, partition_by_period(time_column, grain))
        self._id_column = id_column

    def only_new(
        self, handler: Callable[[MicroBatch], object]
    ) -> Callable[[MicroBatch], None]:
        """Wrap `handler` so it receives deduplicated rows. A replayed micro-batch yields the same rows again."""

        def deduplicate_and_process(batch: MicroBatch) -> None:
            snapshot = self.table.snapshot()
            candidate_ids = snapshot.read(
                self.table.partitions_of(batch.rows) if snapshot.folders else ()
            )
            seen_ids = candidate_ids.filter(f"micro_batch < {batch.number}")
            new_rows = materialize(
                batch.rows.distinct().join(seen_ids, self._id_column, "left_anti"),
                "new-rows",
            )
            new_ids = new_rows.selectExpr("*", f"{batch.number}L AS micro_batch")
            batch.write_once(
                self.table, lambda markers: append_rows(new_ids, self.table, markers)
            )
            if not new_rows.isEmpty():
                handler(replace(batch, rows=new_rows))

        return deduplicate_and_process


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with the given checkpoint location and trigger interval.

    With an `interval` such as "1 minute", the query keeps running. Without one, it processes all
    available data and stops, which suits scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Start the query and pass each non-empty micro-batch to `handler`."""
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Reading a materialized copy with the caller's session re-enables AQE and its skew handling.
            with scratch_scope():
                batch_df = materialize(batch_df, "micro-batch", spark)
                if not batch_df.isEmpty():
                    handler(
                        MicroBatch(
                            batch_df,
                            spark.sparkContext.getLocalProperty(
                                "sql.streaming.queryId"
                            ),
                            batch_id,
                        )
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
