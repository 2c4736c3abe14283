"""Sessionization of the posting stream into production runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, floor
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.measures import QUANTITY_TOTAL, sum_quantity
from stockflow.functions.times import epoch_seconds
from stockflow.operators.filters import filter_not_null
from stockflow.sinks.table import Table
from stockflow.streaming.runner import (
    MAX_DELAY,
    Grain,
    MicroBatch,
    DeduplicationState,
    StreamRunner,
    partition_by_period,
    live_postings,
)

_SCHEMA = f"""
    site string, item_code string, run_start timestamp_ntz, run_end timestamp_ntz, postings bigint, qty {QUANTITY_TOTAL}
"""


def _merge_runs_by_label(partial_runs: DataFrame, label: Column) -> DataFrame:
    runs = (
        partial_runs.withColumn("label", label)
        .groupBy("site", "item_code", "label")
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(postings) AS postings"),
            sum_quantity("qty").alias("qty"),
        )
    )
    return runs.drop("label")


def sessionize_runs(partial_runs: DataFrame, pause_hours: int) -> DataFrame:
    """Merge partial runs of the same site and item that overlap or are at most `pause_hours` apart.

    Partial runs starting in the same time bucket of that length always belong to one run, so they are
    pre-aggregated. The window function then sees only a few rows per day, regardless of posting volume.
    """
    bucketed_runs = _merge_runs_by_label(
        partial_runs, floor(epoch_seconds("run_start") / (pause_hours * 3600))
    )
    window_spec = "PARTITION BY site, item_code ORDER BY run_start"
    max_prior_end = f"max(run_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = bucketed_runs.selectExpr(
        "*",
        f"run_start - {max_prior_end} > INTERVAL {pause_hours} HOURS AS follows_pause",
    )
    return _merge_runs_by_label(
        with_gap_flag, expr(f"count_if(follows_pause) OVER ({window_spec})")
    )


class ProductionRuns:
    """Maintains runs per site and item, including open ones. An out-of-order posting can merge two runs."""

    def __init__(
        self, spark: SparkSession, path: str, grain: Grain = "day", pause_hours: int = 4
    ):
        self.runs = Table(
            spark, f"{path}/runs", _SCHEMA, partition_by_period("run_end", grain)
        )
        self._seen = DeduplicationState(
            spark, f"{path}/seen", "posting_id", "loaded_at", grain
        )
        self._pause_hours = pause_hours

    def start(self, postings: DataFrame, runner: StreamRunner) -> StreamingQuery:
        valid_postings = filter_not_null(live_postings(postings), "site", "item_code")
        on_time = valid_postings.filter(f"loaded_at - posted_at <= {MAX_DELAY}")
        projected = on_time.select(
            "posting_id", "site", "item_code", "qty", "posted_at", "loaded_at"
        )
        return runner.start(projected, self._seen.only_new(self._extend))

    def result(self) -> DataFrame:
        """Return one row per production run."""
        return self.runs.read()

    def _extend(self, batch: MicroBatch) -> None:
        snapshot = self.runs.snapshot()
        partial_runs = batch.rows.selectExpr(
            "site",
            "item_code",
            "posted_at AS run_start",
            "posted_at AS run_end",
            "1L AS postings",
            "qty",
        )
        lookback_bound = partial_runs.selectExpr(
            f"min(run_start) - INTERVAL {self._pause_hours} HOURS AS run_end"
        )
        (earliest_period,) = self.runs.partitions_of(lookback_bound)
        affected_periods = {
            period for period in snapshot.partitions if period >= earliest_period
        }
        runs = sessionize_runs(
            snapshot.read(affected_periods).unionByName(partial_runs), self._pause_hours
        )
        batch.write_once(
            self.runs, lambda markers: snapshot.commit(runs, affected_periods, markers)
        )
