"""Per-site windowed aggregations over the posting stream.

The aggregate tables hold one row per site and window, so they are small enough to overwrite in full.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import QUANTITY_TOTAL, sum_quantity_or_zero
from stockflow.operators.filters import filter_not_null
from stockflow.operators.lookups import flag_rejected_postings
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_rows, replace_rows
from stockflow.sources.schemas import SCHEMAS
from stockflow.streaming.runner import (
    MAX_DELAY,
    Grain,
    MicroBatch,
    DeduplicationState,
    StreamRunner,
    live_postings,
)

_IS_LATE = f"loaded_at - posted_at > {MAX_DELAY}"


def _accumulate(
    batch: MicroBatch, counts: DataFrame, table: Table, keys: Sequence[str]
) -> None:
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in table.schema
        if field.name not in keys
    ]
    merged = table.read().unionByName(counts).groupBy(*keys).agg(*sum_exprs)
    batch.write_once(table, lambda markers: replace_rows(merged, table, markers))


class HourlyReceipts:
    """Aggregates posting counts and quantities per site and hour.

    Postings that arrive more than a day late are counted separately and appended to the `late` table.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day"):
        schema = f"""site string, hour_start timestamp_ntz, postings bigint, qty {QUANTITY_TOTAL},
                     late_postings bigint, late_qty {QUANTITY_TOTAL}"""
        self.hours = Table(spark, f"{path}/hours", schema)
        self.late = Table(spark, f"{path}/late", SCHEMAS["receipt_postings"])
        self._seen = DeduplicationState(
            spark, f"{path}/seen", "posting_id", "loaded_at", grain
        )

    def start(self, postings: DataFrame, runner: StreamRunner) -> StreamingQuery:
        valid_postings = filter_not_null(live_postings(postings), "site", "posted_at")
        return runner.start(valid_postings, self._seen.only_new(self._count))

    def result(self) -> DataFrame:
        """Return one row per site and clock hour that has at least one posting."""
        return self.hours.read()

    def _count(self, batch: MicroBatch) -> None:
        batch.write_once(
            self.late,
            lambda markers: append_rows(
                batch.rows.filter(_IS_LATE), self.late, markers
            ),
        )
        hourly_totals = batch.rows.groupBy(
            "site", window("posted_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            expr(f"count_if(NOT {_IS_LATE}) AS postings"),
            sum_quantity_or_zero("qty", f"NOT {_IS_LATE}").alias("qty"),
            expr(f"count_if({_IS_LATE}) AS late_postings"),
            sum_quantity_or_zero("qty", _IS_LATE).alias("late_qty"),
        )
        _accumulate(batch, hourly_totals, self.hours, ["site", "hour_start"])


class RejectAlerts:
    """Counts each site's postings into flagged zones over 24-hour windows that slide every six hours.

    The zone lookup table is reloaded for every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_zones: Callable[[], DataFrame],
        rules: InboundRules = DEFAULT_RULES,
        grain: Grain = "day",
    ):
        schema = (
            "site string, window_start timestamp_ntz, judged bigint, rejects bigint"
        )
        self.windows = Table(spark, f"{path}/windows", schema)
        self._seen = DeduplicationState(
            spark, f"{path}/seen", "posting_id", "loaded_at", grain
        )
        self._read_zones = read_zones
        self._rules = rules

    def start(self, postings: DataFrame, runner: StreamRunner) -> StreamingQuery:
        on_time = live_postings(postings).filter(f"NOT {_IS_LATE}")
        projected = on_time.select(
            "posting_id", "site", "zone_code", "owner_code", "posted_at", "loaded_at"
        )
        return runner.start(projected, self._seen.only_new(self._count))

    def result(self, min_postings: int = 10, max_reject_percent: int = 20) -> DataFrame:
        """Return windows with at least `min_postings` classified postings and a reject rate above the threshold."""
        alerts = self.windows.read().filter(
            f"judged >= {min_postings} AND rejects * 100 > judged * {max_reject_percent}"
        )
        return alerts.selectExpr("*", "rejects / judged AS reject_share")

    def _count(self, batch: MicroBatch) -> None:
        classified = flag_rejected_postings(
            batch.rows,
            self._read_zones(),
            self._rules.good_flag,
            self._rules.reject_flag,
        )
        window_start = window("posted_at", "24 hours", "6 hours")["start"]
        window_counts = classified.groupBy(
            "site", window_start.alias("window_start")
        ).agg(expr("count(*) AS judged"), expr("count_if(is_reject) AS rejects"))
        _accumulate(batch, window_counts, self.windows, ["site", "window_start"])
