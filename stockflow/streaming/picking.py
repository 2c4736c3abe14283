"""Incremental join of the dispatch line and pick streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import LIVE
from stockflow.functions.measures import QUANTITY
from stockflow.functions.times import whole_seconds_between
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_deduplicated_rows
from stockflow.streaming.runner import (
    MAX_DELAY,
    Grain,
    MicroBatch,
    StreamRunner,
    partition_by_period,
)

_PICKING_WINDOW = "INTERVAL 24 HOURS"
_LINE = ["line_id", "site", "created_at"]
_PICK_SCHEMA = f"line_id string, site string, pick_id bigint, picked_qty {QUANTITY}, picked_at timestamp_ntz"
_MATCH_SCHEMA = f"""
    line_id string, pick_id bigint, site string, created_at timestamp_ntz, picked_qty {QUANTITY}, wait_seconds bigint
"""


def match_picks(lines: DataFrame, picks: DataFrame) -> DataFrame:
    """Left join each dispatch line to the picks made within 24 hours of its creation.

    Spark cannot split skewed partitions on the right side of a left join. An inner join lets it split
    lines with very many picks, and the unmatched lines are unioned back in afterwards.
    """
    matched = (
        picks.join(lines, ["line_id", "site"])
        .filter(f"picked_at BETWEEN created_at AND created_at + {_PICKING_WINDOW}")
        .withColumn("wait_seconds", whole_seconds_between("created_at", "picked_at"))
    )
    unmatched = lines.join(matched.select("line_id").distinct(), "line_id", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


class PickMatching:
    """Maintains the join of live dispatch lines to their on-time picks. Either side may arrive first.

    A line is visible as unpicked as soon as it arrives. Each micro-batch recomputes only the
    partitions that its lines and picks can affect.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day"):
        self.picks = Table(
            spark,
            f"{path}/picks",
            _PICK_SCHEMA,
            partition_by_period("picked_at", grain),
        )
        self.matches = Table(
            spark,
            f"{path}/matches",
            _MATCH_SCHEMA,
            partition_by_period("created_at", grain),
        )

    def start(
        self, lines: DataFrame, picks: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        lines = lines.filter(f"store = '{LIVE}' AND created_at IS NOT NULL").select(
            *_LINE
        )
        picks = picks.filter(
            f"store = '{LIVE}' AND loaded_at - picked_at <= {MAX_DELAY}"
        )
        picks = picks.withColumnRenamed("qty", "picked_qty").select(
            *self.picks.schema.names
        )
        return runner.start(
            lines.unionByName(picks, allowMissingColumns=True), self._rematch
        )

    def result(self) -> DataFrame:
        """Return one row per line and pick. `pick_id` is null for lines not picked within 24 hours."""
        return self.matches.read()

    def _rematch(self, batch: MicroBatch) -> None:
        append_deduplicated_rows(
            batch.rows.filter("pick_id IS NOT NULL"), self.picks, ["pick_id"]
        )

        line_times = f"explode(array_compact(array(created_at, picked_at, picked_at - {_PICKING_WINDOW}))) AS created_at"
        affected_periods = self.matches.partitions_of(batch.rows.selectExpr(line_times))
        matches_snapshot = self.matches.snapshot()
        picks_snapshot = self.picks.snapshot()
        lines = (
            matches_snapshot.read(affected_periods)
            .select(*_LINE)
            .union(batch.rows.filter("pick_id IS NULL").select(*_LINE))
            .distinct()
        )

        # A line's picks fall in the same period as the line or in the next one.
        all_periods = sorted(affected_periods | picks_snapshot.partitions)
        next_periods = {
            later
            for earlier, later in zip(all_periods, all_periods[1:])
            if earlier in affected_periods
        }
        matches_snapshot.commit(
            match_picks(lines, picks_snapshot.read(affected_periods | next_periods)),
            affected_periods,
        )
