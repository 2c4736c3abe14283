"""Current plan state, maintained from the change feed of plan edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.snapshots import latest_per_key
from stockflow.replanning.edits import EDIT_ORDER, PLAN_KEY, edit_states
from stockflow.sinks.table import Table
from stockflow.sinks.writes import DEFAULT_BUCKETS, partition_by_hash, merge_rows
from stockflow.streaming.runner import (
    Grain,
    MicroBatch,
    DeduplicationState,
    StreamRunner,
)

_SCHEMA = """
    batch string, work_order string, last_edit_id bigint, side string, edited_at timestamp_ntz, is_deleted boolean,
    order_type string, plan_start timestamp_ntz, edit_count bigint
"""


class PlanState:
    """Maintains the latest state of every edited batch and work order, including deleted ones.

    An edit can be replayed at any time, so all edit IDs are persisted in a table for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain = "day",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.states = Table(
            spark, f"{path}/states", _SCHEMA, partition_by_hash("batch", buckets)
        )
        self._seen = DeduplicationState(
            spark, f"{path}/seen", "last_edit_id", "edited_at", grain
        )

    def start(self, edits: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start(
            edit_states(edits, "side"), self._seen.only_new(self._merge)
        )

    def result(self) -> DataFrame:
        """Return one row per batch and work order, taken from its latest edit by `EDIT_ORDER`."""
        return self.states.read()

    def _merge(self, batch: MicroBatch) -> None:
        updates = _merge_states(batch.rows.selectExpr("*", "1L AS edit_count"))
        batch.write_once(
            self.states,
            lambda markers: merge_rows(
                updates, self.states, PLAN_KEY, _merge_states, markers
            ),
        )


def _merge_states(states: DataFrame) -> DataFrame:
    return latest_per_key(states, PLAN_KEY, EDIT_ORDER, summed=["edit_count"])
