"""Incremental updates to the inbound totals between nightly rebuilds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import OUTPUT_TOTAL, QUANTITY_TOTAL
from stockflow.jobs.refresh import narrowed_to_movements
from stockflow.plans.ledger import preaggregated_ledger
from stockflow.plans.summary import SUMMARY_KEYS, inbound_totals
from stockflow.sinks.table import Table
from stockflow.sinks.writes import DEFAULT_BUCKETS, partition_by_hash, merge_rows
from stockflow.sources.warehouse import Warehouse
from stockflow.streaming.runner import MicroBatch, StreamRunner

_KEYS = ("store", *SUMMARY_KEYS)
_SCHEMA = f"""
    {", ".join(f"{key} string" for key in _KEYS)}, plan_begin_date timestamp_ntz,
    quantity {QUANTITY_TOTAL}, hourly_output {OUTPUT_TOTAL}, c_lot_quantity {QUANTITY_TOTAL}
"""


class InboundTotals:
    """Merges incoming postings and picks into stored totals, using the same plan as the batch job.

    Lines, lots, plans and master data must exist before the movement arrives. `open_warehouse` is called
    for every micro-batch, so a running stream sees new reference data. Movements may arrive out of order
    and arbitrarily late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        open_warehouse: Callable[[], Warehouse],
        buckets: int = DEFAULT_BUCKETS,
        rules: InboundRules = DEFAULT_RULES,
    ):
        self.totals = Table(
            spark,
            f"{path}/totals",
            _SCHEMA,
            partition_by_hash("material_batch", buckets),
        )
        self._open_warehouse = open_warehouse
        self._rules = rules

    def start(
        self, postings: DataFrame, picks: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        movements = postings.selectExpr("struct(*) AS posting").unionByName(
            picks.selectExpr("struct(*) AS pick"), allowMissingColumns=True
        )
        return runner.start(movements, self._add)

    def result(self) -> DataFrame:
        """Return the earliest plan date and the three measures per store and summary key."""
        return self.totals.read()

    def _add(self, batch: MicroBatch) -> None:
        warehouse = self._open_warehouse().with_tables(
            receipt_postings=batch.rows.filter("posting IS NOT NULL").select(
                "posting.*"
            ),
            picks=batch.rows.filter("pick IS NOT NULL").select("pick.*"),
        )
        increments = _aggregate_totals(
            preaggregated_ledger(narrowed_to_movements(warehouse), self._rules)
        )
        batch.write_once(
            self.totals,
            lambda markers: merge_rows(
                increments, self.totals, _KEYS, _aggregate_totals, markers
            ),
        )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return inbound_totals(rows, _KEYS)
