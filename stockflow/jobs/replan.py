"""Incrementally apply plan edits to the summary table, recomputing only the affected batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import DEFAULT_AUDIT, DEFAULT_RULES, Audit, InboundRules
from stockflow.functions.times import month_sql
from stockflow.jobs.refresh import keeping_closed_rows, narrowed_to_batches
from stockflow.operators.filters import filter_not_null
from stockflow.plans.summary import inbound_summary
from stockflow.replanning.edits import (
    PLAN_KEY,
    current_plan,
    merge_edits,
    plan_table,
    initial_state,
)
from stockflow.sinks.table import WriteResult, Table
from stockflow.sinks.writes import DEFAULT_BUCKETS, append_rows, replace_keys
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize, scratch_scope


class Replanner:
    """Maintains the edited plan and the ids of edits already applied to the summary, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.plan = plan_table(spark, f"{path}/plan", buckets)
        schema = "edit_id bigint, edited_at timestamp_ntz"
        self.applied = Table(
            spark, f"{path}/applied", schema, {"month": month_sql("edited_at")}
        )

    def apply(
        self,
        edits: DataFrame,
        warehouse: Warehouse,
        summary: Table,
        rules: InboundRules = DEFAULT_RULES,
        run_time: datetime | None = None,
        audit: Audit = DEFAULT_AUDIT,
    ) -> WriteResult:
        """Merge incoming edits into the plan, and recompute the affected batches across all sites.

        The first set of edits initializes the plan from all of `batches`, including duplicates. If a batch
        no longer qualifies, its rows are deleted, except those dated before the cutoff. Edits are marked as
        applied last, so the operation is idempotent: retrying completes an interrupted run, and replaying
        a completed one is a no-op.
        """
        edits = filter_not_null(edits, *PLAN_KEY)
        applied = self.applied.snapshot().read(self.applied.partitions_of(edits))
        with scratch_scope():
            new_edits = materialize(
                edits.distinct().join(applied, "edit_id", "left_anti"), "edits"
            )
            if new_edits.isEmpty():
                return WriteResult(summary)
            if not self.plan.snapshot().version:
                append_rows(initial_state(warehouse["batches"]), self.plan)
            merge_edits(new_edits, self.plan)

            batch_keys = materialize(
                new_edits.select("batch").distinct(), "edited-batches"
            )
            plan = current_plan(
                self.plan.snapshot().read(self.plan.partitions_of(batch_keys))
            ).drop("last_edit_id")
            filtered_warehouse = narrowed_to_batches(warehouse, batch_keys).with_tables(
                batches=plan.join(batch_keys, "batch", "left_semi")
            )
            updates = inbound_summary(filtered_warehouse, rules, run_time, audit)
            key = ["material_batch"]
            result = replace_keys(
                updates,
                summary,
                key,
                keeping_closed_rows(rules),
                changed=batch_keys.toDF(*key),
            )
            append_rows(new_edits, self.applied)
        return result
