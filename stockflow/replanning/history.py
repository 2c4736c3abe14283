"""Change history of the batch plan and its impact on the summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import sum_quantity
from stockflow.functions.times import month_sql, timestamp_ntz_literal
from stockflow.operators.documents import join_receipt_postings
from stockflow.operators.filters import filter_order_types
from stockflow.operators.joins import join_skewed
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.snapshots import latest_per_key, snapshot_diff
from stockflow.replanning.edits import (
    PLAN_KEY,
    PLAN_VALUES,
    apply_edits,
    base_plan,
    deciding_states,
    edit_states,
)
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import production_receipts
from stockflow.storage import materialize


def plan_versions(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each batch and work order.

    `valid_to` is the time of the next change or delete. No-op edits do not create a version.
    """
    states = latest_per_key(
        edit_states(edits), [*PLAN_KEY, "edited_at"], ["last_edit_id"]
    ).selectExpr(
        *PLAN_KEY,
        "edited_at",
        f"if(is_deleted, NULL, struct({', '.join(PLAN_VALUES)})) AS plan",
    )
    with_previous = OrderedGroups.of(states, PLAN_KEY, ["edited_at"]).with_latest(
        previous="struct(edited_at, plan)"
    )
    changes = with_previous.rows.filter("NOT plan <=> previous.plan").selectExpr(
        *states.columns, "TIMESTAMP_NTZ '1970-01-01' - edited_at AS age"
    )
    # Changes are ordered newest first, so the preceding row is the change that closes this version.
    versions = (
        OrderedGroups.of(changes, PLAN_KEY, ["age"])
        .with_latest(successor="struct(age, edited_at)")
        .with_sums(opened="int(plan IS NOT NULL)")
    )
    return versions.rows.filter("plan IS NOT NULL").selectExpr(
        *PLAN_KEY,
        "int(opened_total - opened_before) AS version",
        "plan.*",
        "edited_at AS valid_from",
        "successor.edited_at AS valid_to",
    )


def pending_changes(warehouse: Warehouse) -> DataFrame:
    """Return the batch plan rows that the change feed inserts, updates or deletes."""
    plan = base_plan(warehouse["batches"])
    return snapshot_diff(plan, apply_edits(plan, warehouse["batch_edits"]), PLAN_KEY)


def replans_across_cutoff(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return plans that an edit moves across the cutoff, with the count and quantity of affected postings.

    A refresh retains rows dated before the cutoff. A batch moved into the refresh range is therefore
    double-counted, and one moved out of it is deleted and never rebuilt.
    """
    cutoff = timestamp_ntz_literal(rules.cutoff)
    was_before = col("old_plan_start") < cutoff
    is_before = col("new_plan_start") < cutoff
    risk = when(was_before, "counted_twice").otherwise("lost").alias("risk")
    replans = pending_changes(warehouse).filter(was_before != is_before)
    replans = materialize(
        replans.select(*PLAN_KEY, "old_plan_start", "new_plan_start", risk), "replans"
    )

    lines = join_skewed(
        warehouse["receipt_lines"],
        replans.select("batch").distinct(),
        ["batch"],
        "left_semi",
    )
    postings = join_receipt_postings(lines, warehouse["receipt_postings"])
    batch_totals = postings.groupBy("batch").agg(
        expr("count(*) AS postings"), sum_quantity("qty").alias("qty")
    )
    return join_skewed(replans, batch_totals, ["batch"], "left").selectExpr(
        *replans.columns, "coalesce(postings, 0) AS postings", "coalesce(qty, 0) AS qty"
    )


def replans_after_receipt(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return production and trial plans deleted or moved to another month after their batch's first receipt.

    Applying such an edit restates output that was already reported. `received` is the whole batch's
    quantity, and `new_month` is null if the plan was deleted or its date was cleared.
    """
    reported_plans = filter_order_types(
        base_plan(warehouse["batches"]), rules.order_types
    )
    original_plans = reported_plans.selectExpr(
        *PLAN_KEY, f"{month_sql('plan_start')} AS old_month"
    )
    latest_edits = deciding_states(
        edit_states(warehouse["batch_edits"], "side")
    ).selectExpr(
        *PLAN_KEY,
        f"{month_sql('plan_start')} AS new_month",
        "last_edit_id",
        "side",
        "edited_at",
    )
    replans = original_plans.join(latest_edits, PLAN_KEY).filter(
        "old_month IS NOT NULL AND NOT old_month <=> new_month"
    )
    batch_receipts = (
        production_receipts(warehouse, rules)
        .groupBy("batch")
        .agg(
            expr("min(moved_at) AS first_receipt_at"),
            sum_quantity("quantity").alias("received"),
        )
    )
    return join_skewed(replans, batch_receipts, ["batch"]).filter(
        "edited_at > first_receipt_at"
    )
