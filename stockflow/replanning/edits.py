"""Apply the change feed of plan edits to the batch plan.

A plan state has one row per batch and work order, and records the latest edit applied to it. Deleted
keys are kept as tombstones, so late, duplicate or out-of-order edits converge to the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockflow.operators.filters import filter_not_null
from stockflow.operators.snapshots import latest_per_key
from stockflow.sinks.table import WriteResult, Table
from stockflow.sinks.writes import DEFAULT_BUCKETS, partition_by_hash, merge_rows

PLAN_KEY = ["batch", "work_order"]
PLAN_VALUES = ["order_type", "plan_start"]
EDIT_ORDER = ["edited_at", "last_edit_id"]
PLANT, OFFICE = "plant", "office"

PLAN_STATE_SCHEMA = """
    batch string, work_order string, order_type string, plan_start timestamp_ntz,
    is_deleted boolean, edited_at timestamp_ntz, last_edit_id bigint
"""


def base_plan(batches: DataFrame) -> DataFrame:
    """Deduplicate by batch and work order, keeping the earliest start, then the lowest order type, nulls last."""
    sort_key = "struct(plan_start IS NULL, plan_start, order_type IS NULL, order_type)"
    deduplicated = (
        filter_not_null(batches, *PLAN_KEY)
        .groupBy(*PLAN_KEY)
        .agg(expr(f"min({sort_key}) AS first"))
    )
    return deduplicated.selectExpr(*PLAN_KEY, "first.order_type", "first.plan_start")


def initial_state(plan: DataFrame) -> DataFrame:
    """Convert a plan to a state with null edit metadata, so any edit supersedes it."""
    return plan.selectExpr(
        "*",
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "bigint(NULL) AS last_edit_id",
    )


def edit_states(edits: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each edit to a state row. Edits with a null key column are dropped."""
    return filter_not_null(edits, *PLAN_KEY).selectExpr(
        *PLAN_KEY,
        *(f"if(op = 'delete', NULL, {column}) AS {column}" for column in PLAN_VALUES),
        "op = 'delete' AS is_deleted",
        "edited_at",
        "edit_id AS last_edit_id",
        *extra_cols,
    )


def deciding_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each key, breaking timestamp ties by edit ID."""
    return latest_per_key(states, PLAN_KEY, EDIT_ORDER)


def current_plan(state: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a plan state, each with its last edit ID."""
    return state.filter("NOT is_deleted").selectExpr(
        *PLAN_KEY, *PLAN_VALUES, "last_edit_id"
    )


def apply_edits(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the plan after applying the latest edit for each key."""
    return current_plan(
        deciding_states(initial_state(plan).unionByName(edit_states(edits)))
    ).drop("last_edit_id")


def plan_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the plan state table, hash-partitioned by batch so each edit maps to a single partition."""
    return Table(
        spark, path, PLAN_STATE_SCHEMA, partition_by_hash("batch", num_buckets)
    )


def merge_edits(edits: DataFrame, table: Table) -> WriteResult:
    """Upsert a set of edits into the plan state table. The merge is idempotent."""
    return merge_rows(
        deciding_states(edit_states(edits)), table, PLAN_KEY, deciding_states
    )
