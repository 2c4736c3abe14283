"""Deduplicated, timestamped movements used by every stock and timing analysis.

Unlike the signed ledger, these need no master data, ignore the cutoff and cover all sites and shards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.config import DEFAULT_RULES, RECEIPT, RETURN, InboundRules
from stockflow.functions.measures import (
    QUANTITY_TOTAL,
    negate_quantity,
    sum_quantity_or_zero,
)
from stockflow.operators import documents, filters
from stockflow.sources.warehouse import Warehouse

_DETAILS = ["site", "batch", "item_code", "shift_id", "moved_at", "quantity"]


def distinct_postings(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return the given columns deduplicated by `posting_id`, preferring the live record."""
    return documents.deduplicate_prefer_live(
        warehouse["receipt_postings"], ["posting_id"], columns
    )


def production_receipts(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Return deduplicated receipts from production, including any `extra_columns` from the postings."""
    headers = filters.filter_receipt_types(
        warehouse["receipt_headers"], rules.receipt_types
    )
    lines = documents.join_receipt_headers(warehouse["receipt_lines"], headers)
    postings = documents.join_receipt_postings(lines, warehouse["receipt_postings"])
    receipts = postings.withColumnsRenamed(
        {"posting_id": "movement_id", "posted_at": "moved_at", "qty": "quantity"}
    )
    return _deduplicate_movements(receipts, RECEIPT, *extra_columns)


def production_returns(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated picks for returns to production, with negated quantities."""
    headers = filters.filter_return_type(
        warehouse["dispatch_headers"], rules.return_type
    )
    lines = documents.join_dispatch_lines(headers, warehouse["dispatch_lines"])
    picks = documents.join_picks(lines, warehouse["picks"]).withColumn(
        "quantity", negate_quantity("qty")
    )
    return _deduplicate_movements(
        picks.withColumnsRenamed({"pick_id": "movement_id", "picked_at": "moved_at"}),
        RETURN,
    )


def production_movements(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Union receipts and returns, with one row per `movement` and `movement_id`."""
    return production_receipts(warehouse, rules).unionByName(
        production_returns(warehouse, rules)
    )


def _deduplicate_movements(
    df: DataFrame, movement_type: str, *extra_columns: str
) -> DataFrame:
    valid_movements = filters.filter_not_null(
        df, "batch", "item_code", "moved_at", "quantity"
    )
    deduplicated = documents.deduplicate_prefer_live(
        valid_movements, ["movement_id"], [*_DETAILS, *extra_columns]
    )
    return deduplicated.selectExpr(f"'{movement_type}' AS movement", "*")


def daily_balances(movements: DataFrame) -> DataFrame:
    """Compute received, returned and cumulative net quantity per site, item and day with a movement.

    Aggregating by day first limits each window partition to one row per day, even for high-volume items.
    """
    daily_totals = movements.groupBy(
        "site", "item_code", expr("date(moved_at) AS day")
    ).agg(
        sum_quantity_or_zero("quantity", f"movement = '{RECEIPT}'").alias("received"),
        sum_quantity_or_zero("-quantity", f"movement = '{RETURN}'").alias("returned"),
    )
    window_clause = "OVER (PARTITION BY site, item_code ORDER BY day)"
    return daily_totals.selectExpr(
        "*",
        f"CAST(sum(received - returned) {window_clause} AS {QUANTITY_TOTAL}) AS balance",
        f"datediff(day, lag(day) {window_clause}) - 1 AS idle_days",
    )
