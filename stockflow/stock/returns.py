"""Match returns to the receipts they offset and compute return rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import QUANTITY, share, sum_quantity_or_zero
from stockflow.functions.times import month_sql, whole_seconds_between
from stockflow.operators.joins import join_skewed
from stockflow.operators.matching import match_as_of, match_first_in_first_out

STOCK_KEY = ["site", "batch", "item_code"]


def return_sources(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """As-of join each return to the latest receipt of its site, batch and item to find the source shift."""
    match_columns = [*STOCK_KEY, "moved_at", "movement_id"]
    source_receipts = receipts.filter("quantity > 0").selectExpr(
        *match_columns, "shift_id"
    )
    matched = match_as_of(
        returns.selectExpr(*match_columns),
        source_receipts,
        STOCK_KEY,
        "moved_at",
        "movement_id",
    )
    return matched.withColumn(
        "age_seconds", whole_seconds_between("source.moved_at", "moved_at")
    ).selectExpr(
        "movement_id AS pick_id",
        *STOCK_KEY,
        "moved_at AS returned_at",
        "source.movement_id AS posting_id",
        "source.shift_id",
        "age_seconds",
    )


def cancelled_receipts(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """Allocate each return's quantity to receipts in FIFO order, excluding reversals."""
    receipts = receipts.filter("quantity > 0")
    returns = returns.filter("quantity < 0")
    matches = match_first_in_first_out(
        receipts, returns, STOCK_KEY, "moved_at", "movement_id", "abs(quantity)"
    )
    return matches.selectExpr(
        "demand_id AS pick_id",
        "supply_id AS posting_id",
        *STOCK_KEY,
        f"CAST(matched AS {QUANTITY}) AS matched_qty",
    )


def cohort_return_rates(
    receipts: DataFrame,
    returns: DataFrame,
    period_days: Sequence[int] = (7, 14, 28, 56),
    rules: InboundRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of quantity returned within each period after first receipt, per site and monthly cohort."""
    batch_keys = ["site", "batch"]
    batch_cohorts = (
        receipts.filter(col("batch") != rules.placeholder_batch)
        .groupBy(*batch_keys)
        .agg(expr("min(moved_at) AS started_at"), expr("sum(quantity) AS received"))
        .selectExpr("*", f"{month_sql('started_at')} AS cohort")
    )
    cohort_returns = join_skewed(returns, batch_cohorts, batch_keys).filter(
        "moved_at >= started_at"
    )
    facts = batch_cohorts.selectExpr("site", "cohort", "received").unionByName(
        cohort_returns.selectExpr(
            "site", "cohort", "quantity", "moved_at - started_at AS age"
        ),
        allowMissingColumns=True,
    )
    period_aggs = [
        struct(
            lit(days).alias("within_days"),
            sum_quantity_or_zero("-quantity", f"age < INTERVAL {days} DAYS").alias(
                "returned"
            ),
        )
        for days in period_days
    ]
    cohort_totals = facts.groupBy("site", "cohort").agg(
        expr("count(received) AS batch_count"),
        sum_quantity_or_zero("received").alias("received"),
        array(*period_aggs).alias("periods"),
    )
    exploded = cohort_totals.selectExpr("*", "inline(periods)")
    return exploded.selectExpr(
        "site", "cohort", "within_days", "batch_count", "received", "returned"
    ).withColumn("return_rate", share("returned", "received"))
