"""Plan fulfilment: lead times, unfulfilled plans and monthly reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockflow.config import DEFAULT_RULES, RECEIPT, RETURN, InboundRules
from stockflow.functions.measures import sum_quantity, sum_quantity_or_zero
from stockflow.functions.times import format_month, hours_between
from stockflow.operators.filters import filter_not_null, filter_order_types
from stockflow.operators.ordered import exact_quantiles, value_counts
from stockflow.plans.ledger import weighted_ledger
from stockflow.plans.master_data import batches_in_range
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import production_movements, production_receipts


def earliest_plans(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest `plan_start` per production or trial batch, excluding the placeholder batch."""
    return (
        filter_not_null(
            filter_order_types(warehouse["batches"], rules.order_types), "plan_start"
        )
        .filter(col("batch") != rules.placeholder_batch)
        .groupBy("batch")
        .agg(expr("min(plan_start) AS plan_start"))
    )


def lead_time_quantiles(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quantiles of hours from a batch's earliest planned start to first receipt, per site and plan month."""
    first_receipts = (
        production_receipts(warehouse, rules)
        .groupBy("site", "batch")
        .agg(expr("min(moved_at) AS arrived_at"))
    )
    lead_times = first_receipts.join(
        earliest_plans(warehouse, rules), "batch"
    ).withColumns(
        {
            "month": format_month("plan_start"),
            "hours": hours_between("plan_start", "arrived_at"),
        }
    )
    group_keys = ["site", "month"]
    return exact_quantiles(
        value_counts(lead_times, group_keys, "hours"),
        group_keys,
        {"median_hours": 0.5, "p90_hours": 0.9, "max_hours": 1},
        batch_count="sum(frequency)",
        early_batches="sum(if(value < 0, frequency, 0))",
    )


def unfulfilled_plans(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Find planned batches that have no receipts, or whose receipts are fully offset by returns."""
    plans = (
        filter_not_null(batches_in_range(warehouse, rules), "batch")
        .groupBy("batch")
        .agg(
            expr("min(plan_start) AS first_plan_start"),
            expr("count(DISTINCT work_order) AS work_order_count"),
        )
    )
    batch_totals = (
        production_movements(warehouse, rules)
        .groupBy("batch")
        .agg(
            expr(f"count_if(movement = '{RECEIPT}') AS receipts"),
            expr(f"count_if(movement = '{RETURN}') AS returns"),
            sum_quantity("quantity").alias("net"),
        )
    )
    plans_with_totals = plans.join(batch_totals, "batch", "left").selectExpr(
        *plans.columns,
        "coalesce(receipts, 0) AS receipt_count",
        "coalesce(returns, 0) AS return_count",
        "coalesce(net, 0) AS net_quantity",
        "if(receipts > 0, 'cancelled_out', 'not_received') AS status",
    )
    return plans_with_totals.filter("receipt_count = 0 OR net_quantity <= 0")


def month_bridge(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the stock accounts with the summary per site, `plan_month` and `moved_month`.

    `stock_quantity` sums to the production movements per site and movement month, and `summary_quantity`
    to the summary per site and plan month. In every row, `summary_quantity` equals `stock_quantity`

    - minus `excluded_quantity`: filtered out by the summary's rules, so `plan_month` is null;
    - plus `repeated_quantity`: overcounted in the summary because of duplicate source, plan or lookup rows;
    - plus `untimed_quantity`: missing from the site's stock accounts, so `moved_month` is null.

    `other_month_quantity` is the stock quantity whose plan month differs from its movement month.
    """
    join_keys = ["movement_id", "movement", "site"]
    reported = (
        weighted_ledger(warehouse, rules)
        .withColumnRenamed("company_id", "site")
        .groupBy(*join_keys, format_month("plan_begin_date").alias("plan_month"))
        .agg(sum_quantity_or_zero("quantity").alias("reported"))
        .selectExpr(
            "*",
            f"plan_month > min(plan_month) OVER (PARTITION BY {', '.join(join_keys)}) AS is_again",
        )
    )
    movements = production_movements(warehouse, rules).withColumn(
        "moved_month", format_month("moved_at")
    )
    joined = reported.join(movements, join_keys, "full").selectExpr(
        "*", "if(is_again, 0, quantity) AS stock"
    )
    return joined.groupBy("site", "plan_month", "moved_month").agg(
        sum_quantity_or_zero("stock").alias("stock_quantity"),
        sum_quantity_or_zero("stock", "plan_month IS NULL").alias("excluded_quantity"),
        sum_quantity_or_zero("reported - stock", "moved_month IS NOT NULL").alias(
            "repeated_quantity"
        ),
        sum_quantity_or_zero("reported", "moved_month IS NULL").alias(
            "untimed_quantity"
        ),
        sum_quantity_or_zero("reported").alias("summary_quantity"),
        sum_quantity_or_zero("stock", "plan_month != moved_month").alias(
            "other_month_quantity"
        ),
    )
