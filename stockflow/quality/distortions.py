"""Measure the impact of the summary's business rules on the reported figures.

`ledger_df` arguments come from `weighted_ledger`, and `counted_df` arguments from `counted_ledger`.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import (
    QUANTITY_TOTAL,
    sum_quantity,
    sum_quantity_or_zero,
)
from stockflow.functions.text import collation_key, loose_literal
from stockflow.functions.times import month_sql
from stockflow.operators.joins import join_skewed
from stockflow.plans.ledger import preaggregated_returns, counted_ledger
from stockflow.plans.summary import CARRIED_COLUMNS, SUMMARY_KEYS
from stockflow.session import measured_broadcasts
from stockflow.sources.schemas import INBOUND_TABLES
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize

_PLAN_MONTH = f"{month_sql('plan_begin_date')} AS month"
_ITEM = ["company_id", "material_code"]


def restated_months(counted_df: DataFrame) -> DataFrame:
    """Return the sites, items and plan months restated by rows loaded after month end."""
    flagged = counted_df.selectExpr(
        "*", _PLAN_MONTH, "date(loaded_at) > last_day(date(plan_begin_date)) AS is_late"
    )
    monthly_totals = flagged.groupBy(*_ITEM, "month").agg(
        expr("sum(if(is_late, ledger_rows, 0)) AS late_rows"),
        sum_quantity_or_zero("quantity", "NOT is_late").alias("closed_quantity"),
        sum_quantity_or_zero("quantity", "is_late").alias("late_quantity"),
        sum_quantity_or_zero("quantity").alias("final_quantity"),
        expr("max(loaded_at) AS last_loaded_at"),
    )
    return monthly_totals.filter("late_rows > 0")


def inflated_items(ledger_df: DataFrame) -> DataFrame:
    """Return items with movements duplicated in the ledger, with quantities before and after deduplication."""
    movements = ledger_df.groupBy(
        "movement_id", "movement", "store", *_ITEM, expr("single_quantity AS quantity")
    )
    movements = movements.agg(expr("sum(copies) AS copies"))
    item_totals = movements.groupBy(*_ITEM).agg(
        expr("count(*) AS movements"),
        expr("count_if(copies > 1) AS inflated_movements"),
        expr("sum(copies) AS ledger_rows"),
        expr("max(copies) AS worst_factor"),
        sum_quantity_or_zero("quantity * copies").alias("reported_quantity"),
        sum_quantity_or_zero("quantity").alias("single_quantity"),
    )
    return item_totals.filter("inflated_movements > 0")


def ambiguous_groups(counted_df: DataFrame) -> DataFrame:
    """Return summary groups whose ledger rows have conflicting plan dates or descriptions."""
    group_keys = ["store", *SUMMARY_KEYS]
    variants = counted_df.groupBy(*group_keys, *CARRIED_COLUMNS).agg(
        sum_quantity_or_zero("quantity").alias("quantity")
    )
    # collect_set is bounded by the number of configured order types, regardless of group size.
    daily_totals = variants.groupBy(
        *group_keys, expr("date(plan_begin_date) AS day")
    ).agg(
        expr("count(*) AS day_variants"),
        expr("min(plan_begin_date) AS earliest"),
        expr("max(plan_begin_date) AS latest"),
        expr("collect_set(workorder_type) AS types"),
        sum_quantity("quantity").alias("day_quantity"),
    )
    group_totals = daily_totals.groupBy(*group_keys).agg(
        expr("sum(day_variants) AS variants"),
        expr("min(earliest) AS first_plan_date"),
        expr("max(latest) AS last_plan_date"),
        expr(
            "bigint(size(array_distinct(flatten(collect_set(types))))) AS order_types"
        ),
        sum_quantity("day_quantity").alias("quantity"),
        expr(
            f"CAST(sum(day_quantity) - min_by(day_quantity, day) AS {QUANTITY_TOTAL}) AS later_day_quantity"
        ),
    )
    return group_totals.filter("variants > 1")


def unpriced_items(counted_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return finished goods whose quantity is missing from the weighted output, with the `reason`."""
    item_keys = ["company_id", "material_id", "material_code", "allow_val_range"]
    unpriced = (
        counted_df.filter("quantity IS NOT NULL AND hourly_output IS NULL")
        .groupBy(*item_keys)
        .agg(
            expr("sum(valued_rows) AS row_count"),
            sum_quantity("quantity").alias("quantity"),
            expr("min(plan_begin_date) AS first_plan_date"),
            expr("max(plan_begin_date) AS last_plan_date"),
        )
    )
    cost_classes = rates.selectExpr(
        "cost_class AS allow_val_range", "true AS is_listed"
    ).distinct()
    return join_skewed(unpriced, cost_classes, ["allow_val_range"], "left").selectExpr(
        *item_keys,
        """CASE WHEN allow_val_range IS NULL THEN 'no_cost_class'
                WHEN is_listed THEN 'null_rate' ELSE 'unknown_cost_class' END AS reason""",
        "row_count",
        "quantity",
        "first_plan_date",
        "last_plan_date",
    )


def _union_versions(first: DataFrame, second: DataFrame, *keys: str) -> DataFrame:
    columns = [*keys, "quantity", "c_lot_quantity"]
    return first.selectExpr(*columns, "true AS is_first").unionByName(
        second.selectExpr(*columns, "false AS is_first")
    )


def _version_totals(first_prefix: str, second_prefix: str) -> list[Column]:
    return [
        sum_quantity_or_zero(source_col, condition).alias(f"{prefix}_{name}")
        for name, source_col in (
            ("quantity", "quantity"),
            ("good_quantity", "c_lot_quantity"),
        )
        for prefix, condition in (
            (first_prefix, "is_first"),
            (second_prefix, "NOT is_first"),
        )
    ]


def return_rule_changes(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Find items and months whose returns differ between the line-level (old) and pick-level (new) rules."""
    old_df = preaggregated_returns(warehouse, rules, by_line=True)
    new_df = preaggregated_returns(warehouse, rules)
    versions = _union_versions(old_df, new_df, *_ITEM, _PLAN_MONTH)
    totals = versions.groupBy(*_ITEM, "month").agg(*_version_totals("old", "new"))
    return totals.filter(
        "old_quantity != new_quantity OR old_good_quantity != new_good_quantity"
    )


def normalize_collation(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> tuple[Warehouse, InboundRules]:
    """Normalize tables and rules to emulate a collation that ignores case and trailing spaces.

    Normalizing strings once on read keeps every join a plain hash join.
    """

    def normalize_table(_: str, df: DataFrame) -> DataFrame:
        string_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in ("store", "kind")
        ]
        return df.withColumns({name: collation_key(name) for name in string_cols})

    codes = {
        name: loose_literal(value)
        for name, value in vars(rules).items()
        if isinstance(value, str)
    }
    code_lists = {
        name: tuple(map(loose_literal, value))
        for name, value in vars(rules).items()
        if isinstance(value, tuple)
    }
    return warehouse.transformed(INBOUND_TABLES, normalize_table), replace(
        rules, **codes, **code_lists
    )


def _monthly_site_totals(warehouse: Warehouse, rules: InboundRules) -> DataFrame:
    """Materialize ledger totals per site and month, so no query plan contains the lookups of two ledgers."""
    grouped = counted_ledger(warehouse, rules).groupBy("company_id", expr(_PLAN_MONTH))
    totals = grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ("ledger_rows", "quantity", "c_lot_quantity")
        )
    )
    with measured_broadcasts(warehouse.spark):
        return materialize(totals, "site-months")


def collation_changes(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Compare ledger row counts and quantities per site and month under exact and loose code matching."""
    exact = _monthly_site_totals(warehouse, rules)
    loose = _monthly_site_totals(*normalize_collation(warehouse, rules))
    versions = _union_versions(exact, loose, "company_id", "month", "ledger_rows")
    return versions.groupBy(collation_key("company_id").alias("site"), "month").agg(
        expr("sum(if(is_first, ledger_rows, 0)) AS exact_rows"),
        expr("sum(if(is_first, 0, ledger_rows)) AS loose_rows"),
        *_version_totals("exact", "loose"),
    )
