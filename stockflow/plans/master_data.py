"""Lookup tables that grow with the data, built before they are joined to movements.

The `deduplicated_` variants are for aggregation. They replace duplicate rows with a count before
each join, so that duplicates on both sides never cause a many-to-many fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.operators.filters import (
    filter_finished_goods,
    filter_order_types,
    filter_plan_date,
)
from stockflow.operators.lookups import (
    lookup_production_line,
    lookup_properties,
    lookup_rate,
)
from stockflow.sources.warehouse import Warehouse


def batches_in_range(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the production and trial rows of `batches` planned on or after the cutoff."""
    return filter_plan_date(
        filter_order_types(warehouse["batches"], rules.order_types), rules.cutoff
    )


def planned_batches(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the batches in range, each with the `prod_line_name` of its valid work order."""
    return lookup_production_line(
        batches_in_range(warehouse, rules),
        warehouse["work_orders"],
        warehouse["prod_lines"],
        rules.valid_flag,
    )


def finished_goods(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return finished goods with their `cost_class`, `process_class` and `rate`, where available."""
    goods = filter_finished_goods(warehouse["materials"], rules.item_type)
    class_properties = {
        "cost_class": rules.cost_property,
        "process_class": rules.process_property,
    }
    return lookup_rate(
        lookup_properties(goods, warehouse["item_props"], class_properties),
        warehouse["rates"],
    )


def deduplicated_plans(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES, group_expr: str = "true"
) -> DataFrame:
    """Return the earliest plan per batch and production line, with the original row count in `plan_rows`.

    The SQL expression `group_expr` is an additional grouping key.
    """
    plans = planned_batches(
        warehouse.with_tables(
            work_orders=_deduplicate_with_counts(warehouse["work_orders"])
        ),
        rules,
    )
    keys = ["batch", "prod_line_name"]
    count_expr = "sum(coalesce(copies, 1)) AS plan_rows"
    return _min_row_per_key(
        plans, keys, group_expr, ["plan_start", "order_type"], count_expr
    )


def deduplicated_item_names(
    warehouse: Warehouse, group_expr: str = "true"
) -> DataFrame:
    """Return the minimum name per site, item code, owner and `group_expr`, with the row count in `name_rows`."""
    keys = ["item_code", "site", "owner_code"]
    return _min_row_per_key(
        warehouse["site_items"],
        keys,
        group_expr,
        ["item_name"],
        "count(*) AS name_rows",
    )


def deduplicated_goods(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct rows of `finished_goods`, with the original row count in `goods_rows`."""
    deduplicated_tables = {
        name: _deduplicate_with_counts(warehouse[name])
        for name in ("materials", "item_props")
    }
    return finished_goods(
        warehouse.with_tables(**deduplicated_tables), rules
    ).selectExpr(
        "*",
        "copies * coalesce(cost_class_copies, 1) * coalesce(process_class_copies, 1) AS goods_rows",
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(expr("count(*) AS copies"))


def _min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    group_expr: str,
    value_columns: Sequence[str],
    count_expr: str,
) -> DataFrame:
    grouped = df.groupBy(*keys, expr(f"{group_expr} AS apart"))
    min_rows = grouped.agg(
        expr(count_expr), expr(f"min(struct({', '.join(value_columns)})) AS least")
    )
    return min_rows.selectExpr("* EXCEPT (apart, least)", "least.*")
