"""Explain why postings and picks are excluded from the summary.

Each movement is labeled with the first rule that excludes it, or 'counted' if none does. The joins
never fan out, so the counts add up to the source table's row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import sum_quantity
from stockflow.operators import filters
from stockflow.operators.documents import HEADER_KEY, LINE_KEY, LOT_KEY
from stockflow.operators.joins import join_skewed
from stockflow.plans.master_data import batches_in_range
from stockflow.sources.warehouse import Warehouse

# Maps each exclusion reason to the flag that must be true to pass the check, in evaluation order.
_EXCLUSION_REASONS = {
    "wrong_shard": "is_filed",
    "offline_site": "is_online",
    "no_line": "has_line",
    "no_header": "has_header",
    "other_doc_type": "is_production",
    "no_lot": "has_lot",
    "no_plan": "has_plan",
    "no_org": "has_org",
    "no_site_item": "has_site_item",
    "not_finished_good": "is_finished_good",
}


def posting_funnel(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return posting counts and quantities per store, site and `reason`."""
    is_production = col("doc_type").isin(*rules.receipt_types)
    lines = _flag_lines(
        warehouse, rules, "receipt_lines", "receipt_headers", is_production
    )
    postings = _aggregate_movements(
        warehouse["receipt_postings"], "item_code", "owner_code"
    )
    return _aggregate_by_reason(
        postings.join(lines, LINE_KEY, "left"), warehouse, rules
    )


def pick_funnel(warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES) -> DataFrame:
    """Return pick counts and quantities per store, site and `reason`. A dropped return overstates output."""
    is_production = col("doc_type") == rules.return_type
    lines = _flag_lines(
        warehouse, rules, "dispatch_lines", "dispatch_headers", is_production
    )
    lots = filters.filter_shard_site(warehouse["lots"]).select(*LOT_KEY)
    picks = _flag_matches(
        _aggregate_movements(warehouse["picks"], "lot"), lots, "has_lot"
    )
    picks_with_lines = picks.join(lines, LINE_KEY, "left").withColumn(
        "owner_code", col("line_owner")
    )
    return _aggregate_by_reason(picks_with_lines, warehouse, rules)


def _flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    return join_skewed(
        rows, keys.distinct().selectExpr("*", f"true AS {flag}"), keys.columns, "left"
    )


def _aggregate_movements(movements: DataFrame, *columns: str) -> DataFrame:
    grouped = movements.groupBy(
        *LINE_KEY, *columns, expr(f"{filters.valid_shard_sql()} AS is_filed")
    )
    return grouped.agg(expr("count(*) AS row_count"), expr("sum(qty) AS moved"))


def _flag_lines(
    warehouse: Warehouse,
    rules: InboundRules,
    line_table: str,
    header_table: str,
    is_production: Column,
) -> DataFrame:
    headers = filters.filter_shard_site(warehouse[header_table])
    headers = headers.select(
        *HEADER_KEY, expr("true AS has_header"), is_production.alias("is_production")
    )
    return (
        filters.filter_shard_site(warehouse[line_table])
        .withColumn("has_line", lit(True))
        .join(headers, HEADER_KEY, "left")
        .transform(
            _flag_matches,
            batches_in_range(warehouse, rules).select("batch"),
            "has_plan",
        )
        .transform(_flag_matches, warehouse["orgs"].select("owner_code"), "has_org")
        .withColumnRenamed("owner_code", "line_owner")
    )


def _aggregate_by_reason(
    movements: DataFrame, warehouse: Warehouse, rules: InboundRules
) -> DataFrame:
    orgs = warehouse["orgs"].selectExpr("org_id", "owner_code AS line_owner")
    finished_goods = filters.filter_finished_goods(
        warehouse["materials"], rules.item_type
    ).join(orgs, "org_id")
    flagged = (
        movements.transform(_flag_matches, warehouse["sites"], "is_online")
        .transform(
            _flag_matches, warehouse["site_items"].drop("item_name"), "has_site_item"
        )
        .transform(
            _flag_matches,
            finished_goods.select("site", "item_code", "line_owner"),
            "is_finished_good",
        )
    )
    columns = set(flagged.columns)
    when_clauses = " ".join(
        f"WHEN {flag} IS NOT TRUE THEN '{reason}'"
        for reason, flag in _EXCLUSION_REASONS.items()
        if flag in columns
    )
    return flagged.groupBy(
        "store", "site", expr(f"CASE {when_clauses} ELSE 'counted' END AS reason")
    ).agg(expr("sum(row_count) AS row_count"), sum_quantity("moved").alias("qty"))
