"""The signed ledger: every finished-goods movement, enriched with master data.

Both stores and all sites share one query plan. Lines are filtered by their header and batch plan
before being joined to the much larger postings and picks. Receipts and returns are then conformed to one
schema and enriched together. They use different owners as lookup keys, so the schema has three owner columns:

    column        used for         receipt       return
    line_owner    organisation     the line's    the line's
    item_owner    item name        posting's     the line's
    stock_owner   storage zone     posting's     the lot's
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stockflow.config import DEFAULT_RULES, RECEIPT, RETURN, InboundRules
from stockflow.functions.measures import (
    negate_quantity,
    quantity_if_good,
    weight_quantity,
)
from stockflow.functions.times import format_month, month_sql
from stockflow.operators import documents, filters, lookups
from stockflow.operators.totals import good_quantity, net_quantity
from stockflow.plans.master_data import (
    batches_in_range,
    deduplicated_goods,
    deduplicated_item_names,
    deduplicated_plans,
    finished_goods,
    planned_batches,
)
from stockflow.sources.warehouse import Warehouse

# Maps each published ledger column to its source column.
LEDGER_COLUMNS = {
    "company_id": "site",
    "material_code": "item_code",
    "material_name": "item_name",
    "material_id": "item_id",
    "material_type": "item_type",
    "material_batch": "batch",
    "quantity": "quantity",
    "production_line": "prod_line_name",
    "team_id": "known_shift_id",
    "team_code": "team_code",
    "team_name": "team_name",
    "org_code": "line_owner",
    "org_name": "org_name",
    "company_code": "company_code",
    "company_name": "company_name",
    "allow_val_range": "cost_class",
    "allow_val_range1": "process_class",
    "hourly_output": "hourly_output",
    "c_lot_quantity": "c_lot_quantity",
    "plan_begin_date": "plan_start",
    "workorder_type": "order_type",
}

_COMMON_COLUMNS = (
    "store",
    "site",
    "item_code",
    "line_owner",
    "stock_owner",
    "zone_code",
    "shift_id",
    "loaded_at",
)
_LOOKUP_KEYS = ("store", "site", "item_code", "line_owner", "item_owner", "shift_id")
_TRACE_COLUMNS = ("store", "movement", "movement_id", "loaded_at")

# The widest decimal type that Spark can multiply by a rate without losing scale.
_SUMMED_QUANTITY = "decimal(25,4)"


def receipt_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build the ledger of receipts as positive movements, one row per posting and combination of lookup matches."""
    return _enrich(
        _receipts(warehouse, rules, _plans(warehouse, rules)),
        warehouse,
        rules,
        _TRACE_COLUMNS,
    )


def return_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build the ledger of returns as negative movements, one row per pick and combination of lookup matches.

    The quantity comes from the pick and the zone from the lot, so unpicked lines are excluded.
    """
    return _enrich(
        _returns(warehouse, rules, _plans(warehouse, rules)),
        warehouse,
        rules,
        _TRACE_COLUMNS,
    )


def movement_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Union receipts and returns. `store`, `movement`, `movement_id` and `loaded_at` trace each row to its source."""
    return _enrich(
        _movements(warehouse, rules, _plans(warehouse, rules)),
        warehouse,
        rules,
        _TRACE_COLUMNS,
    )


def line_return_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build the return ledger under the legacy rule, which takes quantity and zone from the dispatch line.

    Return lines rarely have a zone, so this rule overstates good stock. It is kept to reproduce
    the figures that were reported under it.
    """
    return _enrich(
        _line_returns(warehouse, rules, _plans(warehouse, rules)),
        warehouse,
        rules,
        ("store", "line_id"),
    )


def weighted_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build `movement_ledger` with one row per movement and summary group, representing `copies` ledger rows.

    The measures cover all copies, while `single_quantity` is the quantity of one. Each row uses the
    group's earliest plan, which determines the date of the summary row.
    """
    movements = _movements(warehouse, rules, _batch_codes(warehouse, rules))
    with_good_quantity = _with_good_quantity(movements, warehouse, rules).selectExpr(
        "*", "quantity AS single_quantity"
    )
    enriched = _join_deduplicated_lookups(
        with_good_quantity,
        warehouse,
        rules,
        deduplicated_plans(warehouse, rules),
        deduplicated_item_names(warehouse),
    )
    return _select_ledger_columns(
        _scale_by_copies(enriched), [*_TRACE_COLUMNS, "copies", "single_quantity"]
    )


def counted_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build `movement_ledger` aggregated by join keys and load month before joining plans and descriptions.

    Each row represents `ledger_rows` rows, of which `valued_rows` have a non-null quantity. `loaded_at` is their maximum.
    """
    aggregated = (
        _with_good_quantity(
            _movements(warehouse, rules, _batch_codes(warehouse, rules)),
            warehouse,
            rules,
        )
        .groupBy("batch", *_LOOKUP_KEYS, format_month("loaded_at"))
        .agg(
            net_quantity(),
            good_quantity(),
            expr("count(*) AS ledger_rows"),
            expr("count(quantity) AS valued_rows"),
            expr("max(loaded_at) AS loaded_at"),
        )
    )
    plans = deduplicated_plans(warehouse, rules, "struct(plan_start, order_type)")
    enriched = _join_deduplicated_lookups(
        aggregated,
        warehouse,
        rules,
        plans,
        deduplicated_item_names(warehouse, "item_name"),
    )
    count_exprs = [
        f"{name} * copies AS {name}" for name in ("ledger_rows", "valued_rows")
    ]
    return _select_ledger_columns(
        _scale_by_copies(enriched), ["store", *count_exprs, "loaded_at"]
    )


def preaggregated_ledger(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build a much smaller, pre-aggregated ledger that rolls up to the same summary as `movement_ledger`.

    Every measure is linear in the quantity, so movements are aggregated while the rows are still narrow,
    before any description is joined. Duplicates in the large lookup tables become one row whose count
    multiplies the quantity. This avoids join fan-out: for a placeholder batch with many lines and many
    plan rows, the cost is the sum of the row counts rather than their product.
    """
    return _preaggregate(
        _movements(warehouse, rules, _batch_codes(warehouse, rules)), warehouse, rules
    )


def preaggregated_returns(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES, by_line: bool = False
) -> DataFrame:
    """Build a pre-aggregated `return_ledger` (`line_return_ledger` if `by_line`) with the same totals per plan month."""
    returns = (_line_returns if by_line else _returns)(
        warehouse, rules, _batch_codes(warehouse, rules)
    )
    return _preaggregate(returns, warehouse, rules, month_sql("plan_start"))


def ledger_batches(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct `site` and `batch` pairs in `movement_ledger`, joining only the required lookups."""
    movements = _movements(warehouse, rules, _batch_codes(warehouse, rules))
    goods = filters.filter_finished_goods(warehouse["materials"], rules.item_type)
    return (
        movements.select("batch", "site", "item_code", "line_owner", "item_owner")
        .distinct()
        .transform(
            lookups.lookup_site_item,
            warehouse["site_items"].drop("item_name").distinct(),
            "item_owner",
        )
        .transform(lookups.lookup_org, warehouse["orgs"], "line_owner")
        .transform(
            lookups.lookup_item, goods.select("site", "org_id", "item_code").distinct()
        )
        .select("site", "batch")
        .distinct()
    )


def _preaggregate(
    movements: DataFrame,
    warehouse: Warehouse,
    rules: InboundRules,
    plan_group_expr: str = "true",
) -> DataFrame:
    with_good_quantity = _with_good_quantity(movements, warehouse, rules)
    aggregated = with_good_quantity.groupBy("batch", *_LOOKUP_KEYS).agg(
        net_quantity(), good_quantity()
    )
    plans = deduplicated_plans(warehouse, rules, plan_group_expr)
    item_names = deduplicated_item_names(warehouse)
    return _select_ledger_columns(
        _scale_by_copies(
            _join_deduplicated_lookups(aggregated, warehouse, rules, plans, item_names)
        ),
        ["store"],
    )


def _join_deduplicated_lookups(
    movements: DataFrame,
    warehouse: Warehouse,
    rules: InboundRules,
    plans: DataFrame,
    item_names: DataFrame,
) -> DataFrame:
    with_plans = documents.join_batches(movements, plans)
    enriched = _join_master_data(
        with_plans, warehouse, item_names, deduplicated_goods(warehouse, rules)
    )
    return enriched.withColumn("copies", expr("plan_rows * name_rows * goods_rows"))


def _scale_by_copies(enriched: DataFrame) -> DataFrame:
    measures = ("quantity", "c_lot_quantity")
    return enriched.withColumns(
        {
            name: expr(f"CAST({name} * copies AS {_SUMMED_QUANTITY})")
            for name in measures
        }
    )


def _batch_codes(warehouse: Warehouse, rules: InboundRules) -> DataFrame:
    return batches_in_range(warehouse, rules).selectExpr("batch").distinct()


def _plans(warehouse: Warehouse, rules: InboundRules) -> DataFrame:
    return planned_batches(warehouse, rules).selectExpr(
        "batch", "prod_line_name", "plan_start", "order_type"
    )


def _read_valid_shards(warehouse: Warehouse, table: str) -> DataFrame:
    return filters.filter_shard_site(warehouse[table])


def _online_headers(warehouse: Warehouse, table: str) -> DataFrame:
    return documents.filter_online_sites(
        _read_valid_shards(warehouse, table), warehouse["sites"]
    )


def _receipts(warehouse: Warehouse, rules: InboundRules, plans: DataFrame) -> DataFrame:
    headers = filters.filter_receipt_types(
        _online_headers(warehouse, "receipt_headers"), rules.receipt_types
    )
    lines = documents.join_batches(
        documents.join_receipt_headers(
            _read_valid_shards(warehouse, "receipt_lines"), headers
        ),
        plans,
    )
    postings = documents.join_receipt_postings(
        lines, _read_valid_shards(warehouse, "receipt_postings")
    )
    column_mapping = {
        "movement": lit(RECEIPT),
        "movement_id": "posting_id",
        "item_owner": "stock_owner",
        "quantity": "qty",
    }
    return documents.conform_movements(
        postings, [*_COMMON_COLUMNS, *plans.columns], column_mapping
    )


def _return_lines(
    warehouse: Warehouse, rules: InboundRules, plans: DataFrame
) -> DataFrame:
    headers = filters.filter_return_type(
        _online_headers(warehouse, "dispatch_headers"), rules.return_type
    )
    return documents.join_batches(
        documents.join_dispatch_lines(
            headers, _read_valid_shards(warehouse, "dispatch_lines")
        ),
        plans,
    )


def _line_returns(
    warehouse: Warehouse, rules: InboundRules, plans: DataFrame
) -> DataFrame:
    owner_columns = dict.fromkeys(
        ["line_owner", "item_owner", "stock_owner"], col("owner_code")
    )
    return _return_lines(warehouse, rules, plans).withColumns(
        {**owner_columns, "quantity": negate_quantity("qty")}
    )


def _returns(warehouse: Warehouse, rules: InboundRules, plans: DataFrame) -> DataFrame:
    picks = documents.join_picks(
        _return_lines(warehouse, rules, plans), _read_valid_shards(warehouse, "picks")
    )
    picks = documents.join_lots(picks, _read_valid_shards(warehouse, "lots"))
    negated_quantity = negate_quantity("qty")
    column_mapping = {
        "movement": lit(RETURN),
        "movement_id": "pick_id",
        "item_owner": "line_owner",
        "quantity": negated_quantity,
    }
    return documents.conform_movements(
        picks, [*_COMMON_COLUMNS, *plans.columns], column_mapping
    )


def _movements(
    warehouse: Warehouse, rules: InboundRules, plans: DataFrame
) -> DataFrame:
    return _receipts(warehouse, rules, plans).unionByName(
        _returns(warehouse, rules, plans)
    )


def _enrich(
    movements: DataFrame,
    warehouse: Warehouse,
    rules: InboundRules,
    trace_columns: Sequence[str],
) -> DataFrame:
    enriched = _join_master_data(
        movements, warehouse, warehouse["site_items"], finished_goods(warehouse, rules)
    )
    return _select_ledger_columns(
        _with_good_quantity(enriched, warehouse, rules), trace_columns
    )


def _with_good_quantity(
    movements: DataFrame, warehouse: Warehouse, rules: InboundRules
) -> DataFrame:
    with_zones = lookups.lookup_zone(movements, warehouse["zones"], "stock_owner")
    return with_zones.withColumn(
        "c_lot_quantity",
        quantity_if_good(col("quantity"), col("ng_flag"), rules.good_flag),
    )


def _join_master_data(
    movements: DataFrame, warehouse: Warehouse, site_items: DataFrame, goods: DataFrame
) -> DataFrame:
    return (
        movements.transform(lookups.lookup_site_item, site_items, "item_owner")
        .transform(lookups.lookup_org, warehouse["orgs"], "line_owner")
        .transform(lookups.lookup_item, goods)
        .transform(lookups.lookup_shift_team, warehouse["shifts"], warehouse["teams"])
    )


def _select_ledger_columns(
    enriched: DataFrame, leading_exprs: Sequence[str]
) -> DataFrame:
    weighted = enriched.withColumn(
        "hourly_output", weight_quantity(col("quantity"), col("rate"))
    )
    return weighted.selectExpr(
        *leading_exprs,
        *(f"{source} AS {name}" for name, source in LEDGER_COLUMNS.items()),
    )
