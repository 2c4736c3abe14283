"""Graph analysis of batch families and recall exposure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.operators.documents import join_picks
from stockflow.operators.filters import filter_not_null, filter_order_types
from stockflow.operators.graph import connected_components, nearest_sources
from stockflow.operators.joins import join_skewed
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize


def families(batches: DataFrame) -> DataFrame:
    """Assign each batch to a family: the connected component of batches linked by shared work orders.

    The family ID is the minimum batch code in the component.
    """
    batches = filter_not_null(batches, "batch")
    orders = filter_not_null(batches, "work_order")
    components = connected_components(
        orders.selectExpr("batch AS node", "work_order AS hub")
    ).toDF("batch", "component")

    # A work order belongs to exactly one family, so count it once, against its minimum batch.
    min_batch_per_order = orders.groupBy("work_order").agg(expr("min(batch) AS batch"))
    members = (
        batches.select("batch")
        .unionByName(min_batch_per_order, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("batch")
        .agg(
            expr("coalesce(max(component), batch) AS component"),
            expr("count(work_order) AS work_orders"),
        )
        .transform(materialize, "members")
    )
    family_stats = members.groupBy("component").agg(
        expr("min(batch) AS family_id"),
        expr("count(*) AS family_batches"),
        expr("sum(work_orders) AS family_work_orders"),
    )
    return join_skewed(members, family_stats, ["component"]).drop(
        "component", "work_orders"
    )


def exposed_batches(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return batches reachable from a reworked batch via shared work orders or stock lots, with hop counts.

    Blank codes and the placeholder batch are excluded because they would connect unrelated batches.
    """
    is_valid_batch = ~col("batch").isin("", rules.placeholder_batch)
    batches = warehouse["batches"].filter(is_valid_batch)
    picked_lines = join_picks(
        warehouse["dispatch_lines"].filter(is_valid_batch),
        warehouse["picks"].filter("lot != ''"),
    )
    order_edges = batches.filter("work_order != ''").selectExpr(
        "batch AS node", "concat('order:', work_order) AS hub"
    )
    lot_edges = picked_lines.selectExpr(
        "batch AS node", "concat(length(lot), ':', lot, site) AS hub"
    )
    reworked = filter_order_types(batches, [rules.rework_type]).selectExpr(
        "batch AS node"
    )
    return nearest_sources(order_edges.union(lot_edges), reworked).toDF(
        "batch", "hops", "source_batch"
    )
