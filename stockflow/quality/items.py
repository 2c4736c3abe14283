"""Data quality checks for item codes and item properties."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from stockflow.config import DEFAULT_RULES
from stockflow.operators.filters import filter_not_null
from stockflow.operators.keys import unmatched_keys
from stockflow.operators.spelling import suggest_codes

# Maps each output column to its property name in the item master.
SHEET_PROPERTIES = {
    "cost_class": DEFAULT_RULES.cost_property,
    "process_class": DEFAULT_RULES.process_property,
    "packing": "包装规格",
    "net_weight": "净重",
    "colour": "颜色",
    "note": "备注",
}


def mistyped_item_codes(postings: DataFrame, site_items: DataFrame) -> DataFrame:
    """Return posted item codes missing from their site's item list, with a suggested correction."""
    join_keys = ["site", "item_code"]
    unmatched = unmatched_keys(
        filter_not_null(postings, *join_keys), site_items, join_keys
    ).drop("qty")
    return suggest_codes(unmatched, site_items, ["site"], "item_code")


def pivot_properties(
    materials: DataFrame, props: DataFrame, names: Mapping[str, str] = SHEET_PROPERTIES
) -> DataFrame:
    """Pivot to one row per item, taking each property's minimum. `conflicts` lists those with multiple values."""
    values = props.selectExpr(
        "item_id", "prop_name", "trim(prop_value) AS value"
    ).filter("value != ''")
    value_exprs = {
        column: when(col("prop_name") == name, col("value"))
        for column, name in names.items()
    }
    conflicts = [
        when(F.min(value) != F.max(value), column)
        for column, value in value_exprs.items()
    ]
    min_exprs = [F.min(value).alias(column) for column, value in value_exprs.items()]
    pivoted = values.groupBy("item_id").agg(
        *min_exprs, concat_ws(",", *conflicts).alias("conflicts")
    )
    items = filter_not_null(materials, "item_id").select("item_id").distinct()
    return items.join(pivoted, "item_id", "left").fillna({"conflicts": ""})
