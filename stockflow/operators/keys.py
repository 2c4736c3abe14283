"""Integrity checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, grouping_id

from stockflow.functions.measures import QUANTITY_TOTAL, sum_quantity
from stockflow.operators.filters import filter_not_null
from stockflow.storage import materialize


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return duplicate keys with their `row_count` and `distinct_rows` (1 means exact duplicates).

    Rows with a null in any of `required_cols` (default: `keys`) never match and are skipped.
    """
    distinct_rows = (
        filter_not_null(df, *(required_cols or keys))
        .groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
    )
    key_counts = distinct_rows.groupBy(*keys).agg(
        expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows")
    )
    return key_counts.filter("row_count > 1")


def totals_per_key_set(
    df: DataFrame, key_sets: Sequence[Sequence[str]], qty_col: str = "qty"
) -> list[DataFrame]:
    """Return one DataFrame of `row_count` and `qty` totals per key set, computed in a single scan."""
    columns = list(dict.fromkeys(column for keys in key_sets for column in keys))
    totals = df.groupingSets(key_sets, *columns).agg(
        expr("count(*) AS row_count"),
        sum_quantity(qty_col).alias("qty"),
        grouping_id().alias("_left_out"),
    )
    totals = materialize(totals, "key-totals")
    grouping_bits = {
        column: 1 << position for position, column in enumerate(reversed(columns))
    }
    return [
        totals.filter(
            col("_left_out")
            == sum(bit for column, bit in grouping_bits.items() if column not in keys)
        ).select(*keys, "row_count", "qty")
        for keys in key_sets
    ]


def unmatched_totals(
    totals: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key totals whose key contains a null or is missing from `lookup`."""
    lookup_keys = lookup.selectExpr(*keys).distinct().selectExpr("*", "true AS _known")
    # Avoid an anti join: Spark may push it below the aggregate and then shuffle every row of a hot key.
    return (
        totals.join(lookup_keys, list(keys), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def unmatched_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], qty_col: str = "qty"
) -> DataFrame:
    """Return keys that contain a null or are missing from `lookup`, with their `row_count` and total `qty`."""
    totals = df.groupBy(*keys).agg(
        expr("count(*) AS row_count"), sum_quantity(qty_col).alias("qty")
    )
    return unmatched_totals(totals, lookup, keys)


def reconcile_totals(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], qty_col: str = "qty"
) -> DataFrame:
    """Return parent rows that have no children or whose quantity differs from their children's total.

    Adds `child_count`, `child_qty` and `difference` (child total minus parent quantity).
    """
    child_totals = children.groupBy(*keys).agg(
        expr("count(*) AS _count"), sum_quantity(qty_col).alias("_sum")
    )
    compared = parents.join(child_totals, list(keys), "left").selectExpr(
        *parents.columns,
        "coalesce(_count, 0) AS child_count",
        "coalesce(_sum, 0) AS child_qty",
        f"CAST(coalesce(_sum, 0) - {qty_col} AS {QUANTITY_TOTAL}) AS difference",
    )
    return compared.filter("child_count = 0 OR NOT difference <=> 0")
