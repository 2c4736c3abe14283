"""Aggregate a ledger into summary rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from stockflow.config import Audit
from stockflow.functions.measures import OUTPUT_TOTAL, sum_quantity
from stockflow.functions.times import run_timestamp


def net_quantity() -> Column:
    """Sum receipts net of returns. Zero and negative totals are kept."""
    return sum_quantity("quantity").alias("quantity")


def weighted_output() -> Column:
    """Sum the cost-weighted quantity. The result is null, not 0, if no row has a coefficient."""
    return expr(f"CAST(sum(hourly_output) AS {OUTPUT_TOTAL}) AS hourly_output")


def good_quantity() -> Column:
    """Sum the net quantity moved into good-stock zones."""
    return sum_quantity("c_lot_quantity").alias("c_lot_quantity")


def inbound_measures() -> list[Column]:
    """Return the three summary aggregates. They can also roll summary rows up to a coarser grain."""
    return [net_quantity(), weighted_output(), good_quantity()]


def carry_attributes(columns: Sequence[str]) -> Column:
    """Aggregate `columns` into the struct `carried`, taken from the group's minimum row, nulls first.

    Taking all of them from one well-defined row keeps them consistent and the result deterministic.
    """
    return expr(f"min(struct({', '.join(columns)})) AS carried")


def rollup_per_store(
    ledger: DataFrame, keys: Sequence[str], carried_columns: Sequence[str]
) -> DataFrame:
    """Aggregate measures and carried columns by `store` and `keys`. Live and archived rows are never merged."""
    totals = ledger.groupBy(*keys, "store").agg(
        *inbound_measures(), carry_attributes(carried_columns)
    )
    return totals.selectExpr("*", "carried.*").drop("carried")


def add_audit_columns(
    df: DataFrame, audit: Audit, run_time: datetime | None = None
) -> DataFrame:
    """Add the ten audit columns, marking each row as new, valid and not yet updated."""
    user = lit(audit.user)
    null_timestamp = expr("CAST(NULL AS timestamp_ntz)")
    return df.withColumns(
        {
            "validflag": lit("1"),
            "valid_user": user,
            "valid_date": null_timestamp,
            "using_user": user,
            "using_date": null_timestamp,
            "tenant_id": lit(audit.tenant),
            "create_user": user,
            "create_date": run_timestamp(run_time),
            "update_user": user,
            "update_date": null_timestamp,
        }
    )
