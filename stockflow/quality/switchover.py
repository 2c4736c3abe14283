"""Reconcile the summary with the output table of the legacy procedure it replaces."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from stockflow.plans.summary import MEASURES, SUMMARY_KEYS, SUMMARY_SCHEMA
from stockflow.sources.schemas import conform


def summary_differences(legacy_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return summary keys whose row count or any summed measure differs, with the totals from both tables.

    Keys need not be unique, and comparisons are null-safe. A sum over no values is null, which differs from 0.
    The tables are unioned and aggregated together to avoid a join.
    """
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    diff_schema = StructType([schema[name] for name in (*SUMMARY_KEYS, *MEASURES)])
    sides = {"legacy": legacy_df, "new": new_df}
    left_df, right_df = (
        conform(df, diff_schema, side).withColumn("side", lit(side))
        for side, df in sides.items()
    )
    metrics = {"rows": ("count(*)", "bigint")}
    metrics |= {
        name: (f"sum({name})", schema[name].dataType.simpleString())
        for name in MEASURES
    }
    agg_exprs = [
        expr(
            f"CAST({aggregate} FILTER (WHERE side = '{side}') AS {dtype}) AS {side}_{name}"
        )
        for name, (aggregate, dtype) in metrics.items()
        for side in sides
    ]
    has_mismatch = " OR ".join(f"NOT legacy_{name} <=> new_{name}" for name in metrics)
    return (
        left_df.union(right_df)
        .groupBy(*SUMMARY_KEYS)
        .agg(*agg_exprs)
        .filter(has_mismatch)
    )
