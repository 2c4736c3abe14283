"""Skew-safe running aggregates and exact quantiles over groups of any size.

A window function sends a whole group to one task, which fails for hot keys such as a placeholder
batch or a best-selling item. Here the rows are range-partitioned by group and sort keys, so a large
group is split across consecutive partitions of normal size. Windows run within each partition, and
a small table of partial aggregates carries each group's state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stockflow.operators.joins import join_null_safe
from stockflow.storage import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (null-safe) and ordered by columns that are unique within a group.

    `sliced` holds all rows. `at_cuts` holds the rows of the few groups that may span partitions.
    """

    sliced: DataFrame
    at_cuts: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows and materialize them, because the boundaries come from a random sample."""
        partitioned = df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
        partitioned = materialize(partitioned, "slices")
        # A group that spans partitions is the first in one of them, so this broadcast has one row per partition.
        first_keys = (
            partitioned.groupBy("_slice")
            .agg(F.expr(f"min(struct({', '.join(keys)})) AS first"))
            .select("first.*")
        )
        return cls(
            partitioned,
            join_null_safe(partitioned, broadcast(first_keys), keys, "left_semi"),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_sums(self, **exprs: str) -> OrderedGroups:
        """For each SQL expression, add its sum over the preceding rows and over the whole group.

        The columns are `<name>_before` and `<name>_total`, and are 0 when there are no values to sum.
        """
        window_specs = {
            f"{name}_before": (expr, _PRECEDING_ROWS_FRAME)
            for name, expr in exprs.items()
        }
        window_specs |= {
            f"{name}_total": (expr, _UNBOUNDED_FRAME) for name, expr in exprs.items()
        }
        merge_templates = {
            _PRECEDING_ROWS_FRAME: "coalesce({across}, 0) + coalesce({within}, 0)",
            _UNBOUNDED_FRAME: "coalesce({across}, {within}, 0)",
        }
        return self._scan("sum", window_specs, merge_templates)

    def with_latest(self, **exprs: str) -> OrderedGroups:
        """For each SQL expression, add its maximum non-null value over the preceding rows.

        For an expression that increases with the sort order, such as `struct(time, id)`, this is the latest value.
        """
        window_specs = {
            name: (expr, _PRECEDING_ROWS_FRAME) for name, expr in exprs.items()
        }
        return self._scan(
            "max", window_specs, {_PRECEDING_ROWS_FRAME: "greatest({across}, {within})"}
        )

    def _scan(
        self,
        agg_func: str,
        window_specs: Mapping[str, tuple[str, str]],
        merge_templates: Mapping[str, str],
    ) -> OrderedGroups:
        """Aggregate each expression over its frame, within and across partitions, and merge the results."""
        keys_sql = ", ".join(self.keys)
        order_sql = ", ".join(self.order)
        partial_aggs = []
        cross_partition_exprs = []
        merged_exprs = []
        for name, (expr, frame) in window_specs.items():
            partial_column = f"_part_{name}"
            local_expr = f"{agg_func}({expr}) OVER (PARTITION BY {keys_sql}, _slice ORDER BY {order_sql} {frame})"
            partial_aggs.append(F.expr(f"{agg_func}({expr}) AS {partial_column}"))
            cross_partition_exprs.append(
                f"{agg_func}({partial_column}) OVER (PARTITION BY {keys_sql} ORDER BY _slice {frame}) AS {partial_column}"
            )
            merged_exprs.append(
                f"{merge_templates[frame].format(across=partial_column, within=local_expr)} AS {name}"
            )

        # Only a partition's first and last groups can be in `at_cuts`, so there are at most two rows per partition.
        join_keys = [*self.keys, "_slice"]
        boundary_aggs = broadcast(
            self.at_cuts.groupBy(*join_keys)
            .agg(*partial_aggs)
            .selectExpr(*join_keys, *cross_partition_exprs)
        )

        def add_aggregates(df: DataFrame) -> DataFrame:
            return join_null_safe(df, boundary_aggs, join_keys, "left").selectExpr(
                *df.columns, *merged_exprs
            )

        return replace(
            self,
            sliced=add_aggregates(self.sliced),
            at_cuts=add_aggregates(self.at_cuts),
        )


def value_counts(
    df: DataFrame, keys: Sequence[str], value_expr: str, weight_expr: str = "1"
) -> DataFrame:
    """Return each distinct non-null `value` of a SQL expression and its `frequency`, per key."""
    values = df.selectExpr(
        *keys, f"{value_expr} AS value", f"{weight_expr} AS weight"
    ).filter("value IS NOT NULL")
    return values.groupBy(*keys, "value").agg(F.expr("sum(weight) AS frequency"))


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per key from `value_counts`. Decimals stay exact.

    `probabilities` maps each output column to its probability, to four decimal places. `extra_aggs`
    are additional SQL aggregates over `value` and `frequency`, computed in the same pass.
    """
    ranked = OrderedGroups.of(counts, keys, ["value"]).with_sums(seen="frequency").rows
    quantiles = []
    for name, probability in probabilities.items():
        # The zero-based position of the quantile, scaled by 10,000 to keep it an integer.
        position = f"{probability * 10000:.0f} * (seen_total - 1)"
        lower = f"max(value) FILTER (WHERE seen_before * 10000 <= {position})"
        upper = f"max(value) FILTER (WHERE (seen_before - 1) * 10000 < {position})"
        fraction = f"CAST(max({position} % 10000) * 0.0001 AS decimal(4,4))"
        quantiles.append(
            F.expr(f"{lower} + ({upper} - {lower}) * {fraction} AS {name}")
        )
    return ranked.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in extra_aggs.items()), *quantiles
    )
