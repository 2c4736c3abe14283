"""Partition a corpus by its metadata into shards of equal byte size, one per leaf of a k-d tree.

All nodes of a level are split at once, each at the weighted median of its widest dimension. The medians
are exact and computed from prefix sums over range partitions, so no node is collected into a single task.
Only sizes and coordinates are shuffled, never the text. Each shard holds documents with similar metadata,
so readers can prune most shards when filtering by language, source or length.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    signum,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from stockflow.llm.documents import ROW_KEY, with_row_key
from stockflow.llm.runtime import store, working_space
from stockflow.operators.bounded import broadcast_if_small
from stockflow.operators.joins import join_skewed

_POINT_KEY = ["tie", "point_key", "point_row"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    n_shards: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (0-based index in the shard, by `doc_id`).

    A row's size is the UTF-8 byte length of its text plus 1. Nodes are split until the leaves are down to
    `target_bytes`; passing `n_shards` overrides that target with an equal share of the total. No shard's size
    differs from the mean by more than the largest row. Numeric `dimensions` are log-scaled and others are hashed,
    and each dimension's width is normalized by its width over the whole corpus. Duplicate texts share their
    minimum coordinates and go to the same shard, unless their total size exceeds the largest row, in which
    case they may be split across shards.

    Null text is treated as empty and null numbers as 0. Shards may be empty if a text is long or there are few
    rows. Ties are broken by text hash and then by id, nulls last. Duplicate rows each get their own slot.
    Other columns are ignored.
    """
    return _compute_shard_assignments(docs, dimensions, target_bytes, n_shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    n_shards: int | None = None,
) -> None:
    """Write a new Parquet dataset partitioned by `shard`, using the shards and slot order from `assign_shards`.

    Input columns are nested in a `document` struct to avoid name collisions. Rows with the same id and text are
    all written to the lowest-numbered shard assigned to any of them.
    """
    assignments = (
        _compute_shard_assignments(docs, dimensions, target_bytes, n_shards)
        .groupBy(*ROW_KEY)
        .agg(F.min("shard").alias("shard"))
    )
    sharded_docs = join_skewed(
        with_row_key(docs).select(*ROW_KEY, "row"), assignments, ROW_KEY
    )
    sorted_docs = sharded_docs.repartitionByRange(
        "shard", *ROW_KEY
    ).sortWithinPartitions("shard", *ROW_KEY)
    sorted_docs.selectExpr("shard", "row AS document").write.partitionBy(
        "shard"
    ).parquet(folder)


def _dimension_to_coordinate(docs: DataFrame, dimension: str) -> Column:
    value = col("row")[dimension]
    if not isinstance(docs.schema[dimension].dataType, NumericType):
        return xxhash64(value).cast("double")
    numeric_value = nanvl(coalesce(value.cast("double"), lit(0.0)), lit(0.0))
    return signum(numeric_value) * least(log1p(F.abs(numeric_value)), lit(1000.0))


def _compute_shard_assignments(
    docs: DataFrame, dimensions: Sequence[str], target_bytes: int, n_shards: int | None
) -> DataFrame:
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive target size or number of shards"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    text_bytes = expr("binary(coalesce(text, ''))")
    with working_space() as store_result:
        rows = with_row_key(docs).select(
            "doc_id",
            *ROW_KEY,
            monotonically_increasing_id().alias("row_no"),
            (octet_length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            *(
                _dimension_to_coordinate(docs, dimension).alias(axis)
                for dimension, axis in zip(dimensions, axes)
            ),
        )
        rows = store(rows, "shard-rows")
        total_size, max_size, *widths = rows.agg(
            F.sum("size"), F.max("size"), *(F.max(a) - F.min(a) for a in axes)
        ).first()
        total_size, max_size = total_size or 1, max_size or 1
        n_shards = n_shards or math.ceil(total_size / target_bytes)

        text_stats = rows.groupBy("tie").agg(
            F.sum("size").alias("weight"), *(F.min(axis).alias(axis) for axis in axes)
        )
        keyed_rows = join_skewed(rows.drop(*axes), text_stats, ["tie"]).selectExpr(
            "*",
            f"if(weight > {max_size}, key, 0) AS point_key",
            f"if(weight > {max_size}, row_no, 0) AS point_row",
        )
        keyed_rows = store(keyed_rows, "shard-rows")
        points = keyed_rows.groupBy(*_POINT_KEY, *axes).agg(
            F.sum("size").alias("weight")
        )
        points = points.selectExpr("*", "0 AS shard", f"{n_shards} AS n_leaves")
        for _ in range((n_shards - 1).bit_length()):
            points = _split_nodes(points, dict(zip(axes, widths)), total_size, n_shards)

        assignments = keyed_rows.drop(*axes, "weight").join(
            points.select(*_POINT_KEY, "shard"), _POINT_KEY
        )
        ranked = _with_prefix_sum(assignments, ["shard", *ROW_KEY, "row_no"], "1")
        shard_counts = assignments.groupBy("shard").count()
        offsets = shard_counts.selectExpr(
            "shard", "sum(count) OVER (ORDER BY shard) - count AS start"
        )
        result = ranked.join(broadcast_if_small(offsets, n_shards), "shard").selectExpr(
            "*", "before - start AS slot"
        )
        return store_result(
            result.select("doc_id", *ROW_KEY, "size", "text_crc32", "shard", "slot"),
            "shards",
        )


def _with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_expr`. Only one total per range partition is broadcast.

    The partitions are materialized because their boundaries come from a random sample.
    """
    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("range").agg(expr(f"sum({value_expr}) AS total"))
    offsets = broadcast(
        totals.selectExpr(
            "range", "sum(total) OVER (ORDER BY range) - total AS carried"
        )
    )
    running_sum = f"sum({value_expr}) OVER (PARTITION BY range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return partitioned.join(offsets, "range").selectExpr(
        *df.columns, f"carried + {running_sum} - {value_expr} AS before"
    )


def _split_nodes(
    points: DataFrame, widths: dict[str, float | None], total_size: int, n_shards: int
) -> DataFrame:
    """Build the next level of the k-d tree. Each node is identified by its first `shard` and spans `n_leaves` leaves.

    Split targets are relative to the whole corpus rather than the node, so errors do not accumulate across levels.
    """
    relative_widths = (
        f"struct((max({axis}) - min({axis})) / {width or 1}D, '{axis}')"
        for axis, width in widths.items()
    )
    nodes = points.groupBy("shard").agg(
        expr(f"array_max(array({', '.join(relative_widths)})).col2 AS widest")
    )
    position_expr = f"CASE widest {' '.join(f'WHEN {axis!r} THEN {axis}' for axis in widths)} END AS position"
    with working_space() as store_result:
        with_position = points.join(
            broadcast_if_small(nodes, n_shards), "shard"
        ).selectExpr("*", position_expr)
        n_left = "int((n_leaves + 1) DIV 2)"
        in_right_child = f"n_leaves > 1 AND before + weight / 2 >= (shard + {n_left}) * {total_size / n_shards}D"
        children = _with_prefix_sum(
            with_position, ["shard", "position", *_POINT_KEY], "weight"
        ).selectExpr(
            *_POINT_KEY,
            *widths,
            "weight",
            f"if({in_right_child}, shard + {n_left}, shard) AS shard",
            f"if({in_right_child}, n_leaves - {n_left}, {n_left}) AS n_leaves",
        )
        return store_result(children, "shard-points")
