"""Null-safe, skew and range joins that `DataFrame.join` does not offer directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from stockflow.functions.times import epoch_seconds


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    Adaptive query execution splits skewed partitions only if the join has its own shuffle on both
    sides. A table just aggregated by the join key needs no further shuffle, so all rows for a hot key
    would go to one task. Adding the key's hash to the join keys forces both shuffles. A small
    `lookup` is still broadcast.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _route"
    return (
        df.selectExpr("*", key_hash_sql)
        .join(lookup.selectExpr("*", key_hash_sql), ["_route", *keys], how)
        .drop("_route")
    )


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every interval with the same key where `start_col <= time_col < end_col`.

    Each interval is binned with a power-of-two bin size at least as large as its duration, so it spans
    at most two bins. Each point probes one bin per bin size in use. This turns the range join into an
    equi-join that is partitioned by time as well as by key.
    """
    valid_intervals = intervals.filter(f"{start_col} < {end_col}").withColumns(
        {"_from": epoch_seconds(start_col), "_to": epoch_seconds(end_col)}
    )
    valid_intervals = valid_intervals.selectExpr(
        "*", "int(ceil(log2(_to - _from + 1))) AS _grid"
    )
    binned_intervals = valid_intervals.selectExpr(
        "*",
        "explode(sequence(shiftright(_from, _grid), shiftright(_to, _grid))) AS _cell",
    )
    bin_levels = valid_intervals.selectExpr(*keys, "_grid").distinct()
    probes = points.withColumn("_at", epoch_seconds(time_col)).join(
        bin_levels, list(keys)
    )
    probes = probes.selectExpr("*", "shiftright(_at, _grid) AS _cell")
    matches = probes.join(binned_intervals, [*keys, "_grid", "_cell"]).filter(
        f"{start_col} <= {time_col} AND {time_col} < {end_col}"
    )
    return matches.drop("_at", "_from", "_to", "_grid", "_cell")
