"""Diff and merge snapshots of a keyed table. Keys are unique, and comparisons are null-safe."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.operators.joins import join_null_safe


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in keys]


def _align_versions(
    versions: Mapping[str, DataFrame], keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each version's values as a struct that is null where the key is absent."""
    struct_dfs = [
        df.selectExpr(*keys, f"struct({', '.join(value_columns)}) AS {name}")
        for name, df in versions.items()
    ]
    return reduce(
        lambda left, right: join_null_safe(left, right, keys, "full"), struct_dfs
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `order_by`, with nulls lowest. `summed` columns hold the key's total instead."""
    value_columns = [*order_by, *_value_columns(df, [*keys, *order_by, *summed])]
    sums = [expr(f"sum({column}) AS {column}") for column in summed]
    latest = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(value_columns)})) AS latest"), *sums
    )
    return latest.selectExpr(
        *(
            f"latest.{column}" if column in value_columns else column
            for column in df.columns
        )
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose `change` is 'added', 'removed' or 'changed', with `old_` and `new_` value columns."""
    value_columns = _value_columns(old, keys)
    changed = _align_versions({"_old": old, "_new": new}, keys, value_columns).filter(
        "NOT _old <=> _new"
    )
    return changed.selectExpr(
        *keys,
        "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"_{side}.{column} AS {side}_{column}"
            for column in value_columns
            for side in ("old", "new")
        ),
    )


def merge_snapshots(
    base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Three-way merge two edited copies of `base`, returning one row per key found in any input.

    `outcome` records which side changed the key: 'unchanged', 'ours', 'theirs', 'both' (identical changes)
    or 'conflict' (resolved to `ours`). `is_present` indicates whether the key exists in the merged table.
    """
    value_columns = _value_columns(base, keys)
    versions = _align_versions(
        {"_base": base, "_ours": ours, "_theirs": theirs}, keys, value_columns
    )
    resolved = versions.selectExpr(
        *keys,
        """CASE WHEN _ours <=> _base THEN if(_theirs <=> _base, 'unchanged', 'theirs')
                WHEN _theirs <=> _base THEN 'ours'
                WHEN _theirs <=> _ours THEN 'both'
                ELSE 'conflict' END AS outcome""",
        "if(_ours <=> _base, _theirs, _ours) AS _merged",
    )
    return resolved.selectExpr(
        *keys, "outcome", "_merged IS NOT NULL AS is_present", "_merged.*"
    )
