"""Table write operations. Each is a single atomic commit that rewrites only the affected partitions."""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.operators.bounded import collect_bounded
from stockflow.operators.filters import delete_from_date
from stockflow.operators.joins import join_null_safe
from stockflow.operators.sieve import anti_join_keys
from stockflow.sinks.table import WriteResult, Partition, Snapshot, Table
from stockflow.storage import materialize

ProgressMarkers = Mapping[str, Any] | None

DEFAULT_BUCKETS = 16


def partition_by_month(date_column: str) -> dict[str, str]:
    """Return a monthly partition spec for a yyyy-MM-dd column, which lets `refresh_range` prune partitions."""
    return {"month": f"substring({date_column}, 1, 7)"}


def partition_by_hash(
    column: str, num_buckets: int = DEFAULT_BUCKETS
) -> dict[str, str]:
    """Return a hash partition spec for a key column, so updates by key read only the matching buckets."""
    return {"bucket": f"string(pmod(xxhash64({column}), {num_buckets}))"}


def append_rows(
    df: DataFrame, table: Table, markers: ProgressMarkers = None
) -> WriteResult:
    """Append rows, matching columns by name."""
    return table.snapshot().commit(df, marks=markers)


def append_deduplicated_rows(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> WriteResult:
    """Append rows idempotently, dropping duplicates no matter how late they arrive.

    Rows with equal keys must be exact duplicates. They then share a partition, so only the partitions
    of the incoming rows are scanned.
    """
    snapshot = table.snapshot()
    existing_df = snapshot.read(table.partitions_of(df) if snapshot.folders else ())
    return snapshot.commit(df.distinct().join(existing_df, list(keys), "left_anti"))


def replace_rows(
    df: DataFrame, table: Table, markers: ProgressMarkers = None
) -> WriteResult:
    """Overwrite the entire table."""
    snapshot = table.snapshot()
    return snapshot.commit(df, snapshot.partitions, markers)


def refresh_range(
    df: DataFrame, table: Table, date_column: str, cutoff: date
) -> WriteResult:
    """Delete all rows dated on or after `cutoff`, even those with no replacement, and append `df`.

    Rows with earlier or null dates are kept. With `partition_by_month`, later months are dropped without being
    read, and the cutoff month is read only if part of it is retained. Any other partitioning requires a scan.
    """
    snapshot = table.snapshot()
    partition_exprs = list(table.partition_by.values())
    cutoff_month = cutoff.isoformat()[:7]
    if (month_expr := partition_by_month(date_column)["month"]) in partition_exprs:
        month_index = partition_exprs.index(month_expr)
        affected = {
            partition
            for partition in snapshot.partitions
            if (partition[month_index] or "") >= cutoff_month
        }
        to_rewrite = {
            partition
            for partition in affected
            if partition[month_index] == cutoff_month and cutoff.day > 1
        }
    else:
        affected = to_rewrite = table.partitions_of(
            snapshot.read().filter(col(date_column) >= cutoff.isoformat())
        )
    retained_df = delete_from_date(snapshot.read(to_rewrite), date_column, cutoff)
    return snapshot.commit(retained_df.unionByName(df), affected)


def upsert_rows(
    df: DataFrame, table: Table, keys: Sequence[str], markers: ProgressMarkers = None
) -> WriteResult:
    """Upsert `df`, replacing all existing rows with matching keys. A key may have multiple rows."""
    return replace_keys(df, table, keys, lambda _, new: new, markers)


def merge_rows(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    markers: ProgressMarkers = None,
) -> WriteResult:
    """Merge `df` (one row per key) into the table. `combine` reduces each key's existing and new rows to one."""
    return replace_keys(
        df, table, keys, lambda old, new: combine(old.unionByName(new)), markers
    )


def delete_keys(keys_df: DataFrame, table: Table) -> WriteResult:
    """Delete rows that match a row of `keys_df` on all of its columns."""
    snapshot = table.snapshot()
    affected = _find_candidate_partitions(snapshot, keys_df)
    if not affected:
        return WriteResult(table)
    return snapshot.commit(anti_join_keys(snapshot.read(affected), keys_df), affected)


def compact(table: Table) -> WriteResult:
    """Compact partitions fragmented by small appends. Rows and progress markers are unchanged."""
    snapshot = table.snapshot()
    fragmented = snapshot.scattered_partitions
    return (
        snapshot.commit(snapshot.read(fragmented), fragmented)
        if fragmented
        else WriteResult(table)
    )


def replace_keys(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
    markers: ProgressMarkers = None,
    changed: DataFrame | None = None,
) -> WriteResult:
    """Replace the existing rows that match a set of keys with `resolve(matching rows, df)`.

    Key values come from `changed`, or from `df` by default. If the table is empty, `df` is written as is.
    """
    snapshot = table.snapshot()
    if not snapshot.folders:
        return snapshot.commit(df, marks=markers)
    df = materialize(df, "changes")
    changed = (df if changed is None else changed).selectExpr(*keys).distinct()
    affected = _find_candidate_partitions(snapshot, changed)
    existing_df = snapshot.read(affected)
    resolved_df = resolve(join_null_safe(existing_df, changed, keys, "left_semi"), df)
    return snapshot.commit(
        join_null_safe(existing_df, changed, keys, "left_anti").unionByName(
            resolved_df
        ),
        affected,
        markers,
    )


def _find_candidate_partitions(
    snapshot: Snapshot, keys_df: DataFrame
) -> set[Partition]:
    """Return the existing partitions that may contain the given keys.

    Partition columns that depend only on the keys are used to prune without reading the table. Rows are
    scanned only if the keys do not fully determine the partition, and then only in the remaining partitions.
    """
    table, candidates = snapshot.table, snapshot.partitions
    non_key_cols = set(table.schema.names) - set(keys_df.columns)
    pruning_exprs = {
        index: expr
        for index, expr in enumerate(table.partition_by.values())
        if non_key_cols.isdisjoint(re.findall(r"\w+", expr))
    }
    if pruning_exprs:
        partition_rows = collect_bounded(
            keys_df.selectExpr(*pruning_exprs.values()).distinct(),
            f"partitions of {table.folder.path}",
        )
        partition_values = set(map(tuple, partition_rows))
        candidates = {
            partition
            for partition in candidates
            if tuple(partition[index] for index in pruning_exprs) in partition_values
        }
    if not candidates or (
        pruning_exprs and len(pruning_exprs) == len(table.partition_by)
    ):
        return candidates
    return table.partitions_of(
        join_null_safe(snapshot.read(candidates), keys_df, keys_df.columns, "left_semi")
    )
