"""Publish a new version of a table as plain Parquet, skipping unchanged partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.operators.joins import join_null_safe
from stockflow.sources.schemas import conform
from stockflow.storage import Folder, materialize


@dataclass(frozen=True)
class PublishTarget:
    """A partitioned Parquet directory that any reader can open. `partition_by` works as in `Table`.

    Null and empty strings map to the same directory, so they share a partition. Row values are preserved.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read the published rows, including the partition columns as strings."""
        schema = ", ".join(
            [self.schema, *(f"{name} string" for name in self.partition_by)]
        )
        exists = Folder(self.spark, self.path).has(".")
        return self.spark.read.schema(schema).parquet(*[self.path] * exists)


def _fingerprints(
    df: DataFrame,
    partition_cols: Sequence[str],
    compare_cols: Sequence[str],
    alias: str,
    *extra_cols: str,
) -> DataFrame:
    """Compute an order-independent fingerprint per partition: its row count and 120 bits of summed row digests."""
    values_sql = ", ".join(f"string({column})" for column in compare_cols)
    digests = df.selectExpr(
        *partition_cols,
        *extra_cols,
        f"sha2(to_json(array({values_sql})), 256) AS digest",
    )
    high, low = (
        f"sum(CAST(conv(substring(digest, {start}, 15), 16, 10) AS decimal(19,0)))"
        for start in (1, 16)
    )
    fingerprint = f"struct(count(*) AS size, {high} AS high, {low} AS low) AS {alias}"
    return digests.groupBy(*partition_cols, *extra_cols).agg(F.expr(fingerprint))


def publish_changed(
    df: DataFrame, target: PublishTarget, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Overwrite partitions that differ from `df`, add new ones, and return a report covering every partition.

    Partitions are compared by fingerprint, excluding the `ignoring` columns, so the comparison shuffles
    neither version. If nothing differs, nothing is written. The report has each partition's `action`
    ('added', 'changed', 'removed' or 'unchanged'), `old_rows`, `new_rows` and `stale_folder`.

    This library never deletes a caller-supplied directory. A removed partition's directory is reported in
    `stale_folder` on every run, and its rows stay visible to readers until the dataset's owner deletes it.
    """
    schema = StructType.fromDDL(target.schema)
    partition_cols = list(target.partition_by)
    compare_cols = [column for column in schema.names if column not in ignoring]
    partition_exprs = [
        f"nullif({expr}, '') AS {name}" for name, expr in target.partition_by.items()
    ]
    df = materialize(
        conform(df, schema, target.path).selectExpr("*", *partition_exprs), "version"
    )
    folder_sql = "url_decode(replace(regexp_replace(_metadata.file_path, '/[^/]*$', ''), '+', '%2B')) AS _folder"
    old_fingerprints = _fingerprints(
        target.read().selectExpr("*", folder_sql),
        partition_cols,
        compare_cols,
        "old",
        "_folder",
    )
    report = join_null_safe(
        old_fingerprints,
        _fingerprints(df, partition_cols, compare_cols, "new"),
        partition_cols,
        "full",
    ).selectExpr(
        *partition_cols,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'unchanged' ELSE 'changed' END AS action""",
        "coalesce(old.size, 0) AS old_rows",
        "coalesce(new.size, 0) AS new_rows",
        "if(new IS NULL, _folder, NULL) AS stale_folder",
    )
    report = materialize(report, "publication")

    changed_partitions = report.filter("action IN ('added', 'changed')").select(
        *partition_cols
    )
    if not changed_partitions.isEmpty():
        writer = (
            join_null_safe(df, changed_partitions, partition_cols, "left_semi")
            .hint("rebalance", *partition_cols)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            target.path, "overwrite", partition_cols
        )
    return report
