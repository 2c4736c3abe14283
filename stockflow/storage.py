"""Shared storage: small-file I/O on any Hadoop file system, and scratch space that survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_single_machine_root: str | None = None


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def modified_at(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a pattern such as `site=*/month=*`."""
        return [
            self._name(status, pattern)
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last `glob` match, if any, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return self._name(statuses[len(statuses) - 1], pattern) if statuses else None

    @staticmethod
    def _name(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises FileExistsError if it already exists.

        Only one concurrent writer succeeds if renames are atomic and never overwrite, as on HDFS.
        Local disks and S3 lack this guarantee, so a conflict is detected only if the other writer has finished.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} already exists")


def set_local_scratch_dir(path: str) -> None:
    """Name the scratch folder for local-mode sessions that were started without `spark.checkpoint.dir`."""
    global _single_machine_root
    _single_machine_root = path


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return (
        root or _single_machine_root or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_shared_root(spark)}/stockflow/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new directory in shared storage and read them back with `spark`.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy gives
    Spark accurate size statistics for join planning and supports column pruning. The directory is
    deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.mode("errorifexists").parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, purpose: str, bucket_key: str) -> DataFrame:
    """Materialize `rows` bucketed by `bucket_key`, so later joins on that key avoid shuffling them."""
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, purpose)
    table_name = f"stockflow_{uuid.uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # Rebalance to write one file per bucket, while splitting skewed buckets across multiple tasks.
    rebalanced = rows.selectExpr(
        "*", f"pmod(hash({bucket_key}), {num_buckets}) AS _bucket"
    ).hint("rebalance", "_bucket")
    rebalanced.drop("_bucket").write.bucketBy(num_buckets, bucket_key).saveAsTable(
        table_name, "parquet", path=path
    )
    _register_cleanup(spark, path)
    # Spark reads bucketing metadata only from the catalog, but the entry can be dropped once the table is resolved.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _register_cleanup(spark: SparkSession, scratch_dir: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if scope := _scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so it does not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
