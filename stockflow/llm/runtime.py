"""Helpers for running Python functions on Arrow batches and materializing intermediate results to shared storage."""

import contextvars
import functools
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.session import default_settings
from stockflow.storage import materialize, scratch_path, scratch_scope

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose)


@contextmanager
def working_space() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit. Yields a variant of `store` for results that must outlive it."""
    outer_context = contextvars.copy_context()
    with scratch_scope():
        yield functools.partial(outer_context.run, store)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("stockflow", resources.files("stockflow"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, scratch_path(spark, "package") + ".zip"
    )
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )
    _shipped_contexts.add(spark.sparkContext)


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder for tasks to write to. Raises FileExistsError if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{folder} already exists")
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def task_file(
    folder_uri: str, part: int, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a new part file's name and output stream. Names are unique per task attempt, so retries never collide."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    file_name = f"part-{part:06d}-{uuid.uuid4().hex}{suffix}"
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None
    ) as stream:
        yield file_name, stream


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest with one row per partition, adding the `uri` of each `file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(hadoop_path).toUri().toASCIIString() + "/"
    manifest = spark.read.parquet(f"{folder}/manifest")
    with_uri = spark.sql(
        "SELECT *, concat(:prefix, file) AS uri FROM {files}",
        {"prefix": prefix},
        files=manifest,
    )
    return with_uri.coalesce(1).repartition(max(manifest.count(), 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as an input stream, inferring compression from its extension."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_stream(path)


def slices(
    batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about `limit` bytes or list elements of `column`."""
    values = batch[column]
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // limit, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields lists of column arrays matching the DDL `schema`."""
    ship_package(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size_column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of bounded size, so its memory usage does not depend on Spark's batch size."""
    return map_partitions(
        rows,
        lambda batches: (
            func(part)
            for batch in batches
            for part in slices(batch, size_column, limit)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. Groups are loaded fully into memory, so the caller must bound their size."""
    ship_package(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )
