"""Tests for table storage: atomic commits and write modes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from stockflow.sinks import writes
from stockflow.sinks.publish import PublishTarget, publish_changed
from stockflow.sinks.table import ConcurrentWriteError, Table
from stockflow.sources.schemas import SchemaError
from stockflow.storage import materialize, scratch_path, scratch_scope
from tests.comparison import assert_same_rows
from tests.tables import frame

SCHEMA = "key string, date string, amount bigint"
ROWS = [
    ("a", "2026-01-31", 1),
    ("b", "2026-02-14", 2),
    ("b", "2026-02-15", 3),
    (None, "2026-03-01", 4),
    ("e", None, 5),
]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, {"month": "substring(date, 1, 7)"}
    )
    writes.append_rows(rows(*ROWS), seeded_table)
    return seeded_table


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_table_file_mtimes(table: Table) -> dict[Path, int]:
    return get_file_mtimes(table.folder.path)


def corrupt_other_partitions(table: Table, partition_dir: str) -> None:
    """Corrupt the Parquet files outside `partition_dir` so that reading any other partition fails the test."""
    for path in Path(table.folder.path).rglob("*.parquet"):
        if partition_dir not in path.parts:
            path.write_bytes(b"deliberately damaged for the test")


def test_new_table_is_empty(spark, tmp_path):
    assert Table(spark, str(tmp_path / "new"), SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "new"))


def test_append_matches_columns_by_name(spark, table):
    commit = writes.append_rows(
        frame(
            spark, "amount bigint, date string, key string", [(9, "2026-01-01", "z")]
        ),
        table,
    )
    assert commit.rows_written() == 1
    assert_same_rows(
        Table.open(spark, table.folder.path).read().collect(),
        [*ROWS, ("z", "2026-01-01", 9)],
    )


def test_rejects_mismatched_schema_or_partitioning(spark, table, rows):
    with pytest.raises(SchemaError, match="column amount is missing"):
        writes.append_rows(rows().drop("amount"), table)
    with pytest.raises(ValueError, match="another table"):
        Table(spark, table.folder.path, SCHEMA).read()


def test_partition_values_support_arbitrary_strings(spark, tmp_path, rows):
    keys = [
        None,
        "",
        " ",
        "a b+c",
        "A B+C",
        "../x=1",
        "*[{%41",
        "厂　",
        "~null",
        "__HIVE_DEFAULT_PARTITION__",
        "007",
    ]
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, {"part": "key"})
    writes.append_rows(rows(*[(key, None, 1) for key in keys]), table)
    assert table.snapshot().partitions == {(key,) for key in keys}
    assert_same_rows(table.read().collect(), [(key, None, 1) for key in keys])


def test_refresh_overwrites_from_cutoff_and_preserves_earlier_and_undated_rows(
    table, rows
):
    new_row = ("n", "2026-04-01", 7)
    for _ in range(2):
        writes.refresh_range(rows(new_row), table, "date", date(2026, 2, 15))
        assert_same_rows(table.read().collect(), [ROWS[0], ROWS[1], ROWS[4], new_row])
    writes.refresh_range(rows(), table, "date", date(2026, 1, 1))
    assert_same_rows(table.read().collect(), [ROWS[4]])


@pytest.mark.parametrize(
    ("day", "opened", "written"), [(15, "month=2026-02", 2), (1, "none", 1)]
)
def test_refresh_reads_at_most_the_cutoff_partition(table, rows, day, opened, written):
    corrupt_other_partitions(table, opened)
    commit = writes.refresh_range(
        rows(("n", "2026-02-20", 7)), table, "date", date(2026, 2, day)
    )
    assert commit.rows_written() == written
    assert table.snapshot().partitions == {("2026-01",), ("2026-02",), (None,)}


@pytest.mark.parametrize("other_levels", [{}, writes.partition_by_month("date")])
def test_single_key_upsert_reads_only_its_bucket(spark, tmp_path, rows, other_levels):
    table = Table(
        spark, str(tmp_path), SCHEMA, other_levels | writes.partition_by_hash("key", 8)
    )
    writes.append_rows(rows(*[(f"k{i}", "2026-01-01", 1) for i in range(50)]), table)
    updates_df = rows(("k7", "2026-01-02", 9))
    (partition,) = table.partitions_of(updates_df)
    unchanged_rows = table.snapshot().read([partition]).filter("key != 'k7'").collect()

    corrupt_other_partitions(table, f"bucket={partition[-1]}")
    writes.upsert_rows(updates_df, table, ["key"])
    assert len(table.snapshot().partitions) == 8
    assert_same_rows(
        table.snapshot().read([partition]).collect(),
        [*unchanged_rows, *updates_df.collect()],
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows(("x", "2026-02-20", 1)).withColumn(
        "amount", raise_error(lit("disk on fire")).cast("bigint")
    )
    with pytest.raises(Exception, match="disk on fire"):
        writes.refresh_range(failing_df, table, "date", date(2026, 1, 1))
    assert_same_rows(table.read().collect(), ROWS)


def test_rejects_commit_from_stale_snapshot(table, rows):
    stale_snapshot = table.snapshot()
    writes.replace_rows(rows(ROWS[0]), table)
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.commit(rows(ROWS[1]))
    assert_same_rows(table.read().collect(), [ROWS[0]])


def test_replaced_files_are_retained_for_existing_readers(table, rows):
    original_df = table.read()
    mtimes_before = get_table_file_mtimes(table)
    writes.replace_rows(rows(ROWS[0]), table)
    assert_same_rows(original_df.collect(), ROWS)
    assert mtimes_before.items() <= get_table_file_mtimes(table).items()


def test_unused_folders_contain_exactly_the_replaced_and_orphaned_files(table, rows):
    writes.refresh_range(rows(), table, "date", date(2026, 2, 15))
    orphaned_file = Path(
        table.folder.path, "data/killed/_temporary/0/month=2026-02/part.parquet"
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.touch()

    unused_files = {
        path
        for folder in table.unused_folders()
        for path in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(uri.removeprefix("file:")) for uri in table.read().inputFiles()
    }
    assert len(unused_files) == 3
    assert (
        unused_files == set(Path(table.folder.path).rglob("*.parquet")) - active_files
    )


def test_upsert_moves_keys_between_partitions_and_skips_unaffected_partitions(
    table, rows
):
    january_files = table.snapshot().read([("2026-01",)]).inputFiles()
    updates = [("b", "2026-05-01", 8), (None, None, 9)]
    writes.upsert_rows(rows(*updates), table, ["key"], {"progress": 3})
    assert_same_rows(table.read().collect(), [ROWS[0], ROWS[4], *updates])
    assert table.snapshot().read([("2026-01",)]).inputFiles() == january_files
    assert table.snapshot().marks == {"progress": 3}


def test_deduplicated_append_inserts_new_rows_once(table, rows):
    new_row = ("n", "2026-01-01", 7)
    for _ in range(2):
        writes.append_deduplicated_rows(rows(ROWS[0], new_row, new_row), table, ["key"])
    assert_same_rows(table.read().collect(), [*ROWS, new_row])


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    writes.append_rows(rows(ROWS[0]), table, {"progress": 1})
    assert writes.compact(table).rows_written() == 2
    assert writes.compact(table).rows_written() == 0
    assert_same_rows(table.read().collect(), [*ROWS, ROWS[0]])
    assert table.snapshot().marks == {"progress": 1}


def test_snapshot_reads_latest_version(table):
    for i in range(12):
        table.snapshot().commit(None, marks={"progress": i})
    assert (table.snapshot().version, table.snapshot().marks) == (13, {"progress": 11})


def test_publish_writes_only_changed_partitions(spark, tmp_path, rows):
    output_dir = tmp_path / "for readers"
    target = PublishTarget(
        spark, str(output_dir), SCHEMA, writes.partition_by_month("date")
    )
    publish_changed(rows(*ROWS), target)
    january_mtimes = get_file_mtimes(output_dir / "month=2026-01")

    updated_rows = [
        ("a", "2026-01-31", 99),
        ROWS[1],
        ROWS[1],
        ("", "2026-03-01", 4),
        ("n", "2026-04-01", 7),
        ROWS[4],
    ]
    assert_same_rows(
        publish_changed(rows(*updated_rows), target, ignoring=["amount"]).collect(),
        [
            ("2026-01", "unchanged", 1, 1, None),
            ("2026-02", "changed", 2, 2, None),
            ("2026-03", "changed", 1, 1, None),
            ("2026-04", "added", 0, 1, None),
            (None, "unchanged", 1, 1, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)).drop("month").collect(),
        [ROWS[0], *updated_rows[1:]],
    )
    assert get_file_mtimes(output_dir / "month=2026-01") == january_mtimes

    mtimes_before = get_file_mtimes(output_dir)
    report_df = publish_changed(rows(*updated_rows[:0:-1]), target, ignoring=["amount"])
    assert get_file_mtimes(output_dir) == mtimes_before
    assert_same_rows(
        report_df.filter("action != 'unchanged'").collect(),
        [("2026-01", "removed", 1, 0, f"file:{output_dir}/month=2026-01")],
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def input_file_exists(rows) -> bool:
        return Path(rows.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        inner_df = materialize(spark.range(1), "inner")
        assert input_file_exists(inner_df)
    assert input_file_exists(outer_df) and not input_file_exists(inner_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert scratch_path(configured_session, "work").startswith(
        "hdfs:///shared/stockflow/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "work")
