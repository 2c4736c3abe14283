"""Tests for the shuffle and broadcast volume of expensive jobs. All test data is synthetic."""

from collections.abc import Callable

import pytest

from stockflow import Warehouse
from stockflow.operators import sieve
from stockflow.quality.distortions import collation_changes
from stockflow.reports.yield_drops import yield_drop_causes
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_rows, delete_keys
from stockflow.storage import materialize
from tests.comparison import assert_same_rows
from tests.tables import make_single_batch_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows_moved(spark):
    """Provide a function that runs an action and returns the row count of each shuffle, or of each broadcast."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in as_list(store.executionsList())
        }

    def measure(action: Callable[[], object], broadcast: bool = False) -> list[int]:
        node_name, metric_name = (
            ("BroadcastExchange", "output rows")
            if broadcast
            else ("Exchange", "records written")
        )
        previous_ids, counts = get_execution_ids(), []
        action()
        for execution_id in get_execution_ids() - previous_ids:
            values = store.executionMetrics(execution_id).mkString("\t").split("\t")
            values = dict(value.split(" -> ", 1) for value in values if value)
            nodes = [
                node
                for node in as_list(store.planGraph(execution_id).allNodes())
                if node.name() == node_name
            ]
            metrics = [
                metric
                for node in nodes
                for metric in as_list(node.metrics())
                if metric_name in metric.name()
            ]
            counts += [
                int(values.get(str(metric.accumulatorId()), "0").replace(",", ""))
                for metric in metrics
            ]
        return counts

    return measure


def scale_up_tables(warehouse: Warehouse, copies: int, *table_names: str) -> Warehouse:
    """Return a warehouse with extra copies of the rows in the given tables, each copy with its own ID suffix."""
    tables = {}
    for name in table_names:
        df = warehouse[name]
        id_columns = ("header_id", "line_id", "batch", "work_order", "lot")
        columns = [
            f"concat({column}, id)" if column in id_columns else column
            for column in df.columns
        ]
        tables[name] = materialize(
            df.union(warehouse.spark.range(copies).crossJoin(df).selectExpr(*columns)),
            name,
        )
    return warehouse.with_tables(**tables)


def test_collation_check_does_not_broadcast_highly_compressed_tables(
    spark, warehouse_of, configure, rows_moved
):
    configure({BROADCAST_THRESHOLD_KEY: "1m"})
    warehouse = scale_up_tables(
        warehouse_of(make_single_batch_tables()), 50_000, "batches", "work_orders"
    )
    actual = []
    assert (
        0
        < max(
            rows_moved(
                lambda: actual.extend(collation_changes(warehouse).collect()),
                broadcast=True,
            )
        )
        < 100
    )
    assert actual == [("S", "2026-01", 4, 4, 105, 105, 90, 90)]
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == "1m"


def test_yield_drop_causes_does_not_shuffle_rows_once_per_segment(spark, rows_moved):
    summary_df = spark.range(4000).selectExpr(
        "if(id < 2000, '2026-01-15', '2026-02-15') AS date",
        "'S' AS company_id",
        "string(id % 2) AS production_line",
        "string(NULL) AS team_code",
        "string(id % 2000) AS material_code",
        "'P' AS allow_val_range1",
        "100 AS quantity",
        "if(id >= 2000 AND id % 2 = 1, 60, 90) AS c_lot_quantity",
    )
    rows = []
    assert (
        0
        < sum(rows_moved(lambda: rows.extend(yield_drop_causes(summary_df).collect())))
        < 4 * 4000
    )
    assert [(row.segment, row.production_line, row.lost_quantity) for row in rows] == [
        ("production_line", "1", 30000)
    ]


def test_delete_keys_does_not_shuffle_full_rows(spark, tmp_path, configure):
    def get_shuffle_write_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
        )

    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    table = Table(spark, str(tmp_path), "id bigint, text string")
    append_rows(
        spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS text"), table
    )
    bytes_before = get_shuffle_write_bytes()
    delete_keys(spark.range(100, 20_000), table)
    assert 0 < get_shuffle_write_bytes() - bytes_before < 20_000 * 64
    assert sorted(row.id for row in table.read().collect()) == list(range(100))


@pytest.mark.parametrize("crowded", [False, True])
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(sieve, "_BLOCKS", 1)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key", "id")
    keys_df = df.filter("id % 4 = 0").select("key")
    rows = df.collect()
    assert_same_rows(
        sieve.semi_join_keys(df, keys_df).collect(),
        [row for row in rows if row.key and row.id % 4 == 0],
    )
    assert_same_rows(
        sieve.anti_join_keys(df, keys_df).collect(), [row for row in rows if row.id % 4]
    )
