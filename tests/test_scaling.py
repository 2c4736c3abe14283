"""Tests for query plan scalability: predicate pushdown, column pruning and skew handling."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stockflow import Warehouse
from stockflow.models.control_limits import compute_control_limits
from stockflow.operators.graph import nearest_sources
from stockflow.operators.joins import join_skewed
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.spelling import suggest_codes
from stockflow.plans.ledger import counted_ledger
from stockflow.plans.summary import inbound_summary, merged_summary
from stockflow.quality.distortions import return_rule_changes
from stockflow.quality.integrity import unmatched_lookup_keys
from stockflow.quality.postings import stratified_sample
from tests.tables import frame, make_single_batch_tables


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def stored_steps(monkeypatch):
    """Return a function listing the (path, plan) of intermediate results written so far, filtered by name prefix."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        recorded_writes.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda prefix: [
        write for write in recorded_writes if Path(write[0]).name.startswith(prefix)
    ]


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which have key 0."""
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "sha2(string(id), 256) AS text"
    )


def test_summary_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(inbound_summary(Warehouse.open(spark, sample_dir)))
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{label}: (.*)", plan))
        for label in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "GreaterThanOrEqual(plan_start",
        "In(order_type",
        "In(doc_type",
        "EqualTo(item_type,FG)",
    ):
        assert predicate in pushed_filters
    assert not re.search(
        "posting_id|posted_at|loaded_at|created_at|starts_at", read_schema
    )


def test_summary_does_not_force_broadcast_joins(spark, sample_dir, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in plan_of(
        inbound_summary(Warehouse.open(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "repeated",
    [
        ("receipt_postings", "picks", "batches", "site_items", "materials"),
        ("work_orders", "materials", "item_props"),
    ],
)
def test_summary_counts_duplicate_keys_without_join_explosion(warehouse_of, repeated):
    tables, copies = make_single_batch_tables(), 1000
    for name in repeated:
        tables[name] *= copies
    (row,) = inbound_summary(warehouse_of(tables)).collect()
    assert row.quantity == 105 * copies**4


def test_summary_checks_count_duplicate_keys_without_join_explosion(warehouse_of):
    tables, copies = make_single_batch_tables(), 1000
    for name in ("receipt_postings", "picks", "batches", "site_items", "materials"):
        tables[name] *= copies
    warehouse = warehouse_of(tables)

    assert (
        counted_ledger(warehouse).selectExpr("sum(ledger_rows)").first()[0]
        == 4 * copies**4
    )
    assert merged_summary(warehouse).first().quantity == 105 * copies**4
    assert return_rule_changes(warehouse).first().new_quantity == -15 * copies**4


def test_lookup_key_checks_scan_postings_once(warehouse_of, stored_steps):
    unmatched_df = unmatched_lookup_keys(warehouse_of(make_single_batch_tables()))
    ((_, plan),) = stored_steps("key-totals")
    assert plan.count("FileScan") == 1
    assert not [
        path for path in unmatched_df.inputFiles() if "receipt_postings" in path
    ]


def test_graph_search_avoids_edge_shuffle_and_expands_each_hub_once(
    spark, configure, stored_steps
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = spark.range(3).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS hub"
    )
    assert nearest_sources(edges_df, spark.range(1).toDF("node")).count() == 4

    for _, plan in stored_steps("hubs") + stored_steps("level")[1:]:
        lines = plan.splitlines()
        (scan_index,) = (i for i, line in enumerate(lines) if "Bucketed: true" in line)
        assert "Exchange" not in "".join(lines[scan_index - 2 : scan_index])
    assert spark.read.parquet(*(path for path, _ in stored_steps("hubs"))).count() == 3


def test_later_control_limit_iterations_process_only_unconverged_items(
    spark, stored_steps
):
    rows = [(item, 10 + i % 3) for item in ("calm", "wild") for i in range(40)]
    rows += [("wild", 90), ("wild", 9000)]
    compute_control_limits(frame(spark, "item_code string, qty decimal(18,4)", rows))
    assert [
        spark.read.parquet(path).count() for path, _ in stored_steps("quantities")
    ] == [8, 4, 3]


def test_typo_signature_shuffle_excludes_code_columns(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes_df = frame(spark, "site string, item_code string", [("S", "free text " * 50)])
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)",
        plan_of(suggest_codes(codes_df, codes_df, ["site"], "item_code")),
    )
    signature_exchanges = [columns for columns in exchanges if "_slot" in columns]
    assert signature_exchanges and not [
        columns
        for columns in signature_exchanges
        if "item_code" in columns or "_tidy" in columns
    ]


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = join_skewed(skewed, skewed.groupBy("key").count(), ["key"])
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max("text"))
        .collect()
    )
    assert sum(partition.size for partition in partitions) == 60_000
    assert max(partition.size for partition in partitions) < 5_000


def test_skewed_group_is_split_into_bounded_slices(skewed, many_partitions):
    slice_counts_df = (
        OrderedGroups.of(skewed, ["key"], ["id"]).sliced.groupBy("_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 12_000


def test_stratified_sample_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 25, Partial",
        plan_of(stratified_sample(Warehouse.open(spark, sample_dir))),
    )
