"""Tests for the streaming jobs, including restarts between input batches and micro-batch replay."""

from datetime import datetime, timedelta

import pytest

from stockflow.sinks.table import Table
from stockflow.streaming.inbound import InboundTotals
from stockflow.streaming.ingest import PostingIngest
from stockflow.streaming.monitoring import HourlyReceipts, RejectAlerts
from stockflow.streaming.picking import PickMatching
from stockflow.streaming.plan_state import PlanState
from stockflow.streaming.runner import MicroBatch, StreamRunner, read_file_stream
from stockflow.streaming.runs import ProductionRuns
from tests.comparison import assert_same_rows
from tests.tables import make_single_batch_tables, write_rows


def at(hours: float) -> datetime:
    return datetime(2026, 3, 8) + timedelta(hours=hours)


def posting(
    posting_id: int, posted_hour: float, loaded_hour: float, **overrides
) -> dict:
    timestamps = {"posted_at": at(posted_hour), "loaded_at": at(loaded_hour)}
    return (
        make_single_batch_tables()["receipt_postings"][0]
        | {"posting_id": posting_id, "qty": 1}
        | timestamps
        | overrides
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job once per input batch, where each batch has a list of rows per table.

    The checkpoint's commit log is deleted after the first batch to simulate a crash just after
    the job writes its tables. The restarted query then replays that micro-batch.
    """

    def run_job(job, table_names: list[str], *input_batches: list[list[dict]]) -> None:
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        for batch_index, input_batch in enumerate(input_batches):
            for name, rows in zip(table_names, input_batch, strict=True):
                write_rows(
                    tmp_path / "inbox" / name / f"{batch_index}.parquet", name, rows
                )
            streams = [
                read_file_stream(spark, str(tmp_path / "inbox" / name), name)
                for name in table_names
            ]
            job.start(*streams, runner).awaitTermination()
            if batch_index == 0:
                for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
                    commit_file.unlink()

    return run_job


def test_ingest_writes_each_posting_exactly_once(spark, tmp_path, deliver):
    valid = posting(1, 0, 0, item_code="")
    incomplete = posting(2, 0, 0, site=None, qty=None)
    job = PostingIngest(spark, str(tmp_path))
    deliver(
        job,
        ["receipt_postings"],
        [[valid, valid, incomplete, posting(3, 9000, 9000)]],
        [[valid, incomplete, valid | {"store": "archive"}]],
    )
    assert_same_rows(
        job.result().select("store", "posting_id", "outcome").collect(),
        [
            ("live", 1, "accepted"),
            ("archive", 1, "accepted"),
            ("live", 2, "missing_site"),
            ("live", 3, "accepted"),
        ],
    )
    assert job.quarantine.read().count() == 1


def test_inbound_totals_count_duplicate_rows_but_ignore_replays(
    spark, warehouse_of, tmp_path, deliver
):
    tables = make_single_batch_tables()
    (good, rejected), picks = tables["receipt_postings"], tables["picks"]
    job = InboundTotals(spark, str(tmp_path), lambda: warehouse_of(tables))
    deliver(
        job, ["receipt_postings", "picks"], [[rejected], picks], [[good, rejected], []]
    )
    (row,) = job.result().collect()
    assert (row.store, row.quantity, row.hourly_output, row.c_lot_quantity) == (
        "live",
        125,
        62.5,
        90,
    )


def test_running_stream_reads_receipt_lines_added_after_start(
    spark, warehouse_of, tmp_path
):
    tables = make_single_batch_tables()
    table_names = ["receipt_postings", "picks"]
    for name in table_names:
        write_rows(tmp_path / name / "first.parquet", name, tables[name])
    job = InboundTotals(spark, str(tmp_path), lambda: warehouse_of(tables))
    streams = [
        read_file_stream(spark, str(tmp_path / name), name) for name in table_names
    ]
    query = job.start(*streams, StreamRunner(str(tmp_path / "checkpoint"), "1 second"))
    try:
        query.processAllAvailable()
        tables["receipt_lines"].append(tables["receipt_lines"][0] | {"line_id": "new"})
        write_rows(
            tmp_path / "draft.parquet",
            "receipt_postings",
            [posting(3, 0, 0, line_id="new")],
        )
        (tmp_path / "draft.parquet").rename(
            tmp_path / "receipt_postings" / "second.parquet"
        )
        # The first call may return based on a directory listing that started just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().first().quantity == 106


def test_hourly_totals_track_late_postings_separately(spark, tmp_path, deliver):
    future_dated = posting(2, 5000, 1)
    just_in_time = posting(3, 2.5, 26.5)
    late = posting(4, 2.5, 26.501, qty=None)
    job = HourlyReceipts(spark, str(tmp_path))
    deliver(
        job,
        ["receipt_postings"],
        [[future_dated, posting(1, 2, 2), just_in_time, late]],
        [
            [
                late,
                posting(5, 3, 900),
                posting(6, 3, 900, store="archive"),
                posting(7, 3, 900, site=None),
            ]
        ],
    )
    assert_same_rows(
        job.result().collect(),
        [
            ("S", at(2), 2, 2, 1, 0),
            ("S", at(3), 0, 0, 1, 1),
            ("S", at(5000), 1, 1, 0, 0),
        ],
    )
    assert sorted(row.posting_id for row in job.late.read().collect()) == [4, 5]


def test_alert_requires_reject_rate_above_20_percent_and_ten_classified_postings(
    spark, warehouse_of, tmp_path, deliver
):
    zones_df = warehouse_of(make_single_batch_tables())["zones"]
    at_threshold = [
        posting(i, 1, 1, zone_code="BAD" if i < 2 else "GOOD") for i in range(10)
    ]
    later_postings = [
        posting(10, 6, 7, zone_code="BAD"),
        posting(11, 6, 7, zone_code="?"),
        posting(12, 6, 31, zone_code="BAD"),
    ]
    job = RejectAlerts(spark, str(tmp_path), lambda: zones_df.union(zones_df))
    deliver(job, ["receipt_postings"], [at_threshold], [later_postings])
    assert_same_rows(
        job.result().collect(),
        [("S", at(start), 11, 3, 3 / 11) for start in (-12, -6, 0)],
    )


def test_out_of_order_posting_merges_two_runs(spark, tmp_path, deliver):
    job = ProductionRuns(spark, str(tmp_path))
    deliver(
        job,
        ["receipt_postings"],
        [
            [
                posting(0, -50, -50, qty=None),
                posting(1, 21, 21),
                posting(2, 29, 29),
                posting(3, 33.001, 34),
            ]
        ],
        [[posting(4, 25, 35), posting(4, 25, 35), posting(5, 31, 56)]],
    )
    assert_same_rows(
        job.result().drop("site", "item_code").collect(),
        [
            (at(-50), at(-50), 1, None),
            (at(21), at(29), 3, 3),
            (at(33.001), at(33.001), 1, 1),
        ],
    )


def test_lines_and_picks_match_regardless_of_arrival_order(spark, tmp_path, deliver):
    def make_line(line_id: str, created_hour: float) -> dict:
        return {"line_id": line_id, "site": "S", "created_at": at(created_hour)}

    def make_pick(
        pick_id: int, line_id: str, picked_hour: float, loaded_hour: float
    ) -> dict:
        return {
            "pick_id": pick_id,
            "line_id": line_id,
            "site": "S",
            "picked_at": at(picked_hour),
            "loaded_at": at(loaded_hour),
        }

    early_pick = make_pick(1, "second", 1009, 1)
    later_picks = [
        early_pick,
        make_pick(2, "first", 26, 26),
        make_pick(3, "slow", 26.001, 27),
        make_pick(4, "slow", 3, 27.001),
    ]
    job = PickMatching(spark, str(tmp_path))
    deliver(
        job,
        ["dispatch_lines", "picks"],
        [[make_line("first", 2), make_line("slow", 2)], [early_pick]],
        [[make_line("second", 1007)], later_picks],
    )
    assert_same_rows(
        job.result().select("line_id", "pick_id", "wait_seconds").collect(),
        [("first", 2, 86400), ("slow", None, None), ("second", 1, 7200)],
    )


def test_stale_upsert_does_not_restore_deleted_plan(spark, tmp_path, deliver):
    def make_edit(edit_id: int, batch: str | None, op: str, edited_hour: float) -> dict:
        return {
            "edit_id": edit_id,
            "batch": batch,
            "work_order": "W",
            "op": op,
            "order_type": "t",
            "edited_at": at(edited_hour),
        }

    deletion = make_edit(2, "A", "delete", 50)
    job = PlanState(spark, str(tmp_path))
    deliver(
        job,
        ["batch_edits"],
        [[deletion, make_edit(3, "B", "delete", 0), make_edit(9, None, "upsert", 0)]],
        [
            [
                make_edit(1, "A", "upsert", 50),
                deletion,
                make_edit(8, "A", "upsert", 0),
                make_edit(4, "B", "upsert", 99),
            ]
        ],
    )
    assert_same_rows(
        job.result()
        .select("batch", "last_edit_id", "is_deleted", "order_type", "edit_count")
        .collect(),
        [("A", 2, True, None, 3), ("B", 4, False, "t", 2)],
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("kind", ["hourly", "alerts", "runs"])
def test_postings_arriving_months_late_are_counted_once(
    spark, warehouse_of, tmp_path, deliver, kind
):
    zones_df = warehouse_of(make_single_batch_tables())["zones"]
    job, table_attr, count_expr = {
        "hourly": (HourlyReceipts(spark, str(tmp_path)), "hours", "sum(postings)"),
        "alerts": (
            RejectAlerts(spark, str(tmp_path), lambda: zones_df),
            "windows",
            "sum(judged) / 4",
        ),
        "runs": (ProductionRuns(spark, str(tmp_path)), "runs", "sum(postings)"),
    }[kind]
    first = posting(1, 0, 0)
    far_future = posting(2, 9000, 9000)
    delayed = posting(3, 1, 1)
    deliver(
        job,
        ["receipt_postings"],
        [[first, far_future]],
        [[delayed, first, delayed]],
        [[delayed, posting(4, 2, 2)]],
    )

    assert getattr(job, table_attr).read().selectExpr(count_expr).first()[0] == 4
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_table_rejects_micro_batches_from_another_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    df = spark.range(1)
    MicroBatch(df, "first", 0).write_once(
        table, lambda marks: table.snapshot().commit(df, marks=marks)
    )
    with pytest.raises(RuntimeError, match="another stream"):
        MicroBatch(df, "second", 0).write_once(
            table, lambda marks: table.snapshot().commit(df, marks=marks)
        )
