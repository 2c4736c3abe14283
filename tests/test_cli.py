"""End-to-end CLI tests that chain jobs the way an operator would."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockflow import Warehouse
from stockflow.catalog import get_all_queries
from stockflow.cli import main
from stockflow.sources.dump import write_dump
from stockflow.sources.schemas import SHARED_TABLES
from tests.tables import make_single_batch_tables, write_rows, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding `@` to `tmp_path`, and returns its stdout."""
    tables = make_single_batch_tables()
    tables["receipt_headers"][0]["created_at"] = "2025-12-31"
    tables["batch_edits"] = [
        {
            "edit_id": 7,
            "op": "upsert",
            "batch": "B",
            "work_order": "W",
            "edited_at": "2026-01-01",
        }
    ]
    write_tables(tmp_path / "raw", tables)

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_list_shows_all_queries_with_descriptions(run):
    listing = run("list")
    assert all(
        name in listing and query.__doc__ in listing
        for name, query in get_all_queries().items()
    )


def test_query_prints_or_writes_results(run, tmp_path):
    assert "out_product" in run("query batch_plans --data @/raw")
    run("query batch_plans --data @/raw --output @/plans")
    assert pq.read_table(tmp_path / "plans")["production_line"].to_pylist() == ["Line"]
    with pytest.raises(SystemExit, match="No query is named nonsense"):
        run("query nonsense --data @/raw")


def test_pipeline_runs_end_to_end(spark, run, tmp_path):
    (tmp_path / "config.json").write_text(
        json.dumps({"rules": {"receipt_types": ["WGRK"]}, "audit": {"user": "ann"}})
    )
    run("load --data @/raw --target @/lake")
    for name in SHARED_TABLES:
        write_dump(
            Warehouse.open(spark, str(tmp_path / "raw"))[name], str(tmp_path / name)
        )
        run(f"import-dump {name} --source @/{name} --target @/lake")
    run("shard --data @/lake --target @/shards")
    assert "archive" in run("archive --data @/lake --target @/shards")

    common_args = "--data @/lake --shards @/shards --target @/summary --config @/config.json --run-time 2026-02-01"
    assert "2 rows written" in run(
        f"refresh {common_args} --log @/log --cutoff 2026-01-05"
    )
    assert "0 rows written" in run(f"backfill S {common_args}")
    assert "SUCCESS" in run("show --source @/log")
    assert "added" in run("publish --source @/summary --target @/published")

    run("show --source @/summary --output @/export")
    run(
        "reconcile --data @/lake --shards @/shards --source @/export --output @/differences"
    )
    assert pq.read_table(tmp_path / "differences").num_rows == 0

    rows = pq.read_table(tmp_path / "published").to_pylist()
    assert sorted(row["quantity"] for row in rows) == [-15, 120]
    assert {(row["create_user"], row["create_date"]) for row in rows} == {
        ("ann", datetime(2026, 2, 1))
    }


def test_replaced_directories_are_reported_as_unused(run):
    assert "1 rows written" in run(
        "merge-edits --data @/raw --target @/plan --buckets 1"
    )
    (unused_dir,) = run("unused --source @/plan").splitlines()
    assert [path.parent.name for path in Path(unused_dir).rglob("*.parquet")] == [
        "bucket=0"
    ]


def test_stream_processes_available_files_and_stops(run, tmp_path):
    for file_number, posting in enumerate(
        make_single_batch_tables()["receipt_postings"], start=1
    ):
        write_rows(
            tmp_path / f"inbox/receipt_postings/{file_number}.parquet",
            "receipt_postings",
            [posting],
        )
        assert (
            run("stream ingest --source @/inbox --target @/landed").count("accepted")
            == file_number
        )
    assert "2 rows written" in run("compact --target @/landed/accepted")
