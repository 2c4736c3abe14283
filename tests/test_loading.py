"""Tests for schema validation, shards, text dumps and archiving."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockflow import Warehouse
from stockflow.jobs import archive, load
from stockflow.plans.summary import inbound_summary
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_rows
from stockflow.sources.dump import read_dump, write_dump
from stockflow.sources.schemas import SchemaError
from tests.comparison import assert_same_rows
from tests.tables import frame, make_single_batch_tables, write_tables

# Synthetic values that text formats tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    r"\N",
    r"\\N",
    r"\n",
    r"\s",
    "\\",
    "\\\n",
    '"',
    '""',
    '\\"',
    "a,b",
    " x ",
    "\t",
    "\r",
    "\r\n",
]
EDGE_CASE_STRINGS += [
    "\0",
    "007",
    "#",
    "\ufeff",
    "\uffff",
    "\x1a",
    "\x85\u2028",
    "费用😀",
    "first",
    '长,"\n' * 50_000,
]


def test_load_reports_invalid_columns_before_writing(spark, tmp_path):
    source_dir = write_tables(tmp_path / "in", make_single_batch_tables())
    pq.write_table(pa.table({"lot": [1], "site": ["S"]}), f"{source_dir}/lots.parquet")
    with pytest.raises(
        SchemaError,
        match="lots: column lot is bigint, not string; column zone_code is missing",
    ):
        load.load_documents(Warehouse.open(spark, source_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_query_raises_on_missing_column(spark, tmp_path):
    source_dir = write_tables(tmp_path, make_single_batch_tables())
    inbound_summary(Warehouse.open(spark, source_dir))
    postings_path = f"{source_dir}/receipt_postings.parquet"
    pq.write_table(
        pq.read_table(postings_path).drop_columns("zone_code"), postings_path
    )
    with pytest.raises(
        SchemaError, match="receipt_postings: column zone_code is missing"
    ):
        inbound_summary(Warehouse.open(spark, source_dir))


def test_load_quarantines_invalid_rows_unchanged(spark, warehouse_of, tmp_path):
    pick = make_single_batch_tables()["picks"][0]
    overrides = [
        {"qty": -1},
        {"lot": "　"},
        {"lot": "  ", "qty": None},
        {"store": "archive", "qty": None},
        {"qty": None},
    ]
    picks = [
        pick | override | {"pick_id": pick_id}
        for pick_id, override in enumerate(overrides)
    ]
    load.load_documents(warehouse_of({"picks": picks}), str(tmp_path))

    assert_same_rows(
        Warehouse.open(spark, str(tmp_path))["picks"]
        .select("pick_id", "lot")
        .collect(),
        [(0, "LG"), (1, "　")],
    )
    assert_same_rows(
        Table.open(spark, str(tmp_path / "quarantine/documents"))
        .read()
        .select("pick_id", "lot", "outcome")
        .collect(),
        [(2, "  ", "missing_key"), (3, "LG", "wrong_shard"), (4, "LG", "missing_qty")],
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.none() | st.text() | st.text('\\"Nnrs0,\n\r\0 '), min_size=100, max_size=150
    )
)
@example(values=EDGE_CASE_STRINGS)
def test_dump_round_trips_arbitrary_strings(spark, tmp_path_factory, values):
    rows = [*zip(values, values), *zip(values, values[::-1]), ("first", "second")]
    input_df = frame(spark, "first string, second string", rows)
    path = str(tmp_path_factory.mktemp("dump") / "text")
    write_dump(input_df, path)
    assert_same_rows(
        read_dump(spark, path, input_df.schema).collect(),
        [(*row, None) for row in rows],
    )


def test_dump_round_trips_typed_values(spark, tmp_path):
    rows = [
        (2**62, Decimal("-0.0001"), datetime(2026, 3, 8, 2, 30, 0, 1)),
        (None, None, None),
    ]
    input_df = frame(spark, "id bigint, qty decimal(18,4), at timestamp_ntz", rows)
    write_dump(input_df, str(tmp_path / "dump"))
    assert_same_rows(
        read_dump(spark, str(tmp_path / "dump"), input_df.schema).collect(),
        [(*row, None) for row in rows],
    )


def dump_of(dump_dir: Path, *lines: str) -> str:
    dump_dir.mkdir()
    (dump_dir / "part.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(dump_dir)


def test_import_quarantines_malformed_records_and_keeps_valid_ones(spark, tmp_path):
    # Synthetic records; all but the first and last are deliberately malformed.
    lines = [
        "B1,W1,t,2026-01-01",
        "B2,W2",
        'B3,"W3,t,2026-01-01',
        "B4,W4,t,2026-01-01,x",
        "B5,W5,t,soon",
        r'B6,"",t,\N',
    ]
    dump_dir = dump_of(
        tmp_path / "dump", "batch,work_order,order_type,plan_start", *lines
    )
    table = load.import_dump(spark, dump_dir, "batches", str(tmp_path))

    assert_same_rows(
        table.read().collect(),
        [("B1", "W1", "t", datetime(2026, 1, 1)), ("B6", "", "t", None)],
    )
    errors = sorted(
        row.problem
        for row in Table.open(spark, str(tmp_path / "quarantine/batches"))
        .read()
        .collect()
    )
    assert errors[0].startswith("bad plan_start") and "soon" in errors[0]
    assert errors[1:] == [f"bad record: {line}" for line in lines[1:4]]


def test_import_raises_on_header_mismatch(spark, tmp_path):
    dump_dir = dump_of(
        tmp_path / "dump",
        "work_order,batch,order_type,plan_start",
        "W1,B1,t,2026-01-01",
    )
    with pytest.raises(Exception, match="header does not conform"):
        load.import_dump(spark, dump_dir, "batches", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
