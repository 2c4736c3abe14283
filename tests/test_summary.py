"""Tests for the summary's business rules, using hand-calculated expected results."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from stockflow import Audit, InboundRules, Warehouse
from stockflow.config import REPORT_TIME
from stockflow.plans.ledger import line_return_ledger
from stockflow.plans.summary import SUMMARY_SCHEMA, inbound_summary, merged_summary
from tests.comparison import assert_same_rows
from tests.messy import generate_messy_tables
from tests.tables import Tables, make_single_batch_tables

RECEIPT_TABLES = ("receipt_headers", "receipt_lines", "receipt_postings")
RETURN_TABLES = ("dispatch_headers", "dispatch_lines", "picks", "lots")
ARCHIVE_OVERRIDES = {"store": "archive", "shard_site": "S"}


def override_columns(*table_names, **values):
    return lambda tables: {
        **tables,
        **{name: [row | values for row in tables[name]] for name in table_names},
    }


def repeat(table_name, **values):
    return lambda tables: {
        **tables,
        table_name: [*tables[table_name], tables[table_name][0] | values],
    }


def keep(table_name, row_count):
    return lambda tables: {**tables, table_name: tables[table_name][:row_count]}


# Each case lists the transforms applied to `make_single_batch_tables()` and the expected
# (quantity, weighted output, good quantity) rows.
NET = (105, 52.5, 90)
RECEIVED = (120, 60, 100)
RETURNED = (-15, -7.5, -10)
DOUBLED = (210, 105, 180)
CASES = {
    "unchanged": ([], [NET]),
    "planned on the cutoff": (
        [override_columns("batches", plan_start="2026-01-01")],
        [NET],
    ),
    "planned just before the cutoff": (
        [override_columns("batches", plan_start="2025-12-31 23:59:59.999999")],
        [],
    ),
    "not planned for any date": ([override_columns("batches", plan_start=None)], []),
    "rework order": ([override_columns("batches", order_type="rework")], []),
    "no organisation": ([keep("orgs", 0)], []),
    "item not listed at the site": ([keep("site_items", 0)], []),
    "item type in lower case": ([override_columns("materials", item_type="fg")], []),
    "site offline": ([keep("sites", 0)], []),
    "site listed twice": ([repeat("sites"), repeat("sites", site=None)], [NET]),
    "no rate": ([keep("rates", 0)], [(105, None, 90)]),
    "unknown zones": ([keep("zones", 0)], [(105, 52.5, 0)]),
    "zones of another organisation": (
        [override_columns("zones", zone_org="elsewhere")],
        [(105, 52.5, 0)],
    ),
    "no picks": ([keep("picks", 0)], [RECEIVED]),
    "reject lot missing": ([keep("lots", 1)], [(110, 55, 90)]),
    "no postings": ([keep("receipt_postings", 0)], [RETURNED]),
    "purchase receipt": (
        [override_columns("receipt_headers", doc_type="BUY_IN")],
        [RETURNED],
    ),
    "no quantities": (
        [override_columns("receipt_postings", "picks", qty=None)],
        [(None, None, 0)],
    ),
    "returned on another shift of the team": (
        [override_columns("dispatch_headers", shift_id="SH2")],
        [RECEIVED, RETURNED],
    ),
    "two unknown shifts": (
        [keep("shifts", 0), override_columns("dispatch_headers", shift_id="SH2")],
        [NET],
    ),
    "return archived": (
        [override_columns(*RETURN_TABLES, **ARCHIVE_OVERRIDES)],
        [RECEIVED, RETURNED],
    ),
    "return archived without its lots": (
        [override_columns(*RETURN_TABLES[:3], **ARCHIVE_OVERRIDES)],
        [RECEIVED],
    ),
    "picks in the wrong shard": (
        [
            override_columns(*RETURN_TABLES, **ARCHIVE_OVERRIDES),
            override_columns("picks", shard_site="T"),
        ],
        [RECEIVED],
    ),
    "cost class repeated": ([repeat("item_props")], [DOUBLED]),
    "second item name": ([repeat("site_items", item_name=None)], [DOUBLED]),
    "second plan row": (
        [repeat("batches", plan_start="2026-01-02", order_type="trial_product")],
        [DOUBLED],
    ),
    "void work order": ([override_columns("work_orders", valid_flag="0")], [NET]),
    "lots of an owner without zones": (
        [override_columns("lots", owner_code="stranger")],
        [(105, 52.5, 100)],
    ),
}
_IDENTIFIER_SUFFIXES = (
    "site",
    "zone_org",
    "_id",
    "owner_code",
    "batch",
    "lot",
    "work_order",
    "cost_class",
    "prop_value",
)


def _prefix_identifiers(case: str, row: dict) -> dict:
    return {
        column: (
            f"{case}/{value}"
            if column.endswith(_IDENTIFIER_SUFFIXES) and isinstance(value, str)
            else value
        )
        for column, value in row.items()
    }


@pytest.fixture(scope="module")
def summaries(warehouse_of):
    """Return summary rows by case. Identifiers are prefixed with the case name so all cases can share one run."""
    combined: Tables = defaultdict(list)
    for case, (transforms, _) in CASES.items():
        tables = make_single_batch_tables()
        for transform in transforms:
            tables = transform(tables)
        for name, rows in tables.items():
            combined[name] += [_prefix_identifiers(case, row) for row in rows]
    rows_by_case = defaultdict(list)
    for row in inbound_summary(warehouse_of(combined)).collect():
        rows_by_case[row.company_id.removesuffix("/S")].append(row)
    return rows_by_case


@pytest.mark.parametrize("case", CASES)
def test_measures(summaries, case):
    actual = [
        (row.quantity, row.hourly_output, row.c_lot_quantity) for row in summaries[case]
    ]
    assert sorted(actual, reverse=True) == CASES[case][1]


def test_non_key_attributes_come_from_first_row_in_sort_order(summaries):
    (replanned,) = summaries["second plan row"]
    assert (replanned.date, replanned.workorder_type) == ("2026-01-02", "trial_product")
    assert summaries["second item name"][0].material_name is None


def test_unmatched_optional_lookups_return_nulls(summaries):
    (row,) = summaries["unchanged"]
    assert (row.team_id, row.team_code, row.production_line) == (
        "unchanged/SH",
        "TC",
        "Line",
    )
    assert summaries["two unknown shifts"][0].team_id is None
    assert summaries["void work order"][0].production_line is None


def test_all_rows_share_run_timestamp(summaries):
    assert len({row.create_date for rows in summaries.values() for row in rows}) == 1


def test_summary_uses_custom_rules_and_audit_values(warehouse_of):
    tables = override_columns(
        "batches", plan_start="2020-02-02", order_type="it's made"
    )(make_single_batch_tables())
    rules = InboundRules(
        cutoff=date(2020, 1, 1), order_types=("it's made",), return_type="none"
    )
    summary_df = inbound_summary(
        warehouse_of(tables), rules, datetime(2020, 3, 8, 2, 30), Audit("ann", "north")
    )

    assert (
        summary_df.schema.simpleString()
        == StructType.fromDDL(SUMMARY_SCHEMA).simpleString()
    )
    (row,) = summary_df.collect()
    assert (row.quantity, row.update_user, row.tenant_id) == (120, "ann", "north")
    assert (row.create_date, row.update_date) == (datetime(2020, 3, 8, 2, 30), None)


def test_rejects_datetime_cutoff():
    with pytest.raises(TypeError):
        InboundRules(cutoff=datetime(2026, 1, 1, 12))


def test_weighted_output_keeps_all_ten_decimal_places(warehouse_of):
    tables = override_columns("receipt_postings", qty="99999999999999.9999")(
        keep("picks", 0)(make_single_batch_tables())
    )
    (row,) = inbound_summary(
        warehouse_of(override_columns("rates", rate="1.000001")(tables))
    ).collect()
    assert row.hourly_output == 2 * Decimal("99999999999999.9999") * Decimal("1.000001")


def test_legacy_return_rule_omits_good_quantity(warehouse_of):
    (row,) = line_return_ledger(warehouse_of(make_single_batch_tables())).collect()
    assert (row.quantity, row.hourly_output, row.c_lot_quantity) == (-15, -7.5, 0)


def test_merged_summary_deduplicates_documents_across_stores(warehouse_of):
    tables = make_single_batch_tables()
    for name in RECEIPT_TABLES:
        tables[name] += [row | ARCHIVE_OVERRIDES | {"qty": 1} for row in tables[name]]
    (row,) = merged_summary(warehouse_of(tables)).collect()
    assert (row.quantity, row.hourly_output, row.c_lot_quantity) == NET


def test_summary_is_invariant_to_row_order_and_split_picks(
    spark, messy_dir, warehouse_of
):
    tables = {name: rows[::-1] for name, rows in generate_messy_tables(seed=1).items()}
    unsplit_picks = [pick for pick in tables["picks"] if pick["qty"] != 10]
    tables["picks"] = unsplit_picks + [
        pick | {"qty": qty}
        for pick in tables["picks"]
        if pick["qty"] == 10
        for qty in (3, 7)
    ]
    assert_same_rows(
        inbound_summary(warehouse_of(tables), run_time=REPORT_TIME).collect(),
        inbound_summary(
            Warehouse.open(spark, messy_dir), run_time=REPORT_TIME
        ).collect(),
    )
