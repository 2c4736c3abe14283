"""Tests for the reconciliation analyses, using hand-computed expected results."""

from stockflow.plans.ledger import weighted_ledger
from stockflow.plans.summary import inbound_summary
from stockflow.quality.distortions import inflated_items
from stockflow.quality.funnel import pick_funnel
from stockflow.quality.switchover import summary_differences
from stockflow.replanning.history import replans_after_receipt
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.fulfilment import month_bridge
from stockflow.stock.movements import production_movements
from tests.comparison import assert_same_rows
from tests.tables import make_single_batch_tables


def test_month_bridge_categorizes_all_differences_between_stock_and_summary(
    warehouse_of,
):
    tables = make_single_batch_tables()
    good_posting, rejected_posting = tables["receipt_postings"]
    tables["receipt_postings"] += [
        rejected_posting,
        good_posting | {"posting_id": 3, "qty": 7, "posted_at": "2026-02-01"},
        good_posting | {"posting_id": 4, "qty": 3, "item_code": "unknown"},
        good_posting | {"posting_id": 5, "qty": 2, "posted_at": None},
    ]
    assert_same_rows(
        month_bridge(warehouse_of(tables)).collect(),
        [
            ("S", "2026-01", "2026-01", 105, 0, 20, 0, 125, 0),
            ("S", "2026-01", "2026-02", 7, 0, 0, 0, 7, 7),
            ("S", "2026-01", None, 0, 0, 0, 2, 2, 0),
            ("S", None, "2026-01", 3, 3, 0, 0, 0, 0),
        ],
    )


def test_month_bridge_totals_match_summary_and_stock_movements(spark, sample_dir):
    def sum_by_site_month(df, *columns: str) -> dict:
        sums = (
            df.selectExpr(*columns)
            .toDF("site", "month", "quantity")
            .groupBy("site", "month")
            .sum()
            .collect()
        )
        return {(site, month): quantity for site, month, quantity in sums if quantity}

    warehouse = Warehouse.open(spark, sample_dir)
    bridge_df = spark.createDataFrame(month_bridge(warehouse).toArrow())
    summary_totals = sum_by_site_month(
        inbound_summary(warehouse), "company_id", "left(date, 7)", "quantity"
    )
    stock_totals = sum_by_site_month(
        production_movements(warehouse), "site", "left(moved_at, 7)", "quantity"
    )

    assert (
        sum_by_site_month(bridge_df, "site", "plan_month", "summary_quantity")
        == summary_totals
    )
    assert (
        sum_by_site_month(bridge_df, "site", "moved_month", "stock_quantity")
        == stock_totals
    )
    reconciled_qty_expr = (
        "stock_quantity - excluded_quantity + repeated_quantity + untimed_quantity"
    )
    assert bridge_df.filter(f"summary_quantity != {reconciled_qty_expr}").isEmpty()


def test_pick_funnel_reports_first_failing_rule(warehouse_of):
    tables = make_single_batch_tables()
    pick = tables["picks"][0]
    line = tables["dispatch_lines"][0]
    tables["dispatch_lines"].append(line | {"line_id": "DX", "batch": "other"})
    overrides = [
        {"site": "T", "lot": "?"},
        {"line_id": "?"},
        {"lot": "?", "line_id": "DX"},
        {"line_id": "DX"},
    ]
    tables["picks"] += [
        pick | override | {"pick_id": 10 + qty, "qty": qty}
        for qty, override in enumerate(overrides, 1)
    ]

    actual = pick_funnel(warehouse_of(tables)).select("reason", "qty").collect()
    assert_same_rows(
        actual,
        [
            ("counted", 15),
            ("offline_site", 1),
            ("no_line", 2),
            ("no_lot", 3),
            ("no_plan", 4),
        ],
    )


def test_replans_include_only_post_receipt_month_changes_to_reported_plans(
    warehouse_of,
):
    tables = make_single_batch_tables()
    plan = tables["batches"][0]
    cases = {
        "moved": ("out_product", "2026-02-03", "2026-01-07"),
        "in time": ("out_product", "2026-02-03", "2026-01-06"),
        "same month": ("out_product", "2026-01-30", "2026-01-07"),
        "never reported": ("rework", "2026-02-03", "2026-01-07"),
    }
    tables["batches"] = [
        plan | {"work_order": name, "order_type": case[0]}
        for name, case in cases.items()
    ]
    tables["batch_edits"] = [
        {
            "edit_id": edit_id,
            "op": "upsert",
            "batch": "B",
            "work_order": name,
            "plan_start": start,
            "edited_at": edited,
        }
        for edit_id, (name, (_, start, edited)) in enumerate(cases.items())
    ]
    (row,) = replans_after_receipt(warehouse_of(tables)).collect()
    assert (row.work_order, row.old_month, row.new_month, row.received) == (
        "moved",
        "2026-01",
        "2026-02",
        120,
    )


def test_duplicate_postings_and_plans_compound_join_fan_out(warehouse_of):
    tables = make_single_batch_tables()
    tables["batches"] *= 3
    tables["receipt_postings"].append(tables["receipt_postings"][1])
    inflated_df = inflated_items(weighted_ledger(warehouse_of(tables)))
    assert_same_rows(inflated_df.collect(), [("S", "X", 4, 4, 15, 6, 375, 105)])


def test_summary_differences_reports_only_count_or_sum_mismatches(spark, warehouse_of):
    new_df = spark.createDataFrame(
        inbound_summary(warehouse_of(make_single_batch_tables())).toArrow()
    )
    legacy_df = new_df.union(new_df).union(new_df.replace("B", None, "material_batch"))
    columns = [
        "material_batch",
        "legacy_rows",
        "new_rows",
        "legacy_quantity",
        "new_quantity",
    ]

    assert summary_differences(new_df.replace("Pump", "Renamed"), new_df).isEmpty()
    assert_same_rows(
        summary_differences(legacy_df, new_df).select(columns).collect(),
        [("B", 2, 1, 210, 105), (None, 1, 0, 105, None)],
    )
