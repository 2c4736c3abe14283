"""Tests for the ML models: holdout accuracy, data leakage and insufficient training data."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from stockflow.models import (
    batch_returns,
    control_limits,
    cost_class,
    forecast,
    lead_time,
    queries,
    segments,
)
from stockflow.reports import queries as reports
from stockflow.reports.yield_drops import yield_drop_causes
from tests.comparison import connect
from tests.tables import frame, make_single_batch_tables

YIELD_SCHEMA = """date string, company_id string, production_line string, team_code string, material_code string,
                  allow_val_range1 string, quantity decimal(28,4), c_lot_quantity decimal(28,4)"""


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_cost_class_accuracy_exceeds_threshold(spark, large_dir):
    predictions = to_pandas(queries.predict_cost_class(spark, large_dir))
    labeled = predictions.dropna(subset="known_class")
    assert predictions.item_id.is_unique and predictions.confidence.between(0, 1).all()
    assert set(predictions.predicted_class) <= set(labeled.known_class)
    assert (labeled.predicted_class == labeled.known_class).mean() > 0.8


def test_cost_class_predictions_have_no_label_leakage(warehouse_of):
    tables = make_single_batch_tables()
    material = tables["materials"][0]
    cost = tables["item_props"][0]
    tables["rates"].append({"cost_class": "L"})
    tables["materials"] += [
        material,
        material | {"item_id": "N"},
        {"item_id": "bare"},
        {"item_id": None},
    ]
    tables["item_props"] += [
        cost,
        cost | {"prop_value": "unrated"},
        cost | {"item_id": "N", "prop_value": "L"},
    ]
    tables["item_props"] += [
        cost | {"item_id": "bare", "prop_value": value} for value in "KL"
    ]
    items_df = cost_class.extract_item_terms(warehouse_of(tables))

    first, second, unlabeled = sorted(
        cost_class.predict_classes(items_df, folds=2).collect()
    )
    assert (first[:3], second[:3]) == (("M", "K", "L"), ("N", "L", "K"))
    assert unlabeled.known_class is None and unlabeled.predicted_class in "KL"
    only_labeled, unlabeled = sorted(
        cost_class.predict_classes(items_df.where("item_id != 'N'"), folds=2).collect()
    )
    assert (
        only_labeled.predicted_class,
        only_labeled.confidence,
        unlabeled.predicted_class,
    ) == (None, 0, "K")


def test_return_probabilities_exceed_auc_threshold_and_are_calibrated(spark, large_dir):
    predictions = to_pandas(queries.predict_batch_returns(spark, large_dir))
    num_positive = predictions.was_returned.sum()
    num_negative = (~predictions.was_returned).sum()
    auc = (
        predictions.probability.rank()[predictions.was_returned].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc > 0.62
    assert predictions.probability.mean() == pytest.approx(
        predictions.was_returned.mean(), abs=0.03
    )
    assert set(predictions.first_receipt_at.dt.month) == {4, 5}


def test_return_features_exclude_label_window(warehouse_of):
    tables = make_single_batch_tables()
    next_day = "2026-01-07 09:00"
    tables["receipt_postings"][1]["posted_at"] = next_day
    tables["picks"][1]["picked_at"] = next_day
    df = batch_returns.build_return_dataset(warehouse_of(tables))
    (row,) = df.collect()
    assert (row.has_reject, row.was_returned) == (0, True)

    start = date(2026, 1, 1)
    assert (
        batch_returns.predict_return_probabilities(df, start, start, date(2026, 2, 1))
        .first()
        .probability
        == 0.5
    )


def test_lead_time_model_beats_median_baseline(spark, sample_dir):
    predictions = to_pandas(queries.predict_lead_time(spark, sample_dir))
    hours = predictions.actual_hours
    assert predictions.batch.is_unique and (predictions.predicted_hours >= 0).all()
    assert (hours - predictions.predicted_hours).abs().mean() < 0.9 * (
        hours - hours.median()
    ).abs().mean()


@pytest.mark.parametrize(("history", "expected"), [([], 0), ([7, 7], 7), ([3, 15], 7)])
def test_lead_time_model_handles_insufficient_history(spark, history, expected):
    schema = """batch string, order_type string, prod_line_id string, plan_start timestamp_ntz,
                arrived_at timestamp_ntz, actual_hours double"""
    rows = [("old", None, None, "2026-01-01", "2026-01-02", hours) for hours in history]
    df = frame(
        spark, schema, [*rows, ("new", "t", "L", "2026-05-01", "2026-05-09", 192)]
    )
    (prediction,) = lead_time.predict_lead_time_hours(df, date(2026, 5, 1)).collect()
    assert prediction.predicted_hours == pytest.approx(expected)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    baseline_sql = """SELECT site, isodow(posted_at) - 1, count(DISTINCT posting_id) FROM receipt_postings
                   WHERE posted_at::DATE BETWEEN '2026-05-25' AND '2026-05-31' GROUP BY ALL"""
    baseline = {
        (site, weekday): count
        for site, weekday, count in connect(sample_dir).sql(baseline_sql).fetchall()
    }
    predictions = queries.forecast_site_receipts(spark, sample_dir).collect()
    squared_error = sum(
        (row.actual_postings - row.forecast_postings) ** 2 for row in predictions
    )
    assert squared_error < 0.8 * sum(
        (row.actual_postings - baseline.get((row.site, row.day.weekday()), 0)) ** 2
        for row in predictions
    )


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    start = datetime(2026, 6, 1)
    mondays = [("A", start - timedelta(weeks=weeks)) for weeks in (1, 2, 3)] * 6
    rows = (
        mondays
        + [("A", start + timedelta(1))] * 50
        + [("new", start), (None, start), ("A", None)]
    )
    df = forecast.forecast_daily_postings(
        frame(spark, "site string, posted_at timestamp_ntz", rows), start.date(), days=3
    )
    assert [row[2:] for row in sorted(df.collect())] == [
        (0, pytest.approx(6)),
        (50, 0),
        (0, 0),
    ]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    items = to_pandas(queries.cluster_items(spark, sample_dir))
    log_features = np.log(items[["postings", "active_days", "mean_qty"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(items.segment).transform(
        "mean"
    )
    assert set(items.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.35 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("codes", ["", "a", "abc"])
def test_segmentation_handles_empty_input_and_identical_items(spark, codes):
    rows = [(code, "2026-01-01", 1) for code in codes] * 5 + [
        ("rare", "2026-01-01", 1)
    ] * 4
    activity_df = segments.item_activity(
        frame(
            spark, "item_code string, posted_at timestamp_ntz, qty decimal(18,4)", rows
        )
    )
    assert [
        row.segment for row in segments.assign_item_segments(activity_df).collect()
    ] == [0] * len(codes)


def test_control_limits_remove_outliers_iteratively_without_losing_precision(spark):
    close_values = ["1000000000.0001", "1000000000.0003"] * 15
    rows = [("steps", qty) for qty in [5] * 30 + [50, 5000, 500_000, 0, None]] + [
        ("close", qty) for qty in close_values
    ]
    limits_df = control_limits.compute_control_limits(
        frame(spark, "item_code string, qty decimal(18,4)", rows + [("few", 1)] * 19)
    )
    close_row, steps_row = sorted(limits_df.collect())
    assert tuple(steps_row) == ("steps", 33, 30, 3, 5, 0, 5, 5)
    assert (close_row.kept_postings, close_row.stddev_qty) == (
        30,
        pytest.approx(0.0001 * (30 / 29) ** 0.5, rel=1e-9),
    )


def test_injected_yield_drop_is_reported_once_with_fewest_dimensions(spark):
    rng, rows = random.Random(1), []
    for month, line, team, item, _ in product(
        (1, 2, 3), "KLM", ["T1", "T2", None], "wxyz", range(12)
    ):
        good_qty = (
            40 if (month, line, team) == (2, "L", "T2") else 94 + rng.randrange(3)
        )
        rows.append((f"2026-0{month}-15", "S", line, team, item, "P", 100, good_qty))
    rows.append(("2026-02-15", "S", "K", "T1", "w", "P", 0, -5))
    # This item's yield drops to zero, but its volume is far too small to explain the monthly drop.
    for month, good_qty in [(1, 0.01), (2, 0), (3, 0.01)]:
        rows += [
            (f"2026-0{month}-15", "S", "K", "T1", "tiny", "P", 0.01, good_qty)
        ] * 200

    main_cause, minor_cause = sorted(
        yield_drop_causes(frame(spark, YIELD_SCHEMA, rows)).collect()
    )
    assert (minor_cause.cause_rank, minor_cause.segment, minor_cause.material_code) == (
        2,
        "material_code",
        "tiny",
    )
    assert main_cause[:6] == (
        "2026-02",
        1,
        "production_line,team_code",
        None,
        "L",
        "T2",
    )
    assert (main_cause.current_yield, main_cause.explained_share) == (
        0.4,
        pytest.approx(1, abs=0.05),
    )


def test_detects_yield_drops_in_return_only_and_five_dimension_segments(spark):
    rows = [
        (
            f"2026-0{month}-15",
            *dimensions,
            100,
            0 if month == 4 and set(dimensions) == {"a"} else 80,
        )
        for month, *dimensions, _ in product((1, 2, 3, 4), *["ab"] * 5, range(20))
    ]
    rows += [("2026-02-15", "a", "a", "a", "recalled", "a", -100, -100)] * 60

    returned, failed = sorted(
        yield_drop_causes(frame(spark, YIELD_SCHEMA, rows)).collect()
    )
    assert (returned.month, returned.segment, returned.material_code) == (
        "2026-02",
        "material_code",
        "recalled",
    )
    assert (returned.quantity, returned.current_yield, returned.explained_share) == (
        -6000,
        None,
        pytest.approx(1),
    )
    assert (failed.month, failed.segment.count(","), failed.lost_quantity) == (
        "2026-04",
        4,
        1600,
    )


def test_ignores_yield_drop_from_baseline_inflated_by_returns(spark):
    rows = [
        (f"2026-0{month}-15", "S", "L", "T", item, "P", 100, 90)
        for month in (1, 2)
        for item in "xy"
    ] * 50
    rows += [
        ("2026-01-15", "S", "L", "T", "rare", "P", qty, good_qty)
        for qty, good_qty in [(100, 90), (-99, 0)]
    ]
    rows += [("2026-02-15", "S", "L", "T", "rare", "P", 100, 90)] * 20
    assert yield_drop_causes(frame(spark, YIELD_SCHEMA, rows), min_score=0.1).isEmpty()


def test_explains_only_months_where_reported_yield_dropped(spark, large_dir):
    summary_df = reports.product_inbound(spark, large_dir)
    summary_df = summary_df.selectExpr(
        "left(date, 7) AS month", "quantity", "c_lot_quantity"
    )
    yields = {
        month: float(good_qty / qty)
        for month, qty, good_qty in summary_df.groupBy("month").sum().collect()
    }
    causes = reports.explain_yield_drops(spark, large_dir).collect()

    assert causes and "2026-06" not in {cause.month for cause in causes}
    for cause in causes:
        assert cause.month_yield == pytest.approx(yields[cause.month])
        assert cause.month_yield < cause.previous_month_yield


@pytest.mark.parametrize(
    "query", [queries.predict_batch_returns, queries.forecast_site_receipts]
)
def test_predictions_on_messy_data_are_finite_and_non_negative(spark, messy_dir, query):
    predictions = to_pandas(query(spark, messy_dir)).iloc[:, -1]
    assert (
        len(predictions) > 0
        and np.isfinite(predictions).all()
        and (predictions >= 0).all()
    )


def test_lead_time_dataset_uses_earliest_plan_of_any_order_type(warehouse_of):
    tables = make_single_batch_tables()
    tables["batches"] += [
        {"batch": "B", "order_type": "rework", "plan_start": "2026-01-04 08:30"},
        {"batch": "B"},
    ]
    assert [
        row.actual_hours
        for row in lead_time.build_lead_time_dataset(warehouse_of(tables)).collect()
    ] == [48.5]
