"""Queries that run the models on a directory of tables. Predictions include the held-out ground truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.models import (
    batch_returns,
    control_limits,
    cost_class,
    forecast,
    lead_time,
    segments,
    team_effects,
)
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import distinct_postings


def quantity_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits for each item's posted quantity, excluding out-of-control postings."""
    return control_limits.compute_control_limits(
        distinct_postings(Warehouse.open(spark, data_dir), "item_code", "qty")
    )


def team_reject_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's effect on the reject rate, controlling for its item mix."""
    return team_effects.fit_team_factors(
        team_effects.reject_counts(Warehouse.open(spark, data_dir))
    )


def predict_cost_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's cost class, to impute missing classes and identify suspect ones."""
    return cost_class.predict_classes(
        cost_class.extract_item_terms(Warehouse.open(spark, data_dir))
    )


def predict_batch_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probabilities for batches first received in April and May 2026, training on those before March."""
    dataset = batch_returns.build_return_dataset(Warehouse.open(spark, data_dir))
    return batch_returns.predict_return_probabilities(
        dataset, date(2026, 3, 1), date(2026, 4, 1), date(2026, 6, 1)
    )


def predict_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hours from planned start to first receipt for batches planned from May 2026 on."""
    return lead_time.predict_lead_time_hours(
        lead_time.build_lead_time_dataset(Warehouse.open(spark, data_dir)),
        date(2026, 5, 1),
    )


def forecast_site_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's daily postings for the four weeks from 1 June 2026, for warehouse staffing."""
    postings = distinct_postings(Warehouse.open(spark, data_dir), "site", "posted_at")
    return forecast.forecast_daily_postings(postings, date(2026, 6, 1))


def cluster_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into five segments by receipt frequency and size, to set handling rules per segment."""
    postings = distinct_postings(
        Warehouse.open(spark, data_dir), "item_code", "posted_at", "qty"
    )
    return segments.assign_item_segments(segments.item_activity(postings))
