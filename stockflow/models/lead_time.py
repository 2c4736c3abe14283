"""Predict a batch's lead time to first receipt using only its plan."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.times import hours_between, timestamp_ntz_literal
from stockflow.operators.filters import filter_not_null
from stockflow.operators.joins import join_skewed
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import production_receipts
from stockflow.storage import materialize

# All features are categorical. The hour matters because date-only plans appear as midnight.
_FEATURES = {
    "line": "prod_line_id",
    "kind": "order_type",
    "start_hour": "string(hour(plan_start))",
    "start_weekday": "string(weekday(plan_start))",
}


def build_lead_time_dataset(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return each received batch with its earliest plan and the `actual_hours` from plan start to first receipt."""
    valid_orders = warehouse["work_orders"].filter(
        col("valid_flag") == rules.valid_flag
    )
    prod_lines = valid_orders.groupBy("work_order").agg(
        F.expr("min(prod_line_id) AS prod_line_id")
    )
    batches = filter_not_null(warehouse["batches"], "plan_start").filter(
        col("batch") != rules.placeholder_batch
    )
    earliest_plans = (
        join_skewed(batches, prod_lines, ["work_order"], "left")
        .groupBy("batch")
        .agg(F.expr("min(struct(plan_start, order_type, prod_line_id)) AS first"))
        .selectExpr("batch", "first.*")
    )
    first_receipts = (
        production_receipts(warehouse, rules)
        .groupBy("batch")
        .agg(F.expr("min(moved_at) AS arrived_at"))
    )
    dataset = earliest_plans.join(first_receipts, "batch").withColumn(
        "actual_hours", hours_between("plan_start", "arrived_at")
    )
    return dataset.filter("actual_hours >= 0")


def predict_lead_time_hours(dataset: DataFrame, split_date: date) -> DataFrame:
    """Return `predicted_hours` for batches planned from `split_date` on, training on those received before it.

    Ridge regression on log-transformed hours estimates the typical lead time and limits the influence
    of very late batches. With no training data, the prediction defaults to 0 hours (the planned start).
    """
    dataset = materialize(dataset, "cases").selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )
    dataset = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 10
    ).transform(dataset)
    training = dataset.filter(
        col("arrived_at") < timestamp_ntz_literal(split_date)
    ).withColumn("label", log1p("actual_hours"))
    held_out = dataset.filter(col("plan_start") >= timestamp_ntz_literal(split_date))

    training_count, min_label, max_label = training.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        predictions = held_out.withColumn("prediction", lit(min_label or 0.0))
    else:
        predictions = (
            LinearRegression(regParam=20 / training_count, solver="normal")
            .fit(training)
            .transform(held_out)
        )
    return predictions.selectExpr(
        "batch",
        "plan_start",
        "actual_hours",
        "greatest(expm1(prediction), 0) AS predicted_hours",
    )
