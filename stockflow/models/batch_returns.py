"""Predict whether goods from a batch will be returned, based on its first day in stock."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.times import timestamp_ntz_literal
from stockflow.operators.joins import join_skewed
from stockflow.operators.lookups import flag_rejected_postings
from stockflow.sources.warehouse import Warehouse
from stockflow.stock.movements import production_receipts, production_returns
from stockflow.storage import materialize

_CASE_KEY = ["site", "batch"]
_FEATURES = {
    "reject_share": "coalesce(rejects / (judged + 1), 0)",
    "has_reject": "int(coalesce(rejects, 0) > 0)",
    "log_judged": "log1p(coalesce(judged, 0))",
    "is_planned": "int(has_trial_order IS NOT NULL)",
    "is_trial": "int(has_trial_order IS TRUE)",
}


def build_return_dataset(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per site and batch with features from its first 24 hours and whether a return followed by day 30."""
    receipts = (
        production_receipts(warehouse, rules, "zone_code", "stock_owner")
        .filter(col("batch") != rules.placeholder_batch)
        .selectExpr(*_CASE_KEY, "moved_at", "zone_code", "stock_owner AS owner_code")
        .transform(materialize, "receipts")
    )
    first_receipts = receipts.groupBy(*_CASE_KEY).agg(
        F.expr("min(moved_at) AS first_receipt_at")
    )
    age_expr = "moved_at - first_receipt_at"

    flagged_receipts = flag_rejected_postings(
        receipts, warehouse["zones"], rules.good_flag, rules.reject_flag
    )
    first_day = join_skewed(flagged_receipts, first_receipts, _CASE_KEY).filter(
        f"{age_expr} < INTERVAL 24 HOURS"
    )
    first_day = first_day.groupBy(*_CASE_KEY).agg(
        F.expr("count(*) AS judged"), F.expr("count_if(is_reject) AS rejects")
    )
    returns = join_skewed(
        production_returns(warehouse, rules), first_receipts, _CASE_KEY
    )
    returns = returns.filter(
        f"{age_expr} >= INTERVAL 24 HOURS AND {age_expr} < INTERVAL 30 DAYS"
    )
    planned_batches = (
        warehouse["batches"]
        .groupBy("batch")
        .agg(
            F.max(col("order_type").eqNullSafe(rules.trial_type)).alias(
                "has_trial_order"
            )
        )
    )
    batch_stats = (
        first_receipts.join(first_day, _CASE_KEY, "left")
        .join(
            returns.groupBy(*_CASE_KEY).agg(F.expr("count(*) AS returns")),
            _CASE_KEY,
            "left",
        )
        .join(planned_batches, "batch", "left")
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    return batch_stats.selectExpr(
        *_CASE_KEY,
        "first_receipt_at",
        "returns IS NOT NULL AS was_returned",
        *feature_exprs,
    )


def predict_return_probabilities(
    dataset: DataFrame, train_before: date, predict_from: date, predict_before: date
) -> DataFrame:
    """Predict the return `probability` for batches in a period, using logistic regression trained on earlier batches.

    Leave 30 days between `train_before` and `predict_from` to avoid label leakage: every training label
    must be known by prediction time. With no training data, the probability is 0.5.
    """
    first_receipt_at = col("first_receipt_at")
    dataset = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(materialize(dataset, "cases"))
    train_df = dataset.filter(
        first_receipt_at < timestamp_ntz_literal(train_before)
    ).selectExpr("features", "double(was_returned) AS label")
    scoring_df = dataset.filter(
        (first_receipt_at >= timestamp_ntz_literal(predict_from))
        & (first_receipt_at < timestamp_ntz_literal(predict_before))
    )
    columns = [*_CASE_KEY, "first_receipt_at", "was_returned"]

    n_samples, n_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_positives in (0, n_samples):
        return scoring_df.select(
            *columns, lit((n_positives + 1) / (n_samples + 2)).alias("probability")
        )
    # The regularization corresponds to a fixed prior, so it weakens as the training set grows.
    model = LogisticRegression(regParam=5 / n_samples, tol=1e-4).fit(train_df)
    return model.transform(scoring_df).select(
        *columns, vector_to_array("probability")[1].alias("probability")
    )
