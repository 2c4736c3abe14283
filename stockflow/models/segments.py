"""Segment items by receipt frequency and quantity."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockflow.operators.filters import filter_not_null
from stockflow.storage import materialize


def item_activity(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Compute `postings`, `active_days` and `mean_qty` for each item with at least `min_postings` postings."""
    activity = (
        filter_not_null(postings, "item_code", "posted_at")
        .filter("qty > 0")
        .groupBy("item_code")
        .agg(
            expr("count(*) AS postings"),
            expr("count(DISTINCT date(posted_at)) AS active_days"),
            expr("double(sum(qty)) / count(*) AS mean_qty"),
        )
    )
    return activity.filter(f"postings >= {min_postings}")


def assign_item_segments(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add `segment` using k-means on the three activity metrics, log-transformed and standardised."""
    items = materialize(activity, "item-activity")
    if items.drop("item_code").distinct().count() < 2:
        return items.withColumn("segment", lit(0))
    log_features = items.withColumn(
        "logs",
        array_to_vector(expr("array(ln(postings), ln(active_days), ln(mean_qty))")),
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[
            scaler,
            KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment"),
        ]
    ).fit(log_features)
    return model.transform(log_features).select(*items.columns, "segment")
