"""Estimates built on Spark's sketch aggregates. Only bounded-size sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockflow.functions.times import format_month, seconds_between
from stockflow.operators.documents import join_receipt_headers
from stockflow.operators.filters import filter_not_null
from stockflow.sinks.table import Table

# Keeps the standard error of HLL and theta sketches below 1%. Both ignore empty strings, so inputs are hashed.
_SKETCH_BITS = 14
# Keeps the count error below 0.05% of the site's rows.
_TRACKED_ITEMS = 10_000
# Limits the quantile rank error to 0.02%.
_RANK_ACCURACY = 5_000


def batch_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores `batch_sketches` output. Sketches of new receipt lines can be appended."""
    return Table(
        spark, path, "site string, month string, line_rows bigint, batches binary"
    )


def batch_sketches(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count receipt lines and build a HyperLogLog sketch of their batches, per site and month."""
    receipts = join_receipt_headers(
        filter_not_null(lines, "batch"), filter_not_null(headers, "created_at")
    )
    return receipts.groupBy("site", format_month("created_at").alias("month")).agg(
        expr("count(*) AS line_rows"),
        expr(f"hll_sketch_agg(xxhash64(batch), {_SKETCH_BITS}) AS batches"),
    )


def distinct_batch_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct batches per site and month, per site, per month and overall."""
    agg_exprs = [
        expr("coalesce(sum(line_rows), 0) AS line_rows"),
        expr("hll_sketch_estimate(hll_union_agg(batches)) AS batch_estimate"),
    ]
    subtotals = sketches.groupingSets(
        [["site", "month"], ["site"], ["month"]], "site", "month"
    ).agg(*agg_exprs)
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def load_delay_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 scan-to-database delay in seconds, per site and month."""
    delays = filter_not_null(postings, "site", "posted_at").withColumn(
        "delay", seconds_between("posted_at", "loaded_at")
    )
    quantiles = delays.groupBy("site", format_month("posted_at").alias("month")).agg(
        expr("count(*) AS row_count"),
        expr(
            f"percentile_approx(double(delay), array(0.5, 0.95, 0.99), {_RANK_ACCURACY}) AS found"
        ),
    )
    return quantiles.selectExpr(
        "site",
        "month",
        "row_count",
        "found[0] AS p50_seconds",
        "found[1] AS p95_seconds",
        "found[2] AS p99_seconds",
    )


def frequent_items(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every item with at least `min_share` of its site's postings, and none below half that share.

    The threshold is midway between the two, a margin well above the sketch error for shares of 0.2% or more.
    """
    threshold = 0.75 * min_share
    top_items_by_site = (
        filter_not_null(postings, "site", "item_code")
        .groupBy("site")
        .agg(
            expr("count(*) AS site_rows"),
            expr(
                f"approx_top_k(item_code, {int(2 / min_share)}, {_TRACKED_ITEMS}) AS top"
            ),
        )
    )
    item_counts = top_items_by_site.selectExpr(
        "site", "site_rows", "inline(top) AS (item_code, estimated_rows)"
    )
    return item_counts.filter(f"estimated_rows >= {threshold} * site_rows").select(
        "site", "item_code", "site_rows", "estimated_rows"
    )


def monthly_item_overlap(postings: DataFrame) -> DataFrame:
    """Estimate the item union and intersection sizes for each pair of months, using one theta sketch per month."""
    monthly_sketches = (
        filter_not_null(postings, "item_code", "posted_at")
        .groupBy(format_month("posted_at").alias("month"))
        .agg(expr(f"theta_sketch_agg(xxhash64(item_code), {_SKETCH_BITS}) AS items"))
    )
    # The unpartitioned window runs over one row per calendar month, regardless of the number of postings.
    later_months = "collect_list(month) OVER (ORDER BY month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    month_pairs = (
        monthly_sketches.selectExpr(
            "month AS month_a", "items AS items_a", f"{later_months} AS later"
        )
        .selectExpr("month_a", "items_a", "explode(later) AS month_b")
        .join(monthly_sketches.toDF("month_b", "items_b"), "month_b")
    )
    union_size = f"theta_sketch_estimate(theta_union(items_a, items_b, {_SKETCH_BITS}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(items_a, items_b))"
    return month_pairs.selectExpr(
        "month_a",
        "month_b",
        f"{union_size} AS either_items",
        f"least({intersection_size}, {union_size}) AS shared_items",
    )
