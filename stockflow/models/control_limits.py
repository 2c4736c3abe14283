"""Control limits for each item's posted quantity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockflow.operators.ordered import value_counts
from stockflow.storage import materialize

# The tolerance prevents floating-point error from excluding a value that lies exactly on the limit.
_MAX_DEVIATION_SQL = "3 * stddev_qty + 1e-6"
_CONVERGED_SQL = (
    f"greatest(highest - mean_qty, mean_qty - lowest) <= {_MAX_DEVIATION_SQL}"
)


def _compute_item_stats(counts: DataFrame) -> DataFrame:
    """Compute the count, range, mean and sample standard deviation for each item.

    Quantities are scaled by 10,000 and summed as exact integers, then centred before the cast to
    double. This avoids catastrophic cancellation for large, nearly equal quantities.
    """
    sums = (
        counts.selectExpr("*", "CAST(value * 10000 AS decimal(18,0)) AS x")
        .groupBy("item_code")
        .agg(
            expr("coalesce(max(postings), sum(frequency)) AS postings"),
            expr("sum(frequency) AS n"),
            expr("sum(x * frequency) AS total"),
            expr("sum(x * x * frequency) AS squares"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )
    sum_squared_deviations = (
        "double(squares - (total div n) * (total + total % n)) - pow(total % n, 2) / n"
    )
    return sums.selectExpr(
        "item_code",
        "postings",
        "n AS kept_postings",
        "lowest",
        "highest",
        "double(total) / n / 10000 AS mean_qty",
        f"if(lowest = highest, 0, sqrt(({sum_squared_deviations}) / (n - 1)) / 10000) AS stddev_qty",
    )


def compute_control_limits(postings: DataFrame, min_postings: int = 20) -> DataFrame:
    """Compute three-sigma limits per item, iteratively removing outliers until none remain.

    Iterations run on each item's distinct quantities, and only unconverged items carry over to the next one.
    """
    counts = value_counts(
        postings.filter("item_code IS NOT NULL AND qty > 0"), ["item_code"], "qty"
    )
    counts = materialize(counts, "quantities")
    initial_stats = _compute_item_stats(
        counts.selectExpr("*", "bigint(NULL) AS postings")
    ).filter(f"postings >= {min_postings}")
    iterations = [materialize(initial_stats, "limits")]
    while not (unconverged := iterations[-1].filter(f"NOT {_CONVERGED_SQL}")).isEmpty():
        inliers = (
            counts.drop("postings")
            .join(unconverged, "item_code")
            .filter(f"abs(value - mean_qty) <= {_MAX_DEVIATION_SQL}")
        )
        counts = materialize(
            inliers.select("item_code", "value", "frequency", "postings"), "quantities"
        )
        iterations.append(materialize(_compute_item_stats(counts), "limits"))

    converged = [
        stats.filter(_CONVERGED_SQL).withColumn("rounds", lit(i))
        for i, stats in enumerate(iterations)
    ]
    return reduce(DataFrame.union, converged).selectExpr(
        "item_code",
        "postings",
        "kept_postings",
        "rounds",
        "mean_qty",
        "stddev_qty",
        "greatest(mean_qty - 3 * stddev_qty, 0) AS lower_limit",
        "mean_qty + 3 * stddev_qty AS upper_limit",
    )
