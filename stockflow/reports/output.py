"""Reports built on the inbound summary. Each accepts a stored or freshly computed summary DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.functions.measures import QUANTITY_TOTAL, share, sum_quantity_or_zero
from stockflow.operators.filters import filter_not_null
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.totals import inbound_measures, net_quantity, weighted_output

_MONTH = "substring(date, 1, 7) AS month"


def monthly_subtotals(
    summary: DataFrame, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up output by month, site and production line. The result always includes a 'total' row."""
    group_cols = ["month", "company_id", "production_line"]
    sum_exprs = [
        *inbound_measures(),
        sum_quantity_or_zero("trial_quantity").alias("trial_quantity"),
    ]
    trial_quantity = when(col("workorder_type") == rules.trial_type, col("quantity"))
    subtotals = (
        summary.withColumn("trial_quantity", trial_quantity)
        .groupBy(expr(_MONTH), "company_id", "production_line", "material_batch")
        .agg(*sum_exprs)
        .rollup(*group_cols)
        .agg(
            expr(
                "array('line', 'site', 'month', 'total')[bit_count(grouping_id())] AS level"
            ),
            *sum_exprs,
            expr("count(DISTINCT material_batch) AS batch_count"),
        )
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    report = (
        subtotals.unionByName(
            summary.sparkSession.sql("SELECT 'total' AS level"),
            allowMissingColumns=True,
        )
        .groupBy("level", *group_cols)
        .agg(*sum_exprs, expr("coalesce(sum(batch_count), 0) AS batch_count"))
    )
    return report.withColumn("good_share", share("c_lot_quantity", "quantity"))


def ranked_teams(summary: DataFrame) -> DataFrame:
    """Rank each site's teams by monthly cost-weighted output, with the change from the previous calendar month.

    The windows run over one row per team and month, so their size is bounded by the number of teams or months.
    """
    team_totals = (
        filter_not_null(summary, "team_code")
        .groupBy("company_id", expr(_MONTH), "team_code")
        .agg(
            expr("count(DISTINCT team_id) AS shift_count"),
            net_quantity(),
            weighted_output(),
        )
    )
    # Leave one digit of precision free so Spark can subtract without reducing the scale.
    output_sql = "CAST(hourly_output AS decimal(37,10))"
    previous_month_window = """PARTITION BY company_id, team_code ORDER BY year(date(month)) * 12 + month(date(month))
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return team_totals.selectExpr(
        "*",
        "rank() OVER (PARTITION BY company_id, month ORDER BY hourly_output DESC NULLS LAST) AS output_rank",
        f"{output_sql} - max({output_sql}) OVER ({previous_month_window}) AS output_change",
    )


def line_yields(summary: DataFrame) -> DataFrame:
    """Compute each production line's yield (good-stock share) per day and over a rolling seven calendar days."""
    daily_totals = (
        filter_not_null(summary, "production_line")
        .groupBy("company_id", "production_line", expr("date(date) AS day"))
        .agg(
            sum_quantity_or_zero("quantity").alias("quantity"),
            sum_quantity_or_zero("c_lot_quantity").alias("good_quantity"),
        )
    )
    week_window = "OVER (PARTITION BY company_id, production_line ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return daily_totals.withColumns(
        {
            "day_yield": share("good_quantity", "quantity"),
            "week_quantity": expr(
                f"CAST(sum(quantity) {week_window} AS {QUANTITY_TOTAL})"
            ),
            "week_yield": share(
                f"sum(good_quantity) {week_window}", f"sum(quantity) {week_window}"
            ),
        }
    )


def abc_classes(
    summary: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each site's items by cost-weighted output and classify them by the cumulative share of preceding items."""
    item_totals = (
        summary.groupBy("company_id", "material_code")
        .agg(weighted_output())
        .filter("hourly_output > 0")
    )
    ranked = OrderedGroups.of(
        item_totals.selectExpr("*", "-hourly_output AS descending"),
        ["company_id"],
        ["descending", "material_code"],
    ).with_sums(items="1", output="hourly_output")

    def preceding_share_below(percent: int) -> str:
        return f"CAST(output_before AS decimal(34,10)) * 100 < CAST(output_total AS decimal(34,10)) * {percent}"

    return ranked.rows.selectExpr(
        *item_totals.columns,
        "items_before + 1 AS item_rank",
        "double(CAST(output_before AS decimal(37,10)) + CAST(hourly_output AS decimal(37,10))) / double(output_total)"
        " AS cumulative_share",
        f"""CASE WHEN {preceding_share_below(a_percent)} THEN 'A'
                 WHEN {preceding_share_below(b_percent)} THEN 'B' ELSE 'C' END AS abc_class""",
    )
