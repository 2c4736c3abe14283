"""Forecast each site's daily posting count."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.operators.filters import filter_not_null
from stockflow.storage import materialize


def forecast_daily_postings(
    postings: DataFrame, start_date: date, days: int = 28, half_life_days: int = 35
) -> DataFrame:
    """Return actual and forecast postings per site and day from `start_date` on, fitted on earlier days.

    The forecast is the site's level times a weekday weight. Weekly seasonality is pooled across sites
    because per-site estimates are too noisy. The level is an exponentially weighted average over the
    site's history, counting days without postings as 0.
    """
    start_sql = f"DATE '{start_date}'"
    end_sql = f"DATE '{start_date + timedelta(days - 1)}'"
    daily_counts = (
        filter_not_null(postings, "site", "posted_at")
        .groupBy("site", expr("date(posted_at) AS day"))
        .count()
    )
    daily_counts = materialize(daily_counts, "daily-counts")

    first_posting_dates = (
        daily_counts.filter(f"day < {start_sql}")
        .groupBy("site")
        .agg(expr("min(day) AS opened"))
    )
    calendar = (
        first_posting_dates.selectExpr(
            "site", f"explode(sequence(opened, {end_sql})) AS day"
        )
        .join(daily_counts, ["site", "day"], "left")
        .selectExpr(
            "site",
            "day",
            "weekday(day) AS weekday",
            "coalesce(count, 0) AS actual_postings",
        )
    )

    weekday_weights = (
        calendar.filter(f"day < {start_sql}")
        .groupBy("weekday")
        .agg(expr("avg(actual_postings) AS weight"))
    )
    weighted = calendar.join(weekday_weights, "weekday", "left").selectExpr(
        "*",
        f"if(day < {start_sql}, pow(0.5, datediff({start_sql}, day) / {half_life_days}), 0) AS recency",
    )
    site_window = "OVER (PARTITION BY site)"
    level_sql = f"try_divide(sum(recency * actual_postings) {site_window}, sum(recency * weight) {site_window})"
    forecast_sql = f"coalesce({level_sql} * coalesce(weight, avg(weight) {site_window}), 0) AS forecast_postings"
    return weighted.selectExpr("site", "day", "actual_postings", forecast_sql).filter(
        f"day >= {start_sql}"
    )
