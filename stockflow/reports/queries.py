"""Query entry points that run the management reports against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.times import format_day
from stockflow.plans.queries import product_inbound
from stockflow.reports import output, yield_drops
from stockflow.sources.warehouse import Warehouse


def monthly_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly net, weighted and good output, with subtotals by site and production line."""
    return output.monthly_subtotals(product_inbound(spark, data_dir))


def team_output_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's teams by monthly cost-weighted output, with the month-over-month change."""
    return output.ranked_teams(product_inbound(spark, data_dir))


def line_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production line's daily and rolling seven-day yield (good-stock share)."""
    return output.line_yields(product_inbound(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's finished goods by cost-weighted output and assign ABC classes."""
    return output.abc_classes(product_inbound(spark, data_dir))


def explain_yield_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten segments (site, line, team, item, process class) behind each monthly yield drop."""
    return yield_drops.yield_drop_causes(product_inbound(spark, data_dir))


def explain_past_yield_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top segments behind each yield drop in earlier years, using the historical summary."""
    history = Warehouse.open(spark, data_dir)["inbound_history"]
    return yield_drops.yield_drop_causes(
        history.withColumn("date", format_day("plan_begin_date"))
    )
