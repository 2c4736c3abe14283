"""Query entry points that run the stock and timing analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.warehouse import Warehouse
from stockflow.stock import fulfilment, movements, returns


def _receipts_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.open(spark, data_dir)
    return movements.production_receipts(warehouse), movements.production_returns(
        warehouse
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated production receipts and returns with their event times."""
    return movements.production_movements(Warehouse.open(spark, data_dir))


def daily_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily received, returned and cumulative net quantity per site and item."""
    return movements.daily_balances(stock_movements(spark, data_dir))


def return_source_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest preceding receipt of its batch and item, and add that receipt's shift."""
    return returns.return_sources(*_receipts_and_returns(spark, data_dir))


def fifo_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returns to their batch's receipts in FIFO order."""
    return returns.cancelled_receipts(*_receipts_and_returns(spark, data_dir))


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates within one, two, four and eight weeks for each monthly cohort of new batches."""
    return returns.cohort_return_rates(*_receipts_and_returns(spark, data_dir))


def plan_to_stock_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, p90 and maximum lead time from planned start to first receipt, per site and month."""
    return fulfilment.lead_time_quantiles(Warehouse.open(spark, data_dir))


def plans_without_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned batches with no receipts or a non-positive net quantity."""
    return fulfilment.unfulfilled_plans(Warehouse.open(spark, data_dir))


def plan_month_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary with the stock accounts by plan month and movement month."""
    return fulfilment.month_bridge(Warehouse.open(spark, data_dir))
