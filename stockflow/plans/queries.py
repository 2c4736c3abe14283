"""Query entry points that run the inbound dataflow over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import ARCHIVE, LIVE, REPORT_TIME
from stockflow.plans import ledger, master_data, summary
from stockflow.plans.ledger import LEDGER_COLUMNS
from stockflow.sources.warehouse import Warehouse


def product_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net, cost-weighted and good-stock quantity per site, item, batch, production line and shift."""
    return summary.inbound_summary(
        Warehouse.open(spark, data_dir), run_time=REPORT_TIME
    )


def merged_store_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound totals across both stores, deduplicating movements that appear in both."""
    return summary.merged_summary(Warehouse.open(spark, data_dir))


def signed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's enriched movements from both stores, with receipts positive and returns negative."""
    movements = ledger.movement_ledger(Warehouse.open(spark, data_dir))
    return movements.selectExpr("store", "movement", "movement_id", *LEDGER_COLUMNS)


def live_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live store's finished-goods receipts as enriched positive movements."""
    warehouse = Warehouse.open(spark, data_dir).only_store(LIVE)
    return ledger.receipt_ledger(warehouse).selectExpr("movement_id", *LEDGER_COLUMNS)


def live_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live store's returns to production as enriched negative movements."""
    warehouse = Warehouse.open(spark, data_dir).only_store(LIVE)
    return ledger.return_ledger(warehouse).selectExpr("movement_id", *LEDGER_COLUMNS)


def archive_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished-goods receipts in the online sites' archive shards as enriched positive movements."""
    warehouse = Warehouse.open(spark, data_dir).only_store(ARCHIVE)
    return ledger.receipt_ledger(warehouse).selectExpr("movement_id", *LEDGER_COLUMNS)


def archive_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the returns to production in the online sites' archive shards as enriched negative movements."""
    warehouse = Warehouse.open(spark, data_dir).only_store(ARCHIVE)
    return ledger.return_ledger(warehouse).selectExpr("movement_id", *LEDGER_COLUMNS)


def line_level_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live returns under the legacy rule, with quantity and zone from the dispatch line."""
    warehouse = Warehouse.open(spark, data_dir).only_store(LIVE)
    return ledger.line_return_ledger(warehouse).selectExpr("line_id", *LEDGER_COLUMNS)


def batch_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production and trial batches planned on or after the cutoff, with plan date and production line."""
    return master_data.planned_batches(Warehouse.open(spark, data_dir)).selectExpr(
        "batch AS material_batch",
        "work_order",
        "order_type AS workorder_type",
        "plan_start AS plan_begin_date",
        "prod_line_name AS production_line",
    )


def finished_goods_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished goods with their cost class, process class and cost coefficient."""
    return master_data.finished_goods(Warehouse.open(spark, data_dir)).selectExpr(
        "item_id AS material_id",
        "site",
        "org_id",
        "item_code AS material_code",
        "item_type AS material_type",
        "cost_class AS allow_val_range",
        "process_class AS allow_val_range1",
        "rate",
    )
