"""Query entry points that run the sketch-based estimates against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.sinks.writes import append_rows
from stockflow.sketches import estimates
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import scratch_path


def approx_distinct_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batches per site and month, with rollup totals merged from the stored sketches."""
    warehouse = Warehouse.open(spark, data_dir)
    table = estimates.batch_sketch_table(spark, scratch_path(spark, "batch-sketches"))
    append_rows(
        estimates.batch_sketches(
            warehouse["receipt_lines"], warehouse["receipt_headers"]
        ),
        table,
    )
    return estimates.distinct_batch_estimates(table.read())


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 scan-to-database delay per site and month."""
    return estimates.load_delay_quantiles(
        Warehouse.open(spark, data_dir)["receipt_postings"]
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for about 1% or more of their site's postings, with estimated counts."""
    return estimates.frequent_items(Warehouse.open(spark, data_dir)["receipt_postings"])


def approx_item_mix_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item overlap between each pair of months to show how quickly the product mix changes."""
    return estimates.monthly_item_overlap(
        Warehouse.open(spark, data_dir)["receipt_postings"]
    )
