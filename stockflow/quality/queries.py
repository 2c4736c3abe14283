"""Query entry points that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.config import LIVE
from stockflow.plans.ledger import counted_ledger, weighted_ledger
from stockflow.quality import distortions, funnel, integrity, items, postings
from stockflow.sources.warehouse import Warehouse


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lookup keys that inflate quantities in the summary."""
    return integrity.duplicate_lookup_keys(Warehouse.open(spark, data_dir))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched lookup keys, with the row count and quantity dropped or zeroed as a result."""
    return integrity.unmatched_lookup_keys(Warehouse.open(spark, data_dir))


def reconcile_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch lines that are unpicked, short-picked or over-picked."""
    warehouse = Warehouse.open(spark, data_dir)
    return integrity.unbalanced_dispatch_lines(
        warehouse["dispatch_lines"], warehouse["picks"]
    )


def owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings and picks whose stock owner differs from the document line's owner."""
    return integrity.mismatched_owners(Warehouse.open(spark, data_dir))


def store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt lines posted in both stores, which the summary double-counts."""
    return integrity.lines_in_both_stores(
        Warehouse.open(spark, data_dir)["receipt_postings"]
    )


def overloaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 batch codes, such as placeholders, that produce the most rows in the line-to-plan join."""
    return integrity.top_fanout_batches(Warehouse.open(spark, data_dir))


def dropped_postings_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw receipts with the summary, grouped by the first rule that excludes each posting."""
    return funnel.posting_funnel(Warehouse.open(spark, data_dir))


def dropped_picks_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw picks with the summary's returns, grouped by the first rule that excludes each pick."""
    return funnel.pick_funnel(Warehouse.open(spark, data_dir))


def inbound_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how movements that arrived after month-end close changed that month's output."""
    return distortions.restated_months(counted_ledger(Warehouse.open(spark, data_dir)))


def fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and duplicate lookup keys inflate each item's quantity."""
    return distortions.inflated_items(weighted_ledger(Warehouse.open(spark, data_dir)))


def ambiguous_summary_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary rows whose plan date or descriptions were selected from conflicting ledger rows."""
    return distortions.ambiguous_groups(counted_ledger(Warehouse.open(spark, data_dir)))


def unpriced_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished goods excluded from the cost-weighted output because they have no coefficient."""
    warehouse = Warehouse.open(spark, data_dir)
    return distortions.unpriced_items(counted_ledger(warehouse), warehouse["rates"])


def return_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how switching from line-level to pick-level returns changed each item's live totals."""
    return distortions.return_rule_changes(
        Warehouse.open(spark, data_dir).only_store(LIVE)
    )


def collation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals under exact code matching and under matching that ignores case and trailing spaces."""
    return distortions.collation_changes(Warehouse.open(spark, data_dir))


def double_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that repeat a scan of the same goods within ten seconds under a new ID."""
    return postings.duplicate_scans(Warehouse.open(spark, data_dir))


def shift_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings booked to a shift that was not active at scan time, with the proposed active shift."""
    return postings.mismatched_shifts(Warehouse.open(spark, data_dir))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose quantity is an outlier for the item, e.g. due to a misplaced decimal point."""
    return postings.unusual_quantities(Warehouse.open(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delays in days per site, to help size the refresh lookback window."""
    return postings.arrival_delays(Warehouse.open(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 25 postings per site and month for a physical stock audit."""
    return postings.stratified_sample(Warehouse.open(spark, data_dir))


def item_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped item codes, whose postings are otherwise dropped from the summary."""
    warehouse = Warehouse.open(spark, data_dir)
    return items.mistyped_item_codes(
        warehouse["receipt_postings"], warehouse["site_items"]
    )


def item_property_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot item properties to one row per item, listing properties with conflicting values."""
    warehouse = Warehouse.open(spark, data_dir)
    return items.pivot_properties(warehouse["materials"], warehouse["item_props"])
