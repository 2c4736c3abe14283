"""One query per inbound pipeline operator, each applied to full tables in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.config import ARCHIVE, DEFAULT_AUDIT, DEFAULT_RULES, LIVE, REPORT_TIME
from stockflow.functions import measures, times
from stockflow.operators import documents, filters, lookups, totals
from stockflow.plans.ledger import preaggregated_ledger
from stockflow.plans.master_data import finished_goods
from stockflow.plans.summary import CARRIED_COLUMNS, SUMMARY_KEYS
from stockflow.sinks import writes
from stockflow.sinks.table import Table
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import scratch_path


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    warehouse = Warehouse.open(spark, data_dir)
    return [warehouse[name] for name in names]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipt postings and validate their schema."""
    return Warehouse.open(spark, data_dir)["receipt_postings"]


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live picks, then non-live picks, to a scratch table and return its contents."""
    (picks,) = _tables(spark, data_dir, "picks")
    table = Table(spark, scratch_path(spark, "picks"), picks.schema)
    writes.append_rows(picks.filter(f"store = '{LIVE}'"), table)
    writes.append_rows(picks.filter(f"store != '{LIVE}'"), table)
    return table.read()


def refresh_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batches, then overwrite dates on or after the cutoff with only production and trial batches."""
    batches = format_day(spark, data_dir)
    table = Table(
        spark,
        scratch_path(spark, "batches"),
        batches.schema,
        writes.partition_by_month("date"),
    )
    writes.append_rows(batches, table)
    eligible_batches = filters.filter_order_types(batches, DEFAULT_RULES.order_types)
    writes.refresh_range(
        filters.filter_plan_date(eligible_batches, DEFAULT_RULES.cutoff),
        table,
        "date",
        DEFAULT_RULES.cutoff,
    )
    return table.read()


def union_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live and archived picks."""
    warehouse = Warehouse.open(spark, data_dir)
    return documents.union_stores(
        warehouse.only_store(LIVE)["picks"], warehouse.only_store(ARCHIVE)["picks"]
    )


def filter_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches of production and trial work orders."""
    return filters.filter_order_types(
        *_tables(spark, data_dir, "batches"), DEFAULT_RULES.order_types
    )


def filter_plan_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches planned on or after the cutoff."""
    return filters.filter_plan_date(
        *_tables(spark, data_dir, "batches"), DEFAULT_RULES.cutoff
    )


def delete_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches a refresh retains: those whose plan date is null or before the cutoff."""
    return filters.delete_from_date(
        format_day(spark, data_dir), "date", DEFAULT_RULES.cutoff
    )


def filter_receipt_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt headers for goods received from production."""
    return filters.filter_receipt_types(
        *_tables(spark, data_dir, "receipt_headers"), DEFAULT_RULES.receipt_types
    )


def filter_return_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch headers for goods returned to production."""
    return filters.filter_return_type(
        *_tables(spark, data_dir, "dispatch_headers"), DEFAULT_RULES.return_type
    )


def filter_finished_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter materials to finished goods."""
    return filters.filter_finished_goods(
        *_tables(spark, data_dir, "materials"), DEFAULT_RULES.item_type
    )


def filter_shard_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that are live, or archived in their own site's shard."""
    return filters.filter_shard_site(*_tables(spark, data_dir, "receipt_postings"))


def keep_online_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter receipt lines to online sites."""
    return documents.filter_online_sites(
        *_tables(spark, data_dir, "receipt_lines", "sites")
    )


def join_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipt lines to every plan row for their batch."""
    return documents.join_batches(*_tables(spark, data_dir, "receipt_lines", "batches"))


def join_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipt lines to their headers to add the document type and timestamp."""
    return documents.join_receipt_headers(
        *_tables(spark, data_dir, "receipt_lines", "receipt_headers")
    )


def join_receipt_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join postings to their receipt lines to add the batch and owner."""
    return documents.join_receipt_postings(
        *_tables(spark, data_dir, "receipt_lines", "receipt_postings")
    )


def join_dispatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join dispatch lines to their headers to add the document type and shift."""
    return documents.join_dispatch_lines(
        *_tables(spark, data_dir, "dispatch_headers", "dispatch_lines")
    )


def join_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join picks to their dispatch lines to add the batch, item and owner."""
    return documents.join_picks(*_tables(spark, data_dir, "dispatch_lines", "picks"))


def join_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join picks to their lots to add the zone and owner."""
    return documents.join_lots(*_tables(spark, data_dir, "picks", "lots"))


def conform_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all postings and picks under a common schema with signed quantities."""
    postings, picks = _tables(spark, data_dir, "receipt_postings", "picks")
    common_columns = ["store", "site"]
    posting_mapping = {
        "movement_id": "posting_id",
        "moved_at": "posted_at",
        "quantity": "qty",
    }
    pick_mapping = {
        "movement_id": "pick_id",
        "moved_at": "picked_at",
        "quantity": measures.negate_quantity("qty"),
    }
    postings = documents.conform_movements(postings, common_columns, posting_mapping)
    return postings.unionByName(
        documents.conform_movements(picks, common_columns, pick_mapping)
    )


def lookup_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich receipt lines with their owner's organisation and company."""
    return lookups.lookup_org(*_tables(spark, data_dir, "receipt_lines", "orgs"))


def lookup_site_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich postings with the item name."""
    return lookups.lookup_site_item(
        *_tables(spark, data_dir, "receipt_postings", "site_items")
    )


def lookup_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich dispatch lines with the material matching their item code and owner's organisation."""
    lines, orgs, materials = _tables(
        spark, data_dir, "dispatch_lines", "orgs", "materials"
    )
    return lookups.lookup_item(
        lookups.lookup_org(lines, orgs.select("owner_code", "org_id")), materials
    )


def lookup_shift_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich postings with their shift's team, if known."""
    return lookups.lookup_shift_team(
        *_tables(spark, data_dir, "receipt_postings", "shifts", "teams")
    )


def lookup_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich materials with cost class and process class columns."""
    property_names = {
        "cost_class": DEFAULT_RULES.cost_property,
        "process_class": DEFAULT_RULES.process_property,
    }
    return lookups.lookup_properties(
        *_tables(spark, data_dir, "materials", "item_props"), property_names
    )


def lookup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich materials with their cost class coefficient, if any."""
    return lookups.lookup_rate(
        lookup_properties(spark, data_dir), *_tables(spark, data_dir, "rates")
    )


def lookup_production_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich batches with their work order's production line, if the work order is valid."""
    tables = _tables(spark, data_dir, "batches", "work_orders", "prod_lines")
    return lookups.lookup_production_line(*tables, DEFAULT_RULES.valid_flag)


def lookup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich postings with their zone's reject flag, if known."""
    return lookups.lookup_zone(*_tables(spark, data_dir, "receipt_postings", "zones"))


def negate_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pick with its quantity negated."""
    (picks,) = _tables(spark, data_dir, "picks")
    return picks.select(
        "store", "pick_id", measures.negate_quantity("qty").alias("quantity")
    )


def weight_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the quantity of each finished-goods dispatch line by its cost coefficient."""
    warehouse = Warehouse.open(spark, data_dir)
    lines = lookups.lookup_org(warehouse["dispatch_lines"], warehouse["orgs"])
    lines = lookups.lookup_item(lines, finished_goods(warehouse))
    weighted_qty = measures.weight_quantity(col("qty"), col("rate"))
    return lines.select(
        "store", "line_id", "qty", "rate", weighted_qty.alias("weighted_qty")
    )


def quantity_if_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with the quantity received into good stock."""
    good_qty = measures.quantity_if_good(
        col("qty"), col("ng_flag"), DEFAULT_RULES.good_flag
    )
    return lookup_zone(spark, data_dir).select(
        "store", "posting_id", "qty", good_qty.alias("good_qty")
    )


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting `date`, derived from `plan_start`, to each batch."""
    (batches,) = _tables(spark, data_dir, "batches")
    return batches.withColumn("date", times.format_day("plan_start"))


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's ten audit columns to each batch."""
    return totals.add_audit_columns(
        *_tables(spark, data_dir, "batches"), DEFAULT_AUDIT, REPORT_TIME
    )


def net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipts minus returns per summary key across both stores."""
    return (
        preaggregated_ledger(Warehouse.open(spark, data_dir))
        .groupBy(*SUMMARY_KEYS)
        .agg(totals.net_quantity())
    )


def weighted_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cost-weighted quantity per summary key across both stores."""
    return (
        preaggregated_ledger(Warehouse.open(spark, data_dir))
        .groupBy(*SUMMARY_KEYS)
        .agg(totals.weighted_output())
    )


def good_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the good-stock quantity per summary key across both stores."""
    return (
        preaggregated_ledger(Warehouse.open(spark, data_dir))
        .groupBy(*SUMMARY_KEYS)
        .agg(totals.good_quantity())
    )


def carry_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the plan date and descriptive attributes for each summary key across both stores."""
    ledger = preaggregated_ledger(Warehouse.open(spark, data_dir))
    attributes = ledger.groupBy(*SUMMARY_KEYS).agg(
        totals.carry_attributes(CARRIED_COLUMNS)
    )
    return attributes.select(*SUMMARY_KEYS, "carried.*")


def rollup_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the summary measures and plan date per `store` and summary key."""
    return totals.rollup_per_store(
        preaggregated_ledger(Warehouse.open(spark, data_dir)),
        SUMMARY_KEYS,
        ["plan_begin_date"],
    )
