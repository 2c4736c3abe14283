"""The inbound summary: quantities received into stock per site, item, batch, production line and shift."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockflow.config import (
    ARCHIVE,
    DEFAULT_AUDIT,
    DEFAULT_RULES,
    LIVE,
    Audit,
    InboundRules,
)
from stockflow.functions.times import format_day
from stockflow.operators.totals import (
    inbound_measures,
    rollup_per_store,
    add_audit_columns,
)
from stockflow.plans.ledger import preaggregated_ledger, weighted_ledger
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize

# `team_id` is the shift, `allow_val_range` the cost class and `allow_val_range1` the process class.
SUMMARY_KEYS = (
    "company_id",
    "material_id",
    "material_batch",
    "production_line",
    "team_id",
    "org_code",
    "allow_val_range",
    "allow_val_range1",
)
MEASURES = ("quantity", "hourly_output", "c_lot_quantity")

# Descriptive columns, in the sort order that selects which ledger row of a group supplies them.
CARRIED_COLUMNS = (
    "plan_begin_date",
    "material_code",
    "material_name",
    "material_type",
    "team_code",
    "team_name",
    "org_name",
    "company_code",
    "company_name",
    "workorder_type",
)

# The published schema. Downstream consumers depend on these column names and their order.
SUMMARY_SCHEMA = """
    company_id string, material_code string, material_name string, material_id string, material_type string,
    material_batch string, quantity decimal(28,4), date string, production_line string, team_id string,
    team_code string, team_name string, org_code string, org_name string, company_code string,
    company_name string, allow_val_range string, allow_val_range1 string, validflag string, valid_user string,
    valid_date timestamp_ntz, using_user string, using_date timestamp_ntz, tenant_id string, create_user string,
    create_date timestamp_ntz, update_user string, update_date timestamp_ntz, hourly_output decimal(38,10),
    c_lot_quantity decimal(28,4), plan_begin_date timestamp_ntz, workorder_type string
"""
SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.split()[::2])


def inbound_summary(
    warehouse: Warehouse,
    rules: InboundRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    audit: Audit = DEFAULT_AUDIT,
) -> DataFrame:
    """Aggregate net, cost-weighted and good-stock quantity by store and `SUMMARY_KEYS`.

    The stores are aggregated separately and `store` is not published, so a key can appear twice. A row's
    date is the planned start of its batch, not the movement date.
    """
    return add_audit_columns(
        summary_per_store(warehouse, rules), audit, run_time
    ).selectExpr(*SUMMARY_COLUMNS)


def summary_per_store(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return the summary rows with their source `store` and without audit columns."""
    totals = rollup_per_store(
        preaggregated_ledger(warehouse, rules), SUMMARY_KEYS, CARRIED_COLUMNS
    )
    return totals.withColumn("date", format_day("plan_begin_date"))


def inbound_totals(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the earliest plan date and the three measures per key. Can also re-aggregate its own output."""
    return ledger.groupBy(*keys).agg(
        expr("min(plan_begin_date) AS plan_begin_date"), *inbound_measures()
    )


def merged_summary(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per key across both stores. Movements in both are deduplicated, keeping the live copy."""
    movement_keys = ["movement", "movement_id"]
    ledger = weighted_ledger(warehouse, rules).selectExpr(
        "store", *movement_keys, *SUMMARY_KEYS, "plan_begin_date", *MEASURES
    )
    ledger = materialize(ledger, "ledger")
    live = ledger.filter(f"store = '{LIVE}'")
    archive_only = ledger.filter(f"store = '{ARCHIVE}'").join(
        live, movement_keys, "left_anti"
    )
    return inbound_totals(live.unionByName(archive_only), SUMMARY_KEYS)


def totals_per_load(summary: DataFrame) -> DataFrame:
    """Count rows and sum measures per site, day and `create_date` to show what each run wrote to a stored summary."""
    return summary.groupBy("company_id", "date", "create_date").agg(
        expr("count(*) AS row_count"), *inbound_measures()
    )
