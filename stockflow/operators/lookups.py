"""Lookups that enrich movements with master data.

Required lookups (inner joins) drop unmatched rows; optional lookups (left joins) keep them with nulls.
Duplicate lookup keys fan out rows, as in the source database, and are deliberately not deduplicated.
The checks in `stockflow.quality` report both unmatched rows and fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockflow.operators.filters import filter_own_zones
from stockflow.operators.joins import join_skewed


def lookup_org(
    rows: DataFrame, orgs: DataFrame, owner: str = "owner_code"
) -> DataFrame:
    """Add the organisation and company of the owner in column `owner` (inner join)."""
    return rows.join(orgs.withColumnRenamed("owner_code", owner), owner)


def lookup_site_item(
    rows: DataFrame, site_items: DataFrame, owner: str = "owner_code"
) -> DataFrame:
    """Add the site-specific item name for the owner in column `owner` (inner join)."""
    return join_skewed(
        rows,
        site_items.withColumnRenamed("owner_code", owner),
        ["site", "item_code", owner],
    )


def lookup_item(rows: DataFrame, materials: DataFrame) -> DataFrame:
    """Add the material matching the site, organisation and item code (inner join)."""
    return rows.join(materials, ["site", "org_id", "item_code"])


def lookup_shift_team(
    rows: DataFrame, shifts: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add the team that worked the shift (left join). `known_shift_id` is null for an unscheduled shift."""
    shifts = shifts.selectExpr("shift_id", "shift_id AS known_shift_id", "team_id")
    return rows.join(shifts, "shift_id", "left").join(teams, "team_id", "left")


def lookup_properties(
    rows: DataFrame, props: DataFrame, prop_names: Mapping[str, str]
) -> DataFrame:
    """Add name-value properties as columns (left join). `prop_names` maps each new column to its property.

    Each property is joined separately, because a pivot would hide duplicate values. Any extra column
    in `props` is included as `<new column>_<extra column>`.
    """
    extra_cols = [
        extra
        for extra in props.columns
        if extra not in ("item_id", "prop_name", "prop_value")
    ]
    for column, prop_name in prop_names.items():
        prop_values = props.filter(col("prop_name") == prop_name).selectExpr(
            "item_id",
            f"prop_value AS {column}",
            *(f"{extra} AS {column}_{extra}" for extra in extra_cols),
        )
        rows = rows.join(prop_values, "item_id", "left")
    return rows


def lookup_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the cost class coefficient (left join)."""
    return rows.join(rates, "cost_class", "left")


def lookup_production_line(
    rows: DataFrame, work_orders: DataFrame, prod_lines: DataFrame, valid_flag: str
) -> DataFrame:
    """Add the work order's production line (left join). Rows with a voided order are kept with a null line."""
    valid_orders = work_orders.filter(col("valid_flag") == valid_flag).drop(
        "valid_flag"
    )
    return rows.join(valid_orders, "work_order", "left").join(
        prod_lines, "prod_line_id", "left"
    )


def lookup_zone(
    rows: DataFrame, zones: DataFrame, owner: str = "owner_code"
) -> DataFrame:
    """Add the reject flag of the site-owned zone for the owner in column `owner` (left join)."""
    zones = filter_own_zones(zones).withColumnRenamed("owner_code", owner)
    return rows.join(zones, ["site", "zone_code", owner], "left")


def flag_rejected_postings(
    postings: DataFrame, zones: DataFrame, good_flag: str, reject_flag: str
) -> DataFrame:
    """Return postings into flagged zones without fan-out. `is_reject` is true if any matching zone row is a reject."""
    join_keys = ["site", "zone_code", "owner_code"]
    flag = col("ng_flag")
    zone_flags = (
        filter_own_zones(zones)
        .filter(flag.isin(good_flag, reject_flag))
        .groupBy(*join_keys)
        .agg(F.max(flag == reject_flag).alias("is_reject"))
    )
    return join_skewed(postings, zone_flags, join_keys)
