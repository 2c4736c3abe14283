"""Uniqueness, referential integrity and reconciliation checks on the summary's inputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from stockflow.config import ARCHIVE, DEFAULT_RULES, LIVE, InboundRules
from stockflow.functions.measures import sum_quantity
from stockflow.operators import documents
from stockflow.operators.documents import LINE_KEY
from stockflow.operators.filters import filter_not_null, filter_own_zones
from stockflow.operators.keys import (
    duplicate_keys,
    reconcile_totals,
    totals_per_key_set,
    unmatched_keys,
    unmatched_totals,
)
from stockflow.sources.schemas import LISTS
from stockflow.sources.warehouse import Warehouse

# Expected unique key of each lookup table.
LOOKUP_KEYS = {
    "sites": ["site"],
    "batches": ["batch"],
    "orgs": ["owner_code"],
    "site_items": ["site", "item_code", "owner_code"],
    "materials": ["site", "org_id", "item_code"],
    "item_props": ["item_id", "prop_name"],
    "rates": ["cost_class"],
    "shifts": ["shift_id"],
    "teams": ["team_id"],
    "prod_lines": ["prod_line_id"],
    "zones": ["zone_org", "site", "zone_code", "owner_code"],
    "lots": ["store", "lot"],
    "work_orders": ["work_order"],
}


def _key_array(keys: Sequence[str]) -> str:
    return f"array({', '.join(keys)})"


def _key_columns(key_array: str, width: int) -> list[str]:
    return [f"get({key_array}, {index}) AS key_{index + 1}" for index in range(width)]


def duplicate_lookup_keys(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return duplicate keys for each lookup in `LOOKUP_KEYS`. Each stacked master table is scanned only once."""

    def find_duplicates(df: DataFrame, list_name_expr: str, key_expr: str) -> DataFrame:
        keyed = df.selectExpr(
            "*", f"{list_name_expr} AS list_name", f"{key_expr} AS key"
        )
        return duplicate_keys(
            keyed.filter("size(array_compact(key)) = size(key)"), ["list_name", "key"]
        )

    tables = {
        "batches": warehouse["batches"],
        "lots": warehouse["lots"],
        "work_orders": warehouse["work_orders"].filter(
            col("valid_flag") == rules.valid_flag
        ),
    }
    duplicate_dfs = [
        find_duplicates(df, f"'{name}'", _key_array(LOOKUP_KEYS[name]))
        for name, df in tables.items()
    ]
    for master in ("item_master", "plant_master"):
        kinds = [kind for kind, (table, _) in LISTS.items() if table == master]
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {_key_array(LOOKUP_KEYS[kind])}" for kind in kinds
        )
        df = warehouse[master].filter(col("kind").isin(kinds))
        duplicate_dfs.append(
            find_duplicates(df, "kind", f"CASE kind {when_clauses} END")
        )
    return reduce(DataFrame.unionByName, duplicate_dfs).selectExpr(
        "list_name", *_key_columns("key", 4), "row_count", "distinct_rows"
    )


def unmatched_lookup_keys(warehouse: Warehouse) -> DataFrame:
    """Return unmatched join keys in postings and picks, with the row count and quantity for each."""
    checks = {
        "line": (warehouse["receipt_lines"], ["store", "site", "line_id"]),
        "item": (warehouse["site_items"], LOOKUP_KEYS["site_items"]),
        "owner": (warehouse["orgs"], LOOKUP_KEYS["orgs"]),
        "shift": (warehouse["shifts"], LOOKUP_KEYS["shifts"]),
        "zone": (
            filter_own_zones(warehouse["zones"]),
            ["site", "zone_code", "owner_code"],
        ),
    }
    totals = totals_per_key_set(
        warehouse["receipt_postings"], [keys for _, keys in checks.values()]
    )
    unmatched = {
        name: (unmatched_totals(df, *check), check[1])
        for (name, check), df in zip(checks.items(), totals)
    }
    lot_key = ["store", "site", "lot"]
    unmatched["lot"] = (
        unmatched_keys(warehouse["picks"], warehouse["lots"], lot_key),
        lot_key,
    )
    result_dfs = [
        df.selectExpr(
            f"'{name}' AS check_name",
            *_key_columns(_key_array(keys), 3),
            "row_count",
            "qty",
        )
        for name, (df, keys) in unmatched.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def unbalanced_dispatch_lines(lines: DataFrame, picks: DataFrame) -> DataFrame:
    """Return dispatch lines whose picks do not sum to the requested quantity, classified by `status`."""
    return reconcile_totals(lines, picks, LINE_KEY).selectExpr(
        "store",
        "line_id",
        "site",
        "qty AS line_qty",
        "child_count AS pick_count",
        "child_qty AS picked_qty",
        "difference",
        """CASE WHEN child_count = 0 THEN 'unpicked' WHEN qty IS NULL THEN 'no_line_qty'
                WHEN difference < 0 THEN 'short' ELSE 'over' END AS status""",
    )


def mismatched_owners(warehouse: Warehouse) -> DataFrame:
    """Aggregate postings and picks whose stock owner differs from the document line's owner, per owner pair."""
    postings = documents.join_receipt_postings(
        warehouse["receipt_lines"], warehouse["receipt_postings"]
    )
    picks = documents.join_picks(warehouse["dispatch_lines"], warehouse["picks"])
    picks = documents.join_lots(picks, warehouse["lots"])
    keys = ["site", "line_owner", "stock_owner"]
    movements = postings.selectExpr("'posting' AS source", *keys, "qty").unionByName(
        picks.selectExpr("'pick' AS source", *keys, "qty")
    )
    mismatched = movements.filter("NOT line_owner <=> stock_owner")
    return mismatched.groupBy("source", *keys).agg(
        expr("count(*) AS row_count"), sum_quantity("qty").alias("qty")
    )


def lines_in_both_stores(postings: DataFrame) -> DataFrame:
    """Compare the live and archived postings of receipt lines that appear in both stores."""
    payload_expr = "struct(item_code, owner_code, qty, zone_code, shift_id)"
    posting_pairs = (
        filter_not_null(postings, "site", "line_id")
        .groupBy("posting_id", "site", "line_id")
        .agg(
            expr(f"any_value({payload_expr}) FILTER (WHERE store = '{LIVE}') AS live"),
            expr(
                f"any_value({payload_expr}) FILTER (WHERE store = '{ARCHIVE}') AS archived"
            ),
        )
    )
    line_totals = posting_pairs.groupBy("site", "line_id").agg(
        expr("count_if(live = archived) AS same_postings"),
        expr("count_if(live != archived) AS changed_postings"),
        expr("count_if(live IS NOT NULL AND archived IS NULL) AS live_only"),
        expr("count_if(archived IS NOT NULL AND live IS NULL) AS archive_only"),
        sum_quantity("live.qty").alias("live_qty"),
        sum_quantity("archived.qty").alias("archive_qty"),
    )
    overlapping = line_totals.filter(
        "same_postings + changed_postings + least(live_only, archive_only) > 0"
    )
    return overlapping.selectExpr(
        "*", "changed_postings + live_only + archive_only = 0 AS is_identical"
    )


def top_fanout_batches(warehouse: Warehouse, top_n: int = 100) -> DataFrame:
    """Rank batch codes by line-to-plan join size, computed from per-key counts to avoid a row-level join."""
    lines = warehouse["receipt_lines"].unionByName(
        warehouse["dispatch_lines"], allowMissingColumns=True
    )
    line_counts = lines.groupBy("batch").agg(
        expr("count(*) AS line_rows"), expr("count(DISTINCT site) AS site_count")
    )
    plan_counts = (
        warehouse["batches"].groupBy("batch").agg(expr("count(*) AS plan_rows"))
    )
    fanout = line_counts.join(plan_counts, "batch").selectExpr(
        "*", "line_rows * plan_rows AS matched_rows"
    )
    top_batches = fanout.orderBy(desc("matched_rows"), "batch").limit(top_n)
    return top_batches.selectExpr(
        "batch",
        "row_number() OVER (ORDER BY matched_rows DESC, batch) AS batch_rank",
        "line_rows",
        "plan_rows",
        "matched_rows",
        "site_count",
    ).withColumn(
        "share", col("matched_rows") / fanout.selectExpr("sum(matched_rows)").scalar()
    )
