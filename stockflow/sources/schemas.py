"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


# A column name has the same type in every table. Codes and ids are strings, so join keys never need a cast.
_COLUMN_TYPES = {
    **dict.fromkeys(["qty", "quantity", "c_lot_quantity"], DecimalType(18, 4)),
    "rate": DecimalType(12, 6),
    **dict.fromkeys(["posting_id", "pick_id", "edit_id", "summary_id"], LongType()),
    "plan_begin_date": TimestampNTZType(),
    **dict.fromkeys(
        [
            "plan_start",
            "created_at",
            "posted_at",
            "picked_at",
            "edited_at",
            "loaded_at",
            "starts_at",
            "ends_at",
        ],
        TimestampNTZType(),
    ),
}


def _schema(columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name, StringType()))
            for name in columns.split()
        ]
    )


SCHEMAS = {
    "receipt_headers": _schema("header_id site doc_type created_at store shard_site"),
    "receipt_lines": _schema(
        "line_id header_id site batch owner_code store shard_site"
    ),
    "receipt_postings": _schema(
        "posting_id line_id site item_code owner_code qty zone_code shift_id posted_at loaded_at store shard_site"
    ),
    "dispatch_headers": _schema(
        "header_id site doc_type shift_id created_at store shard_site"
    ),
    "dispatch_lines": _schema(
        "line_id header_id site batch item_code owner_code qty zone_code created_at store shard_site"
    ),
    "picks": _schema(
        "pick_id line_id site lot qty picked_at loaded_at store shard_site"
    ),
    "lots": _schema("lot site zone_code owner_code store shard_site"),
    "batches": _schema("batch work_order order_type plan_start"),
    "work_orders": _schema("work_order valid_flag prod_line_id"),
    "batch_edits": _schema(
        "edit_id side op batch work_order order_type plan_start edited_at loaded_at"
    ),
    "item_master": _schema(
        "kind item_id site item_code owner_code org_id item_name item_type prop_name prop_value"
    ),
    "plant_master": _schema(
        "kind site owner_code org_id org_name company_code company_name cost_class rate shift_id starts_at ends_at "
        "team_id team_code team_name prod_line_id prod_line_name zone_org zone_code ng_flag"
    ),
    "inbound_history": _schema(
        "summary_id company_id material_code material_batch production_line team_code allow_val_range1 "
        "plan_begin_date quantity c_lot_quantity"
    ),
}

# Maps each table with live and archive stores to the column that identifies a row within a store.
DOCUMENT_IDS = {
    "receipt_headers": "header_id",
    "receipt_lines": "line_id",
    "receipt_postings": "posting_id",
    "dispatch_headers": "header_id",
    "dispatch_lines": "line_id",
    "picks": "pick_id",
    "lots": "lot",
}
DOCUMENT_TABLES = tuple(DOCUMENT_IDS)
MOVEMENT_TABLES = ("receipt_postings", "picks")
SHARED_TABLES = ("batches", "work_orders", "item_master", "plant_master")
INBOUND_TABLES = DOCUMENT_TABLES + SHARED_TABLES

# The lookup tables are stored in two master tables, with `kind` as the discriminator column.
LISTS = {
    "site_items": ("item_master", ("site", "item_code", "owner_code", "item_name")),
    "materials": (
        "item_master",
        ("item_id", "site", "org_id", "item_code", "item_type"),
    ),
    "item_props": ("item_master", ("item_id", "prop_name", "prop_value")),
    "sites": ("plant_master", ("site",)),
    "orgs": (
        "plant_master",
        ("org_id", "owner_code", "org_name", "company_code", "company_name"),
    ),
    "rates": ("plant_master", ("cost_class", "rate")),
    "shifts": ("plant_master", ("shift_id", "team_id", "site", "starts_at", "ends_at")),
    "teams": ("plant_master", ("team_id", "team_code", "team_name")),
    "prod_lines": ("plant_master", ("prod_line_id", "prod_line_name")),
    "zones": (
        "plant_master",
        ("zone_org", "site", "zone_code", "owner_code", "ng_flag"),
    ),
}
LIST_SCHEMAS = {
    name: _schema(" ".join(columns)) for name, (_, columns) in LISTS.items()
}


def conform(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` and select the schema's columns in order. Raises SchemaError listing each invalid column."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if list(actual_types) == schema.names else df.select(*schema.names)
