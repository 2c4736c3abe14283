"""Helpers for building small input tables. All data here and in the tests is synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

from stockflow.config import DEFAULT_RULES
from stockflow.sources.schemas import LISTS, SCHEMAS

Tables = dict[str, list[dict]]


def _cast_value(value, field: StructField):
    if value is not None and isinstance(field.dataType, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(field.dataType, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    typed_rows = [
        {field.name: _cast_value(row.get(field.name), field) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Decimals may be passed as numbers and timestamps as ISO strings."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(struct.names, row)) for row in rows), struct), struct
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write input table rows to Parquet. Missing columns default to null, except `store`, which defaults to 'live'."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(
            ({"store": "live", **row} for row in rows), SCHEMAS[table_name]
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all input tables. Lookup lists are keyed by list name, and omitted tables are written empty."""
    rows_by_table = defaultdict(list)
    for name, rows in tables.items():
        rows_by_table[LISTS[name][0] if name in LISTS else name] += [
            {"kind": name, **row} for row in rows
        ]
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, rows_by_table[name])
    return str(output_dir)


def make_single_batch_tables() -> Tables:
    """Build tables for one batch of one item at rate 0.5: 100 good/20 rejected received, 10/5 returned."""
    site_keys = {"site": "S", "owner_code": "O"}
    posting = {**site_keys, "line_id": "RL", "item_code": "X", "shift_id": "SH"}
    times = dict.fromkeys(
        ["created_at", "posted_at", "picked_at", "loaded_at"], "2026-01-06 09:00"
    )
    return {
        "sites": [{"site": "S"}],
        "orgs": [
            {
                "owner_code": "O",
                "org_id": "G",
                "org_name": "Org",
                "company_code": "C",
                "company_name": "Co",
            }
        ],
        "site_items": [{**site_keys, "item_code": "X", "item_name": "Pump"}],
        "materials": [
            {
                "site": "S",
                "item_id": "M",
                "org_id": "G",
                "item_code": "X",
                "item_type": "FG",
            }
        ],
        "item_props": [
            {
                "item_id": "M",
                "prop_name": DEFAULT_RULES.cost_property,
                "prop_value": "K",
            },
            {
                "item_id": "M",
                "prop_name": DEFAULT_RULES.process_property,
                "prop_value": "P",
            },
        ],
        "rates": [{"cost_class": "K", "rate": 0.5}],
        "shifts": [
            {"shift_id": "SH", "team_id": "T"},
            {"shift_id": "SH2", "team_id": "T"},
        ],
        "teams": [{"team_id": "T", "team_code": "TC", "team_name": "Team"}],
        "prod_lines": [{"prod_line_id": "L", "prod_line_name": "Line"}],
        "zones": [
            {**site_keys, "zone_org": "S", "zone_code": "GOOD", "ng_flag": "0"},
            {**site_keys, "zone_org": "S", "zone_code": "BAD", "ng_flag": "1"},
        ],
        "batches": [
            {
                "batch": "B",
                "work_order": "W",
                "order_type": "out_product",
                "plan_start": "2026-01-05 08:00",
            }
        ],
        "work_orders": [{"work_order": "W", "valid_flag": "1", "prod_line_id": "L"}],
        "receipt_headers": [
            {**site_keys, **times, "header_id": "RH", "doc_type": "WGRK"}
        ],
        "receipt_lines": [
            {**site_keys, "line_id": "RL", "header_id": "RH", "batch": "B"}
        ],
        "receipt_postings": [
            {**posting, **times, "posting_id": 1, "qty": 100, "zone_code": "GOOD"},
            {**posting, **times, "posting_id": 2, "qty": 20, "zone_code": "BAD"},
        ],
        "dispatch_headers": [
            {
                **site_keys,
                **times,
                "header_id": "DH",
                "doc_type": "WGTH",
                "shift_id": "SH",
            }
        ],
        "dispatch_lines": [
            {
                **site_keys,
                **times,
                "line_id": "DL",
                "header_id": "DH",
                "batch": "B",
                "item_code": "X",
                "qty": 15,
            }
        ],
        "picks": [
            {
                **site_keys,
                **times,
                "pick_id": 1,
                "line_id": "DL",
                "lot": "LG",
                "qty": 10,
            },
            {
                **site_keys,
                **times,
                "pick_id": 2,
                "line_id": "DL",
                "lot": "LB",
                "qty": 5,
            },
        ],
        "lots": [
            {**site_keys, "lot": "LG", "zone_code": "GOOD"},
            {**site_keys, "lot": "LB", "zone_code": "BAD"},
        ],
    }
