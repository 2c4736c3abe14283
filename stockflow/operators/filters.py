"""Row filters. Codes are matched exactly, and every filter supports Parquet predicate pushdown."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.config import ARCHIVE, LIVE
from stockflow.functions.times import timestamp_ntz_literal


def filter_order_types(batches: DataFrame, order_types: Sequence[str]) -> DataFrame:
    """Keep batches whose work order has one of the given types."""
    return batches.filter(col("order_type").isin(*order_types))


def filter_plan_date(batches: DataFrame, cutoff: date) -> DataFrame:
    """Keep batches planned on or after the cutoff, with no upper bound. Drop those with a null `plan_start`."""
    return batches.filter(col("plan_start") >= timestamp_ntz_literal(cutoff))


def filter_receipt_types(headers: DataFrame, doc_types: Sequence[str]) -> DataFrame:
    """Keep inbound documents with one of the given production receipt types."""
    return headers.filter(col("doc_type").isin(*doc_types))


def filter_return_type(headers: DataFrame, doc_type: str) -> DataFrame:
    """Keep outbound documents with the given return-to-production type."""
    return headers.filter(col("doc_type") == doc_type)


def filter_finished_goods(materials: DataFrame, item_type: str) -> DataFrame:
    """Keep materials with the given finished-goods type."""
    return materials.filter(col("item_type") == item_type)


def valid_shard_sql() -> str:
    """Return a SQL predicate matching document rows that are live or archived in their own site's shard."""
    return f"(store = '{LIVE}' OR ((store = '{ARCHIVE}' OR store LIKE '{ARCHIVE}/%') AND shard_site = site))"


def filter_shard_site(documents: DataFrame) -> DataFrame:
    """Drop archived rows whose `shard_site` is null or does not match `site`. Keep all live rows."""
    return documents.filter(valid_shard_sql())


def filter_own_zones(zones: DataFrame) -> DataFrame:
    """Zones that belong to the site they lie in, rather than to another organisation."""
    return zones.filter("zone_org = site").drop("zone_org")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def delete_from_date(df: DataFrame, date_col: str, cutoff: date) -> DataFrame:
    """Drop rows dated on or after the cutoff. Rows with a null date are kept."""
    row_date = col(date_col)
    return df.filter(row_date.isNull() | (row_date < cutoff.isoformat()))
