"""Joins along the document hierarchy: header, line, and the postings or picks of a line.

IDs are unique only within a store, so the join keys also include `store` and `site`. There are no
broadcast hints because all of these tables grow: Spark picks the join strategy from runtime sizes and
splits skewed partitions. The line's owner is renamed to `line_owner`, and the moved stock's to `stock_owner`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stockflow.config import ARCHIVE, LIVE
from stockflow.operators.joins import join_skewed

# The ID comes first so that most sort comparisons are resolved by the first column.
HEADER_KEY = ["header_id", "site", "store"]
LINE_KEY = ["line_id", "site", "store"]
LOT_KEY = ["lot", "site", "store"]


def filter_online_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep rows for the listed sites. Duplicates in `sites` do not duplicate rows."""
    return df.join(sites, "site", "left_semi")


def join_batches(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Join lines to their batch plans. `batch` is the only join key, so multiple plans fan out a line."""
    return join_skewed(lines, plans, ["batch"])


def join_receipt_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join receipt lines to the given headers, adding `doc_type` and `created_at`."""
    return lines.join(headers.drop("shard_site"), HEADER_KEY)


def join_receipt_postings(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per posting of the given receipt lines."""
    lines = lines.drop("shard_site").withColumnRenamed("owner_code", "line_owner")
    return postings.withColumnRenamed("owner_code", "stock_owner").join(lines, LINE_KEY)


def join_dispatch_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per line of the given dispatch headers, with the header's `doc_type` and `shift_id`."""
    return lines.join(headers.drop("shard_site", "created_at"), HEADER_KEY)


def join_picks(lines: DataFrame, picks: DataFrame) -> DataFrame:
    """Return one row per pick of the given dispatch lines. The picked `qty` replaces the requested one."""
    lines = lines.drop("shard_site", "qty", "zone_code").withColumnRenamed(
        "owner_code", "line_owner"
    )
    return picks.join(lines, LINE_KEY)


def join_lots(picks: DataFrame, lots: DataFrame) -> DataFrame:
    """Add the zone and owner of the lot that each pick was actually taken from."""
    return picks.join(
        lots.drop("shard_site").withColumnRenamed("owner_code", "stock_owner"), LOT_KEY
    )


def conform_movements(
    df: DataFrame, shared_cols: Sequence[str], mapping: Mapping[str, Column | str]
) -> DataFrame:
    """Project one movement type onto a common schema: `shared_cols` plus the columns defined by `mapping`."""
    mapped_cols = {
        name: col(source) if isinstance(source, str) else source
        for name, source in mapping.items()
    }
    return df.withColumns(mapped_cols).selectExpr(*shared_cols, *mapped_cols)


def tag_as_live(df: DataFrame) -> DataFrame:
    return df.withColumns({"store": lit(LIVE), "shard_site": expr("string(NULL)")})


def tag_as_archived(df: DataFrame, year: int | None = None) -> DataFrame:
    """Tag rows as archived. Each `year`, if given, is a separate store because IDs repeat across years."""
    return df.withColumn("store", lit(ARCHIVE if year is None else f"{ARCHIVE}/{year}"))


def union_stores(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union live and archived rows, tagged by `store`. A row present in both appears twice."""
    return tag_as_live(live).unionByName(tag_as_archived(archive))


def deduplicate_prefer_live(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the given columns, preferring live rows over archived ones.

    Uses an aggregate so that partial aggregation reduces heavily duplicated rows before the shuffle.
    """
    preferred_row = expr(
        f"max_by(struct({', '.join(columns)}), store = '{LIVE}') AS chosen"
    )
    return df.groupBy(*keys).agg(preferred_row).selectExpr(*keys, "chosen.*")
