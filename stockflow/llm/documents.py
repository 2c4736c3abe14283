"""Shared helpers for identifying, ordering and rewriting documents.

A document table has an integer `doc_id`, a `text` and any number of other columns. Documents are
ordered by `doc_id`, nulls last, with a hash of the text as the tiebreaker. Rows with the same id and
hash count as one document. The row key columns `key` and `tie` encode this identity and ordering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

ROW_KEY = ["key", "tie"]

_MAX_ID = 2**63 - 1
_FILTER_SLOTS = 1 << 21


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `key` and `tie`, with all input columns nested in `row` to avoid name collisions."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        coalesce(doc_id, lit(_MAX_ID)).alias("key"),
        xxhash64(text).alias("tie"),
        struct("*").alias("row"),
    )


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct and replace its text. If `n_chars` exists, recompute it where the text changed."""
    rows = rows.select("row", text.alias("new_text"))
    row = col("row").withField("text", col("new_text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(expr("new_text <=> row.text"), col("row.n_chars")).otherwise(length),
        )
    return rows.select(row.alias("row")).select("row.*")


def join_with_prefilter(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Inner join documents on the row key with a materialized DataFrame that covers a subset of them.

    A semi-join on hash slots drops most unmatched documents before the shuffle. The number of slots is
    bounded, so the filter is safe to broadcast; once it is saturated, every document passes.
    """
    slot = pmod(xxhash64(*ROW_KEY), lit(_FILTER_SLOTS)).alias("slot")
    candidates = docs.select("*", slot).join(
        broadcast(subset.select(slot).distinct()), "slot", "left_semi"
    )
    return candidates.drop("slot").join(subset, ROW_KEY)


def threshold_to_percent(threshold: float) -> int:
    """Convert a similarity threshold to an integer percentage so that comparisons are exact."""
    percent = round(100 * threshold)
    if not 10 <= percent <= 100 or abs(100 * threshold - percent) > 1e-9:
        raise ValueError(
            f"The threshold must be a multiple of 0.01 from 0.1 to 1, not {threshold}"
        )
    return percent
