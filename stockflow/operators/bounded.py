"""Size guards for collect and broadcast operations."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result, such as site codes. Raise instead of truncating if it exceeds `bound` rows."""
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise ValueError(f"Expected at most {bound} {description}")
    return rows


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit, to avoid a shuffle join. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
