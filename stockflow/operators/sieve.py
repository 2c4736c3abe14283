"""Filter a large table by a large set of keys without shuffling the table.

The keys are aggregated into a Bloom filter of at most 12 MB, regardless of key count, so it can always be
broadcast. As it saturates, more false positives reach the exact join that follows, but there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from stockflow.operators.joins import join_null_safe

_BLOCKS = 1 << 16
_WORDS_PER_BLOCK = 16


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus false positives. Key column types must match on both sides."""
    return rows.join(
        _build_bloom_filter(keys_df, keys), _might_contain(keys), "left_semi"
    )


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform an exact semi join on all columns of `keys_df`. Null keys never match.

    Best used when most rows match. The key columns are joined first, so full rows are shuffled
    only if they hit the Bloom filter of unmatched keys.
    """
    keys = keys_df.columns
    unmatched_filter = _build_bloom_filter(
        rows.select(*keys).join(keys_df, keys, "left_anti"), keys
    )
    definite_matches, candidates = (
        rows.join(unmatched_filter, _might_contain(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return definite_matches.unionByName(candidates.join(keys_df, keys, "left_semi"))


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform an exact, null-safe anti join on all columns of `keys_df`.

    The key columns are joined first, so full rows are shuffled only if they may be unmatched.
    """
    keys = keys_df.columns
    unmatched_keys = join_null_safe(rows.select(*keys), keys_df, keys, "left_anti")
    return join_null_safe(
        apply_bloom_filter(rows, unmatched_keys, keys), keys_df, keys, "left_anti"
    )


def _bloom_position_sql(keys: Sequence[str]) -> tuple[str, str, str]:
    """Return SQL for a key's block index, word index within the block, and two-bit mask within the word."""

    def hash_bucket_sql(shift: int, num_buckets: int) -> str:
        return (
            f"int(shiftright(xxhash64({', '.join(keys)}), {shift}) & {num_buckets - 1})"
        )

    bitmask = f"(shiftleft(1L, {hash_bucket_sql(40, 64)}) | shiftleft(1L, {hash_bucket_sql(48, 64)}))"
    return hash_bucket_sql(0, _BLOCKS), hash_bucket_sql(32, _WORDS_PER_BLOCK), bitmask


def _build_bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    words = ", ".join(
        f"bit_or(if(_word = {word_index}, _bits, 0L))"
        for word_index in range(_WORDS_PER_BLOCK)
    )
    positions = keys_df.selectExpr(*_bloom_position_sql(keys)).toDF(
        "_block", "_word", "_bits"
    )
    return broadcast(positions.groupBy("_block").agg(expr(f"array({words}) AS _words")))


def _might_contain(keys: Sequence[str]) -> Column:
    block_index, word_index, bitmask = _bloom_position_sql(keys)
    return expr(f"{block_index} = _block AND (~_words[{word_index}] & {bitmask}) = 0")
