"""Fuzzy-match mistyped codes to known codes within an edit distance of 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from stockflow.functions.text import normalize_code
from stockflow.operators.joins import join_skewed
from stockflow.storage import materialize

# Input and known codes are joined on a (slot, text) signature. Slots from 1 up give the position of a
# substituted character, and their text is the code with that character deleted.
_FULL_KNOWN_CODE_SLOT = 0
_SHORTENED_KNOWN_CODE_SLOT = -1


def _materialize_with_ids(codes: DataFrame) -> DataFrame:
    """Materialize the rows with an `_id` that increases monotonically in row order."""
    return materialize(codes.withColumn("_id", monotonically_increasing_id()), "codes")


def _signatures(
    codes: DataFrame,
    keys: Sequence[str],
    code_column: str,
    full_code_slots: Sequence[int],
    deletion_slot: int,
) -> DataFrame:
    """Generate signatures for the full code, each distinct one-character deletion, and each substitution position.

    Hashing keeps the row size fixed. Otherwise, free text in a code field would make the shuffle quadratic in its length.
    """
    # Repartition before exploding, so that partitions are not sized by the much smaller input.
    num_partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    normalized = codes.repartition(num_partitions, "_id").withColumn(
        "_tidy", normalize_code(code_column)
    )
    positions = normalized.selectExpr(
        "*", "explode(sequence(0, length(_tidy))) AS _cut"
    )
    # Deleting any character in a run of identical characters gives the same text, so only the first counts.
    is_run_start = (
        "_cut = 1 OR substring(_tidy, _cut, 1) != substring(_tidy, _cut - 1, 1)"
    )
    return positions.selectExpr(
        "_id",
        *keys,
        "_cut",
        "length(_tidy) AS _length",
        "unhex(md5(concat(left(_tidy, _cut - 1), substring(_tidy, _cut + 1)))) AS _text",
        f"""explode(CASE WHEN _cut = 0 THEN array({', '.join(map(str, full_code_slots))})
                         WHEN {is_run_start} THEN array(_cut, {deletion_slot})
                         ELSE array(_cut) END) AS _slot""",
    )


def suggest_codes(
    input_codes: DataFrame,
    known_codes: DataFrame,
    keys: Sequence[str],
    code_column: str,
) -> DataFrame:
    """Add `candidate_count`, `suggested_code` and `distance` to distinct input codes.

    Candidates are the distinct known codes with the same keys at edit distance 0 or 1, after trimming
    and uppercasing both sides. The closest is suggested, with ties broken by the smallest code.

    Codes that are one edit apart share a signature, and the known codes are counted per signature
    before the join. This keeps shuffles linear in the codes' total length and avoids generating pairs.
    """
    input_columns = input_codes.columns
    join_keys = [*keys, "_slot", "_text"]
    input_codes = _materialize_with_ids(input_codes)
    known_codes = _materialize_with_ids(
        known_codes.selectExpr(*keys, code_column).distinct().orderBy(code_column)
    )
    known_signatures = _signatures(
        known_codes,
        keys,
        code_column,
        [_FULL_KNOWN_CODE_SLOT],
        _SHORTENED_KNOWN_CODE_SLOT,
    )
    known_signatures = known_signatures.groupBy(*join_keys).agg(
        expr("count(*) AS _codes"), expr("min(_id) AS _least")
    )
    input_signatures = _signatures(
        input_codes,
        keys,
        code_column,
        [_FULL_KNOWN_CODE_SLOT, _SHORTENED_KNOWN_CODE_SLOT],
        _FULL_KNOWN_CODE_SLOT,
    )
    input_signatures = input_signatures.selectExpr(
        "*", f"_cut = 0 AND _slot = {_FULL_KNOWN_CODE_SLOT} AS _equal"
    )
    matches = (
        join_skewed(input_signatures, known_signatures, join_keys, "left")
        .groupBy("_id")
        .agg(
            # An exact match also matches once per substitution position, so subtract those duplicates.
            expr(
                "coalesce(sum(_codes * if(_equal, 1 - _length, 1)), 0) AS candidate_count"
            ),
            expr(
                "min(struct(if(_equal, 0, 1) AS distance, _least)) FILTER (WHERE _codes > 0) AS _best"
            ),
        )
    )
    code_lookup = known_codes.selectExpr(
        "_id AS _least", f"{code_column} AS suggested_code"
    )
    suggestions = input_codes.join(matches.selectExpr("*", "_best.*"), "_id").join(
        code_lookup, "_least", "left"
    )
    return suggestions.selectExpr(
        *input_columns, "candidate_count", "suggested_code", "distance"
    )
