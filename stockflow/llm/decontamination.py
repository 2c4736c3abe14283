"""Detect and remove benchmark contamination in training documents using only Spark SQL.

Hashes of the benchmark's word n-grams are broadcast, so the corpus is scanned without a shuffle. Only
n-grams with a matching hash become candidates, and these are then verified by exact comparison.

Texts are compared as words: A-Z are lowercased, and every non-alphanumeric ASCII character is a separator.
An item's n-grams are its sliding windows of `width` words. A shorter item is a single n-gram, and an item
without words has none. A document word is contaminated if it falls within a match of any benchmark n-gram.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    translate,
    when,
)

from stockflow.llm.documents import ROW_KEY, with_row_key, unpack_with_text
from stockflow.llm.runtime import store, working_space

MAX_BROADCAST_HASHES = 20_000_000

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, sorted `hit_words` (1-based positions) and sorted matching `item_ids` per row.

    `benchmark` must have `item_id` and `text`; extra columns in either table are ignored. Null and empty texts have
    no words, and long texts are not truncated. Rows with null or duplicate ids are each checked on their own text.
    Benchmark rows that share an id form one item. Those with a null id still match but are omitted from `item_ids`.
    """
    with working_space() as store_result:
        benchmark_ngrams, candidates = _scan(docs, benchmark, width)
        word_counts = candidates.filter("opening").select("doc_id", *ROW_KEY, "n_words")
        report = word_counts.join(
            _verify_matches(candidates, benchmark_ngrams), ROW_KEY, "left"
        ).selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit_words, array()) AS hit_words",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return store_result(report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return the uncontaminated rows with all their columns. See `build_contamination_report` for edge cases."""
    return (
        with_row_key(docs)
        .join(_find_contaminated_words(docs, benchmark, width), ROW_KEY, "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from each text, keeping all rows and columns.

    Matching runs once, on the input text. Clean texts are unchanged. See `build_contamination_report` for edge cases.
    """
    rows = (
        with_row_key(docs)
        .select(*ROW_KEY, "row")
        .join(_find_contaminated_words(docs, benchmark, width), ROW_KEY, "left")
    )
    leading_separators = regexp_extract("row.text", f"^[{_SEPARATOR_RANGES}]*", 0)
    word_spans = regexp_extract_all(
        "row.text", lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*"), 0
    )
    rows = rows.select(
        "row", "hit_words", when(isnotnull("hit_words"), word_spans).alias("pieces")
    )
    clean_text = expr(
        "array_join(transform(array_except(sequence(1, size(pieces)), hit_words), i -> pieces[i - 1]), '')"
    )
    return unpack_with_text(
        rows,
        when(isnull("hit_words"), col("row.text")).otherwise(
            concat(leading_separators, clean_text)
        ),
    )


def _words() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "").alias("words")


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct benchmark n-grams and the candidate document n-grams that may match them.

    The candidates also include one `opening` row per document, so the report does not need a second scan.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    items = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {width - 1}, 1))) AS start"
    )
    benchmark_ngrams = items.groupBy(expr(f"slice(words, start, {width}) AS window"))
    benchmark_ngrams = store(
        benchmark_ngrams.agg(collect_set("item_id").alias("item_ids")),
        "benchmark-windows",
    )
    counts_by_length = dict(benchmark_ngrams.groupBy(size("window")).count().collect())
    lengths = sorted(counts_by_length) or [width]

    doc_ngrams = with_row_key(docs).select("doc_id", *ROW_KEY, _words())
    doc_ngrams = doc_ngrams.selectExpr(
        "*", "explode(sequence(1, greatest(size(words), 1))) AS start"
    )
    doc_ngrams = doc_ngrams.select("*", explode(lit(lengths)).alias("length"))
    doc_ngrams = doc_ngrams.selectExpr(
        "doc_id",
        *ROW_KEY,
        "bigint(size(words)) AS n_words",
        "start",
        f"start = 1 AND length = {lengths[0]} AS opening",
        "slice(words, start, length) AS window",
    )
    # If the benchmark is too large to broadcast, skip the prefilter and send every n-gram to the verification join.
    if sum(counts_by_length.values()) <= MAX_BROADCAST_HASHES:
        benchmark_hashes = broadcast(
            benchmark_ngrams.selectExpr("xxhash64(window) AS known").distinct()
        )
        doc_ngrams = doc_ngrams.join(
            benchmark_hashes, expr("xxhash64(window) = known"), "left"
        )
        doc_ngrams = doc_ngrams.filter("opening OR known IS NOT NULL").drop("known")
    return benchmark_ngrams, store(doc_ngrams, "windows")


def _verify_matches(candidates: DataFrame, benchmark_ngrams: DataFrame) -> DataFrame:
    """Return `hit_words` and `item_ids` for each document with an exact n-gram match."""
    matches_by_doc = candidates.join(benchmark_ngrams, "window").groupBy(*ROW_KEY)
    positions_sql = "sequence(start, start + size(window) - 1)"
    return matches_by_doc.agg(
        expr(
            f"sort_array(array_distinct(flatten(collect_set({positions_sql})))) AS hit_words"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
    )


def _find_contaminated_words(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    with working_space() as store_result:
        benchmark_ngrams, candidates = _scan(docs, benchmark, width)
        return store_result(
            _verify_matches(candidates, benchmark_ngrams).drop("item_ids"),
            "contamination",
        )
