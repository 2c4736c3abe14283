"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

The join follows Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"
(2008). Each line's tokens are sorted rarest first, and two lines can only be similar if their prefixes
share a token. The join key also includes a length band, so lines of very different lengths are never
compared. Length, positional and bitmap filters prune nearly all candidates inside the join, and the
remaining pairs are verified against the actual words.

Large groups of duplicates avoid pairwise comparison. Identical lines are deduplicated first. A line in a
near-duplicate cluster is checked for a single match among the cluster's earliest lines (its heads), and
falls back to the full search only if there is none.

In the helpers, `least` is the minimum Jaccard similarity as a percentage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from stockflow.llm.documents import (
    ROW_KEY,
    join_with_prefilter,
    with_row_key,
    threshold_to_percent,
    unpack_with_text,
)
from stockflow.llm.runtime import store, working_space
from stockflow.operators.joins import join_skewed
from stockflow.session import default_settings

_LINE_POSITION_COLUMNS = [*ROW_KEY, "line_no"]
_NORMALIZED_TEXT_SQL = r"if(contains(text, '\t') OR contains(text, '\r'), replace(replace(text, '\t', ' '), '\r', ' '), text)"
_LINES_SQL = rf"split({_NORMALIZED_TEXT_SQL}, '\n')"
_WORDS_SQL = "array_except(split(text, ' '), array(''))"

_BAND_RESOLUTION = 3
_MIN_CLUSTER_SIZE = 4
_MAX_CLUSTER_HEADS = 256
_FINE_BITMAP_WORDS = 8
_LONG_LINE_TOKENS = 64
_BITMAP_SATURATION_THRESHOLD = 96

# Spark's fast aggregation hash map holds 65,536 keys by default, far fewer than the word hash buckets per task.
_LARGE_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

_SHORTER = "least(x.size, y.size)"
_TOTAL = "(x.size + y.size)"


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    rarity_bits: int = 20,
) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least `threshold`.

    Text is split into lines on line feeds. A line's tokens are its distinct words, delimited by spaces, tabs and
    carriage returns and compared exactly. Lines are ordered by document, then by line number. Every line is
    compared against the original input, so it is removed even if its only match is also removed. Word frequencies
    are counted in `2 ** rarity_bits` hash buckets; `rarity_bits` (at most 24) affects performance, never the result.

    All columns are preserved, regardless of name. Blank lines, and therefore null and empty texts, are left
    unchanged, and long lines are not truncated. A document left with no words is retained unless `drop_emptied`
    is set. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text
    are treated as one document and get the same result.
    """
    if not 0 <= rarity_bits <= 24:
        raise ValueError("rarity_bits must be from 0 to 24")
    threshold_pct = threshold_to_percent(threshold)
    docs = with_row_key(docs)
    with working_space() as store_result:
        with default_settings(docs.sparkSession, _LARGE_HASH_MAP_CONF):
            sketches = store(
                _build_line_sketches(
                    _get_distinct_lines(docs), rarity_bits, threshold_pct
                ),
                "lines",
            )
        clustered_lines = store(_find_clustered_lines(sketches), "crowds")
        pairs = store(
            _find_candidate_pairs(sketches, clustered_lines, threshold_pct), "pairs"
        )
        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS line").union(
            clustered_lines.select("line")
        )
        texts = _fetch_line_texts(
            sketches.join(candidate_ids, "line", "left_semi"), docs
        )

        members = store(
            _with_fine_bitmap(clustered_lines.join(texts, "line")), "crowds"
        )
        matched_lines = store(_match_cluster_heads(members, threshold_pct), "similar")
        pairs = pairs.union(
            store(
                _find_cluster_candidate_pairs(members, matched_lines, threshold_pct),
                "pairs",
            )
        )
        duplicate_lines = matched_lines.union(
            _verify_duplicate_lines(pairs, texts, threshold_pct)
        )

        retained_by_doc = (
            sketches.join(duplicate_lines, "line", "left_anti")
            .repartition(*ROW_KEY)
            .groupBy(*ROW_KEY)
        )
        retained_lines = store_result(
            retained_by_doc.agg(collect_list("line_no").alias("kept")), "kept-lines"
        )

    rows = docs.select(*ROW_KEY, "row").join(
        retained_lines.hint("shuffle_hash"), ROW_KEY, "left"
    )
    if drop_emptied:
        rows = rows.filter(
            r"kept IS NOT NULL OR row.text IS NULL OR row.text NOT RLIKE '[^ \t\r\n]'"
        )
    rows = rows.selectExpr(
        "row", "coalesce(kept, array()) AS kept", r"split(row.text, '\n') AS lines"
    )
    has_word = r"line >= '!' OR line RLIKE '[^ \t\r]'"
    blank_indices = (
        f"array_compact(transform(lines, (line, i) -> if({has_word}, NULL, i)))"
    )
    return unpack_with_text(
        rows,
        expr(
            rf"array_join(transform(sort_array(concat(kept, {blank_indices})), i -> lines[i]), '\n')"
        ),
    )


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the first position of each distinct non-blank line, with the `hashes` of its distinct words.

    Frequency counting and sketching both reuse this step's shuffle, so the corpus is tokenized only once.
    """
    lines = docs.selectExpr(*ROW_KEY, f"posexplode({_LINES_SQL}) AS (line_no, text)")
    lines = lines.selectExpr(
        "xxhash64(text) AS high",
        "xxhash64(1, text) AS low",
        *_LINE_POSITION_COLUMNS,
        f"transform({_WORDS_SQL}, w -> hash(w)) AS hashes",
    )
    # The explode stops the optimizer from inlining the split into the aggregate, which would sort full texts.
    lines = lines.selectExpr("* EXCEPT (hashes)", "explode(array(hashes)) AS hashes")
    first_occurrences = lines.groupBy("high", "low").agg(
        F.min(struct(*_LINE_POSITION_COLUMNS, "hashes")).alias("first")
    )
    return first_occurrences.selectExpr("inline(array(first))").filter(
        "size(hashes) > 0"
    )


def _build_rarity_table(lines: DataFrame, rarity_bits: int) -> Column:
    """Build a lookup array with each hash bucket's log line frequency in the top byte, so rare tokens sort first."""
    n_buckets = 1 << rarity_bits
    counts = (
        lines.selectExpr("explode(hashes) AS word")
        .groupBy(expr(f"word & {n_buckets - 1}L AS slot"))
        .count()
    )
    buckets = (
        lines.sparkSession.range(n_buckets)
        .toDF("slot")
        .join(counts.hint("shuffle_hash"), "slot", "left")
    )
    entries = buckets.selectExpr(
        "shiftleft(slot, 7) + least(ceil(2.5 * log2(coalesce(count, 0) + 1)), 127) AS entry"
    )
    return entries.selectExpr(
        "transform(sort_array(collect_list(entry)), e -> int(shiftleft(e & 127, 24)))"
    ).scalar()


def _prefix_extension_sql(size: str) -> str:
    """Return SQL for a long line's number of extra prefix tokens. The required prefix overlap grows by the same amount."""
    return f"least({size} DIV {_LONG_LINE_TOKENS}, 8)"


def _prefix_length_sql(numerator: int, denominator: int) -> str:
    """Return SQL for the prefix length that guarantees overlap with any line sharing the given fraction of tokens."""
    return f"int(size - ({numerator}L * size + {denominator - 1}) DIV {denominator} + 1 + {_prefix_extension_sql('size')})"


def _build_line_sketches(lines: DataFrame, rarity_bits: int, least: int) -> DataFrame:
    """Build each line's sketch for the join and assign a `line` id. Ids are stable only once materialized.

    A token packs a word's rarity above 24 bits of its hash. The filters cannot distinguish colliding words, which
    can only add false positives. `bits` is an XOR bitmap with one flip per token, so its Hamming distance is a lower
    bound on the number of differing tokens. Long lines also have `half_bits`, the same bitmap over half of the
    tokens. `marks` are signatures of token runs that near-duplicates tend to share.
    """
    # Subqueries are not allowed in lambdas, so add the lookup table as a column and let the optimizer inline it.
    ranked = lines.withColumn("token_of", _build_rarity_table(lines, rarity_bits))
    token = f"coalesce(token_of[word & {(1 << rarity_bits) - 1}], 0) | (word >>> 8)"
    tokens = f"sort_array(transform(hashes, word -> {token}))"
    ranked = ranked.selectExpr(
        *_LINE_POSITION_COLUMNS, "size(hashes) AS size", f"{tokens} AS tokens"
    )
    bitmap_template = (
        "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({bit}, token))"
    )
    signatures = ", ".join(
        f"xxhash64(slice(tokens, int(size DIV {divisor}) + 1, 3))" for divisor in (6, 3)
    )
    return ranked.selectExpr(
        "* EXCEPT (tokens)",
        f"{bitmap_template.format(bit='1L')} AS bits",
        f"if(size >= {_BITMAP_SATURATION_THRESHOLD}, {bitmap_template.format(bit='bigint(getbit(token, 6))')}, NULL) AS half_bits",
        f"slice(tokens, 1, {_prefix_length_sql(least, 100)}) AS prefix",
        f"array({signatures}) AS marks",
        "monotonically_increasing_id() AS line",
    )


def _find_clustered_lines(sketches: DataFrame) -> DataFrame:
    """Return the lines with a signature that occurs in at least `_MIN_CLUSTER_SIZE` lines."""
    signatures = sketches.selectExpr(
        "line", "size", "prefix", "explode(array_distinct(marks)) AS mark"
    )
    clusters = store(
        signatures.groupBy("mark")
        .count()
        .filter(f"count >= {_MIN_CLUSTER_SIZE}")
        .select("mark"),
        "crowds",
    )
    return signatures.join(clusters, "mark", "left_semi").drop("mark").distinct()


def _candidate_filter_sql(least: int, hamming_distance: str) -> str:
    """Return the join condition that postings `x` and `y` share a token and pass the length and bitmap filters."""
    return f"""x.token = y.token
        AND 100L * x.size >= {least}L * y.size AND 100L * y.size >= {least}L * x.size
        AND {100 + least}L * ({hamming_distance}) <= {100 - least}L * {_TOTAL}"""


def _is_similar_sql(least: int) -> str:
    return f"{100 + least}L * size(array_intersect(x.words, y.words)) >= {least}L * {_TOTAL}"


def _explode_postings(lines: DataFrame, tokens: str = "prefix") -> DataFrame:
    return lines.selectExpr(
        "* EXCEPT (prefix)", f"posexplode_outer({tokens}) AS (position, token)"
    )


def _length_band_sql(size: str) -> str:
    return f"bigint({_BAND_RESOLUTION} * ln({size}))"


def _with_banded_token(postings: DataFrame) -> DataFrame:
    """Pack each posting's length `band` into its token. High-entropy bytes are kept adjacent for better compression."""
    return postings.selectExpr(
        "* EXCEPT (bits, token, band)", "bits", "shiftleft(band, 32) | token AS token"
    )


def _build_index_postings(lines: DataFrame, least: int) -> DataFrame:
    """Index each line in every length band that may hold a matching probe. Longer probes need fewer indexed tokens."""
    min_probe_size = f"if(crowded, ({least}L * size + 99) DIV 100, size)"
    bands = f"sequence({_length_band_sql(min_probe_size)}, {_length_band_sql(f'100L * size DIV {least}')})"
    probe_size = f"greatest({min_probe_size}, floor(exp(band / {_BAND_RESOLUTION})))"
    min_overlap = f"({least}L * (size + {probe_size}) + {99 + least}) DIV {100 + least}"
    tokens = f"slice(prefix, 1, int(size - {min_overlap} + 1 + {_prefix_extension_sql('size')}))"
    return _with_banded_token(
        _explode_postings(lines.selectExpr("*", f"explode({bands}) AS band"), tokens)
    )


def _pairs(
    probe_postings: DataFrame, index_postings: DataFrame, condition: str, least: int
) -> DataFrame:
    """Return the line pairs with enough postings that satisfy both `condition` and the positional filter."""
    remaining_tokens = "least(x.size - x.position, y.size - y.position)"
    positional_filter = f"{100 + least}L * ({remaining_tokens} + {_prefix_extension_sql(_SHORTER)}) >= {least}L * {_TOTAL}"
    matches = probe_postings.alias("x").join(
        index_postings.alias("y").hint("merge"),
        expr(f"{condition} AND {positional_filter}"),
    )
    matches = matches.selectExpr(
        "x.line AS a", "y.line AS b", f"{_prefix_extension_sql(_SHORTER)} AS spare"
    )
    return (
        matches.groupBy("a", "b", "spare")
        .count()
        .filter("count > spare")
        .select("a", "b")
    )


def _find_candidate_pairs(
    sketches: DataFrame, clustered_lines: DataFrame, least: int
) -> DataFrame:
    """Return all candidate pairs, except those in which both lines are clustered.

    For two unclustered lines, the longer probes for the shorter, which allows a shorter indexed prefix. Clustered
    lines are never on the probe side here, so they must be indexed for both shorter and longer probes.
    """
    flagged = sketches.select("line", "size", "bits", "half_bits", "prefix").join(
        clustered_lines.selectExpr("line", "true AS crowded"), "line", "left"
    )
    probe_postings = _with_banded_token(
        _explode_postings(
            flagged.filter("crowded IS NULL").withColumn(
                "band", expr(_length_band_sql("size"))
            )
        )
    )
    index_postings = _build_index_postings(flagged, least)
    bits_xor = "x.bits ^ y.bits"
    half_bits_xor = "x.half_bits ^ y.half_bits"
    hamming_distance = f"coalesce(bit_count({half_bits_xor}) + bit_count({bits_xor} ^ {half_bits_xor}), bit_count({bits_xor}))"
    order_filter = (
        "(x.size > y.size OR y.crowded OR x.size = y.size AND x.line > y.line)"
    )
    return _pairs(
        probe_postings,
        index_postings,
        f"{_candidate_filter_sql(least, hamming_distance)} AND {order_filter}",
        least,
    )


def _fetch_line_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up and materialize the position (`place`) and `text` of each given line."""
    lines_by_doc = lines.groupBy(*ROW_KEY).agg(
        expr("collect_list(struct(line, line_no)) AS wanted")
    )
    matched_docs = join_with_prefilter(
        docs.select(*ROW_KEY, "text"), store(lines_by_doc, "wanted")
    )
    matched_docs = matched_docs.selectExpr(*ROW_KEY, "wanted", f"{_LINES_SQL} AS lines")
    line_struct = "struct(one.line, struct(key, tie, one.line_no) AS place, lines[one.line_no] AS text)"
    # Referencing `lines` twice stops the optimizer from inlining the split into the per-line transform.
    texts = matched_docs.selectExpr(
        f"inline(if(size(lines) > 0, transform(wanted, one -> {line_struct}), NULL))"
    )
    return store(texts.distinct(), "line-texts")


def _with_fine_bitmap(lines: DataFrame) -> DataFrame:
    """Add a much wider bitmap, since many pairs in a cluster fall just below the similarity threshold."""
    hashed = lines.selectExpr(
        "*", f"transform({_WORDS_SQL}, word -> hash(word)) AS hashes"
    )
    bitmap_template = f"aggregate(hashes, 0L, (bits, h) -> if(pmod(h >> 6, {_FINE_BITMAP_WORDS}) = {{}}, bits ^ shiftleft(1L, h), bits))"
    return hashed.selectExpr(
        "* EXCEPT (hashes)",
        *(
            f"{bitmap_template.format(n)} AS fine_{n}"
            for n in range(_FINE_BITMAP_WORDS)
        ),
    )


def _earlier_candidate_filter_sql(least: int) -> str:
    hamming_distance = " + ".join(
        f"bit_count(x.fine_{n} ^ y.fine_{n})" for n in range(_FINE_BITMAP_WORDS)
    )
    return f"{_candidate_filter_sql(least, hamming_distance)} AND y.place < x.place"


def _match_cluster_heads(members: DataFrame, least: int) -> DataFrame:
    """Return the clustered lines similar to one of the earliest lines sharing their most frequent prefix token.

    The semi join stops probing for a line at its first match.
    """
    postings = _explode_postings(members.select("line", "place", "prefix"))
    postings_with_counts = join_skewed(
        postings, postings.groupBy("token").count(), ["token"]
    )
    top_tokens = postings_with_counts.groupBy("line").agg(
        expr("min(struct(-count, token)).token AS token")
    )
    top_tokens = store(top_tokens, "crowds")
    heads = postings.join(top_tokens.select("token").distinct(), "token", "left_semi")
    heads = heads.withColumn(
        "rank", expr("row_number() OVER (PARTITION BY token ORDER BY place)")
    )
    tokenized = members.selectExpr("* EXCEPT (text, prefix)", f"{_WORDS_SQL} AS words")
    candidates = (
        heads.filter(f"rank <= {_MAX_CLUSTER_HEADS}")
        .drop("place")
        .join(tokenized, "line")
    )
    join_condition = expr(
        f"{_earlier_candidate_filter_sql(least)} AND {_is_similar_sql(least)}"
    )
    return (
        top_tokens.join(tokenized, "line")
        .alias("x")
        .join(candidates.alias("y"), join_condition, "left_semi")
        .select("line")
    )


def _find_cluster_candidate_pairs(
    members: DataFrame, matched_lines: DataFrame, least: int
) -> DataFrame:
    """Pair each unmatched clustered line with every earlier clustered line that may be similar."""
    probe_postings = _explode_postings(members.join(matched_lines, "line", "left_anti"))
    return _pairs(
        probe_postings,
        _explode_postings(members),
        _earlier_candidate_filter_sql(least),
        least,
    )


def _verify_duplicate_lines(
    pairs: DataFrame, texts: DataFrame, least: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the later `line` of each match."""
    tokenized = texts.selectExpr("line", "place", f"{_WORDS_SQL} AS words").selectExpr(
        "*", "size(words) AS size"
    )
    joined = pairs.join(tokenized.alias("x"), expr("a = x.line")).join(
        tokenized.alias("y"), expr("b = y.line")
    )
    return (
        joined.filter(_is_similar_sql(least))
        .selectExpr("if(x.place > y.place, a, b) AS line")
        .distinct()
    )
