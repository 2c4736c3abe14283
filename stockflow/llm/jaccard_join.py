"""Near-duplicate detection using an exact Jaccard join on word shingles with token-combination prefix filtering.

The signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for
unstructured text" (2016). Each set's shingles are sorted by corpus frequency. Rare shingles are
signatures on their own. Frequent ones are combined into pairs or triples, with the prefix extended
to compensate, so a common phrase does not turn every text that contains it into a candidate.

Identical texts are deduplicated first. Candidate pairs are never materialized: texts that share signatures
are grouped into bounded-size blocks, and each pair of blocks sharing a signature (a tile) is verified by
matrix multiplication. Shingles are represented as 64-bit hashes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from stockflow.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    hash_word_windows,
    hash_words,
)
from stockflow.llm.documents import (
    ROW_KEY,
    join_with_prefilter,
    with_row_key,
    threshold_to_percent,
)
from stockflow.llm.runtime import (
    ddl_to_arrow_schema,
    map_groups,
    get_shuffle_partitions,
    store,
    working_space,
)
from stockflow.operators.graph import connected_components
from stockflow.operators.joins import join_skewed

CHUNK_BYTES = 6 << 20
BLOCK_SHINGLES = 1 << 17
BLOCK_SETS = 512

# A shingle's frequency level is 4 * log2(document frequency). Shingles in more than 8 texts are
# only used in pairs, and those in more than 256 only in triples.
_PAIR_LEVEL, _TRIPLE_LEVEL = 12, 32

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_STRIP_COLUMNS = 4096
_DIGEST = "unhex(md5(coalesce(text, ''))) AS digest"
_TILE_KEY = ["family_a", "block_a", "family_b", "block_b"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) for each row.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text's shingle set is its distinct n-grams of
    `shingle_words` words; a shorter text is a single shingle. Two rows are linked if the Jaccard similarity
    of their sets is at least `threshold`. `count_links` adds `n_links`, the number of rows each row is linked
    to. This is expensive for large near-duplicate groups, because all their blocks must then be compared,
    even those already known to be connected.

    Null, empty and blank texts have an empty set and no links. Long texts are not truncated. Rows with duplicate
    ids and duplicate rows are each compared on their own text. Null ids are linked normally but never label a
    component, so a component with only null ids gets a null `component_id`. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, threshold, count_links)
    return members.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id, with all its columns, from each `find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are deduplicated.
    Texts without words belong to no group and are all kept.
    """
    members = _assign_components(docs, shingle_words, threshold, False).filter(
        "n_shingles > 0"
    )
    key_counts = members.groupBy(
        *ROW_KEY, expr("key = first.key AND tie = first.tie AS stays")
    ).count()
    duplicate_keys = store(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "near-duplicates"
    )
    rows = with_row_key(docs).select(*ROW_KEY, "row")
    deduplicated = (
        join_with_prefilter(rows, duplicate_keys.filter("stays"))
        .groupBy(*ROW_KEY)
        .agg(expr("min_by(row, string(row)) AS row"))
    )
    return (
        rows.join(duplicate_keys, ROW_KEY, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's id, row key, shingle count and link count, and the `first` document in its component."""
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    threshold_pct = threshold_to_percent(threshold)
    docs = with_row_key(docs)
    with working_space() as store_result:
        sets = _build_set_signatures(docs, width, threshold_pct)
        links = store(_find_similarity_links(sets, threshold_pct, count_links), "links")
        components = connected_components(links.selectExpr("node", "root AS hub"))
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labeled_sets = (
            sets.join(components, "node", "left")
            .join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "n_shingles",
                "coalesce(component, node) AS component",
                "if(n_shingles > 0, copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            )
        )
        members = store(
            docs.selectExpr("doc_id", *ROW_KEY, _DIGEST).join(labeled_sets, "digest"),
            "members",
        )
        doc_key_sql = "struct(key, tie, doc_id)"
        representatives = members.groupBy("component").agg(
            expr(f"min({doc_key_sql}) AS first")
        )
        members = join_skewed(members, representatives, ["component"]).selectExpr(
            "doc_id",
            *ROW_KEY,
            "n_shingles",
            "n_links",
            f"if(n_shingles > 0, first, {doc_key_sql}) AS first",
        )
        return store_result(members, "members")


def _build_set_signatures(docs: DataFrame, width: int, least: int) -> DataFrame:
    """Materialize one row per distinct text, with a `node` id, its signatures and its shared shingles.

    Texts are hash-partitioned into bounded-size chunks. Each chunk sends packed partial shingle counts to
    buckets for aggregation, and receives the frequencies of the shingles that occur in more than one text.
    """
    with working_space() as store_result:
        texts = docs.groupBy(expr("coalesce(text, '') AS text")).agg(
            count("*").alias("copies")
        )
        texts = store(
            texts.selectExpr("*", _DIGEST, "octet_length(text) AS size"), "texts"
        )
        total_bytes = texts.agg(F.sum("size")).first()[0] or 0
        n_chunks = max(
            math.ceil(total_bytes / CHUNK_BYTES),
            get_shuffle_partitions(docs.sparkSession),
        )
        chunks = texts.selectExpr(
            f"pmod(xxhash64(digest), {n_chunks}) AS chunk", "digest", "copies", "text"
        )

        count_shingles = partial(_count_chunk_shingles, width=width, n_buckets=n_chunks)
        partial_counts = map_groups(
            chunks,
            ["chunk"],
            count_shingles,
            "bucket long, sender long, keys binary, counts binary",
        )
        frequency_levels = map_groups(
            partial_counts,
            ["bucket"],
            _aggregate_bucket_counts,
            "bucket long, sender long, keys binary, levels binary",
        )

        output_ddl = """digest binary, copies long, n_shingles long, n_unique long,
                     signatures array<long>, shared array<long>"""
        schema = ddl_to_arrow_schema(output_ddl)
        compute_signatures = partial(
            _compute_chunk_signatures, width=width, n_buckets=n_chunks, least=least
        )
        cogrouped = chunks.groupBy("chunk").cogroup(frequency_levels.groupBy("sender"))
        sets = cogrouped.applyInArrow(
            lambda chunk, answers: pa.table(
                compute_signatures(chunk, answers), schema=schema
            ),
            output_ddl,
        )
        return store_result(
            sets.withColumn("node", monotonically_increasing_id()), "shingle-sets"
        )


def _build_shingle_sets(texts: pa.ChunkedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    text_bytes = RaggedArray.of_texts(texts)
    words = hash_words(
        RaggedArray(_LOWERCASE_TABLE[text_bytes.values], text_bytes.offsets)
    )
    hashes, is_shingle = hash_word_windows(words, width)
    is_shingle[words.offsets[:-1][words.lengths > 0]] = True
    shingles = RaggedArray(hashes.view(np.int64), words.offsets).keep(is_shingle)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_distinct = changes(shingles.values)
    is_distinct[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.keep(is_distinct)


def _get_counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket (high bits) and 32-bit key into a counter key. Collisions can only overcount."""
    return (((shingles >> 32) % n_buckets) << 32) | (shingles & 0xFFFFFFFF)


def _pack_messages(keys: RaggedArray, values: np.ndarray) -> list[pa.Array]:
    key_bytes = RaggedArray(keys.values.astype("<u4").view(np.uint8), 4 * keys.offsets)
    return [
        key_bytes.as_binary(),
        RaggedArray(np.minimum(values, 255).astype(np.uint8), keys.offsets).as_binary(),
    ]


def _unpack_messages(
    messages: pa.Table, value_column: str
) -> tuple[RaggedArray, np.ndarray]:
    values = RaggedArray.of_texts(messages[value_column])
    return (
        RaggedArray(
            RaggedArray.of_texts(messages["keys"]).values.view("<u4"), values.offsets
        ),
        values.values,
    )


def _count_chunk_shingles(chunk: pa.Table, width: int, n_buckets: int) -> list:
    counter_keys, counts = np.unique(
        _get_counter_keys(_build_shingle_sets(chunk["text"], width).values, n_buckets),
        return_counts=True,
    )
    buckets, sizes = np.unique(counter_keys >> 32, return_counts=True)
    chunk_ids = np.full(len(buckets), chunk["chunk"][0].as_py())
    return [
        buckets,
        chunk_ids,
        *_pack_messages(RaggedArray(counter_keys, lengths_to_offsets(sizes)), counts),
    ]


def _aggregate_bucket_counts(messages: pa.Table) -> list:
    keys, counts = _unpack_messages(messages, "counts")
    _, key_indices = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    levels = np.ceil(4 * np.log2(totals[is_shared]))
    return [
        messages["bucket"],
        messages["sender"],
        *_pack_messages(keys.keep(is_shared), levels),
    ]


def _lookup_frequency_levels(counter_keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return each counter key's frequency level. Keys missing from `answers` occur in only one text and get 0."""
    answers = answers.sort_by("bucket")
    keys, levels = _unpack_messages(answers, "levels")
    if not len(levels):
        return np.zeros(len(counter_keys), np.uint8)
    shared_keys = keys.spread(answers["bucket"].to_numpy() << 32) | keys.values
    positions = np.minimum(
        np.searchsorted(shared_keys, counter_keys), len(shared_keys) - 1
    )
    return levels[positions] * (shared_keys[positions] == counter_keys)


def _compute_chunk_signatures(
    chunk: pa.Table, answers: pa.Table, width: int, n_buckets: int, least: int
) -> list:
    sets = _build_shingle_sets(chunk["text"], width)
    levels = RaggedArray(
        _lookup_frequency_levels(_get_counter_keys(sets.values, n_buckets), answers),
        sets.offsets,
    )
    n_unique = sets.sums(levels.values == 0)
    # Prune texts whose prefix consists entirely of shingles that occur in no other text.
    is_candidate = 100 * (sets.lengths - n_unique) >= least * sets.lengths
    signatures = [
        (
            compute_prefix_signatures(sets[row], levels[row], least)
            if is_candidate[row]
            else []
        )
        for row in range(len(sets))
    ]
    shared_shingles = sets.keep(sets.spread(is_candidate) & (levels.values > 0))
    return [
        chunk["digest"],
        chunk["copies"],
        sets.lengths,
        n_unique,
        signatures,
        shared_shingles.as_lists(),
    ]


def _part_count(set_size: int, least: int) -> int:
    """Return the number of partitions per frequent-shingle class for a set size, or 0 to disable combinations.

    Combinations are formed only within a partition, and each holds just a few prefix shingles, so the signature
    count is linear in the set size. Each partition can extend the prefix by three shingles, which must fit in the
    set. Below 60% similarity the prefix already covers most of the set, leaving no room to extend it.
    """
    if least * set_size <= 300 or least < 60:
        return 0
    return 1 << max(
        (set_size * min(100 - least, least // 2) // 400).bit_length() - 1, 0
    )


def compute_prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, least: int
) -> list[int]:
    """Return signatures such that any two sets with a similarity of `least` percent or more share at least one.

    Two sets match under the smaller set's partition count, so signatures cover every count a match could have.
    """
    order = np.lexsort((shingles, levels))
    sorted_shingles = list(zip(shingles[order].tolist(), levels[order].tolist()))
    min_match_size = -(-least * len(sorted_shingles) // 100)
    signatures: set[int] = set()
    n_parts = _part_count(min_match_size, least)
    while n_parts <= _part_count(len(sorted_shingles), least):
        signatures.update(
            _compute_combination_signatures(
                sorted_shingles, len(sorted_shingles) - min_match_size, n_parts
            )
        )
        n_parts = max(2 * n_parts, 1)
    return sorted(signatures)


def _compute_combination_signatures(
    sorted_shingles: Sequence[tuple[int, int]], max_misses: int, n_parts: int
) -> list[int]:
    """Extend the prefix until a set that shares none of its signatures must lack more than `max_misses` shingles."""
    partitions: dict[tuple[int, int], list[int]] = defaultdict(list)
    signatures, required_misses = [], 0
    for shingle, level in sorted_shingles:
        if required_misses > max_misses:
            break
        n_extra_shingles = (
            (level > _PAIR_LEVEL) + (level > _TRIPLE_LEVEL) if n_parts else 0
        )
        if n_extra_shingles:
            partition = partitions[n_extra_shingles, shingle % n_parts]
            signatures += [
                reduce(xor, others, shingle)
                for others in combinations(partition, n_extra_shingles)
            ]
            required_misses += len(partition) >= n_extra_shingles
            partition.append(shingle)
        else:
            required_misses += 1
            if level:
                signatures.append(shingle)
    return signatures


def _find_similarity_links(sets: DataFrame, least: int, count_links: bool) -> DataFrame:
    """Return `node`, `root` and `n_links` rows. Nodes sharing a root are connected; `n_links` is a partial count.

    A set's anchor is the most representative set it shares a signature with: the one with the fewest unique shingles.
    Each anchor's sets form two groups: an odd `family` for those linked to the anchor, and an even one for the rest.
    """
    postings = sets.selectExpr("node", "n_unique", "explode(signatures) AS signature")
    signature_stats = postings.groupBy("signature").agg(
        expr("min(struct(n_unique, node)) AS head"), expr("count(*) AS n")
    )
    postings = store(
        join_skewed(postings, signature_stats.filter("n > 1"), ["signature"]).drop(
            "n", "n_unique"
        ),
        "signatures",
    )
    anchors = postings.groupBy("node").agg(expr("min(head).node AS anchor"))

    candidates = sets.filter("size(shared) > 0").select(
        "node", "copies", "n_shingles", "shared"
    )
    anchor_sets = candidates.selectExpr(
        "node AS anchor", "n_shingles AS anchor_size", "shared AS anchor_shared"
    )
    is_similar_sql = f"{100 + least}L * size(array_intersect(shared, anchor_shared)) >= {least} * (n_shingles + anchor_size)"
    members = candidates.join(anchors, "node").join(anchor_sets, "anchor")
    members = store(
        members.selectExpr(
            *candidates.columns,
            "anchor",
            f"2 * anchor + int({is_similar_sql}) AS family",
        ),
        "families",
    )

    load_sql = f"sum(greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_SETS}))"
    block_counts = store(
        members.groupBy("family").agg(
            expr(f"ceil({load_sql} / {BLOCK_SHINGLES}) AS n_blocks")
        ),
        "families",
    )
    family_postings = (
        postings.join(members, "node").select("signature", "family").distinct()
    )
    tiles = family_postings.toDF("signature", "family_a").join(
        family_postings.toDF("signature", "family_b"), "signature"
    )
    tiles = tiles.filter("family_a <= family_b").drop("signature").distinct()
    if not count_links:
        tiles = tiles.filter("family_a != family_b OR family_a % 2 = 0")
    blocks = block_counts.selectExpr(
        "family", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    for side in "ab":
        tiles = tiles.join(
            blocks.toDF(f"family_{side}", f"block_{side}"), f"family_{side}"
        )
    block_keys_sql = ", ".join(
        f"struct(family_{side} AS family, block_{side} AS block)" for side in "ab"
    )
    tiles = tiles.filter("family_a < family_b OR block_a <= block_b")
    tiles = tiles.selectExpr(
        *_TILE_KEY, f"inline(array_distinct(array({block_keys_sql})))"
    )

    block_members = members.join(block_counts, "family").selectExpr(
        "*", "pmod(xxhash64(node), n_blocks) AS block"
    )
    verify = partial(_verify_tile, least=least)
    verified_links = map_groups(
        block_members.join(tiles, ["family", "block"]),
        _TILE_KEY,
        verify,
        "node long, root long, n_links long",
    )
    anchor_links = members.filter("family % 2 = 1 AND node != anchor")
    return verified_links.union(
        anchor_links.selectExpr(
            "explode(array(node, anchor)) AS end", "anchor", "0L"
        ).distinct()
    )


def _compute_intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the `left` and `right` rows, in batches of shingle columns."""
    order = np.argsort(sets.values)
    rows = sets.spread(np.arange(len(sets)))[order]
    columns = np.cumsum(changes(sets.values[order])) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first_column in range(0, columns[-1] + 1, _STRIP_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _STRIP_COLUMNS]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _verify_tile(tile: pa.Table, least: int) -> list:
    """Compare two blocks, or a block with itself, and return one row per linked set rather than one per link."""
    nodes, copies, sizes, family_ids, block_ids = (
        tile[name].to_numpy()
        for name in ("node", "copies", "n_shingles", "family", "block")
    )
    in_first_block = (family_ids == family_ids[0]) & (block_ids == block_ids[0])
    left = np.flatnonzero(in_first_block)
    right = left if in_first_block.all() else np.flatnonzero(~in_first_block)
    overlaps = _compute_intersection_sizes(
        RaggedArray.of_lists(tile["shared"]), left, right
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = (100 + least) * overlaps >= least * (
        sizes[left, None] + sizes[right]
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, True)

    roots = np.arange(len(nodes))
    while (
        (min_roots := np.where(adjacency, roots, len(nodes)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    n_links = adjacency @ copies - copies
    return [column[n_links > 0] for column in (nodes, nodes[roots], n_links)]
