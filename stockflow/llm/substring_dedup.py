"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using a suffix array per shard.

A window is a substring of the minimum length that counts as a duplicate. Sharding is content-defined, so
identical windows always land in the same shard: each window has an anchor (a minimizer, selected from its
bytes alone), and all windows with the same anchor share a partition key, `home`. Adjacent windows with the
same key are shuffled as one passage. Windows with a unique anchor cannot be duplicates and are filtered out.

A very frequent (hot) anchor would skew its partition. Its passages are deduplicated and then repartitioned
in a second pass that uses each full window as its own anchor.

The suffix arrays find the first occurrence of every window. Each document's duplicate windows are then
identified by summing signed runs of windows: +1 when emitted as a candidate, -1 when found to occur first.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, struct

from stockflow.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    changes,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    ranges,
    find_true_runs,
)
from stockflow.llm.documents import ROW_KEY, with_row_key
from stockflow.llm.runtime import (
    map_partitions,
    map_slices,
    slices,
    store,
    working_space,
)
from stockflow.llm.suffix_array import compute_permuted_lcp, build_suffix_array

SHARD_BYTES = 1 << 20
CROWDED_ANCHOR = 64

_ORIGIN_COLUMNS = [*ROW_KEY, "offset"]
_GROUP_SPAN = 1 << 15
_ANCHOR_SLICE_BYTES = 1 << 17


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` UTF-8 byte spans (`start`, `end`) and remaining `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` bytes that also starts in an earlier document or
    earlier in the same one. Occurrences may overlap but never cross documents, and are matched against the original
    input. Spans are maximal and end-exclusive. `kept` is binary because a span may end inside a multibyte character.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last, and ties on id are broken
    by text hash. Rows with the same id and text count as one document, so they all get the same result.
    Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    docs = with_row_key(docs).selectExpr(
        "doc_id", *ROW_KEY, "0 AS offset", "binary(coalesce(text, '')) AS data"
    )
    with working_space() as store_result:
        passages = _find_candidate_passages(
            docs.drop("doc_id"), min_bytes, max(min_bytes // 3, 8), CROWDED_ANCHOR
        )
        hot_passages = store(
            _deduplicate_passages(passages.filter("crowded")).drop("home"),
            "crowded-passages",
        )
        rekeyed_passages = _find_candidate_passages(
            hot_passages, min_bytes, min_bytes, None
        )

        candidates = _deduplicate_passages(
            passages.filter("NOT crowded").union(rekeyed_passages)
        )
        candidates = candidates.repartition("home").sortWithinPartitions("home")
        search = partial(_search_shards, window=min_bytes, shard_bytes=SHARD_BYTES)
        first_occurrences = map_partitions(
            candidates, search, "key long, tie long, offset int, n_windows int"
        )

        signed_runs = (
            (passages, 1),
            (hot_passages, -1),
            (rekeyed_passages, 1),
            (first_occurrences, -1),
        )
        doc_runs = reduce(
            DataFrame.union,
            (
                runs.selectExpr(
                    *ROW_KEY,
                    f"struct(offset, n_windows, {sign} AS sign, {step} AS step) AS run",
                )
                for step, (runs, sign) in enumerate(signed_runs)
            ),
        )
        doc_runs = store_result(
            doc_runs.groupBy(*ROW_KEY).agg(collect_set("run").alias("runs")),
            "repeated-windows",
        )

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_slices(
        docs.join(doc_runs, ROW_KEY, "left"),
        partial(_remove_repeated_spans, window=min_bytes),
        schema,
        "data",
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_bytes: int, skew_threshold: int | None
) -> DataFrame:
    """Materialize the passages of windows whose anchor occurs more than once, each with its partition key `home`.

    An anchor's key is the hash of one of the text blocks that contain it, so copies of a text are co-located
    intact. Anchors that occur more than `skew_threshold` times are keyed by their own hash instead, and their
    passages are flagged `crowded`.
    """
    find_runs = partial(_find_anchor_runs, window=window, anchor_bytes=anchor_bytes)
    schema = "key long, tie long, offset int, first int, n_windows int, anchor long, occurrences int"
    runs = map_slices(
        texts.select(*_ORIGIN_COLUMNS, "data"),
        find_runs,
        schema,
        "data",
        _ANCHOR_SLICE_BYTES,
    )
    block_hash = f"hash(key, tie, offset, first DIV {_GROUP_SPAN})"
    # Count a run of periodic text twice, since it can contain duplicates of its own windows.
    anchor_stats = runs.groupBy("anchor").agg(
        expr("sum(least(occurrences, 2)) AS n"), expr(f"min({block_hash}) AS home")
    )
    is_hot = f"n > {skew_threshold}" if skew_threshold else "false"
    partition_keys = anchor_stats.filter("n > 1").selectExpr(
        "anchor", f"if({is_hot}, anchor | 1, 2L * home) AS home"
    )

    candidates = (
        runs.drop("occurrences")
        .join(store(partition_keys, "anchors"), "anchor")
        .groupBy(*_ORIGIN_COLUMNS)
    )
    candidates = store(
        candidates.agg(
            expr("sort_array(collect_set(struct(first, n_windows, home))) AS runs")
        ),
        "anchor-runs",
    )
    schema = "key long, tie long, offset int, n_windows int, home long, data binary"
    extract = partial(_extract_passages, window=window)
    passages = map_slices(
        texts.select(*_ORIGIN_COLUMNS, "data").join(candidates, _ORIGIN_COLUMNS),
        extract,
        schema,
        "data",
    )
    return store(passages.selectExpr("*", "(home & 1) = 1 AS crowded"), "passages")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = passages.groupBy("home", "n_windows", "data").agg(
        F.min(struct(*_ORIGIN_COLUMNS)).alias("origin")
    )
    return earliest.select("origin.*", "n_windows", "home", "data")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _is_window_start(texts: RaggedArray, window: int) -> np.ndarray:
    n_windows = np.maximum(texts.lengths - window + 1, 0)
    run_lengths = np.column_stack([n_windows, texts.lengths - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(texts)), run_lengths)


def _locate_positions(
    batch: pa.RecordBatch | pa.Table, texts: RaggedArray, positions: np.ndarray
) -> tuple[list, np.ndarray]:
    """Map each byte position to the `key`, `tie` and `offset` of its text and its relative position in that text."""
    rows = np.searchsorted(texts.offsets, positions, "right") - 1
    return [
        batch[name].to_numpy()[rows] for name in _ORIGIN_COLUMNS
    ], positions - texts.offsets[rows]


def _find_anchor_runs(batch: pa.RecordBatch, window: int, anchor_bytes: int) -> list:
    """Group each text's windows into runs that share an anchor, the substring whose first eight bytes hash lowest."""
    texts = RaggedArray.of_texts(batch["data"])
    words64 = sliding_uint64(texts.values)
    hash_keys = words64 * ODD_MULTIPLIER
    hash_keys &= np.uint64(0xFFFFFFFF00000000)
    hash_keys |= np.arange(len(hash_keys), dtype=np.uint64)
    minimizers = _sliding_minimum(hash_keys, window - anchor_bytes + 1)[:-1]

    is_valid = _is_window_start(texts, window)[: len(minimizers)]
    boundaries = np.flatnonzero(changes(minimizers) | changes(is_valid))
    is_valid_run = is_valid[boundaries]
    starts = boundaries[is_valid_run]
    lengths = np.diff(boundaries, append=len(is_valid))[is_valid_run]
    positions = (minimizers[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchors = np.zeros(len(starts), np.uint64)
    for byte_offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        anchors = mix64(anchors ^ words64[positions + byte_offset])

    # Periodic text produces consecutive runs with the same anchor. Merge them, up to a bounded length.
    origins, relative_starts = _locate_positions(batch, texts, starts)
    group_starts = np.flatnonzero(
        changes(anchors)
        | changes(relative_starts // (2 * window))
        | (relative_starts == 0)
    )
    merged_runs = RaggedArray(lengths, np.append(group_starts, len(lengths)))
    location_columns = [column[group_starts] for column in (*origins, relative_starts)]
    return [
        *location_columns,
        merged_runs.sums(lengths),
        anchors[group_starts].view(np.int64),
        merged_runs.lengths,
    ]


def _flatten_runs(batch: pa.RecordBatch, texts: RaggedArray) -> list[np.ndarray]:
    """Flatten `runs` into one array per struct field, converting the first field to a byte position in the batch."""
    relative_starts, *other_fields = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    return [
        np.repeat(
            texts.offsets[:-1], batch["runs"].value_lengths().fill_null(0).to_numpy()
        )
        + relative_starts,
        *other_fields,
    ]


def _extract_passages(batch: pa.RecordBatch, window: int) -> list:
    texts = RaggedArray.of_texts(batch["data"])
    starts, lengths, partition_keys = _flatten_runs(batch, texts)
    group_starts = np.flatnonzero(
        changes(partition_keys) | (starts != np.roll(starts + lengths, 1))
    )
    n_windows = np.add.reduceat(lengths, group_starts)
    sizes = n_windows + window - 1
    passages = RaggedArray(
        texts.values[ranges(starts[group_starts], sizes)], lengths_to_offsets(sizes)
    )
    (key, tie, offset), relative_starts = _locate_positions(
        batch, texts, starts[group_starts]
    )
    return [
        key,
        tie,
        offset + relative_starts,
        n_windows,
        partition_keys[group_starts],
        passages.as_binary(),
    ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[list]:
    """Pack whole `home` groups into shards of about `shard_bytes` and search each. Input must be sorted by `home`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, "data", shard_bytes):
            partition_keys = part["home"].to_numpy()
            last_group_start = np.searchsorted(partition_keys, partition_keys[-1])
            if last_group_start or (
                pending and pending[-1]["home"][-1].as_py() != partition_keys[0]
            ):
                yield _find_first_occurrences(
                    pa.Table.from_batches([*pending, part.slice(0, last_group_start)]),
                    window,
                )
                pending = []
            pending.append(part.slice(last_group_start))
    if pending:
        yield _find_first_occurrences(pa.Table.from_batches(pending), window)


def _find_first_occurrences(shard: pa.Table, window: int) -> list:
    """Return the runs of windows that have no earlier occurrence in the shard.

    Identical windows are adjacent in the suffix array. Passages are concatenated in corpus order, so the minimum
    position in each group is the first occurrence. Suffixes with no full window left in their passage are skipped.
    """
    shard = shard.sort_by([(name, "ascending") for name in _ORIGIN_COLUMNS])
    texts = RaggedArray.of_texts(shard["data"])
    size = len(texts.values)
    suffix_array = build_suffix_array(texts.values)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(texts.values, suffix_array) < window)[suffix_array]
    )
    is_first = np.zeros(size + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(_is_window_start(texts, window)[suffix_array], suffix_array, size),
            group_starts,
        )
    ] = True
    starts, ends = find_true_runs(is_first[:size])
    (key, tie, offset), relative_starts = _locate_positions(shard, texts, starts)
    return [key, tie, offset + relative_starts, ends - starts]


def _find_positive_intervals(
    starts: np.ndarray, ends: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals where the signs of the overlapping input intervals have a positive sum."""
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    run_starts, run_ends = find_true_runs(
        np.cumsum(np.bincount(endpoint_indices, np.concatenate([signs, -signs]))) > 0
    )
    return endpoints[run_starts], endpoints[run_ends]


def _remove_repeated_spans(batch: pa.RecordBatch, window: int) -> list:
    texts = RaggedArray.of_texts(batch["data"])
    starts, n_windows, signs, _ = _flatten_runs(batch, texts)
    starts, ends = _find_positive_intervals(starts, starts + n_windows, signs)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = ends + window - 1
    is_span_start = changes(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), texts.offsets[-1:]]
    )
    deduplicated = texts.keep(
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), spans
    )
    return [batch["doc_id"], texts.lengths, removed_spans, deduplicated.as_binary()]
