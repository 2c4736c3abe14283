"""Build a shard's suffix array by induced sorting (SA-IS) and its permuted longest common prefix (LCP) array.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import numpy as np

from stockflow.llm.arrays import (
    RaggedArray,
    changes,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
)

_EMPTY_SLOT = -1
_MIN_STEP, _MAX_STEP = 64, 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if symbols.max() == len(symbols) - 1 and np.bincount(symbols).all():
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _is_s_type(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)

    partially_sorted = buckets.induce(lms_positions[np.argsort(symbols[lms_positions])])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    return buckets.induce(lms_positions[_sort_suffixes(ranks)])


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A suffix's type is determined at the end of its run of equal symbols."""
    run_starts = np.flatnonzero(changes(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, given their sort order. Equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    substrings = RaggedArray(
        symbols[ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    previous_indices = np.arange(len(substrings.values)) - substrings.spread(lengths)
    differs = np.logical_or.reduceat(
        substrings.values != substrings.values[previous_indices],
        substrings.offsets[:-1],
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(differs | changes(lengths)) - 1
    return ranks


class _Buckets:
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self.symbols = symbols
        sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
        self.bounds = lengths_to_offsets(sizes)[::2]
        self.is_smaller_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # Bucket of the suffix one position earlier if it has the given type (larger = L, smaller = S), otherwise 0.
        compact_symbols = symbols.astype(np.min_scalar_type(len(self.bounds)))
        self.larger_before = np.roll(compact_symbols * ~is_s_type, 1)
        self.smaller_before = np.roll(compact_symbols * is_s_type, 1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        suffix_array = np.where(
            self.is_smaller_slot, np.int32(0), np.int32(_EMPTY_SLOT)
        )
        first_symbols = self.symbols[sorted_lms]
        cumulative_counts = np.cumsum(np.bincount(first_symbols))[first_symbols]
        suffix_array[
            self.bounds[1:][first_symbols]
            - cumulative_counts
            + np.arange(len(sorted_lms))
        ] = sorted_lms
        _scan(suffix_array, self.bounds[:-1].copy(), self.larger_before)

        suffix_array[1:][self.is_smaller_slot[1:]] = _EMPTY_SLOT
        reversed_array = suffix_array[::-1].copy()
        _scan(reversed_array, len(suffix_array) - self.bounds[1:], self.smaller_before)
        return reversed_array[::-1]


def _scan(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `suffix_array` once, placing each suffix's predecessor in the next free slot of its bucket.

    All suffixes before the first empty slot are final, so they are processed in one vectorized step.
    """
    indices = np.arange(_MAX_STEP)
    key_type = np.int32 if len(bucket_heads) <= 1 << 16 else np.int64
    cursor, lookahead = 0, _MIN_STEP
    while cursor < len(suffix_array):
        chunk = suffix_array[cursor : cursor + lookahead]
        min_index = chunk.argmin()
        if chunk[min_index] == _EMPTY_SLOT:
            chunk = chunk[:min_index]
        lookahead = min(lookahead // 2 + len(chunk) + _MIN_STEP, _MAX_STEP)
        if len(chunk) < _MIN_STEP:
            cursor = _scan_sequentially(
                suffix_array, bucket_heads, predecessor_buckets, cursor
            )
            continue
        cursor += len(chunk)

        buckets = predecessor_buckets.take(chunk)
        (active_indices,) = (buckets > 0).nonzero()
        if len(active_indices):
            keys = buckets.take(active_indices).astype(key_type, copy=False) * _MAX_STEP
            keys += active_indices
            keys.sort()
            buckets = keys // _MAX_STEP
            (boundaries,) = (buckets[1:] != buckets[:-1]).nonzero()
            boundaries = np.concatenate([[0], boundaries + 1, [len(keys)]])
            target_buckets = buckets.take(boundaries[:-1])
            sizes = boundaries[1:] - boundaries[:-1]
            first_slots = bucket_heads.take(target_buckets)
            bucket_heads[target_buckets] = first_slots + sizes
            slots = (first_slots - boundaries[:-1]).repeat(sizes) + indices[: len(keys)]
            suffix_array[slots] = chunk.take(keys & (_MAX_STEP - 1)) - 1


def _scan_sequentially(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    predecessor_buckets: np.ndarray,
    start: int,
) -> int:
    """Scan a few slots one at a time and return the end index. In periodic text each depends on the previous one."""
    slots, next_free, buckets = map(
        memoryview, (suffix_array, bucket_heads, predecessor_buckets)
    )
    end = min(start + 2 * _MIN_STEP, len(suffix_array))
    for i in range(start, end):
        if bucket := buckets[slots[i]]:
            slots[next_free[bucket]] = slots[i] - 1
            next_free[bucket] += 1
    return end


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the previous one in the suffix array.

    If both suffixes are preceded by the same byte, the value is reducible: one less than at the previous position.
    Only irreducible values are computed directly, which takes O(n log n) byte comparisons even on repetitive data.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (np.roll(data, 1) == data[previous - 1])
        & (positions > 0)
        & (previous > 0)
        & (previous < size)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing 8-byte words in larger blocks as fewer pairs remain."""
    words64, size = sliding_uint64(data), len(data)
    max_lengths = size - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        n_words = max(1, 4096 // len(active))
        offsets = lengths[active, None] + 8 * np.arange(n_words)
        diff_bits = words64[np.minimum(left[active, None] + offsets, size)]
        diff_bits ^= words64[np.minimum(right[active, None] + offsets, size)]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes[:, 1:] *= np.logical_and.accumulate(
            equal_bytes[:, :-1] == 8, axis=1
        )
        matched_bytes = equal_bytes.sum(axis=1, dtype=np.int64)
        lengths[active] += matched_bytes
        active = active[
            (matched_bytes == 8 * n_words) & (lengths[active] < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)
