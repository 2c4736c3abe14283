"""Vectorized array helpers for processing batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every element that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged byte array from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.lengths)

    def sums(self, element_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of an array aligned with `self.values`."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            element_values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def expand(self, indices: RaggedArray) -> RaggedArray:
        """For each row of `indices`, gather the referenced rows and concatenate them into one."""
        gathered = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices.values
        )
        return RaggedArray(
            gathered.values.to_numpy(), gathered.offsets.to_numpy()[indices.offsets]
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def as_strings(self) -> list[str]:
        return self.as_binary().cast(pa.large_string()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, up to and including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Split each text on ASCII whitespace and compute a 64-bit hash of every word."""
    in_word = ~is_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64(texts.values)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    block_offsets = RaggedArray(
        8 * ranges(1, tail_block_counts), lengths_to_offsets(tail_block_counts)
    )
    tail_blocks = blocks[
        block_offsets.spread(starts[long_words]) + block_offsets.values
    ]
    tail_blocks &= _LOW_BYTE_MASKS[
        np.minimum(block_offsets.spread(lengths[long_words]) - block_offsets.values, 8)
    ]
    hashes[long_words] += block_offsets.sums(
        mix64(mix64(tail_blocks) + block_offsets.values.astype(np.uint64)), np.uint64
    )
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def hash_word_windows(
    word_hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window of `width` words starting at each word, truncated at the end of its text.

    Returns the hashes and a mask of the full-width windows.
    """
    num_words = len(word_hashes.values)
    remaining = word_hashes.spread(word_hashes.offsets[1:]) - np.arange(num_words)
    padded = np.concatenate([word_hashes.values, np.zeros(width, np.uint64)])
    hashes = word_hashes.values
    for offset in range(1, width):
        hashes = hashes * ODD_MULTIPLIER + padded[offset : offset + num_words] * (
            remaining > offset
        )
    return mix64(hashes), remaining >= width
