"""Vectorized byte-level byte-pair encoding (BPE) and decoding on padded matrices.

Texts are pre-tokenized into pieces, and pieces of similar length are batched as the rows of a matrix.
In each round, every row merges its leftmost lowest-rank pair, looked up in a hash table of id pairs.
The matrix is then compacted by one column, and rows with no remaining merges are removed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.llm.arrays import ODD_MULTIPLIER, RaggedArray, lengths_to_offsets, ranges
from stockflow.llm.documents import with_row_key
from stockflow.llm.runtime import map_slices
from stockflow.llm.word_cache import BATCH_BYTES, WordCache

# Pre-tokenization pattern used to build the rank files: contractions, words, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging takes one round per column, so its cost is quadratic in the piece length.
MAX_MATRIX_WIDTH = 2048

_NO_RANK = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each row, without truncation or special tokens.

    `with_decoded` adds a `decoded` column of round-tripped bytes. Null and empty texts produce no tokens. Rows are
    encoded independently, so null ids, duplicate ids and duplicate rows pass through. Other columns are ignored.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.tokens)
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = broadcast_codec.value.encode(RaggedArray.of_texts(batch["text"]))
        return [
            batch["doc_id"],
            ids.as_lists(),
            *([broadcast_codec.value.decode(ids).as_binary()] if with_decoded else []),
        ]

    output_ddl = "doc_id long, ids array<int>" + ", decoded binary" * with_decoded
    return map_slices(
        with_row_key(docs).select("doc_id", "text"),
        encode_batch,
        output_ddl,
        limit=BATCH_BYTES,
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's token `ids` and return `doc_id` and the `decoded` bytes.

    Null or empty lists decode to empty bytes, and null or out-of-vocabulary ids are skipped. Rows are
    decoded independently, including duplicates. Other columns are ignored.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.tokens)
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            broadcast_codec.value.decode(
                RaggedArray.of_lists(batch["ids"])
            ).as_binary(),
        ]

    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>"))
    return map_slices(rows, decode_batch, "doc_id long, decoded binary", "ids")


class _MergeRankTable:
    """Open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        return keys, (
            (keys.view(np.uint64) * ODD_MULTIPLIER) >> (64 - self._bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)


class BytePairCodec:
    """BPE encoder and decoder over a rank-ordered vocabulary of byte strings. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = list(tokens)
        if len({token for token in self.tokens if len(token) == 1}) < 256 or len(
            set(self.tokens)
        ) < len(self.tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes, and no token twice"
            )

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a codec from a local file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(lines))):
            raise ValueError(f"The ranks in {path} must count from 0 without a gap")
        return cls([tokens[rank] for rank in range(len(tokens))])

    @cached_property
    def _rank_of(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._rank_of[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _vocabulary(self) -> RaggedArray:
        return RaggedArray.of_texts(pa.array(self.tokens))

    @cached_property
    def _pairs(self) -> _MergeRankTable:
        return _MergeRankTable(self._rank_of)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        return self._cache.encode(texts)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        in_vocab = (ids.values >= 0) & (ids.values < len(self.tokens))
        ids = ids if in_vocab.all() else ids.keep(in_vocab)
        return self._vocabulary.expand(
            RaggedArray(ids.values.astype(np.int32, copy=False), ids.offsets)
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        pieces_per_word = list(
            map(regex.compile(SPLIT_PATTERN).findall, words.as_strings())
        )
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_word)), pa.large_binary()
        ).dictionary_encode()
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces_per_word), np.int64, len(pieces_per_word))
        )
        return self._encode_pieces(pieces.dictionary).expand(
            RaggedArray(pieces.indices.to_numpy(), offsets)
        )

    def _encode_pieces(self, column: pa.Array) -> RaggedArray:
        """Return each piece's token ids, writing them at the piece's byte offset and then removing the padding."""
        pieces = RaggedArray.of_texts(column)
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        ids = np.full(len(pieces.values), _NO_RANK, np.int32)

        exact_match_ids = (
            pc.index_in(column, self._vocabulary.as_binary())
            .fill_null(_NO_RANK)
            .to_numpy()
        )
        ids[starts] = exact_match_ids
        widths = np.where(
            exact_match_ids == _NO_RANK,
            1 << np.ceil(np.log2(lengths)).astype(np.int64),
            0,
        )
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full(
                (len(bucket), lengths[bucket].max() + 2), _NO_RANK, np.int32
            )
            token_mask = np.arange(matrix.shape[1] - 1) < lengths[bucket, None]
            matrix[:, 1:][token_mask] = self._byte_ids[
                pieces.values[ranges(starts[bucket], lengths[bucket])]
            ]
            for rows, merged in self._merge_rounds(matrix):
                token_mask = merged != _NO_RANK
                ids[ranges(starts[bucket[rows]], token_mask.sum(axis=1))] = merged[
                    token_mask
                ]
        for piece_idx in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            merged = self._merge_long_piece(pieces[piece_idx].tobytes())
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return RaggedArray(ids, pieces.offsets).keep(ids != _NO_RANK)

    def _merge_rounds(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges to rows padded at both ends, yielding row indices and token ids as rows finish."""
        rows = np.arange(len(matrix))
        ranks = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while True:
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_RANK
            if not active.all():
                yield rows[~active], matrix[~active]
                rows, matrix, ranks, merge_pos, merged = (
                    arr[active] for arr in (rows, matrix, ranks, merge_pos, merged)
                )
            if not len(rows):
                return
            row_idx = np.arange(len(rows))
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            matrix = np.where(before_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._pairs.ranks(
                matrix[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._pairs.ranks(
                merged, matrix[row_idx, merge_pos + 1]
            )

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Encode a piece too long for matrix merging, using a heap to apply the same merges in the same order."""
        token_ranks, size = self._rank_of, len(piece)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := token_ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start], end)
                push_candidate(start, token_ends[end])
        return [
            token_ranks[piece[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end
        ]
