"""Word-level tokenization cache that avoids re-encoding frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from stockflow.llm.arrays import RaggedArray

MAX_WORDS = 400_000
MAX_BYTES = 8 << 20
BATCH_BYTES = 4 << 20

# The UTF-8 leading bytes of all Unicode whitespace characters, plus a few control codes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end offset, marking the last space before each word."""
    mask = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    mask[space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]] = True
    return mask


class WordCache:
    """Caches token ids for an encoder whose pre-tokenizer always splits at the last space before a word.

    The standard byte-level BPE pattern does this, so splitting a text at those spaces does not change its token ids.
    When full, the cache evicts the least frequently used words until it is at most half full.
    """

    def __init__(self, encode_words: Callable[[RaggedArray], RaggedArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        is_boundary = is_word_start(texts.values)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, RaggedArray(texts.values, word_offsets).as_binary()]
        ).dictionary_encode()
        word_indices = dict_encoded.indices.to_numpy()[n_cached:]
        new_ids = self._encode_words(
            RaggedArray.of_texts(dict_encoded.dictionary[n_cached:])
        )
        id_offsets = np.concatenate(
            [self._ids.offsets, self._ids.offsets[-1] + new_ids.offsets[1:]]
        )
        self._words, self._ids = dict_encoded.dictionary, RaggedArray(
            np.concatenate([self._ids.values, new_ids.values]), id_offsets
        )
        self._uses = np.pad(self._uses, (0, len(new_ids))) + np.bincount(
            word_indices, minlength=len(self._words)
        )

        ids = self._ids.expand(
            RaggedArray(word_indices, np.searchsorted(word_offsets, texts.offsets))
        )
        self._make_room()
        return ids

    def _make_room(self) -> None:
        word_sizes = RaggedArray.of_texts(self._words).lengths
        if len(word_sizes) > MAX_WORDS or word_sizes.sum() > MAX_BYTES:
            keep_indices = np.argsort(-self._uses)[: MAX_WORDS // 2]
            keep_indices = keep_indices[
                np.cumsum(word_sizes[keep_indices]) <= MAX_BYTES // 2
            ]
            self._words, self._uses = (
                self._words.take(keep_indices),
                self._uses[keep_indices],
            )
            self._ids = self._ids.expand(
                RaggedArray(keep_indices, np.arange(len(keep_indices) + 1))
            )
