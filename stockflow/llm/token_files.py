"""Read and write token ids as Arrow stream files of fixed-length sequences that can be memory-mapped for training.

A folder contains one file per range partition of documents, and a Parquet `manifest` listing the files in order.
Only files in the manifest are valid; a lost executor may leave orphan files behind. Each row is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- `attention_mask`: a fixed-size list of booleans, false for padding;
- `documents`: the `doc_id` and `position` of each document that starts in the sequence.

Documents are packed contiguously and may span sequences. A record batch contains whole
documents, about a million tokens in total, and only its last sequence is padded.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stockflow.llm.arrays import RaggedArray, lengths_to_offsets
from stockflow.llm.documents import ROW_KEY, with_row_key
from stockflow.llm.runtime import (
    read_manifest,
    map_partitions,
    resolve_new_folder_uri,
    open_file,
    slices,
    task_file,
)
from stockflow.llm.word_cache import BATCH_BYTES, WordCache, is_word_start

_WORDS_PER_CALL = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write to a new folder in `doc_id` order. Return the manifest.

    `tokenizer_file` is a local JSON file in the `tokenizers` format. No special tokens are added, and special token
    strings in the input are encoded as plain text. Null and empty texts produce only the end id, and long texts span
    as many sequences as needed. Null ids sort last, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "The sequence length must be positive, and the end id a non-negative 32-bit integer"
        )
    spark = docs.sparkSession
    uri = resolve_new_folder_uri(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(
        _TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = broadcast_encoder.value
        id_dtype = np.uint16 if max(encoder.largest_id, end_id) < 2**16 else np.uint32
        packed_batches = (
            _pack_sequences(
                chunk["doc_id"],
                encoder.encode(chunk["text"]),
                end_id,
                sequence_length,
                id_dtype,
            )
            for batch in batches
            for chunk in slices(batch, "text", BATCH_BYTES)
        )
        if (first_batch := next(packed_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        n_sequences = 0
        n_tokens = 0
        with task_file(uri, partition_id, ".arrows") as (
            filename,
            stream,
        ), pa.ipc.new_stream(stream, first_batch.schema) as writer:
            for sequences in chain([first_batch], packed_batches):
                writer.write_batch(sequences)
                n_sequences += len(sequences)
                n_tokens += sequences["attention_mask"].flatten().true_count
        yield [[partition_id], [filename], [n_sequences], [n_tokens]]

    sorted_docs = (
        with_row_key(docs)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .select("doc_id", "text")
    )
    files = map_partitions(
        sorted_docs,
        write_partition,
        "part int, file string, n_sequences long, n_tokens long",
    )
    # This unpartitioned window runs in a single task, but there is only one row per file.
    offset_exprs = (
        f"sum(n_{unit}s) OVER (ORDER BY part) - n_{unit}s AS first_{unit}"
        for unit in ("sequence", "token")
    )
    files.selectExpr("*", *offset_exprs).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start`, `n_tokens`, and `ids` as little-endian 32-bit integers.

    `start` is the document's global token offset, excluding padding. Each document includes its end id.
    """
    files = read_manifest(spark, folder).select("uri", "first_token")
    return map_partitions(
        files, _read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


class SequenceFile:
    """Zero-copy random access to the sequences in a local, memory-mapped file."""

    def __init__(self, path: str):
        self._table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence."""
        return (
            self._table["input_ids"][index].values.to_numpy(),
            self._table["attention_mask"][index].values,
        )


class _TextEncoder:
    """A tokenizer that is serialized as its JSON definition and lazily initialized once per worker."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.largest_id + 1)
            ]
        )

    @cached_property
    def _cache(self) -> WordCache | None:
        """A word cache for plain byte-level BPE, where a word's encoding is context-independent; otherwise None."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        is_cacheable = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and isinstance(model, BPE)
            and not (
                pre_tokenizer.add_prefix_space or model.dropout or tokenizer.normalizer
            )
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        )
        return WordCache(self._encode_words) if is_cacheable else None

    def encode(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_texts(column)
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        ids = [
            np.array(encoding.ids, np.int32)
            for text in texts.as_strings()
            for encoding in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        return RaggedArray(
            np.concatenate([np.empty(0, np.int32), *ids]),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode batches of concatenated words, then split the token ids back into words by byte offset."""
        starts = words.offsets[:-1]
        continues_batch = is_word_start(words.values)[starts] & (words.lengths > 1)
        continues_batch[::_WORDS_PER_CALL] = False
        ids = self._encode_each(
            RaggedArray(
                words.values, np.append(starts[~continues_batch], len(words.values))
            )
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )


def _pack_sequences(
    doc_ids: pa.Array, ids: RaggedArray, end_id: int, seq_len: int, id_dtype: type
) -> pa.RecordBatch:
    tokens = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
    padded = np.pad(tokens, (0, -len(tokens) % seq_len), constant_values=end_id)
    doc_starts = ids.offsets[:-1] + np.arange(len(ids))
    doc_entries = pa.StructArray.from_arrays(
        [doc_ids, (doc_starts % seq_len).astype(np.int32)], ["doc_id", "position"]
    )
    entry_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(padded) + 1, seq_len)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(tokens)), seq_len
            ),
            "documents": pa.ListArray.from_arrays(entry_offsets, doc_entries),
        }
    )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = file["first_token"]
        with open_file(file["uri"]) as stream:
            for sequences in pa.ipc.open_stream(stream):
                tokens = (
                    sequences["input_ids"]
                    .flatten()
                    .filter(sequences["attention_mask"].flatten())
                    .to_numpy()
                )
                doc_ids, positions = sequences["documents"].flatten().flatten()
                row_indices = pc.list_parent_indices(sequences["documents"]).to_numpy()
                doc_offsets = np.append(
                    row_indices * sequences["input_ids"].type.list_size
                    + positions.to_numpy(),
                    len(tokens),
                )
                ids = RaggedArray(tokens.astype("<u4").view(np.uint8), 4 * doc_offsets)
                yield [
                    doc_ids,
                    token_offset + doc_offsets[:-1],
                    np.diff(doc_offsets),
                    ids.as_binary(),
                ]
                token_offset += len(tokens)
