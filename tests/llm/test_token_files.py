from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockflow.llm.queries import TOKENIZER_FILE, vocabulary_path
from stockflow.llm.token_files import SequenceFile, read_token_files, write_token_files
from tests.llm.corpus import frame


def _expected_token_ids(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def _read_token_rows(spark, token_dir: str) -> list[tuple]:
    rows = read_token_files(spark, token_dir).orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_preserves_document_order_across_files(
    spark, docs, rows, tmp_path, many_partitions, name, end_id
):
    token_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        docs, token_dir, vocabulary_path(name), end_id, sequence_length=100
    )
    token_ids = _expected_token_ids(name, [text for _, text in rows], end_id)
    offsets = accumulate(map(len, token_ids), initial=0)

    assert manifest_df.count() > 4
    assert _read_token_rows(spark, token_dir) == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    texts = ["Hello there!!  <|endoftext|> it's\n\n me", None, "!"]
    token_dir = tmp_path / "tokens"
    docs_df = frame(spark, list(enumerate(texts)))
    (manifest_row,) = write_token_files(
        docs_df, str(token_dir), vocabulary_path(TOKENIZER_FILE), 0, sequence_length=8
    ).collect()
    expected = sum(_expected_token_ids(TOKENIZER_FILE, texts, 0), [])

    allocated_before = pa.total_allocated_bytes()
    sequences = SequenceFile(str(token_dir / manifest_row.file))
    loaded = [sequences[index] for index in range(len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 8 and ids.dtype == np.uint16 and not ids.flags.owndata
        for ids, mask in loaded
    )
    assert [
        token for ids, mask in loaded for token in ids[mask.to_pylist()]
    ] == expected
    assert (manifest_row.n_tokens, manifest_row.n_sequences) == (
        len(expected),
        len(sequences),
    )

    (token_dir / "part-000000-of-a-lost-executor.arrows").write_bytes(
        (token_dir / manifest_row.file).read_bytes()[:100]
    )
    assert len(_read_token_rows(spark, str(token_dir))) == len(texts)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(token_dir), vocabulary_path(TOKENIZER_FILE), 0)


def test_empty_input_writes_no_files(spark, no_docs, tmp_path):
    assert write_token_files(
        no_docs, str(tmp_path / "tokens"), vocabulary_path(TOKENIZER_FILE), 0
    ).isEmpty()
    assert _read_token_rows(spark, str(tmp_path / "tokens")) == []
