import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import word_cache
from stockflow.llm.arrays import RaggedArray
from stockflow.llm.bpe import (
    MAX_MATRIX_WIDTH,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from stockflow.llm.queries import RANK_FILE, vocabulary_path
from tests.comparison import assert_same_rows

_EDGE_CASE_TEXT = st.text(" \n\t\r\x0b\x1c\x85  　'stlre1²é日😀!\x00«—", max_size=40)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(vocabulary_path(RANK_FILE))


def _make_tiktoken_encoder(codec: BytePairCodec):
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(codec):
    return _make_tiktoken_encoder(codec)


def _encode(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    return (
        codec.encode(RaggedArray.of_texts(pa.array(texts, pa.string())))
        .as_lists()
        .to_pylist()
    )


def test_document_encoding_matches_tiktoken_and_round_trips(
    docs, rows, codec, expected_ids
):
    encoded = encode_documents(docs, codec, with_decoded=True)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]

    assert_same_rows(encoded.collect(), expected)
    assert_same_rows(
        decode_documents(encoded, codec).collect(),
        [(row[0], row[2]) for row in expected],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        _EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        max_size=8,
    )
)
def test_arbitrary_text_matches_tiktoken(codec, expected_ids, texts):
    assert _encode(codec, texts) == [expected_ids(text) for text in texts]


def test_pretokens_at_and_above_max_matrix_width_match_tiktoken(codec, expected_ids):
    letters = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    lengths = (MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 20_000)
    texts = [text[:length] for text in (letters, "a" * 20_000) for length in lengths]
    assert _encode(codec, texts) == [expected_ids(text) for text in texts]


def test_ties_merge_leftmost_and_exact_vocabulary_matches_skip_merging(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 2)
    small_codec = BytePairCodec(
        [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    )
    texts = ["aaa", "xyz", "xyzz", "aa aaa aaaa a"]

    assert _encode(small_codec, texts)[:3] == [[256, 97], [257], [120, 121, 122, 122]]
    assert _encode(small_codec, texts[::-1]) == [
        _make_tiktoken_encoder(small_codec)(text) for text in texts[::-1]
    ]


def test_decode_skips_null_and_unknown_token_ids(spark, codec):
    (token_id,) = _encode(codec, ["a"])[0]
    encoded_rows = [(1, None), (2, []), (None, [token_id, None, -1, 10**6])]
    encoded = spark.createDataFrame(encoded_rows, "doc_id long, ids array<int>")
    assert_same_rows(
        decode_documents(encoded, codec).collect(), [(1, b""), (2, b""), (None, b"a")]
    )


def test_empty_input_returns_no_rows(no_docs, codec):
    assert encode_documents(no_docs, codec).collect() == []
