"""Compare the digest queries on the sample tables against plain Python reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stockflow.llm import queries
from stockflow.llm.bpe import SPLIT_PATTERN, BytePairCodec
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return collect_sorted_rows(queries.read_table(spark, sample_dir, "documents"))


def _sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_page_main_texts(spark, sample_dir):
    expected = []
    for page_id, url, page in queries.read_table(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir).collect(), expected)


def test_near_duplicate_components(spark, sample_dir, sample):
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert_same_rows(actual, brute_force.near_duplicate_groups(sample, 3, 90))


def test_token_file_index(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(queries.TOKENIZER_FILE))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in sample
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(sample, offsets, token_ids)
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir).collect(), expected)


def test_repeated_substrings(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            _sha256(deduped_bytes),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force.remove_duplicate_substrings(
            sample, 100
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir).collect(), expected)


def test_quality_verdicts(spark, sample_dir, sample):
    actual = [row[:7] for row in queries.quality_verdicts(spark, sample_dir).collect()]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force.compute_quality_metrics(text))
            for doc_id, text in sample
        ],
    )


def test_byte_pair_round_trip(spark, sample_dir, sample):
    tokens = BytePairCodec.from_rank_file(
        queries.vocabulary_path(queries.RANK_FILE)
    ).tokens
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, len(ids), _sha256(",".join(map(str, ids))), _sha256(text))
        for doc_id, text in sample
        for ids in [reference_encoding.encode_ordinary(text)]
    ]
    assert_same_rows(
        queries.byte_pair_round_trip(spark, sample_dir).collect(), expected
    )


def test_benchmark_contamination(spark, sample_dir, sample):
    benchmark = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(matches),
            len(item_ids),
            _sha256(",".join(sorted(map(str, item_ids)))),
            bool(matches),
        )
        for doc_id, n_words, matches, item_ids in brute_force.contamination(
            sample, benchmark, 10
        )
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).collect(), expected
    )
