import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import substring_dedup
from stockflow.llm.substring_dedup import remove_repeated_substrings
from stockflow.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame

_BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"ab", b"\0", b"\xff", b"abcabd", b"a" * 40]
)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60) | st.lists(_BYTE_FRAGMENTS, max_size=60).map(b"".join))
def test_suffix_array_and_lcp_match_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == expected

    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(np.frombuffer(data, np.uint8), suffix_array)[
            suffix_array
        ].tolist()
        == expected_lcp
    )


def _collect_rows(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "crowd"), [(100, substring_dedup.CROWDED_ANCHOR), (13, 3)]
)
def test_matches_brute_force_over_many_shards(docs, rows, monkeypatch, window, crowd):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", crowd)
    actual = _collect_rows(remove_repeated_substrings(docs, window))
    assert_same_rows(actual, brute_force.remove_duplicate_substrings(rows, window))


def test_duplicates_require_min_length_may_overlap_and_never_span_documents(spark):
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=300))
    rows = [
        (1, text[:150]),
        (2, text[150:]),
        (3, text[51:249]),
        (4, f"<{text[:100]}>"),
        (5, "z" * 101),
        (6, "y" * 100),
    ]
    rows.append((7, text[:100] + text[200:]))
    removed_spans = {
        row[0]: row[2]
        for row in _collect_rows(remove_repeated_substrings(frame(spark, rows)))
    }
    assert removed_spans == {
        1: [],
        2: [],
        3: [],
        4: [(1, 101)],
        5: [(1, 101)],
        6: [],
        7: [(0, 200)],
    }


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_substrings(no_docs).collect() == []
