import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import jaccard_join
from stockflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_prefix_signatures,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, prose


def test_groups_and_link_counts_match_brute_force_across_blocks(
    docs, rows, monkeypatch, stored_steps
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1024)
    expected = brute_force.near_duplicate_groups(rows, 3, 90)

    assert_same_rows(
        find_near_duplicate_groups(docs, 3, 0.9, count_links=True).collect(), expected
    )
    (n_link_rows,) = (count for purpose, _, count in stored_steps if purpose == "links")
    assert n_link_rows < sum(row[3] for row in expected)


def test_skipping_already_connected_blocks_preserves_groups(docs, rows):
    expected = [row[:3] for row in brute_force.near_duplicate_groups(rows, 1, 60)]
    assert_same_rows(find_near_duplicate_groups(docs, 1, 0.6).collect(), expected)


def test_deduplication_keeps_one_row_per_group(docs, rows):
    rows_with_id = [row for row in rows if row[0] is not None]
    groups = zip(rows_with_id, brute_force.near_duplicate_groups(rows_with_id, 5, 80))
    expected, seen = [], set()
    for row, (doc_id, n_shingles, component_id, _) in groups:
        if not n_shingles or (doc_id == component_id and row not in seen):
            expected.append(row)
        seen.add(row)
    deduplicated = drop_near_duplicates(docs.filter("doc_id IS NOT NULL"))

    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (doc_id, " ".join(words[:length]))
        for doc_id, length in [(4, 11), (3, 12), (2, 13), (1, 9)]
    ]
    groups = find_near_duplicate_groups(
        frame(spark, [*rows, (0, prose(random.Random(0), 30))]), 3, 0.9
    ).filter("doc_id > 0")
    assert_same_rows(groups.collect(), [(4, 9, 2), (3, 10, 2), (2, 11, 2), (1, 7, 1)])


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(10, 100), st.randoms(use_true_random=True))
def test_similar_sets_share_signature_when_rarest_shingles_differ(
    n_union, threshold_percent, rng
):
    min_level = rng.choice([1, 20, 50])
    sorted_tokens = sorted(
        (rng.randint(min_level, 60), rng.getrandbits(63)) for _ in range(n_union)
    )
    n_different = n_union + threshold_percent * n_union // -100
    bias = rng.choice([0, 0.5, 1])
    sides = [rng.random() < bias for _ in range(n_different)]
    signatures = []
    for side in (False, True):
        exclusive_tokens = [
            token
            for token, token_side in zip(sorted_tokens, sides)
            if token_side == side
        ]
        levels, shingles = map(
            np.array, zip(*exclusive_tokens, *sorted_tokens[n_different:])
        )
        signatures.append(
            set(compute_prefix_signatures(shingles, levels, threshold_percent))
        )
    assert signatures[0] & signatures[1]


def test_frequent_shingles_yield_linear_number_of_composite_signatures():
    shingles = np.random.default_rng(0).integers(0, 2**62, 20_000)
    rare_signatures, frequent_signatures = (
        set(compute_prefix_signatures(shingles, np.full(len(shingles), level), 90))
        for level in (4, 60)
    )

    assert len(rare_signatures) == 2001 and rare_signatures <= set(shingles.tolist())
    assert len(frequent_signatures) < 4 * len(
        shingles
    ) and frequent_signatures.isdisjoint(shingles.tolist())
