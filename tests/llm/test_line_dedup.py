import random
import re

import pytest

from stockflow.llm.line_dedup import remove_similar_lines
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    frame,
    get_executed_plan,
    prose,
)


@pytest.mark.parametrize(("least", "bits"), [(80, 20), (55, 8)])
def test_matches_brute_force_regardless_of_rarity_table_size(docs, rows, least, bits):
    result_df = remove_similar_lines(docs, least / 100, rarity_bits=bits)
    actual = result_df.collect()

    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in actual], brute_force.without_similar_lines(rows, least)
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in actual
    )
    assert {row[-len(CONFLICTING_COLUMNS) :] for row in actual} == {CONFLICTING_COLUMNS}


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d\n\nb\ta  d c\r"),
        (2, "a b c d e"),
        (3, "a b c d e f\n \nx y z"),
        (4, "x y z w"),
        (5, None),
        (6, " "),
    ]
    deduped_df = remove_similar_lines(frame(spark, rows), drop_emptied=True).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduped_df.collect(),
        [(1, "a b c d\n"), (3, " \nx y z"), (4, "x y z w"), (5, None), (6, " ")],
    )


def test_length_filter_boundary_is_inclusive_at_every_line_length(spark):
    rows, expected = [], []
    for size in range(4, 260):
        for extra_words in (0, 1):
            words = [
                f"{size}-{extra_words}-{n}"
                for n in range(size + size // 4 + extra_words)
            ]
            pair = [" ".join(words[:size]), " ".join(words)][:: 1 if size % 2 else -1]
            expected += [len(rows), len(rows) + 1][: 1 + extra_words]
            rows += list(enumerate(pair, len(rows)))

    deduped_df = remove_similar_lines(frame(spark, rows), drop_emptied=True)
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected


def test_large_near_duplicate_cluster_needs_few_candidate_pairs_and_no_python_udfs(
    spark, stored_steps, tmp_path
):
    rng = random.Random(3)
    line = prose(rng, 120)
    rows = [(doc_id, apply_random_edits(rng, line, 2)) for doc_id in range(600)]
    frame(spark, rows).write.parquet(str(tmp_path / "docs"))
    result_df = remove_similar_lines(
        spark.read.parquet(str(tmp_path / "docs")), drop_emptied=True
    )

    assert [row.doc_id for row in result_df.collect()] == [0]
    assert sum(
        count for step_name, _, count in stored_steps if step_name == "pairs"
    ) < 10 * len(rows)
    plans = get_executed_plan(result_df) + "".join(plan for _, plan, _ in stored_steps)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plans)
    assert "AS token_of" not in plans, "the table of tokens is copied into every row"


def test_counting_and_sketching_share_one_scan(docs, stored_steps, configure):
    # Disable AQE so that reused exchanges appear in the plan before execution.
    configure({"spark.sql.adaptive.enabled": "false"})
    remove_similar_lines(docs)

    (plan,) = [plan for step_name, plan, _ in stored_steps if step_name == "lines"]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_words_with_colliding_hashes_remain_distinct(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    collision_query = "SELECT min(word), max(word) FROM {words} GROUP BY hash(word) HAVING count(*) > 1"
    word_a, word_b = spark.sql(collision_query, words=words_df).first()
    rows = [
        (1, f"{word_a} x"),
        (2, f"{word_b} x"),
        (3, f"{word_a} {word_b} c d"),
        (4, f"{word_a} {word_b} c d e"),
    ]

    deduped_df = remove_similar_lines(frame(spark, rows), drop_emptied=True).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df.collect(), rows[:3])


def test_empty_input_returns_no_rows(no_docs):
    assert remove_similar_lines(no_docs).collect() == []


def test_rejects_threshold_with_unsupported_precision(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(no_docs, 0.805)
