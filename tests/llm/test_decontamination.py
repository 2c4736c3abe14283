import re

import pytest

from stockflow.llm import decontamination
from stockflow.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    remove_contaminated_spans,
)
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame


def _make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS window"
    )


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_HASHES, 0])
def test_report_matches_brute_force(
    spark, docs, rows, monkeypatch, stored_steps, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_limit)
    long_doc_words = [text.split() for _, text in rows if text and len(text) > 600]
    items = [
        (i, ", ".join(words[20 : 23 + 2 * i]))
        for i, words in enumerate(long_doc_words[:12])
    ]
    items += [
        (3, "ONE-two"),
        items[5],
        (40, items[5][1]),
        (None, " ".join(long_doc_words[20][:10])),
        (41, None),
        (42, "?!"),
    ]

    report = build_contamination_report(docs, _make_benchmark_df(spark, items))
    assert_same_rows(report.collect(), brute_force.contamination(rows, items, 10))
    assert not re.search(
        "Python|Pandas|Arrow", "".join(plan for _, plan, _ in stored_steps)
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = _make_benchmark_df(spark, [(1, "what is two plus two"), (2, "Ä b")])
    rows = [
        (1, "¿ Quiz: WHAT is two, plus... done"),
        (2, "what is one"),
        (2, "(Ä b)"),
        (None, "ä b"),
    ]
    rows += [(4, None), (5, "")]
    docs = frame(spark, [*rows, rows[0], rows[1]])
    redacted = remove_contaminated_spans(docs, benchmark, 3)
    filtered = drop_contaminated(docs, benchmark, 3)

    clean_rows = [rows[1], rows[1], *rows[3:]]
    assert redacted.dtypes == filtered.dtypes == docs.dtypes
    assert_same_rows(filtered.select("doc_id", "text").collect(), clean_rows)
    assert_same_rows(
        redacted.select("doc_id", "text").collect(),
        [*clean_rows, (2, "("), *[(1, "¿ Quiz: done")] * 2],
    )


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        build_contamination_report(
            no_docs, _make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    report = build_contamination_report(
        frame(spark, [(1, "a b")]), _make_benchmark_df(spark, [])
    )
    assert_same_rows(report.collect(), [(1, 2, [], [])])
