import random

import numpy as np
import pytest

from stockflow.llm.quality import filter_by_quality, score_quality, train_quality_model
from stockflow.llm.queries import read_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, get_executed_plan, prose


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS text", "1 AS good"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    # Simulate low-quality documents by deliberately corrupting generated prose.
    rows = [
        (doc_id, prose(rng, 50).replace(" ", " " if doc_id % 3 else "### "))
        for doc_id in range(150)
    ]
    labels = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(160)]
    docs_df = frame(spark, [*rows, rows[0], (None, "x"), (151, None), (152, "")])
    return train_quality_model(
        docs_df,
        _make_labels_df(spark, [*labels, labels[1], (2, 0), (None, 1), (4, None)]),
    )


def test_metrics_match_brute_force_without_shuffle(docs, rows, model):
    scored_df = score_quality(docs, model)
    actual = scored_df.collect()

    assert_same_rows(
        [row[:7] for row in actual],
        [(i, *brute_force.compute_quality_metrics(text)) for i, text in rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_classifier_rejects_low_quality_text_that_passes_base_rules(spark, model):
    clean_text = prose(random.Random(6), 80)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, clean_text.replace(" ", "### ")),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    docs_df = frame(spark, rows)
    filtered_df = filter_by_quality(docs_df, model)

    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), rows[:3])


def test_classifier_is_accurate_and_calibrated_on_holdout_set(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.drop("toxic").filter("doc_id % 2 = 0"), max_rows=1000
    )
    holdout_df = labels_df.filter("doc_id % 2 = 1")
    scored_df = (
        score_quality(docs_df.join(holdout_df, "doc_id"), model)
        .join(holdout_df, "doc_id")
        .filter("NOT base_failed")
    )
    is_kept, probability, quality = np.array(
        scored_df.select("kept", "probability", "quality").collect(), float
    ).T

    assert is_kept[quality == 1].mean() > 0.99 and is_kept[quality == 0].mean() < 0.05
    assert (
        abs(probability.mean() - quality.mean()) < 0.02
        and np.mean((probability - quality) ** 2) < 0.01
    )


def test_rejects_toxic_and_keeps_clean_documents_in_holdout_set(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    holdout_df = labels_df.filter("doc_id % 4 = 0 AND quality = 1")
    scored_df = (
        score_quality(docs_df.join(holdout_df, "doc_id"), model)
        .join(holdout_df, "doc_id")
        .filter("NOT base_failed")
    )
    is_kept, toxicity, is_toxic = np.array(
        scored_df.select("kept", "toxicity", "toxic").collect(), float
    ).T

    assert is_kept[is_toxic == 0].mean() > 0.99 and is_kept[is_toxic == 1].mean() < 0.1
    assert abs(toxicity.mean() - is_toxic.mean()) < 0.02


def test_rejects_document_of_any_length_with_single_toxic_word(spark):
    rng = random.Random(7)
    # "blorf" is a made-up placeholder for a toxic word.
    rows = [
        (doc_id, prose(rng, 40) + " blorf" * (doc_id % 4 == 0)) for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(201)] + [
        (1, 1, 1),
        (2, 1, None),
        (201, 1, None),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = train_quality_model(frame(spark, [*rows, (200, None), (201, "")]), labels)
    long_text = " ".join(f"{prose(rng, 3)} {index}" for index in range(5000))
    docs_df = frame(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} Blorf!"),
            (3, f"blorf, {prose(rng, 30)}"),
            (4, None),
            (5, ""),
        ],
    )

    assert [row.doc_id for row in filter_by_quality(docs_df, model).collect()] == [1]
    assert sorted(
        row.doc_id
        for row in filter_by_quality(docs_df, model, max_toxicity=1).collect()
    ) == [1, 2, 3]


def test_falls_back_to_base_rules_without_both_label_classes(spark, docs, no_docs):
    model = train_quality_model(no_docs, _make_labels_df(spark, []))
    assert score_quality(docs, model).filter("kept = base_failed").isEmpty()
    assert score_quality(no_docs, model).collect() == []
