"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "tie",
    "row",
    "line",
    "size",
    "kept",
    "slot",
    "shard",
    "words",
    "window",
    "data",
    "score",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ta ri po é ßa ño 日 Zu The".split()


def make_vocabulary(size: int) -> list[str]:
    rng = random.Random(size)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


def prose(
    rng: random.Random,
    n_words: int,
    vocabulary: Sequence[str] = tuple(make_vocabulary(3000)),
) -> str:
    """Generate random text with a skewed word frequency distribution, as in natural language."""
    return " ".join(
        vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def make_mixed_corpus(seed: int) -> Rows:
    """Generate a corpus of unique documents, exact duplicates and near-duplicates.

    It also includes a large near-duplicate cluster, shared passages, a long document and edge-case texts.
    """
    rng = random.Random(seed)
    footer = prose(rng, 9)
    passage = prose(rng, 60)
    cluster_text = prose(rng, 90)
    texts: list[str | None] = []
    for _ in range(50):
        n_lines = rng.randint(1, 4)
        lines = [
            prose(rng, rng.choice([1, 2, 4, 9, 20, 45, 90, 260]))
            for _ in range(n_lines)
        ]
        texts.append(
            "\n".join(lines + rng.choice([[], [], [footer], [passage], ["", lines[0]]]))
        )
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 4, 9]))
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 5)) for _ in range(90)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    long_text = prose(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        "ab " * 400,
        "x" * 3000,
    ]
    texts += [texts[3].upper(), texts[4].replace(" ", "\t ")]
    texts += [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "One",
        "one two",
        "one  two",
        "a\x00b 😀 c\x0bd\x0ce\r\n",
    ]
    ids = rng.sample(range(-5, 1000), len(texts) - 1) + [2**62]
    return list(zip(ids, texts))


def add_null_and_duplicate_ids(rows: Rows) -> Rows:
    """Return `rows` plus rows with null IDs, rows with duplicate IDs and exact duplicate rows."""
    rng = random.Random(0)
    (first_id, first_text), (second_id, second_text), (_, third_text) = rows[:3]
    extra_rows = [
        (None, first_text),
        (None, prose(rng, 40)),
        (None, None),
        (first_id, third_text),
        (first_id, None),
    ]
    return rows + extra_rows + [(second_id, second_text)] * 2


def frame(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a document DataFrame with partly null metadata and extra columns to test for name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.select(
        "*",
        expr("element_at(array('en', 'de', NULL), pmod(hash(text), 3) + 1) AS lang"),
        expr("concat('src', doc_id % 4) AS source"),
        expr("bigint(length(text)) AS n_chars"),
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_sorted_rows(docs: DataFrame) -> Rows:
    """Collect rows in the order the operators use: by ID with nulls last, then by text hash."""
    sorted_docs = docs.orderBy(col("doc_id").asc_nulls_last(), xxhash64("text"))
    return [tuple(row) for row in sorted_docs.select("doc_id", "text").collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
