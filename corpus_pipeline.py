"""Pipeline stages that convert raw documents into token ids for training.

Each stage takes the previous stage's output and the data directory, which also contains the `labels`
and `benchmark` tables. All stages except the last preserve their input columns, regardless of name.
Every stage processes the full text of each document and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.bpe import BytePairCodec, encode_documents
from stockflow.llm.decontamination import drop_contaminated
from stockflow.llm.jaccard_join import drop_near_duplicates
from stockflow.llm.line_dedup import remove_similar_lines
from stockflow.llm.quality import filter_by_quality, train_quality_model
from stockflow.llm.queries import RANK_FILE, read_table, vocabulary_path
from stockflow.llm.runtime import store, working_space
from stockflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the classifier trained on `labels`.

    Null and empty texts fail the base rules. Only the text is evaluated, so null ids, duplicate ids
    and duplicate rows pass through.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Null and empty texts are kept. Null ids sort last, and rows with the same id and text get the same result.
    """
    return remove_similar_lines(docs, drop_emptied=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps the row with the lowest id (nulls last). Exact duplicate rows also form a cluster.
    Null and empty texts are never clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Null ids, duplicate ids and duplicate rows pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, BPE token `ids` and `n_tokens` for every row, including duplicates.

    Null and empty texts produce no tokens.
    """
    codec = BytePairCodec.from_rank_file(vocabulary_path(RANK_FILE))
    return encode_documents(docs, codec).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with working_space() as store_output:
        for name, stage in PIPELINE_STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir), name)
        name, stage = PIPELINE_STAGES[-1]
        return store_output(stage(spark, docs, sf_dir), name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and encode a corpus."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
