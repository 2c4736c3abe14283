"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with hashes."""

import os

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm.bpe import BytePairCodec, encode_documents
from stockflow.llm.decontamination import build_contamination_report
from stockflow.llm.jaccard_join import find_near_duplicate_groups
from stockflow.llm.line_dedup import remove_similar_lines
from stockflow.llm.main_text import extract_main_text
from stockflow.llm.quality import score_quality, train_quality_model
from stockflow.llm.sharding import assign_shards
from stockflow.llm.substring_dedup import remove_repeated_substrings
from stockflow.llm.token_files import read_token_files, write_token_files
from stockflow.llm.warc import read_archives, write_archives
from stockflow.storage import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(vocab_dir, file_name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with payload deduplication and read back each page's record metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word similarity to an earlier line from each document."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's extraction wrapper."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with word-trigram Jaccard >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, shingle_words=3, threshold=0.9, count_links=True
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write Arrow token files and read back the offset, count and checksum of each document's token ids."""
    token_dir = scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, token_dir, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards, partitioned by length, source and language."""
    shards = assign_shards(
        read_table(spark, data_dir, "documents"),
        ["n_chars", "source", "lang"],
        n_shards=16,
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probability of being high quality, and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, returning hashes of the token ids and the decoded bytes."""
    codec = BytePairCodec.from_rank_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark: words covered and items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
