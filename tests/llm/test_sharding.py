import zlib
from collections import defaultdict

from stockflow.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import frame

_DIMENSIONS = ["n_chars", "source", "lang"]


def _assert_balanced_and_contiguous(assignments, n_shards: int) -> None:
    sorted_by_slot = sorted(assignments, key=lambda row: row.slot)
    shards = [
        [row for row in sorted_by_slot if row.shard == shard]
        for shard in range(n_shards)
    ]
    mean_shard_size = sum(row["size"] for row in assignments) / n_shards
    max_doc_size = max(row["size"] for row in assignments)
    assert sum(map(len, shards)) == len(assignments)
    for shard in shards:
        sort_keys = [(row.doc_id is None, row.doc_id) for row in shard]
        assert abs(sum(row["size"] for row in shard) - mean_shard_size) <= max_doc_size
        assert [row.slot for row in shard] == list(
            range(len(shard))
        ) and sort_keys == sorted(sort_keys)


def test_assigns_each_edge_case_row_once_and_colocates_identical_texts(docs, rows):
    assignments = assign_shards(docs, _DIMENSIONS, n_shards=3).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        shards_by_checksum[row.text_crc32].add(row.shard)

    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows],
    )
    _assert_balanced_and_contiguous(assignments, 3)
    assert all(
        len(shards) == 1 for checksum, shards in shards_by_checksum.items() if checksum
    )


def test_splits_skewed_group_and_derives_shard_count_from_target_bytes(
    spark, many_partitions
):
    rows = [
        (doc_id, "copy " * 9 if doc_id % 2 else "x" * (doc_id % 89) + str(doc_id))
        for doc_id in range(900)
    ]
    assignments = assign_shards(
        frame(spark, rows + [rows[0]] * 300), _DIMENSIONS, target_bytes=10_000
    ).collect()
    _assert_balanced_and_contiguous(assignments, 5)


def test_splits_along_widest_dimension(spark, tmp_path):
    grid_df = spark.range(64).selectExpr(
        "id", "lpad(id, 2)", "100 + id % 8", "100 + id DIV 8"
    )
    grid_df = grid_df.toDF("doc_id", "text", "x", "shard")
    write_shards(grid_df, str(tmp_path / "shards"), ["x", "shard"], n_shards=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    quadrants_df = written_df.selectExpr(
        "shard", "document.x < 104 AS left", "document.shard < 104 AS top"
    )
    assert [
        row["count"]
        for row in quadrants_df.groupBy(*quadrants_df.columns).count().collect()
    ] == [16] * 4


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, _DIMENSIONS, n_shards=2).collect() == []
