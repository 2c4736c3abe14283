import random

import pytest

import corpus_pipeline
from stockflow.llm.bpe import BytePairCodec, decode_documents
from stockflow.llm.queries import RANK_FILE, vocabulary_path
from tests.llm.corpus import frame, prose

_RNG = random.Random(8)
_CLEAN_DOCS = {
    doc_id: "\n".join(prose(_RNG, 40) for _ in range(3)) for doc_id in range(60)
}
_ITEM, _FRESH = prose(_RNG, 15), prose(_RNG, 50)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    # Simulate low-quality documents by deliberately corrupting generated prose.
    low_quality_docs = {
        doc_id: prose(_RNG, 60).replace(" ", " | ") for doc_id in range(100, 130)
    }
    injected_docs = {
        200: _CLEAN_DOCS[0],
        201: f"{_CLEAN_DOCS[1].splitlines()[0]}\n{_FRESH}",
        202: _CLEAN_DOCS[2].replace("\n", " "),
        203: f"{prose(_RNG, 40)} {_ITEM}",
        204: None,
        205: "too short",
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in _CLEAN_DOCS))
        for doc_id in {**_CLEAN_DOCS, **low_quality_docs}
        if doc_id % 3
    ]
    frame(
        spark, list({**_CLEAN_DOCS, **low_quality_docs, **injected_docs}.items())
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, _ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    codec = BytePairCodec.from_rank_file(vocabulary_path(RANK_FILE))
    decoded = decode_documents(corpus_pipeline.run(spark, data_dir), codec).collect()
    assert sorted((doc_id, data.decode()) for doc_id, data in decoded) == [
        *_CLEAN_DOCS.items(),
        (201, _FRESH),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, docs, no_docs, data_dir, name, stage
):
    result_df = stage(spark, docs, data_dir)
    assert 0 < result_df.count() <= docs.count()
    assert (
        result_df.dtypes == docs.dtypes
        or name == corpus_pipeline.PIPELINE_STAGES[-1][0]
    )
    assert stage(spark, no_docs, data_dir).collect() == []
