import pytest
from pyspark.sql import DataFrame

from stockflow.llm import runtime
from tests.llm.corpus import (
    Rows,
    frame,
    collect_sorted_rows,
    make_mixed_corpus,
    get_executed_plan,
    add_null_and_duplicate_ids,
)


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory) -> DataFrame:
    """Return a Parquet-backed corpus that includes all edge-case rows."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    frame(spark, add_null_and_duplicate_ids(make_mixed_corpus(seed=1))).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def rows(docs) -> Rows:
    return collect_sorted_rows(docs)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return frame(spark, [])


@pytest.fixture
def stored_steps(monkeypatch) -> list[tuple[str, str, int]]:
    """Record the purpose, physical plan and row count of every DataFrame materialized during the test."""
    steps = []
    original_materialize = runtime.materialize

    def materialize_and_record(df: DataFrame, purpose: str) -> DataFrame:
        materialized = original_materialize(df, purpose)
        steps.append((purpose, get_executed_plan(df), materialized.count()))
        return materialized

    monkeypatch.setattr(runtime, "materialize", materialize_and_record)
    return steps
