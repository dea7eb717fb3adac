import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.tables import SCHEMAS
from trackside.sources.scratch import store

ITEM = random_text(1, 30)
ORIGINAL = random_text(2, 300)
TEXTS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, replace_random_words(ORIGINAL, 1, 2)),
    (3, f"{random_text(3, 60)} {ITEM}"),
    (4, "buy now " * 60),
    (5, random_text(4, 30_000)),
    (None, random_text(5, 60)),
    *enumerate(EDGE_CASE_TEXTS, 100),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame([(1, ITEM)], SCHEMAS["benchmark"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS]
    docs = input_docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_ids_by_stage = [[1, 1, 2, 3, 5, None], [1, 3, 5, None], [1, 5, None]]
    for (_, stage), expected in zip(filters, expected_ids_by_stage, strict=True):
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert collect_sorted_tuples(docs, "doc_id") == sort_rows(zip(expected))
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == {1, 5, None}


def test_pipeline_handles_empty_corpus(spark, folder):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()
