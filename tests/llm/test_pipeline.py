import pytest

import corpus_pipeline
from basketwise.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import unpack_documents
from tests.llm.test_quality_classifier import LABELS_SCHEMA, graded_text

QUESTION = prose(20, 1000)
# The credential inserted into this template is fake.
LEAKED_SECRET_TEMPLATE = prose(150, 1001) + " password={} " + prose(150, 1002)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    long_text = prose(5000, 1003)
    injected_texts = [
        long_text,
        f"{long_text} more",
        graded_text(100),
        f"{prose(80, 1004)} {QUESTION}",
    ]
    injected_texts += [LEAKED_SECRET_TEMPLATE.format("9f2c4e7a1b8d03f6c5")]
    tables = {
        "documents": documents(spark, [*map(graded_text, range(200)), *injected_texts]),
        "labels": table(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(160)]),
        "benchmark": table(spark, "item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_end_to_end(spark, folder, vocabulary):
    texts = unpack_documents(corpus_pipeline.run(spark, folder).collect(), vocabulary)
    assert set(texts) == {*range(0, 200, 2), 200, 204}
    assert texts[204] == LEAKED_SECRET_TEMPLATE.format("[SECRET]") and texts[
        100
    ] == graded_text(100)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(50_000, 0)]],
    ids=["empty", "odd"],
)
def test_stages_preserve_schema_for_edge_case_and_empty_tables(
    spark, folder, vocabulary, texts
):
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts), source=None)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        docs = output_df
    segments = [
        segment for row in pack(spark, docs, folder).collect() for segment in row.pieces
    ]
    assert sum(segment.start == 0 for segment in segments) == (7 if texts else 0)
