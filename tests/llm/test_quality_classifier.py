import zlib

import numpy as np
import pytest

from basketwise.llm import queries
from basketwise.llm.network import fit_temperature, fit_network
from basketwise.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from basketwise.llm.random_indexing import RandomIndexingSettings, fit_word_vectors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_INDEXING = RandomIndexingSettings(word_rows=4096, dimensions=32)


def graded_text(number):
    """Return clean prose for even numbers and deliberately corrupted text for odd numbers."""
    words = prose(40 + number, number).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:5] for _ in range(20)),
    ]
    return corrupted[number % 3] if number % 2 else " ".join(words)


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    held_out = scores[scores.held_out].merge(
        queries.read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_model_is_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    texts = [
        *map(graded_text, range(200)),
        graded_text(0),
        prose(200_000, 0),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(200), 0, 300, *[None] * len(EDGE_CASE_TEXTS)])
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, 1 - n % 2) for n in range(150)]
        + [(0, 1), (151, None), (None, 0), (999, 0)],
    )
    models = [
        fit_quality_model(df, labels, max_examples=120, indexing=SMALL_INDEXING)
        for df in (docs, docs.repartition(5))
    ]
    first, second = (score_quality(docs, model).collect() for model in models)
    assert first == second and all(0 <= row.score <= 1 for row in first)
    assert [row.predicted for row in first[150:202]] == [1, 0] * 25 + [1, 1]
    filtered_df = keep_good_documents(docs, models[0])
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.predicted for row in first
    )
    assert score_quality(docs.limit(0), models[0]).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([(0, 0), (9, 1)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a", "b"])
    model = fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert {row.score for row in score_quality(docs, model).collect()} == {score}


def test_words_with_same_context_have_similar_vectors(spark):
    corpus = documents(
        spark, ["my small cat sleeps well", "my small dog sleeps well", "a b tax c d"]
    )
    vectors = fit_word_vectors(corpus)
    cat, dog, tax = vectors.pool(
        documents(spark, ["cat", "dog", "tax"]).toArrow()["text"].combine_chunks()
    )[:, :64]
    assert cat @ dog > 0.4 > abs(cat @ tax)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000], hidden=16, steps=2000, seed=0)
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.06)
