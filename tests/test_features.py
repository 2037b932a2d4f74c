import pytest

from basketwise.operators import features
from basketwise.schemas import create_small_dataframe
from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "stock_code string, description string"


def test_tfidf_matches_hand_computed_weights(spark):
    documents_df = create_small_dataframe(
        spark,
        [("1", "RED MUG"), ("2", "BLUE MUG"), ("3", "THE RED BAG")],
        DOCUMENTS_SCHEMA,
    )
    vocabulary_df = features.build_vocabulary(
        documents_df, {"the"}, features.ALL_UNIGRAMS
    )
    rows = features.compute_tfidf(documents_df, vocabulary_df, {"the"}).collect()
    weights = {(row.stock_code, row.term): row.weight for row in rows}
    expected = {("1", "red"): 0.707107, ("2", "blue"): 0.795961, ("3", "bag"): 0.795961}
    expected |= {("1", "mug"): 0.707107, ("2", "mug"): 0.605349, ("3", "red"): 0.605349}
    assert weights == pytest.approx(expected, abs=1e-6)


def test_bigrams_span_stop_words_single_characters_and_punctuation(spark):
    documents_df = create_small_dataframe(
        spark, [("1", "Tin of x, TIN-mug")], DOCUMENTS_SCHEMA
    )
    terms_df = features.compute_term_frequencies(documents_df, {"of"}, word_pairs=True)
    assert_same_rows(
        terms_df.select("term", "tf"),
        [("tin", 2), ("mug", 1), ("tin tin", 1), ("tin mug", 1)],
    )


def test_long_description_is_not_truncated(spark):
    terms_df = features.compute_term_frequencies(
        create_small_dataframe(
            spark, [("1", "tin " * 5000 + "last")], DOCUMENTS_SCHEMA
        ),
        word_pairs=True,
    )
    assert_same_rows(
        terms_df.select("term", "tf"),
        [("tin", 5000), ("last", 1), ("tin tin", 4999), ("tin last", 1)],
    )


def test_document_frequency_bounds_are_inclusive(spark):
    # In floating point, 0.7 * 90 falls just short of 63.
    texts = [
        " ".join(f"in{doc_freq}" for doc_freq in (4, 5, 63, 64) if doc_id < doc_freq)
        for doc_id in range(90)
    ]
    documents = [(str(doc_id), text) for doc_id, text in enumerate(texts)]
    settings = features.TextSettings(min_documents=5, max_share=0.7)
    vocabulary_df = features.build_vocabulary(
        create_small_dataframe(spark, documents, DOCUMENTS_SCHEMA), (), settings
    )
    assert_same_rows(vocabulary_df.select("term"), [("in5",), ("in63",)])
