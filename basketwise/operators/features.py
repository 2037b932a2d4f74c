"""Product features from descriptions (TF-IDF), and customer features from identity or purchase history."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.text import append_bigrams, words
from basketwise.operators.ordering import with_position
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize

DOCUMENT_KEYS = ("stock_code", "description")


@dataclass(frozen=True)
class TextSettings:
    """Vocabulary settings: whether to include bigrams, and the minimum and maximum document frequency."""

    word_pairs: bool = False
    min_documents: int = 1
    max_share: float = 1.0


ALL_UNIGRAMS = TextSettings()
COMMON_UNIGRAMS_AND_BIGRAMS = TextSettings(
    word_pairs=True, min_documents=5, max_share=0.7
)


def build_product_documents(lines: DataFrame) -> DataFrame:
    """Build the corpus of distinct (product, description) pairs. A product may have zero or more documents."""
    return lines.select(*DOCUMENT_KEYS).dropna().distinct()


def compute_term_frequencies(
    documents: DataFrame, stop_words: Collection[str] = (), word_pairs: bool = False
) -> DataFrame:
    """Return the term frequency ``tf`` per document and ``term``. Bigrams are built after stop word removal."""
    return _count_terms(documents, DOCUMENT_KEYS, stop_words, word_pairs)


def build_vocabulary(
    documents: DataFrame, stop_words: Collection[str], settings: TextSettings
) -> DataFrame:
    """Return a materialized vocabulary with each retained term's document frequency ``df`` and smoothed ``idf``.

    ``documents`` is scanned twice, so it should be materialized.
    """
    num_documents = documents.count()
    max_documents = math.floor(Fraction(str(settings.max_share)) * num_documents)
    terms = documents.select(
        F.explode(
            F.array_distinct(_extract_terms(stop_words, settings.word_pairs))
        ).alias("term")
    )
    vocabulary = (
        terms.groupBy("term")
        .agg(F.count("*").alias("df"))
        .where(F.col("df").between(settings.min_documents, max_documents))
    )
    return materialize(
        vocabulary.withColumn("idf", F.log((1 + num_documents) / (1 + F.col("df"))) + 1)
    )


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based index ``idx`` in ascending term order."""
    return with_position(vocabulary, ["term"]).select(
        "term", (F.col("position") - 1).alias("idx"), "df", "idf"
    )


def compute_tfidf(
    documents: DataFrame,
    vocabulary: DataFrame,
    stop_words: Collection[str] = (),
    word_pairs: bool = False,
) -> DataFrame:
    """Return L2-normalized TF-IDF weights, with one row per document and in-vocabulary term."""
    return _compute_tfidf_weights(
        documents, DOCUMENT_KEYS, vocabulary, stop_words, word_pairs
    )


def build_product_features(
    documents: DataFrame,
    vocabulary: DataFrame,
    stop_words: Collection[str] = (),
    word_pairs: bool = False,
) -> DataFrame:
    """Build one vector per product by summing its documents' TF-IDF vectors and L2-normalizing the result.

    Personalised descriptions can give a product an unbounded number of terms, so this avoids a per-product window.
    """
    # Key documents by hash to avoid repeating a long description on every term row.
    hashed_documents = documents.withColumn(
        "digest", F.unhex(F.sha2("description", 256))
    )
    weights = _compute_tfidf_weights(
        hashed_documents, ("stock_code", "digest"), vocabulary, stop_words, word_pairs
    )
    weight = F.col("weight")
    summed = materialize(
        weights.groupBy("stock_code", "term").agg(
            _deterministic_sum(weight).alias("weight")
        )
    )
    norms = summed.groupBy("stock_code").agg(
        F.sqrt(_deterministic_sum(weight * weight)).alias("length")
    )
    normalized = weight / F.col("length")
    return join_lookup(summed, norms, ["stock_code"]).select(
        "stock_code", "term", normalized.alias("weight")
    )


def fit_product_features(
    lines: DataFrame, stop_words: Collection[str], settings: TextSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and product features, scanning ``lines`` once.

    A product with no in-vocabulary terms gets a single row with a null term and weight 0.
    """
    descriptions = materialize(
        lines.select(*DOCUMENT_KEYS).dropna(subset="stock_code").distinct()
    )
    documents = descriptions.dropna()
    vocabulary = build_vocabulary(documents, stop_words, settings)
    weights = build_product_features(
        documents, vocabulary, stop_words, settings.word_pairs
    )
    products, with_terms = (
        df.select("stock_code").distinct() for df in (descriptions, weights)
    )
    without_terms = products.join(with_terms, "stock_code", "anti")
    return vocabulary, weights.unionByName(
        without_terms.withColumn("weight", F.lit(0.0)), allowMissingColumns=True
    )


def build_new_product_features(
    lines: DataFrame, known_products: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build unigram features from a saved vocabulary for products in ``lines`` but not in ``known_products``."""
    unmatched = join_lookup(
        lines.select(*DOCUMENT_KEYS),
        known_products.select("stock_code"),
        ["stock_code"],
        "anti",
    )
    return build_product_features(build_product_documents(unmatched), vocabulary)


def build_identity_features(pairs: DataFrame) -> DataFrame:
    """Build a one-hot feature from each customer's id."""
    customers = pairs.select("customer_id").distinct()
    return customers.withColumns(
        {"feature": F.col("customer_id").cast("string"), "weight": F.lit(1.0)}
    )


def build_history_features(pairs: DataFrame) -> DataFrame:
    """Build one binary feature per product a customer bought. ``pairs`` must be deduplicated."""
    return pairs.select(
        "customer_id", F.col("stock_code").alias("feature"), F.lit(1.0).alias("weight")
    )


def _extract_terms(stop_words: Collection[str], word_pairs: bool) -> Column:
    tokens = words(F.col("description"), stop_words)
    return append_bigrams(tokens) if word_pairs else tokens


def _count_terms(
    documents: DataFrame,
    keys: Sequence[str],
    stop_words: Collection[str],
    word_pairs: bool,
) -> DataFrame:
    terms = documents.select(
        *keys, F.explode(_extract_terms(stop_words, word_pairs)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def _compute_tfidf_weights(
    documents: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame,
    stop_words: Collection[str],
    word_pairs: bool,
) -> DataFrame:
    # Repartition by document up front so that term counting and normalization need no further shuffle.
    terms = _count_terms(documents.repartition(*keys), keys, stop_words, word_pairs)
    matched = join_lookup(
        terms, vocabulary.where("idf > 0").select("term", "idf"), ["term"]
    )
    weight = F.col("tf") * F.col("idf")
    # Sum in a fixed order so that identical documents get bit-identical norms.
    window = (
        Window.partitionBy(*keys)
        .orderBy("term")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched.select(
        *keys,
        "term",
        (weight / F.sqrt(F.sum(weight * weight).over(window))).alias("weight")
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum independently of row order, so that products with identical descriptions get identical weights."""
    return F.sum(value.cast("decimal(38,18)")).cast("double")
