"""Product and customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import features
from basketwise.operators.interactions import get_purchased_pairs
from basketwise.queries import inputs
from basketwise.sources.storage import materialize

_WORDS_SQL = r"regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}')"


def _terms_sql(include_bigrams: bool) -> str:
    """Build the ``documents``, ``terms`` and unpruned ``vocabulary`` CTEs."""
    bigrams_sql = (
        "|| [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]"
        if include_bigrams
        else ""
    )
    return f"""
    documents AS (
        SELECT DISTINCT stock_code, description, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
        FROM invoice_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL
    ),
    worded AS (SELECT *, [w FOR w IN {_WORDS_SQL} IF NOT list_contains(stop_list, w)] AS words FROM documents),
    terms AS (
        SELECT stock_code, description, term, count(*) AS tf
        FROM (SELECT stock_code, description, unnest(words {bigrams_sql}) AS term FROM worded) GROUP BY ALL
    ),
    vocabulary AS (
        SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf, df >= 5 AND 10 * df <= 7 * n AS is_common
        FROM (SELECT term, count(*) AS df, (SELECT count(*) FROM documents) AS n FROM terms GROUP BY term)
    )"""


def _weights_sql(vocabulary_table: str) -> str:
    """Build the ``document_weights`` and ``product_weights`` CTEs from ``terms``."""
    return f"""
    document_weights AS (
        SELECT stock_code, description, term,
               tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY stock_code, description)) AS weight
        FROM terms JOIN {vocabulary_table} USING (term)
    ),
    product_weights AS (
        SELECT stock_code, term, total / sqrt(sum(total ** 2) OVER (PARTITION BY stock_code)) AS weight
        FROM (SELECT stock_code, term, sum(weight) AS total FROM document_weights GROUP BY ALL)
    )"""


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct descriptions of each product."""
    return features.build_product_documents(inputs.read_sales(spark, data_dir))


PRODUCT_DOCUMENTS_SQL = (
    f"WITH {_terms_sql(False)} SELECT stock_code, description FROM documents"
)


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram and bigram term frequencies for each description."""
    return features.compute_term_frequencies(
        product_documents(spark, data_dir), inputs.stop_words(spark, data_dir), True
    )


DESCRIPTION_TERMS_SQL = f"WITH {_terms_sql(True)} SELECT * FROM terms"


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unigram and bigram vocabulary with IDF weights, excluding rare and very common terms."""
    documents = materialize(product_documents(spark, data_dir))
    stop_words = inputs.stop_words(spark, data_dir)
    return features.with_term_index(
        features.build_vocabulary(
            documents, stop_words, features.COMMON_UNIGRAMS_AND_BIGRAMS
        )
    )


TERM_VOCABULARY_SQL = f"""
    WITH {_terms_sql(True)}
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx, df, idf FROM vocabulary WHERE is_common"""


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors for the descriptions, using the vocabulary from ``term_vocabulary``."""
    documents = materialize(product_documents(spark, data_dir))
    stop_words = inputs.stop_words(spark, data_dir)
    vocabulary = features.build_vocabulary(
        documents, stop_words, features.COMMON_UNIGRAMS_AND_BIGRAMS
    )
    return features.compute_tfidf(documents, vocabulary, stop_words, word_pairs=True)


DESCRIPTION_TFIDF_SQL = f"""
    WITH {_terms_sql(True)}, {_weights_sql("(FROM vocabulary WHERE is_common)")} SELECT * FROM document_weights"""


def product_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unigram TF-IDF vector per product. A product with no terms gets one row with a null term and weight 0."""
    sales = inputs.read_sales(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    _, weights = features.fit_product_features(sales, stop_words, features.ALL_UNIGRAMS)
    return weights


PRODUCT_TEXT_FEATURES_SQL = f"""
    WITH {_terms_sql(False)}, {_weights_sql("vocabulary")}
    SELECT stock_code, term, coalesce(weight, 0) AS weight
    FROM (SELECT DISTINCT stock_code FROM invoice_lines WHERE stock_code IS NOT NULL)
    LEFT JOIN product_weights USING (stock_code)"""


def new_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF vectors for exported products missing from the saved hybrid model, using its vocabulary."""
    model = inputs.load_saved_hybrid(spark, data_dir)
    return features.build_new_product_features(
        inputs.read_raw_invoice_lines(spark, data_dir), model.products, model.terms
    )


NEW_PRODUCT_FEATURES_SQL = f"""
    WITH documents AS (
        SELECT DISTINCT stock_code, description FROM raw_invoice_lines ANTI JOIN hybrid_products USING (stock_code)
        WHERE stock_code IS NOT NULL
    ),
    terms AS (
        SELECT stock_code, description, term, count(*) AS tf
        FROM (SELECT *, unnest({_WORDS_SQL}) AS term FROM documents) GROUP BY ALL
    ),
    {_weights_sql("hybrid_terms")}
    SELECT * FROM product_weights"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build identity and binary purchase history features for each customer."""
    pairs = get_purchased_pairs(inputs.read_sales(spark, data_dir))
    identity = features.build_identity_features(pairs).withColumn(
        "kind", F.lit("identity")
    )
    history = features.build_history_features(pairs).withColumn(
        "kind", F.lit("history")
    )
    return identity.unionByName(history).select(
        "customer_id", "kind", "feature", "weight"
    )


CUSTOMER_FEATURES_SQL = f"""
    WITH {inputs.PURCHASES_SQL}
    SELECT customer_id, 'identity' AS kind, customer_id::VARCHAR AS feature, 1::DOUBLE AS weight FROM purchases
    UNION SELECT customer_id, 'history', stock_code, 1 FROM purchases"""
