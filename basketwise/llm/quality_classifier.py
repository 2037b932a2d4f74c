"""Document quality classifier: random-indexing word vectors, pooled per document and fed to a calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import named, text_or_empty
from basketwise.llm.network import Network, fit_network
from basketwise.llm.random_indexing import (
    RandomIndexingSettings,
    WordVectors,
    fit_word_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted word vectors and classifier network. If ``network`` is None, every text gets ``fixed_score``."""

    vectors: WordVectors | None = None
    network: Network | None = None
    fixed_score: float = 1.0

    def probability(self, text: Column) -> Column:
        """Predict the probability of label 1 from the text alone."""
        vectors, network = self.vectors, self.network
        if network is None:
            return F.lit(self.fixed_score)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            # Round off floating-point noise, which depends on the other rows in the batched matrix product.
            return pa.array(network.probabilities(vectors.pool(texts)).round(9))

        return predict_quality(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    indexing: RandomIndexingSettings = RandomIndexingSettings(),
    hidden_units: int = 32,
    steps: int = 3000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit word vectors on all documents and train the network on at most ``max_examples`` labelled ones.

    Examples are sampled by id hash, so the model doesn't depend on row order or partitioning. Labels other than 0 and
    1, null ids and ids without a document are ignored. Duplicate ids count once, with their lowest label and one of
    their texts. If all examples have the same label, that label is the score for every text. With no examples, every
    score is 1, so no documents are rejected by default.
    """
    doc_id = named(id_column).alias("id")
    label = named(label_column).cast("double")
    texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
    valid_labels = (
        labels.where(label.isin(0, 1)).groupBy(doc_id).agg(F.min(label).alias("label"))
    )
    sample = (
        valid_labels.join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    sample = sample.toArrow()
    classes = sample["label"].unique().to_pylist()
    if len(classes) < 2:
        return QualityModel(fixed_score=min(classes, default=1.0))

    vectors = fit_word_vectors(texts, indexing)
    features, targets = _collect_training_examples(
        texts.join(F.broadcast(docs.sparkSession.createDataFrame(sample)), "id"),
        vectors,
    )
    pa.default_memory_pool().release_unused()
    return QualityModel(
        vectors, fit_network(features, targets, hidden_units, steps, indexing.seed)
    )


def _collect_training_examples(
    labelled_docs: DataFrame, vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for a bounded set of ids, sorted by id. Pooling runs on the executors."""

    @F.arrow_udf("binary")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in vectors.pool(batch)], pa.binary())

    examples = labelled_docs.select(
        "id", "label", extract_features("text").alias("features")
    )
    table = (
        examples.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = np.stack(
        [np.frombuffer(row.as_buffer(), np.float32) for row in table["features"]]
    )
    return features, table["label"].to_numpy()


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Texts are never truncated, and no shuffle is needed. Null is treated as an empty string and scored normally.
    Identical texts get identical scores, and empty input returns an empty result.
    """
    scored = docs.withColumn("score", model.probability(text_or_empty(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows for which ``score_quality`` predicts 1, leaving them unchanged."""
    return docs.where(model.probability(text_or_empty(text_column)) >= threshold)
