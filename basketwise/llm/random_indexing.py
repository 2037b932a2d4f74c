"""Random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005) with per-document pooling.

Every word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors across
the corpus. Words are hashed into a fixed number of rows, so the embedding table's size doesn't depend on the corpus.
Word shapes, such as "uppercase letters followed by two exclamation marks", are embedded the same way and act as a
fallback for words too rare to have an informative vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from basketwise.llm.columns import text_or_empty
from basketwise.llm.tallies import aggregate_counts
from basketwise.llm.words import (
    WHITESPACE_BYTES,
    WordBatch,
    build_translation_table,
    split_words,
    expand_group_indexes,
)

CASED_TRANSLATION_TABLE = build_translation_table(WHITESPACE_BYTES, lower_case=False)
# Byte classes used to encode word shapes. All other bytes share one additional class.
BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    b"0123456789",
    range(128, 256),
    b".",
    b",;:",
    b"!?",
)
NUM_WORD_SHAPES = (len(BYTE_CLASSES) + 1) ** 4
PASSAGE_WORDS = 32
PASSAGES_PER_BATCH = 128
# Limit the embedding table's size because it is broadcast (four bytes per cell).
MAX_CELLS = 1 << 24


@dataclass(frozen=True)
class RandomIndexingSettings:
    """Settings for the number of word hash buckets, the vector dimensions and the context window size on each side."""

    word_rows: int = 1 << 15
    dimensions: int = 64
    reach: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if (self.word_rows + NUM_WORD_SHAPES) * self.dimensions > MAX_CELLS:
            raise ValueError(f"the vector table may have at most {MAX_CELLS} cells")

    def rows(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the table row indexes for each word and its shape (the classes of its first two and last two bytes)."""
        byte_to_class = np.zeros(256, np.int64)
        for class_id, byte_values in enumerate(BYTE_CLASSES, start=1):
            byte_to_class[list(byte_values)] = class_id
        data = np.frombuffer(words.data, np.uint8)
        first = words.starts[:-1]
        last = words.starts[1:] - 2
        shapes = np.zeros(len(first), np.int64)
        for offsets in (
            first,
            np.minimum(first + 1, last),
            np.maximum(last - 1, first),
            last,
        ):
            shapes = shapes * (len(BYTE_CLASSES) + 1) + byte_to_class[data[offsets]]
        return (words.hashes() % np.uint64(self.word_rows)).astype(
            np.int64
        ), self.word_rows + shapes

    def index_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two distinct dimensions in which each row's index vector is +1 and -1."""
        rng = np.random.RandomState(self.seed)
        num_rows = self.word_rows + NUM_WORD_SHAPES
        positive_dims = rng.randint(self.dimensions, size=num_rows)
        return (
            positive_dims,
            (positive_dims + rng.randint(1, self.dimensions, size=num_rows))
            % self.dimensions,
        )


@dataclass(frozen=True)
class WordVectors:
    """Fitted word vectors. ``table`` is the broadcast embedding table, with one vector per row defined by ``indexing``."""

    indexing: RandomIndexingSettings
    table: Broadcast

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, without truncation. Texts with no words get a zero vector.

        Each text is split into evenly sized passages. A passage's features are the mean vectors and mean similarities
        of its words and of their shapes. These are mean- and max-pooled across passages, so a low-quality passage is
        detectable even in a long text.
        """
        return np.concatenate(
            [
                self._pool_run(words)
                for words in split_words(texts, CASED_TRANSLATION_TABLE)
            ]
        )

    def _pool_run(self, words: WordBatch) -> np.ndarray:
        passage_counts = -(-words.counts // PASSAGE_WORDS)
        text_indexes, positions = expand_group_indexes(passage_counts)
        starts, ends = (
            words.first[text_indexes]
            + np.stack([positions, positions + 1])
            * words.counts[text_indexes]
            // passage_counts[text_indexes]
        )
        features = np.hstack(
            [self._describe(rows, starts, ends) for rows in self.indexing.rows(words)]
        )
        pooled = np.zeros((len(passage_counts), 2 * features.shape[1]), np.float32)
        has_words = passage_counts > 0
        text_offsets = np.flatnonzero(positions == 0)
        means = (
            np.add.reduceat(features, text_offsets) / passage_counts[has_words, None]
        )
        pooled[has_words] = np.hstack(
            [means, np.maximum.reduceat(features, text_offsets)]
        )
        return pooled

    def _describe(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's mean vector, mean adjacent-word similarity and mean pairwise word similarity."""
        features = np.empty((len(starts), self.indexing.dimensions + 2), np.float32)
        for batch_start in range(0, len(starts), PASSAGES_PER_BATCH):
            batch = slice(batch_start, batch_start + PASSAGES_PER_BATCH)
            positions = starts[batch, None] + np.arange(PASSAGE_WORDS)
            sizes = ends[batch] - starts[batch]
            vectors = self.table.value.take(rows.take(positions, mode="clip"), axis=0)
            vectors[positions >= ends[batch, None]] = 0
            sums = np.einsum("pwd->pd", vectors)
            adjacent_similarity = np.einsum(
                "pwd,pwd->p", vectors[:, 1:], vectors[:, :-1]
            ) / np.maximum(sizes - 1, 1)
            pairwise_similarity = (np.square(sums).sum(axis=1) - sizes) / np.maximum(
                sizes * (sizes - 1), 1
            )
            features[batch] = np.column_stack(
                [sums / sizes[:, None], adjacent_similarity, pairwise_similarity]
            )
        return features


def fit_word_vectors(
    docs: DataFrame,
    indexing: RandomIndexingSettings = RandomIndexingSettings(),
    text_column: str = "text",
) -> WordVectors:
    """Fit word vectors by summing context vectors over the whole corpus, in one pass with no text shuffle.

    A word's vector is the L2-normalised sum of its context vector and its index vector. The index vector distinguishes
    words with identical contexts and is the only component for out-of-vocabulary words.
    """
    dimensions = indexing.dimensions

    def add_contexts(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
        flat_contexts, (positive_dims, negative_dims) = (
            contexts.ravel(),
            indexing.index_cells(),
        )
        for words in split_words(batch.column(0), CASED_TRANSLATION_TABLE):
            _, positions = expand_group_indexes(words.counts)
            for rows in indexing.rows(words):
                for offset in range(1, indexing.reach + 1):
                    right_indexes = np.flatnonzero(positions >= offset)
                    pair = rows[right_indexes - offset], rows[right_indexes]
                    for word, neighbour in (pair, pair[::-1]):
                        np.add.at(
                            flat_contexts,
                            word * dimensions + positive_dims[neighbour],
                            1,
                        )
                        np.add.at(
                            flat_contexts,
                            word * dimensions + negative_dims[neighbour],
                            -1,
                        )

    contexts = aggregate_counts(
        docs.select(text_or_empty(text_column)),
        (indexing.word_rows + NUM_WORD_SHAPES, dimensions),
        add_contexts,
    )
    table = _l2_normalize(contexts.astype(np.float32))
    for index_dims, sign in zip(indexing.index_cells(), (1, -1)):
        table[np.arange(len(table)), index_dims] += sign / np.sqrt(2)
    return WordVectors(
        indexing, docs.sparkSession.sparkContext.broadcast(_l2_normalize(table))
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("rd,rd->r", vectors, vectors, dtype=np.float64))
    vectors /= np.maximum(norms, 1e-9)[:, None]
    return vectors
