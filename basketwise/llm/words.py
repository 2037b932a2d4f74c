"""Vectorized word tokenization of Arrow text batches, run on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITESPACE_BYTES = b" \t\n\v\f\r"
# Texts are processed in chunks of about this size, which bounds the working arrays and keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19
# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def build_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte translation table that optionally lower-cases A-Z, and then maps the separators to spaces."""
    separators, all_bytes = set(separators), bytes(range(256))
    return bytes(
        SPACE if byte in separators else byte
        for byte in (all_bytes.lower() if lower_case else all_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def expand_group_indexes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` holds each word followed by one space. Word ``i`` begins at byte ``starts[i]``, and text ``t`` spans the
    word indexes ``[first[t], first[t + 1])``.
    """

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def phrases(self, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each ``[begin, end)`` range of word indexes."""
        byte_starts, data = self.starts[begins], self.data
        byte_ends = np.maximum(self.starts[ends] - 1, byte_starts)
        return [
            data[start:stop]
            for start, stop in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, computed eight bytes at a time."""
        padded = self.data + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        offsets = self.starts[:-1]
        remaining = np.diff(self.starts) - 1
        hashes = remaining.astype(np.uint64)
        active = np.arange(len(remaining))
        while len(active):
            digits = uint64_view[offsets] & byte_masks[np.minimum(remaining, 8)]
            hashes[active] = hashes[active] * np.uint64(HASH_BASE) + digits
            still_active = np.flatnonzero(remaining > 8)
            active = active[still_active]
            offsets = offsets[still_active] + 8
            remaining = remaining[still_active] - 8
        return splitmix64(hashes)


def split_words(texts: pa.Array, translation_table: bytes) -> Iterator[WordBatch]:
    """Tokenize the texts in order, yielding one batch per chunk of whole texts. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for begin, end in zip(bounds, bounds[1:]):
        yield _split_chunk(texts[begin:end].to_pylist(), translation_table)


def _split_chunk(texts: list[bytes], translation_table: bytes) -> WordBatch:
    raw = np.frombuffer(b" ".join([*texts, b""]).translate(translation_table), np.uint8)
    in_word = raw != SPACE
    prev_in_word = np.concatenate([[False], in_word])[:-1]
    word_ends = np.flatnonzero(prev_in_word & ~in_word)
    data = raw[in_word | prev_in_word]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return WordBatch(data.tobytes(), starts, np.searchsorted(word_ends, text_starts))
