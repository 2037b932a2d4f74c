"""Tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from basketwise.llm.words import SPACE

# The pre-tokenization regex that byte-level BPE vocabularies of the GPT-2 family are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
WORD_START_PATTERN = r"^ [^\p{Z}\p{Cc}]"
# BPE merging is quadratic in word length, so longer runs without a space are encoded in chunks.
MAX_RUN_CHARS = 8192


@dataclass(frozen=True)
class Vocabulary:
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a BPE rank file, by default from ``TOKENIZER_DIR``. Executors don't need a copy of the file."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, one past the highest id in the vocabulary."""
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts, each ending in ``end_of_text``, and the count per text.

        The space before a word is always a token boundary, so each distinct word is encoded only once.
        """
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = _is_word_start(data)
        is_boundary[text_starts] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        tokens = self._encode_each(words.dictionary).take(words.indices)
        token_offsets = tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_starts)
        ]
        return (
            np.insert(tokens.values.to_numpy(), token_offsets[1:], self.end_of_text),
            np.diff(token_offsets) + 1,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Space-prefixed words within the length limit are encoded as one string, then split again by byte length.
        """
        encoding = self.encoding()
        is_batchable = pc.match_substring_regex(words, WORD_START_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_batchable = is_batchable & (
            pc.binary_length(words).to_numpy() <= MAX_RUN_CHARS
        )
        batch_words = words.filter(is_batchable)
        fallback_words = words.filter(~is_batchable)
        tokens = encoding.encode_to_numpy(
            "".join(batch_words.to_numpy(zero_copy_only=False))
        ).astype(np.int32)
        token_lengths = np.zeros(self.end_of_text, np.int64)
        token_lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        ends = np.searchsorted(
            token_lengths[tokens].cumsum(),
            pc.binary_length(batch_words).to_numpy().cumsum(),
            "right",
        )
        batch_tokens = pa.LargeListArray.from_arrays(np.append(0, ends), tokens)
        fallback_tokens = pa.array(
            [_encode_run(encoding, word) for word in fallback_words.to_pylist()],
            batch_tokens.type,
        )
        return pa.concat_arrays([batch_tokens, fallback_tokens]).take(
            np.argsort(np.argsort(~is_batchable, kind="stable"))
        )


def _is_word_start(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a byte that cannot start whitespace."""
    raw = np.frombuffer(data + b"  ", np.uint8)
    next_bytes = raw[1:]
    is_start = (raw[:-1] == SPACE) & (next_bytes > SPACE)
    for lead_byte in WHITESPACE_LEAD_BYTES:
        is_start &= next_bytes != lead_byte
    return is_start


def _encode_run(encoding: tiktoken.Encoding, run: str) -> list[int]:
    chunks = (
        run[start : start + MAX_RUN_CHARS]
        for start in range(0, len(run), MAX_RUN_CHARS)
    )
    return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]
