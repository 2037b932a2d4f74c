import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.llm.words import (
    CHUNK_BYTES,
    WHITESPACE_BYTES,
    build_translation_table,
    split_words,
)

CASED_ALPHABET = build_translation_table(WHITESPACE_BYTES, lower_case=False)


def extract_words_and_hashes(texts):
    for words in split_words(pa.array(texts, pa.string()), CASED_ALPHABET):
        indices = np.arange(words.first[-1])
        pairs = list(zip(words.phrases(indices, indices + 1), words.hashes().tolist()))
        yield from (
            pairs[start:end] for start, end in zip(words.first, words.first[1:])
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\té\x00😀", max_size=40), max_size=6))
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts):
    tokenized = list(extract_words_and_hashes(texts))
    assert [[word.decode() for word, _ in doc] for doc in tokenized] == [
        re.findall("[^ \n\t]+", t or "") for t in texts
    ]
    pairs = {pair for doc in tokenized for pair in doc}
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_texts_are_not_split_across_chunks():
    texts = ["x " * CHUNK_BYTES, None, "y", "z" * CHUNK_BYTES]
    assert [len(doc) for doc in extract_words_and_hashes(texts)] == [
        CHUNK_BYTES,
        0,
        1,
        1,
    ]
