"""Tokenization and bigram extraction for product descriptions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a sequence of two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def words(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Split text into lowercase tokens and remove stop words, preserving order."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))
        if stop_words
        else tokens
    )


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def with_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        bigrams = F.zip_with(
            unigrams,
            next_tokens,
            lambda first, second: F.concat(first, F.lit(" "), second),
        )
        return F.concat(unigrams, F.array_compact(bigrams))

    # Bind the tokens to a lambda argument so the expression is evaluated only once.
    return F.transform(F.array(tokens), with_bigrams)[0]
