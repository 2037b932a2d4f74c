"""Per-text word, symbol and repetition counts, computed with built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwise.llm.columns import WORD_PATTERN, let, places, total

SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_statistics(text: Column, ngram_size: int = 5) -> Column:
    """Return a struct of five counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points in them;
    - ``n_symbols``: characters typical of markup and spam;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any n-gram of ``ngram_size`` words that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    starts = places(F.size(words) - (ngram_size - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        span_lengths = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                F.get(sorted_starts, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return total(span_lengths)

    # A cheap hash check rules out repeats in most texts. Only the rest need their n-grams sorted and compared as text.
    may_repeat = (
        let(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start))),
            _count_duplicates,
        )
        > 0
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return F.when(
        may_repeat,
        let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words),
    ).otherwise(0)
