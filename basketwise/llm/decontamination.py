"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum word k-gram hash in each sliding window. A window shared
by a document and an item has the same fingerprint on both sides, so joining on fingerprints has no false negatives.
Each candidate match is then extended in both directions to its enclosing windows. Comparing the window text removes
false positives, and merging the matching windows gives the exact overlapping spans.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import attach, let, places, row_key, text_or_empty, total
from basketwise.llm.words import (
    HASH_BASE,
    WordBatch,
    build_translation_table,
    splitmix64,
    split_words,
    expand_group_indexes,
)
from basketwise.operators.skew import join_lookup, join_salted, get_unused_column_name
from basketwise.sources.storage import materialize

# All non-alphanumeric ASCII characters are word delimiters.
WORD_TRANSLATION_TABLE = build_translation_table(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], lower_case=True
)
# Bitmap filter sizing: approximate bits per benchmark fingerprint, and a cap of 32 MiB in 64-bit cells.
SIEVE_BITS_EACH, MAX_SIEVE_CELLS = 4096, 1 << 22
ANCHOR_FIELDS = ["fingerprint", "width", "position", "before", "gram", "after"]
WINNOWED_SCHEMA = (
    "n_words long, anchors array<struct<"
    "fingerprint: long, width: long, position: long, before: binary, gram: binary, after: binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's benchmark overlap: its id, ``n_words``, matching ``spans``, ``n_hit`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. Every occurrence of ``window_words`` consecutive words from an item is detected;
    shorter items must match in full. ``gram_words`` affects only performance. Spans are sorted, disjoint, zero-based
    word ranges from ``begin`` (inclusive) to ``end`` (exclusive), and ``n_hit`` is their total word count.
    ``item_ids`` is the sorted list of matched item ids.

    Null and empty texts have no words and never match. Items with a null id produce spans but are omitted from
    ``item_ids``, and duplicate items count once. Duplicate documents each produce a row. Other columns are ignored.
    An empty benchmark produces no matches, and empty ``docs`` produces an empty result.
    """
    winnowed, matches = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words, id_column, text_column
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array())
        n_hit = total(F.transform(spans, lambda span: span["end"] - span["begin"]))
        return {
            "spans": spans,
            "n_hit": n_hit,
            "item_ids": F.coalesce(match["item_ids"], F.array()),
        }

    annotated = attach(
        winnowed.select("key", "n_words"), F.col("key"), matches, build_result_columns
    )
    return annotated.select(
        F.col("key.id").alias(id_column), "n_words", "spans", "n_hit", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` detects a span, and return the rest unchanged."""
    _, matches = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words, id_column, text_column
    )
    join_key = get_unused_column_name("_key", docs)
    keyed_docs = docs.withColumn(
        join_key, row_key(id_column, text_or_empty(text_column))
    )
    return join_lookup(
        keyed_docs, matches.select(F.col("key").alias(join_key)), [join_key], "anti"
    ).drop(join_key)


def winnow(
    hashes: np.ndarray, word_counts: np.ndarray, width: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams across all windows of ``width`` words.

    Ties go to the rightmost k-gram. ``hashes`` holds the concatenated word hashes of several texts, whose lengths are
    given by ``word_counts``. Windows never cross text boundaries.
    """
    n_windows = len(hashes) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram_hashes = np.full(len(hashes) - gram_words + 1, width, np.uint64)
    for offset in range(gram_words):
        gram_hashes = (
            gram_hashes * np.uint64(HASH_BASE)
            + hashes[offset : offset + len(gram_hashes)]
        )
    gram_hashes = splitmix64(gram_hashes)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, width - gram_words + 1):
        candidates = gram_hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    valid_starts = np.flatnonzero(
        expand_group_indexes(word_counts)[1][width - 1 :] >= width - 1
    )
    positions = valid_starts + min_offsets[valid_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, gram_hashes[positions]


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_width: int,
    gram_words: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: winnowed documents and their benchmark matches.

    The first has ``key`` and ``n_words`` for every row. The second has ``spans`` and ``item_ids`` per matched key.
    """
    if not 1 <= gram_words <= max_width:
        raise ValueError("a k-gram must have at least one word and fit into the window")
    items = benchmark.select(
        "item_id",
        _extract_anchors(
            text_or_empty("text"), range(1, max_width + 1), gram_words
        ).alias("item"),
    )
    item_anchors = materialize(
        items.select("item_id", F.inline("item.anchors")).drop("position").distinct()
    )
    counts_by_width = dict(item_anchors.groupBy("width").count().collect())
    bitmap = _build_bitmap_filter(item_anchors, sum(counts_by_width.values()))

    text = text_or_empty(text_column)
    doc_anchors = _extract_anchors(
        text, list(counts_by_width), gram_words, bitmap
    ).alias("doc")
    winnowed = materialize(
        docs.select(row_key(id_column, text).alias("key"), doc_anchors).select(
            "key", "doc.*"
        )
    )
    bitmap.unpersist()

    # Deduplicate contexts so a widely quoted passage is extended only once, then join back to all its occurrences.
    occurrences = winnowed.select("key", F.inline("anchors"))
    context_columns = ["fingerprint", "width", "before", "gram", "after"]
    matches = materialize(
        _extend_matches(occurrences.select(context_columns).distinct(), item_anchors)
    )
    hits = join_lookup(occurrences, matches, context_columns).select(
        "key", "position", "width", F.inline("matches")
    )
    begin = F.col("position") - F.col("back")
    span = F.struct(begin.alias("begin"), (begin + F.col("width")).alias("end"))
    doc_matches = hits.groupBy("key").agg(
        _merge_spans(F.collect_set(span)).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return winnowed, materialize(doc_matches)


def _build_bitmap_filter(item_anchors: DataFrame, n_anchors: int) -> Broadcast:
    """Build and broadcast a bitmap of the benchmark fingerprints.

    It filters out nearly all non-matching fingerprints before the join, with no false negatives.
    """
    n_cells = min(
        1 << (n_anchors * SIEVE_BITS_EACH // 64).bit_length(), MAX_SIEVE_CELLS
    )
    cell = (
        F.shiftrightunsigned("fingerprint", 6)
        .bitwiseAND(F.lit(n_cells - 1))
        .alias("cell")
    )
    bitmasks = (
        item_anchors.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.uint64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    return item_anchors.sparkSession.sparkContext.broadcast(bitmap)


def _extract_anchors(
    text: Column,
    widths: Sequence[int],
    gram_words: int,
    bitmap: Broadcast | None = None,
) -> Column:
    """Return a struct of ``n_words`` and ``anchors``: the selected k-grams with the context their windows can cover.

    Documents are winnowed at every width and filtered by ``bitmap``. Benchmark items, for which ``bitmap`` is None,
    use only the largest width that fits their word count.
    """

    def select_fingerprints(words: WordBatch) -> Iterator[np.ndarray]:
        hashes = words.hashes()
        for width in widths:
            positions, fingerprints = winnow(
                hashes, words.counts, width, min(gram_words, width)
            )
            row_idx = np.searchsorted(words.first, positions, side="right") - 1
            if bitmap is None:
                mask = np.minimum(words.counts[row_idx], max(widths)) == width
            else:
                cells = bitmap.value[
                    fingerprints >> np.uint64(6) & np.uint64(len(bitmap.value) - 1)
                ]
                mask = (cells >> (fingerprints & np.uint64(63)) & np.uint64(1)).astype(
                    bool
                )
            yield np.stack(
                [
                    row_idx,
                    positions,
                    fingerprints.view(np.int64),
                    np.full(len(mask), width),
                ]
            )[:, mask]

    def build_anchors(words: WordBatch) -> pa.Array:
        selected = np.hstack([np.empty((4, 0), np.int64), *select_fingerprints(words)])
        row_idx, begins, fingerprints, width = selected[
            :, np.argsort(selected[0], kind="stable")
        ]
        ends = begins + np.minimum(gram_words, width)
        low = np.maximum(ends - width, words.first[row_idx])
        high = np.minimum(begins + width, words.first[row_idx + 1])
        phrases = [
            pa.array(words.phrases(*span), pa.binary())
            for span in pairwise([low, begins, ends, high])
        ]
        fields = [fingerprints, width, begins - words.first[row_idx], *phrases]
        offsets = np.searchsorted(row_idx, np.arange(len(words.first))).astype(np.int32)
        anchors = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ANCHOR_FIELDS)
        )
        return pa.StructArray.from_arrays(
            [words.counts, anchors], ["n_words", "anchors"]
        )

    @F.arrow_udf(WINNOWED_SCHEMA)
    def winnow_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_anchors(words)
                for words in split_words(texts, WORD_TRANSLATION_TABLE)
            ]
        )

    return winnow_texts(text)


def _extend_matches(contexts: DataFrame, item_anchors: DataFrame) -> DataFrame:
    """Add ``matches``: the items sharing a full window around the k-gram, each with the window's ``back`` offset.

    Candidates are expanded to windows before the join. A common phrase that appears in different contexts across many
    items and documents therefore produces a few rows per occurrence instead of one per item-document pair.
    """
    item_fingerprints = materialize(item_anchors.select("fingerprint").distinct())
    doc_windows = join_lookup(
        contexts, item_fingerprints, ["fingerprint"], "semi"
    ).select("*", _explode_windows())
    item_windows = (
        item_anchors.select("fingerprint", "item_id", _explode_windows())
        .drop("back")
        .distinct()
    )
    pairs = join_salted(doc_windows, item_windows, ["fingerprint", "window"])
    return pairs.groupBy(contexts.columns).agg(
        F.collect_set(F.struct("item_id", "back")).alias("matches")
    )


def _explode_windows() -> Column:
    """Explode an anchor into one row per enclosing ``window``, which starts ``back`` words before the k-gram."""

    def tokenize(*columns: str) -> Column:
        return F.array_remove(
            F.split(
                F.concat_ws(" ", *(F.col(name).cast("string") for name in columns)), " "
            ),
            "",
        )

    def build_sliding_windows(context_words: Column) -> Column:
        def build_window(start: Column) -> Column:
            phrase = F.array_join(F.slice(context_words, start + 1, width), " ")
            return F.struct(
                phrase.alias("window"),
                (F.size(tokenize("before")) - start).alias("back"),
            )

        return F.transform(places(F.size(context_words) - width + 1), build_window)

    width = F.col("width").cast("int")
    return F.inline(let(tokenize("before", "gram", "after"), build_sliding_windows))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans.

    With begins and ends sorted independently, a gap occurs wherever a begin is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        begins, ends = bounds["begins"], bounds["ends"]
        merged_begins = F.filter(
            begins, lambda begin, i: (i == 0) | (begin > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(begins, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_begins,
            merged_ends,
            lambda begin, end: F.struct(begin.alias("begin"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["begin"]).alias("begins"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )
