"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketwise.llm.columns import attach, named, row_key, text_or_empty
from basketwise.llm.components import connected_components
from basketwise.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from basketwise.llm.words import (
    WHITESPACE_BYTES,
    WordBatch,
    build_translation_table,
    split_words,
    expand_group_indexes,
)
from basketwise.operators.skew import join_lookup, get_unused_column_name
from basketwise.sources.storage import materialize

SEED = 42
SHINGLE_TRANSLATION_TABLE = build_translation_table(WHITESPACE_BYTES, lower_case=True)
# Must be below 2**16, so that four 16-bit counters can be packed into one 64-bit sum without overflow.
SHINGLES_PER_BATCH = 50_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's signed 64-bit SimHash: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle counts as one shingle,
    and a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        word_batches = split_words(texts, SHINGLE_TRANSLATION_TABLE)
        return pa.array(
            np.concatenate(
                [_compute_simhash(words, shingle_words) for words in word_batches]
            )
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints that differ in at most ``distance`` bits are linked, and grouping is transitive. Fingerprints are
    deduplicated before the search, and texts are never shuffled. Null and empty texts have fingerprint 0 and are
    linked like any other. Duplicate input rows are preserved. Null ids sort last, so ``component_id`` is null only
    if all ids in the group are null. Other columns are ignored, and empty input produces an empty result.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, distance, id_column, text_column
    )
    return grouped_df.select(
        F.col("row.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties on equal or null ids are broken by a hash of the text. Among rows with the same id and text, an arbitrary one
    is kept.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, distance, id_column, text_column
    )
    duplicates_by_key = grouped_df.where("has_company").groupBy(
        F.col("row").alias("key"), F.expr("row = leader").alias("leads")
    )
    affected_df = materialize(
        duplicates_by_key.count().where("NOT leads OR count > 1").drop("count")
    )
    key_column = get_unused_column_name("_row", docs)
    is_canonical_column = get_unused_column_name("_leads", docs)
    keyed_df = docs.withColumn(
        key_column, row_key(id_column, text_or_empty(text_column))
    )
    flagged_df = attach(
        keyed_df,
        F.col(key_column),
        affected_df,
        lambda match: {is_canonical_column: match["leads"]},
    )
    deduplicated_df = flagged_df.where(F.col(is_canonical_column).isNull())
    if not affected_df.where("leads").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.where(F.col(is_canonical_column)).dropDuplicates([key_column])
        )
    return deduplicated_df.drop(key_column, is_canonical_column)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, distance: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and the key of its group's canonical row (``leader``).

    ``has_company`` is true if the group has more than one row.
    """
    text = text_or_empty(text_column)
    fingerprints_df = materialize(
        docs.select(
            row_key(id_column, text).alias("row"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("row.id").isNull().alias("nameless"), "row")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").where(
        "root IS NOT NULL OR n > 1"
    )
    duplicates_df = materialize(
        duplicates_df.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_df = materialize(
        duplicates_df.groupBy("root").agg(F.min("first")["row"].alias("leader"))
    )
    lookup_df = materialize(
        join_lookup(duplicates_df, canonical_df, ["root"]).select(
            F.col("fingerprint").alias("key"), "leader"
        )
    )

    def build_group_columns(match: Column) -> dict[str, Column]:
        return {
            "leader": F.coalesce(match["leader"], named("row")),
            "has_company": match.isNotNull(),
        }

    return attach(fingerprints_df, F.col("fingerprint"), lookup_df, build_group_columns)


def _compute_simhash(words: WordBatch, shingle_words: int) -> np.ndarray:
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indexes, offsets = expand_group_indexes(shingle_counts)
    starts = words.first[text_indexes] + offsets
    ends = np.minimum(starts + shingle_words, words.first[text_indexes + 1])
    bit_counts = np.zeros((len(shingle_counts), FINGERPRINT_BITS), np.int64)
    for batch_start in range(0, len(text_indexes), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        hashes = np.fromiter(
            map(
                xxh64_intdigest, words.phrases(starts[batch], ends[batch]), repeat(SEED)
            ),
            np.uint64,
        )
        text_starts = np.flatnonzero(np.diff(text_indexes[batch], prepend=-1))
        for bit in range(16):
            packed_counts = np.add.reduceat(
                hashes >> np.uint64(bit) & np.uint64(0x0001000100010001), text_starts
            )
            bit_counts[text_indexes[batch][text_starts], bit::16] += (
                packed_counts.astype("<u8").view("<u2").reshape(-1, 4)
            )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
