"""Quality rules: remove lines repeated across a host's documents and reject documents with too little text remaining.

Implemented entirely with built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    attach,
    let,
    places,
    row_key,
    text_or_empty,
    expand_struct,
)
from basketwise.llm.text_statistics import text_statistics
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for frequency-based boilerplate removal.

    A line is boilerplate if it appears in more than ``max_documents`` of a host's documents, regardless of host size.
    Lines of up to ``short_chars`` characters, such as "Yes." or a closing brace, repeat by chance on larger hosts, so
    they must also appear in more than the ``max_share`` fraction of documents. A document is flagged as ``depleted``
    if the fraction of characters removed, excluding newlines, exceeds ``max_loss``.
    """

    max_documents: int = 5
    max_share: float = 0.005
    max_loss: float = 0.7
    short_chars: int = 10


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``clean_text`` (host boilerplate removed), ``n_removed_lines``, ``n_removed_chars`` and ``depleted``.

    Lines are compared by a 63-bit hash after normalizing case, whitespace and numbers. Lines with no words are never
    counted or removed. Rows with the same id, host and text count as one document. Null hosts and texts are treated
    as empty strings; an empty text has nothing removed, so it is never ``depleted``. Empty input produces an empty
    result.

    Only line hashes are counted, with partial aggregation before the shuffle, so large hosts and frequent lines don't
    cause skew. A text repeated under many ids on one host is removed entirely as boilerplate, so deduplicate first.
    """
    host = text_or_empty(host_column)
    text = text_or_empty(text_column)
    key = row_key(id_column, host, text)
    digests = docs.select(
        key.alias("key"),
        F.xxhash64(host).alias("host"),
        _hash_lines(text, thresholds).alias("lines"),
    )
    digests = materialize(digests.distinct())
    lines = digests.select("key", "host", F.inline("lines"))
    boilerplate = join_lookup(
        lines, _find_frequent_lines(digests, thresholds), ["host", "line"], "semi"
    )
    removals = boilerplate.groupBy("key").agg(
        F.collect_list("place").alias("places"), F.sum("chars").alias("chars")
    )

    def build_result_columns(removal: Column) -> dict[str, Column]:
        def build_clean_text(all_lines: Column) -> Column:
            retained_indexes = F.array_except(
                places(F.size(all_lines)), removal["places"]
            )
            return F.array_join(
                F.transform(retained_indexes, lambda i: all_lines[i]), "\n"
            )

        total_chars = F.length(F.replace(text, F.lit("\n")))
        return {
            "clean_text": F.when(removal.isNull(), text).otherwise(
                let(F.split(text, "\n"), build_clean_text)
            ),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["places"]), F.lit(0)
            ).cast("long"),
            "n_removed_chars": F.coalesce(removal["chars"], F.lit(0)),
            "depleted": removal.isNotNull()
            & (removal["chars"] > thresholds.max_loss * total_chars),
        }

    return attach(docs, key, materialize(removals), build_result_columns)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the ``remove_frequent_lines`` and ``text_statistics`` columns, plus ``base_failed`` and ``kept`` flags.

    The base rules apply to the original text. It fails if it has fewer than ``min_words`` words, as null and empty
    texts do, or if more than ``max_repeat_percent`` percent of its words are repeated. ``kept`` is true when neither
    ``base_failed`` nor ``depleted`` is set.
    """
    cleaned = remove_frequent_lines(
        docs, thresholds, host_column, id_column, text_column
    )
    with_stats = expand_struct(cleaned, text_statistics(text_or_empty(text_column)))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_stats.withColumns(
        {"base_failed": failed, "kept": ~failed & ~F.col("depleted")}
    )


def _hash_lines(text: Column, thresholds: LineFrequencyThresholds) -> Column:
    """Return the index (``place``), length (``chars``) and hash (``line``) of each line that contains a word.

    The hash is negative if and only if the normalized line has at most ``short_chars`` characters.
    """

    def compute_signed_hash(normalized: Column) -> Column:
        line_hash = F.shiftrightunsigned(F.xxhash64(normalized), 1)
        return F.when(
            F.length(normalized) > thresholds.short_chars, line_hash
        ).otherwise(F.bitwise_not(line_hash))

    def build_line_digest(line: Column, index: Column) -> Column:
        normalized = F.trim(
            F.regexp_replace(
                F.lower(line), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
            )
        )
        line_hash = let(
            F.regexp_replace(normalized, "[0-9]+", "0"), compute_signed_hash
        )
        fields = F.struct(
            index.alias("place"), F.length(line).alias("chars"), line_hash.alias("line")
        )
        return F.when(line.rlike(WORD_PATTERN), fields)

    return F.array_compact(F.transform(F.split(text, "\n"), build_line_digest))


def _find_frequent_lines(
    digests: DataFrame, thresholds: LineFrequencyThresholds
) -> DataFrame:
    """Return a materialized DataFrame of the (``host``, ``line``) pairs that exceed the frequency thresholds."""
    doc_lines = digests.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    line_counts = doc_lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
    candidates = materialize(
        line_counts.where(F.col("documents") > thresholds.max_documents)
    )
    hosts = digests.groupBy("host").agg(F.count("*").alias("host_documents"))
    joined = join_lookup(
        candidates,
        materialize(hosts.where(F.col("host_documents") > thresholds.max_documents)),
        ["host"],
    )
    is_short = F.col("line") < 0
    frequent = joined.where(
        ~is_short
        | (F.col("documents") > thresholds.max_share * F.col("host_documents"))
    )
    return materialize(frequent.select("host", "line"))
