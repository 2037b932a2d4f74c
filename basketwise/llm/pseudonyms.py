"""Pseudonymise PII with surrogates that are consistent and unique across the corpus.

Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import attach, interleave, row_key, text_or_empty
from basketwise.llm.personal_data import (
    GivenNames,
    parse_entity,
    has_personal_data,
    build_mention_pattern,
)
from basketwise.llm.surrogates import generate_surrogate, apply_mention_format
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize

ENTITY_KEYS = ["kind", "value"]
PROPOSALS_PER_PASS = 4
# Number of passes at each surrogate length before unassigned entities may use a longer one.
PASSES_PER_LENGTH = 3
MAX_PASSES = 30


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    given: GivenNames = GivenNames(),
) -> DataFrame:
    """Replace PII in the text with surrogates, and add ``n_replaced`` and ``replaced_kinds`` (in order of appearance).

    Covers email, IP and MAC addresses, IBANs, phone, card and social security numbers, and person names. All variants
    of an entity map to the same surrogate in every document, and no two entities share one. Surrogates never equal a
    real value in the corpus, except for given names, which are swapped with each other. A surrogate cannot be reversed
    without ``key``. The key is visible in query plans, and scratch tables hold real values until the application ends.
    People are detected by a title or one of the ``given`` names, so pass names that are common in your corpus.

    Texts without PII, including null and empty ones, are returned unchanged and never shuffled. Texts are never
    truncated, ids may be null or duplicated, and empty input returns an empty result.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = text_or_empty(text_column)
    has_pii = has_personal_data(text, given)
    join_key = row_key(id_column, text)
    pii_docs = materialize(docs.where(has_pii))
    pattern = build_mention_pattern(text, given)
    doc_mentions = pii_docs.select(
        join_key.alias("key"), F.regexp_extract_all(text, pattern, 0).alias("mentions")
    )
    mentions = doc_mentions.distinct().select(
        "key", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = materialize(
        mentions.select("*", F.inline(F.array(parse_entity(F.col("mention"), given))))
    )
    surrogates = assign_surrogates(
        mentions.where(F.col("kind").isNotNull()).select(ENTITY_KEYS).distinct(),
        key,
        given,
    )

    mention, kind = F.col("mention"), F.col("kind")
    replacement = F.when(kind.isNull(), mention).otherwise(
        apply_mention_format(mention, kind, F.col("surrogate"))
    )
    edits = join_lookup(mentions, surrogates, ENTITY_KEYS, "left").withColumn(
        "written", replacement
    )
    edits = edits.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "kind", "written"))).alias(
            "edits"
        )
    )

    def build_summary_columns(kinds: Column) -> dict[str, Column]:
        return {"n_replaced": F.size(kinds).cast("long"), "replaced_kinds": kinds}

    def apply_edits(edits_row: Column) -> dict[str, Column]:
        doc_edits = F.coalesce(edits_row["edits"], F.array())
        rewritten = interleave(F.split(text, pattern), doc_edits["written"])
        return {
            text_column: rewritten,
            **build_summary_columns(F.array_compact(doc_edits["kind"])),
        }

    unchanged_docs = docs.where(~has_pii).withColumns(
        build_summary_columns(F.array().cast("array<string>"))
    )
    return unchanged_docs.union(
        attach(pii_docs, join_key, materialize(edits), apply_edits)
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given: GivenNames = GivenNames()
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)`` pair.

    Each pass derives a few candidates per entity from ``key`` and drops those that collide with a real value or an
    assigned surrogate. Collisions between candidates are resolved by earliest attempt, then lowest value. Each entity
    takes its first remaining candidate, and the rare entity with none is retried in the next pass. Raises
    ``RuntimeError`` only if a kind's value space is nearly exhausted.
    """
    pending = entities = materialize(entities)
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    real_values = entities.where(F.col("kind") != "given_name").withColumnRenamed(
        "value", "surrogate"
    )
    for pass_index in range(MAX_PASSES):
        if pending.isEmpty():
            return assigned
        attempts = F.lit(
            list(
                range(
                    pass_index * PROPOSALS_PER_PASS,
                    (pass_index + 1) * PROPOSALS_PER_PASS,
                )
            )
        )
        candidate = generate_surrogate(
            F.col("kind"),
            F.col("value"),
            F.col("attempt"),
            key,
            pass_index // PASSES_PER_LENGTH,
            given,
        )
        candidates = materialize(
            pending.withColumn("attempt", F.explode(attempts)).withColumn(
                "surrogate", candidate
            )
        )
        available = candidates.join(
            real_values.unionByName(assigned.drop("value")),
            ["kind", "surrogate"],
            "anti",
        )
        deduplicated = available.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("by")
        )
        newly_assigned = deduplicated.groupBy("kind", "by.value").agg(
            F.min_by("surrogate", "by.attempt").alias("surrogate")
        )
        newly_assigned = materialize(newly_assigned)
        assigned = assigned.unionByName(newly_assigned)
        pending = materialize(pending.join(newly_assigned, ENTITY_KEYS, "anti"))
    raise RuntimeError(
        "too few unused values are left to give every entity a surrogate of its own"
    )
