"""Secret scanning: a high-recall regex finds candidates, and a random forest removes the false positives.

The forest is trained with Spark ML and then compiled to one SQL expression. A scan is therefore a single pass of
built-in functions, without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import interleave, let, named, text_or_empty, total
from basketwise.llm.secret_features import (
    CANDIDATE_PATTERN,
    INNER_CANDIDATE_PATTERN,
    OUTER_CANDIDATE_PATTERN,
    features,
    issuer,
)
from basketwise.operators.skew import get_unused_column_name
from basketwise.sources.storage import materialize

FINDING_COLUMNS = ["value", "before", "after", "path"]
TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL: the fraction of trees that classify feature array ``f`` as a secret."""

    sql: str

    def scores(self, features_column: str) -> Column:
        """Score each feature array in ``features_column``, where the arrays are nested by text segment."""
        return F.expr(
            f"transform({features_column}, part -> transform(part, f -> {self.sql}))"
        )


def fit_secret_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 9,
    max_examples: int = 100_000,
    seed: int = 42,
) -> SecretForest:
    """Train a forest on triaged findings: ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    At most ``max_examples`` are used, sampled and ordered by hash so that the model doesn't depend on partitioning or
    row order. Unlabelled findings are dropped, and other nulls are treated as empty strings.
    """
    label = F.col("is_secret").cast("double").alias("label")
    labelled_df = findings.select(
        *(text_or_empty(name).alias(name) for name in FINDING_COLUMNS), label
    ).dropna()
    train_df = materialize(
        materialize(labelled_df)
        .orderBy(F.xxhash64(*FINDING_COLUMNS, "label"))
        .limit(max_examples)
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false positives")
    features_df = train_df.select(
        array_to_vector(features(*map(F.col, FINDING_COLUMNS))).alias("features"),
        "label",
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    )
    model = classifier.fit(materialize(features_df).coalesce(1))
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return SecretForest(f"({' + '.join(tree_exprs)}) / {num_trees}")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    marker: str = "[SECRET]",
    path_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret in the text with ``marker``, and add ``n_candidates``, ``n_secrets`` and ``findings``.

    A candidate is a secret if it scores at least ``threshold``. ``findings`` lists each secret's ``score``, ``length``
    and known ``issuer`` prefix in text order, but never its value. Texts without secrets, including null and empty
    ones, are returned unchanged. A private key is redacted as one secret, from its BEGIN line to its END line. Texts
    are never truncated, a null path is treated as empty, and empty input produces an empty result.

    An assigned value in quotes is classified as a whole. If it is not a secret, its nested candidates are classified
    individually.
    """
    text = text_or_empty(text_column)
    path = text_or_empty(path_column)
    candidates_column = get_unused_column_name("_found", docs)
    redacted_column = get_unused_column_name("_verdicts", docs)

    def build_finding(value: Column, score: Column) -> Column:
        fields = F.struct(
            score.alias("score"),
            F.length(value).alias("length"),
            issuer(value).alias("issuer"),
        )
        return F.when(score >= threshold, fields)

    def redact_values(values: Column, gaps: Column, scores: Column) -> Column:
        replacements = F.zip_with(
            values,
            scores,
            lambda value, score: F.when(score >= threshold, marker).otherwise(value),
        )
        findings = F.array_compact(F.zip_with(values, scores, build_finding))
        return F.struct(
            interleave(gaps, replacements).alias("text"), findings.alias("findings")
        )

    def redact_segment(segment: Column, scores: Column) -> Column:
        inner_count = F.size(segment["values"])
        outer_score = F.get(scores, inner_count)
        outer_result = redact_values(
            F.array(segment["text"]), F.array(F.lit("")), F.array(outer_score)
        )
        inner_result = redact_values(
            segment["values"], segment["gaps"], F.slice(scores, 1, inner_count)
        )
        return F.when(outer_score >= threshold, outer_result).otherwise(inner_result)

    scanned_df = docs.withColumn(
        candidates_column,
        let(
            _split_on_candidates(text),
            lambda segments: _extract_candidates(segments, path),
        ),
    )
    scanned_df = scanned_df.withColumn(
        redacted_column,
        F.zip_with(
            candidates_column,
            forest.scores(f"{candidates_column}.features"),
            redact_segment,
        ),
    )
    findings = F.flatten(F.col(redacted_column)["findings"])
    redacted_text = F.array_join(F.col(redacted_column)["text"], "")
    output_columns = {
        text_column: F.when(F.size(findings) > 0, redacted_text).otherwise(
            named(text_column)
        ),
        "n_candidates": total(F.col(candidates_column)["count"]),
        "n_secrets": F.size(findings).cast("long"),
        "findings": findings,
    }
    return scanned_df.withColumns(output_columns).drop(
        candidates_column, redacted_column
    )


def _split_on_candidates(text: Column) -> Column:
    """Split a text into segments, with the outer candidates at odd indexes."""

    def build_segments(values: Column) -> Column:
        pairs = F.zip_with(
            F.split(text, OUTER_CANDIDATE_PATTERN),
            values,
            lambda gap, value: F.array(gap, value),
        )
        return F.when(F.size(values) > 0, F.array_compact(F.flatten(pairs))).otherwise(
            F.array(text)
        )

    return let(
        F.regexp_extract_all(text, F.lit(OUTER_CANDIDATE_PATTERN), 0), build_segments
    )


def _extract_candidates(segments: Column, path: Column) -> Column:
    """Return each segment's ``text``, its candidate ``values``, the ``gaps`` around them and their ``features``.

    If a segment is an outer candidate, its own features come last, and ``count`` includes it unless it is already its
    only value.
    """

    def scan_segment(segment: Column, segment_index: Column) -> Column:
        is_outer = segment_index % 2 == 1

        def split_on_matches(pattern: str) -> Column:
            def with_gaps(values: Column) -> Column:
                gaps = F.when(F.size(values) > 0, F.split(segment, pattern)).otherwise(
                    F.array(segment)
                )
                return F.array(values, gaps)

            return let(F.regexp_extract_all(segment, F.lit(pattern), 0), with_gaps)

        def featurize(values_and_gaps: Column) -> Column:
            values = values_and_gaps[0]
            gaps = values_and_gaps[1]
            prev_segment = F.get(segments, segment_index - 1)
            next_segment = F.get(segments, segment_index + 1)

            def with_context(value: Column, index: Column) -> Column:
                before = F.concat_ws("", F.when(index == 0, prev_segment), gaps[index])
                after = F.concat_ws(
                    "",
                    gaps[index + 1],
                    F.when(index == F.size(values) - 1, next_segment),
                )
                return F.array(value, before, after)

            inner = F.transform(values, with_context)
            candidates = F.when(
                is_outer,
                F.array_append(inner, F.array(segment, prev_segment, next_segment)),
            ).otherwise(inner)
            return F.struct(
                segment.alias("text"),
                values.alias("values"),
                gaps.alias("gaps"),
                F.transform(
                    candidates, lambda c: features(c[0], c[1], c[2], path)
                ).alias("features"),
                (
                    F.size(values)
                    + (is_outer & ~F.array_contains(values, segment)).cast("int")
                ).alias("count"),
            )

        return let(
            F.when(is_outer, split_on_matches(INNER_CANDIDATE_PATTERN)).otherwise(
                split_on_matches(CANDIDATE_PATTERN)
            ),
            featurize,
        )

    return F.transform(segments, scan_segment)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile a decision tree to SQL from the "If", "Else" and "Predict" lines of its Spark ML debug string."""
    line = next(lines)
    split = TREE_SPLIT_PATTERN.search(line)
    if split is None:
        return str(round(float(line.strip().removeprefix("Predict:"))))
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(f[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
