"""URL filtering by allow/block rules, falling back to character n-gram models trained on the rule-labelled URLs.

One variable-order Markov model is trained on the allowed URLs and one on the blocked ones. Each interpolates all its
orders with Witten-Bell smoothing, so a long context is weighted by how often it was observed. A URL's score is the
per-character log-likelihood ratio of the two models. Only built-in DataFrame functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.hashing import bucket
from basketwise.llm.columns import attach, let, text_or_empty
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")
# Start and end padding tokens, and the alphabet size of the uniform distribution that the lowest order backs off to.
BEGIN, END, ALPHABET_SIZE = "\x02", "\x03", 256
# One of this many folds of labelled URLs is held out from training and used for calibration.
CALIBRATION_FOLDS = 5
# Log ratios are summed as fixed-point integers, so that scores don't depend on summation order.
FIXED_POINT_SCALE = 1_000_000
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` or null, ``log_ratio``, ``block_chance`` and ``verdict``.

    A matching rule sets the verdict. Otherwise it is "block" if the calibrated probability exceeds ``threshold``. The
    models use ``order`` bytes of context and are trained on the deduplicated URLs that match a rule. If either class
    has too few URLs for calibration, the probability is 0. Ties between equally long rules go to the longer host, and
    then to "block". A URL that is null, empty or missing ``://`` gets an empty host and path and is scored normally.
    There is no limit on URL length. Empty input returns an empty result.
    """
    url = text_or_empty(url_column)
    metadata_cols = {
        "key": _hash_url(F.col("url")),
        "label": _match_longest_rule(F.col("url"), rules)["verdict"],
        "held_out": bucket("url", CALIBRATION_FOLDS) == 0,
    }
    urls = materialize(
        pages.select(url.alias("url")).distinct().withColumns(metadata_cols)
    )
    ngrams = urls.select(
        *metadata_cols, F.explode(_extract_ngrams(F.col("url"), order)).alias("gram")
    )
    scored = join_lookup(
        ngrams, materialize(compute_log_likelihood_ratios(ngrams, order)), ["gram"]
    )
    scores = materialize(
        scored.groupBy(*metadata_cols).agg(
            (F.sum("units") / F.count("*") / FIXED_POINT_SCALE).alias("log_ratio")
        )
    )
    predictions = scores.select(
        "key", "log_ratio", _calibrate_block_probability(scores).alias("chance")
    )

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        matched_rule = _match_longest_rule(url, rules)
        predicted_verdict = F.when(prediction["chance"] > threshold, "block").otherwise(
            "allow"
        )
        return {
            "host": url_host(url),
            "path": url_path(url),
            "rule": matched_rule["rule"],
            "log_ratio": prediction["log_ratio"],
            "block_chance": prediction["chance"],
            "verdict": F.coalesce(matched_rule["verdict"], predicted_verdict),
        }

    return attach(pages, _hash_url(url), predictions, build_output_columns)


def url_host(url: Column) -> Column:
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def compute_log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the block/allow log-likelihood ratio of each distinct ``gram``'s last byte, as fixed-point ``units``.

    Only the highest-order n-grams are counted from the data. Lower-order counts are aggregated from those, and a
    context has at most 256 continuations, so the later groups stay small.
    """
    counts = [
        F.count_if((F.col("label") == verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    ]
    ngram_counts = materialize(ngrams.groupBy("gram").agg(*counts))
    suffixes = F.explode(
        F.array(
            *(F.substring("gram", start, order + 1) for start in range(1, order + 2))
        )
    )
    suffix_counts = (
        ngram_counts.withColumn("suffix", suffixes)
        .groupBy("suffix")
        .agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )

    length = F.length("suffix")
    context_window = Window.partitionBy(F.substring("suffix", 1, length - 1))

    def build_context_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        num_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        return F.struct(
            F.col(verdict).alias("count"),
            total.alias("seen"),
            num_distinct.alias("kinds"),
        ).alias(verdict)

    levels = suffix_counts.select(
        "suffix",
        F.struct(length.alias("length"), *map(build_context_stats, VERDICTS)).alias(
            "level"
        ),
    )
    ngram_levels = join_lookup(
        ngram_counts.select("gram", suffixes.alias("suffix")),
        materialize(levels),
        ["suffix"],
    )
    ngram_levels = ngram_levels.groupBy("gram").agg(
        F.sort_array(F.collect_list("level")).alias("levels")
    )

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        smoothed_prob = F.try_divide(
            level["count"] + level["kinds"] * lower_order_prob,
            level["seen"] + level["kinds"],
        )
        return F.coalesce(smoothed_prob, lower_order_prob)

    allow_prob, block_prob = (
        F.aggregate(f"levels.{verdict}", F.lit(1 / ALPHABET_SIZE), interpolate)
        for verdict in VERDICTS
    )
    return ngram_levels.select(
        "gram",
        F.round(F.log(block_prob / allow_prob) * FIXED_POINT_SCALE)
        .cast("long")
        .alias("units"),
    )


def _hash_url(url: Column) -> Column:
    """Hash a URL to a 128-bit key. Repeating the full URL on every n-gram row would take quadratic space."""
    return F.unhex(F.left(F.sha2(url, 256), F.lit(32)))


def _extract_ngrams(url: Column, order: int) -> Column:
    """Return the byte n-grams of length ``order + 1`` of the lower-cased URL, padded with start and end tokens."""

    def slice_ngrams(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - order)
        return F.transform(starts, lambda start: F.substring(padded, start, order + 1))

    return let(
        F.concat(F.lit(BEGIN * order), F.lower(url), F.lit(END)).cast("binary"),
        slice_ngrams,
    )


def _match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches."""

    def select_rule(url_parts: Column) -> Column:
        branches = []
        for rule in sorted(
            rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        ):
            is_match = url_parts["host"].endswith(f".{rule.host.lower()}") & url_parts[
                "path"
            ].startswith(rule.path)
            rule_struct = F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            )
            branches.append(F.when(is_match, rule_struct))
        return F.coalesce(
            *branches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )

    return let(
        F.struct(
            F.concat(F.lit("."), url_host(url)).alias("host"),
            url_path(url).alias("path"),
        ),
        select_rule,
    )


def _calibrate_block_probability(scores: DataFrame) -> Column:
    """Map ``log_ratio`` to a block probability by Bayes' rule, fitting equal-variance Gaussians to held-out scores."""
    held_out = scores.where("held_out AND label IS NOT NULL").groupBy("label")
    moments = held_out.agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    ).collect()
    if len(moments) < len(VERDICTS):
        return F.lit(0.0)
    (_, allow_count, allow_mean, allow_variance), (
        _,
        block_count,
        block_mean,
        block_variance,
    ) = sorted(moments)
    pooled_variance = (allow_count * allow_variance + block_count * block_variance) / (
        allow_count + block_count
    )
    slope = max(block_mean - allow_mean, 0) / max(pooled_variance, MIN_VARIANCE)
    log_odds = slope * (F.col("log_ratio") - (allow_mean + block_mean) / 2) + math.log(
        block_count / allow_count
    )
    return F.round(1 / (1 + F.exp(-log_odds)), 9)
