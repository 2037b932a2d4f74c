import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from basketwise.llm import queries
from basketwise.llm.url_filter import UrlRule, filter_urls
from tests.comparing import assert_same_rows
from tests.conftest import LOW_LIMITS_CONF
from tests.llm.corpora import (
    assert_matches_sql,
    assert_no_python_udfs,
    table,
    with_clashing_columns,
)


def make_pages_df(spark, urls):
    return table(spark, "page_id long, url string", list(enumerate(urls)))


def extract_char_ngrams(url):
    padded = b"\x02" * 4 + url.lower().encode() + b"\x03"
    return [padded[start : start + 5] for start in range(len(padded) - 4)]


def fit_reference_model(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_char_ngrams(url)):
        for start in range(5):
            counts_by_context[ngram[start:4]][ngram[4]] += 1

    def log_probability(ngram):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[ngram[start:4]] for start in reversed(range(5)))
        ):
            probability = (counts[ngram[4]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: sum(map(log_probability, extract_char_ngrams(url))) / len(
        extract_char_ngrams(url)
    )


def test_rule_matches_agree_with_sql_on_sample_pages(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_no_python_udfs(result_df)
    assert_matches_sql(
        result_df,
        queries.URL_RULINGS_SQL,
        pages=queries.read_corpus_table(spark, data_dir, "pages"),
    )
    assert {row.verdict for row in result_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a=/b#c",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://com/de/a://org/\nb", "com", "/de/a://org/\nb", "com/de/", "block"),
        (
            "https://É.com/fr/" + "é" * 50_000,
            "É.com",
            "/fr/" + "é" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("https://a.org?/", "a.org", "", None, None),
        *((url, "", "", None, None) for url in (None, "", "example.org/es/", "://")),
    ]
    rows = filter_urls(
        with_clashing_columns(make_pages_df(spark, [case[0] for case in cases])),
        queries.URL_RULES,
    ).collect()
    assert_same_rows(
        [
            (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
            for row in rows
        ],
        cases,
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_ngram_models_match_reference_and_classify_unseen_hosts(spark, either_plan):
    rng = random.Random(0)
    topics = {
        "allow": ["science", "library", "history", "über"],
        "block": ["casino", "jackpot", "pills", "xxx"],
    }
    expected = {
        f"https://{rng.choice(words)}{rng.randrange(99)}.{tld}/{'-'.join(rng.choices(words, k=3))}": verdict
        for verdict, words in topics.items()
        for tld in [verdict] * 120 + ["test"] * 30
    }
    rows = filter_urls(
        make_pages_df(spark, [*expected, *[min(expected)] * 50]),
        [UrlRule(label, label) for label in topics],
    ).collect()
    assert {row.url: row.verdict for row in rows} == expected

    def is_training_url(url):
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 != 0
        )

    allow_model, block_model = (
        fit_reference_model(
            url for url in expected if f".{label}/" in url and is_training_url(url)
        )
        for label in topics
    )
    assert [row.log_ratio for row in rows] == pytest.approx(
        [block_model(r.url) - allow_model(r.url) for r in rows], abs=1e-6
    )


def test_scores_megabyte_url_with_model_too_large_to_broadcast(spark, configure):
    configure(LOW_LIMITS_CONF)
    result_df = filter_urls(
        make_pages_df(spark, ["https://a.org/" + "0123456789" * 100_000]),
        queries.URL_RULES,
    )
    assert math.isfinite(result_df.first().log_ratio)


def test_blocks_nothing_with_empty_rules_or_input(spark):
    assert (
        filter_urls(make_pages_df(spark, ["https://a.test/"]), []).first().verdict
        == "allow"
    )
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []
