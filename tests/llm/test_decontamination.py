import random
import re

import pytest

from basketwise.llm import queries
from basketwise.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_search(doc_id, text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    spans = zip(
        sorted(n for n in hit_positions if n - 1 not in hit_positions),
        sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions),
    )
    return (
        doc_id,
        len(words),
        list(spans),
        len(hit_positions),
        sorted(matched_ids - {None}),
    )


def test_sample_corpus_overlap_matches_sql(spark, data_dir):
    tables = {
        name: queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    }
    overlap = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap, queries.BENCHMARK_OVERLAP_SQL, **tables)
    assert not overlap.where("contaminated").isEmpty()


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_finds_all_matching_ngrams_when_hashes_tie(spark, gram_words):
    rng = random.Random(gram_words)
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([5, 7, 9, 10, 11, 30, 30])
    ]
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(150)] + ["a " * 50]
    items += [(7, "a " * 12)]
    actual = find_contamination(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        gram_words=gram_words,
    )
    assert_same_rows(
        actual,
        [
            reference_contamination_search(doc_id, text, items)
            for doc_id, text in enumerate(texts)
        ],
    )


def test_handles_edge_case_rows(spark, either_plan):
    question = prose(25, 1)
    other_question = prose(12, 2)
    nine_gram, ten_gram = (" ".join(question.split()[3 : 3 + size]) for size in (9, 10))
    items = [
        (1, question),
        (1, question),
        (2, ten_gram),
        (3, "日本語"),
        (4, None),
        (5, "?!"),
        (None, other_question),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        nine_gram,
        ten_gram.upper().replace(" ", ",\n"),
        other_question,
        f"{prose(50_000, 3)} {question}",
        *[ten_gram] * 30,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 1, 2, *[3] * 30]
    docs, benchmark = map(
        with_clashing_columns,
        (documents(spark, texts, ids), table(spark, ITEMS_SCHEMA, items)),
    )
    expected = [
        reference_contamination_search(doc_id, text, items)
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(find_contamination(docs, benchmark), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("text"),
        [(text,) for text, row in zip(texts, expected) if not row[3]],
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    def make_common_phrase_df(prefix_expr, id_column):
        text_expr = f"replace('# # which of the following best describes the given # #', '#', {prefix_expr} || id) AS text"
        return spark.range(30_000).selectExpr(f"id AS {id_column}", text_expr)

    docs = make_common_phrase_df("IF(id = 7, 'item', 'doc')", "doc_id")
    benchmark = make_common_phrase_df("'item'", "item_id")
    assert_same_rows(
        find_contamination(docs, benchmark).where("n_hit > 0"),
        [(7, 12, [(0, 12)], 12, [7])],
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = table(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert_same_rows(find_contamination(docs, benchmark.limit(0)), [(0, 2, [], 0, [])])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
