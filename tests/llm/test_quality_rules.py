import random

from pyspark.sql import functions as F

from basketwise.llm import queries
from basketwise.llm.line_frequency import (
    LineFrequencyThresholds,
    apply_quality_rules,
    remove_frequent_lines,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    prose,
    with_clashing_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_quality_rules_on_sample_corpus(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    assert_no_python_udfs(result_df)
    assert_matches_sql(result_df, queries.TEXT_STATISTICS_SQL, documents=docs)
    rows = result_df.toPandas()
    assert rows.n_removed_lines.any() and not rows.kept[rows.base_failed].any()
    assert rows.kept[~rows.base_failed].mean() > 0.97


def test_statistics_match_sql_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", "#é\t"], [5, 3, 2, 1], k=size))
        for size in range(60)
    ]
    docs = documents(
        spark,
        [
            "a b c d e | a b c d e\n$\n \n$\n \n",
            *EDGE_CASE_TEXTS,
            *repetitive,
            prose(30_000, 0, 20),
        ],
    )
    result_df = apply_quality_rules(with_clashing_columns(docs)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert tuple(result_df.where("doc_id = 0").first()) == (0, 13, 13, 3, 1, 10, True)
    assert_matches_sql(result_df, queries.TEXT_STATISTICS_SQL, documents=docs)


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(
    spark, either_plan
):
    notice = (
        "Page {} of the catalogue. All rights are reserved by the owner of this site."
    )
    bodies = [prose(60, seed) for seed in range(30)]
    texts = [
        f"{notice.format(n)}\n\n{body}\n  {notice.format(n).upper()}\r"
        for n, body in enumerate(bodies)
    ]
    docs = documents(
        spark,
        [*texts, f"{notice.format(7)}\nhello"],
        [None, 1, 1, *range(3, 31)],
        source=None,
    )
    other_host_docs = documents(spark, [texts[0]] * 20, [99] * 20, source="other")
    rows = apply_quality_rules(docs.union(other_host_docs)).collect()
    assert len(rows) == 51
    assert {
        (row.clean_text, row.n_removed_lines, row.depleted, row.kept) for row in rows
    } == {
        *((f"\n{body}", 2, False, True) for body in bodies),
        ("hello", 1, True, False),
        (texts[0], 0, False, True),
    }


def test_removes_line_only_when_both_thresholds_are_exceeded(spark):
    texts = [
        f"{prose(9, n)}\n{'in four' * (n < 4)}\n{'in five' * (n < 5)}"
        for n in range(20)
    ]
    for thresholds in (
        LineFrequencyThresholds(max_documents=4, max_share=0),
        LineFrequencyThresholds(max_documents=1, max_share=0.2),
    ):
        cleaned = "".join(
            row.clean_text
            for row in remove_frequent_lines(
                documents(spark, texts), thresholds
            ).collect()
        )
        assert (cleaned.count("in four"), cleaned.count("in five")) == (4, 0)


def make_small_and_large_host_docs(spark, *line_counts):
    """Build hosts of 500 and 50,000 documents, each document with a line that is unique within its host.

    Each ``(line, count)`` pair appends ``line`` to the first ``count`` documents of both hosts.
    """
    id_line = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    text = F.concat_ws(
        "\n",
        id_line,
        *(F.when(F.col("id") < count, line) for line, count in line_counts),
    )
    small, large = (
        spark.range(size).withColumn("source", F.lit(str(size)))
        for size in (500, 50_000)
    )
    return small.union(large).select(
        F.col("id").alias("doc_id"), "source", id_line.alias("own"), text.alias("text")
    )


def test_removes_repeated_passages_regardless_of_host_size(spark):
    lines = [
        prose(60, 0),
        "All rights reserved.",
        "このサイトの内容の無断転載を禁じます",
    ]
    docs = make_small_and_large_host_docs(spark, *zip(lines, (20, 6, 6)))
    changed_df = apply_quality_rules(docs).where("n_removed_lines > 0")
    counts_df = changed_df.groupBy(
        "source",
        "n_removed_lines",
        F.expr("clean_text = own AND depleted AND NOT kept"),
    ).count()
    assert_same_rows(
        counts_df,
        [
            (host, n, True, count)
            for host in ("500", "50000")
            for n, count in [(3, 6), (1, 14)]
        ],
    )


def test_host_share_threshold_applies_only_to_very_short_lines(spark):
    docs = make_small_and_large_host_docs(
        spark, ("Yes.", 20), ("Share", 251), (prose(60, 0), 5)
    )
    lines = remove_frequent_lines(docs).select(
        "source", "own", F.explode(F.split("clean_text", "\n")).alias("line")
    )
    remaining_df = lines.where("line != own").groupBy("source", "line").count()
    assert_same_rows(
        remaining_df,
        [("50000", "Yes.", 20), ("50000", prose(60, 0), 5), ("500", prose(60, 0), 5)],
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
