from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.llm import queries
from basketwise.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

COSTS = {8: 10, 16: 17, 32: 40}


def extract_segments(sequences):
    """Yield ``(doc_id, start, tokens)`` for each segment, asserting that the sequences are well formed."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert (
            sum(segment.length for segment in row.pieces)
            == len(row.input_ids)
            == row.n_tokens
            <= row.capacity
        )
        tokens = iter(row.input_ids)
        yield from (
            (
                segment.doc_id,
                segment.start,
                [next(tokens) for _ in range(segment.length)],
            )
            for segment in row.pieces
        )


def unpack_documents(sequences, vocabulary):
    tokens_by_doc = defaultdict(list)
    encoding = vocabulary.encoding()
    for doc_id, _, tokens in sorted(
        extract_segments(sequences), key=lambda segment: segment[1]
    ):
        tokens_by_doc[doc_id] += tokens
    assert {tokens[-1] for tokens in tokens_by_doc.values()} == {vocabulary.end_of_text}
    return {
        doc_id: encoding.decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    }


def test_bins_are_chosen_by_cost_filled_by_best_fit_and_downsized():
    bins, capacities = best_fit_decreasing(np.array([20, 13, 11, 3, 7, 1]), COSTS)
    assert (bins.tolist(), capacities) == ([0, 1, 0, 1, 2, 0], [32, 16, 8])
    assert best_fit_decreasing(np.array([6, 6, 6]), {6: 7, 10: 10})[1] == [6, 6, 6]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_bins_use_smallest_sufficient_capacity(lengths):
    bins, capacities = best_fit_decreasing(np.array(lengths, int), COSTS)
    assert capacities == [
        min(size for size in COSTS if size >= load)
        for load in np.bincount(bins, lengths)
    ]


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = np.random.default_rng(0)
    encoding = vocabulary.encoding()
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "the",
        "é",
        "'s",
        "'",
        "12",
        "!",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "日本",
    ]
    texts = ["".join(rng.choice(fragments, size % 40)) for size in range(2000)]
    tokens, counts = vocabulary.encode([text.encode() for text in texts])
    eot_suffix = [vocabulary.end_of_text]
    expected = [encoding.encode_ordinary(text) + eot_suffix for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, np.cumsum(counts)[:-1])
    ] == expected


def test_sample_corpus_round_trips_with_little_padding(spark, data_dir, vocabulary):
    sequences = queries.packed_sequences(spark, data_dir).collect()
    docs = queries.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    assert unpack_documents(sequences, vocabulary) == dict(docs.collect())
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )


def test_edge_case_rows_round_trip_across_shards_regardless_of_partitioning(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(20_000, 0),
        "x" * 50_000,
        "<|endoftext|>",
        *(prose(n, n) for n in range(40)),
    ]
    ids = [None, *range(1, len(texts))]
    docs = with_clashing_columns(documents(spark, texts, ids))
    baseline, repartitioned = (
        pack_documents(df, vocabulary, COSTS, 30_000).collect()
        for df in (docs, docs.repartition(5))
    )
    assert unpack_documents(baseline, vocabulary) == {
        doc_id: text or "" for doc_id, text in zip(ids, texts)
    }
    assert sorted(baseline) == sorted(repartitioned)


def test_duplicate_rows_do_not_skew_shards(spark, vocabulary):
    sequences = pack_documents(
        documents(spark, ["the same"] * 600, [1] * 600), vocabulary, COSTS, 15_000
    ).collect()
    assert len(list(extract_segments(sequences))) == 600
    assert (
        max(Counter(row.sequence_id >> 32 for row in sequences).values())
        < len(sequences) / 3
    )


def test_handles_empty_table_and_null_text(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
    assert unpack_documents(
        pack_documents(documents(spark, [None]), vocabulary).collect(), vocabulary
    ) == {0: ""}
