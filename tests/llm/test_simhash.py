import random
import re
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
import xxhash

from basketwise.llm import pigeonhole, queries
from basketwise.llm.components import connected_components
from basketwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left})
        if right not in merged:
            merged |= component_by_node.get(right, {right})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    bits = np.array(fingerprints, np.uint64)
    edges = [
        (a, b)
        for a in range(len(rows))
        for b in np.flatnonzero(np.bitwise_count(bits[:a] ^ bits[a]) <= 2)
    ]
    group_by_index = {
        index: group for group in find_connected_components(edges) for index in group
    }
    for index, (doc_id, _) in enumerate(rows):
        ids = [
            rows[member][0]
            for member in group_by_index.get(index, [index])
            if rows[member][0] is not None
        ]
        yield doc_id, fingerprints[index], min(ids, default=None)


def test_groups_match_brute_force_on_largest_sample_corpus(spark, data_dir):
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    rows = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert len({value for _, value, _ in expected}) > len(
        {group_id for *_, group_id in expected}
    )
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_deduplicates_edge_case_rows(spark, either_plan):
    long_text = prose(120_000, 1)
    short_text = prose(300, 2)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, long_text + " more", short_text.upper()]
        ),
        (None, short_text),
        (None, "alone"),
        (3, "one"),
    ]
    rows += [(3, "the same id with another text"), (50, short_text), (50, short_text)]
    ids, texts = zip(*rows)
    docs = with_clashing_columns(documents(spark, texts, ids))
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, 3, 3, 4, 5, 6, 7, 8, 10, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("distance", "crowd"), [(2, 10**6), (2, 8), (3, 8)])
def test_edges_yield_same_components_as_brute_force(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = {
        c ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7)))
        for c in centres * 250
    }
    values |= {rng.getrandbits(64) for _ in range(200)} | {
        rng.getrandbits(18) << 40 for _ in range(200)
    }
    fingerprints = table(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in values]
    )
    reference_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    ]
    edges = collect_rows(
        pigeonhole.find_near_duplicate_edges(fingerprints, distance, crowd)
    )
    assert set(map(frozenset, edges)) <= set(map(frozenset, reference_edges))
    assert find_connected_components(edges) == find_connected_components(
        reference_edges
    )


def test_correlated_bits_are_grouped_in_one_unprobed_partition(spark):
    rng = random.Random(0)
    correlated_bits = list(range(1, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    values = np.array(
        [
            to_signed_int64(rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1))
            for _ in range(2000)
        ]
    )
    partitions = pigeonhole.plan_partitions(
        table(spark, "fingerprint long", values[:, None].tolist()), 2000, 2
    )
    thresholds = pigeonhole.allocate_thresholds(
        [partition.costs(values, 2000, 2) for partition in partitions]
    )
    assert sorted(partitions[0].bits) == correlated_bits
    assert {tuple(row) for row in thresholds} <= {(-1, 0, 1), (-1, 1, 0)}


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(0).random((3, 50, 5))
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(list(costs))):
        valid = [
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert tuple(thresholds + 1) == min(
            valid, key=lambda allocation: costs[range(3), row, allocation].sum()
        )


def test_larger_corpus_uses_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(corpus_size, 2)
        for corpus_size in (10**5, 10**10)
    ] == [3, 2]


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, leaf) for leaf in range(1001, 1400)]
        + [(-1, -2)] * 2
    )
    roots = collect_rows(
        connected_components(table(spark, "left long, right long", edges))
    )
    assert len(roots) == len(dict(roots))
    assert {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    } == find_connected_components(edges)
