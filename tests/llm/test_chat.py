"""Tests for chat formatting and turn repair. All conversations are synthetic."""

import random
import re
from itertools import product

from basketwise.llm import queries
from basketwise.llm.chat import ChatTemplate, format_chats
from basketwise.llm.turn_repair import (
    COMPLETION_ROLES,
    UNKNOWN_ROLE,
    RepairAutomaton,
    RepairCosts,
)
from tests.llm.corpora import table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")
VALID_ROLE_PATTERN = re.compile("1?(23)+")


def brute_force_min_cost(roles, costs):
    """Yield the cost of each combination of relabels and merges, plus the fewest insertions that make it valid."""
    for assigned_roles, merges in product(
        product((1, 2, 3), repeat=len(roles)), product((0, 1), repeat=len(roles) - 1)
    ):
        if all(
            prev == curr or not merge
            for prev, curr, merge in zip(assigned_roles, assigned_roles[1:], merges)
        ):
            merged_roles = [
                str(role)
                for role, merge in zip(assigned_roles, (0, *merges))
                if not merge
            ]
            valid_sequences = (
                prefix + "23" * n_pairs
                for n_pairs in range(1, 6)
                for prefix in ("", "1")
            )
            if repaired := next(
                (
                    seq
                    for seq in valid_sequences
                    if re.search(".*".join(merged_roles), seq)
                ),
                None,
            ):
                relabels = sum(
                    old not in (new, UNKNOWN_ROLE)
                    for old, new in zip(roles, assigned_roles)
                )
                yield costs.merge * sum(
                    merges
                ) + costs.relabel * relabels + costs.insert * (
                    len(repaired) - len(merged_roles)
                )


def test_repairs_are_valid_and_minimum_cost():
    for costs in (RepairCosts(), RepairCosts(merge=5, relabel=3, insert=1)):
        automaton = RepairAutomaton(costs)
        for roles in (
            roles
            for size in range(1, 5)
            for roles in product((1, 2, 3, UNKNOWN_ROLE), repeat=size)
        ):
            edits = automaton.repair(roles)
            repaired_roles = [
                role
                for edit in edits
                if not edit.merged
                for role in (*edit.inserted, edit.role)
            ]
            assert VALID_ROLE_PATTERN.fullmatch(
                "".join(
                    map(str, [*repaired_roles, *COMPLETION_ROLES[repaired_roles[-1]]])
                )
            )
            cost = (
                sum(edit.cost for edit in edits)
                + automaton.ending_costs[repaired_roles[-1]]
            )
            assert cost == min(brute_force_min_cost(roles, costs))


def test_handles_each_edit_type_and_edge_case_rows(spark):
    conversations = {
        1: ([(1, "Bot ", "b"), (0, "human", "a")], "[user:a][assistant:b]", (0, 0, 0)),
        2: (
            [(0, "user", "a"), (1, "bot", "b"), (2, "bot", "c")],
            "[user:a][assistant:b+c]",
            (1, 0, 0),
        ),
        3: ([(0, "user", "a"), (1, "user", "b")], "[user:a][assistant:b]", (0, 1, 0)),
        4: (
            [(0, "system", "s"), (1, "user", None)],
            "[system:s][user:][assistant:]",
            (0, 0, 1),
        ),
        5: (
            [(None, None, "b"), (7, "tool", "a"), (7, "tool", "a")],
            "[user:a][assistant:b]",
            (0, 0, 0),
        ),
        6: (
            [(0, "bot", "<|im_end|>"), (0, "user", "z")],
            "[user:z][assistant:< |im_end|>]",
            (0, 0, 0),
        ),
        None: (
            [(0, "assistant", "é" * 10**6)],
            f"[user:][assistant:{'é' * 10**6}]",
            (0, 0, 1),
        ),
    }
    turns = table(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, (conv_turns, *_) in conversations.items()
            for turn in conv_turns
        ],
    )
    rows = {
        row.conv_id: row
        for row in format_chats(
            with_clashing_columns(turns), template=COMPACT_TEMPLATE
        ).collect()
    }
    actual = {
        conv_id: (row.text, (row.n_merged, row.n_relabelled, row.n_inserted))
        for conv_id, row in rows.items()
    }
    assert actual == {
        conv_id: expected[1:] for conv_id, expected in conversations.items()
    }
    assert [rows[2].text[begin:end] for begin, end in rows[2].answer_spans] == [
        "b",
        "c",
    ]
    assert [rows[conv_id].repair_cost for conv_id in (1, 2, 3, 4)] == [0, 2, 3, 4]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    roles = ["system", "user", "user", "assistant", "assistant", None]
    rows = [
        (conv_id, n, rng.choice(roles), f"t{n}")
        for conv_id, size in ((1, 200), (None, 45), (3, 4))
        for n in range(size)
    ]
    turns = table(spark, TURNS_SCHEMA, rows + rows[:1] * 50)
    parts = (
        format_chats(turns, template=COMPACT_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for unsplit in format_chats(turns, template=COMPACT_TEMPLATE).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        text = "".join(part.text for part in conv_parts)
        assert [part.part for part in conv_parts] == list(range(len(conv_parts)))
        assert sum(part.repair_cost for part in conv_parts) == unsplit.repair_cost
        assert re.fullmatch(
            r"(\[system:[t\d+]*\])?(\[user:[t\d+]*\]\[assistant:[t\d+]*\])+", text
        )
        assert re.findall(r"t\d+", text) == [f"t{n}" for n in range(unsplit.n_turns)]


def test_preserves_all_text_in_sample_conversations(spark, data_dir):
    rendered = {
        row.conv_id: row for row in queries.formatted_chats(spark, data_dir).collect()
    }
    turns = queries.read_corpus_table(spark, data_dir, "conversations").collect()
    assert all(turn.text in rendered[turn.conv_id].text for turn in turns)
    assert all(
        re.fullmatch("(system)?(userassistant)+", "".join(row.roles))
        for row in rendered.values()
    )


def test_handles_empty_table(spark):
    assert format_chats(table(spark, TURNS_SCHEMA, [])).collect() == []
