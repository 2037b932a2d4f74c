"""Chat formatting: apply a minimum-cost repair to each conversation's role sequence, then render it with a template."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from basketwise.llm.columns import named, text_or_empty
from basketwise.llm.turn_repair import (
    ASSISTANT,
    COMPLETION_ROLES,
    ROLE_NAMES,
    START,
    SYSTEM,
    UNKNOWN_ROLE,
    USER,
    RepairAutomaton,
    RepairCosts,
    find_min_cost_path,
)
from basketwise.operators.ordering import with_position
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize

ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "customer"),
    ASSISTANT: ("assistant", "bot", "model"),
}
TURN_ORDER = ["unnumbered", "turn", "role", "text"]
RENDERED_CHAT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "answer_spans": pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})),
        **dict.fromkeys(
            ["n_turns", "n_merged", "n_relabelled", "n_inserted"], pa.int64()
        ),
        "repair_cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape special tokens by inserting a space, so turn text cannot inject message boundaries."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
    id_column: str = "conv_id",
) -> DataFrame:
    """Render (id, ``turn``, ``role``, ``text``) rows as conversations that alternate roles and end with the assistant.

    The output contains the id, ``part``, the rendered ``text``, the message ``roles``, the ``answer_spans`` (code point
    ranges ``[begin, end)`` of assistant text), turn and edit counts, and the ``repair_cost``.
    Each conversation produces one row with part 0, unless it exceeds ``part_turns`` rows and is split across tasks.
    Concatenating its parts in order gives the full rendered text, and the repair is still globally optimal.

    Turns are ordered by turn number (nulls last), then role (system, user, assistant), then text, and are deduplicated
    on those three columns. Null or unknown roles are inferred at no cost. Null text is treated as an empty string, and
    rows with a null id form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    automaton = RepairAutomaton(costs)
    turns_df = turns_df.select(
        F.struct(named(id_column).alias("id")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        _encode_role(text_or_empty("role")).alias("role"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    oversized_keys_df = materialize(
        turns_df.groupBy("key").count().where(F.col("count") > part_turns)
    )
    if oversized_keys_df.isEmpty():
        parts_df = _collect_conversations(turns_df)
    else:
        short_df, long_df = (
            join_lookup(turns_df, oversized_keys_df, ["key"], how)
            for how in ("anti", "semi")
        )
        parts_df = _collect_conversations(short_df).unionByName(
            _split_long_conversations(long_df, automaton, part_turns)
        )

    @F.arrow_udf(from_arrow_type(RENDERED_CHAT_TYPE))
    def render(
        turn_lists: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        parts = zip(turn_lists, start_states.to_pylist(), end_states.to_pylist())
        return pa.array(
            [
                _render_turns(turns.as_py(), *states, automaton, template)
                for turns, *states in parts
            ],
            RENDERED_CHAT_TYPE,
        )

    rendered_df = parts_df.select(
        "key", "part", render("turns", "first", "last").alias("rendered")
    )
    return rendered_df.select(F.col("key.id").alias(id_column), "part", "rendered.*")


def _encode_role(role: Column) -> Column:
    normalized = F.lower(F.trim(role))
    return F.coalesce(
        *(
            F.when(normalized.isin(*aliases), code)
            for code, aliases in ROLE_ALIASES.items()
        ),
        F.lit(UNKNOWN_ROLE),
    )


def _collect_turns(turns_df: DataFrame, *keys: Column | str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*TURN_ORDER)))
    turns = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    return turns_df.groupBy(*keys).agg(turns.alias("turns"))


def _collect_conversations(turns_df: DataFrame) -> DataFrame:
    defaults = {"part": F.lit(0), "first": F.lit(START), "last": F.lit(None)}
    return _collect_turns(turns_df, "key").withColumns(
        {name: value.cast("long") for name, value in defaults.items()}
    )


def _split_long_conversations(
    turns_df: DataFrame, automaton: RepairAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, and find each part's ``first`` and ``last`` state on the minimum-cost path.

    Each part is reduced to a 4x4 matrix of minimum state-to-state costs, and only these are shuffled to a single task.
    """

    @F.arrow_udf("array<array<double>>")
    def compute_transition_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            map(automaton.crossing_costs, roles.to_pylist()),
            pa.list_(pa.list_(pa.float64())),
        )

    def resolve_boundary_states(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        _, states = find_min_cost_path(
            blocks["costs"].to_pylist(), START, automaton.ending_costs
        )
        boundaries = {
            "part": range(len(blocks)),
            "first": states[:-1],
            "last": [*states[1:-1], None],
        }
        boundaries = {
            name: pa.array(values, pa.int64()) for name, values in boundaries.items()
        }
        return pa.table({"key": blocks["key"], "block": blocks["block"], **boundaries})

    indexed_df = with_position(turns_df.distinct(), ["key", *TURN_ORDER])
    blocks_df = materialize(
        _collect_turns(
            indexed_df, "key", F.expr(f"(position - 1) div {part_turns} AS block")
        )
    )
    costs_df = blocks_df.select(
        "key", "block", compute_transition_costs("turns.role").alias("costs")
    )
    schema = f"key {turns_df.schema['key'].dataType.simpleString()}, block long, part long, first long, last long"
    return blocks_df.join(
        costs_df.groupBy("key").applyInArrow(resolve_boundary_states, schema),
        ["key", "block"],
    ).drop("block")


def _render_turns(
    turns: list[dict],
    start_state: int,
    end_state: int | None,
    automaton: RepairAutomaton,
    template: ChatTemplate,
) -> dict:
    """Repair and render turns from ``start_state``. The final message is left unclosed unless this is the last part."""
    edits = automaton.repair([turn["role"] for turn in turns], start_state, end_state)
    completion_roles = COMPLETION_ROLES[edits[-1].role] if end_state is None else ()
    fragments, roles, spans, offset = [], [], [], 0

    def open_message(role: int) -> str:
        closing = template.closing if roles or start_state != START else ""
        roles.append(ROLE_NAMES[role])
        return closing + template.opening.format(role=ROLE_NAMES[role])

    for turn, edit in zip(turns, edits):
        prefix = (
            template.joiner
            if edit.merged
            else "".join(map(open_message, [*edit.inserted, edit.role]))
        )
        text = template.defused(turn["text"])
        fragments += [prefix, text]
        offset += len(prefix) + len(text)
        if edit.role == ASSISTANT and text:
            spans.append({"begin": offset - len(text), "end": offset})
    if end_state is None:
        fragments += [*map(open_message, completion_roles), template.closing]
    return {
        "text": "".join(fragments),
        "roles": roles,
        "answer_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            turn["role"] not in (edit.role, UNKNOWN_ROLE)
            for turn, edit in zip(turns, edits)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(completion_roles),
        "repair_cost": sum(edit.cost for edit in edits)
        + (automaton.ending_costs[edits[-1].role] if completion_roles else 0),
    }
