"""A state machine of valid conversation turns, and minimum-cost repair of role sequences with the Viterbi algorithm."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

# A state is the role of the last message. After one optional system message, user and assistant alternate.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
UNKNOWN_ROLE = 4
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Roles of the empty messages to append so that a conversation ends with an assistant turn.
COMPLETION_ROLES = {
    START: (USER, ASSISTANT),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, changing its role, and inserting an empty message."""

    merge: float = 2
    relabel: float = 3
    insert: float = 4


@dataclass(frozen=True)
class Edit:
    """An edit assigning ``role`` to a turn, merged into the previous message or added after any ``inserted`` ones."""

    cost: float
    role: int
    merged: bool = False
    inserted: tuple[int, ...] = ()


class RepairAutomaton:
    def __init__(self, costs: RepairCosts) -> None:
        self.ending_costs = [
            costs.insert * len(COMPLETION_ROLES[state]) for state in STATES
        ]
        self.edits = {
            (observed_role, state, role): min(
                _generate_edits(observed_role, state, role, costs),
                key=lambda edit: edit.cost,
            )
            for observed_role, state, role in product(
                [*ROLE_NAMES, UNKNOWN_ROLE], STATES, STATES
            )
        }
        self.steps = {
            observed_role: [
                [self.edits[observed_role, state, role].cost for role in STATES]
                for state in STATES
            ]
            for observed_role in [*ROLE_NAMES, UNKNOWN_ROLE]
        }

    def repair(
        self,
        roles: Sequence[int],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[Edit]:
        """Return each turn's edit on the minimum-cost path from ``start_state`` to ``end_state``.

        If ``end_state`` is None, the path cost includes completing the conversation to a valid ending.
        """
        final_costs = (
            self.ending_costs if end_state is None else _single_state_costs(end_state)
        )
        _, states = find_min_cost_path(
            [self.steps[role] for role in roles], start_state, final_costs
        )
        return [self.edits[step] for step in zip(roles, states, states[1:])]

    def crossing_costs(self, roles: Sequence[int]) -> list[list[float]]:
        """Return the turns' minimum cost between every pair of states, so the sequence can be treated as one step."""
        return [
            _viterbi_forward([self.steps[role] for role in roles], start_state)[0]
            for start_state in STATES
        ]


def find_min_cost_path(
    steps: Sequence[Matrix], start_state: int, final_costs: Sequence[float]
) -> tuple[float, list[int]]:
    """Return the minimum total cost and its state sequence, including ``start_state``. Ties go to the lower state."""
    min_costs, backpointers = _viterbi_forward(steps, start_state)
    cost, state = min(
        (min_costs[state] + final_costs[state], state) for state in STATES
    )
    states = [state]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return cost, states[::-1]


def _viterbi_forward(
    steps: Sequence[Matrix], start_state: int
) -> tuple[list[float], list[Sequence[int]]]:
    min_costs, backpointers = _single_state_costs(start_state), []
    for step in steps:
        min_costs, predecessors = zip(
            *(
                min((min_costs[src] + step[src][dst], src) for src in STATES)
                for dst in STATES
            )
        )
        backpointers.append(predecessors)
    return list(min_costs), backpointers


def _single_state_costs(state: int) -> list[float]:
    return [0.0 if other == state else math.inf for other in STATES]


def _generate_edits(
    observed_role: int, state: int, role: int, costs: RepairCosts
) -> Iterator[Edit]:
    relabel_cost = costs.relabel * (observed_role not in (role, UNKNOWN_ROLE))
    if role in ALLOWED_TRANSITIONS[state]:
        yield Edit(relabel_cost, role)
    if role == state != START:
        yield Edit(relabel_cost + costs.merge, role, merged=True)
    for inserted_role in ALLOWED_TRANSITIONS[state]:
        if role in ALLOWED_TRANSITIONS[inserted_role]:
            yield Edit(relabel_cost + costs.insert, role, inserted=(inserted_role,))
    yield Edit(math.inf, role)
