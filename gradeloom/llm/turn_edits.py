"""Model the edits that repair a malformed conversation as steps for ``route_search``.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user turn and
an assistant turn. Roles are identified by their first character.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from gradeloom.llm.route_search import Move, Step, best_route, memoised

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# State machine states, based on the last turn of the conversation repaired so far.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
# Maps each state to the expected role and the next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# Number of turns that must be inserted if the input ends in each state.
_MISSING_TURN_COUNTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for keeping a ``truncated`` row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert or not self.rerole:
            raise ValueError(
                "no cost may be negative, and new turns and roles must cost something"
            )


def repair(rows: Sequence[dict], start: int, goal: int, costs: EditCosts) -> dict:
    """Find the minimum-cost edits between two states for rows with an ``initial`` and a ``fault``.

    Returns:
        The ``cost``, ``audit`` and ``plan`` of the edits. For each repaired turn, the plan holds
        its row index, ``place`` (None if inserted), and its new ``role`` (None if unchanged).
    """
    route = best_route(_build_steps(rows, goal == DONE, costs), start, goal)
    plan = []
    for row_index, move in enumerate(route.moves):
        state = move.source
        for edit in move.label.replace("D", ""):
            role, state = _EXPECTED_TRANSITIONS[state]
            plan.append(
                (None if edit == "I" else row_index, None if edit == "K" else role)
            )
    return {"cost": route.cost, "audit": route.audit, "plan": plan}


def crossings_of_rows(
    rows: Sequence[dict], is_last: bool, costs: EditCosts
) -> list[Move]:
    """Compose rows into a single step, with one move for the best edits between each state pair."""
    return _compose_transitions(_build_steps(rows, is_last, costs))


def crossings_of_parts(parts: Iterable[list[dict]]) -> list[Move]:
    """Compose consecutive parts of a conversation, each given by its moves, into a single step."""
    return _compose_transitions(_parts_to_steps(parts))


def borders_of_parts(
    parts: Iterable[list[dict]], start: int, goal: int
) -> list[tuple[int, int]]:
    """Return the entry and exit state of each part along the best route."""
    return [
        (m.source, m.target)
        for m in best_route(_parts_to_steps(parts), start, goal).moves
    ]


def _compose_transitions(steps: tuple[Step, ...]) -> list[Move]:
    """Return the best move per state pair, labelled by audit rank, which suffices to break ties."""
    moves = []
    for start in _EXPECTED_TRANSITIONS:
        routes = (
            (best_route(steps, start, goal), goal)
            for goal in (*_EXPECTED_TRANSITIONS, DONE)
        )
        ranked = enumerate(
            sorted((route.audit, route.cost, goal) for route, goal in routes if route)
        )
        moves += [
            Move(str(rank), cost, start, goal) for rank, (_, cost, goal) in ranked
        ]
    return moves


def _parts_to_steps(parts: Iterable[list[dict]]) -> tuple[Step, ...]:
    return tuple(Step(Move(**move) for move in moves) for moves in parts)


def _build_steps(
    rows: Sequence[dict], is_last: bool, costs: EditCosts
) -> tuple[Step, ...]:
    steps = tuple(_build_row_step(row["initial"], row["fault"], costs) for row in rows)
    return (*steps, _build_final_step(costs)) if is_last else steps


@memoised(1 << 10)
def _build_row_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build a row's moves: delete it, or keep or change its role after an optional inserted turn.

    Two consecutive insertions never help, and an insertion before a deletion can be moved after it.
    """
    moves = [Move("D", costs.delete, state, state) for state in _EXPECTED_TRANSITIONS]
    if fault in (BLANK, DUPLICATE):
        return Step(moves)
    penalty = costs.truncated * (fault == TRUNCATED)
    if initial == "s":
        moves.append(Move("K", penalty, START, AFTER_SYSTEM))
    for source, (_, after_insertion) in _EXPECTED_TRANSITIONS.items():
        for insert_label, insert_cost, state in (
            ("", 0, source),
            ("I", costs.insert, after_insertion),
        ):
            role, target = _EXPECTED_TRANSITIONS[state]
            edit, edit_cost = ("K", 0) if initial == role[0] else ("R", costs.rerole)
            moves.append(
                Move(
                    insert_label + edit,
                    insert_cost + edit_cost + penalty,
                    source,
                    target,
                )
            )
    return Step(moves)


@memoised(1 << 10)
def _build_final_step(costs: EditCosts) -> Step:
    return Step(
        Move("I" * n, costs.insert * n, state, DONE)
        for state, n in _MISSING_TURN_COUNTS.items()
    )
