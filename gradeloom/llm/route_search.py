"""Find the minimum-cost route through a sequence of steps using depth-first branch and bound.

A route takes one move per step, each starting in the previous move's target state. Its *audit*
string is the concatenation of its move labels. The best route has the lowest cost, with ties broken
by the lexicographically smallest audit string. A *node* is a (depth, state) pair.

The search tracks the best complete route so far (the incumbent) and prunes a prefix when:

* Its cost plus a lower bound on the remaining steps cannot beat the incumbent.
* It is dominated: a prefix that is at least as good has already reached the same node.

Once the stack is empty, the incumbent is optimal. Moves are explored in label order, so a node is
only re-expanded at a strictly lower cost, which keeps the search polynomial.
"""

from collections.abc import Callable, Iterable
from functools import wraps
from math import inf
from typing import NamedTuple

# Window size, in steps, for the lower bounds and the initial greedy route.
_LOOKAHEAD_STEPS = 4


class Move(NamedTuple):
    label: str
    cost: int
    source: int
    target: int


class Step:
    """Moves indexed by source state. The labels leaving each state must be prefix-free."""

    def __init__(self, moves: Iterable[Move]):
        self.moves = sorted(moves)
        self.leaving = {}
        for move in self.moves:
            self.leaving.setdefault(move.source, []).append(move)


class Route(NamedTuple):
    cost: int
    audit: str
    moves: tuple[Move, ...]


def memoised(max_size: int) -> Callable[[Callable], Callable]:
    """Cache up to ``max_size`` results. Unlike ``lru_cache``, this can be pickled with a task."""

    def decorator(func: Callable) -> Callable:
        cache = {}

        @wraps(func)
        def wrapper(*args):
            if args not in cache:
                if len(cache) >= max_size:
                    cache.clear()
                cache[args] = func(*args)
            return cache[args]

        return wrapper

    return decorator


@memoised(1 << 12)
def best_route(steps: tuple[Step, ...], start: int, goal: int) -> Route | None:
    """Return the best route from state ``start`` to state ``goal``, or None if none exists."""
    feasible_states = _states_reaching_goal(steps, goal)
    if start not in feasible_states[0]:
        return None
    lower_bounds = suffix_bounds(steps)
    incumbent = _greedy_route(steps, start, feasible_states)
    best_prefixes = [{} for _ in lower_bounds]
    stack = [(0, start, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        if (cost + lower_bounds[depth], audit) >= incumbent:
            continue
        if best_prefixes[depth].get(state, (inf, "")) <= (cost, audit):
            continue
        best_prefixes[depth][state] = cost, audit
        if depth == len(steps):
            incumbent = cost, audit
            continue
        for move in reversed(steps[depth].leaving[state]):
            if move.target in feasible_states[depth + 1]:
                stack.append(
                    (depth + 1, move.target, cost + move.cost, audit + move.label)
                )
    return Route(*incumbent, _parse_audit_moves(incumbent[1], steps, start))


@memoised(1)
def suffix_bounds(steps: tuple[Step, ...]) -> list[float]:
    """Return a lower bound on the cost of the remaining steps at each depth.

    The remaining steps are split into short windows, each allowed to start in its cheapest state.
    """
    bounds = [0] * (len(steps) + 1)
    for depth in reversed(range(len(steps))):
        bounds[depth] = max(
            min(
                _min_lookahead_cost(steps[depth:end], state)
                for state in steps[depth].leaving
            )
            + bounds[end]
            for end in range(depth + 1, min(depth + _LOOKAHEAD_STEPS, len(steps)) + 1)
        )
    return bounds


@memoised(1 << 15)
def _min_lookahead_cost(window: tuple[Step, ...], state: int) -> float:
    if not window:
        return 0
    moves = window[0].leaving.get(state, ())
    return min(
        (move.cost + _min_lookahead_cost(window[1:], move.target) for move in moves),
        default=inf,
    )


def _states_reaching_goal(steps: tuple[Step, ...], goal: int) -> list[set[int]]:
    states = [{goal}]
    for step in reversed(steps):
        states.append({move.source for move in step.moves if move.target in states[-1]})
    return states[::-1]


def _greedy_route(
    steps: tuple[Step, ...], state: int, feasible_states: list[set]
) -> tuple[int, str]:
    """Return the cost and audit string of a greedy route with limited lookahead."""
    cost, audit = 0, ""
    for depth, step in enumerate(steps, 1):
        lookahead = steps[depth : depth + _LOOKAHEAD_STEPS]
        _, move = min(
            (move.cost + _min_lookahead_cost(lookahead, move.target), move)
            for move in step.leaving[state]
            if move.target in feasible_states[depth]
        )
        cost, audit, state = cost + move.cost, audit + move.label, move.target
    return cost, audit


def _parse_audit_moves(
    audit: str, steps: tuple[Step, ...], state: int
) -> tuple[Move, ...]:
    moves, offset = [], 0
    for step in steps:
        move = next(
            move for move in step.leaving[state] if audit.startswith(move.label, offset)
        )
        moves.append(move)
        offset, state = offset + len(move.label), move.target
    return tuple(moves)
