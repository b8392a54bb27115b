"""Reference implementation of conversation repair, without the library's optimisations."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from gradeloom.llm.turn_edits import EditCosts

WHITESPACE = " \t\n\x0b\x0c\r"
SPEAKER_ROLES = ("user", "assistant")
WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def find_violations(rows):
    for index, (_, role, text) in enumerate(rows):
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in [row[1:] for row in rows[:index]]:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"


def find_min_cost_edits(rows, costs=EditCosts()):
    """Return the cost, audit string and turns of the cheapest repair, by uniform-cost search.

    Ties are broken by the audit string.
    """
    violations = list(find_violations(rows))
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, pos, roles, turns = heapq.heappop(queue)
        if pos == len(rows) and WELL_FORMED.fullmatch(roles):
            return cost, audit, list(turns)
        if (pos, roles) in visited:
            continue
        visited.add((pos, roles))
        edits = [("I", costs.insert, (None, role, "")) for role in SPEAKER_ROLES]
        if pos < len(rows):
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", pos + 1, roles, turns)
            )
            (turn, _, text), penalty = rows[pos], costs.truncated * (
                violations[pos] == "truncated"
            )
            if violations[pos] in (None, "truncated"):
                edits.append(("K", penalty, rows[pos]))
                edits += [
                    ("R", costs.rerole + penalty, (turn, r, text))
                    for r in SPEAKER_ROLES
                ]
        for op, op_cost, turn in edits:
            next_roles = roles + (turn[1][:1] or "?")
            if VALID_PREFIX.fullmatch(next_roles):
                entry = (
                    cost + op_cost,
                    audit + op,
                    pos + (op != "I"),
                    next_roles,
                    (*turns, turn),
                )
                heapq.heappush(queue, entry)


def sort_turns(rows):
    normalised = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        normalised, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def report(conv_id, rows, costs=EditCosts()) -> dict:
    rows = sort_turns(rows)
    turn_ids = {turn for turn, *_ in rows} - {None}
    violations = list(find_violations(rows))
    cost, audit, turns = find_min_cost_edits(rows, costs)
    transcript = "\n".join(f"{role}:{text}" for _, role, text in turns)
    return {
        "conv_id": conv_id,
        "gaps": max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
        **{
            name: violations.count(name) for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(transcript.encode()).hexdigest(),
    }
