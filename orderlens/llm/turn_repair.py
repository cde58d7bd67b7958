"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system turn, then one or more pairs of a user
and an assistant turn; no turns at all are sound too. The edits are

    Delete   4   required for blank and repeated turns
    Insert   3   an empty user or assistant turn
    Keep     0
    Rerole   3   make it a user or assistant turn

and a turn that ends in mid-sentence costs 3 more unless it is deleted. What role an
inserted or changed turn gets follows from the turn before it.

The edits are found by iterative deepening: a depth-first search in the order above
under a cost bound, which rises to the least cost that broke it until a path fits.
States that failed keep what they cost at least, for all later searches. The first path
found is the cheapest, and of equal ones the first in the alphabet. Long conversations
are solved from the end in parts; the costs from the end of a part are then known.
"""

from __future__ import annotations

from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.conversations import ordered_turns

#: Role initials that may follow each one ("" before the first turn), and the one that edits make.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns searched at a time, which bounds the depth of the search.
PART = 100
BLANKS = " \t\n\x0b\x0c\r"


def _search(turns: list[tuple[str, str]], exits: dict[str, float], last: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits from each state before the turns (initial, fault) to the end.

    ``exits`` has the cost that each state after them still brings. Turns may be
    inserted after the last one only if no part follows, which inserts its own.
    """
    due = [min(exits.values())]
    for _, fault in reversed(turns):
        due.append(due[-1] + {"blank": 4, "duplicate": 4, "truncated": 3}.get(fault, 0))
    due.reverse()
    failed: dict[tuple[int, str], float] = {}

    def edits(at: int, state: str):
        fault = turns[at][1] if at < len(turns) else None
        if at < len(turns):
            yield "D", 4, at + 1, state
        if at < len(turns) or last:
            yield "I", 3, at, MADE[state]
        if at < len(turns) and fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            if turns[at][0] and turns[at][0] in FOLLOWS[state]:
                yield "K", extra, at + 1, turns[at][0]
            yield "R", 3 + extra, at + 1, MADE[state]

    def reach(at: int, state: str, bound: float, path: list[str]) -> bool:
        least = exits[state] if at == len(turns) else inf
        if least <= bound:
            return True
        for edit, cost, to, then in edits(at, state):
            if cost + failed.get((to, then), due[to]) <= bound and reach(to, then, bound - cost, path):
                path.append(edit)
                return True
            least = min(least, cost + failed.get((to, then), due[to]))
        failed[at, state] = least
        return False

    found = {}
    for state in FOLLOWS:
        bound, path = failed.get((0, state), due[0]), []
        while not reach(0, state, bound, path):
            bound = failed[0, state]
        found[state] = (bound, "".join(reversed(path)))
    return found


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the edits that make turns (role initial, fault) a sound conversation."""
    exits, parts = {"": 0, "s": inf, "u": inf, "a": 0}, []
    for low in range(max(0, len(turns) - 1) // PART * PART, -1, -PART):
        parts.append(_search(turns[low : low + PART], exits, last=not parts))
        exits = {state: cost for state, (cost, _) in parts[-1].items()}
    state, audit = "", []
    for number, part in enumerate(reversed(parts)):
        audit.append(part[state][1])
        state = _end(turns[number * PART :], state, audit[-1])
    return int(parts[-1][""][0]), "".join(audit)


def _states(turns: list[tuple], state: str, audit: str):
    """For each edit: its initial, the turn it uses and the role initial after it."""
    rest = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        if edit != "D":
            state = turn[0] if edit == "K" else MADE[state]
        yield edit, turn, state


def _end(turns: list[tuple], state: str, audit: str) -> str:
    for _, _, state in _states(turns, state, audit):
        pass
    return state


def _faults(turns: list[dict]) -> list[str]:
    seen, out = set(), []
    for turn in turns:
        key, text = (turn["role"], turn["text"]), turn["text"].rstrip(BLANKS)
        out.append("blank" if not text else "duplicate" if key in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(key)
    return out


def _repair(turns: list[dict]) -> dict:
    turns = [{"turn": t["turn"], "role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    faults, initials = _faults(turns), [t["role"][:1] for t in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    repaired = []
    for edit, turn, state in _states(list(zip(initials, turns)), "", audit):
        if edit != "D":
            row = turn[1] if turn else {"role": "", "text": ""}
            repaired.append({"role": row["role"] if edit == "K" else ROLES[state], "text": row["text"]})
    numbers = {t["turn"] for t in turns} - {None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


_RESULT = pa.struct(
    [pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [pa.field("audit", pa.string()), pa.field("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def _repair_batches(batches):
    for batch in batches:
        found = pa.array([_repair(turns) for turns in batch["turns"].to_pylist()], _RESULT)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *found.flatten()], ["conv_id", *_RESULT.names])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the edits and the repaired turns.

    ``conversations`` has conv_id, turn, role and text; other columns don't matter.
    Turns count by number, missing numbers first. A null role or text is empty, and
    rows without a conv_id make up one conversation.

    gaps: turn numbers missing between the first and the last. blank, duplicate,
    truncated: turns by their first fault. illegal: neighbours whose roles can't
    follow each other. cost and audit: the cheapest edits, as initials in order.
    repaired: the roles and texts after them.
    """
    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role:string,text:string>>"
    )
    return ordered_turns(conversations).mapInArrow(_repair_batches, schema)


def transcript_digest(turns: str):
    """SHA-256 of turns as ``role:text`` lines."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
