"""Repair of conversations against a search through all edits."""

import heapq
import random
import re

from orderlens.llm.turn_repair import PART, cheapest_edits, repair_conversations


def plain(turns):
    """Least (cost, audit) over all edits, by trying them in order of cost."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for new in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + new))


def test_equals_trying_all_edits():
    rng = random.Random(1)
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "", "x"]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(7))]
        assert cheapest_edits(turns) == plain(turns), turns


def test_parts_don_t_matter(monkeypatch):
    rng = random.Random(2)
    for _ in range(60):
        turns = [(rng.choice("suaua"), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(rng.randrange(40))]
        whole = cheapest_edits(turns)
        monkeypatch.setattr("orderlens.llm.turn_repair.PART", 3)
        assert cheapest_edits(turns) == whole
        monkeypatch.setattr("orderlens.llm.turn_repair.PART", PART)


def test_very_long_conversations():
    assert cheapest_edits([("u", ""), ("a", "")] * 20_000) == (0, "K" * 40_000)
    cost, audit = cheapest_edits([("u", "")] * 5_000)
    assert cost == 7_500 and audit == "KR" * 2_500


def test_rows(spark):
    # Invented chat turns with faults made for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Hello."),
        (2, 1, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, None, "system", " \t"), (2, 3, "assistant", "I was about to \n"),
        (3, None, None, None), (3, None, "assistant", "Yes."),
        (None, 1, "user", "No id."),
    ]
    made = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in repair_conversations(made).collect()}
    assert [tuple(got[i])[1:8] for i in (1, 2, 3, None)] == [
        (3, 0, 0, 0, 0, 0, "KKK"), (1, 1, 1, 1, 1, 11, "DKDK"), (0, 1, 0, 0, 1, 7, "DIK"), (0, 0, 0, 0, 0, 3, "KI"),
    ]
    assert [tuple(t) for t in got[3].repaired] == [("user", ""), ("assistant", "Yes.")]
    assert repair_conversations(made.limit(0)).count() == 0
