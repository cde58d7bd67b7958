"""The tree of conversation beginnings against a plain dictionary of prefixes."""

import random
from collections import defaultdict

import pytest

from orderlens.llm import prefix_tree as module
from orderlens.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<turn:long,role:string,text:string>>, shard string"


def plain(rows):
    members = defaultdict(list)
    for conv, turns in sorted(rows):
        turns = tuple((r or "", t or "") for r, t in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        out.append((
            convs[0][0], len(node), members[node[:-1]][0][0] if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below), len(leaves),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x), [c for c, n in convs if n == len(node)],
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [10, 60, 100_000])
def test_equals_plain_tree(spark, monkeypatch, size):
    monkeypatch.setattr(module, "SHARD_ROWS", size)
    rng = random.Random(size)
    # Invented turns, few of them so that conversations share beginnings.
    turns = [("user", "one two"), ("user", "one"), ("assistant", "a b c"), (None, "x"), ("assistant", None)]
    rows = [(c * 7, rng.choices(turns, weights=[9, 1, 5, 1, 1], k=rng.randrange(5))) for c in range(100)]
    rows += [(1000 + c, rows[3][1]) for c in range(40)] + [(2000, []), (2001, turns * 8)]
    made = spark.createDataFrame([(c, [(0, *t) for t in ts], "x") for c, ts in rows + rows[:5]] + [(None, [(0, "user", "x")], "x")], SCHEMA)
    got = [tuple(r)[1:] for r in prefix_tree(made).collect()]
    assert sorted(got, key=str) == plain(rows)


def test_no_turns(spark):
    made = spark.createDataFrame([(4, None, ""), (3, [], "")], SCHEMA)
    assert [tuple(r)[1:] for r in prefix_tree(made).collect()] == [(3, 0, None, 2, 0, 1, 0, [3, 4])]
    assert prefix_tree(made.limit(0)).count() == 0
