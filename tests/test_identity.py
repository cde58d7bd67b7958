"""Accounts of one customer against a plain union-find."""

import random
import re

import pytest

from orderlens.operators.components import connected_members
from orderlens.plans.retention import customer_identity_groups
from orderlens.sources.tables import Tables
from tests.builders import tables, ts


def union_find(members, uses):
    parent = {m: m for m in members}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holder = {}
    for member, key in uses:
        a, b = root(member), root(holder.setdefault(key, member))
        parent[max(a, b)] = min(a, b)
    return {m: root(m) for m in members}


def expected(users, phones):
    ids = {u["id"] for u in users}
    uses = [(u["id"], u["email"].strip(" ").lower()) for u in users if (u["email"] or "").strip(" ")]
    for p in phones:
        digits = re.sub("[^0-9]", "", p["number"] or "")
        if len(digits) >= 10 and p["deleted_at"] is None and p["user_id"] in ids:
            uses.append((p["user_id"], digits[-10:]))
    return union_find(ids, uses)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_extracts(spark, data_dir, scratch, folder):
    t = Tables.at(spark, f"{data_dir}/{folder}")
    want = expected([r.asDict() for r in t.users.collect()], [r.asDict() for r in t.phones.collect()])
    got = customer_identity_groups(t, scratch).collect()
    sizes = {g: 0 for g in want.values()}
    for group in want.values():
        sizes[group] += 1
    assert {(r.user_id, r.group_id, r.accounts) for r in got} == {(u, g, sizes[g]) for u, g in want.items()}
    assert len(got) == len(want) > sum(n > 1 for n in sizes.values()) > 0


def test_number_formats(spark, scratch):
    """Invented accounts: 3 and 1 share a number, 1 and 5 an address, 2 and 4 only short or deleted numbers."""
    t = tables(
        spark,
        users=[{"id": i, "email": mail} for i, mail in ((1, " A@x.in "), (2, " "), (3, None), (4, ""), (5, "a@X.in"))],
        phones=[
            {"id": 1, "user_id": 3, "number": "+91 5123456789"}, {"id": 2, "user_id": 1, "number": "51234 56789"},
            {"id": 3, "user_id": 2, "number": "12345"}, {"id": 4, "user_id": 4, "number": "12345"},
            {"id": 5, "user_id": 4, "number": "5123456789", "deleted_at": ts("2025-01-01")}, {"id": 6, "user_id": 99, "number": "5123456789"},
        ],
    )
    got = {tuple(r) for r in customer_identity_groups(t, scratch).collect()}
    assert got == {(1, 1, 3), (3, 1, 3), (5, 1, 3), (2, 2, 1), (4, 4, 1)}


def test_long_chains_and_a_key_that_most_share(spark, scratch):
    rng = random.Random(3)
    order = rng.sample(range(1000, 3000), 2000)
    uses = [(m, f"link {i + d}") for i, m in enumerate(order) for d in (0, 1)]
    uses += [(m, "everyone") for m in range(4000, 9000)] + [(8999, "other"), (9500, "other"), (9600, "alone")]
    got = {r.member: r.group_id for r in connected_members(spark.createDataFrame(uses, "member long, key string"), scratch).collect()}
    want = union_find({m for m, _ in uses}, uses)
    del want[9600]
    assert got == want
