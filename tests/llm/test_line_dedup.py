"""Boilerplate removal against a plain count of sites."""

import random
from collections import defaultdict

from orderlens.llm.line_dedup import remove_common_lines


def plain(rows, least):
    sites, first = defaultdict(set), {}
    for doc, text, _, site, _ in rows:
        for line in (text or "").split("\n"):
            if (key := line.strip(" \t\n\v\f\r")) and doc is not None:
                sites[key] |= {site} - {None}
                first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text, *_ in rows:
        keep = [x for x in (text or "").split("\n") if len(sites.get(k := x.strip(" \t\n\v\f\r"), ())) < least or first[k] == doc]
        out[doc] = None if text is None else "\n".join(keep)
    return out


def test_equals_plain_count(spark, documents):
    rng = random.Random(6)
    shared = [f"shared line {i}" for i in range(30)]
    rows = []
    for doc in range(300):
        lines = [f"own {doc} {i}" for i in range(3)] + rng.sample(shared, rng.randrange(4)) + ["", "  menu  " if doc % 2 else "menu"]
        rng.shuffle(lines)
        rows.append((doc, "\n".join(lines), "en", f"site{rng.randrange(doc % 29 + 1)}", 1))
    rows += [(900, None, "en", "site1", 0), (901, "menu\n\nmenu", None, None, 0), (902, "", "en", "site2", 0)]
    got = {r.doc_id: r.text for r in remove_common_lines(documents(rows), 10).collect()}
    want = plain(rows, 10)
    assert got == want
    assert sum(want[r[0]] != r[1] for r in rows) > 100


def test_odd_rows(spark, documents):
    rows = [(None, "menu\nown", "en", f"site{i}", 1) for i in range(20)] + [(3, "menu", "en", "site1", 1)] * 2
    made = documents(rows).withColumnRenamed("lang", "place").withColumnRenamed("n_chars", "key")
    out = remove_common_lines(made, 5)
    assert sorted(r.text for r in out.collect()) == sorted(r[1] for r in rows)
    assert out.columns == [*made.columns, "_lines_removed"]
    assert remove_common_lines(made.limit(0)).count() == 0


def test_columns_with_names_used_inside(spark, documents):
    made = documents([(i, f"menu\nown {i}", "en", f"site{i}", 7) for i in range(9)]).withColumnRenamed("lang", "_places").withColumnRenamed("n_chars", "_lines_removed")
    out = remove_common_lines(made, 5)
    assert out.columns == ["doc_id", "text", "_places", "source", "_lines_removed"]
    assert sorted(tuple(r) for r in out.collect())[7:] == [(i, f"own {i}", "en", f"site{i}", 1) for i in (7, 8)]
