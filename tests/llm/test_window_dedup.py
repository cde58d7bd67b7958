"""Window removal against a plain comparison of all windows."""

import random

import pytest

from orderlens.llm import window_dedup
from orderlens.llm.window_dedup import remove_repeated_windows


def plain(rows, length):
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - length + 1 if doc is not None else 0):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1 if doc is not None else 0):
            if first[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("blocks", [1, 7])
def test_equals_plain_comparison(spark, documents, monkeypatch, blocks):
    monkeypatch.setattr(window_dedup, "block_count", lambda n: blocks)
    monkeypatch.setattr(window_dedup, "SEGMENT_WINDOWS", 3000)
    rng = random.Random(4)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randrange(4, 40))) for _ in range(12)]
    rows = []
    for doc in range(200):
        parts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30))) for _ in range(3)]
        parts += rng.sample(passages, rng.randrange(3))
        rng.shuffle(parts)
        rows.append((doc * 3 - 50, " \n".join(parts)))
    rows += [(1000 + i, rows[5][1]) for i in range(30)] + [rows[7]] * 3
    rows += [(None, rows[8][1]), (None, None), (2000, None), (2001, ""), (2002, " \t\x0b "), (2003, "a b " * 20), (2004, "x " * 5000), (2005, "X " * 99 + "x " * 12)]
    want = plain(rows, 8)
    got = remove_repeated_windows(documents(rows), 8).collect()
    assert sorted((tuple(r) for r in got), key=str) == want
    assert sum(r[2] for r in want) > 1000


def test_no_rows_and_other_columns(spark, documents):
    made = documents([(1, "a b c d e"), (2, "b c d x")]).withColumnRenamed("lang", "block").withColumnRenamed("source", "rest")
    assert {r.doc_id: r.rest for r in remove_repeated_windows(made, 3).collect()} == {1: "a b c d e", 2: "x"}
    assert remove_repeated_windows(made.limit(0)).count() == 0
    assert [r.n_words for r in remove_repeated_windows(made.limit(1), 30).collect()] == [5]
