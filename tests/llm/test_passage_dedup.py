"""Passage removal against a plain search for earlier windows."""

import hashlib
import random

import pytest

from orderlens.llm.passage_dedup import remove_passages


def plain(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            window = data[p : p + length]
            if window in seen:
                gone[p : p + length] = [True] * length
            seen.add(window)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(rest).hexdigest())
    return out


def rows():
    rng = random.Random(3)
    words = ["maß", "of", "lantern", "quiet", "river", "été", "seven", "a", "hollow", "stone"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared, other = text(40), text(30)
    made = [(i, text(rng.randrange(5, 90))) for i in range(20)]
    made += [(20 + i, text(i) + shared + text(9)) for i in range(8)]
    made += [(30, shared + shared), (31, "ab" * 200), (32, "x" * 350), (33, None), (34, ""), (35, other), (36, other), (37, other[:110]), (38, other[1:] + "!")]
    return made


@pytest.mark.parametrize("widest", [100_000, 3])
def test_equals_plain_search(spark, documents, widest):
    made = rows()
    got = {r[0]: tuple(r)[1:] for r in remove_passages(documents(made), 100, widest, digests=True).collect()}
    assert got == plain(made, 100)


def test_odd_rows(spark, documents):
    copy = "the same words in the same order " * 2 + "and then an end that nobody else has written down yet"
    made = documents([(None, copy), (1, copy), (1, copy), (2, None)]).withColumnRenamed("lang", "start")
    got = sorted((r.doc_id or 0, r.n_removed, r.rest) for r in remove_passages(made).collect() if r.rest is not None)
    assert got == [(0, 0, copy), (1, 0, copy), (1, 0, copy)]
    assert remove_passages(made.limit(0)).count() == 0
    carried = remove_passages(made.withColumnRenamed("source", "rest"), carry=("rest", "start"))
    assert carried.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "rest", "_rest", "start"]
    assert {(r["_rest"], r.start) for r in carried.collect()} == {("site0", "en"), ("site1", "en"), ("site2", "en")}


def test_texts_that_share_an_id(spark, documents):
    long, short = rows()[20][1], "a short text that is longer than a window, with words of its own: " + "".join(map(chr, range(65, 123)))
    made = documents([(1, long * 2), (1, short), (2, long), (3, short)])
    assert sorted(r.doc_id for r in remove_passages(made).collect()) == [1, 1, 2, 3]
