"""Linked documents against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from orderlens.llm.components import components
from orderlens.llm import similarity_join
from orderlens.llm.similarity_join import _describe, _keys, _marked, link_similar, shingles


def plain(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, documents, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(1, 7)))
    rows, shared = [], [word() for _ in range(60)]
    for _ in range(45):
        text = [word() for _ in range(rng.choice([1, 3, 5, 6, 8, 9, 12, 20, 40, 150, 400]))]
        if rng.random() < 0.3:
            text += shared
        for _ in range(rng.choice([1, 1, 2, 6])):
            rows.append(" ".join(text))
            # Edits drift away from the first text, so that some links are indirect.
            for _ in range(rng.randrange(1 + len(text) // 25)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.5:
                text = text + [word()]
    rows += [None, "", " \n", "A b c D e", "a B c d e", "a\xa0b", "x " * 300, "x " * 301]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents(rows)).collect()}
    want = plain(rows)
    assert got == want
    assert sum(doc != c for doc, (_, c) in want.items()) > 20


def test_odd_rows(spark, documents):
    made = documents([(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")])
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_similar(made).collect())
    assert got == [(0, 2, None), (4, 2, 4), (4, 2, 4), (7, 2, 4)]
    assert link_similar(made.limit(0)).count() == 0


def test_pages_of_stock_sentences_seldom_meet():
    """Unlike pages made of the same sentences are told apart by what is rare in them."""
    rng = random.Random(3)
    stock = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12)) for _ in range(100)]
    pages = [" ".join(rng.sample(stock, 12)) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(pages)), "text": pages})
    *_, counted = _describe()(iter([batch]))
    common = np.sort(counted["key"].filter(pa.compute.greater(counted["places"], 8)).to_numpy().view(np.uint64))
    lists = Counter(key for page in pages for key in _keys(shingles(page.encode()), common, 80, 14).tolist())
    assert sum(n * (n - 1) // 2 for n in lists.values()) < 10 * len(pages)


@pytest.mark.parametrize("length", [400, 4000])
def test_unlike_copies_of_one_text_are_seldom_compared(spark, documents, monkeypatch, length):
    """Copies with many edits share keys, but few of their pairs get to the full comparison."""
    rng, compared = random.Random(5), []
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(length)]
    rows = [(i, " ".join(word() if rng.random() < 0.07 * (i > 0) else w for w in base)) for i in range(60)]
    written = similarity_join.written

    def counted(df, purpose):
        out = written(df, purpose)
        if purpose == "possible-links":
            compared.append(out.count())
        return out

    monkeypatch.setattr(similarity_join, "written", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents(rows)).collect()}
    assert got == plain(rows)
    assert sum(compared) < 2 * len(rows)


def test_only_texts_to_compare_are_shuffled(spark, documents):
    texts = documents([(i * 7 - 900, f"text {i}") for i in range(3000)])
    used = texts.where("doc_id % 50 = 0").select("doc_id")
    found = {r.doc_id for r in _marked(texts, used).collect()}
    wanted = {r.doc_id for r in used.collect()}
    assert wanted <= found and len(found) < len(wanted) + 10


def test_keys_are_looked_up_in_even_parts(spark, documents, monkeypatch):
    """Copies with one edit share most keys, which are small hashes; no part may get nearly all of them."""
    rng, parts = random.Random(6), []
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(100):
        text = " ".join(word() for _ in range(200))
        rows += [(2 * i, text), (2 * i + 1, f"{text} {word()}")]
    written = similarity_join.written

    def counted(df, purpose):
        out = written(df, purpose)
        if purpose == "repeated-postings":
            parts.append(out.count())
        return out

    monkeypatch.setattr(similarity_join, "written", counted)
    got = {r.doc_id: r.component_id for r in link_similar(documents(rows)).collect()}
    assert got == {i: i - i % 2 for i in range(200)}
    assert len(parts) == similarity_join.PARTS and max(parts) < 0.4 * sum(parts)


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 70), (55, 70), (80, 80)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 50 for i in (50, 55, 60, 70)}
