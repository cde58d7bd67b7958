"""The class model against plain counts, and on text it has not seen."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from orderlens.llm import class_model
from orderlens.llm.class_model import exchange, score_documents
from orderlens.llm.words import hashed_texts


def rows():
    """Two made-up languages; words follow words of the same language."""
    rng = random.Random(9)
    languages = [["".join(rng.choice(letters) for _ in range(rng.randrange(2, 6))) for _ in range(150)] for letters in ("abcde", "vwxyz")]
    made = [" ".join(rng.choice(languages[i % 2]) for _ in range(rng.randrange(30, 90))) for i in range(300)]
    return list(enumerate(made + [None, "", " \n", "Never-Seen wörds", made[0].upper()]))


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_scores(spark, documents, monkeypatch):
    made = rows()
    for looked_up in (200_000, 20):
        monkeypatch.setattr(class_model, "LOOKED_UP", looked_up)
        got = {r.doc_id: r for r in score_documents(documents(made)).collect()}
        counts = Counter(t for doc, text in made if zlib.crc32(str(doc).encode()) % 10 for t in tokens(text))
        total, size = sum(counts.values()), len(counts)
        for doc, text in made:
            r, found = got[doc], tokens(text)
            base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (size + 1))) for t in found)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
            assert r.held_out == (zlib.crc32(str(doc).encode()) % 10 == 0)
        unseen = [r for r in got.values() if r.held_out and r.n_tokens > 20]
        # Knowing the language saves nearly one bit, or 0.3, for each word.
        assert sum(r.score - r.base_score for r in unseen) > 0.2 * sum(r.n_tokens for r in unseen)


def test_exchange_finds_blocks():
    rng = np.random.default_rng(3)
    hidden = rng.integers(0, 3, 40)
    flow = np.array([[0.0, 1, 0], [0, 0, 1], [1, 0, 0]])
    of = exchange(rng.poisson(50 * flow[hidden][:, hidden] + 0.2).astype(float), 3)
    assert all(len(set(of[hidden == h])) == 1 for h in range(3)) and len(set(of)) == 3


def test_rare_words_are_classed_by_their_neighbours(spark, documents, monkeypatch):
    """Two made-up languages of 3,000 words each, all with the same ending."""
    rng = random.Random(5)
    made = [" ".join(f"{'ab'[i % 2]}{rng.randrange(3000)}xx" for _ in range(200)) for i in range(1000)]
    for looked_up in (1_000_000, 3000):
        monkeypatch.setattr(class_model, "LOOKED_UP", looked_up)
        unseen = [r for r in score_documents(documents(list(enumerate(made)))).collect() if r.held_out]
        assert sum(r.score - r.base_score for r in unseen) > 0.2 * sum(r.n_tokens for r in unseen)


def test_counting_classes_takes_little_memory():
    """A task holds a million tokens before it counts them."""
    text = " ".join(f"w{i % 997}" for i in range(20_000))
    frequent = np.unique(class_model._tokens(pa.scalar(text))[0])
    shared = SimpleNamespace(value=(frequent, np.arange(len(frequent)) % class_model.CLASSES))
    batch = pa.RecordBatch.from_pydict({"doc_id": [2] * 50, "text": [text] * 50})
    assert not class_model.held_out(2)
    tracemalloc.start()
    try:
        counts = sum(sum(b["n"].to_pylist()) for b in class_model._count_classes(shared)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts == 2 * 50 * 20_001
    assert peak < 80 * 1_000_000, peak


def test_counted_classes_are_few_rows():
    """Counts of many words travel together, so that shuffling them costs little."""
    rng = random.Random(2)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(100_000))
    frequent = np.unique(class_model._tokens(pa.scalar(text))[0])
    shared = SimpleNamespace(value=(frequent, np.arange(len(frequent)) % class_model.CLASSES))
    batch = pa.RecordBatch.from_pydict({"doc_id": [2], "text": [text]})
    made = list(class_model._count_classes(shared)(iter([batch])))
    assert sum(sum(b["n"].to_pylist()) for b in made) == 2 * 100_001
    assert sum(b.num_rows for b in made) < 1000


def test_texts_hashed_together_keep_their_words():
    texts = [b"", b"One two", b"\t ", b"two", b" one\x0btwo ", b"Two one " * 20_000]
    words, endings, sizes = hashed_texts(texts)
    assert sizes.tolist() == [0, 2, 0, 1, 2, 40_000]
    one, two = words[:2]
    assert one != two and words.tolist() == [one, two, two, one, two] + [two, one] * 20_000
    assert set(endings[words == one]) == {ord("e") * 256 + ord("n")} and set(endings[words == two]) == {ord("o") * 256 + ord("w")}


def test_odd_rows(spark, documents):
    made = documents([(1, "a b"), (1, "a b"), (None, "a")])
    got = score_documents(made).collect()
    assert len(got) == 3 and len({tuple(r) for r in got if r.doc_id == 1}) == 1
    assert score_documents(made.limit(0)).count() == 0
