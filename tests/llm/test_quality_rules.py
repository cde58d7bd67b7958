"""Text statistics against plain Python, and rules on documents kept aside."""

import random
import re

from pyspark.sql import functions as F

from orderlens.llm.quality_rules import COUNTS, Rule, judge, keep_good, learn, statistics

BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = BLANK.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if BLANK.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark, documents):
    rng = random.Random(4)
    odd = [None, "", " \n\t ", "a\xa0b c\x1fd", "x " * 9, "a\n\na\n a\na", "l'été #1 *** <b> 😀"]
    made = odd + [" ".join(rng.choice(["ox", "ä", "#b", "run\n", "\x0b"]) for _ in range(n)) for n in (7, 8, 60, 200)]
    rows = documents(list(enumerate(made))).select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        assert tuple(r[c] for c in COUNTS) == plain(made[r.doc_id]), made[r.doc_id]


def test_learns_conjunctions():
    rng = random.Random(1)
    row = lambda: {c: rng.random() for c in [*COUNTS, "symbols_per_word", "letters_per_word", "repeated_lines", "repeated_words", "distinct_words", "capitals", "marks"]}
    rows = [row() for _ in range(3000)]
    for r in rows:
        r["bad"] = int(r["capitals"] > 0.8 or (r["marks"] < 0.3 and r["n_symbols"] > 0.6))
    rules = learn(rows)
    fresh = [row() for _ in range(1000)]
    wrong = sum(any(rule.matches(r) for rule in rules) != (r["capitals"] > 0.8 or (r["marks"] < 0.3 and r["n_symbols"] > 0.6)) for r in fresh)
    assert wrong < 40
    assert learn([]) == [] and learn([r | {"bad": 0} for r in rows]) == []


def test_rejects_bad_and_keeps_clean(spark, documents):
    """Half the labels are learned from; the rules are judged on all documents."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9)))
    clean = lambda: " ".join(word() for _ in range(60))
    bad = lambda: " ".join(word() + "%%%" for _ in range(60))
    made = [(i, bad() if i % 4 == 0 else clean()) for i in range(600)] + [(None, clean()), (600, None), (601, "too short")]
    docs = documents(made).withColumn("_kept", F.lit("own")).withColumn("_stats", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert {(r["_kept"], r["_stats"]) for r in rows} == {("own", "own")}
    assert sorted(i for i in ids if i is not None) == [i for i in range(600) if i % 4] and None in ids
    assert keep_good(docs.limit(0), labels.limit(0)).count() == 0
    assert judge(docs.drop("_kept", "_stats"), [Rule((("n_words", True, 0.0),))]).where("_kept").count() == 0
