"""Importance resampling on labels kept aside."""

import random

import pytest

from orderlens.llm.resampling import resample, top_threshold


def test_keeps_wanted(spark, documents):
    """Made-up words; some texts carry a few marked ones, some are junk all over."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioustrn") for _ in range(5)) for _ in range(400)]
    rows, bad = [], set()
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(40, 300))]
        if i % 10 == 0:
            text[5:20:4] = ["badword", "worse", "badword", "worst"]
        elif i % 10 == 1:
            text = [w + "$$" for w in text]
        if i % 10 < 2:
            bad.add(i)
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 10 != 1), int(i % 10 == 0)) for i in range(0, 450)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in resample(documents(rows), labels).collect()}
    unseen = range(450, 900)
    assert sum(got[i] for i in unseen if i in bad) <= 0.05 * 90
    assert sum(got[i] for i in unseen if i not in bad) >= 0.95 * 360
    made = documents([(1, None), (1, None), (2, ""), (None, "a")])
    assert resample(made, labels.limit(0)).where("kept").count() == 4
    assert resample(made.limit(0), labels).count() == 0


@pytest.mark.parametrize("few", [10, 10_000])
def test_threshold(spark, few):
    rng = random.Random(5)
    values = [rng.gauss(0, 1) * 10 ** rng.randrange(6) for _ in range(3000)] + [2.5] * 200
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ranked = sorted(values, reverse=True)
    for count in (1, 700, 1500, 3199):
        assert top_threshold(rows, "v", count, few) == ranked[count - 1]
    assert top_threshold(rows, "v", 0) == float("inf") and top_threshold(rows, "v", 9999) == float("-inf")
