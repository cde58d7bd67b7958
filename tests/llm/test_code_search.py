"""Code search against a comparison with all rows."""

import random

from orderlens.llm.code_search import binary_codes, search_codes


def test_equals_comparing_all(spark):
    rng = random.Random(2)
    centre = [rng.getrandbits(64) for _ in range(6)]
    near = lambda c, n: c ^ sum(1 << b for b in rng.sample(range(64), n))
    codes = [near(rng.choice(centre), rng.choice([0, 0, 1, 3, 8, 20])) for _ in range(500)] + [centre[0]] * 200 + [rng.getrandbits(64) for _ in range(30)]
    rng.shuffle(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame(list(enumerate(signed)), "vec_id long, code long")
    got = {}
    for r in search_codes(rows, rows.where("vec_id % 20 = 0"), 7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.distance, r.vec_id)
    assert set(got) == set(range(0, len(codes), 20))
    for query, found in got.items():
        want = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert [found[i + 1] for i in range(7)] == want


def test_odd_rows(spark):
    vectors = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, []), (5, [float("nan"), 1.0]), (None, [1.0, 2.0]), (6, [None, 1.0]), (7, [-1.0, -2.0]), (7, [-1.0, -2.0])]
    codes = binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert sorted(r.vec_id for r in codes.collect()) == [1, 2, 7, 7]
    got = [(r["rank"], r.vec_id, r.distance) for r in search_codes(codes, codes.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 0), (2, 2, 0), (3, 7, 64), (4, 7, 64)]
    assert search_codes(codes.limit(0), codes.limit(0)).count() == 0
    assert search_codes(codes, codes.limit(0)).count() == 0
