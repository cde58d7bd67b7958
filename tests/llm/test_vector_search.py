"""Vector search against the cosine distance to all rows."""

import numpy as np

from orderlens.llm import vector_search
from orderlens.llm.vector_search import neighbour_report, search_vectors, unit_vectors


def test_finds_all_true_neighbours(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "SLICE", 150)
    monkeypatch.setattr(vector_search, "GROUP", 5)
    made = np.random.default_rng(4).standard_normal((1500, 64)).astype(np.float32)
    made[700:760] = made[300]
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {}
    for r in neighbour_report(spark, scratch).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    units = made / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 1500, 100))
    for query, found in got.items():
        want = np.argsort(np.round(1 - units @ units[query], 12), kind="stable")[:10]
        assert [found[i + 1] for i in range(10)] == want.tolist()


def test_odd_rows(spark):
    vectors = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, None), (4, []), (5, [float("nan"), 1.0]), (None, [1.0, 2.0]), (6, [None, 1.0]), (7, [-1.0, -2.0]), (7, [-1.0, -2.0]), (8, [0.0, 0.0]), (9, [1.0])]
    units = unit_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert sorted(r.vec_id for r in units.collect()) == [1, 2, 7, 7, 8, 9]
    got = [(r["rank"], r.vec_id, round(r.distance, 9)) for r in search_vectors(units, units.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 0), (2, 2, 0), (3, 8, 1), (4, 7, 2), (5, 7, 2)]
    assert search_vectors(units.limit(0), units.limit(0)).count() == 0
    assert search_vectors(units, units.limit(0)).count() == 0
