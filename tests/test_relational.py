"""Relational blocks against DuckDB on small cases, including NULLs."""

import duckdb
import pytest

from orderlens.operators.relational import in_list, not_in, stack_metrics, string_agg, with_group_total

CASES = [
    ([1, 2, None, 4], [2, 3]),
    ([1, 2, None, 4], [2, None]),
    ([1, 2, None, 4], []),
    ([None], []),
    ([1, 1, 5], [7]),
]


@pytest.mark.parametrize("left,right", CASES)
def test_not_in_matches_sql(spark, left, right):
    l = spark.createDataFrame([(v,) for v in left], "x long")
    r = spark.createDataFrame([(v,) for v in right], "y long")
    got = sorted((row.x is None, row.x or 0) for row in not_in(l, "x", r, "y").collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE l(x BIGINT)")
    con.execute("CREATE TABLE r(y BIGINT)")
    for v in left:
        con.execute("INSERT INTO l VALUES (?)", [v])
    for v in right:
        con.execute("INSERT INTO r VALUES (?)", [v])
    want = sorted((x is None, x or 0) for (x,) in con.execute("SELECT x FROM l WHERE x NOT IN (SELECT y FROM r)").fetchall())
    assert got == want


def test_in_list_literal_and_relation(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v long")
    assert sorted(r.v for r in in_list(df, "v", [1, 3, 3]).collect()) == [1, 3]
    rel = spark.createDataFrame([(2,), (2,), (9,)], "w long")
    assert sorted(r.v for r in in_list(df, "v", rel, "w").collect()) == [2, 9]


def test_string_agg_orders_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 1, None)], "k long, t long, s string")
    got = {r.k: r.j for r in df.groupBy("k").agg(string_agg("s", ", ", "t").alias("j")).collect()}
    assert got == {1: "a, c", 2: None}


def test_group_total_and_stack(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 1)], "k long, v long")
    got = sorted((r.k, r.v, r.total) for r in with_group_total(df, ["k"], "v", "sum", "total").collect())
    assert got == [(1, 5, 12), (1, 7, 12), (2, 1, 1)]
    wide = spark.createDataFrame([("m", 3, 2)], "id string, a long, b long")
    long = sorted((r.step, r["count"]) for r in stack_metrics(wide, ["id"], {"a": "A", "b": "B"}).collect())
    assert long == [("A", 3), ("B", 2)]
