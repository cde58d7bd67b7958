"""The skew-splitting sequence numbering equals a plain row_number window."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.sequence import first_per_key, sequence_number


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        # One hot key holds about half the rows; NULL keys and NULL times occur.
        key = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4, None])
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 400)
        rows.append((i, key, ts))
    return rows


def test_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, t long")
    got = sequence_number(df, ["k"], "t", ["id"], out="seq", width=50)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    expected = df.withColumn("seq", F.row_number().over(w))
    diff = got.select("id", "seq").exceptAll(expected.select("id", "seq"))
    assert diff.count() == 0
    assert got.count() == df.count()


def test_nulls_first_and_unsplit(spark):
    df = spark.createDataFrame(_rows(3), "id long, k long, t long")
    got = sequence_number(df, ["k"], "t", ["id"], out="seq", nulls_last=False)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id")
    expected = df.withColumn("seq", F.row_number().over(w))
    assert got.select("id", "seq").exceptAll(expected.select("id", "seq")).count() == 0


def test_days_and_one_scan(spark, scratch):
    """Times are cut into days, and the input is read once."""
    df = spark.createDataFrame(_rows(4), "id long, k long, t long").selectExpr("*", "timestamp_ntz '2025-01-01' + make_dt_interval(0, t) as at", "'x' as other")
    df.write.parquet(f"{scratch}/rows")
    read = spark.read.parquet(f"{scratch}/rows")
    got = sequence_number(read.groupBy("id", "k", "at").agg(F.max("other").alias("other")), ["k"], "at", ["id"])
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy(F.col("at").asc_nulls_last(), "id")))
    assert got.select("id", "seq").exceptAll(expected.select("id", "seq")).count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1


def test_first_per_key(spark):
    df = spark.createDataFrame(_rows(5), "id long, k long, t long")
    got = first_per_key(df, ["k"], ["t", "id"], ["id"])
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    expected = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "id")
    assert got.exceptAll(expected).count() == 0 and got.count() == expected.count()


def test_hot_key_spreads_over_tasks(spark):
    """A key holding half the rows is numbered by several tasks, not one."""
    df = spark.createDataFrame(_rows(11), "id long, k long, t long")
    saved = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sequence_number(df, ["k"], "t", ["id"], out="seq", width=50)
        tasks = len({r.p for r in got.where("k = 1").select("seq", F.spark_partition_id().alias("p")).collect()})
        plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
        plain_tasks = len({r.p for r in plain.where("k = 1").select("seq", F.spark_partition_id().alias("p")).collect()})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved)
    assert plain_tasks == 1
    assert tasks > 1



@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(0, 5))),
        min_size=1,
        max_size=300,
    ),
    width=st.integers(1, 7),
)
def test_generated_ties_match_plain_window(spark, rows, width):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "id long, k long, t long")
    got = sequence_number(df, ["k"], "t", ["id"], out="seq", width=width)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    expected = df.withColumn("seq", F.row_number().over(w))
    assert sorted((r.id, r.seq) for r in got.select("id", "seq").collect()) == sorted(
        (r.id, r.seq) for r in expected.select("id", "seq").collect()
    )
