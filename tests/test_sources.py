"""Loading, ingest, schema catalogue and publishing round trips."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.plans import funnels, ingest
from orderlens.sources.files import latest_version, publish_monthly, refresh_keep_notes, scan_csv, write_csv, write_version
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import SchemaMismatch, Tables, conform
from tests.oracle import assert_same, run_sql


def test_schema_mismatch_fails(spark):
    bad = spark.createDataFrame([(1, "x")], "id string, code string")
    with pytest.raises(SchemaMismatch):
        conform(bad, SCHEMAS["stores"], "stores")


def test_ingest_matches_sql_and_reruns_unchanged(spark, sf001, scratch):
    lake = f"{scratch}/lake"
    first = ingest.raw_extract_ingest(spark, sf001, lake)
    assert_same(first, run_sql(sf001, ingest.RAW_EXTRACT_INGEST_SQL), "ingest")
    def fingerprint():
        landed = spark.read.parquet(f"{lake}/order_status_logs")
        row = landed.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"), F.bit_xor(F.xxhash64(*landed.columns)).alias("h")).first()
        return row.n, row.ids, row.h, "day" in landed.columns

    before = fingerprint()
    assert before[0] == before[1] and before[3]
    ingest.raw_extract_ingest(spark, sf001, lake, tables=("order_status_logs",)).collect()
    assert fingerprint() == before


def test_quarantine_gets_rows_with_missing_keys(spark, scratch):
    root = f"{scratch}/extracts"
    rows = [(1, 1, None), (2, None, None), (2, None, None), (3, 3, None)]
    df = spark.createDataFrame(
        [(i, u, "5000", None, None, d) for i, u, d in rows], SCHEMAS["phones"]
    )
    df.write.parquet(f"{root}/phones.parquet")
    summary = ingest.raw_extract_ingest(spark, root, f"{scratch}/lake", tables=("phones",)).first()
    assert (summary.rows_in, summary.duplicate_rows, summary.quarantined_rows, summary.rows_out) == (4, 1, 1, 2)
    q = spark.read.parquet(f"{scratch}/lake/_quarantine/phones").collect()
    assert [(r.id, r.quarantine_reason) for r in q] == [(2, "missing user_id")]


def test_catalog_lists_declared_columns(spark, sf001):
    got = ingest.table_column_catalog(spark, sf001).collect()
    expected = [(t, i, f.name, f.dataType.simpleString()) for t, s in SCHEMAS.items() for i, f in enumerate(s.fields, 1)]
    assert sorted((r.table_name, r.ordinal, r.column_name, r.data_type) for r in got) == sorted(expected)


def test_csv_round_trip(spark, scratch):
    # Made-up names, including non-ASCII text.
    df = spark.createDataFrame([(1, "Ärzte, Delhi"), (2, "राम")], "id int, name string")
    path = write_csv(df, f"{scratch}/out", single_file=True)
    back = scan_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert len([f for f in __import__("os").listdir(path) if f.endswith(".csv")]) == 1


def test_monthly_partition_overwrite_keeps_other_months(spark, scratch):
    path = f"{scratch}/carts"
    publish_monthly(spark.createDataFrame([("2025-05", 1), ("2025-06", 2)], "month string, id int"), path)
    publish_monthly(spark.createDataFrame([("2025-06", 3)], "month string, id int"), path)
    got = sorted((r.month, r.id) for r in spark.read.parquet(path).collect())
    assert got == [("2025-05", 1), ("2025-06", 3)]


def test_versions_never_overwrite_and_notes_follow_keys(spark, scratch):
    base = f"{scratch}/snap"
    # Made-up agent notes.
    prev = spark.createDataFrame([(1, "call back"), (2, None), (9, "gone")], "order_id long, note string")
    v1 = write_version(prev, base)
    fresh = spark.createDataFrame([(2, "Open"), (1, "Delivered"), (3, "Open")], "order_id long, status string")
    v2 = write_version(refresh_keep_notes(fresh, spark.read.parquet(v1), "order_id", ["note"]), base)
    assert latest_version(spark, base) == v2 and v1 != v2
    got = sorted((r.order_id, r.status, r.note) for r in spark.read.parquet(v2).collect())
    assert got == [(1, "Delivered", "call back"), (2, "Open", None), (3, "Open", None)]


def test_approximate_funnel_within_error(spark, sf001):
    exact = {(r.month, r.source, r.step): r["count"] for r in funnels.signup_funnel_monthly_job(spark, sf001).collect()}
    approx = {(r.month, r.source, r.step): r["count"] for r in funnels.signup_funnel_approx_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[k] - n) <= allowed and (n != 0 or approx[k] == 0), (k, n, approx[k])


def test_tables_bundle_prunes_columns(spark, sf001):
    t = Tables.at(spark, sf001)
    plan = t.order_status_logs.where(F.col("to_state") == 3).select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(to_state), EqualTo(to_state,3)]" in plan
    assert "ReadSchema: struct<order_id:bigint,to_state:int>" in plan


def test_recommended_conf_scales_with_input():
    from orderlens.session import recommended_conf

    small = recommended_conf(50 * 1024**2, 8)
    mid = recommended_conf(10 * 1024**4, 8000)
    big = recommended_conf(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(mid["spark.sql.shuffle.partitions"]) % 8000 == 0
    assert int(mid["spark.sql.shuffle.partitions"]) >= 10 * 1024**4 / (192 * 1024**2)
    assert int(big["spark.sql.shuffle.partitions"]) >= 100 * 1024**4 / (192 * 1024**2)


@pytest.mark.parametrize("single", [False, True])
def test_csv_gives_every_value_back(spark, scratch, single):
    rows = [
        (1, '  outer blanks\t', datetime(2025, 6, 1, 10, 0, 0, 123456), 1.5), (2, 'a "quoted", b\\', None, None),
        (3, "two\nlines", datetime(2025, 1, 1), 0.1), (4, "", datetime(2024, 2, 29, 23, 59, 59, 1), -2.0), (5, None, None, 3.0), (6, "देव", None, None),
    ]
    df = spark.createDataFrame(rows, "id long, note string, at timestamp_ntz, x double")
    path = write_csv(df, f"{scratch}/csv", single_file=single)
    assert sorted(map(tuple, scan_csv(spark, path, df.schema).collect())) == [tuple(v if v != "" else None for v in r) for r in rows]


def test_empty_month_replaces_old_rows(spark, scratch):
    path = f"{scratch}/months"
    rows = spark.createDataFrame([("2025-05", 1), ("2025-06", 2)], "month string, id int")
    for month in ("2025-05", "2025-06"):
        publish_monthly(rows.where(f"month = '{month}'"), path, months=[month])
    publish_monthly(rows.where("id > 5"), path, months=["2025-06"])
    assert [(r.month, r.id) for r in spark.read.parquet(path).collect()] == [("2025-05", 1)]


def test_version_after_half_written_one(spark, scratch):
    rows, base = spark.range(3), f"{scratch}/versions"
    write_version(rows, base)
    os.makedirs(f"{base}/v=2")  # as a run that died leaves it
    assert latest_version(spark, base).endswith("v=1")
    assert write_version(rows, base).endswith("v=3") and latest_version(spark, base).endswith("v=3")
