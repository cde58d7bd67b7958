"""Run SQL on DuckDB over the extracts and compare with a Spark result."""

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "stores", "variants", "item_properties", "users", "phones", "order_headers", "order_status_logs",
    "line_items", "deficit_logs", "order_promotions", "health_wallets", "wallet_transactions",
    "area_warehouses", "warehouse_variants", "order_assignments", "invoice_items",
]


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if pd.isna(v):
            return None
        ts = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        if ts.time() == datetime.time(0):
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, label: str = ""):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, f"{label}: columns {list(expected.columns)} != {cols}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs expected {len(b)}; extra {extra}; missing {missing}")
