"""Small input tables for hand-made cases: rows as dicts, missing columns NULL."""

from datetime import date, datetime

from orderlens.sources.schemas import schema_of
from orderlens.sources.tables import Tables


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name}: unknown columns {unknown}"
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


EMPTY_TABLES = (
    "stores", "variants", "item_properties", "users", "phones", "order_headers", "order_status_logs",
    "line_items", "deficit_logs", "order_promotions", "health_wallets", "wallet_transactions",
    "area_warehouses", "warehouse_variants", "order_assignments", "invoice_items",
)


def tables(spark, **rows: list[dict]) -> Tables:
    """A bundle where every extract exists; tables not given are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in EMPTY_TABLES}
    for name, r in rows.items():
        if name not in frames:
            frames[name] = frame(spark, name, r)
    return Tables(spark, None, **frames)


__all__ = ["ts", "date", "frame", "tables"]
