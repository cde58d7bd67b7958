"""Reductions to one row per key: picks, property pivots and contact lookups.

Joins to repeated child rows (phones, properties, log rows) multiply report
rows, so each to-many side is reduced to one row per key first, with a plain
aggregate that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, key: str | Sequence[str], by: str, cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Per key, the columns of the row with the greatest non-NULL ``by``.

    Rows whose ``by`` is NULL are never picked. Ties on ``by`` go to the
    greatest remaining columns, in the order given.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(F.col(by).alias(by), *[F.col(c).alias(c) for c in cols])).alias("_best")
    out = df.where(F.col(by).isNotNull()).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(prefix + c) for c in [by, *cols]])


def greatest_phone(phones: DataFrame, live_only: bool = True, with_cols: Sequence[str] = ()) -> DataFrame:
    """Per user, the greatest phone number; only phones without ``deleted_at``
    when ``live_only``. ``with_cols`` come from that phone's row."""
    rows = phones.where(F.col("deleted_at").isNull()) if live_only else phones
    if not with_cols:
        return rows.where(F.col("number").isNotNull()).groupBy("user_id").agg(F.max("number").alias("number"))
    return pick_greatest(rows, "user_id", "number", list(with_cols))


def property_columns(
    item_properties: DataFrame, names: Mapping[str, int], key: str = "item_id", normalise: bool = False
) -> DataFrame:
    """One row per item with one column per property id: the greatest value.

    A conditional aggregate over the wanted ids (a pivot with fixed values),
    so repeated property rows never repeat items. With ``normalise`` values
    are trimmed and lower-cased first.
    """
    ids = list(names.values())
    rows = item_properties.where(F.col("property_id").isin(ids))
    value = F.lower(F.trim(F.col("property_value"))) if normalise else F.col("property_value")
    aggs = [F.max(F.when(F.col("property_id") == pid, value)).alias(name) for name, pid in names.items()]
    return rows.groupBy(F.col("item_id").alias(key)).agg(*aggs)


def any_value_flags(df: DataFrame, key: str, flags: Mapping[str, Column]) -> DataFrame:
    """Per key, whether any row meets each condition (``bool_or``)."""
    return df.groupBy(key).agg(*[F.max(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()])
