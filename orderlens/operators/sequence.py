"""Numbering rows within a key when one key may hold a large share of rows.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task. A partner account or a system actor can own a third of all
orders, so that task would hold a third of the data. ``sequence_number`` gives
the same numbers from fixed ranges of the ordering value:

1. number the rows of each key and day (or block of ids) with an ordinary
   window, which spreads a large key over many tasks;
2. add the number of the key's rows in earlier ranges, a running sum over one
   row for each key and range.

Ranges don't depend on the data: no counting or sampling comes first, and every
row of a range sorts before every row of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, LongType, MapType, StringType, TimestampNTZType, TimestampType


def _never_null(name: str, value: Column, dtype: DataType) -> dict[str, Column]:
    """Two columns for one: whether it is NULL, and its value with a fill.

    So NULLs group together under plain equality, and a join keeps the
    partitioning of the window before it.
    """
    empty = "1970-01-01" if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)) else "" if isinstance(dtype, StringType) else "false" if isinstance(dtype, BooleanType) else "0"
    return {f"_{name}_null": value.isNull(), f"_{name}": F.coalesce(value, F.lit(empty).cast(dtype))}


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_breakers: Sequence[str] = (),
    out: str = "seq",
    nulls_last: bool = True,
    width: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``keys`` by ``order_by`` ascending, then ``tie_breakers``.

    ``order_by`` is a time, cut into days, or a number, cut into ranges of
    ``width``. NULL ``order_by`` values sort last (or first with
    ``nulls_last=False``). NULL keys form one group, as in SQL window partitions.
    The result equals ``row_number()`` over the same window when the ordering is
    total.
    """
    value, dtype = F.col(order_by), df.schema[order_by].dataType
    timed = isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
    groups: dict[str, Column] = {}
    for i, key in enumerate(keys):
        groups |= _never_null(f"key{i}", F.col(key), df.schema[key].dataType)
    ranges = _never_null("range", F.to_date(value) if timed else F.floor(value / width).cast("long"), DateType() if timed else LongType())
    # The remaining columns never decide, but with them in the order both uses of
    # the numbered rows need the same columns, and Spark computes them once.
    rest = [F.col(f"`{f.name}`") for f in df.schema if f.name not in (order_by, *tie_breakers) and not isinstance(f.dataType, MapType)]
    order = [value.asc_nulls_last() if nulls_last else value.asc_nulls_first(), *[F.col(t).asc_nulls_last() for t in tie_breakers], *rest]
    local = Window.partitionBy(*groups, *ranges).orderBy(*order)
    # Shuffled on (key, range) explicitly: a partitioning on the key alone would
    # satisfy the window too and keep a large key in one task.
    numbered = df.withColumns(groups | ranges).repartition(*groups, *ranges).withColumn("_local", F.row_number().over(local))
    first = F.col("_range_null") if nulls_last else ~F.col("_range_null")
    earlier = Window.partitionBy(*groups).orderBy(first, "_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(*groups, *ranges).agg(F.max("_local").alias("_size"))
    # Most keys lie in one range and need no row here, so Spark may broadcast the rest.
    before = sizes.select(*groups, *ranges, F.sum("_size").over(earlier).alias("_before")).where("_before > 0")
    result = numbered.join(before, [*groups, *ranges], "left")
    return result.withColumn(out, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("int")).drop("_local", "_before", *groups, *ranges)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row that sorts first by ``order_by`` (NULLs last).

    A plain aggregate of the minimum struct, combined map-side, so a hot key
    never gathers in one task.
    """
    sort_fields = [F.struct(F.col(o).isNull().alias("n"), F.col(o).alias("v")).alias(f"_o{i}") for i, o in enumerate(order_by)]
    best = F.min(F.struct(*sort_fields, *[F.col(c).alias(c) for c in cols])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])
