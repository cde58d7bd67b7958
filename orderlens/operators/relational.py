"""Relational blocks that are more than one Spark call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, excluded: DataFrame, excluded_col: str) -> DataFrame:
    """Rows whose ``col`` is ``NOT IN`` the excluded values, under SQL rules.

    One NULL among the excluded values returns no rows; an empty set returns
    every row; a NULL ``col`` is returned only when the set is empty.

    Spark plans a ``NOT IN`` subquery as a nested-loop join unless it can
    broadcast the whole subquery, so it is written here as a hash anti join on
    the non-NULL values plus two uncorrelated ``EXISTS`` guards ("the set has a
    NULL", "the set is not empty"), each evaluated once.
    """
    vals = excluded.select(F.col(excluded_col).alias("_v"))
    has_null = vals.where(F.col("_v").isNull()).exists()
    has_any = vals.exists()
    # Distinct before the join: one account can hold a large share of the values.
    values = vals.where(F.col("_v").isNotNull()).distinct()
    non_null = df.where(F.col(col).isNotNull()).join(values, F.col(col) == F.col("_v"), "left_anti")
    null_rows = df.where(F.col(col).isNull() & ~has_any)
    return non_null.unionByName(null_rows).where(~has_null)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``; NULL equals NULL."""
    return a.subtract(b)


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stack_metrics(df: DataFrame, ids: Sequence[str], steps: Mapping[str, str], step_col: str = "step", value_col: str = "count") -> DataFrame:
    """Turn metric columns into ``(step, value)`` rows, one per step and id."""
    cols = list(steps.keys())
    renamed = df.select(*ids, *[F.col(c).alias(steps[c]) for c in cols])
    return renamed.unpivot(list(ids), [steps[c] for c in cols], step_col, value_col)


def string_agg(value: Column | str, sep: str, *order: Column | str) -> Column:
    """``STRING_AGG`` of non-NULL values in the given order; NULL when none.

    Values are gathered with the sort keys and sorted per group; the group is
    the caller's aggregation key, so it stays inside one aggregate buffer.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    items = F.collect_list(F.when(v.isNotNull(), F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], v.alias("_v"))))
    joined = F.array_join(F.transform(F.array_sort(items), lambda x: x.getField("_v")), sep)
    return F.when(F.size(items) > 0, joined)


def inline_values(spark, values, name: str = "value", dtype: str = "bigint") -> DataFrame:
    """A literal list as a one-column relation (``explode`` of an array literal)."""
    arr = F.array(*[F.lit(v) for v in values]).cast(f"array<{dtype}>")
    return spark.range(1).select(F.explode(arr).alias(name))


def in_list(df: DataFrame, col: str, values: DataFrame | Sequence, values_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` is in a literal list (an ``IN`` predicate, hashed by
    Spark for long lists) or in a relation's column (a left semi join)."""
    if isinstance(values, DataFrame):
        right = values.select(F.col(values_col or values.columns[0]).alias(col))
        return df.join(right, col, "left_semi")
    return df.where(F.col(col).isin(list(values)))


def with_group_total(df: DataFrame, keys: Sequence[str], col: str, how: str = "sum", out: str | None = None) -> DataFrame:
    """Add each group's sum (or max) of ``col`` to every row of the group.

    Computed as a partial aggregate joined back on the keys rather than as an
    unbounded window, so a hot group is combined map-side and its rows are
    split across tasks by the skew-aware join.
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}[how]
    totals = df.groupBy(*keys).agg(fn(col).alias(out or f"{how}_{col}"))
    # NULL keys are a group of their own, as in a window.
    group = [f"_group{i}" for i in range(len(keys))]
    totals = totals.withColumnsRenamed(dict(zip(keys, group)))
    return df.join(totals, [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, group)], "left").drop(*group)
