"""Loading the source extracts as a lazy bundle of DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.schemas import schema_of


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or stores it with another type."""


def conform(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and project it to the declared columns.

    Missing columns and columns of another type fail loudly; extra columns are
    dropped. The projection is lazy, so Catalyst still prunes unused columns
    down to the scan.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    wrong = [
        f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if actual[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: " + "; ".join(wrong))
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    return conform(spark.read.parquet(path), schema_of(name), name)


class Tables:
    """The input tables of the reports, loaded on first use.

    Build it from a folder of ``<name>.parquet`` extracts with
    ``Tables.at(spark, root)``, or from DataFrames with ``Tables(orders=...)``;
    frames given directly override the folder.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in frames.items():
            self._frames[name] = conform(df, schema_of(name), name)

    @classmethod
    def at(cls, spark: SparkSession, root: str, **frames: DataFrame) -> "Tables":
        return cls(spark, root, **frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        out = Tables(self._spark, self._root)
        out._frames = dict(self._frames)
        for name, df in frames.items():
            out._frames[name] = conform(df, schema_of(name), name)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if self._root is None or self._spark is None:
                raise AttributeError(f"table {name!r} was not given")
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
