"""Exact nearest neighbours among vectors, by cosine distance.

Every query is compared with every row, so none of its neighbours can be missed.
Rows are dealt into slices and queries into groups of bounded size. Each pair of a
slice and a group is one matrix product, which keeps the best rows of each query;
the best of all slices are then ranked together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.workspace import table, written

#: Vectors in a slice of rows and in a group of queries.
SLICE, GROUP = 100_000, 20_000
#: Queries compared at a time, which bounds the table of distances.
AT_ONCE = 64


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, number of values, and the vector at length one as 64-bit floats.

    Vectors that are null, empty or hold a null or non-number are left out. One of
    zeros only stays as it is: it has distance 1 to all.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                values = np.array(vector.as_py() or [], float)
                if vec_id is None or not len(values) or not np.isfinite(values).all():
                    continue
                values = values / (np.abs(values).max() or 1)
                rows.append((vec_id, len(values), (values / (np.linalg.norm(values) or 1)).tobytes()))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int32(), pa.binary()])], ["vec_id", "size", "unit"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, size int, unit binary")


def _matrix(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and their vectors."""
    ids = part["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], np.frombuffer(b"".join(part["unit"].to_pylist())).reshape(len(ids), -1)[order]


def _nearest(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if rows.num_rows and queries.num_rows:
            (ids, units), (asked, wanted) = _matrix(rows), _matrix(queries)
            last = min(k, len(ids)) - 1
            for at in range(0, len(asked), AT_ONCE):
                for query, unit, near in zip(asked[at:], wanted[at:], wanted[at : at + AT_ONCE] @ units.T):
                    # A product's last digits depend on a row's place, so the rows close to the limit are computed again.
                    close = np.flatnonzero(near >= np.partition(near, len(ids) - 1 - last)[len(ids) - 1 - last] - 1e-9)
                    distance = np.maximum(0, 1 - (units[close] * unit).sum(axis=1))
                    best = np.argsort(distance, kind="stable")[: last + 1]
                    found.append((np.full(len(best), query), ids[close[best]], distance[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "distance"])

    return run


def search_vectors(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query: query_id, vec_id, distance and rank.

    Both tables come from ``unit_vectors``; a query's id is used once. Distance is one
    less the cosine; of equal distances the smaller id comes first. A query that is a
    row finds itself. Only vectors with equally many values are compared, and fewer
    than ``k`` come out only if there are fewer of those.
    """
    slices, groups = (max(1, math.ceil(df.count() / most)) for df, most in ((rows, SLICE), (queries, GROUP)))
    # At least some tasks for small tables too.
    slices = max(slices, min(8, math.ceil(8 / groups)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = rows.withColumn("slice", dealt(slices)).withColumn("group", every(groups))
    right = queries.withColumn("group", dealt(groups)).withColumn("slice", every(slices))
    keys = ["size", "slice", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_nearest(k), "query_id long, vec_id long, distance double")
    nearest = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all vectors for each one whose id is divisible by 100."""
    units = written(unit_vectors(table(spark, root, "embeddings")), "unit-vectors")
    return search_vectors(units, units.where("vec_id % 100 = 0").distinct())
