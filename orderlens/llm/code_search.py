"""Exact nearest neighbours among binary codes, by multi-index hashing.

A code of 64 bits is cut into four segments. Two codes that differ in at most
4r + 3 bits agree in one segment up to r bits. So all rows are indexed by each
segment, and a query looks up the segment values around its own, at radius 0, then
1, and so on. It is done when its k-th best row lies within the distance that the
radii so far are proven to cover. Only open queries take part in the next round.

Equal codes are one entry with its number of rows, and only the k rows with the
least ids can be results, so a vector that many rows share costs no more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.workspace import written

SEGMENTS, SEGMENT_BITS = 4, 16


def binary_codes(vectors: DataFrame, seed: int = 5) -> DataFrame:
    """vec_id and a 64-bit code: on which side of 64 random planes each vector lies.

    Vectors that are null, empty or hold a null or non-number have no code and are
    left out. Angles between vectors are close where codes differ in few bits.
    """

    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, codes = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                values = np.array(vector.as_py() or [], float)
                if vec_id is None or not len(values) or not np.isfinite(values).all():
                    continue
                if len(values) not in planes:
                    planes[len(values)] = np.random.default_rng(seed).standard_normal((len(values), 64))
                ids.append(vec_id)
                codes.append(np.packbits(values @ planes[len(values)] > 0).view(">i8")[0])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.int64())], ["vec_id", "code"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, code long")


def _value(code: str) -> Column:
    """The value of the segment that column ``segment`` names."""
    return F.expr(f"shiftrightunsigned({code}, {SEGMENT_BITS} * segment) & {2**SEGMENT_BITS - 1}")


def search_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query: query_id, vec_id, distance and rank.

    Both tables have vec_id and code. Distance is the number of differing bits; of
    equal distances the smaller id comes first. A query that is a row finds itself.
    Fewer than ``k`` come out only if there are fewer rows.
    """
    codes = written(rows.groupBy("code").agg(F.count("*").alias("n"), F.min("vec_id").alias("least")), "distinct-codes")
    enough = min(k, codes.agg(F.sum("n")).first()[0] or 0)
    segments = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment")
    index = written(codes.select("*", segments).withColumn("value", _value("code")), "code-index")
    nearest = Window.partitionBy("query").orderBy("distance", "least")
    so_far = nearest.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    waiting = queries.select(F.col("code").alias("query")).distinct()
    found, finished = None, []
    for radius in range(SEGMENT_BITS + 1):
        flips = F.filter(F.sequence(F.lit(0), F.lit(2**SEGMENT_BITS - 1)), lambda x: F.bit_count(x) == radius)
        probes = waiting.select("query", segments).select("query", "segment", _value("query").alias("own"), F.explode(flips).alias("flip"))
        probes = probes.select("query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance")
        met = probes.join(index, ["segment", "value"]).select("query", "code", "n", "least", distance)
        # A code can be met in several segments, but k codes are enough for k rows.
        met = (met if found is None else met.unionByName(found)).distinct()
        best = met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).drop("place")
        best = written(best.withColumn("rows", F.sum("n").over(so_far)), "nearest-codes")
        covered = SEGMENTS * (radius + 1) - 1
        done = best.where((F.col("rows") >= enough) & (F.col("distance") <= covered)).select("query").distinct()
        if radius == SEGMENT_BITS:
            done = best.select("query").distinct()
        best = best.drop("rows")
        finished.append(best.join(done, "query"))
        found = best.join(done, "query", "left_anti")
        waiting = written(waiting.join(done, "query", "left_anti"), "open-queries")
        if waiting.isEmpty():
            break
    answers = finished[0]
    for part in finished[1:]:
        answers = answers.unionByName(part)

    # Of the rows with one code, those with the least ids come first.
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))).where(F.col("place") <= k)
    ranked = answers.select("query", "code", "distance").join(first.select("code", "vec_id"), "code")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))).where(F.col("rank") <= k)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"))
    return asked.join(ranked, "query").select("query_id", "vec_id", "distance", "rank")
