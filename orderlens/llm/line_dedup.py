"""Removal of boilerplate lines: those that many different sites have.

The number of sites is estimated for every line with HyperLogLog sketches, which
merge while lines are shuffled, so a line that is everywhere costs no more than
any other. Where an estimate lies so near the limit that its error could decide,
the sites of that line are counted exactly. Such a line stays in the document
with the smallest id that has it, and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.expressions import BLANKS
from orderlens.llm.workspace import free_name, table, written

#: log2 of the sketch's registers, and the relative error allowed for: five times its standard error.
SKETCH_BITS = 10
ERROR = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def document_lines(documents: DataFrame) -> DataFrame:
    """doc_id, site, place and key of each line that isn't blank; outer blanks don't count."""
    lines = documents.select("doc_id", F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.btrim("line", F.lit(BLANKS))
    return lines.where(line != "").select("doc_id", "site", "place", F.xxhash64(line).alias("key"))


def common_lines(documents: DataFrame, min_sites: int) -> DataFrame:
    """key and first document of the lines that at least ``min_sites`` sites have."""
    lines = document_lines(documents)
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    spread = written(spread.where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - ERROR))).select("key", "sites", "first"), "line-spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + ERROR)).select("key", "first")
    near = spread.where(F.col("sites") <= min_sites * (1 + ERROR)).select("key", "first")
    exact = lines.select("key", "site").join(near, "key").groupBy("key", "first").agg(F.countDistinct("site").alias("sites"))
    return sure.unionByName(exact.where(F.col("sites") >= min_sites).select("key", "first"))


def remove_common_lines(documents: DataFrame, min_sites: int = 10) -> DataFrame:
    """Documents with ``text`` less its boilerplate, plus ``_lines_removed``.

    A site is a ``source``; null is none. All rows and columns stay, also rows
    that lose all their text; null texts stay null. Rows that repeat a ``doc_id``
    lose the lines at the same places. Rows without an id keep their text. A
    column ``_lines_removed`` of the input is replaced.
    """
    own = [c for c in documents.columns if c.lower() != "_lines_removed"]
    places = free_name("_places", documents.columns)
    gone = (
        document_lines(documents).where("doc_id is not null")
        .join(written(common_lines(documents, min_sites), "common-lines"), "key")
        .where("first is not null and doc_id != first")
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias(places))
    )
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i))
    removed = F.coalesce(F.size(places), F.lit(0)).cast("long")
    return (
        documents.join(gone, "doc_id", "left")
        .withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .select(*(F.col(f"`{c}`") for c in own), F.when(F.col(places).isNull(), F.lit(0).cast("long")).otherwise(removed).alias("_lines_removed"))
    )


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources have, and how many it lost."""
    documents = table(spark, root, "documents").select("doc_id", "source", "text")
    return remove_common_lines(documents).select("doc_id", F.col("_lines_removed").alias("n_removed"), "text")
