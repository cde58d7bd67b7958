"""Landing raw extracts in the lake, and documenting their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timefn import local_date
from orderlens.sources.files import shared_work_dir
from orderlens.sources.schemas import EVENT_TIME, REQUIRED, SCHEMAS
from orderlens.sources.tables import read_table


def land_extract(spark: SparkSession, root: str, name: str, lake_dir: str) -> DataFrame:
    """Land one extract and return its one-row ingest summary.

    The extract is read with its declared schema (a missing column or a
    wrong type fails). Rows identical in every column are kept once; rows
    with NULL in a required column go to ``<lake>/_quarantine/<name>`` with a
    reason; the rest go to ``<lake>/<name>``, partitioned by the local day of
    the table's event time where it has one. Both writes overwrite, so a
    rerun replaces its output instead of appending it twice.

    Duplicates are found with one aggregation over all columns, which also
    yields each distinct row's copy count for the summary; that result is kept
    as ``<lake>/_staging/<name>``.
    """
    df = read_table(spark, root, name)
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    reason = None
    for c in REQUIRED[name]:
        r = F.when(F.col(c).isNull(), F.lit(f"missing {c}"))
        reason = r if reason is None else F.coalesce(reason, r)
    # Write the distinct rows with their copy counts once, to a staging table
    # in the lake: the outputs and the summary read it back, so the extract
    # is grouped once and a lost executor never forces a recomputation.
    staging = f"{lake_dir}/_staging/{name}"
    grouped.withColumn("_reason", reason).write.mode("overwrite").parquet(staging)
    flagged = spark.read.parquet(staging)
    good = flagged.where(F.col("_reason").isNull()).select(*cols)
    bad = flagged.where(F.col("_reason").isNotNull()).select(*cols, F.col("_reason").alias("quarantine_reason"))
    event = EVENT_TIME[name]
    if event:
        # Rebalance on the day so each day is written by few tasks; AQE still
        # splits a day that is too large for one task.
        dated = good.withColumn("day", local_date(event)).hint("rebalance", "day")
        dated.write.mode("overwrite").partitionBy("day").parquet(f"{lake_dir}/{name}")
    else:
        good.write.mode("overwrite").parquet(f"{lake_dir}/{name}")
    bad.write.mode("overwrite").parquet(f"{lake_dir}/_quarantine/{name}")
    return flagged.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.col("_reason")).cast("bigint").alias("quarantined_rows"),
        F.count(F.when(F.col("_reason").isNull(), 1)).cast("bigint").alias("rows_out"),
    )


def raw_extract_ingest(spark: SparkSession, root: str, lake_dir: str, tables=tuple(SCHEMAS)) -> DataFrame:
    """Land every extract under ``lake_dir``; one summary row per table."""
    out = None
    for name in tables:
        summary = land_extract(spark, root, name, lake_dir)
        out = summary if out is None else out.unionByName(summary)
    return out


def raw_extract_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the extracts under a fresh folder of the shared checkpoint area."""
    return raw_extract_ingest(spark, root, shared_work_dir(spark, "lake"))


def table_column_catalog(spark: SparkSession, root: str, tables=tuple(SCHEMAS)) -> DataFrame:
    """Every extract's columns in declared order with Spark's simple type
    names, one row per table and column, as read from the files."""
    rows = []
    for name in tables:
        schema = read_table(spark, root, name).schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name.lower(), i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def table_columns_grouped(spark: SparkSession, root: str, tables=tuple(SCHEMAS)) -> DataFrame:
    """One row per table with its column names in declared order."""
    flat = table_column_catalog(spark, root, tables)
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "column_name")))
    return flat.groupBy("table_name").agg(F.transform(ordered, lambda x: x["column_name"]).alias("columns"))


def table_column_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return table_column_catalog(spark, root)


RAW_EXTRACT_INGEST_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d WHERE {' OR '.join(f'd.{c} IS NULL' for c in REQUIRED[t])}) AS BIGINT) AS quarantined_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d WHERE {' AND '.join(f'd.{c} IS NOT NULL' for c in REQUIRED[t])}) AS BIGINT) AS rows_out
FROM {t}"""
    for t in SCHEMAS
)
