"""Keeping the published order report current as status-log rows stream in.

Every figure of the report (ranks, first-order flag, phone) depends on one buyer's
orders only. Each micro-batch lands its log rows under their buyers' buckets, reads the
log of the buyers it touched, computes their report rows anew and writes only
those, as a new version of these buyers. A reader takes each buyer's newest version up to
the last complete batch, so it always sees one consistent snapshot that equals
the batch report, whatever the order of arrival. ``compact_report`` merges old versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.periods import Period
from orderlens.plans.orders import order_report
from orderlens.sources.files import list_versions
from orderlens.sources.tables import Tables
from orderlens.streaming.sources import run_to_end, status_log_stream

#: Stands for the buyer of orders without a header.
NO_BUYER = -1


def _buyer() -> Column:
    return F.coalesce("user_id", F.lit(NO_BUYER)).alias("buyer")


def order_report_refresh_stream(
    spark: SparkSession,
    t: Tables,
    source_folder: str,
    work_dir: str,
    period: Period,
    history_start: datetime,
    as_of: datetime,
    buckets: int = 64,
    max_files: int | None = None,
):
    """Start the refresh stream. ``t`` supplies the static tables (headers,
    users, phones); the status log comes from the stream."""
    log_path = f"{work_dir}/log"
    buyers = t.order_headers.select(F.col("id").alias("order_id"), "user_id")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces only its own (bucket, batch_id) partitions.
        rows = batch.join(buyers, "order_id", "left").withColumn("buyer", _buyer()).drop("user_id")
        (
            rows.withColumns({"bucket": F.pmod(F.xxhash64("buyer"), F.lit(buckets)).cast("int"), "batch_id": F.lit(batch_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(log_path)
        )
        landed = spark.read.parquet(log_path).where(F.col("batch_id") <= batch_id)
        touched = landed.where(F.col("batch_id") == batch_id).select("buyer", "bucket").distinct()
        # As literals, at most one for each bucket, they prune the partitions of the landed log.
        numbers = [row.bucket for row in touched.select("bucket").distinct().collect()]
        logs = landed.where(F.col("bucket").isin(numbers)).join(touched.select("buyer"), "buyer", "left_semi").drop("buyer", "bucket", "batch_id")
        order_report(t.with_tables(order_status_logs=logs), period, history_start, as_of).write.mode("overwrite").parquet(f"{work_dir}/report/v={batch_id}")
        # Written last: with it the batch counts as published.
        touched.select("buyer").write.mode("overwrite").parquet(f"{work_dir}/touched/v={batch_id}")

    stream = status_log_stream(spark, source_folder, max_files=max_files)
    return (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/refresh")
        .trigger(availableNow=True)
        .start()
    )


def _newest_rows(spark: SparkSession, work_dir: str) -> tuple[int, DataFrame]:
    """The last published batch, and the newest version of every buyer's rows."""
    batches = list_versions(spark, f"{work_dir}/touched")
    if not batches:
        raise FileNotFoundError(f"no published report under {work_dir}")
    merged = [v for v in list_versions(spark, f"{work_dir}/merged") if v <= batches[-1]]
    since = [v for v in batches if not merged or v > merged[-1]]
    read = lambda name, versions: spark.read.option("basePath", f"{work_dir}/{name}").parquet(*[f"{work_dir}/{name}/v={v}" for v in versions])
    if not since:
        return batches[-1], read("merged", merged[-1:]).drop("v")
    newest = read("touched", since).groupBy("buyer").agg(F.max("v").alias("v"))
    rows = read("report", since).withColumn("buyer", _buyer()).join(newest, ["buyer", "v"], "left_semi")
    if merged:
        rows = rows.unionByName(read("merged", merged[-1:]).withColumn("buyer", _buyer()).join(newest, "buyer", "left_anti"))
    return batches[-1], rows.drop("buyer", "v")


def published_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """The report as of the last published batch, newest confirmation first."""
    return _newest_rows(spark, work_dir)[1].orderBy(F.col("confirmed_on").desc(), "order_id")


def compact_report(spark: SparkSession, work_dir: str) -> None:
    """Merge the versions so far into one table, which later reads start from."""
    batch, rows = _newest_rows(spark, work_dir)
    if batch not in list_versions(spark, f"{work_dir}/merged"):
        rows.write.mode("overwrite").parquet(f"{work_dir}/merged/v={batch}")


def order_report_refreshed(
    spark: SparkSession, t: Tables, source_folder: str, work_dir: str, period: Period, history_start: datetime,
    as_of: datetime, max_files: int | None = None,
) -> DataFrame:
    run_to_end(order_report_refresh_stream(spark, t, source_folder, work_dir, period, history_start, as_of, max_files=max_files))
    return published_report(spark, work_dir)
