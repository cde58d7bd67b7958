"""Streaming count of confirmed orders per local hour and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import codes
from orderlens.functions.timefn import to_local_time
from orderlens.sources.files import latest_version, list_versions
from orderlens.streaming.sources import run_to_end, status_log_stream


def hourly_confirmations_stream(
    spark: SparkSession,
    source_folder: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "4 days",
    max_files: int | None = None,
):
    """Count distinct confirmed orders per local hour window and channel.

    A confirmation becomes a (window, channel, order) triple. Triples are
    deduplicated in state keyed on the window, so state is dropped once the
    watermark passes a window by the allowed ``lateness``; a first-seen
    triple is emitted at once. The result table is small (one row per hour
    and channel), so each micro-batch writes a new complete version of it,
    ``v=<batch id>``: the previous version plus the batch's increments. A
    batch replayed after a failure finds its version committed and skips it,
    so every confirmation is counted exactly once and readers always see a
    complete table (``hourly_counts``).
    """
    rows = status_log_stream(spark, source_folder, max_files=max_files).where(F.col("to_state") == codes.CONFIRMED)
    triples = rows.select(
        F.date_trunc("hour", to_local_time("state_changed_on")).alias("window_start"), "channel", "order_id"
    ).withColumn("_window", F.col("window_start").cast("timestamp"))
    fresh = triples.withWatermark("_window", lateness).dropDuplicates(["_window", "channel", "order_id"])

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        versions = list_versions(spark, out_path)
        if batch_id in versions:
            return
        inc = batch.groupBy("window_start", "channel").agg(F.count(F.lit(1)).alias("orders"))
        earlier = [v for v in versions if v < batch_id]
        if earlier:
            prev = spark.read.parquet(f"{out_path}/v={earlier[-1]}")
            inc = prev.unionByName(inc).groupBy("window_start", "channel").agg(F.sum("orders").alias("orders"))
        inc.write.mode("overwrite").parquet(f"{out_path}/v={batch_id}")

    return (
        fresh.writeStream.foreachBatch(write_totals)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest complete table of counts per window and channel."""
    latest = latest_version(spark, out_path)
    if latest is None:
        raise FileNotFoundError(f"no hourly counts under {out_path}")
    counts = spark.read.parquet(latest)
    return counts.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "channel",
        F.col("orders").cast("bigint").alias("orders"),
    )


def hourly_confirmations(spark: SparkSession, source_folder: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    out = f"{work_dir}/hourly_counts"
    run_to_end(hourly_confirmations_stream(spark, source_folder, out, f"{work_dir}/_checkpoints/hourly", max_files=max_files))
    return hourly_counts(spark, out)


# Oracle: distinct confirmed orders per local hour and channel.
HOURLY_CONFIRMATIONS_STREAM_SQL = """
SELECT date_trunc('hour', state_changed_on + INTERVAL 330 MINUTE) AS window_start,
  date_trunc('hour', state_changed_on + INTERVAL 330 MINUTE) + INTERVAL 1 HOUR AS window_end,
  channel, count(DISTINCT order_id) AS orders
FROM order_status_logs WHERE to_state = 3 GROUP BY 1, 2, 3
"""
