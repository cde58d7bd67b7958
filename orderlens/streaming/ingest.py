"""Continuous landing of the status log into a deduplicated lake table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from orderlens.functions.timefn import local_date
from orderlens.sources.files import hadoop_fs
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import conform
from orderlens.streaming.sources import run_to_end, status_log_stream

LOG = SCHEMAS["order_status_logs"]
LANDED = StructType([*LOG.fields]).add("batch", LongType()).add("local_date", DateType())


def _check_files(batch: DataFrame) -> None:
    """Fail on a new file that lacks a declared column; Spark would read NULLs."""
    for row in batch.select(F.input_file_name().alias("file")).distinct().collect():
        # The name is an encoded address, in which a blank is %20.
        path = unquote(row.file)
        conform(batch.sparkSession.read.parquet(path), LOG, path)


def land_batch(batch: DataFrame, number: int, table_path: str) -> None:
    """Write the rows of a micro-batch whose ids have not landed yet.

    A row's date never changes, so only the dates that the batch touches are
    compared. Each batch has a folder of its own, and a replay overwrites it.
    """
    spark = batch.sparkSession
    _check_files(batch)
    rows = batch.dropDuplicates(["id"]).withColumn("local_date", local_date("state_changed_on"))
    fs, path = hadoop_fs(spark, table_path)
    if fs.exists(path):
        # At most one value for each day that logs cover.
        dates = [r[0] for r in batch.select(local_date("state_changed_on")).distinct().collect()]
        touched = F.col("local_date").isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col("local_date").isNull()
        landed = spark.read.schema(LANDED).parquet(table_path).where((F.col("batch") != number) & touched)
        rows = rows.join(landed.select("id"), "id", "left_anti").select(rows.columns)
    # Else each task would write a file for each date that it meets.
    rows.hint("rebalance", F.col("local_date")).write.mode("overwrite").partitionBy("local_date").parquet(f"{table_path}/batch={number}")


def status_log_ingest_stream(
    spark: SparkSession, source_folder: str, table_path: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
):
    """Land arriving status-log files into ``table_path``, one row per log id,
    partitioned by the local date of the event. Rows may be late by any time
    and land in their own date's partition; a replayed or repeated file
    changes nothing. Returns the started query.
    """
    writer = (
        status_log_stream(spark, source_folder, max_files=max_files)
        .writeStream.foreachBatch(lambda batch, number: land_batch(batch, number, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed log with its columns in declared order."""
    return spark.read.schema(LANDED).parquet(table_path).drop("batch")


def status_log_stream_ingest(spark: SparkSession, source_folder: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the landing stream over the files present and return the table."""
    table = f"{work_dir}/status_log"
    run_to_end(status_log_ingest_stream(spark, source_folder, table, f"{work_dir}/_checkpoints/status_log", max_files=max_files))
    return read_landed_log(spark, table)


# Oracle: one row per distinct log id with its local date.
STATUS_LOG_STREAM_INGEST_SQL = """
SELECT DISTINCT id, order_id, modified_by_id, from_state, to_state, channel, state_changed_on, reason, remarks,
  CAST(state_changed_on + INTERVAL 330 MINUTE AS DATE) AS local_date
FROM order_status_logs
"""
