"""The status log as a stream of extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import SCHEMAS


def status_log_stream(
    spark: SparkSession, folder: str, pattern: str = "order_status_logs*.parquet", max_files: int | None = None
) -> DataFrame:
    """Read status-log extracts arriving in ``folder`` as a stream,
    with the declared schema enforced on every file.

    An extract is one file, or a folder of part files as Spark writes it. So the
    pattern is part of the path; a filter would apply to the names of part files.
    """
    reader = spark.readStream.schema(SCHEMAS["order_status_logs"])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def with_event_time(df: DataFrame, col: str = "state_changed_on") -> DataFrame:
    """Add ``_event``, the event time as a zoned timestamp, because
    watermarks reject ``timestamp_ntz``; it is only used for watermarking."""
    return df.withColumn("_event", F.col(col).cast("timestamp"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
