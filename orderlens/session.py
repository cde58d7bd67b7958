"""Spark settings sized for the data a run reads.

Shuffle partitions are sized so each holds about ``target_partition_mb`` of
the largest shuffle (the status log and the line items), scan splits stay at
128 MB, and AQE coalesces small partitions and splits skewed ones at run
time. Broadcasts stay under the AQE threshold, which is checked against the
measured size of each join side.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def recommended_conf(input_bytes: int, total_cores: int, target_partition_mb: int = 192) -> dict[str, str]:
    """Settings for a run reading ``input_bytes`` on ``total_cores`` cores."""
    by_size = math.ceil(input_bytes / (target_partition_mb * 1024 * 1024))
    # A multiple of the core count so waves stay full.
    partitions = max(1, math.ceil(by_size / total_cores)) * total_cores
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Apply runtime SQL settings to an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def input_size(spark: SparkSession, root: str) -> int:
    """Total bytes under ``root`` on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())
