"""Files and publishing: CSV, snapshots, monthly partitions, versions, JDBC.

Every publisher replaces its target in full (or the partitions it names), so
a shorter result never leaves rows of an earlier run behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: The same on both sides, so that every value comes back as it was.
CSV_FORMAT = {
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header; infer types only when no schema is given.

    Texts may hold quotes, outer blanks and line breaks, as ``write_csv`` writes
    them. An empty text comes back as NULL; Spark's reader can't tell them apart.
    """
    reader = spark.read.options(header=True, multiLine=True, **CSV_FORMAT)
    if schema is not None:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write UTF-8 CSV with a header, replacing ``path``.

    By default every task writes its own part file. ``single_file`` writes
    one part file, for bounded report outputs that are mailed or handed over
    as one file; only the writing runs in one task, not the work before it.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(header=True, **CSV_FORMAT).csv(path)
    return path


def publish_snapshot(df: DataFrame, targets: Sequence[str], fmt: str = "parquet") -> None:
    """Publish one result to several targets, each overwritten in full.

    The result is computed once: it is written to the first target, and the
    others are copied from that written table rather than recomputed, so a
    lost executor never makes the targets disagree.
    """
    first, *rest = list(targets)
    df.write.mode("overwrite").format(fmt).save(first)
    if rest:
        written = df.sparkSession.read.format(fmt).load(first)
        for target in rest:
            written.write.mode("overwrite").format(fmt).save(target)


def publish_monthly(df: DataFrame, path: str, month_col: str = "month", fmt: str = "parquet", months: Sequence[str] = ()) -> None:
    """Write rows into their month's partition; other months stay.

    The months present in ``df`` are replaced whole, and those of ``months``
    also if there are no rows for them.
    """
    spark = df.sparkSession
    before = {m: _files_of(spark, f"{path}/{month_col}={m}") for m in months}
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .format(fmt)
        .save(path)
    )
    for month, files in before.items():
        partition = f"{path}/{month_col}={month}"
        # Files that are still the old ones, or none at all: the month got no rows.
        if _files_of(spark, partition) == files:
            spark.createDataFrame([], df.drop(month_col).schema).write.mode("overwrite").format(fmt).save(partition)


def _files_of(spark: SparkSession, folder: str) -> set[str]:
    fs, path = hadoop_fs(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(path)} if fs.exists(path) else set()


def refresh_keep_notes(fresh: DataFrame, previous: DataFrame, key: str | Sequence[str], note_cols: Sequence[str]) -> DataFrame:
    """Carry the notes typed against the previous snapshot over to a fresh
    one, matched by key, never by row position. Keys only in the previous
    snapshot are dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    notes = previous.select(*keys, *note_cols)
    return fresh.join(notes, keys, "left")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, base: str, complete: bool = True) -> list[int]:
    """Versions under ``base``: folders ``v=<n>``, complete ones holding ``_SUCCESS``."""
    fs, root = hadoop_fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete or fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = list_versions(spark, base)
    return f"{base}/v={versions[-1]}" if versions else None


def write_version(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``base`` and return its path.

    A snapshot is never overwritten in place, so a job may read the latest
    version while it writes the next one; readers take the newest complete
    version. A version that a failed run left incomplete keeps its number.
    """
    taken = list_versions(df.sparkSession, base, complete=False)
    path = f"{base}/v={(taken[-1] + 1) if taken else 1}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table or ``(SELECT ...) alias`` query in parallel
    range partitions of ``partition_column``; one partition without it."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), which every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{base.rstrip('/')}/orderlens/{name}/{uuid.uuid4().hex}"
