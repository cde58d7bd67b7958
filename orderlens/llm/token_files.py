"""Token ids in Arrow files that training jobs map into memory.

A file holds record batches of equal-length sequences: a fixed-size list of ids
and one of mask bits (false: padding at the end of the file). As all rows have
one size, sequence ``i`` is found by arithmetic and read without copying.
Documents follow one another in ascending ``doc_id`` order; an index tells where
each one starts.

Every task writes a file under a name of its own and reports it in the index,
which Spark commits. A task that is lost and runs again leaves a file that no
index names, never a broken or doubled one.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.subwords import encoder, tokenizer_file
from orderlens.llm.workspace import new_folder, table

#: Sequences in a record batch.
BATCH = 256


def arrow_uri(uri: str) -> str:
    """Spark's name for a file as Arrow knows it: ``s3a`` and ``s3n`` are ``s3``."""
    scheme, found, rest = uri.partition("://")
    return f"s3://{rest}" if found and scheme in ("s3a", "s3n") else uri


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(uri))


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and writes them to one file."""

    def __init__(self, sink, length: int, dtype: str):
        self.length, self.dtype, self.rest, self.waiting, self.total = length, np.dtype(dtype), [], 0, 0
        ids = pa.list_(pa.from_numpy_dtype(self.dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.dtype))
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        size = BATCH * self.length
        ids = np.concatenate(self.rest or [np.empty(0, self.dtype)])
        full = len(ids) if last else len(ids) // size * size
        for at in range(0, full, size):
            part = ids[at : min(at + size, full)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[: len(part)] = part
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(part))]
            self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.rest, self.waiting = [ids[full:]], len(ids) - full

    def close(self) -> None:
        self._write(last=True)
        self.file.close()


class SequenceReader:
    """Random access to the sequences and token ranges of one file."""

    def __init__(self, uri: str):
        system, path = _file_system(uri)
        local = system.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def batch(self, number: int) -> np.ndarray:
        return self.file.get_batch(number)["ids"].values.to_numpy()

    def sequence(self, number: int) -> np.ndarray:
        row = number % BATCH * self.length
        return self.batch(number // BATCH)[row : row + self.length]

    def tokens(self, start: int, count: int) -> np.ndarray:
        size = BATCH * self.length
        parts = []
        while count > 0:
            part = self.batch(start // size)[start % size :][:count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = 2048, dtype: str = "uint16") -> DataFrame:
    """Write the ids of all documents below ``folder`` and return the index.

    One index row for each document: doc_id, file, shard (files in order),
    at (ids before it in the file) and n_tokens with the end token. A null text
    has only the end token; rows without an id come first. ``dtype`` must hold
    the largest id.
    """

    def run(batches):
        with encoder(tokenizer).remembering() as memory:
            yield from write_shard(batches, memory.encode)

    def write_shard(batches, encode):
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        file = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in batches:
            if writer is None:
                system, path = _file_system(file)
                sink = system.open_output_stream(path)
                writer = SequenceWriter(sink, length, dtype)
            at, size = [], []
            for text in batch["text"]:
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                at.append(writer.total)
                size.append(len(ids))
                writer.add(ids)
            n = len(at)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([file] * n, pa.string()), pa.array([shard] * n, pa.int32()), pa.array(at, pa.int64()), pa.array(size, pa.int64())],
                ["doc_id", "file", "shard", "at", "n_tokens"],
            )
        if writer is not None:
            writer.close()
            sink.close()

    spark = documents.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, file string, shard int, at long, n_tokens long"
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Read each document's ids back: doc_id, start among all ids, n_tokens and ids_crc32."""

    def run(batches):
        open_file, reader = None, None
        for batch in batches:
            sums = []
            for file, at, size in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != open_file:
                    open_file, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.tokens(at, size).astype("<u4")))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "shard", "at", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "shard", "at", "n_tokens", "ids_crc32"])

    # One row for each file: what all files before it hold.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("held")).select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    read = index.mapInArrow(run, "doc_id long, shard int, at long, n_tokens long, ids_crc32 long")
    return read.join(shards, "shard").select("doc_id", (F.col("earlier") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to Arrow files, and read every document back."""
    index = write_tokens(table(spark, root, "documents"), new_folder(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(index)
