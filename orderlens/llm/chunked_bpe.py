"""Byte-level BPE for texts of any length, long ones cut into overlapping chunks.

The split pattern reads a text from left to right, so a cut at an arbitrary place
may fall inside a pre-token. Chunks therefore overlap. Each is pre-tokenised by
itself, in parallel; where two neighbours both start a pre-token at the same
place, they agree from there on, and the text is divided at that place. The parts
are then encoded independently, and their ids joined again equal those of the
whole text. If neighbours never agree inside their overlap (a run of one kind of
character longer than it), the text is encoded in one part.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.subwords import BYTE_LEVEL_PATTERN, WordMemory, tokenizer_file
from orderlens.llm.workspace import table


#: Bytes of remembered words; these texts also pass through the worker as bytes and ids.
MEMORY_BYTES = 40_000_000


class RankCodec(WordMemory):
    """Encodes and decodes by a file of byte strings and their ranks, remembering words."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__(MEMORY_BYTES)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = sorted(ranks.items(), key=lambda item: item[1])
        self._size = np.zeros(tokens[-1][1] + 1, np.int64)
        self._size[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self._first = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)

    def _fresh(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The joined bytes of the tokens; they need not be valid text."""
        rank = np.frombuffer(ids, "<u4")
        size = self._size[rank]
        shift = np.repeat(self._first[rank] - (np.cumsum(size) - size), size)
        return self._bytes[shift + np.arange(len(shift))].tobytes()


@functools.cache
def codec(path: str) -> RankCodec:
    return RankCodec(path)


def _pre_token_starts(overlap: int, size: int):
    """Adds the starts of pre-tokens, counted from the chunk's start, in either overlap."""

    def run(batches):
        find = regex.compile(BYTE_LEVEL_PATTERN).finditer
        for batch in batches:
            heads, tails = [], []
            for text in batch["chunk"].to_pylist():
                starts = [m.start() for m in find(text)]
                heads.append([s for s in starts if s < overlap])
                tails.append([s - size for s in starts if s >= size])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "head", "tail"])

    return run


def _encode(path: str, text: str):
    def run(batches):
        with codec(path).remembering() as memory:
            for batch in batches:
                ids = pa.array([memory.encode(x) for x in batch[text].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["number"], ids], ["doc_id", "number", "ids"])

    return run


def encode_documents(documents: DataFrame, ranks: str, chunk: int = 32_768, overlap: int = 512) -> DataFrame:
    """doc_id and the ids of each whole text, as little-endian unsigned 32-bit integers.

    A null text has no ids. Texts of up to ``chunk`` characters need no shuffle.
    Rows that repeat a ``doc_id`` are kept apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    ids = "doc_id long, number long, ids binary"
    short = texts.where(~is_long).withColumn("number", F.lit(0).cast("long")).mapInArrow(_encode(ranks, "text"), ids)

    # A number for each row, so that repeated rows don't mix.
    long = texts.where(is_long).withColumn("row", F.xxhash64("doc_id", "text"))
    copies = Window.partitionBy("doc_id", "row").orderBy("doc_id")
    long = long.withColumn("copy", F.row_number().over(copies))
    parts = F.sequence(F.lit(0), ((F.length("text") - 1) / chunk).cast("int"))
    chunks = long.select("doc_id", "row", "copy", "text", F.explode(parts).alias("number")).select(
        "doc_id", "row", "copy", F.col("number").cast("long").alias("number"),
        F.substring("text", F.col("number") * chunk + 1, F.lit(chunk + overlap)).alias("chunk"),
    )
    schema = "doc_id long, row long, copy int, number long, chunk string, head array<int>, tail array<int>"
    found = chunks.repartition("doc_id", "row", "copy", "number").mapInArrow(_pre_token_starts(overlap, chunk), schema)
    of_text = Window.partitionBy("doc_id", "row", "copy")
    in_order = of_text.orderBy("number")
    # The first place where both neighbours start a pre-token.
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    joined = (
        found.withColumn("from", F.when(F.col("number") == 0, 0).otherwise(agreed))
        .withColumn("to", F.lead("from").over(in_order))
        .withColumn("whole", F.max(F.col("from").isNull()).over(of_text))
        .withColumn("last", F.lead("number").over(in_order).isNull())
    )
    # Without agreement each chunk gives only its own characters, to be joined before encoding.
    until = F.when(F.col("whole") | F.col("last"), chunk + F.when(F.col("last"), overlap).otherwise(0)).otherwise(chunk + F.col("to"))
    begin = F.when(F.col("whole"), 0).otherwise(F.col("from"))
    cut = joined.withColumn("chunk", F.substring("chunk", begin + 1, until - begin))
    names = {"doc_id": "long", "row": "long", "copy": "int"}

    def encode_parts(batches):
        encode = codec(ranks).encode
        for batch in batches:
            whole = batch["whole"].to_pylist()
            made = [x.encode() if w else encode(x) for x, w in zip(batch["chunk"].to_pylist(), whole)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in (*names, "number", "whole")), pa.array(made, pa.binary())], [*names, "number", "whole", "part"])

    def join_parts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        joined = b"".join(map(bytes, group["part"]))
        if group["whole"].iloc[0]:
            joined = codec(ranks).encode(joined.decode())
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1], "ids": [joined]})

    encoded = cut.mapInArrow(encode_parts, "doc_id long, row long, copy int, number long, whole boolean, part binary")
    return short.select("doc_id", "ids").unionByName(encoded.groupBy(*names).applyInPandas(join_parts, "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and the bytes that the ids stand for."""

    def run(batches):
        decode = codec(ranks).decode
        for batch in batches:
            data = pa.array([decode(x) for x in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], data], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents: token counts, and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
