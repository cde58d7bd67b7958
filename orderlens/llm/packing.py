"""Packing of tokenised documents into fixed-size training sequences.

Each sequence has three capacities: tokens, documents, and attention cost (the
sum of squared lengths, as attention stays inside a document). Pieces are placed
longest first. Among the open sequences with room in every capacity, one is
chosen by the weighted size of what stays free afterwards (``"norm"``, least is
best) or by the weighted dot product of the piece's needs and what is free
(``"dot"``, most is best).

Pieces are dealt at random into groups of about ``group_pieces``, which are
packed side by side; a group loses at most a sequence or so against packing
everything at once, however many groups there are.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.subwords import encoder, tokenizer_file
from orderlens.llm.workspace import table, written


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    choose: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. A piece never exceeds an empty sequence."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    free = np.empty((3, max(1, len(lengths))))
    names = np.empty(free.shape[1], np.int64)
    n = made = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=1)
    for i in order:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])[:, None] / limits[:, None]
        room = free[:, :n]
        fits = (room >= need - 1e-12).all(axis=0)
        if fits.any():
            if capacity.choose == "norm":
                score = -(weights * (room - need) ** 2).sum(axis=0)
            else:
                score = (weights * room * need).sum(axis=0)
            b = int(np.argmax(np.where(fits, score, -np.inf)))
        else:
            b, n = n, n + 1
            free[:, b], names[b] = 1, made
            made += 1
        sequence[i] = names[b]
        offset[i] = round((1 - free[0, b]) * capacity.tokens)
        free[:, b] -= need[:, 0]
        if free[0, b] * capacity.tokens < least - 0.5:  # full: the last open one takes its place
            n -= 1
            free[:, b], names[b] = free[:, n], names[n]
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, longest: int, keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, add the end token and cut what is longer than ``longest``.

    One row for each piece: doc_id, piece, start, length, ids_crc32 and, if
    asked for, the ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def rows_of(encode, end, batch):
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encode(text.as_py()) + end
            for k, at in enumerate(range(0, len(ids), 4 * longest)):
                part = ids[at : at + 4 * longest]
                yield (doc, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else []))

    def run(batches):
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        with encoder(tokenizer).remembering() as memory:
            for batch in batches:
                columns = list(zip(*rows_of(memory.encode, np.array([end_id], "<u4").tobytes(), batch))) or [[]] * (5 + keep_ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(columns)])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = 10_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` in tokens.

    A length must be from 1 to what an empty sequence takes.
    """
    rows = written(pieces, "pieces")
    groups = math.ceil(rows.count() / group_pieces)
    packed_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, sequence_id long, offset long"

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="packing_group")
        number, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(int(key[0]) << 32) + number, offset=offset)

    dealt = rows.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, groups))))
    return dealt.groupBy("packing_group").applyInPandas(run, packed_schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ids in order, and where each document starts."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: Capacity = Capacity(), keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and place all their pieces in sequences.

    A null text is empty and still has its end token. Repeated rows are packed
    as often as they occur; columns besides ``doc_id`` and ``text`` are ignored.
    """
    return pack(token_pieces(documents, tokenizer, end_id, capacity.tokens, keep_ids), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, with checksums of the ids as packed."""
    packed = pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
