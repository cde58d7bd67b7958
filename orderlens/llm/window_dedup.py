"""Removal of word sequences that an earlier document has, with a count-min prefilter.

A *window* is ``length`` words in a row. A word goes if a window around it also
starts in a document with a smaller id. Most windows occur once; only the others
are compared.

1. *Blocks.* Documents are dealt into blocks of some megabytes.
2. *Sketches.* Each block makes a count-min sketch of its windows. A sketch is as
   wide as the corpus needs, so it is kept as the list of its cells in use and cut
   into segments. Sketches merge segment by segment; each block learns which of
   its cells other blocks use too. Merged counts can be too high, never too low, so
   no repeated window is lost.
3. *Exact comparison.* Blocks send 96-bit digests only of windows estimated
   repeated, each once, with the smallest document id that has it. Where a digest
   meets a smaller id, its block gets a bit back.

What a block sends for a window doesn't depend on how often it has it, so a passage
that is everywhere costs one entry for each block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlens.llm.words import ODD, mix
from orderlens.llm.workspace import table

#: Rows of a sketch, bits of a cell's number inside its segment, and windows for each segment.
ROWS, CELL_BITS, SEGMENT_WINDOWS = 2, 26, 1 << 22
_ENTRY = np.dtype([("key", "<u8"), ("check", "<u4"), ("doc", "<i8")])
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def block_count(n_bytes: int) -> int:
    """Blocks of 4 MB, and in corpora over 4 GB a thousand blocks of up to 64 MB."""
    return max(1, n_bytes // min(64 << 20, max(4 << 20, n_bytes // 1000)))


def _planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes, and so on: zeros come together and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype)


class _Block:
    """The windows of some documents: ``start`` among all words, ``doc``, and two hashes, ``key`` and ``check``."""

    def __init__(self, documents: pa.Table, length: int):
        ids = documents["doc_id"]
        self.texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in documents["text"]]
        hashes = [np.fromiter(map(xxh3_64_intdigest, words := text.split()), np.uint64, len(words)) for text in self.texts]
        self.sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        words = np.concatenate([*hashes, np.zeros(length, np.uint64)])
        self.ends = np.cumsum(self.sizes)
        known = ids.is_valid().to_numpy()
        owner = np.repeat(np.arange(len(hashes)), self.sizes)
        self.start = np.flatnonzero((np.arange(len(owner)) + length <= self.ends[owner]) & known[owner])
        self.doc = ids.fill_null(0).to_numpy()[owner[self.start]]
        key = check = np.zeros(len(owner), np.uint64)
        for place in range(length):
            word = words[place : place + len(owner)]
            key, check = (key + word) * ODD, (check ^ word) * _OTHER
        self.key, self.check = mix(key)[self.start], (check >> np.uint64(32)).astype(np.uint32)[self.start]

    def segments(self, count: int) -> np.ndarray:
        return ((self.key >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)

    def cells(self, row: int, count: int) -> np.ndarray:
        """The cell that each window uses in a row of the sketch: its segment and a number inside it."""
        inside = mix(self.key * (_OTHER + np.uint64(2 * row))) >> np.uint64(64 - CELL_BITS)
        return (self.segments(count) << np.uint64(CELL_BITS)) | inside

    def repeated(self, replies: dict[int, np.ndarray], count: int) -> np.ndarray:
        """Which windows all rows of the merged sketch count more than once."""
        out = np.ones(len(self.key), bool)
        for row in range(ROWS):
            _, at, here = np.unique(self.cells(row, count), return_inverse=True, return_counts=True)
            out &= ((here > 1) | replies[row][: len(here)])[at]
        return out

    def entries(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different windows among the chosen ones with their smallest document, sorted; and the entry of each chosen window."""
        at = np.flatnonzero(chosen)
        order = at[np.lexsort((self.doc[at], self.check[at], self.key[at]))]
        new = _changes(self.key[order], self.check[order])
        entries = np.empty(int(new.sum()), _ENTRY)
        for name in _ENTRY.names:
            entries[name] = getattr(self, name)[order[new]]
        place = np.empty(len(self.key), np.int64)
        place[order] = np.cumsum(new) - 1
        return entries, place[at]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before it."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_changes(values)] if len(values) else values


def _by_segment(segment: np.ndarray):
    """Each segment in a sorted array, and the slice that holds it."""
    firsts = np.flatnonzero(_changes(segment)) if len(segment) else np.empty(0, int)
    for low, high in zip(firsts, [*firsts[1:], len(segment)]):
        yield int(segment[low]), slice(low, high)


def _sketch(length: int, segments: int):
    def run(key, documents):
        block, out = _Block(documents, length), []
        for row in range(ROWS):
            cells = _distinct(block.cells(row, segments))
            for segment, part in _by_segment(cells >> np.uint64(CELL_BITS)):
                inside = (cells[part] & np.uint64((1 << CELL_BITS) - 1)).astype("<u4")
                out.append((row, segment, key[0].as_py(), _planes(np.diff(inside, prepend=np.uint32(0)))))
        return _rows(out, "row", "segment", "block", "data")

    return run


_TYPES = {"row": pa.int32(), "segment": pa.int64(), "block": pa.int64(), "data": pa.binary()}


def _rows(rows: list[tuple], *names: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({name: pa.array(column, _TYPES[name]) for name, column in zip(names, columns)})


def _merge_sketches(key, parts):
    """For each block, a bit for each of its cells: whether another block uses it too."""
    counts = np.zeros(1 << CELL_BITS, np.uint8)
    for data in parts["data"]:
        cells = np.cumsum(_values(data.as_py(), "<u4"))
        counts[cells] += counts[cells] < 2
    out = []
    for block, data in zip(parts["block"].to_pylist(), parts["data"]):
        bits = np.packbits(counts[np.cumsum(_values(data.as_py(), "<u4"))] > 1)
        out.append((key[0].as_py(), key[1].as_py(), block, bits.tobytes()))
    return _rows(out, "row", "segment", "block", "data")


def _replies(rows: pa.Table, block: _Block, segments: int) -> dict[int, np.ndarray]:
    """The bits that came back, by row of the sketch and in the order of what was sent."""
    received = {(r["row"], r["segment"]): r["data"] for r in rows.to_pylist()}
    out = {}
    for row in range(ROWS):
        sent = _distinct(block.cells(row, segments)) >> np.uint64(CELL_BITS)
        bits = [np.unpackbits(np.frombuffer(received[row, segment], np.uint8), count=part.stop - part.start) for segment, part in _by_segment(sent)]
        out[row] = np.concatenate([np.empty(0, np.uint8), *bits]).astype(bool)
    out[ROWS] = {segment: data for (row, segment), data in received.items() if row == ROWS}
    return out


def _send_repeated(length: int, segments: int):
    def run(key, documents, replies):
        if not len(documents):
            return _rows([], "segment", "block", "data")
        block = _Block(documents, length)
        entries, _ = block.entries(block.repeated(_replies(replies, block, segments), segments))
        parts = _by_segment(_segments_of(entries["key"], segments))
        return _rows([(segment, key[0].as_py(), b"".join(_planes(entries[name][part]) for name in _ENTRY.names)) for segment, part in parts], "segment", "block", "data")

    return run


def _segments_of(key: np.ndarray, count: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def _find_earlier(key, parts):
    """For each block, a bit for each window sent: whether a document before all of the block's has it."""
    columns = {name: [] for name in _ENTRY.names}
    for data in parts["data"]:
        data, low = data.as_py(), 0
        count = len(data) // _ENTRY.itemsize
        for name in _ENTRY.names:
            high = low + count * _ENTRY[name].itemsize
            columns[name].append(_values(data[low:high], _ENTRY[name]))
            low = high
    sizes = np.cumsum([len(x) for x in columns["doc"]])[:-1]
    window, check, doc = (np.concatenate(columns[name]) for name in _ENTRY.names)
    order = np.lexsort((doc, check, window))
    new = _changes(window[order], check[order])
    earlier = np.empty(len(order), bool)
    earlier[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    bits = [np.packbits(x).tobytes() for x in np.split(earlier, sizes)]
    return _rows([(ROWS, key[0].as_py(), *x) for x in zip(parts["block"].to_pylist(), bits)], "row", "segment", "block", "data")


def _remove(length: int, segments: int, digests: bool):
    def run(key, documents, replies):
        block = _Block(documents, length)
        received = _replies(replies, block, segments)
        chosen = block.repeated(received, segments)
        entries, place = block.entries(chosen)
        earlier = np.zeros(len(entries), bool)
        for segment, part in _by_segment(_segments_of(entries["key"], segments)):
            earlier[part] = np.unpackbits(np.frombuffer(received[ROWS][segment], np.uint8), count=part.stop - part.start)
        # Inside the block, the smallest document keeps the window unless another block has an earlier one.
        gone = np.flatnonzero(chosen)[earlier[place] | (block.doc[chosen] > entries["doc"][place])]
        edges = np.zeros(int(block.ends[-1]) + 1, np.int32)
        np.add.at(edges, block.start[gone], 1)
        np.add.at(edges, block.start[gone] + length, -1)
        removed = np.split(np.cumsum(edges)[:-1] > 0, block.ends[:-1])
        rest = []
        for text, mask in zip(block.texts, removed):
            kept = [word for word, out in zip(text.split(), mask.tolist()) if not out] if mask.any() else text.split()
            joined = b" ".join(kept)
            rest.append(hashlib.sha256(joined).hexdigest() if digests else joined.decode())
        counts = pa.array([int(mask.sum()) for mask in removed], pa.int64())
        return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(block.sizes), "n_removed": counts, "rest": pa.array(rest, pa.string())})

    return run


def remove_repeated_windows(documents: DataFrame, length: int = 13, digests: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and ``rest``: the remaining words, joined by single spaces.

    Words lie between spaces and control characters 9 to 13; case counts. With
    ``digests``, ``rest`` is the SHA-256 of its bytes. Only ``doc_id`` and ``text``
    of ``documents`` are read. Each row gives one row. A null text has no words.
    Rows that repeat a ``doc_id`` are no earlier than each other. Rows without an id
    keep all words, and no other row loses words to them.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the blank after it take four bytes or more in most languages.
    segments = max(1, size // 4 // SEGMENT_WINDOWS)
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count(size)).cast("long")))
    to_blocks = "row int, segment long, block long, data binary"
    sketches = blocks.groupBy("block").applyInArrow(_sketch(length, segments), to_blocks)
    counted = sketches.groupBy("row", "segment").applyInArrow(_merge_sketches, to_blocks)
    sent = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(_send_repeated(length, segments), "segment long, block long, data binary")
    earlier = sent.groupBy("segment").applyInArrow(_find_earlier, to_blocks)
    replies = counted.unionByName(earlier).groupBy("block")
    return blocks.groupBy("block").cogroup(replies).applyInArrow(_remove(length, segments, digests), "doc_id long, n_words long, n_removed long, rest string")


def window_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing 13-word windows of earlier documents takes from each document, with a digest of the rest."""
    return remove_repeated_windows(table(spark, root, "documents"), digests=True).withColumnRenamed("rest", "kept_sha256")
