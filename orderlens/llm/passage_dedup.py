"""Removal of repeated passages, found with suffix arrays.

A byte goes if a string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one. Documents may have
any size and passages may repeat in any share of them.

1. *Anchors.* Among the short strings inside each ``length``-byte window, the one
   with the smallest hash is its anchor. Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a text has few of them.
2. Anchors that occur once need no further work. Of the *pieces* of text around
   the others, equal ones are merged into their first occurrence, by digests; all
   later ones are repeats as a whole. Only the first ones are cut out and sent on.
3. Pieces with the same anchor meet in one shard. Its suffix array (induced
   sorting) and the common prefixes of neighbouring suffixes give the windows
   that different pieces share; all but the first go.

An anchor that occurs in over ``widest_anchor`` places would fill a shard. Its
windows are compared one by one instead, dealt out by their own content.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.suffixes import common_prefixes, suffix_array
from orderlens.llm.workspace import free_name, table, written

ANCHOR_BYTES = 24
#: Positions hashed at a time, and the text of one suffix array (small enough for a processor's cache).
SLAB = 1 << 21
SHARD_BYTES = 1 << 18
#: 64-bit words of the filter for repeated anchors.
FILTER_WORDS = 1 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)

CANDIDATES = "array<struct<start:int,end:int,anchor:long,wide:boolean>>"


def _mix(a, b):
    x = a * _A + b
    x ^= x >> np.uint64(32)
    return x * _B


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR_BYTES bytes from each position on (24 = 16 + 8)."""
    h = data.astype(np.uint64) + np.uint64(1)
    sizes = {}
    for width in (1, 2, 4, 8):
        h = _mix(h[:-width], h[width:])
        sizes[2 * width] = h
    return _mix(sizes[16][: len(data) - 23], sizes[8][16:][: len(data) - 23])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of one text, and the hash of each one's anchor."""
    parts = []
    for low in range(0, len(data) - length + 1, SLAB):
        slab = data[low : low + SLAB + length - 1]
        hashes = _string_hashes(slab)
        # The smallest hash wins; of equal ones the leftmost, by the low bits.
        best = (hashes & ~np.uint64(2 * SLAB - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width, span = 1, length - ANCHOR_BYTES + 1
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        windows = len(slab) - length + 1
        best = np.minimum(best[:windows], best[span - width :][:windows])
        at = (best & np.uint64(2 * SLAB - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], windows) - 1
        parts.append((first + low, last + length + low, hashes[at[first]].view(np.int64)))
    if not parts:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*parts)))


def _bytes_of(column) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8) if x.is_valid else np.empty(0, np.uint8) for x in column]


def _list_anchors(length: int, keys_only: bool):
    def run(batches):
        for batch in batches:
            found = [(i, *anchors(x, length)) for i, x in enumerate(_bytes_of(batch["text"])) if len(x) >= length]
            if not found:
                continue
            hashes = pa.array(np.concatenate([x[3] for x in found]))
            if keys_only:
                yield pa.RecordBatch.from_arrays([hashes], ["anchor"])
                continue
            rows = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
            starts, ends = (pa.array(np.concatenate([x[k] for x in found]).astype(np.int32)) for k in (1, 2))
            yield pa.RecordBatch.from_arrays([hashes, batch["doc_id"].take(pa.array(rows)), starts, ends], ["anchor", "doc_id", "start", "end"])

    return run


def _possibly(anchors: DataFrame, repeated: DataFrame) -> DataFrame:
    """Anchors without most of those that don't repeat, by one bit for each anchor that does.

    The bits are ``FILTER_WORDS`` rows at most, whatever the size of the corpus, and so
    may be sent to every task. In very large corpora they fill up and let more through.
    """
    word = F.shiftright("anchor", 6).bitwiseAND(FILTER_WORDS - 1).alias("word")
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))").alias("bit")
    bits = repeated.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return anchors.select("*", word, bit).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).drop("word", "bit", "bits")


def _rows_of(column, *names: str):
    """For each list of records in a column, tuples of the fields named; none for a null."""
    records, at = column.flatten(), 0
    fields = [records.field(name).to_pylist() for name in names]
    for size in pc.fill_null(pc.list_value_length(column), 0).to_pylist():
        yield zip(*(field[at : at + size] for field in fields))
        at += size


def _pieces(candidates, length: int):
    """Start, end and anchor of each piece to compare; no anchor: a window that is a piece by itself."""
    for start, end, anchor, wide in candidates:
        if wide:
            yield from ((p, p + length, None) for p in range(start, end - length + 1))
        else:
            yield start, end, anchor


def _digest(piece: bytes) -> bytes:
    return hashlib.blake2b(piece, digest_size=16).digest()


def _digest_pieces(length: int):
    def run(batches):
        for batch in batches:
            for text, doc, found in zip(_bytes_of(batch["text"]), batch["doc_id"], _rows_of(batch["candidates"], "start", "end", "anchor", "wide")):
                data, pieces = text.tobytes(), _pieces(found, length)
                while some := list(islice(pieces, 20_000)):
                    starts, ends, keys = zip(*some)
                    digests = pa.array([_digest(data[a:b]) for a, b in zip(starts, ends)], pa.binary())
                    places = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(keys, pa.int64())]
                    yield pa.RecordBatch.from_arrays([digests, pa.array([doc.as_py()] * len(some), pa.int64()), *places], ["digest", "doc_id", "start", "end", "anchor"])

    return run


def _cut_pieces(batches):
    """The bytes of merged pieces; those without an anchor have met their copies and need none."""
    for batch in batches:
        for text, doc, places in zip(_bytes_of(batch["text"]), batch["doc_id"], _rows_of(batch["merged"], "start", "end", "anchor", "digest")):
            data = text.tobytes()
            while some := list(islice(places, 20_000)):
                # Rows may share an id but not the text; a piece belongs to the one it came from.
                some = [(start, end, anchor) for start, end, anchor, digest in some if _digest(data[start:end]) == digest]
                pieces = pa.array([b"" if anchor is None else data[start:end] for start, end, anchor in some], pa.binary())
                starts, keys = pa.array([x[0] for x in some], pa.int32()), pa.array([x[2] for x in some], pa.int64())
                yield pa.RecordBatch.from_arrays([pieces, pa.array([doc.as_py()] * len(some), pa.int64()), starts, keys], ["piece", "doc_id", "start", "anchor"])


def _shared_windows(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> list[list[int]]:
    """For each piece, the runs [from, to) of bytes in windows that an earlier piece has too."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    offsets = np.cumsum(sizes) - sizes
    order = suffix_array(text, length)
    group = np.cumsum(common_prefixes(text, order, length)[order] < length)
    owner = np.repeat(np.arange(len(pieces)), sizes)[order]
    at = order - offsets[owner]
    whole = at + length <= sizes[owner]
    whole &= np.bincount(group[whole], minlength=group[-1] + 1)[group] > 1
    group, owner, at = group[whole], owner[whole], at[whole]
    rank = np.lexsort((starts[owner] + at, docs[owner], group))
    group, owner, at = group[rank], owner[rank], at[rank]
    later = np.zeros(len(group), bool)
    later[1:] = group[1:] == group[:-1]
    owner, at = owner[later], at[later]
    rank = np.lexsort((at, owner))
    owner, at = owner[rank], at[rank]
    out: list[list[int]] = [[] for _ in pieces]
    for i, p in zip(owner.tolist(), at.tolist()):
        runs = out[i]
        if runs and p <= runs[-1]:
            runs[-1] = p + length
        else:
            runs += [p, p + length]
    return out


def _compare_shard(length: int):
    """Suffix arrays over pieces sorted by anchor, some SHARD_BYTES at a time."""

    def solve(rows):
        pieces, docs, starts, _ = zip(*rows)
        runs = _shared_windows(list(pieces), np.array(docs), np.array(starts), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(runs, pa.list_(pa.int32()))], ["doc_id", "start", "runs"]
        )

    def run(batches):
        rows, size, last = [], 0, None
        for batch in batches:
            # Windows that are pieces by themselves have met their copies already.
            alone = batch.filter(pc.is_null(batch["anchor"]))
            yield pa.RecordBatch.from_arrays([alone["doc_id"], alone["start"], pa.array([[]] * len(alone), pa.list_(pa.int32()))], ["doc_id", "start", "runs"])
            batch = batch.filter(pc.is_valid(batch["anchor"]))
            for piece, doc, start, anchor in zip(*(batch[c].to_pylist() for c in ("piece", "doc_id", "start", "anchor"))):
                if size >= SHARD_BYTES and anchor != last:
                    yield solve(rows)
                    rows, size = [], 0
                if rows and rows[-1] == (piece, doc, start, anchor):
                    continue  # from a repeated row
                rows.append((piece, doc, start, anchor))
                size, last = size + len(piece), anchor
        if rows:
            yield solve(rows)

    return run


def _removed(candidates, firsts, n: int, length: int) -> np.ndarray:
    """Mask of the bytes to remove from a text of ``n`` bytes."""
    known, edges = dict(firsts), []
    for start, end, _ in _pieces(candidates, length):
        edges += [start + x for x in known.get(start, (0, end - start))]
    # Another text with the same id may be longer.
    edges = np.minimum(np.array(edges, np.int64), n)
    return np.cumsum(np.bincount(edges[::2], minlength=n + 1) - np.bincount(edges[1::2], minlength=n + 1))[:n] > 0


def _apply(length: int, digests: bool, carry: list[str], names: list[str]):
    def run(batches):
        for batch in batches:
            rest, counts = [], []
            found = _rows_of(batch["candidates"], "start", "end", "anchor", "wide"), _rows_of(batch["firsts"], "start", "runs")
            for data, candidates, firsts in zip(_bytes_of(batch["text"]), *found):
                gone = _removed(candidates, firsts, len(data), length)
                rest.append(data[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1))))
            sizes = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            if digests:
                last = pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string())
            else:
                # A cut inside a character leaves bytes that are no text; they go too.
                last = pa.array([None if t is None else x.decode("utf-8", "ignore") for x, t in zip(rest, batch["text"].to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, last, *(batch[f"_{c}"] for c in carry)], names)

    return run


def remove_passages(documents: DataFrame, length: int = 100, widest_anchor: int = 100_000, digests: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the bytes of repeated passages.

    ``documents`` needs ``doc_id`` and ``text``; of other columns those named in
    ``carry`` come out too, with an underscore before names that the result has itself. Returns doc_id, n_bytes, n_removed, n_spans and
    ``rest``: the remaining text, or with ``digests`` the SHA-256 of its bytes. A
    null text has no bytes.
    ``doc_id`` names a document: rows that repeat one with its text are the same
    document and don't count as copies of each other. Rows without an id keep
    their text.
    """
    others = [F.col(f"`{c}`").alias(f"_{c}") for c in carry]
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others)
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    repeated = (
        known.mapInArrow(_list_anchors(length, True), "anchor long").groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    )
    # Read from a table, both sides of the join are shuffled for it, and Spark splits frequent anchors.
    repeated = written(repeated, "repeated-anchors")
    candidates = (
        _possibly(known.mapInArrow(_list_anchors(length, False), "anchor long, doc_id long, start int, end int"), repeated)
        .join(repeated, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end", "anchor", (F.col("places") > widest_anchor).alias("wide"))).cast(CANDIDATES).alias("candidates"))
    )
    marked = docs.join(candidates, "doc_id", "left")
    # All columns go along, also unused ones: so the texts are shuffled once for the three joins.
    merged = (
        marked.mapInArrow(_digest_pieces(length), "digest binary, doc_id long, start int, end int, anchor long")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start", "end", "anchor")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("first.start", "first.end", "first.anchor", "digest")).alias("merged"))
    )
    firsts = (
        docs.join(merged, "doc_id", "left")
        .mapInArrow(_cut_pieces, "piece binary, doc_id long, start int, anchor long")
        .repartition(F.coalesce("anchor", F.xxhash64("doc_id", "start")))
        .sortWithinPartitions("anchor", "doc_id", "start", "piece")
        .mapInArrow(_compare_shard(length), "doc_id long, start int, runs array<int>")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "runs")).alias("firsts"))
    )
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, rest string")
    for column in carry:
        schema = schema.add(free_name(column, schema.names), documents.schema[column].dataType)
    return marked.join(firsts, "doc_id", "left").mapInArrow(_apply(length, digests, list(carry), schema.names), schema)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of 100 bytes takes from each document, with a digest of the rest."""
    return remove_passages(table(spark, root, "documents"), digests=True).withColumnRenamed("rest", "kept_sha256")
