"""Selection of training documents by importance resampling.

Two models of hashed word n-grams are counted: one of documents labelled as wanted
(the target), one of all documents (the raw text). The log of their ratio, summed
over a document's n-grams, is its importance weight. Adding Gumbel noise and taking
the largest sums draws documents without replacement in proportion to their
weights.

A document counts once for each n-gram it has, so long texts and repeated passages
weigh no more than others. How much a text repeats itself is counted like an n-gram.
Only n-grams that the target has significantly more or less often count. All others
would add noise that grows with a text's length, and hide the few that matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import ODD, hashed_words, mix
from orderlens.llm.workspace import table, written

#: Buckets for single words and as many for pairs. Endings of words (two bytes) and
#: degrees of repetition follow; a model has 8 bytes for each.
BUCKETS = 1 << 17
ENDINGS = 2 * BUCKETS
VARIETY = ENDINGS + (1 << 16)
REPEATS = VARIETY + 21
SIZE = REPEATS + 64


def features(text: bytes) -> np.ndarray:
    """Numbers below SIZE of what a text has: each counts once."""
    words, endings = hashed_words(text)
    if not len(words):
        return np.empty(0, np.int64)
    pairs = mix(words[:-1] * ODD + words[1:])
    singles = np.unique(words % np.uint64(BUCKETS)).astype(np.int64)
    repeats = int(np.count_nonzero(words[:-1] == words[1:])).bit_length()
    return np.concatenate([
        singles,
        np.unique(BUCKETS + (pairs % np.uint64(BUCKETS)).astype(np.int64)),
        np.unique(ENDINGS + endings),
        [VARIETY + 20 * len(singles) // len(words)],
        REPEATS + np.arange(repeats),
    ])


def _features(text: pa.Scalar) -> np.ndarray:
    return features(text.as_buffer() if text.is_valid else b"")


def _count(wanted: frozenset):
    def run(batches):
        raw, target = np.zeros(SIZE, np.int64), np.zeros(SIZE, np.int64)
        for batch in batches:
            found = [_features(text) for text in batch["text"]]
            chosen = [x for x, doc in zip(found, batch["doc_id"].to_pylist()) if doc in wanted]
            for counts, parts in ((raw, found), (target, chosen)):
                if parts:
                    counts += np.bincount(np.concatenate(parts), minlength=SIZE)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])

    return run


def log_ratios(raw: np.ndarray, target: np.ndarray, prior: float, sure: float) -> np.ndarray:
    """Log of target to raw probability for each bucket; 0 where they may be the same.

    Probabilities are scaled so that the usual n-gram has the same in both: junk
    that only the raw text has must not make all other words look wanted. ``sure``
    is the least difference, in standard deviations of a likelihood-ratio test.
    """
    often = raw >= max(1, np.quantile(raw[raw > 0], 0.5)) if (raw > 0).any() else raw > 0
    share = target[often].sum() / max(1, raw[often].sum())
    usual = np.median(target[often] / raw[often]) if often.any() else 0
    expected = raw * (usual or share)
    ratio = np.log((target + prior) / (expected + prior))
    seen = np.log(np.maximum(target, 1) / np.maximum(expected, 1e-9))
    deviance = 2 * (target * seen - target + expected)
    return np.where((deviance >= sure**2) & (np.abs(ratio) >= 1), ratio, 0.0)


def importance(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, prior: float = 0.5, sure: float = 4.0) -> tuple[DataFrame, float]:
    """doc_id and log_weight of each document, and the wanted share of labelled ones.

    The target model is learned from at most ``most_labelled`` labelled documents,
    chosen by a hash of their ids; wanted are those of quality 1 that aren't toxic.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    some = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(most_labelled)
    chosen = some.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("wanted")).collect()
    wanted = frozenset(r.doc_id for r in chosen if r.wanted)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = docs.mapInArrow(_count(wanted), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(SIZE), np.zeros(SIZE)
    raw[counts["bucket"].to_numpy(np.int64)], target[counts["bucket"].to_numpy(np.int64)] = counts["raw"], counts["target"]
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(raw, target, prior, sure))

    def weigh(batches):
        for batch in batches:
            weights = pa.array([float(shared.value[_features(text)].sum()) for text in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], weights], ["doc_id", "log_weight"])

    return docs.mapInArrow(weigh, "doc_id long, log_weight double"), len(wanted) / len(chosen) if chosen else 1.0


def top_threshold(rows: DataFrame, column: str, count: int, few: int = 10_000) -> float:
    """The ``count``-th largest value, found by counting in ever narrower ranges."""
    if count <= 0:
        return float("inf")
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if count >= n:
        return float("-inf")
    above = 0
    while True:
        inside = rows.where(F.col(column).between(low, high))
        if n <= few or np.nextafter(low, high) >= high:
            values = sorted((r[0] for r in inside.select(column).limit(few).collect()), reverse=True)
            return values[min(count - above, len(values)) - 1]
        width = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        for r in sorted(inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if above + r.n >= count:
                low, high, n = r.low, r.high, r.n
                break
            above += r.n


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 17) -> DataFrame:
    """doc_id, log_weight and kept of every document.

    ``share`` of the documents are kept; by default as many as are wanted among the
    labelled ones. Null and empty texts have weight 0. The noise depends on id and
    seed alone: a repeated row is kept or not like the first.
    """
    weights, wanted = importance(documents, labels)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = written(weights.withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    limit = top_threshold(drawn, "drawn", round((wanted if share is None else share) * drawn.count()))
    return drawn.select("doc_id", "log_weight", (F.col("drawn") >= limit).alias("kept"))


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """Which of all documents to keep so that they resemble the wanted ones."""
    return resample(table(spark, root, "documents"), table(spark, root, "labels"))
