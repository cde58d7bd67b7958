"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

Documents with equal sets are one set. Two different sets can only be similar if
they share n-grams among the first few of each in a common order, so only these
become join keys. How they do depends on the size of the set:

* *Light* sets are small: every pair of their first n-grams is a key. That makes
  more keys, but hardly any that unrelated documents share.
* *Heavy* sets are large, where pairs would be too many: each of their first
  n-grams is a key, and its list of sets is scanned.

The boundary is where one way gets cheaper, by the measured length of the lists.
N-grams found again and again (licence texts, menus) come last in the order, so
they seldom become keys.

The sets below a key are first compared with one of them, its centre. Those found
similar are one component; then only sets of different components with the same
centre are paired, which misses no link that matters. Before full sets are
compared, their sketches show how much they differ at least. What two sets share
cancels out in the sketches, so edited copies of one text, which have much in
common but are not similar, are told apart without a look at their n-grams.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.words import ODD, hashed_words, mix
from orderlens.llm.workspace import removed, table, written

#: N-grams that come last in the order: a bound of what every task is sent, 8 bytes each.
MOST_COMMON = 100_000
#: N-grams that a task counts at once, 16 bytes each. Beyond it the rarest are forgotten, which only affects the order.
COUNTED = 2_000_000
#: Keys are looked up, and sets compared, in parts by their hashes, so only one part of them is shuffled at a time.
PARTS, PART_SHIFT = 4, 62
#: Columns of a set's sketch: bit i tells whether an odd number of n-grams hash to i.
BITS = [f"bits{i}" for i in range(16)]
#: Sets with more n-grams fill that sketch, so they have a second one of this many 64-bit words.
LARGE, FINE = 1_000, 128
#: Documents to look up are marked in so many 64-bit words, by hash: a bound of what every task is sent.
MARKS = 1 << 20


def shingles(text: bytes, n: int = 5) -> np.ndarray:
    """Hashes of the distinct n-grams of words, ascending; of all words if they are fewer."""
    words = hashed_words(text)[0]
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = mix(out * ODD + words[k : k + len(out)])
    return np.unique(out)


def _set_id(found: np.ndarray) -> int:
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))]))[0].view(np.int64))


def first_count(size: int, percent: int, shared: int) -> int:
    """How many n-grams to take so that similar sets share ``shared`` of them."""
    return min(size, size - -(-percent * size // 100) + shared)


def _keys(found: np.ndarray, common: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    size = len(found)
    if len(common):
        at = np.searchsorted(common, found)
        late = common[np.minimum(at, len(common) - 1)] == found
        found = np.concatenate([found[~late], found[late]])
    out = []
    if size <= boundary:
        first = found[: first_count(size, percent, 2)]
        a, b = np.triu_indices(len(first), 1)
        out.append(mix(np.minimum(first[a], first[b]) * ODD + np.maximum(first[a], first[b])))
    if 100 * size > percent * boundary:  # may be similar to a set beyond the boundary
        out.append(found[: first_count(size, percent, 1)])
    return np.concatenate(out)


def _post(common: np.ndarray, percent: int, boundary: int):
    """The keys of each different set that a task meets."""

    def run(batches):
        met = set()
        for batch in batches:
            keys, sets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch["text"]:
                found = shingles(text.as_buffer())
                if not len(found) or (name := _set_id(found)) in met:
                    continue
                met.add(name)
                keys.append(_keys(found, common, percent, boundary).view(np.int64))
                sets.append(np.full(len(keys[-1]), name))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sets))], ["key", "set_id"])

    return run


def _recount(keys: np.ndarray, places: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add the n-grams of more sets to the counts of those found again and again."""
    new, times = np.unique(np.concatenate([np.empty(0, np.uint64), *more]), return_counts=True)
    known = np.isin(new, keys, assume_unique=True)
    kept = known | (times > 1)
    keys, at = np.unique(np.concatenate([keys, new[kept]]), return_inverse=True)
    places = np.bincount(at, np.concatenate([places, times[kept]]), len(keys)).astype(np.int64)
    if len(keys) > MOST_COMMON:
        most = np.argpartition(places, -MOST_COMMON)[-MOST_COMMON:]
        keys, places = keys[most], places[most]
    return keys, places


def _sketch(found: np.ndarray, words: int) -> list[int]:
    bits = 64 * words
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _describe():
    """A row for each document, and one for each n-gram that a task sees again and again in different sets.

    All n-grams of a set are counted: were it only the first ones, those that take
    the place of common n-grams could be just as common.
    """
    names = ["doc_id", "set_id", "n", *BITS, "fine", "key", "places"]
    kinds = [pa.list_(pa.int64()) if name == "fine" else pa.int64() for name in names]

    def run(batches):
        met, seen, waiting = set(), [], 0
        keys, places = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingles(text.as_buffer()) if text.is_valid else np.empty(0, np.uint64)
                name = _set_id(found) if len(found) and doc is not None else None
                rows.append((doc, name, len(found), *_sketch(found, len(BITS)), _sketch(found, FINE) if len(found) > LARGE else None, None, None))
                if name is not None and name not in met:
                    met.add(name)
                    seen.append(found)
                    waiting += len(found)
                if waiting > COUNTED:
                    (keys, places), seen, waiting = _recount(keys, places, seen), [], 0
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        keys, places = _recount(keys, places, seen)
        nothing = [pa.nulls(len(keys), k) for k in kinds[:-2]]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(keys.view(np.int64)), pa.array(places)], names)

    return run


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of sets a and b allow them to share enough."""
    # Each differing bit is at least one n-gram that only one of the sets has.
    unlike = sum((F.bit_count(F.col(f"{b}_a").bitwiseXOR(F.col(f"{b}_b"))) for b in BITS), F.lit(0))
    least = F.greatest(unlike, F.abs(F.col("n_a") - F.col("n_b")))
    return (100 + percent) * least <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _large_may_be_similar(percent: int) -> Column:
    """The same by the second sketches, if both sets have one."""
    differing = F.zip_with("fine_a", "fine_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    unlike = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    return F.coalesce((100 + percent) * unlike <= (100 - percent) * (F.col("n_a") + F.col("n_b")), F.lit(True))


def _shared(batches):
    """How many n-grams of one part each pair has, and shares."""
    for batch in batches:
        counts = []
        for a, b in zip(batch["grams_a"], batch["grams_b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            counts.append((len(a) + len(b), len(np.intersect1d(a, b, assume_unique=True))))
        sums, both = np.array(counts, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(sums), pa.array(both)], ["a", "b", "sizes", "both"])


def _contents(batches):
    """The n-grams of the texts that still are the set they were looked up for."""
    for batch in batches:
        found = [shingles(text.as_buffer()) for text in batch["text"]]
        keep = pa.array([_set_id(x) == s if len(x) else False for x, s in zip(found, batch["set_id"].to_pylist())], pa.bool_())
        for part in range(PARTS):
            grams = pa.array([x[x >> np.uint64(PART_SHIFT) == part].tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["set_id"].filter(keep), pa.array([part] * len(found), pa.int32()).filter(keep), grams.filter(keep)], ["set_id", "part", "grams"])


def _marked(texts: DataFrame, used: DataFrame) -> DataFrame:
    """The texts of the documents in ``used`` and of few others, so that a join needn't shuffle all texts."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARKS))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    found = used.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(bits).toArrow()
    marks = np.zeros(MARKS, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return texts.where(is_marked(place))


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs.select("a", "b", *(f"{c}_{side}" for side in ("a", "b") for c in columns))


def light_boundary(repeated: DataFrame, members: DataFrame, percent: int) -> int:
    """The largest set for which pairs of first n-grams cost less than scanning lists.

    A set with p first n-grams makes p(p+1)/2 pairs, or p keys whose lists have to be
    scanned. The mean length of a list, seen from a posting, is measured over the n-grams
    that tasks found again.
    """
    in_lists = repeated.where("places <= 8").agg(F.sum(F.col("places") * F.col("places"))).first()[0] or 0
    keys = members.agg(F.sum("n")).first()[0] or 1
    length, size = 1 + in_lists / keys, 1
    while first_count(size + 1, percent, 1) <= 2 * length + 1:
        size += 1
    return size


def link_similar(documents: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if their sets of 5-word shingles share at least
    ``percent`` of their union (over 50); ``component_id`` is the least doc_id
    that links lead to. Documents without words link with nothing. All rows come
    out, also repeated ones; a row without an id links with nothing.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = docs.where("text is not null and doc_id is not null")

    schema = f"doc_id long, set_id long, n long, {', '.join(f'{b} long' for b in BITS)}, fine array<long>, key long, places long"
    described = written(docs.mapInArrow(_describe(), schema), "sets")
    here = described.where("key is not null").groupBy("key").agg(F.sum("places").alias("places"))
    common = [r.key for r in here.where("places > 8").orderBy(F.desc("places"), "key").limit(MOST_COMMON).collect()]
    common = np.sort(np.array(common, np.int64).view(np.uint64))
    described = described.where("key is null")
    members = described.where("set_id is not null")
    sets = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", *BITS, "fine")))
    boundary = light_boundary(here, members, percent)

    # Written once, as keys are counted first and then looked up; each time they would cost a pass over all texts.
    postings = written(texts.mapInArrow(_post(common, percent, boundary), "key long, set_id long"), "postings")
    again = []
    for part in range(PARTS):
        some = postings.where(F.pmod("key", F.lit(PARTS)) == part)
        repeated = some.groupBy("key").agg(F.count("*").alias("places")).where("places > 1").select("key")
        again.append(written(some.join(repeated, "key"), "repeated-postings"))
    removed(postings)
    # Copies of a document have the same postings; they merge while being shuffled.
    lists = reduce(DataFrame.unionByName, again).distinct()
    # The centre of a list is the set that shares most with others; near-copies of one text have that text.
    lengths = lists.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    weights = lists.join(lengths, "key").groupBy("set_id").agg(F.sum("length").alias("weight"))
    weighted = written(lists.join(lengths, "key").join(weights, "set_id"), "lists")
    removed(*again)
    centres = weighted.groupBy("key").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"))
    lists = written(weighted.join(centres, "key").groupBy("centre", "set_id").agg(F.max("length").alias("longest")), "lists-by-centre")
    removed(weighted)

    def verified(pairs: DataFrame) -> DataFrame:
        possible = written(pairs, "possible-links")
        used = possible.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        # Written, so that Spark knows the size: while few sets are left, the texts stay where they are.
        used = written(sets.join(used, "set_id").select("doc_id", "set_id"), "sets-to-compare")
        contents = written(used.join(_marked(texts, used), "doc_id").mapInArrow(_contents, "set_id long, part int, grams binary"), "set-contents")
        shared = [
            written(_with_both(possible, contents.where(F.col("part") == part), "grams").mapInArrow(_shared, "a long, b long, sizes long, both long"), "shared-grams")
            for part in range(PARTS)
        ]
        counts = reduce(DataFrame.unionByName, shared).groupBy("a", "b").agg(F.sum("sizes").alias("sizes"), F.sum("both").alias("both"))
        found = written(counts.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b"), "links")
        removed(possible, used, contents, *shared)
        return found

    to_centres = lists.where("set_id != centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))
    links = verified(_with_both(to_centres, sets, "n", *BITS).where(_may_be_similar(percent)).select("a", "b"))
    part = components(links)
    # A list of two has no pair but the one with its centre.
    placed = lists.where("longest > 2").join(part.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("centre").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("centre")
    placed = written(placed.join(mixed, "centre").join(sets.select("set_id", "n", *BITS, "fine"), "set_id"), "placed")
    strays, others = (placed.select("centre", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "component", "n", *BITS, "fine"))) for side in "ab")
    may_link = (F.col("component_a") > F.col("component_b")) & _may_be_similar(percent) & _large_may_be_similar(percent)
    removed(lists)
    across = strays.join(others, (strays["centre"] == others["centre"]) & may_link).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    more = verified(across)
    part = components(links.unionByName(more))
    removed(placed, links, more)

    grouped = members.select("doc_id", "set_id", "n").join(part.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(first, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = described.where("set_id is null").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-copies among all documents: shingles and component of each."""
    return link_similar(table(spark, root, "documents"))
