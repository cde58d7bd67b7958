"""Scoring of texts with a class-based bigram model.

Each word belongs to a class. A text's probability is the product, over its
tokens, of the probability of a token's class after the class before it, and of
the word within its class.

Every training word gets a class by its own neighbours. In each round, the classes
before and after each word are counted over all training text, and the word moves to
the class that makes them likeliest. Only a word that training has not seen is
classed by its ending.

The rounds start from exchange clustering of a small table: symbols, which are the
most frequent words and groups of endings, move one by one to the class that most
raises the likelihood, until few still move.

Frequent words are looked up in a table of bounded size that every task has. The
others are joined with the full table of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import hashed_texts
from orderlens.llm.workspace import removed, table, written

#: The token that ends each text; also what stands before the first word.
END = np.uint64(0x454E44)
#: Symbols that the first classes are made from: words and groups of endings; and classes.
OWN_SYMBOLS, ENDINGS, CLASSES = 600, 400, 48
#: Rounds in which all words choose their classes.
ROUNDS = 2
#: At most so many words' counts and classes are held by every task, 24 bytes each.
LOOKED_UP = 1_000_000
SMOOTHING = 0.1
#: Words are dealt to 512 parts by the first bits of their hashes.
PART_BITS = 9


def held_out(doc_id: int | None) -> bool:
    """One document in ten, by its id, is scored but not learned from."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def _tokens(*texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts and their endings, with an end after each text."""
    words, endings, sizes = hashed_texts([t.as_buffer() if t.is_valid else b"" for t in texts])
    ends = np.cumsum(sizes)
    return np.insert(words, ends, END), np.insert(endings % ENDINGS, ends, 0)


def _blocks(texts: Iterable[pa.Scalar], size: int = 60_000):
    """Neighbouring texts of about so many bytes together."""
    held, n = [], 0
    for text in texts:
        more = text.as_buffer().size if text.is_valid else 0
        if held and n + more > size:
            yield held
            held, n = [], 0
        held.append(text)
        n += more + 1
    if held:
        yield held


def _learned_from(batches):
    for batch in batches:
        learned = [text for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]) if not held_out(doc)]
        for block in _blocks(learned):
            yield _tokens(*block)


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, ascending, and the place of each word among them."""
    coded = pa.array(words).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    rank = np.empty(len(found), np.int32)
    rank[order] = np.arange(len(found))
    return found[order], rank[coded.indices.to_numpy()]


def _count_words(batches):
    """Counts of the words of one task, over a million tokens at a time."""
    words, endings, size = [], [], 0

    def flush():
        found, place = _distinct(np.concatenate(words))
        ending = np.empty(len(found), np.int32)
        ending[place] = np.concatenate(endings)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending), pa.array(np.bincount(place))], ["word", "ending", "n"])

    for word, ending in _learned_from(batches):
        words.append(word)
        endings.append(ending.astype(np.int16))
        size += len(word)
        if size > 1_500_000:
            yield flush()
            words, endings, size = [], [], 0
    if words:
        yield flush()


def _find(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in a sorted list, and whether it is there."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    return at, sorted_words[at] == words


def _symbols(own: np.ndarray, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, there = _find(own, words)
    return np.where(there, at + ENDINGS, endings)


def _count_neighbours(own: np.ndarray):
    def run(batches):
        size = ENDINGS + len(own)
        counts = np.zeros(size * size, np.int64)
        for words, endings in _learned_from(batches):
            symbols = _symbols(own, words, endings)
            # What comes before the first word is the end of another text.
            np.add.at(counts, np.append(symbols[-1], symbols[:-1]) * size + symbols, 1)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], ["pair", "n"])

    return run


def exchange(counts: np.ndarray, classes: int, passes: int = 6) -> np.ndarray:
    """Class of each symbol, from a square table of how often one follows another."""
    size = len(counts)
    of = np.empty(size, np.int64)
    of[np.argsort(-counts.sum(0), kind="stable")] = np.arange(size) % classes
    member = np.eye(classes)[of]
    after, before = counts @ member, counts.T @ member
    table_ = member.T @ after
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(passes):
        moved = 0
        for s in np.flatnonzero(counts.sum(0) + counts.sum(1)):
            old, own = of[s], counts[s, s]
            # Neighbours other than the symbol itself.
            right, left = after[s].copy(), before[s].copy()
            right[old] -= own
            left[old] -= own
            table_[old] -= right
            table_[:, old] -= left
            table_[old, old] -= own
            # All tokens of each class, but for the symbol's own, wherever it goes.
            rows, columns = table_.sum(1) + left, table_.sum(0) + right
            gain = (f(table_ + right) - f(table_)).sum(1) + (f(table_ + left[:, None]) - f(table_)).sum(0)
            d = np.diag(table_)
            gain += f(d + right + left + own) - f(d + right) - f(d + left) + f(d)
            gain -= f(rows + right.sum() + own) - f(rows) + f(columns + left.sum() + own) - f(columns)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table_[new] += right
            table_[:, new] += left
            table_[new, new] += own
            if new != old:
                of[s], moved = new, moved + 1
                after[:, old] -= counts[:, s]
                after[:, new] += counts[:, s]
                before[:, old] -= counts[s]
                before[:, new] += counts[s]
        if moved <= size // 200:
            break
    return of


def _first_classes(own: np.ndarray, of: np.ndarray):
    def run(batches):
        for batch in batches:
            symbols = _symbols(own, batch["word"].to_numpy().view(np.uint64), batch["ending"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(of[symbols], pa.int32())], ["word", "n", "class"])

    return run


def _around(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What comes before and after each token. Before the first word is the end of another text."""
    return np.append(x[-1], x[:-1]), np.append(x[1:], x[0])


def _look_up(frequent: np.ndarray, classes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the frequent ones and its class; both -1 for others."""
    at, there = _find(frequent, words)
    of = np.full(len(words), -1)
    of[there] = classes[at[there]]
    return np.where(there, at, -1), of


#: Counts of the classes beside words, many in a row. ``codes`` has a byte for each count: the class
#: before the word, or the class after it and CLASSES more; 128 more where the next of ``words`` begins.
#: Or a word whose class is not at hand, with the words around it. ``n`` is the number of neighbours counted.
BESIDE = "part int, words binary, codes binary, counts binary, word long, before long, after long, n long"


def _beside(**columns: pa.Array) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "words": pa.binary(), "codes": pa.binary(), "counts": pa.binary()}
    names = [c.split()[0] for c in BESIDE.split(", ")]
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(len(columns["n"]), kinds.get(c, pa.int64())) for c in names], names)


def _packed(found: np.ndarray, beside: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Counts of the codes beside each word, in one row for each part.

    The words found ascend; ``beside`` has places among them, and codes.
    """
    kind = np.int32 if len(found) < 2**31 // (2 * CLASSES) else np.int64
    keys, n = np.unique(np.concatenate([place * kind(2 * CLASSES) + codes for place, codes in beside]), return_counts=True)
    at = keys // (2 * CLASSES)
    codes = (keys - at * (2 * CLASSES)).astype(np.uint8)
    firsts = np.flatnonzero(np.diff(at, prepend=-1))
    codes[firsts] += 128
    words = found[at[firsts]]
    parts, start = np.unique(words >> np.uint64(64 - PART_BITS), return_index=True)

    def cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    pairs = firsts[start]
    total = np.add.reduceat(n, pairs) if len(n) else n
    return _beside(part=pa.array(parts.astype(np.int32)), words=cut(words, start), codes=cut(codes, pairs), counts=cut(n.astype(np.uint32), pairs), n=pa.array(total))


def _count_classes(shared, sides: int = 2):
    """How often each class comes before a word and, unless ``sides`` is 1, after it."""

    def count(held):
        # All texts end alike, so as one text they have the same neighbours, however often each.
        found, place = _distinct(np.concatenate(held))
        held.clear()
        of = _look_up(*shared.value, found)[1].astype(np.int8)[place]
        yield _packed(found, [(place[c >= 0], c[c >= 0] + np.int8(side * CLASSES)) for side, c in enumerate(_around(of)[:sides])])
        others = np.flatnonzero(of < 0)
        around = (found[place[(others + step) % len(place)]].view(np.int64) for step in (0, -1, 1))
        columns = dict(zip(("word", "before", "after"), map(pa.array, around)))
        yield _beside(**columns, n=pa.array(np.full(len(others), sides)))

    def run(batches):
        held, size = [], 0
        for words, _ in _learned_from(batches):
            held.append(words)
            size += len(words)
            if size > 1_000_000:
                yield from count(held)
                held, size = [], 0
        if held:
            yield from count(held)

    return run


def _count_learned(sides: int):
    """The same counts from words whose class has been looked up, for the words around them."""

    def count(held):
        before, after, of = (np.concatenate(c) for c in zip(*held))
        found, place = _distinct(np.concatenate([after, before][:sides]).view(np.uint64))
        return _packed(found, list(zip(np.split(place, sides), [of, of + np.int32(CLASSES)])))

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("before", "after", "class")])
            size += batch.num_rows
            if size > 500_000:
                yield count(held)
                held, size = [], 0
        if size:
            yield count(held)

    return run


def _learned(seen: DataFrame, classes: DataFrame, sides: int) -> DataFrame:
    """Counts that words without a class at hand add to the words around them."""
    found = seen.where("word is not null").select("word", "before", "after").join(classes.select("word", "class"), "word")
    return found.select("before", "after", "class").mapInArrow(_count_learned(sides), BESIDE)


def _by_part(counts: DataFrame, classes: DataFrame):
    """The counts and the words with their classes, side by side for each part."""
    part = F.shiftrightunsigned("word", 64 - PART_BITS).cast("int").alias("part")
    counts = counts.where("part is not null").select("part", "words", "codes", "counts")
    return counts.groupBy("part").cogroup(classes.select(part, "word", "n", "class").groupBy("part"))


def _summed(counts: pa.Table, classes: pa.Table) -> np.ndarray:
    """One part's counts: a row for each word of ``classes``, a column for each code."""
    words = classes["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    ascending, sums = words[order], np.zeros(len(words) * 2 * CLASSES)
    for some in counts.to_batches(max_chunksize=200):
        found, codes, n = (np.frombuffer(b"".join(some[c].to_pylist()), kind) for c, kind in (("words", np.uint64), ("codes", np.uint8), ("counts", np.uint32)))
        row = order[np.searchsorted(ascending, found)]
        np.add.at(sums, row[np.cumsum(codes >> 7) - 1] * (2 * CLASSES) + (codes & 127), n.astype(float))
    return sums.reshape(-1, 2 * CLASSES)


def _moves(counts: pa.Table, classes: pa.Table) -> pa.Table:
    """How often each class follows another, among the words of one part."""
    moves = _summed(counts, classes)[:, :CLASSES].T @ np.eye(CLASSES)[classes["class"].to_numpy()]
    before, of = np.nonzero(moves)
    return pa.table({"before": pa.array(before, pa.int32()), "class": pa.array(of, pa.int32()), "n": pa.array(moves[before, of].astype(np.int64))})


def _flow(near) -> np.ndarray:
    """How often each class (column) follows another."""
    summed = written(near.applyInArrow(_moves, "before int, class int, n long").groupBy("before", "class").agg(F.sum("n").alias("n")), "moves")
    moves = summed.toArrow()
    removed(summed)
    flow = np.zeros((CLASSES, CLASSES))
    flow[moves["before"].to_numpy(), moves["class"].to_numpy()] = moves["n"].to_numpy()
    return flow


def _choose(flow: np.ndarray):
    """The class of each word that makes the classes around it likeliest."""
    weights = np.log(np.concatenate([flow, flow.T]) + SMOOTHING) - np.log(flow.sum(0) + SMOOTHING * CLASSES)

    def run(counts: pa.Table, classes: pa.Table) -> pa.Table:
        of = (_summed(counts, classes) @ weights).argmax(1)
        return pa.table({"word": classes["word"], "n": classes["n"], "class": pa.array(of, pa.int32())})

    return run


@dataclass
class ClassModel:
    endings: np.ndarray  # class of an unseen word, by its ending
    transition: np.ndarray  # log10 probability of a class (column) after another
    within: np.ndarray  # log10 of each class's tokens with smoothing
    frequent: np.ndarray  # words every task knows, ascending
    classes: np.ndarray
    counts: np.ndarray
    total: int  # training tokens
    base: float  # log10 of all tokens with smoothing


def train(documents: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model, and the table (word, n, class) of all training words."""
    words = documents.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    words = written(words, "word-counts")
    # The least count that at most LOOKED_UP words reach.
    sizes = words.groupBy("n").agg(F.count("*").alias("v")).toPandas().sort_values("n", ascending=False)
    least = int(min(sizes["n"][sizes["v"].cumsum() <= LOOKED_UP], default=2**62))

    def frequent(df: DataFrame, *columns: str) -> list[np.ndarray]:
        """Columns of the frequent words, ascending by word."""
        found = df.where(F.col("n") >= least).select("word", *columns).toArrow()
        word = found["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        return [word[order], *(found[c].to_numpy()[order] for c in columns)]

    top, n = frequent(words, "n")
    own = np.sort(top[np.argsort(-n, kind="stable")[:OWN_SYMBOLS]])
    size = ENDINGS + len(own)
    pairs = documents.mapInArrow(_count_neighbours(own), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size)
    counts[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    of = exchange(counts.reshape(size, size), CLASSES)

    classes = written(words.mapInArrow(_first_classes(own, of), "word long, n long, class int"), "classes")
    removed(words)
    for left in range(ROUNDS, -1, -1):
        # The last time, only what follows what is counted.
        sides = 2 if left else 1
        shared = documents.sparkSession.sparkContext.broadcast(tuple(frequent(classes, "class")))
        seen = written(documents.mapInArrow(_count_classes(shared, sides), BESIDE), "neighbours")
        learned = written(_learned(seen, classes, sides), "learned-neighbours")
        near = _by_part(seen.unionByName(learned), classes)
        flow = _flow(near)
        if left:
            before, classes = classes, written(near.applyInArrow(_choose(flow), "word long, n long, class int"), "classes")
            removed(before)
        removed(seen, learned)

    follows = flow + SMOOTHING
    by_class = classes.groupBy("class").agg(F.count("*").alias("v")).toPandas()
    distinct = np.zeros(CLASSES)
    distinct[by_class["class"].to_numpy(np.int64)] = by_class["v"]
    total = int(flow.sum())
    return ClassModel(
        of[:ENDINGS], np.log10(follows / follows.sum(1, keepdims=True)), np.log10(flow.sum(0) + SMOOTHING * (distinct + 1)),
        *frequent(classes, "class", "n"), total, float(np.log10(total + SMOOTHING * (distinct.sum() + 1))),
    ), classes


RARE = "array<struct<place: int, before: int, after: int, word: long, class: int>>"


def _score(shared):
    """Scores without what rare words add, and the rare words with the classes around them."""

    def score(model: ClassModel, known: np.ndarray, docs: list, texts: list, number: int) -> pa.RecordBatch:
        words, endings = (np.concatenate(p) for p in zip(*(_tokens(*block) for block in _blocks(texts))))
        ends = np.flatnonzero(words == END)
        starts = np.append(0, ends[:-1] + 1)
        found, at = _distinct(words)
        place, of = (x[at] for x in _look_up(model.frequent, model.classes, found))
        before, after = _around(of)
        before[starts], after[ends] = of[ends], of[starts]
        there = of >= 0
        both = there & (before >= 0)
        counted = np.where(there, known[place], 0)
        moves = np.where(both, model.transition[before, of], 0) - np.where(there, model.within[of], 0)
        sizes, n_known, counted, moves = (np.add.reduceat(x, starts) for x in (np.ones(len(words), np.int64), there.astype(np.int64), counted, moves))
        others = np.flatnonzero(~there)
        rare = [
            pa.array(others - np.repeat(starts, sizes)[others], pa.int32()), pa.array(before[others], pa.int32()), pa.array(after[others], pa.int32()),
            pa.array(words[others].view(np.int64)), pa.array(model.endings[endings[others]], pa.int32()),
        ]
        offsets = pa.array(np.append(0, np.cumsum(sizes - n_known)), pa.int32())
        columns = {
            "row": pa.array(np.arange(number, number + len(docs))), "doc_id": pa.array(docs, pa.int64()), "held_out": pa.array([held_out(d) for d in docs], pa.bool_()),
            "n_tokens": pa.array(sizes), "n_known": pa.array(n_known), "base_score": pa.array(counted - model.base * sizes), "score": pa.array(counted + moves),
            "rare": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(rare, ["place", "before", "after", "word", "class"])),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches):
        model: ClassModel = shared.value
        # The last one stands for words that are not at hand.
        known = np.append(np.log10(model.counts + SMOOTHING), 0)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            docs = iter(batch["doc_id"].to_pylist())
            for texts in _blocks(batch["text"], 1_000_000):
                yield score(model, known, list(islice(docs, len(texts))), texts, number)
                number += len(texts)

    return run


def _score_rare(shared):
    """What the rare words of each text add: tokens seen in training, and both scores."""

    def run(batches):
        model: ClassModel = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            rare, sizes = batch["rare"].flatten(), pc.list_value_length(batch["rare"]).to_numpy()
            before, after, of, n = (rare.field(c).to_numpy() for c in ("before", "after", "class", "n"))
            ends = np.cumsum(sizes)
            # If the word before is rare too, it is the one before in the list.
            last = np.append(0, of[:-1])
            last[ends - sizes] = of[ends - 1]
            moves = model.transition[np.where(before < 0, last, before), of] + np.where(after < 0, 0, model.transition[of, after]) - model.within[of]
            counted = np.log10(n + SMOOTHING)
            sums = [pa.array(np.add.reduceat(x, ends - sizes)) for x in ((n > 0).astype(np.int64), counted, counted + moves)]
            yield pa.RecordBatch.from_arrays([batch["row"], *sums], ["row", "more", "base_part", "part"])

    return run


def score_documents(documents: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score and score: log10 probabilities of the whole
    text by single-word counts and by the class model. A null text has only its
    end. Repeated rows are scored each; an unseen word counts as one more word.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model, words = train(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare {RARE}"
    scored = written(docs.mapInArrow(_score(shared), schema), "scores")
    # Rare words: counts and classes come from the full table; unseen ones find none and keep the class of their ending.
    table_ = words.select("word", "n", F.col("class").alias("learned"))
    rare = scored.select("row", F.inline("rare")).join(table_, "word", "left")
    found = F.struct("place", "before", "after", F.coalesce("learned", "class").alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    rest = rare.groupBy("row").agg(F.sort_array(F.collect_list(found)).alias("rare"))
    rest = rest.mapInArrow(_score_rare(shared), "row long, more long, base_part double, part double")
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", added("n_known", "more"), F.lit(model.total).cast("long").alias("train_tokens"),
        added("base_score", "base_part"), added("score", "part"),
    )


def score_report(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under the class model and single-word counts."""
    return score_documents(table(spark, root, "documents"))
