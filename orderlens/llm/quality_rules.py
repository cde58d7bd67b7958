"""Quality rules learned as an ordered list of threshold conditions.

Each document gets statistics of its words, lines and symbols. From labelled
documents, sequential covering grows one rule at a time: it adds the threshold
that separates rejected documents best, drops conditions again that don't hold
on documents kept aside, and goes on with the documents that no rule covers yet.
The rules are plain comparisons, applied as one ``CASE WHEN`` while documents are
read; they need no shuffle.

Two limits come before the learned rules: too few words, and too large a share of
words inside repeated 8-word windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.expressions import BLANKS, count_of, let, words
from orderlens.llm.workspace import free_name, table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that the rules may test; fields of ``statistics``.
SHARES = ["symbols_per_word", "letters_per_word", "repeated_lines", "repeated_words", "distinct_words", "capitals", "marks"]


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text has more than once."""

    def windows_of(w: Column) -> Column:
        starts = F.when(F.size(w) >= WINDOW, F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def in_groups(pairs: Column) -> Column:
            same = lambda pair, k: F.coalesce(F.get(pairs, k - 1)["h"] == pair["h"], F.lit(False)) | F.coalesce(F.get(pairs, k + 1)["h"] == pair["h"], F.lit(False))
            return let(F.sort_array(F.transform(F.filter(pairs, same), lambda pair: pair["i"])), total)

        def total(places: Column) -> Column:
            # Each window counts up to the next one's start.
            own = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ordered, in_groups))

    return let(windows_of(found), covered)


def statistics(text: Column) -> Column:
    """A struct of COUNTS and SHARES for one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def of_words(found: Column) -> Column:
        n = F.size(found)
        return F.struct(n.alias("n"), F.size(F.array_distinct(found)).alias("distinct"), repeated_words(found).alias("repeated"))

    def of_lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("repeated"))

    def all_of(w: Column) -> Column:
        def build(both: Column) -> Column:
            n, chars = both["w"]["n"], both["chars"]
            per = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
            counts = [n, chars, both["symbols"], both["l"]["repeated"], both["w"]["repeated"]]
            shares = [
                per(both["symbols"], n), per(chars, n), per(both["l"]["repeated"], both["l"]["n"]), per(both["w"]["repeated"], n),
                per(both["w"]["distinct"], n), per(both["capitals"], chars), per(both["marks"], n),
            ]
            return F.struct(*(c.cast("long").alias(k) for c, k in zip(counts, COUNTS)), *(s.alias(k) for s, k in zip(shares, SHARES)))

        parts = F.struct(
            w.alias("w"), let(lines, of_lines).alias("l"), F.length(F.translate(text, BLANKS, "")).alias("chars"),
            count_of(text, SYMBOLS).alias("symbols"), count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"), count_of(text, "!?.,;:").alias("marks"),
        )
        return let(parts, build)

    return let(let(words(text), of_words), all_of)


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions (statistic, above?, threshold) are rejected."""

    conditions: tuple[tuple[str, bool, float], ...]

    def matches(self, row: dict) -> bool:
        return all((row[name] > limit) == above for name, above, limit in self.conditions)

    def column(self, of: Column) -> Column:
        out = F.lit(True)
        for name, above, limit in self.conditions:
            out = out & ((of[name] > limit) if above else (of[name] <= limit))
        return out


def _precision(rule: Rule, rows: list[dict]) -> tuple[float, int]:
    hit = [r["bad"] for r in rows if rule.matches(r)]
    return (sum(hit) / len(hit) if hit else 0.0), sum(hit)


def _grow(rows: list[dict], most: int, cuts: int) -> Rule | None:
    """Add the condition with the largest gain in information until none helps."""
    conditions: list[tuple[str, bool, float]] = []
    while len(conditions) < most:
        bad = sum(r["bad"] for r in rows)
        if not bad or bad == len(rows):
            break
        before, best = math.log2(bad / len(rows)), (1e-9, None)
        for name in [*COUNTS, *SHARES]:
            ranked = sorted((r[name], r["bad"]) for r in rows)
            # Thresholds between different values, at even steps of the bad and of all documents.
            marks = sorted({v[len(v) * k // cuts][0] for v in (ranked, [x for x in ranked if x[1]]) for k in range(cuts)})
            below = below_bad = at = 0
            for mark in marks:
                while at < len(ranked) and ranked[at][0] <= mark:
                    below, below_bad, at = below + 1, below_bad + ranked[at][1], at + 1
                # Half-way to the next value: documents like those seen stay on their side.
                limit = (mark + ranked[min(at, len(ranked) - 1)][0]) / 2
                for above, n, b in ((True, len(rows) - below, bad - below_bad), (False, below, below_bad)):
                    if b and n and (gain := b * (math.log2(b / n) - before)) > best[0]:
                        best = (gain, (name, above, float(limit)))
        if best[1] is None:
            break
        conditions.append(best[1])
        rows = [r for r in rows if Rule((best[1],)).matches(r)]
    return Rule(tuple(conditions)) if conditions else None


def learn(rows: list[dict], most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.9, cuts: int = 64) -> list[Rule]:
    """Ordered rules from statistics with a ``bad`` flag; every third row checks and prunes."""
    grow, check = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < most_rules and (rule := _grow(grow, most_conditions, cuts)):
        while len(rule.conditions) > 1:
            shorter = [Rule(rule.conditions[:i] + rule.conditions[i + 1 :]) for i in range(len(rule.conditions))]
            best = max(shorter, key=lambda r: _precision(r, check))
            if _precision(best, check) < _precision(rule, check):
                break
            rule = best
        precision, found = _precision(rule, check)
        if precision < least_precision or found < 3:
            break
        rules.append(rule)
        grow, check = ([r for r in part if not rule.matches(r)] for part in (grow, check))
    return rules


def base_failed(of: Column) -> Column:
    return (of["n_words"] < MIN_WORDS) | (100 * of["n_repeat_words"] > MAX_REPEATED_PERCENT * of["n_words"])


def learn_rules(documents: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> list[Rule]:
    """Rules that reject documents labelled with quality 0.

    Learned from at most ``most_labelled`` labelled documents, chosen by a hash of
    their ids. Labels without an id or a quality are left out.
    """
    some = labels.where("doc_id is not null and quality is not null").select("doc_id", (1 - F.col("quality")).cast("int").alias("bad"))
    some = some.orderBy(F.xxhash64("doc_id"), "bad").limit(most_labelled)
    # Its size is bounded by most_labelled, so it can go to every executor.
    of = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "bad", statistics(F.col("text")).alias("s"))
    # Filtered here: Spark would move the filter, and all statistics with it, before the join.
    rows = [r for r in of.select("doc_id", "bad", base_failed(F.col("s")).alias("failed"), "s.*").collect() if not r.failed]
    return learn([r.asDict() for r in sorted(rows, key=lambda r: (r.doc_id * 0x9E3779B1) % 2**32)])


def judge(documents: DataFrame, rules: list[Rule], stats: str = "_stats", kept: str = "_kept") -> DataFrame:
    """Documents with their statistics and the verdict in the columns ``stats`` and ``kept``.

    Null and empty texts have no words and fail. No row is added or lost.
    """
    judged = documents.withColumn(stats, statistics(F.col("text")))
    verdict = F.when(base_failed(F.col(stats)), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.column(F.col(stats)), F.lit(False))
    return judged.withColumn(kept, verdict.otherwise(True))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    stats, kept = (free_name(name, documents.columns) for name in ("_stats", "_kept"))
    return judge(documents, learn_rules(documents, labels), stats, kept).where(F.col(kept)).select(*(F.col(f"`{c}`") for c in documents.columns))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    judged = judge(documents, learn_rules(documents, table(spark, root, "labels")))
    return judged.select("doc_id", *(F.col("_stats")[c].alias(c) for c in COUNTS), base_failed(F.col("_stats")).alias("base_failed"), F.col("_kept").alias("kept"))
