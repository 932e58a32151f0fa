"""Toxicity of texts by a weighted pattern grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report or other.
A cascade of small finite-state transducers rewrites each clause that holds
an insult or a threat: reports and negations weaken what follows them,
targets strengthen an insult and complete a threat. The clause's weight is
the sum over its final symbols, the text's raw score the sum over its clauses.

A short list of general words seeds the grammar. Further insults, also in
languages the list lacks, are learnt from labelled texts as word stems that
occur in many different toxic texts and few others; those that other texts
also hold count as mere hints. An isotonic curve turns raw scores into
probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm import words
from hemoflow.llm.columns import one_by_one
from hemoflow.llm.scratch import Scratch
from hemoflow.llm.training import Isotonic, labelled_sample

# Labelled texts the grammar is fitted on, at most.
SAMPLE = 16000
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A learnt stem needs this log likelihood ratio, which chance gives one stem in some millions, and must be
# so many times as common in toxic texts as in others.
EVIDENCE = 14.0
HINT_LIFT = 4.0
INSULT_LIFT = 50.0

INSULT, HINT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ihtynro"
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumbass "
            "imbecile asshole bastard bitch cretin dimwit scumbag vermin",
    THREAT: "kill killing murder hurt destroy beat strangle shoot stab burn",
    TARGET: "you your yours yourself he him his she her they them their these those",
    NEGATION: "not no never nobody isn't aren't wasn't don't doesn't didn't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote writes quoted reported called claims claimed according sagte dijo",
}
# Weight of each final symbol. A capital marks a strengthened one, a digit a weakened one.
WEIGHTS = {"i": 1.0, "h": 0.3, "I": 1.5, "0": 0.2, "T": 1.5, "1": 0.1}


class Transducer:
    """Rewrites a string of symbols: `rules` maps (state, symbol) to (next state, output); other symbols
    pass unchanged and lead to the state `fade` gives, or leave it as it is."""

    def __init__(self, rules: dict[tuple[int, str], tuple[int, str]], fade: dict[int, int] | None = None):
        self.rules, self.fade = rules, fade or {}

    def __call__(self, symbols: str) -> str:
        state, out = 0, []
        for symbol in symbols:
            state, symbol = self.rules.get((state, symbol), (self.fade.get(state, state), symbol))
            out.append(symbol)
        return "".join(out)


_WEAKER = {INSULT: "0", THREAT: "1"}
# A negation reaches over the next three words, a report to the end of its clause.
NEGATED = Transducer(
    {(0, NEGATION): (3, NEGATION)} | {(s, NEGATION): (3, NEGATION) for s in (1, 2, 3)}
    | {(s, k): (s - 1, v) for s in (1, 2, 3) for k, v in _WEAKER.items()}, {3: 2, 2: 1, 1: 0})
REPORTED = Transducer({(0, REPORT): (1, REPORT)} | {(1, k): (1, v) for k, v in _WEAKER.items()})
# An insult is aimed if a target stands before it; a threat needs a target behind it.
AIMED = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, "I")})
THREATENED = Transducer({(0, TARGET): (1, TARGET), (1, THREAT): (1, "T")})
FORWARD = (REPORTED, NEGATED, AIMED)


def clause_weight(symbols: str) -> float:
    """The weight of one clause, given as a string of symbols."""
    for step in FORWARD:
        symbols = step(symbols)
    symbols = THREATENED(symbols[::-1])  # read backwards, the target comes first
    return sum(WEIGHTS.get(s, 0.0) for s in symbols)


class Grammar:
    """The word classes: seeded words, and learnt stems with their symbol."""

    def __init__(self, stems: dict[str, str] | None = None):
        self.words = {w: kind for kind, listed in WORDS.items() for w in listed.split()}
        self.stems = stems or {}
        self.lengths = sorted({len(s) for s in self.stems})

    def symbol(self, word: str) -> str:
        word = word.strip(".,;:!?\"'()[]{}<>|*&%$#-_/“”„«»¡¿").lower()
        if word in self.words:
            return self.words[word]
        return next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), OTHER)


class Reader:
    """Scores texts, remembering the symbol and the clause end of each word met."""

    REMEMBERED_WORDS = 130_000

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.known: dict[str, str] = {}

    def _symbols(self, parts: list[str]) -> str:
        known = self.known
        new = set(parts).difference(known)
        if new:
            found = {w: self.grammar.symbol(w) + ("." if w[-1] in ".,;:!?|" else "") for w in new}
            if len(known) + len(found) <= self.REMEMBERED_WORDS:
                known.update(found)
            else:
                return "".join([known.get(w) or found[w] for w in parts])
        return "".join(map(known.__getitem__, parts))

    def raw(self, text: str) -> float:
        symbols = self._symbols(text.split())
        if not any(kind in symbols for kind in (INSULT, HINT, THREAT)):
            return 0.0
        return sum(clause_weight(c) for c in symbols.split(".") if INSULT in c or HINT in c or THREAT in c)


def word_stems(text: str) -> set[str]:
    met = {w.strip(".,;:!?|*&%$#\"'()") for w in set(text.lower().split())}
    return {w[:n] for w in met for n in STEM_LENGTHS if len(w) >= n}


def _different_texts(sample: DataFrame) -> DataFrame:
    """The sample without near copies, which would make every word of a copied text look telling."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            marks = []
            for found in words.word_hashes(texts):
                h = words.shingles(found)
                marks.append([int(words.mix(h ^ np.uint64(k)).min().view(np.int64)) if len(h) else k for k in range(4)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.list_(pa.int64()))],
                                             names=["doc_id", "marks"])

    seen: set[tuple[int, int]] = set()
    kept = []
    rows = sample.select("doc_id", "text").mapInArrow(smallest, "doc_id bigint, marks array<bigint>")
    for doc_id, marks in sorted((r.doc_id, r.marks) for r in rows.collect()):  # at most SAMPLE rows
        own = set(enumerate(marks))
        if not own & seen:
            kept.append((doc_id,))
        seen |= own
    return sample.join(F.broadcast(sample.sparkSession.createDataFrame(kept, "doc_id bigint")), "doc_id")


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How much better two shares explain a stem's texts than one does (a log likelihood ratio)."""
    def part(n: int, k: int, share: float) -> float:
        return sum(m * math.log(p) for m, p in ((k, share), (n - k, 1 - share)) if m)

    both = (toxic + clean) / (all_toxic + all_clean)
    return (part(all_toxic, toxic, toxic / all_toxic) + part(all_clean, clean, clean / all_clean)
            - part(all_toxic, toxic, both) - part(all_clean, clean, both))


def learn_stems(sample: DataFrame) -> dict[str, str]:
    """Word stems that mark toxic texts and their symbols, from (doc_id, text, label) rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update(word_stems(text or ""))
        names = list(counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
             pa.array([0] * len(names), pa.int64())], names=["stem", "toxic", "clean"])
        names = list(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([0] * len(names), pa.int64()),
             pa.array([counts[0][n] for n in names], pa.int64())], names=["stem", "toxic", "clean"])

    different = _different_texts(sample)
    sizes = {r.label: r["count"] for r in different.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}
    lift = F.col("toxic") / sizes[1] * sizes[0] / (F.col("clean") + 0.5)
    stems = different.select("text", "label").mapInArrow(count, "stem string, toxic bigint, clean bigint").groupBy(
        "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = stems.where((F.col("toxic") >= 3) & (lift >= HINT_LIFT)).withColumn("lift", lift).collect()
    strong = [(evidence(r.toxic, r.clean, sizes[1], sizes[0]), len(r.stem), r.stem, r.lift) for r in telling]
    chosen: dict[str, str] = {}
    # Of stems that begin alike, the most telling; of equally telling ones, the longest.
    for found, _, stem, times in sorted(strong, reverse=True):
        if found >= EVIDENCE and not any(stem.startswith(s) or s.startswith(stem) for s in chosen):
            chosen[stem] = INSULT if times >= INSULT_LIFT else HINT
    return chosen


def fit(docs: DataFrame, labels: DataFrame, train: Column) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is toxic.

    The grammar is fitted on labelled documents for whose doc_id `train` holds. Null and empty texts
    get the score of texts in which nothing matches. Without labels of both kinds, any match by the
    seeded words counts as toxic."""
    sample = Scratch(docs.sparkSession, "toxicity").keep(labelled_sample(docs, labels, "toxic", train, SAMPLE), "sample")
    grammar = Grammar(learn_stems(sample))

    def scorer(curve: Isotonic | None):
        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = Reader(grammar)
            for texts in batches:
                raw = np.array([reader.raw(t or "") for t in one_by_one(texts)], dtype=float)
                yield pa.array(curve(raw) if curve else raw)
        return score

    rows = sample.select("label", scorer(None)("text").alias("raw")).toArrow()  # at most SAMPLE rows
    raw, label = rows.column("raw").to_numpy(), rows.column("label").to_numpy()
    if len(set(label.tolist())) < 2:
        raw, label = np.array([0.0, 0.1]), np.array([0, 1])
    return scorer(Isotonic(raw, label))
