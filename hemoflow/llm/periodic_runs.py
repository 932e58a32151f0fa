"""Periodic runs: maximal stretches of a text in which the words repeat with a period.

Synchronising positions are picked at every dyadic scale t by hashes of the next
t words, such that equal contexts of 2t words are picked or passed over alike.
Inside a run of a period q between 3t and 6t, a picked position therefore has
a partner q words on, and both have the same context: equal contexts at such a
distance propose the period, which is then followed to both sides.

Where t words repeat with a period of at most t / 3, nothing is picked. Runs of so small periods
are known from smaller scales, the smallest from comparing words directly. Two of them that
touch and repeat the same words also propose the larger periods whose stretches
each lie within one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hemoflow.llm.columns import documents, one_by_one
from hemoflow.llm.words import mix

SHORTEST = 12
# Texts are searched together up to this many words; a longer one alone.
CHUNK_WORDS = 1 << 17
_SMALL_PERIODS = 5
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15


class _Sequence:
    """Word numbers with which stretches of any length are compared in constant time, by 64-bit hashes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.codes = codes
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self.powers[:n])))

    def hashes(self, length: int, end: int) -> np.ndarray:
        """A hash of the `length` words from each position below `end` on."""
        return mix((self.sums[length:length + end] - self.sums[:end]) * self.inverse[:end])

    def same(self, at: np.ndarray, shift: np.ndarray, length) -> np.ndarray:
        """Whether the `length` words at `at` come again `shift` words later."""
        sums, later = self.sums, at + shift
        return (sums[at + length] - sums[at]) * self.powers[shift] == sums[later + length] - sums[later]

    def runs(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """(start, end, period) of the runs through the positions `at` that keep to `period`, without repeats."""
        ahead, back = np.zeros_like(at), np.zeros_like(at)
        step = 1 << max(len(self.codes), 1).bit_length()
        while step := step >> 1:
            fits = at + ahead + period + step <= len(self.codes)
            ahead[fits] += step * self.same((at + ahead)[fits], period[fits], step)
            fits = at - back >= step
            back[fits] += step * self.same((at - back)[fits] - step, period[fits], step)
        if not len(at):
            return np.empty((0, 3), np.int64)
        found = np.stack((at - back, at + ahead + period, period), axis=1)
        return np.unique(found[ahead + back >= period], axis=0)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same words the one with the smallest period, of which the others are multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _small_periods(text: _Sequence) -> np.ndarray:
    found = []
    for period in range(1, min(_SMALL_PERIODS, len(text.codes) - 1) + 1):
        same = np.concatenate(([False], text.codes[period:] == text.codes[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        keep = end - start >= 2 * period
        found.append(np.stack((start[keep], end[keep], np.full(keep.sum(), period)), axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def synchronising_positions(text: _Sequence, scale: int, end: int, runs: np.ndarray) -> np.ndarray:
    """Positions before `end` picked at a scale; `runs` holds all those of periods up to a third of it."""
    count = end - scale + 1
    names = text.hashes(scale, count)
    periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] < count)]
    if len(periodic):
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, periodic[:, 0], 1)
        np.add.at(change, np.minimum(periodic[:, 1] - scale + 1, count), -1)
        names[np.cumsum(change[:-1]) > 0] = _NONE
    lowest = names
    width = 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    first, last = names[:-scale], names[scale:]
    lowest = np.minimum(lowest[:len(last)], last)
    return np.flatnonzero(((first == lowest) | (last == lowest)) & (lowest != _NONE))


def _equal_contexts(text: _Sequence, scale: int, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances, from three to six times the scale, at which picked contexts come again."""
    context = text.hashes(2 * scale, int(picked[-1]) + 1 if len(picked) else 0)[picked]
    order = np.argsort(context, kind="stable")
    context, place = context[order], picked[order]
    at, distance = [place[:0]], [place[:0]]
    for further in range(1, len(place)):  # a context can't return within a third of the scale, so this ends soon
        gap = place[further:] - place[:-further]
        near = (context[further:] == context[:-further]) & (gap < 6 * scale)
        if not near.any():
            break
        near &= gap >= 3 * scale
        at.append(place[:-further][near])
        distance.append(gap[near])
    return np.concatenate(at), np.concatenate(distance)


def _across(text: _Sequence, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and larger periods proposed by touching runs of one small period that repeat the same words."""
    long = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    touch = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1])
    for (start, end, period), (onward, last, _) in zip(long[:-1][touch].tolist(), long[1:][touch].tolist()):
        shift = np.arange(onward - (end - period), onward - end + 2 * period)
        shift = shift[text.same(np.full(period, end - period), shift, period)]
        if len(shift):
            periods = np.arange(int(shift[0]), min(end - start, last - onward) + 1, period)
            periods = periods[periods >= 9 * period]
            yield np.full(len(periods), onward - 1), periods


def find_runs(codes: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """(start, end, period) of all runs in a sequence of word numbers, at least twice their smallest period long.

    The sequence may hold several texts of the given `lengths`, longest first, each closed by a number that
    occurs nowhere else. A scale only reads the texts that are long enough for its periods."""
    text = _Sequence(codes)
    lengths = np.array([len(codes) - 1]) if lengths is None else lengths
    ends = np.cumsum(lengths + 1)
    runs = _small_periods(text)
    least, scale = 1, 2
    while True:
        for at, period in _across(text, runs[(runs[:, 2] >= least) & (runs[:, 2] < 3 * scale)]):
            runs = np.concatenate((runs, text.runs(at, period)))
        long_enough = int(np.searchsorted(-lengths, -6 * scale, side="right"))
        if not long_enough:
            return _smallest_periods(runs)
        picked = synchronising_positions(text, scale, int(ends[long_enough - 1]), runs)
        runs = _smallest_periods(np.concatenate((runs, text.runs(*_equal_contexts(text, scale, picked)))))
        least, scale = 3 * scale, 2 * scale


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])


def _searched(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    """The result rows of some texts, given as lists of words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    ids, texts = [ids[i] for i in order], [texts[i] for i in order]
    numbers: dict[bytes | int, int] = {}
    codes = []
    for i, words in enumerate(texts):
        codes += [numbers.setdefault(word, len(numbers)) for word in words]
        codes.append(numbers.setdefault(i, len(numbers)))
    lengths = np.array([len(words) for words in texts])
    runs = find_runs(np.array(codes, np.int64), lengths)
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
    first = np.cumsum(lengths + 1) - lengths - 1
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    for i in np.unique(owner).tolist():
        gone = repeated[first[i]:first[i] + lengths[i]].tolist()
        texts[i] = [word for word, drop in zip(texts[i], gone) if not drop]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()),
        pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))),
        pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())], schema=_RESULT)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document, and its words without the repeats.

    Returns doc_id, runs (start, length, period; words numbered from 0; by start, then period) and text, the
    words joined by single blanks, less those that any run holds after its first period. A run has at least
    `SHORTEST` words and two periods. Words are compared exactly. Null and empty texts have no runs and an empty
    text; rows that share an id are each searched on their own."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*[one_by_one(c) for c in (batch.column("doc_id"), batch.column("text").cast(pa.binary()))]):
                words = (text or b"").split()
                if texts and size + len(words) > CHUNK_WORDS:
                    yield _searched(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
        if texts:
            yield _searched(ids, texts)

    return documents(docs, "doc_id", "text").mapInArrow(
        search, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
