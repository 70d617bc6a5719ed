"""Runs of words that repeat with a period, such as a sentence pasted again and again.

Runs are found through an enhanced suffix array: suffixes in order, their ranks,
and the common prefixes of neighbours. Where two suffixes part after as many
words as they lie apart, a square (a stretch followed by itself) ends its run.
The suffixes to test are those on the smaller side of each parting, which keeps
their number near-linear. Such squares are moved to the left word by word as
long as they stay squares, which gives their runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least this many words long, and at least this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Words that are searched together, about. A longer text is searched alone.
BATCH_WORDS = 1 << 18
#: Suffixes that are tested together, about.
STEP = 1 << 20


class Runs(NamedTuple):
    """Runs by start, then period: first word, words and period of each."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, their ranks, words shared with the suffix before) of numbered words.

    Suffixes are ordered by their first 1, 2, 4, ... words; only those that are
    still equal to another one are ordered further. The last word must be unique.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.flatnonzero(np.diff(words[order], prepend=-1))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(heads, np.diff(heads, append=n))
    levels, reach = [rank.copy()], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            break
        keys = rank[open_] * (n + 1) + rank[open_ + reach]
        by_key = np.argsort(keys)
        keys, open_ = keys[by_key], open_[by_key]
        group = keys // (n + 1)
        place = np.arange(len(keys))
        first = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
        part = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, place, 0))
        rank[open_] = group + part - first
        levels.append(rank.copy())
        reach *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 2, -1, -1):
        same = (levels[level][a] == levels[level][b]).astype(np.int64) << level
        shared[1:] += same
        a += same
        b += same
    return order, rank, shared


def partings(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, low, high): the suffixes from ``low`` up to ``at`` part from those up to ``high`` after ``shared[at]`` words.

    Every two suffixes with a common first word are parted exactly once.
    """
    values = shared.tolist()
    low, high = [0] * len(values), [len(values)] * len(values)
    held: list[int] = []  # partings that are still open, with fewer shared words first
    for at, value in enumerate(values):
        while held and values[held[-1]] > value:
            high[held.pop()] = at
        if held:
            low[at] = held[-1]
        held.append(at)
    at = np.flatnonzero(shared)
    return at, np.array(low)[at], np.array(high)[at]


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose next word breaks the period."""
    order, rank, shared = suffix_array(words)
    at, low, high = partings(shared)
    period = shared[at]
    left = at - low <= high - at
    begin, end = np.where(left, low, at), np.where(left, at, high)
    other_low, other_high = np.where(left, at, low), np.where(left, high, at)
    total = np.concatenate(([0], np.cumsum(end - begin)))
    starts, periods = [], []
    first = 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(total, total[first] + STEP)))
        last = min(last, len(at))
        sizes = end[first:last] - begin[first:last]
        node = np.repeat(np.arange(first, last), sizes)
        suffix = order[np.arange(len(node)) - np.repeat(total[first:last] - total[first], sizes) + begin[node]]
        apart = period[node]
        for step, moved in ((apart, 0), (-apart, 1)):
            other = suffix + step
            inside = (other >= 0) & (other < len(words))
            place = rank[np.where(inside, other, 0)]
            square = inside & (place >= other_low[node]) & (place < other_high[node])
            starts.append(suffix[square] - moved * apart[square])
            periods.append(apart[square])
        first = last
    return np.concatenate(starts or [at]), np.concatenate(periods or [at])


def _equal_before(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """How many words before ``start`` equal the word a period later."""
    found = np.zeros(len(start), np.int64)
    going, width = np.arange(len(start)), 4
    while len(going):
        back = np.arange(1, width + 1)
        for part in np.array_split(going, max(1, len(going) * width // STEP)):
            at = (start[part] - found[part])[:, None] - back
            same = (at >= 0) & (words[np.maximum(at, 0)] == words[np.maximum(at + period[part][:, None], 0)])
            found[part] += np.where(same.all(axis=1), width, same.argmin(axis=1))
        # Whoever has matched every word so far goes on, twice as far.
        done = start[going] - found[going]
        more = (done > 0) & (words[np.maximum(done - 1, 0)] == words[np.maximum(done - 1, 0) + period[going]])
        going, width = going[more], min(width * 2, STEP)
    return found


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Runs:
    """All runs of numbered words. The last word must be unique.

    ``min_periods`` is 2 at least. Of runs that end together, one whose period is
    a multiple of another's is the same run seen with a longer step.
    """
    start, period = branching_squares(words)
    # Most squares are no run of the wanted length: the words before them tell.
    need = np.maximum(min_words, min_periods * period) - 2 * period
    for back in (1, 2, 3):
        at = start - back
        fits = (need < back) | ((at >= 0) & (words[np.maximum(at, 0)] == words[np.maximum(at, 0) + period]))
        start, period, need = start[fits], period[fits], need[fits]
    by_end = np.lexsort((period, start + 2 * period))
    start, period, need = start[by_end], period[by_end], need[by_end]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(start):
        # The shortest period of each end is a run; longer ones that it explains go.
        end = start + 2 * period
        head = np.diff(end, prepend=-1) != 0
        group = np.cumsum(head) - 1
        more = _equal_before(words, start[head], period[head])
        begin = start[head] - more
        enough = more >= need[head]
        found.append((begin[enough], (end[head] - begin)[enough], period[head][enough]))
        rest = ~head & ((period % period[head][group] != 0) | (begin[group] > start))
        start, period, need = start[rest], period[rest], need[rest]
    begin, length, period = (np.concatenate(x) for x in zip(*found)) if found else (start, start, start)
    order = np.lexsort((period, begin))
    return Runs(begin[order], length[order], period[order])


def runs_of_texts(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Runs]:
    """The runs of several texts, given as lists of words, found in one search.

    Equal words of different texts get different numbers, and a word of its own
    ends every text, so no run reaches from one text into another.
    """
    numbers, count = [], 0
    for words in texts:
        seen: dict[bytes, int] = {}
        number = seen.setdefault
        numbers.append(np.fromiter((number(w, len(seen)) for w in words), np.int64, len(words)) + count)
        count += len(seen) + 1
        numbers.append(np.array([count - 1]))
    runs = find_runs(np.concatenate(numbers), min_words, min_periods)
    begins = np.concatenate(([0], np.cumsum([len(words) + 1 for words in texts])))
    cuts = np.searchsorted(runs.start, begins)
    return [Runs(runs.start[a:b] - begin, runs.length[a:b], runs.period[a:b]) for a, b, begin in zip(cuts, cuts[1:], begins)]


def without_repeats(words: list[bytes], runs: Runs) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if not len(runs.start):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.add.at(edges, runs.start + runs.length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])


def _batches(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if held and size + len(words) > BATCH_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(key, runs, collapsed) of every text: its runs by start, then period, and the text without their repeats.

    Words are what ASCII white space separates, numbered from 0. A null text
    counts as empty, and empty texts have no runs.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, flat, collapsed = [0], [], []
            for texts in _batches(batch.column(1).to_pylist()):
                for words, runs in zip(texts, runs_of_texts(texts, min_words, min_periods)):
                    sizes.append(sizes[-1] + len(runs.start))
                    flat.append(runs)
                    collapsed.append(without_repeats(words, runs))
            columns = [np.concatenate(c) for c in zip(*flat)] if flat else [np.zeros(0, np.int64)] * 3
            structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), structs), pa.array(collapsed, pa.string())],
                [key, "runs", "collapsed"])

    chosen = docs.select(docs[key].alias(key), docs[text].cast("binary").alias("body"))
    return chosen.mapInArrow(apply, f"`{key}` {docs.schema[key].dataType.simpleString()}, "
                                    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
