"""Find runs in which a text repeats the same words over and over, and shorten them.

A run is a stretch of words with a smallest period q, so that words q apart are equal,
which holds three periods and ``LEAST`` words at least and cannot be extended. Runs are
found by internal pattern matching:

* Every stretch of 1, 2, 4, ... words gets a name, equal for equal stretches. The last names
  give the suffix array, in which the places of a stretch stand together.
* A run with a period of at least b and below 2b words holds a block of b words that starts
  at a multiple of b, and the same block again one period later. Each block therefore asks for
  its next places in the window where that copy must start. A wavelet tree over the suffix array
  answers: it finds the smallest places of an interval that are not below a bound.
* The window is so short that all places of a block in it form a progression. One or two places
  are candidate periods themselves. Three or more mean that the block repeats within itself;
  then its run and the copy's run break off one period apart, which gives the candidates.
* The names also tell how far two places agree in both directions. This extends each candidate
  to its whole run, and of all periods of one stretch the smallest counts.

Texts are independent, so Spark only deals them out, and a task handles a bounded piece of them
at once, or a single longer text. A text in which no ``LEAST`` * 2 / 3 words occur twice has no
run and is not searched.

Null texts have no words. Repeated rows each get a result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import named
from pressroom.llm.words import U64, join_words, mix, per_piece, split_words
from pressroom.session import ship_package

#: Words in the shortest run.
LEAST = 24
#: Words in the shortest blocks. Periods up to that are found by these blocks too.
BLOCK = 8
#: Text bytes searched at once.
PIECE = 1 << 21


class Names:
    """Names of all stretches of 1, 2, 4, ... words, and the suffix array that they lead to."""

    def __init__(self, words: np.ndarray):
        """``words``: numbers of 0 and up; a number that occurs once must follow each text."""
        self.levels = [np.append(words, -1)]
        n = len(words)
        while True:
            last, width = self.levels[-1], 1 << len(self.levels) - 1
            after = np.full(n, -1, np.int64)
            after[:max(n - width, 0)] = last[width:n]
            both = (last[:n] + 1) * np.int64(n + 2) + after + 1
            order = np.argsort(both, kind="stable")
            fresh = np.append(True, np.diff(both[order]) != 0)[:n]
            made = np.full(n + 1, -1, np.int64)
            made[order] = np.cumsum(fresh) - 1
            self.levels.append(made)
            if fresh.all():
                self.suffixes = order
                return

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from places ``a`` on equal those from ``b`` on; the places differ."""
        n, far = len(self.suffixes), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 2, -1, -1):  # no two stretches of the last level are equal
            names = self.levels[level]
            same = names[np.minimum(a + far, n)] == names[np.minimum(b + far, n)]
            far += (same & (np.maximum(a, b) + far < n)) << level
        return far

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before places ``a`` equal those before ``b``."""
        far = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            names, step = self.levels[level], (1 << level) + far
            fits = np.minimum(a, b) >= step
            far += (fits & (names[np.where(fits, a - step, 0)] == names[np.where(fits, b - step, 0)])) << level
        return far


class WaveletTree:
    """Order statistics of any interval of a list of different numbers from 0 to n - 1."""

    def __init__(self, values: np.ndarray):
        self.zeros = []  # per bit, from the highest: how many values before each place lack it
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            lacks = (values >> bit & 1) == 0
            self.zeros.append(np.append(0, np.cumsum(lacks)))
            values = np.concatenate([values[lacks], values[~lacks]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each interval are below ``bound``."""
        found = np.where(bound >> len(self.zeros) > 0, high - low, 0)
        low, high = low.copy(), np.where(found > 0, low, high)
        for bit, zeros in zip(range(len(self.zeros) - 1, -1, -1), self.zeros, strict=True):
            a, b, up = zeros[low], zeros[high], (bound >> bit & 1) == 1
            found += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of each interval that has ``n`` smaller ones; a large number if there is none."""
        good = n < high - low
        low, high, n = np.where(good, low, 0), np.where(good, high, 1), np.where(good, n, 0)
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            up = n >= b - a
            n = np.where(up, n - (b - a), n)
            value = value * 2 + up
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return np.where(good, value, np.iinfo(np.int64).max // 2)


class Runs(NamedTuple):
    """Runs by start, then period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: np.ndarray, least: int = LEAST) -> Runs:
    """All runs of a list of numbered words, where a number that occurs once follows each text."""
    names, n = Names(words), len(words)
    tree = WaveletTree(names.suffixes)
    seeds, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level in range(BLOCK.bit_length() - 1, len(names.levels) - 1):
        size, own = 1 << level, names.levels[level]
        standing = own[names.suffixes]
        blocks = np.arange(0, n - size + 1, size)
        low, high = (np.searchsorted(standing, own[blocks], side) for side in ("left", "right"))
        often = high - low > 1
        blocks, low, high = blocks[often], low[often], high[often]
        if size == BLOCK:  # the next place of a block at most its own length away is a period of it
            near = tree.nth(low, high, tree.below(low, high, blocks + 1))
            short = near - blocks <= size
            seeds.append(blocks[short])
            periods.append((near - blocks)[short])
        before = tree.below(low, high, blocks + size)
        one, two, three = (tree.nth(low, high, before + i) for i in range(3))
        end = blocks + 2 * size
        for place in (one, two):
            found = (place < end) & (three >= end)
            seeds.append(blocks[found])
            periods.append((place - blocks)[found])
        many = three < end
        at, copy, step = blocks[many], one[many], (two - one)[many]
        seeds += [at, at]
        periods += [copy + names.ahead(copy, copy + step) - at - names.ahead(at, at + step),
                    copy - names.behind(copy, copy + step) - at + names.behind(at, at + step)]
    seed, period = np.concatenate(seeds), np.concatenate(periods)
    good = (period > 0) & (seed + period < n)
    seed, period = seed[good], period[good]
    start = seed - names.behind(seed, seed + period)
    length = seed + period + names.ahead(seed, seed + period) - start
    order = np.lexsort((period, length, start))
    order = order[(length >= np.maximum(least, 3 * period))[order]]
    start, length, period = start[order], length[order], period[order]
    # a multiple of a period has the same stretch; the smallest stands first
    first = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _repeats(names: np.ndarray, texts: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` words, a power of two, occur twice."""
    with np.errstate(over="ignore"):
        names, size = mix(names + texts.astype(U64) * U64(0x9E3779B97F4A7C15)), 1
        while size < width:
            names, size = mix(names[:-size] * U64(3) + names[size:]), size * 2
    order = np.argsort(names)
    return np.unique(texts[order[1:][np.diff(names[order]) == 0]])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, its ``runs`` by start and period, and ``collapsed``, the text without what they repeat.

    Runs count words from 0. A word goes if any run has it after that run's first period; those
    that stay are joined by single spaces.
    """
    ship_package()
    docs = docs.select(named(key).alias("key"), named(text).cast("string").alias("text"))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        texts, total = words.texts(), len(words.names)
        stay, first = np.ones(total, bool), np.zeros(len(batch.column("text")) + 1, np.int64)
        runs = Runs(*np.zeros((3, 0), np.int64))
        chosen = _repeats(words.names, texts, 16) if total > 16 else texts[:0]
        if len(chosen):
            own = np.flatnonzero(np.isin(texts, chosen))
            ends = np.flatnonzero(np.diff(texts[own], append=-1) != 0) + 1
            numbers = np.unique(words.names[own], return_inverse=True)[1]
            # a number of its own after each text
            joined = np.insert(numbers, ends, len(own) + np.arange(len(ends)))
            place = np.insert(own, ends, -1)
            found = find_runs(joined)
            start = place[found.start]
            runs = Runs(start - words.first[texts[start]], found.length, found.period)
            first[1:] = np.cumsum(np.bincount(texts[start], minlength=len(first) - 1))
            change = np.zeros(total + 1, np.int64)
            np.add.at(change, start + found.period, 1)
            np.add.at(change, start + found.length, -1)
            stay = np.cumsum(change[:-1]) == 0
        data, at = join_words(words, stay)
        kept = np.append(0, np.cumsum(stay))[words.first]  # words that stay before each text
        starts, ends = at[words.starts[stay]], at[words.ends[stay]]
        full = kept[1:] > kept[:-1]
        cuts = [data[starts[a]:ends[b - 1]].decode() if some else ""
                for a, b, some in zip(kept[:-1], kept[1:], full, strict=True)]
        spans = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans), pa.array(cuts, pa.string())],
            ["key", "runs", "collapsed"])

    kind = docs.schema["key"].dataType.simpleString()
    made = per_piece(docs, rows, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string", PIECE)
    return made.select(F.col("key").alias(key), "runs", "collapsed")


def summarize_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: how many runs it has, the one with the most periods, and digests of all runs and of what is left.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"])))
    each = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in Runs._fields)), F.lit("\n")))
    return found.select(
        F.col(key), F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(each, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    ).select(key, "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
             F.expr("1000 * most.length div -most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
