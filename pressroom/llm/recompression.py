"""Remove passages that an earlier text has too, found by recompression.

Recompression shortens word sequences in rounds. A round first names each run of
one repeated symbol, then names pairs of neighbours: a hash deals all symbols to a
left and a right side, and a left symbol joins a right one that follows it. Names
are hashes of what they stand for, so they are global: equal passages get equal
symbols in every text, but for some at their borders.

A window is ``width`` words in a row. A word is removed if a window that covers it
is also in a text with a smaller key. Windows are judged on the input.

1. High symbols, of some twenty words, are named together with the words before
   them that complete their windows. Where Spark finds such a name in a smaller
   text, all windows that end in the symbol are verified to repeat at once. Long
   repeats cost a few rows each in this way, however many texts share them.
2. The windows left over stand at the borders of repeats. A window's mark is the
   symbol of five words in it whose name is the least; equal windows have equal
   marks wherever they stand. Spark counts the marks: a window can only repeat if
   several texts have its mark.
3. Those windows are named one by one and joined across texts. The text with the
   smallest key still has all its windows in this step, so no repeat is missed.

Names are aggregated before each shuffle and joined back, so a passage that a
third of all texts share is never gathered in one task. Names have 64 bits.

Null texts, and texts of fewer than ``width`` words, lose nothing. Rows that
repeat a key are judged as one text, and each gets its own result. Rows with a
null key are kept whole. Other columns take no part.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.words import U64, Words, join_words, mix, per_piece, split_words
from pressroom.session import ship_package

#: Rounds that make the high symbols. Each shortens a text by about a quarter.
ROUNDS = 10
#: Words of a mark.
MARK = 5
GOLDEN = U64(0x9E3779B97F4A7C15)


def recompress(names: np.ndarray, starts: np.ndarray, texts: np.ndarray, salt: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round over symbols given by name, first word and text."""
    n = len(names)
    same = np.zeros(n + 1, bool)  # a symbol continues the run of the one before it
    same[1:n] = (names[1:] == names[:-1]) & (texts[1:] == texts[:-1])
    if same.any():
        head = np.flatnonzero(~same[:n])
        times = np.diff(np.append(head, n)) - 1
        names, starts, texts = names[head], starts[head], texts[head]
        long = np.flatnonzero(times)
        names[long] = mix(names[long] + times[long].astype(U64) * GOLDEN)
        n = len(names)
    left = ((names * (GOLDEN + U64(2 * salt))) >> U64(63)).astype(bool)
    joins = np.zeros(n + 1, bool)  # a symbol is the right one of a pair
    joins[1:n] = left[:-1] & ~left[1:] & (texts[1:] == texts[:-1])
    head = np.flatnonzero(~joins[:n])
    made = names[head]
    two = np.flatnonzero(joins[head + 1])
    made[two] = mix(made[two] * U64(3) + names[head[two] + 1])
    return made, starts[head], texts[head]


def grams(names: np.ndarray, width: int) -> np.ndarray:
    """A name for the ``width`` words from each place that has as many."""
    made, size = names, 1
    while size < width:  # two shorter ones, which may overlap, name a longer one
        step = min(size, width - size)
        if len(made) <= step:
            return made[:0]
        made = mix(made[:-step] * U64(3) + made[step:])
        size += step
    return made


class HighSymbols:
    """The high symbols of some texts: name with the words before, borders and text."""

    def __init__(self, words: Words, chosen: np.ndarray, width: int):
        texts = words.texts()
        places = np.flatnonzero(chosen[texts])
        symbols = words.names[places], places, texts[places]
        with np.errstate(over="ignore"):
            for k in range(1, ROUNDS + 1):
                symbols = recompress(*symbols, k)
            names, self.starts, self.texts = symbols
            begin, end = words.first[self.texts], words.first[self.texts + 1]
            self.ends = np.minimum(np.append(self.starts[1:], len(words.names)), end)
            self.reach = np.maximum(self.starts - width + 1, begin)
            lead = self.starts - self.reach
            for k in range(1, width):
                there = np.flatnonzero(lead >= k)
                names[there] = mix(names[there] * U64(5) + words.names[self.starts[there] - k])
        self.names = names
        self.full = self.ends - begin >= width  # a window ends in it


def _fill(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _rows(batch: pa.RecordBatch, texts: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """Rows of key and value, each pair once."""
    with np.errstate(over="ignore"):
        once = np.unique(values + texts.astype(U64) * GOLDEN, return_index=True)[1]
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(texts[once])), pa.array(values[once].view(np.int64))], ["key", name])


def _has(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Which rows have a list in ``column``."""
    return np.asarray(batch.column(column).is_valid())


def _known(batch: pa.RecordBatch, column: str, texts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in their text's own list in ``column``."""
    lists = batch.column(column)
    have = lists.flatten().to_numpy(zero_copy_only=False).view(U64)
    owners = np.asarray(lists.value_parent_indices()).astype(U64)
    with np.errstate(over="ignore"):
        return np.isin(values + texts.astype(U64) * GOLDEN, have + owners * GOLDEN)


def _open_windows(batch: pa.RecordBatch, words: Words, width: int) -> np.ndarray:
    """The first words of the windows that known high symbols leave over."""
    high = HighSymbols(words, _has(batch, "highs"), width)
    known = _known(batch, "highs", high.texts, high.names)
    settled = _fill(len(words.names), high.starts[known], high.ends[known])
    counts = np.maximum(np.diff(words.first) - width + 1, 0)
    at = np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return at[~settled[at + width - 1]]


def _marks(words: Words, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of all symbols of MARK words, and the place of the mark of each window."""
    with np.errstate(over="ignore"):
        names = grams(words.names, MARK)
    least, where = names[at], np.zeros(len(at), np.int64)
    for k in range(1, width - MARK + 1):
        value = names[at + k]
        less = value < least
        least = np.where(less, value, least)
        where[less] = k
    return names, at + where


def _later(found: DataFrame, name: str) -> DataFrame:
    """For each key, the names that a smaller key has too."""
    firsts = (found.groupBy(name).agg(F.min("key").alias("a"), F.max("key").alias("b"))
                   .filter("a < b").select(name, "a"))
    return found.join(firsts, name).filter("key > a").groupBy("key").agg(F.collect_set(name).alias(name + "s"))


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """One row per text: ``key``, n_words, n_removed, the ``kept`` words joined by spaces, and their SHA-256."""
    if width < MARK:
        raise ValueError(f"width must be {MARK} or more")
    ship_package()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def highs(batch: pa.RecordBatch) -> pa.RecordBatch:
        high = HighSymbols(split_words(batch.column("text")), np.ones(batch.num_rows, bool), width)
        return _rows(batch, high.texts[high.full], high.names[high.full], "high")

    def marks(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        names, places = _marks(words, _open_windows(batch, words, width), width)
        places = places[np.append(True, places[1:] != places[:-1])[:len(places)]]
        return _rows(batch, words.texts()[places], names[places], "mark")

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(batch.column("marks").is_valid())
        words = split_words(batch.column("text"))
        at, texts = _open_windows(batch, words, width), words.texts()
        names, places = _marks(words, at, width)
        once = np.unique(places)
        shared = np.zeros(len(words.names) + 1, bool)
        shared[once[_known(batch, "marks", texts[once], names[once])]] = True
        at = at[shared[places]]
        with np.errstate(over="ignore"):
            return _rows(batch, texts[at], grams(words.names, width)[at], "window")

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        n, texts = len(words.names), words.texts()
        high = HighSymbols(words, _has(batch, "highs"), width)
        known = high.full & _known(batch, "highs", high.texts, high.names)
        gone = _fill(n, high.reach[known], high.ends[known])
        at = np.flatnonzero(_has(batch, "windows")[texts])
        at = at[at + width <= words.first[texts[at] + 1]]
        if len(at):
            with np.errstate(over="ignore"):
                at = at[_known(batch, "windows", texts[at], grams(words.names, width)[at])]
            gone |= _fill(n, at, at + width)
        removed = np.append(0, np.cumsum(gone))[words.first]
        joined, place = join_words(words, ~gone)
        first = words.first - removed
        starts, ends = place[words.starts[~gone]], place[words.ends[~gone]]
        kept = [joined[starts[a]:ends[b - 1]] if b > a else b"" for a, b in zip(first, first[1:], strict=False)]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(removed), pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
            ["key", "n_words", "n_removed", "kept", "kept_sha256"])

    judged = docs.join(_later(per_piece(docs, highs, f"key {kind}, high long"), "high"), "key", "left")
    marked = per_piece(judged, marks, f"key {kind}, mark long")
    shared = marked.groupBy("mark").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b")
    owned = marked.join(shared.select("mark"), "mark").groupBy("key").agg(F.collect_set("mark").alias("marks"))
    # a left join, as an inner one would filter the texts first and so shuffle them once more
    named = per_piece(judged.join(owned, "key", "left"), windows, f"key {kind}, window long")
    judged = judged.join(_later(named, "window"), "key", "left")
    return per_piece(judged, rows, f"key {kind}, n_words long, n_removed long, kept string, kept_sha256 string"
                     ).withColumnRenamed("key", key)
