"""Find benchmark passages in training texts with a suffix automaton.

All benchmark items are read into one generalised suffix automaton over their
normalised words. Training words are streamed through it: the automaton tells at
each word how long a match with any item ends there. A window is a run of
``width`` words of an item, or a whole item that is shorter. Every occurrence of
a window in a text is a hit, and ``contaminated`` marks texts in which hits cover
a given share of the words.

Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.

The items are split into shards of at most ``SHARD_WORDS`` words, so that what a
task holds has a bound at any benchmark size; each further shard costs another
pass over the texts. Words that do not follow each other in any item cannot be
inside a match longer than one word, so only runs of known neighbours are streamed.

Null texts and texts without words have no hits. Null items, and items without
words, match nothing. Repeated rows each get their own result. Columns of the
texts other than the key and the text take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import pack, unpack
from pressroom.llm.words import U64, alnum, mix, per_piece, split_words
from pressroom.session import ship_package

#: Words of benchmark items that one automaton holds at most (plus one item).
SHARD_WORDS = 200_000


class Automaton:
    """A suffix automaton over the words of many items that knows which windows end where."""

    def __init__(self, items: list[tuple[str, list[int]]], width: int):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.ends: dict[int, dict[int, set[str]]] = {}
        self.shortest = width
        for item, words in items:
            k = min(width, len(words))
            if k:
                self.shortest = min(self.shortest, k)
                self._mark(item, words, k)
        self.above: dict[int, tuple[int, frozenset[str]]] = {0: (0, frozenset())}

    def _copy(self, state: int, size: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.size.append(size)
        self.link[state] = len(self.size) - 1
        return len(self.size) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state != -1 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier item has this prefix already
            if self.size[known] == self.size[last] + 1:
                return known
            copy = self._copy(known, self.size[last] + 1)
            self._redirect(last, word, known, copy)
            return copy
        self.next.append({})
        self.link.append(0)
        self.size.append(self.size[last] + 1)
        new, state = len(self.size) - 1, last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            known = self.next[state][word]
            if self.size[known] != self.size[state] + 1:
                copy = self._copy(known, self.size[state] + 1)
                self._redirect(state, word, known, copy)
                known = copy
            self.link[new] = known
        return new

    def _mark(self, item: str, words: list[int], k: int) -> None:
        """Note ``item`` at the state of each of its windows of ``k`` words."""
        state = length = 0
        for word in words:
            state, length = self.step(state, length, word)
            while self.size[self.link[state]] >= k and state:
                state = self.link[state]
            length = min(length, self.size[state])
            if length >= k:
                self.ends.setdefault(state, {}).setdefault(k, set()).add(item)

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest match that ends with ``word``, after one of ``length`` words at ``state``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.size[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def _all(self, state: int) -> tuple[int, frozenset[str]]:
        """The longest window at ``state`` or above it, and all items with such windows."""
        chain = []
        while state not in self.above:
            chain.append(state)
            state = self.link[state]
        longest, items = self.above[state]
        for state in reversed(chain):
            own = self.ends.get(state)
            if own:
                longest = max(longest, *own)
                items = items.union(*own.values())
            self.above[state] = longest, items
        return longest, items

    def windows(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """The longest window that ends at a match, and the items of all windows that do."""
        if state == 0:
            return 0, frozenset()
        own = self.ends.get(state)
        if not own or min(length, self.size[state]) >= max(own):
            return self._all(state)
        longest, items = self._all(self.link[state])
        for k, those in own.items():
            if k <= length:
                longest, items = max(longest, k), items | those
        return longest, items


def _pairs(names: np.ndarray) -> np.ndarray:
    """A name for each two neighbouring words."""
    with np.errstate(over="ignore"):
        return mix(names[:-1] * U64(3) + names[1:])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    # 16 bits of each value rule most of them out before the search
    seen = np.zeros(1 << 16, bool)
    seen[(known >> U64(48)).astype(np.int64)] = True
    found = seen[(values >> U64(48)).astype(np.int64)]
    at = np.flatnonzero(found)
    found[at] = known[np.minimum(np.searchsorted(known, values[at]), len(known) - 1)] == values[at]
    return found


class Shard:
    """One automaton with the word and neighbour names that may occur in it."""

    def __init__(self, items: list[tuple[str, np.ndarray]], width: int):
        self.automaton = Automaton([(item, names.tolist()) for item, names in items], width)
        self.words = np.unique(np.concatenate([names for _, names in items] or [np.zeros(0, U64)]))
        self.pairs = np.unique(np.concatenate([_pairs(names) for _, names in items] or [np.zeros(0, U64)]))

    def hits(self, names: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Start, end and items of each occurrence of windows, by end; texts begin at ``first``."""
        n = len(names)
        if not n or not len(self.words):
            return
        joined = np.zeros(n + 1, bool)  # whether a word continues the run of the word before it
        joined[1:n] = _among(_pairs(names), self.pairs)
        joined[first] = False
        starts = np.flatnonzero(~joined[:n])
        ends = np.append(starts[1:], n)
        least = self.automaton.shortest
        long = ends - starts >= least
        if least <= 1:
            long &= (ends - starts > 1) | _among(names[starts], self.words)
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            state = length = 0
            for at, word in enumerate(names[a:b].tolist(), a + 1):
                state, length = self.automaton.step(state, length, word)
                if length >= least:
                    longest, items = self.automaton.windows(state, length)
                    if longest:
                        yield at - longest, at, items


def shards(benchmark: DataFrame, item: str, text: str, width: int) -> Iterator[Shard]:
    """Automata over all items, each within the word limit."""
    held, words = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).na.drop().distinct()
    for key, content in rows.toLocalIterator():
        names = split_words(pa.array([content]), alnum, lower=True).names
        if len(names):
            held.append((key, names))
            words += len(names)
        if words >= SHARD_WORDS:
            yield Shard(held, width)
            held, words = [], 0
    yield Shard(held, width)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", width: int = 13,
                            one_in: int = 20) -> DataFrame:
    """One row per text: ``key``, its words, its hit words, the items found and the hit spans.

    Columns: n_words, n_hit, items (sorted strings), spans (start and end word of
    each stretch of hit words) and contaminated (hits, and at least one word in
    ``one_in`` among them).
    """
    ship_package()
    kind = docs.schema[key].dataType.simpleString()
    sent = [docs.sparkSession.sparkContext.broadcast(s) for s in shards(benchmark, item, item_text, width)]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), alnum, lower=True)
        hit = np.zeros(len(words.names) + 1, np.int32)
        items: dict[int, set[str]] = {}
        for shard in sent:
            for a, b, those in shard.value.hits(words.names, words.first):
                hit[a] += 1
                hit[b] -= 1
                items.setdefault(int(np.searchsorted(words.first, a, "right")) - 1, set()).update(those)
        covered = np.zeros(len(hit) + 1, bool)
        covered[1:] = np.cumsum(hit) > 0
        counts = np.append(0, np.cumsum(covered[1:]))[words.first]
        edge = np.zeros(len(covered), bool)
        edge[words.first] = True
        starts = np.flatnonzero(covered[1:] & (~covered[:-1] | edge[:-1]))
        ends = np.flatnonzero(covered[:-1] & (~covered[1:] | edge[:-1]))
        where = np.searchsorted(words.first, starts, "right") - 1
        spans: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
        for i, a, b in zip(where.tolist(), (starts - words.first[where]).tolist(),
                           (ends - words.first[where]).tolist(), strict=True):
            spans[i].append({"start": a, "end": b})
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(counts), pa.int64()),
             pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["key", "n_words", "n_hit", "items", "spans"])

    found = per_piece(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), rows,
                      f"key {kind}, n_words long, n_hit long, items array<string>, "
                      "spans array<struct<start: long, end: long>>")
    share = F.col("n_hit") * one_in >= F.col("n_words")
    return found.withColumnRenamed("key", key).withColumn("contaminated", (F.col("n_hit") > 0) & share)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int) -> DataFrame:
    """Keep the rows whose text ``find_benchmark_passages`` does not mark, with all their columns."""
    rows = pack(docs).withColumn("text", F.col("row")[text])
    found = find_benchmark_passages(rows, benchmark, "row", **options)
    return unpack(found.filter("NOT contaminated"), docs.columns)
