"""Compress vectors to short codes by product quantisation, in whole numbers.

Every component x becomes floor(``SCALE`` * x), and each vector is cut into equal
consecutive parts. Each part position has a codebook of a few entries; a part's code is
the index of its nearest entry. The codebooks start as the parts of the vectors with the
smallest keys and are refined in rounds: assign every part, then move each entry to the
mean of its parts, rounded down. As all sums are whole numbers, the result does not depend
on how Spark deals the rows.

Each task sorts the distinct parts of its vectors, which lays them out as the leaves of a
lexicographic trie in depth-first order. Parts with a common beginning share the distances
summed up to where they branch. The leaves are taken in blocks, and a stack keeps the sums
along the path to the last one. Only the sums and counts of each entry leave a task.

Vectors that are null or hold null or non-finite components are dropped. Shorter vectors
count as filled up with zeros. Rows that repeat a key each get a result, and null keys come
last. With fewer vectors than entries, the codebooks have fewer entries. Components must lie
within ``LIMIT``, or the sums could overflow; a larger one raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import named
from pressroom.session import cut_lineage, ship_package

#: Steps that a component of 1 is divided into.
SCALE = 4096
#: Largest size of a component.
LIMIT = 1 << 15
#: Leaves of a trie handled at once.
BLOCK = 4096


class Trie(NamedTuple):
    """Distinct parts in lexicographic order, and the first place in which each differs from the one before."""

    leaves: np.ndarray
    branch: np.ndarray

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each leaf, the lower index at ties, and its squared distance."""
        size = self.leaves.shape[1]
        if not size:
            return np.zeros(len(self.leaves), int), np.zeros(len(self.leaves), int)
        path = np.zeros((size + 1, len(entries)), np.int64)  # sums along the path to the last leaf
        found, far = [], []
        for start in range(0, len(self.leaves), BLOCK):
            leaves, branch = self.leaves[start:start + BLOCK], self.branch[start:start + BLOCK]
            sums, node = path[:1], np.zeros(len(leaves), np.int64)
            for place in range(size):
                fresh = branch <= place  # the others are below a node that is there already
                own = np.flatnonzero(fresh)
                made = sums[node[own]] + (leaves[own, place, None] - entries[:, place]) ** 2
                node = np.cumsum(fresh)
                sums = np.concatenate([path[place + 1:place + 2], made])
                path[place + 1] = sums[-1]
            best = sums.argmin(axis=1)
            found.append(best[node])
            far.append(sums[np.arange(len(sums)), best][node])
        return np.concatenate(found), np.concatenate(far)


def build_trie(parts: np.ndarray) -> tuple[Trie, np.ndarray, np.ndarray]:
    """The trie of the rows of ``parts``, the leaf of each row and the rows of each leaf."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    placed = parts[order]
    differs = np.ones((len(parts), parts.shape[1] + 1), bool)
    differs[1:, :-1] = placed[1:] != placed[:-1]
    branch = differs.argmax(axis=1)
    branch[:1] = 0
    first = branch < parts.shape[1]
    first[:1] = True
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(first) - 1
    return Trie(placed[first], branch[first]), leaf, np.bincount(leaf, minlength=first.sum())


def whole_numbers(vector: Column) -> Column:
    """The components in steps of 1 / ``SCALE``, rounded down; null for vectors that do not count."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    steps = F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) <= LIMIT, F.floor(x.cast("double") * SCALE))
                        .otherwise(F.raise_error(F.lit(f"a vector component is beyond {LIMIT}")).cast("long")))
    return F.when(vector.isNotNull() & ~bad, steps)


def _matrix(steps: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    sizes = np.diff(steps.offsets.to_numpy())
    made = np.zeros((len(steps), width), np.int64)
    made[np.arange(width) < sizes[:, None]] = steps.flatten().to_numpy()
    return made


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6) -> np.ndarray:
    """The codebooks of all part positions: ``parts`` x ``entries`` x components."""
    ship_package()
    rows = cut_lineage(vectors.select(named(key).alias("key"), whole_numbers(named(vector)).alias("steps"))
                              .filter("steps is not null"))
    longest = rows.agg(F.max(F.size("steps"))).first()[0] or 0
    size = -(-longest // parts)
    first = rows.orderBy(F.col("key").asc_nulls_last(), "steps").limit(entries).collect()
    books = np.zeros((parts, len(first), size), np.int64)
    for i, row in enumerate(first):
        filled = np.zeros(parts * size, np.int64)
        filled[:len(row.steps)] = row.steps
        books[:, i] = filled.reshape(parts, size)
    if not first or not size:
        return books

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _matrix(batch.column("steps"), parts * size).reshape(-1, parts, size)
            for part in range(parts):
                trie, _, counts = build_trie(cut[:, part])
                leaves = pa.FixedSizeListArray.from_arrays(pa.array(trie.leaves.ravel()), size).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), part)), leaves, pa.array(trie.branch), pa.array(counts)],
                    ["part", "leaf", "branch", "n"])

    # sorted once for all rounds; a checkpoint keeps the order of its rows
    sorted_parts = cut_lineage(rows.select("steps").mapInArrow(tries, "part long, leaf array<long>, branch long, n long"))
    fields = [f"s{i}" for i in range(size)]

    def sums(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], size + 1), np.int64)
        for batch in batches:
            part, branch, n = (batch.column(c).to_numpy() for c in ("part", "branch", "n"))
            leaves = batch.column("leaf").flatten().to_numpy().reshape(-1, size)
            # a trie may go on in the next batch; its first leaf then counts as a new path
            cuts = np.flatnonzero(np.diff(part) != 0) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                if b > a:
                    own = branch[a:b].copy()
                    own[0] = 0
                    best, _ = Trie(leaves[a:b], own).nearest(books[part[a]])
                    np.add.at(total[part[a]], best, np.column_stack([leaves[a:b] * n[a:b, None], n[a:b]]))
        part, entry = np.nonzero(total[:, :, -1])
        if len(part):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, total[part, entry].T.copy())],
                                             ["part", "entry", *fields, "n"])

    schema = ", ".join(f"{c} long" for c in ["part", "entry", *fields, "n"])
    for _ in range(rounds):
        moved = sorted_parts.mapInArrow(lambda batches, books=books: sums(books, batches), schema)
        # one row for each entry of each codebook, however many vectors there are
        found = moved.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in [*fields, "n"])).collect()
        books = books.copy()
        for row in found:
            books[row.part, row.entry] = [row[c] // row.n for c in fields]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` of every vector that counts, its ``codes`` and the squared ``error`` in steps."""
    ship_package()
    parts, _, size = books.shape
    rows = vectors.select(*(named(c).alias(f"k{i}") for i, c in enumerate(keep)),
                          whole_numbers(named(vector)).alias("steps")).filter("steps is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _matrix(batch.column("steps"), parts * size).reshape(-1, parts, size)
            codes, error = np.zeros((len(cut), parts), np.int32), np.zeros(len(cut), np.int64)
            for part in range(parts):
                trie, leaf, _ = build_trie(cut[:, part])
                best, far = trie.nearest(books[part])
                codes[:, part] = best[leaf]
                error += far[leaf]
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(error)],
                                             [*batch.schema.names[:-1], "codes", "error"])

    kinds = "".join(f"k{i} {rows.schema[f'k{i}'].dataType.simpleString()}, " for i in range(len(keep)))
    return rows.mapInArrow(run, f"{kinds}codes array<int>, error long").toDF(*keep, "codes", "error")


def decode(coded: DataFrame, books: np.ndarray, codes: str = "codes", vector: str = "decoded") -> DataFrame:
    """Add the vector that each row's codes stand for."""
    table = F.lit((books / SCALE).tolist()) if books.size else F.array().cast("array<array<array<double>>>")
    return coded.withColumn(vector, F.flatten(F.transform(named(codes), lambda code, part: table[part][code])))
