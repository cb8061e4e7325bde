"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it. Two fingerprints link when they differ in ``radius`` bits at most, and
linked texts form groups.

Equal fingerprints are one node, however many texts share them. Fingerprints are
cut into ``radius + 2`` blocks of bits: two that link agree in two blocks at
least, so every pair of blocks names shards of fingerprints among which all links
are found. Each shard's fingerprints form a BK-tree, whose children are keyed by
their distance to the parent; a search follows only keys within the radius of the
distance just measured. A shard holds ``SHARD`` fingerprints at most: larger ones
are split into several trees, and their fingerprints visit each of these.

Null texts and texts without words have the fingerprint zero, which links like
any other. Repeated rows each get their own result. Columns other than the key
and the text take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.components import components
from pressroom.llm.rows import pack, unpack
from pressroom.llm.words import U64, join_words, per_piece, split_words
from pressroom.session import cut_lineage, ship_package

#: Fingerprints in one BK-tree at most, but for chance.
SHARD = 4096
#: The lowest bit of each byte.
LOW = U64(0x0101010101010101)


def bit_majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each group ``first[i]:first[i+1]`` of hashes, the bits set in over half of them."""
    sizes = np.diff(first)
    made = np.zeros(len(sizes), U64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return made
    # eight counters of a byte each are summed at once, over 255 hashes at most
    parts = -(-sizes[full] // 255)
    part_first = np.cumsum(parts) - parts
    starts = np.repeat(first[full], parts) + 255 * (np.arange(parts.sum()) - np.repeat(part_first, parts))
    for shift in range(8):
        sums = np.add.reduceat((hashes >> U64(shift)) & LOW, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), part_first, axis=0)
        most = 2 * counts > sizes[full][:, None]
        for byte in range(8):
            made[full] |= most[:, byte].astype(U64) << U64(8 * byte + shift)
    return made


def shingle_hashes(texts: pa.Array, width: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of ``width`` lower-cased words, and where each text's begin."""
    words = split_words(texts, lower=True)
    joined, place = join_words(words)
    counts = np.diff(words.first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(shingles))
    begin = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    end = begin + np.repeat(np.minimum(counts, width), shingles) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(place[words.starts[begin]].tolist(), place[words.ends[end]].tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], seed) for a, b in spans), U64, int(first[-1])), first


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and the fingerprint of each text, as a signed 64-bit number."""
    ship_package()

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = bit_majorities(*shingle_hashes(batch.column("text"), shingle))
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(made.view(np.int64))], ["key", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return per_piece(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), rows,
                     f"key {kind}, bits long").select(F.col("key").alias(key), "bits")


class Tree:
    """A BK-tree of fingerprints with the groups that links have formed so far."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: list | None = None
        self.group: dict[int, int] = {}

    def add(self, bits: int) -> None:
        self.group.setdefault(bits, bits)
        if self.root is None:
            self.root = [bits, {}]
            return
        node = self.root
        while True:
            apart = (node[0] ^ bits).bit_count()
            if not apart:
                return
            if apart not in node[1]:
                node[1][apart] = [bits, {}]
                return
            node = node[1][apart]

    def near(self, bits: int) -> Iterator[int]:
        """Members within the radius."""
        waiting = [self.root] if self.root else []
        while waiting:
            value, children = waiting.pop()
            apart = (value ^ bits).bit_count()
            if apart <= self.radius:
                yield value
            for d in range(apart - self.radius, apart + self.radius + 1):
                if d in children:
                    waiting.append(children[d])

    def top(self, bits: int) -> int:
        while self.group[bits] != bits:
            self.group[bits] = bits = self.group[self.group[bits]]
        return bits

    def link(self, bits: int) -> Iterator[tuple[int, int]]:
        """Links that join ``bits`` to groups it was not in yet; all others follow from these."""
        self.group.setdefault(bits, bits)
        for other in self.near(bits):
            a, b = self.top(bits), self.top(other)
            if a != b:
                self.group[a] = b
                yield bits, other


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` among distinct fingerprints ``bits`` that connect all within ``radius`` bits."""
    ship_package()
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    both = [m | n for m, n in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    keyed = prints.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed)))
                          .alias("part", "agreed"))
    sizes = keyed.groupBy("part", "agreed").agg(F.count("*").alias("n")).filter("n > 1")
    trees = F.ceil(F.col("n") / SHARD).cast("int")
    own = F.pmod(F.xxhash64("bits"), trees).cast("int")
    visits = (keyed.join(sizes, ["part", "agreed"]).withColumn("own", own)
                   .select("part", "agreed", "bits", "own", F.explode(F.sequence("own", trees - 1)).alias("tree"))
                   .select("part", "agreed", "tree", (F.col("own") != F.col("tree")).alias("guest"), "bits"))
    order = ["part", "agreed", "tree", "guest"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree = None, Tree(radius)
        for batch in batches:
            links = []
            for part, agreed, number, guest, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (part, agreed, number):
                    at, tree = (part, agreed, number), Tree(radius)
                bits &= (1 << 64) - 1
                links += tree.link(bits)
                if not guest:
                    tree.add(bits)
            ends = np.array(links, U64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    return (visits.repartition("part", "agreed", "tree").sortWithinPartitions(*order)
                  .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per text: ``key``, its fingerprint ``bits`` and ``component_id``.

    ``component_id`` is the smallest key among the texts that links lead to, the
    text itself included. A null key is never the smallest unless all are null.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle))
    roots = components(near_links(prints.select("bits").distinct(), radius))
    least = prints.groupBy("bits").agg(F.min(key).alias("least"))
    joined = least.join(roots, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    firsts = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(firsts, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(key, "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         radius: int = 2) -> DataFrame:
    """Keep one row of each group, one with the smallest key, with all its columns.

    Rows are told apart by key and text, so other texts with the key of a dropped row stay. Of rows
    that repeat both, one is kept.
    """
    own = F.xxhash64(F.col("row")[key], F.col("row")[text])
    packed = pack(docs).withColumn("own", own)
    rows = packed.select(F.struct(F.col("row")[key].isNull(), F.col("row")[key], "own").alias("id"),
                         F.col("row")[text].alias("text"))
    found = cut_lineage(near_duplicates(rows, "id", "text", shingle, radius).select(
        F.col("id.own").alias("own"), (F.col("id") == F.col("component_id")).alias("first")))
    # most rows are the only ones of their text and need no mark
    marks = found.groupBy("own", "first").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR NOT first")
    judged = packed.join(marks.select("own", "first"), "own", "left")
    repeated = judged.filter("first").dropDuplicates(["own"])
    return unpack(judged.filter("first IS NULL").select("row").union(repeated.select("row")), docs.columns)
