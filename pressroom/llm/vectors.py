"""Near-duplicate embedding vectors by NN-descent.

Vectors with the same label link when their cosine reaches a threshold. NN-descent
keeps a list of the nearest neighbours found so far for every vector, and refines all
lists by joining each vector's neighbours with each other: near vectors have near
neighbours. Rounds go on until hardly any list changes. The first lists come from
random hyperplanes, whose signs near vectors mostly share.

A list that is full of links is saturated and may hide more, even all links between two
groups. Saturated vectors are therefore gathered in balls, and balls of different groups
that are near enough to hold a link are compared exactly, which joins the groups. Within a
group, blocks of vectors are then compared with each other, which counts every link.

An audit compares a sample of vectors with all others by brute force. Where too few of
their links lie within the groups found, more hyperplanes enlarge the search; if that does
not help, the job fails.

Equal vectors are one point, however many rows have it. Null labels, and vectors that
are null, zero or hold null or non-finite components, link with nothing. Vectors of
different lengths do not link. Rows that repeat an id each get a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.components import components
from pressroom.session import cut_lineage, ship_package

#: Neighbours in a list.
NEIGHBOURS = 12
#: Sets of hyperplanes for the first lists, and for each enlargement after an audit.
TABLES = 16
#: Vectors compared with each other at once.
BLOCK = 512
#: Vectors that the audit compares with all others.
AUDITED = 200
#: Share of its links that an audited vector must have within its group, on average.
RECALL = 0.999
#: Sets of first lists after which the search gives up.
TURNS = 8
#: Largest angle between a ball's centre and its vectors.
RADIUS = 0.1


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column in double precision, of length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _per_group(rows: DataFrame, work: Callable[[pa.Table], tuple[np.ndarray, ...]], schema: str,
               least: int = 2) -> DataFrame:
    """Apply ``work`` to the rows of each ``bucket`` of at least ``least`` rows, one bucket at a time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            enough = sum(b.num_rows for b in held) >= least
            made = work(pa.Table.from_batches(held).combine_chunks()) if enough else None
            if made is not None and len(made[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names)

        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    if held and held[-1].column("bucket")[0].as_py() != int(keys[a]):
                        yield from done()
                        held = []
                    held.append(batch.slice(a, b - a))
        if held:
            yield from done()

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def _nearest(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """The nearest neighbours of each row of a bucket among the others."""
    once = np.unique(rows["id"].to_numpy(), return_index=True)[1]
    ids, units = rows["id"].to_numpy()[once], _unit(rows["vector"].combine_chunks())[once]
    out = []
    for start in range(0, len(ids), BLOCK):  # a bucket of more is compared in blocks
        own, some = ids[start:start + BLOCK], units[start:start + BLOCK]
        near = some @ some.T
        np.fill_diagonal(near, -2)
        k = min(NEIGHBOURS, len(own) - 1)
        if k > 0:
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            a = np.repeat(np.arange(len(own)), k)
            out.append((own[a], own[best.ravel()], near[a, best.ravel()]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    a, b, near = map(np.concatenate, zip(*out, strict=True))
    keep = near >= 0.5  # farther ones lead to no link
    return a[keep], b[keep], near[keep]


def _best(links: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector, each once."""
    return (links.groupBy("a", "b").agg(F.max("near").alias("near"))
                 .groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("near", "b")), asc=False), 1, NEIGHBOURS)
                                   .alias("list")).select("a", F.explode("list").alias("x"))
                 .select("a", "x.b", "x.near"))


def _split_large(rows: DataFrame) -> DataFrame:
    """``(bucket, id)`` with every bucket of many vectors dealt at random over several, so none fills a task."""
    sizes = rows.groupBy("bucket").count().filter(F.col("count") > 2 * BLOCK)
    part = F.pmod(F.xxhash64("id", "bucket"), F.ceil(F.col("count") / BLOCK))
    return rows.join(sizes, "bucket", "left").select(
        F.when(F.col("count").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", part)).alias("bucket"), "id")


def first_lists(points: DataFrame, size: int, bits: int, tables: range) -> DataFrame:
    """Neighbours among the vectors that lie on the same sides of random hyperplanes."""
    planes = {t: np.random.default_rng(t).standard_normal((size, bits)) for t in tables}

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(batch.column("vector"))
            for t, plane in planes.items():
                code = (units @ plane > 0) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(code),
                                                  pa.array(np.full(len(code), t))], ["id", "label", "code", "t"])

    coded = points.select("id", "label", "vector").mapInArrow(sides, "id long, label string, code long, t long")
    return _meet(points, coded.select(F.xxhash64("label", "code", "t").alias("bucket"), "id"))


def _meet(points: DataFrame, rows: DataFrame) -> DataFrame:
    """The nearest neighbours of vectors among those in the same bucket of ``rows``."""
    placed = _split_large(rows).join(points.select("id", "vector"), "id").select("bucket", "id", "vector")
    return _per_group(placed, _nearest, "a long, b long, near double")


def descend(points: DataFrame, lists: DataFrame) -> DataFrame:
    """One round: the neighbours of each vector, and those it is a neighbour of, meet each other."""
    around = lists.select(F.col("a").alias("bucket"), F.col("b").alias("id")).union(
        lists.select("b", "a")).union(lists.select("a", "a")).distinct()
    return _best(lists.union(_meet(points, around)))


def _audit(points: DataFrame, groups: DataFrame, n: int, threshold: float) -> float:
    """The share of a vector's links whose ends are in one group, on average over some vectors, by brute force."""
    share = min(1.0, AUDITED / max(n, 1))
    asked = points.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = asked.select("id", "label", "vector").limit(4 * AUDITED).collect()
    if not rows:
        return 1.0
    ids, labels = np.array([r.id for r in rows]), np.array([r.label for r in rows])
    units = np.array([r.vector for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(batch.column("vector")) @ units.T >= threshold
            near &= np.array(batch.column("label").to_pylist())[:, None] == labels[None, :]
            i, j = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("id").to_numpy()[i]), pa.array(ids[j])], ["a", "b"])

    links = points.select("id", "label", "vector").mapInArrow(compare, "a long, b long").filter("a != b")
    one, two = groups.toDF("a", "ga"), groups.toDF("b", "gb")
    found = links.join(one, "a", "left").join(two, "b", "left").groupBy("b").agg(
        F.avg(F.when(F.col("ga") == F.col("gb"), 1).otherwise(0)).alias("share")).agg(F.avg("share")).first()
    return 1.0 if found[0] is None else found[0]


def _block_pairs(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` dealt over blocks within each ``by``, with a ``bucket`` for every two blocks and each by itself."""
    sizes = rows.groupBy(by).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, by).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "bucket", F.xxhash64(by, F.least("own", "other"), F.greatest("own", "other")))


def _balls(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The ball of each vector, named by the vector at its centre, and the angle between the two."""
    ids, units = table["id"].to_numpy(), _unit(table["vector"].combine_chunks())
    ball, angle = np.zeros(len(ids), np.int64), np.zeros(len(ids))
    left = np.arange(len(ids))
    while len(left):
        apart = np.arccos(np.clip(units[left] @ units[left[0]], -1, 1))
        apart[0] = 0
        inside = apart <= RADIUS
        ball[left[inside]], angle[left[inside]] = ids[left[0]], apart[inside]
        left = left[~inside]
    return ids, ball, angle


def bridges(points: DataFrame, lists: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between saturated vectors of different groups: one for every two balls that have any."""
    full = (lists.filter(F.col("near") >= threshold).groupBy("a").count().filter(F.col("count") >= NEIGHBOURS)
                 .select(F.col("a").alias("id")))
    held = cut_lineage(full.join(groups, "id").join(points.select("id", "label", "vector"), "id"))
    dealt = _split_large(held.select(F.col("root").alias("bucket"), "id")).join(held.select("id", "vector"), "id")
    balls = cut_lineage(_per_group(dealt, _balls, "id long, ball long, angle double", least=1))
    reach = balls.groupBy("ball").agg(F.max("angle").alias("reach")).withColumnRenamed("ball", "id")

    def meet(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, own, root = (table[name].to_numpy() for name in ("id", "own", "root"))
        units, far = _unit(table["vector"].combine_chunks()), table["reach"].to_numpy()
        apart = np.arccos(np.clip(units @ units.T, -1, 1))
        near = apart <= far[:, None] + far[None, :] + np.arccos(threshold) + 1e-6
        near &= (root[:, None] != root[None, :]) & (ids[:, None] < ids[None, :])
        if own.min() != own.max():  # two blocks meet: pairs within one are found where it meets itself
            near &= own[:, None] != own[None, :]
        one, two = np.nonzero(near)
        return ids[one], ids[two]

    centres = _block_pairs(reach.join(held, "id"), "label").select("bucket", "id", "own", "root", "reach", "vector")
    pairs = _per_group(centres, meet, "one long, two long").withColumn("bucket", F.xxhash64("one", "two"))
    sides = pairs.select("bucket", F.explode(F.array(
        F.struct(F.col("one").alias("ball"), F.lit(False).alias("second")),
        F.struct(F.col("two").alias("ball"), F.lit(True).alias("second")))).alias("side")).select("bucket", "side.*")

    def link(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, second = table["id"].to_numpy(), table["second"].to_numpy(zero_copy_only=False)
        units = _unit(table["vector"].combine_chunks())
        one, two = np.nonzero(units[~second] @ units[second].T >= threshold)
        return ids[~second][one[:1]], ids[second][two[:1]]

    members = sides.join(balls.select("ball", "id"), "ball").join(held.select("id", "vector"), "id")
    return _per_group(members.select("bucket", "id", "second", "vector"), link, "a long, b long")


def _count_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(id, others)``: rows of other points that each grouped point links with."""
    rows = _block_pairs(groups.join(points.select("id", "vector", "copies"), "id"), "root").select(
        "bucket", "id", "own", "vector", "copies")

    def links(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        units, copies = _unit(table["vector"].combine_chunks()), table["copies"].to_numpy()
        near = units @ units.T >= threshold
        np.fill_diagonal(near, False)
        if own.min() != own.max():  # two blocks meet: pairs within one are counted where it meets itself
            near &= own[:, None] != own[None, :]
        return ids, near @ copies

    return _per_group(rows, links, "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = 0.98) -> DataFrame:
    """One row per vector: ``key``, n_links, component_id (the smallest key it reaches) and kept."""
    ship_package()
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    code = F.when(good, F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256))
    rows = cut_lineage(rows.withColumn("code", code))
    points = cut_lineage(rows.filter("code is not null and key is not null").groupBy("label", "code").agg(
        F.min("key").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies")))
    groups = None
    shapes = [r[0] for r in points.select(F.size("vector")).distinct().collect()]
    for size in shapes:
        own = points.filter(F.size("vector") == size)
        n = own.count()
        bits = int(np.clip(np.log2(max(n, 1)) - 6, 2, 24))
        lists, recall = None, 0.0
        for turn in range(TURNS):
            found = _best(first_lists(own, size, bits, range(turn * TABLES, (turn + 1) * TABLES)))
            lists = cut_lineage(_best(lists.union(found)) if lists is not None else found)
            links = lists.count()
            for _ in range(3):
                lists = cut_lineage(descend(own, lists))
                before, links = links, lists.count()
                if links <= 1.001 * before:
                    break
            near = lists.filter(F.col("near") >= threshold).select("a", "b")
            linked = cut_lineage(components(near).toDF("id", "root"))
            more = cut_lineage(bridges(own, lists, linked, threshold))
            if not more.isEmpty():
                linked = cut_lineage(components(near.union(more)).toDF("id", "root"))
            recall = _audit(own, linked, n, threshold)
            if recall >= RECALL:
                break
        else:
            raise RuntimeError(f"only {recall:.4f} of the links of vectors of length {size} were found")
        counted = linked.join(_count_links(own, linked, threshold), "id")
        groups = counted if groups is None else groups.union(counted)
    if groups is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    named = points.select("label", "code", "id", "copies").join(groups, "id", "left")
    made = rows.join(named, ["label", "code"], "left")
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0))
    first = F.coalesce("root", "id", "key")
    return made.select(F.col("key").alias(key), links.cast("long").alias("n_links"), first.alias("component_id"),
                       (F.col("key") == first).alias("kept"))
