"""Remove runs of lines that an earlier place has too, found by winnowing.

A run is any number of lines in a row, from one up, that an earlier place (by key, then
line) has as well, extended both ways as far as the two agree. Runs of ``least``
characters or more are deleted.

From each line, a window reaches ahead over as few lines as hold ``least`` characters. Of
each window the line with the least hash is a fingerprint. Equal runs hold equal windows, so
they are guaranteed to share a fingerprint, and texts whose fingerprints stand nowhere else
are done. In the others, the matches are extended from line to line both ways: windows ahead
of and behind each line are compared whole, and those of a run cover all of it. Blank lines
beside a window belong to the run where both places have them. Each window that an earlier
place has is deleted.

Everything is DataFrame operations. Places are aggregated before each shuffle and
joined back, so a line that a third of all texts share is not gathered in one task.

Null texts stay null. Rows that repeat a key and a text are judged as one: they delete
nothing from each other. Different texts with one key are ordered by a hash. Rows with a
null key stay as they are. All columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.llm.rows import pack, unpack
from pressroom.session import cut_lineage


def _fingerprints(lines: Column, least: int) -> Column:
    """Of each window of lines with ``least`` characters, the line with the least hash."""
    def reach(line: Column, i: Column) -> Column:
        own = F.struct(line["h"].alias("h"), line["p"].alias("p"))
        # every line here has a character or more
        ahead = F.aggregate(F.slice(lines, i + 2, least), F.struct(line["c"].alias("c"), own.alias("least")), lambda a, x: F.when(
            a["c"] < least, F.struct((a["c"] + x["c"]).alias("c"), F.least(a["least"], F.struct(x["h"], x["p"])).alias("least"))
        ).otherwise(a))
        return F.when(line["c"] >= least, own).when(ahead["c"] >= least, ahead["least"])

    return F.array_distinct(F.array_compact(F.transform(lines, reach)))


def _matched_lines(docs: DataFrame, text: str, least: int) -> DataFrame:
    """Lines of texts that share a fingerprint, with the number of blank lines ``before`` and ``after`` them."""
    split = docs.select("k", F.split(F.col(text), "\n").alias("lines")).filter("k is not null")
    hashed = split.filter("lines is not null").select(
        F.monotonically_increasing_id().alias("row"), "k", F.size("lines").alias("n"),
        F.filter(F.transform("lines", lambda x, i: F.struct((i + 1).alias("p"), F.xxhash64(x).alias("h"),
                                                            F.length(x).alias("c"))), lambda x: x["c"] > 0).alias("lines"))
    hashed = cut_lineage(hashed)  # small beside the texts, which are then split and hashed once
    placed = F.transform("lines", lambda x, i: F.struct(
        x["p"].alias("p"), x["h"].alias("h"), x["c"].alias("c"),
        (x["p"] - F.coalesce(F.get("lines", i - 1)["p"], F.lit(0)) - 1).alias("before"),
        (F.coalesce(F.get("lines", i + 1)["p"], F.col("n") + 1) - x["p"] - 1).alias("after")))
    prints = hashed.select("row", F.explode(_fingerprints(F.col("lines"), least)).alias("x")).select("row", "x.h")
    shared = prints.groupBy("h").count().filter("count > 1").select("h")
    shared = cut_lineage(shared)  # a join with stored rows can split the places of a common line over tasks
    matched = prints.join(shared, "h").select("row").distinct()
    return hashed.join(matched, "row").select("row", "k", F.explode(placed).alias("line")).select("row", "k", "line.*")


def _windows(lines: DataFrame, least: int) -> DataFrame:
    """``(k, start, end, name)`` of the windows ahead of and behind each line; equal windows have equal names."""
    text = Window.partitionBy("row")
    # characters up to each line
    reached = lines.withColumn("to", F.sum("c").over(text.orderBy("p"))).withColumn("from", F.col("to") - F.col("c"))
    ahead = text.orderBy("from").rangeBetween(0, least - 1)
    behind = text.orderBy("to").rangeBetween(1 - least, 0)
    held = F.collect_list(F.struct("p", "h"))
    sides = reached.select("k", "before", "after", F.sum("c").over(ahead).alias("c_ahead"), held.over(ahead).alias("ahead"),
                           F.sum("c").over(behind).alias("c_behind"), held.over(behind).alias("behind"))

    def side(name: str, blank: str, sign: int) -> Column:
        lines = F.col(name)
        content = F.xxhash64(F.transform(lines, lambda x: F.struct(x["p"] - lines[0]["p"], x["h"])))
        first, last = lines[0]["p"], F.element_at(lines, -1)["p"]
        return F.when(F.col(f"c_{name}") >= least, F.transform(F.sequence(F.lit(0), F.col(blank)), lambda r: F.struct(
            (first - r if sign < 0 else first).alias("start"), (last + r if sign > 0 else last).alias("end"),
            F.xxhash64(content, r * sign).alias("name")))).otherwise(F.array())

    return sides.select("k", F.explode(F.array_distinct(F.concat(side("ahead", "before", -1), side("behind", "after", 1))))
                        .alias("w")).select("k", "w.*")


def repeated_runs(docs: DataFrame, text: str, least: int = 60) -> DataFrame:
    """``(_key, _runs)``: the first and the last line, from 1, of each run to delete, in order, for texts with a key ``k``."""
    places = cut_lineage(_windows(_matched_lines(docs, text, least), least))
    firsts = (places.groupBy("name").agg(F.min(F.struct("k", "start")).alias("first"), F.count("*").alias("c"))
                    .filter("c > 1").select("name", "first"))
    later = places.join(cut_lineage(firsts), "name").filter(F.struct("k", "start") > F.col("first"))
    ends = later.groupBy("k", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy("k").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") > F.coalesce(reached, F.lit(-1)) + 1, 1).otherwise(0)
    runs = (ends.withColumn("new", new).withColumn("number", F.sum("new").over(order))
                .groupBy("k", "number").agg(F.min("start").alias("a"), F.max("end").alias("b")))
    return runs.groupBy(F.col("k").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("_runs"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 60,
                          removed: str | None = None) -> DataFrame:
    """The texts without their repeated runs, with all columns of ``docs``.

    ``removed`` names a column to add with the number of lines deleted.
    """
    def own(key: Column, text: Column) -> Column:
        return F.when(key.isNotNull(), F.struct(key.alias("key"), F.xxhash64(text).alias("hash")))

    found = repeated_runs(docs.select(own(F.col(key), F.col(text)).alias("k"), F.col(text).alias("text")), "text", least)
    joined = pack(docs).join(found, own(F.col("row")[key], F.col("row")[text]) == F.col("_key"), "left")
    runs = F.col("_runs")
    cut = joined.withColumn("_lines", F.when(runs.isNotNull(), F.split(F.col("row")[text], "\n")))
    gaps = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: F.struct(
        F.when(i > 0, F.get(runs, i - 1)["b"]).otherwise(0).alias("a"),
        F.coalesce(F.get(runs, i)["a"], F.size("_lines") + 1).alias("b")))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("_lines", g["a"] + 1, g["b"] - g["a"] - 1)))
    changed = {text: F.when(runs.isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("row")[text])}
    if removed:
        gone = F.aggregate(runs, F.lit(0), lambda a, r: a + r["b"] - r["a"] + 1)
        changed[removed] = F.coalesce(gone, F.lit(0)).cast("long")
    return unpack(cut, docs.columns, **changed)
