"""Judge URLs by a list of rules with a blocked Bloom filter before an exact join.

A rule is a host and the beginning of a path, such as ``example.net/en/``. It fits
its host and all subdomains where the URL's path begins as the rule's does; of
several rules that fit, the longest decides.

Every URL can only be hit by few entries: a tail of its host with a head of its path,
for the numbers of host labels and path lengths that the list has. A Bloom filter of
the list tells which of these may be listed. It is blocked: all bits of an entry lie
in one 64-bit word, so a test reads memory once. It has at most ``MOST_BLOCKS`` words
(8 MB), whatever the list's length. What passes goes to a hash join with the list,
which removes false positives. Pages with the same host and path are judged once.

Null URLs and URLs without ``://`` have an empty host and path, and no rule fits.
Repeated rows each get their own verdict. Null rules are left out; where a rule is
listed with several verdicts, ``block`` wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.rows import pack, unpack
from pressroom.session import ship_package

MOST_BLOCKS = 1 << 20
BITS = 4


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: Column) -> Column:
    """The bits of an entry in its word, from the upper half of its hash."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(hashes, 32 + 6 * k).bitwiseAND(63).cast("int")) for k in range(BITS)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter's words for the one text column of ``entries``, made by Spark."""
    hashes = entries.select(F.xxhash64(entries.columns[0]).alias("h"))
    blocks = min(MOST_BLOCKS, 1 << max(0, (hashes.count() * 12 // 64)).bit_length())
    words = hashes.groupBy(F.pmod("h", F.lit(blocks)).alias("at")).agg(F.bit_or(_bits(F.col("h"))).alias("bits"))
    made = np.zeros(blocks, np.int64)
    for row in words.toLocalIterator():
        made[row["at"]] = row["bits"]
    return made


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, the deciding ``rule`` or null, and ``verdict``.

    ``rules`` has the columns rule (host and path) and verdict. URLs that no rule fits
    get the verdict ``otherwise``.
    """
    ship_package()
    rules = (rules.filter("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
                  .withColumn("host", _lower(F.substring_index("rule", "/", 1)))
                  .withColumn("path", F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)"))
                  .withColumn("entry", F.concat("host", "path")))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    words = pages.sparkSession.sparkContext.broadcast(bloom_filter(rules.select("entry")))

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series, bits: pd.Series) -> pd.Series:
        block = words.value[np.mod(hashes.to_numpy(), len(words.value))]
        return pd.Series((block & bits.to_numpy()) == bits.to_numpy())

    address = F.col("row")[url].cast("string")
    packed = (pack(pages).withColumn("host", host_of(address)).withColumn("path", path_of(address)))
    labels = F.split("host", r"\.")
    tails = F.transform(F.array(*map(F.lit, sorted(shapes[0]))), lambda n: F.struct(
        n.alias("n"), F.when(n <= F.size(labels), F.array_join(F.slice(labels, -n, n), ".")).alias("tail")))
    heads = F.array(*map(F.lit, sorted(shapes[1])))
    fitting = F.filter(heads, lambda n: n <= F.length("path"))
    entries = F.flatten(F.transform(F.filter(tails, lambda t: t["tail"].isNotNull()), lambda t: F.transform(
        fitting, lambda n: F.concat(t["tail"], F.substring("path", F.lit(1), n)))))
    tried = (packed.filter("host != ''").select("host", "path").distinct()
                   .withColumn("entry", F.explode(entries)).withColumn("h", F.xxhash64("entry")))
    maybe = tried.filter(may_be_listed(F.col("h"), _bits(F.col("h")))).select("host", "path", "entry")
    fits = maybe.join(rules.select("entry", "rule", "verdict"), "entry")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("entry").alias("size"), F.length(
        F.substring_index("entry", "/", 1)).alias("host_size"), "rule", "verdict")).alias("best"))
    judged = packed.join(best, ["host", "path"], "left")
    return unpack(judged, pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
                  verdict=F.coalesce("best.verdict", F.lit(otherwise)))
