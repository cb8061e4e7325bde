"""Exact-duplicate annotation by content fingerprint.

Reposts share a fingerprint and one viral group can hold a large share of
all rows. Group sizes come from a partial aggregate; member lists come from a
``row_number() <= limit`` window, which Spark turns into a map-side group
limit, so at most ``limit`` keys per group and task cross the shuffle. The groups
are written before they are joined back onto every row, so that adaptive execution
can split the hot one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.session import cut_lineage


def duplicate_groups(df: DataFrame, key: str, fingerprint: str, limit: int = 50) -> DataFrame:
    """One row per fingerprint: ``n_copies`` and the first ``limit`` keys in ascending order."""
    valid = df.filter(F.col(fingerprint).isNotNull() & (F.col(fingerprint) != "")).select(key, fingerprint)
    sizes = valid.groupBy(fingerprint).agg(F.count(F.lit(1)).alias("n_copies"))
    w = Window.partitionBy(fingerprint).orderBy(key)
    first = valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    members = (first.groupBy(fingerprint)
                    .agg(F.array_sort(F.collect_list(key)).alias("members")))
    return sizes.join(members, fingerprint)


def annotate_duplicates(df: DataFrame, key: str = "row_key", fingerprint: str = "content_md5",
                        limit: int = 50) -> DataFrame:
    """Every row with a non-empty fingerprint, with its group size and member keys."""
    groups = cut_lineage(duplicate_groups(df, key, fingerprint, limit))
    valid = df.filter(F.col(fingerprint).isNotNull() & (F.col(fingerprint) != "")).select(key, fingerprint)
    return valid.join(groups, fingerprint).select(key, fingerprint, "n_copies", "members")


def annotation_cells(annotated: DataFrame, key: str, written_at: dt.datetime,
                     family: str = "info") -> DataFrame:
    """Cells (``row_key, family, qualifier, value, cell_ts``) carrying the annotations back to the store."""
    ts = F.lit(written_at).cast("timestamp")
    return annotated.select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"),
        F.inline(F.array(
            F.struct(F.lit("n_copies").alias("qualifier"), F.col("n_copies").cast("string").alias("value")),
            F.struct(F.lit("members").alias("qualifier"), F.to_json("members").alias("value")))),
        ts.alias("cell_ts"))


def filter_size(capacity: int, fp_rate: float) -> tuple[int, int]:
    """Cells and hash count of a membership filter for ``capacity`` keys at ``fp_rate``."""
    import math
    cells = math.ceil(-capacity * math.log(fp_rate) / (math.log(2) ** 2))
    hashes = max(1, round(cells / capacity * math.log(2)))
    return cells, hashes


def approx_first_within_horizon(notices: DataFrame, key: str, ts: str, order: list[str], horizon_ms: int,
                                capacity: int = 100_000_000, fp_rate: float = 0.001,
                                shards: int = 64) -> DataFrame:
    """Pass a row when its key had no row in the ``horizon_ms`` before it, judged by a fixed-size filter.

    The filter holds, per cell, the newest time of the keys hashed there; a
    key's estimate is the least of its cells, never earlier than its true
    last time. So a row passes only when the exact rule passes it; a
    collision can only suppress a first row. Cells are split into ``shards``
    by key hash; each shard is scanned in time order inside one task, with
    memory fixed by ``capacity`` and ``fp_rate``, whatever the number of keys.
    """
    import numpy as np

    from pressroom.session import ship_package
    ship_package()
    total_cells, n_hash = filter_size(capacity, fp_rate)
    cells_per_shard = -(-total_cells // shards)
    h1 = F.xxhash64(F.col(key), F.lit(17))
    h2 = F.xxhash64(F.col(key), F.lit(31))
    prepared = (notices.withColumn("_h1", h1).withColumn("_h2", h2)
                       .withColumn("_shard", F.pmod(F.col("_h1"), F.lit(shards)).cast("int"))
                       .withColumn("_t", (F.unix_micros(F.col(ts)) / 1000).cast("long")))
    ordered = prepared.repartition(shards, "_shard").sortWithinPartitions("_shard", "_t", *order)
    out_cols = notices.columns

    def scan(batches):
        filters: dict[int, np.ndarray] = {}
        steps = np.arange(n_hash, dtype=np.uint64)
        for pdf in batches:
            keep = np.zeros(len(pdf), dtype=bool)
            a = pdf["_h1"].to_numpy().astype(np.uint64)
            b = pdf["_h2"].to_numpy().astype(np.uint64) | np.uint64(1)
            shard = pdf["_shard"].to_numpy()
            t = pdf["_t"].to_numpy()
            for i in range(len(pdf)):
                cells = filters.get(shard[i])
                if cells is None:
                    cells = filters[shard[i]] = np.zeros(cells_per_shard, dtype=np.int64)
                idx = ((a[i] + steps * b[i]) % np.uint64(cells_per_shard)).astype(np.int64)
                est = cells[idx].min()
                keep[i] = est == 0 or t[i] - (est - 1) >= horizon_ms
                cells[idx] = np.maximum(cells[idx], t[i] + 1)
            yield pdf.loc[keep, out_cols]

    return ordered.mapInPandas(scan, notices.schema)
