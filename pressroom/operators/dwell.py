"""Longest stay per entity from paired sightings (entry, exit, entry, exit, ...).

Distinct sighting times of each entity are numbered in time order by range
partitioning on (entity, time), so a vehicle seen a very large number of
times is spread over many tasks. Pair number ``(rank - 1) div 2`` then turns
the pairing into a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.analytics import global_positions
from pressroom.session import cut_lineage


def max_dwell(sightings: DataFrame, entity: str, ts: str) -> DataFrame:
    """Per entity: number of distinct times and the longest paired stay in whole minutes.

    Times pair as (1st, 2nd), (3rd, 4th), ...; an odd last time is ignored and a
    single time gives 0.
    """
    times = sightings.select(entity, ts).distinct()
    pos = global_positions(times, [entity, ts])
    # written first, so that adaptive execution can split a hot entity in the join
    first = cut_lineage(pos.groupBy(entity).agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("n_times")))
    ranked = pos.join(first, entity).withColumn("_pair", F.floor((F.col("pos") - F.col("_first")) / 2))
    pairs = (ranked.groupBy(entity, "_pair")
                   .agg(F.count(F.lit(1)).alias("_k"), F.min(ts).alias("_in"), F.max(ts).alias("_out"))
                   .filter(F.col("_k") == 2)
                   .select(entity, F.floor((F.unix_micros("_out") - F.unix_micros("_in")) / 60_000_000)
                           .cast("long").alias("_minutes")))
    longest = pairs.groupBy(entity).agg(F.max("_minutes").alias("max_minutes"))
    return (first.join(longest, entity, "left")
                 .select(entity, "n_times", F.coalesce("max_minutes", F.lit(0)).cast("long").alias("max_minutes")))


def dwell_bands(dwell: DataFrame, minutes: str = "max_minutes", edges: tuple[int, int] = (30, 60)) -> DataFrame:
    """Entities per band: A up to the first edge, B up to the second, C above."""
    m = F.col(minutes)
    band = F.when(m <= edges[0], "A").when(m <= edges[1], "B").otherwise("C")
    return dwell.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_plates"))
