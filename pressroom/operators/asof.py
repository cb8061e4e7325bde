"""As-of join: the newest row of one table at each moment of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.operators import analytics as A


def as_of(moments: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Each row of ``moments`` with the ``value`` of the newest version of its ``keys`` at ``time`` or before, or NULL.

    ``moments`` and ``versions`` both have the columns ``keys`` and ``time``. Of several versions written
    at one time the one with the greatest value counts. NULL keys have no version.

    Both tables are put into one order by key and time, in which the version wanted is the last one before
    each moment. Rows are dealt out in blocks of that order, each with the newest version before it, so that
    a key with very many versions or moments is spread over many tasks. No key is joined.
    """
    rest = [c for c in moments.columns if c not in (*keys, time)]
    own = moments.select(*keys, time, F.lit(None).cast(versions.schema[value].dataType).alias("_value"), F.lit(1).alias("_kind"),
                         F.struct(F.lit(1).alias("_"), *rest).alias("_rest"))
    others = versions.select(*keys, time, F.col(value).alias("_value"), F.lit(0).alias("_kind"),
                             F.lit(None).cast(own.schema["_rest"].dataType).alias("_rest"))
    # at one time, versions stand before moments
    placed = A.global_positions(own.union(others), [*keys, time, "_kind", "_value"], out="_pos")
    placed = placed.withColumn("_block", F.floor(F.col("_pos") / A.BLOCK_ROWS))
    version = F.when(F.col("_kind") == 0, F.struct(*keys, F.col("_value")))
    # one row per block
    last = placed.groupBy("_block").agg(F.max_by(version, F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_last"))
    before = last.select("_block", F.last("_last", ignorenulls=True).over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.last(version, ignorenulls=True).over(
        Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0))
    found = (placed.withColumn("_within", within).join(before, "_block").filter("_kind = 1")
                   .withColumn("_found", F.coalesce("_within", "_before")))
    same = F.lit(True)
    for key in keys:
        same = same & (F.col("_found")[key] == F.col(key))
    made = found.select(*keys, time, *(F.col("_rest")[c].alias(c) for c in rest),
                        F.when(same, F.col("_found._value")).alias(value))
    return made.select(*moments.columns, value)
