"""Supply graph jobs: suppliers and parts as vertices, one edge per distinct
(supplier, part) pair shipped in line items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import graph as G
from pressroom.operators import joins as J
from pressroom.sources.tables import lineitem, read_table


def supply_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct supplier-to-part edges with shipped quantity (sum) and least single quantity."""
    li = lineitem(spark, base).select("l_suppkey", "l_partkey", "l_quantity")
    return li.groupBy("l_suppkey", "l_partkey").agg(F.sum("l_quantity").alias("weight"),
                                                     F.min("l_quantity").alias("min_quantity"))


def heavy_triplets(spark: SparkSession, base: str, min_weight: float = 100.0) -> DataFrame:
    """Supplier-part edges shipping more than ``min_weight`` units, with both endpoints' attributes."""
    e = supply_edges(spark, base).filter(F.col("weight") > min_weight).select("l_suppkey", "l_partkey", "weight")
    s = read_table(spark, base, "supplier").select(F.col("s_suppkey").alias("l_suppkey"), "s_name", "s_nationkey")
    p = read_table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_brand")
    return G.triplets(e, s, p, "l_suppkey", "l_partkey").select(
        "l_suppkey", "l_partkey", "weight", "s_name", "s_nationkey", "p_name", "p_brand")


HEAVY_TRIPLETS_SQL = """
WITH e AS (SELECT l_suppkey, l_partkey, sum(l_quantity) AS weight FROM lineitem GROUP BY 1, 2 HAVING sum(l_quantity) > 100)
SELECT e.l_suppkey, e.l_partkey, e.weight, s.s_name, s.s_nationkey, p.p_name, p.p_brand
FROM e LEFT JOIN supplier s ON s.s_suppkey = e.l_suppkey LEFT JOIN part p ON p.p_partkey = e.l_partkey
"""


def supplier_neighbours(spark: SparkSession, base: str, nation: str = "NATION_19") -> DataFrame:
    """Parts supplied by the suppliers of one nation, following supply edges outwards."""
    n = read_table(spark, base, "nation").filter(F.col("n_name") == nation).select(F.col("n_nationkey").alias("s_nationkey"))
    start = (read_table(spark, base, "supplier").join(J.broadcast_if_small(n), "s_nationkey", "left_semi")
             .select(F.col("s_suppkey").alias("l_suppkey")))
    e = lineitem(spark, base).select("l_suppkey", "l_partkey").na.drop().distinct()
    reached = G.neighbours(start, e, "l_suppkey", "l_partkey")
    p = read_table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"), "p_brand")
    return (reached.join(p, "l_partkey", "left")
                   .select(F.col("l_suppkey").alias("s_suppkey"), F.col("l_partkey").alias("p_partkey"), "p_brand"))


SUPPLIER_NEIGHBOURS_SQL = """
WITH e AS (SELECT DISTINCT l_suppkey, l_partkey FROM lineitem)
SELECT e.l_suppkey AS s_suppkey, e.l_partkey AS p_partkey, p.p_brand
FROM e JOIN supplier s ON s.s_suppkey = e.l_suppkey JOIN nation n ON n.n_nationkey = s.s_nationkey
LEFT JOIN part p ON p.p_partkey = e.l_partkey
WHERE n.n_name = 'NATION_19' AND e.l_partkey IS NOT NULL
"""


def reachable_parts(spark: SparkSession, base: str, start_supplier: int = 1) -> DataFrame:
    """Parts connected to one supplier through shared supply relations, with least hop counts.

    A line item with a NULL supplier or part names no vertex and adds no edge.
    """
    e = lineitem(spark, base).select("l_suppkey", "l_partkey")
    r = G.bipartite_reach(e, "l_suppkey", "l_partkey", start_supplier)
    return r.select(F.col("r").alias("p_partkey"), F.col("hops").cast("int").alias("hops"))


REACHABLE_PARTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT l_suppkey AS s, l_partkey AS p FROM lineitem
                     WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL),
walk(kind, v, hops) AS (
  SELECT 's', 1::BIGINT, 0
  UNION
  SELECT CASE WHEN w.kind = 's' THEN 'p' ELSE 's' END,
         CASE WHEN w.kind = 's' THEN e.p ELSE e.s END, w.hops + 1
  FROM walk w JOIN e ON (w.kind = 's' AND e.s = w.v) OR (w.kind = 'p' AND e.p = w.v)
  WHERE w.hops < 12)
SELECT v AS p_partkey, CAST(min(hops) AS INT) AS hops FROM walk WHERE kind = 'p' GROUP BY v
"""
