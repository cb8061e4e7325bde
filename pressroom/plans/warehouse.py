"""Warehouse reports over orders and parts: monthly and running totals, neighbours
in time, tiles, ranks, year-on-year growth and period counts.

Each job takes the session and the folder holding the tables. The SQL
constants state the same results in plain SQL over the tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import analytics as A
from pressroom.operators import history as H
from pressroom.sources.catalog import load_partitioned
from pressroom.sources.tables import orders, read_table


def monthly_cumulative_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders and value per customer and month with running totals over the customer's months."""
    o = orders(spark, base).select("o_custkey", "o_orderdate", "o_totalprice")
    m = A.cumulative_monthly_totals(o, "o_custkey", "o_orderdate", "o_totalprice")
    return m.select("o_custkey", "month", F.col("n").alias("n_orders"), "total",
                    F.col("running_n").alias("running_orders"), "running_total")


MONTHLY_CUMULATIVE_TOTALS_SQL = """
WITH m AS (
  SELECT o_custkey, strftime(o_orderdate, '%Y-%m') AS month,
         count(*) AS n_orders, sum(o_totalprice) AS total
  FROM orders GROUP BY 1, 2)
SELECT o_custkey, month, n_orders, total,
       CAST(sum(n_orders) OVER (PARTITION BY o_custkey ORDER BY month) AS BIGINT) AS running_orders,
       sum(total) OVER (PARTITION BY o_custkey ORDER BY month) AS running_total
FROM m
"""


def running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Running order value per customer by date; orders on one date share the value."""
    o = orders(spark, base).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    return (A.running_sum_range(o, "o_custkey", "o_orderdate", "o_totalprice")
             .select("o_orderkey", "o_custkey", "o_orderdate", "running"))


RUNNING_SPEND_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
       sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM orders
"""


def previous_order_date(spark: SparkSession, base: str) -> DataFrame:
    """Date of the same customer's previous and next order."""
    o = orders(spark, base).select("o_orderkey", "o_custkey", "o_orderdate")
    n = A.with_neighbours(o, "o_custkey", ["o_orderdate", "o_orderkey"], ["o_orderdate"], "prev_", "next_")
    return n.select("o_orderkey", "o_custkey", F.col("prev_o_orderdate").alias("prev_date"),
                    F.col("next_o_orderdate").alias("next_date"))


PREVIOUS_ORDER_DATE_SQL = """
SELECT o_orderkey, o_custkey,
       lag(o_orderdate) OVER w AS prev_date, lead(o_orderdate) OVER w AS next_date
FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
"""


def moving_spend(spark: SparkSession, base: str) -> DataFrame:
    """Three-order trailing and leading value sums per customer."""
    o = orders(spark, base).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    return (A.positional_sums(o, "o_custkey", ["o_orderdate", "o_orderkey"], "o_totalprice", 2, 2)
             .select("o_orderkey", "o_custkey", F.col("trailing").alias("trailing3"),
                     F.col("leading").alias("leading3")))


MOVING_SPEND_SQL = """
SELECT o_orderkey, o_custkey,
       sum(o_totalprice) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing3,
       sum(o_totalprice) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS leading3
FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
"""


def first_fifth_orders(spark: SparkSession, base: str) -> DataFrame:
    """First of five equal tiles of all orders ordered by date then key."""
    o = orders(spark, base).select("o_orderkey", "o_orderdate")
    return A.ntile_slice(o, ["o_orderdate", "o_orderkey"], n=5, keep=1)


FIRST_FIFTH_ORDERS_SQL = """
SELECT o_orderkey, o_orderdate FROM (
  SELECT o_orderkey, o_orderdate, ntile(5) OVER (ORDER BY o_orderdate, o_orderkey) AS t FROM orders)
WHERE t = 1
"""


def rank_parts_by_price(spark: SparkSession, base: str) -> DataFrame:
    """Rank, dense rank and row number of parts by descending retail price within brand."""
    p = read_table(spark, base, "part").select("p_partkey", "p_brand", "p_retailprice")
    return (A.rank_within(p, "p_brand", "p_retailprice", "p_partkey")
             .select("p_partkey", "p_brand", "p_retailprice", "rnk", "dense_rnk", "row_num"))


RANK_PARTS_BY_PRICE_SQL = """
SELECT p_partkey, p_brand, p_retailprice,
       CAST(rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INT) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INT) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC, p_partkey) AS INT) AS row_num
FROM part
"""


YOY_START, YOY_END = dt.date(1997, 1, 1), dt.date(1997, 12, 31)


def year_on_year_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """Order value per priority in an open date range against the range a year earlier."""
    o = orders(spark, base).select("o_orderpriority", "o_totalprice", "o_orderdate")
    return H.year_on_year(o, "o_orderpriority", "o_totalprice", "o_orderdate", YOY_START, YOY_END)


YEAR_ON_YEAR_BY_PRIORITY_SQL = """
WITH s AS (
  SELECT o_orderpriority,
         coalesce(sum(o_totalprice) FILTER (WHERE o_orderdate > DATE '1997-01-01' AND o_orderdate < DATE '1997-12-31'), 0) AS current,
         coalesce(sum(o_totalprice) FILTER (WHERE o_orderdate > DATE '1996-01-01' AND o_orderdate < DATE '1996-12-31'), 0) AS previous
  FROM orders GROUP BY 1)
SELECT o_orderpriority, current, previous,
       CASE WHEN previous = 0 THEN 0 ELSE (current - previous) / previous * 100 END AS growth
FROM s
"""


PERIOD_AS_OF = dt.date(2024, 5, 20)


def period_totals(spark: SparkSession, base: str) -> DataFrame:
    """Articles fetched in standard reporting periods before a given day."""
    a = read_table(spark, base, "articles").select("fetch_time")
    return H.period_totals(a, "fetch_time", PERIOD_AS_OF)


PERIOD_TOTALS_SQL = """
WITH p(period, start_day, end_day) AS (VALUES
  ('today', DATE '2024-05-20', DATE '2024-05-21'),
  ('yesterday', DATE '2024-05-19', DATE '2024-05-20'),
  ('three_days', DATE '2024-05-17', DATE '2024-05-20'),
  ('last_week', DATE '2024-05-13', DATE '2024-05-20'),
  ('last_month', DATE '2024-04-01', DATE '2024-05-01'),
  ('last_year', DATE '2023-01-01', DATE '2024-01-01'))
SELECT period, start_day, end_day,
       (SELECT count(*) FROM articles a
        WHERE CAST(timezone('UTC', a.fetch_time) AS DATE) >= start_day
          AND CAST(timezone('UTC', a.fetch_time) AS DATE) < end_day) AS n
FROM p
"""


ARTICLE_TABLE = "pressroom_articles_by_day"


def load_article_table(spark: SparkSession, base: str, table: str = ARTICLE_TABLE) -> DataFrame:
    """Load articles into a catalog table partitioned by UTC fetch day and read the table back."""
    a = read_table(spark, base, "articles").withColumn("fetch_day", F.to_date("fetch_time"))
    load_partitioned(a, table, "fetch_day")
    return spark.table(table)


LOAD_ARTICLE_TABLE_SQL = """
SELECT *, CAST(timezone('UTC', fetch_time) AS DATE) AS fetch_day FROM articles
"""


#: Tables as they come from the crawlers and collectors.
RAW_TABLES = ["articles", "feed_lines", "article_cells", "bus_messages", "app_logs", "gate_rows", "reader_scores",
              "tag_rules", "word_lists", "lang_words", "region_aliases"]


def catalog_inventory(spark: SparkSession, base: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Columns of the raw tables as the catalog describes them, with how many rows there are and how many are filled.

    The tables are attached where they lie, in a database made for this job, and the database is
    dropped at the end. No row is copied and no file of theirs is removed.
    """
    database, rows = f"inventory_{uuid.uuid4().hex}", []
    spark.sql(f"CREATE DATABASE {database}")
    try:
        for name in tables:
            spark.catalog.createTable(f"{database}.{name}", path=f"{base.rstrip('/')}/{name}.parquet", source="parquet")
        for table in spark.catalog.listTables(database):
            columns = spark.catalog.listColumns(f"{database}.{table.name}")
            filled = spark.table(f"{database}.{table.name}").agg(
                F.count(F.lit(1)), *(F.count(f"`{c.name}`") for c in columns)).first()
            rows += [(table.name, place, c.name, c.dataType.replace("timestamp_ntz", "timestamp"), filled[0], filled[place])
                     for place, c in enumerate(columns, 1)]
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "n_rows long, n_filled long")
