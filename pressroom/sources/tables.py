"""Readers for the Parquet tables the jobs work on.

Each table lives in ``<base_dir>/<name>.parquet``. Readers return lazy
DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def as_instant(df: DataFrame, *cols: str) -> DataFrame:
    """Cast wall-clock timestamp columns to session-zone instants (UTC)."""
    for c in cols:
        if isinstance(df.schema[c].dataType, T.TimestampNTZType):
            df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_instant(read_table(spark, base_dir, "orders"), "o_orderdate")


def lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_instant(read_table(spark, base_dir, "lineitem"), "l_shipdate")


def word_list(spark: SparkSession, base_dir: str, list_name: str) -> DataFrame:
    """Entries of one ordered word list, blank entries dropped, as ``(pos, entry)``.

    Copies of one (list, pos) row collapse to one entry.
    """
    wl = read_table(spark, base_dir, "word_lists")
    return (wl.filter((F.col("list_name") == list_name) & (F.trim(F.col("entry")) != ""))
              .select("pos", "entry").dropDuplicates(["pos"]))
