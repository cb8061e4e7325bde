"""File sources and sinks: text lines, labelled corpora, delimited text with a
trailing vector, JSON lines with defaults, and exports with a chosen file count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line (globs accepted), with the file it came from."""
    return spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"))


def read_corpus(spark: SparkSession, root: str, join_lines: bool = True) -> DataFrame:
    """One row per file under ``root``: ``path``, ``label`` (its parent folder) and ``text``.

    With ``join_lines`` the line breaks are removed from the text.
    """
    df = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
               .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    if join_lines:
        df = df.withColumn("text", F.regexp_replace("text", "\r?\n", ""))
    return df.select("path", F.element_at(F.split("path", "/"), -2).alias("label"), "text")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   vector_sep: str | None = None, vector_col: str | None = None) -> DataFrame:
    """Typed rows from delimited text; optionally the last field is a ``vector_sep``-separated vector."""
    df = spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    if vector_col and vector_sep:
        df = df.withColumn(vector_col, F.transform(F.split(F.trim(F.col(vector_col)), vector_sep),
                                                   lambda x: x.try_cast("double")))
    return df


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    fill: dict[str, object] | None = None) -> DataFrame:
    """Named fields from JSON lines, with a default for absent or NULL fields."""
    df = spark.read.schema(schema).json(path)
    return df.fillna(fill) if fill else df


def export_files(df: DataFrame, path: str, fmt: str = "csv", n_files: int | None = None,
                 mode: str = "overwrite", header: bool = True) -> None:
    """Write text or CSV output with a chosen number of files."""
    out = df.repartition(n_files) if n_files else df
    w = out.write.mode(mode)
    if fmt == "csv":
        w.option("header", header).csv(path)
    elif fmt == "text":
        w.text(path)
    else:
        w.format(fmt).save(path)
