"""Prepare a document collection for language-model training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps,
with the columns of ``documents``; the last one returns them with their vocabulary
pieces. ``run`` writes every stage's result as Parquet into the session's shared
checkpoint folder and reads it again, so a lost executor repeats one stage at most.

Every row is judged by its own text. Null and empty texts are near duplicates of one
another, so one of them stays; no other stage drops them. Of repeated rows one stays. A key
may stand for several different texts, and each is judged alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import decontamination, lines, pieces, simhash, toxicity
from pressroom.session import scratch_path
from pressroom.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, base_dir, "labels"), TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and bring the lengths up to date."""
    cut = lines.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the sampled vocabulary pieces of each document."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("vocabulary pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
