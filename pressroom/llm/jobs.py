"""The operators applied to a folder of tables, each ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import (codes, decontamination, language, lines, pieces, privacy, quality, recompression, simhash,
                           toxicity, urls, vectors)
from pressroom.session import cut_lineage
from pressroom.sources.tables import read_table


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words remain when passages of earlier documents are removed."""
    return recompression.remove_shared_passages(read_table(spark, base_dir, "documents")).drop("kept")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages and whether it counts as contaminated."""
    found = decontamination.find_benchmark_passages(read_table(spark, base_dir, "documents"),
                                                    read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def line_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its text without runs of lines that an earlier place has, and how many went."""
    found = lines.remove_repeated_lines(read_table(spark, base_dir, "documents"), removed="n_removed")
    return found.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_kept"), "n_removed", "text")


def _places(spans: Column, kind: Column | None = None) -> Column:
    """``kind:start:end`` of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind,
                                                    s["start"].cast("string"), s["end"].cast("string")))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much personal data it holds and where."""
    found = privacy.find_private_data(read_table(spark, base_dir, "documents"))
    base = F.concat(*(_places(F.col("base")[k], F.lit(k)) for k in privacy.PATTERNS))
    added = _places(F.col("added"))
    return found.select("doc_id", *(F.size(F.col("base")[k]).cast("long").alias(f"n_{k}") for k in privacy.PATTERNS),
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, added), ",").alias("spans"))


#: Hosts and paths that crawled pages are judged by.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, its host and path, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    found = urls.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return found.select("page_id", "host", "path", "rule", "verdict")


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its sampled vocabulary pieces and whether they decode to the text."""
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = pieces.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its toxicity score and whether it counts as toxic."""
    found = toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the language most of its words are in."""
    return language.predict_language(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding vector, its number of links and the group of near duplicates it belongs to."""
    return vectors.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding vector, its code, how far the code is from it, and the sum of that over its label."""
    vectors = read_table(spark, base_dir, "embeddings")
    books = codes.fit_codebooks(vectors)
    coded = cut_lineage(codes.encode(vectors, books, keep=["vec_id", "label"]))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its quality score and whether it counts as good."""
    found = quality.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
