"""All stages of the document pipeline on rows made up for the test, with nulls, repeated keys and repeated rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pressroom.llm import decontamination, privacy, rows, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def text(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    # made-up insults mark the toxic texts
    insults = [f"{text(i, 20)} grumbus snotfly {text(i + 500, 20)}" for i in range(60)]
    plain = [text(i + 1000) for i in range(240)]
    docs = [(i, t) for i, t in enumerate(insults + plain)]
    shared = "\n".join(text(i, 12) for i in range(2000, 2004))
    docs += [(5000, text(3000)), (5000, plain[0]),             # a key with a text of its own and a copy
             (5001, text(3001)), (5001, text(3001)),           # one row twice
             (5002, insults[0]), (5002, text(3002)),           # a key with a toxic and a clean text
             (5003, text(4000, 40)), (5003, text(3003)),       # a key with a benchmark item and a clean text
             (5004, f"{shared}\n{text(3004)}"), (5005, f"{shared}\n{text(3005)}"),
             (None, text(3006)), (None, text(3007)), (5006, None), (5007, None), (5008, "")]
    spark.createDataFrame([(k, t, None, "s", None if t is None else len(t)) for k, t in docs], SCHEMA
                          ).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i < 60)) for i in range(300)] + [(None, 1), (7, None)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", text(4000, 40)), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, shared, plain


def test_pipeline_keeps_every_clean_text_once(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder, docs, shared, plain = tables
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "pieces"]
    made = found.collect()
    want = [(60 + i, t) for i, t in enumerate(plain)]
    want += [(5000 + i, text(3000 + i)) for i in (0, 1, 2, 3)] + [(5004, f"{shared}\n{text(3004)}"), (5005, text(3005)),
                                                                  (None, text(3006)), (None, text(3007))]
    want += [(5000, "")]  # what the copy leaves stands for all empty texts
    assert sorted(((r.doc_id, r.text) for r in made), key=str) == sorted(want, key=str)
    assert all((r.pieces is None) == (r.text is None) and r.n_chars == (None if r.text is None else len(r.text)) for r in made)


def test_stages_take_empty_tables_and_clashing_columns(spark, tables):
    folder, *_ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"row": F.lit(1), "own": F.lit("x"), "key": F.lit(2)})
    labels, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("labels", "benchmark"))
    for some in (docs, docs.limit(0)):
        n = some.count()
        for made in (toxicity.drop_toxic(some, labels.limit(0), 0.3), decontamination.drop_contaminated(some, items.limit(0)),
                     simhash.drop_near_duplicates(some)):
            assert made.columns == docs.columns and (n > 0) == (made.count() > 0)


def test_small_shares_of_huge_tables_are_still_sampled(spark, monkeypatch):
    chosen = spark.range(200_000).filter(rows.in_share(F.xxhash64("id"), 5_000, 10**9))
    assert rows.in_share(F.lit(0), 5, 5) is not None
    assert chosen.count() in range(0, 8)  # one on average
    half = spark.range(20_000).filter(rows.in_share(F.xxhash64("id"), 1, 2)).count()
    assert abs(half - 10_000) < 500
    # one in ten million is below a millionth, the hashes that it takes are the lowest
    least = spark.range(1).select(rows.in_share(F.lit(-(1 << 63)), 1, 10**7)).first()[0]
    assert least is True
    assert privacy.in_share is rows.in_share
