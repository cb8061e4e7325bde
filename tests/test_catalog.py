"""Catalog tables: inventory, merges by bucket read back from the catalog, and reports over stories and dates."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pressroom.operators.asof import as_of
from pressroom.plans import articles, warehouse
from pressroom.sources.tables import read_table


def new_name():
    return f"t_{uuid.uuid4().hex}"


def test_inventory_describes_the_tables_and_leaves_the_catalog_alone(spark, small_dir):
    databases = {d.name for d in spark.catalog.listDatabases()}
    made = warehouse.catalog_inventory(spark, small_dir).collect()
    assert {d.name for d in spark.catalog.listDatabases()} == databases
    assert {r.table_name for r in made} == set(warehouse.RAW_TABLES)
    for name in warehouse.RAW_TABLES:
        df = read_table(spark, small_dir, name)
        own = sorted((r for r in made if r.table_name == name), key=lambda r: r.position)
        assert [(r.column_name, r.data_type) for r in own] == [(f.name, f.dataType.simpleString()) for f in df.schema]
        assert [r.n_filled for r in own] == list(df.agg(*(F.count(c) for c in df.columns)).first())
        assert {r.n_rows for r in own} == {df.count()}


def test_inventory_of_an_empty_table(spark, tmp_out):
    spark.createDataFrame([], "a int, b string").write.parquet(f"{tmp_out}/none.parquet")
    assert [tuple(r) for r in warehouse.catalog_inventory(spark, tmp_out, ["none"]).collect()] == [
        ("none", 1, "a", "int", 0, 0), ("none", 2, "b", "string", 0, 0)]


def test_as_of_join_spreads_a_row_with_many_versions(spark, monkeypatch):
    from pressroom.operators import analytics as A
    monkeypatch.setattr(A, "BLOCK_ROWS", 50)  # one key fills many blocks
    versions = [("hot", 2 * i, f"v{i}") for i in range(2000)] + [("cold", 100, "x"), ("cold", 100, "y")]
    moments = [("hot", t, t) for t in range(-3, 4100, 41)] + [("cold", 99, 1), ("cold", 100, 2), ("none", 5, 3), (None, 5, 4)]
    made = as_of(spark.createDataFrame(moments, "k string, t long, id long"),
                 spark.createDataFrame(versions, "k string, t long, v string"), ["k"], "t", "v")
    for r in made.collect():
        known = [(t, v) for k, t, v in versions if k == r.k and t <= r.t]
        assert r.v == (max(known)[1] if known else None) or r.k == "hot" and r.v == f"v{min(r.t // 2, 1999)}"
    assert made.count() == len(moments)


@pytest.fixture()
def stories(spark, tmp_out):
    rows = [("r1", "m1", "late", "2024-03-05 10:22"), ("r2", "m1", "early", "2024-3-5 9:00"), ("r3", "m1", "none", "junk"),
            ("r4", "m2", None, None), ("r5", "", "x", "2024-3-5"), ("r6", None, "x", "2024-3-5")]
    spark.createDataFrame([(*r, dt.datetime(2024, 3, 7, 17, 0)) for r in rows],
                          "row_key string, content_md5 string, publisher string, pub_time string, fetch_time timestamp"
                          ).write.parquet(f"{tmp_out}/articles.parquet")
    cells = [("r1", "5"), ("r1", "7"), ("r2", "-1"), ("r4", "n/a")]
    spark.createDataFrame([(k, "stat", "read_count", v, dt.datetime(2024, 3, 1)) for k, v in cells],
                          "row_key string, family string, qualifier string, value string, cell_ts timestamp"
                          ).write.parquet(f"{tmp_out}/article_cells.parquet")
    return tmp_out


def test_stories_begin_with_their_earliest_article(spark, stories):
    table = new_name()
    made = articles.summarize_stories(spark, stories, table)
    want = {("m1", "early", "2024-03-05 01:00:00", 3, 6), ("m2", None, None, 1, None)}
    assert {tuple(r) for r in made.collect()} == want == {tuple(r) for r in spark.table(table).collect()}


def test_article_dates(spark, stories):
    made = {r.row_key: tuple(r)[1:] for r in articles.derive_article_dates(spark, stories).collect()}
    # fetched on 8 March at 01:00 in UTC+8
    assert made["r1"] == (dt.date(2024, 3, 5), "03", dt.date(2024, 3, 6), 3, 2, dt.date(2024, 3, 10))
    assert made["r3"] == made["r4"] == (None,) * 6
