"""Fixture and property tests of the operators on small rows built here."""

import datetime as dt
import math
import os
import struct
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressroom.functions.times import parse_mixed_time
from pressroom.operators import analytics as A
from pressroom.operators import dedup as D
from pressroom.operators import dwell as DW
from pressroom.operators import history as H
from pressroom.operators import rules as R


def test_monthly_totals_run_on_over_months(spark):
    rows = [("ann", "2023-11-30", 2), ("ann", "2023-12-01", 7), ("ann", "2024-02-11", 1), ("bo", "2024-02-29", 9),
            ("ann", "2023-12-31", 10), ("bo", "2024-02-01", 4), (None, "2024-01-01", 3)]
    df = spark.createDataFrame(rows, "user_id string, day string, n int").withColumn("d", F.to_date("day"))
    monthly = A.monthly_totals(df, "user_id", "d", "n")
    got = A.with_running_sums(monthly, ["user_id"], ["month"], {"cum": "total"}).collect()
    assert {(r.user_id, r.month, r.total, r.cum) for r in got} == {
        ("ann", "2023-11", 2, 2), ("ann", "2023-12", 17, 19), ("ann", "2024-02", 1, 20), ("bo", "2024-02", 13, 13),
        (None, "2024-01", 3, 3)}


def test_reloading_one_day_keeps_the_others(spark):
    import uuid

    from pressroom.plans.warehouse import load_partitioned
    table = f"days_{uuid.uuid4().hex}"
    load_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string"), table, "day")
    load_partitioned(spark.createDataFrame([(3, "b")], "n int, day string"), table, "day")
    assert {tuple(r) for r in spark.table(table).collect()} == {(1, "a"), (3, "b")}
    spark.sql(f"DROP TABLE {table}")


def test_ranges_without_a_zone_are_utc(spark):
    import datetime as dt
    import time

    from pressroom.functions.times import utc_instant
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Shanghai"
    time.tzset()
    try:
        row = spark.range(1).select(F.unix_seconds(utc_instant(dt.datetime(2024, 5, 1))),
                                    F.unix_seconds(utc_instant(dt.date(2024, 5, 1)))).first()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert tuple(row) == (1714521600, 1714521600)


def test_tiles_and_positions_with_a_hot_value(spark):
    # a third of the rows share one order value; positions must still be a permutation
    n = 301
    rows = [(i, 0 if i % 3 == 0 else i) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v long")
    pos = A.global_positions(df, ["v", "id"], num_partitions=7).orderBy("pos").collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r.id, r.pos) for r in pos] == [(e[0], i + 1) for i, e in enumerate(expected)]
    first = A.ntile_slice(df, ["v", "id"], n=5, keep=1)
    assert first.count() == math.ceil(n / 5)


def test_positions_agree_across_differently_pruned_self_joins(spark):
    # NULLs in both order columns; each side of the join keeps other columns
    rows = [(i, None if i % 11 == 0 else i % 13, None if i % 7 == 0 else float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long, x double")
    pos = A.global_positions(df, ["k", "x", "id"], num_partitions=9)
    left = pos.select("pos", "id")
    right = pos.select((F.col("pos") - 1).alias("pos"), F.col("x").alias("next_x"))
    joined = left.join(right, "pos", "left")
    assert joined.count() == len(rows)
    got = sorted((r.pos, r.id) for r in pos.select("pos", "id").collect())
    # NULLs last in every column, as SQL orders them
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] is None, r[2] or 0.0, r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(order)]


def test_rank_within_ties(spark):
    df = spark.createDataFrame([(1, "b", 5.0), (2, "b", 5.0), (3, "b", 4.0), (4, "c", 1.0)],
                               "k long, g string, p double")
    got = {r.k: (r.rnk, r.dense_rnk, r.row_num) for r in A.rank_within(df, "g", "p", "k").collect()}
    assert got == {1: (1, 1, 1), 2: (1, 1, 2), 3: (3, 2, 3), 4: (1, 1, 1)}


def test_mixed_time_forms(spark):
    cases = {"2024-3-5 10:22": dt.datetime(2024, 3, 5, 2, 22), "2024/3/5": dt.datetime(2024, 3, 4, 16),
             "2024年3月5日 10:22": dt.datetime(2024, 3, 5, 2, 22), "2024-03-05T10:22:01Z": dt.datetime(2024, 3, 5, 10, 22, 1),
             "1710148993": dt.datetime(2024, 3, 11, 9, 23, 13), "mar-05-24 10:22:01": dt.datetime(2024, 3, 5, 2, 22, 1),
             "2024-02-30": None, "2023-02-29": None, "2024-5-1 24:00": None, "昨天 10:22": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    ts, fmt = parse_mixed_time(F.col("p"))
    got = {r.p: r.ts for r in df.select("p", ts.alias("ts")).collect()}
    assert got == cases


def test_keyword_hits_ignore_blank_words_and_null_text(spark):
    df = spark.createDataFrame([("a", "heavy rain and river"), ("b", None), ("c", "Rain only")], "k string, t string")
    got = {r.k: r.h for r in R.with_hits(df, "t", h=["", "  ", "river", "rain"]).collect()}
    assert got == {"a": ["river", "rain"], "b": [], "c": []}
    assert R.drop_keywords(df, "t", ["river", " "]).count() == 2


def test_long_keyword_lists_match_like_short_ones(spark):
    docs = spark.createDataFrame([(1, "a w49999. and w7."), (2, "nothing"), (3, None)], "id int, text string")
    words = [f"w{i}." for i in range(50_000)]
    found = R.with_hits(docs, "text", h=words).select("id", "h")
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(1, ["w7.", "w49999."]), (2, []), (3, [])]
    assert [r.id for r in R.keep_keywords(docs, "text", words).collect()] == [1]


def test_keyword_lists_in_several_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab "), 12)) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    groups = [tuple("".join(rng.choice(list("ab"), rng.integers(0, 4))) for _ in range(rng.integers(1, 4))) for _ in range(40)]
    want = {i: [g for g, terms in enumerate(groups) if t is not None and all(w in t for w in terms)] for i, t in enumerate(texts)}
    for chars in (10, R.PASS_CHARS):
        monkeypatch.setattr(R, "PASS_CHARS", chars)
        found = R.match_terms(docs, "text", {"some": groups[:25], "rest": groups[25:]}).collect()
        assert {r.id: r.some + [25 + p for p in r.rest] for r in found} == want


def test_ten_thousand_terms_take_one_pass(spark):
    text = " ".join(f"plain words about nothing {i}" for i in range(20_000))
    few, many = (R.TermFinder([(f"term {i} ends",) for i in range(n)]) for n in (10, 10_000))
    spent = {}
    for finder in (few, many, few, many):
        begin = time.process_time()
        assert finder.find(text + " term 9 ends") == [9]
        spent[finder] = min(spent.get(finder, 9), time.process_time() - begin)
    assert spent[many] < 2 * spent[few] + 0.01


def test_more_rules_than_a_plan_can_hold(spark):
    rules = [R.Rule(f"r{i:06d}", (f"<{i}>", "x")) for i in range(60_000)]
    docs = spark.createDataFrame([("<7> x <59999>",), ("<7>",), ("x <7>",)], "t string")
    counts = R.rule_hit_counts(docs, "t", rules)
    assert counts.count() == 60_000
    assert {(r.rule_id, r.n) for r in counts.filter("n > 0").collect()} == {("r000007", 2), ("r059999", 1)}
    tags = [R.TagRule(i, (f"<{i}>", "x", "[7-9]"), f"c{i}") for i in range(60_000)]
    made = R.classify_by_rules(docs.withColumn("code", F.lit(None).cast("string")), "t", "code", tags).collect()
    assert [r.code for r in made] == ["c59999", None, "c7"]


def test_outline_rules_drop_orphans_and_blank_lines(spark):
    lines = ["1->flood", "3-1->rain", "3-1-1->river", "7-1-1->orphan", "", "8->", "x", " 9 -> quake "]
    df = spark.createDataFrame([(x,) for x in lines], "entry string")
    got = {r.rule_id: (r.kind, list(r.terms)) for r in R.outline_rule_table(df).collect()}
    assert got == {"1": ("standalone", ["flood"]), "3-1-1": ("pair", ["rain", "river"]), "9": ("standalone", ["quake"])}


def test_tag_rules_literal_then_regex_in_any_order(spark):
    rules = spark.createDataFrame([(1, "rain&&river", "FLOOD"), (2, "rain", "WET"), (3, "", "NONE"),
                                   (4, "quake&&magnitude [0-9.]+", "QUAKE")], "rule_id int, rule string, code string")
    docs = spark.createDataFrame([("a", "river rose after rain", None), ("b", "quake of magnitude 5.1", "OLD"),
                                  ("c", None, "KEEP"), ("d", "nothing", None)], "row_key string, t string, code string")
    out = {r.row_key: (r.matched_rules, r.codes, r.code, r.changed)
           for r in R.classify_by_rules(docs, "t", "code", R.collect_tag_rules(rules)).collect()}
    assert out == {"a": ([1, 2], ["FLOOD", "WET"], "WET", True), "b": ([4], ["QUAKE"], "QUAKE", True),
                   "c": ([], [], "KEEP", False), "d": ([], [], None, False)}


def test_duplicate_members_are_bounded_and_sorted(spark):
    rows = [(f"k{i:03d}", "hot") for i in range(120)] + [("z1", "solo"), ("e1", ""), ("n1", None), ("u1", "HOT")]
    df = spark.createDataFrame(rows, "row_key string, content_md5 string")
    got = {r.row_key: (r.n_copies, r.members) for r in D.annotate_duplicates(df, limit=50).collect()}
    assert "e1" not in got and "n1" not in got
    assert got["k007"][0] == 120 and got["k007"][1] == [f"k{i:03d}" for i in range(50)]
    assert got["z1"] == (1, ["z1"]) and got["u1"] == (1, ["u1"])


def test_scd2_merge_is_idempotent(spark):
    hist = spark.createDataFrame([(1, "O", dt.date(1996, 5, 1), H.OPEN_END), (2, "F", dt.date(1996, 6, 1), H.OPEN_END)],
                                 "id long, status string, valid_from date, valid_to date")
    changes = spark.createDataFrame([(1, "R"), (3, "O")], "id long, status string")
    day = dt.date(1997, 1, 1)
    once = H.scd2_merge(hist, changes, "id", day, ["status"])
    twice = H.scd2_merge(once, changes, "id", day, ["status"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert (1, "O", dt.date(1996, 5, 1), dt.date(1996, 12, 31)) in a and (1, "R", day, H.OPEN_END) in a


def test_max_dwell_pairs_times(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    rows = [("A", t0), ("A", t0 + dt.timedelta(minutes=45, seconds=59)), ("A", t0 + dt.timedelta(hours=2)),
            ("A", t0 + dt.timedelta(hours=2, minutes=10)), ("A", t0 + dt.timedelta(hours=5)), ("A", t0),
            ("B", t0)]
    df = spark.createDataFrame(rows, "plate string, seen_at timestamp")
    got = {r.plate: (r.n_times, r.max_minutes) for r in DW.max_dwell(df, "plate", "seen_at").collect()}
    assert got == {"A": (5, 45), "B": (1, 0)}
    bands = {r.band: r.n_plates for r in DW.dwell_bands(DW.max_dwell(df, "plate", "seen_at")).collect()}
    assert bands == {"A": 1, "B": 1}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<i", data, i * 4)[0] & 0xFFFFFFFF
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_period_bounds():
    got = {name: (s, e) for name, s, e in H.period_bounds(dt.date(2024, 5, 22))}
    assert got["last_week"] == (dt.date(2024, 5, 13), dt.date(2024, 5, 20))
    assert got["last_month"] == (dt.date(2024, 4, 1), dt.date(2024, 5, 1))
    assert got["last_year"] == (dt.date(2023, 1, 1), dt.date(2024, 1, 1))


def test_approximate_notice_dedup_is_a_subset_of_the_exact_one(spark, sf_dir):
    from pressroom.plans import messages
    exact = messages.stream_notice_dedup(spark, sf_dir)
    full = messages.stream_notice_dedup_approx(spark, sf_dir)
    tiny = messages.stream_notice_dedup_approx(spark, sf_dir, capacity=20, fp_rate=0.2)
    for approx in (full, tiny):
        assert approx.join(exact, ["partition", "offset"], "left_anti").count() == 0
    n_exact = exact.count()
    assert n_exact - full.count() <= 0.001 * n_exact


def test_file_sources_round_trip(spark, tmp_out):
    from pressroom.sources import files
    for label, texts in {"flood": ["rain\nriver", "levee"], "fire": ["smoke"]}.items():
        os.makedirs(os.path.join(tmp_out, "corpus", label))
        for i, t in enumerate(texts):
            with open(os.path.join(tmp_out, "corpus", label, f"{i}.txt"), "w") as fh:
                fh.write(t)
    corpus = {(r.label, r.text) for r in files.read_corpus(spark, os.path.join(tmp_out, "corpus")).collect()}
    assert corpus == {("flood", "rainriver"), ("flood", "levee"), ("fire", "smoke")}
    with open(os.path.join(tmp_out, "vec.csv"), "w") as fh:
        fh.write("a,1,0.5 1.5\nb,2,bad 2\n")
    rows = files.read_delimited(spark, os.path.join(tmp_out, "vec.csv"), "k string, n int, v string",
                                vector_sep=" ", vector_col="v").orderBy("k").collect()
    assert [(r.k, r.n, r.v) for r in rows] == [("a", 1, [0.5, 1.5]), ("b", 2, [None, 2.0])]
    with open(os.path.join(tmp_out, "lines.json"), "w") as fh:
        fh.write('{"a": "x"}\n{"a": null, "b": 3}\n')
    js = files.read_json_lines(spark, os.path.join(tmp_out, "lines.json"), "a string, b long", {"a": "", "b": 0})
    assert sorted((r.a, r.b) for r in js.collect()) == [("", 3), ("x", 0)]
    df = spark.range(10).selectExpr("id", "cast(id as string) as s")
    files.export_files(df, os.path.join(tmp_out, "out"), n_files=3)
    back = spark.read.option("header", True).csv(os.path.join(tmp_out, "out"))
    assert back.count() == 10 and len([f for f in os.listdir(os.path.join(tmp_out, "out")) if f.endswith(".csv")]) == 3
    assert files.read_lines(spark, os.path.join(tmp_out, "lines.json")).count() == 2


def test_neighbours_by_position_match_a_window_with_a_hot_key(spark, monkeypatch):
    from pyspark.sql import Window
    monkeypatch.setattr(A, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(11)
    # a third of the rows belong to one key
    rows = [("hot" if i % 3 == 0 else f"k{rng.integers(0, 40)}", int(rng.integers(0, 500)), i) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    got = A.with_neighbours(df, "k", ["t", "id"], ["t"], "prev_", "next_")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", F.lag("t").over(w).alias("prev_t"), F.lead("t").over(w).alias("next_t"))
    assert sorted(tuple(r) for r in got.select("k", "t", "id", "prev_t", "next_t").collect()) == \
        sorted(tuple(r) for r in want.collect())
    sums = A.positional_sums(df, "k", ["t", "id"], "t", 2, 3)
    want = df.select("k", "t", "id", F.sum("t").over(w.rowsBetween(-2, 0)), F.sum("t").over(w.rowsBetween(0, 3)))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, want.collect()))
    joins = [line for line in sums._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("BroadcastHashJoin [_pid" in j for j in joins)  # only the offsets, one row per partition


def near_items(matrix, k=50):
    """Per row of ``matrix``, the least cosine among its ``k`` nearest rows and how many there are."""
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    near = -np.sort(-(unit @ unit.T), axis=1)[:, :k]
    return unit, [(row[row > 1e-9][-1], int((row > 1e-9).sum())) if row[0] > 1e-9 else (2.0, 0) for row in near]


def _exchanges(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Exchange" in line)
