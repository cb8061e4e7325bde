"""Text operators against brute force, on small rows made up for the tests."""

import contextlib
import hashlib
import io
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pressroom.llm import decontamination, language, lines, pieces, privacy, recompression, simhash, toxicity, urls

WORDS = [f"w{i}" for i in range(60)]


def passage(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, 60, n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = passage(1, 70)
    rows = [(1, passage(2, 40) + " " + shared), (2, shared + "\n" + passage(3, 300)), (3, None), (4, ""), (5, " \t\n"),
            (6, "a " * 50), (7, "a " * 90 + "b"), (8, shared), (9, shared), (10, passage(3, 300)), (11, "one"),
            (12, passage(1, 69) + " x"), (13, "É▁  x\n\n😀" + "z" * 200), (14, passage(5, 12))]
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, key string, row int")


def test_shared_passages_match_brute_force(docs):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    first = {}
    for i, words in sorted(texts.items()):
        for p in range(len(words) - 12):
            first.setdefault(tuple(words[p:p + 13]), i)
    for row in recompression.remove_shared_passages(docs).collect():
        words, gone = texts[row.doc_id], set()
        for p in range(len(words) - 12):
            if first[tuple(words[p:p + 13])] < row.doc_id:
                gone.update(range(p, p + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_shared_passages_shuffle_texts_once(spark, tmp_out):
    path = os.path.join(tmp_out, "texts")
    spark.range(3).selectExpr("id AS doc_id", "'a b' AS text").write.parquet(path)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            recompression.remove_shared_passages(spark.read.parquet(path)).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(re.findall(r"\) Exchange\nInput [^\n]*\btext#", plan.getvalue())) == 1


def test_benchmark_passages_match_brute_force(spark, docs):
    items = [(1, passage(1, 40).upper()), (2, "one"), (3, None), (4, "..."), (5, "a a a"), (6, passage(1, 30))]
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        words = pattern.findall((text or "").lower())
        k = min(13, len(words))
        for p in range(len(words) - k + 1 if k else 0):
            windows[tuple(words[p:p + k])].add(str(i))
    texts = {r.doc_id: pattern.findall((r.text or "").replace("É", "é").lower()) for r in docs.collect()}
    for row in found.collect():
        words, hit, those = texts[row.doc_id], set(), set()
        for window, of in windows.items():
            for p in range(len(words) - len(window) + 1):
                if tuple(words[p:p + len(window)]) == window:
                    hit.update(range(p, p + len(window)))
                    those |= of
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(those)), row.doc_id
        assert sum(s.end - s.start for s in row.spans) == len(hit)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_simhash_groups_match_brute_force(docs):
    prints = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(words[p:p + 3]) for p in range(max(len(words) - 2, min(1, len(words))))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    for row in simhash.near_duplicates(docs).collect():
        assert (row.bits % (1 << 64), row.component_id) == (prints[row.doc_id], group[row.doc_id])
    assert simhash.drop_near_duplicates(docs).count() == len(set(group.values()))


def test_bk_tree_links_connect_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 8)  # many trees for one shard
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 20)
    values = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (15, 2))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)

    def groups(pairs):
        top = {v: v for v in values}
        for _ in range(20):
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    assert groups([(r.a, r.b) for r in links]) == groups(
        [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])


def test_repeated_line_runs_go_and_columns_stay(spark):
    block = "\n".join(f"this is line number {i} of the block" for i in range(4))
    long = "l" * 300
    rows = [(1, f"start\n{block}\nend", 5), (2, f"{block}\nother", 6), (3, None, 7), (4, "", 8), (5, f"{long}\n{long}", 9),
            (6, "\n\n\n\n\n", 1), (7, "this is line number 1 of the block", 2), (None, block, 3)]
    made = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _key int"), removed="gone")
    assert {(r.doc_id, r.text, r._key, r.gone) for r in made.collect()} == {
        (1, rows[0][1], 5, 0), (2, "other", 6, 4), (3, None, 7, 0), (4, "", 8, 0), (5, long, 9, 1),
        (6, rows[5][1], 1, 0), (7, rows[6][1], 2, 0), (None, block, 3, 0)}


def test_repeated_line_runs_match_brute_force(spark):
    rng = np.random.default_rng(4)
    pool = ["", "", "a", "bc", "d" * 19, "e" * 30, "f" * 59, "g" * 60, "h" * 190] + [f"only {i}" for i in range(6)]
    texts = [[pool[i] for i in rng.integers(0, len(pool), rng.integers(1, 14))] for _ in range(40)]
    items = [f"item {i}" for i in range(12)]  # a list of short lines
    texts += [["x", *items, ""], ["", *items, "", "y"], ["h" * 178, "i" * 190, "z"], ["h" * 178, "i" * 190], ["q"] * 70]
    gone = [set() for _ in texts]
    for b, later in enumerate(texts):
        for a, earlier in enumerate(texts[:b + 1]):
            for shift in range(1 - len(earlier), len(later)) if a < b else range(1, len(later)):
                run = []
                for i in range(max(0, shift), len(later) + 1):
                    if i < len(later) and i - shift < len(earlier) and later[i] == earlier[i - shift]:
                        run.append(i)
                        continue
                    if sum(len(later[j]) for j in run) >= 60:
                        gone[b].update(run)
                    run = []
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    for row in lines.remove_repeated_lines(table, removed="gone").collect():
        kept = "\n".join(x for i, x in enumerate(texts[row.doc_id]) if i not in gone[row.doc_id])
        assert (row.text, row.gone) == (kept, len(gone[row.doc_id])), row.doc_id


def test_base_spans_are_checked(spark):
    # made-up addresses and numbers
    text = "é a@b.co x@y@z.com 1.2.3.4 1.2.3.999, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12 " + "9" * 5000
    rows = privacy.find_private_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    found = {r.doc_id: r.base.asDict() for r in rows.collect()}
    assert {k: [s.value for s in v] for k, v in found[1].items()} == {
        "email": ["a@b.co", "y@z.com"], "ip": ["1.2.3.4"], "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 010-9999 +12"[:17]]}
    assert all(text[s.start:s.end] == s.value for spans in found[1].values() for s in spans)
    assert not any(found[2].values()) and not any(found[3].values())


def test_private_data_is_learned_from_every_text(spark):
    # made-up keys; the only ones that teach anything are in a few of many texts
    rows = [(i, f"plain words number{'x' * (i % 9)}longer 1234567{i}") for i in range(6000)]
    rows += [(6000 + i, f"password: k3y{i}Zq8Lm2Xv{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "key long, text string")
    learned = privacy._labelled(docs).groupBy("label").agg(F.sum("n").alias("n")).collect()
    assert {r.label: r.n for r in learned} == {0: 12000, 1: 4}
    assert privacy.fit_candidates(docs) is not None


def test_pieces_decode_to_the_text_and_follow_their_weights(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.encode(docs, vocabulary)
    for row in pieces.decode(encoded, vocabulary).collect():
        assert row.decoded == row.text
    assert sorted(encoded.collect()) == sorted(pieces.encode(docs.repartition(3), vocabulary).collect())
    n, weight = 20000, dict(zip([vocabulary.content[i] for i in vocabulary.ids], vocabulary.weights, strict=True))
    ids, first = pieces.sample_pieces(*_bytes(["the"] * n), np.arange(n).astype(np.uint64), vocabulary)
    seen = Counter(tuple(vocabulary.content[i] for i in ids[a:b]) for a, b in zip(first, first[1:], strict=False))
    ways = [(b"the",), (b"th", b"e"), (b"t", b"he"), (b"t", b"h", b"e")]
    chances = [np.prod([weight[p] for p in way]) for way in ways]
    for way, chance in zip(ways, chances, strict=True):
        assert abs(seen[way] / n - chance / sum(chances)) < 0.01


def _bytes(texts):
    from pressroom.llm.words import text_bytes
    return text_bytes(pa.array(texts))


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), (None, "block")],
                                  "rule string, verdict string")
    cases = {"https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/e": ("example.net", "/e", "net/", "block"), "http://net": ("net", "", None, "allow"),
             "http://xnet/": ("xnet", "/", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, host string")
    made = urls.judge_urls(pages, rules).collect()
    assert len(made) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in made)


def test_toxicity_and_language_on_held_out_rows(spark):
    # two made-up languages, and made-up insults in one text of five
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        tongue = ("ka", "lo")[i % 2]
        words = [tongue + "".join(rng.choice(list("aeiou"), 3)) for _ in range(30)]
        if i % 5 == 0:
            words[3:5] = ["grumbus", "snotfly"]
        rows.append((i, " ".join(words), tongue, int(i % 5 == 0)))
    rows += [(1000, None, "ka", 0), (1001, "123 !", "lo", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    truth = {r[0]: r for r in rows}
    scores = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    assert all((r.score >= 0.3) == (truth[r.doc_id][3] == 1) for r in scores) and any(r.held_out for r in scores)
    for row in language.predict_language(table).collect():
        assert row.lang_pred == (truth[row.doc_id][2] if row.doc_id < 1000 else "und")


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert recompression.remove_shared_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert privacy.find_private_data(none).count() == 0
    assert decontamination.find_benchmark_passages(docs, items).filter("n_hit > 0").count() == 0
    assert toxicity.score_toxicity(docs, labels).filter("score >= 0.3").count() == 0


def test_numbers_and_addresses_begin_where_their_digits_begin(spark):
    # numbers made up for this test
    texts = ["1.2.3.4.5.6.7.8 x10.0.0.1", "a1234567 12-34 (56) 78", "1234567é7654321", "1.2.3", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, text string")
    found = df.select("k", *(privacy._spans(F.col("text"), p)["value"].alias(n)
                             for n, p in (("ip", privacy.PATTERNS["ip"]), ("number", privacy.NUMBER)))).orderBy("k").collect()
    assert [r.ip for r in found] == [["1.2.3.4", "5.6.7.8", "10.0.0.1"], [], [], [], [], []]
    assert [r.number for r in found] == [["1.2.3.4.5.6.7.8"], ["1234567 12-34 (56) 78"], ["1234567", "7654321"], [], [], []]
