"""Vector codes, quality scores and word runs against brute force and held-out rows, on rows made up for the tests."""

import numpy as np
import pytest

from pressroom.llm import codes, jobs, periods, quality


def brute_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((k, v) for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    cut = np.array([np.floor(np.array(v) * 4096).astype(int).reshape(parts, -1) for _, v in kept])
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        best = far.argmin(-1)
        for part in range(parts if turn < rounds else 0):
            for entry in range(books.shape[1]):
                own = cut[best[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return books, {k: (b.tolist(), int(f.min(-1).sum())) for (k, _), b, f in zip(kept, best, far, strict=True)}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 24) / 7).tolist()) for i in range(300)]
    rows += [(i + 300, rows[i % 5][1]) for i in range(200)]  # copies and ties
    rows += [(600, None), (601, [float("nan")] * 24), (602, [None] + [0.0] * 23), (603, [float("inf")] * 24), (-1, [0.0] * 24)]
    return rows, spark.createDataFrame([(k, v, k % 3, "x") for k, v in rows],
                                       "vec_id long, embedding array<double>, label long, codes string")


def test_codes_match_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(codes, "BLOCK", 7)  # many blocks in one trie
    rows, table = vectors
    books = codes.fit_codebooks(table.repartition(5))
    want, coded = brute_codes(rows)
    assert (books == want).all()
    made = codes.encode(table, books, keep=["vec_id", "label"])
    assert {r.vec_id: (r.codes, r.error) for r in made.collect()} == coded
    for row in codes.decode(made, books).limit(20).collect():
        assert np.allclose(row.decoded, np.concatenate([books[p, c] for p, c in enumerate(row.codes)]) / codes.SCALE)


def test_trie_shares_beginnings():
    parts = np.random.default_rng(1).integers(0, 3, (500, 4))
    trie, leaf, counts = codes.build_trie(parts)
    assert (trie.leaves == np.unique(parts, axis=0)).all() and (trie.leaves[leaf] == parts).all() and counts.sum() == 500
    assert [int(b) for b in trie.branch[1:]] == [int(np.flatnonzero(a != b)[0]) for a, b in
                                                 zip(trie.leaves, trie.leaves[1:], strict=False)]


def test_codes_of_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    none = spark.createDataFrame([], kind)
    assert codes.encode(none, codes.fit_codebooks(none)).count() == 0
    few = spark.createDataFrame([(None, [1.0] * 9), (1, [0.5]), (1, [0.5]), (2, []), (3, None)], kind)
    books = codes.fit_codebooks(few)
    assert books.shape == (8, 4, 2)
    assert sorted((r.vec_id or 0, r.error) for r in codes.encode(few, books).collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    with pytest.raises(Exception, match="beyond"):
        codes.fit_codebooks(spark.createDataFrame([(1, [1e30])], kind))


def brute_runs(words, least=24):
    words, runs = np.array(words), {}
    for q in range(1, len(words) // 3 + 1):
        same = np.concatenate([[0], words[q:] == words[:-q], [0]]).astype(int)
        for start, end in np.flatnonzero(np.diff(same)).reshape(-1, 2):
            if end - start + q >= max(least, 3 * q):
                runs.setdefault((int(start), int(end - start + q)), q)
    return sorted((s, n, q) for (s, n), q in runs.items())


def test_runs_match_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(300):
        kinds, made = int(rng.integers(1, 5)), []
        while sum(map(len, made)) < 250:
            unit = np.tile(rng.integers(0, kinds, rng.integers(1, 30)), rng.integers(1, 4))
            made.append(np.tile(unit, rng.integers(1, 7)))
        words = np.concatenate(made)
        found = periods.find_runs(np.append(np.unique(words, return_inverse=True)[1], len(words)))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == brute_runs(words), words.tolist()


def test_runs_go_after_their_first_period(spark):
    long = " ".join(f"w{i}" for i in range(40_000))
    cases = {1: ("a b c\n" * 8 + "d", [(0, 24, 3)], "a b c d"), 2: ("a b c " * 7 + "a b", [], "a b c " * 7 + "a b"),
             3: (None, [], ""), 4: (" \t", [], ""), 5: (f"{long} " * 3, [(0, 120_000, 40_000)], long),
             6: ("x " * 24, [(0, 24, 1)], "x"), 7: ("é \U0001f600 " * 12, [(0, 24, 2)], "é \U0001f600")}
    rows = [(k, t, "clash", 0) for k, (t, _, _) in cases.items()] + [(1, cases[1][0], "again", 1), (None, "x", "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, key int")
    made = periods.collapse_runs(table)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in made.collect()]
    assert len(found) == len(rows) and (None, [], "x") in found
    assert all((runs, text.strip()) == (cases[k][1], cases[k][2].strip()) for k, runs, text in found if k)
    top = {r.doc_id: r for r in periods.summarize_runs(made).collect()}
    assert top[1][1:6] == (1, 0, 24, 3, 8000) and top[3][1:6] == (0, None, None, None, None)
    assert periods.collapse_runs(table.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 9))) for _ in range(rng.integers(20, 200))]
        if i % 4 == 0:  # junk: shouted, or full of symbols
            words = [w.upper() + "!!" for w in words] if i % 8 else [w + "&&&" for w in words]
        rows.append((i, " ".join(words) + ".", int(i % 4 > 0)))
    table = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 1), (1001, "", None)],
                                  "doc_id long, text string, quality int")
    found = quality.score_quality(table.drop("quality"), table.select("doc_id", "quality")).collect()
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found)
    judged = [(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in found if r.held_out and r.doc_id < 600]
    assert len(judged) > 80 and np.mean(judged) > 0.98


def test_quality_with_one_class_or_none(spark):
    table = spark.createDataFrame([(i, "some words") for i in range(10)], "doc_id long, text string")
    for mark, score in ((1, 1.0), (0, 0.0), (None, 0.0)):
        labels = spark.createDataFrame([(i, mark) for i in range(10)], "doc_id long, quality int")
        assert {r.score for r in quality.score_quality(table, labels).collect()} == {score}
    assert quality.score_quality(table.limit(0), labels).count() == 0


def test_shrunk_covariance_can_be_inverted():
    flat = np.zeros((4, 4))
    flat[0, 0] = 2.0
    assert np.linalg.eigvalsh(quality.shrink(flat, 12.0, 50)).min() > 0


def test_vector_codes_job_sums_errors_by_label(spark, vectors, tmp_out):
    vectors[1].drop("codes").withColumn("label", vectors[1].label.cast("int")).write.parquet(f"{tmp_out}/embeddings.parquet")
    made = jobs.vector_codes(spark, tmp_out).collect()
    for row in made:
        assert row.label_error == sum(r.error for r in made if r.vec_id % 3 == row.vec_id % 3)
        assert len(row.code) == 16 and len(row.codebooks_sha256) == 64
