"""Near-duplicate vectors against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from pressroom.llm import vectors


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    rows = [(int(i), (base[i % 30] + rng.standard_normal(16) * 0.08 * (i % 4)).tolist(), int(i % 30) % 3)
            for i in range(240)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, base[0].tolist(), None),
           (504, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([k for *_, k in rows])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 10**6).min(1))
    expected = {i: (int(near[i].sum()), int(group[i]), group[i] == i) for i in range(len(rows))}
    expected |= {i: (0, i, True) for i, *_ in odd}
    made = vectors.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in made} == expected
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_between_groups_with_full_lists_are_found(spark):
    rng = np.random.default_rng(7)
    ends = np.eye(24)[0], np.eye(24)[0] * 0.985 + np.eye(24)[1] * np.sqrt(1 - 0.985 ** 2)
    units = np.concatenate([end + rng.standard_normal((40, 24)) * 0.001 for end in ends])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)],
                                  "vec_id long, embedding array<double>, label int")
    made = vectors.near_duplicate_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in made} == {(79, 0)}


def test_a_search_that_misses_links_fails(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TURNS", 1)
    monkeypatch.setattr(vectors, "_audit", lambda *_: 0.5)
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1)],
                                  "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError):
        vectors.near_duplicate_vectors(table)
