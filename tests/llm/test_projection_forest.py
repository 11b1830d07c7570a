"""Nearest neighbours found by the forest against all inner products, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from billwise.llm import projection_forest


def by_brute_force(rows: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple[float, int]]]:
    return {q: sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q)[:k] for q in queries}


def found(table, k: int, **options) -> dict[int, list[tuple[float, int]]]:
    neighbours: dict[int, list[tuple[float, int]]] = {}
    rows = projection_forest.nearest(table, F.col("vec_id") % 20 == 0, k, **options).collect()
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        neighbours.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(neighbours[r["query_id"]])
    return neighbours


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF_ROWS", 150)
    monkeypatch.setattr(projection_forest, "PART_ROWS", 200)
    monkeypatch.setattr(projection_forest, "_MERGE_ROWS", 900)
    rng = np.random.default_rng(8)
    rows = {i: rng.normal(size=12) * rng.uniform(0.5, 2) for i in range(3000)}
    rows |= {i: rows[17] for i in range(3000, 3600)}  # many copies in one leaf
    odd = [(-1, None), (-2, [0.0] * 12), (-3, [float("nan")] * 12), (-4, [None] * 12), (-5, [float("inf")] * 12), (-20, [1.0]),
           (None, [1.0] * 12), (40, rows[40].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()] + odd, "vec_id long, embedding array<double>")
    got, want = found(table, 10), by_brute_force(rows, list(range(0, 3600, 20)), 10)
    assert got.keys() == want.keys()
    for q, near in got.items():
        assert near == sorted(near) and len(near) == 10
        assert all(abs(-score - rows[q] @ rows[i]) < 1e-12 for score, i in near)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_few_vectors_are_all_found(spark):
    rows = {i: np.array([1.0, i, -i]) for i in range(15)}
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()], "vec_id long, embedding array<float>, rank int")
    assert found(table, 20) == by_brute_force(rows, [0], 20)
    assert found(table.limit(0), 20) == {} and found(table.where("vec_id = 0"), 20) == {}


def test_a_search_leaves_most_of_clustered_data_unread():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(64, 32))
    data = np.concatenate([m + 0.05 * rng.normal(size=(128, 32)) for m in middles])
    forest = projection_forest.Forest.fit(data, np.linalg.norm(data, axis=1).max(), 64 * 2048, 20, 0.95, 8, 1)
    forest.sizes = np.stack([np.bincount(leaf, minlength=2**forest.depth) for leaf in forest.leaves(data)])
    heights = forest.project(forest.direct(data[::64]))
    read = [sum(forest.sizes[leaf] for leaf in forest.search(heights[:, :, q], 200)) for q in range(heights.shape[2])]
    assert np.mean(read) < 0.5 * len(data)
