"""K-means with zone maps against a plain version, on small made-up vectors."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np

from billwise.llm.centroid_clustering import candidates, cluster_vectors, hilbert_keys, zone_map


def plain_k_means(rows: list[tuple[int | None, list[int]]], clusters: int, rounds: int) -> dict:
    digest = lambda i: "z" if i is None else hashlib.sha256(f"3:{i}".encode()).hexdigest()
    data = np.array([v for _, v in rows])
    centroids = [list(v) for _, v in sorted(rows, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    for again in range(rounds + 1):
        distances = np.array([[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in data.tolist()])
        cluster = distances.argmin(1)
        for c in range(len(centroids)) if again < rounds else ():
            if (cluster == c).any():
                centroids[c] = [int(s) // int((cluster == c).sum()) for s in data[cluster == c].sum(0)]
    own = distances.min(1)
    return sorted((-1 if i is None else i, int(c), int(d), int(own[cluster == c].sum()), int(own.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(rows, cluster, own))


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    middles = rng.integers(-900, 900, (6, 5))
    rows = [(i, (middles[i % 6] + rng.integers(-40, 40, 5)).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 1300)] + [rows[5], rows[5], (None, rows[7][1])]  # copies and ties
    odd = [(2000, None), (2001, [1, 2]), (2002, [1, None, 3, 4, 5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(5)
    got = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, cluster_vectors(table, 5, rounds=4).collect()))
    assert got == plain_k_means(rows, 8, 4)
    assert cluster_vectors(table.limit(0), 5).count() == 0
    assert cluster_vectors(table.where("vec_id < 3"), 5).where("distance = 0").count() == 3


def test_neighbours_on_the_curve_differ_in_one_step():
    for dim, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dim)))
        keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_boxes_leave_few_candidates(spark):
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (8, 6))
    rows = [(i, (middles[i % 8] + rng.integers(-30, 30, 6)).tolist()) for i in range(16_000)]
    blocks = zone_map(spark.createDataFrame(rows, "id long, v array<long>"), 6).select("low", "high").collect()
    left = [len(candidates(*(np.frombuffer(c, np.int64) for c in b), middles)) for b in blocks]
    assert len(blocks) >= 60 and np.mean(left) < 3
