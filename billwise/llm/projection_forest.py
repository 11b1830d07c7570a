"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Every tree halves the vectors again and again: each level has a random direction, and
each node splits at the median of its vectors' projections.  A query descends all trees
through one priority queue, always into the subtree that it is farthest inside of or
least far outside of, until the next one lies farther outside than ``reach``.  The rows
of all leaves found are then scored exactly.

Trees are fitted on at most ``SAMPLE_ROWS`` vectors, but every vector is filed in every
tree.  ``reach`` is measured, not set: it is the distance within which the wanted share
of true neighbours is found in the sample.  Inner products are turned into angles by
one more component that gives all vectors the same length.

A leaf of more than ``PART_ROWS`` vectors is dealt out in parts, so one that holds much
of the table is searched by many tasks; the queries of a part stream past it.  A task
merges what its parts find for a query before passing it on.

Edge cases: vectors that are NULL, zero or hold a NULL, NaN or infinite component take
no part, nor do those of another length than most; an id that occurs more than once
counts once, with its smallest vector; ties go to the smaller id; with k candidates or
fewer all are found; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.session import ship_package

TREES = 8
SAMPLE_ROWS = 8192
LEAF_ROWS = 1024
PART_ROWS = 16384
MAX_DEPTH = 10  # at least 8 sample rows a leaf
RECALL = 0.95
_QUERY_ROWS = 512
_MERGE_ROWS = 1 << 20  # found rows that a task holds before it merges them


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Forest:
    """Directions of every level and split values of every node, by tree."""

    longest: float
    depth: int
    directions: np.ndarray  # tree, level, component
    splits: np.ndarray  # tree, node; the children of node n are 2n + 1 and 2n + 2
    reach: float = -math.inf
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # vectors per tree and leaf

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, rows: int, k: int, recall: float, trees: int, seed: int) -> Forest:
        """A forest for ``rows`` vectors whose queries ask for the k nearest."""
        rng = np.random.default_rng(seed)
        depth = min(MAX_DEPTH, max(2, math.ceil(math.log2(max(1, rows / LEAF_ROWS)))))
        directions = rng.normal(size=(trees, depth, sample.shape[1] + 1))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        forest = cls(longest, depth, directions, np.zeros((trees, 2**depth - 1)))
        projected = forest.project(forest.lift(sample))
        for tree, heights in enumerate(projected):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                for n in np.unique(node):
                    forest.splits[tree, n] = np.median(heights[level, node == n])
                node = 2 * node + 1 + (heights[level] > forest.splits[tree, node])
        forest.reach = forest._measured_reach(sample, max(1, round(k * len(sample) / rows)), recall)
        return forest

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of length 1 whose angles to a query order them as their inner products do."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))])

    @staticmethod
    def direct(queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(1, keepdims=True)
        return np.column_stack([scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.zeros(len(queries))])

    def project(self, lifted: np.ndarray) -> np.ndarray:
        return self.directions @ lifted.T

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector (column) in every tree (row)."""
        projected, trees = self.project(self.lift(vectors)), np.arange(len(self.splits))[:, None]
        node = np.zeros((len(self.splits), len(vectors)), np.int64)
        for level in range(self.depth):
            node = 2 * node + 1 + (projected[:, level] > self.splits[trees, node])
        return node - (2**self.depth - 1)

    def _measured_reach(self, sample: np.ndarray, k: int, recall: float) -> float:
        """How far outside of a leaf queries must look to find the share ``recall`` of their k nearest in the sample."""
        asked = sample[:400]
        if len(sample) < 2:
            return -math.inf
        scores = asked @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
        projected, leaves = self.project(self.direct(asked)), self.leaves(sample)
        inside = np.full(near.shape, -np.inf)
        for tree, leaf in enumerate(leaves):
            node, margin = leaf[near] + 2**self.depth - 1, np.full(near.shape, np.inf)
            for level in range(self.depth - 1, -1, -1):
                parent = (node - 1) // 2
                ahead = projected[tree, level][:, None] - self.splits[tree, parent]
                margin, node = np.minimum(margin, np.where(node % 2 == 0, ahead, -ahead)), parent
            inside = np.maximum(inside, margin)
        return float(np.quantile(inside, 1 - recall))

    def search(self, heights: np.ndarray, enough: int) -> list[tuple[int, int]]:
        """(tree, leaf) of all leaves within reach, nearest first, and more until they hold ``enough`` rows."""
        queue = [(-math.inf, tree, 0, 0) for tree in range(len(self.splits))]
        found, rows, first_leaf = [], 0, 2**self.depth - 1
        while queue and (-queue[0][0] >= self.reach or rows < enough):
            outside, tree, node, level = heapq.heappop(queue)
            if node >= first_leaf:
                found.append((tree, node - first_leaf))
                rows += int(self.sizes[tree, node - first_leaf])
                continue
            ahead = float(heights[tree, level] - self.splits[tree, node])
            heapq.heappush(queue, (max(outside, ahead), tree, 2 * node + 1, level + 1))
            heapq.heappush(queue, (max(outside, -ahead), tree, 2 * node + 2, level + 1))
        return found


def best_of_part(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best among ``vectors``, itself left out.

    A matrix product picks them; scores are then summed alike for every pair, so equal vectors tie exactly.
    """
    rough = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    take = min(k, len(ids))
    picked = np.argpartition(-rough, take - 1, axis=1)[:, :take]
    least = np.take_along_axis(rough, picked, 1).min(1, keepdims=True)
    slack = 1e-12 * np.linalg.norm(queries, axis=1, keepdims=True) * np.linalg.norm(vectors, axis=1).max()
    ties = (rough >= least - slack).sum(1) > take
    rows, columns = np.repeat(np.flatnonzero(~ties), take), picked[~ties].ravel()
    parts = [(query_ids[rows], ids[columns], (queries[rows] * vectors[columns]).sum(1), rough[rows, columns])]
    for q in np.flatnonzero(ties):
        near = np.flatnonzero(rough[q] >= least[q] - slack[q])
        scores = (queries[q] * vectors[near]).sum(1)
        best = np.lexsort((ids[near], -scores, rough[q, near] == -np.inf))[:k]
        parts.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best], rough[q, near[best]]))
    asked, found, scores, shown = (np.concatenate(p) for p in zip(*parts))
    return asked[shown > -np.inf], found[shown > -np.inf], scores[shown > -np.inf]


def merged(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query id, id, score) of every query, each pair once."""
    asked, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    new = np.concatenate([[True], (np.diff(asked) != 0) | (np.diff(ids) != 0)])[:len(asked)]
    asked, ids, scores = asked[new], ids[new], scores[new]
    rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
    return asked[rank < k], ids[rank < k], scores[rank < k]


def nearest(vectors: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "embedding",
            recall: float = RECALL, trees: int = TREES, seed: int = 7) -> DataFrame:
    """The k highest inner products found for each query among all other vectors: query_id, rank, ``key``, score."""
    spark = vectors.sparkSession
    ship_package(spark)
    result = f"query_id long, rank int, `{key}` long, score double"

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    usable = (vectors.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias("v"))
              .where(F.col(key).isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
              .groupBy(key).agg(F.min("v").alias("v")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usual = usable.groupBy(F.size("v").alias("dim")).agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("longest")) \
        .orderBy(F.desc("rows"), "dim").first()
    if usual is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("v") == usual["dim"])
    sample = usable.orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).select("v").collect()
    forest = Forest.fit(np.array([r["v"] for r in sample]), usual["longest"], usual["rows"], k, recall, trees, seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((trees, 2**forest.depth), np.int64)
        for batch in batches:
            for tree, leaf in enumerate(forest.leaves(_matrix(batch["v"]))):
                sizes[tree] += np.bincount(leaf, minlength=sizes.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(range(sizes.size)), pa.array(sizes.ravel())], names=["leaf", "n"])

    counted = usable.select("v").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect()
    forest.sizes = np.array([n for _, n in sorted(map(tuple, counted))]).reshape(trees, -1)
    parts = np.maximum(1, -(-forest.sizes // PART_ROWS))
    first_part = np.cumsum(parts).reshape(parts.shape) - parts

    def sent(batch: pa.RecordBatch, rows: np.ndarray, part: np.ndarray, asks: bool) -> pa.RecordBatch:
        chosen = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.full(len(rows), asks)), chosen["id"], chosen["v"]],
                                          names=["part", "asks", "id", "v"])

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            for tree, leaf in enumerate(forest.leaves(_matrix(batch["v"]))):
                part = first_part[tree, leaf] + dealt.astype(np.int64) % parts[tree, leaf]
                yield sent(batch, np.arange(len(part)), part, False)

    def file_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = forest.project(forest.direct(_matrix(batch["v"])))
            for start in range(0, batch.num_rows, _QUERY_ROWS):
                rows, part = [], []
                for row in range(start, min(start + _QUERY_ROWS, batch.num_rows)):
                    for leaf in forest.search(heights[:, :, row], trees * (k + 1) + 1):  # then some tree gave over k others
                        part.append(first_part[leaf] + np.arange(parts[leaf]))
                        rows.append(np.full(parts[leaf], row))
                yield sent(batch, np.concatenate(rows), np.concatenate(part), True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ids, matrix = -1, [], np.zeros(0, np.int64), None
        found, waiting = [], 0

        def passed_on(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["query_id", key, "score"])

        for batch in batches:
            part, asks, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("part", "asks", "id"))
            values = _matrix(batch["v"])
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(part)]):
                if part[low] != current:
                    current, held, matrix = part[low], [], None
                if not asks[low]:
                    held.append((own[low:high], values[low:high]))
                    continue
                if matrix is None and held:
                    ids, matrix = (np.concatenate(x) for x in zip(*held))
                for at in range(low, high, _QUERY_ROWS) if held else ():
                    to = min(high, at + _QUERY_ROWS)
                    found.append(best_of_part(values[at:to], own[at:to], matrix, ids, k))
                    waiting += len(found[-1][0])
                    if waiting > _MERGE_ROWS:
                        found = [merged(found, k)]
                        waiting = len(found[0][0])
                        if waiting > _MERGE_ROWS // 2:  # too many queries to hold
                            yield passed_on(found[0])
                            found, waiting = [], 0
        if found:
            yield passed_on(merged(found, k))

    filed = "part long, asks boolean, id long, v array<double>"
    named = usable.select(F.col(key).alias("id"), "v")
    queries = usable.where(is_query).select(F.col(key).alias("id"), "v")
    scored = (named.mapInArrow(file_rows, filed).unionByName(queries.mapInArrow(file_queries, filed))
              .repartition(F.col("part")).sortWithinPartitions("part", "asks")
              .mapInArrow(score, f"query_id long, `{key}` long, score double"))
    # Several trees may find the same vector; it then has the same rank each time.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(key)))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])
            .select("query_id", "rank", key, "score"))
