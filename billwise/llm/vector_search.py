"""Exact top-k inner-product search with vector-approximation files.

Vectors are packed into blocks.  Beside its exact vectors, a block keeps a
coarse cell number per component.  A search first scans only the cells, which
bound every score from above and below, and then reads exact vectors in the
order of their upper bounds until no unread vector can enter the k best.

Query blocks meet groups of candidate blocks pairwise, so neither side is ever
gathered whole; each pair passes on at most k rows a query.  A group has about the
same number of blocks however many vectors there are, and a pair is scored a few
queries at a time, so a task needs the same memory for any number of vectors.

Edge cases: vectors that are NULL or hold a NULL, NaN or infinite component take
no part; an id that occurs more than once counts once, with its smallest vector;
vectors are only compared with vectors of the same length; ties go to the smaller
id; with fewer than k candidates all are returned.  Scores are exact below 2 ** 53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.packing import pack, unpack
from billwise.session import ship_package

BLOCK_ROWS = 4096
# Candidate blocks that meet the queries together; a join keeps them all in memory.
BLOCKS_PER_GROUP = 16
QUERIES_AT_ONCE = 256
CELLS = 16


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for every component; NULL for a vector that takes no part."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, usable), F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def _cells(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of every component, and the lowest and highest value in each cell of each dimension."""
    low, high = exact.min(0), exact.max(0)
    width = np.maximum(1, -(-(high - low + 1) // CELLS))
    edges = low + np.arange(CELLS)[:, None] * width
    return ((exact - low) // width).astype(np.uint8), edges, edges + width - 1


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length: ids, exact vectors, cells and cell edges."""
    waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}

    def block(dim: int) -> pa.RecordBatch:
        ids, parts = waiting.pop(dim)
        exact = np.array(parts, np.int64).reshape(len(ids), dim)
        cells, low, high = _cells(exact)
        return pa.RecordBatch.from_pylist([{
            "dim": dim, "ids": np.array(ids, np.int64).tobytes(), "exact": pack(exact, "<i8"), "cells": pack(cells, "u1"),
            "edges": np.stack([low, high]).astype(np.int64).tobytes()}])

    for batch in batches:
        for i, v in zip(batch["id"].to_pylist(), batch["v"]):
            values = v.values.to_numpy()
            ids, parts = waiting.setdefault(len(values), ([], []))
            ids.append(i)
            parts.append(values)
            if len(ids) == BLOCK_ROWS:
                yield block(len(values))
    for dim in list(waiting):
        yield block(dim)


def search_block(queries: np.ndarray, exact: np.ndarray, cells: np.ndarray, edges: np.ndarray, ids: np.ndarray,
                 query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of each query's k best in one block."""
    dims = np.arange(exact.shape[1])
    low, high = (e[cells, dims].astype(np.float64) for e in edges)
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(first, first + QUERIES_AT_ONCE)
        yield from _search_cells(queries[some], exact, low, high, ids, query_ids[some], k)


def _search_cells(queries: np.ndarray, exact: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray,
                  query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """:func:`search_block` given the lowest and highest value that each component can have by its cell."""
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    most = up @ high.T + down @ low.T
    least = up @ low.T + down @ high.T
    for q, query in enumerate(queries):
        own = ids == query_ids[q]
        bound = np.where(own, -np.inf, most[q])
        floor = np.where(own, -np.inf, least[q])
        left = len(ids) - int(own.sum())
        if not left:
            continue
        if left > k:  # k vectors score at least this much, so lower bounds are out
            sure = np.partition(floor, -k)[-k]
            order = np.flatnonzero(bound >= sure)
        else:
            order = np.flatnonzero(~own)
        order = order[np.argsort(-bound[order], kind="stable")]
        read, step = 0, 4 * k
        scores = np.zeros(0, np.int64)
        while read < len(order):
            scores = np.concatenate([scores, exact[order[read:read + step]] @ query])
            read, step = min(read + step, len(order)), 2 * step
            if read < len(order) and len(scores) >= k and np.partition(scores, -k)[-k] > bound[order[read]]:
                break
        near = order[:read]
        best = np.lexsort((ids[near], -scores))[:k]
        yield int(query_ids[q]), ids[near][best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k highest inner products of each query among all other vectors.

    ``vector`` holds arrays of whole numbers.  Returns query_id, rank (from 1), the neighbour's ``key`` and score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 -(-vectors.count() // (BLOCK_ROWS * BLOCKS_PER_GROUP)))
    usable = (vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("v")))
    ddl = "dim long, ids binary, exact binary, cells binary, edges binary"
    blocks = usable.mapInArrow(_pack, ddl).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = (usable.withColumnRenamed("id", key).where(is_query).withColumnRenamed(key, "id")
             .mapInArrow(_pack, ddl).select("dim", F.col("ids").alias("query_ids"), F.col("exact").alias("queries")))
    # Spark takes the repeated query blocks for as small as one copy of them, and would send them all through its driver.
    pairs = (asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
             .join(blocks.hint("merge"), ["group", "dim"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                dim = row["dim"]
                ids, query_ids, edges = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids", "edges"))
                exact, queries = (unpack(row[c], "<i8").reshape(-1, dim) for c in ("exact", "queries"))
                found = list(search_block(queries, exact, unpack(row["cells"], "u1").reshape(-1, dim),
                                          edges.reshape(2, CELLS, dim), ids, query_ids, k))
                if found:
                    query, near, scores = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(query, [len(n) for n in near])), pa.array(np.concatenate(near)),
                         pa.array(np.concatenate(scores))], names=["query_id", key, "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(key))
    return (pairs.mapInArrow(search, f"query_id long, `{key}` long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
