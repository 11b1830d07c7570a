"""K-means over whole-number vectors with zone maps along a Hilbert curve.

Vectors are ordered along a space-filling curve and stored in blocks, each with the
smallest and largest value of every component: its box.  In every pass, the distances
from a box to the centroids tell which centroids can be nearest to any vector in the
block; exact distances are computed to those alone.  A block with one such centroid
joins it as a whole, by its stored sums.

All arithmetic is on whole numbers, so results depend on neither the order of rows nor
the number of tasks.  Tasks hold one block at a time; only one row per centroid and
component reaches the driver.

Edge cases: vectors that are NULL, hold a NULL or have another length than asked for
take no part; repeated rows count each; rows without an id are kept and chosen last as
first centroids; with fewer vectors than centroids every vector starts one; an empty
table gives no rows; a component beyond 2 ** 27 stops the job, as distances would no
longer fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir, ship_package

BLOCK_ROWS = 256
CURVE_BITS = 2
LARGEST = 2**27
COUNT, INERTIA = -2, -1  # beside the sums of components 0, 1, ...
_BLOCK = pa.schema([("ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("exact", "low", "high", "sums"))])


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position of every row of cell numbers (0 to 2 ** bits - 1) on the Hilbert curve, as bytes that sort alike.

    From the finest level up, each axis flips or swaps the lower bits of the first one, as the curve turns there;
    a Gray code over all axes then gives the bits of the position.
    """
    axes = np.array(cells.T, np.uint8)
    for level in range(bits - 1, 0, -1):
        bit, lower = np.uint8(1 << level), np.uint8((1 << level) - 1)
        for axis in axes:
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & lower).astype(np.uint8)
            axes[0] ^= np.where(turned, lower, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros(axes.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0).astype(np.uint8)
    axes ^= turns
    planes = [(axes >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes), axis=0).T


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, dim)


def _spread(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every component."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, dim))
        for batch in batches:
            exact = _matrix(batch["v"], dim)
            if exact.size and max(exact.max(), -exact.min()) > LARGEST:
                raise ValueError(f"components must lie within {LARGEST}")
            values = exact.astype(float)
            total += [np.full(dim, len(values)), values.sum(0), (values**2).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(dim), pa.int32()), *map(pa.array, total)], names=["part", "n", "s", "q"])

    rows = (vectors.select("v").mapInArrow(sums, "part int, n double, s double, q double")
            .groupBy("part").agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("part").collect())
    n, s, q = np.array([r[1:] for r in rows]).reshape(-1, 3).T
    mean = s / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(q / np.maximum(n, 1) - mean**2, 0))


def zone_map(vectors: DataFrame, dim: int) -> DataFrame:
    """Blocks of neighbouring vectors (``id``, ``v``) with their boxes and sums, stored in the checkpoint folder."""
    mean, deviation = _spread(vectors, dim)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (_matrix(batch["v"], dim) - mean) / np.maximum(deviation, 1e-9) + 2**CURVE_BITS / 2
            keys = hilbert_keys(np.clip(steps, 0, 2**CURVE_BITS - 1).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array([k.tobytes() for k in keys], pa.binary())],
                                             names=["id", "v", "curve"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, ids = _matrix(batch["v"], dim), batch["id"].to_pylist()
            blocks = [(ids[i:i + BLOCK_ROWS], exact[i:i + BLOCK_ROWS]) for i in range(0, len(ids), BLOCK_ROWS)]
            yield pa.RecordBatch.from_pylist([
                {"ids": own, "exact": x.tobytes(), "low": x.min(0).tobytes(), "high": x.max(0).tobytes(),
                 "sums": x.sum(0).tobytes()} for own, x in blocks], _BLOCK)

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (vectors.mapInArrow(place, "id long, v array<long>, curve binary")
            .repartitionByRange(tasks, "curve", "id").sortWithinPartitions("curve", "id").select("id", "v")
            .mapInArrow(pack, "ids array<long>, exact binary, low binary, high binary, sums binary").checkpoint())


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector between ``low`` and ``high``."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(1) <= (across**2).sum(1).min())


def nearest_centroids(exact: np.ndarray, chosen: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of the ``chosen`` centroids (the first of equals) and the squared distance, for every vector."""
    distances = ((exact[:, None] - centroids[chosen]) ** 2).sum(2)
    best = distances.argmin(1)
    return chosen[best], distances[np.arange(len(exact)), best]


def _measure(blocks: DataFrame, centroids: np.ndarray, distances: bool) -> np.ndarray:
    """Count, summed distance (if asked for) and sums of components over every centroid's vectors."""
    k, dim = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dim + 2), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                low, high, whole = (np.frombuffer(row[c], np.int64) for c in ("low", "high", "sums"))
                chosen = candidates(low, high, centroids)
                if len(chosen) == 1 and not distances:
                    total[chosen[0]] += np.concatenate([[row["n"], 0], whole])
                    continue
                exact = np.frombuffer(row["exact"], np.int64).reshape(-1, dim)
                cluster, distance = nearest_centroids(exact, chosen, centroids)
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, exact]))
        cluster, part = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, part + COUNT, total)],
                                         names=["cluster", "part", "total"])

    rows = (blocks.select(F.size("ids").alias("n"), "exact", "low", "high", "sums")
            .mapInArrow(sums, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum("total")).collect())
    found = np.zeros((k, dim + 2), np.int64)
    for cluster, part, total in rows:
        found[cluster, part - COUNT] = total
    return found


def cluster_vectors(vectors: DataFrame, dim: int, *, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Cluster of every vector after ``rounds`` of k-means.

    ``vector`` holds arrays of whole numbers.  The first centroids are the vectors whose ``seed:key`` has the smallest
    SHA-256.  A new centroid is the floor of its vectors' mean; one without vectors stays.  Returns ``key``, cluster,
    distance (squared), cluster_inertia and inertia (distance summed over the cluster and over all vectors) and
    centroid_sha256, the digest of the centroid's comma-joined components.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    usable = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
              .where((F.size("v") == dim) & F.forall("v", lambda x: x.isNotNull())))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    schema = f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    blocks, centroids = zone_map(usable, dim), np.array([r["v"] for r in first], np.int64)
    for _ in range(rounds):
        found = _measure(blocks, centroids, distances=False)
        filled = found[:, 0] > 0
        centroids[filled] = found[filled, 2:] // found[filled, :1]
    inertia = _measure(blocks, centroids, distances=True)[:, 1]
    digests = np.array([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, high, exact = (np.frombuffer(row[c], np.int64) for c in ("low", "high", "exact"))
                cluster, distance = nearest_centroids(exact.reshape(-1, dim), candidates(low, high, centroids), centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance),
                     pa.array(inertia[cluster]), pa.array(np.full(len(cluster), inertia.sum())),
                     pa.array(digests[cluster], pa.string())],
                    names=[key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.select("ids", "exact", "low", "high").mapInArrow(label, schema)
