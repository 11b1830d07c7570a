"""Blocks of documents, and how often hashes occur across all of them.

Jobs that compare all documents take them up in blocks.  A block has one head
row with its texts (``bucket`` -1) and one row per hash range with packed
numbers; rows travel to the task of their range and back to the task of their
block.  Memory is bounded by one block and one range, whatever the corpus.

Blocks are numbered in the order Spark reads the input, so the input must be
one that is read alike each time; stored tables are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.packing import pack, ragged, unpack

BLOCK_BYTES = 8 << 20
DDL = "block long, bucket int, keys array<long>, sizes binary, data binary"
SCHEMA = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.list_(pa.int64())),
                    ("sizes", pa.binary()), ("data", pa.binary())])


def texts_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns that blocks are made of: a whole-number key and the text as UTF-8 bytes, NULL as empty."""
    return docs.select(F.col(key).cast("long").alias("key"),
                       F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))


def rows(items: list[dict]) -> pa.RecordBatch:
    """Rows of a block; fields left out are NULL."""
    return pa.RecordBatch.from_pylist([{name: item.get(name) for name in SCHEMA.names} for item in items], SCHEMA)


def head_row(block: int, keys: list, texts: list[bytes]) -> dict:
    return {"block": block, "bucket": -1, "keys": keys, "sizes": pack(np.array([len(t) for t in texts])),
            "data": zstandard.compress(b"".join(texts), 3)}


def head_texts(head: dict) -> list[bytes]:
    return ragged(zstandard.decompress(head["data"]), unpack(head["sizes"]))


def each_block(make: Callable[[int, list, list[bytes]], list[dict]], block_bytes: int = BLOCK_BYTES):
    """A function over record batches of ``texts_of`` that passes every block to ``make``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                keys.append(k.as_py())
                texts.append(t.as_py())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield rows(make(block, keys, texts))
                    block, keys, texts, size = block + 1, [], [], 0
        if keys:
            yield rows(make(block, keys, texts))

    return blocks


def bucket_cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal hash ranges starts in sorted hashes, and their end."""
    edges = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]]).astype(np.int64)


def count_rows(block: int, hashes: np.ndarray, counts: np.ndarray, buckets: int) -> list[dict]:
    """Rows that report sorted distinct hashes and their counts, one per range.

    48 of the 64 bits are sent: a rare clash makes a count too high, never too low.
    """
    cuts = bucket_cuts(hashes, buckets)
    return [{"block": block, "bucket": b, "sizes": pack(counts[low:high]),
             "data": pack(np.diff(hashes[low:high] >> np.uint64(16), prepend=np.uint64(0)), "<u8")}
            for b, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if low < high]


def frequency_class(count: np.ndarray) -> np.ndarray:
    """Counts in one byte: exact up to 127, then in steps of a fifth."""
    return np.where(count < 128, count, np.minimum(255, 128 + 4 * np.log2(np.maximum(count, 128) / 128))).astype(np.uint8)


def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer every list of counts with the frequency classes over all lists; head rows pass through."""
    lists, hashes, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            if row["bucket"][0].as_py() < 0:
                yield row
                continue
            lists.append((row["block"][0].as_py(), row["bucket"][0].as_py()))
            hashes.append(np.cumsum(unpack(row["data"][0].as_py(), "<u8"), dtype=np.uint64))
            counts.append(unpack(row["sizes"][0].as_py()))
    if not lists:
        return
    sizes = np.array([len(h) for h in hashes[1:]])
    every = np.concatenate(hashes)
    hashes.clear()
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    totals = np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)
    classes = np.empty(len(every), np.uint8)
    classes[order] = np.repeat(frequency_class(totals), np.diff(np.append(first, len(every))))
    for (block, bucket), own in zip(lists, ragged(classes.tobytes(), sizes)):
        yield rows([{"block": block, "bucket": bucket, "data": zstandard.compress(own, 1)}])


def to_ranges(blocks: DataFrame, buckets: int) -> DataFrame:
    """Send every list to the task of its hash range, and head rows anywhere."""
    task: Column = F.when(F.col("bucket") < 0, F.pmod(F.hash("block"), F.lit(buckets))).otherwise(F.col("bucket"))
    return blocks.repartition(buckets, task)


def to_blocks(answers: DataFrame, buckets: int) -> DataFrame:
    """Bring the rows of every block together, head row first, then by range."""
    return answers.repartition(buckets, "block").sortWithinPartitions("block", "bucket")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[dict]]]:
    """The head row and the other rows of each block in turn."""
    head, others = None, []
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            if row["bucket"] == -1:
                if head is not None:
                    yield head, others
                head, others = row, []
            elif head is None or row["block"] != head["block"]:
                raise RuntimeError("the documents were read in another order; store them as a table first")
            else:
                others.append(row)
    if head is not None:
        yield head, others
