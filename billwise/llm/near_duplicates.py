"""Near-duplicate documents: all pairs whose word shingles overlap enough, as linked groups.

A document is the set of its five-word shingles.  Two documents link when their
Jaccard similarity reaches the threshold; groups are what links connect.

1. Documents are taken up in blocks.  Each block counts its shingles, the counts
   are summed over all blocks by hash range, and every shingle's document
   frequency returns to the blocks that hold it.
2. Similar sets must share one of their rarest shingles, namely of the
   ``size - required overlap + 1`` rarest.  Only those that occur elsewhere are
   kept, which leaves nothing of most documents.
3. Documents that share such a shingle form loose groups.  Within a loose
   group, chunks of bounded size meet pairwise and a T-occurrence search finds the
   links: the short inverted lists of a document's shingles are merged, the
   long ones are only probed for documents that already reached enough hits.

Documents with equal sets are one class from the start, so copies are never
compared; pairs already connected are not compared again.

Edge cases: a NULL text or one without words has no shingles and links with nothing; with
fewer than five words the whole word sequence is the only shingle; repeated rows are
copies of each other; a row without an id gets no group id of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm import blocks
from billwise.llm.components import connected_components
from billwise.llm.words import SpanHasher, lower_ascii, mix
from billwise.session import checkpoint_dir, ship_package

SHINGLE_WORDS = 5
# Sets are similar when 100 * |common| >= SIMILARITY * |either|.
SIMILARITY = 80
# Shingles of a loose group that one search holds on either side.
CHUNK_SHINGLES = 1 << 20
# Texts are hashed in pieces of about this size, which bounds the memory of a task.
_PIECE_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text; words are runs without ASCII white space."""
    out, first = [], 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= _PIECE_BYTES:
            size += len(texts[last])
            last += 1
        out += _piece_sets(texts[first:last], words)
        first = last
    return out


def _piece_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    out = []
    data = np.frombuffer(b"\n".join(map(lower_ascii, texts)) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    hashes = SpanHasher(data)(starts, ends)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        runs = runs * np.uint64(_STEP) + hashes[i:i + len(runs)]
    runs = mix(runs)
    cuts = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            whole = b - a
            for h in hashes[a:b].tolist():
                whole = (whole * _STEP + h) % 2**64
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def required_overlap(size: int, similarity: int = SIMILARITY) -> int:
    """Fewest common shingles that a set of this size needs with any similar set."""
    return -(-similarity * size // 100)


def _distinct_tokens(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a block with the number of different sets that hold them."""
    different = {s.tobytes(): s for s in sets}
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *different.values()]), return_counts=True)


_SETS = pa.schema([("key", pa.int64()), ("n_shingles", pa.int64()), ("signature", pa.binary()),
                   ("rare", pa.list_(pa.int64())), ("shingles", pa.binary())])
_SETS_DDL = "key long, n_shingles long, signature binary, rare array<long>, shingles binary"


def document_sets(docs: DataFrame, key: str, text: str, similarity: int = SIMILARITY) -> DataFrame:
    """Every document's set size and signature; where another document may be similar, also ``rare`` and ``shingles``.

    ``rare`` are those of its rarest shingles that occur in other documents too.
    """
    ship_package(docs.sparkSession)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_shingles(block: int, keys: list, texts: list[bytes]) -> list[dict]:
        return [blocks.head_row(block, keys, texts),
                *blocks.count_rows(block, *_distinct_tokens(shingle_sets(texts)), buckets)]

    def pick_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, answers in blocks.gathered(batches):
            sets = shingle_sets(blocks.head_texts(head))
            hashes, _ = _distinct_tokens(sets)
            frequency = np.frombuffer(b"".join(zstandard.decompress(r["data"]) for r in answers), np.uint8)
            found = []
            for k, own in zip(head["keys"], sets):
                size, often = len(own), frequency[np.searchsorted(hashes, own)]
                order = np.lexsort((own, often))[:size - required_overlap(size, similarity) + 1]
                rare = own[order[often[order] > 1]]
                found.append({"key": k, "n_shingles": size,
                              "signature": hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                              "rare": rare.view(np.int64).tolist(), "shingles": own.tobytes() if len(rare) else None})
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, _SETS)
                    found = []
            yield pa.RecordBatch.from_pylist(found, _SETS)

    counted = blocks.texts_of(docs, key, text).mapInArrow(blocks.each_block(count_shingles), blocks.DDL)
    answered = blocks.to_ranges(counted, buckets).mapInArrow(blocks.sum_counts, blocks.DDL)
    return blocks.to_blocks(answered, buckets).mapInArrow(pick_rare, _SETS_DDL)


class _Groups:
    """Union-find over small numbers."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((int(self.root[a]), int(self.root[b])))
        self.root[self.root == high] = low


def find_links(queries: list[np.ndarray], indexed: list[np.ndarray], same: bool,
               similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links (query, indexed) that connect all similar pairs, by T-occurrence search.

    ``same`` says that both lists are one.  Pairs that earlier links connect are left out.
    """
    sizes = np.array([len(s) for s in indexed])
    tokens, place = np.unique(np.concatenate(indexed), return_inverse=True)
    order = np.argsort(place, kind="stable")
    holders = np.repeat(np.arange(len(indexed)), sizes)[order]
    cuts = np.searchsorted(place[order], np.arange(len(tokens) + 1))
    groups, shift, links = _Groups(len(indexed) + (0 if same else len(queries))), 0 if same else len(indexed), []
    for q, own in enumerate(queries):
        need = required_overlap(len(own), similarity)
        at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
        found = tokens[at] == own
        at = at[found]
        if len(at) < need:
            continue
        lengths = cuts[at + 1] - cuts[at]
        by_length = np.argsort(lengths, kind="stable")
        # The more a list costs to merge, the more lists are worth probing instead.
        n_long = min(need - 1, int(need / (0.0085 * np.log2(int(lengths.max()) + 1) + 1)))
        short, long = at[by_length[:len(at) - n_long]], at[by_length[len(at) - n_long:]]
        hits = np.bincount(np.concatenate([holders[cuts[t]:cuts[t + 1]] for t in short.tolist()]), minlength=len(indexed))
        near = np.flatnonzero((hits >= need - n_long) & (groups.root[:len(indexed)] != groups.root[q + shift])
                              & (100 * sizes >= similarity * len(own)) & (100 * len(own) >= similarity * sizes))
        probes = tokens[long]
        for c in near.tolist():
            if groups.root[c] == groups.root[q + shift]:
                continue
            other = indexed[c]
            common = int(hits[c]) + int((other[np.minimum(np.searchsorted(other, probes), len(other) - 1)] == probes).sum())
            if 100 * common >= similarity * (len(own) + len(other) - common):
                groups.join(c, q + shift)
                links.append((q, c))
    return links


def _search_chunks(similarity: int):
    """Links between the two chunks of documents in each row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                left, right = ([np.frombuffer(s, np.uint64) for s in row[c]] for c in ("left_sets", "right_sets"))
                links = find_links(left, right, row["left"] == row["right"], similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["left_keys"][a] for a, _ in links], pa.int64()),
                     pa.array([row["right_keys"][b] for _, b in links], pa.int64())], names=["u", "v"])

    return search


def _loose_groups(members: DataFrame, similarity: int) -> DataFrame:
    """(node, component): documents of similar size that share a rare shingle, directly or through others."""
    # Sizes of similar sets differ by less than one band, so they meet in one band or its neighbour.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / min(similarity, 99))) + 1e-9)
    shared = members.select("key", F.explode("rare").alias("shingle"), band.alias("band")).select(
        "key", "shingle", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"))
    first = shared.groupBy("shingle", "band").agg(F.min("key").alias("first"))
    return connected_components(shared.join(first, ["shingle", "band"]).select(F.col("key").alias("u"), F.col("first").alias("v")))


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                          similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, n_shingles and component_id, the smallest id that links reach."""
    checkpoint_dir(docs.sparkSession)
    sets = document_sets(docs, key, text, similarity).checkpoint()
    classes = sets.where("n_shingles > 0").groupBy("signature").agg(F.min("key").alias("class"))
    members = (sets.where("shingles IS NOT NULL AND key IS NOT NULL")
               .join(classes.withColumnRenamed("class", "key"), ["signature", "key"], "left_semi")
               .dropDuplicates(["signature", "key"]))
    loose = _loose_groups(members, similarity).withColumnRenamed("node", "key")
    in_order = Window.partitionBy("component").orderBy("n_shingles", "key")
    placed = members.select("signature", "key", "n_shingles").join(loose, "key").withColumn(
        "chunk", F.floor(F.sum("n_shingles").over(in_order) / CHUNK_SHINGLES)).drop("n_shingles")
    chunks = (members.select("signature", "key", "shingles").join(placed, ["signature", "key"])
              .groupBy("component", "chunk").agg(F.collect_list(F.struct("key", "shingles")).alias("docs")).checkpoint())
    left, right = (chunks.select("component", F.col("chunk").alias(side), F.col("docs.key").alias(f"{side}_keys"),
                                 F.col("docs.shingles").alias(f"{side}_sets")) for side in ("left", "right"))
    links = left.join(right, "component").where("left <= right").mapInArrow(_search_chunks(similarity), "u long, v long")
    groups = connected_components(links).withColumnRenamed("node", "class")
    return (sets.select("key", "n_shingles", "signature").join(classes, "signature", "left").join(groups, "class", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "class", "key").alias("component_id")))
