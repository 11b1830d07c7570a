"""Cut passages out of documents that an earlier document already has.

Texts are byte strings.  A byte goes if a string of ``WIDTH`` bytes that covers
it also starts in a document with a smaller id.

Whether two such strings are equal is decided by sorting suffixes up to that
depth, one bucket of suffixes at a time.  A bucket holds the suffixes whose
first ``WIDTH`` bytes have the same smallest hash of ``GRAM`` consecutive bytes,
so equal strings always meet, and neighbouring suffixes travel as one snippet of
text.  Within a bucket, ranks are computed only for a difference cover (positions
0 and 1 of every three).  For any two suffixes there is a shift of at most two
bytes that brings both onto the cover, so their order follows from those bytes and
the ranks, however long they agree.

Buckets whose hash occurs in one document only are never sent, and of equal
snippets within a block only those of the smallest id are.  A phrase that very many
documents share makes one bucket as large as all its surroundings; above ``WHOLE_BUCKET``
such a bucket is divided by the hash of each string of ``WIDTH`` bytes, so it spreads over
many tasks while equal strings still meet.

Edge cases: a NULL text counts as empty; texts shorter than ``WIDTH`` keep all bytes; documents
with the same id, and rows without an id among themselves, do not cut each other;
a row without an id counts as the last document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm import blocks
from billwise.llm.packing import pack, unpack
from billwise.llm.words import SpanHasher
from billwise.session import ship_package

WIDTH = 50
GRAM = 19  # so that a string of WIDTH bytes has 32 of them
_PIECE_BYTES = 1 << 19
# Text for which there is at least one range of buckets, so that a task needs the same memory however much text there is.
RANGE_BYTES = 16 << 20
# Buckets that one task sorts one after another: more of them need less memory.
BUCKETS_PER_TASK = 32
# Buckets with more text than this, in units of WIDTH bytes, are divided.
WHOLE_BUCKET = 10_000
# A document's own text in a bucket, in the same units, from which it counts even if no other document has the bucket.
_MUCH_ALONE = 16
_STRINGS_AT_ONCE = 1 << 20
_LAST = 2**63 - 1


def snippets(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a bucket: bucket hash, text number, start in the text, length, and a content hash.

    A run of n suffixes covers n + WIDTH - 1 bytes.
    """
    out, first = [], 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size == 0 or size + len(texts[last]) <= _PIECE_BYTES):
            size += len(texts[last])
            last += 1
        piece, number = texts[first:last], np.arange(first, last)
        first = last
        lengths = np.array([len(t) for t in piece])
        starts = np.cumsum(lengths) - lengths
        if size < WIDTH:
            continue
        hasher = SpanHasher(np.frombuffer(b"".join(piece), np.uint8))
        least = hasher.sliding(GRAM)
        for step in (1, 2, 4, 8, 16):
            least = np.minimum(least[:-step], least[step:])
        own = np.repeat(np.arange(len(piece)), lengths)[:len(least)]
        usable = np.arange(len(least)) + WIDTH <= (starts + lengths)[own]
        at = np.flatnonzero(usable)
        if not len(at):
            continue
        new = np.flatnonzero(np.concatenate([[True], (least[at[1:]] != least[at[:-1]]) | (own[at[1:]] != own[at[:-1]])]))
        begin, n = at[new], np.diff(np.append(new, len(at)))
        out.append((least[begin], number[own[begin]], begin - starts[own[begin]], n + WIDTH - 1,
                    hasher(begin, begin + n + WIDTH - 1)))
    if not out:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    return tuple(np.concatenate(c) for c in zip(*out))


def bucket_sizes(bucket: np.ndarray, number: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and how much text each has, in units of WIDTH bytes; 1 for a little text of one document.

    So the sum over all blocks is above 1 wherever two documents share a bucket.
    """
    order = np.lexsort((number, bucket))
    b, n = bucket[order], number[order]
    first = np.flatnonzero(np.concatenate([[True] * bool(len(b)), b[1:] != b[:-1]]))
    if not len(first):
        return b, np.zeros(0, np.int64)
    size = np.add.reduceat(length[order] // WIDTH, first)
    several = n[first] != n[np.append(first[1:], len(b)) - 1]
    return b[first], np.where(several | (size >= _MUCH_ALONE), size, 1)


def single_strings(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Every string of WIDTH bytes in the given spans of ``data``: span number, offset in the span and hash.

    They come in portions, each from about _PIECE_BYTES of text.
    """
    portion = (np.cumsum(length) - length) // _PIECE_BYTES
    for some in np.split(np.arange(len(length)), np.flatnonzero(np.diff(portion)) + 1):
        if len(some):
            n, starts = length[some] - WIDTH + 1, np.cumsum(length[some]) - length[some]
            span = np.repeat(np.arange(len(some)), n)
            offset = np.arange(len(span)) - np.repeat(np.cumsum(n) - n, n)
            at = starts[span] + offset
            yield some[span], offset, SpanHasher(_gather(data, begin[some], length[some]))(at, at + WIDTH)


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest value of each, and where each key stands among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), _LAST)
    np.minimum.at(least, place, values)
    return distinct, least, place


def _matched(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key in a sorted table, or the largest number where it is missing."""
    if not len(table):
        return np.full(len(keys), _LAST)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], _LAST)


def first_holders(text: np.ndarray, at: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For the WIDTH bytes at each position ``at``, the smallest ``holder`` of an equal string among them.

    Ranks of the 48 bytes at cover positions are found by doubling from 6 bytes; every step keeps
    the position's place in its group of three, so only cover positions are ever ranked.
    """
    t = np.concatenate([text, np.zeros(WIDTH + 8, np.uint8)])
    cover = np.flatnonzero(np.arange(len(text)) % 3 != 2)
    word = np.zeros(len(t) - 6, np.uint64)
    for i in range(6):
        word <<= np.uint64(8)
        word |= t[i:i + len(word)]
    word = word[cover]
    rank = np.zeros(len(t), np.uint32)
    rank[cover] = np.unique(word, return_inverse=True)[1]
    del word
    for step in (6, 12, 24):
        pair = rank[cover].astype(np.uint64) << np.uint64(32) | rank[np.minimum(cover + step, len(t) - 1)]
        rank[cover] = np.unique(pair, return_inverse=True)[1]

    def key(p: np.ndarray, shift: int) -> np.ndarray:
        """The string at ``p`` as a number: ``shift`` bytes, the rank after them, and the bytes left of WIDTH."""
        out = np.zeros(len(p), np.uint64)
        for i in range(shift):
            out = out << np.uint64(8) | t[p + i]
        out = out << np.uint64(32) | rank[p + shift]
        for i in range(48 + shift, WIDTH):
            out = out << np.uint64(8) | t[p + i]
        return out

    zero, one, two = (at % 3 == r for r in range(3))
    covered = ~two
    # Strings on the cover among themselves, then those off it, then both with each other.
    _, on, place = _least(key(at[covered], 0), holder[covered])
    off1, least1, place1 = _least(key(at[two], 1), holder[two])
    off2, least2, _ = _least(key(at[two], 2), holder[two])
    reach = np.full(len(at), _LAST)
    reach[zero] = _matched(key(at[zero], 1), off1, least1)
    reach[one] = _matched(key(at[one], 2), off2, least2)
    np.minimum.at(on, place, reach[covered])
    result = np.empty(len(at), np.int64)
    result[covered] = on[place]
    on1, holders1, _ = _least(key(at[zero], 1), result[zero])
    on2, holders2, _ = _least(key(at[one], 2), result[one])
    result[two] = np.minimum(least1[place1], np.minimum(_matched(key(at[two], 1), on1, holders1),
                                                        _matched(key(at[two], 2), on2, holders2)))
    return result


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``data`` one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[shift + np.arange(len(shift))]


def repeated_spans(bucket: np.ndarray, holder: np.ndarray, lengths: np.ndarray, content: np.ndarray,
                   text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of snippets that a smaller holder has too: snippet number, start and end within it."""
    starts = np.cumsum(lengths) - lengths
    _, least, place = _least(content + lengths.astype(np.uint64), holder)
    whole = np.flatnonzero(holder > least[place])
    kept = np.flatnonzero(holder == least[place])
    # Buckets where only one holder is left have nothing to find.
    _, low, group = _least(bucket[kept], holder[kept])
    high = np.zeros(len(low), np.int64)
    np.maximum.at(high, group, holder[kept])
    kept = kept[low[group] < high[group]]
    own = _gather(text, starts[kept], lengths[kept])
    own_starts = np.cumsum(lengths[kept]) - lengths[kept]
    n = lengths[kept] - WIDTH + 1
    number = np.repeat(np.arange(len(kept)), n)
    offset = np.arange(len(number)) - np.repeat(np.cumsum(n) - n, n)
    if len(number):
        again = first_holders(own, own_starts[number] + offset, holder[kept][number]) < holder[kept][number]
    else:
        again = np.zeros(0, bool)
    number, offset = kept[number[again]], offset[again]
    edge = np.flatnonzero(np.concatenate([[True] * bool(len(number)), (number[1:] != number[:-1]) | (offset[1:] != offset[:-1] + 1)]))
    last = np.append(edge[1:], len(number)) - 1 if len(edge) else edge
    return (np.concatenate([whole, number[edge]]), np.concatenate([np.zeros(len(whole), np.int64), offset[edge]]),
            np.concatenate([lengths[whole], offset[last] + WIDTH]))


def _packed_columns(*columns: np.ndarray) -> bytes:
    return pack(np.concatenate([c.astype(np.int64).view(np.uint64) if c.dtype != np.uint64 else c for c in columns]), "<u8")


_RESULT = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept", pa.binary())])


def cut_spans(texts: list[bytes], number: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """Length, bytes removed, runs removed and the remaining bytes of every text."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths + np.arange(len(texts))  # one byte apart, so runs do not join
    depth = np.zeros(int(lengths.sum()) + len(texts) + 1, np.int32)
    np.add.at(depth, starts[number] + start, 1)
    np.add.at(depth, starts[number] + end, -1)
    gone = np.cumsum(depth) > 0
    for text, a in zip(texts, starts.tolist()):
        own = gone[a:a + len(text)]
        removed = int(own.sum())
        runs = int((own[1:] & ~own[:-1]).sum()) + int(own[:1].sum())
        yield len(text), removed, runs, np.frombuffer(text, np.uint8)[~own].tobytes() if removed else text


def _ranges(source: DataFrame) -> int:
    """How many tasks share the buckets: as many as Spark shuffles to, and more for much text."""
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))


def without_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, n_bytes, n_removed, n_spans (runs removed) and ``kept``, the remaining bytes."""
    ship_package(docs.sparkSession)
    whole_bucket = int(blocks.frequency_class(np.array([WHOLE_BUCKET]))[0])
    source = blocks.texts_of(docs, key, text)
    buckets = _ranges(source)

    def heads(block: int, keys: list, texts: list[bytes]) -> list[dict]:
        return [blocks.head_row(block, keys, texts)]

    def count_buckets(block: int, keys: list, texts: list[bytes]) -> list[dict]:
        bucket, number, _, length, _ = snippets(texts)
        return blocks.count_rows(block, *bucket_sizes(bucket, number, length), buckets)

    def by_range(block: int, data: np.ndarray, starts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Snippets with their text, one row per range of buckets."""
        order, out = np.argsort(columns[0], kind="stable"), []
        bucket, number, start, length, holder, content = (c[order] for c in columns)
        cuts = blocks.bucket_cuts(bucket, buckets * BUCKETS_PER_TASK)
        for b, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            if low < high:
                own = slice(low, high)
                out.append({"block": block, "bucket": b,
                            "sizes": _packed_columns(bucket[own], number[own], start[own], length[own], holder[own], content[own]),
                            "data": zstandard.compress(_gather(data, starts[number[own]] + start[own], length[own]).tobytes(), 3)})
        return blocks.rows(out)

    def send_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, answers in blocks.gathered(batches):
            texts = blocks.head_texts(head)
            bucket, number, start, length, content = snippets(texts)
            known = np.unique(bucket)
            often = np.frombuffer(b"".join(zstandard.decompress(r["data"]) for r in answers), np.uint8)
            if len(often) != len(known):
                raise RuntimeError("the documents were read in another order; store them as a table first")
            holder = np.array([_LAST if k is None else k for k in head["keys"]], np.int64)[number]
            often = often[np.searchsorted(known, bucket)]
            shared = np.flatnonzero(often > 1)
            _, least, place = _least((content + length.astype(np.uint64))[shared], holder[shared])
            later = holder[shared] > least[place]
            done, shared = shared[later], shared[~later]
            yield blocks.rows([{"block": head["block"], "bucket": -2,
                                "data": _packed_columns(number[done], start[done], start[done] + length[done])}])
            data = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(sizes) - sizes
            large = often[shared] > whole_bucket
            ready = [c[shared[~large]] for c in (bucket, number, start, length, holder, content)]
            # Equal strings are in one bucket, so by bucket they come in one portion.
            divided = shared[large][np.argsort(bucket[shared[large]], kind="stable")]
            for span, offset, own in single_strings(data, starts[number[divided]] + start[divided], length[divided]):
                _, least, place = _least(own, holder[divided[span]])
                later = holder[divided[span]] > least[place]
                at, begin = divided[span], start[divided[span]] + offset
                yield blocks.rows([{"block": head["block"], "bucket": -2,
                                    "data": _packed_columns(number[at[later]], begin[later], begin[later] + WIDTH)}])
                at, begin, own = at[~later], begin[~later], own[~later]
                strings = (own, number[at], begin, np.full(len(at), WIDTH), holder[at], own)
                ready = [np.concatenate(c) for c in zip(ready, strings)]
                if len(ready[0]) >= _STRINGS_AT_ONCE:
                    yield by_range(head["block"], data, starts, *ready)
                    ready = [c[:0] for c in ready]
            yield by_range(head["block"], data, starts, *ready)

    def sort_bucket(parts: list[dict]) -> Iterator[pa.RecordBatch]:
        columns = [unpack(p["sizes"], "<u8").reshape(6, -1) for p in parts]
        bucket, number, start, length, holder, content = np.concatenate(columns, axis=1)
        block = np.repeat([p["block"] for p in parts], [c.shape[1] for c in columns])
        text = np.frombuffer(b"".join(zstandard.decompress(p["data"]) for p in parts), np.uint8)
        own, low, high = repeated_spans(bucket, holder.astype(np.int64), length.astype(np.int64), content, text)
        number, start = number.astype(np.int64)[own], start.astype(np.int64)[own]
        order = np.argsort(block[own], kind="stable")
        of = block[own][order]
        for some in np.split(order, np.flatnonzero(of[1:] != of[:-1]) + 1):
            if len(some):
                yield blocks.rows([{"block": int(block[own[some[0]]]), "bucket": 0,
                                    "data": _packed_columns(number[some], start[some] + low[some], start[some] + high[some])}])

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[dict] = []
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["bucket"] == -2:
                    yield blocks.rows([row | {"bucket": 0}])
                    continue
                if parts and parts[0]["bucket"] != row["bucket"]:
                    yield from sort_bucket(parts)
                    parts = []
                parts.append(row)
        if parts:
            yield from sort_bucket(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, found in blocks.gathered(batches):
            spans = [unpack(r["data"], "<u8").astype(np.int64).reshape(3, -1) for r in found]
            number, start, end = np.concatenate([np.zeros((3, 0), np.int64), *spans], axis=1)
            out = []
            for k, row in zip(head["keys"], cut_spans(blocks.head_texts(head), number, start, end)):
                out.append(dict(zip(_RESULT.names, (k, *row))))
            yield pa.RecordBatch.from_pylist(out, _RESULT)

    # ``texts`` comes first in each union, where its tasks keep the numbers that blocks are named by.
    texts = source.mapInArrow(blocks.each_block(heads), blocks.DDL)
    counted = source.mapInArrow(blocks.each_block(count_buckets), blocks.DDL)
    answered = blocks.to_ranges(counted, buckets).mapInArrow(blocks.sum_counts, blocks.DDL)
    sent = blocks.to_blocks(texts.unionByName(answered), buckets).mapInArrow(send_shared, blocks.DDL)
    found = blocks.to_ranges(sent, buckets).sortWithinPartitions("bucket", "block").mapInArrow(sort_buckets, blocks.DDL)
    return (blocks.to_blocks(texts.unionByName(found), buckets)
            .mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key))
