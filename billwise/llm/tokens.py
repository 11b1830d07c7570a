"""Byte-level BPE for whole corpora through a distinct-word table.

BPE never merges across the pretokenizer's words, and a corpus repeats its words
endlessly.  So texts are split into words once, in blocks of documents; the
distinct words of all blocks are dealt out by hash, each is encoded once in
the task it belongs to, and the ids return to their block, where they are
joined back by position.  Only packed word lists and word numbers are shuffled.

Decoding joins every id with its piece of text; the piece table is as large as
the vocabulary, whatever the corpus.

Edge cases: a NULL text counts as empty and has no ids; the text of a special
token is encoded as that token; repeated rows and ids each get their result.
Block numbers follow the input's order, so the input must be one that Spark
reads alike each time (stored tables are).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billwise.llm import blocks
from billwise.llm.packing import pack, ragged, unpack
from billwise.llm.words import SpanHasher
from billwise.session import ship_package

# How the tokenizer splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
class Vocabulary:
    """The parts of a byte-level BPE tokenizer file that splitting and decoding need."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.definition = definition
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*spec["model"]["vocab"].values(), *self.specials.values()])
        self._vocab = spec["model"]["vocab"]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def pieces(self) -> list[bytes]:
        """The bytes of every id.

        Vocabulary entries write each byte as one printable character: printable
        Latin-1 bytes as themselves, the others as characters from 256 on, in order.
        """
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        out = [b""] * self.size
        for token, i in self._vocab.items():
            out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.specials.items():
            out[i] = token.encode()
        return out


_SPACE, _LETTER, _NUMBER, _OTHER, _UNSURE = range(5)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character in WORD_PATTERN.

    Unsure are those without a meaning in Python's Unicode tables: newer tables may call them letters.
    """
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    kinds = np.full(len(every), _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start():m.end()] = kind
    kinds[[unicodedata.category(c) == "Cn" for c in every]] = _UNSURE
    return kinds


class Splitter:
    """Finds where the tokenizer's words start, for many texts at once.

    The rules of WORD_PATTERN depend on a character's kind and its neighbours' only, so all
    characters are judged together.  Texts with special tokens or characters of an unsure kind
    go through the tokenizer's own splitting.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._kinds = _kinds()
        self._specials = [s for s in vocabulary.specials if s]
        self._marks = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")")
        self._exact = Tokenizer.from_str(vocabulary.definition).pre_tokenizer

    def _has_unsure(self, text: str) -> bool:
        return not text.isascii() and bool((self._kinds[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == _UNSURE).any())

    def _one_by_one(self, text: str) -> np.ndarray:
        words = []
        for i, part in enumerate(self._marks.split(text) if self._specials else [text]):
            words += [part] if i % 2 else [part[a:b] for _, (a, b) in self._exact.pre_tokenize_str(part)]
        sizes = np.array([len(w.encode()) for w in words], np.int64)
        return np.cumsum(sizes) - sizes

    def _together(self, texts: list[str]) -> np.ndarray:
        """Word starts, in bytes of the joined texts."""
        code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        kind = self._kinds[code]
        space = kind == _SPACE
        begin = np.zeros(len(code) + 1, bool)
        begin[np.cumsum([0] + [len(t) for t in texts])] = True
        first, last = begin[:-1], begin[1:]
        before, space_before = np.roll(kind, 1), np.roll(space, 1)
        # White space starts a word after other text, and its last character before other text.
        # Other text starts one where the kind changes, unless a blank before it already did.
        starts = first | np.where(space, ~space_before | (~np.roll(space, -1) & ~last),
                                  np.where(space_before, np.roll(code, 1) != 32, kind != before))
        for at in np.flatnonzero((code == 39) & starts).tolist():
            tail = "".join(map(chr, code[at + 1:at + 3].tolist()))
            size = 2 if tail in ("re", "ve", "ll") else 1 if tail[:1] in ("s", "t", "m", "d") and tail else 0
            if size and not first[at + 1:at + 1 + size].any():
                starts[at + 1] = False
                if at + 1 + size < len(code):
                    starts[at + 1 + size] = True
        width = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        return (np.cumsum(width) - width)[starts]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Word starts, in bytes of the joined texts, in order."""
        out, at, run, run_at = [], 0, [], 0
        offset = np.int32 if sum(map(len, texts)) < 1 << 30 else np.int64
        for data in [*texts, None]:
            text = None if data is None else data.decode()
            odd = text is not None and (any(s in text for s in self._specials) or self._has_unsure(text))
            if run and (odd or text is None or at - run_at > _PIECE_BYTES):
                out.append((self._together(run) + run_at).astype(offset))
                run = []
            if odd:
                out.append((self._one_by_one(text) + at).astype(offset))
            elif text:
                run_at = run_at if run else at
                run.append(text)
            at += len(data or b"")
        return np.concatenate([np.zeros(0, offset), *out])


# Larger blocks repeat fewer distinct words.
_BLOCK_BYTES = 16 << 20
# Texts are split in pieces of about this size, which bounds the memory of a task.
_PIECE_BYTES = 1 << 19


def _distinct_words(data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct word occurs first, the number of every word among them, and how often each occurs.

    Hashes only propose which words are equal; their bytes decide.
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(order)]
    del ranked
    first, times = order[new], np.diff(np.flatnonzero(np.append(new, True)))
    number = np.empty(len(order), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    del order
    text, at, equal = np.frombuffer(data, np.uint8), 0, True
    while equal and at < len(starts):  # piece by piece
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE_BYTES)))
        model, lengths = first[number[at:to]], ends[at:to] - starts[at:to]
        equal = bool((lengths == ends[model] - starts[model]).all())
        if equal:
            place = np.repeat(starts[model] - starts[at:to], lengths)
            place += np.arange(starts[at], ends[to - 1])
            equal = bool((text[place] == text[starts[at]:ends[to - 1]]).all())
        at = to
    if equal:
        return first, number, times
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())])
    return np.unique(number, return_index=True)[1], number, np.bincount(number)


def _block_rows(block: int, keys: list, texts: list[bytes], buckets: int, split: Splitter) -> list[dict]:
    """The block's word numbers, most frequent word first, and its distinct words by bucket."""
    data = b"".join(texts)
    starts = split(texts)
    ends = np.append(starts[1:], starts.dtype.type(len(data))) if len(starts) else starts
    hashes, at = [], 0
    while at < len(starts):  # piece by piece
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE_BYTES)))
        low = starts[at]
        hasher = SpanHasher(np.frombuffer(data, np.uint8, int(ends[to - 1] - low), int(low)))
        hashes.append(hasher(starts[at:to] - low, ends[at:to] - low))
        at = to
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    first, number, times = _distinct_words(data, starts, ends, hashes)
    often = np.argsort(-times, kind="stable")
    rank = np.empty(len(often), np.uint32)
    rank[often] = np.arange(len(often))
    bucket = (hashes[first[often]] % np.uint64(buckets)).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    per_text = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]).astype(starts.dtype)))
    rows = [{"block": block, "bucket": -1, "keys": keys, "sizes": pack(np.concatenate([per_text, bucket])),
             "data": pack(rank[number])}]
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        begin, end = starts[first[often[own]]].tolist(), ends[first[often[own]]].tolist()
        words = [data[a:b] for a, b in zip(begin, end)]
        rows.append({"block": block, "bucket": int(bucket[own[0]]), "sizes": pack(np.array([len(w) for w in words])),
                     "data": zstandard.compress(b"".join(words), 3)})
    return rows


_IDS = pa.schema([("key", pa.int64()), ("ids", pa.binary())])


def _joined_pieces(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, ids.tolist()))


def encode(docs: DataFrame, vocabulary: Vocabulary, *, key: str = "doc_id", text: str = "text",
           decoded: str | None = None) -> DataFrame:
    """One row per document: ``key`` (a whole number) and ``ids``, its token ids as little-endian 32-bit numbers.

    ``decoded`` names a further column for the UTF-8 text that the ids decode to.  It is made where
    the ids are joined; ``decode`` on top would take a second Python worker for every task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    definition = spark.sparkContext.broadcast(vocabulary.definition)
    pieces = vocabulary.pieces() if decoded else []
    schema = _IDS.append(pa.field("decoded", pa.binary())) if decoded else _IDS

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(Vocabulary(definition.value))
        yield from blocks.each_block(lambda block, keys, texts: _block_rows(block, keys, texts, buckets, split),
                                     _BLOCK_BYTES)(batches)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["bucket"][i].as_py() < 0:
                    yield batch.slice(i, 1)
                    continue
                tokenizer = tokenizer or Tokenizer.from_str(definition.value)
                row = batch.slice(i, 1).to_pylist()[0]
                words = ragged(zstandard.decompress(row["data"]), unpack(row["sizes"]))
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 10_000):
                    some = new[at:at + 10_000]
                    for w, e in zip(some, tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False)):
                        known[w] = np.array(e.ids, "<u4").tobytes()
                ids = [known[w] for w in words]
                yield blocks.rows([row | {"sizes": pack(np.array([len(x) // 4 for x in ids])),
                                          "data": pack(np.frombuffer(b"".join(ids), "<u4"))}])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, answers in blocks.gathered(batches):
            keys, numbers, codes = head["keys"], unpack(head["sizes"]), unpack(head["data"])
            per_text, order = numbers[:len(keys)], np.argsort(numbers[len(keys):], kind="stable")
            sizes = np.concatenate([np.zeros(0, np.int64), *[unpack(r["sizes"]) for r in answers]]).astype(np.int64)
            flat = np.concatenate([np.zeros(0, "<u4"), *[unpack(r["data"]) for r in answers]])
            starts, n_ids = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            starts[order], n_ids[order] = np.cumsum(sizes) - sizes, sizes
            out, at, size = [], 0, 0
            for k, n in zip(keys, per_text.tolist()):
                own = codes[at:at + n]
                at += n
                lengths = n_ids[own]
                shift = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths)
                ids = flat[shift + np.arange(len(shift))]
                out.append({"key": k, "ids": ids.tobytes()} | ({"decoded": _joined_pieces(ids, pieces)} if decoded else {}))
                size += ids.nbytes
                if size >= _PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    # A block's own row goes to any task; its word lists go to the tasks of their buckets.
    words = blocks.texts_of(docs, key, text).mapInArrow(split_blocks, blocks.DDL)
    encoded = blocks.to_ranges(words, buckets).mapInArrow(encode_words, blocks.DDL)
    joined = blocks.to_blocks(encoded, buckets).mapInArrow(
        join_ids, "key long, ids binary" + ", decoded binary" * bool(decoded))
    return joined.withColumnsRenamed({"key": key} | ({"decoded": decoded} if decoded else {}))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The UTF-8 text, as bytes, of ids written as little-endian 32-bit numbers; NULL gives NULL."""
    pieces = vocabulary.pieces()

    def joined(data: pa.Array) -> pa.Array:
        return pa.array([None if x is None else _joined_pieces(np.frombuffer(x, "<u4"), pieces)
                         for x in data.to_pylist()], pa.binary())

    joined.__annotations__ = {"data": pa.Array, "return": pa.Array}
    return F.arrow_udf(joined, "binary")(ids)
