"""Find passages of benchmark items inside documents.

Benchmark texts and documents are normalised alike (lower-cased words, single
spaces) and every run of ``window`` benchmark words becomes a pattern of one
Aho-Corasick automaton, so each document is read once however many patterns
there are.  Hits are mapped back to word numbers and to character offsets of
the original text.

The automaton is built from at most ``block_bytes`` of benchmark text, which
bounds what is broadcast.  A larger benchmark is split into several automata
whose hits are joined; the result is the same.

Edge cases: a NULL or wordless document has no words and no hits; an item
without words is never found; an item with fewer words than a window is one
whole pattern; items sharing a passage are all reported; an item with a NULL id
marks words but cannot be listed.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.words import plain_words, same_length_words
from billwise.session import ship_package

WINDOW = 13
BLOCK_BYTES = 4 << 20

_HIT = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("char_start", pa.int64()),
                  ("char_end", pa.int64()), ("item", pa.string())])
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT))])
_FOUND_DDL = ("n_words long, hits array<struct<first_word: long, end_word: long, char_start: long, "
              "char_end: long, item: string>>")


def build_automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton:
    """One automaton over all word windows of the items; values are (words in the pattern, item ids)."""
    patterns: dict[str, tuple[int, list[str | None]]] = {}
    for item, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            key = (b" " + b" ".join(words[i:i + size]) + b" ").decode("latin-1")
            ids = patterns.setdefault(key, (size, []))[1]
            if item not in ids:
                ids.append(item)
    found = ahocorasick.Automaton()
    for key, value in patterns.items():
        found.add_word(key, value)
    if patterns:
        found.make_automaton()
    return found


def find_hits(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """Number of words and the hits, with touching windows of one item merged."""
    words = plain_words(text)
    if not words or not len(automaton):
        return len(words), []
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    open_runs: dict[str | None, list[int]] = {}
    runs, at, seen = [], 0, 0
    for end, (size, items) in automaton.iter(line):
        seen += line.count(" ", at, end)
        at = end
        first = seen - size
        for item in items:
            run = open_runs.get(item)
            if run and first <= run[1]:
                run[0], run[1] = min(run[0], first), max(run[1], seen)
            else:
                open_runs[item] = run = [first, seen]
                runs.append((run, item))
    if not runs:
        return len(words), []
    spans = [m.span() for m in re.finditer(rb"[^ ]+", same_length_words(text))]
    ends = sorted({spans[r[0]][0] for r, _ in runs} | {spans[r[1] - 1][1] for r, _ in runs})
    chars, at, count = {}, 0, 0
    for end in ends:
        count += len(text[at:end].decode("utf-8", "replace"))
        chars[end] = count
        at = end
    return len(words), [(r[0], r[1], chars[spans[r[0]][0]], chars[spans[r[1] - 1][1]], item) for r, item in runs]


def _finder(items: list[tuple[str | None, bytes]], window: int):
    """A column function that searches texts for one block of items."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(items, window)
        for texts in batches:
            rows = []
            for text in texts:
                n, hits = find_hits(text.as_py() or b"", automaton)
                rows.append({"n_words": n, "hits": [dict(zip(_HIT.names, h)) for h in hits]})
            yield pa.array(rows, _FOUND)

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, _FOUND_DDL).asNondeterministic()


def benchmark_blocks(benchmark: DataFrame, item: str, text: str,
                     block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in blocks of at most ``block_bytes`` (or one item)."""
    rows = benchmark.select(F.col(item).cast("string"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))
    block, size = [], 0
    for name, data in rows.toLocalIterator():
        if block and size + len(data) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, bytes(data)))
        size += len(data)
    yield block


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one hit."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(hits), start, lambda acc, h: F.struct(
        F.greatest(acc["reach"], h["end_word"]).alias("reach"),
        (acc["total"] + F.greatest(F.lit(0), h["end_word"] - F.greatest(acc["reach"], h["first_word"])))
        .alias("total")), lambda acc: acc["total"])


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                        into: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a struct column: n_words, n_hit, items (sorted distinct ids) and hits.

    Each hit has first_word, end_word (exclusive), char_start, char_end and item.
    """
    ship_package(docs.sparkSession)
    data = F.encode(F.col(text), "UTF-8")
    parts = [_finder(block, window)(data) for block in benchmark_blocks(benchmark, item, item_text, block_bytes)]
    names = [f"_{into}_{i}" for i in range(len(parts))]
    found = docs.withColumns(dict(zip(names, parts)))
    hits = F.flatten(F.array(*[F.col(n)["hits"] for n in names])) if len(names) > 1 else F.col(names[0])["hits"]
    items = F.array_sort(F.array_distinct(F.filter(F.transform(hits, lambda h: h["item"]), lambda i: i.isNotNull())))
    return found.withColumn(into, F.struct(F.col(names[0])["n_words"].alias("n_words"),
                                           covered_words(hits).alias("n_hit"), items.alias("items"),
                                           hits.alias("hits"))).drop(*names)


def is_contaminated(hits: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies inside a benchmark passage."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * one_in >= hits["n_words"])
