"""Per-key file exports written by executors.

``export_csv_per_key`` writes one CSV file per (workbook, key) holding all of
that key's rows in ``_row`` order, with a UTF-8 byte-order mark and a header.
Rows are range-partitioned on (book, key, _row), so a key with a huge share of
the rows is spread over many tasks.  Only the first and the last key of a
partition can have rows in others too; all keys between them go straight into
their files.  Of the first, the last and very large keys each task writes its
slice to a part file, and a second pass joins the parts in partition order
behind the header.  Only the list of these parts is grouped, never the rows.

Files go through ``pyarrow.fs``, so local paths and cluster file systems
(HDFS, S3, GCS URIs) work alike; the folder must be shared by all executors.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from billwise.session import checkpoint_dir, ship_package

BOM = "﻿"
_UNSAFE = re.compile(r'[\\/:*?"<>|%\x00-\x1f]|^\.+$')


# Longest file or folder name, in bytes, that common stores accept.
_NAME_BYTES = 255


def safe_name(text: str, suffix: str = "") -> str:
    """A file or folder name for ``text`` ending in ``suffix``, another one for every text.

    Path separators and other unsafe characters become '%' and their hexadecimal
    code, as '%' itself does, so 'A/B' and 'A_B' keep separate files.  A name that
    would be too long is cut and ends in '%' and a digest of the text.
    """
    name = _UNSAFE.sub(lambda m: "".join(f"%{ord(c):02X}" for c in m[0]), text) or "%"
    if len((name + suffix).encode()) > _NAME_BYTES:
        mark = "%" + hashlib.sha256(text.encode()).hexdigest()[:32]
        name = name.encode()[:_NAME_BYTES - len((mark + suffix).encode())].decode(errors="ignore") + mark
    return name + suffix


# Hadoop's names for stores that executors reach through pyarrow under another scheme.
_STORE_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "abfs": "abfs", "abfss": "abfss"}


def store_uri(folder: str) -> str:
    """``folder`` as pyarrow names it: local paths plain, cluster stores with pyarrow's scheme."""
    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        return re.sub("^file:(//)?", "", folder)
    if parsed.scheme == "dbfs":
        return "/dbfs/" + (parsed.netloc + parsed.path).lstrip("/")
    return _STORE_SCHEMES.get(parsed.scheme, parsed.scheme) + folder[len(parsed.scheme):]


def filesystem_for(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a plain path, a ``file:`` URI or a cluster URI."""
    uri = store_uri(folder)
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def _csv_text(rows: Sequence[Sequence[object]]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    return buf.getvalue()


PART_SCHEMA = pa.schema([("_book", pa.string()), ("_key", pa.string()), ("FILE_NAME", pa.string()), ("ROWS", pa.int64()),
                         ("_part", pa.int64()), ("_path", pa.string()), ("_header", pa.list_(pa.string()))])
PART_DDL = "_book string, _key string, FILE_NAME string, ROWS long, _part long, _path string, _header array<string>"
FILE_SCHEMA = StructType([StructField("_book", StringType()), StructField("_key", StringType()),
                          StructField("FILE_NAME", StringType()), StructField("ROWS", LongType())])
# Characters of a key's text that wait in memory until its last row is known.
_WAITING = 4 << 20
_ROWS_AT_ONCE = 10_000


def export_csv_per_key(df: DataFrame, book: str, key: str, columns: Sequence[str], folder: str,
                       suffix: str, partitions: int | None = None) -> DataFrame:
    """Write one CSV per (book, key) under ``folder/<book>/<key><suffix>``.

    ``df`` must have ``book``, ``key``, ``_row`` and ``columns``; values are
    written as text, NULL as an empty field.  Runs eagerly and returns one row
    per file: (book, key, FILE_NAME, ROWS), checkpointed.
    """
    rows = df.select(F.col(book).alias("_book"), F.col(key).alias("_key"), "_row",
                     F.array(*[F.col(c).cast("string") for c in columns]).alias("_cells"))
    return write_csv_files(rows, folder, suffix, partitions, header=list(columns))


def cell_lists(cells: pa.ListArray) -> list[list[str | None]]:
    """The cells of every row as a list."""
    values = cells.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum(cells.value_lengths().to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def _slices(batches: Iterator[pa.RecordBatch], header: list[str] | None) -> Iterator[tuple[tuple[str, str], list[str], list[list]]]:
    """Neighbouring rows of one key within a batch: (book, key), column names and cells."""
    for batch in batches:
        lines, at = cell_lists(batch["_cells"]), 0
        for name, run in groupby(zip(batch["_book"].to_pylist(), batch["_key"].to_pylist())):
            first, at = at, at + sum(1 for _ in run)
            yield name, header or batch["_header"][first].as_py(), lines[first:at]


def write_csv_files(rows: DataFrame, folder: str, suffix: str, partitions: int | None = None,
                    header: list[str] | None = None) -> DataFrame:
    """:func:`export_csv_per_key` for rows (_book, _key, _row, _cells).

    ``header`` names the columns of all files; without it they may differ by book, and the rows have them as ``_header``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts_folder = f"_parts-{uuid.uuid4().hex}"
    own_header = [] if header else ["_header"]
    laid = (rows.select("_book", "_key", "_row", "_cells", *own_header).dropna(subset=["_book", "_key"])
            .repartitionByRange(n, "_book", "_key", "_row").sortWithinPartitions("_book", "_key", "_row", "_cells"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem_for(folder)
        root, part, made = root.rstrip("/"), TaskContext.get().partitionId(), set()

        def create(target: str, name: str):
            if target not in made:
                store.create_dir(target, recursive=True)
                made.add(target)
            return store.open_output_stream(f"{target}/{name}")

        def settle(run: dict, ended: bool) -> dict:
            """Write what waits of a key: as its file if all of it is here, else into a part."""
            book, key = run["name"]
            done = {"_book": book, "_key": key, "FILE_NAME": safe_name(key, suffix), "ROWS": run["rows"], "_part": part}
            text = "".join(run["text"])
            if ended and run["out"] is None:
                with create(f"{root}/{safe_name(book)}", done["FILE_NAME"]) as out:
                    out.write((BOM + _csv_text([run["header"]]) + text).encode("utf-8"))
                return done
            with run["out"] or create(*run["part"]) as out:
                out.write(text.encode("utf-8"))
            return done | {"_path": "/".join(run["part"]), "_header": run["header"]}

        done, run = [], None
        for number, (name, slices) in enumerate(groupby(_slices(batches, header), itemgetter(0))):
            if run is not None:
                done.append(settle(run, ended=number > 1))
            if len(done) >= _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done, PART_SCHEMA)
                done = []
            run = {"name": name, "rows": 0, "text": [], "out": None, "part": (f"{root}/{parts_folder}", f"{part:06d}-{number}.csv")}
            size = 0
            for _, run["header"], lines in slices:
                run["text"].append(_csv_text(lines))
                run["rows"] += len(lines)
                size += len(run["text"][-1])
                if size > _WAITING:
                    run["out"] = run["out"] or create(*run["part"])
                    run["out"].write("".join(run["text"]).encode("utf-8"))
                    run["text"], size = [], 0
        if run is not None:
            done.append(settle(run, ended=False))
        yield pa.RecordBatch.from_pylist(done, PART_SCHEMA)

    def join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem_for(folder)
        for batch in batches:
            for book, name, parts, names in zip(*(batch[c] for c in ("_book", "FILE_NAME", "_parts", "_header"))):
                target = f"{root.rstrip('/')}/{safe_name(book)}"
                store.create_dir(target, recursive=True)
                with store.open_output_stream(f"{target}/{name}") as out:
                    out.write((BOM + _csv_text([names])).encode("utf-8"))
                    for p in parts:
                        with store.open_input_stream(p["_path"]) as source:
                            while chunk := source.read(1 << 20):
                                out.write(chunk)
            yield batch[FILE_SCHEMA.fieldNames()]

    checkpoint_dir(spark)
    written = laid.mapInArrow(write, PART_DDL).checkpoint(eager=True)
    split = (written.where(F.col("_path").isNotNull()).groupBy("_book", "_key", "FILE_NAME")
             .agg(F.sum("ROWS").alias("ROWS"), F.sort_array(F.collect_list(F.struct("_part", "_path"))).alias("_parts"),
                  F.first("_header").alias("_header")))
    joined = split.mapInPandas(join_parts, FILE_SCHEMA).checkpoint(eager=True)
    store, root = filesystem_for(folder)
    parts_root = f"{root.rstrip('/')}/{parts_folder}"
    if _exists(store, parts_root):
        store.delete_dir(parts_root)
    return written.where(F.col("_path").isNull()).select(*FILE_SCHEMA.fieldNames()).unionByName(joined)


def _exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound
