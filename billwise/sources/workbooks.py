"""Bulk reading of workbook files and the audit manifest of what was read.

A folder of ``.xlsx`` files is listed with Spark's ``binaryFile`` source, which
packs files into read partitions by size; each task parses its files with
:mod:`billwise.sources.xlsx` and streams out one row per spreadsheet row.  An
unreadable file becomes one row carrying ``ERROR`` instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from billwise.session import checkpoint_dir, ship_package
from billwise.sinks.files import filesystem_for
from billwise.sources import xlsx

SCAN_SCHEMA = StructType([
    StructField("FILE", StringType()),
    StructField("sheet", StringType()),
    StructField("sheet_index", IntegerType()),
    StructField("_row", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("cells", ArrayType(StringType())),
    StructField("ERROR", StringType()),
])

# Rows emitted per pandas batch while streaming a sheet.
_BATCH_ROWS = 10_000


def list_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook file under ``folder`` (recursively): path, modificationTime, length, content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def file_name(path_col: str = "path"):
    """The last path component of a file URI."""
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def _whole_sheets(content: bytes):
    """The sheets of a workbook that reads to its end; raises before the first row of one that does not.

    A workbook of at most ``_BATCH_ROWS`` rows is read once and held meanwhile.  A larger one is read
    twice, which costs time but no memory.
    """
    sheets, count = [], 0
    for name, index, rows in xlsx.read_sheets(content):
        held = []
        sheets.append((name, index, held))
        for row in rows:
            count += 1
            if count <= _BATCH_ROWS:
                held.append(row)
    return sheets if count <= _BATCH_ROWS else xlsx.read_sheets(content)


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf: list[tuple] = []

    def flush():
        frame = pd.DataFrame(buf, columns=SCAN_SCHEMA.fieldNames())
        buf.clear()
        return frame

    for batch in batches:
        for name, content in zip(batch["FILE"], batch["content"]):
            try:
                for sheet, index, rows in _whole_sheets(bytes(content)):
                    header: list | None = None
                    data_rows = 0
                    for number, cells in rows:
                        if header is None:
                            header = cells
                            continue
                        if len(cells) < len(header):
                            cells = cells + [None] * (len(header) - len(cells))
                        buf.append((name, sheet, index, number, header, cells, None))
                        data_rows += 1
                        if len(buf) >= _BATCH_ROWS:
                            yield flush()
                    if data_rows == 0:
                        buf.append((name, sheet, index, None, header, None, None))
            except Exception as exc:
                # Any failure inside one file becomes that file's only row.
                buf.append((name, None, None, None, None, None, f"unreadable workbook: {exc}"))
            if len(buf) >= _BATCH_ROWS:
                yield flush()
    if buf:
        yield flush()


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One untyped row per data row of every sheet of every workbook in ``folder``.

    Columns: FILE (file name), sheet, sheet_index, _row (0-based spreadsheet
    row; 0 is the header), header, cells (padded with NULLs to the header's
    length), ERROR.  A header-only sheet gives one row with NULL ``_row`` and
    ``cells``; an unreadable file gives one row with ERROR set.
    """
    ship_package(spark)
    files = list_workbooks(spark, folder).select(file_name().alias("FILE"), "content")
    return files.mapInPandas(_parse_files, SCAN_SCHEMA)


MANIFEST_SCHEMA = StructType([
    StructField("ORIGINAL_NAME", StringType()),
    StructField("SAVED_AT_UTC", TimestampType()),
    StructField("SIZE_BYTES", LongType()),
    StructField("SHA256", StringType()),
])


def manifest_rows(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Audit rows for every workbook file: name, run time to the second, size, SHA-256.

    Unreadable files are recorded too; the hash is computed JVM-side over the
    raw bytes, so two files with the same bytes share it.  ``run_time``
    defaults to now; naive times are taken as UTC.
    """
    stamp = run_time or dt.datetime.now(dt.timezone.utc)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    files = list_workbooks(spark, folder)
    return files.select(file_name().alias("ORIGINAL_NAME"),
                        F.date_trunc("second", F.lit(stamp)).alias("SAVED_AT_UTC"),
                        F.col("length").cast("bigint").alias("SIZE_BYTES"),
                        F.sha2(F.col("content"), 256).alias("SHA256"))


def ingest_manifest(spark: SparkSession, folder: str, manifest_path: str,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Append this run's audit rows to the manifest table at ``manifest_path``; return them."""
    rows = manifest_rows(spark, folder, run_time or dt.datetime.now(dt.timezone.utc))
    checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)  # the files are read once, for the table and the result
    rows.write.mode("append").parquet(manifest_path)
    return rows


CHANGED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("sha256", StringType()),
    StructField("ERROR", StringType()),
    StructField("sheet", StringType()),
    StructField("sheet_index", IntegerType()),
    StructField("_row", LongType()),
    StructField("cells", ArrayType(StringType())),
])


def changed_rows(files: DataFrame, folder: str) -> DataFrame:
    """Hash each listed file and read those with new content; no other file is opened.

    ``files`` has ``path``, the file's path below ``folder``, and ``known``,
    the SHA-256 of the content in use for it or NULL.  Every file gives one row
    without a sheet, holding its hash and, for a file that cannot be read to its
    end, ERROR.  A readable file whose hash is not ``known`` also gives all its
    spreadsheet rows; a sheet's first row with cells is its header, ``_row`` 0,
    and rows keep their distance to it.
    """
    spark = files.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem_for(folder)
        buf: list[tuple] = []
        for batch in batches:
            for path, known in zip(batch["path"], batch["known"]):
                digest, error = None, None
                try:
                    with store.open_input_stream(f"{root.rstrip('/')}/{path}") as file:
                        content = file.read()
                    digest = hashlib.sha256(content).hexdigest()
                    for sheet, index, rows in _whole_sheets(content) if digest != known else ():
                        header = None
                        for number, cells in rows:
                            if header is None and not any(cells):
                                continue
                            header = number if header is None else header
                            buf.append((path, digest, None, sheet, index, number - header, cells))
                            if len(buf) >= _BATCH_ROWS:
                                yield pd.DataFrame(buf, columns=CHANGED_SCHEMA.fieldNames())
                                buf.clear()
                except Exception as exc:
                    error = f"unreadable workbook: {exc}"
                buf.append((path, digest, error, None, None, None, None))
        yield pd.DataFrame(buf, columns=CHANGED_SCHEMA.fieldNames())

    # A fixed number of tasks: the listing is tiny, the files behind it are not.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "known").repartition(tasks, "path").mapInPandas(read, CHANGED_SCHEMA)
