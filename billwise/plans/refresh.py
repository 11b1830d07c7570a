"""Scheduled refresh of a folder of workbook files.

Each run lists the folder without reading file content and opens only files
whose save time or size differs from the last run that saw them.  Readable
versions without fatal findings compete with the version in use of their book;
where one wins, the book's snapshot, its PO summary and its outstanding lines are
replaced.  All tables switch to the new state at once, together with the record of
the files seen: readers never see a book's summary beside the lines of another
version, and a run that stops before the switch is redone by the next one.

A file that cannot be read to its end, or lacks what reconciliation needs, changes
nothing but that record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators import legacy
from billwise.plans import maintain
from billwise.session import checkpoint_dir, hadoop_path
from billwise.sinks.tables import Update, read_maintained, replace_in_set, table_exists
from billwise.sources import sheets
from billwise.sources.uploads import preference
from billwise.sources.workbooks import changed_rows, list_workbooks

STAMP = ["path", "modified_at", "size_bytes"]
VERSION = ["_book", "upload_id", "source", "saved_at", "path", "sha256"]


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    """Path, save time and size of every file; as none is opened, a task takes many more of them than Spark gives it."""
    _, root = hadoop_path(spark, folder)
    return list_workbooks(spark, folder).select(
        F.expr(f"substring(path, {len(root.toString().rstrip('/')) + 2})").alias("path"),
        F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
    ).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


def refresh_folder(spark: SparkSession, folder: str, state: str, run_time: dt.datetime | None = None,
                   uploads: DataFrame | None = None) -> DataFrame:
    """Process new or changed files under ``folder``; the tables live under ``state``.

    By default every path is a book of its own, and what was saved there last is its
    version.  With ``uploads`` (``path, _book, upload_id, source, saved_at``) a book may
    have many files: the best source counts (upload, stored, bundled), then the latest
    ``saved_at``, whatever order they arrive in; files that ``uploads`` does not list wait.

    Tables: ``files`` (files seen), ``versions`` (each book's version in use), ``snapshot``
    (its sheet rows), ``po_summary`` (per PO: figures and open lines) and
    ``outstanding_lines``.  Returns one row per file opened in this run: _book,
    upload_id, sha256, ERROR, PUBLISHED, POS and OPEN_LINES.
    """
    state, stamp = state.rstrip("/"), run_time or dt.datetime.now(dt.timezone.utc)
    checkpoint_dir(spark)
    started = table_exists(spark, f"{state}/files")
    files = _listing(spark, folder)
    used = read_maintained(spark, f"{state}/versions") if started else spark.createDataFrame(
        [], "_book string, upload_id long, source string, saved_at timestamp, path string, sha256 string")
    if started:
        files = files.join(read_maintained(spark, f"{state}/files").select(*STAMP), STAMP, "left_anti")
    if uploads is not None:
        files = files.join(uploads.select("path", "_book", "upload_id", "source", "saved_at"), "path")
    files = files.join(used.select("path", F.col("sha256").alias("known")), "path", "left").checkpoint(eager=True)

    scanned = changed_rows(files, folder).checkpoint(eager=True)
    read = scanned.where(F.col("sheet").isNull()).select("path", "sha256", "ERROR").join(files, "path")
    if uploads is None:
        read = read.withColumns({"_book": F.col("path"), "upload_id": F.xxhash64("path", "sha256"),
                                 "source": F.lit("upload"), "saved_at": F.col("modified_at")})
    read = read.checkpoint(eager=True)
    rows = (scanned.where(F.col("sheet").isNotNull()).drop("sha256", "ERROR")
            .join(read.select("path", "_book", "upload_id"), "path").select(*maintain.SHEET_ROW_COLUMNS))

    roles = sheets.sheet_roles(rows)
    fit = maintain.eligible_uploads(rows, read.select(*VERSION), roles)
    newest = fit.groupBy("_book").agg(F.max_by(F.struct(*VERSION[1:]), preference()).alias("_new"))
    in_use = used.select("_book", F.struct(*VERSION[1:]).alias("_old"))

    def rank(version: str):
        return preference(f"{version}.source", f"{version}.saved_at", f"{version}.upload_id")

    # A file that was saved over the version in use replaces it, be it older.
    overwritten = in_use.join(fit.select("_book", F.col("path").alias("_path")), "_book").where("_path = _old.path")
    wins = (F.col("_old").isNull() | (rank("_new") > rank("_old")) | F.col("_over").isNotNull())
    chosen = (newest.join(in_use, "_book", "left")
              .join(overwritten.select("_book", F.lit(True).alias("_over")).distinct(), "_book", "left")
              .where(wins).select("_book", "_new.*").checkpoint(eager=True))

    snapshot = rows.join(chosen.select("upload_id"), "upload_id", "left_semi").checkpoint(eager=True)
    outstanding = legacy.outstanding_lines(snapshot, roles).checkpoint(eager=True)
    summary = legacy.legacy_summary(snapshot, roles, outstanding).checkpoint(eager=True)
    books = chosen.select("_book")
    replace_in_set(spark, state, {
        "snapshot": Update(snapshot, ["_book"], books), "po_summary": Update(summary, ["_book"], books),
        "outstanding_lines": Update(outstanding, ["_book"], books), "versions": Update(chosen, ["_book"], books),
        "files": Update(read.select(*STAMP, "_book", "sha256", "upload_id", "ERROR", F.lit(stamp).alias("processed_at")),
                        ["path"])})

    counts = summary.groupBy("upload_id").agg(F.count(F.lit(1)).alias("POS"), F.sum("OPEN_LINES").alias("OPEN_LINES"))
    return (read.join(chosen.select("upload_id", F.lit(True).alias("PUBLISHED")), "upload_id", "left")
            .join(counts, "upload_id", "left")
            .select("_book", "upload_id", "sha256", "ERROR", F.coalesce("PUBLISHED", F.lit(False)).alias("PUBLISHED"),
                    F.coalesce("POS", F.lit(0)).cast("bigint").alias("POS"),
                    F.coalesce("OPEN_LINES", F.lit(0)).cast("bigint").alias("OPEN_LINES")))
