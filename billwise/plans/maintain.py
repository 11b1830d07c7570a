"""Jobs that maintain stored tables: registries, merged summaries, loads, snapshots.

Every job here is safe to re-run: each write replaces whole groups of rows
(books, keys or row identities) in a stored table, so replaying
a batch after a stop gives the same table rather than duplicates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, loose_amount
from billwise.functions.status import STATUSES
from billwise.operators import legacy, matching, summary
from billwise.session import stored
from billwise.sinks.tables import read_maintained, replace_groups, table_exists
from billwise.sources import sheets, uploads
from billwise.tables import Ledger

REGISTRY_COLUMNS = ["_book", "upload_id", "original_name", "source", "saved_at", "size_bytes", "sha256"]


def merge_uploads(batch: DataFrame, registry: str) -> None:
    """Merge a batch of upload records into the registry (one current row per book).

    A book's row is replaced only by a later upload (``saved_at``, then
    ``upload_id``).  The upload ids seen are kept in a companion table of
    (book, upload id) pairs, so VERSIONS counts each version once however
    often a batch is replayed, and no book's history is ever gathered into
    one row.
    """
    spark = batch.sparkSession
    current_path, seen_path = f"{registry.rstrip('/')}/current", f"{registry.rstrip('/')}/seen"
    incoming = batch.select(*REGISTRY_COLUMNS)
    books = incoming.select("_book").distinct()
    candidates = incoming
    if table_exists(spark, current_path):
        current = read_maintained(spark, current_path).join(books, "_book", "left_semi")
        candidates = candidates.unionByName(current.select(*REGISTRY_COLUMNS))
    latest = (candidates.groupBy("_book")
              .agg(F.max_by(F.struct(*REGISTRY_COLUMNS[1:]), F.struct("saved_at", "upload_id")).alias("_r"))
              .select("_book", *[F.col(f"_r.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]]))
    replace_groups(latest, current_path, ["_book"])
    replace_groups(incoming.select("_book", "upload_id").distinct(), seen_path, ["_book", "upload_id"])


def read_registry(spark, registry: str) -> DataFrame:
    """The registry: each book's latest upload and VERSIONS, the distinct upload ids seen."""
    root = registry.rstrip("/")
    versions = (read_maintained(spark, f"{root}/seen").groupBy("_book")
                .agg(F.count_distinct("upload_id").cast("bigint").alias("VERSIONS")))
    return (read_maintained(spark, f"{root}/current").select(*REGISTRY_COLUMNS)
            .join(versions, "_book", "left")
            .select(*REGISTRY_COLUMNS, F.coalesce("VERSIONS", F.lit(0)).cast("bigint").alias("VERSIONS")))


def merge_po_summary(led: Ledger, books: DataFrame, target: str) -> None:
    """Recompute the PO summary of ``books`` alone and replace those books in ``target``.

    POs that vanished from a processed book are deleted with it.
    """
    pos = led.pos.join(books, "_book", "left_semi")
    invoices = led.invoices.join(books, "_book", "left_semi")
    replace_groups(summary.po_summary(pos, invoices), target, ["_book"], touched=books)


def reconcile_books(led: Ledger, out_root: str) -> DataFrame:
    """Write PO summary, outstanding lines and billed items per book; report status counts.

    The books of this run replace their
    earlier output, so running twice gives the same tables.
    """
    root = out_root.rstrip("/")
    books = led.pos.select("_book").unionByName(led.invoices.select("_book")) \
        .unionByName(led.po_lines.select("_book")).unionByName(led.items.select("_book")).distinct()
    spark = led.pos.sparkSession
    replace_groups(summary.po_summary(led.pos, led.invoices), f"{root}/po_summary", ["_book"], touched=books)
    replace_groups(matching.uninvoiced_lines(led.po_lines, led.items, led.invoices), f"{root}/uninvoiced_lines",
                   ["_book"], touched=books)
    replace_groups(matching.po_invoice_items(led.pos, led.invoices, led.items), f"{root}/po_invoice_items",
                   ["_book"], touched=books)
    written = read_maintained(spark, f"{root}/po_summary").join(books, "_book", "left_semi")
    counts = written.groupBy("_book").agg(
        F.count(F.lit(1)).alias("PO_COUNT"),
        *[F.count(F.when(F.col("PO_STATUS") == s, 1)).alias(s.replace("-", "_")) for s in STATUSES])
    open_lines = (read_maintained(spark, f"{root}/uninvoiced_lines").join(books, "_book", "left_semi")
                  .groupBy("_book").agg(F.count(F.lit(1)).alias("UNINVOICED_LINES")))
    return (counts.join(open_lines, "_book", "left")
            .select("_book", "PO_COUNT", "OPEN", "PARTIAL", "CLOSED", "OVER_INVOICED",
                    F.coalesce("UNINVOICED_LINES", F.lit(0)).cast("bigint").alias("UNINVOICED_LINES")))


ROW_IDENTITY = ["_book", "_row", "_loaded_at"]


def _load(checked: DataFrame, good_cols: list, cells: list[str], good_table: str, quarantine: str) -> DataFrame:
    good = checked.where(F.col("REASON").isNull()).select(*good_cols)
    # One pass finds what both tables need: the identity of every row and, of bad rows only, the original cells.
    original = [*cells, "REASON"]
    seen = checked.select(*ROW_IDENTITY, F.when(F.col("REASON").isNotNull(), F.array(*original)).alias("_bad"))
    bad = (seen.where(F.col("_bad").isNotNull())
           .select(*ROW_IDENTITY, *[F.col("_bad")[i].alias(c) for i, c in enumerate(original)])
           .select(*cells, *ROW_IDENTITY, "REASON"))
    if table_exists(checked.sparkSession, good_table):  # a first load has no rows to replace and reads them once
        seen.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_groups(good, good_table, ROW_IDENTITY, touched=seen)
        replace_groups(bad, quarantine, ROW_IDENTITY, touched=seen)
    finally:
        seen.unpersist()
    return good


INVOICE_CELLS = ["INVOICE_NUMBER", "PO_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS"]


def validated_invoice_load(invoices: DataFrame, good_table: str, quarantine: str) -> DataFrame:
    """Typed invoice headers into ``good_table``; rows that cannot be reconciled into ``quarantine``.

    Bad: no invoice number, no PO number, or an amount that is present but
    unreadable.  Every input row lands in exactly one table; reloading the
    same rows replaces them instead of adding copies.  Returns this load's
    good rows.
    """
    amount_text = clean("INVOICE_AMOUNT")
    reason = (F.when(clean("INVOICE_NUMBER").isNull(), F.lit("MISSING_INVOICE_NUMBER"))
              .when(clean("PO_NUMBER").isNull(), F.lit("MISSING_PO_NUMBER"))
              .when(amount_text.isNotNull() & loose_amount("INVOICE_AMOUNT").isNull(), F.lit("UNREADABLE_AMOUNT")))
    checked = invoices.withColumn("REASON", reason)
    good_cols = ["_book", "_row", "_loaded_at", *[clean(c).alias(c) for c in
                                                 ["INVOICE_NUMBER", "PO_NUMBER", "INVOICE_DATE", "CURRENCY",
                                                  "STATUS"]],
                 loose_amount("INVOICE_AMOUNT").cast(AMOUNT).alias("AMOUNT")]
    return _load(checked, good_cols, INVOICE_CELLS, good_table, quarantine)


ITEM_CELLS = ["INVOICE_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT", "UNIT_PRICE", "LINE_TOTAL"]


def validated_invoice_line_load(items: DataFrame, good_table: str, quarantine: str) -> DataFrame:
    """Typed invoice items into ``good_table``; items with no invoice or unreadable numbers quarantined.

    LINE stays text ('010' differs from '10'); an unreadable unit price only
    reads as NULL.  Returns this load's good rows.
    """
    def unreadable(c: str):
        return clean(c).isNotNull() & loose_amount(c).isNull()

    reason = (F.when(clean("INVOICE_NUMBER").isNull(), F.lit("MISSING_INVOICE_NUMBER"))
              .when(unreadable("QTY"), F.lit("UNREADABLE_QTY"))
              .when(unreadable("LINE_TOTAL"), F.lit("UNREADABLE_LINE_TOTAL")))
    checked = items.withColumn("REASON", reason)
    good_cols = ["_book", "_row", "_loaded_at",
                 *[clean(c).alias(c) for c in ["INVOICE_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "UNIT"]],
                 loose_amount("QTY").cast(AMOUNT).alias("QTY_NUM"),
                 loose_amount("UNIT_PRICE").cast(AMOUNT).alias("PRICE_NUM"),
                 loose_amount("LINE_TOTAL").cast(AMOUNT).alias("TOTAL_NUM")]
    return _load(checked, good_cols, ITEM_CELLS, good_table, quarantine)


SHEET_ROW_COLUMNS = ["upload_id", "_book", "sheet", "sheet_index", "_row", "cells"]


def eligible_uploads(sheet_rows: DataFrame, upload_records: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Uploads that have scanned rows and no fatal finding for the POs or Invoices role."""
    roles = roles if roles is not None else sheets.sheet_roles(sheet_rows)
    fatal = (sheets.missing_columns_report(sheet_rows, roles)
             .where((F.col("SEVERITY") == "fatal") & F.col("ROLE").isin(sheets.POS, sheets.INVOICES))
             .select("upload_id").distinct())
    with_rows = sheet_rows.select("upload_id").distinct()
    return (upload_records.join(with_rows, "upload_id", "left_semi")
            .join(fatal, "upload_id", "left_anti"))


def active_rows(sheet_rows: DataFrame, upload_records: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Scanned rows of each book's active version among its eligible uploads.

    The choice, one id per book, is stored first, as callers read the rows several times.
    """
    active = stored(uploads.active_snapshot(eligible_uploads(sheet_rows, upload_records, roles)).select("upload_id"))
    return sheet_rows.join(active, "upload_id", "left_semi").select(*SHEET_ROW_COLUMNS)


def publish_snapshots(sheet_rows: DataFrame, upload_records: DataFrame, snapshot: str) -> DataFrame:
    """Validate, then store each book's active version whole in ``snapshot``.

    A book's earlier rows are replaced entirely, even by a version with fewer
    sheets or rows; books with no eligible upload keep what was stored.
    Returns the rows published by this run.
    """
    rows = active_rows(sheet_rows, upload_records)
    replace_groups(rows, snapshot, ["_book"])
    return rows


def legacy_open_lines(sheet_rows: DataFrame, upload_records: DataFrame) -> DataFrame:
    """Outstanding PO lines of the active version of every legacy workbook, by its own columns."""
    roles = sheets.sheet_roles(sheet_rows)
    return legacy.outstanding_lines(active_rows(sheet_rows, upload_records, roles), roles)


def legacy_reconciliation(sheet_rows: DataFrame, upload_records: DataFrame) -> DataFrame:
    """Per-PO summary and open lines for the active version of every legacy workbook."""
    roles = sheets.sheet_roles(sheet_rows)
    return legacy.legacy_summary(active_rows(sheet_rows, upload_records, roles), roles)
