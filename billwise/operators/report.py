"""Combined per-PO report and simple projections of the invoice sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, clean_columns
from billwise.operators.matching import item_sums, uninvoiced_from_billed
from billwise.operators.summary import po_summary

PRESET_INVOICE_COLUMNS = ["INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS",
                          "PO_NUMBER"]


def project_columns(df: DataFrame, preferred: list[str] | None = None,
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Keep the preferred columns that exist, in list order, as clean text; all if none exist."""
    wanted = [c for c in (preferred or PRESET_INVOICE_COLUMNS) if c in df.columns]
    out = df.select(*[clean(c).alias(c) for c in wanted]) if wanted else df
    return out.withColumnsRenamed(rename) if rename else out


def normalize_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Same rows and columns with text cells trimmed and blanks made NULL.

    All text columns by default; the light lookup cleans only its key columns
    (``columns=["PO_NUMBER", "INVOICE_NUMBER"]``).
    """
    return clean_columns(df, columns)


def po_reconciliation_report(pos: DataFrame, po_lines: DataFrame, invoices: DataFrame,
                             items: DataFrame) -> DataFrame:
    """One row per PO: summary figures plus invoice, item and open-line counts.

    Items are read once into sums per (book, invoice, line) that also count
    rows, and headers once into counts per (book, invoice, PO); billed
    figures, item counts and invoice counts all derive from those two
    aggregates.  Everything is keyed by (_book, PO_NUMBER) before the final
    joins, and the summary's left joins keep only listed POs.
    """
    summary = po_summary(pos, invoices)
    header_counts = (invoices.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                                     clean("PO_NUMBER").alias("PO_NUMBER"))
                     .where(F.col("PO_NUMBER").isNotNull())
                     .groupBy("_book", "INVOICE_NUMBER", "PO_NUMBER").agg(F.count(F.lit(1)).alias("_headers")))
    inv_counts = header_counts.groupBy("_book", "PO_NUMBER").agg(F.sum("_headers").alias("INVOICES"))
    links = header_counts.where(F.col("INVOICE_NUMBER").isNotNull())
    sums = item_sums(items, with_rows=True)
    joined = sums.join(links, ["_book", "INVOICE_NUMBER"])
    item_counts = joined.groupBy("_book", "PO_NUMBER").agg(F.sum(F.col("_rows") * F.col("_headers")).alias("ITEMS"))
    billed = (joined.groupBy("_book", "PO_NUMBER", "LINE")
              .agg(F.sum(F.col("_qty") * F.col("_headers")).cast(AMOUNT).alias("BILLED_QTY"),
                   F.sum(F.col("_amt") * F.col("_headers")).cast(AMOUNT).alias("BILLED_AMT")))
    open_lines = (uninvoiced_from_billed(po_lines, billed)
                  .groupBy("_book", "PO_NUMBER")
                  .agg(F.count(F.lit(1)).alias("OPEN_LINES"),
                       F.sum("REMAIN_AMT").cast(AMOUNT).alias("OPEN_AMOUNT")))
    out = (summary
           .join(inv_counts, ["_book", "PO_NUMBER"], "left")
           .join(item_counts, ["_book", "PO_NUMBER"], "left")
           .join(open_lines, ["_book", "PO_NUMBER"], "left"))
    return out.select(
        "_book", "PO_NUMBER", "PO_AMOUNT", "INVOICED", "VARIANCE", "PO_STATUS",
        F.coalesce("INVOICES", F.lit(0)).cast("bigint").alias("INVOICES"),
        F.coalesce("ITEMS", F.lit(0)).cast("bigint").alias("ITEMS"),
        F.coalesce("OPEN_LINES", F.lit(0)).cast("bigint").alias("OPEN_LINES"),
        F.coalesce("OPEN_AMOUNT", F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("OPEN_AMOUNT"))
