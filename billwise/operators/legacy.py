"""Reconciliation straight from scanned legacy workbook cells.

Each workbook version has its own layout, so the landed tables carry per-
workbook column flags and the formulas follow them: no amount column means no
variance; a PO-lines sheet without a total column uses quantity x price; an
items sheet without a line column bills nothing; without a quantity column
the remaining quantity is unknown (NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, loose_amount, po_status
from billwise.sources import sheets


def _zero():
    return F.lit(0).cast(AMOUNT)


KEYS = ["upload_id", "_book", "PO_NUMBER"]


def po_figures(rows: DataFrame, roles: DataFrame) -> DataFrame:
    """Amount and invoiced total per workbook version and PO; the amount is NULL without an amount column."""
    pos = sheets.landed_pos(rows, roles).where(F.col("PO_NUMBER").isNotNull())
    amounts = pos.groupBy(*KEYS).agg(
        F.min_by(loose_amount("PO_AMOUNT"), "_row").alias("_amt"), F.max("HAS_AMOUNT").alias("_has_amount"))
    invoices = sheets.landed_invoices(rows, roles).where(F.col("PO_NUMBER").isNotNull())
    invoiced = invoices.groupBy(*KEYS).agg(F.sum(loose_amount("INVOICE_AMOUNT")).alias("_inv"))
    return amounts.join(invoiced, KEYS, "left").select(
        *KEYS, F.when(F.col("_has_amount"), F.coalesce("_amt", _zero())).cast(AMOUNT).alias("PO_AMOUNT"),
        F.coalesce("_inv", _zero()).cast(AMOUNT).alias("INVOICED"))


def legacy_summary(rows: DataFrame, roles: DataFrame | None = None, outstanding: DataFrame | None = None) -> DataFrame:
    """Per workbook version and PO: amount, invoiced, variance, status and open lines.

    ``rows`` are sheet rows (``upload_id, _book, sheet, sheet_index, _row,
    cells``), normally one active version per workbook.  ``roles`` (of these
    versions, others do not matter) and ``outstanding`` save working them out again.
    """
    roles = roles if roles is not None else sheets.sheet_roles(rows)
    outstanding = outstanding if outstanding is not None else outstanding_lines(rows, roles)
    open_lines = outstanding.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("OPEN_LINES"), F.sum("REMAIN_AMT").cast(AMOUNT).alias("OPEN_AMOUNT"))
    return po_figures(rows, roles).join(open_lines, KEYS, "left").select(
        *KEYS, "PO_AMOUNT", "INVOICED", (F.col("PO_AMOUNT") - F.col("INVOICED")).cast(AMOUNT).alias("VARIANCE"),
        po_status(F.col("PO_AMOUNT"), F.col("INVOICED")).alias("PO_STATUS"),
        F.coalesce("OPEN_LINES", F.lit(0)).cast("bigint").alias("OPEN_LINES"),
        F.coalesce("OPEN_AMOUNT", _zero()).cast(AMOUNT).alias("OPEN_AMOUNT"))


def outstanding_lines(rows: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """PO lines not fully billed, by each workbook's own columns."""
    roles = roles if roles is not None else sheets.sheet_roles(rows)
    items = sheets.landed_invoice_items(rows, roles).where(F.col("INVOICE_NUMBER").isNotNull() & F.col("HAS_LINE"))
    sums = (items.groupBy("upload_id", "INVOICE_NUMBER", "LINE")
            .agg(F.sum(F.coalesce(sheets.billed_quantity(), _zero())).alias("_q"),
                 F.sum(F.coalesce(sheets.billed_amount(), _zero())).alias("_a")))
    links = (sheets.landed_invoices(rows, roles).where(F.col("INVOICE_NUMBER").isNotNull() & F.col("PO_NUMBER").isNotNull())
             .groupBy("upload_id", "INVOICE_NUMBER", "PO_NUMBER").agg(F.count(F.lit(1)).alias("_n")))
    billed = (sums.join(links, ["upload_id", "INVOICE_NUMBER"])
              .groupBy("upload_id", "PO_NUMBER", "LINE")
              .agg(F.sum(F.col("_q") * F.col("_n")).cast(AMOUNT).alias("BILLED_QTY"),
                   F.sum(F.col("_a") * F.col("_n")).cast(AMOUNT).alias("BILLED_AMT")))
    lines = (sheets.landed_po_items(rows, roles).where(F.col("PO_NUMBER").isNotNull())
             .withColumn("PO_LINE_TOTAL", sheets.ordered_value()))
    cond = ((lines["upload_id"] == billed["upload_id"]) & (lines["PO_NUMBER"] == billed["PO_NUMBER"])
            & lines["LINE"].eqNullSafe(billed["LINE"]))
    matched = lines.join(billed, cond, "left").select(
        *[lines[c] for c in lines.columns],
        F.coalesce(billed["BILLED_QTY"], _zero()).alias("BILLED_QTY"),
        F.coalesce(billed["BILLED_AMT"], _zero()).alias("BILLED_AMT"))
    remain_qty = F.when(F.col("HAS_QTY"),
                        F.greatest(F.coalesce(loose_amount("QTY"), _zero()) - F.col("BILLED_QTY"), _zero()))
    remain_amt = F.greatest(F.coalesce("PO_LINE_TOTAL", _zero()) - F.col("BILLED_AMT"), _zero())
    out = matched.select("upload_id", "_book", "_row", "PO_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY",
                         "UNIT_PRICE", "LINE_TOTAL", "PO_LINE_TOTAL", "BILLED_QTY", "BILLED_AMT",
                         remain_qty.cast(AMOUNT).alias("REMAIN_QTY"), remain_amt.cast(AMOUNT).alias("REMAIN_AMT"))
    return out.where((F.coalesce("REMAIN_QTY", _zero()) > 0) | (F.col("REMAIN_AMT") > 0))
