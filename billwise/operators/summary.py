"""Per-PO totals: PO amount, invoiced amount, variance and status.

All figures are computed for every PO of every workbook at once.  Keys are
scoped by ``_book`` so two workbooks may reuse a PO number.  Each side is
aggregated to one row per (_book, PO) before the join, so the join never sees
a hot key and both inputs arrive already hash-partitioned on the join keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, amount, clean, kpi_text, po_status, status_label
from billwise.functions.status import DEFAULT_TOLERANCE, OVER_INVOICED, STATUSES

def zero():
    return F.lit(0).cast(AMOUNT)


def _only_po(df: DataFrame, po: str) -> DataFrame:
    p = po.strip()
    return df.where(F.col("PO_NUMBER").contains(p) & (clean("PO_NUMBER") == F.lit(p)))


def keyed_pos(pos: DataFrame) -> DataFrame:
    """PO header rows with a clean, non-null key: (_book, _row, PO_NUMBER, PO_AMOUNT text)."""
    return (pos.select("_book", "_row", clean("PO_NUMBER").alias("PO_NUMBER"),
                       F.col("PO_AMOUNT"))
            .where(F.col("PO_NUMBER").isNotNull()))


def po_amount(pos: DataFrame, strict: bool = False) -> DataFrame:
    """Amount of each PO from its first header row (smallest ``_row``), not a sum.

    Later rows of the same PO, such as revisions, are ignored even when the
    first amount is unreadable.  Loose reading: unreadable is 0.  Strict
    reading (``strict=True``): unreadable stays NULL.
    """
    parsed = keyed_pos(pos).withColumn("_amount", amount("PO_AMOUNT", strict))
    first = F.min_by("_amount", "_row")
    if not strict:
        first = F.coalesce(first, zero())
    return (parsed.groupBy("_book", "PO_NUMBER")
            .agg(F.min("_row").alias("FIRST_ROW"), first.cast(AMOUNT).alias("PO_AMOUNT")))


def invoiced_total(invoices: DataFrame, strict: bool = False) -> DataFrame:
    """Sum of invoice amounts per (_book, PO named on the invoice), listed PO or not.

    Every row counts (repeats, reused numbers, credits, any currency or
    status); unreadable amounts are skipped and a PO with none readable is 0.
    A total too large for its type is NULL, so one absurd cell costs only its PO.
    """
    return (invoices
            .select("_book", clean("PO_NUMBER").alias("PO_NUMBER"),
                    amount("INVOICE_AMOUNT", strict).alias("_amount"))
            .where(F.col("PO_NUMBER").isNotNull())
            .groupBy("_book", "PO_NUMBER")
            .agg(F.when(F.count("_amount") == 0, zero()).otherwise(F.try_sum("_amount").try_cast(AMOUNT)).alias("INVOICED"),
                 F.count(F.lit(1)).alias("INVOICE_ROWS")))


def po_summary(pos: DataFrame, invoices: DataFrame,
               tolerance: Decimal | float | str = DEFAULT_TOLERANCE, po: str | None = None) -> DataFrame:
    """For every listed PO (or only ``po``): PO_AMOUNT, INVOICED, signed VARIANCE and PO_STATUS.

    Invoices naming a PO their workbook does not list add nothing.  Where the invoiced total is too
    large for its type, it is NULL, and so are variance and status.
    """
    if po is not None:
        pos, invoices = _only_po(pos, po), _only_po(invoices, po)
    amounts = po_amount(pos).drop("FIRST_ROW")
    joined = amounts.join(invoiced_total(invoices), ["_book", "PO_NUMBER"], "left")
    inv = F.when(F.col("INVOICE_ROWS").isNull(), zero()).otherwise(F.col("INVOICED"))
    return joined.select(
        "_book", "PO_NUMBER", "PO_AMOUNT",
        inv.cast(AMOUNT).alias("INVOICED"),
        F.try_subtract(F.col("PO_AMOUNT"), inv).try_cast(AMOUNT).alias("VARIANCE"),
        F.when(inv.isNotNull(), po_status("PO_AMOUNT", inv, tolerance)).alias("PO_STATUS"),
    )


def status_with_tolerance(pos: DataFrame, invoices: DataFrame,
                          tolerance: Decimal | float | str = DEFAULT_TOLERANCE) -> DataFrame:
    """PO_AMOUNT, INVOICED and STATUS under a chosen closing tolerance."""
    if Decimal(str(tolerance)) < 0:
        raise ValueError("tolerance must be >= 0")
    s = po_summary(pos, invoices, tolerance)
    return s.select("_book", "PO_NUMBER", "PO_AMOUNT", "INVOICED",
                    F.col("PO_STATUS").alias("STATUS"))


def lite_po_summary(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Totals per PO with the strict number reading; VARIANCE is NULL with the amount or a total too large for its type."""
    amounts = po_amount(pos, strict=True).drop("FIRST_ROW")
    invoiced = invoiced_total(invoices, strict=True)
    inv = F.when(F.col("INVOICE_ROWS").isNull(), zero()).otherwise(F.col("INVOICED"))
    return (amounts.join(invoiced, ["_book", "PO_NUMBER"], "left")
            .select("_book", "PO_NUMBER", "PO_AMOUNT", inv.cast(AMOUNT).alias("INVOICED"),
                    F.try_subtract(F.col("PO_AMOUNT"), inv).try_cast(AMOUNT).alias("VARIANCE")))


def status_labels(summary: DataFrame) -> DataFrame:
    """Display-chip label per PO."""
    return summary.select("_book", "PO_NUMBER", status_label("PO_STATUS").alias("LABEL"))


def kpi_texts(summary: DataFrame) -> DataFrame:
    """Headline figures as text: whole units, thousands separators, halves to even."""
    return summary.select("_book", "PO_NUMBER",
                          kpi_text("INVOICED").alias("INVOICED_TEXT"),
                          kpi_text("PO_AMOUNT").alias("PO_AMOUNT_TEXT"),
                          kpi_text("VARIANCE").alias("VARIANCE_TEXT"))


def po_status_counts(summary: DataFrame) -> DataFrame:
    """POs and summed figures per workbook and status (only occurring combinations)."""
    return (summary.groupBy("_book", "PO_STATUS")
            .agg(F.count(F.lit(1)).alias("POS"),
                 F.sum("PO_AMOUNT").cast(AMOUNT).alias("PO_AMOUNT"),
                 F.sum("INVOICED").cast(AMOUNT).alias("INVOICED"),
                 F.sum("VARIANCE").cast(AMOUNT).alias("VARIANCE")))


def book_totals(summary: DataFrame) -> DataFrame:
    """Per workbook and a grand-total row (``_book`` NULL): POs, amount, invoiced, variance.

    ``rollup`` computes both levels from one partial aggregation.
    """
    return (summary.rollup("_book")
            .agg(F.count(F.lit(1)).alias("POS"),
                 F.sum("PO_AMOUNT").cast(AMOUNT).alias("PO_AMOUNT"),
                 F.sum("INVOICED").cast(AMOUNT).alias("INVOICED"),
                 F.sum("VARIANCE").cast(AMOUNT).alias("VARIANCE"),
                 F.grouping("_book").alias("_level"))
            .drop("_level"))


def book_status_counts(summary: DataFrame) -> DataFrame:
    """Per workbook: PO count and how many POs are in each status (wide form)."""
    counts = [F.count(F.when(F.col("PO_STATUS") == s, 1)).alias(s.replace("-", "_"))
              for s in STATUSES]
    return summary.groupBy("_book").agg(F.count(F.lit(1)).alias("PO_COUNT"), *counts)


def top_over_invoiced(summary: DataFrame, k: int = 100) -> DataFrame:
    """The K most over-invoiced POs by OVER = INVOICED - PO_AMOUNT.

    ``orderBy().limit()`` runs as a per-partition top-K and a final merge of
    at most K rows per partition, so no task sees more than K rows at the end.
    """
    over = (summary.where(F.col("PO_STATUS") == OVER_INVOICED)
            .select("_book", "PO_NUMBER", "PO_AMOUNT", "INVOICED",
                    (F.col("INVOICED") - F.col("PO_AMOUNT")).cast(AMOUNT).alias("OVER")))
    top = over.orderBy(F.col("OVER").desc(), F.col("_book").asc(), F.col("PO_NUMBER").asc()).limit(k)
    # At most K rows remain, so numbering them in one task is bounded by K.
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("OVER").desc(), "_book", "PO_NUMBER")
    ranked = top.withColumn("RANK", F.row_number().over(w).cast("bigint"))
    return ranked.select("RANK", "_book", "PO_NUMBER", "PO_AMOUNT", "INVOICED", "OVER")
