"""Billed items against ordered PO lines.

Invoice items reach a PO only through their invoice header.  Item rows are
first summed per (_book, invoice, line) and header rows counted per
(_book, invoice, PO); joining those two small aggregates and multiplying by the
header count gives exactly what a row-level join would (a reused invoice
number bills its items once per header row) without ever materialising the
row-level product.  A consolidated invoice holding a large share of all item
rows therefore collapses to one row per line before any shuffle join.
Joins that must keep every item row split hot invoice keys over many tasks
(:func:`billwise.operators.joins.split_hot_keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, loose_amount
from billwise.operators.joins import split_hot_keys

def zero():
    return F.lit(0).cast(AMOUNT)

ITEM_CELLS = ["INVOICE_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT",
              "UNIT_PRICE", "LINE_TOTAL"]
PO_LINE_CELLS = ["PO_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT_PRICE",
                 "LINE_TOTAL"]
INVOICE_CELLS = ["INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS",
                 "PO_NUMBER"]


def clean_items(items: DataFrame) -> DataFrame:
    """Invoice items as (_book, _row, clean cells)."""
    return items.select("_book", "_row", *[clean(c).alias(c) for c in ITEM_CELLS])


def keyed_items(items: DataFrame) -> DataFrame:
    """Invoice items with a clean invoice key and the other cells still raw.

    Cells that are only shown are cleaned after joins and filters, so the
    work runs on fewer rows and after the shuffle.
    """
    return items.select("_book", "_row", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                        *[F.col(c) for c in ITEM_CELLS if c != "INVOICE_NUMBER"])


def _shown(cells: list[str]) -> list:
    return [clean(c).alias(c) for c in cells]


def clean_po_lines(po_lines: DataFrame) -> DataFrame:
    """PO lines with a non-null clean PO key, as (_book, _row, clean cells)."""
    return (po_lines.select("_book", "_row", *[clean(c).alias(c) for c in PO_LINE_CELLS])
            .where(F.col("PO_NUMBER").isNotNull()))


def keyed_po_lines(po_lines: DataFrame) -> DataFrame:
    """PO lines with a non-null clean PO key and clean LINE; other cells still raw."""
    return (po_lines.select("_book", "_row", clean("PO_NUMBER").alias("PO_NUMBER"), clean("LINE").alias("LINE"),
                            *[F.col(c) for c in PO_LINE_CELLS[2:]])
            .where(F.col("PO_NUMBER").isNotNull()))


def invoice_po_counts(invoices: DataFrame) -> DataFrame:
    """(_book, INVOICE_NUMBER, PO_NUMBER, _headers): how many header rows tie the invoice to the PO."""
    return (invoices.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                            clean("PO_NUMBER").alias("PO_NUMBER"))
            .where(F.col("INVOICE_NUMBER").isNotNull())
            .groupBy("_book", "INVOICE_NUMBER", "PO_NUMBER")
            .agg(F.count(F.lit(1)).alias("_headers")))


def items_with_po(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every item with its invoice's PO; one row per matching header row.

    Items of unknown invoices (or with no invoice number) keep one row with a
    NULL PO.  A PO column on the items, if any, is ignored: the header wins.
    """
    links = invoice_po_counts(invoices)
    joined = split_hot_keys(keyed_items(items), links, ["_book", "INVOICE_NUMBER"], "left")
    copies = F.explode(F.array_repeat(F.lit(True), F.coalesce(F.col("_headers"), F.lit(1)).cast("int")))
    return (joined.withColumn("_copy", copies)
            .select("_book", "_row", "INVOICE_NUMBER", *_shown(ITEM_CELLS[1:]), "PO_NUMBER"))


def items_for_po(items: DataFrame, invoices: DataFrame, po: str | None = None) -> DataFrame:
    """Billed items with their invoice's PO, items of unknown invoices left out.

    ``po`` keeps one PO; the PO filter reaches the invoice headers, so only
    that PO's invoices are joined.
    """
    links = invoice_po_counts(only_po(invoices, po)).where(F.col("PO_NUMBER").isNotNull())
    joined = split_hot_keys(keyed_items(items), links, ["_book", "INVOICE_NUMBER"], "inner")
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_headers").cast("int"))))
            .select("_book", "_row", "INVOICE_NUMBER", *_shown(ITEM_CELLS[1:]), "PO_NUMBER"))


def only_po(df: DataFrame, po: str | None) -> DataFrame:
    """``df`` restricted to rows whose clean PO_NUMBER is ``po`` (all rows when ``po`` is None)."""
    if po is None:
        return df
    p = po.strip()
    return df.where(F.col("PO_NUMBER").contains(p) & (clean("PO_NUMBER") == F.lit(p)))


def po_keys(pos: DataFrame) -> DataFrame:
    """Distinct (_book, PO_NUMBER) listed in the PO headers."""
    return (pos.select("_book", clean("PO_NUMBER").alias("PO_NUMBER"))
            .where(F.col("PO_NUMBER").isNotNull()).distinct())


def po_invoices(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice rows of listed POs, with clean preset columns; repeats stay repeated."""
    inv = invoices.select("_book", "_row", *[clean(c).alias(c) for c in INVOICE_CELLS])
    listed = inv.join(po_keys(pos), ["_book", "PO_NUMBER"], "left_semi")
    return listed.select("_book", "_row", "INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT",
                         "CURRENCY", "STATUS", "PO_NUMBER")


def po_invoice_items(pos: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """All billed items of every listed PO across its invoices.

    One row per (item, matching header row) whose PO is listed in the same
    workbook; items without a header drop out.
    """
    links = (invoice_po_counts(invoices).where(F.col("PO_NUMBER").isNotNull())
             .join(po_keys(pos), ["_book", "PO_NUMBER"], "left_semi"))
    joined = split_hot_keys(keyed_items(items), links, ["_book", "INVOICE_NUMBER"], "inner")
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_headers").cast("int"))))
            .select("_book", "_row", "PO_NUMBER", "INVOICE_NUMBER", *_shown(ITEM_CELLS[1:])))


def item_sums(items: DataFrame, with_rows: bool = False) -> DataFrame:
    """Item quantity and amount summed per (_book, INVOICE_NUMBER, LINE); nulls count 0.

    With ``with_rows``, also ``_rows``, the number of item rows summed.
    """
    extra = [F.count(F.lit(1)).alias("_rows")] if with_rows else []
    return (items.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                         clean("LINE").alias("LINE"),
                         F.coalesce(loose_amount("QTY"), zero()).alias("_qty"),
                         F.coalesce(loose_amount("LINE_TOTAL"), zero()).alias("_amt"))
            .where(F.col("INVOICE_NUMBER").isNotNull())
            .groupBy("_book", "INVOICE_NUMBER", "LINE")
            .agg(F.sum("_qty").alias("_qty"), F.sum("_amt").alias("_amt"), *extra))


def billed_from_sums(sums: DataFrame, invoices: DataFrame) -> DataFrame:
    """Turn per-invoice line sums into billed figures per (_book, PO_NUMBER, LINE)."""
    return billed_from_links(sums, invoice_po_counts(invoices).where(F.col("PO_NUMBER").isNotNull()))


def billed_from_links(sums: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`billed_from_sums` given the :func:`invoice_po_counts` of the invoices that name a PO."""
    joined = sums.join(links, ["_book", "INVOICE_NUMBER"], "inner")
    return (joined.groupBy("_book", "PO_NUMBER", "LINE")
            .agg(F.sum(F.col("_qty") * F.col("_headers")).cast(AMOUNT).alias("BILLED_QTY"),
                 F.sum(F.col("_amt") * F.col("_headers")).cast(AMOUNT).alias("BILLED_AMT")))


def billed_by_line(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Billed quantity and amount per (_book, PO_NUMBER, LINE).

    LINE is compared as text ('010', '10.0' and '10' are different lines) and
    a NULL line is a group of its own.  Items without a header drop out.
    """
    return billed_from_sums(item_sums(items), invoices)


def _match(lines: DataFrame, billed: DataFrame) -> DataFrame:
    cond = ((lines["_book"] == billed["_book"]) & (lines["PO_NUMBER"] == billed["PO_NUMBER"])
            & lines["LINE"].eqNullSafe(billed["LINE"]))
    return (lines.join(billed, cond, "left")
            .select(*[lines[c] for c in lines.columns],
                    F.coalesce(billed["BILLED_QTY"], zero()).alias("BILLED_QTY"),
                    F.coalesce(billed["BILLED_AMT"], zero()).alias("BILLED_AMT")))


def match_po_lines(po_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Every ordered line (repeats kept) with what was billed against it, 0 if nothing.

    Billed lines never ordered do not appear; material is not compared.
    """
    matched = _match(keyed_po_lines(po_lines), billed)
    return matched.select("_book", "_row", "PO_NUMBER", "LINE", "BILLED_QTY", "BILLED_AMT")


def _balances(matched: DataFrame) -> DataFrame:
    total = loose_amount("LINE_TOTAL")
    ordered_qty = F.coalesce(loose_amount("QTY"), zero())
    return (matched
            .withColumn("PO_LINE_TOTAL", total.cast(AMOUNT))
            .withColumn("REMAIN_QTY", F.greatest(ordered_qty - F.col("BILLED_QTY"), zero()).cast(AMOUNT))
            .withColumn("REMAIN_AMT", F.greatest(F.coalesce(F.col("PO_LINE_TOTAL"), zero())
                                                 - F.col("BILLED_AMT"), zero()).cast(AMOUNT)))


def remaining_balance(po_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Remaining quantity and amount of every ordered line; never negative.

    Over-billing clips to 0 while credits (negative billing) raise the
    remainder above the order.  Nothing is filtered.
    """
    out = _balances(_match(keyed_po_lines(po_lines), billed))
    return out.select("_book", "_row", "PO_NUMBER", "LINE", "PO_LINE_TOTAL", "BILLED_QTY",
                      "BILLED_AMT", "REMAIN_QTY", "REMAIN_AMT")


def uninvoiced_lines(po_lines: DataFrame, items: DataFrame, invoices: DataFrame,
                     po: str | None = None) -> DataFrame:
    """Ordered lines not yet fully billed by quantity or by amount (optionally of one PO)."""
    return uninvoiced_from_billed(only_po(po_lines, po), billed_by_line(items, only_po(invoices, po)))


def uninvoiced_from_billed(po_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Outstanding lines given precomputed billed figures per (_book, PO_NUMBER, LINE)."""
    # Amounts read the same from raw and clean text, so only the key columns
    # are cleaned before the join; shown cells are cleaned for output rows.
    out = _balances(_match(keyed_po_lines(po_lines), billed))
    return (out.where((F.col("REMAIN_QTY") > 0) | (F.col("REMAIN_AMT") > 0))
            .select("_book", "_row", "PO_NUMBER", "LINE", *_shown(PO_LINE_CELLS[2:]), "PO_LINE_TOTAL",
                    "BILLED_QTY", "BILLED_AMT", "REMAIN_QTY", "REMAIN_AMT"))


def billed_unordered_lines(po_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Billed (PO, line) groups that match no ordered line, with whether the PO has lines."""
    lines = clean_po_lines(po_lines).select("_book", "PO_NUMBER", "LINE").distinct()
    cond = ((billed["_book"] == lines["_book"]) & (billed["PO_NUMBER"] == lines["PO_NUMBER"])
            & billed["LINE"].eqNullSafe(lines["LINE"]))
    unmatched = billed.join(lines, cond, "left_anti")
    pos_with_lines = lines.select("_book", "PO_NUMBER").distinct().withColumn("PO_HAS_LINES", F.lit(True))
    return (unmatched.join(pos_with_lines, ["_book", "PO_NUMBER"], "left")
            .select("_book", "PO_NUMBER", "LINE", "BILLED_QTY", "BILLED_AMT",
                    F.coalesce(F.col("PO_HAS_LINES"), F.lit(False)).alias("PO_HAS_LINES")))
