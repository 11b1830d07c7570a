"""Data-quality views: rows the reconciliation silently drops or double counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, loose_amount, strict_amount
from billwise.operators.joins import split_hot_keys
from billwise.operators.matching import po_invoices, po_keys


def orphan_invoices(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice rows whose PO is blank (NO_PO) or not listed in their workbook (UNKNOWN_PO)."""
    inv = invoices.select("_book", "_row", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                          clean("PO_NUMBER").alias("PO_NUMBER"),
                          loose_amount("INVOICE_AMOUNT").cast(AMOUNT).alias("AMOUNT"))
    listed = po_keys(pos).withColumn("_listed", F.lit(True))
    return (inv.join(listed, ["_book", "PO_NUMBER"], "left").where(F.col("_listed").isNull())
            .select("_book", "_row", "INVOICE_NUMBER", "PO_NUMBER", "AMOUNT",
                    F.when(F.col("PO_NUMBER").isNull(), F.lit("NO_PO"))
                    .otherwise(F.lit("UNKNOWN_PO")).alias("REASON")))


def orphan_invoice_items(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Item rows whose invoice number is blank or matches no header of their workbook."""
    it = items.select("_book", "_row", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                      clean("LINE").alias("LINE"),
                      loose_amount("LINE_TOTAL").cast(AMOUNT).alias("AMOUNT"))
    headers = (invoices.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"))
               .where(F.col("INVOICE_NUMBER").isNotNull()).distinct()
               .withColumn("_known", F.lit(True)))
    return (split_hot_keys(it, headers, ["_book", "INVOICE_NUMBER"], "left").where(F.col("_known").isNull())
            .select("_book", "_row", "INVOICE_NUMBER", "LINE", "AMOUNT"))


def duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Invoice numbers on more than one header row of a workbook.

    POS counts the distinct POs the number names; EXACT_REPEATS counts rows
    that are copies of another (same ``_row``).
    """
    inv = (invoices.select("_book", "_row", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"),
                           clean("PO_NUMBER").alias("PO_NUMBER"))
           .where(F.col("INVOICE_NUMBER").isNotNull()))
    grouped = inv.groupBy("_book", "INVOICE_NUMBER").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("PO_NUMBER").alias("POS"),
        F.count_distinct("_row").alias("_rows"))
    return (grouped.where(F.col("ROWS") > 1)
            .select("_book", "INVOICE_NUMBER", "ROWS", "POS",
                    (F.col("ROWS") - F.col("_rows")).alias("EXACT_REPEATS")))


def conflicting_po_headers(pos: DataFrame) -> DataFrame:
    """POs listed on several rows with different amounts (a NULL amount counts as a value)."""
    p = (pos.select("_book", "_row", clean("PO_NUMBER").alias("PO_NUMBER"),
                    loose_amount("PO_AMOUNT").alias("_amount"))
         .where(F.col("PO_NUMBER").isNotNull()))
    grouped = p.groupBy("_book", "PO_NUMBER").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.coalesce(F.min_by("_amount", "_row"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("FIRST_AMOUNT"),
        F.min("_amount").cast(AMOUNT).alias("MIN_AMOUNT"),
        F.max("_amount").cast(AMOUNT).alias("MAX_AMOUNT"),
        (F.count_distinct("_amount") + F.max(F.col("_amount").isNull().cast("int"))).alias("_values"))
    return (grouped.where(F.col("_values") >= 2)
            .select("_book", "PO_NUMBER", "ROWS", "FIRST_AMOUNT", "MIN_AMOUNT", "MAX_AMOUNT"))


def mixed_currency_pos(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Listed POs whose invoices carry two or more currency codes.

    The set of codes per PO is bounded by the number of currencies in use, so
    collecting it per group is safe.
    """
    inv = po_invoices(pos, invoices).withColumn("_code", F.upper("CURRENCY"))
    grouped = inv.groupBy("_book", "PO_NUMBER").agg(
        F.array_sort(F.collect_set("_code")).alias("_codes"),
        F.count(F.lit(1)).alias("INVOICES"))
    return (grouped.where(F.size("_codes") >= 2)
            .select("_book", "PO_NUMBER", F.array_join("_codes", ",").alias("CURRENCIES"), "INVOICES"))


def amount_parse(pos: DataFrame, po_lines: DataFrame, invoices: DataFrame,
                 items: DataFrame) -> DataFrame:
    """Every distinct amount text and how the loose and strict rules read it."""
    sources = [(pos, ["PO_AMOUNT"]), (invoices, ["INVOICE_AMOUNT"]),
               (po_lines, ["QTY", "UNIT_PRICE", "LINE_TOTAL"]),
               (items, ["QTY", "UNIT_PRICE", "LINE_TOTAL"])]
    texts = [df.select(F.col(c).alias("TEXT")).distinct() for df, cols in sources for c in cols]
    union = reduce(DataFrame.unionAll, texts).where(F.col("TEXT").isNotNull()).distinct()
    return union.select("TEXT", loose_amount("TEXT").alias("LOOSE"), strict_amount("TEXT").alias("STRICT"))


# A sketch of 2^14 registers errs by well under 1%; it takes some kilobytes a book, however large the book.
SKETCH_SIZE = 14


def approx_distinct_pos(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Approximate distinct PO and invoice numbers per workbook, within 5% for small and large books alike."""
    def estimate(key: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(clean(key), SKETCH_SIZE))

    p = pos.groupBy("_book").agg(estimate("PO_NUMBER").alias("POS"))
    i = invoices.groupBy("_book").agg(estimate("INVOICE_NUMBER").alias("INVOICES"))
    return (p.join(i, "_book", "full")
            .select("_book", F.coalesce("POS", F.lit(0)).cast("bigint").alias("POS"),
                    F.coalesce("INVOICES", F.lit(0)).cast("bigint").alias("INVOICES")))
