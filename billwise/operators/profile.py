"""Display widths of columns, from the 90th percentile of text lengths.

Lengths are small integers, so Spark's exact ``percentile`` keeps only a
length -> count map per group and aggregates partially on every executor; no
group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions import clean
from billwise.operators.matching import po_invoices

BOOKKEEPING = ("_book", "_row", "_loaded_at")
MIN_WIDTH, MAX_WIDTH = 10, 48


def width_from_p90(p90: Column) -> Column:
    """floor(P90) + 2 clamped to 10..48."""
    return F.least(F.greatest(F.floor(p90) + 2, F.lit(MIN_WIDTH)), F.lit(MAX_WIDTH)).cast("int")


def _lengths(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    lengths = df.select(*ids, *[F.coalesce(F.char_length(clean(c)), F.lit(0)).alias(c) for c in columns])
    return lengths.unpivot(ids, columns, "COLUMN", "_len") if ids else \
        lengths.unpivot([], columns, "COLUMN", "_len")


def business_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in BOOKKEEPING]


def column_widths(df: DataFrame) -> DataFrame:
    """Per business column: exact P90 of clean text lengths (linear interpolation) and WIDTH."""
    lengths = _lengths(df, [], business_columns(df))
    p90 = lengths.groupBy("COLUMN").agg(F.percentile("_len", 0.9).cast("double").alias("P90"))
    return p90.select("COLUMN", "P90", width_from_p90(F.col("P90")).alias("WIDTH"))


def approx_column_widths(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like :func:`column_widths` with ``percentile_approx`` (a length that occurs in the column)."""
    lengths = _lengths(df, [], business_columns(df))
    p90 = lengths.groupBy("COLUMN").agg(
        F.percentile_approx("_len", 0.9, accuracy).cast("double").alias("P90"))
    return p90.select("COLUMN", "P90", width_from_p90(F.col("P90")).alias("WIDTH"))


PACK_INVOICE_COLUMNS = ["INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS",
                        "PO_NUMBER"]


def column_widths_by_po(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pack widths per PO: P90 of each invoice column's lengths over the PO's invoice rows."""
    inv = po_invoices(pos, invoices).withColumn("_po", F.col("PO_NUMBER"))
    lengths = _lengths(inv, ["_book", "_po"], PACK_INVOICE_COLUMNS)
    p90 = (lengths.groupBy("_book", "_po", "COLUMN")
           .agg(F.percentile("_len", 0.9).cast("double").alias("P90")))
    return p90.select("_book", F.col("_po").alias("PO_NUMBER"), "COLUMN", "P90",
                      width_from_p90(F.col("P90")).alias("WIDTH"))
