"""PO lines billed beyond their order, and what took them over.

The remaining balance of such a line is 0, so lists of outstanding lines hide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, loose_amount
from billwise.operators.matching import keyed_po_lines, zero

_LINE = ["_book", "PO_NUMBER", "LINE"]
_ORDER = [*_LINE, "ORDERED_QTY", "ORDERED_AMT"]


def billing_moments(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """What was billed on each PO line by each instant, with the invoices that began to count then.

    An item counts once both it and its invoice's header row have landed.
    """
    headers = (invoices.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"), clean("PO_NUMBER").alias("PO_NUMBER"),
                               F.col("_loaded_at").alias("_header_at")).dropna(subset=["INVOICE_NUMBER", "PO_NUMBER"])
               .groupBy("_book", "INVOICE_NUMBER", "PO_NUMBER", "_header_at").agg(F.count(F.lit(1)).alias("_headers")))
    billed = (items.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"), clean("LINE").alias("LINE"),
                           F.col("_loaded_at").alias("_item_at"), F.coalesce(loose_amount("QTY"), zero()).alias("_qty"),
                           F.coalesce(loose_amount("LINE_TOTAL"), zero()).alias("_amt")).where("INVOICE_NUMBER IS NOT NULL")
              .groupBy("_book", "INVOICE_NUMBER", "LINE", "_item_at").agg(F.sum("_qty").alias("_qty"), F.sum("_amt").alias("_amt")))
    moments = (billed.join(headers, ["_book", "INVOICE_NUMBER"]).groupBy(*_LINE, F.greatest("_header_at", "_item_at").alias("at"))
               .agg(F.sum(F.col("_qty") * F.col("_headers")).cast(AMOUNT).alias("_qty"),
                    F.sum(F.col("_amt") * F.col("_headers")).cast(AMOUNT).alias("_amt"),
                    F.sort_array(F.collect_set("INVOICE_NUMBER")).alias("invoices")))
    in_time = Window.partitionBy(*_LINE).orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.select(*_LINE, "at", "invoices", F.row_number().over(in_time).alias("number"),
                          F.sum("_qty").over(so_far).cast(AMOUNT).alias("qty_by_then"),
                          F.sum("_amt").over(so_far).cast(AMOUNT).alias("amt_by_then"),
                          F.lead(F.struct("at", "invoices")).over(in_time).alias("next"))


def _over(qty, amt):
    """Whether billing this much is beyond the order; an unknown order is never exceeded."""
    return F.coalesce(qty > F.col("ORDERED_QTY"), F.lit(False)) | F.coalesce(amt > F.col("ORDERED_AMT"), F.lit(False))


def _joined(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Equi-join in which NULL equals NULL, with the left side's keys."""
    other = right.withColumnsRenamed({c: f"_{c}_" for c in on})
    condition = [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in on]
    return left.join(other, condition, how).drop(*[f"_{c}_" for c in on])


def overbilled_lines(po_lines: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every ordered line that is billed beyond its order, by how much and since when.

    OVER_SINCE is the instant from which the line has been over without a break, and INVOICES are those whose items
    began to count then.  Both are NULL for a line that was over before anything was billed (a negative order).
    """
    moments = billing_moments(items, invoices)
    last = moments.where("next IS NULL").select(*_LINE, F.col("qty_by_then").alias("_qty"), F.col("amt_by_then").alias("_amt"))
    lines = keyed_po_lines(po_lines).select("_book", "_row", "PO_NUMBER", "LINE", loose_amount("QTY").alias("ORDERED_QTY"),
                                            loose_amount("LINE_TOTAL").alias("ORDERED_AMT"))
    over = (_joined(lines, last, _LINE, "left").withColumns(
        {"BILLED_QTY": F.coalesce("_qty", zero()), "BILLED_AMT": F.coalesce("_amt", zero())})
        .where(_over(F.col("BILLED_QTY"), F.col("BILLED_AMT"))))

    within = ~_over(F.col("qty_by_then"), F.col("amt_by_then"))
    turns = (_joined(over.select(*_ORDER).distinct(), moments, _LINE, "inner").groupBy(*_ORDER)
             .agg(F.max_by("next", F.when(within, F.col("number"))).alias("_after"),
                  F.min_by(F.struct("at", "invoices"), "number").alias("_first")))
    turn = F.coalesce("_after", F.when(~_over(zero(), zero()), F.col("_first")))

    def excess(billed: str, ordered: str):
        return F.when(F.col(ordered).isNotNull(), F.greatest(F.col(billed) - F.col(ordered), zero())).cast(AMOUNT)

    return _joined(over, turns, _ORDER, "left").withColumn("_turn", turn).select(
        "_book", "_row", "PO_NUMBER", "LINE", "ORDERED_QTY", "BILLED_QTY", excess("BILLED_QTY", "ORDERED_QTY").alias("OVER_QTY"),
        "ORDERED_AMT", "BILLED_AMT", excess("BILLED_AMT", "ORDERED_AMT").alias("OVER_AMT"),
        F.col("_turn.at").alias("OVER_SINCE"), F.col("_turn.invoices").alias("INVOICES"))
