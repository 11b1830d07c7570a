"""Where orders, invoices and items disagree, and when a PO's billing status moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, loose_amount, po_status
from billwise.operators.joins import split_hot_keys
from billwise.operators.matching import items_for_po, keyed_po_lines, zero
from billwise.operators.summary import po_amount


def billed_price_differences(po_lines: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Items billed at another unit price than their PO line was ordered at, with the effect on the bill.

    A line ordered more than once counts with its first row; unreadable prices are not compared.
    """
    # A struct compares NULL lines as equal, which keeps this an ordinary equi-join.
    key = ["_book", "PO_NUMBER", "_line"]
    ordered = (keyed_po_lines(po_lines).withColumn("_line", F.struct("LINE")).groupBy(*key)
               .agg(F.min_by(loose_amount("UNIT_PRICE"), "_row").cast(AMOUNT).alias("ORDERED_PRICE"))
               .where(F.col("ORDERED_PRICE").isNotNull()))
    billed = (items_for_po(items, invoices).withColumn("BILLED_PRICE", loose_amount("UNIT_PRICE").cast(AMOUNT))
              .withColumn("_line", F.struct("LINE")))
    difference = F.col("BILLED_PRICE") - F.col("ORDERED_PRICE")
    return (split_hot_keys(billed, ordered, key).where(difference != 0)
            .select("_book", "_row", "PO_NUMBER", "INVOICE_NUMBER", "LINE", "ORDERED_PRICE", "BILLED_PRICE",
                    F.try_multiply(difference, loose_amount("QTY")).try_cast(AMOUNT).alias("EFFECT")))


def invoice_total_check(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Invoices whose stated amount differs by more than a cent from what their items bill.

    A number used by several header rows bills its items once per header row.
    """
    key = ["_book", "INVOICE_NUMBER"]

    def totals(rows: DataFrame, amount: str, name: str) -> DataFrame:
        return (rows.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"), loose_amount(amount).alias("_a"))
                .where(F.col("INVOICE_NUMBER").isNotNull()).groupBy(*key)
                .agg(F.count(F.lit(1)).alias(f"{name}_ROWS"), F.coalesce(F.sum("_a"), zero()).cast(AMOUNT).alias(name)))

    stated = totals(invoices, "INVOICE_AMOUNT", "INVOICED").withColumnRenamed("INVOICED_ROWS", "INVOICE_ROWS")
    billed = (F.coalesce("BILLED", zero()) * F.col("INVOICE_ROWS")).cast(AMOUNT)
    return (stated.join(totals(items, "LINE_TOTAL", "BILLED"), key, "left")
            .select(*key, "INVOICE_ROWS", "INVOICED", billed.alias("BILLED"))
            .withColumn("DIFFERENCE", (F.col("INVOICED") - F.col("BILLED")).cast(AMOUNT))
            .where(F.abs("DIFFERENCE") > F.lit("0.01").cast(AMOUNT)))


def po_status_history(pos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each change of a PO's status as its invoices landed, with the invoiced total from then on.

    Running totals are taken over days and then within each day, so the
    invoices of one very large PO are spread over many tasks.
    """
    key = ["_book", "PO_NUMBER"]
    landed = (invoices.select("_book", clean("PO_NUMBER").alias("PO_NUMBER"), F.col("_loaded_at").alias("CHANGED_AT"),
                              F.coalesce(loose_amount("INVOICE_AMOUNT"), zero()).alias("_a"))
              .where(F.col("CHANGED_AT").isNotNull())
              .groupBy(*key, "CHANGED_AT").agg(F.sum("_a").cast(AMOUNT).alias("_added"))
              .withColumn("_day", F.to_date("CHANGED_AT")))
    days = landed.groupBy(*key, "_day").agg(F.sum("_added").alias("_day_total"))
    earlier_days = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*key, "_day", F.coalesce(F.sum("_day_total").over(earlier_days), zero()).alias("_before"))
    same_day = Window.partitionBy(*key, "_day").orderBy("CHANGED_AT").rowsBetween(Window.unboundedPreceding, 0)
    running = (landed.withColumn("_within", F.sum("_added").over(same_day)).join(before, [*key, "_day"])
               .withColumn("INVOICED", (F.col("_before") + F.col("_within")).cast(AMOUNT))
               .join(po_amount(pos), key))
    return (running.select(*key, "CHANGED_AT",
                           po_status("PO_AMOUNT", (F.col("INVOICED") - F.col("_added")).cast(AMOUNT)).alias("FROM_STATUS"),
                           po_status("PO_AMOUNT", F.col("INVOICED")).alias("TO_STATUS"), "INVOICED")
            .where("FROM_STATUS != TO_STATUS"))
