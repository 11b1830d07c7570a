"""Lists for scanned workbooks: the invoices and items of their POs, and what a new version changed.

All take sheet rows (``upload_id, _book, sheet, sheet_index, _row, cells``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.operators.joins import split_hot_keys
from billwise.operators.legacy import po_figures
from billwise.sources import sheets


def po_invoices(rows: DataFrame, roles: DataFrame | None = None, **more: Column) -> DataFrame:
    """Invoice rows of the POs that the same workbook version lists; ``more`` as for ``landed_invoices``."""
    roles = roles if roles is not None else sheets.sheet_roles(rows)
    listed = sheets.landed_pos(rows, roles).select("upload_id", "PO_NUMBER").distinct()
    return (sheets.landed_invoices(rows, roles, **more).join(listed, ["upload_id", "PO_NUMBER"], "left_semi")
            .select("upload_id", "_book", "_row", "INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY",
                    "STATUS", "PO_NUMBER", *more))


def po_items(rows: DataFrame, roles: DataFrame | None = None, **more: Column) -> DataFrame:
    """Billed items of those POs; an invoice number on several invoice rows repeats its items."""
    roles = roles if roles is not None else sheets.sheet_roles(rows)
    key = ["upload_id", "INVOICE_NUMBER"]
    links = po_invoices(rows, roles).groupBy(*key, "PO_NUMBER").agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    items = sheets.landed_invoice_items(rows, roles, **more).where(F.col("INVOICE_NUMBER").isNotNull())
    return (split_hot_keys(items, links, key)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
            .select("upload_id", "_book", "_row", "PO_NUMBER", *sheets.ITEM_COLUMNS, *more))


def version_changes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """POs that each version of a workbook added, removed or gave other figures than the version before.

    ``versions`` (``_book, upload_id, saved_at``) lists the versions to compare, in the order they were saved.
    """
    in_order = Window.partitionBy("_book").orderBy("saved_at", "upload_id")
    pairs = (versions.select("_book", "upload_id", "saved_at").distinct()
             .select("upload_id", F.lag("upload_id").over(in_order).alias("_older")).where("_older IS NOT NULL"))
    figures = po_figures(rows, sheets.sheet_roles(rows))

    def side(version: str, prefix: str) -> DataFrame:
        chosen = pairs.select("upload_id", F.col(version).alias("_version"))
        return figures.withColumnRenamed("upload_id", "_version").join(chosen, "_version").select(
            "_book", "upload_id", "PO_NUMBER", F.lit(True).alias(f"_{prefix}"),
            F.col("PO_AMOUNT").alias(f"{prefix}_AMOUNT"), F.col("INVOICED").alias(f"{prefix}_INVOICED"))

    change = (F.when(F.col("_OLD").isNull(), "ADDED").when(F.col("_NEW").isNull(), "REMOVED")
              .when(~F.col("OLD_AMOUNT").eqNullSafe(F.col("NEW_AMOUNT"))
                    | ~F.col("OLD_INVOICED").eqNullSafe(F.col("NEW_INVOICED")), "CHANGED"))
    return (side("_older", "OLD").join(side("upload_id", "NEW"), ["_book", "upload_id", "PO_NUMBER"], "full")
            .select("_book", "upload_id", "PO_NUMBER", change.alias("CHANGE"), "OLD_AMOUNT", "NEW_AMOUNT",
                    "OLD_INVOICED", "NEW_INVOICED").where("CHANGE IS NOT NULL"))
