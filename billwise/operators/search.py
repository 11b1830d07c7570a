"""Finding POs, invoices and items; first-seen ordering and paging.

Workbook order matters to users (the first PO listed is the default pick), so
it is carried explicitly by ``_row``.  Numbering within a workbook or a PO
uses :func:`billwise.operators.ordering.ordinal_within`, which stays parallel
even when one workbook or PO holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import AMOUNT, clean, strict_amount
from billwise.operators.matching import INVOICE_CELLS, ITEM_CELLS, PO_LINE_CELLS, clean_items, keyed_items
from billwise.operators.ordering import ordinal_within
from billwise.operators.summary import keyed_pos

INVOICE_OUTPUT = ["_book", "_row", "INVOICE_NUMBER", "PO_NUMBER", "INVOICE_DATE",
                  "INVOICE_AMOUNT", "CURRENCY", "STATUS"]


def strip_param(value: str | None) -> str:
    """Parameters typed by a user are stripped like cells are."""
    return (value or "").strip()


def distinct_pos(pos: DataFrame) -> DataFrame:
    """Distinct PO numbers of each workbook with FIRST_ROW and first-seen ORDINAL."""
    firsts = keyed_pos(pos).groupBy("_book", "PO_NUMBER").agg(F.min("_row").alias("FIRST_ROW"))
    return ordinal_within(firsts, ["_book"], ["FIRST_ROW"], name="ORDINAL")


def search_pos(pos: DataFrame, text: str) -> DataFrame:
    """POs whose number contains ``text`` literally, ignoring case; empty text keeps all."""
    q = strip_param(text)
    firsts = keyed_pos(pos).groupBy("_book", "PO_NUMBER").agg(F.min("_row").alias("FIRST_ROW"))
    if q:
        firsts = firsts.where(F.lower("PO_NUMBER").contains(q.lower()))
    return firsts


def first_matches(pos: DataFrame, text: str, limit: int = 500) -> DataFrame:
    """The first ``limit`` search results in workbook then first-seen order, ranked.

    The limit is the feature (a pick list); ``orderBy().limit()`` keeps at
    most ``limit`` rows per partition before the final merge.
    """
    top = search_pos(pos, text).orderBy("_book", "FIRST_ROW").limit(limit)
    w = Window.partitionBy(F.lit(1)).orderBy("_book", "FIRST_ROW")
    ranked = top.withColumn("RANK", F.row_number().over(w).cast("bigint"))
    return ranked.select("_book", "PO_NUMBER", "FIRST_ROW", "RANK",
                         (F.col("RANK") == 1).alias("IS_DEFAULT"))


def _pages(total: Column, size: int) -> Column:
    return F.when(total > 0, F.floor((total - 1) / F.lit(size)) + 1).otherwise(F.lit(1)).cast("bigint")


def po_search_page(pos: DataFrame, text: str, page: int = 1, size: int = 100,
                   limit: int = 500) -> DataFrame:
    """One page of the first matches, with TOTAL matches and PAGES."""
    matches = first_matches(pos, text, limit)
    w = Window.partitionBy(F.lit(1))
    counted = matches.withColumn("TOTAL", F.count(F.lit(1)).over(w).cast("bigint"))
    lo, hi = (page - 1) * size + 1, page * size
    return (counted.where(F.col("RANK").between(lo, hi))
            .select("RANK", "_book", "PO_NUMBER", "TOTAL", _pages(F.col("TOTAL"), size).alias("PAGES")))


def _equals_param(raw: str, value: str) -> Column:
    # The plain containment test is implied by the exact match on the clean
    # cell, and unlike it can be handed to the Parquet reader.
    return F.col(raw).contains(value) & (clean(raw) == F.lit(value))


def filter_po(df: DataFrame, po: str) -> DataFrame:
    """Rows of any sheet table (POs, invoices, PO lines) whose clean PO_NUMBER equals ``po``.

    All columns are kept as they are; an empty ``po`` matches nothing.
    """
    p = strip_param(po)
    return df.where(_equals_param("PO_NUMBER", p)) if p else df.limit(0)


def items_for_invoices(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Items of every invoice number listed in ``invoices`` (same workbook), each item once."""
    wanted = (invoices.select("_book", clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"))
              .where(F.col("INVOICE_NUMBER").isNotNull()).distinct())
    return (keyed_items(items).join(wanted, ["_book", "INVOICE_NUMBER"], "left_semi")
            .select("_book", "_row", "INVOICE_NUMBER", *[clean(c).alias(c) for c in ITEM_CELLS[1:]]))


def rows_for_po(po_lines: DataFrame, po: str) -> DataFrame:
    """Ordered lines of one PO number, in every workbook, matched exactly after cleaning."""
    p = strip_param(po)
    if not p:
        return po_lines.select("_book", "_row", *[clean(c).alias(c) for c in PO_LINE_CELLS]).limit(0)
    return (po_lines.where(_equals_param("PO_NUMBER", p))
            .select("_book", "_row", *[clean(c).alias(c) for c in PO_LINE_CELLS]))


def items_for_invoice(items: DataFrame, invoice: str) -> DataFrame:
    """Items of one invoice number in any workbook, matched exactly after cleaning."""
    v = strip_param(invoice)
    if not v:
        return clean_items(items).limit(0)
    return clean_items(items.where(_equals_param("INVOICE_NUMBER", v)))


def _clean_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.select("_book", "_row", *[clean(c).alias(c) for c in INVOICE_CELLS])


def full_match(c: Column, pattern: str) -> Column:
    """Whole-value, case-insensitive (Unicode-aware) match of a Java regular expression."""
    return c.rlike("(?iu)\\A(?:" + pattern + ")\\z")


def invoices_matching_po(invoices: DataFrame, pattern: str) -> DataFrame:
    """Invoice rows whose whole PO number matches ``pattern``; may span several POs."""
    r = strip_param(pattern)
    inv = _clean_invoices(invoices)
    if not r:
        return inv.select(*INVOICE_OUTPUT).limit(0)
    return inv.where(full_match(F.col("PO_NUMBER"), r)).select(*INVOICE_OUTPUT)


def filter_invoices_any_column(invoices: DataFrame, po: str, pattern: str) -> DataFrame:
    """One PO's invoices where any business cell contains a match of ``pattern``.

    Case is ignored through the regex flag rather than by lower-casing the
    pattern, so classes such as ``\\D`` keep their meaning.  Filtering never
    changes the PO's totals, which are computed from all rows.
    """
    p, r = strip_param(po), strip_param(pattern)
    inv = _clean_invoices(invoices.where(_equals_param("PO_NUMBER", p))) if p else \
        _clean_invoices(invoices).limit(0)
    return any_column_matches(inv, r).select(*INVOICE_OUTPUT)


def any_column_matches(invoices: DataFrame, pattern: str) -> DataFrame:
    """Clean invoice rows with a match of ``pattern`` in any business cell; an empty pattern keeps all."""
    if not pattern:
        return invoices
    cells = F.array(*[F.col(c) for c in INVOICE_CELLS])
    return invoices.where(F.exists(cells, lambda x: F.coalesce(x.rlike("(?iu)" + pattern), F.lit(False))))


def invoices_first_seen(invoices: DataFrame) -> DataFrame:
    """Per PO, its distinct invoice numbers in first-seen order; ORDINAL 1 is the default."""
    pairs = (invoices.select("_book", "_row", clean("PO_NUMBER").alias("PO_NUMBER"),
                             clean("INVOICE_NUMBER").alias("INVOICE_NUMBER"))
             .where(F.col("PO_NUMBER").isNotNull() & F.col("INVOICE_NUMBER").isNotNull())
             .groupBy("_book", "PO_NUMBER", "INVOICE_NUMBER")
             .agg(F.min("_row").alias("FIRST_ROW")))
    ranked = ordinal_within(pairs, ["_book", "PO_NUMBER"], ["FIRST_ROW"], name="ORDINAL")
    return ranked.withColumn("IS_DEFAULT", F.col("ORDINAL") == 1)


def _in_pages(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """Add POSITION, PAGE, TOTAL and PAGES to each group's rows in ``_row`` order."""
    numbered = ordinal_within(rows, group, ["_row"], name="POSITION", total="TOTAL")
    return numbered.select(
        *rows.columns, "POSITION",
        (F.floor((F.col("POSITION") - 1) / F.lit(size)) + 1).cast("bigint").alias("PAGE"),
        "TOTAL", _pages(F.col("TOTAL"), size).alias("PAGES"))


def paginate(invoices: DataFrame, size: int = 100) -> DataFrame:
    """Number each PO's invoice rows into pages of ``size`` with TOTAL and PAGES."""
    rows = (invoices.select("_book", "_row", clean("PO_NUMBER").alias("PO_NUMBER"))
            .where(F.col("PO_NUMBER").isNotNull()))
    return _in_pages(rows, ["_book", "PO_NUMBER"], size)


def detail_pages(items: DataFrame, outstanding: DataFrame, size: int = 200) -> DataFrame:
    """Number each PO's billed items and its outstanding lines into pages of ``size``."""
    lists = [rows.select(F.lit(name).alias("LIST"), "_book", "PO_NUMBER", "_row")
             for name, rows in (("ITEMS", items), ("UNINVOICED", outstanding))]
    return _in_pages(lists[0].unionByName(lists[1]), ["LIST", "_book", "PO_NUMBER"], size)


def invoice_page_for_po(invoices: DataFrame, po: str, pattern: str, page: int = 1,
                        size: int = 100) -> DataFrame:
    """One page of a PO's filtered invoices, in sheet order, with paging totals."""
    rows = filter_invoices_any_column(invoices, po, pattern).withColumn("_one", F.lit(1))
    numbered = ordinal_within(rows, ["_one"], ["_row", "_book"], name="POSITION", total="TOTAL")
    lo, hi = (page - 1) * size + 1, page * size
    return (numbered.where(F.col("POSITION").between(lo, hi))
            .select("POSITION", "INVOICE_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY",
                    "STATUS", "PO_NUMBER", "TOTAL", _pages(F.col("TOTAL"), size).alias("PAGES")))


def matched_invoice_numbers(invoices: DataFrame, pattern: str) -> DataFrame:
    """Distinct (_book, INVOICE_NUMBER) of invoices whose PO fully matches ``pattern``."""
    return (invoices_matching_po(invoices, pattern)
            .select("_book", "INVOICE_NUMBER").where(F.col("INVOICE_NUMBER").isNotNull()).distinct())


def lite_invoice_items_for_pattern(invoices: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """Items of every invoice whose PO fully matches ``pattern``; each item once."""
    return items_of_invoices(items, matched_invoice_numbers(invoices, pattern))


def items_of_invoices(items: DataFrame, numbers: DataFrame) -> DataFrame:
    """Items of the invoices listed in ``numbers`` (_book, INVOICE_NUMBER); each item once."""
    return (keyed_items(items).join(numbers, ["_book", "INVOICE_NUMBER"], "left_semi")
            .select("_book", "_row", "INVOICE_NUMBER", *[clean(c).alias(c) for c in ITEM_CELLS[1:]]))


def lite_pattern_totals(pos: DataFrame, invoices: DataFrame, pattern: str) -> DataFrame:
    """Strictly read invoiced total over pattern-matched invoices, against the typed PO's amount."""
    p = strip_param(pattern)
    matched = invoices_matching_po(invoices, p)
    invoiced = (matched.groupBy("_book")
                .agg(F.coalesce(F.sum(strict_amount("INVOICE_AMOUNT")), F.lit(0).cast(AMOUNT))
                     .cast(AMOUNT).alias("INVOICED")))
    typed = (keyed_pos(pos).where(F.col("PO_NUMBER") == F.lit(p))
             .groupBy("_book").agg(F.min_by(strict_amount("PO_AMOUNT"), "_row").cast(AMOUNT).alias("PO_AMOUNT")))
    return (invoiced.join(typed, "_book", "left")
            .select("_book", "INVOICED", "PO_AMOUNT",
                    (F.col("PO_AMOUNT") - F.col("INVOICED")).cast(AMOUNT).alias("VARIANCE")))
