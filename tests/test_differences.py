"""Differences between orders, invoices and items, on rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from billwise.operators import differences, scanned, search
from billwise.operators.summary import po_summary
from billwise.plans import queries
from billwise.tables import Ledger

POS = "_book string, _row bigint, PO_NUMBER string, PO_AMOUNT string"
LINES = "_book string, _row bigint, PO_NUMBER string, LINE string, MATERIAL string, DESCRIPTION string, " \
        "QTY string, UNIT_PRICE string, LINE_TOTAL string"
INVOICES = "_book string, _row bigint, INVOICE_NUMBER string, PO_NUMBER string, INVOICE_AMOUNT string, _loaded_at timestamp"
ITEMS = "_book string, _row bigint, INVOICE_NUMBER string, LINE string, MATERIAL string, DESCRIPTION string, " \
        "QTY string, UNIT string, UNIT_PRICE string, LINE_TOTAL string"


def _invoices(spark, rows):
    return spark.createDataFrame([("b", i, *row) for i, row in enumerate(rows)], INVOICES)


def test_billed_price_differences(spark):
    lines = spark.createDataFrame(
        [("b", 2, "P", "10", None, None, "1", "9", None), ("b", 1, " P", "10", None, None, "1", "5.00", None),
         ("b", 3, "P", None, None, None, "1", "7", None), ("b", 4, "P", "30", None, None, "1", "tbd", None)], LINES)
    invoices = _invoices(spark, [("I", "P", "1", None), ("I", "P", "1", None), ("J", None, "1", None)])
    items = spark.createDataFrame(
        [("b", 1, "I", "10", None, None, "3", None, "6", None), ("b", 2, "I", "10", None, None, "3", None, "5", None),
         ("b", 3, "I", None, None, None, None, None, "8", None), ("b", 4, "I", "30", None, None, "1", None, "8", None),
         ("b", 5, "J", "10", None, None, "1", None, "8", None)], ITEMS)
    got = differences.billed_price_differences(lines, invoices, items).collect()
    first, null_line = (1, Decimal(5), Decimal(6), Decimal(3)), (3, Decimal(7), Decimal(8), None)
    assert sorted([(r._row, r.ORDERED_PRICE, r.BILLED_PRICE, r.EFFECT) for r in got], key=lambda r: r[0]) == [
        first, first, null_line, null_line]


def test_invoice_total_check(spark):
    invoices = _invoices(spark, [("I", "P", "10", None), ("I", "Q", "10", None), ("J", "P", "5", None),
                                 ("K", "P", "4.01", None), (None, "P", "9", None)])
    items = spark.createDataFrame([("b", 1, "I ", "1", None, None, None, None, None, "7"),
                                   ("b", 2, "K", "1", None, None, None, None, None, "4"),
                                   ("b", 3, "unknown", "1", None, None, None, None, None, "4")], ITEMS)
    got = {r.INVOICE_NUMBER: tuple(r)[2:] for r in differences.invoice_total_check(invoices, items).collect()}
    assert got == {"I": (2, 20, 14, 6), "J": (1, 5, 0, 5)}


def test_po_status_history(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    pos = spark.createDataFrame([("b", 1, "P", "100"), ("b", 2, "quiet", "5")], POS)
    invoices = _invoices(spark, [("I", "P", "40", at(1)), ("I", "P", "20", at(1, 5)), ("I", "P", "90", at(2)),
                                 ("I", "P", "-50", at(2)), ("I", "P", "1", at(3)), ("I", "other", "1", at(3))])
    got = sorted((r.FROM_STATUS, r.TO_STATUS, r.INVOICED) for r in differences.po_status_history(pos, invoices).collect())
    assert got == [("CLOSED", "OVER-INVOICED", 101), ("OPEN", "PARTIAL", 40), ("PARTIAL", "CLOSED", 100)]


def test_status_history_chains_up_to_the_summary(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    led = Ledger.load(spark, folder)
    history = {}
    for r in sorted(queries.po_status_history(spark, folder).collect(), key=lambda r: r.CHANGED_AT):
        assert history.get((r._book, r.PO_NUMBER), r.FROM_STATUS) == r.FROM_STATUS
        history[r._book, r.PO_NUMBER] = r.TO_STATUS
    now = {(r._book, r.PO_NUMBER): r.PO_STATUS for r in po_summary(led.pos, led.invoices).collect()}
    assert history and all(now[po] == status for po, status in history.items())


def test_detail_pages(spark):
    rows = spark.createDataFrame([("b", "P", i) for i in range(5)], "_book string, PO_NUMBER string, _row bigint")
    got = search.detail_pages(rows, rows.limit(0), size=2).orderBy("POSITION").collect()
    assert [(r.LIST, r._row, r.POSITION, r.PAGE, r.TOTAL, r.PAGES) for r in got] == [
        ("ITEMS", i, i + 1, i // 2 + 1, 5, 3) for i in range(5)]


def test_lists_and_changes_of_scanned_versions(spark):
    def version(upload, pos, invoices, items):
        sheets = [("POs", [["PO_NUMBER", "PO_AMOUNT"], *pos]),
                  ("Invoices", [["INVOICE_NUMBER", "PO_NUMBER", "INVOICE_AMOUNT"], *invoices]),
                  ("InvoiceItems", [["INVOICE_NUMBER", "LINE_NO", "QTY"], *items])]
        return [(upload, "b", name, index, row, cells) for index, (name, rows) in enumerate(sheets)
                for row, cells in enumerate(rows)]

    schema = "upload_id bigint, _book string, sheet string, sheet_index int, _row bigint, cells array<string>"
    old = version(1, [["P", "1,000"], ["gone", "5"], ["same", "7"]], [["I", "P", "10"]], [])
    new = version(2, [["same", "7.00"], ["P", "1000.0"], ["P", "1"], ["new", "x"]],
                  [["I", "P", "10"], ["I", "P", "5"], ["J", "unlisted", "1"]], [["I", "10", "2"], ["J", "10", "2"]])
    rows = spark.createDataFrame(old + new, schema)
    latest = rows.where("upload_id = 2")
    assert sorted(r._row for r in scanned.po_invoices(latest).collect()) == [1, 2]
    assert [(r._row, r.PO_NUMBER, r.LINE) for r in scanned.po_items(latest).collect()] == [(1, "P", "10")] * 2
    versions = spark.createDataFrame([("b", 2, "2024-02"), ("b", 1, "2024-01"), ("b", 1, "2024-01")],
                                     "_book string, upload_id bigint, saved_at string")
    got = {r.PO_NUMBER: tuple(r)[3:] for r in scanned.version_changes(rows, versions).collect()}
    assert got == {"P": ("CHANGED", 1000, 1000, 10, 15), "gone": ("REMOVED", 5, None, 0, None),
                   "new": ("ADDED", None, 0, None, 0)}
