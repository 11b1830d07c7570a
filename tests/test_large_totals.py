"""Invoiced totals beyond the range of their type are unknown, not zero."""

from __future__ import annotations

from billwise.operators.summary import lite_po_summary, po_summary


def test_a_total_too_large_is_null_and_costs_only_its_po(spark):
    # Made-up rows: the two amounts of P1 fit, their sum does not.
    pos = spark.createDataFrame([("b", 1, "P1", "5"), ("b", 2, "P2", "5"), ("b", 3, "P3", "5")],
                                "_book string, _row long, PO_NUMBER string, PO_AMOUNT string")
    huge = "9" * 32
    invoices = spark.createDataFrame([("b", "P1", huge), ("b", "P1", huge), ("b", "P2", "5")],
                                     "_book string, PO_NUMBER string, INVOICE_AMOUNT string")
    full = {r["PO_NUMBER"]: tuple(r)[3:] for r in po_summary(pos, invoices).collect()}
    assert full == {"P1": (None, None, None), "P2": (5, 0, "CLOSED"), "P3": (0, 5, "OPEN")}
    lite = {r["PO_NUMBER"]: tuple(r)[3:] for r in lite_po_summary(pos, invoices).collect()}
    assert lite == {"P1": (None, None), "P2": (5, 0), "P3": (0, 5)}
