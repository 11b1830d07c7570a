"""One-PO variants, lookups and the exact-name sheet rule, on the hand-made workbook."""

from __future__ import annotations

from billwise.operators import matching, report, search, summary
from billwise.sources import sheets
from tests import golden
from tests.compare import rows_of


def test_single_po_results_equal_the_all_po_results_filtered(spark):
    led = golden.ledger(spark)
    for po in ("4500001", " 4500006 ", "AB-9460", "nope"):
        p = po.strip()
        one = summary.po_summary(led.pos, led.invoices, po=po).collect()
        assert rows_of(one) == rows_of(summary.po_summary(led.pos, led.invoices).where(f"PO_NUMBER = '{p}'").collect())
        lines = matching.uninvoiced_lines(led.po_lines, led.items, led.invoices, po=po).collect()
        everything = matching.uninvoiced_lines(led.po_lines, led.items, led.invoices)
        assert rows_of(lines) == rows_of(everything.where(f"PO_NUMBER = '{p}'").collect())


def test_items_for_po_drops_orphans(spark):
    led = golden.ledger(spark)
    all_items = matching.items_for_po(led.items, led.invoices).collect()
    assert "I-99" not in {r.INVOICE_NUMBER for r in all_items}
    assert sorted(r._row for r in matching.items_for_po(led.items, led.invoices, "4500001").collect()) == [1, 2, 3, 4]


def test_filter_po_and_items_for_invoices(spark):
    led = golden.ledger(spark)
    assert sorted(r._row for r in search.filter_po(led.invoices, "4500001").collect()) == [1, 2, 8]
    assert search.filter_po(led.pos, "").count() == 0
    picked = led.invoices.where("INVOICE_NUMBER IN ('I-1', 'I-7')")
    assert sorted(r._row for r in search.items_for_invoices(led.items, picked).collect()) == [1, 2, 9]


def test_normalize_only_key_columns(spark):
    led = golden.ledger(spark)
    out = report.normalize_cells(led.invoices, ["PO_NUMBER", "INVOICE_NUMBER"]).where("_row = 2").first()
    assert out.PO_NUMBER == "4500001" and out.INVOICE_AMOUNT == "$250.00"


def test_exact_sheet_rule_skips_loose_names(spark):
    rows = [(1, "b", name, i, 0, ["PO_NUMBER"]) for i, name in enumerate(["Deposits", "Open POs", "Invoices"])]
    df = spark.createDataFrame(rows, "upload_id bigint, _book string, sheet string, sheet_index int, _row bigint, "
                                     "cells array<string>")
    loose = {r.ROLE: r.SHEET for r in sheets.resolve_sheets(df).collect()}
    exact = {r.ROLE: r.SHEET for r in sheets.resolve_sheets(df, fuzzy=False).collect()}
    assert loose["POs"] == "Deposits" and loose["Invoices"] == "Invoices"
    assert exact["POs"] == "Deposits" and exact["Invoices"] == "Invoices"
    rows2 = [(2, "c", name, i, 0, ["X"]) for i, name in enumerate(["Summary", "All Invoices", "Open POs"])]
    df2 = spark.createDataFrame(rows2, df.schema)
    loose2 = {r.ROLE: r.SHEET for r in sheets.resolve_sheets(df2).collect()}
    exact2 = {r.ROLE: r.SHEET for r in sheets.resolve_sheets(df2, fuzzy=False).collect()}
    assert (loose2["POs"], loose2["Invoices"]) == ("Open POs", "All Invoices")
    assert (exact2["POs"], exact2["Invoices"]) == ("Summary", "All Invoices")
