"""Operators on the hand-made workbook, whose answers were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billwise.functions import kpi_text, loose_amount, strict_amount
from billwise.operators import matching, search, summary
from tests import golden


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000001"))


@pytest.fixture(scope="module")
def led(spark):
    return golden.ledger(spark)


def test_po_summary(led):
    got = {r.PO_NUMBER: (r.PO_AMOUNT, r.INVOICED, r.VARIANCE, r.PO_STATUS)
           for r in summary.po_summary(led.pos, led.invoices).collect()}
    assert got == {
        "4500001": (d(1000), d(650), d(350), "PARTIAL"),
        "4500002": (d(500), d(500), d(0), "CLOSED"),
        "4500003": (d(200), d(260), d(-60), "OVER-INVOICED"),
        "4500004": (d(300), d(0), d(300), "OPEN"),
        "AB-9460": (d(0), d(0), d(0), "CLOSED"),
        "4500006": (d("100.01"), d(100), d("0.01"), "CLOSED"),
        "4500007": (d(80), d(-20), d(100), "OPEN"),
    }


def test_uninvoiced_lines(led):
    out = matching.uninvoiced_lines(led.po_lines, led.items, led.invoices)
    got = sorted((r.PO_NUMBER, r.LINE, r.PO_LINE_TOTAL, r.BILLED_QTY, r.BILLED_AMT, r.REMAIN_QTY, r.REMAIN_AMT)
                 for r in out.collect())
    assert got == sorted([
        ("4500001", "10", d(500), d(7), d(350), d(3), d(150)),
        ("4500001", "30", d(300), d(0), d(0), d(3), d(300)),
        ("4500004", "10", d(300), d(0), d(0), d(3), d(300)),
        ("4500006", "10", d("100.01"), d(1), d(0), d(0), d("100.01")),
        ("4500007", "10", d(80), d(-1), d(-20), d(5), d(100)),
    ])


def test_remainders_never_negative(led):
    out = matching.remaining_balance(led.po_lines, matching.billed_by_line(led.items, led.invoices))
    assert out.where((F.col("REMAIN_QTY") < 0) | (F.col("REMAIN_AMT") < 0)).count() == 0
    assert out.count() == len(golden.PO_LINES)


def test_distinct_pos_in_first_seen_order(led):
    got = [r.PO_NUMBER for r in search.distinct_pos(led.pos).orderBy("ORDINAL").collect()]
    assert got == ["4500001", "4500002", "4500003", "4500004", "AB-9460", "4500006", "4500007"]


def test_invoices_first_seen(led):
    rows = search.invoices_first_seen(led.invoices).where("PO_NUMBER = '4500001'").orderBy("ORDINAL").collect()
    assert [(r.INVOICE_NUMBER, r.IS_DEFAULT) for r in rows] == [("I-1", True), ("I-2", False), ("I-8", False)]


def test_search_is_literal_and_case_insensitive(led):
    assert [r.PO_NUMBER for r in search.search_pos(led.pos, "b-94").collect()] == ["AB-9460"]
    assert search.search_pos(led.pos, "45.").count() == 0


def test_invoices_matching_po_is_a_full_match(led):
    got = sorted(r.INVOICE_NUMBER for r in search.invoices_matching_po(led.invoices, "450000[12]").collect())
    assert got == ["I-1", "I-2", "I-3", "I-8"]
    assert search.invoices_matching_po(led.invoices, "4500").count() == 0
    assert search.invoices_matching_po(led.invoices, "  ").count() == 0


def test_filter_any_column_keeps_regex_classes(led):
    assert [r.INVOICE_NUMBER for r in search.filter_invoices_any_column(led.invoices, "4500001", "P.ID").collect()] \
        == ["I-1"]
    assert search.filter_invoices_any_column(led.invoices, "4500001", "").count() == 3
    # '\D' keeps its meaning: every row has a non-digit somewhere.
    assert search.filter_invoices_any_column(led.invoices, "4500001", r"\D").count() == 3


def test_items_for_invoice_and_items_for_po(led):
    assert sorted(r._row for r in search.items_for_invoice(led.items, "I-2").collect()) == [3, 4]
    j1 = matching.items_with_po(led.items, led.invoices).collect()
    assert len(j1) == 9 and [r.PO_NUMBER for r in j1 if r.INVOICE_NUMBER == "I-99"] == [None]
    j2 = matching.po_invoice_items(led.pos, led.invoices, led.items).where("PO_NUMBER = '4500001'")
    assert sorted(r._row for r in j2.collect()) == [1, 2, 3, 4]


def test_pages(spark):
    rows = [(i, f"I-{i}", "P1", None, "1", "USD", "Paid") for i in range(1, 251)]
    inv = golden.frame(spark, rows, "_row,INVOICE_NUMBER,PO_NUMBER,INVOICE_DATE,INVOICE_AMOUNT,CURRENCY,STATUS")
    page3 = search.paginate(inv, 100).where("PAGE = 3").collect()
    assert sorted(r._row for r in page3) == list(range(201, 251))
    assert {(r.TOTAL, r.PAGES) for r in page3} == {(250, 3)}
    one = search.invoice_page_for_po(inv, "P1", "", page=3, size=100).collect()
    assert sorted(r.POSITION for r in one) == list(range(201, 251))


def test_kpi_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.5"),), (Decimal("2.5"),), (Decimal("3.5"),), (Decimal("-0.4"),)],
                               "v decimal(38,6)")
    assert [r[0] for r in df.select(kpi_text("v")).collect()] == ["1,234,568", "2", "4", "-0"]


NUMBERS = [
    ("1,234.50", "1234.5", "1234.5"), ("1 234", "1234", "1234"), ("USD 500", "500", None), ("-$20", "-20", None),
    ("(500)", "500", None), ("500-", None, None), ("1.234,56", "1.23456", "1.23456"), ("1e5", "15", "100000"),
    ("1e-05", None, "0.00001"), ("Rs. 100", "0.1", None), ("1.2.3", None, None), ("5.", "5", "5"),
    ("+7", "7", "7"), ("12d", "12", None), ("-", None, None), (".", None, None), ("nan", None, None),
    (None, None, None),
]


def test_number_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select(loose_amount("t"), strict_amount("t")).collect()
    for (text, loose, strict), row in zip(NUMBERS, got):
        assert row[0] == (d(loose) if loose else None), text
        assert row[1] == (d(strict) if strict else None), text


def test_repeated_invoice_doubles_totals_and_billing(spark):
    again = golden.INVOICES + [(9, "I-1", "4500001", "2024-01-15", "400", "USD", "Paid")]
    led = golden.ledger(spark, invoices=again)
    s = {r.PO_NUMBER: r.INVOICED for r in summary.po_summary(led.pos, led.invoices).collect()}
    assert s["4500001"] == d(1050)
    open_lines = matching.uninvoiced_lines(led.po_lines, led.items, led.invoices)
    assert open_lines.where("PO_NUMBER = '4500001' AND LINE = '10'").count() == 0


def test_repeated_po_line_gets_full_billing_each_time(spark):
    led = golden.ledger(spark, po_lines=golden.PO_LINES + [(9, "4500001", "10", "M-1", "Bolt", "10", "50", "500")])
    rows = matching.match_po_lines(led.po_lines, matching.billed_by_line(led.items, led.invoices)) \
        .where("PO_NUMBER = '4500001' AND LINE = '10'").collect()
    assert [r.BILLED_QTY for r in rows] == [d(7), d(7)]


def test_two_books_give_the_same_answers_once_each(spark):
    a, b = golden.ledger(spark, book="a.xlsx"), golden.ledger(spark, book="b.xlsx")
    s = summary.po_summary(a.pos.unionByName(b.pos), a.invoices.unionByName(b.invoices))
    per_book = s.groupBy("_book").count().collect()
    assert sorted((r._book, r["count"]) for r in per_book) == [("a.xlsx", 7), ("b.xlsx", 7)]


def test_one_po_equals_all_pos_filtered(led, spark):
    everything = summary.po_summary(led.pos, led.invoices).where("PO_NUMBER = '4500001'").collect()
    only = summary.po_summary(led.pos.where(F.trim("PO_NUMBER") == "4500001"),
                              led.invoices.where(F.trim("PO_NUMBER") == "4500001")).collect()
    assert everything == only
