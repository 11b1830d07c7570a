"""Legacy workbooks whose columns differ: formulas follow the columns each workbook has.

The workbook is the hand-made one of tests/golden.py (rows invented for the
tests), written as scanned sheet cells with some columns left out.
"""

from __future__ import annotations

from decimal import Decimal

from billwise.operators import legacy
from tests import golden

POS_HEADER = ["PO_NUMBER", "PO_AMOUNT"]
INV_HEADER = ["INVOICE_NUMBER", "PO_NUMBER", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY", "STATUS"]
ITEM_HEADER = ["INVOICE_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT", "UNIT_PRICE", "LINE_TOTAL"]
LINE_HEADER = ["PO_NUMBER", "LINE", "MATERIAL", "DESCRIPTION", "QTY", "UNIT_PRICE", "LINE_TOTAL"]
SCHEMA = "upload_id bigint, _book string, sheet string, sheet_index int, _row bigint, cells array<string>"


def _sheet(index, name, header, rows, drop=(), rename=None):
    keep = [i for i, h in enumerate(header) if h not in drop]
    names = [(rename or {}).get(header[i], header[i]) for i in keep]
    out = [(1, "legacy.xlsx", name, index, 0, names)]
    for r in rows:
        out.append((1, "legacy.xlsx", name, index, r[0], [r[1:][i] for i in keep]))
    return out


def _outstanding(spark, item_drop=(), line_drop=(), item_rename=None, line_rename=None, items=True):
    rows = (_sheet(0, "POs", POS_HEADER, golden.POS) + _sheet(1, "Invoices", INV_HEADER, golden.INVOICES)
            + (_sheet(2, "InvoiceItems", ITEM_HEADER, golden.ITEMS, item_drop, item_rename) if items else [])
            + _sheet(3, "POItems", LINE_HEADER, golden.PO_LINES, line_drop, line_rename))
    out = legacy.outstanding_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r.PO_NUMBER, r.LINE): (r.BILLED_QTY, r.BILLED_AMT, r.REMAIN_QTY, r.REMAIN_AMT) for r in out}


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


def test_full_layout_matches_the_flat_tables(spark):
    got = _outstanding(spark)
    assert set(got) == {("4500001", "10"), ("4500001", "30"), ("4500004", "10"), ("4500006", "10"),
                        ("4500007", "10")}
    assert got[("4500006", "10")] == (d(1), d(0), d(0), d("100.01"))


def test_no_item_total_column_bills_quantity_times_price(spark):
    got = _outstanding(spark, item_drop=("LINE_TOTAL",))
    assert ("4500006", "10") in got
    assert got[("4500006", "10")][1] == d(100) and got[("4500006", "10")][3] == d("0.01")


def test_no_item_quantity_column_leaves_every_line_open_by_quantity(spark):
    got = _outstanding(spark, item_drop=("QTY",))
    assert len(got) == len(golden.PO_LINES)


def test_no_po_quantity_column_makes_remaining_quantity_unknown(spark):
    got = _outstanding(spark, line_drop=("QTY",))
    assert set(got) == {("4500001", "10"), ("4500001", "30"), ("4500004", "10"), ("4500006", "10"),
                        ("4500007", "10")}
    assert all(v[2] is None for v in got.values())


def test_no_items_or_no_line_column_bills_nothing(spark):
    for got in (_outstanding(spark, items=False), _outstanding(spark, item_drop=("LINE",))):
        assert len(got) == len(golden.PO_LINES)
        assert all(v[0] == d(0) and v[1] == d(0) for v in got.values())


def test_aliases_give_the_same_numbers(spark):
    plain = _outstanding(spark)
    aliased = _outstanding(spark, item_rename={"LINE": "ITEM_NO", "QTY": "QUANTITY", "LINE_TOTAL": "AMOUNT"},
                           line_rename={"PO_NUMBER": "PO No", "LINE": "PO_LINE", "QTY": "ORDER_QTY",
                                        "LINE_TOTAL": "LINEAMOUNT"})
    assert plain == aliased
