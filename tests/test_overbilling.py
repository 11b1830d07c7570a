"""Lines billed beyond their order: a hand-worked history of one PO."""

from __future__ import annotations

import datetime as dt

from billwise.operators.overbilling import overbilled_lines


def test_since_when_and_by_which_invoices(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up rows.  Line 10 is over on day 2, back within its order on day 3 and over again from day 5, when the
    # header of I4 lands; line 20 is over and credited back; line 30 has a negative order; line 40 was never ordered.
    lines = [("b", i, "P1", line, qty, total) for i, (line, qty, total) in enumerate(
        [("10", "5", "50"), ("10", "5", "50"), ("20", "5", None), ("30", "-1", None), ("50", None, "9")])]
    headers = [("b", inv, "P1", day(n)) for inv, n in (("I1", 1), ("I2", 2), ("CN", 3), ("I4", 5), ("I5", 4))]
    items = [("b", "I1", "10", "4", "40", 1), ("b", "I2", "10", "4", "10", 1), ("b", "CN", "10", "-4", "-10", 3),
             ("b", "I4", "10", "1", "11", 4), ("b", "I5", "10", "0", "0", 5), ("b", "I2", "20", "9", "1", 2),
             ("b", "CN", "20", "-9", "-1", 2), ("b", "I1", "40", "1", "1", 1), ("b", "I1", "50", "1", "10", 1)]
    found = overbilled_lines(
        spark.createDataFrame([(*r, None, None, None) for r in lines], "_book string, _row long, PO_NUMBER string, LINE string, "
                              "QTY string, LINE_TOTAL string, MATERIAL string, DESCRIPTION string, UNIT_PRICE string"),
        spark.createDataFrame([(*r[:5], day(r[5])) for r in items],
                              "_book string, INVOICE_NUMBER string, LINE string, QTY string, LINE_TOTAL string, _loaded_at timestamp"),
        spark.createDataFrame(headers, "_book string, INVOICE_NUMBER string, PO_NUMBER string, _loaded_at timestamp")).collect()
    got = sorted((r["_row"], r["LINE"], r["OVER_QTY"], r["OVER_AMT"], r["OVER_SINCE"], r["INVOICES"]) for r in found)
    assert got == [(0, "10", 0, 1, day(5), ["I4", "I5"]), (1, "10", 0, 1, day(5), ["I4", "I5"]),
                   (3, "30", 1, None, None, None), (4, "50", None, 1, day(1), ["I1"])]
