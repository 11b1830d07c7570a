"""Laws that must hold for any input, checked on generated workbooks (rows made up by hypothesis)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billwise.operators import matching, search, summary
from tests import golden
from tests.compare import rows_of

KEYS = st.sampled_from(["P1", " P1", "P2", "p2", None, "P3\t"])
LINES = st.sampled_from(["10", "010", "20", None, " 20"])
AMOUNTS = st.sampled_from(["100", "1,000.50", "USD 5", "-20", "tbd", None, "(7)", "0.01"])
INVOICES = st.sampled_from(["I1", "I2", " I2", None, "I3"])

po_rows = st.lists(st.tuples(KEYS, AMOUNTS), max_size=8)
line_rows = st.lists(st.tuples(KEYS, LINES, AMOUNTS, AMOUNTS), max_size=8)
inv_rows = st.lists(st.tuples(INVOICES, KEYS, AMOUNTS), max_size=8)
item_rows = st.lists(st.tuples(INVOICES, LINES, AMOUNTS, AMOUNTS), max_size=10)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _ledger(spark, pos, lines, invs, items):
    return golden.ledger(
        spark,
        pos=[(i + 1, k, a) for i, (k, a) in enumerate(pos)],
        po_lines=[(i + 1, k, ln, "M", "D", q, "1", t) for i, (k, ln, q, t) in enumerate(lines)],
        invoices=[(i + 1, n, k, None, a, "USD", "Paid") for i, (n, k, a) in enumerate(invs)],
        items=[(i + 1, n, ln, "M", "D", q, "EA", "1", t) for i, (n, ln, q, t) in enumerate(items)],
    )


@SETTINGS
@given(pos=po_rows, lines=line_rows, invs=inv_rows, items=item_rows)
def test_reconciliation_laws(spark, pos, lines, invs, items):
    led = _ledger(spark, pos, lines, invs, items)
    billed = matching.billed_by_line(led.items, led.invoices)
    balance = matching.remaining_balance(led.po_lines, billed).collect()
    # Remainders are never negative, and every keyed PO line appears exactly once.
    assert all(r.REMAIN_QTY >= 0 and r.REMAIN_AMT >= 0 for r in balance)
    keyed = sum(1 for k, *_ in lines if k is not None and k.strip())
    assert len(balance) == keyed
    # Repartitioning the inputs changes nothing.
    again = matching.remaining_balance(led.po_lines.repartition(3), matching.billed_by_line(
        led.items.repartition(2), led.invoices.repartition(3))).collect()
    assert rows_of(balance) == rows_of(again)
    # A one-PO run equals the all-PO run filtered to that PO.
    full = summary.po_summary(led.pos, led.invoices)
    for po in ("P1", "P2"):
        one = summary.po_summary(led.pos.where(F.trim("PO_NUMBER") == po), led.invoices.where(F.trim("PO_NUMBER") == po))
        assert rows_of(one.collect()) == rows_of(full.where(F.col("PO_NUMBER") == po).collect())
    # Variance is amount minus invoiced.
    for r in full.collect():
        assert r.VARIANCE == r.PO_AMOUNT - r.INVOICED


@SETTINGS
@given(n=st.integers(min_value=0, max_value=23), size=st.integers(min_value=1, max_value=7))
def test_pages_concatenate_to_the_group(spark, n, size):
    rows = [(i * 3 + 1, f"I{i}", "P", None, "1", "USD", "Paid") for i in range(n)]
    inv = golden.frame(spark, rows, "_row,INVOICE_NUMBER,PO_NUMBER,INVOICE_DATE,INVOICE_AMOUNT,CURRENCY,STATUS")
    if n == 0:
        inv = inv.limit(0)
    paged = search.paginate(inv, size).collect()
    assert sorted(r._row for r in paged) == [r[0] for r in rows]
    by_page = sorted(paged, key=lambda r: (r.PAGE, r.POSITION))
    assert [r._row for r in by_page] == [r[0] for r in rows]
    assert all(r.PAGES == (n - 1) // size + 1 for r in paged)


def test_amount_sums_are_exact(spark):
    rows = [(i, "P", "0.1") for i in range(1, 11)]
    inv = golden.frame(spark, [(i, f"I{i}", p, None, a, "USD", "Paid") for i, p, a in rows],
                       "_row,INVOICE_NUMBER,PO_NUMBER,INVOICE_DATE,INVOICE_AMOUNT,CURRENCY,STATUS")
    assert summary.invoiced_total(inv).first().INVOICED == Decimal("1.000000")
