"""Billing status and display text for a PO's figures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.numbers import AMOUNT

# Status names, in the order the rules are tried.
CLOSED = "CLOSED"
OPEN = "OPEN"
PARTIAL = "PARTIAL"
OVER_INVOICED = "OVER-INVOICED"
STATUSES = (OPEN, PARTIAL, CLOSED, OVER_INVOICED)

DEFAULT_TOLERANCE = Decimal("0.01")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def po_status(po_amount: str | Column, invoiced: str | Column,
              tolerance: Decimal | float | str = DEFAULT_TOLERANCE) -> Column:
    """Status of a PO, first matching rule wins; missing values count as 0.

    CLOSED when |amount - invoiced| <= tolerance, OPEN when nothing is
    invoiced, PARTIAL when 0 < invoiced < amount, OVER-INVOICED when invoiced
    exceeds the amount, OPEN otherwise (a net credit).  Comparisons are on
    decimals, so 100.01 against 100 is CLOSED at a tolerance of 0.01.
    """
    amt = F.coalesce(_col(po_amount), F.lit(0).cast(AMOUNT))
    inv = F.coalesce(_col(invoiced), F.lit(0).cast(AMOUNT))
    tol = F.lit(str(tolerance)).cast(AMOUNT)
    return (
        F.when(F.abs(amt - inv) <= tol, F.lit(CLOSED))
        .when(inv == 0, F.lit(OPEN))
        .when((inv > 0) & (inv < amt), F.lit(PARTIAL))
        .when(inv > amt, F.lit(OVER_INVOICED))
        .otherwise(F.lit(OPEN))
    )


def status_label(status: str | Column) -> Column:
    """Short chip label: CLOSED, PARTIAL, OVER (for OVER-INVOICED), else OPEN."""
    s = F.upper(_col(status))
    return (
        F.when(s == CLOSED, F.lit(CLOSED))
        .when(s == PARTIAL, F.lit(PARTIAL))
        .when(s == OVER_INVOICED, F.lit("OVER"))
        .otherwise(F.lit(OPEN))
    )


def kpi_text(value: str | Column) -> Column:
    """Whole units with ',' thousands separators, halves rounded to even.

    ``format_number`` rounds half-even and keeps the sign of values that round
    to zero ('-0'), which is how the headline figures are shown.
    """
    return F.format_number(_col(value), 0)
