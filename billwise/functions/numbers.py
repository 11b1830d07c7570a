"""Amount parsing.

Two readings of a typed amount exist.  The loose reading (used by the main
reconciliation) deletes every character except digits, ``.`` and ``-`` and
reads what is left, so ``'USD 500'`` is 500 but ``'1e5'`` is 15.  The strict
reading (used by the light lookup) only removes commas and spaces and accepts
an exponent, so ``'1e5'`` is 100000 and ``'USD 500'`` is missing.

Both produce ``DECIMAL(38,6)``: sums are then exact and do not depend on how
Spark partitions the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.text import clean

AMOUNT = "decimal(38,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_amount(c: str | Column) -> Column:
    """Keep only digits, '.' and '-', then read a decimal; NULL when that is no number.

    Text without an exponent letter that already reads as a decimal reads the
    same after the deletion, so it is cast directly; only the rest goes
    through the character deletion.
    """
    text = _col(c).cast("string")
    direct = F.when(~(text.contains("e") | text.contains("E")), text.try_cast(AMOUNT))
    kept = F.regexp_replace(text, r"[^0-9.\-]", "")
    return F.coalesce(direct, kept.try_cast(AMOUNT))


def strict_amount(c: str | Column) -> Column:
    """Trim the ends, drop commas and spaces, read a finite decimal (exponent allowed)."""
    squeezed = F.translate(clean(c), ", ", "")
    return squeezed.try_cast(AMOUNT)


def amount(c: str | Column, strict: bool = False) -> Column:
    """Pick the loose or the strict reading."""
    return strict_amount(c) if strict else loose_amount(c)
