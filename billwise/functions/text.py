"""Cell cleaning.

Sheet cells arrive as typed text: keys padded with spaces, tabs or no-break
spaces, blanks instead of missing values.  ``clean`` is the single rule every
operator applies before comparing or showing a cell.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: ASCII tab, line feed, vertical
# tab, form feed, carriage return, the separators U+001C..U+001F, space, NEL,
# no-break space and the Unicode space separators (29 characters in all).
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim Unicode whitespace at both ends; an empty result becomes NULL.

    Inner spaces, case and other characters are kept, so ``' 4500001 '`` and
    ``'4500001'`` are one key while ``'SR-1'`` and ``'sr-1'`` stay two.
    """
    # Plain trim removes spaces cheaply; the full Unicode trim, which scans
    # the whole string, runs only when an end still holds other whitespace.
    spaced = F.trim(_col(c).cast("string"))
    at_ends = F.substring(spaced, 1, 1).isin(*WHITESPACE) | F.substring(spaced, -1, 1).isin(*WHITESPACE)
    trimmed = F.when(at_ends, F.btrim(spaced, F.lit(WHITESPACE))).otherwise(spaced)
    return F.nullif(trimmed, F.lit(""))


def clean_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`clean` to the given string columns (all string columns by default)."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        is_text = field.dataType.simpleString() == "string"
        if is_text and (wanted is None or field.name in wanted):
            exprs.append(clean(field.name).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)
