"""Column-level building blocks: text cleaning, amount parsing and status logic."""

from billwise.functions.numbers import AMOUNT, amount, loose_amount, strict_amount
from billwise.functions.status import kpi_text, po_status, status_label
from billwise.functions.text import WHITESPACE, clean, clean_columns

__all__ = [
    "AMOUNT",
    "WHITESPACE",
    "amount",
    "clean",
    "clean_columns",
    "kpi_text",
    "loose_amount",
    "po_status",
    "status_label",
    "strict_amount",
]
