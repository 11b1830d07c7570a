"""Reference SQL for the jobs in :mod:`billwise.plans.queries`.

Each ``<job>.sql`` file states, in plain SQL over the landed tables, what the
job of the same name returns; tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
