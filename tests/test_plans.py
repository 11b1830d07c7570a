"""Plan checks: reconciliation queries stay JVM-side and read only the columns they need."""

from __future__ import annotations

import os

import pytest

from billwise.plans import queries

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInArrow",
                "FlatMapCoGroupsInPandas")
JVM_ONLY = ["po_summary", "uninvoiced_lines", "po_reconciliation_report", "billed_by_line", "items_with_po",
            "po_invoice_items", "distinct_pos", "paginate", "invoices_first_seen", "orphan_invoices",
            "duplicate_invoice_numbers", "column_widths", "landed_po_items", "missing_columns_report",
            "legacy_book_reconciliation", "amount_parse"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_reconciliation_plans(spark, tables_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(tables_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], name


def test_summary_scans_read_only_needed_columns(spark, tables_root):
    plan = _plan(queries.po_summary(spark, os.path.join(tables_root, "sf0.001")))
    assert "VENDOR" not in plan and "PO_DATE" not in plan and "INVOICE_DATE" not in plan


def test_lookup_filter_reaches_the_scan(spark, tables_root):
    plan = _plan(queries.rows_for_po(spark, os.path.join(tables_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(PO_NUMBER), StringContains(PO_NUMBER," in plan
