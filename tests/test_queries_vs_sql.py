"""Every job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from billwise.plans import queries
from billwise.plans.sql import reference_sql
from tests.compare import assert_same

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_sql(spark, tables_root, folder, name):
    path = os.path.join(tables_root, folder)
    job = getattr(queries, name)
    assert_same(job(spark, path), path, reference_sql()[name])


SHEET_JOBS = ("normalize_headers", "resolve_sheets", "resolve_columns", "landed_pos", "landed_invoices",
              "landed_invoice_items", "landed_po_items", "billed_measures", "po_line_totals",
              "missing_columns_report")


def test_reconcile_twice_gives_the_same_tables(spark, tables_root, scratch):
    from billwise.plans import maintain
    from billwise.sinks.tables import read_maintained
    from billwise.tables import Ledger

    led = Ledger.load(spark, os.path.join(tables_root, "sf0.001"))
    first = sorted(maintain.reconcile_books(led, scratch).collect())
    counts = {t: read_maintained(spark, os.path.join(scratch, t)).count()
              for t in ("po_summary", "uninvoiced_lines", "po_invoice_items")}
    second = sorted(maintain.reconcile_books(led, scratch).collect())
    assert first == second
    assert counts == {t: read_maintained(spark, os.path.join(scratch, t)).count() for t in counts}


def test_snapshot_replaces_a_book_whole(spark, scratch):
    from billwise.plans import maintain
    from billwise.sinks.tables import read_maintained

    # Made-up uploads: version 2 of the book has fewer sheets and rows than version 1.
    uploads = spark.createDataFrame(
        [(1, "b.xlsx", "upload", "2024-01-01 00:00:00"), (2, "b.xlsx", "upload", "2024-02-01 00:00:00")],
        "upload_id bigint, _book string, source string, saved_at string").selectExpr(
        "upload_id", "_book", "source", "CAST(saved_at AS TIMESTAMP) AS saved_at", "'x' AS sha256")
    rows_v1 = [(1, "b.xlsx", "POs", 0, 0, ["PO_NUMBER", "PO_AMOUNT"]), (1, "b.xlsx", "POs", 0, 1, ["P1", "5"]),
               (1, "b.xlsx", "POs", 0, 2, ["P2", "6"]), (1, "b.xlsx", "Invoices", 1, 0, ["PO_NUMBER"])]
    rows_v2 = [(2, "b.xlsx", "POs", 0, 0, ["PO_NUMBER", "PO_AMOUNT"]), (2, "b.xlsx", "POs", 0, 1, ["P1", "7"])]
    schema = "upload_id bigint, _book string, sheet string, sheet_index int, _row bigint, cells array<string>"
    snap = os.path.join(scratch, "snap")
    maintain.publish_snapshots(spark.createDataFrame(rows_v1, schema), uploads.where("upload_id = 1"), snap)
    maintain.publish_snapshots(spark.createDataFrame(rows_v1 + rows_v2, schema), uploads, snap)
    stored = read_maintained(spark, snap).collect()
    assert sorted((r.upload_id, r._row) for r in stored) == [(2, 0), (2, 1)]
