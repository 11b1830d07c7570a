"""One job per published query over a tables folder.

Each function takes ``(spark, folder)`` where ``folder`` holds the landed
tables, applies the operator with its standard parameters and returns the
lazy result.  The parameter constants below are the values these jobs use;
SQL checks beside this module (``sql/<name>.sql``) use the same values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billwise.operators import differences, matching, overbilling, profile, quality, report, scanned, search, summary
from billwise.plans import maintain
from billwise.session import work_path
from billwise.sources import sheets, uploads
from billwise.tables import (
    BOOK_UPLOADS, INBOX_FILES, INBOX_ROWS, INVOICE_HEADERS, INVOICE_LINES, PO_LINES, SHEET_ROWS, Ledger, read_table,
)

# Standard parameters of the parameterised jobs.
SEARCH_TEXT = "sr-000"
SEARCH_LIMIT = 500
PAGE_SIZE = 100
SEARCH_PAGE = 1
LOOKUP_PO = "4799000001"
LOOKUP_INVOICE = "FA-24-0000001"
ANY_COLUMN_PATTERN = "pend"
PO_PATTERN = r"sr-0000\d{4}|4799000001"
LITE_ITEMS_PATTERN = r"sr-0000\d{4}"
TOP_K = 100
TOLERANCE = "0.01"
INVOICE_PAGE = 1


def po_summary(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return summary.po_summary(led.pos, led.invoices)


def invoiced_total(spark: SparkSession, folder: str) -> DataFrame:
    return summary.invoiced_total(Ledger.load(spark, folder).invoices)


def po_amount(spark: SparkSession, folder: str) -> DataFrame:
    return summary.po_amount(Ledger.load(spark, folder).pos)


def po_amount_strict(spark: SparkSession, folder: str) -> DataFrame:
    return summary.po_amount(Ledger.load(spark, folder).pos, strict=True)


def lite_po_summary(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return summary.lite_po_summary(led.pos, led.invoices)


def status_with_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return summary.status_with_tolerance(led.pos, led.invoices, TOLERANCE)


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    return summary.status_labels(po_summary(spark, folder))


def kpi_text(spark: SparkSession, folder: str) -> DataFrame:
    return summary.kpi_texts(po_summary(spark, folder))


def po_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.po_status_counts(po_summary(spark, folder))


def book_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.book_totals(po_summary(spark, folder))


def top_over_invoiced(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_over_invoiced(po_summary(spark, folder), TOP_K)


def items_with_po(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.items_with_po(led.items, led.invoices)


def billed_by_line(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.billed_by_line(led.items, led.invoices)


def match_po_lines(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.match_po_lines(led.po_lines, matching.billed_by_line(led.items, led.invoices))


def remaining_balance(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.remaining_balance(led.po_lines, matching.billed_by_line(led.items, led.invoices))


def uninvoiced_lines(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.uninvoiced_lines(led.po_lines, led.items, led.invoices)


def billed_unordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.billed_unordered_lines(led.po_lines, matching.billed_by_line(led.items, led.invoices))


def po_invoices(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.po_invoices(led.pos, led.invoices)


def po_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return matching.po_invoice_items(led.pos, led.invoices, led.items)


def distinct_pos(spark: SparkSession, folder: str) -> DataFrame:
    return search.distinct_pos(Ledger.load(spark, folder).pos)


def search_pos(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_pos(Ledger.load(spark, folder).pos, SEARCH_TEXT)


def first_matches(spark: SparkSession, folder: str) -> DataFrame:
    return search.first_matches(Ledger.load(spark, folder).pos, SEARCH_TEXT, SEARCH_LIMIT)


def po_search_page(spark: SparkSession, folder: str) -> DataFrame:
    return search.po_search_page(Ledger.load(spark, folder).pos, SEARCH_TEXT, SEARCH_PAGE,
                                 PAGE_SIZE, SEARCH_LIMIT)


def rows_for_po(spark: SparkSession, folder: str) -> DataFrame:
    return search.rows_for_po(read_table(spark, folder, PO_LINES), LOOKUP_PO)


def items_for_invoice(spark: SparkSession, folder: str) -> DataFrame:
    return search.items_for_invoice(read_table(spark, folder, INVOICE_LINES), LOOKUP_INVOICE)


def invoices_matching_po(spark: SparkSession, folder: str) -> DataFrame:
    return search.invoices_matching_po(read_table(spark, folder, INVOICE_HEADERS), PO_PATTERN)


def filter_invoices_any_column(spark: SparkSession, folder: str) -> DataFrame:
    return search.filter_invoices_any_column(read_table(spark, folder, INVOICE_HEADERS),
                                             LOOKUP_PO, ANY_COLUMN_PATTERN)


def invoices_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return search.invoices_first_seen(read_table(spark, folder, INVOICE_HEADERS))


def paginate(spark: SparkSession, folder: str) -> DataFrame:
    return search.paginate(read_table(spark, folder, INVOICE_HEADERS), PAGE_SIZE)


def invoice_page_for_po(spark: SparkSession, folder: str) -> DataFrame:
    return search.invoice_page_for_po(read_table(spark, folder, INVOICE_HEADERS), LOOKUP_PO,
                                      ANY_COLUMN_PATTERN, INVOICE_PAGE, PAGE_SIZE)


def lite_pattern_totals(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return search.lite_pattern_totals(led.pos, led.invoices, LOOKUP_PO)


def orphan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return quality.orphan_invoices(led.pos, led.invoices)


def orphan_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return quality.orphan_invoice_items(led.items, led.invoices)


def duplicate_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_invoice_numbers(read_table(spark, folder, INVOICE_HEADERS))


def conflicting_po_headers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_po_headers(Ledger.load(spark, folder).pos)


def mixed_currency_pos(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return quality.mixed_currency_pos(led.pos, led.invoices)


def amount_parse(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return quality.amount_parse(led.pos, led.po_lines, led.invoices, led.items)


def approx_distinct_pos(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return quality.approx_distinct_pos(led.pos, led.invoices)


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_widths(read_table(spark, folder, PO_LINES))


def approx_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_column_widths(read_table(spark, folder, INVOICE_LINES))


def column_widths_by_po(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return profile.column_widths_by_po(led.pos, led.invoices)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return report.project_columns(read_table(spark, folder, INVOICE_HEADERS))


def normalize_cells(spark: SparkSession, folder: str) -> DataFrame:
    return report.normalize_cells(read_table(spark, folder, INVOICE_HEADERS))


def po_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return report.po_reconciliation_report(led.pos, led.po_lines, led.invoices, led.items)


# Legacy workbooks: scanned sheet cells and upload records.

def _sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEET_ROWS)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.normalize_headers(_sheet_rows(spark, folder))


def resolve_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.resolve_sheets(_sheet_rows(spark, folder))


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.resolve_columns(_sheet_rows(spark, folder))


def landed_pos(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.landed_pos(_sheet_rows(spark, folder))


def landed_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.landed_invoices(_sheet_rows(spark, folder))


def landed_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.landed_invoice_items(_sheet_rows(spark, folder))


def landed_po_items(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.landed_po_items(_sheet_rows(spark, folder))


def missing_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.missing_columns_report(_sheet_rows(spark, folder))


def billed_measures(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.billed_measures(sheets.landed_invoice_items(_sheet_rows(spark, folder)))


def po_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.po_line_totals(sheets.landed_po_items(_sheet_rows(spark, folder)))


def active_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.active_snapshot(read_table(spark, folder, BOOK_UPLOADS))


def changed_books(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.changed_books(read_table(spark, folder, BOOK_UPLOADS))


# File exports: each run writes into a fresh folder under the shared work area.

def _export_folder(spark: SparkSession, name: str) -> str:
    return work_path(spark, "exports", name, uuid.uuid4().hex)


# Jobs that write maintained tables under the shared work area.

def reconcile_books(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.reconcile_books(Ledger.load(spark, folder), work_path(spark, "reconcile", uuid.uuid4().hex))


def active_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.publish_snapshots(_sheet_rows(spark, folder), read_table(spark, folder, BOOK_UPLOADS),
                                      work_path(spark, "snapshots", uuid.uuid4().hex))


def legacy_book_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.legacy_reconciliation(_sheet_rows(spark, folder), read_table(spark, folder, BOOK_UPLOADS))


def legacy_outstanding_lines(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.legacy_open_lines(_sheet_rows(spark, folder), read_table(spark, folder, BOOK_UPLOADS))


def billed_price_differences(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return differences.billed_price_differences(led.po_lines, led.invoices, led.items)


def invoice_total_check(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return differences.invoice_total_check(led.invoices, led.items)


def po_status_history(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return differences.po_status_history(led.pos, led.invoices)


def detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return search.detail_pages(matching.po_invoice_items(led.pos, led.invoices, led.items),
                               matching.uninvoiced_lines(led.po_lines, led.items, led.invoices))


def overbilled_lines(spark: SparkSession, folder: str) -> DataFrame:
    led = Ledger.load(spark, folder)
    return overbilling.overbilled_lines(led.po_lines, led.items, led.invoices)


def _received(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, INBOX_ROWS), read_table(spark, folder, INBOX_FILES)


def scanned_po_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return scanned.po_invoices(maintain.active_rows(*_received(spark, folder)))


def scanned_po_items(spark: SparkSession, folder: str) -> DataFrame:
    return scanned.po_items(maintain.active_rows(*_received(spark, folder)))


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    rows, files = _received(spark, folder)
    versions = maintain.eligible_uploads(rows, files)
    return scanned.version_changes(rows.join(versions.select("upload_id"), "upload_id", "left_semi"), versions)
