"""Loading the landed sheet tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading is lazy: each operator's projection and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PO_HEADERS = "po_headers"
PO_LINES = "po_lines"
INVOICE_HEADERS = "invoice_headers"
INVOICE_LINES = "invoice_lines"
SHEET_ROWS = "sheet_rows"
BOOK_UPLOADS = "book_uploads"
INBOX_FILES = "inbox_files"
INBOX_ROWS = "inbox_rows"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Ledger:
    """The four role tables of a set of workbooks: POs, PO lines, invoices, invoice items."""

    pos: DataFrame
    po_lines: DataFrame
    invoices: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(read_table(spark, folder, PO_HEADERS), read_table(spark, folder, PO_LINES),
                   read_table(spark, folder, INVOICE_HEADERS), read_table(spark, folder, INVOICE_LINES))
