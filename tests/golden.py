"""A small hand-made workbook (all rows invented for the tests) with known answers.

It covers padded keys, a PO listed twice, an unparseable amount, a blank key,
an invoice for an unknown PO, a credit note, a line written '030' instead of
'30', a blank line total and an item of an unknown invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwise.tables import Ledger

BOOK = "golden.xlsx"

POS = [
    (1, " 4500001 ", "1,000.00"), (2, "4500002", "USD 500"), (3, "4500003", "200"), (4, "4500004", "300"),
    (5, "4500001", "9999"), (6, "AB-9460", "tbd"), (7, "4500006", "100.01"), (8, None, "50"),
    (9, "4500007", "80"),
]
INVOICES = [
    (1, "I-1", "4500001", "2024-01-15", "400", "USD", "Paid"),
    (2, "I-2", "4500001 ", "2024-02-01", "$250.00", "USD", "Pending"),
    (3, "I-3", "4500002", "2024-02-03", "500", "USD", "Paid"),
    (4, "I-4", "4500003", "2024-02-10", "260", "EUR", "Cancelled"),
    (5, "I-5", "4500006", "2024-03-01", "100", "USD", "Paid"),
    (6, "I-6", "4599999", "2024-03-02", "75", "USD", "Paid"),
    (7, "I-7", "4500007", "2024-03-05", "-20", "USD", "Credit"),
    (8, "I-8", "4500001", None, None, "USD", "Draft"),
]
ITEMS = [
    (1, "I-1", "10", "M-1", "Bolt", "4", "EA", "50", "200"),
    (2, "I-1", "20", "M-2", 'Valve, 2"', "2", "EA", "100", "200"),
    (3, "I-2", "10", "M-1", "Bolt", "3", "EA", "50", "150"),
    (4, "I-2", "030", "M-3", "Pipe", "1", "M", "100", "100"),
    (5, "I-3", "10", "M-4", "Pump", "5", "EA", "100", "500"),
    (6, "I-4", "10", "M-5", "Seal", "13", "EA", "20", "260"),
    (7, "I-5", "10", "M-6", "Hose", "1", "EA", "100", None),
    (8, "I-99", "10", "M-9", "Stray", "1", "EA", "5", "5"),
    (9, "I-7", "10", "M-7", "Câble", "-1", "M", "20", "-20"),
]
PO_LINES = [
    (1, "4500001", "10", "M-1", "Bolt", "10", "50", "500"),
    (2, "4500001", "20", "M-2", 'Valve, 2"', "2", "100", "200"),
    (3, "4500001", "30", "M-3", "Pipe", "3", "100", "300"),
    (4, "4500002", "10", "M-4", "Pump", "5", "100", "500"),
    (5, "4500003", "10", "M-5", "Seal", "10", "20", "200"),
    (6, "4500004", "10", "M-8", "Gauge", "3", "100", "300"),
    (7, "4500006", "10", "M-6", "Hose", "1", "100.01", "100.01"),
    (8, "4500007", "10", "M-7", "Câble", "4", "20", "80"),
]


def frame(spark: SparkSession, rows, columns: str, book: str = BOOK) -> DataFrame:
    names = columns.split(",")
    data = [(book, *r) for r in rows]
    schema = ", ".join(["_book string", "_row bigint"] + [f"{n} string" for n in names[1:]])
    return spark.createDataFrame(data, schema)


def ledger(spark: SparkSession, pos=POS, invoices=INVOICES, items=ITEMS, po_lines=PO_LINES,
           book: str = BOOK) -> Ledger:
    return Ledger(
        pos=frame(spark, pos, "_row,PO_NUMBER,PO_AMOUNT", book),
        po_lines=frame(spark, po_lines, "_row,PO_NUMBER,LINE,MATERIAL,DESCRIPTION,QTY,UNIT_PRICE,LINE_TOTAL", book),
        invoices=frame(spark, invoices, "_row,INVOICE_NUMBER,PO_NUMBER,INVOICE_DATE,INVOICE_AMOUNT,CURRENCY,STATUS",
                       book),
        items=frame(spark, items, "_row,INVOICE_NUMBER,LINE,MATERIAL,DESCRIPTION,QTY,UNIT,UNIT_PRICE,LINE_TOTAL",
                    book),
    )
