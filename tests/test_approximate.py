"""Approximate queries against exact brute-force answers on the shared tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billwise.functions import clean
from billwise.operators import profile, quality
from billwise.tables import Ledger


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, tables_root, folder):
    led = Ledger.load(spark, os.path.join(tables_root, folder))
    got = {r._book: (r.POS, r.INVOICES) for r in quality.approx_distinct_pos(led.pos, led.invoices).collect()}
    exact = defaultdict(lambda: [0, 0])
    for r in led.pos.select("_book", clean("PO_NUMBER").alias("k")).where("k IS NOT NULL").distinct().collect():
        exact[r._book][0] += 1
    for r in led.invoices.select("_book", clean("INVOICE_NUMBER").alias("k")).where("k IS NOT NULL").distinct().collect():
        exact[r._book][1] += 1
    books = {r._book for r in led.pos.select("_book").union(led.invoices.select("_book")).distinct().collect()}
    assert set(got) == books
    for book in books:
        for est, true in zip(got[book], exact[book]):
            assert (est == 0) if true == 0 else abs(est - true) <= 0.05 * true, (book, est, true)


@pytest.mark.parametrize("table", ["invoice_lines", "po_lines"])
def test_approx_p90_is_an_occurring_length_near_the_exact_rank(spark, tables_root, table):
    df = spark.read.parquet(os.path.join(tables_root, "sf0.01", f"{table}.parquet"))
    got = {r.COLUMN: (r.P90, r.WIDTH) for r in profile.approx_column_widths(df).collect()}
    for column in profile.business_columns(df):
        lengths = sorted(r[0] for r in df.select(F.coalesce(F.char_length(clean(column)), F.lit(0))).collect())
        n = len(lengths)
        p90, width = got[column]
        assert p90 in set(lengths)
        ranks = [i for i, v in enumerate(lengths) if v == p90]
        target = 0.9 * n
        assert min(abs(r - target) for r in ranks + [ranks[0] - 1, ranks[-1] + 1]) <= 0.01 * n + 1
        assert width == max(10, min(48, int(p90) + 2))
