"""Maintained tables: replaced groups, emptied tables, stops in mid-write and books spread over tasks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from billwise.plans import maintain
from billwise.sinks import tables
from billwise.tables import Ledger
from tests import golden

SCHEMA = "_book string, k string, v int"


def _stored(spark, path):
    return sorted(tuple(r) for r in tables.read_maintained(spark, path).collect())


def test_replacing_and_emptying_groups(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.replace_groups(spark.createDataFrame([("2024", "a", 1), ("2024", "a", 1), ("c", "b", 2)], SCHEMA),
                          path, ["_book", "k"])
    tables.replace_groups(spark.createDataFrame([("c", "b", 3), ("d", "b", 4)], SCHEMA), path, ["_book", "k"])
    assert _stored(spark, path) == [("2024", "a", 1), ("2024", "a", 1), ("c", "b", 3), ("d", "b", 4)]
    every = tables.read_maintained(spark, path).select("_book", "k")
    tables.replace_groups(spark.createDataFrame([], SCHEMA), path, ["_book", "k"], touched=every)
    assert _stored(spark, path) == []
    assert tables.read_maintained(spark, path).columns == ["_book", "k", "v"]


def test_null_keys_are_replaced_as_equal(spark, scratch):
    path = os.path.join(scratch, "t")
    for value in (1, 2):
        tables.replace_groups(spark.createDataFrame([(None, None, value)], SCHEMA), path, ["_book", "k"])
    assert _stored(spark, path) == [(None, None, 2)]


def test_a_stop_in_mid_write_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    tables.replace_groups(spark.createDataFrame([("b", "a", 1)], SCHEMA), path, ["_book"])

    def stop(*_):
        raise KeyboardInterrupt

    update = spark.createDataFrame([("b", "a", 2)], SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.replace_groups(update, path, ["_book"])
    assert _stored(spark, path) == [("b", "a", 1)]
    tables.replace_groups(update, path, ["_book"])
    assert _stored(spark, path) == [("b", "a", 2)]


def test_a_large_book_is_written_by_several_tasks(spark, scratch):
    path, option = os.path.join(scratch, "t"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(option)
    spark.conf.set(option, "100KB")  # stands for the size of a partition, so that a small test has a large book
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("'big' AS _book", "sha2(string(id), 256) AS k", "1 AS v")
        tables.replace_groups(rows, path, ["_book"])
    finally:
        spark.conf.set(option, before)
    stored = tables.read_maintained(spark, path)
    assert stored.count() == 200_000
    assert len(stored.inputFiles()) > 1


def test_books_without_outstanding_lines_count_zero(spark, scratch):
    led = golden.ledger(spark)
    billed = Ledger(led.pos, led.po_lines.limit(0), led.invoices, led.items)
    assert {r.UNINVOICED_LINES for r in maintain.reconcile_books(billed, scratch).collect()} == {0}


def test_rows_are_stored_where_they_are(spark, scratch):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("_book"), "id")
    sc = spark.sparkContext
    sc.setJobGroup("store rows", "store rows of a new table")
    try:
        tables.replace_groups(rows, f"{scratch}/t", ["_book"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = sc.statusTracker().getJobIdsForGroup("store rows")
    assert jobs and all(len(sc.statusTracker().getJobInfo(j).stageIds) == 1 for j in jobs)
    assert tables.read_maintained(spark, f"{scratch}/t").count() == 1000


def test_a_table_replaced_whole_computes_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(40).mapInPandas(counted, "id long")
    for _ in range(2):
        tables.replace_table(rows, f"{scratch}/t")
    assert seen.value == 80
    assert tables.read_maintained(spark, f"{scratch}/t").count() == 40


ITEM_SCHEMA = "_book string, _row long, _loaded_at timestamp, " + ", ".join(f"{c} string" for c in maintain.ITEM_CELLS)


def _item(row, number, qty):
    return ("b", row, None, number, "010", "M-1", "bolt", qty, "EA", "2.5", "5")


def test_a_reload_reads_its_rows_once_for_each_table(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    items = spark.createDataFrame([_item(n, "I-1", "2" if n % 4 else "two") for n in range(40)], ITEM_SCHEMA)
    for _ in range(2):
        maintain.validated_invoice_line_load(items.mapInPandas(counted, ITEM_SCHEMA), f"{scratch}/good", f"{scratch}/bad")
    assert seen.value == 4 * 40
    assert tables.read_maintained(spark, f"{scratch}/good").count() == 30
    assert tables.read_maintained(spark, f"{scratch}/bad").count() == 10


def test_reloaded_items_move_between_typed_table_and_quarantine(spark, scratch):
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    loads = [[_item(1, "I-1", "2"), _item(2, " ", "3"), _item(None, "I-3", "4"), _item(4, "I-4", "x")],
             [_item(1, "I-1", "?"), _item(2, "I-2", "3"), _item(2, "I-2", "3"), _item(None, None, None)]]
    for rows in loads:
        maintain.validated_invoice_line_load(spark.createDataFrame(rows, ITEM_SCHEMA), good, bad)
    typed = tables.read_maintained(spark, good).select("_row", "INVOICE_NUMBER", F.col("QTY_NUM").cast("int"))
    assert [tuple(r) for r in typed.collect()] == [(2, "I-2", 3)] * 2
    kept = tables.read_maintained(spark, bad)
    assert kept.columns == [*maintain.ITEM_CELLS, *maintain.ROW_IDENTITY, "REASON"]
    assert {(r._row, r.INVOICE_NUMBER, r.QTY, r.UNIT, r.REASON) for r in kept.collect()} == {
        (1, "I-1", "?", "EA", "UNREADABLE_QTY"), (None, None, None, "EA", "MISSING_INVOICE_NUMBER"),
        (4, "I-4", "x", "EA", "UNREADABLE_QTY")}
