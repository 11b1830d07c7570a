"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from billwise.llm.personal_data import contexts, scan

SCHEMA = "doc_id long, text string, _content string, spans string, row_number string"


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch):
    """A tables folder with one made-up benchmark item."""
    spark.createDataFrame([(1, words(50, 20))], "item_id long, text string") \
        .write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def table(spark, rows):
    return spark.createDataFrame([(i, t, "c", "s", "r") for i, t in rows], SCHEMA)


def texts(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all(tuple(r)[2:] == ("c", "s", "r") for r in rows)  # columns named like the stages' own are kept
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_one_of_each_group_stays_and_reused_ids_do_no_harm(spark, folder):
    one, other = words(1), words(2)
    rows = [(7, one), (3, one + " more"), (3, other), (None, one), (None, words(3)), (5, None), (6, ""), (9, other)]
    left = texts(pipeline.keep_one_of_each_group(spark, table(spark, rows).repartition(3), folder))
    assert left == sorted([(3, one + " more"), (3, other), (None, words(3)), (5, None), (6, "")], key=str)
    assert texts(pipeline.keep_one_of_each_group(spark, table(spark, []), folder)) == []


def test_personal_data_is_masked_in_every_copy(spark, folder):
    rows = [(1, "write to ann@example.org now"), (1, "write to ann@example.org now"), (2, None), (None, "nothing")]
    left = texts(pipeline.mask_personal_data(spark, table(spark, rows), folder))
    assert left == sorted([(1, "write to [EMAIL] now")] * 2 + [(2, None), (None, "nothing")], key=str)


def test_benchmark_copies_go(spark, folder):
    item = words(50, 20)
    rows = [(1, f"{words(4)} {item}"), (2, words(4)), (3, None), (3, item)]
    assert texts(pipeline.drop_benchmark_copies(spark, table(spark, rows), folder)) == [(2, words(4)), (3, None)]


def test_contexts_are_the_last_whole_words():
    long = "X" * 100
    assert contexts(f"a {long} id: Q1", [107, 0, 108]) == {0: "", 107: f"{long.lower()} id :", 108: "id : q"}


def test_long_identifiers_are_told_apart():
    found = [m["instance"] for m in scan("id-" + "7" * 300 + "a id-" + "7" * 300 + "b")["mentions"]]
    assert len(found) == 2 and len(set(found)) == 2
