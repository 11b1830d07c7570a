"""File exports: read every written file back and compare with the rows."""

from __future__ import annotations

import csv
import io
import os
import zipfile

from billwise.operators import search
from billwise.sinks import files
from billwise.sinks.files import export_csv_per_key


def _read_csv(path: str) -> tuple[bytes, list[list[str]]]:
    raw = open(path, "rb").read()
    return raw[:3], list(csv.reader(io.StringIO(raw.decode("utf-8-sig"))))


def test_csv_per_key_round_trip_with_a_hot_key(spark, scratch):
    # Made-up rows: one key holds most rows so it spans several range partitions;
    # cells include quotes, commas, line breaks, NULLs and a key with '/'.
    rows = [("b1", "HOT", i, f"v{i}", None if i % 7 == 0 else f'x,"{i}"\nend') for i in range(1, 400)]
    rows += [("b1", "A/B", 5, "slash", "s"), ("b1", "A_B", 6, "underscore", "u"), ("b2", "HOT", 1, "other book", "o"), ("b1", "small", 2, "z", "")]
    rows += [("b1", "small", 2, "z", "")]
    df = spark.createDataFrame(rows, "_book string, key string, _row bigint, c1 string, c2 string")
    out = export_csv_per_key(df, "_book", "key", ["c1", "c2"], scratch, "_items.csv", partitions=4)
    files = {(r._book, r._key): (r.FILE_NAME, r.ROWS) for r in out.collect()}
    assert files[("b1", "HOT")] == ("HOT_items.csv", 399)
    for key, first_cell in (("A/B", "slash"), ("A_B", "underscore")):
        name, count = files[("b1", key)]
        assert count == 1 and _read_csv(os.path.join(scratch, "b1", name))[1][1][0] == first_cell
    assert files[("b1", "small")][1] == 2
    bom, lines = _read_csv(os.path.join(scratch, "b1", "HOT_items.csv"))
    assert bom == b"\xef\xbb\xbf"
    assert lines[0] == ["c1", "c2"]
    expected = [[f"v{i}", "" if i % 7 == 0 else f'x,"{i}"\nend'] for i in range(1, 400)]
    assert lines[1:] == expected
    _, other = _read_csv(os.path.join(scratch, "b2", "HOT_items.csv"))
    assert other[1:] == [["other book", "o"]]
    assert not [n for n in os.listdir(scratch) if n.startswith("_parts")]


def test_only_keys_at_the_ends_of_a_partition_are_written_in_parts(spark, scratch, monkeypatch):
    # Made-up rows: 300 small keys in 4 partitions, so at most 8 parts are needed.
    df = spark.range(900).selectExpr("'b' AS _book", "concat('K', id % 300) AS key", "id AS _row", "cast(id AS string) AS c")
    joined = []
    monkeypatch.setattr(files, "_exists", lambda store, path: joined.append(len(os.listdir(path))) or True)
    out = export_csv_per_key(df, "_book", "key", ["c"], scratch, ".csv", partitions=4).collect()
    assert len(joined) == 1 and joined[0] <= 8
    assert {(r.FILE_NAME, r.ROWS) for r in out} == {(f"K{i}.csv", 3) for i in range(300)} and len(out) == 300
    for i in range(300):
        assert _read_csv(os.path.join(scratch, "b", f"K{i}.csv"))[1] == [["c"], [str(i)], [str(i + 300)], [str(i + 600)]]
