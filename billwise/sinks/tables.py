"""Maintained Parquet tables: replace groups of rows, safely at any stop.

A table is dealt into hash buckets of the group key.  An update writes the
buckets it touches into a new folder and then adds one small version file that
names the current folder of every bucket; readers follow the newest version
file.  Stored files are never overwritten: a stop before the version file is
in place leaves the table as it was, and replaying an update gives the same
rows.  Folders that no kept version names may be removed by the owner of the
table once no reader uses them.

Tables that belong together may share their versions: :func:`replace_in_set` writes
all of them and then adds one version file, so readers never see some of them new
and others old.

Rows are written by the tasks that have them, so a rewrite never shuffles whole
rows only to store them; each task adds one file to every bucket it has rows of.

A job that computes a table anew each time writes it with :func:`write_whole`, which
neither reads the stored rows nor sorts the new ones by bucket.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwise.session import hadoop_path

BUCKET = "_bucket"
# Buckets of a new table.  An update rewrites whole buckets, so tables of many
# terabytes want more: set this session option before the first write.
BUCKETS_OPTION = "spark.billwise.tableBuckets"
DEFAULT_BUCKETS = "16"


def _version_files(spark: SparkSession, path: str) -> list[str]:
    fs, folder = hadoop_path(spark, f"{path}/_versions")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(name for name in names if name.endswith(".json"))


def _newest(spark: SparkSession, path: str) -> dict | None:
    names = _version_files(spark, path)
    if not names:
        return None
    fs, file = hadoop_path(spark, f"{path}/_versions/{names[-1]}")
    stream = fs.open(file)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _current(spark: SparkSession, path: str) -> dict | None:
    """The newest version of a table (schema, number of buckets, folder per bucket), kept alone or in a set."""
    alone = _newest(spark, path)
    if alone is not None:
        return alone
    root, _, name = path.rstrip("/").rpartition("/")
    return ((_newest(spark, root) if root else None) or {}).get("tables", {}).get(name)


def _publish(spark: SparkSession, path: str, version: dict) -> None:
    name = f"{path}/_versions/{version['number']:010d}.json"
    fs, final = hadoop_path(spark, name)
    _, draft = hadoop_path(spark, f"{name}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(version).encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer updated {path} at the same time; run this update again")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a maintained table has been written at ``path``, be it without rows."""
    return _current(spark, path) is not None


def _read(spark: SparkSession, path: str, version: dict, buckets: Iterable[str]) -> DataFrame:
    schema = StructType.fromJson(version["schema"])
    folders = [f"{path}/{version['folders'][b]}" for b in buckets if b in version["folders"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_maintained(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a maintained table, with the columns and types it was written with."""
    version = _current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no maintained table at {path}")
    return _read(spark, path, version, version["folders"])


def _with_groups(new_rows: DataFrame, path: str, version: dict | None, group: Sequence[str],
                 touched: DataFrame | None) -> dict:
    """Write the buckets that the touched groups are in; return what the table's next version is made of."""
    spark, group = new_rows.sparkSession, list(group)
    buckets = version["buckets"] if version else int(spark.conf.get(BUCKETS_OPTION, DEFAULT_BUCKETS))
    bucket = F.pmod(F.xxhash64(*group), F.lit(buckets)).cast("int")
    rows, kept_folders = new_rows, {}
    keys = (touched if touched is not None else new_rows).select(*group)
    held = touched is not None and touched.is_cached  # the caller keeps them, for several tables
    if not held:
        keys = keys.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if version:
            changed = {str(r[0]) for r in keys.select(bucket).distinct().collect()}
            kept_folders = {b: folder for b, folder in version["folders"].items() if b not in changed}
            stored = _read(spark, path, version, changed)
            same_group = [stored[g].eqNullSafe(keys[g]) for g in group]
            rows = stored.join(keys, same_group, "left_anti").unionByName(new_rows)
        folder = f"rows-{uuid.uuid4().hex}"
        rows.withColumn(BUCKET, bucket).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    finally:
        if not held:
            keys.unpersist()
    fs, written = hadoop_path(spark, f"{path}/{folder}")
    names = [status.getPath().getName() for status in fs.listStatus(written)]
    new_folders = {name.split("=")[1]: f"{folder}/{name}" for name in names if name.startswith(f"{BUCKET}=")}
    return {"buckets": buckets, "schema": new_rows.schema.jsonValue(), "folders": kept_folders | new_folders}


def replace_groups(new_rows: DataFrame, path: str, group: Sequence[str], touched: DataFrame | None = None) -> None:
    """Make the rows of every touched group equal ``new_rows`` of that group.

    ``group`` names the key columns; ``touched`` lists the groups being
    replaced and must hold every group of ``new_rows`` (default: just those),
    so a touched group absent from ``new_rows`` loses its rows.  NULL key
    values are matched as equal.  Persist ``touched`` to update several tables
    by the same groups; it is then read from there and not computed anew.
    """
    spark = new_rows.sparkSession
    version = _current(spark, path)
    _publish(spark, path, {"number": version["number"] + 1 if version else 1}
             | _with_groups(new_rows, path, version, group, touched))


def write_whole(rows: DataFrame, path: str) -> dict:
    """Write all rows of a table, in a single bucket; return its next version, which readers see once it is published."""
    folder = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    return {"buckets": 1, "schema": rows.schema.jsonValue(), "folders": {"0": folder}}


def read_written(spark: SparkSession, path: str, written: dict) -> DataFrame:
    """The rows of a version that need not be published yet."""
    return _read(spark, path, written, written["folders"])


def replace_table(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the table at ``path``."""
    version = _current(rows.sparkSession, path)
    _publish(rows.sparkSession, path, {"number": version["number"] + 1 if version else 1} | write_whole(rows, path))


@dataclass(frozen=True)
class Update:
    """New rows of some groups of a table, as :func:`replace_groups` takes them."""

    rows: DataFrame
    group: Sequence[str]
    touched: DataFrame | None = None


def replace_in_set(spark: SparkSession, root: str, updates: dict[str, Update]) -> None:
    """Replace groups in several tables under ``root`` (by name) with a single switch.

    A stop before the switch leaves every table as it was.  Tables of the set without an update stay.
    """
    version = _newest(spark, root) or {"number": 0, "tables": {}}
    _publish_set(spark, root, version, {
        name: _with_groups(u.rows, f"{root}/{name}", version["tables"].get(name), u.group, u.touched)
        for name, u in updates.items()})


def publish_in_set(spark: SparkSession, root: str, written: dict[str, dict]) -> None:
    """Switch several tables under ``root`` (by name) to what :func:`write_whole` returned, all at once."""
    _publish_set(spark, root, _newest(spark, root) or {"number": 0, "tables": {}}, written)


def _publish_set(spark: SparkSession, root: str, version: dict, written: dict[str, dict]) -> None:
    _publish(spark, root, {"number": version["number"] + 1, "tables": version["tables"] | written})
