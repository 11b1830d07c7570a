"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a private folder; on a
    cluster the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="billwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job maintains."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "billwise", *parts])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Like a checkpoint it cuts the lineage; in addition Spark knows the size of what it reads, so a join
    broadcasts the table exactly if it is small.
    """
    path = work_path(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """Spark's own file system for ``path`` and the full path there, for any store that Spark can write to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``billwise`` importable in Python workers (once per Spark application).

    Functions that run in Python workers refer to this package, so workers
    must import it.  The package is zipped next to the running program and
    handed to ``addPyFile``, which serves it to all executors, including
    those started later.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="billwise-package-")) / "billwise.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package_dir.rglob("*")):
            if file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(package_dir.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
