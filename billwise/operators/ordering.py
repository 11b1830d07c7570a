"""Numbering rows within groups without pulling a whole group into one task.

A plain ``row_number().over(Window.partitionBy(group))`` sorts every group in a
single task; a workbook or PO holding a third of all rows would then run on one
core.  ``ordinal_within`` instead range-partitions the rows on (group, order),
sorts inside each range partition and records each row's partition and
position there.  That layout is written once with a reliable ``checkpoint()``
(so partition numbers cannot change if a task is retried or the plan is
re-evaluated), then each row's ordinal is its position in its partition plus
the number of rows of its group in earlier partitions.  The offset table has
at most one row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir

_PART = "__range_part"
_POS = "__range_pos"
_FIRST = "__part_first"
_SIZE = "__part_size"
_BEFORE = "__rows_before"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordinal_within(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   name: str = "ORDINAL", total: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order`` (ascending, nulls first).

    With ``total`` set, also add the group's row count under that name.  Rows
    tied on ``order`` are told apart by their other columns.  Group columns
    must not be NULL (callers drop rows without a key first).  Runs one job
    eagerly to checkpoint the range-partitioned rows.
    """
    group, order = list(group), list(order)
    rest = [c for c in df.columns if c not in group and c not in order
            and df.schema[c].dataType.typeName() != "map"]
    checkpoint_dir(df.sparkSession)
    laid_out = (df.repartitionByRange(_partitions(df, partitions), *group, *order)
                .sortWithinPartitions(*group, *order, *rest)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    firsts = laid_out.groupBy(_PART, *group).agg(F.min(_POS).alias(_FIRST),
                                                  F.count(F.lit(1)).alias(_SIZE))
    prior_w = (Window.partitionBy(*group).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    renamed = {g: f"__group_{i}" for i, g in enumerate(group)}
    offsets = firsts.select(
        F.col(_PART).alias("__offset_part"),
        *[F.col(g).alias(renamed[g]) for g in group],
        F.col(_FIRST),
        (F.sum(_SIZE).over(prior_w) - F.col(_SIZE)).alias(_BEFORE),
        *([F.sum(_SIZE).over(Window.partitionBy(*group)).alias(total)] if total else []),
    )
    cond = [F.col(_PART) == F.col("__offset_part")] + [F.col(g) == F.col(renamed[g]) for g in group]
    joined = laid_out.join(offsets, cond, "inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST) + 1).cast("bigint").alias(name))
    if total:
        out_cols.append(F.col(total).cast("bigint").alias(total))
    return joined.select(*out_cols)
