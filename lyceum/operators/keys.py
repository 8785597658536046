"""Surrogate keys and first-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (small, bounded tables).

    A global window moves every row to one task, so use it only for tables
    whose size is fixed by the domain (years, terms, calendars, zones).
    """
    w = Window.orderBy(*_cols(order))
    return df.withColumn(key, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def distributed_dense_keys(df: DataFrame, order: Sequence[str], key: str, start: int = 1,
                           partitions: int | None = None) -> DataFrame:
    """Number rows densely in ``order`` without collecting them in one task.

    Rows are range-partitioned on the order columns and sorted within each
    partition; each row's position inside its partition plus the row count of
    all earlier partitions gives its key.  Only one small row per partition
    (its count) meets in a single task.  The partitioned rows are stored once in
    the checkpoint folder: range boundaries come from a sample, so counting and
    numbering two separate evaluations would disagree.  ``order`` must identify
    rows uniquely for the numbering to be the same in every run.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)).checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(key, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("int"))
            .drop("_pid", "_local", "_offset"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` ascending, NULLs first.

    Expressed as ``min(struct(order..., rest...))`` so it aggregates partially
    before the shuffle and a hot key never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest])
            .select(*df.columns))
