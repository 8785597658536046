"""Contiguous shards of near-equal byte size, cut from global prefix sums.

Rows are put in id order across range partitions.  One total per partition
gives every partition its start on a global byte line, and equal cuts of that
line are the shards.  No task sees more than one partition's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text (none for null) plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, size, text checksum, shard and slot within the shard.

    A shard holds the rows whose middle byte falls into its share of the total,
    so its size is off the equal share by less than the largest row.  Slots
    count from 0 in id order; rows with equal ids are ordered by checksum and
    size, and those equal in all three are interchangeable.  A null text counts
    as empty, a null id comes first, and an empty table gives no rows.
    """
    order = ["id", "text_crc32", "size"]
    sized = docs.select(F.col(id_col).alias("id"), text_size(text_col).alias("size"),
                        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    # Stored once: a second range partitioning could draw other boundaries.
    ranged = (sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes").alias("total"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(so_far) - F.expr("size div 2 + 1")
    placed = (ranged.join(F.broadcast(starts), "part").crossJoin(F.broadcast(total))
              .select("id", "size", "text_crc32", (F.col("rows_before") + F.count(F.lit(1)).over(so_far) - 1).alias("row"),
                      F.floor(middle.cast("decimal(38,0)") * shards / F.col("total")).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet below ``path``, one folder per shard, rows in slot order.

    ``id_col`` must be unique.  Several tasks share a shard's rows by slot range.
    """
    place = assigned.select(F.col(id_col).alias("__id"), F.col("shard").alias("__shard"), F.col("slot").alias("__slot"))
    (docs.join(place, docs[id_col].eqNullSafe(F.col("__id"))).drop("__id")
     .repartitionByRange("__shard", "__slot").sortWithinPartitions("__shard", "__slot")
     .withColumnRenamed("__shard", "shard").drop("__slot").write.partitionBy("shard").parquet(path))
