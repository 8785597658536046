"""Mix sources of documents to target weights, with a limit on repetition.

Every source may fill a share of the mix by its weight, but no more than a
given number of passes over its own words.  What a source cannot fill is dealt
to the others by weight, again and again, until no source is above its limit.
A source then takes whole passes over its documents and part of one more pass,
which goes through them in a seeded random order and may stop inside a document.

A word is a run of characters other than space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyceum.operators.keys import distributed_dense_keys
from lyceum.session import fresh_folder

#: The random order of a source is cut into this many parts; only the part in which its last pass stops is sorted.
PARTS = 4096
_BLANKS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null; keeps no list of them."""
    bare = F.ltrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    return F.length(F.regexp_replace(bare, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with the ``weights`` dealt in turn by code point order of the source, null last."""
    named = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = distributed_dense_keys(named, ["unnamed", "source"], "rank", start=0)
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1).cast("double")
                             ).drop("unnamed", "rank")


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """``sources`` (source_size, weight) with each one's ``target`` in a mix of ``total`` words.

    Targets are in proportion to the weights, but at most ``epochs`` times the
    source's size; they add up to ``total``, or to all that the limits allow.
    A round sends only two sums to the driver.
    """
    limit, free = F.col("source_size") * F.lit(float(epochs)), sources.agg(F.sum("weight")).first()[0]
    level, full = 0.0, 0.0
    while free:
        level = (total - full) / free
        above = F.col("weight") * level >= limit
        now = sources.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("full"),
                          F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if now["free"] == free:
            break
        full, free = now["full"], now["free"]
    return sources.withColumn("target", F.least(F.col("weight") * level, limit) if free else limit)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 2, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """For each row: its id, words, its source's words and target, and how many words the mix takes from it.

    The mix holds ``share`` times the words of all documents.  ``taken`` of a
    document of n words is a multiple of n, for all but one document per source,
    which the last pass leaves after its first ``taken`` mod n words.  The taken
    words of a source add up to its target, rounded.  The same rows and seed give
    the same mix.  A null text has no words; a null source is a source, the last
    in order; rows equal in id and size are interchangeable; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    path = fresh_folder(spark, "mix-sizes")
    sized.withColumn("place", F.xxhash64(F.lit(seed), "id", "size")).write.parquet(path)
    sized = spark.read.parquet(path).withColumn("part", F.pmod("place", F.lit(PARTS)))

    # One row per source and part, whatever the number of documents.
    path = fresh_folder(spark, "mix-parts")
    sized.groupBy("source", "part").agg(F.sum("size").alias("words")).write.parquet(path)
    parts = spark.read.parquet(path)
    sources = cyclic_weights(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    quota = F.round("target").cast("long")
    plan = (water_fill(sources, total * share, epochs)
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0))
            .withColumn("rest", quota - F.col("passes") * F.col("source_size")).drop("weight"))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumnRenamed("source", "of")
    stops = (before.join(plan.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
             .where("before <= rest and rest < before + words").select("of", F.col("part").alias("stop"), "before"))
    path = fresh_folder(spark, "mix-plan")
    plan.join(stops, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of").write.parquet(path)

    # One row per source: Spark broadcasts them if their stored size is small, and splits a hot source if it is not.
    placed = sized.join(spark.read.parquet(path), F.col("source").eqNullSafe(F.col("of")))
    inside = F.coalesce(F.col("part") == F.col("stop"), F.lit(False))
    so_far = Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sorted_part = placed.where(inside).withColumn("left", F.col("rest") - F.col("before") - F.sum("size").over(so_far) + F.col("size"))
    others = placed.where(~inside).withColumn("left", F.when(F.col("part") < F.col("stop"), F.col("size")).otherwise(0))
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", "left"))
    return sorted_part.unionByName(others).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix: each row of ``docs`` as often as ``mixed`` takes it.

    A copy that is taken in part holds its first words, joined by one space.
    ``id_col`` must be unique.
    """
    amount = mixed.where("taken > 0").select(F.col(id_col).alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    copies = F.expr("sequence(0L, (__taken - 1) div __size)")
    rest = (F.col("__taken") - F.col("__copy") * F.col("__size")).cast("int")
    words = F.split(F.ltrim(F.col(text_col), F.lit(_BLANKS)), r"[\x20\x09-\x0D]+", rest + 1)
    text = F.when(rest >= F.col("__size"), F.col(text_col)).otherwise(F.array_join(F.slice(words, F.lit(1), rest), " "))
    return (docs.join(amount, F.col(id_col) == F.col("__id")).withColumn("__copy", F.explode(copies))
            .withColumn(text_col, text).select(*docs.columns))
