"""Exact de-duplication in two Bloom-filter passes.

The first pass marks which filter slots more than one row hits.  A text that
occurs twice hits all its slots twice, so a row with any slot hit once is
certainly unique and passes straight through the second pass; only the
possibly repeated rows are shuffled and compared by their full digests.
The filter has a fixed upper size.  Past it more rows are shuffled than need
be, and the result stays the same.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  Of equal texts the row with the largest id stays (a null id
is smaller than any other), and of rows equal in both, one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

PROBES = 4
SLOTS_PER_ROW = 32
MAX_SLOTS = 1 << 28
SLICES = 64


def _digests(text: pa.Array) -> pa.Array:
    lowered = pc.ascii_lower(pc.fill_null(text, "")).cast(pa.binary())
    return pa.array([hashlib.sha256(t.as_buffer()).digest() for t in lowered], pa.binary())


@F.arrow_udf(BinaryType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of each text's UTF-8 bytes after lower-casing A-Z."""
    return _digests(text)


def _slots(digests: pa.Array, slots: int, width: int = 32) -> np.ndarray:
    """The filter slots of each digest of ``width`` bytes: one for every four bytes, PROBES at most."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u4").reshape(-1, width // 4)
    return words[:, :PROBES] & np.uint32(slots - 1)


def repeated_slots(source: DataFrame, rows: int, digest_bytes: int = 32,
                   read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> tuple[np.ndarray, int]:
    """A bitmap of the slots that at least two digests hit, and the number of slots.

    ``read`` turns batches of ``source`` into batches with one binary column of one or more digests of ``digest_bytes`` bytes;
    it runs in the worker that finds the slots.  The bitmap takes at most MAX_SLOTS / 8 bytes; tasks send slot numbers, and
    each slice of the filter is merged by itself.
    """
    slots = 1 << max(16, min(MAX_SLOTS.bit_length() - 1, (rows * SLOTS_PER_ROW).bit_length()))
    width = slots // SLICES

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            # A row's own probes may fall into one slot; it then counts once there.
            own = np.sort(_slots(batch.column(0), slots, digest_bytes), axis=1)
            first = np.ones(own.shape, bool)
            first[:, 1:] = own[:, 1:] != own[:, :-1]
            flat = np.sort(own[first])
            cuts = np.searchsorted(flat, np.arange(SLICES + 1, dtype=np.int64) * width)
            parts = [(i, flat[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()),
                                              pa.array([p[1] for p in parts], pa.binary())], ["slice", "hits"])

    def merge(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(width, bool), np.zeros(width, bool)
        for frame in frames:
            for packed in frame["hits"]:
                at = np.frombuffer(packed, np.uint32) - np.uint32(key[0] * width)
                twice[at[1:][at[1:] == at[:-1]]] = True
                twice[at[once[at]]] = True
                once[at] = True
        yield pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(twice).tobytes()]})

    merged = (source.mapInArrow(hits, "slice int, hits binary").groupBy("slice")
              .applyInPandas(merge, "slice int, bits binary"))
    bitmap = np.zeros(slots // 8, np.uint8)
    for row in merged.collect():
        bitmap[row["slice"] * width // 8:(row["slice"] + 1) * width // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap, slots


def _marked(digest: pa.Array, bitmap: np.ndarray, slots: int) -> pa.Array:
    """Whether all slots of each digest are in the bitmap."""
    at = _slots(digest, slots)
    return pa.array(((bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1))


def possibly_repeated(digests: DataFrame, rows: int) -> Column:
    """A condition on column ``digest``: false only where no other row has the same digest."""
    bitmap, slots = repeated_slots(digests.select("digest"), rows)
    shared = digests.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(BooleanType())
    def maybe(digest: pa.Array) -> pa.Array:
        return _marked(digest, shared.value, slots)

    return maybe("digest")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: its id, the id that stays, the group's size, whether it stays, and its digest."""
    digests = docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")).checkpoint()
    marked = digests.withColumn("again", possibly_repeated(digests, digests.count()))
    unique = marked.where("not again").select("id", F.col("id").alias("keep"), F.lit(1).cast("long").alias("size"), "digest")
    again = marked.where("again")
    groups = again.groupBy("digest").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
    return (unique.unionByName(again.join(groups, "digest").select("id", "keep", "size", "digest"))
            .select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts.

    Certainly unique rows are not shuffled.  The others meet in an aggregation
    that already reduces copies before the shuffle, so a hot text stays cheap.
    """
    digests = docs.select(text_digest(text_col).alias("digest")).checkpoint()
    bitmap, slots = repeated_slots(digests, digests.count())
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(BinaryType())
    def repeated_digest(text: pa.Array) -> pa.Array:
        digest = _digests(text)
        return pc.if_else(_marked(digest, shared.value, slots), digest, pa.scalar(None, pa.binary()))

    # Called non-deterministic, so that Spark computes it once for each row, in one worker, and not again for each filter.
    marked = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.struct(F.col(id_col)).alias("rank"),
                         repeated_digest.asNondeterministic()(text_col).alias("digest"))
    kept = marked.where("digest is not null").groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return marked.where("digest is null").select("row.*").unionByName(kept.select("row.*"))
