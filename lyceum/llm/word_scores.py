"""Unigram word scores: a smoothed baseline that language-model scores are held against.

A text's tokens are its lower-cased words and one end mark.  A token seen c
times among N training tokens of V kinds has probability
(c + 0.5) / (N + 0.5 * (V + 1)).

Counts of frequent words are gathered first and looked up where a text stands.
The occurrences of all other words are sent to buckets by hash, where each
word's training count and its share in every text's score come from the same
pass.  Buckets grow in number, not in size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.llm.texts import lower_ascii, span_hashes, text_blocks, text_bytes, word_spans

BUCKET_TOKENS = 2_000_000
# There are at most so many frequent words.
FREQUENT = 10_000
NULL_ID = -(1 << 63)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


def _frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of at most FREQUENT words, among them all that make up 2 in FREQUENT words or more.

    Tasks report a word's count in each stretch of text where it makes up 1 in
    FREQUENT words.  What they leave out of a word's count is less than that
    share of all words, so the sums of the frequent ones still reach it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            hashes, n = np.unique(_words(batch.column("text"))[0], return_counts=True)
            often = n * FREQUENT >= n.sum()
            hashes, n = np.append(hashes[often].astype(np.int64), 0), np.append(n[often], n.sum())
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n), pa.array(np.arange(len(n)) == len(n) - 1)],
                                             ["word", "n", "is_total"])

    found = (docs.select("text").mapInArrow(count, "word long, n long, is_total boolean")
             .groupBy("word", "is_total").agg(F.sum("n").alias("n")).checkpoint())
    words = found.where("is_total").agg(F.sum("n")).first()[0] or 0
    common = found.where(~F.col("is_total") & (F.col("n") * FREQUENT >= words)).toArrow()["word"]
    return np.sort(common.to_numpy().astype(np.uint64))


def _frequent_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Sorted hashes of frequent words, their counts in all training texts; training words and texts."""
    common = _frequent_words(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words, texts = np.zeros(len(common), np.int64), 0, 0
        for batch in text_blocks(batches, "text"):
            hashes, _ = _words(batch.column("text"))
            if len(common):
                at = np.searchsorted(common, hashes).clip(max=len(common) - 1)
                found += np.bincount(at[common[at] == hashes], minlength=len(common))
            words, texts = words + len(hashes), texts + batch.num_rows
        numbers = np.concatenate([[words, texts], found])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["k", "n"])

    total = np.zeros(len(common) + 2, np.int64)
    for k, n in docs.where("train").select("text").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        total[k] = n
    return common, total[2:], int(total[0]), int(total[1])


def score(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each id: n_tokens, n_known (tokens seen in training), train_tokens and base_score.

    ``train`` is a condition on ``docs`` that picks the training texts.  Ids are
    integers; rows that share one (null included) count as one document and
    their figures are summed.  A null text counts as empty: one end mark.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    common, common_counts, train_words, train_texts = _frequent_counts(rows)
    tokens, end_log = train_words + train_texts, math.log10(train_texts + 0.5)
    buckets = 1 << max(3, (train_words // BUCKET_TOKENS).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of the other words by bucket; below 0, what is known at once about each text."""
        logs = np.log10(common_counts + 0.5)
        for turn, batch in enumerate(text_blocks(batches, "text")):
            hashes, text = _words(batch.column("text"))
            n = batch.num_rows
            ids = pc.fill_null(batch.column("id"), NULL_ID).to_numpy()
            trained = batch.column("train").to_numpy(zero_copy_only=False)
            at = np.searchsorted(common, hashes).clip(max=max(0, len(common) - 1))
            quick = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
            sums = np.stack([np.bincount(text, minlength=n) + 1.0,
                             np.bincount(text[quick], common_counts[at[quick]] > 0, n) + (train_texts > 0),
                             np.bincount(text[quick], logs[at[quick]], n) + end_log])
            block = (TaskContext.get().partitionId() << 32) + turn
            out = [(-1 - turn % buckets, block, ids.tobytes(), b"", sums.tobytes(), b"")]
            hashes, text = hashes[~quick], text[~quick]
            bucket = (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            hashes, text = hashes[order], text[order]
            for b, (x, y) in enumerate(zip(cuts, cuts[1:])):
                if y > x:
                    here, place = np.unique(text[x:y], return_inverse=True)
                    out.append((b, block, here.tobytes(), hashes[x:y].tobytes(),
                                place.astype(np.min_scalar_type(n)).tobytes(), np.packbits(trained[here]).tobytes()))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             ["bucket", "block", "texts", "hashes", "values", "trained"])

    def settle(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What a bucket's words add to the texts of each block, packed; and how many of them training has seen."""
        hashes, text, trained, blocks, before = [], [], [], [], [0]
        for frame in frames:
            if key[0] < 0:
                yield frame[["block", "texts", "values"]].assign(kinds=-1)
                continue
            for row in frame.itertuples():
                n = len(row.texts) // 8
                hashes.append(np.frombuffer(row.hashes, np.uint64))
                text.append(np.frombuffer(row.values, f"u{len(row.values) // len(hashes[-1])}").astype(np.int64) + before[-1])
                trained.append(np.unpackbits(np.frombuffer(row.trained, np.uint8))[:n])
                blocks.append((row.block, row.texts))
                before.append(before[-1] + n)
        if blocks:
            text, trained = np.concatenate(text), np.concatenate(trained)
            distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
            count = np.bincount(at[trained[text] == 1], minlength=len(distinct))
            sums = np.stack([np.bincount(text, (count > 0)[at], before[-1]),
                             np.bincount(text, np.log10(count + 0.5)[at], before[-1])])
            values = [sums[:, x:y].tobytes() for x, y in zip(before, before[1:])]
            yield pd.DataFrame({"block": [b for b, _ in blocks], "texts": [t for _, t in blocks], "values": values,
                                "kinds": [int((count > 0).sum()), *[0] * (len(blocks) - 1)]})

    def total(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The figures of a block's texts, and a row with the number of words that training has seen."""
        ids, sums, kinds, parts = None, None, 0, []
        for row in (row for frame in frames for row in frame.itertuples()):
            if row.kinds < 0:
                ids, sums = np.frombuffer(row.texts, np.int64), np.frombuffer(row.values, float).reshape(3, -1).copy()
            else:
                parts.append((np.frombuffer(row.texts, np.int64), np.frombuffer(row.values, float).reshape(2, -1)))
                kinds += row.kinds
        for texts, values in parts:
            sums[1:, texts] += values
        yield pd.DataFrame(dict(zip(names, [ids, False, 0, *sums])))
        yield pd.DataFrame(dict(zip(names, [[0], True, kinds, 0.0, 0.0, 0.0])))

    names = ["id", "about_words", "kinds", "tokens", "known", "log"]
    parts = (rows.mapInArrow(deal, "bucket int, block long, texts binary, hashes binary, values binary, trained binary")
             .groupBy("bucket").applyInPandas(settle, "block long, texts binary, values binary, kinds long")
             .groupBy("block").applyInPandas(total, "id long, about_words boolean, kinds long, tokens double, known double, log double")
             .groupBy("id", "about_words").agg(*[F.sum(c).alias(c) for c in names[2:]]).checkpoint())
    kinds = parts.where("about_words").agg(F.sum("kinds")).first()[0] or 0
    kinds += int((common_counts > 0).sum()) + (train_texts > 0)
    return parts.where("not about_words").select(
        F.when(F.col("id") != NULL_ID, F.col("id")).alias(id_col), F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log") - F.col("tokens") * math.log10(tokens + 0.5 * (kinds + 1))).alias("base_score"))
