"""One function per corpus job: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm import (
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    periodic_runs,
    ppm,
    repeated_passages,
    sentence_pieces,
    sharding,
    toxicity,
    word_scores,
)
from lyceum.llm.texts import bound_batches
from lyceum.session import checkpoint_root

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other up to ASCII case, and which one stays."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous training shards with near-equal byte sizes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1, by the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 3) == 1
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 1 of 3 is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_switches")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Context-model and unigram log-probabilities of every document; fold 1 of 5 is held out of training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold("doc_id", 5) == 1)
    scores = ppm.score(docs, "not held_out").groupBy("doc_id").agg(F.sum("score").alias("score"))
    base = word_scores.score(docs, "not held_out")
    return (base.join(scores, base["doc_id"].eqNullSafe(scores["doc_id"])).drop(scores["doc_id"])
            .select("doc_id", (_fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document; each text is decoded again and compared with its source."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), sentence_pieces.read_vocabulary(path))
    return encoded.select("row.doc_id", "tokens", "n_tokens")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % or more shared three-word shingles."""
    return near_dedup.near_groups(_table(spark, folder, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, edited in at most a fifth of its bytes."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere too."""
    bound_batches(spark)
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of half as many words again as all documents hold, sources weighted 5, 2, 1 in turn, at most two passes each."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, epochs=2)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the longest one, and digests of all runs and of the text without repeats."""
    checkpoint_root(docs.sparkSession)
    found = periodic_runs.find_runs(docs)
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as size, r.start as start, r.period as period)))")
    listed = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.size")).alias("length"),
        F.col("top.period").alias("period"), F.expr("-top.size * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
