"""Clean a table of documents for training, stage by stage, and encode what is left.

Each stage takes all documents that the one before kept and returns them with
the same columns; the last one returns their tokens.  ``run`` stores every
stage's result in the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lyceum.llm import decontamination, exact_dedup, language_id, near_dedup, sentence_pieces
from lyceum.llm.texts import bound_batches
from lyceum.session import checkpoint_root, fresh_folder


def _prepare(spark: SparkSession) -> None:
    checkpoint_root(spark)
    bound_batches(spark)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letters."""
    _prepare(spark)
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal up to ASCII case."""
    _prepare(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % or more shared five-word shingles."""
    _prepare(spark)
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited in at most a fifth of its bytes."""
    _prepare(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, checked by decoding."""
    _prepare(spark)
    vocabulary = sentence_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encode(docs.select("doc_id", "text"), vocabulary).select("row.doc_id", "tokens", "n_tokens")


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
