"""The assistant's stored chunk index, kept up to date as knowledge documents change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from lyceum.operators.text import chunk_documents, embed_text
from lyceum.plans.storage import TableStore
from lyceum.session import checkpoint_root

CHUNKS = (StructType().add("doc_id", LongType()).add("source", StringType()).add("chunk_id", IntegerType())
          .add("text", StringType()).add("embedding", ArrayType(DoubleType())))
DIGESTS = StructType().add("doc_id", LongType()).add("source", StringType()).add("digest", StringType())


class KnowledgeIndex:
    """Chunks with their vectors, and a digest of each document that they were made from."""

    def __init__(self, spark: SparkSession, folder: str):
        checkpoint_root(spark)
        self.store = TableStore(spark, folder)

    def chunks(self) -> DataFrame:
        """The chunk table as stored."""
        return self.store.read("chunks", CHUNKS)

    def refresh(self, documents: DataFrame) -> DataFrame:
        """Make the index that of ``documents``; (doc_id, action, chunks_embedded) for old and new documents.

        ``action`` is 'added', 'removed', 'changed' (another text or source) or
        'unchanged'.  Only added and changed documents are split and embedded;
        other chunks are copied as they are, and nothing is written if no
        document differs.  Ids are unique.  The digests are stored last: after
        a failure in between, the next call does the same documents again.
        """
        digests = documents.select("doc_id", "source", F.sha2("text", 256).alias("digest"))
        now = digests.select("doc_id", F.struct("source", "digest").alias("now"))
        before = self.store.read("digests", DIGESTS).select("doc_id", F.struct("source", "digest").alias("before"))
        action = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
                  .when(F.col("now") == F.col("before"), "unchanged").otherwise("changed"))
        actions = now.join(before, "doc_id", "full").select("doc_id", action.alias("action")).checkpoint()
        differing = actions.where("action != 'unchanged'").select("doc_id")
        if differing.isEmpty():
            return actions.withColumn("chunks_embedded", F.lit(0).cast("long"))
        fresh = embed_text(chunk_documents(documents.join(differing, "doc_id", "left_semi")))
        kept = self.chunks().join(differing, "doc_id", "left_anti")
        self.store.replace("chunks", kept.unionByName(fresh))
        self.store.replace("digests", digests)
        embedded = (self.chunks().join(differing, "doc_id", "left_semi")
                    .groupBy("doc_id").agg(F.count("*").alias("chunks_embedded")))
        return actions.join(embedded, "doc_id", "left").fillna(0, ["chunks_embedded"])
