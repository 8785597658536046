"""Streaming upsert of the performance fact as new or edited marks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lyceum.operators import grades as gr
from lyceum.plans.warehouse import Warehouse
from lyceum.settings import DEFAULT_SCALE, GradeScale
from lyceum.sources.school import SCHEMAS, SchoolSources
from lyceum.streaming.journal import _run


def marks_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Mark rows (grid_lines) as a stream of the Parquet files arriving in ``landing``."""
    return (spark.readStream.schema(SCHEMAS["grid_lines"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def latest_marks(seen: DataFrame) -> DataFrame:
    """The last edit of every mark; of equal edit times the one that arrived last."""
    columns = SCHEMAS["grid_lines"].fieldNames()
    return (seen.groupBy("oid")
            .agg(F.max_by(F.struct(*columns), F.struct("modified_on", "batch_id")).alias("mark"))
            .select("mark.*"))


def grade_upsert_stream(stream: DataFrame, src: SchoolSources, warehouse: Warehouse, marks_sink: str,
                        checkpoint: str, scale: GradeScale = DEFAULT_SCALE) -> StreamingQuery:
    """Recompute every fact row touched by new or edited marks and replace it in the stored fact.

    Each micro-batch stores its marks in its own folder of ``marks_sink``,
    overwritten on a replay.  A fact row is touched when any version of an
    arriving mark belongs to it, so a mark that moved or became invalid leaves
    its old row.  Touched rows are computed anew from the last version of every
    mark seen so far; a row without marks disappears.
    """
    warehouse.ensure_tables()
    warehouse.load_grade_dimensions(src)
    placed = gr.placed_grids(src.grids, src.study_plans, src.school_periods, src.school_years)
    keyed = gr.keyed_grids(placed, warehouse.grade_dimensions()).checkpoint()
    keys = list(gr.FACT_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{marks_sink}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        seen = spark.read.parquet(marks_sink)
        arrived = spark.read.schema(SCHEMAS["grid_lines"]).parquet(own).select("oid")
        grids = (seen.join(arrived, "oid", "left_semi")
                 .select(F.col("content_evaluation_grid").alias("grid")).distinct())
        touched = keyed.join(grids, "grid", "left_semi").select(*keys).distinct().checkpoint()
        changed = gr.fact_rows(latest_marks(seen), keyed.join(touched, keys, "left_semi"), scale)
        kept = warehouse.table("fact_performance").join(touched, keys, "left_anti")
        warehouse.replace_table("fact_performance", kept.unionByName(changed))

    return _run(stream.writeStream.outputMode("append").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
