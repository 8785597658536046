"""Streaming jobs: restarts from a checkpoint neither lose nor repeat rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lyceum.sources.school import SCHEMAS


def journal_rows(spark, rows):
    ts = dt.datetime
    return spark.createDataFrame([(o, s, ts(*d) if d else None, ts(*d) if d else None) for o, s, d in rows],
                                 SCHEMAS["presence_journal"])


def test_grade_upsert_restart_equals_batch_fact(spark, data_dir):
    from lyceum.operators import grades as gr
    from lyceum.plans.warehouse import Warehouse
    from lyceum.sources.school import SchoolSources
    from lyceum.streaming import grades as sg

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = SchoolSources(spark, f"{data_dir}/sf0.001")
    lines = src.grid_lines.withColumn("_part", F.when(F.col("modified_on") < F.lit("2020-01-01")
                                                      .cast("timestamp_ntz"), 1).otherwise(2))
    lines.where("_part = 1").drop("_part").coalesce(1).write.parquet(f"{base}/landing/0001")
    wh = Warehouse(spark, f"{base}/warehouse")
    sg.grade_upsert_stream(sg.marks_stream(spark, f"{base}/landing/*"), src, wh, f"{base}/marks", f"{base}/ckpt")
    lines.where("_part = 2").drop("_part").coalesce(1).write.parquet(f"{base}/landing/0002")
    sg.grade_upsert_stream(sg.marks_stream(spark, f"{base}/landing/*"), src, wh, f"{base}/marks", f"{base}/ckpt")
    # Edits made up for the test: every third mark is sent again with another value.
    edited = src.grid_lines.withColumn("_edit", F.crc32("oid") % 3 == 0).withColumn(
        "note", F.when(F.col("_edit"), F.when(F.crc32("oid") % 2 == 0, "abs").otherwise("7,5")).otherwise(F.col("note")))
    edited.where("_edit").drop("_edit").coalesce(1).write.parquet(f"{base}/landing/0003")
    sg.grade_upsert_stream(sg.marks_stream(spark, f"{base}/landing/*"), src, wh, f"{base}/marks", f"{base}/ckpt")
    stored = sorted(tuple(r) for r in wh.mart_performance().collect())
    dims = gr.build_grade_dimensions(src.grids, src.study_plans, src.school_periods, src.school_years,
                                     src.subjects)
    fact = gr.fact_performance(edited.drop("_edit"), src.grids, src.study_plans, src.school_periods, src.school_years,
                               dims)
    batch = sorted(tuple(r) for r in gr.mart_performance(fact, dims).collect())
    assert stored == batch
