"""Left-out rows, with what the loads count, make up the whole source tables."""

import datetime as dt

from pyspark.sql import functions as F
from lyceum.plans import jobs
from lyceum.sources.school import SchoolSources


def test_marks_are_counted_or_rejected(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    first = sorted(map(tuple, jobs.rejected_source_rows(spark, root, str(tmp_path)).collect()))
    assert first == sorted(map(tuple, jobs.rejected_source_rows(spark, root, str(tmp_path)).collect()))
    assert len({row[:2] for row in first}) == len(first)
    counted = jobs.fact_performance(spark, root).agg(F.sum("nb_students")).first()[0]
    assert counted + sum(name == "grid_lines" for name, _, _ in first) == SchoolSources(spark, root).grid_lines.count()
