"""How hard assessments are, whoever sat them.

Every mark is modelled as its pupil's ability plus its assessment's level, with
the least sum of squared errors over all marks.  The mean mark of an assessment
sat by strong pupils is thereby lowered, that of one sat by weak pupils raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.operators.grades import clean_grades
from lyceum.settings import DEFAULT_SCALE, GradeScale


def assessment_difficulty(grid_lines: DataFrame, scale: GradeScale = DEFAULT_SCALE, tolerance: float = 1e-8) -> DataFrame:
    """(grid, marks, raw_mean, adjusted_mean) of every assessment with a valid mark of a known pupil.

    Assessments that share pupils, directly or through others, form a group.
    In each group ``adjusted_mean``, weighted by marks, averages to the mean mark.

    With the abilities eliminated, the levels solve a sparse linear system, one
    row per assessment.  Conjugate gradients start at the raw means, which sets
    each group's average, and stop once no level misses its equation by more
    than ``tolerance`` per mark.  A step is two joins of the marks, summed per
    pupil and per assessment; only a few sums over all rows reach the driver.
    """
    marks = (clean_grades(grid_lines, scale).where("student IS NOT NULL AND content_evaluation_grid IS NOT NULL")
             .groupBy("student", F.col("content_evaluation_grid").alias("grid"))
             .agg(F.count("*").alias("n"), F.sum(F.col("grade").cast("double")).alias("total")).checkpoint())
    levels = marks.groupBy("grid").agg(F.sum("n").alias("marks"), F.sum("total").alias("total"))
    # Every step shuffles the marks, so short numbers stand for pupils and assessments; checkpoints fix them.
    levels = levels.select("grid", F.monotonically_increasing_id().alias("g"), "marks",
                           (F.col("total") / F.col("marks")).alias("raw_mean")).checkpoint()
    numbers = marks.select("student").distinct().withColumn("p", F.monotonically_increasing_id()).checkpoint()
    # What a pupil's marks lie above the raw means of their assessments is the first error.
    above = (marks.join(levels, "grid").join(numbers, "student")
             .select("p", "g", "n", (F.col("total") - F.col("n") * F.col("raw_mean")).alias("above")).checkpoint())
    marks = above.select("p", "g", "n")

    def pupil_part(values: DataFrame) -> DataFrame:
        """For each assessment, the sum over its marks of their pupil's mean ``value``."""
        pupils = marks.join(values, "g").groupBy("p").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
        return marks.join(pupils, "p").groupBy("g").agg(F.sum(F.col("n") * F.col("mean")).alias("pupils"))

    pupils = above.groupBy("p").agg((F.sum("above") / F.sum("n")).alias("mean"))
    error = marks.join(pupils, "p").groupBy("g").agg((-F.sum(F.col("n") * F.col("mean"))).alias("error"))
    state = levels.join(error, "g").select("g", "marks", F.col("raw_mean").alias("level"), "error",
                                           (F.col("error") / F.col("marks")).alias("step"))
    while True:
        change = pupil_part(state.select("g", F.col("step").alias("value")))
        state = state.join(change, "g").withColumn("change", F.col("marks") * F.col("step") - F.col("pupils")).drop("pupils").checkpoint()
        size, slope, cross, square, worst = state.agg(
            F.sum(F.col("error") ** 2 / F.col("marks")), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("error") * F.col("change") / F.col("marks")), F.sum(F.col("change") ** 2 / F.col("marks")),
            F.max(F.abs(F.col("error")) / F.col("marks"))).first()
        if not worst or worst <= tolerance or slope <= 0:
            return (levels.join(state.select("g", F.col("level").alias("adjusted_mean")), "g")
                    .select("grid", "marks", "raw_mean", "adjusted_mean"))
        length = size / slope
        left = max(0.0, size - 2 * length * cross + length ** 2 * square)
        error = F.col("error") - length * F.col("change")
        state = state.select("g", "marks", (F.col("level") + length * F.col("step")).alias("level"),
                             error.alias("error"), (error / F.col("marks") + left / size * F.col("step")).alias("step"))
