"""Grade side of the warehouse: clean marks, five dimensions, the fact and its mart.

Marks are cleaned once, then everything that decides where a mark belongs
(level, branch, term, year) is computed on the assessment (grid) rows, which
are far fewer than marks.  The fact aggregates marks per assessment first, so
the large mark table shuffles only partial sums and a school-wide exam with a
tenth of all marks never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyceum.functions.numbers import lenient_number, round_half_even
from lyceum.functions.rules import UNKNOWN, classify_branch, classify_level, normalize_semester
from lyceum.functions.text import strip_ws
from lyceum.operators.keys import dense_keys
from lyceum.settings import DEFAULT_SCALE, GradeScale


def clean_grades(grid_lines: DataFrame, scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Valid marks: typed text parsed as a plain number inside the mark range.

    Returns oid, content_evaluation_grid, student, grade.  Rows with a NULL
    grid or student are kept; the later joins decide about them.
    """
    grade = lenient_number(F.col("note"))
    return (grid_lines.select("oid", "content_evaluation_grid", "student", grade.alias("grade"))
            .where(F.col("grade").between(scale.low, scale.high)))


def classified_plans(study_plans: DataFrame) -> DataFrame:
    """Every study plan with its derived level_name and branch_name."""
    return study_plans.select(
        "oid", "school_level", "description",
        classify_level(F.col("description")).alias("level_name"),
        classify_branch(F.col("description")).alias("branch_name"))


def level_plans(study_plans: DataFrame) -> DataFrame:
    """Per school_level, the classification of its smallest-oid described plan."""
    described = classified_plans(study_plans).where(
        F.col("description").isNotNull() & F.col("school_level").isNotNull())
    first = described.groupBy("school_level").agg(
        F.min(F.struct("oid", "level_name", "branch_name")).alias("p"))
    return first.select("school_level", F.col("p.level_name").alias("level_name"),
                        F.col("p.branch_name").alias("branch_name"))


def term_periods(school_periods: DataFrame, school_years: DataFrame) -> DataFrame:
    """Periods with their term code, restricted to periods of a known school year."""
    years = school_years.select(F.col("oid").alias("current_school_year")).distinct()
    return (school_periods
            .select(F.col("oid").alias("period"), "current_school_year",
                    normalize_semester(F.col("name")).alias("semester_code"))
            .join(F.broadcast(years), "current_school_year", "left_semi")
            .withColumnRenamed("current_school_year", "year_natural_key"))


def placed_grids(grids: DataFrame, study_plans: DataFrame, school_periods: DataFrame,
                 school_years: DataFrame) -> DataFrame:
    """Assessments that marks can be attached to, with level, branch, term and year.

    Drops grids with a NULL level or subject, a level without a described plan,
    an 'Unknown' level or branch, or a period of no known year.  An 'Unknown'
    term code is kept here.
    """
    plans = level_plans(study_plans).where(
        (F.col("level_name") != UNKNOWN) & (F.col("branch_name") != UNKNOWN))
    return (grids.where(F.col("school_level").isNotNull() & F.col("content").isNotNull())
            .select(F.col("oid").alias("grid"), "school_level", "school_year_period", "content")
            .join(F.broadcast(plans), "school_level")
            .join(F.broadcast(term_periods(school_periods, school_years)),
                  F.col("school_year_period") == F.col("period"))
            .select("grid", "content", "level_name", "branch_name", "semester_code", "year_natural_key"))


def enrich_grades(grid_lines: DataFrame, grids: DataFrame, study_plans: DataFrame,
                  school_periods: DataFrame, school_years: DataFrame,
                  scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Every valid mark that can be placed, with its subject, level, branch, term and year.

    Returns oid, student, content, level_name, branch_name, semester_code,
    year_natural_key, grade.  The mark-to-grid join is a shuffle join whose
    skewed side AQE splits; the grid side is pre-filtered to placeable rows.
    """
    marks = clean_grades(grid_lines, scale)
    placed = placed_grids(grids, study_plans, school_periods, school_years)
    return (marks.join(placed, marks["content_evaluation_grid"] == placed["grid"])
            .select("oid", "student", "content", "level_name", "branch_name", "semester_code",
                    "year_natural_key", "grade"))


# ---------------------------------------------------------------- dimensions

def dim_year(school_years: DataFrame) -> DataFrame:
    """One member per (oid, description), keyed in natural-key order."""
    members = school_years.select(F.col("oid").alias("year_natural_key"),
                                  F.col("description").alias("year_name")).distinct()
    return dense_keys(members, [F.col("year_natural_key"), F.col("year_name").asc_nulls_first()],
                      "year_sk").select("year_sk", "year_natural_key", "year_name")


def semester_members(school_periods: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """Distinct (year_sk, semester_code) of the periods, without keys."""
    return (school_periods
            .select(normalize_semester(F.col("name")).alias("semester_code"),
                    F.col("current_school_year").alias("year_natural_key"))
            .where(F.col("semester_code") != UNKNOWN)
            .join(F.broadcast(dim_year_df.select("year_sk", "year_natural_key")), "year_natural_key")
            .select("semester_code", "year_sk").distinct())


def dim_semester(school_periods: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """One member per school year and term code, keyed by (year_sk, code)."""
    members = semester_members(school_periods, dim_year_df)
    return dense_keys(members, ["year_sk", "semester_code"], "semester_sk").select(
        "semester_sk", "semester_code", "year_sk")


def level_members(study_plans: DataFrame) -> DataFrame:
    """Distinct level names of described plans with their natural key, without keys."""
    plans = classified_plans(study_plans).where(F.col("description").isNotNull())
    with_level = F.when(F.col("school_level").isNotNull(), F.struct("oid", "school_level"))
    return (plans.where(F.col("level_name") != UNKNOWN)
            .groupBy("level_name")
            .agg(F.min(with_level).alias("p"))
            .select(F.col("p.school_level").alias("level_natural_key"), "level_name"))


def dim_level(study_plans: DataFrame) -> DataFrame:
    """Level dimension keyed in level-name order."""
    return dense_keys(level_members(study_plans), ["level_name"], "level_sk").select(
        "level_sk", "level_natural_key", "level_name")


def branch_members(study_plans: DataFrame) -> DataFrame:
    plans = classified_plans(study_plans).where(F.col("description").isNotNull())
    return plans.where(F.col("branch_name") != UNKNOWN).select("branch_name").distinct()


def dim_branch(study_plans: DataFrame) -> DataFrame:
    """Branch dimension keyed in branch-name order."""
    return dense_keys(branch_members(study_plans), ["branch_name"], "branch_sk").select(
        "branch_sk", "branch_name")


def content_members(grids: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects used by at least one assessment, with a readable name."""
    used = grids.where(F.col("content").isNotNull()).select(
        F.col("content").alias("content_natural_key")).distinct()
    names = subjects.select(
        F.col("oid").alias("content_natural_key"),
        strip_ws(F.coalesce(F.col("description2"), F.col("description"))).alias("name"))
    named = used.join(F.broadcast(names), "content_natural_key", "left")
    readable = F.col("name").isNotNull() & (F.length("name") >= 3)
    return named.select(
        "content_natural_key",
        F.when(readable, F.col("name")).otherwise(F.col("content_natural_key")).alias("content_name"))


def dim_content(grids: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subject dimension keyed in natural-key order."""
    return dense_keys(content_members(grids, subjects), ["content_natural_key"], "content_sk").select(
        "content_sk", "content_natural_key", "content_name")


@dataclass
class GradeDimensions:
    year: DataFrame
    semester: DataFrame
    level: DataFrame
    branch: DataFrame
    content: DataFrame


def build_grade_dimensions(grids: DataFrame, study_plans: DataFrame, school_periods: DataFrame,
                           school_years: DataFrame, subjects: DataFrame) -> GradeDimensions:
    """The five grade dimensions of a fresh build."""
    year = dim_year(school_years)
    return GradeDimensions(year=year, semester=dim_semester(school_periods, year),
                           level=dim_level(study_plans), branch=dim_branch(study_plans),
                           content=dim_content(grids, subjects))


# ---------------------------------------------------------------- fact and mart

FACT_KEYS = ("content_sk", "level_sk", "branch_sk", "semester_sk")


def grid_totals(grid_lines: DataFrame, scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Per assessment: sum of valid grades, number of marks and of passing marks."""
    marks = clean_grades(grid_lines, scale)
    return marks.groupBy(F.col("content_evaluation_grid").alias("grid")).agg(
        F.sum("grade").alias("grade_sum"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("grade") >= scale.pass_mark).alias("n_pass"))


def keyed_grids(placed: DataFrame, dims: GradeDimensions) -> DataFrame:
    """Placed assessments with the four fact keys; grids of no known term drop."""
    sem = (dims.semester.join(F.broadcast(dims.year.select("year_sk", "year_natural_key")), "year_sk")
           .select("semester_sk", "semester_code", "year_natural_key"))
    return (placed
            .join(F.broadcast(dims.content.select("content_sk", F.col("content_natural_key").alias("content"))),
                  "content")
            .join(F.broadcast(dims.level.select("level_sk", "level_name")), "level_name")
            .join(F.broadcast(dims.branch.select("branch_sk", "branch_name")), "branch_name")
            .join(F.broadcast(sem), ["semester_code", "year_natural_key"])
            .select("grid", *FACT_KEYS))


def figures(grade_sum, n, n_pass) -> list:
    """avg_grade, success_rate (rounded half even) and nb_students from totals."""
    avg = round_half_even(grade_sum / n, 2).cast("decimal(5,2)")
    rate = round_half_even(n_pass / n * F.lit(100.0), 2).cast("decimal(5,2)")
    return [avg.alias("avg_grade"), rate.alias("success_rate"), n.cast("long").alias("nb_students")]


def fact_performance(grid_lines: DataFrame, grids: DataFrame, study_plans: DataFrame,
                     school_periods: DataFrame, school_years: DataFrame, dims: GradeDimensions,
                     scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Mean mark, pass percentage and mark count per (subject, level, branch, term).

    Marks are summed per assessment before they meet the assessments, then
    per fact key, so both shuffles carry partial sums only.
    """
    placed = placed_grids(grids, study_plans, school_periods, school_years)
    return fact_rows(grid_lines, keyed_grids(placed, dims), scale)


def fact_rows(grid_lines: DataFrame, keyed: DataFrame, scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Fact rows of the given assessments, which carry their fact keys."""
    totals = grid_totals(grid_lines, scale).join(keyed, "grid")
    agg = totals.groupBy(*FACT_KEYS).agg(F.sum("grade_sum").alias("s"), F.sum("n").alias("n"),
                                          F.sum("n_pass").alias("p"))
    return agg.select(*FACT_KEYS, *figures(F.col("s"), F.col("n"), F.col("p")))


MART_PERFORMANCE_COLUMNS = ("year_natural_key", "year_name", "semester_code", "level_name",
                            "branch_name", "content_natural_key", "content_name",
                            "avg_grade", "success_rate", "nb_students")


RESULT_KEYS = ("year_natural_key", "semester_code", "level_name", "branch_name", "content_natural_key")
RESULT_FIGURES = ("avg_grade", "success_rate", "nb_students")


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of one performance mart whose figures differ in a later one, with old and new figures.

    Results that only one of the two holds are not listed.
    """
    old = before.select(*[F.col(c).alias(f"_{c}") for c in RESULT_KEYS], "content_name",
                        *[F.col(c).alias(f"old_{c}") for c in RESULT_FIGURES])
    new = after.select(*RESULT_KEYS, *[F.col(c).alias(f"new_{c}") for c in RESULT_FIGURES])
    same = reduce(and_, [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in RESULT_KEYS])
    changed = reduce(or_, [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in RESULT_FIGURES])
    return old.join(new, same).where(changed).select(*RESULT_KEYS, "content_name", *[f"{age}_{c}" for c in RESULT_FIGURES for age in ("old", "new")])


def mart_performance(fact: DataFrame, dims: GradeDimensions) -> DataFrame:
    """Each fact row labelled by its members; the year is reached through the term."""
    return (fact
            .join(F.broadcast(dims.content), "content_sk")
            .join(F.broadcast(dims.level), "level_sk")
            .join(F.broadcast(dims.branch), "branch_sk")
            .join(F.broadcast(dims.semester), "semester_sk")
            .join(F.broadcast(dims.year), "year_sk")
            .select(*MART_PERFORMANCE_COLUMNS))
