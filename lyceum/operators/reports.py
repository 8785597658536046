"""Dashboard panels, example queries and top-k reports over the two marts.

Filters are literal Column predicates (case-insensitive, '%' and '_' are
ordinary characters).  Every panel is a partial/final aggregate over the
filtered mart; ordered panels carry an explicit ``position`` so the order
survives any later shuffle, and ties are broken on the remaining columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyceum.functions.numbers import avg_half_up


def _given(value: str | None) -> bool:
    return value is not None and value != ""


def _equals_ci(col: str, value: str) -> Column:
    return F.lower(F.col(col)) == F.lower(F.lit(value))


def _where_all(df: DataFrame, conditions: list[Column]) -> DataFrame:
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, conditions))


def filter_performance(mart: DataFrame, branch: str | None = None, level: str | None = None,
                       semester: str | None = None, year: str | None = None) -> DataFrame:
    """Mart rows matching every given value; NULL or '' sets no condition."""
    pairs = [("branch_name", branch), ("level_name", level), ("semester_code", semester), ("year_name", year)]
    return _where_all(mart, [_equals_ci(c, v) for c, v in pairs if _given(v)])


def filter_attendance(mart: DataFrame, student: str | None = None, day: str | None = None,
                      month: str | None = None, semester: str | None = None, year: str | None = None,
                      zone: str | None = None) -> DataFrame:
    """Mart rows whose pupil name contains ``student`` and whose labels equal the rest."""
    conds = []
    if _given(student):
        conds.append(F.lower(F.col("student_full_name_arab")).contains(F.lower(F.lit(student))))
    pairs = [("day_name", day), ("month_name", month), ("semester_code", semester),
             ("year_name", year), ("zone_description", zone)]
    conds += [_equals_ci(c, v) for c, v in pairs if _given(v)]
    return _where_all(mart, conds)


def positioned(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based ``position`` in ``order`` (for small, already aggregated frames)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- grades

def performance_kpi(rows: DataFrame) -> DataFrame:
    """Mean of stored means, mean success rate and number of fact rows."""
    return rows.agg(avg_half_up("avg_grade").alias("avg_grade"),
                    avg_half_up("success_rate").alias("success_rate"),
                    F.count(F.lit(1)).alias("total_evaluations"))


def grade_by_subject(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("content_name").agg(avg_half_up("avg_grade").alias("avg_grade"))
    return positioned(g, [F.col("avg_grade").desc(), F.col("content_name").asc()]).select(
        "position", "content_name", "avg_grade")


def grade_by_year(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("year_name").agg(avg_half_up("avg_grade").alias("avg_grade"))
    return positioned(g, [F.col("year_name").asc()]).select("position", "year_name", "avg_grade")


def grade_by_level(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("level_name").agg(avg_half_up("avg_grade").alias("avg_grade"))
    return positioned(g, [F.col("level_name").asc()]).select("position", "level_name", "avg_grade")


def success_by_branch(rows: DataFrame) -> DataFrame:
    return rows.groupBy("branch_name").agg(avg_half_up("success_rate").alias("success_rate"))


def performance_summary(fact: DataFrame) -> DataFrame:
    """Fact rows, plain means of means (as doubles) and total marks."""
    return fact.agg(F.count(F.lit(1)).alias("total_subjects"),
                    F.avg(F.col("avg_grade").cast("double")).alias("overall_avg_grade"),
                    F.avg(F.col("success_rate").cast("double")).alias("overall_success_rate"),
                    F.sum("nb_students").cast("long").alias("total_evaluations"))


def success_for_year(mart: DataFrame, year: str) -> DataFrame:
    return mart.where(F.col("year_name") == year).agg(
        F.avg(F.col("success_rate").cast("double")).alias("avg_success_rate"))


def compare_branches(mart: DataFrame, year: str, semester: str) -> DataFrame:
    g = (mart.where((F.col("year_name") == year) & (F.col("semester_code") == semester))
         .groupBy("branch_name").agg(F.avg(F.col("success_rate").cast("double")).alias("avg_success_rate")))
    return positioned(g, [F.col("avg_success_rate").desc(), F.col("branch_name").asc()]).select(
        "position", "branch_name", "avg_success_rate")


def students_by_level(fact: DataFrame, dim_level: DataFrame) -> DataFrame:
    return (fact.join(F.broadcast(dim_level.select("level_sk", "level_name")), "level_sk")
            .groupBy("level_name").agg(F.sum("nb_students").cast("long").alias("total_students")))


def top_results(mart: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` best results by pass percentage, then mean mark (a top-k report)."""
    order = [F.col("success_rate").desc(), F.col("avg_grade").desc(), F.col("content_name"),
             F.col("level_name"), F.col("branch_name"), F.col("year_name"), F.col("semester_code"),
             F.col("nb_students"), F.col("content_natural_key")]
    top = mart.orderBy(*order).limit(n)
    return positioned(top, order).select(
        "position", F.col("content_name").alias("subject"), "level_name", "branch_name", "year_name",
        "semester_code", "avg_grade", "success_rate", "nb_students")


def worst_branch(mart: DataFrame) -> DataFrame:
    g = mart.groupBy("branch_name").agg(avg_half_up("success_rate").alias("rate"))
    return g.orderBy(F.col("rate").asc(), F.col("branch_name").asc()).limit(1)


def worst_subject(mart: DataFrame) -> DataFrame:
    g = mart.groupBy("content_name").agg(avg_half_up("avg_grade").alias("grade"))
    return g.orderBy(F.col("grade").asc(), F.col("content_name").asc()).limit(1)


def performance_filter_options(dim_branch: DataFrame, dim_semester: DataFrame, dim_level: DataFrame,
                               dim_year: DataFrame) -> DataFrame:
    """The four option lists of the grade dashboard as (facet, position, value)."""
    branch = positioned(dim_branch.select(F.col("branch_name").alias("value")), [F.col("value")])
    semester = positioned(dim_semester.select(F.col("semester_code").alias("value")).distinct(),
                          [F.col("value")])
    level = positioned(dim_level.select("level_sk", F.col("level_name").alias("value")), [F.col("level_sk")])
    year = positioned(dim_year.select("year_sk", F.col("year_name").alias("value")), [F.col("year_sk")])
    parts = [("branch", branch), ("semester", semester), ("level", level), ("year", year)]
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(f).alias("facet"), "position", "value") for f, df in parts])


# ---------------------------------------------------------------- absences

def _absences() -> Column:
    """Row count times the largest nb_absence (NULL on no rows)."""
    return (F.count(F.lit(1)) * F.max("nb_absence")).cast("long")


def absence_kpi(rows: DataFrame) -> DataFrame:
    return rows.agg(_absences().alias("total_absences"))


def absences_by_weekday(rows: DataFrame) -> DataFrame:
    g = (rows.where(F.col("is_school_day") == 1).groupBy("day_name", "day_number")
         .agg(_absences().alias("absences")))
    return positioned(g, [F.col("day_number"), F.col("day_name")]).select("position", "day_name", "absences")


def absences_by_zone(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("zone_description").agg(_absences().alias("absences"))
    return positioned(g, [F.col("absences").desc(), F.col("zone_description")]).select(
        "position", "zone_description", "absences")


def absences_by_month(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("month_name", "month_number").agg(_absences().alias("absences"))
    return positioned(g, [F.col("month_number"), F.col("month_name")]).select(
        "position", "month_name", "absences")


def absences_by_rain(rows: DataFrame) -> DataFrame:
    cond = F.when(F.col("rain_flag") == 1, F.lit("Rain")).otherwise(F.lit("No Rain"))
    return rows.groupBy(cond.alias("condition")).agg(_absences().alias("absences"))


def absences_by_temp_band(rows: DataFrame) -> DataFrame:
    return rows.groupBy("temp_band").agg(_absences().alias("absences"))


WEEKDAY_COLUMNS = (("lundi", "Lundi"), ("mardi", "Mardi"), ("mercredi", "Mercredi"),
                   ("jeudi", "Jeudi"), ("vendredi", "Vendredi"), ("samedi", "Samedi"))


def absence_grid(rows: DataFrame, n: int = 20) -> DataFrame:
    """Weekday split of the ``n`` pupil names with most absences (a top-k report)."""
    sums = [F.sum(F.when(F.col("day_name") == day, F.col("nb_absence")).otherwise(0)).cast("long").alias(col)
            for col, day in WEEKDAY_COLUMNS]
    g = rows.groupBy("student_full_name_arab").agg(*sums, F.sum("nb_absence").cast("long").alias("row_total"))
    order = [F.col("row_total").desc(), F.col("student_full_name_arab")]
    top = g.orderBy(*order).limit(n)
    return positioned(top, order).select("position", "student_full_name_arab",
                                         *[c for c, _ in WEEKDAY_COLUMNS], "row_total")


def attendance_filter_options(dim_day: DataFrame, dim_month: DataFrame, dim_semester: DataFrame,
                              dim_year: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The five option lists of the attendance dashboard as (facet, position, value)."""
    day = positioned(dim_day.where(F.col("is_school_day") == 1)
                     .groupBy(F.col("day_name").alias("value")).agg(F.min("day_number").alias("n")),
                     [F.col("n"), F.col("value")])
    month = positioned(dim_month.select("month_number", F.col("month_name").alias("value")),
                       [F.col("month_number")])
    semester = positioned(dim_semester.select(F.col("semester_code").alias("value")).distinct(),
                          [F.col("value")])
    year = positioned(dim_year.select("year_sk", F.col("year_name").alias("value")), [F.col("year_sk")])
    zone = positioned(dim_zone.where(F.col("zone_description") != "Unknown Zone")
                      .select(F.col("zone_description").alias("value")), [F.col("value")])
    parts = [("day", day), ("month", month), ("semester", semester), ("year", year), ("zone", zone)]
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(f).alias("facet"), "position", "value") for f, df in parts])


def top_zones(mart: DataFrame, n: int = 5) -> DataFrame:
    g = mart.groupBy("zone_description").agg(F.sum("nb_absence").cast("long").alias("total_absences"))
    order = [F.col("total_absences").desc(), F.col("zone_description")]
    return positioned(g.orderBy(*order).limit(n), order).select("position", "zone_description", "total_absences")


def worst_zone(mart: DataFrame) -> DataFrame:
    g = mart.groupBy("zone_description").agg(_absences().alias("absences"))
    return g.orderBy(F.col("absences").desc(), F.col("zone_description")).limit(1)


def worst_month(mart: DataFrame) -> DataFrame:
    g = mart.groupBy("month_name").agg(_absences().alias("absences"))
    return g.orderBy(F.col("absences").desc(), F.col("month_name")).limit(1)


CUBE_FILTERS = ("day_name", "month_name", "semester_code", "year_name", "zone_description")


def absence_cube(mart: DataFrame) -> DataFrame:
    """Absences and rainy absences for every choice of the dashboard's five list filters.

    A filter that isn't set is NULL.  Labels that differ only in case are one
    choice, named by the first of them in text order; a NULL or empty label
    can't be chosen.  The mart is first reduced to one row per set of labels.
    """
    counts = mart.groupBy(*CUBE_FILTERS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rain_flag") == 1).alias("rainy"))
    choices = counts.select(*[F.min(F.when(F.col(c) != "", F.col(c))).over(Window.partitionBy(F.lower(c))).alias(c)
                              for c in CUBE_FILTERS], "n", "rainy")
    # One row without labels or absences keeps the total of an empty mart.
    nothing = mart.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in CUBE_FILTERS],
                                                F.lit(0).alias("n"), F.lit(0).alias("rainy"))
    cube = choices.unionByName(nothing).cube(*CUBE_FILTERS).agg(
        F.sum("n").alias("absences"), F.sum("rainy").alias("rainy_absences"), *[F.grouping(c).alias(f"any_{c}") for c in CUBE_FILTERS])
    meant = reduce(lambda a, b: a & b, [(F.col(f"any_{c}") == 1) | F.col(c).isNotNull() for c in CUBE_FILTERS])
    return cube.where(meant).select(*CUBE_FILTERS, "absences", "rainy_absences")
