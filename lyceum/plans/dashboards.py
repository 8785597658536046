"""Dashboard requests and the suggestion digest, each as one DataFrame.

A dashboard request computes all its panels in a single pass over the
filtered mart with grouping sets; ``grouping_id`` names the panel.  The
option lists come from the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyceum.functions.numbers import avg_half_up
from lyceum.operators import reports as rp


def _with_totals(panels: DataFrame, totals: dict[str, float | None]) -> DataFrame:
    """The panels with a row for each total, also where a filter matches nothing."""
    spark = panels.sparkSession
    rows = spark.createDataFrame([(name, None, None, value, None) for name, value in totals.items()],
                                 "panel string, position int, label string, value double, second_value double")
    return (panels.unionByName(rows).groupBy("panel", "position", "label")
            .agg(F.max("value").alias("value"), F.max("second_value").alias("second_value")))


def performance_panels(rows: DataFrame) -> DataFrame:
    """KPI, row count, subject, year and level means and branch success in one grouping-sets pass."""
    g = rows.groupingSets([["content_name"], ["year_name"], ["level_name"], ["branch_name"], []],
                          "content_name", "year_name", "level_name", "branch_name").agg(
        avg_half_up("avg_grade").cast("double").alias("grade"), avg_half_up("success_rate").cast("double").alias("rate"),
        F.count(F.lit(1)).cast("double").alias("rows"), F.grouping_id().alias("gid"))

    def cell(panel: str, value: str, second: Column = F.lit(None).cast("double")) -> Column:
        return F.struct(F.lit(panel).alias("panel"), F.col(value).alias("value"), second.alias("second_value"))

    cells = (F.when(F.col("gid") == 7, F.array(cell("by_subject", "grade"))).when(F.col("gid") == 11, F.array(cell("by_year", "grade")))
             .when(F.col("gid") == 13, F.array(cell("by_level", "grade"))).when(F.col("gid") == 14, F.array(cell("by_branch", "rate")))
             .otherwise(F.array(cell("kpi", "grade", F.col("rate")), cell("kpi_rows", "rows"))))
    out = g.select(F.coalesce("content_name", "year_name", "level_name", "branch_name").alias("label"), F.inline(cells))
    # Subjects are listed best first, years and levels by name.
    best_first = F.when(F.col("panel") == "by_subject", -F.col("value")).asc_nulls_last()
    place = F.row_number().over(Window.partitionBy("panel").orderBy(best_first, "label"))
    position = F.when(F.col("panel").isin("by_subject", "by_year", "by_level"), place)
    return _with_totals(out.select("panel", position.alias("position"), "label", "value", "second_value"),
                        {"kpi": None, "kpi_rows": 0.0})


def performance_dashboard(rows: DataFrame, options: DataFrame) -> DataFrame:
    opts = options.select(F.concat(F.lit("option_"), "facet").alias("panel"), "position",
                          F.col("value").alias("label"), F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("double").alias("second_value"))
    return performance_panels(rows).unionByName(opts)


def attendance_panels(rows: DataFrame) -> DataFrame:
    """Total, weekday, zone, month, rain and temperature panels in one grouping-sets pass."""
    rain = F.when(F.col("rain_flag") == 1, F.lit("Rain")).otherwise(F.lit("No Rain"))
    src = rows.withColumn("condition", rain)
    school = F.when(F.col("is_school_day") == 1, F.col("nb_absence"))
    g = src.groupingSets([["day_name", "day_number"], ["zone_description"], ["month_name", "month_number"],
                          ["condition"], ["temp_band"], []],
                         "day_name", "day_number", "zone_description", "month_name", "month_number",
                         "condition", "temp_band").agg(
        (F.count(F.lit(1)) * F.max("nb_absence")).alias("absences"),
        (F.count(school) * F.max(school)).alias("school_absences"), F.grouping_id().alias("gid"))
    panel = (F.when(F.col("gid") == 0b0011111, "by_weekday").when(F.col("gid") == 0b1101111, "by_zone")
             .when(F.col("gid") == 0b1110011, "by_month").when(F.col("gid") == 0b1111101, "by_rain")
             .when(F.col("gid") == 0b1111110, "by_temp_band").otherwise("total"))
    label = F.coalesce("day_name", "zone_description", "month_name", "condition", "temp_band")
    value = F.when(panel == "by_weekday", F.col("school_absences")).otherwise(F.col("absences"))
    cells = (g.select(panel.alias("panel"), F.coalesce("day_number", "month_number").alias("number"), label.alias("label"),
                      value.cast("double").alias("value"), F.lit(None).cast("double").alias("second_value"))
             .where((F.col("panel") != "by_weekday") | F.col("value").isNotNull()))
    # Weekdays and months are listed in calendar order, zones by most absences.
    most_first = F.when(F.col("panel") == "by_zone", -F.col("value")).asc_nulls_last()
    place = F.row_number().over(Window.partitionBy("panel").orderBy(most_first, "number", "label"))
    position = F.when(F.col("panel").isin("by_weekday", "by_zone", "by_month"), place)
    return _with_totals(cells.select("panel", position.alias("position"), "label", "value", "second_value"), {"total": None})


def attendance_dashboard(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Panels as rows; ``grid`` has the totals of its 20 pupils and ``grid_<weekday>`` their split."""
    columns = {"grid": "row_total"} | {f"grid_{c}": c for c, _ in rp.WEEKDAY_COLUMNS}
    cells = F.array(*[F.struct(F.lit(panel).alias("panel"), F.col(c).cast("double").alias("value"))
                      for panel, c in columns.items()])
    grid = (rp.absence_grid(rows).select("position", F.col("student_full_name_arab").alias("label"), F.inline(cells))
            .select("panel", "position", "label", "value", F.lit(None).cast("double").alias("second_value")))
    opts = options.select(F.concat(F.lit("option_"), "facet").alias("panel"), "position",
                          F.col("value").alias("label"), F.lit(None).cast("double").alias("value"),
                          F.lit(None).cast("double").alias("second_value"))
    return reduce(DataFrame.unionByName, [attendance_panels(rows), grid, opts])


def suggestion_digest(mart_perf: DataFrame, mart_att: DataFrame) -> DataFrame:
    """One row summarising both marts for a suggestion request (also when they are empty).

    Each mart feeds several summaries, so it is materialised once in the
    checkpoint folder and read back instead of being rebuilt per summary.
    """
    spark = mart_perf.sparkSession
    mart_perf, mart_att = mart_perf.checkpoint(), mart_att.checkpoint()
    base = spark.range(1).select(F.lit(0).alias("_k"))

    def one(df: DataFrame) -> DataFrame:
        return df.withColumn("_k", F.lit(0))

    perf = one(mart_perf.agg(F.coalesce(avg_half_up("avg_grade"), F.lit(0).cast("decimal(5,2)")).alias("avg_grade"),
                             F.coalesce(avg_half_up("success_rate"), F.lit(0).cast("decimal(5,2)"))
                             .alias("avg_success_rate")))
    wb = one(rp.worst_branch(mart_perf).select(F.col("branch_name").alias("worst_branch_name"),
                                               F.col("rate").alias("worst_branch_rate")))
    ws = one(rp.worst_subject(mart_perf).select(F.col("content_name").alias("worst_subject_name"),
                                                F.col("grade").alias("worst_subject_grade")))
    total = one(rp.absence_kpi(mart_att).select(F.coalesce("total_absences", F.lit(0)).cast("long")
                                                .alias("total_absences")))
    wz = one(rp.worst_zone(mart_att).select(F.col("zone_description").alias("worst_zone_name"),
                                            F.col("absences").alias("worst_zone_absences")))
    wm = one(rp.worst_month(mart_att).select(F.col("month_name").alias("worst_month_name"),
                                             F.col("absences").alias("worst_month_absences")))
    label = F.when(F.col("condition") == "Rain", F.lit("Pluie")).otherwise(F.lit("Sans pluie"))
    rain = one(rp.absences_by_rain(mart_att)
               .select(F.struct(label.alias("l"), F.col("absences").alias("n")).alias("p"))
               .agg(F.nullif(F.array_join(F.transform(F.sort_array(F.collect_list("p")),
                                                      lambda p: F.concat(p["l"], F.lit(": "), p["n"].cast("string"))), ", "),
                             F.lit("")).alias("rain_impact")))
    out = base
    for part in (perf, wb, ws, total, wz, wm, rain):
        out = out.join(F.broadcast(part), "_k", "left")
    return out.select("avg_grade", "avg_success_rate", "worst_branch_name", "worst_branch_rate",
                      "worst_subject_name", "worst_subject_grade", "total_absences", "worst_zone_name",
                      "worst_zone_absences", "worst_month_name", "worst_month_absences", "rain_impact")
