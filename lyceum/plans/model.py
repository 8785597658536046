"""Fresh builds of the grade and attendance models from the raw extracts.

These are the in-memory (lazy) versions of what the warehouse loads store;
reports and audits run on them directly when no stored warehouse is wanted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators import attendance as att
from lyceum.operators import calendar as cal
from lyceum.operators import grades as gr
from lyceum.settings import DEFAULT_CALENDAR, DEFAULT_SCALE, GradeScale, SchoolCalendar
from lyceum.sources.school import SchoolSources


@dataclass
class GradeModel:
    src: SchoolSources
    scale: GradeScale = DEFAULT_SCALE

    @cached_property
    def dims(self) -> gr.GradeDimensions:
        s = self.src
        return gr.build_grade_dimensions(s.grids, s.study_plans, s.school_periods, s.school_years, s.subjects)

    @cached_property
    def enriched(self) -> DataFrame:
        s = self.src
        return gr.enrich_grades(s.grid_lines, s.grids, s.study_plans, s.school_periods, s.school_years,
                                self.scale)

    @cached_property
    def fact(self) -> DataFrame:
        s = self.src
        return gr.fact_performance(s.grid_lines, s.grids, s.study_plans, s.school_periods, s.school_years,
                                   self.dims, self.scale)

    @cached_property
    def mart(self) -> DataFrame:
        return gr.mart_performance(self.fact, self.dims)


@dataclass
class AttendanceModel:
    spark: SparkSession
    src: SchoolSources
    calendar: SchoolCalendar = DEFAULT_CALENDAR

    @cached_property
    def year(self) -> DataFrame:
        return gr.dim_year(self.src.school_years)

    @cached_property
    def semester(self) -> DataFrame:
        return gr.dim_semester(self.src.school_periods, self.year)

    @cached_property
    def month(self) -> DataFrame:
        return cal.dim_month(self.spark, self.semester)

    @cached_property
    def week(self) -> DataFrame:
        return cal.dim_week(self.spark, self.month, self.calendar)

    @cached_property
    def day(self) -> DataFrame:
        return cal.dim_day(self.spark, self.week, self.calendar)

    @cached_property
    def zone(self) -> DataFrame:
        return att.dim_zone(self.src.zones)

    @cached_property
    def student(self) -> DataFrame:
        return att.dim_student(self.src.students, self.src.zones, self.zone)

    @cached_property
    def pupils(self) -> DataFrame:
        return att.pupil_members(self.src.students, self.src.zones, self.zone)

    @cached_property
    def inputs(self) -> att.AbsenceInputs:
        school = cal.school_days(self.spark, self.calendar).withColumn("is_school_day", F.lit(1))
        return att.prepare_absences(self.spark, self.src.presence_journal, school)

    @cached_property
    def window(self):
        return att.clamp_window(self.inputs.journal, self.calendar)

    @cached_property
    def weather(self) -> DataFrame:
        lo, hi = self.window
        return att.dim_weather(self.src.weather_days, lo, hi)

    @cached_property
    def rows(self) -> DataFrame:
        """Absence rows by natural values (no pupil numbering), for the mart and analyses."""
        return att.fact_absence_rows(self.spark, self.inputs, self.pupils, self.weather)

    @cached_property
    def fact(self) -> DataFrame:
        keyed = att.fact_absence_rows(self.spark, self.inputs, self.student, self.weather)
        return keyed.select(*att.FACT_ABSENCE_COLUMNS)

    @cached_property
    def labels(self) -> DataFrame:
        return att.calendar_labels(self.day, self.week, self.month, self.semester, self.year)

    @cached_property
    def mart(self) -> DataFrame:
        return att.mart_attendance_from_rows(self.rows, self.zone, self.weather, self.labels)


def span_weeks(model: AttendanceModel) -> list[tuple[int, str]]:
    """(day_sk, week_code) of every span day; bounded by the calendar."""
    span_sks = [sk for sk, _ in model.inputs.span]
    rows = (model.day.where(F.col("day_sk").isin(span_sks))
            .join(model.week.select("week_sk", "week_code"), "week_sk")
            .select("day_sk", "week_code").collect())
    return sorted((r["day_sk"], r["week_code"]) for r in rows)


def span_rain(model: AttendanceModel) -> list[tuple[int, int]]:
    """(day_sk, rain_flag) of every span day, as the absence fact attaches weather."""
    members = model.weather.select("weather_sk", "weather_date", "weather_condition", "rain_flag").collect()
    by_date = {r["weather_date"]: r["rain_flag"] for r in members if r["weather_date"] is not None}
    fallback_keys = [r["weather_sk"] for r in members if r["weather_condition"] == att.WEATHER_FALLBACK_CONDITION]
    fallback_key = min(fallback_keys) if fallback_keys else 1
    by_key = {r["weather_sk"]: r["rain_flag"] for r in members}
    fallback_flag = by_key.get(fallback_key, 0)
    return [(sk, by_date.get(d, fallback_flag)) for sk, d in model.inputs.span]
