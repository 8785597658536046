"""The stored warehouse: 11 dimensions, 2 facts and 2 marts, with insert-only loads.

* Dimensions are merged on their natural (load) keys: stored members keep
  their surrogate keys, new members are numbered from the stored maximum
  plus one in natural-key order, and facts are keyed against the merged
  dimension.  Reruns therefore add nothing.
* fact_performance is insert-only on its four keys.
* dim_day and fact_absence are replaced in full on every run, after the new
  rows are written (see ``TableStore``).
* The marts are rewritten from the stored tables after both loads succeed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from lyceum.operators import attendance as att
from lyceum.operators import calendar as cal
from lyceum.operators import grades as gr
from lyceum.operators.keys import dense_keys, distributed_dense_keys
from lyceum.plans.storage import TableStore
from lyceum.settings import DEFAULT_CALENDAR, DEFAULT_SCALE, GradeScale, SchoolCalendar
from lyceum.sources.school import SchoolSources


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


S, I, L, D, DT = StringType(), IntegerType(), LongType(), DoubleType(), DateType()
DEC = DecimalType(5, 2)

TABLES: dict[str, StructType] = {
    "dim_year": _schema(("year_sk", I), ("year_natural_key", S), ("year_name", S)),
    "dim_semester": _schema(("semester_sk", I), ("semester_code", S), ("year_sk", I)),
    "dim_level": _schema(("level_sk", I), ("level_natural_key", S), ("level_name", S)),
    "dim_branch": _schema(("branch_sk", I), ("branch_name", S)),
    "dim_content": _schema(("content_sk", I), ("content_natural_key", S), ("content_name", S)),
    "fact_performance": _schema(("content_sk", I), ("level_sk", I), ("branch_sk", I), ("semester_sk", I),
                                ("avg_grade", DEC), ("success_rate", DEC), ("nb_students", L)),
    "dim_zone": _schema(("zone_sk", I), ("zone_natural_key", S), ("zone_description", S)),
    "dim_student": _schema(("student_sk", I), ("student_natural_key", S), ("zone_sk", I),
                           ("student_full_name_arab", S)),
    "dim_weather": _schema(("weather_sk", I), ("weather_date", DT), ("weather_condition", S), ("temp_avg_c", D),
                           ("precipitation", D), ("rain_flag", I), ("temp_band", S), ("weather_description", S)),
    "dim_month": _schema(("month_sk", I), ("month_number", I), ("month_name", S), ("semester_sk", I)),
    "dim_week": _schema(("week_sk", I), ("week_code", S), ("week_number", I), ("month_sk", I)),
    "dim_day": _schema(("day_sk", I), ("day_natural_key", DT), ("day_name", S), ("day_number", I), ("week_sk", I),
                       ("is_school_day", I), ("is_holiday", I), ("holiday_name", S)),
    "fact_absence": _schema(("day_sk", I), ("weather_sk", I), ("student_sk", I), ("nb_absence", I)),
    "mart_performance": _schema(("year_natural_key", S), ("year_name", S), ("semester_code", S), ("level_name", S),
                                ("branch_name", S), ("content_natural_key", S), ("content_name", S),
                                ("avg_grade", DEC), ("success_rate", DEC), ("nb_students", L)),
    "mart_attendance": _schema(("year_name", S), ("semester_code", S), ("month_name", S), ("month_number", I),
                               ("day_name", S), ("day_number", I), ("day_date", DT), ("zone_description", S),
                               ("student_natural_key", S), ("student_full_name_arab", S), ("nb_absence", I),
                               ("is_school_day", I), ("rain_flag", I), ("temp_band", S)),
}

WAREHOUSE_TABLES = tuple(t for t in TABLES if not t.startswith("mart_"))
MART_TABLES = ("mart_performance", "mart_attendance")

# Load key and surrogate key of each dimension.
DIMENSIONS: dict[str, tuple[tuple[str, ...], str]] = {
    "dim_year": (("year_natural_key",), "year_sk"),
    "dim_semester": (("semester_code", "year_sk"), "semester_sk"),
    "dim_level": (("level_name",), "level_sk"),
    "dim_branch": (("branch_name",), "branch_sk"),
    "dim_content": (("content_natural_key",), "content_sk"),
    "dim_zone": (("zone_natural_key",), "zone_sk"),
    "dim_student": (("student_natural_key",), "student_sk"),
    "dim_weather": (("weather_date",), "weather_sk"),
    "dim_month": (("month_number",), "month_sk"),
    "dim_week": (("week_code",), "week_sk"),
}

FACT_KEYS = {"fact_performance": gr.FACT_KEYS, "fact_absence": ("day_sk", "student_sk", "weather_sk")}


@dataclass
class LoadReport:
    """Rows read from sources and rows written per stored table during a run."""

    read: dict[str, int] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, root)
        self.report = LoadReport()

    # ------------------------------------------------------------ tables

    def ensure_tables(self) -> list[str]:
        """Create every warehouse table that does not exist yet (empty, with its schema)."""
        created = []
        for name in WAREHOUSE_TABLES:
            if not self.store.exists(name):
                self.store.replace(name, self.spark.createDataFrame([], TABLES[name]))
                created.append(name)
        return created

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, TABLES[name])

    def _write(self, name: str, df: DataFrame, write: Callable[[str, DataFrame], str]) -> int:
        """Write one segment; its rows are counted from the footers of the committed files."""
        path = write(name, df.select(*TABLES[name].fieldNames()))
        n = self.spark.read.schema(TABLES[name]).parquet(path).count()
        self.report.written[name] = self.report.written.get(name, 0) + n
        return n

    # ------------------------------------------------------------ loads

    def merge_dimension(self, name: str, members: DataFrame, order: list[Column | str],
                        distributed: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
        """Insert members whose load key (``keys`` or the usual one) is new, numbered from the stored maximum plus one."""
        keys, sk = keys or DIMENSIONS[name][0], DIMENSIONS[name][1]
        stored = self.table(name)
        cond = reduce(lambda a, b: a & b, [members[k].eqNullSafe(stored[k]) for k in keys])
        new = members.join(stored.select(*keys), cond, "left_anti")
        top = stored.agg(F.max(sk)).first()[0] or 0
        number = distributed_dense_keys if distributed else dense_keys
        self._write(name, number(new, order, sk, start=top + 1), self.store.append)
        return self.table(name)

    def insert_fact(self, name: str, fact: DataFrame) -> int:
        """Insert fact rows whose key is new; stored rows are never updated."""
        keys = list(FACT_KEYS[name])
        return self._write(name, fact.join(self.table(name).select(*keys), keys, "left_anti"), self.store.append)

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Write the new rows as a new base segment; the old rows stay until it commits."""
        return self._write(name, df, self.store.replace)

    def replace_part(self, name: str, part: str, df: DataFrame) -> int:
        """Replace one named part of a table; the files of its other rows are not touched."""
        return self._write(name, df, lambda table, rows: self.store.replace_part(table, part, rows))

    # ------------------------------------------------------------ grade side

    def grade_dimensions(self) -> gr.GradeDimensions:
        return gr.GradeDimensions(self.table("dim_year"), self.table("dim_semester"), self.table("dim_level"),
                                  self.table("dim_branch"), self.table("dim_content"))

    def load_grades(self, src: SchoolSources, scale: GradeScale = DEFAULT_SCALE, restate: bool = False) -> None:
        """Merge the five grade dimensions, then insert new fact_performance rows.

        With ``restate`` the whole fact is replaced by what the sources give now,
        so late marks change published figures; members keep their keys either way.
        """
        for t in ("grid_lines", "grids", "study_plans", "school_years", "school_periods", "subjects"):
            self.report.read[t] = src.table(t).count()
        self.load_grade_dimensions(src)
        fact = gr.fact_performance(src.grid_lines, src.grids, src.study_plans, src.school_periods,
                                   src.school_years, self.grade_dimensions(), scale)
        if restate:
            self.replace_table("fact_performance", fact)
        else:
            self.insert_fact("fact_performance", fact)

    def load_grade_dimensions(self, src: SchoolSources) -> None:
        """Merge dim_year, dim_semester, dim_level, dim_branch and dim_content."""
        year_members = src.school_years.select(F.col("oid").alias("year_natural_key"),
                                               F.col("description").alias("year_name")).distinct()
        year = self.merge_dimension("dim_year", year_members,
                                    ["year_natural_key", F.col("year_name").asc_nulls_first()])
        self.merge_dimension("dim_semester", gr.semester_members(src.school_periods, year),
                             ["year_sk", "semester_code"])
        self.merge_dimension("dim_level", gr.level_members(src.study_plans), ["level_name"])
        self.merge_dimension("dim_branch", gr.branch_members(src.study_plans), ["branch_name"])
        self.merge_dimension("dim_content", gr.content_members(src.grids, src.subjects), ["content_natural_key"])

    # ------------------------------------------------------------ attendance side

    def load_attendance(self, src: SchoolSources, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> None:
        """Calendar and attendance dimensions, then replace dim_day and fact_absence.

        Fails (leaving the stored facts as they were) when a term code is
        missing from dim_semester or no journal row falls on a school day.
        """
        spark = self.spark
        for t in ("presence_journal", "students", "zones", "weather_days"):
            self.report.read[t] = src.table(t).count()
        semester = self.terms(src)
        fresh_month = cal.dim_month(spark, semester).checkpoint()
        month = self.merge_dimension("dim_month", fresh_month, ["month_sk"])
        fresh_week = cal.dim_week(spark, month, calendar)
        week = self.merge_dimension("dim_week", fresh_week.drop("week_sk"), ["week_number"])
        fresh_day = cal.dim_day(spark, fresh_week, calendar)
        day = (fresh_day.join(fresh_week.select("week_sk", "week_code"), "week_sk", "left")
               .join(week.select(F.col("week_sk").alias("_wk"), "week_code"), "week_code", "left")
               .withColumn("week_sk", F.coalesce(F.col("_wk"), F.lit(-1)).cast("int")).drop("_wk", "week_code"))
        zone_members = att.dim_zone(src.zones).withColumn(
            "_first", F.col("zone_natural_key") != att.UNKNOWN_ZONE[1]).drop("zone_sk")
        zone = self.merge_dimension("dim_zone", zone_members, ["_first", "zone_description"])
        student_members = att.dim_student(src.students, src.zones, zone).drop("student_sk")
        student = self.merge_dimension("dim_student", student_members, ["student_natural_key"], distributed=True)
        day = day.checkpoint()
        inputs = att.prepare_absences(spark, src.presence_journal, day)
        lo, hi = att.clamp_window(inputs.journal, calendar)
        weather = self.merge_dimension(
            "dim_weather", att.dim_weather(src.weather_days, lo, hi).drop("weather_sk"),
            [F.col("weather_date").asc_nulls_first()])
        # Computed before either table is switched, so a failure leaves both as they were.
        fact = att.fact_absence(spark, inputs, student, weather).checkpoint()
        self.replace_table("dim_day", day)
        self.replace_table("fact_absence", fact)

    def terms(self, src: SchoolSources) -> DataFrame:
        """The stored terms; years and terms are loaded first if there are none."""
        if self.table("dim_semester").count() == 0:
            year = self.merge_dimension("dim_year", src.school_years.select(
                F.col("oid").alias("year_natural_key"), F.col("description").alias("year_name")).distinct(),
                ["year_natural_key", F.col("year_name").asc_nulls_first()])
            self.merge_dimension("dim_semester", gr.semester_members(src.school_periods, year),
                                 ["year_sk", "semester_code"])
        return self.table("dim_semester")

    def load_school_year(self, src: SchoolSources, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> None:
        """Load one school year's calendar and absences beside those of other years.

        Months and weeks belong to the terms of the year named by the calendar's
        label; the load fails, with stored absences as they were, if one of its
        three terms is missing.  Loading a year again replaces that year only, and
        its days keep their keys.  Days without a weather reading get a member that
        stands for missing weather.  ``load_attendance`` puts one year in place of
        all that is stored here, so a warehouse is loaded by one of the two.
        """
        spark, label = self.spark, calendar.label
        for t in ("presence_journal", "students", "zones", "weather_days"):
            self.report.read[t] = src.table(t).count()
        named = self.terms(src).join(self.table("dim_year").where(F.col("year_name") == label).select("year_sk"), "year_sk", "left_semi")
        fresh_month = cal.dim_month(spark, named).checkpoint()
        month = self.merge_dimension("dim_month", fresh_month, ["month_sk"], keys=("month_number", "semester_sk"))
        month = month.join(fresh_month.select("month_number", "semester_sk"), ["month_number", "semester_sk"], "left_semi")
        fresh_week = cal.dim_week(spark, month, calendar)
        week = self.merge_dimension("dim_week", fresh_week.drop("week_sk"), ["week_number"])
        fresh_day = cal.dim_day(spark, fresh_week, calendar)
        stored = self.table("dim_day").select(F.col("day_sk").alias("known"), "day_natural_key").checkpoint()
        top = stored.agg(F.max("known")).first()[0] or 0
        day = (fresh_day.join(fresh_week.select("week_sk", "week_code"), "week_sk").drop("week_sk")
               .join(week.select("week_sk", "week_code"), "week_code")
               .join(F.broadcast(stored), "day_natural_key", "left")
               .withColumn("day_sk", F.coalesce("known", F.col("day_sk") + top).cast("int")).drop("known", "week_code").checkpoint())
        zone_members = att.dim_zone(src.zones).withColumn(
            "_first", F.col("zone_natural_key") != att.UNKNOWN_ZONE[1]).drop("zone_sk")
        zone = self.merge_dimension("dim_zone", zone_members, ["_first", "zone_description"])
        student = self.merge_dimension("dim_student", att.dim_student(src.students, src.zones, zone).drop("student_sk"),
                                       ["student_natural_key"], distributed=True)
        inputs = att.prepare_absences(spark, src.presence_journal, day)
        lo, hi = att.clamp_window(inputs.journal, calendar)
        members = att.weather_members(src.weather_days, lo, hi).unionByName(att.weather_fallback(spark).drop("weather_sk"))
        weather = self.merge_dimension("dim_weather", members, [F.col("weather_date").asc_nulls_first()])
        fact = att.fact_absence(spark, inputs, student, weather, unknown_weather=True).checkpoint()
        self.replace_part("dim_day", label, day)
        self.replace_part("fact_absence", label, fact)

    # ------------------------------------------------------------ marts

    def mart_performance(self) -> DataFrame:
        return gr.mart_performance(self.table("fact_performance"), self.grade_dimensions())

    def mart_attendance(self) -> DataFrame:
        labels = att.calendar_labels(self.table("dim_day"), self.table("dim_week"), self.table("dim_month"),
                                     self.table("dim_semester"), self.table("dim_year"))
        return att.mart_attendance(self.table("fact_absence"), self.table("dim_student"), self.table("dim_zone"),
                                   self.table("dim_weather"), labels)

    def refresh_marts(self) -> None:
        """Rewrite both marts from the stored tables."""
        self.replace_table("mart_performance", self.mart_performance())
        self.replace_table("mart_attendance", self.mart_attendance())

    def load_report(self) -> DataFrame:
        """Rows read per source table and rows written per stored table in this session's loads."""
        rows = ([("read", t, n) for t, n in sorted(self.report.read.items())]
                + [("written", t, n) for t, n in sorted(self.report.written.items())])
        return self.spark.createDataFrame(rows, "kind string, table_name string, rows long")

    def row_counts(self) -> DataFrame:
        rows = [(name, self.table(name).count()) for name in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")

    # ------------------------------------------------------------ labelled views

    def labelled_absences(self) -> DataFrame:
        """Stored absences by natural values: pupil, absence date, weather date, nb_absence."""
        return (self.table("fact_absence")
                .join(self.table("dim_student").select("student_sk", "student_natural_key"), "student_sk")
                .join(F.broadcast(self.table("dim_day").select("day_sk", F.col("day_natural_key")
                                                               .alias("absence_date"))), "day_sk")
                .join(F.broadcast(self.table("dim_weather").select("weather_sk", "weather_date")), "weather_sk")
                .select("student_natural_key", "absence_date", "weather_date", "nb_absence"))

    def absences_by_month(self) -> DataFrame:
        """Stored absences per school year and month, with those on rainy days and on days without a weather reading.

        A day counts for the month of its week.
        """
        labels = att.calendar_labels(self.table("dim_day"), self.table("dim_week"), self.table("dim_month"),
                                     self.table("dim_semester"), self.table("dim_year"))
        daily = self.table("fact_absence").groupBy("day_sk", "weather_sk").agg(F.sum("nb_absence").alias("n"))
        read = F.col("weather_date").isNotNull()
        return (daily.join(F.broadcast(labels), "day_sk")
                .join(F.broadcast(self.table("dim_weather").select("weather_sk", "weather_date", "rain_flag")), "weather_sk")
                .groupBy("year_name", "month_number", "month_name", "semester_code")
                .agg(F.sum("n").alias("absences"), F.sum(F.when(read & (F.col("rain_flag") == 1), F.col("n")).otherwise(0)).alias("rainy_absences"),
                     F.sum(F.when(~read, F.col("n")).otherwise(0)).alias("no_reading_absences")))

    def dimension_members(self, names: tuple[str, ...] = ("dim_year", "dim_semester", "dim_level", "dim_branch",
                                                          "dim_content")) -> DataFrame:
        """(dimension, natural_key, sk) of stored members; composite keys joined by '|'."""
        parts = []
        for name in names:
            keys, sk = DIMENSIONS[name]
            nk = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
            parts.append(self.table(name).select(F.lit(name).alias("dimension"), nk.alias("natural_key"),
                                                 F.col(sk).alias("sk")))
        return reduce(DataFrame.unionByName, parts)


def run_nightly(wh: Warehouse, src: SchoolSources, calendar: SchoolCalendar = DEFAULT_CALENDAR,
                scale: GradeScale = DEFAULT_SCALE) -> DataFrame:
    """Create tables, grade load, attendance load, then refresh both marts; row counts per table.

    A failing load raises before the marts are touched.
    """
    wh.ensure_tables()
    wh.load_grades(src, scale)
    wh.load_attendance(src, calendar)
    wh.refresh_marts()
    return wh.row_counts()
