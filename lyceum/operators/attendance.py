"""Attendance side of the warehouse: zones, pupils, weather and inferred absences.

The journal records only sessions attended.  Absences are every active pupil
on every school day of the journal's span minus the days the pupil was seen.
Instead of materialising pupils x days and anti-joining it against the
journal, each pupil's attended dates are gathered once (a set of at most one
entry per calendar day, de-duplicated map-side, so a badge account holding a
tenth of all rows shrinks to a few hundred dates before the shuffle), and the
absent days come out of ``array_except`` against the span, which the
calendar bounds to a few hundred dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.rules import normalize_zone
from lyceum.functions.text import strip_ws, title_case
from lyceum.functions.weather import precipitation_value, rain_flag, temp_avg_celsius, temp_band
from lyceum.operators.keys import dense_keys, distributed_dense_keys, first_per_key
from lyceum.settings import DEFAULT_CALENDAR, SchoolCalendar
from lyceum.sources.school import read_journal

UNKNOWN_ZONE = (1, "UNKNOWN", "Unknown Zone")
WEATHER_FALLBACK_CONDITION = "Inconnu"


# ---------------------------------------------------------------- journal

def seen_dates(journal_raw: DataFrame) -> DataFrame:
    """Per journal pupil key, the set of dates it attended at least one session.

    Keys of unknown pupils are kept: they still widen the journal's span.
    """
    journal = read_journal(journal_raw)
    return journal.groupBy("student").agg(F.collect_set("session_date").alias("dates"))


class NoSchoolDays(ValueError):
    """The journal has no session on any school day, so no absence can be inferred."""


@dataclass(frozen=True)
class JournalSpan:
    """First and last session date of the journal, and whether any fell on a school day."""

    first: dt.date | None
    last: dt.date | None
    on_school_day: bool


def journal_span(seen: DataFrame, school_dates: list[dt.date]) -> JournalSpan:
    """One small aggregate over the per-pupil date sets."""
    school = F.array(*[F.lit(d) for d in school_dates]) if school_dates else F.array().cast("array<date>")
    row = seen.agg(
        F.min(F.array_min("dates")).alias("first"),
        F.max(F.array_max("dates")).alias("last"),
        F.max(F.arrays_overlap("dates", school).cast("int")).alias("hit"),
    ).first()
    return JournalSpan(row["first"], row["last"], bool(row["hit"]))


def weather_window(journal_raw: DataFrame, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Dates of weather to load: the journal's span clamped to the school year.

    ``greatest``/``least`` skip NULL, so an empty journal gives the whole year.
    """
    journal = read_journal(journal_raw)
    start, end = F.lit(calendar.start), F.lit(calendar.end)
    return journal.agg(
        F.greatest(F.min("session_date"), start).alias("window_start"),
        F.least(F.max("session_date"), end).alias("window_end"))


def clamp_window(span: JournalSpan, calendar: SchoolCalendar) -> tuple[dt.date, dt.date]:
    lo = max(span.first, calendar.start) if span.first else calendar.start
    hi = min(span.last, calendar.end) if span.last else calendar.end
    return lo, hi


# ---------------------------------------------------------------- dimensions

def dim_zone(zones: DataFrame) -> DataFrame:
    """One member per cleaned description (smallest stripped oid as its key), plus Unknown Zone."""
    spark = zones.sparkSession
    cleaned = (zones.select(strip_ws(F.col("oid")).alias("oid"),
                            normalize_zone(F.col("description")).alias("zone_description"))
               .where(F.col("oid") != ""))
    members = cleaned.groupBy("zone_description").agg(F.min("oid").alias("zone_natural_key"))
    keyed = dense_keys(members, ["zone_description"], "zone_sk", start=2)
    unknown = spark.createDataFrame([UNKNOWN_ZONE], "zone_sk int, zone_natural_key string, zone_description string")
    return unknown.unionByName(keyed.select("zone_sk", "zone_natural_key", "zone_description"))


def zone_lookup(zones: DataFrame, dim_zone_df: DataFrame) -> DataFrame:
    """Stripped zone oid -> zone_sk through the description as pupils see it.

    Pupils reach their zone by stripped oid and a title-cased description
    without the placeholder rule, so a zone shown as 'No description' leaves
    its pupils in Unknown Zone.
    """
    described = zones.select(strip_ws(F.col("oid")).alias("zone_key"),
                             title_case(strip_ws(F.col("description"))).alias("zone_description"))
    matched = described.join(F.broadcast(dim_zone_df.select("zone_sk", "zone_description")),
                             "zone_description")
    return matched.groupBy("zone_key").agg(F.min("zone_sk").alias("zone_sk"))


def pupil_members(students: DataFrame, zones: DataFrame, dim_zone_df: DataFrame) -> DataFrame:
    """Every pupil record with its zone member and display name, without surrogate keys.

    The zone lookup has one row per zone, a fixed-size reference table, so it
    is broadcast; pupils never shuffle for it.
    """
    lookup = zone_lookup(zones, dim_zone_df)
    name = strip_ws(F.col("full_name_arab"))
    return (students.select("oid", strip_ws(F.col("zone")).alias("zone_key"),
                            F.when(name.isNull() | (name == ""), F.lit("Unknown")).otherwise(name)
                            .alias("student_full_name_arab"))
            .join(F.broadcast(lookup), "zone_key", "left")
            .select(F.col("oid").alias("student_natural_key"),
                    F.coalesce(F.col("zone_sk"), F.lit(UNKNOWN_ZONE[0])).cast("int").alias("zone_sk"),
                    "student_full_name_arab"))


def dim_student(students: DataFrame, zones: DataFrame, dim_zone_df: DataFrame,
                distributed: bool = True) -> DataFrame:
    """One member per pupil record (no de-duplication), keyed in oid order."""
    number = distributed_dense_keys if distributed else dense_keys
    keyed = number(pupil_members(students, zones, dim_zone_df), ["student_natural_key"], "student_sk")
    return keyed.select("student_sk", "student_natural_key", "zone_sk", "student_full_name_arab")


# An ISO date, optionally followed by a time of day that is dropped.
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[T ][0-9:.]*)?$"


def parse_weather_date(col: F.Column) -> F.Column:
    return F.try_to_date(F.when(col.rlike(_ISO_DATE), F.regexp_extract(col, _ISO_DATE, 1)),
                         "yyyy-MM-dd")


WEATHER_COLUMNS = ("weather_sk", "weather_date", "weather_condition", "temp_avg_c", "precipitation",
                   "rain_flag", "temp_band", "weather_description")


def weather_members(weather_days: DataFrame, window_start: dt.date, window_end: dt.date) -> DataFrame:
    """Cleaned weather readings inside the window, one per date, without keys."""
    dated = weather_days.withColumn("d", parse_weather_date(F.col("weather_date"))).where(
        F.col("d").between(F.lit(window_start), F.lit(window_end)))
    first = first_per_key(
        dated.select("d", "weather_condition", "temp_avg_f", "precipitation", "weather_description"),
        ["d"], ["weather_condition", "temp_avg_f", "precipitation", "weather_description"])
    celsius = temp_avg_celsius(F.col("temp_avg_f"))
    precip = precipitation_value(F.col("precipitation"))
    return first.select(
        F.col("d").alias("weather_date"),
        F.coalesce(F.col("weather_condition"), F.lit("Unknown")).alias("weather_condition"),
        celsius.alias("temp_avg_c"),
        precip.alias("precipitation"),
        rain_flag(precip).cast("int").alias("rain_flag"),
        temp_band(celsius).alias("temp_band"),
        F.coalesce(F.col("weather_description"), F.lit("")).alias("weather_description"))


def weather_fallback(spark: SparkSession, key: int = 1) -> DataFrame:
    """The member used when no reading is available at all."""
    return spark.createDataFrame(
        [(key, None, WEATHER_FALLBACK_CONDITION, 0.0, 0.0, 0, "Unknown", "API indisponible")],
        "weather_sk int, weather_date date, weather_condition string, temp_avg_c double, "
        "precipitation double, rain_flag int, temp_band string, weather_description string")


def dim_weather(weather_days: DataFrame, window_start: dt.date, window_end: dt.date) -> DataFrame:
    """Weather dimension keyed by date; the fallback member alone when nothing is left."""
    keyed = dense_keys(weather_members(weather_days, window_start, window_end), ["weather_date"], "weather_sk")
    both = (keyed.select(*WEATHER_COLUMNS).withColumn("_fallback", F.lit(False))
            .unionByName(weather_fallback(weather_days.sparkSession).withColumn("_fallback", F.lit(True))))
    real = F.count_if(~F.col("_fallback")).over(Window.partitionBy(F.lit(0)))
    return both.withColumn("_real", real).where(~F.col("_fallback") | (F.col("_real") == 0)).select(
        *WEATHER_COLUMNS)


# ---------------------------------------------------------------- facts

def active_students(dim_student_df: DataFrame, seen: DataFrame) -> DataFrame:
    """Pupils with at least one journal row on any date (exact key match)."""
    return dim_student_df.join(seen.select(F.col("student").alias("student_natural_key")),
                               "student_natural_key", "left_semi")


def school_dates(dim_day_df: DataFrame) -> list[tuple[int, dt.date]]:
    """(day_sk, date) of the school days; a calendar holds a few hundred at most."""
    rows = dim_day_df.where(F.col("is_school_day") == 1).select("day_sk", "day_natural_key").collect()
    return sorted((r["day_sk"], r["day_natural_key"]) for r in rows)


@dataclass
class AbsenceInputs:
    """What the absence fact needs, computed once per run."""

    seen: DataFrame
    span: list[tuple[int, dt.date]]
    journal: JournalSpan


def prepare_absences(spark: SparkSession, journal_raw: DataFrame, dim_day_df: DataFrame,
                     persist: bool = True) -> AbsenceInputs:
    """Gather per-pupil attended dates and the span of school days they cover.

    Fails when no journal row falls on a school day of the span.  The per-pupil
    table is checkpointed (it feeds several jobs and is small: one row per key).
    """
    seen = seen_dates(journal_raw)
    if persist:
        seen = seen.checkpoint()
    days = school_dates(dim_day_df)
    span_info = journal_span(seen, [d for _, d in days])
    if not span_info.on_school_day:
        raise NoSchoolDays("no journal row falls on a school day of the calendar")
    span = [(sk, d) for sk, d in days if span_info.first <= d <= span_info.last]
    return AbsenceInputs(seen, span, span_info)


def span_frame(spark: SparkSession, span: list[tuple[int, dt.date]]) -> DataFrame:
    return spark.createDataFrame(span, "day_sk int, day_date date")


def absent_days(inputs: AbsenceInputs, pupils: DataFrame) -> DataFrame:
    """The pupil's columns (keyed or not) and the absence date, for every absence."""
    span_dates = F.array(*[F.lit(d) for _, d in inputs.span])
    active = pupils.join(inputs.seen, pupils["student_natural_key"] == inputs.seen["student"])
    return active.select(*pupils.columns, F.explode(F.array_except(span_dates, F.col("dates"))).alias("day_date"))


def weather_keys(dim_weather_df: DataFrame, unknown: bool = False) -> tuple[DataFrame, F.Column]:
    """Dated members to join on, and the fallback key for days without a reading.

    The fallback is the earliest reading, whatever key it has, or the member that
    stands for missing weather if there is no reading or ``unknown`` asks for it.
    """
    dated = dim_weather_df.where(F.col("weather_date").isNotNull()).select(
        F.col("weather_date").alias("day_date"), "weather_sk")
    missing = dim_weather_df.where(F.col("weather_date").isNull()).select(F.min("weather_sk")).scalar()
    earliest = dated.select(F.min_by("weather_sk", "day_date")).scalar()
    return dated, F.coalesce(*([missing, earliest] if unknown else [earliest, missing]), F.lit(1))


def fact_absence_rows(spark: SparkSession, inputs: AbsenceInputs, pupils: DataFrame,
                      dim_weather_df: DataFrame, unknown_weather: bool = False) -> DataFrame:
    """Absences with the pupil's attributes carried along, day_sk and weather_sk.

    ``pupils`` is ``dim_student`` when the stored fact needs student_sk, or
    ``pupil_members`` when only natural values are reported (no numbering).
    """
    dated, fallback = weather_keys(dim_weather_df, unknown_weather)
    return (absent_days(inputs, pupils)
            .join(F.broadcast(span_frame(spark, inputs.span)), "day_date")
            .join(F.broadcast(dated), "day_date", "left")
            .withColumn("weather_sk", F.coalesce(F.col("weather_sk"), fallback).cast("int"))
            .withColumn("nb_absence", F.lit(1)))


FACT_ABSENCE_COLUMNS = ("day_sk", "weather_sk", "student_sk", "nb_absence")


def fact_absence(spark: SparkSession, inputs: AbsenceInputs, dim_student_df: DataFrame,
                 dim_weather_df: DataFrame, unknown_weather: bool = False) -> DataFrame:
    """Inferred absences: (day_sk, weather_sk, student_sk, nb_absence=1)."""
    return fact_absence_rows(spark, inputs, dim_student_df, dim_weather_df, unknown_weather).select(*FACT_ABSENCE_COLUMNS)


MART_ATTENDANCE_COLUMNS = ("year_name", "semester_code", "month_name", "month_number", "day_name",
                           "day_number", "day_date", "zone_description", "student_natural_key",
                           "student_full_name_arab", "nb_absence", "is_school_day", "rain_flag", "temp_band")


def calendar_labels(dim_day_df: DataFrame, dim_week_df: DataFrame, dim_month_df: DataFrame,
                    dim_semester_df: DataFrame, dim_year_df: DataFrame) -> DataFrame:
    """Per day: its labels along day -> week -> month -> term -> year (inner joins)."""
    return (dim_day_df
            .join(dim_week_df.select("week_sk", "month_sk"), "week_sk")
            .join(dim_month_df.select("month_sk", "month_number", "month_name", "semester_sk"), "month_sk")
            .join(dim_semester_df.select("semester_sk", "semester_code", "year_sk"), "semester_sk")
            .join(dim_year_df.select("year_sk", "year_name"), "year_sk")
            .select("day_sk", F.col("day_natural_key").alias("day_date"), "day_name", "day_number",
                    "is_school_day", "month_number", "month_name", "semester_code", "year_name"))


def mart_attendance(fact: DataFrame, dim_student_df: DataFrame, dim_zone_df: DataFrame,
                    dim_weather_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Each absence with its calendar, zone, pupil and weather labels.

    All dimensions but the pupil one are bounded by the calendar or by fixed
    reference tables and are broadcast; the fact meets pupils in one shuffle.
    """
    return (fact
            .join(dim_student_df, "student_sk")
            .join(F.broadcast(dim_zone_df.select("zone_sk", "zone_description")), "zone_sk")
            .join(F.broadcast(labels), "day_sk")
            .join(F.broadcast(dim_weather_df.select("weather_sk", "rain_flag", "temp_band")), "weather_sk")
            .select(*MART_ATTENDANCE_COLUMNS))


def mart_attendance_from_rows(rows: DataFrame, dim_zone_df: DataFrame, dim_weather_df: DataFrame,
                              labels: DataFrame) -> DataFrame:
    """The mart straight from absence rows that already carry the pupil's attributes."""
    return (rows
            .join(F.broadcast(dim_zone_df.select("zone_sk", "zone_description")), "zone_sk")
            .join(F.broadcast(labels.drop("day_date")), "day_sk")
            .join(F.broadcast(dim_weather_df.select("weather_sk", "rain_flag", "temp_band")), "weather_sk")
            .select(*MART_ATTENDANCE_COLUMNS))
