"""School calendar: holidays, months, weeks and days of one school year.

The calendar is generated from parameters (first and last day, label and
holiday ranges) with ``sequence``/``explode``; it holds at most a few hundred
rows per school year, so later jobs broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.rules import month_to_semester
from lyceum.settings import DAY_NAMES_FR, DEFAULT_CALENDAR, MONTH_NAMES_FR, SCHOOL_MONTHS, SchoolCalendar


def _date(d) -> F.Column:
    return F.lit(d.isoformat()).cast("date")


def _day_name(d: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_FR]), F.weekday(d) + 1)


def _month_name(m: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_FR]), m)


def holiday_days(spark: SparkSession, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per holiday date; where ranges overlap the later-listed name wins."""
    rows = [(i, s, e, name) for i, (s, e, name) in enumerate(calendar.holidays)]
    if not rows:
        return spark.createDataFrame([], "holiday_date date, holiday_name string")
    ranges = spark.createDataFrame(rows, "position int, start date, end date, name string")
    days = ranges.select("position", "name",
                         F.explode(F.sequence("start", "end")).alias("holiday_date"))
    return days.groupBy("holiday_date").agg(F.max_by("name", "position").alias("holiday_name"))


def dim_month(spark: SparkSession, dim_semester: DataFrame) -> DataFrame:
    """September to June, keys 1-10, each tied to the first term member of its code.

    Fails when a term code needed by a month is missing from ``dim_semester``.
    """
    months = spark.createDataFrame([(i + 1, m) for i, m in enumerate(SCHOOL_MONTHS)],
                                   "month_sk int, month_number int")
    first_by_code = dim_semester.groupBy("semester_code").agg(F.min("semester_sk").alias("semester_sk"))
    joined = (months.withColumn("semester_code", month_to_semester(F.col("month_number")))
              .join(F.broadcast(first_by_code), "semester_code", "left"))
    checked = joined.withColumn(
        "semester_sk",
        F.when(F.col("semester_sk").isNull(),
               F.raise_error(F.concat(F.lit("no term member with code "), F.col("semester_code"))))
        .otherwise(F.col("semester_sk")).cast("int"))
    return checked.select("month_sk", "month_number", _month_name(F.col("month_number")).alias("month_name"),
                          "semester_sk")


def _calendar_days(spark: SparkSession, calendar: SchoolCalendar) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(_date(calendar.start), _date(calendar.end))).alias("d"))


def dim_week(spark: SparkSession, dim_month_df: DataFrame,
             calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Monday-based school weeks numbered from the week of the first school day.

    A week belongs to the month holding most of its in-year days; on a tie the
    month of the earlier day wins.
    """
    monday = _date(calendar.first_monday)
    days = _calendar_days(spark, calendar).withColumn(
        "week_number", (F.floor(F.datediff("d", monday) / 7) + 1).cast("int"))
    per_month = days.groupBy("week_number", F.month("d").alias("month_number")).agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("first_day"))
    owner = per_month.groupBy("week_number").agg(
        F.max_by("month_number", F.struct("n", (-F.unix_date("first_day")).alias("earlier"))).alias(
            "month_number"))
    return (owner.join(F.broadcast(dim_month_df.select("month_sk", "month_number")), "month_number", "left")
            .select(F.col("week_number").alias("week_sk"),
                    F.format_string("%s-W%02d", F.lit(calendar.label), F.col("week_number")).alias("week_code"),
                    "week_number", "month_sk"))


def dim_day(spark: SparkSession, dim_week_df: DataFrame,
            calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every date of the school year with names, week, school-day and holiday flags.

    Sundays and listed holidays are not school days; Saturdays are.  A day
    whose week is not in ``dim_week`` gets week_sk -1.
    """
    monday = _date(calendar.first_monday)
    start = _date(calendar.start)
    days = _calendar_days(spark, calendar)
    hol = holiday_days(spark, calendar)
    sunday = F.weekday("d") == 6
    holiday = F.col("holiday_name").isNotNull()
    weeks = dim_week_df.select(F.col("week_sk").alias("_week"))
    return (days.join(F.broadcast(hol), days["d"] == hol["holiday_date"], "left")
            .withColumn("_week", (F.floor(F.datediff("d", monday) / 7) + 1).cast("int"))
            .join(F.broadcast(weeks.withColumn("_known", F.lit(True))), "_week", "left")
            .select(
                (F.datediff("d", start) + 1).cast("int").alias("day_sk"),
                F.col("d").alias("day_natural_key"),
                _day_name(F.col("d")).alias("day_name"),
                (F.weekday("d") + 1).cast("int").alias("day_number"),
                F.when(F.col("_known"), F.col("_week")).otherwise(F.lit(-1)).cast("int").alias("week_sk"),
                F.when(sunday | holiday, 0).otherwise(1).cast("int").alias("is_school_day"),
                F.when(sunday | holiday, 1).otherwise(0).cast("int").alias("is_holiday"),
                F.coalesce(F.col("holiday_name"), F.when(sunday, F.lit(DAY_NAMES_FR[6])),
                           F.lit("")).alias("holiday_name")))


def school_days(spark: SparkSession, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """(day_sk, day_natural_key) of the school days: not Sunday and not a listed holiday.

    The same rule and numbering as ``dim_day``, without the week and month lookups.
    """
    start = _date(calendar.start)
    days = _calendar_days(spark, calendar)
    hol = holiday_days(spark, calendar).select(F.col("holiday_date").alias("d"))
    return (days.join(F.broadcast(hol), "d", "left_anti").where(F.weekday("d") != 6)
            .select((F.datediff("d", start) + 1).cast("int").alias("day_sk"), F.col("d").alias("day_natural_key")))


def build_calendar(spark: SparkSession, dim_semester: DataFrame,
                   calendar: SchoolCalendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_month, dim_week, dim_day) of a fresh build."""
    month = dim_month(spark, dim_semester)
    week = dim_week(spark, month, calendar)
    day = dim_day(spark, week, calendar)
    return month, week, day


def announced_holidays(holidays: DataFrame) -> DataFrame:
    """One row per date that an announced closure covers, named by the closure listed last.

    A closure without a listing time comes before all others; among equals the
    largest oid wins.  Ranges that lack a day or run backwards cover nothing.
    """
    days = holidays.where(F.col("first_day") <= F.col("last_day")).select(
        F.explode(F.sequence("first_day", "last_day")).alias("holiday_date"), "name", "listed_on", "oid")
    return days.groupBy("holiday_date").agg(
        F.max_by("name", F.struct("listed_on", "oid")).alias("holiday_name"))


def announced_calendar(holidays: DataFrame, start: dt.date, end: dt.date, label: str) -> SchoolCalendar:
    """The school year from ``start`` to ``end`` with the closures announced for it; at most one row per day is read."""
    days = announced_holidays(holidays).where(F.col("holiday_date").between(start, end)).orderBy("holiday_date").collect()
    return SchoolCalendar(start, end, label, tuple((d["holiday_date"], d["holiday_date"], d["holiday_name"] or "") for d in days))
