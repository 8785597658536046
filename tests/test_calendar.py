"""The default school calendar, checked against hand-counted figures."""

import datetime as dt

from pyspark.sql import functions as F

from lyceum.operators import calendar as cal


def build(spark):
    sem = spark.createDataFrame([(1, "S1", 1), (2, "S2", 1), (3, "S3", 1)],
                                "semester_sk int, semester_code string, year_sk int")
    return cal.build_calendar(spark, sem)


def test_calendar_sizes(spark):
    month, week, day = build(spark)
    d = day.collect()
    assert len(d) == 289
    assert sum(r["is_school_day"] for r in d) == 206
    assert sum(r["is_holiday"] for r in d) == 83
    assert sum(1 for r in d if r["day_number"] == 7) == 41
    assert week.count() == 42
    per_month = dict(week.groupBy("month_sk").count().collect())
    assert [per_month[i] for i in range(1, 11)] == [2, 5, 4, 5, 4, 4, 4, 5, 4, 5]


def test_named_days(spark):
    month, week, day = build(spark)
    by_date = {r["day_natural_key"]: r for r in day.collect()}
    assert by_date[dt.date(2021, 1, 1)]["holiday_name"] == "Jour de l'An"
    assert by_date[dt.date(2021, 3, 20)]["holiday_name"] == "Fête de l'Indépendance"
    assert by_date[dt.date(2020, 9, 20)]["holiday_name"] == "Dimanche"
    assert by_date[dt.date(2020, 12, 27)]["holiday_name"] == "Vacances hiver / Nouvel An"
    assert by_date[dt.date(2020, 9, 19)]["is_school_day"] == 1
    w = by_date[dt.date(2020, 9, 28)]["week_sk"]
    owner = week.where(F.col("week_sk") == w).join(month, "month_sk").first()
    assert owner["month_name"] == "Octobre"


def test_missing_term_fails(spark):
    sem = spark.createDataFrame([(1, "S1", 1), (2, "S2", 1)], "semester_sk int, semester_code string, year_sk int")
    try:
        cal.dim_month(spark, sem).collect()
    except Exception as e:
        assert "S3" in str(e)
    else:
        raise AssertionError("a calendar without S3 must fail")
