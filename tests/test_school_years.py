"""Several school years side by side, restated results, and the gate for callers' statements."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lyceum.operators.attendance import weather_keys
from lyceum.operators.calendar import announced_calendar
from lyceum.operators.grades import RESULT_FIGURES, RESULT_KEYS, changed_results
from lyceum.plans.jobs import check_query
from lyceum.plans.warehouse import Warehouse
from lyceum.settings import SchoolCalendar
from lyceum.sources.school import SchoolSources


def fresh(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.ensure_tables()
    return wh


def stored(wh, table):
    return sorted(map(tuple, wh.table(table).collect()), key=str)


def test_years_lie_side_by_side(spark, data_dir):
    src, wh = SchoolSources(spark, f"{data_dir}/sf0.001"), fresh(spark)
    wh.load_school_year(src)
    first, days = stored(wh, "fact_absence"), stored(wh, "dim_day")
    assert first and {r[:2] for r in map(tuple, wh.labelled_absences().select("student_natural_key", "absence_date").collect())}
    # Made up for the test: the same sessions a year earlier.
    earlier = src.with_table("presence_journal", src.presence_journal.withColumn("start", F.col("start") - F.expr("INTERVAL 364 DAYS")))
    calendar = announced_calendar(src.holidays, dt.date(2019, 9, 15), dt.date(2020, 6, 30), "2019-2020")
    assert calendar.holidays
    for _ in range(2):  # loading the year again changes nothing
        wh.load_school_year(earlier, calendar)
        both, all_days = stored(wh, "fact_absence"), stored(wh, "dim_day")
        assert set(first) < set(both) and set(days) < set(all_days)
        keys = [d[0] for d in all_days]
        assert len(set(keys)) == len(keys) == len(days) + (calendar.end - calendar.start).days + 1
        months = wh.absences_by_month().collect()
        assert sum(m["absences"] for m in months) == len(both)
        assert {m["year_name"] for m in months} == {"2019-2020", "2020-2021"}
        assert len({(m["year_name"], m["month_number"]) for m in months}) == len(months)
    # A day without a reading never takes another day's weather.
    assert wh.labelled_absences().where("weather_date != absence_date").count() == 0
    with pytest.raises(Exception, match="no term member"):
        wh.load_school_year(src, SchoolCalendar(label="1999-2000"))
    assert stored(wh, "fact_absence") == both


def test_restated_results(spark, data_dir):
    src, wh = SchoolSources(spark, f"{data_dir}/sf0.001"), fresh(spark)
    # Made up for the test: half of the marks come late.
    half = src.with_table("grid_lines", src.grid_lines.where(F.crc32(F.col("oid").cast("binary")) % 2 == 0))
    wh.load_grades(half)
    before, members = wh.mart_performance(), stored(wh, "dim_content")
    old = {tuple(r[c] for c in RESULT_KEYS): tuple(r[c] for c in RESULT_FIGURES) for r in before.collect()}
    wh.load_grades(src)  # inserts only: stored rows keep their figures
    kept = {tuple(r[c] for c in RESULT_KEYS): tuple(r[c] for c in RESULT_FIGURES) for r in wh.mart_performance().collect()}
    assert {k: kept[k] for k in old} == old
    wh.load_grades(src, restate=True)
    new = {tuple(r[c] for c in RESULT_KEYS): tuple(r[c] for c in RESULT_FIGURES) for r in wh.mart_performance().collect()}
    changed = {tuple(r[c] for c in RESULT_KEYS): (tuple(r[f"old_{c}"] for c in RESULT_FIGURES), tuple(r[f"new_{c}"] for c in RESULT_FIGURES))
               for r in changed_results(before, wh.mart_performance()).collect()}
    assert changed and changed == {k: (v, new[k]) for k, v in old.items() if k in new and new[k] != v}
    clean = fresh(spark)
    clean.load_grades(src)
    assert changed_results(clean.mart_performance(), wh.mart_performance()).count() == 0
    assert set(members) <= set(stored(wh, "dim_content"))


def test_missing_weather_takes_the_earliest_reading_whatever_its_key(spark):
    # Made up for the test: a later load brought an earlier date.
    rows = [(1, dt.date(2020, 10, 16)), (2, dt.date(2020, 10, 14)), (3, None)]
    members = spark.createDataFrame(rows, "weather_sk int, weather_date date")
    for unknown, key in ((False, 2), (True, 3)):
        fallback = weather_keys(members, unknown)[1]
        assert spark.range(1).select(fallback.alias("k")).first()["k"] == key


@pytest.mark.parametrize("statement", [
    "SELECT java_method('java.lang.System', 'setProperty', 'a', 'b')",
    "SELECT (SELECT max(`reflect`('java.lang.Math', 'random')) FROM dim_year)",
    "SELECT * FROM parquet.`/tmp/x`",
    "SELECT * FROM dim_year WHERE year_sk IN (SELECT x FROM secrets)",
    "DROP TABLE dim_year"])
def test_refused_statements(spark, statement):
    with pytest.raises(ValueError):
        check_query(spark, statement)


def test_allowed_statement(spark):
    check_query(spark, "WITH Top AS (SELECT * FROM DIM_YEAR) SELECT count(*) FROM top JOIN mart_attendance USING (year_name)")
