"""Reports on a stored warehouse against SQL over the raw extracts, and both dashboards' panels."""

import pytest
from lyceum.operators import reports as rp
from lyceum.plans import jobs
from lyceum.plans import reference_sql as ref
from lyceum.plans.warehouse import Warehouse
from tests.helpers import duck, same_as_sql

STORED = ("filter_performance", "performance_kpi", "grade_by_subject", "grade_by_year", "grade_by_level", "success_by_branch",
          "success_for_year", "compare_branches", "top_results", "worst_branch", "worst_subject", "filter_attendance",
          "absence_kpi", "absences_by_weekday", "absences_by_zone", "absences_by_month", "absences_by_rain",
          "absences_by_temp_band", "absence_grid", "top_zones", "worst_zone", "worst_month")
FRESH = ("performance_filter_options", "students_by_level", "weather_window", "attendance_filter_options", "journal_profile",
         "matched_students", "unmatched_students", "late_journal_rows", "label_distribution", "subject_trend",
         "class_council_report")


@pytest.fixture(scope="module")
def extracts(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def folder(spark, extracts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    counts = dict(jobs.nightly_warehouse_run(spark, extracts, path).collect())
    assert counts["mart_attendance"] == counts["fact_absence"] > 0
    return path


@pytest.mark.parametrize("name", STORED)
def test_report_on_stored_mart(spark, extracts, folder, name):
    assert same_as_sql(getattr(jobs, name)(spark, extracts, folder=folder), duck(extracts), getattr(ref, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", FRESH)
def test_report_on_extracts(spark, extracts, name):
    assert same_as_sql(getattr(jobs, name)(spark, extracts), duck(extracts), getattr(ref, f"{name.upper()}_SQL"))


def panel(rows, name):
    return [(r["label"], r["value"]) for r in sorted(rows, key=lambda r: r["position"] or 0) if r["panel"] == name]


def test_performance_dashboard_agrees_with_its_reports(spark, extracts, folder):
    rows = jobs.performance_dashboard(spark, extracts, folder=folder).collect()
    subjects = jobs.grade_by_subject(spark, extracts, folder=folder).orderBy("position").collect()
    assert panel(rows, "by_subject") == [(r["content_name"], float(r["avg_grade"])) for r in subjects]
    kpi = jobs.performance_kpi(spark, extracts, folder=folder).first()
    assert panel(rows, "kpi") == [(None, float(kpi["avg_grade"]))] and panel(rows, "kpi_rows") == [(None, kpi["total_evaluations"])]
    none = jobs.performance_dashboard(spark, extracts, folder=folder, branch="nothing").collect()
    assert panel(none, "kpi") == [(None, None)] and panel(none, "kpi_rows") == [(None, 0)] and not panel(none, "by_year")


def test_attendance_dashboard_agrees_with_its_reports(spark, extracts, folder):
    rows = jobs.attendance_dashboard(spark, extracts, folder=folder).collect()
    zones = jobs.absences_by_zone(spark, extracts, folder=folder).orderBy("position").collect()
    assert panel(rows, "by_zone") == [(r["zone_description"], r["absences"]) for r in zones]
    assert panel(rows, "total") == [(None, jobs.absence_kpi(spark, extracts, folder=folder).first()[0])]
    none = jobs.attendance_dashboard(spark, extracts, folder=folder, zone="nothing").collect()
    assert panel(none, "total") == [(None, None)] and not panel(none, "by_zone")


def test_absence_cube(spark, extracts, folder):
    mart = Warehouse(spark, folder).table("mart_attendance")
    assert same_as_sql(rp.absence_cube(mart), duck(extracts), ref.ABSENCE_CUBE_SQL)
    assert [tuple(r) for r in rp.absence_cube(mart.where("false")).collect()] == [(None, None, None, None, None, 0, 0)]


def test_labels_that_differ_in_case_are_one_choice(spark):
    # Zones made up for the test.
    rows = [("Lundi", "Mai", "S3", "Y", zone, 1) for zone in ("nord", "Nord", "", None)]
    mart = spark.createDataFrame(rows, "day_name string, month_name string, semester_code string, year_name string, "
                                       "zone_description string, rain_flag int")
    cube = rp.absence_cube(mart)
    assert [r["absences"] for r in cube.where("zone_description IS NOT NULL").collect()] == [2] * 16
    assert {r["zone_description"] for r in cube.collect()} == {"Nord", None} and cube.count() == 32


def test_stored_tables_answer_selects_only(spark, extracts, folder):
    rows = jobs.adhoc_sql(spark, extracts, "SELECT count(*) AS n FROM mart_attendance", folder).collect()
    assert rows[0]["n"] == Warehouse(spark, folder).table("fact_absence").count()
    with pytest.raises(ValueError):
        jobs.adhoc_sql(spark, extracts, "WITH a AS (SELECT 1) INSERT INTO dim_year SELECT * FROM a", folder)
