"""Small hand-built warehouses whose expected figures were derived by hand.

All keys, names and marks below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lyceum.operators import reports as rp
from lyceum.plans.model import AttendanceModel, GradeModel
from lyceum.sources.school import SCHEMAS, SchoolSources


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def grade_model(spark):
    lines = []
    for grid, notes in [("G1", ["15,25", "9", "10", "abs", "21", None]), ("G2", ["0", "20", "10,5", "10"]),
                        ("G3", ["12"]), ("G4", ["12"]), ("G5", ["12"]), ("G6", ["12"]), ("G9", ["12"])]:
        lines += [(f"{grid}-{i}", grid, "S", n, None) for i, n in enumerate(notes)]
    src = SchoolSources(spark, "unused", overrides={
        "school_years": frame(spark, "school_years", [("Y1", "2020-2021")]),
        "school_periods": frame(spark, "school_periods", [
            ("P1", "Trimestre 1", "Y1"), ("P2", "TR2", "Y1"), ("P3", "Trimestre 3", "Y1"),
            ("P4", "Rattrapage", "Y1"), ("P5", "Trimestre 1", "Y9")]),
        "study_plans": frame(spark, "study_plans", [
            ("SP1", "L1", "1ère année"), ("SP2", "L2", "4ème Math"), ("SP3", "L2", "4ème Technique"),
            ("SP4", "L3", "Club")]),
        "subjects": frame(spark, "subjects", [("C1", "Maths", "Mathématiques"), ("C2", "Physique", None),
                                              ("C3", "Sport", "EP")]),
        "grids": frame(spark, "grids", [
            ("G1", "L1", "P1", "C1", None, None), ("G2", "L2", "P2", "C2", None, None),
            ("G3", "L3", "P1", "C1", None, None), ("G4", "L1", "P4", "C3", None, None),
            ("G5", None, "P1", "C1", None, None), ("G6", "L1", "P5", "C1", None, None)]),
        "grid_lines": frame(spark, "grid_lines", lines),
    })
    return GradeModel(src)


def test_grade_fact(grade_model):
    fact = sorted(tuple(r) for r in grade_model.fact.collect())
    assert fact == [(1, 1, 1, 1, Decimal("11.42"), Decimal("66.67"), 3),
                    (2, 2, 2, 2, Decimal("10.12"), Decimal("75.00"), 4)]
    names = [r["content_name"] for r in grade_model.dims.content.orderBy("content_sk").collect()]
    assert names == ["Mathématiques", "Physique", "C3"]
    branches = [r["branch_name"] for r in grade_model.dims.branch.orderBy("branch_sk").collect()]
    assert branches == ["General", "Math", "Technique"]


def attendance_sources(spark, journal_rows):
    ts = dt.datetime
    return SchoolSources(spark, "unused", overrides={
        "school_years": frame(spark, "school_years", [("Y1", "2020-2021")]),
        "school_periods": frame(spark, "school_periods", [("P1", "Trimestre 1", "Y1"), ("P2", "TR2", "Y1"),
                                                          ("P3", "Trimestre 3", "Y1")]),
        "zones": frame(spark, "zones", [("Z1", " el-menzah "), ("Z2", "EL-MENZAH"), ("Z3", "ariana"),
                                        ("Z4", None)]),
        "students": frame(spark, "students", [("A", None, "Z2", "أمل", None), ("B", None, "Z9", "بلال", None),
                                              ("C", None, "Z3", "ليلى", None), ("D", None, "Z4", None, None)]),
        "presence_journal": frame(spark, "presence_journal", [
            (f"J{i}", s, ts(*d), ts(*d)) for i, (s, d) in enumerate(journal_rows)]),
        "weather_days": frame(spark, "weather_days", [
            ("2020-10-14", "Rain", None, None, "50", "0.2", None),
            ("2020-10-16", "Sunny", None, None, "49,9", None, None),
            ("2020-10-17", "Sunny", None, None, "80.7", "0", None)]),
    })


JOURNAL = [("A", (2020, 10, 14, 8)), ("A", (2020, 10, 14, 10)), ("A", (2020, 10, 16, 8)),
           ("B", (2020, 10, 15, 8)), ("X", (2020, 10, 19, 8))]


def test_no_school_day_fails(spark):
    m = AttendanceModel(spark, attendance_sources(spark, [("B", (2020, 10, 15, 8))]))
    with pytest.raises(ValueError):
        m.fact.collect()


def test_attendance_filters_are_literal(spark):
    m = AttendanceModel(spark, attendance_sources(spark, JOURNAL))
    assert rp.filter_attendance(m.mart, student="%").count() == 0
    assert rp.filter_attendance(m.mart, zone="el-menzah").count() == 2
    assert rp.absence_kpi(rp.filter_attendance(m.mart, month="Mars")).first()[0] is None
    assert rp.absence_kpi(m.mart.where(F.lit(True))).first()[0] == 6
