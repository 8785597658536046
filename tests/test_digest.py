"""The summary sent with a suggestion request."""

from decimal import Decimal

from lyceum.plans.dashboards import suggestion_digest
from lyceum.plans.warehouse import TABLES


def test_digest_of_small_marts(spark):
    # Made up for the test: two results and three absences.
    results = [("Y", "2020-2021", "S1", "L", branch, content, content, Decimal(grade), Decimal(rate), 9)
               for branch, content, grade, rate in (("Math", "A", "12.00", "80.00"), ("Arts", "B", "8.00", "40.00"))]
    absences = [("2020-2021", "S1", "Octobre", 10, "Lundi", 1, None, zone, pupil, pupil, 1, 1, rain, "Mild")
                for zone, pupil, rain in (("North", "p", 1), ("North", "q", 0), ("South", "r", 0))]
    row = suggestion_digest(spark.createDataFrame(results, TABLES["mart_performance"]),
                            spark.createDataFrame(absences, TABLES["mart_attendance"])).first()
    assert (row["avg_grade"], row["avg_success_rate"]) == (10, 60)
    assert (row["worst_branch_name"], row["worst_subject_name"]) == ("Arts", "B")
    assert (row["total_absences"], row["worst_zone_name"], row["worst_zone_absences"], row["worst_month_name"]) == (3, "North", 2, "Octobre")
    assert row["rain_impact"] == "Pluie: 1, Sans pluie: 2"


def test_digest_of_empty_marts(spark):
    rows = suggestion_digest(*[spark.createDataFrame([], TABLES[m]) for m in ("mart_performance", "mart_attendance")]).collect()
    assert len(rows) == 1 and (rows[0]["avg_grade"], rows[0]["total_absences"]) == (0, 0)
    assert rows[0]["rain_impact"] is None and rows[0]["worst_zone_name"] is None
