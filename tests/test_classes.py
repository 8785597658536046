import pytest
from pyspark.sql import functions as F

from lyceum.operators import calendar as cal
from lyceum.plans import jobs
from lyceum.plans import reference_sql as ref
from tests.helpers import duck, same_as_sql


@pytest.mark.parametrize("job, sql", [(jobs.holiday_days, ref.HOLIDAY_DAYS_SQL),
                                      (jobs.teacher_load, ref.TEACHER_LOAD_SQL),
                                      (jobs.report_cards, ref.REPORT_CARDS_SQL)])
def test_job_equals_reference_statement(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.001"
    assert same_as_sql(job(spark, folder), duck(folder), sql)


def test_later_listed_holiday_renames_its_days(spark):
    # Closures made up for the test; the third runs backwards and covers nothing.
    rows = [("A", "2020-12-21", "2020-12-23", "Winter", None), ("B", "2020-12-22", "2020-12-22", None, "2020-09-01"),
            ("C", "2020-12-30", "2020-12-29", "Backwards", "2020-09-01")]
    listed = spark.createDataFrame(rows, "oid string, a string, b string, name string, c string").select(
        "oid", F.to_date("a").alias("first_day"), F.to_date("b").alias("last_day"), "name",
        F.col("c").cast("timestamp_ntz").alias("listed_on"))
    got = {str(r[0]): r[1] for r in cal.announced_holidays(listed).collect()}
    assert got == {"2020-12-21": "Winter", "2020-12-22": None, "2020-12-23": "Winter"}
