"""Constraint audit with planted violations, daily presence, retrieved contexts and small scans."""
from lyceum.plans import jobs
from lyceum.plans import reference_sql as ref
from tests.helpers import duck, same_as_sql


def test_daily_presence(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert same_as_sql(jobs.daily_presence(spark, folder), duck(folder), ref.DAILY_PRESENCE_SQL)
