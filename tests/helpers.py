"""Small comparison helpers for the tests."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("zones", "school_years", "school_periods", "study_plans", "subjects", "weather_days", "students",
          "grids", "grid_lines", "presence_journal", "questions", "replies", "holidays", "grid_staff", "enrolments", "documents", "embeddings")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def same_as_sql(df, con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in df.columns]
    expected = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=lambda r: tuple(map(str, r)))
    return rows(df) == expected
