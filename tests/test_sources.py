"""Source readers and generic cleaners, checked by exact round trips on small files the test writes."""

import datetime as dt
import json
import os
import tempfile

from lyceum.functions.cleaning import clean_dates, fill_defaults
from lyceum.sources.school import read_weather_json, scan_documents, scan_students, SCHEMAS


def test_weather_json_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "weather.json")
    # A small weather cache made up for the test.
    entries = [{"weather_date": "2020-09-21", "weather_condition": "Sunny", "temp_avg_f": 78.1,
                "precipitation": 0, "weather_description": "Clear"},
               {"weather_date": "2020-09-22", "weather_condition": None, "temp_avg_f": "49,9",
                "precipitation": 0.2, "weather_description": None}]
    with open(path, "w") as f:
        json.dump(entries, f)
    rows = read_weather_json(spark, path).orderBy("weather_date").collect()
    assert [(r["weather_date"], r["temp_avg_f"], r["precipitation"]) for r in rows] == [
        ("2020-09-21", "78.1", "0"), ("2020-09-22", "49,9", "0.2")]


def test_documents_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "sub"))
    # Knowledge files made up for the test.
    files = {"a.md": "# A\n\nline one\nline two\n", "sub/B.TXT": "plain text", "c.csv": "x,y"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    got = {r["source"]: r["text"] for r in scan_documents(spark, folder).collect()}
    assert got == {"a.md": files["a.md"], "sub/B.TXT": files["sub/B.TXT"]}
    assert scan_documents(spark, os.path.join(folder, "missing")).count() == 0


def test_blank_student_fields_become_null(spark):
    raw = spark.createDataFrame([("A", "  ", "", "name ", "actif"), ("B", "M1", "Z", None, None)],
                                SCHEMAS["students"])
    got = sorted(tuple(r) for r in scan_students(raw).collect())
    assert got == [("A", None, None, "name ", "actif"), ("B", "M1", "Z", None, None)]


def test_dates_and_defaults(spark):
    df = spark.createDataFrame([("2020-09-21", "21/09/2020", None), ("N/D", "bad", 3)], "a string, b string, n int")
    iso = clean_dates(df, ["a", "missing"])
    assert [r["a"] for r in iso.collect()] == [dt.date(2020, 9, 21), None]
    fr = clean_dates(df, ["b"], ["dd/MM/yyyy"])
    assert [r["b"] for r in fr.collect()] == [dt.date(2020, 9, 21), None]
    assert [r["n"] for r in fill_defaults(df, {"n": 0, "absent": 1}).collect()] == [0, 3]
