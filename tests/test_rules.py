"""Hand-derived column cases for the parsing and classification rules."""

from pyspark.sql import functions as F

from lyceum.functions import rules, weather
from lyceum.functions.numbers import lenient_number
from lyceum.functions.text import clean_text
from lyceum.operators.grades import clean_grades


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_marks_kept_and_dropped(spark):
    kept = {"15,25": 15.25, " 12 ": 12.0, "0": 0.0, "20": 20.0, "1e1": 10.0, "12.5\t": 12.5, ".5": 0.5}
    dropped = [None, "", "abs", "ABS", "-1", "20,01", "21", "1,2,3", "12d", "NaN", "0x1p3", "disp", "1 2"]
    rows = [(str(i), "G", "S", v) for i, v in enumerate(list(kept) + dropped)]
    lines = spark.createDataFrame(rows, "oid string, content_evaluation_grid string, student string, note string")
    got = {r["oid"]: r["grade"] for r in clean_grades(lines).collect()}
    assert sorted(got.values()) == sorted(kept.values())
    assert len(got) == len(kept)


def test_lenient_number_is_null_for_text(spark):
    assert one_col(spark, ["49,9", "N/D", None, "50"], lenient_number) == [49.9, None, None, 50.0]


def test_clean_text(spark):
    assert one_col(spark, [" Élève À ", "Août", None, "   "], clean_text) == ["eleve a", "août", None, ""]


LABELS = [
    ("1ère année", "1ère année", "General"),
    ("2-Eco", "2ème année", "Eco"),
    ("2ème année secondaire", "2ème année", "Eco"),
    ("3ème Lettres", "3ème année", "Science"),
    ("4ème Math", "4ème année (bac)", "Math"),
    ("Bac Technique", "4ème année (bac)", "Technique"),
    ("1 bac", "4ème année (bac)", "General"),
    ("Classe 1ère", "1ère année", "Unknown"),
    ("Sciences Techniques", "Unknown", "Technique"),
    ("  4ÈME ÉCO  ", "4ème année (bac)", "Eco"),
    ("Club", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown"),
]


def test_level_and_branch_rules(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in LABELS], "d string")
    got = df.select(rules.classify_level(F.col("d")), rules.classify_branch(F.col("d"))).collect()
    assert [(r[0], r[1]) for r in got] == [(lvl, br) for _, lvl, br in LABELS]


def test_semester_codes(spark):
    names = ["Trimestre 1", "TR2", "3ème trimestre", "Trimestre 2 2021", "Rattrapage", None]
    assert one_col(spark, names, rules.normalize_semester) == ["S1", "S2", "S3", "S1", "Unknown", "Unknown"]


def test_zone_display(spark):
    values = [" el-menzah ", "l'ariana", None, "", "NONE", "nan", "cité 2eme tranche", " QUARTIER NORD "]
    expected = ["El-Menzah", "L'Ariana", "No description", "No description", "No description",
                "No description", "Cité 2Eme Tranche", "Quartier Nord"]
    assert one_col(spark, values, rules.normalize_zone) == expected
    shown = [e for e in expected if e != "No description"]
    assert one_col(spark, shown, rules.normalize_zone) == shown


def test_weather_conversion_and_bands(spark):
    temps = ["49,9", "50", "80.6", "80.7", None]
    celsius = one_col(spark, temps, weather.temp_avg_celsius)
    assert celsius == [9.94, 10.0, 27.0, 27.06, None]
    df = spark.createDataFrame([(c,) for c in celsius], "c double")
    bands = [r[0] for r in df.select(weather.temp_band(F.col("c"))).collect()]
    assert bands == ["Cold", "Mild", "Mild", "Hot", "Mild"]
    precip = one_col(spark, ["0.002", "0", None, "x"], weather.precipitation_value)
    assert precip == [0.002, 0.0, 0.0, 0.0]
