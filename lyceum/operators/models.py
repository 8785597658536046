"""Learning jobs on Spark ML: dropout risk and third-term mark forecast.

Features are per-pupil aggregates computed with DataFrame operations; the
models are Spark ML estimators, so training and scoring are distributed.
Test pupils (oid ending in hex digit 0-3) are never used for training.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyceum.settings import DEFAULT_CALENDAR, SchoolCalendar
from lyceum.sources.school import read_journal


def is_test_pupil(oid: Column) -> Column:
    """Held-out pupils: oid whose last character is the hex digit 0, 1, 2 or 3."""
    return F.upper(F.substring(oid, -1, 1)).isin("0", "1", "2", "3")


def dropout_features(students: DataFrame, journal_raw: DataFrame, enriched: DataFrame,
                     absences: DataFrame, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per pupil: attendance span and volume, absences and marks; 0 when never seen.

    Sessions count from a month before the school year to a month after it, which
    leaves out mistyped dates.
    """
    j = read_journal(journal_raw)
    school = j.where(F.col("session_date").between(F.lit(calendar.start - dt.timedelta(days=31)),
                                                   F.lit(calendar.end + dt.timedelta(days=31))))
    att = school.groupBy("student").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("session_date").alias("days"),
        F.min("session_date").alias("first_day"), F.max("session_date").alias("last_day"))
    overall = school.agg(F.min("session_date").alias("g_first"), F.max("session_date").alias("g_last"))
    marks = (enriched.where(F.col("student").isNotNull()).groupBy("student")
             .agg(F.avg("grade").alias("mean_grade"), F.count(F.lit(1)).alias("marks"),
                  F.avg((F.col("grade") >= 10).cast("double")).alias("pass_share")))
    absent = absences.groupBy(F.col("student_natural_key").alias("student")).agg(
        F.count(F.lit(1)).alias("absences"))
    base = students.select(F.col("oid").alias("student"), "status")
    feats = (base.join(att, "student", "left").join(marks, "student", "left").join(absent, "student", "left")
             .join(F.broadcast(overall), how="left"))
    span = F.greatest(F.datediff("g_last", "g_first"), F.lit(1))
    return feats.select(
        "student", "status",
        F.coalesce("rows", F.lit(0)).cast("double").alias("rows"),
        F.coalesce("days", F.lit(0)).cast("double").alias("days"),
        F.coalesce(F.datediff("g_last", "last_day") / span, F.lit(1.0)).alias("gap_at_end"),
        F.coalesce(F.datediff("first_day", "g_first") / span, F.lit(1.0)).alias("gap_at_start"),
        F.coalesce("absences", F.lit(0)).cast("double").alias("absences"),
        (F.coalesce("absences", F.lit(0)) / (F.coalesce("absences", F.lit(0)) + F.coalesce("days", F.lit(0)) + 1))
        .alias("absence_share"),
        F.coalesce("mean_grade", F.lit(-1.0)).alias("mean_grade"),
        F.coalesce("marks", F.lit(0)).cast("double").alias("marks"),
        F.coalesce("pass_share", F.lit(-1.0)).alias("pass_share"))


DROPOUT_FEATURES = ("rows", "days", "gap_at_end", "gap_at_start", "absences", "absence_share", "mean_grade",
                    "marks", "pass_share")


def dropout_risk_model(features: DataFrame) -> DataFrame:
    """(oid, risk): probability of leaving school from a logistic model.

    Label: 'abandon' is 1, 'actif' and 'transféré' are 0, NULL is unlabelled.
    Trained on labelled pupils that are not held out; every pupil is scored.
    """
    label = (F.when(F.col("status") == "abandon", 1.0)
             .when(F.col("status").isin("actif", "transféré"), 0.0))
    # Features feed every optimiser pass: materialise them once in the checkpoint folder.
    data = VectorAssembler(inputCols=list(DROPOUT_FEATURES), outputCol="features").transform(
        features.withColumn("label", label)).checkpoint()
    train = data.where(F.col("label").isNotNull() & ~is_test_pupil(F.col("student")))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                               standardization=True).fit(train)
    scored = model.transform(data)
    return scored.select(F.col("student").alias("oid"), vector_to_array("probability")[1].alias("risk"))


def term_means(enriched: DataFrame) -> DataFrame:
    """Per (pupil, school year): mean of S1, S2, S1 and S2 together, and S3."""
    marks = enriched.where(F.col("student").isNotNull())
    g = F.col("grade")
    sem = F.col("semester_code")
    return marks.groupBy("student", "year_natural_key").agg(
        F.avg(F.when(sem == "S1", g)).alias("s1"), F.avg(F.when(sem == "S2", g)).alias("s2"),
        F.avg(F.when(sem.isin("S1", "S2"), g)).alias("s12"), F.count(F.when(sem.isin("S1", "S2"), g)).alias("n12"),
        F.avg(F.when(sem == "S3", g)).alias("s3"))


#: Exceeded by chance in one of twenty cases: chi-squared with four degrees of freedom.
CHANCE_GAIN = 9.49


def grade_forecast(enriched: DataFrame, caution: float = 20.0) -> DataFrame:
    """(student, year_natural_key, predicted): third-term mean predicted from earlier terms.

    The pupil's mean over both earlier terms is the starting point.  A linear
    model learns a correction to it from pairs of pupils that are not held out:
    a common shift, a pull towards the middle of the marks that is stronger for
    pupils with few marks, and the trend between the terms.  ``caution`` counts
    as that many training pairs without any correction.  The correction is only
    used if it fits the training pairs better than chance would in one of
    twenty cases (likelihood-ratio test with four degrees of freedom).
    Predictions are clipped to the mark range.
    """
    pairs = term_means(enriched).where(F.col("s12").isNotNull() & F.col("s3").isNotNull())
    middle = F.col("s12") - 10
    feats = pairs.select("student", "year_natural_key", "s12", (F.col("s3") - F.col("s12")).alias("change"),
                         F.lit(1.0).alias("shift"), (middle / 5).alias("middle"), (middle / F.col("n12")).alias("unsure"),
                         F.coalesce((F.col("s2") - F.col("s1")) / 5, F.lit(0.0)).alias("trend"))
    data = (VectorAssembler(inputCols=["shift", "middle", "unsure", "trend"], outputCol="features")
            .transform(feats).checkpoint())
    train, test = data.where(~is_test_pupil(F.col("student"))), data.where(is_test_pupil(F.col("student")))
    known, plain_error = train.agg(F.count(F.lit(1)), F.avg(F.col("change") ** 2)).first()
    unchanged = test.select("student", "year_natural_key", F.col("s12").alias("predicted"))
    if not plain_error:
        return unchanged
    model = LinearRegression(featuresCol="features", labelCol="change", fitIntercept=False, standardization=False,
                             regParam=caution / known, elasticNetParam=0.0, solver="normal").fit(train)
    if known * math.log(plain_error / max(model.summary.meanSquaredError, 1e-12)) < CHANCE_GAIN:
        return unchanged
    pred = F.least(F.greatest(F.col("s12") + F.col("prediction"), F.lit(0.0)), F.lit(20.0))
    return model.transform(test).select("student", "year_natural_key", pred.alias("predicted"))
