"""Held-out quality measures computed with Spark (no driver-side scoring)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def area_under_roc(scores: DataFrame, score_col: str = "risk", label_col: str = "label") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC")
    return ev.evaluate(scores.select(F.col(score_col).cast("double"), F.col(label_col).cast("double")))


def rmse(df: DataFrame, prediction: str, target: str) -> float:
    ev = RegressionEvaluator(predictionCol=prediction, labelCol=target, metricName="rmse")
    return ev.evaluate(df.select(F.col(prediction).cast("double"), F.col(target).cast("double")))
