"""The churn score separates buyers who stay from those who leave, on data after the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens import jobs


def test_churn_score_holds_after_the_cutoff(spark, sf001):
    scored = jobs.predict_customer_churn(spark, sf001).cache()
    assert scored.where("churn_score IS NULL OR churn_score NOT BETWEEN 0 AND 1").isEmpty()
    labelled = scored.withColumn("label", F.col("churned").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_score").evaluate(labelled) >= 0.7


def test_churn_without_earlier_buyers(spark, sf001):
    assert jobs.predict_customer_churn(spark, sf001, dt.date(2020, 1, 1)).isEmpty()
