"""Metric operators on small worked examples, and agreement with MLlib's evaluators."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from modelyard.operators import classification as C
from modelyard.operators.regression import error_summary

SCORES = [(.9, 1), (.9, 0), (.8, 1), (.6, 1), (.5, 0), (.5, 1), (.2, 0), (.1, 0)]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("m", s, y) for s, y in SCORES] + [("m", None, 1), ("m", float("nan"), 0), ("m", .3, None)]
    return spark.createDataFrame(rows, "model string, score double, label int").repartition(3)


def test_accuracy_and_thresholds(scores):
    acc = C.accuracy_error(scores).first()
    assert (acc["n"], acc["accuracy"], acc["error"]) == (8, 0.75, 0.25)
    pr = {r["threshold"]: r for r in C.precision_recall(scores).collect()}
    assert (pr[0.5]["tp"], pr[0.5]["fp"], pr[0.5]["fn"], pr[0.5]["tn"]) == (4, 2, 0, 2)
    assert pr[0.5]["precision"] == pytest.approx(2 / 3) and pr[0.5]["recall"] == 1.0


def test_curves_and_areas(scores):
    pr = {r["score"]: r for r in C.pr_curve(scores).collect()}
    expected = {.9: (1, 1, .5, .25), .8: (2, 1, 2 / 3, .5), .6: (3, 1, .75, .75), .5: (4, 2, 2 / 3, 1.0),
                .2: (4, 3, 4 / 7, 1.0), .1: (4, 4, .5, 1.0)}
    for s, (tp, fp, p, r) in expected.items():
        assert (pr[s]["tp"], pr[s]["fp"]) == (tp, fp)
        assert pr[s]["precision"] == pytest.approx(p) and pr[s]["recall"] == pytest.approx(r)
    roc = {r["score"]: (r["tpr"], r["fpr"]) for r in C.roc_curve(scores).collect()}
    assert roc[.5] == (1.0, 0.5) and roc[.1] == (1.0, 1.0)
    report = C.classifier_report(scores).first()
    assert report["auc_pr"] == pytest.approx(0.625) and report["auc_roc"] == pytest.approx(0.75)
    assert report["precision"] == pytest.approx(2 / 3) and report["recall"] == 1.0


def test_single_class_areas_are_null(spark):
    df = spark.createDataFrame([("m", .4, 0), ("m", .6, 0)], "model string, score double, label int")
    row = C.curve_areas(df).first()
    assert row["auc_pr"] is None and row["auc_roc"] is None and row["n"] == 2


def test_roc_area_agrees_with_mllib(spark):
    rows = [("m", (i * 37 % 101) / 100.0, int((i * 37 % 101) / 100.0 + (i % 3) * 0.2 > 0.6))
            for i in range(400)]
    df = spark.createDataFrame(rows, "model string, score double, label int")
    ours = C.curve_areas(df).first()
    feats = df.select(array_to_vector(F.array(F.lit(1.0) - F.col("score"), F.col("score"))).alias("raw"),
                      F.col("label").cast("double").alias("label"))
    roc = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName="areaUnderROC", numBins=0).evaluate(feats)
    pr = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName="areaUnderPR", numBins=0).evaluate(feats)
    assert ours["auc_roc"] == pytest.approx(roc, abs=1e-9)
    assert ours["auc_pr"] == pytest.approx(pr, abs=1e-9)


def test_regression_example_and_mllib(spark):
    df = spark.createDataFrame([(3.0, 2.5), (0.0, 0.5), (2.0, 2.0), (7.0, 9.0), (1.0, None),
                                (2.0, float("nan"))], "label double, prediction double")
    s = error_summary(df).first()
    assert (s["n"], s["n_skipped"]) == (4, 2)
    assert s["mse"] == pytest.approx(1.125) and s["rmse"] == pytest.approx(1.060660, abs=1e-6)
    assert s["mae"] == pytest.approx(0.75) and s["rmsle"] == pytest.approx(0.240845, abs=1e-6)
    assert s["r2"] == pytest.approx(0.826923, abs=1e-6) and s["explained_variance"] == pytest.approx(10.875)
    clean = df.dropna()
    for metric in ("mse", "rmse", "mae", "r2", "var"):
        value = RegressionEvaluator(metricName=metric).evaluate(clean.where(~F.isnan("prediction")))
        mine = s["explained_variance"] if metric == "var" else s[metric]
        assert mine == pytest.approx(value, abs=1e-9)
    assert s["mae"] <= s["rmse"]
