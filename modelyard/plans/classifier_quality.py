"""Quality reports for the binary text classifiers' scores (``class_scores``).

Each row of ``class_scores`` is one model's score for one message and the
annotated 0/1 label.  Rows with a NULL label or a NULL/NaN score are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import classification as C
from modelyard.operators.calibration import apply_calibration, fit_calibration
from modelyard.session import cut_lineage, output_path
from modelyard.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores").select("model", "label", "score")


def accuracy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of right and wrong predictions per model at the threshold 0.5."""
    return C.accuracy_error(_scores(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per model at thresholds 0.1 .. 0.9."""
    return C.precision_recall(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model, one per distinct score."""
    return C.pr_curve(_scores(spark, data_dir))


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's precision-recall curve."""
    return C.area_under_pr(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points (tpr, fpr) per model, one per distinct score."""
    return C.roc_curve(_scores(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's ROC curve (AUC)."""
    return C.area_under_roc(_scores(spark, data_dir))


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the score threshold with the best F1 on training messages, and its quality on test messages."""
    rows = read_table(spark, data_dir, "class_scores").where("label in (0, 1)")
    return C.best_f1_threshold(rows.where(F.col("path").startswith("train/")), rows.where(F.col("path").startswith("test/")))


def classifier_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model: accuracy, precision and recall at 0.5 and both curve areas."""
    return C.classifier_report(_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Probabilities for the test messages' scores, calibrated on the training messages.

    Rows without a score from 0 to 1 are left out.
    Writes the fitted functions to ``functions`` and each model's mean squared error before and
    after to ``errors`` below ``location``, by default a new shared folder.
    """
    scores = read_table(spark, data_dir, "class_scores").where(F.col("score").between(0, 1))
    location = location or output_path(spark, "models", "calibration")
    fit_calibration(scores.where(F.col("path").startswith("train/") & F.col("label").isin(0, 1))).write.parquet(f"{location}/functions")
    test = scores.where(F.col("path").startswith("test/"))
    calibrated = cut_lineage(apply_calibration(test, spark.read.parquet(f"{location}/functions")))
    labelled = calibrated.join(test.where(F.col("label").isin(0, 1)).select("model", "path", "label"), ["model", "path"])
    labelled.groupBy("model").agg(
        F.count("*").alias("n"), F.avg((F.col("score") - F.col("label")) ** 2).alias("score_mse"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("probability_mse")).write.parquet(f"{location}/errors")
    return calibrated
