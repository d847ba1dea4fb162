"""Error reports for the rating models' predictions (``rating_predictions``).

The truth of a (user, item) pair is its current rating: the valid line with the
latest ``rated_at`` (NULL oldest), ties to the greater ``seq``.  Identical
repeated prediction rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.regression import error_summary, paired_comparison, predictions_with_truth
from modelyard.sources.tables import read_table


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = read_table(spark, data_dir, "rating_predictions")
    ratings = read_table(spark, data_dir, "ratings")
    return predictions_with_truth(preds, ratings)


def _summary(spark, data_dir, extra=None) -> DataFrame:
    return error_summary(scored_predictions(spark, data_dir), by=["model"], label="truth",
                         prediction="prediction", extra_usable=extra)


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error per model, with used and skipped prediction counts."""
    return _summary(spark, data_dir).select("model", "n", "n_skipped", "mse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per model."""
    return _summary(spark, data_dir).select("model", "n", "n_skipped", "rmse")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per model."""
    return _summary(spark, data_dir).select("model", "n", "n_skipped", "mae")


def rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared logarithmic error per model; predictions <= -1 are skipped."""
    return (_summary(spark, data_dir, extra=F.col("prediction") > -1)
            .select("model", "n", "n_skipped", "rmsle"))


def rating_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and the population spread of the errors, with scored and unscored counts."""
    return _summary(spark, data_dir).select(
        "model", F.col("n").alias("n_scored"), F.col("n_skipped").alias("n_unscored"),
        "mse", F.when(F.col("n") > 0, F.col("stddev_error")).alias("stddev_error"))


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R squared and explained variance per model."""
    return _summary(spark, data_dir).select("model", "n", "mse", "rmse", "mae", "r2",
                                            "explained_variance")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE per model and user occupation (trimmed, lower-cased; NULL is a group)."""
    users = read_table(spark, data_dir, "users").select("user_id", "occupation") \
        .dropDuplicates(["user_id"])
    occ = F.lower(F.trim(F.col("occupation")))
    users = users.select("user_id", F.when(~occ.isin("", "null"), occ).alias("occupation"))
    scored = scored_predictions(spark, data_dir).join(users, "user_id", "left")
    used = scored.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")
                        & F.col("truth").isNotNull())
    return error_summary(used, by=["model", "occupation"], label="truth") \
        .select("model", "occupation", "n", "rmse", "mae")


def compare_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one rating model's squared errors are lower than another's on the same ratings.

    A model's prediction for a pair is the mean of its distinct finite ones.
    """
    finite = scored_predictions(spark, data_dir).where(
        (F.abs("prediction") < float("inf")) & F.col("truth").isNotNull())  # NaN is above infinity
    predicted = finite.groupBy("model", "user_id", "item_id").agg(F.avg("prediction").alias("prediction"), F.first("truth").alias("truth"))
    return paired_comparison(predicted.withColumn("error", (F.col("prediction") - F.col("truth")) ** 2))
