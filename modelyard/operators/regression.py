"""Error measures of numeric predictions: MSE, RMSE, MAE, RMSLE, R squared, explained variance.

All are single-pass hash aggregates over (label, prediction) pairs, grouped by any
columns (a model, a fold, a segment), with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ratings import current_ratings
from modelyard.session import cut_lineage


def usable_pair(label: str = "label", prediction: str = "prediction") -> Column:
    p, y = F.col(prediction), F.col(label)
    return p.isNotNull() & ~F.isnan(p) & y.isNotNull() & ~F.isnan(y)


def error_summary(df: DataFrame, by=(), label: str = "label", prediction: str = "prediction",
                  extra_usable: Column | None = None) -> DataFrame:
    """n, n_skipped, mse, rmse, mae, rmsle, stddev_error, r2 and explained_variance per group.

    A row is used when both values are present and not NaN (and ``extra_usable``
    holds, if given); RMSLE additionally needs both values above -1.  Every measure
    is NULL for a group with no used row.
    """
    ok = usable_pair(label, prediction)
    if extra_usable is not None:
        ok = ok & extra_usable
    p, y = F.col(prediction), F.col(label)
    err = F.when(ok, p - y)
    log_ok = ok & (p > -1) & (y > -1)
    log_err = F.when(log_ok, F.log1p(p) - F.log1p(y))
    agg = df.groupBy(*by).agg(
        F.count_if(ok).alias("n"),
        F.count_if(~ok).alias("n_skipped"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count_if(log_ok).alias("n_log"),
        F.avg(log_err * log_err).alias("msle"),
        F.stddev_pop(err).alias("stddev_error"),
        F.var_pop(F.when(ok, y)).alias("var_y"),
        F.avg(F.when(ok, y)).alias("mean_y"),
        F.var_pop(F.when(ok, p)).alias("var_p"),
        F.avg(F.when(ok, p)).alias("mean_p"))
    return agg.select(
        *by, "n", "n_skipped", "mse", F.sqrt("mse").alias("rmse"), "mae",
        "n_log", F.sqrt("msle").alias("rmsle"), "stddev_error",
        F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
        (F.col("var_p") + (F.col("mean_p") - F.col("mean_y")) ** 2).alias("explained_variance"))


def predictions_with_truth(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct prediction rows joined to the current rating of their pair (``truth``).

    Identical repeated prediction rows count once; a pair without a valid line gets
    a NULL truth.  The join is on (user, item), which spreads evenly even when one
    user dominates the log.
    """
    truth = current_ratings(ratings).select("user_id", "item_id", F.col("rating").alias("truth"))
    return predictions.distinct().join(truth, ["user_id", "item_id"], "left")


def paired_comparison(errors: DataFrame) -> DataFrame:
    """Mean difference of two models' errors on the pairs that both predict, with a 95 % interval.

    ``errors`` holds model, user_id, item_id and error, one row per model and pair.  The standard
    error is clustered by user, since one user's errors depend on each other.
    """
    a = errors.select("user_id", "item_id", F.col("model").alias("model_a"), F.col("error").alias("error_a"))
    b = errors.select("user_id", "item_id", F.col("model").alias("model_b"), F.col("error").alias("error_b"))
    models = ["model_a", "model_b"]
    per_user = cut_lineage(a.join(b, ["user_id", "item_id"]).where("model_a < model_b").groupBy(*models, "user_id")
                           .agg(F.count("*").alias("pairs"), F.sum(F.col("error_a") - F.col("error_b")).alias("diff")))
    means = per_user.groupBy(*models).agg(F.sum("pairs").alias("n"), F.count("*").alias("n_users"),
                                          (F.sum("diff") / F.sum("pairs")).alias("mean_diff"))
    off = F.col("diff") - F.col("pairs") * F.col("mean_diff")
    spread = per_user.join(means, models).groupBy(*models, "n", "n_users", "mean_diff").agg(F.sum(off * off).alias("squares"))
    users = F.col("n_users")
    se = F.when(users > 1, F.sqrt(users / F.nullif(users - 1, F.lit(0)) * F.col("squares")) / F.col("n"))
    bounds = spread.withColumn("se", se).withColumns({"ci_low": F.col("mean_diff") - 1.96 * F.col("se"),
                                                      "ci_high": F.col("mean_diff") + 1.96 * F.col("se")})
    better = F.when(F.col("ci_high") < 0, F.col("model_a")).when(F.col("ci_low") > 0, F.col("model_b"))
    return bounds.select(*models, "n", "n_users", "mean_diff", "se", "ci_low", "ci_high", better.alias("better"))


def builtin_regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """MSE, RMSE, MAE, R squared and explained variance from MLlib's ``RegressionEvaluator``.

    Rows with a NULL or NaN value are left out first, as in :func:`error_summary`.
    """
    from pyspark.ml.evaluation import RegressionEvaluator

    clean = df.where(usable_pair(label, prediction)).select(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction"))
    return {name: RegressionEvaluator(metricName=metric).evaluate(clean)
            for name, metric in (("mse", "mse"), ("rmse", "rmse"), ("mae", "mae"), ("r2", "r2"),
                                 ("explained_variance", "var"))}
