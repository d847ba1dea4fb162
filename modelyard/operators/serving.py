"""Serving a recommender: predictions for any pair, and lists that are fit to publish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.operators.factorization import FactorModel, fit_factors, load_factors
from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.topk import top_unseen


@dataclass
class RatingPredictor:
    """Factors for known users and films, and mean ratings to fall back on.

    ``item_means`` (item_id, item_mean), ``user_means`` (user_id, user_mean) and ``overall``
    (one row, global_mean) come from the same ratings as ``factors``, which is None when
    there were none.
    """

    factors: FactorModel | None
    item_means: DataFrame
    user_means: DataFrame
    overall: DataFrame

    def save(self, path: str) -> None:
        """Write all that prediction needs to a new folder; see :func:`load_predictor`."""
        self.item_means.write.parquet(f"{path}/item_means")
        self.user_means.write.parquet(f"{path}/user_means")
        self.overall.write.parquet(f"{path}/overall")
        if self.factors:
            self.factors.save(f"{path}/factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (user_id, item_id) with ``prediction`` and its ``source``.

        The factors serve pairs whose user and film were both trained; then come the film's
        mean, the user's mean and the mean of all ratings.
        """
        scored = self.factors.predict(pairs) if self.factors else pairs.withColumn("prediction", F.lit(float("nan")))
        rows = (scored.join(broadcast_if_small(self.item_means), "item_id", "left").join(self.user_means, "user_id", "left")
                .join(F.broadcast(self.overall)))
        by_factors = F.col("item_mean").isNotNull() & F.col("user_mean").isNotNull() & ~F.isnan("prediction")
        source = (F.when(by_factors, "factors").when(F.col("item_mean").isNotNull(), "item_mean")
                  .when(F.col("user_mean").isNotNull(), "user_mean").otherwise("global_mean"))
        prediction = F.when(by_factors, F.col("prediction")).otherwise(F.coalesce("item_mean", "user_mean", "global_mean"))
        return rows.select(*pairs.columns, prediction.alias("prediction"), source.alias("source"))


def fit_predictor(ratings: DataFrame) -> RatingPredictor:
    """Fit on (user_id, item_id, rating) rows, one per pair."""
    def means(key: str, name: str) -> DataFrame:
        return ratings.groupBy(key).agg(F.avg("rating").alias(name))

    overall = ratings.agg(F.avg("rating").alias("global_mean"))
    factors = None if ratings.isEmpty() else fit_factors(ratings)
    return RatingPredictor(factors, means("item_id", "item_mean"), means("user_id", "user_mean"), overall)


def load_predictor(spark: SparkSession, path: str) -> RatingPredictor:
    """A predictor written by :meth:`RatingPredictor.save`."""
    item_means, user_means, overall = (spark.read.parquet(f"{path}/{name}") for name in ("item_means", "user_means", "overall"))
    factors = None if item_means.isEmpty() else load_factors(spark, f"{path}/factors")
    return RatingPredictor(factors, item_means, user_means, overall)


def mark_unfit(lists: DataFrame, seen: DataFrame, films: DataFrame) -> DataFrame:
    """Ranked rows (model, user_id, rank, item_id) with the ``reason`` why they can't be published, or null.

    ``seen``: the user has a line for the film, of ``seen`` (user_id, item_id); ``unknown``:
    it isn't among ``films`` (item_id); ``repeated``: it stands earlier in the list.
    """
    seen_pairs = seen.select("user_id", "item_id").distinct().withColumn("is_seen", F.lit(True))
    known = films.select("item_id").distinct().withColumn("is_known", F.lit(True))
    earlier = Window.partitionBy("model", "user_id", "item_id").orderBy("rank")
    reason = (F.when(F.col("is_seen"), "seen").when(F.col("is_known").isNull(), "unknown")
              .when(F.row_number().over(earlier) > 1, "repeated"))
    return (lists.join(seen_pairs, ["user_id", "item_id"], "left").join(broadcast_if_small(known), "item_id", "left")
            .select("model", "user_id", "rank", "item_id", reason.alias("reason")))


def publishable_lists(marked: DataFrame, seen: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """(model, user_id, rank, item_id, source): ``k`` films for every list of ``marked``, gaps filled from ``popular``.

    ``popular`` holds (pos, item_id) with positions from 1.  Only lists that are too short are
    compared with it, and each asks for no more positions than it has films to skip.
    """
    lists = ["model", "user_id"]
    order = Window.partitionBy(*lists).orderBy("rank")
    chosen = (marked.where("reason is null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
              .select(*lists, "rank", "item_id", F.lit("model").alias("source")))
    sizes = marked.select(*lists).distinct().join(chosen.groupBy(*lists).agg(F.count("*").alias("size")), lists, "left").fillna(0, ["size"])
    short = sizes.where(F.col("size") < k).select(F.struct(*lists).alias("list"), *lists, "size")
    taken = (short.join(seen.select("user_id", "item_id").distinct(), "user_id").select("list", "item_id")
             .unionByName(short.join(chosen.select(*lists, "item_id"), lists).select("list", "item_id")).distinct())
    wanted = short.join(taken.groupBy("list").agg(F.count("*").alias("n_seen")), "list", "left").fillna(0, ["n_seen"])
    extra = (top_unseen(wanted, popular.select("pos", "item_id"), taken, k, user="list").join(short, "list")
             .where(F.col("rank") + F.col("size") <= k)
             .select(*lists, (F.col("rank") + F.col("size")).alias("rank"), "item_id", F.lit("popular").alias("source")))
    return chosen.unionByName(extra)
