"""Ranking quality of the recommendation models' lists (``recommendations``).

A user's relevant films are those whose current rating is at least 4.  A list is
the model's items for the user by rank with later repeats removed.  Per model,
every user with a list or with relevant films is scored; a missing list counts
as empty and a user without relevant films scores 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.list_variety import catalogue_use, diversity, novelty
from modelyard.operators.ranking import dedup_lists, per_user_ranking, ranking_summary
from modelyard.operators.ratings import current_ratings
from modelyard.session import cut_lineage
from modelyard.sources.tables import read_table

K = 10
RELEVANT_MIN_RATING = 4.0


def relevant_items(ratings: DataFrame, min_rating: float = RELEVANT_MIN_RATING) -> DataFrame:
    return (current_ratings(ratings).where(F.col("rating") >= min_rating)
            .select("user_id", "item_id"))


def per_user_scores(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    recs = read_table(spark, data_dir, "recommendations")
    lists = dedup_lists(recs, by=["model"])
    relevant = relevant_items(read_table(spark, data_dir, "ratings"))
    return per_user_ranking(lists, relevant, k, by=["model"])


def average_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@10 of each model's list for each user, with relevant and hit counts."""
    return per_user_scores(spark, data_dir).select("model", "user_id", "n_relevant", "n_hits",
                                                   "ap_at_k")


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AP@10 per model over its users."""
    return ranking_summary(per_user_scores(spark, data_dir)).select("model", "n_users", "map_at_k")


def activity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, decile) of every user with a rating line or a list; 1 is the least active.

    Equally active users share a decile.  The running count is over distinct activity
    levels, which are at most about the square root of twice the number of lines.
    """
    lines = read_table(spark, data_dir, "ratings").select("user_id", F.lit(1).alias("line"))
    listed = read_table(spark, data_dir, "recommendations").select("user_id", F.lit(0).alias("line"))
    activity = lines.unionByName(listed).groupBy("user_id").agg(F.sum("line").alias("n_lines"))
    levels = activity.groupBy("n_lines").agg(F.count("*").alias("users"))
    upto = F.sum("users").over(Window.orderBy("n_lines"))
    everyone = F.sum("users").over(Window.partitionBy())
    deciles = levels.select("n_lines", F.floor(10 * (upto - F.col("users")) / everyone + 1).cast("int").alias("decile"))
    return activity.join(broadcast_if_small(deciles), "n_lines").select("user_id", "decile")


def user_segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@10, precision@10 and recall@10 per model and decile of user activity."""
    scored = per_user_scores(spark, data_dir).join(activity_deciles(spark, data_dir), "user_id")
    return ranking_summary(scored, by=("model", "decile")).select(
        "model", "decile", "n_users", "map_at_k", "precision_at_k", "recall_at_k")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP, MAP@10, precision@10, recall@10 and NDCG@10 per model."""
    return ranking_summary(per_user_scores(spark, data_dir))


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue coverage, concentration, novelty and variety of each model's lists of known films."""
    films, ratings = read_table(spark, data_dir, "films").select("item_id"), read_table(spark, data_dir, "ratings")
    entries = cut_lineage(read_table(spark, data_dir, "recommendations").join(broadcast_if_small(films), "item_id", "left_semi")
                          .select("model", "user_id", "item_id").distinct())
    genres = read_table(spark, data_dir, "genres").select("genre_id")
    links = read_table(spark, data_dir, "film_genres").join(broadcast_if_small(genres), "genre_id", "left_semi")
    lists = entries.groupBy("model").agg(F.count_distinct("user_id").alias("n_lists"))
    return (lists.join(catalogue_use(entries, films.count()), "model").join(novelty(entries, ratings), "model")
            .join(diversity(entries, links), "model", "left")
            .select("model", "n_lists", "coverage", "gini", "novelty", "diversity"))
