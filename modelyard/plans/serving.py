"""Jobs that serve a recommender: predictions for requested pairs and published lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.neighbors import knn_neighbours, sparse_vectors
from modelyard.operators.ratings import current_ratings, valid_lines
from modelyard.operators.serving import fit_predictor, load_predictor, mark_unfit, publishable_lists
from modelyard.plans.evaluation import popularity_ranking
from modelyard.session import cut_lineage, output_path
from modelyard.sources.tables import read_table
from modelyard.sources.versions import read_version, replace_groups

PUBLISHED = "model STRING, user_id BIGINT, rank INT, item_id BIGINT, title STRING, source STRING"
LIST_LENGTH = 10


def score_requested_pairs(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """A rating for every requested pair, from factors or, for unknown users or films, from means.

    Requested pairs are those of the predictions table.  They are left out of the training
    ratings, so the scores can be compared with the true ratings.  The model is saved to
    ``location``, by default a new shared folder, and the predictions come from the saved copy.
    """
    requested = read_table(spark, data_dir, "rating_predictions").select("user_id", "item_id").distinct()
    current = current_ratings(read_table(spark, data_dir, "ratings"))
    training = cut_lineage(current.join(requested, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", "rating"))
    location = location or output_path(spark, "models", "rating_predictor")
    fit_predictor(training).save(location)
    return load_predictor(spark, location).predict(requested)


def publish_recommendations(spark: SparkSession, data_dir: str, location: str | None = None, k: int = LIST_LENGTH) -> DataFrame:
    """Each model's lists without seen, unknown or repeated films, filled up with popular ones.

    The lists are written to ``published`` below ``location``, by default a new shared folder,
    where they replace earlier lists of the same model and user.  Rows that were taken out
    go to ``removed`` with the reason.  Returns all published lists.
    """
    lists = read_table(spark, data_dir, "recommendations").select("model", "user_id", "rank", "item_id")
    ratings, films = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "films").select("item_id", "title")
    seen = cut_lineage(ratings.select("user_id", "item_id").join(lists.select("user_id").distinct(), "user_id", "left_semi").distinct())
    marked = cut_lineage(mark_unfit(lists, seen, films))
    popular = popularity_ranking(valid_lines(ratings).join(broadcast_if_small(films.select("item_id")), "item_id", "left_semi"))
    titles = films.groupBy("item_id").agg(F.min("title").alias("title"))
    published = publishable_lists(marked, seen, popular, k).join(broadcast_if_small(titles), "item_id")

    location = location or output_path(spark, "published_recommendations")
    replaced = marked.select("model", "user_id")
    replace_groups(marked.where("reason is not null"), f"{location}/removed", replaced)
    replace_groups(published.select("model", "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "title", "source"),
                   f"{location}/published", replaced)
    return read_version(spark, f"{location}/published", PUBLISHED)


def explain_recommendations(spark: SparkSession, data_dir: str, liked: float = 4.0) -> DataFrame:
    """Each recommended film with the film its user rated at least ``liked`` that is most similar to it.

    Similarity is the cosine of the films' current ratings over users; equal ones, to nine decimals,
    go to the smaller item id.  A film without such a neighbour keeps NULLs.
    """
    lists = read_table(spark, data_dir, "recommendations").select("model", "user_id", "rank", "item_id")
    current = cut_lineage(current_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "item_id", "rating"))
    nearest = knn_neighbours(sparse_vectors(current, "item_id", "user_id", "rating"), lists.select("user_id", "item_id").distinct(),
                             1, min_rating=liked, decimals=9)
    titles = read_table(spark, data_dir, "films").select(F.col("item_id").alias("reason_item_id"), F.col("title").alias("reason_title"))
    reasons = (nearest.select("user_id", "item_id", F.col("j").alias("reason_item_id"), F.col("score").alias("similarity"))
               .join(broadcast_if_small(titles), "reason_item_id", "left"))
    return (lists.join(reasons, ["user_id", "item_id"], "left")
            .select("model", "user_id", "rank", "item_id", "reason_item_id", "reason_title", "similarity"))
