"""What accuracy hides about recommendation lists: catalogue use, concentration, novelty, variety."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.operators.joins import broadcast_if_small


def catalogue_use(entries: DataFrame, n_items: int) -> DataFrame:
    """Per model, ``coverage`` and the Gini index of how often each of ``n_items`` items is listed.

    Items listed equally often are counted together, so the running positions are over the
    distinct numbers of lists, not over the catalogue.
    """
    levels = entries.groupBy("model", "item_id").agg(F.count("*").alias("x")).groupBy("model", "x").agg(F.count("*").alias("items"))
    upto = F.sum("items").over(Window.partitionBy("model").orderBy("x"))
    listed = F.sum("items").over(Window.partitionBy("model"))
    # The last position of a level, after all items in no list.
    placed = levels.withColumn("last", n_items - listed + upto)
    ranks = F.col("items") * (2 * F.col("last") - F.col("items") + 1 - n_items - 1)
    return placed.groupBy("model").agg((F.sum("items") / n_items).alias("coverage"),
                                       (F.sum(F.col("x") * ranks) / (n_items * F.sum(F.col("x") * F.col("items")))).alias("gini"))


def novelty(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per model, the mean over list entries of log2((U + 1) / (u + 1)) for u of U users with the item."""
    users = ratings.agg(F.count_distinct("user_id")).first()[0]
    seen = ratings.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count("*").alias("u"))
    surprise = F.log2(F.lit(users + 1.0) / (F.coalesce("u", F.lit(0)) + 1))
    return (entries.groupBy("model", "item_id").agg(F.count("*").alias("x")).join(broadcast_if_small(seen), "item_id", "left")
            .groupBy("model").agg((F.sum(F.col("x") * surprise) / F.sum("x")).alias("novelty")))


def diversity(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Per model, the mean over lists of the mean genre distance between a list's films.

    ``links`` holds item_id and genre_id.  Films without genres are left out, and so are lists
    with fewer than two others.  Each list is one row, whose films are compared inside an expression.
    """
    genres = links.groupBy("item_id").agg(F.collect_set("genre_id").alias("genres"))
    lists = (entries.join(broadcast_if_small(genres), "item_id").groupBy("model", "user_id")
             .agg(F.collect_list("genres").alias("films")).where(F.size("films") > 1))

    def to_later(film, at):
        later = F.filter("films", lambda other, place: place > at)
        return F.aggregate(later, F.lit(0.0), lambda total, other: total + 1 - F.size(F.array_intersect(film, other))
                           / F.size(F.array_union(film, other)))

    total = F.aggregate(F.transform("films", to_later), F.lit(0.0), lambda a, b: a + b)
    n = F.size("films")
    return lists.select("model", (total / (n * (n - 1) / 2)).alias("distance")).groupBy("model").agg(F.avg("distance").alias("diversity"))
