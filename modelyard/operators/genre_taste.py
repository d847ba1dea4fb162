"""Ratings of new films predicted from their genres and what each user gave such films before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import broadcast_if_small


def _fold_sums(folds: int) -> Column:
    """Sum and number of the ratings in each fold."""
    inside = [F.when(F.col("fold") == k, F.col("rating")) for k in range(folds)]
    return F.array(*[F.struct(F.coalesce(F.sum(r), F.lit(0.0)).alias("total"), F.count(r).alias("n")) for r in inside])


def taste_features(ratings: DataFrame, genres: DataFrame, folds: int) -> DataFrame:
    """Each rating in each fold's view: ``k``, ``is_new``, ``rating``, ``user_mean`` and ``genre_mean``.

    In view ``k`` only ratings outside fold ``k`` are known.  ``user_mean`` is the mean of the user's
    known ratings of other items (NULL without any) and ``genre_mean`` weights them by the number of
    genres shared with this item.  Both come from one profile per user, of the size of the genre
    list, so no two ratings of a user are ever paired.
    """
    listed = genres.groupBy("item_id").agg(F.collect_set("genre_id").alias("genres"))
    rated = (ratings.join(broadcast_if_small(listed), "item_id", "left")
             .withColumn("genres", F.coalesce("genres", F.expr("array()").cast("array<int>"))))
    by_genre = (rated.select("user_id", "fold", "rating", F.explode("genres").alias("genre"))
                .groupBy("user_id", "genre").agg(_fold_sums(folds).alias("sums"))
                .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "sums"))).alias("by_genre")))
    profiles = ratings.groupBy("user_id").agg(_fold_sums(folds).alias("overall")).join(by_genre, "user_id", "left")
    views = (rated.join(broadcast_if_small(profiles), "user_id")
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).withColumn("is_new", F.col("fold") == F.col("k")))

    def known(sums: Column, field: str) -> Column:
        return F.aggregate(F.filter(sums, lambda s, fold: fold != F.col("k")), F.lit(0.0), lambda a, s: a + s[field])

    def shared(field: str, own: Column) -> Column:
        of_genres = F.aggregate("genres", F.lit(0.0), lambda a, g: a + known(F.col("by_genre")[g], field))
        return of_genres - F.when(F.col("is_new"), 0.0).otherwise(own * F.size("genres"))

    own = F.when(F.col("is_new"), 0.0)
    n_others = known(F.col("overall"), "n") - own.otherwise(1.0)
    user_mean = F.when(n_others > 0, (known(F.col("overall"), "total") - own.otherwise(F.col("rating"))) / F.nullif(n_others, F.lit(0.0)))
    n_shared = shared("n", F.lit(1.0))
    views = views.select("k", "is_new", "rating", user_mean.alias("user_mean"), n_shared.alias("n_shared"),
                         shared("total", F.col("rating")).alias("shared_total"))
    genre_mean = F.when(F.col("n_shared") > 0, F.col("shared_total") / F.nullif("n_shared", F.lit(0.0))).otherwise(F.col("user_mean"))
    return views.select("k", "is_new", "rating", "user_mean", F.when(F.col("user_mean").isNotNull(), genre_mean).alias("genre_mean"))


def least_squares(rows: DataFrame, by: str, features: list[str], target: str) -> dict[int, list[float]]:
    """Intercept and coefficients per value of ``by``, from one aggregate of sums of products."""
    terms = [F.lit(1.0), *map(F.col, features), F.col(target)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy(by).agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs])
    fitted = {}
    for row in sums.collect():
        products = np.zeros((len(terms), len(terms)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"s{i}_{j}"]
        fitted[row[by]] = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0].tolist()
    return fitted
