"""Operators over the rating log: validity, the current rating of a pair, dedup.

The log is append-only and can be huge and skewed (one account may hold a large
share of all lines).  Every operator here is a hash aggregate or a filter, so
Spark combines map-side before it shuffles and no key ever has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import broadcast_if_small
from modelyard.session import cut_lineage

MIN_RATING = 0.5
MAX_RATING = 5.0

RATING_COLUMNS = ("seq", "user_id", "item_id", "rating", "rated_at")


def is_valid_rating(c="rating") -> Column:
    """Rating present, not NaN, within 0.5..5 inclusive.

    A plain conjunction (never NULL: a NULL rating fails the first term), so the
    null check and the range bounds are pushed down to the Parquet scan.
    """
    r = F.col(c) if isinstance(c, str) else c
    return r.isNotNull() & ~F.isnan(r) & (r >= MIN_RATING) & (r <= MAX_RATING)


def invalid_reason(c="rating") -> Column:
    """Why a line is rejected, or NULL for a valid line."""
    r = F.col(c) if isinstance(c, str) else c
    return (F.when(r.isNull(), F.lit("null rating"))
            .when(F.isnan(r), F.lit("NaN rating"))
            .when(~r.between(MIN_RATING, MAX_RATING), F.lit("rating out of range")))


def valid_lines(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating())


def recency_key() -> Column:
    """Orders lines by recency: a NULL time is older than any time, ties by greater seq."""
    return F.struct(F.col("rated_at").isNotNull().alias("has_time"),
                    F.col("rated_at").alias("t"), F.col("seq").alias("s"))


def current_ratings(ratings: DataFrame, keys=("user_id", "item_id")) -> DataFrame:
    """One row per pair: the valid line with the greatest ``rated_at`` (NULL oldest), then seq.

    A hash aggregate with a partial (map-side) ``max`` of a struct, so the merge is
    order-independent and resent or late lines can never overwrite newer ones.
    """
    latest = (valid_lines(ratings)
              .groupBy(*keys)
              .agg(F.max(F.struct(recency_key().alias("k"), F.col("rating"), F.col("rated_at"),
                                  F.col("seq"))).alias("m")))
    return latest.select(*keys, F.col("m.rating").alias("rating"),
                         F.col("m.rated_at").alias("rated_at"), F.col("m.seq").alias("seq"))


def drop_resent(ratings: DataFrame) -> DataFrame:
    """Keep the smallest-seq line of each group equal in user, item, rating and time.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, which is what
    "copies" means here; ``min(seq)`` is combined map-side.
    """
    keys = ["user_id", "item_id", "rating", "rated_at"]
    return (ratings.groupBy(*keys).agg(F.min("seq").alias("seq"))
            .select(*RATING_COLUMNS))


def dense_core(ratings: DataFrame, min_ratings: int = 20, keys=("user_id", "item_id")) -> DataFrame:
    """The largest part of ``ratings`` in which every value of each key has at least ``min_ratings`` rows.

    Dropping a film can take a user below the bound and the other way round, so both are
    filtered in turn until nothing falls away.
    """
    kept = cut_lineage(ratings)
    n = kept.count()
    while True:
        for key in keys:
            enough = kept.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= min_ratings).select(key)
            kept = kept.join(broadcast_if_small(enough), key, "left_semi").select(*ratings.columns)
        kept = cut_lineage(kept)
        n, before = kept.count(), n
        if n == before:
            return kept
