"""Whole-table cleaning, summary and enrichment operators.

Each takes DataFrames and returns a DataFrame; the jobs in ``plans`` compose them
over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.strings import failing_columns, is_ascii_digits, is_missing, null_if_missing
from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.positions import with_global_position


def normalize_missing(df: DataFrame, cols, drop: bool = False) -> DataFrame:
    """Turn '' and 'null' (exact, untrimmed) into NULL in ``cols``; optionally drop rows left incomplete."""
    cols = list(cols)
    out = df.withColumns({c: null_if_missing(c) for c in cols})
    return out.dropna(subset=cols) if drop else out


def validate_digits(df: DataFrame, cols) -> DataFrame:
    """Add ``is_digits`` (every column is ASCII digits only) and ``failing`` (names of the others)."""
    checks = {c: is_ascii_digits(c) for c in cols}
    ok = F.lit(True)
    for check in checks.values():
        ok = ok & check
    return df.withColumns({"is_digits": ok, "failing": failing_columns(checks)})


def drop_missing(df: DataFrame, cols) -> DataFrame:
    """Rows whose ``cols`` are all present (not NULL, '' or 'null')."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(c)
    return df.where(keep)


def dataset_summary(ratings: DataFrame, by=()) -> DataFrame:
    """Distinct users, distinct items and lines, overall or per ``by`` group."""
    return ratings.groupBy(*by).agg(F.count_distinct("user_id").alias("n_users"),
                                    F.count_distinct("item_id").alias("n_items"),
                                    F.count("*").alias("n_ratings"))


def enrich_ratings(lines: DataFrame, users: DataFrame, items: DataFrame,
                   user_cols=("age", "gender", "occupation", "zip_code"),
                   item_cols=("title", "release_date")) -> DataFrame:
    """Every line with its user's and item's attributes; unmatched lines keep NULLs.

    Users are deduplicated by id.  Both dimensions join through a size-checked
    broadcast, or a shuffle join that adaptive execution splits when a user is hot.
    """
    u = users.dropDuplicates(["user_id"]).select("user_id", *user_cols)
    i = items.select("item_id", *item_cols)
    return (lines.join(broadcast_if_small(u), "user_id", "left")
            .join(broadcast_if_small(i), "item_id", "left")
            .select(*lines.columns, *user_cols, *item_cols))


def label_genres(item_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Each linked item's known genre ids (ascending) and names in the same order.

    Repeated links count once; links to unknown ids are dropped, so an item whose
    links are all unknown gets two empty arrays.
    """
    links = item_genres.select("item_id", "genre_id").distinct()
    known = F.when(F.col("genre").isNotNull(), F.struct("genre_id", "genre"))
    lists = (links.join(broadcast_if_small(genres.select("genre_id", "genre")), "genre_id", "left")
             .groupBy("item_id").agg(F.sort_array(F.collect_list(known)).alias("g")))
    return lists.select("item_id", F.transform("g", lambda x: x["genre_id"]).alias("genre_ids"),
                        F.transform("g", lambda x: x["genre"]).alias("genres"))


def sort_ratings(ratings: DataFrame) -> DataFrame:
    """Lines in numeric (user, item) order with ties by seq, and their 1-based position ``pos``."""
    return with_global_position(ratings, ["user_id", "item_id", "seq"], "pos")
