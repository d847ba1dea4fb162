"""Reports and maintained tables over the rating log and its dimensions.

The log can be very large and one account may own a large share of it, so every
job aggregates before it joins (per-user or per-item counts instead of lines)
and joins dimensions through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.functions.strings import is_missing
from modelyard.operators.cleaning import dataset_summary as summarize
from modelyard.operators.cleaning import enrich_ratings as enrich
from modelyard.operators.cleaning import label_genres as label
from modelyard.operators.joins import broadcast_if_small
from modelyard.operators.positions import prefix_max_before
from modelyard.operators.topk import join_values
from modelyard.operators.ratings import (
    current_ratings, dense_core, drop_resent, is_valid_rating, valid_lines)
from modelyard.session import output_path
from modelyard.sources.tables import read_table
from modelyard.sources.versions import read_version, write_version

def _ratings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct items and number of lines of the whole log."""
    return summarize(_ratings(spark, data_dir))


def utc_year(ts) -> F.Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int")
    return F.year(F.date_from_unix_date(days))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, items and lines per calendar year (UTC) of ``rated_at``."""
    return summarize(_ratings(spark, data_dir).withColumn("year", utc_year("rated_at")), by=["year"])


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lines, distinct films, mean and spread of ratings, first and last time."""
    return (valid_lines(_ratings(spark, data_dir))
            .groupBy("user_id")
            .agg(F.count("*").alias("n_lines"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.avg("rating").alias("mean_rating"),
                 F.stddev_pop("rating").alias("stddev_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def most_rated_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k films rated by the most distinct users, with their titles."""
    counts = (valid_lines(_ratings(spark, data_dir))
              .groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users")))
    top = counts.orderBy(F.col("n_users").desc(), F.col("item_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_users").desc(), F.col("item_id"))))
    films = read_table(spark, data_dir, "films").select("item_id", "title")
    titles = films.join(F.broadcast(ranked.select("item_id")), "item_id", "left_semi")
    return ranked.join(titles, "item_id", "left").select("rank", "item_id", "title", "n_users")


def merge_latest(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge new log lines into a table of current ratings keyed by (user, item).

    Newer lines (by ``rated_at``, NULL oldest, then ``seq``) replace older ones;
    invalid lines are ignored.  Merging lines that are already in the table leaves
    it unchanged, and the result does not depend on how lines are batched.
    """
    cols = ["user_id", "item_id", "rating", "rated_at", "seq"]
    merged = lines.select(*cols) if existing is None else \
        existing.select(*cols).unionByName(lines.select(*cols))
    return current_ratings(merged)


LATEST_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, seq BIGINT"


def latest_ratings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the log into the table of current ratings per (user, item) at ``location``.

    Without a location the table is a new one in the shared folder.
    """
    location = location or output_path(spark, "latest_ratings")
    existing = read_version(spark, location, LATEST_SCHEMA)
    write_version(merge_latest(existing, _ratings(spark, data_dir)), location)
    return read_version(spark, location, LATEST_SCHEMA)


HISTORY_SCHEMA = ("user_id BIGINT, item_id BIGINT, rating DOUBLE, seq BIGINT, "
                  "valid_from TIMESTAMP, valid_to TIMESTAMP")


def merge_history(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge new log lines into the table of all versions of each user's rating of a film.

    A version is valid from its ``rated_at`` (NULL: before any time) to that of the next
    one; of lines with the same time the one with the greatest ``seq`` counts.  Late lines
    split the period they fall into, and lines that are already in the table change nothing.
    """
    cols = ["user_id", "item_id", "rating", "seq", F.col("rated_at").alias("valid_from")]
    versions = valid_lines(lines).select(*cols)
    if existing is not None:
        versions = versions.unionByName(existing.drop("valid_to"))
    newest = (versions.groupBy("user_id", "item_id", "valid_from")
              .agg(F.max(F.struct("seq", "rating")).alias("v")))
    in_time = Window.partitionBy("user_id", "item_id").orderBy(F.col("valid_from").asc_nulls_first())
    return newest.select("user_id", "item_id", "v.rating", "v.seq", "valid_from",
                         F.lead("valid_from").over(in_time).alias("valid_to"))


def rating_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merge the log into the table of rating versions with their periods of validity at ``location``.

    Without a location the table is a new one in the shared folder.
    """
    location = location or output_path(spark, "rating_history")
    existing = read_version(spark, location, HISTORY_SCHEMA)
    write_version(merge_history(existing, _ratings(spark, data_dir)), location)
    return read_version(spark, location, HISTORY_SCHEMA)


def latest_ratings_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each user's k most recent valid lines (NULL times last, then greater seq first)."""
    w = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc_nulls_last(),
                                              F.col("seq").desc())
    return (valid_lines(_ratings(spark, data_dir))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "seq", "item_id", "rating", "rated_at"))


def drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without resent copies (first line of each identical group), written out."""
    table = drop_resent(_ratings(spark, data_dir))
    path = output_path(spark, "ratings_deduplicated")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


QUALITY_METRICS = ("n_lines", "n_null_rating", "n_bad_rating", "n_null_time", "n_resent",
                   "n_repeated_pairs", "n_unknown_user", "n_unknown_item", "n_late")


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of problem counts in the log: bad values, copies, re-ratings, unknown keys, late lines.

    Identical lines and pairs come from one GROUPING SETS aggregate.  Lines that name
    unknown users or films are counted per user and per film before the join with the
    dimension.  Late lines need log order and use a scan of their own.
    """
    r = _ratings(spark, data_dir)
    keys = ["user_id", "item_id", "rating", "rated_at"]
    levels = (r.groupingSets([keys, ["user_id", "item_id"]], *keys)
              .agg(F.count("*").alias("c"), F.grouping_id().alias("gid")))
    c, rating, at_tuple = F.col("c"), F.col("rating"), F.col("gid") == 0
    counts = levels.agg(
        F.sum(F.when(at_tuple, c)).alias("n_lines"),
        F.sum(F.when(at_tuple & rating.isNull(), c)).alias("n_null_rating"),
        F.sum(F.when(at_tuple & rating.isNotNull() & ~is_valid_rating(), c)).alias("n_bad_rating"),
        F.sum(F.when(at_tuple & F.col("rated_at").isNull(), c)).alias("n_null_time"),
        (F.sum(F.when(at_tuple, c)) - F.count_if(at_tuple)).alias("n_resent"),
        F.count_if(~at_tuple & (c >= 2)).alias("n_repeated_pairs"))

    def lines_without(table: str, key: str, name: str) -> DataFrame:
        known = read_table(spark, data_dir, table).select(key)
        return r.groupBy(key).agg(F.count("*").alias("c")).join(known, key, "left_anti").agg(F.sum("c").alias(name))

    late = (prefix_max_before(r.select("seq", "rated_at"), "seq", "rated_at", "max_before")
            .agg(F.count_if(F.col("rated_at") < F.col("max_before")).alias("n_late")))
    totals = counts.withColumn("k", F.lit(1))
    for more in (late, lines_without("users", "user_id", "n_unknown_user"), lines_without("films", "item_id", "n_unknown_item")):
        totals = totals.join(more.withColumn("k", F.lit(1)), "k")
    return totals.select(*[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in QUALITY_METRICS])


def item_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's mean valid rating and line count, plus a NULL-item row with the global mean."""
    per_item = (valid_lines(_ratings(spark, data_dir)).groupBy("item_id")
                .agg(F.count("*").alias("n_lines"), F.sum("rating").alias("s")))
    overall = per_item.agg(F.lit(None).cast("bigint").alias("item_id"),
                           F.sum("n_lines").alias("n_lines"), F.sum("s").alias("s"))
    both = per_item.unionByName(overall)
    return both.where(F.col("n_lines") > 0).select(
        "item_id", F.col("n_lines").cast("bigint").alias("n_lines"),
        (F.col("s") / F.col("n_lines")).alias("mean_rating"))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: linked films, their rating lines and the mean valid rating."""
    genres = read_table(spark, data_dir, "genres")
    links = read_table(spark, data_dir, "film_genres").select("item_id", "genre_id").distinct()
    links = links.join(broadcast_if_small(genres.select("genre_id").distinct()), "genre_id")
    per_item = _ratings(spark, data_dir).groupBy("item_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(is_valid_rating(), F.col("rating"))).alias("valid_sum"),
        F.count_if(is_valid_rating()).alias("valid_n"))
    per_genre = (links.join(per_item, "item_id", "left")
                 .groupBy("genre_id")
                 .agg(F.count("*").alias("n_items"),
                      F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"),
                      F.sum("valid_sum").alias("valid_sum"),
                      F.sum("valid_n").alias("valid_n")))
    return (genres.join(per_genre, "genre_id", "left").select(
        "genre_id", "genre",
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("valid_n") > 0, F.col("valid_sum") / F.col("valid_n")).alias("mean_rating")))


def genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: films rated (current ratings) and their mean rating.

    Repeated links count once and links to unknown genre ids are ignored.  The
    per-pair current ratings are joined to the small link table, then aggregated
    per (user, genre) with map-side partial sums.
    """
    genres = read_table(spark, data_dir, "genres")
    links = (read_table(spark, data_dir, "film_genres").select("item_id", "genre_id").distinct()
             .join(broadcast_if_small(genres), "genre_id"))
    current = current_ratings(_ratings(spark, data_dir)).select("user_id", "item_id", "rating")
    return (current.join(broadcast_if_small(links), "item_id")
            .groupBy("user_id", "genre_id", "genre")
            .agg(F.count("*").alias("n_items"), F.avg("rating").alias("mean_rating")))


def label_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked film's known genre ids (ascending) and their names in the same order."""
    return label(read_table(spark, data_dir, "film_genres"), read_table(spark, data_dir, "genres"))


def _users_once(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "users").dropDuplicates(["user_id"])


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its user's and film's attributes (NULL when unknown)."""
    return enrich(_ratings(spark, data_dir), read_table(spark, data_dir, "users"),
                  read_table(spark, data_dir, "films"))


def user_title_lists(spark: SparkSession, data_dir: str, sep: str = " | ") -> DataFrame:
    """Per user, the titles of the films on their lines in log order, joined by ``sep``.

    A line whose film is unknown contributes ''.  Long per-user lists are joined
    in pieces (see ``operators.topk.join_values``), so a very active user is
    spread over many tasks instead of one sort of all its lines.
    """
    ratings = _ratings(spark, data_dir).select("seq", "user_id", "item_id")
    films = broadcast_if_small(read_table(spark, data_dir, "films").select("item_id", "title"))
    lines = ratings.join(films, "item_id", "left")
    return (join_values(lines, ["user_id"], "title", "seq", sep)
            .select("user_id", F.col("n").alias("n_lines"), F.col("joined").alias("titles")))


def invalid_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation values that are not in the occupation list, with their user counts."""
    allowed = broadcast_if_small(read_table(spark, data_dir, "occupations").distinct())
    users = _users_once(spark, data_dir).where(~is_missing("occupation"))
    return (users.join(allowed, "occupation", "left_anti")
            .groupBy("occupation").agg(F.count_distinct("user_id").alias("n_users")))


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings between users and films that have at least twenty of them each."""
    current = current_ratings(read_table(spark, data_dir, "ratings"))
    return dense_core(current).select("user_id", "item_id", "rating", "rated_at", "seq")
