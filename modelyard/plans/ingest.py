"""Ingest and cleaning jobs: typed tables from the raw exports, invalid rows set aside.

Each job reads its source with an explicit schema, applies column expressions
only (no Python in the row path) and, where the job's purpose is a table, writes
it under the session's shared folder and returns what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import parse_release_date
from modelyard.functions.strings import null_if_missing, split_part
from modelyard.operators.cleaning import drop_missing
from modelyard.operators.cleaning import normalize_missing as normalize
from modelyard.operators.cleaning import validate_digits as check_digits
from modelyard.operators.ratings import RATING_COLUMNS, invalid_reason
from modelyard.session import output_path
from modelyard.sources.tables import read_table

USER_TEXT_COLUMNS = ("gender", "occupation", "zip_code")


QUARANTINE_SCHEMA = ("seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, "
                     "rated_at TIMESTAMP, reason STRING, status STRING")


def write_ratings_table(lines: DataFrame, path: str) -> None:
    """Write valid lines and the quarantine in one pass over the input.

    One tagged scan is written with ``partitionBy("status")``: ``status=valid``
    holds the ratings table and ``status=quarantine`` the rejected lines with their
    reason, so the two folders partition the input exactly.
    """
    reason = invalid_reason("rating")
    tagged = lines.select(*RATING_COLUMNS, reason.alias("reason"),
                          F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
                          .alias("status"))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_ratings_table(spark: SparkSession, path: str, status: str = "valid") -> DataFrame:
    """The valid lines (or, with ``status="quarantine"``, the rejected ones) of an ingest."""
    df = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).where(F.col("status") == status)
    return df.select(*RATING_COLUMNS) if status == "valid" else df.drop("status")


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings table of valid lines; invalid lines go to a quarantine with a reason."""
    path = output_path(spark, "ratings_ingest")
    write_ratings_table(read_table(spark, data_dir, "ratings"), path)
    return read_ratings_table(spark, path)


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user_id, with '' and 'null' in the text columns turned into NULL."""
    return normalize(users.dropDuplicates(["user_id"]), USER_TEXT_COLUMNS)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users table: one row per user, missing markers as NULL, postal codes as text."""
    table = clean_users(read_table(spark, data_dir, "users"))
    path = output_path(spark, "users_clean")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row, with '' and 'null' in gender, occupation and zip_code turned into NULL."""
    return normalize(read_table(spark, data_dir, "users"), USER_TEXT_COLUMNS)


def validate_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row with a flag telling whether zip_code is ASCII digits only."""
    users = read_table(spark, data_dir, "users").select("user_id", "zip_code")
    return check_digits(users, ["zip_code"])


def type_films(films: DataFrame) -> DataFrame:
    """Films with a DATE release date (NULL when not a real ``d-MMM-yyyy`` day)."""
    return films.select("item_id", "title", parse_release_date("release_date").alias("release_date"),
                        null_if_missing("url").alias("url"))


def ingest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed films table; bad or missing release dates become NULL, no row is dropped."""
    table = type_films(read_table(spark, data_dir, "films"))
    path = output_path(spark, "films_typed")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre rows that have a name (not NULL, '' or 'null') and an index."""
    genres = read_table(spark, data_dir, "genres")
    return drop_missing(genres, ["genre"]).where(F.col("genre_id").isNotNull())


def index_messages(messages: DataFrame) -> DataFrame:
    """(split, label, message_id, text) from ``split/group/number`` paths."""
    return messages.select(split_part("path", 1).alias("split"), split_part("path", 2).alias("label"),
                           split_part("path", 3).alias("message_id"), "text")


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message file with split, group label and file name from its path."""
    return index_messages(read_table(spark, data_dir, "messages"))
