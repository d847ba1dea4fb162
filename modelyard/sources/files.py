"""Readers for the classic on-disk layouts of rating data and message collections.

* ratings: tab-separated ``user item rating timestamp`` lines (epoch seconds);
  the position of each line in the input becomes ``seq``;
* users and items: pipe-separated records, read with an explicit schema;
* lookups (genres, occupations): pipe-separated, blank lines skipped;
* messages: one file per message under ``<split>/<group>/<number>``.

All readers use an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions.dates import parse_release_date
from modelyard.operators.positions import with_global_position

RAW_RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, epoch BIGINT"
RAW_USERS = "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING"
RAW_ITEMS = "item_id BIGINT, title STRING, release_date STRING, video_date STRING, url STRING"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from tab-separated lines, with ``seq`` = 1-based line position.

    Line order is recovered from the file path, the split's start offset and the
    row's place inside its split, then turned into an exact global position.
    """
    raw = (spark.read.schema(RAW_RATINGS).option("sep", "\t").option("mode", "PERMISSIVE").csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    positioned = with_global_position(raw, ["_file", "_block", "_row"], "seq")
    return positioned.select("seq", "user_id", "item_id", "rating",
                             F.timestamp_seconds("epoch").alias("rated_at"))


def read_users(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """User records; the postal code stays text (leading zeros and letters kept)."""
    return spark.read.schema(RAW_USERS).option("sep", sep).option("quote", "").csv(path)


def read_items(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Item records with the release date parsed from ``d-MMM-yyyy`` (NULL when invalid).

    The URL is the fifth field; the fourth (a video release date) and later ones (genre flags) are ignored.
    """
    raw = spark.read.schema(RAW_ITEMS).option("sep", sep).option("quote", "").csv(path)
    return raw.select("item_id", "title", parse_release_date("release_date").alias("release_date"), "url")


def read_lookup(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = "|") -> DataFrame:
    """A small dimension file (genres, occupations); blank lines are skipped."""
    df = spark.read.schema(schema).option("sep", sep).option("quote", "").csv(path)
    return df.dropna(how="all")


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One row per message file: split, label and message_id from the last three path parts."""
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")))
    parts = F.split(F.col("file"), "/")
    n = F.size(parts)
    return files.select(F.element_at(parts, n - 2).alias("split"), F.element_at(parts, n - 1).alias("label"),
                        F.element_at(parts, n).alias("message_id"), "text")
