"""Explicit schemas and readers for the tables the jobs consume.

Every table is read with its declared schema, never an inferred one, so a file
with a drifted type fails loudly at the scan instead of deep inside a job.
Columns a job does not select are pruned by the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

FILMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("url", T.StringType()),
])

FILM_GENRES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("genre_id", T.IntegerType()),
])

GENRES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("genre_id", T.IntegerType()),
])

OCCUPATIONS = T.StructType([T.StructField("occupation", T.StringType())])

RATING_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

MESSAGES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

CLASS_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "users": USERS,
    "films": FILMS,
    "film_genres": FILM_GENRES,
    "genres": GENRES,
    "occupations": OCCUPATIONS,
    "rating_predictions": RATING_PREDICTIONS,
    "recommendations": RECOMMENDATIONS,
    "messages": MESSAGES,
    "class_scores": CLASS_SCORES,
    "embeddings": EMBEDDINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables in one folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
