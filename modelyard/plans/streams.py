"""Stream jobs run to completion over the current files of the rating log.

Each call starts a Structured Streaming query with an available-now trigger, waits until
every file present has been processed, and returns the resulting table.  With a
``location`` a call continues where the last one there ended; without one it starts anew
in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.session import output_path
from modelyard.sources.tables import RATINGS, read_table, table_path
from modelyard.streaming.ratings import (
    ingest_ratings_stream, item_stats_stream, prediction_errors_stream, read_ingested, read_item_stats,
    read_prediction_errors, read_ratings_stream)

RATINGS_FILE = "ratings.parquet"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a stream, whether its table is one file or a folder of part files."""
    path = table_path(data_dir, "ratings")
    files = spark.read.schema(RATINGS).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{RATINGS_FILE}"):
        return read_ratings_stream(spark, data_dir, RATINGS_FILE)
    return read_ratings_stream(spark, path)


def ratings_stream_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the rating log into the typed ratings table and its quarantine, exactly once."""
    base = location or output_path(spark, "ratings_stream")
    ingest_ratings_stream(_log_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{base}/table")


def streaming_item_stats(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Running per-film counts, mean rating and latest time, maintained from the stream."""
    base = location or output_path(spark, "item_stats_stream")
    item_stats_stream(_log_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_item_stats(spark, f"{base}/table")


def stream_prediction_monitor(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each rating model's error and bias by month, kept up to date as true ratings arrive."""
    base = location or output_path(spark, "prediction_monitor")
    predictions = read_table(spark, data_dir, "rating_predictions")
    prediction_errors_stream(_log_stream(spark, data_dir), predictions, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_prediction_errors(spark, f"{base}/table")
