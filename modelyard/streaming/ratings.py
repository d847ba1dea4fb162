"""Streaming versions of the rating-log jobs.

All jobs read the log with the file source, record progress in a checkpoint
folder and write with exactly-once semantics, so a job that is stopped and
restarted any number of times ends with the same table as one uninterrupted run.
No watermark is used: late lines are never dropped.

* :func:`ingest_ratings_stream` tags each line valid or quarantined and appends it
  to a parquet file sink partitioned by status; the sink's commit log makes a
  replayed micro-batch invisible until committed, so no line is lost or doubled.
* :func:`item_stats_stream` keeps per-film count, rating sum and latest time in
  Spark's state store.  Each micro-batch writes the whole table as a new version, and
  readers take the newest committed one.
* :func:`prediction_errors_stream` joins the lines with a fixed table of predictions and keeps
  error sums per model and month in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators.ratings import RATING_COLUMNS, invalid_reason, is_valid_rating
from modelyard.sources.tables import RATINGS
from modelyard.sources.versions import read_version, write_version

INGEST_SCHEMA = ("seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, "
                 "rated_at TIMESTAMP, reason STRING, status STRING")
STATS_SCHEMA = "item_id BIGINT, n_lines BIGINT, rating_sum DOUBLE, last_rated_at TIMESTAMP"
ERRORS_SCHEMA = "model STRING, month DATE, n BIGINT, error_sum DOUBLE, square_sum DOUBLE"


def read_ratings_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating files of ``folder`` (matching ``file_glob``) as a stream with the ratings schema."""
    reader = spark.readStream.schema(RATINGS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime="0 seconds").start()


def ingest_ratings_stream(lines: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append valid lines (``status=valid``) and quarantined ones with a reason to ``table_path``."""
    reason = invalid_reason("rating")
    tagged = lines.select(*RATING_COLUMNS, reason.alias("reason"),
                          F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
                          .alias("status"))
    writer = (tagged.writeStream.format("parquet").partitionBy("status")
              .option("checkpointLocation", checkpoint).option("path", table_path)
              .outputMode("append"))
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, table_path: str, status: str = "valid") -> DataFrame:
    """Committed rows of an ingest sink (valid lines by default)."""
    df = spark.read.schema(INGEST_SCHEMA).parquet(table_path).where(F.col("status") == status)
    return df.select(*RATING_COLUMNS) if status == "valid" else df.drop("status")


def item_stats_stream(lines: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Maintain per-film count, rating sum and latest time of valid lines under ``table_path``."""
    stats = (lines.where(is_valid_rating())
             .groupBy("item_id")
             .agg(F.count("*").alias("n_lines"), F.sum("rating").alias("rating_sum"),
                  F.max("rated_at").alias("last_rated_at")))

    writer = (stats.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, number: write_version(batch, table_path, number))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def prediction_errors(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Number of comparisons and sums of errors per model and month, of a stream or a table of lines.

    Every valid line with a time is compared with all distinct predictions for its user and film.
    """
    usable = predictions.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).distinct()
    month = F.trunc(F.to_date(F.to_utc_timestamp("rated_at", F.current_timezone())), "month")
    error = F.col("prediction") - F.col("rating")
    return (lines.where(is_valid_rating() & F.col("rated_at").isNotNull()).join(usable, ["user_id", "item_id"])
            .groupBy("model", month.alias("month"))
            .agg(F.count("*").alias("n"), F.sum(error).alias("error_sum"), F.sum(error * error).alias("square_sum")))


def prediction_errors_stream(lines: DataFrame, predictions: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain :func:`prediction_errors` of a stream of lines under ``table_path``."""
    writer = (prediction_errors(lines, predictions).writeStream.outputMode("complete")
              .foreachBatch(lambda batch, number: write_version(batch, table_path, number))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def error_report(errors: DataFrame) -> DataFrame:
    """(model, month, n, rmse, bias) from the sums of :func:`prediction_errors`."""
    return errors.select("model", "month", "n", F.sqrt(F.col("square_sum") / F.col("n")).alias("rmse"),
                         (F.col("error_sum") / F.col("n")).alias("bias"))


def read_prediction_errors(spark: SparkSession, table_path: str) -> DataFrame:
    """The error report after the newest committed batch."""
    return error_report(read_version(spark, table_path, ERRORS_SCHEMA))


def read_item_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The statistics after the newest committed batch."""
    return read_version(spark, table_path, STATS_SCHEMA).select(
        "item_id", "n_lines", (F.col("rating_sum") / F.col("n_lines")).alias("mean_rating"), "last_rated_at")
