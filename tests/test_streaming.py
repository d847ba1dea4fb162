"""Streaming jobs survive stops and restarts without losing or repeating lines."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from table_folders import sf_dir
from oracle import compare, spark_rows
from modelyard.plans import log_reports, streams
from modelyard.streaming.ratings import (
    error_report, ingest_ratings_stream, item_stats_stream, prediction_errors, prediction_errors_stream, read_ingested,
    read_item_stats, read_prediction_errors, read_ratings_stream)
from modelyard.sources.tables import read_table
from modelyard.operators.ratings import valid_lines


def _split_log(spark, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ratings = read_table(spark, sf_dir("sf0.001"), "ratings")
    # Files arrive out of seq order, so later files carry older lines too.
    (ratings.withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(parts)))
     .repartition(parts, "part").drop("part").write.mode("overwrite").parquet(folder))
    return folder


def _stop_after_one_batch(query) -> None:
    deadline = time.monotonic() + 60
    while not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.05)
    query.stop()


def test_ingest_restarts_exactly_once(spark):
    src = _split_log(spark, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table, ck = os.path.join(out, "table"), os.path.join(out, "ck")
    for _ in range(2):
        q = ingest_ratings_stream(read_ratings_stream(spark, src, "*.parquet", max_files_per_trigger=1),
                                  table, ck, available_now=False)
        _stop_after_one_batch(q)
    q = ingest_ratings_stream(read_ratings_stream(spark, src, "*.parquet", max_files_per_trigger=1), table, ck)
    q.awaitTermination()
    got = read_ingested(spark, table)
    expected = valid_lines(read_table(spark, sf_dir("sf0.001"), "ratings"))
    assert not compare(spark_rows(got), spark_rows(expected))
    quarantine = read_ingested(spark, table, "quarantine")
    total = read_table(spark, sf_dir("sf0.001"), "ratings").count()
    assert got.count() + quarantine.count() == total


def test_item_stats_restarts(spark):
    src = _split_log(spark, 4)
    out = tempfile.mkdtemp(prefix="stats-out-")
    table, ck = os.path.join(out, "table"), os.path.join(out, "ck")
    q = item_stats_stream(read_ratings_stream(spark, src, "*.parquet", max_files_per_trigger=1),
                          table, ck, available_now=False)
    _stop_after_one_batch(q)
    q = item_stats_stream(read_ratings_stream(spark, src, "*.parquet", max_files_per_trigger=1), table, ck)
    q.awaitTermination()
    got = read_item_stats(spark, table)
    lines = valid_lines(read_table(spark, sf_dir("sf0.001"), "ratings"))
    expected = lines.groupBy("item_id").agg(F.count("*").alias("n_lines"), F.avg("rating").alias("mean_rating"),
                                           F.max("rated_at").alias("last_rated_at"))
    assert not compare(spark_rows(got), spark_rows(expected))


def _log_folders(spark) -> tuple[str, list]:
    """A tables folder whose log has only its first half yet, and the other half."""
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    ratings = read_table(spark, sf_dir("sf0.001"), "ratings")
    first = F.pmod(F.xxhash64("seq"), F.lit(2)) == 0
    ratings.where(first).repartition(3).write.parquet(f"{folder}/ratings.parquet")
    return folder, ratings.where(~first)


def test_jobs_continue_at_their_location(spark):
    folder, rest = _log_folders(spark)
    out = tempfile.mkdtemp(prefix="continued-")
    jobs = {"ingest": streams.ratings_stream_ingest, "stats": streams.streaming_item_stats, "latest": log_reports.latest_ratings}
    halves = {name: job(spark, folder, f"{out}/{name}").count() for name, job in jobs.items()}
    rest.repartition(2).write.mode("append").parquet(f"{folder}/ratings.parquet")
    for name, job in jobs.items():
        whole = job(spark, folder, f"{out}/{name}")
        # The same table as one file, read in one run
        expected = job(spark, sf_dir("sf0.001"))
        assert not compare(spark_rows(whole), spark_rows(expected))
        assert halves[name] < whole.count() or name == "stats"


def test_prediction_errors_equal_the_batch_result(spark):
    src = _split_log(spark, 6)
    out = tempfile.mkdtemp(prefix="errors-out-")
    table, ck = os.path.join(out, "table"), os.path.join(out, "ck")
    predictions = read_table(spark, sf_dir("sf0.001"), "rating_predictions")
    expected = error_report(prediction_errors(read_table(spark, sf_dir("sf0.001"), "ratings"), predictions))

    def lines():
        return read_ratings_stream(spark, src, "*.parquet", max_files_per_trigger=1)

    _stop_after_one_batch(prediction_errors_stream(lines(), predictions, table, ck, available_now=False))
    partial = read_prediction_errors(spark, table).agg(F.sum("n")).first()[0]
    prediction_errors_stream(lines(), predictions, table, ck).awaitTermination()
    assert not compare(spark_rows(read_prediction_errors(spark, table)), spark_rows(expected))
    assert partial < expected.agg(F.sum("n")).first()[0]
