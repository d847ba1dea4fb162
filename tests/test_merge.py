"""Merging log lines into the current-ratings table is idempotent and order-free."""

from pyspark.sql import functions as F

from table_folders import sf_dir
from oracle import compare, spark_rows
from modelyard.plans.log_reports import merge_latest
from modelyard.sources.tables import read_table


def test_merge_is_idempotent_and_batch_independent(spark):
    lines = read_table(spark, sf_dir("sf0.01"), "ratings")
    once = merge_latest(None, lines).cache()
    again = merge_latest(once, lines)
    assert not compare(spark_rows(again), spark_rows(once))
    first = merge_latest(None, lines.where(F.col("seq") % 2 == 0))
    batched = merge_latest(first, lines.where(F.col("seq") % 2 == 1))
    assert not compare(spark_rows(batched), spark_rows(once))
