"""Merging log lines into the table of rating versions."""

from datetime import datetime

from modelyard.plans.log_reports import HISTORY_SCHEMA, merge_history

LINES = "seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"


def day(n):
    return datetime(2020, 1, n)


# Made-up lines: a late one, one without a time, two with the same time and an invalid one.
ROWS = [(1, 7, 1, 3.0, day(2)), (2, 7, 1, 5.0, day(9)), (3, 7, 1, 4.0, day(5)), (4, 7, 1, 2.0, None),
        (5, 7, 1, 1.0, day(9)), (6, 7, 1, 99.0, day(10)), (7, 8, 1, 3.0, None)]
HISTORY = [(7, 1, 1.0, 5, day(9), None), (7, 1, 2.0, 4, None, day(2)), (7, 1, 3.0, 1, day(2), day(5)),
           (7, 1, 4.0, 3, day(5), day(9)), (8, 1, 3.0, 7, None, None)]


def versions(table):
    return sorted(map(tuple, table.collect()), key=lambda r: r[:3])


def test_versions_follow_each_other_without_gaps(spark):
    assert versions(merge_history(None, spark.createDataFrame(ROWS, LINES))) == HISTORY


def test_batches_and_repeats_do_not_change_the_history(spark):
    table = spark.createDataFrame([], HISTORY_SCHEMA)
    for batch in (ROWS[4:], ROWS[:3], ROWS[2:5], ROWS):
        table = merge_history(table, spark.createDataFrame(batch, LINES))
    assert versions(table) == HISTORY
