"""Exact order statistics, running maxima and global positions against brute force."""

import random

from modelyard.operators import positions as P


def test_values_at_ranks_matches_sorting(spark, monkeypatch):
    monkeypatch.setattr(P, "SMALL_RANGE_ROWS", 50)
    rng = random.Random(7)
    values = rng.sample(range(-10_000, 10_000), 3000) + [5] * 400  # many ties
    df = spark.createDataFrame([(v,) for v in values], "x bigint").repartition(7)
    ordered = sorted(values)
    ranks = [1, 2, 999, 1500, 3400, len(values)]
    got = P.values_at_ranks(df, "x", ranks, buckets=16)
    assert got == {r: ordered[r - 1] for r in ranks}
    assert P.values_at_ranks(df, "x", [0, len(values) + 1]) == {0: None, len(values) + 1: None}


def test_prefix_max_before(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in range(1, 2001)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint, v bigint").repartition(5)
    got = {r["seq"]: r["m"] for r in P.prefix_max_before(df, "seq", "v", "m", buckets=13).collect()}
    best, expected = None, {}
    for seq, v in sorted(rows):
        expected[seq] = best
        if v is not None and (best is None or v > best):
            best = v
    assert got == expected


def test_global_position_is_exact(spark):
    rows = [(i % 37, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(6)
    got = P.with_global_position(df, ["a", "b"], "pos").select("a", "b", "pos").collect()
    expected = {(a, b): i + 1 for i, (a, b) in enumerate(sorted(rows))}
    assert {(r["a"], r["b"]): r["pos"] for r in got} == expected


# The ten-line split example: seq, user, item.
SPLIT_ROWS = [(1, 1, 10), (2, 2, 10), (3, 1, 2), (4, 1, 30), (5, 2, 20), (6, 3, 10),
              (7, 2, 30), (8, 1, 40), (9, 2, 5), (10, 3, 20)]


def _split_df(spark):
    return spark.createDataFrame(SPLIT_ROWS, "seq bigint, user_id bigint, item_id bigint").repartition(3)


def test_sorted_order(spark):
    df = _split_df(spark)
    ordered = [r["seq"] for r in df.orderBy("user_id", "item_id", "seq").collect()]
    assert ordered == [3, 1, 4, 8, 9, 2, 5, 7, 6, 10]
