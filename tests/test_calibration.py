"""Calibrated scores against an exhaustive search, and the dense core of the ratings."""

import numpy as np
from pyspark.sql import functions as F

from modelyard.operators.calibration import apply_calibration, fit_calibration
from modelyard.operators.ratings import dense_core
from modelyard.plans.classifier_quality import calibrate_scores
from modelyard.session import output_path
from modelyard.sources.tables import read_table
from table_folders import sf_dir


def isotonic(scores, labels):
    """Largest over earlier starts of the smallest mean over later ends."""
    at = np.unique(scores)
    n = np.array([(scores == s).sum() for s in at])
    hits = np.array([labels[scores == s].sum() for s in at])
    return at, np.array([max(min(hits[i:j + 1].sum() / n[i:j + 1].sum() for j in range(x, len(at))) for i in range(x + 1))
                         for x in range(len(at))])


def test_calibration_is_the_best_monotone_fit(spark):
    source = np.random.default_rng(3)
    scores, labels = source.integers(5, 60, 300) / 64, source.integers(0, 2, 300)
    labels[scores > 0.6] |= source.integers(0, 2, (scores > 0.6).sum())
    train = spark.createDataFrame([("a", float(s), int(y)) for s, y in zip(scores, labels)], "model string, score double, label int")
    new = np.sort(np.concatenate([scores, source.random(200), [0.0, 1.0]]))
    rows = [("a", str(i), float(s)) for i, s in enumerate(new)] + [("unknown", "0", 0.5)]
    test = spark.createDataFrame(rows, "model string, path string, score double")
    found = {(r["model"], int(r["path"])): r["probability"] for r in apply_calibration(test, fit_calibration(train.repartition(5))).collect()}
    assert found.pop(("unknown", 0)) is None
    got = np.array([found["a", i] for i in range(len(new))])
    assert np.allclose(got, np.interp(new, *isotonic(scores, labels)), atol=1e-12)
    assert (np.diff(got) >= 0).all()


def test_calibrated_messages(spark):
    location = output_path(spark, "models", "test_calibration")
    found = calibrate_scores(spark, sf_dir("sf0.01"), location)
    test = read_table(spark, sf_dir("sf0.01"), "class_scores").where("path like 'test/%' and score between 0 and 1")
    assert found.count() == test.count() == found.select("model", "path").distinct().count()
    assert found.where("probability is null or probability not between 0 and 1").count() == 0
    errors = spark.read.parquet(f"{location}/errors").agg(F.avg("score_mse"), F.avg("probability_mse")).first()
    assert errors[1] <= errors[0] * 1.05


def test_dense_core(spark):
    source = np.random.default_rng(4)
    pairs = {(int(u), int(i)) for u, i in zip(source.integers(0, 60, 500) ** 2 // 60, source.integers(0, 60, 500) ** 2 // 60)}
    left = set(pairs)
    while True:
        bad = {(u, i) for u, i in left if sum(a == u for a, _ in left) < 5 or sum(b == i for _, b in left) < 5}
        if not bad:
            break
        left -= bad
    core = dense_core(spark.createDataFrame(sorted(pairs), "user_id bigint, item_id bigint"), 5)
    assert 0 < len(left) < len(pairs) and {tuple(r) for r in core.collect()} == left
    assert dense_core(core, 5).count() == len(left)
    assert dense_core(core, 61).count() == 0
