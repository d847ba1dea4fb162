"""Saved predictors answer every pair, and published lists are replaced list by list."""

import math

from pyspark.sql import functions as F

from modelyard.operators.serving import fit_predictor, load_predictor
from modelyard.plans import serving
from modelyard.sources.tables import FILMS, RATINGS, RECOMMENDATIONS

BIG = 2 ** 40


def test_loaded_predictor_equals_the_fitted_one(spark, tmp_path):
    ratings = spark.createDataFrame([(BIG + u, 2 * BIG + i, float(1 + (u * i) % 5)) for u in range(12) for i in range(9) if (u + i) % 4],
                                    "user_id bigint, item_id bigint, rating double")
    pairs = spark.createDataFrame([(BIG + u, 2 * BIG + i) for u in range(14) for i in range(11)], "user_id bigint, item_id bigint")
    fitted = fit_predictor(ratings)
    fitted.save(str(tmp_path / "model"))
    a, b = ({tuple(r)[:2]: tuple(r)[2:] for r in p.predict(pairs).collect()} for p in (fitted, load_predictor(spark, str(tmp_path / "model"))))
    assert a.keys() == b.keys() and len(a) == 14 * 11
    assert all(a[k][1] == b[k][1] and math.isclose(a[k][0], b[k][0], rel_tol=1e-6) for k in a)
    means = {r[0]: r[1] for r in ratings.groupBy("item_id").agg(F.avg("rating")).collect()}
    overall = ratings.agg(F.avg("rating")).first()[0]
    for (user, item), (prediction, source) in a.items():
        known_user, known_item = user < BIG + 12, item < 2 * BIG + 9
        assert source == ("factors" if known_user and known_item else "item_mean" if known_item else "user_mean" if known_user else "global_mean")
        if not known_user:
            assert math.isclose(prediction, means[item] if known_item else overall)
        assert not math.isnan(prediction)


def test_predictor_without_ratings(spark, tmp_path):
    empty = fit_predictor(spark.createDataFrame([], "user_id bigint, item_id bigint, rating double"))
    empty.save(str(tmp_path / "model"))
    pairs = spark.createDataFrame([(1, 2)], "user_id bigint, item_id bigint")
    assert load_predictor(spark, str(tmp_path / "model")).predict(pairs).collect() == [(1, 2, None, "global_mean")]


def _tables(spark, folder, lists):
    ratings = [(i, 100 + i % 7, i % 5, 4.0, None) for i in range(35)] + [(100, 1, 0, None, None)]
    spark.createDataFrame(ratings, RATINGS).write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(i, f"Film {i} ", None, None) for i in range(8)], FILMS).write.parquet(f"{folder}/films.parquet")
    spark.createDataFrame([(*r, 1.0) for r in lists], RECOMMENDATIONS).write.parquet(f"{folder}/recommendations.parquet")
    return folder


def test_published_lists_replace_earlier_ones(spark, tmp_path):
    first = _tables(spark, str(tmp_path / "a"), [("m", 1, 1, 0), ("m", 1, 2, 7), ("m", 1, 3, 7), ("m", 1, 4, 99), ("m", 1, 5, 6), ("m", 2, 1, 99)])
    out = str(tmp_path / "out")

    def published():
        return sorted(tuple(r) for r in serving.publish_recommendations(spark, folder, out, k=4).collect())

    folder = first
    found = published()
    # Film 0 was seen, though its line has no rating; films 0 to 4 are equally popular.
    of_user_2 = [("m", 2, n + 1, n, f"Film {n} ", "popular") for n in range(4)]
    assert found == [("m", 1, 1, 7, "Film 7 ", "model"), ("m", 1, 2, 6, "Film 6 ", "model"), ("m", 1, 3, 1, "Film 1 ", "popular"),
                     ("m", 1, 4, 2, "Film 2 ", "popular"), *of_user_2]
    assert published() == found
    folder = _tables(spark, str(tmp_path / "b"), [("m", 1, 1, 5), ("n", 1, 1, 0)])
    found = published()
    assert [r for r in found if r[1] == 2] == of_user_2
    assert [r[3] for r in found if r[:2] == ("m", 1)] == [5, 1, 2, 3]
    removed = serving.read_version(spark, f"{out}/removed", "model string, user_id bigint, rank int, item_id bigint, reason string")
    assert sorted(tuple(r) for r in removed.collect()) == [("m", 2, 1, 99, "unknown"), ("n", 1, 1, 0, "seen")]
