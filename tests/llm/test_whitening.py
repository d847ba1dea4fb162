"""Whitened vectors against the eigenvectors of the covariance, computed at once."""

import numpy as np

from modelyard.llm import jobs, whitening


def _rows(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>").repartition(3)


def _whitened(spark, vectors, k):
    rows = _rows(spark, vectors)
    model = whitening.fit_whitening(rows, "vector", k)
    found = whitening.whiten(rows, model, "vector", k).orderBy("id").collect()
    return model, [r["whitened"] for r in found]


def test_same_as_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(500, 6)) * [9, 5, 3, 2, 1, 0.5] @ random.normal(size=(6, 6)) + 1e5
    model, found = _whitened(spark, vectors, 4)
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 500)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(model.variances, variances[::-1], rtol=1e-9)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert model.error < 1e-9


def test_nearly_dependent_columns_keep_their_variance(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(400, 1))
    vectors = np.hstack([base, base + 1e-7 * random.normal(size=(400, 1))])
    model, found = _whitened(spark, vectors, 2)
    # The covariance itself holds this variance, 1e-14 of the largest, with few right digits.
    assert np.isclose(model.variances[1], np.linalg.svd(vectors - vectors.mean(axis=0))[1][1] ** 2 / 400, rtol=1e-6)
    assert np.allclose(np.cov(np.array(found).T, bias=True), np.eye(2), atol=1e-6)


def test_components_without_variance_are_null(spark):
    random = np.random.default_rng(5)
    x = random.integers(0, 50, size=(200, 2)).astype(float)
    model, found = _whitened(spark, np.column_stack([x, x.sum(axis=1), np.full(200, 7.0)]), 4)
    assert (model.variances > 0).tolist() == [True, True, False, False] and model.error < 1e-9
    assert all(r[0] is not None and r[1] is not None and r[2:] == [None, None] for r in found)
    model, found = _whitened(spark, np.ones((3, 2)), 2)
    assert found == [[None, None]] * 3
    assert whitening.fit_whitening(_rows(spark, np.ones((1, 2))).where("id < 0"), "vector") is None


def test_job_leaves_out_unusable_vectors(spark, tmp_path):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=3).tolist(), 1) for i in range(40)]
    odd = [(100, None, 1), (101, [1.0, None, 2.0], 1), (102, [1.0, float("nan"), 2.0], 1), (103, [float("inf"), 1.0, 1.0], 1),
           (104, [1.0, 2.0], 1), (105, [], 1)]
    same = [(None, [0.0, 0.0, 0.0], 1), (0, rows[0][1], 2)]
    table = spark.createDataFrame(rows + odd + same, "vec_id bigint, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows + same], dtype=np.float32).astype(float)).astype(int) + 100_000
    n = len(x)
    expected = {key: int(((n * v - x.sum(axis=0)) ** 2).sum()) for (key, *_), v in zip(rows + same, x)}
    assert len(found) == 3 * n and {r["n"] for r in found} == {n}
    assert all(r["deviation"] == expected[r["vec_id"]] for r in found)
    assert np.isclose(sum({r["component"]: r["explained"] for r in found}.values()), 1)
    assert {r["identity_error"] < 1e-9 for r in found} == {True}
    table.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert jobs.whitened_vectors(spark, str(tmp_path / "none")).collect() == []
