"""Fitted models: invariants that hold whatever the fit converges to."""

import tempfile

import numpy as np
import pytest

from table_folders import sf_dir
from modelyard.operators import clustering as K
from modelyard.plans import embeddings

SF = "sf0.01"


def test_kmeans_finds_planted_centres(spark):
    pts = spark.createDataFrame([(i, v) for i, v in enumerate([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]])],
                                "vec_id bigint, vec array<double>")
    model = K.fit_kmeans(pts, 2, seed=1, max_iter=20)
    centres = sorted(tuple(round(x, 6) for x in c) for c in model.clusterCenters())
    assert centres == [(0.0, 1.0), (10.0, 1.0)]
    cost = K.cluster_cost(K.assign_to_centres(pts, [(0, [0.0, 1.0]), (1, [10.0, 1.0])])).collect()
    by = {r["cluster"]: (r["size"], r["cost"]) for r in cost}
    assert by == {0: (2, 2.0), 1: (2, 2.0), None: (4, 4.0)}


def test_assignment_ties_go_to_smaller_centre(spark):
    pts = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id bigint, vec array<double>")
    row = K.assign_to_centres(pts, [(7, [0.0, 0.0]), (3, [2.0, 0.0])]).first()
    assert (row["cluster"], row["distance"]) == (3, 1.0)


def test_fit_kmeans_laws(spark):
    data = sf_dir(SF)
    out = embeddings.fit_kmeans(spark, data).collect()
    n = embeddings.usable_vectors(spark, data).count()
    assert sorted(r["cluster"] for r in out) == list(range(10))
    assert sum(r["size"] for r in out) == n
    assert all(len(r["center"]) == 64 for r in out)
    vecs = embeddings.usable_vectors(spark, data)
    rows = K.assign_to_centres(vecs, [(r["cluster"], r["center"]) for r in out]).join(vecs, "vec_id").collect()
    for r in out:
        own = np.array([x["vec"] for x in rows if x["cluster"] == r["cluster"]])
        assert np.allclose(own.mean(axis=0), r["center"], atol=0.05)
    whole = np.array([x["vec"] for x in rows])
    assert sum(x["distance"] for x in rows) <= ((whole - whole.mean(axis=0)) ** 2).sum()


def test_kmeans_cost_sweep_laws(spark):
    out = embeddings.kmeans_cost_sweep(spark, sf_dir("sf0.001"), ks=range(2, 5)).collect()
    assert [r["k"] for r in sorted(out, key=lambda r: r["k"])] == [2, 3, 4]
    assert all(r["cost"] >= 0 and r["n_nonempty"] <= r["k"] for r in out)
    assert len({r["n"] for r in out}) == 1
