"""Nearest neighbours and near-duplicate vectors against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from modelyard.llm import nearest, vector_dedup
from modelyard.llm.small_world import SmallWorld

SCHEMA = "vec_id bigint, embedding array<float>, id string, vector string, shard int, part int"
ODD = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9000, [float("inf")] * 16),
       (None, [1.0] * 16)]


def _clusters(seed, clusters, size, spread):
    source = np.random.default_rng(seed)
    centres = source.normal(size=(clusters, 16))
    points = np.repeat(centres, size, axis=0) + source.normal(0, spread, (clusters * size, 16))
    return points.astype(np.float32)


def _frame(spark, points, more=()):
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + list(more)
    return spark.createDataFrame([(*r, "x", "y", 0, 0) for r in rows], SCHEMA)


def _search(frame, **options):
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, **options).orderBy("query_id", "rank")
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return found.collect()


def test_recall_and_exact_distances(spark):
    points = _clusters(1, 300, 10, 0.5)
    found = _search(_frame(spark, points, ODD), sample_rows=1000, group_rows=40)
    wide = points.astype(np.float64)
    hits = 0
    for query in range(0, len(points), 100):
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        assert np.allclose([r["score"] for r in own], distance[[r["vec_id"] for r in own]], rtol=1e-12)
        distance[query] = np.inf
        hits += len({r["vec_id"] for r in own} & set(np.argsort(distance)[:10].tolist()))
    assert {r["query_id"] for r in found} == set(range(0, len(points), 100))
    assert hits >= 0.9 * 10 * len(points) / 100


def test_fewer_rows_are_compared_than_the_table_has(spark):
    points = np.random.default_rng(8).normal(size=(6000, 16))
    forest = nearest.Forest.grow(points, 4, 5, 1)
    leaf, leaves = forest.leaves(points), nearest.leaves_for(forest, points, 10, 0.95)
    met, hits = 0, 0
    for query in points[:100]:
        visited = forest.search(query, leaves)
        own = np.any([leaf[:, tree] == node for tree, node in visited], axis=0)
        met += own.sum()
        hits += own[np.argsort(((points - query) ** 2).sum(axis=1))[1:11]].sum()
    assert hits >= 900 and met <= 0.7 * 100 * len(points)


def test_groups_of_queries_and_rows_stay_small(spark, monkeypatch):
    frame = _frame(spark, _clusters(1, 300, 10, 0.5))
    options = {"sample_rows": 1000, "k": 3}
    whole = nearest.nearest_neighbours(frame, F.col("vec_id") % 5 == 0, **options).collect()
    apply = PandasCogroupedOps.applyInPandas

    def apply_to_small(self, compare, schema):
        def checked(queries, rows):
            if max(len(queries), len(rows)) > 150:
                raise ValueError(f"{len(queries)} queries and {len(rows)} rows in one group")
            return compare(queries, rows)
        return apply(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", apply_to_small)
    split = nearest.nearest_neighbours(frame, F.col("vec_id") % 5 == 0, group_rows=40, **options).collect()
    assert len(whole) == 1800 and sorted(split) == sorted(whole)


def test_ties_copies_and_few_rows(spark):
    found = _search(_frame(spark, np.ones((5, 16)), [(0, [1.0] * 16), (200, [2.0] * 16)]))
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 200)] + [(200, i) for i in range(5)]
    # Copies fill most leaves, and a query beside them still finds ten others.
    copies = np.vstack([np.ones((3000, 16)), _clusters(9, 30, 1, 1)])
    assert len(_search(_frame(spark, copies), leaf_rows=20)) == 10 * 31
    assert _search(_frame(spark, [], ODD)) == [] and _search(_frame(spark, [])) == []
    assert _search(_frame(spark, np.ones((1, 16)))) == []


def _groups(points):
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(points))
    while True:
        smaller = np.where(linked, root, len(points)).min(axis=1)
        if (smaller == root).all():
            return linked.sum(axis=1) - 1, root
        root = smaller


def test_links_and_groups_of_near_duplicates(spark):
    points = np.concatenate([_clusters(2, 150, 6, 0.12), _clusters(3, 300, 1, 1), np.tile(_clusters(4, 1, 1, 1), (400, 1))])
    found = vector_dedup.near_duplicate_vectors(_frame(spark, points, [*ODD, (0, points[0].tolist())])).collect()
    odd = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found if r["vec_id"] is None or r["vec_id"] >= 9000}
    assert {k: v for k, v in odd.items() if k} == {i: (0, i, True) for i in range(9000, 9005)}
    assert odd[None][0] == 0
    rows = sorted((r for r in found if r["vec_id"] is not None and r["vec_id"] < 9000), key=lambda r: r["vec_id"])
    links, roots = _groups(points.astype(np.float64))
    assert [r["vec_id"] for r in rows] == list(range(len(points)))
    assert sum(r["n_links"] for r in rows) >= 0.99 * links.sum()
    assert all(r["n_links"] <= n for r, n in zip(rows, links))
    assert np.mean([r["component_id"] == c for r, c in zip(rows, roots)]) >= 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_thousands_of_vectors_that_link_without_being_copies(spark):
    source = np.random.default_rng(6)
    side = source.normal(size=(2100, 32))
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.repeat([0.92, 0.945, 0.97], 700)[:, None]  # about that of any two in the group
    points = np.concatenate([np.sqrt(cosine) * np.eye(32)[0] + np.sqrt(1 - cosine) * side, source.normal(size=(3000, 32))])
    points = points.astype(np.float32)
    links, roots = _groups(points.astype(np.float64))
    found = vector_dedup.near_duplicate_vectors(_frame(spark, points), shards=1).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == links.tolist()
    assert [r["component_id"] for r in found] == roots.tolist()

    unit = points[:2100] / np.linalg.norm(points[:2100].astype(np.float64), axis=1, keepdims=True)
    joined = np.arange(len(unit))
    own = np.where(np.arange(210) % 2, 10 * np.arange(210), -1)
    row, _, count = SmallWorld(unit).links(unit[::10], 0.9, 32, joined, own)  # a beam far shorter than the group
    assert np.bincount(row, count).tolist() == (links[:2100:10] + (own < 0)).tolist()


def test_no_vectors(spark):
    assert vector_dedup.near_duplicate_vectors(_frame(spark, [])).collect() == []
    found = vector_dedup.near_duplicate_vectors(_frame(spark, [], ODD[:2])).collect()
    assert sorted((r["vec_id"], r["n_links"], r["kept"]) for r in found) == [(9001, 0, True), (9002, 0, True)]


def test_vectors_of_another_length_are_left_out(spark):
    points = np.vstack([_clusters(7, 40, 1, 1), _clusters(7, 40, 1, 1)])
    short = [(500 + i, [1.0] * (8 if i % 2 else 24)) for i in range(10)]
    frame = _frame(spark, points, short)
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert [found[i] >= 1 for i in range(len(points))] == [True] * len(points) and all(found[k] == 0 for k, _ in short)
    assert {r["vec_id"] for r in _search(frame)} <= set(range(len(points)))


def test_graphs_are_not_copied_for_every_block_of_queries(spark, monkeypatch):
    plans, cut_lineage = [], vector_dedup.cut_lineage

    def watched(frame):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(frame)

    monkeypatch.setattr(vector_dedup, "cut_lineage", watched)
    points = np.random.default_rng(5).normal(size=(40, 4))
    found = vector_dedup.near_duplicate_vectors(_frame(spark, points), shards=2, block_rows=10).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate((unit @ unit.T >= 0.9).sum(axis=1) - 1))
    assert plans and not any("Generate explode" in plan for plan in plans)
