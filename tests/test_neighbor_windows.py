"""Neighbours of sparse vectors do not depend on how many dimensions are handled at a time."""

import numpy as np
import pandas as pd

from modelyard.operators import neighbors


def _vectors(random, n, dimensions):
    idx = [np.sort(random.choice(dimensions, random.integers(1, 40), replace=False)) for _ in range(n)]
    val = [random.integers(1, 11, len(i)) / 2 for i in idx]
    norm = [float(np.sqrt((v * v).sum())) for v in val]
    return pd.DataFrame({"id": np.arange(n), "idx": idx, "val": val, "norm": norm})


def _candidates(vectors):
    return vectors.rename(columns={"id": "cid", "idx": "cidx", "val": "cval", "norm": "cnorm"})


def test_narrow_windows_give_the_same_neighbours(monkeypatch):
    vectors = _vectors(np.random.default_rng(1), 60, 300)
    targets = vectors.assign(tusers=[np.arange(0, 300, 7)] * len(vectors))
    widths, build = [], neighbors._dense_rows

    def watched(idx, val, window):
        widths.append(len(window))
        return build(idx, val, window)

    monkeypatch.setattr(neighbors, "_dense_rows", watched)
    found = []
    for width in (8192, 16):
        monkeypatch.setattr(neighbors, "WINDOW_DIMENSIONS", width)
        widths.clear()
        top = neighbors._sparse_block(5, "bigint", chunk=25)(vectors, _candidates(vectors))
        rated = neighbors._knn_block(3, chunk=25)(targets, _candidates(vectors))
        assert max(widths) <= width
        found.append((top.sort_values(["id", "neighbor"], ignore_index=True),
                      rated.sort_values(["user_id", "item_id", "j"], ignore_index=True)))
    for wide, narrow in zip(*found):
        assert len(wide)
        pd.testing.assert_frame_equal(wide, narrow)


def test_scores_match_plain_cosines():
    vectors = _vectors(np.random.default_rng(2), 30, 50)
    dense = np.zeros((30, 50))
    for row, (idx, val) in enumerate(zip(vectors["idx"], vectors["val"])):
        dense[row, idx] = val
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    top = neighbors._sparse_block(30, "bigint")(vectors, _candidates(vectors))
    expected = {(i, j) for i, j in zip(*np.nonzero(dense @ dense.T)) if i != j}
    assert set(zip(top["id"], top["neighbor"])) == expected
    assert np.allclose(top["score"], (dense @ dense.T)[top["id"], top["neighbor"]])


def test_small_blocks_give_the_same_neighbours(spark):
    random = np.random.default_rng(3)
    entries = [(i, int(d), float(random.integers(1, 5))) for i in range(60) for d in random.choice(40, 4, replace=False)]
    vectors = neighbors.sparse_vectors(spark.createDataFrame(entries, "id bigint, d bigint, v double"), "id", "d", "v")
    dense = spark.createDataFrame([(i, random.integers(-3, 4, 5).astype(float).tolist()) for i in range(60)], "vec_id bigint, embedding array<double>")

    def rows(found):
        return sorted((*tuple(r)[:3], round(r["score"], 9)) for r in found.collect())

    for shared_only in (True, False):
        whole, cut = (rows(neighbors.sparse_cosine_top_k(vectors, 20, size, shared_only).select("id", "rank", "neighbor", "score")) for size in (1000, 9))
        assert whole == cut and (shared_only or len(whole) == 60 * 20)
    assert rows(neighbors.cosine_top_k(dense, 5)) == rows(neighbors.cosine_top_k(dense, 5, block_size=9))


def _copies_of_vectors(found):
    """Steps of the plan that repeat rows, as a shuffle of every vector to all blocks needs."""
    return found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode")


def _few_vectors(spark):
    entries = spark.createDataFrame([(i, d, 1.0) for i in range(30) for d in (i % 7, 7 + i % 5)], "id bigint, d bigint, v double")
    return neighbors.sparse_vectors(entries, "id", "d", "v")


def test_sparse_vectors_are_shuffled_once_for_all_blocks(spark):
    assert not _copies_of_vectors(neighbors.sparse_cosine_top_k(_few_vectors(spark), 3, block_size=9))


def test_user_vectors_are_shuffled_once_for_all_items(spark):
    random = np.random.default_rng(6)
    users, items = random.integers(-3, 4, (30, 3)).astype(float), random.integers(-3, 4, (40, 3)).astype(float)
    seen = [random.choice(40, n, replace=False).tolist() for n in range(30)]
    found = neighbors.top_unseen_by_dot(
        spark.createDataFrame([(u, users[u].tolist(), seen[u]) for u in range(30)], "user_id bigint, vec array<double>, seen array<bigint>"),
        spark.createDataFrame([(i, items[i].tolist()) for i in range(40)], "item_id bigint, vec array<double>"), 5, 7, 9)
    assert not _copies_of_vectors(found)
    expected = {(u, rank, i) for u in range(30) for rank, i in enumerate(
        sorted(set(range(40)) - set(seen[u]), key=lambda i: (-(users[u] @ items[i]), i))[:5], 1)}
    assert {(r["user_id"], r["rank"], r["item_id"]) for r in found.collect()} == expected


def test_scores_below_those_of_earlier_blocks_are_left_out():
    vectors = _vectors(np.random.default_rng(4), 50, 60)
    # Values of both signs, so that some pairs share dimensions and still have a product of 0.
    vectors["val"] = [v * np.where(np.arange(len(v)) % 2, -1, 1) for v in vectors["val"]]
    every = neighbors._sparse_block(50)(vectors, _candidates(vectors))
    shared = [len(np.intersect1d(vectors["idx"][i], vectors["idx"][j])) for i, j in zip(every["id"], every["neighbor"])]
    assert every["n_common"].tolist() == shared and min(shared) > 0
    reached = np.where(vectors["id"] % 2, 0.3, -np.inf)
    better = neighbors._sparse_block(50, chunk=7)(vectors, _candidates(vectors), reached)
    expected = every[every["score"] >= reached[every["id"]] - 1e-9].reset_index(drop=True)
    assert 0 < len(better) < len(every)
    pd.testing.assert_frame_equal(better, expected)


def test_long_lists_are_cut_to_what_can_be_best():
    random = np.random.default_rng(5)
    which = np.repeat([2, 5, 9], [400, 3, 300])
    scores = np.round(random.random(len(which)), 2)
    near = neighbors._near_best(which, scores, 10, 9)
    for target in (2, 5, 9):
        own, kept = scores[which == target], scores[(which == target) & near]
        least = np.sort(own)[-min(10, len(own))]
        assert sorted(kept) == sorted(own[own >= least])


def test_best_neighbours_are_merged_before_they_leave_a_task(spark, monkeypatch):
    random = np.random.default_rng(7)
    entries = [(i, int(d), float(random.integers(1, 6))) for i in range(80) for d in random.choice(50, 12, replace=False)]
    ratings = spark.createDataFrame(entries, "id bigint, d bigint, v double")
    vectors = neighbors.sparse_vectors(ratings, "id", "d", "v")
    targets = ratings.selectExpr("d user_id", "(id + 1) % 80 item_id").distinct()
    monkeypatch.setattr(neighbors, "SMALLEST_BLOCK", 1)

    def best():
        found = neighbors.knn_neighbours(vectors, targets, 5, block_size=9)
        return found, sorted((*tuple(r)[:3], round(r["score"], 9), r["r"]) for r in found.collect())

    found, together = best()
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(neighbors, "CANDIDATE_BYTES", 1000)
    found, apart = best()
    assert "Window" in found._jdf.queryExecution().optimizedPlan().toString()
    assert together == apart and together


def test_scores_in_single_precision_lose_no_neighbour():
    random = np.random.default_rng(8)
    # Vectors that nearly coincide, of very different lengths, and one that is not finite.
    vectors = (1 + 1e-7 * random.normal(size=(700, 6))) * 10.0 ** random.integers(-20, 20, (700, 1))
    vectors[5, 2] = np.inf
    ids = np.arange(700)
    rows = pd.DataFrame({"id": ids, "vec": list(vectors), "seen": [[i] for i in ids]})
    cands = rows.drop(columns="seen").add_prefix("c")
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        cosines, dots = (vectors / lengths) @ (vectors / lengths).T, vectors @ vectors.T
    finite = np.delete(ids, 5)
    for find, expected in ((neighbors._dense_block(4, chunk=50), cosines), (neighbors._unseen_block(4, chunk=50), dots)):
        found = find(rows.drop(5).reset_index(drop=True), cands.drop(5).reset_index(drop=True))
        for i in finite:
            others = finite[finite != i]
            best = np.sort(expected[i, others])[-4:]
            assert np.allclose(np.sort(found.loc[found["id"] == i, "score"]), best, rtol=1e-12)
    assert 5 not in set(neighbors._dense_block(4)(rows, cands)["neighbor"])


def test_many_blocks_of_dense_vectors_do_not_multiply_the_rows_that_are_sorted(spark):
    vectors = spark.range(250).selectExpr("id vec_id", "array(1D, double(id)) embedding")
    plan = neighbors.cosine_top_k(vectors, 3, block_size=1)._jdf.queryExecution().optimizedPlan().toString()
    assert "CartesianProduct" in plan or "shuffle_replicate_nl" in plan
    assert "Window" not in plan


def test_messages_found_by_several_tasks_are_ranked_together(spark, monkeypatch):
    random = np.random.default_rng(9)
    entries = [(f"train/{i:02}", int(d), float(random.integers(1, 4))) for i in range(60) for d in random.choice(30, 5, replace=False)]
    vectors = neighbors.sparse_vectors(spark.createDataFrame(entries, "id string, d bigint, v double"), "id", "d", "v")

    def ranked():
        found = neighbors.sparse_cosine_top_k(vectors, 4, block_size=1, shared_only=False)
        rows = sorted(tuple(r) for r in found.select("id", "rank", "neighbor").collect())
        return "Window" in found._jdf.queryExecution().optimizedPlan().toString(), rows

    monkeypatch.setattr(neighbors, "_number_of_blocks", lambda rows, n, size: 50)
    monkeypatch.setattr(neighbors, "GROUPS_PER_SCORE", 1)
    sorted_again, together = ranked()
    monkeypatch.setattr(neighbors, "CANDIDATE_BYTES", 500)
    assert not sorted_again and ranked() == (True, together) and len(together) == 60 * 4


def test_equal_reasons_go_to_the_smaller_film_in_any_block():
    rows = pd.DataFrame({"user_id": [1, 1, 1, 2], "item_id": [9, 9, 9, 9], "j": [7, 3, 5, 8],
                         "score": [0.5, 0.5 - 1e-12, 0.4, 0.1], "r": [4.0, 5.0, 5.0, 4.0]})
    best = neighbors._best_rows(rows, ["user_id", "item_id"], "j", 1, 9)
    assert best[["user_id", "j", "rank"]].to_numpy().tolist() == [[1, 3, 1], [2, 8, 1]]
