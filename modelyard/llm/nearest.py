"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample and halve it at every node.  Every row goes to one
leaf of each tree.  A query walks all trees through one priority queue, nearest splits
first, until it has met enough leaves; a trial on the sample tells how many that are.  The
rows of those leaves are then ranked by their exact distance, each of them once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.sampling import about
from modelyard.llm.vectors import matrix, vectors


@dataclass
class Forest:
    """Complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``normals`` (tree, node, component) and ``offsets`` (tree, node) are the splits.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        random = np.random.default_rng(seed)
        nodes = 2 ** depth - 1
        normals = random.normal(size=(trees, nodes, sample.shape[1]))
        offsets = np.zeros((trees, nodes))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(nodes):
                own = members.pop(node)
                if len(own) > 1:
                    a, b = sample[random.choice(own, 2, replace=False)]
                    if (a != b).any():
                        normals[tree, node] = a - b
                normals[tree, node] /= np.linalg.norm(normals[tree, node])
                side = sample[own] @ normals[tree, node]
                offsets[tree, node] = np.median(side) if len(own) else 0
                right = side > offsets[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
        return cls(normals, offsets)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, as node numbers."""
        out = np.zeros((len(rows), len(self.normals)), dtype=np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            right = rows @ normals.T > offsets
            node, each = out[:, tree], np.arange(len(rows))
            while len(rows) and node[0] < len(offsets):
                node[:] = 2 * node + 1 + right[each, node]
        return out

    def search(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[tuple[int, int]]:
        """The first ``leaves`` (tree, leaf) that the shared queue reaches.

        With the ``sizes`` of the leaves by (tree, leaf) the search goes on until one tree alone has
        given ``rows`` rows.
        """
        margins = self.normals @ query - self.offsets
        queue, found = [(0.0, tree, 0) for tree in range(len(margins))], []
        met = np.zeros(len(margins)) if sizes is not None else np.full(1, rows)
        while queue and (len(found) < leaves or met.max() < rows):
            distance, tree, node = heapq.heappop(queue)
            if node >= margins.shape[1]:
                found.append((tree, node))
                if sizes is not None:
                    met[tree] += sizes[tree, node - margins.shape[1]]
                continue
            margin = margins[tree, node]
            near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (distance, tree, near))
            heapq.heappush(queue, (max(distance, abs(margin)), tree, far))
        return found


def leaves_for(forest: Forest, sample: np.ndarray, k: int, recall: float, probes: int = 200) -> int:
    """How many leaves a search must meet to find ``recall`` of the ``k`` nearest rows of the sample.

    The full table is denser, so its nearest rows lie closer and are met earlier.
    """
    leaf, total = forest.leaves(sample), len(forest.normals) * (forest.normals.shape[1] + 1)
    squares, met = (sample ** 2).sum(axis=1), []
    for i in range(0, len(sample), -(-len(sample) // probes)):
        distance = squares - 2 * (sample @ sample[i])
        distance[i] = np.inf
        near = np.argsort(distance)[:min(k, len(sample) - 1)]
        turn = np.full((len(forest.normals), leaf.max() + 1), total)
        for number, visited in enumerate(forest.search(sample[i], total), 1):
            if visited[1] <= leaf.max():
                turn[visited] = number
        met += [turn[np.arange(len(turn)), own].min() for own in leaf[near]]
    return int(np.quantile(met, recall, method="higher")) if met else 1


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query by exact distance, ties to the smaller id.

    Rows that the query meets in an earlier tree are left to that tree.
    """
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    ids, points = rows["id"].to_numpy()[order], np.stack(rows["vector"].to_numpy())[order]
    earlier = np.stack(rows["leaves"].to_numpy())[order][:, :rows["tree"].iloc[0]]
    squares = (points ** 2).sum(axis=1)
    found = []
    for query, own, visited in zip(queries["id"], queries["vector"], queries["visited"]):
        met = np.unpackbits(np.frombuffer(visited, dtype=np.uint8))
        new = np.flatnonzero(~met[earlier].any(axis=1) & (ids != query))
        rough = squares[new] - 2 * (points[new] @ own) + own @ own
        # Rounding must not decide ties.
        last = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
        near = new[rough <= last + 1e-9 * (1 + squares.max())]
        exact = np.sqrt(((points[near] - own) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append((np.full(len(best), query), ids[near][best], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest_neighbours(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       trees: int = 4, leaf_rows: int = 800, max_depth: int = 10, recall: float = 0.92, sample_rows: int = 20_000,
                       group_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance; ties go to the smaller id and a query never finds
    itself.  Null, zero and non-finite vectors take no part, and of rows with the same id one
    counts.  The trees are as deep as leaves of about ``leaf_rows`` rows need, up to
    ``max_depth``, and as many leaves are searched as find ``recall`` of the nearest rows in a
    sample.  Leaves with more than ``group_rows`` rows are ranked in several parts, and queries
    in blocks of about that size.
    """
    spark = rows.sparkSession
    usable = vectors(rows, key, vector, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total = usable.count()
    sample = about(usable, "id", sample_rows).select("vector").toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = matrix(sample)
    depth = min(max_depth, max(0, round(math.log2(total / leaf_rows))))
    forest = Forest.grow(sample, trees, depth, seed)
    searched_leaves = leaves_for(forest, sample, k, recall)
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # Leaves are numbered through all trees.
                leaf = shared.value.leaves(matrix(batch["vector"])) - (2 ** depth - 1) + np.arange(trees) * 2 ** depth
                at = pa.array(np.repeat(np.arange(len(leaf)), trees))
                own = pa.FixedSizeListArray.from_arrays(pa.array(leaf.ravel()), trees).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(at), batch["vector"].take(at), own.take(at), pa.array(np.tile(np.arange(trees), len(leaf))),
                     pa.array(leaf.ravel())], names=["id", "vector", "leaves", "tree", "leaf"])

    placed = usable.drop("is_query").mapInArrow(place, "id bigint, vector array<double>, leaves array<bigint>, tree bigint, leaf bigint")
    sizes = placed.groupBy("leaf").count().collect()  # at most trees * 2 ** depth rows
    leaf_sizes = np.zeros(trees * 2 ** depth, dtype=np.int64)
    leaf_sizes[[r["leaf"] for r in sizes]] = [r["count"] for r in sizes]
    leaf_sizes = leaf_sizes.reshape(trees, -1)
    parts = [(r["leaf"], -(-r["count"] // group_rows)) for r in sizes]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = np.zeros((batch.num_rows, trees * 2 ** depth), dtype=bool)
            for own, query in zip(met, matrix(batch["vector"]) if batch.num_rows else ()):
                own[[tree * 2 ** depth + node - (2 ** depth - 1) for tree, node in shared.value.search(query, searched_leaves, leaf_sizes, k + 1)]] = True
            at, leaf = np.nonzero(met)
            visited = pa.array([row.tobytes() for row in np.packbits(met, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at)), batch["vector"].take(pa.array(at)), visited.take(pa.array(at)), pa.array(leaf)],
                names=["id", "vector", "visited", "leaf"])

    def with_parts(at_leaf: DataFrame) -> DataFrame:
        return at_leaf.join(F.broadcast(spark.createDataFrame(parts, "leaf bigint, parts bigint")), "leaf")

    queries = usable.where("is_query").drop("is_query")
    # Queries that visit a leaf on average; no leaf has more than all of them.
    visitors = queries.count() * searched_leaves / (trees * 2 ** depth)
    blocks = max(1, math.ceil(visitors / group_rows))
    placed = with_parts(placed).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = with_parts(queries.mapInArrow(visit, "id bigint, vector array<double>, visited binary, leaf bigint"))
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    group = ["leaf", "part", "block"]
    found = queries.groupBy(*group).cogroup(placed.groupBy(*group)).applyInPandas(
        lambda q, r: _closest(q, r, k) if len(q) and len(r) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
