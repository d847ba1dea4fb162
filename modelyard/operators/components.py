"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import cut_lineage


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) of every node linked to a smaller one; root is the smallest of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(left):
        low, high = root[left], root[right]
        apart = low != high
        left, right = left[apart], right[apart]
        low, high = np.minimum(low, high)[apart], np.maximum(low, high)[apart]
        np.minimum.at(root, high, low)
        while (jumped := root[root]).sum() != root.sum():
            root = jumped
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = [b for b in batches if b.num_rows]
    if tables:
        a, b = (np.concatenate([t[c].to_numpy() for t in tables]) for c in (0, 1))
        node, root = spanning_forest(a, b)
        yield pa.RecordBatch.from_pydict({"node": node, "root": root})


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``links`` that is not the smallest of its component.

    ``a`` and ``b`` are non-null BIGINT columns.  Each task first reduces its links to a
    spanning forest.  Then each node's parents are linked to the smallest of them and
    every node moves on to its parent's parent, until only stars are left.  A parent with
    very many children is only ever one side of a join, which Spark may split.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root")
    edges = cut_lineage(edges.mapInArrow(_local_forests, "node bigint, root bigint"))
    while True:
        forest = edges.repartition("node").mapInArrow(_local_forests, "node bigint, root bigint").distinct()
        forest = cut_lineage(forest)
        parents = forest.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("next"), F.count("*").alias("n"))
        jumped = forest.join(parents, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        edges = cut_lineage(jumped)
        state = edges.agg(F.count("*").alias("n"), F.max("moved").alias("moved"),
                          F.count_distinct("node").alias("nodes")).first()
        if not state["moved"] and state["n"] == state["nodes"]:
            return edges.select("node", "root")
        # A replaced link is still implied: the parent's own link stays in the table.
        edges = edges.select("node", "root")
