"""Near-duplicate vectors: small-world graphs per shard, exact cosines, connected components."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.components import connected_components
from modelyard.llm.small_world import SmallWorld
from modelyard.llm.vectors import vectors
from modelyard.session import cut_lineage

QUERY_BLOCK = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                           shards: int = 6, shard_rows: int = 50_000, block_rows: int = 20_000,
                           recall: float = 0.995) -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``cosine``.  ``component_id`` is the
    smallest key that links reach and ``kept`` marks that row.  Every vector is searched in
    the graph of every shard, with beams wide enough for ``recall`` in an audit.  Null, zero
    and non-finite vectors link with nothing.  Rows that repeat a key count as one vector,
    the one that sorts first.
    """
    usable = vectors(rows, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    usable = cut_lineage(usable)
    total = usable.count()
    shards = max(shards, -(-total // shard_rows))
    blocks = max(1, -(-total // block_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        graph = SmallWorld(_unit(np.stack(group["vector"].to_numpy())))
        content = pickle.dumps((group["id"].to_numpy(), graph, graph.beam_for(cosine, recall)))
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "graph": [content]})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [group["block"].iloc[0]],
                             "queries": [pickle.dumps((group["id"].to_numpy(), np.stack(group["vector"].to_numpy())))]})

    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = None
        for shard, content, block in (pair for frame in pairs for pair in zip(frame["shard"], frame["graph"], frame["queries"])):
            if shard != loaded:
                loaded, (ids, graph, beam) = shard, pickle.loads(content)
            keys, rows = pickle.loads(block)
            joined = np.arange(len(ids))
            for at in range(0, len(keys), QUERY_BLOCK):
                part = keys[at:at + QUERY_BLOCK]
                own = np.searchsorted(ids, part)
                own[ids[np.minimum(own, len(ids) - 1)] != part] = -1
                row, linked, count = graph.links(_unit(rows[at:at + QUERY_BLOCK]), cosine, beam, joined, own)
                yield pd.DataFrame({"a": part[row], "b": ids[linked], "n": count})
            yield pd.DataFrame({"a": ids, "b": ids[joined], "n": 0})[joined != np.arange(len(ids))]

    sharded = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    graphs = cut_lineage(sharded.groupBy("shard").applyInPandas(build, "shard bigint, graph binary")
                         .repartitionById(shards, F.col("shard").cast("int")))
    queries = (usable.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
               .groupBy("block").applyInPandas(pack, "block int, queries binary").repartitionById(blocks, F.col("block")))
    # This join reads graphs and queries where they were written; a shuffle would copy every graph for every block.
    pairs = graphs.crossJoin(queries.select("queries").hint("shuffle_replicate_nl"))
    found = cut_lineage(pairs.mapInPandas(search, "a bigint, b bigint, n bigint"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    roots = connected_components(found.where("a != b"), "a", "b").withColumnRenamed("node", "id")
    keys = rows.select(F.col(key).cast("bigint").alias("id")).distinct()
    return (keys.join(counts, "id", "left").join(roots, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("root", "id").alias("component_id"), F.col("root").isNull().alias("kept")))
