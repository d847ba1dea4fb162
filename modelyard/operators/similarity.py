"""Cosine similarity between entities of a sparse matrix in long form (e.g. items over users).

The dot product of entities a and b is a sum over the keys (users) they share,
so it comes from a self-join of the entries on the key followed by a partially
aggregated sum per (a, b).  A key with many entries (a very active user, a very
popular film) would make that join quadratic inside one task, so hot keys are
salted: the left side of a hot key is split into ``s`` slices by entity and the
right side is copied to each slice, spreading the key's pairs over ``s`` tasks.
Norms are computed once, over all of an entity's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# A key whose entries exceed this count is split into slices of about this size.
HOT_KEY_ENTRIES = 2_000
MAX_SLICES = 64


def entity_norms(entries: DataFrame, entity: str, value: str) -> DataFrame:
    return entries.groupBy(entity).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("norm"))


def co_occurrence_dots(entries: DataFrame, entity: str, key: str, value: str,
                       hot_entries: int = HOT_KEY_ENTRIES) -> DataFrame:
    """(a, b, dot, n_common) for every ordered pair a != b sharing at least one key."""
    e = entries.select(F.col(entity).alias("ent"), F.col(key).alias("key"),
                       F.col(value).cast("double").alias("v"))
    slices = (e.groupBy("key").agg(F.count("*").alias("c"))
              .where(F.col("c") > hot_entries)
              .select("key", F.least(F.ceil(F.col("c") / hot_entries), F.lit(MAX_SLICES))
                      .cast("int").alias("s")))
    # Hot keys are few by construction (at most total entries / hot_entries).
    e = e.join(F.broadcast(slices), "key", "left").fillna(1, subset=["s"])
    left = e.select(F.col("ent").alias("a"), "key", F.col("v").alias("va"),
                    F.pmod(F.xxhash64("ent"), F.col("s")).cast("int").alias("slice"))
    right = e.select(F.col("ent").alias("b"), "key", F.col("v").alias("vb"),
                     F.explode(F.sequence(F.lit(0), F.col("s") - 1)).alias("slice"))
    return (left.join(right, ["key", "slice"]).where(F.col("a") != F.col("b"))
            .groupBy("a", "b").agg(F.sum(F.col("va") * F.col("vb")).alias("dot"),
                                   F.count("*").alias("n_common")))


def cosine_similarities(entries: DataFrame, entity: str, key: str, value: str) -> DataFrame:
    """(a, b, score, n_common) for ordered pairs a != b sharing a key, with nonzero norms."""
    dots = co_occurrence_dots(entries, entity, key, value)
    norms = entity_norms(entries, entity, value).where(F.col("norm") > 0)
    na = norms.select(F.col(entity).alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col(entity).alias("b"), F.col("norm").alias("nb"))
    return (dots.join(na, "a").join(nb, "b")
            .select("a", "b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("score"), "n_common"))


def top_k_neighbors(sims: DataFrame, k: int) -> DataFrame:
    """Per a, the k best b by score rounded to 9 places (desc), ties to the smaller b."""
    w = Window.partitionBy("a").orderBy(F.round("score", 9).desc(), F.col("b"))
    return sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

