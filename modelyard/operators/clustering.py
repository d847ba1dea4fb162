"""K-means: fitting with ``pyspark.ml``, nearest-centre assignment and cost.

Centres are few (k rows), so assignment ships them to every task as literal
arrays and picks the nearest with ``array_min`` over (distance, cluster)
structs, which breaks ties toward the smaller cluster id.  Everything else is a
projection or a hash aggregate.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.vectors import as_doubles, squared_distance

# Most centres that may travel inside a query plan as literals.
MAX_LITERAL_CENTRES = 10_000


def nearest_centre(vec_col: str, centres: list[tuple[int, list[float]]]):
    """(cluster, distance) struct of the nearest centre by squared Euclidean distance."""
    if len(centres) > MAX_LITERAL_CENTRES:
        raise ValueError(f"{len(centres)} centres exceed the literal bound {MAX_LITERAL_CENTRES}")
    options = F.array(*[
        F.struct(squared_distance(vec_col, F.array(*[F.lit(float(x)) for x in c])).alias("distance"),
                 F.lit(cid).cast("bigint").alias("cluster"))
        for cid, c in centres])
    return F.array_min(options)


def assign_to_centres(vectors: DataFrame, centres: list[tuple[int, list[float]]],
                      id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """Every vector with its nearest centre's id and the squared distance to it."""
    if not centres:
        return vectors.limit(0).select(id_col, F.lit(None).cast("bigint").alias("cluster"),
                                       F.lit(None).cast("double").alias("distance"))
    best = nearest_centre(vec_col, centres)
    return vectors.select(id_col, best["cluster"].alias("cluster"), best["distance"].alias("distance"))


def cluster_cost(assigned: DataFrame) -> DataFrame:
    """Size and summed squared distance per cluster, plus a total row with cluster NULL."""
    per = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("cost"))
    total = per.agg(F.lit(None).cast("bigint").alias("cluster"), F.sum("size").alias("size"),
                    F.sum("cost").alias("cost"))
    return per.unionByName(total).select("cluster", F.col("size").cast("bigint").alias("size"), "cost")


def fit_kmeans(vectors: DataFrame, k: int, seed: int, max_iter: int = 20,
               vec_col: str = "vec") -> KMeansModel:
    """``pyspark.ml`` K-means (k-means|| initialisation, squared Euclidean distance)."""
    features = vectors.select(array_to_vector(as_doubles(vec_col)).alias("features"))
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(features)
