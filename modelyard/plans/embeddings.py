"""Jobs over the embedding vectors (``embeddings``): neighbours and K-means clustering.

A row is usable when its embedding is present, has 64 elements and none of them
is NULL or NaN; other rows are ignored by every job here.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import as_doubles, is_usable_vector
from modelyard.operators import clustering as K
from modelyard.operators.neighbors import cosine_top_k
from modelyard.session import output_path
from modelyard.sources.tables import read_table

DIM = 64
SEED = 42
FIXED_CENTRE_IDS = range(0, 10)
SWEEP_PARALLELISM = 4


def usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    return emb.where(is_usable_vector("embedding", DIM)).select(
        "vec_id", as_doubles("embedding").alias("vec"))


def cosine_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each vector's ten most cosine-similar other vectors."""
    return cosine_top_k(usable_vectors(spark, data_dir), k, "vec_id", "vec")


def fixed_centres(vectors: DataFrame) -> list[tuple[int, list[float]]]:
    """The usable rows with ids 0..9, used as centres (at most ten rows reach the driver)."""
    rows = (vectors.where(F.col("vec_id").isin(*FIXED_CENTRE_IDS))
            .orderBy("vec_id").limit(len(FIXED_CENTRE_IDS)).collect())
    return [(r["vec_id"], list(r["vec"])) for r in rows]


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed centre and squared distance for every usable vector."""
    vecs = usable_vectors(spark, data_dir)
    return K.assign_to_centres(vecs, fixed_centres(vecs))


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and within-cluster squared distance per fixed centre, and the total cost."""
    return K.cluster_cost(assign_clusters(spark, data_dir))


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten K-means centres of the embeddings with their cluster sizes; the centres are saved."""
    vecs = usable_vectors(spark, data_dir)
    model = K.fit_kmeans(vecs, k, SEED, 20)
    model.write().save(output_path(spark, "models", "embedding_kmeans"))
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    sizes = (K.assign_to_centres(vecs, centres).groupBy("cluster").agg(F.count("*").alias("size")))
    table = spark.createDataFrame([(i, c) for i, c in centres], "cluster BIGINT, center ARRAY<DOUBLE>")
    return (table.join(sizes, "cluster", "left")
            .select(F.col("cluster").cast("int").alias("cluster"),
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "center"))


def kmeans_cost_sweep(spark: SparkSession, data_dir: str, ks=range(2, 13)) -> DataFrame:
    """K-means cost and non-empty clusters for k = 2..12, to choose k.

    The fits are independent, so they run as concurrent Spark jobs over one
    cached copy of the usable vectors.
    """
    vecs = usable_vectors(spark, data_dir).cache()
    n = vecs.count()

    def fit(k):
        model = K.fit_kmeans(vecs, k, SEED, 20)
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        # The summary's cost belongs to the centres before the last update.
        found = K.assign_to_centres(vecs, centres).agg(F.count_distinct("cluster"), F.sum("distance")).first()
        return k, n, *found

    with ThreadPoolExecutor(max_workers=SWEEP_PARALLELISM) as pool:
        rows = list(pool.map(fit, ks))
    vecs.unpersist()
    return spark.createDataFrame(rows, "k INT, n BIGINT, n_nonempty INT, cost DOUBLE")
