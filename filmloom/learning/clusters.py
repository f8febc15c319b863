"""K-means clustering of film TF-IDF vectors."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmloom.scaling.ranking import top_n_rows
from filmloom.similarity.index import FilmVectors
from filmloom.similarity.tfidf import MAX_TERMS
from filmloom.sources.scratch import materialize

DEFAULT_CLUSTERS = 20
_SEED = 1895
_MAX_ITERATIONS = 25
# Once centroids move less than this per iteration, very few films change cluster.
_CONVERGENCE_TOLERANCE = 0.01
_VECTORS_PER_TASK = 100_000
_MIN_TASKS = 4


def cluster_films(
    films: DataFrame, vectors: FilmVectors, num_clusters: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Return each row's ``cluster_id`` and squared ``distance`` to the cluster centroid.

    Clusters are numbered from 0 in order of their lowest ``line_no``. Both columns are null for
    rows without a vector.
    """
    assignments = _fill_empty_clusters(
        _run_k_means(vectors, num_clusters), num_clusters
    )
    cluster_sizes = assignments.groupBy("cluster").agg(
        F.sum("copies").alias("size"), F.min("vector_id").alias("first_line")
    )
    exploded_terms = F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
    term_weights = assignments.select("*", exploded_terms)
    centroids = materialize(
        term_weights.groupBy("cluster", "term")
        .agg(F.sum(F.col("weight") * F.col("copies")).alias("total"))
        .join(
            top_n_rows(cluster_sizes, ["first_line"], num_clusters, "number"), "cluster"
        )
        .select(
            "cluster", "number", "term", (F.col("total") / F.col("size")).alias("mean")
        )
    )
    mean = F.col("mean")
    squared_norms = centroids.groupBy("number").agg(
        F.sum(mean * mean).alias("mean_squared")
    )
    distance = F.greatest(1 - 2 * F.col("dot") + F.col("mean_squared"), F.lit(0.0))
    film_clusters = (
        term_weights.join(centroids, ["cluster", "term"])
        .groupBy("vector_id", "number")
        .agg(F.sum(F.col("weight") * mean).alias("dot"))
        .join(squared_norms, "number")
        .join(vectors.rows, "vector_id")
        .select(
            "line_no",
            (F.col("number") - 1).alias("cluster_id"),
            F.round(distance, 9).alias("distance"),
        )
    )
    return films.select("line_no", "id").join(film_clusters, "line_no", "left")


def _sparse_features() -> Column:
    """Convert a row's vector to an MLlib sparse vector within the JVM, via the UDT's JSON form."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(MAX_TERMS + 1).alias("size"),
        F.reverse("terms").alias("indices"),
        F.reverse("weights").alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _run_k_means(film_vectors: FilmVectors, num_clusters: int) -> DataFrame:
    vectors = film_vectors.vectors
    num_vectors = film_vectors.vector_count
    if num_vectors <= num_clusters:
        return top_n_rows(vectors, ["vector_id"], num_clusters, "cluster")
    # K-means initialization samples each partition, so partitioning must depend only on the data.
    num_partitions = max(math.ceil(num_vectors / _VECTORS_PER_TASK), _MIN_TASKS)
    partitioned = vectors.repartition(num_partitions, "vector_id").sortWithinPartitions(
        "vector_id"
    )
    features_df = partitioned.withColumn("features", _sparse_features())
    model = KMeans(
        k=num_clusters,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="copies",
        predictionCol="cluster",
    ).fit(features_df)
    return materialize(model.transform(features_df).drop("features"))


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one vector to each empty cluster without emptying any other cluster."""
    min_vector_ids = [
        row[1]
        for row in assignments.groupBy("cluster").min("vector_id").take(num_clusters)
    ]
    if len(min_vector_ids) == num_clusters:
        return assignments
    candidates = assignments.filter(~F.col("vector_id").isin(min_vector_ids)).select(
        "vector_id"
    )
    reassigned = top_n_rows(
        candidates, ["vector_id"], num_clusters - len(min_vector_ids), "new"
    )
    cluster = F.coalesce(F.col("new") + num_clusters, "cluster")
    return (
        assignments.join(reassigned, "vector_id", "left")
        .withColumn("cluster", cluster)
        .drop("new")
    )
