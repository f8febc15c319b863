"""Machine learning queries over the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.learning import clusters, dense_vectors, genres, vector_search, verdicts
from filmloom.queries.inputs import (
    load_films_with_defaults,
    film_vectors,
    create_scratch_output,
)
from filmloom.similarity.weighted import score_pairs
from filmloom.sources.outputs import write_table
from filmloom.sources.tables import load_stop_words, load_table


def learned_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an editor labels each candidate pair as similar."""
    pairs = load_table(spark, data_dir, "film_pairs")
    scored_pairs = score_pairs(
        pairs,
        load_films_with_defaults(spark, data_dir),
        load_stop_words(spark, data_dir),
    )
    predictions = verdicts.learn_pair_similarity(
        scored_pairs, create_scratch_output(spark, "verdict_model")
    )
    return predictions.select(
        "pair_id", "split", "judged_similar", "similarity_score", "probability"
    )


def missing_genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's primary genre from its synopsis, skipping films without one."""
    films = load_table(spark, data_dir, "films")
    return genres.predict_genres(films, load_stop_words(spark, data_dir))


def film_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the films into 20 clusters by title, director and genres."""
    films = load_table(spark, data_dir, "films")
    return clusters.cluster_films(films, film_vectors(spark, data_dir))


def learned_film_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a dense embedding for each film from titles, synopses and genres."""
    films = load_table(spark, data_dir, "films")
    vectors = dense_vectors.learn_film_vectors(films, load_stop_words(spark, data_dir))
    return write_table(vectors, create_scratch_output(spark, "film_vectors"))


def learned_vector_search(
    spark: SparkSession, data_dir: str, vectors: DataFrame | None = None
) -> DataFrame:
    """Find the 10 approximate nearest neighbors of each film whose id is divisible by 20.

    Trains new embeddings if ``vectors`` is not provided.
    """
    vectors = learned_film_vectors(spark, data_dir) if vectors is None else vectors
    return vector_search.indexed_search(vectors, F.col("id") % 20 == 0)
