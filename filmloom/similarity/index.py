"""Catalog-wide TF-IDF similarity: pair index, nearest neighbours and families.

Identical vectors are deduplicated before the search, so a film with a million duplicates costs no
more to match than a single row.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.scaling.graphs import connected_components, to_undirected_edges
from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import top_n_per_group
from filmloom.session import get_shuffle_partitions
from filmloom.similarity import tfidf
from filmloom.similarity.cosine_join import CosineJoin
from filmloom.sources.scratch import materialize, materialize_and_count

INDEX_THRESHOLD = 0.8
# Target number of one vector's duplicates per task when expanding vector pairs to row pairs.
COPIES_PER_STRIP = 256


@dataclass(frozen=True)
class FilmVectors:
    """Distinct ``vectors`` with their ``copies`` count, and the ``rows`` that map to each.

    A ``vector_id`` is the lowest line number among the vector's rows.
    """

    vectors: DataFrame
    rows: DataFrame
    vector_count: int
    has_hot_vectors: bool

    @classmethod
    def of(cls, docs: DataFrame, vocabulary: DataFrame) -> "FilmVectors":
        """Vectorize documents that have ``line_no`` and ``id`` columns."""
        # Use two 64-bit hashes as the key, so that rows are joined without reading the vector.
        hash_columns = {
            f"_hash_{seed}": F.xxhash64(F.lit(seed), "terms", "weights")
            for seed in range(2)
        }
        rows = materialize(
            tfidf.build_sparse_vectors(docs, vocabulary).withColumns(hash_columns)
        )
        vectors, vector_count, hot_count = materialize_and_count(
            rows.groupBy(*hash_columns).agg(
                F.min("line_no").alias("vector_id"),
                F.count("*").alias("copies"),
                F.first("terms").alias("terms"),
                F.first("weights").alias("weights"),
            ),
            F.col("copies") > COPIES_PER_STRIP,
        )
        vector_ids = vectors.drop("terms", "weights")
        if hot_count:
            rows = lookup(
                rows,
                vector_ids,
                list(hash_columns),
                spread_by=["line_no"],
                row_count="copies",
            )
        else:
            rows = rows.join(vector_ids, list(hash_columns))
        rows = rows.select("line_no", "id", "vector_id", "copies")
        return cls(vectors.drop(*hash_columns), rows, vector_count, hot_count > 0)

    @classmethod
    def fit(cls, films: DataFrame, stop_words: Collection[str]) -> "FilmVectors":
        """Fit a vocabulary on cleaned films and vectorize their title, director and genres."""
        docs = materialize(tfidf.build_documents(films, stop_words))
        return cls.of(docs, F.broadcast(tfidf.fit_vocabulary(docs, tfidf.MAX_TERMS)))

    def for_rows(self, per_vector_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a table with one row per ``vector_id``, handling skew from hot vectors."""
        if not self.has_hot_vectors:
            return self.rows.join(per_vector_df, "vector_id", how)
        return lookup(
            self.rows, materialize(per_vector_df), ["vector_id"], how, ["line_no"]
        )

    def similar_pairs(self, threshold: float) -> DataFrame:
        """Return each pair of distinct vectors with similarity at or above the threshold."""
        return CosineJoin(threshold).within(self.vectors)


def expand_to_row_pairs(
    pairs: DataFrame, left: FilmVectors, right: FilmVectors
) -> DataFrame:
    """Expand vector pairs to row pairs, salting hot vectors to spread them across tasks."""
    num_salts = F.ceil(F.col("copies") / COPIES_PER_STRIP)
    for side, film_vectors in (("a", left), ("b", right)):
        join_keys = [f"vector_{side}"]
        rows = film_vectors.rows.toDF(
            f"line_{side}", f"id_{side}", *join_keys, "copies"
        )
        if film_vectors.has_hot_vectors:
            copy_counts = film_vectors.vectors.select("vector_id", "copies").toDF(
                *join_keys, "copies"
            )
            pairs = (
                pairs.join(copy_counts, join_keys)
                .withColumn("strip", F.explode(F.sequence(F.lit(0), num_salts - 1)))
                .repartition(
                    get_shuffle_partitions(pairs.sparkSession), *join_keys, "strip"
                )
            )
            rows = rows.withColumn(
                "strip", F.pmod(F.xxhash64(f"line_{side}"), num_salts)
            )
            join_keys.append("strip")
        pairs = pairs.join(rows, join_keys).drop(*join_keys, "copies")
    return pairs


def build_index_from_pairs(pairs: DataFrame, film_vectors: FilmVectors) -> DataFrame:
    """Build index rows from pairs of distinct vectors, adding pairs of rows that share a vector."""
    duplicated_vectors = film_vectors.vectors.filter(F.col("copies") > 1)
    pairs = pairs.union(duplicated_vectors.select("vector_id", "vector_id", F.lit(1.0)))
    pairs = pairs.withColumn("is_copy", F.col("vector_a") == F.col("vector_b"))
    is_ordered = F.col("line_a") < F.col("line_b")

    def swap_if_unordered(name: str, other_name: str) -> Column:
        return F.when(is_ordered, F.col(name)).otherwise(F.col(other_name)).alias(name)

    return (
        expand_to_row_pairs(pairs, film_vectors, film_vectors)
        .filter(is_ordered | ~F.col("is_copy"))
        .select(
            swap_if_unordered("line_a", "line_b"),
            swap_if_unordered("line_b", "line_a"),
            swap_if_unordered("id_a", "id_b"),
            swap_if_unordered("id_b", "id_a"),
            "similarity",
        )
    )


def similarity_index(
    film_vectors: FilmVectors, threshold: float = INDEX_THRESHOLD
) -> DataFrame:
    """Return each row pair with cosine at or above the threshold once, with ``line_a < line_b``."""
    pairs = build_index_from_pairs(film_vectors.similar_pairs(threshold), film_vectors)
    return pairs.filter(F.col("similarity") >= threshold)


def find_nearest_rows(
    pairs: DataFrame, film_vectors: FilmVectors, count: int
) -> DataFrame:
    """Return the ``count + 1`` nearest rows per ``vector_a``; the extra allows for a self-match."""
    limit = count + 1
    first_rows = top_n_per_group(
        film_vectors.rows, ["vector_id"], ["line_no"], limit, "copy"
    ).select(
        F.col("vector_id").alias("vector_b"),
        F.col("line_no").alias("neighbour_line"),
        F.col("id").alias("neighbour_id"),
    )
    order_by = [-F.col("similarity"), "neighbour_line"]
    return top_n_per_group(
        pairs.join(first_rows, "vector_b"), ["vector_a"], order_by, limit, "place"
    )


def build_neighbour_lists(
    pairs: DataFrame, film_vectors: FilmVectors, count: int
) -> DataFrame:
    """Return each row's ranked nearest neighbours, excluding the row itself."""
    neighbour_struct = F.struct("place", "neighbour_line", "neighbour_id", "similarity")
    neighbour_lists = (
        find_nearest_rows(pairs, film_vectors, count)
        .groupBy(F.col("vector_a").alias("vector_id"))
        .agg(F.sort_array(F.collect_list(neighbour_struct)).alias("nearest"))
    )
    without_self = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_line"] != F.col("line_no")
    )
    return (
        film_vectors.for_rows(neighbour_lists)
        .select(
            "line_no",
            "id",
            F.posexplode(F.slice(without_self, 1, count)).alias("before", "entry"),
        )
        .select("line_no", (F.col("before") + 1).alias("match_rank"), "id", "entry.*")
        .drop("place")
    )


def find_nearest_neighbours(
    film_vectors: FilmVectors, count: int, threshold: float
) -> DataFrame:
    """Return each row's top ``count`` neighbours at or above the threshold, with ties by line."""
    self_pairs = film_vectors.vectors.select("vector_id", "vector_id", F.lit(1.0))
    pairs = (
        CosineJoin(threshold)
        .nearest(film_vectors.vectors, best=count + 1)
        .union(self_pairs)
    )
    return build_neighbour_lists(
        pairs.filter(F.col("similarity") >= threshold), film_vectors, count
    )


def find_similarity_families(
    films: DataFrame, film_vectors: FilmVectors, threshold: float = INDEX_THRESHOLD
) -> DataFrame:
    """Assign each row a family: its connected component of index pairs, keyed by lowest line."""
    edges = to_undirected_edges(
        film_vectors.similar_pairs(threshold), "vector_a", "vector_b"
    )
    components = connected_components(edges).withColumnRenamed("node", "vector_id")
    row_components = film_vectors.for_rows(components, "left").select(
        "line_no", "vector_id", "root"
    )
    members = materialize(
        films.join(row_components, "line_no", "left").select(
            "line_no",
            "id",
            F.coalesce("root", "vector_id", "line_no").alias("family_line"),
        )
    )
    sizes = materialize(
        members.groupBy("family_line").agg(F.count("*").alias("family_size"))
    )
    with_sizes = lookup(
        members, sizes, ["family_line"], spread_by=["line_no"], row_count="family_size"
    )
    return with_sizes.select(*members.columns, "family_size")


def find_new_film_pairs(
    new_films: DataFrame,
    films: DataFrame,
    vocabulary: DataFrame,
    stop_words: Collection[str],
    threshold: float = INDEX_THRESHOLD,
) -> DataFrame:
    """Match new films, which must have unique ids, to the catalog using the existing vocabulary."""
    keyed_new_films = new_films.withColumn("line_no", F.col("id"))
    incoming = FilmVectors.of(
        tfidf.build_documents(keyed_new_films, stop_words), vocabulary
    )
    existing = FilmVectors.of(tfidf.build_documents(films, stop_words), vocabulary)
    pairs = expand_to_row_pairs(
        CosineJoin(threshold).between(incoming.vectors, existing.vectors),
        incoming,
        existing,
    )
    return pairs.select("id_a", "line_b", "id_b", "similarity").toDF(
        "new_id", "line_no", "id", "similarity"
    )
