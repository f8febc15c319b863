"""Film similarity queries: TF-IDF weights, indexes, searches and groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.operators import changes, filters, quality
from filmloom.operators.cleaning import fill_defaults
from filmloom.operators.genre_membership import genre_membership
from filmloom.plans import digests, jobs, reports
from filmloom.queries.inputs import (
    FEATURED_DIRECTOR,
    HOUSE_PSEUDONYM,
    load_films_with_defaults,
    film_vectors,
    load_main_films,
    create_scratch_output,
)
from filmloom.similarity import (
    approximate,
    evaluation,
    groups,
    index,
    text_search,
    tfidf,
    weighted,
    weighted_lists,
)
from filmloom.similarity.requests import (
    DEFAULT_FILM_ID,
    DEFAULT_THRESHOLD,
    DEFAULT_TOP_N,
)
from filmloom.similarity.stored_index import StoredIndex
from filmloom.sources.outputs import write_table
from filmloom.sources.reports import write_report
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import load_stop_words, load_table


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each film's title, director and genres."""
    films = load_films_with_defaults(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    return tfidf.postings(tfidf.build_documents(films, stop_words))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity index vocabulary with term counts and IDF."""
    docs = tfidf.build_documents(
        load_films_with_defaults(spark, data_dir), load_stop_words(spark, data_dir)
    )
    vocabulary = tfidf.fit_vocabulary(docs)
    return vocabulary.select("term", "term_rank", "occurrences", "film_count", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF vectors of title, director and genres, one row per film and term."""
    films = load_films_with_defaults(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    docs = materialize(tfidf.build_documents(films, stop_words))
    return tfidf.compute_term_weights(
        docs, F.broadcast(tfidf.fit_vocabulary(docs, tfidf.MAX_TERMS))
    )


def similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the film pairs with a cosine similarity of at least 0.8."""
    pairs = index.similarity_index(film_vectors(spark, data_dir))
    return write_table(pairs, create_scratch_output(spark, "similarity_index"))


def approx_similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the similarity index by sorted-neighbourhood search, with at least 95% recall."""
    return approximate.approx_similarity_index(film_vectors(spark, data_dir))


def index_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index pairs between the feed's new films and the catalog."""
    films = load_films_with_defaults(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    new_films = changes.get_new_films(
        films, fill_defaults(load_table(spark, data_dir, "film_feed"))
    )
    output = create_scratch_output(spark, "similarity_index")
    fitted_vocabulary = tfidf.fit_vocabulary(tfidf.build_documents(films, stop_words))
    vocabulary = write_table(fitted_vocabulary, output / "vocabulary")
    pairs = index.find_new_film_pairs(new_films, films, vocabulary, stop_words)
    return write_table(pairs, output / "new_pairs")


def similarity_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog's stored index, apply the change feed and return the updated pairs."""
    stored_index = StoredIndex(
        create_scratch_output(spark, "similarity_index"),
        load_stop_words(spark, data_dir),
    )
    stored_index.build(load_table(spark, data_dir, "films"))
    stored_index.refresh(load_table(spark, data_dir, "film_feed"))
    return stored_index.pairs()


def index_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each film's five nearest neighbours with cosine similarity >= 0.7."""
    neighbours = index.find_nearest_neighbours(
        film_vectors(spark, data_dir), count=5, threshold=0.7
    )
    return write_table(neighbours, create_scratch_output(spark, "neighbours"))


def approx_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each film's ten nearest neighbours (cosine >= 0.5) with at least 90% recall."""
    vectors = film_vectors(spark, data_dir)
    neighbours = approximate.approx_nearest_neighbours(vectors, count=10, threshold=0.5)
    return neighbours.select("line_no", "neighbour_line", "match_rank", "similarity")


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film to its connected component of sequels, remakes and duplicate listings."""
    films = load_table(spark, data_dir, "films")
    return index.find_similarity_families(films, film_vectors(spark, data_dir))


def cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return films whose cosine to the target meets the threshold."""
    requests = load_table(spark, data_dir, "similar_requests")
    films = load_films_with_defaults(spark, data_dir)
    return text_search.cosine_search(requests, films, load_stop_words(spark, data_dir))


def description_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the most similar films by title and synopsis."""
    requests = load_table(spark, data_dir, "similar_requests")
    films = load_table(spark, data_dir, "films")
    return text_search.synopsis_search(
        requests, films, load_stop_words(spark, data_dir)
    )


def decade_similarity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cosine similarity within each decade and between each pair of decades."""
    films = load_films_with_defaults(spark, data_dir)
    return text_search.decade_similarity_trend(films, load_stop_words(spark, data_dir))


def weighted_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four component similarities and the weighted score for each candidate pair."""
    pairs = load_table(spark, data_dir, "film_pairs").drop("judged_similar")
    films = load_films_with_defaults(spark, data_dir)
    return weighted.score_pairs(pairs, films, load_stop_words(spark, data_dir))


def title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title similarity of each candidate pair."""
    scored_pairs = weighted_similarity(spark, data_dir)
    return scored_pairs.select("pair_id", "id_a", "id_b", "title_similarity")


def similarity_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate weighted score and cosine similarity against editor labels at each threshold."""
    pairs = load_table(spark, data_dir, "film_pairs")
    films = load_films_with_defaults(spark, data_dir)
    return evaluation.evaluate_thresholds(
        pairs, films, load_stop_words(spark, data_dir)
    )


def find_similar_films(
    spark: SparkSession,
    data_dir: str,
    film_id: int = DEFAULT_FILM_ID,
    threshold: float = DEFAULT_THRESHOLD,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the films most similar to the target film, ranked by weighted score."""
    films = load_main_films(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    report = reports.similar_films_report(films, stop_words, film_id, threshold, top_n)
    write_report(report, create_scratch_output(spark, "similar_films"))
    return report["similar_films"]


def similar_films_above_threshold(
    spark: SparkSession, data_dir: str, film_id: int = 2, threshold: float = 0.4
) -> DataFrame:
    """Return all films whose weighted score against the target film meets the threshold."""
    films = load_main_films(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    return weighted.score_against_target(films, stop_words, film_id, threshold)


def batch_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches using the weighted score."""
    requests = load_table(spark, data_dir, "similar_requests")
    films = load_films_with_defaults(spark, data_dir)
    return weighted.run_search_requests(
        requests, films, load_stop_words(spark, data_dir)
    )


def similarity_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the catalog's weighted scores against each requested film."""
    requests = load_table(spark, data_dir, "similar_requests")
    films = load_films_with_defaults(spark, data_dir)
    return weighted.score_distribution(
        requests, films, load_stop_words(spark, data_dir)
    )


def similar_films_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each film's top five matches with a weighted score of at least 0.7."""
    films = load_films_with_defaults(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    top_matches = weighted_lists.similar_films_for_all(
        films, stop_words, threshold=0.7, top_n=5
    )
    return write_table(top_matches, create_scratch_output(spark, "similar_films"))


def similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard similarity reports and read back their entries."""
    films = load_table(spark, data_dir, "films")
    stop_words = load_stop_words(spark, data_dir)
    output = create_scratch_output(spark, "catalog")
    jobs.CatalogJobs(films, output, stop_words, FEATURED_DIRECTOR).similarity()
    return digests.similarity_report_entries(output)


def stored_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four reports and read back their summary and check fields as plain JSON."""
    films = load_main_films(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    reports_by_name = {
        "quality_report": quality.quality_report(films),
        "year_range_analysis": reports.year_range_report(films, 1990, 2000),
        "similarity_patterns": reports.patterns_report(films),
        "find_similar_films": reports.similar_films_report(films, stop_words),
    }
    output = create_scratch_output(spark, "reports")
    for name, report in reports_by_name.items():
        write_report(report, output / name)
    return digests.published_fields({name: output / name for name in reports_by_name})


def genre_similarity_groups(
    spark: SparkSession,
    data_dir: str,
    genre: str = "Action",
    threshold: float = groups.GROUP_THRESHOLD,
) -> DataFrame:
    """Group similar films within one genre."""
    films = load_main_films(
        spark, data_dir, filters.pattern_conditions("genres", genre)
    )
    report = reports.genre_groups_report(
        films, load_stop_words(spark, data_dir), genre, threshold
    )
    write_report(report, create_scratch_output(spark, "genre_similarity"))
    return report["similarity_groups"].select(*groups.MEMBER_COLUMNS)


def high_threshold_groups(
    spark: SparkSession, data_dir: str, genre: str = "Drama", threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate films within one large genre, producing many small groups."""
    return genre_similarity_groups(spark, data_dir, genre, threshold)


def director_similarity_groups(
    spark: SparkSession,
    data_dir: str,
    director: str = HOUSE_PSEUDONYM,
    threshold: float = groups.GROUP_THRESHOLD,
) -> DataFrame:
    """Group similar films by a single director."""
    films = load_main_films(
        spark, data_dir, filters.pattern_conditions("director", director)
    )
    stop_words = load_stop_words(spark, data_dir)
    report = reports.director_groups_report(films, stop_words, director, threshold)
    write_report(report, create_scratch_output(spark, "director_similarity"))
    return report["similarity_groups"].select(*groups.MEMBER_COLUMNS)


def groups_for_every_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar films separately for each director."""
    films = load_films_with_defaults(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    return groups.similarity_groups(films, stop_words, within="director")


def groups_for_every_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity groups for each genre and return a summary of each group."""
    films = genre_membership(load_films_with_defaults(spark, data_dir))
    members = groups.similarity_groups(
        films, load_stop_words(spark, data_dir), within="genre"
    )
    return groups.summarize_groups(
        write_table(members, create_scratch_output(spark, "groups")), ["genre"]
    )


def greedy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply greedy leader clustering to the pairs that editors labelled as similar."""
    return groups.build_groups_from_pairs(
        load_table(spark, data_dir, "film_pairs").filter("judged_similar")
    )
