"""Shared input loaders and output locations for the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators.cleaning import fill_defaults, main_dataset
from filmloom.operators.filters import Condition, prefilter
from filmloom.similarity.index import FilmVectors
from filmloom.sources.outputs import Output
from filmloom.sources.scratch import new_scratch_path
from filmloom.sources.tables import load_stop_words, load_table

# Director names used as query parameters.
FEATURED_DIRECTOR = "Ilvessa Drommek"
SECOND_DIRECTOR = "Bexaro Quillomar"
HOUSE_PSEUDONYM = "Orvane Teskwill"

# Header columns of the CSV files delivered by distributors.
DELIVERY_COLUMNS = (
    "title",
    "director",
    "cast_names",
    "country",
    "release_year",
    "adult",
    "duration_mins",
    "genres",
    "description",
)


def load_films_with_defaults(
    spark: SparkSession, data_dir: str, conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Load the films, filling null text columns with defaults and leaving other values unchanged.

    ``conditions`` are pushed down to the scan to skip films that cannot match. This is only a
    prefilter, so the caller must still apply them.
    """
    return fill_defaults(prefilter(load_table(spark, data_dir, "films"), conditions))


def load_main_films(
    spark: SparkSession, data_dir: str, conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Load the cleaned and enriched films that make up the main dataset.

    ``conditions`` are pushed down as in :func:`load_films_with_defaults`.
    """
    return main_dataset(prefilter(load_table(spark, data_dir, "films"), conditions))


def film_vectors(spark: SparkSession, data_dir: str) -> FilmVectors:
    """Fit TF-IDF vectors on the films' title, director and genres."""
    return FilmVectors.fit(
        load_films_with_defaults(spark, data_dir), load_stop_words(spark, data_dir)
    )


def create_scratch_output(spark: SparkSession, name: str) -> Output:
    """Create an empty output in the session's scratch space."""
    return Output(spark, new_scratch_path(spark, name))
