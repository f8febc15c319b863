"""A persisted similarity index that is updated incrementally from the catalog's change feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.operators import changes
from filmloom.operators.cleaning import fill_defaults
from filmloom.scaling.joins import lookup
from filmloom.similarity import index, tfidf
from filmloom.similarity.cosine_join import CosineJoin
from filmloom.similarity.index import FilmVectors
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.outputs import Output, read_table, write_table
from filmloom.sources.scratch import materialize_and_count


class StoredIndex:
    """Maintains the ``vocabulary``, ``films`` (terms and latest change) and ``pairs`` tables.

    The vocabulary is fitted once, so a change only affects pairs that include the changed film.
    """

    def __init__(
        self,
        output: Output,
        stop_words: Collection[str],
        threshold: float = index.INDEX_THRESHOLD,
    ):
        self.output = output
        self.stop_words = stop_words
        self.threshold = threshold
        self._films = KeyedTable(output / "films", ["id"])

    def build(self, films: DataFrame) -> None:
        """Fit the vocabulary on all rows, and index the first record of each film."""
        vocabulary = tfidf.fit_vocabulary(
            tfidf.build_documents(fill_defaults(films), self.stop_words)
        )
        write_table(vocabulary, self.output / "vocabulary")
        self._films.replace(self._documents(changes.build_initial_catalog(films)))
        pairs = index.similarity_index(
            self._vectors(self._films.read()), self.threshold
        )
        write_table(_to_id_pairs(pairs, "kept"), self.output / "pairs")

    def refresh(self, change_feed: DataFrame) -> None:
        """Apply changes newer than the stored ones. If interrupted, rerun with the same feed."""
        stored_films = self._films.read()
        new_changes = changes.get_unapplied_changes(change_feed, stored_films)
        updates, update_count = materialize_and_count(
            self._documents(fill_defaults(new_changes))
        )
        if not update_count:
            return
        retained_pairs = self.pairs()
        for id_col, other_id_col in (("id_a", "id_b"), ("id_b", "id_a")):
            updated_ids = updates.select(F.col("id").alias(id_col))
            retained_pairs = lookup(
                retained_pairs,
                updated_ids,
                [id_col],
                "left_anti",
                spread_by=[other_id_col],
            )
        changed = self._vectors(updates)
        unchanged = self._vectors(stored_films.join(updates, "id", "left_anti"))
        cross_pairs = CosineJoin(self.threshold).between(
            changed.vectors, unchanged.vectors
        )
        new_pairs = index.expand_to_row_pairs(cross_pairs, changed, unchanged)
        new_pairs = new_pairs.unionByName(
            index.similarity_index(changed, self.threshold)
        )
        # Write pairs first: until the films are upserted, a retry detects the same updates.
        write_table(
            _to_id_pairs(new_pairs, "changed").unionByName(retained_pairs),
            self.output / "pairs",
        )
        self._films.upsert(updates)

    def pairs(self) -> DataFrame:
        """Read the pairs (``id_a`` < ``id_b``) with ``similarity`` and ``origin`` (kept or changed)."""
        return read_table(self.output / "pairs")

    def _documents(self, films: DataFrame) -> DataFrame:
        keep_cols = ["id", "changed_at", "change_id", "withdrawn"]
        return tfidf.build_documents(films, self.stop_words, keep=keep_cols)

    def _vectors(self, films: DataFrame) -> FilmVectors:
        docs = films.filter("NOT withdrawn").selectExpr(
            "id AS line_no", "id", "term_counts"
        )
        return FilmVectors.of(docs, F.broadcast(read_table(self.output / "vocabulary")))


def _to_id_pairs(pairs: DataFrame, origin: str) -> DataFrame:
    ordered_ids = F.least("id_a", "id_b").alias("id_a"), F.greatest(
        "id_a", "id_b"
    ).alias("id_b")
    return pairs.select(*ordered_ids, "similarity", F.lit(origin).alias("origin"))
