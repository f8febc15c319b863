"""Detect benchmark contamination in a corpus using a positional inverted index.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
phrase is ``window`` consecutive words of a benchmark item, or all words of a shorter item.

The index is partitioned by document: each task writes the postings of its own documents, so the
build needs no shuffle and frequent words do not become hot keys. A search intersects the posting
lists of each phrase's two rarest terms, then reads the remaining lists only for the candidate
documents. The implementation uses only built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    id_from_key,
    select_keyed_texts,
    row_key,
    text_or_empty,
    exclude_rows,
)
from filmloom.scaling.joins import lookup
from filmloom.sources.outputs import Output, read_table, write_table
from filmloom.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 10
# Posting lists are joined on buckets of 2 ** 5 positions, so a search with slop stays an equi-join.
_POSITION_BUCKET_BITS = 5
_POSTING_COLUMNS = [*ROW_KEY, "position"]


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text), F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0
    )


def _extract_phrases(items: DataFrame, window: int) -> DataFrame:
    """Return one row per item phrase, with ``item_id``, ``terms`` and their hash as ``phrase``."""
    terms = F.transform(_tokenize(text_or_empty()), lambda word: F.xxhash64(word))
    items = items.select("item_id", terms.alias("terms")).filter(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("terms", start, window))
    return items.withColumn("terms", F.explode(windows)).withColumn(
        "phrase", F.xxhash64("terms")
    )


def _intersect_postings(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join probes to the postings of their ``term`` within ``slop`` words of ``expected``."""
    expected = F.col("expected")
    position = F.col("position")
    bounds = (
        F.shiftright(expected + shift, _POSITION_BUCKET_BITS) for shift in (-slop, slop)
    )
    probes = probes.withColumn("stretch", F.explode(F.sequence(*bounds)))
    postings = postings.withColumn(
        "stretch", F.shiftright(position, _POSITION_BUCKET_BITS)
    )
    joined = probes.join(postings, [*ROW_KEY, "term", "stretch"])
    return joined.filter(F.abs(position - expected) <= slop)


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings with a 64-bit word hash as ``term``, a row key and a ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, output: Output | None = None) -> "PositionalIndex":
        """Index every word of every document, persisting the index to ``output`` if given.

        A persisted index is sorted by term, which makes it smaller and speeds up repeated searches.
        For a single search the sort would cost more time and memory than it saves.
        """
        tokens = F.posexplode(_tokenize(F.col("text"))).alias("position", "word")
        postings = (
            select_keyed_texts(docs)
            .select(*ROW_KEY, tokens)
            .select(F.xxhash64("word").alias("term"), *_POSTING_COLUMNS)
        )
        if output is None:
            return cls(materialize(postings))
        return cls(write_table(postings.sortWithinPartitions("term"), output))

    @classmethod
    def read(cls, output: Output) -> "PositionalIndex":
        """Load a persisted index so that it can be reused for other benchmarks."""
        return cls(read_table(output))

    def _lists(self, terms: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup(self.postings, terms, ["term"], how, spread_by=_POSTING_COLUMNS)

    def _plan(self, phrases: DataFrame) -> DataFrame:
        """Sort each phrase's ``slots`` by term frequency, dropping phrases with unindexed terms.

        ``lead`` holds a phrase's two rarest terms and the distance between them. Overlapping
        phrases often share a lead, so its posting lists are intersected once for all of them.
        """
        slots = phrases.select(
            "phrase",
            F.size("terms").alias("size"),
            F.posexplode("terms").alias("offset", "term"),
        )
        slots = materialize(slots.distinct())
        counts = materialize(
            self._lists(slots.select("term").distinct()).groupBy("term").count()
        )
        sorted_slots = F.sort_array(F.collect_list(F.struct("count", "term", "offset")))
        rarest = F.col("slots")[0]
        next_rarest = F.col("slots")[F.least(F.col("size") - 1, F.lit(1))]
        lead = F.struct(
            rarest["term"].alias("term"),
            next_rarest["term"].alias("next_term"),
            (next_rarest["offset"] - rarest["offset"]).alias("distance"),
        )
        return materialize(
            lookup(slots, counts, ["term"], spread_by=["phrase"])
            .groupBy("phrase", "size")
            .agg(sorted_slots.alias("slots"))
            .filter(F.size("slots") == F.col("size"))
            .withColumns({"lead": lead, "lead_id": F.xxhash64(lead)})
        )

    def _candidates(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find each ``anchor`` position where both lead terms occur at the expected distance."""
        leads = plans.select("lead_id", "lead.*").distinct()
        probes = self._lists(leads, "inner").select(
            *ROW_KEY,
            "lead_id",
            F.col("position").alias("anchor"),
            F.col("next_term").alias("term"),
            (F.col("position") + F.col("distance")).alias("expected"),
        )
        next_postings = self._lists(
            leads.select(F.col("next_term").alias("term")).distinct()
        )
        matches = _intersect_postings(probes, next_postings, slop)
        return materialize(matches.select(*ROW_KEY, "lead_id", "anchor").distinct())

    def _occurrences(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find all occurrences of each distinct phrase."""
        plans = self._plan(phrases)
        candidates = self._candidates(plans, slop)
        probes = (
            lookup(
                candidates,
                plans.drop("lead"),
                ["lead_id"],
                spread_by=[*ROW_KEY, "anchor"],
            )
            .withColumn("origin", F.col("anchor") - F.col("slots")[0]["offset"])
            .select(*ROW_KEY, "phrase", "size", "origin", F.inline("slots"))
            .withColumn("expected", F.col("origin") + F.col("offset"))
        )
        candidate_keys = candidates.select(ROW_KEY).distinct()
        terms = plans.select(F.explode("slots.term").alias("term")).distinct()
        postings = lookup(self._lists(terms), candidate_keys, ROW_KEY, "left_semi")

        def covers_phrase(column: Column | str) -> Column:
            return F.size(F.collect_set(column)) >= F.col("size")

        exact_offset = F.when(F.col("position") == F.col("expected"), F.col("offset"))
        is_exact = covers_phrase(exact_offset)
        origin = F.col("origin")
        end = F.when(is_exact, origin + F.col("size")).otherwise(F.max("position") + 1)
        return (
            _intersect_postings(probes, postings, slop)
            .groupBy(*ROW_KEY, "phrase", "size", "origin")
            .agg(
                F.when(is_exact, origin).otherwise(F.min("position")).alias("start"),
                end.alias("end"),
                is_exact.alias("exact"),
                (covers_phrase("offset") & covers_phrase("position")).alias("whole"),
            )
            .filter("whole")
            .select(*ROW_KEY, "phrase", "start", "end", "exact")
        )

    def search(
        self, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return one row per item and occurrence of one of its phrases.

        The columns are ``doc_id``, the row key, ``item_id``, the word positions ``start`` and
        ``end`` (zero-based, end exclusive), and ``exact``. A positive ``slop`` also returns
        proximity matches, where every word is within ``slop`` words of its expected position
        relative to the phrase's rarest word. Items without words match nothing, and duplicate items
        count once.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and slop cannot be negative"
            )
        phrases = materialize(_extract_phrases(items, window))
        occurrences = materialize(self._occurrences(phrases, slop))
        phrase_items = phrases.select("phrase", "item_id").distinct()
        return lookup(
            occurrences, phrase_items, ["phrase"], spread_by=[*ROW_KEY, "start"]
        ).select(
            id_from_key().alias("doc_id"), *ROW_KEY, "item_id", "start", "end", "exact"
        )

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each row key with at least one word."""
        return self.postings.groupBy(ROW_KEY).agg(
            (F.max("position") + 1).alias("n_words")
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure each row's overlap with the benchmark ``items`` (``item_id``, ``text``).

    ``n_hit`` counts how many of the row's ``n_words`` are covered by an exact match, and the row is
    ``contaminated`` if any are. The ``items`` column lists the sorted ids of exactly matched items,
    and ``near_items`` those matched only with slop. A null text has no words. An item with a null
    id produces hits but appears in neither list. Duplicate rows get identical results, and an empty
    benchmark leaves every document uncontaminated.
    """
    index = PositionalIndex.build(docs)
    is_exact = F.col("exact")
    item_id = F.col("item_id")
    hit_positions = F.explode_outer(
        F.when(is_exact, F.sequence("start", F.col("end") - 1))
    )
    match_stats = (
        index.search(items, window, slop)
        .withColumn("hit", hit_positions)
        .groupBy(ROW_KEY)
        .agg(
            F.size(F.collect_set("hit")).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, item_id))).alias("items"),
            F.sort_array(F.collect_set(item_id)).alias("all_items"),
        )
    )
    rows = docs.select("doc_id", *row_key())
    rows = rows.join(index.lengths(), ROW_KEY, "left").join(
        match_stats, ROW_KEY, "left"
    )
    return rows.select(
        "doc_id",
        *(
            F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
            for name in ("n_words", "n_hit")
        ),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce(F.array_except("all_items", "items"), F.array()).alias("near_items"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark phrase, preserving all columns.

    Null and empty texts are kept. Each row is evaluated on its own text, so ids may be null or
    duplicated, and duplicate rows are kept or dropped together. Empty input gives empty output, and
    an empty benchmark keeps all rows.
    """
    contaminated_keys = materialize_result(
        lambda: PositionalIndex.build(docs)
        .search(items, window, slop)
        .select(ROW_KEY)
        .distinct()
    )
    return exclude_rows(docs, contaminated_keys)
