"""Top-N similar films for every film in the catalog, by the weighted score.

Films are deduplicated into *kinds*, each a distinct title and genre set, which are self-joined
using a prefix filter on title terms and genres together. Bitmasks give a tight upper bound on each
pair's score, pruning most non-matches before they are shuffled. Years and individual rows are joined
in afterwards, so duplicates and common titles do not multiply the pairs. Matches are ranked once
per kind and year, and all films in that group reuse the list.

Up to four blocking strategies (*routes*) run at once: within each director or across the catalog,
each with titles or with all titles blanked. A route omits the score components it ignores, so it
never overestimates a score, and every pair gets its exact score on one route. Above a threshold of
0.6, titles must be similar, so only the two routes with titles are needed.
"""

from collections.abc import Collection
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions import scores
from filmloom.functions.base import sum_of_squares, with_costly
from filmloom.functions.genres import genre_set
from filmloom.scaling.joins import lookup, repartition_if_small, tiled_join
from filmloom.scaling.ranking import first_per_group, top_n_per_group
from filmloom.session import get_shuffle_partitions
from filmloom.similarity.weighted import select_scored_columns
from filmloom.sources.scratch import materialize

# Two titles with at most this many terms each are never truncated by the term limit.
_SHORT_TITLE_TERMS = scores.MAX_TITLE_TERMS // 2
# A short title's size class is the bit length of its term count; all long titles use this class.
_LONG_CLASS = 7
_TERM_MASKS = [f"later_bits_{n}" for n in range(4)]
# Columns needed from each side of a pair to compute the upper bound on its score.
_TRAITS = [
    "kind",
    "size",
    "mass",
    "square",
    "later",
    "later_mass",
    "later_peak",
    *_TERM_MASKS,
    "share",
    "needed",
    "genre_count",
    "genre_bits",
]
# Sentinel genre overlap cases. Any other case is the index of the first shared genre.
_SAME_GENRES, _NO_SHARED_GENRE = -2, -1
_ASKER = ["kind_a", "target_year"]


def similar_films_for_all(
    films: DataFrame,
    stop_words: Collection[str],
    threshold: float = 0.7,
    top_n: int = 5,
) -> DataFrame:
    """Return the top matches for every cleaned film id, identical to searching for each one."""
    rows = materialize(_explode_routes(select_scored_columns(films), threshold))
    kind_pairs = materialize(_similar_kinds(rows, stop_words, threshold))
    # Pairs are symmetric, so kind_a alone covers every kind that appears in a match.
    matched_kinds = materialize(
        kind_pairs.select(F.col("kind_a").alias("kind")).distinct()
    )
    # Deduplicate before filtering: an id resolves to its first row, even if only a later row matches.
    first_rows = first_per_group(rows.dropna(subset="id"), ["id", "route"], ["line_no"])
    targets = materialize(
        lookup(first_rows, matched_kinds, ["kind"], "left_semi").select(
            F.col("kind").alias("kind_a"),
            F.col("id").alias("film_id"),
            F.col("release_year").cast("bigint").alias("target_year"),
        )
    )
    candidates = lookup(
        rows, matched_kinds, ["kind"], "left_semi", spread_by=["line_no"]
    )
    pruned_candidates = _prune_candidates(candidates, top_n)
    match_lists = materialize(
        _shared_lists(targets, kind_pairs, pruned_candidates, threshold, top_n)
    )
    non_self_matches = F.filter(
        "matches", lambda match: ~match["id"].eqNullSafe(F.col("film_id"))
    )
    # Wrap the join key in a struct so that null years also match.
    targets, match_lists = (
        df.withColumn("asker", F.struct(*_ASKER)) for df in (targets, match_lists)
    )
    best_matches = (
        lookup(targets, match_lists.drop(*_ASKER), ["asker"], spread_by=["film_id"])
        .select("film_id", F.inline(F.slice(non_self_matches, 1, max(top_n, 0))))
        .repartition("film_id")
        .groupBy("film_id", "line_no", "id")
        .agg(F.max("similarity_score").alias("similarity_score"))
    )
    return top_n_per_group(
        best_matches, ["film_id"], _score_ordering(), top_n, "match_rank"
    ).select("film_id", "match_rank", "line_no", "id", "similarity_score")


def _score_ordering() -> list[Column]:
    return [-F.col("similarity_score"), F.col("line_no")]


def _shared_lists(
    targets: DataFrame,
    kinds: DataFrame,
    contenders: DataFrame,
    threshold: float,
    top_n: int,
) -> DataFrame:
    """Collect the top ``matches`` per target kind and year, with enough to exclude any one id."""
    candidate_groups = materialize(
        contenders.groupBy(F.col("kind").alias("kind_b"), "release_year").agg(
            F.collect_list(F.struct("line_no", "id")).alias("rows")
        )
    )
    target_keys = materialize(targets.select(_ASKER).distinct())
    target_pairs = lookup(kinds, target_keys, ["kind_a"], spread_by=["kind_b"])
    year_score = scores.year_similarity(F.col("target_year"), F.col("release_year"))
    score = scores.round_score(F.col("base_score") + year_score * scores.YEAR_WEIGHT)
    matches = (
        lookup(target_pairs, candidate_groups, ["kind_b"], spread_by=_ASKER)
        .withColumn("similarity_score", score)
        .filter(F.col("similarity_score") >= threshold)
        .select(*_ASKER, "similarity_score", F.inline("rows"))
    )
    top_per_id = top_n_per_group(
        matches, [*_ASKER, "id"], _score_ordering(), top_n, "place"
    ).drop("place")
    match_struct = F.struct("place", "line_no", "id", "similarity_score")
    ranked = top_n_per_group(top_per_id, _ASKER, _score_ordering(), 2 * top_n, "place")
    return ranked.groupBy(_ASKER).agg(
        F.sort_array(F.collect_list(match_struct)).alias("matches")
    )


def _explode_routes(films: DataFrame, threshold: float) -> DataFrame:
    """Emit one row per film and ``route`` that can meet the threshold, with its scope and kind."""
    max_scores = {
        "director, title": 1.0,
        "title": 1 - scores.DIRECTOR_WEIGHT,
        "director": 1 - scores.TITLE_WEIGHT,
        "neither": 1 - scores.TITLE_WEIGHT - scores.DIRECTOR_WEIGHT,
    }
    routes = [
        name
        for name, max_score in max_scores.items()
        if threshold <= max_score + scores.SCORE_TOLERANCE
    ]
    route = F.col("route")
    scope = F.struct(
        route, F.when(route.contains("director"), F.col("director")).alias("director")
    )
    kind_key = F.struct("scope", F.lower("title"), genre_set(F.col("genres")))
    return (
        repartition_if_small(films)
        .withColumn("route", F.explode(F.lit(routes).cast("array<string>")))
        .withColumn(
            "title", F.when(route.contains("title"), F.col("title")).otherwise("")
        )
        .withColumn("scope", scope)
        .withColumn("kind", F.unhex(F.md5(F.to_json(kind_key))))
    )


def _prune_candidates(rows: DataFrame, top_n: int) -> DataFrame:
    """Keep only the rows that can appear in some target's top-N list.

    Rows with the same kind and year score equally, so the earliest rank first. A target excludes
    its own id; with at most N rows kept per id, its top N are among the first 2N.
    """
    group_cols = ["kind", "release_year"]
    top_per_id = top_n_per_group(rows, [*group_cols, "id"], ["line_no"], top_n, "place")
    return top_n_per_group(
        top_per_id.drop("place"), group_cols, ["line_no"], 2 * top_n, "place"
    )


def _similar_kinds(
    rows: DataFrame, stop_words: Collection[str], threshold: float
) -> DataFrame:
    """Find ordered pairs of kinds that can meet the threshold, scored without the year component."""
    min_base_score = threshold - scores.YEAR_WEIGHT - scores.SCORE_TOLERANCE
    director_score = F.col("scope.route").contains("director").cast("double")
    min_title_score = (
        min_base_score - scores.GENRE_WEIGHT - director_score * scores.DIRECTOR_WEIGHT
    )
    profile = (
        scores.film_profile(stop_words).dropFields("director", "year").alias("profile")
    )
    representative = F.first(
        F.struct("scope", "title", "genres", "director", "release_year")
    )
    kinds = materialize(
        rows.groupBy("kind")
        .agg(F.count("*").alias("rows"), representative.alias("example"))
        .select("kind", "rows", "example.*")
        .withColumn("title_bar", min_title_score / scores.TITLE_WEIGHT)
        .select("kind", "scope", "rows", "title_bar", profile)
    )
    a, b = F.col("a"), F.col("b")
    components = {
        "title_similarity": scores.title_similarity(a, b),
        "genre_similarity": scores.genre_jaccard(a, b),
        "director_similarity": director_score,
    }
    profiles = kinds.drop("rows", "title_bar")
    # A row cannot match itself, so only kinds with multiple rows get a self-pair.
    self_pairs = kinds.filter("rows > 1").select(
        "kind", "kind", "scope", "profile", "scope", "profile"
    )
    # The two joins reuse one shuffle of the profiles if both join on kind alone and both rename
    # every column, so scopes are compared in the score instead of the join condition.
    base_score = F.when(
        F.col("scope") == F.col("scope_b"), scores.weighted_sum(components)
    )
    pairs = (
        _title_candidates(kinds)
        .join(profiles.toDF("kind_a", "scope_a", "a"), "kind_a")
        .join(profiles.toDF("kind_b", "scope_b", "b"), "kind_b")
        .select(
            "kind_a", "kind_b", F.col("scope_a").alias("scope"), "a", "scope_b", "b"
        )
        .union(self_pairs)
        .transform(with_costly, "base_score", base_score)
        .filter(F.col("base_score") >= min_base_score)
    )
    swapped = F.struct(F.col("kind_b").alias("kind_a"), F.col("kind_a").alias("kind_b"))
    symmetric_pairs = F.array_distinct(F.array(F.struct("kind_a", "kind_b"), swapped))
    return pairs.select(F.inline(symmetric_pairs), "base_score")


def _title_factor_upper_bound(shared: Column, unshared: Column) -> Column:
    """Bound a title's factor in the cosine, given its shared and unshared squared term counts."""
    return F.sqrt(
        shared / (shared + F.greatest(unshared, F.lit(0)) * scores.UNSHARED_TERM_IDF**2)
    )


def _bit_mask(hash_code: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hash_code.bitwiseAND(63).cast("int")
    )


def _min_title_similarity(genre_similarity: Column) -> Column:
    """Return the title similarity required to meet the threshold at the given genre similarity."""
    return F.col("title_bar") + (1 - genre_similarity) * (
        scores.GENRE_WEIGHT / scores.TITLE_WEIGHT
    )


def _shared_title_terms(kinds: DataFrame) -> DataFrame:
    """Return each kind's title terms shared with another kind in its scope, hashed with the scope.

    If a term is the rarest one a pair shares, any other shared terms must be among the ``later``,
    more frequent ones, and ``share`` is an upper bound on the title's factor in the cosine.
    """
    terms = F.col("profile.terms")
    genres = F.col("genres")
    zero = F.lit(0).cast("bigint")
    # A title without terms can only match an identical title, so use the title itself as the term.
    term_counts = F.when(F.size(terms) > 0, terms).otherwise(
        F.create_map("profile.title", F.lit(1))
    )
    term, square = F.col("term"), F.col("square")
    entries = (
        kinds.withColumn(
            "genres", F.transform("profile.genres", lambda genre: F.hash(genre))
        )
        .withColumns(
            {
                "size": F.size(term_counts),
                "mass": sum_of_squares(F.map_values(term_counts)),
                "genre_bits": F.aggregate(
                    genres, zero, lambda acc, genre: acc.bitwiseOR(_bit_mask(genre))
                ),
            }
        )
        .select("*", F.explode(term_counts).alias("term", "term_count"))
        .withColumn("square", F.when(term == "", 0.0).otherwise(F.pow("term_count", 2)))
        .withColumn("term", F.xxhash64("scope", "term"))
        .drop("scope", "rows", "profile", "term_count")
    )
    shared_terms = materialize(entries.groupBy("term").count().filter("count > 1"))
    suffix_window = Window.partitionBy("kind").orderBy(F.desc("count"), F.desc("term"))
    suffix_window = suffix_window.rowsBetween(Window.unboundedPreceding, -1)
    mask_index = F.pmod(F.shiftright(term, 6), F.lit(len(_TERM_MASKS)))
    suffix_aggs = {
        "later": F.count("*"),
        "later_mass": F.sum(square),
        "later_peak": F.max(square),
    }
    for i, mask_col in enumerate(_TERM_MASKS):
        suffix_aggs[mask_col] = F.bit_or(F.when(mask_index == i, _bit_mask(term)))
    max_shared_mass = square + F.col("later_mass")
    return (
        lookup(entries, shared_terms, ["term"], spread_by=["kind"], row_count="count")
        .withColumns(
            {
                name: F.coalesce(agg.over(suffix_window), zero)
                for name, agg in suffix_aggs.items()
            }
        )
        .withColumn(
            "share",
            _title_factor_upper_bound(max_shared_mass, F.col("mass") - max_shared_mass),
        )
    )


def _explode_genre_keys(entries: DataFrame) -> DataFrame:
    """Explode each entry into one join ``key`` per possible genre overlap case.

    The lower a case's maximum genre similarity, the higher its required title similarity, ``needed``.
    """
    genre_count = F.col("genre_count")
    overlap_case = F.col("way")
    max_genre_similarity = (
        F.when(overlap_case == _SAME_GENRES, F.least(genre_count, F.lit(1)))
        .when(overlap_case == _NO_SHARED_GENRE, 0.0)
        .otherwise(
            F.least(
                (genre_count - overlap_case) / genre_count,
                genre_count / (genre_count + 1),
            )
        )
    )
    genre_key = F.when(overlap_case == _SAME_GENRES, F.hash("genres")).otherwise(
        F.get("genres", overlap_case)
    )
    return (
        entries.withColumn("genre_count", F.size("genres"))
        .withColumn("way", F.explode(F.sequence(F.lit(_SAME_GENRES), genre_count - 1)))
        .withColumn("needed", _min_title_similarity(max_genre_similarity))
        .filter(F.col("needed") <= 1)
        .withColumn(
            "key", F.xxhash64("term", F.least(overlap_case, F.lit(0)), genre_key)
        )
        .select("key", "title_bar", *_TRAITS)
    )


def _shared_mass_upper_bound(extra_terms: Column, side: str = "") -> Column:
    """Bound the sum of squared counts of an entry's term and ``extra_terms`` of its later terms."""
    square, later_count, later_mass, later_peak = (
        F.col(name + side) for name in ("square", "later", "later_mass", "later_peak")
    )
    return square + F.least(
        extra_terms * later_peak, later_mass - (later_count - extra_terms)
    )


def _assign_lanes(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign entries to join buckets (``lane``) and return the probe side and the index side.

    Short titles join in lane 0, on their rare terms only, and the one with the larger ``share``
    probes. Truncation to the term limit can push a pair with a long title above that bound, so a
    long title probes the lane of every size class it can match. When both titles are long, the one
    with more mass on shared terms probes.
    """
    size, share, min_similarity, later_count = map(
        F.col, ("size", "share", "needed", "later")
    )
    is_short = size <= _SHORT_TITLE_TERMS
    capped_size = F.least(size, F.lit(scores.MAX_TITLE_TERMS))

    def can_match(size_class: Column) -> Column:
        max_overlap = F.when(
            size_class < _LONG_CLASS, F.pow(2, size_class) - 1
        ).otherwise(later_count + 1)
        return (
            _title_factor_upper_bound(
                _shared_mass_upper_bound(F.least(later_count, max_overlap - 1)),
                capped_size - max_overlap,
            )
            >= min_similarity
        )

    matchable_classes = F.filter(F.sequence(F.lit(1), F.lit(_LONG_CLASS)), can_match)
    short_entries = entries.filter(is_short).withColumn("lane", F.lit(0))
    # Materialize long titles and their candidates: both are small but need a full scan of entries.
    long_entries = materialize(
        entries.filter(~is_short).withColumn("lane", F.explode(matchable_classes))
    )
    entry_class = F.when(is_short, F.length(F.bin(size))).otherwise(_LONG_CLASS)
    probe_keys = materialize(long_entries.select("key", "lane").distinct())
    bucketed_entries = entries.withColumn("lane", entry_class)
    bucketed_entries = materialize(
        lookup(
            bucketed_entries,
            probe_keys,
            ["key", "lane"],
            "left_semi",
            spread_by=["kind"],
        )
    )
    return (
        short_entries.filter(share * share >= min_similarity).unionByName(long_entries),
        short_entries.filter(share >= min_similarity).unionByName(bucketed_entries),
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs that can meet the threshold, assuming they joined on their rarest shared term."""

    def get_pair_cols(name: str) -> tuple[Column, Column]:
        return F.col(f"{name}_a"), F.col(f"{name}_b")

    def estimate_max_overlap(count_col: str, mask_cols: list[str]) -> Column:
        # A bit set on only one side implies at least one item that the other side lacks.
        count_a, count_b = get_pair_cols(count_col)
        for bits_a, bits_b in map(get_pair_cols, mask_cols):
            count_a -= F.bit_count(bits_a.bitwiseAND(F.bitwise_not(bits_b)))
            count_b -= F.bit_count(bits_b.bitwiseAND(F.bitwise_not(bits_a)))
        return F.least(count_a, count_b)

    extra_terms = F.col("more_terms")
    shared_genres = F.col("shared_genres")
    shared_masses = get_pair_cols("shared")
    total_terms = add(*get_pair_cols("size"))
    untruncated_bound = mul(
        *(
            _title_factor_upper_bound(shared, mass - shared)
            for shared, mass in zip(shared_masses, get_pair_cols("mass"))
        )
    )
    # Truncation to the term limit may drop the unshared terms of either title, but not of both.
    unshared_terms = (
        F.least(total_terms - extra_terms - 1, F.lit(scores.MAX_TITLE_TERMS))
        - extra_terms
        - 1
    )
    truncated_bound = _title_factor_upper_bound(
        F.greatest(*shared_masses), unshared_terms
    )
    title_bound = F.when(
        total_terms <= scores.MAX_TITLE_TERMS, untruncated_bound
    ).otherwise(truncated_bound)
    jaccard_bound = shared_genres / F.greatest(
        add(*get_pair_cols("genre_count")) - shared_genres, F.lit(1)
    )
    return (
        pairs.withColumn("more_terms", estimate_max_overlap("later", _TERM_MASKS))
        .withColumn(
            "shared_genres", estimate_max_overlap("genre_count", ["genre_bits"])
        )
        .withColumns(
            {
                f"shared{side}": _shared_mass_upper_bound(extra_terms, side)
                for side in ("_a", "_b")
            }
        )
        .transform(
            with_costly,
            "is_hopeful",
            title_bound >= _min_title_similarity(jaccard_bound),
        )
        .filter("is_hopeful")
    )


def _title_candidates(kinds: DataFrame) -> DataFrame:
    """Generate unordered candidate pairs of distinct kinds whose titles and genres may be similar."""
    probe_side, index_side = (
        df.select(
            "key",
            "lane",
            "title_bar",
            *(F.col(name).alias(f"{name}_{side}") for name in _TRAITS),
        )
        for side, df in zip(
            "ab",
            _assign_lanes(_explode_genre_keys(materialize(_shared_title_terms(kinds)))),
        )
    )
    share_a, share_b, *kind_cols = map(
        F.col, ("share_a", "share_b", "kind_a", "kind_b")
    )
    is_canonical_order = (share_a > share_b) | (
        (share_a == share_b) & (kind_cols[0] < kind_cols[1])
    )
    passes_bound = share_a * share_b >= F.greatest("needed_a", "needed_b")
    return (
        tiled_join(
            probe_side,
            index_side.drop("title_bar"),
            ["key", "lane"],
            "kind_a",
            "kind_b",
        )
        .filter(
            F.when(F.col("lane") > 0, kind_cols[0] != kind_cols[1]).otherwise(
                passes_bound & is_canonical_order
            )
        )
        .transform(_filter_candidate_pairs)
        .select(
            F.least(*kind_cols).alias("kind_a"), F.greatest(*kind_cols).alias("kind_b")
        )
        .repartition(get_shuffle_partitions(kinds.sparkSession), "kind_a", "kind_b")
        .distinct()
    )
