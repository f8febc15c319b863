"""Mining hard negatives: rows of another label that score nearly as well as an anchor's positives.

A negative must score within a window below its positive. Under it, the row is too easy to learn
from; above it, the row is probably a positive with the wrong label. Vectors are integers, so scores
are exact and the result does not depend on the order of any sum.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.multi_index import SCORE_LIMIT, IndexConfig, MultiIndex
from filmloom.sources.scratch import materialize

QUANTIZATION_SCALE = 256


@dataclass(frozen=True)
class TripletConfig:
    """How many positives an anchor gets, how many negatives each of those, and from what window."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError(
                f"At least one positive and one negative are needed: {self}"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(f"The window must lie within 0 to 100 percent: {self}")


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` of ``floor(scale * x)``, for the usable rows."""
    values = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null component makes the test null.
    finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    usable = embeddings.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    )
    floored = F.transform(
        values, lambda x: F.greatest(F.floor(x * scale), F.lit(-SCORE_LIMIT))
    )
    return usable.select(
        F.col("vec_id").cast("bigint"), "label", floored.alias("vector")
    )


def _percent_of(score: Column, percent: int) -> Column:
    """A percentage of a score, rounded down, in integers that cannot overflow."""
    rest = F.pmod(score, F.lit(100))
    hundreds = F.call_function("div", score - rest, F.lit(100))
    return hundreds * percent + F.floor(rest * percent / 100)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    triplets: TripletConfig = TripletConfig(),
    scale: int = QUANTIZATION_SCALE,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Training triplets from ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tests the id.

    A row's score is its inner product with the anchor, after :func:`quantised`. Higher scores come
    first, and ties go to the lower id. An anchor's positives are its first other rows of the same
    label. Each positive gets the first rows of other labels within its window, or all if there are
    fewer; one with a negative score gets none. The columns are ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors are filled up with zeros. Of rows that repeat an id, the least by label and
    vector counts. Other columns are ignored, and an empty table gives no rows.
    """
    depth = max(triplets.positives, triplets.negatives)
    index = MultiIndex.build(quantize_embeddings(embeddings, scale), depth, layout)
    anchors = index.rows.filter(is_anchor)
    everything = {"lows": F.lit([-SCORE_LIMIT]), "highs": F.lit([SCORE_LIMIT])}
    nearest = index.search(
        anchors.withColumns(everything), triplets.positives, same_label=True
    )
    in_order = F.sort_array(F.collect_list(F.struct("rank", "match_id", "score")))
    positives = materialize(nearest.groupBy("vec_id").agg(in_order.alias("positives")))

    scores = F.col("positives.score")
    probes = anchors.join(positives, "vec_id").withColumns(
        {
            "lows": F.transform(
                scores, lambda score: -_percent_of(-score, triplets.low_percent)
            ),
            "highs": F.transform(
                scores, lambda score: _percent_of(score, triplets.high_percent)
            ),
        }
    )
    negatives = index.search(probes, triplets.negatives, same_label=False)
    positive = F.col("positives")[F.col("window")]
    return negatives.join(positives, "vec_id").select(
        F.col("vec_id").alias("anchor_id"),
        positive["match_id"].alias("positive_id"),
        "rank",
        F.col("match_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
