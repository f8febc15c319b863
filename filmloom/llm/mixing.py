"""Temperature sampling: allocate a token budget across sources using smoothed proportions.

A source with share ``p`` of the tokens gets a weight proportional to ``p ** exponent``. Exponent 1
keeps the original distribution and 0 weights all sources equally. Lower exponents increase the
entropy of the weights, and therefore how often small sources are repeated.

Each source's documents are hashed into blocks. Every epoch reads the blocks in a new pseudo-random
order until the source's quota is reached. Only built-in Spark expressions are used, and no task
sorts more than one block of documents or one range bucket of blocks, regardless of source size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.llm.corpus import pack_rows, unpack_rows, text_or_empty, words
from filmloom.scaling.joins import lookup, with_totals
from filmloom.sources.scratch import materialize

# Sorting sampled rows by these columns interleaves whole blocks in proportion to the weights.
TRAINING_ORDER = ["progress", "source", "source_offset"]
# Each pass over the sources evaluates six bisection steps at once; five passes give 30-bit precision.
_INTERVALS_PER_PASS = 2**6
_SEARCH_PASSES = 5
_RANGE_BUCKET_BITS = 12
_BLOCK_KEY = ["source_key", "block"]


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    ``target_entropy`` is a fraction of the entropy of uniform weights. No source is read more than
    ``max_epochs`` times. That limit takes precedence if the two conflict, so a target of 1 gives the
    most uniform mixture within it. ``budget_tokens`` defaults to the size of the corpus.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
        ):
            raise ValueError(
                f"The entropy must lie in 0..1 and the limits above 0: {self}"
            )

    def budget(self, corpus_tokens: int) -> int:
        """Return the number of tokens to sample from a corpus of this size."""
        return corpus_tokens if self.budget_tokens is None else self.budget_tokens


def word_count() -> Column:
    """Count the words in ``text``. Used as the token count when none is provided."""
    return F.size(words(text_or_empty())).cast("bigint")


def _source_key() -> Column:
    """Build a null-safe join key for ``source`` that treats null as a separate source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _bisect_exponent(
    source_sizes: DataFrame,
    num_sources: int,
    min_tokens: int,
    budget: int,
    config: MixtureConfig,
) -> float:
    """Find the lowest exponent that exceeds neither the target entropy nor the epoch limit.

    Entropy and epochs both decrease as the exponent increases. If even 1 is too low, return 1,
    which keeps the original proportions.
    """
    # Normalise by the smallest source, which then has a power of 1 and is repeated the most.
    log_size = F.log(F.col("source_tokens") / min_tokens)
    exponent = F.col("exponent")
    power = F.exp(exponent * log_size)
    entropy = F.log(F.sum(power)) - exponent * F.sum(power * log_size) / F.sum(power)
    epochs = budget / min_tokens / F.sum(power)
    is_feasible = (entropy <= config.target_entropy * math.log(num_sources)) & (
        epochs <= config.max_epochs
    )

    high, width = 1.0, 1.0
    for _ in range(_SEARCH_PASSES):
        width /= _INTERVALS_PER_PASS
        candidates = F.lit([high - width * step for step in range(_INTERVALS_PER_PASS)])
        by_exponent = source_sizes.withColumn(
            "exponent", F.explode(candidates)
        ).groupBy("exponent")
        (min_feasible,) = (
            by_exponent.agg(is_feasible.alias("enough"))
            .filter("enough")
            .agg(F.min(exponent))
            .first()
        )
        if min_feasible is None:
            break
        high = min_feasible
    return high


def compute_source_weights(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each source's ``source_tokens``, ``weight`` and token ``quota``, with the ``exponent``.

    Null is treated as a separate source, and sources without tokens are excluded. A budget above
    ``max_epochs`` times the corpus size cannot be met, so quotas are capped at that limit.
    """
    tokens = word_count() if tokens is None else tokens
    token_sum = F.sum(F.greatest(tokens.cast("bigint"), F.lit(0))).alias(
        "source_tokens"
    )
    size = F.col("source_tokens")
    source_sizes = materialize(docs.groupBy("source").agg(token_sum).filter(size > 0))
    num_sources, total_tokens, min_tokens = source_sizes.agg(
        F.count("*"), F.sum(size), F.min(size)
    ).first()
    budget = config.budget(total_tokens or 0)
    exponent = (
        _bisect_exponent(source_sizes, num_sources, min_tokens, budget, config)
        if num_sources > 1
        else 1.0
    )

    power = F.pow(size, exponent)
    weight = power / F.col("all_powers")
    quota = F.least(F.round(weight * budget), F.floor(size * config.max_epochs))
    return with_totals(
        source_sizes, source_sizes.agg(F.sum(power).alias("all_powers"))
    ).select(
        "source",
        size,
        F.lit(exponent).alias("exponent"),
        F.round(weight, 12).alias("weight"),
        quota.cast("bigint").alias("quota"),
    )


def _preceding_token_count(
    tokens: Column, partition_by: list[str], *order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(tokens).over(window) - tokens


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Compute each block's ``block_offset`` in its source's stream, for every epoch that reads it.

    The running total is computed in two levels: across range buckets of the permutation's sort key
    (the ``shelf`` column), and across the blocks within each bucket.
    """
    last_epoch = F.expr("(quota - 1) div source_tokens").cast("int")
    block_epochs = materialize(
        blocks.filter(F.col("quota") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source_key", "epoch", "block"))
        .withColumn("shelf", F.shiftright("turn", 64 - _RANGE_BUCKET_BITS))
    )
    epoch_key = ["source_key", "epoch"]
    bucket_key = ["source_key", "epoch", "shelf"]
    tokens = F.col("block_tokens")
    buckets = block_epochs.groupBy(bucket_key).agg(F.sum(tokens).alias("block_tokens"))
    buckets = buckets.select(
        *bucket_key,
        _preceding_token_count(tokens, epoch_key, "shelf").alias("shelf_offset"),
    )
    offset_in_epoch = F.col("shelf_offset") + _preceding_token_count(
        tokens, bucket_key, "turn", "block"
    )
    return (
        block_epochs.join(buckets, bucket_key)
        .withColumn(
            "block_offset", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .filter(F.col("block_offset") < F.col("quota"))
        .select(*_BLOCK_KEY, "epoch", "block_offset")
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row each time a document is sampled, with its columns and position in the mixture.

    The added columns, which replace any of the same name, are ``n_tokens``, the source's
    ``weight``, the ``exponent``, ``epoch`` (zero-based), ``block``, ``source_offset`` (tokens sampled
    from the source before this row) and ``progress`` (fraction of the quota used before its block).

    Documents are never truncated, so each source falls short of its quota by less than one document.
    Sampling depends on the seed but not on partitioning: ties on id are broken by a hash of the text,
    and only rows with the same id, text and token count are interchangeable. Such duplicates count as
    separate documents. Rows with a null or non-positive token count are never sampled, and empty
    input gives empty output.
    """
    tokens = word_count() if tokens is None else tokens
    n_tokens = F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens")
    doc_hash = F.xxhash64("doc_id", *{"text"}.intersection(docs.columns)).alias("name")
    sampling_columns = [_source_key(), n_tokens, doc_hash]
    doc_sizes = materialize(docs.select("source", *sampling_columns))
    weights = compute_source_weights(doc_sizes, config, F.col("n_tokens"))
    weights = materialize(weights.select(_source_key(), "*").drop("source"))

    def assign_blocks(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn(
            "ticket", F.xxhash64(F.lit(config.seed), "name", "n_tokens")
        )
        block = F.pmod("ticket", F.ceil(F.col("source_tokens") / config.block_tokens))
        weighted = lookup(rows, weights, ["source_key"], spread_by=["ticket"])
        return weighted.withColumn("block", block)

    blocks = assign_blocks(doc_sizes).groupBy(*_BLOCK_KEY, "source_tokens", "quota")
    block_offsets = _permute_blocks(
        blocks.agg(F.sum("n_tokens").alias("block_tokens")), config.seed
    )
    sampled = (
        assign_blocks(pack_rows(docs, *sampling_columns))
        .withColumn(
            "within_block",
            _preceding_token_count(F.col("n_tokens"), _BLOCK_KEY, "ticket"),
        )
        .join(block_offsets, _BLOCK_KEY)
        .withColumn("source_offset", F.col("block_offset") + F.col("within_block"))
        .withColumn("progress", F.col("block_offset") / F.col("quota"))
        .filter(F.col("n_tokens").between(1, F.col("quota") - F.col("source_offset")))
    )
    added_columns = (
        "n_tokens",
        "weight",
        "exponent",
        "epoch",
        "block",
        "source_offset",
        "progress",
    )
    return unpack_rows(sampled, {name: F.col(name) for name in added_columns})
