"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

All measures are additive. An insert adds a document's counts, a delete subtracts them, and an
update does both. A batch therefore only scans its own documents and the current totals, never the
full corpus. Deltas are pre-aggregated map-side, so a very large source does not become a hot key.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm.corpus import text_or_empty
from filmloom.llm.tokenizing import Tokenizer, token_counts
from filmloom.sources import files
from filmloom.sources.outputs import COMPLETION_MARKER, writer_with_success_marker
from filmloom.sources.tables import literal_table

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} bigint" for name in MEASURES)]
)
_BATCH_ID = r"[A-Za-z0-9_.-]+"
_COMMIT_NAME = re.compile(rf"([0-9]+)-batch-({_BATCH_ID})")


def count_documents(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, the keys and the measures for each input row and tokenizer.

    Null text counts as a document with zero tokens and bytes, duplicate rows are each counted, and
    empty input returns no rows. Store the result to delete or update documents later without
    needing their original text.
    """
    counts = docs.select(
        "doc_id",
        *(F.col(key).cast("string") for key in ("source", "lang")),
        F.lit(1).alias("n_docs"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
        F.explode(token_counts(tokenizers)).alias("tokenizer", "n_tokens"),
    )
    return counts.select(
        "doc_id", *KEYS, *(F.col(name).cast("bigint") for name in MEASURES)
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that add the given document counts."""
    return counts.select(*KEYS, *MEASURES)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract the given document counts."""
    return counts.select(*KEYS, *((-F.col(name)).alias(name) for name in MEASURES))


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas that replace old document counts with new ones. The keys may differ."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


@dataclass(frozen=True)
class Batch:
    """Documents added to or removed from the corpus. An updated document appears in both."""

    batch_id: int | str
    added: DataFrame | None = None
    removed: DataFrame | None = None

    def changes(self, tokenizers: Sequence[Tokenizer]) -> DataFrame:
        """Return the signed count deltas for this batch."""
        if self.removed is None:
            return insert_deltas(count_documents(self.added, tokenizers))
        old_counts = count_documents(self.removed, tokenizers)
        if self.added is None:
            return delete_deltas(old_counts)
        return update_deltas(old_counts, count_documents(self.added, tokenizers))


@dataclass(frozen=True)
class TokenLedger:
    """A directory with a snapshot of the totals per batch, named by sequence number and batch id.

    Commits are atomic: the completion marker both publishes a snapshot and records its batch as
    committed. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def _attempts(self) -> list[re.Match]:
        matches = map(_COMMIT_NAME.fullmatch, files.list_names(self.spark, self.path))
        return sorted(filter(None, matches), key=lambda match: int(match[1]))

    def _is_finished(self, attempt: re.Match) -> bool:
        return files.exists(self.spark, f"{self.path}/{attempt[0]}/{COMPLETION_MARKER}")

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, in commit order."""
        return [
            attempt[2] for attempt in self._attempts() if self._is_finished(attempt)
        ]

    def totals(self) -> DataFrame:
        """Return the current totals. Null keys form their own groups; all-zero rows are omitted."""
        latest = next(filter(self._is_finished, reversed(self._attempts())), None)
        if latest is None:
            return literal_table(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/{latest[0]}")

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of deltas idempotently. Return False if its id was already committed.

        Batches may arrive in any order, and an interrupted commit is safe to retry. A delete that
        arrives before its insert temporarily shows as a negative total. This method can be passed
        to ``foreachBatch``.
        """
        batch_id = str(batch_id)
        if not re.fullmatch(_BATCH_ID, batch_id):
            raise ValueError(
                f"A batch id may hold letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        attempts = self._attempts()
        if any(
            attempt[2] == batch_id and self._is_finished(attempt)
            for attempt in attempts
        ):
            return False
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES)
        totals = (
            self.totals()
            .union(deltas.select(*KEYS, *MEASURES))
            .groupBy(*KEYS)
            .agg(*sums)
        )
        totals = totals.filter(F.greatest(*(F.col(name) != 0 for name in MEASURES)))
        sequence_number = int(attempts[-1][1]) + 1 if attempts else 1
        writer_with_success_marker(totals).parquet(
            f"{self.path}/{sequence_number:06d}-batch-{batch_id}"
        )
        return True

    def apply(
        self, batches: Iterable[Batch], tokenizers: Sequence[Tokenizer]
    ) -> DataFrame:
        """Count and commit each uncommitted batch of documents, and return the totals."""
        for batch in batches:
            self.commit(batch.changes(tokenizers), batch.batch_id)
        return self.totals()
