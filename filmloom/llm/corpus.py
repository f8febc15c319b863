"""Helpers for loading corpus tables and applying per-row results back to the source rows.

Operators work on narrow rows that carry a row key instead of the text. The key combines the id with
a hash of the text, so rows with a null or duplicate id are still evaluated on their own text, and
rows share a key only if both id and text are equal.
"""

import string
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import first_per_group
from filmloom.sources.scratch import materialize_and_count

ROW_KEY = ["doc_key", "text_key"]
# Sentinel for null ids, chosen so that they sort last.
_NULL_ID = 2**63 - 1
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels`` or ``benchmark`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key() -> list[Column]:
    """Return the :data:`ROW_KEY` columns, computed from ``doc_id`` and ``text``."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def id_from_key(doc_key: Column | str = "doc_key") -> Column:
    """Recover the original, possibly null, document id from a row key."""
    return F.nullif(doc_key, F.lit(_NULL_ID))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD for Python to decode."""
    return F.make_valid_utf8(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and ``text`` of every row, replacing null text with the empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


@contextmanager
def _with_default_conf(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size for jobs run in this context, unless the session already sets it.

    By default a batch of full texts is tens of megabytes, which executors and Python workers retain
    as off-heap memory.
    """
    return _with_default_conf(spark, _BATCH_SETTING, _BATCH_BYTES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action, unless the session is configured otherwise.

    By default they stay on disk until garbage collection, so they can accumulate over many steps.
    """
    return _with_default_conf(spark, _CLEANUP_SETTING, True)


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def unpack_rows(
    rows: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns given in ``updates``."""
    row = F.col("row")
    for name, value in (updates or {}).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized ``excluded_keys`` on the row key."""
    return unpack_rows(
        lookup(pack_rows(docs, *row_key()), excluded_keys, ROW_KEY, "left_anti")
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct id and text. Only duplicates are shuffled as full rows."""
    counts = docs.groupBy(*row_key()).count()
    duplicate_keys, key_count = materialize_and_count(
        counts.filter("count > 1").select(ROW_KEY)
    )
    if not key_count:
        return docs
    duplicates = lookup(
        pack_rows(docs, *row_key()), duplicate_keys, ROW_KEY, "left_semi"
    )
    deduplicated = first_per_group(
        duplicates, ROW_KEY, [F.xxhash64(F.col("row").cast("string"))]
    )
    return exclude_rows(docs, duplicate_keys).union(unpack_rows(deduplicated))
