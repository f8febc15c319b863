"""Evaluate users' saved queries, each a list of conditions.

Up to a few hundred queries are bound as native predicates and evaluated in one scan of the films,
with no join. Larger sets stay in a DataFrame and are joined to the films through a
:class:`QueryIndex`. Regexes must be compiled, so queries that use one are always bound as
predicates, one chunk per scan.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Context
from functools import cached_property, reduce
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from filmloom.functions.cells import DECIMAL_PATTERN
from filmloom.operators.filters import (
    InvalidCondition,
    combine_conditions,
    get_supported_conditions,
)
from filmloom.operators.query_index import QueryIndex, has_regex_condition
from filmloom.scaling.joins import lookup, repartition_if_small
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import literal_table

logger = logging.getLogger(__name__)

QUERIES_PER_SCAN = 500
_RESULT_COLUMNS = "query_id bigint, status string, skipped_conditions int"


@dataclass(frozen=True)
class SavedQuery:
    """A saved query bound to a schema. ``predicate`` is ``None`` if the query is invalid."""

    query_id: int
    skipped_conditions: int
    predicate: Column | None

    @property
    def status(self) -> str:
        return "invalid" if self.predicate is None else "ok"


def _parse_operand(text: str | None, data_type: DataType) -> Any:
    """Parse an operand as its column's type. Unparseable input stays a string, a type mismatch."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if isinstance(data_type, BooleanType):
        return {"true": True, "false": False}.get(trimmed.lower(), text)
    if isinstance(data_type, NumericType) and re.fullmatch(DECIMAL_PATTERN, trimmed):
        decimal_value = Context(prec=len(trimmed), traps=[]).create_decimal(trimmed)
        return decimal_value if isinstance(data_type, IntegralType) else float(trimmed)
    return text


def bind_saved_query(row: Row, schema: StructType) -> SavedQuery:
    """Bind a row of ``query_id`` and ``conditions(column_name, op, operands)`` to a schema."""
    conditions = [
        (
            {"column": entry.column_name, "operator": entry.op, "value": entry.operands}
            if entry
            else {}
        )
        for entry in row.conditions or []
    ]
    typed_conditions = []
    for condition in get_supported_conditions(schema, conditions):
        data_type = schema[condition["column"]].dataType
        values = [_parse_operand(text, data_type) for text in condition["value"] or []]
        expects_list = condition["operator"] in ("in", "between")
        typed_conditions.append(
            {**condition, "value": values if expects_list else next(iter(values), None)}
        )
    try:
        predicate = combine_conditions(schema, typed_conditions)
    except InvalidCondition as error:
        logger.warning("Saved query %s is invalid: %s", row.query_id, error)
        predicate = None
    return SavedQuery(row.query_id, len(conditions) - len(typed_conditions), predicate)


def saved_query_chunks(
    saved_queries: DataFrame, schema: StructType, size: int = QUERIES_PER_SCAN
) -> Iterator[list[SavedQuery]]:
    """Yield bound queries in chunks, fetching one partition at a time.

    Always yields at least one chunk, which may be empty.
    """
    bound_queries = (
        bind_saved_query(row, schema) for row in saved_queries.toLocalIterator()
    )
    yield list(islice(bound_queries, size))
    while chunk := list(islice(bound_queries, size)):
        yield chunk


def matching_query_ids(queries: Sequence[SavedQuery]) -> Column:
    """Build an array column of the ids of the queries that each row matches."""
    matched_ids = [
        F.when(query.predicate, query.query_id)
        for query in queries
        if query.status == "ok"
    ]
    return F.array_compact(F.array(*matched_ids).cast("array<bigint>"))


@dataclass(frozen=True)
class SavedQueries:
    """Saved queries for one schema, split between ``inline`` predicates and an optional index."""

    inline: DataFrame
    index: QueryIndex | None
    schema: StructType
    per_scan: int

    @classmethod
    def of(
        cls,
        saved_queries: DataFrame,
        schema: StructType,
        queries_per_scan: int = QUERIES_PER_SCAN,
    ) -> "SavedQueries":
        """Keep the queries inline if they fit in one scan; otherwise use :meth:`indexed`."""
        if saved_queries.limit(queries_per_scan + 1).count() <= queries_per_scan:
            return cls(saved_queries, None, schema, queries_per_scan)
        return cls.indexed(saved_queries, schema, queries_per_scan)

    @classmethod
    def indexed(
        cls,
        saved_queries: DataFrame,
        schema: StructType,
        queries_per_scan: int = QUERIES_PER_SCAN,
    ) -> "SavedQueries":
        """Index the queries that have no regex condition and keep the rest inline."""
        index = QueryIndex.build(saved_queries.filter(~has_regex_condition()), schema)
        return cls(
            materialize(saved_queries.filter(has_regex_condition())),
            index,
            schema,
            queries_per_scan,
        )

    def _chunks(self) -> Iterator[list[SavedQuery]]:
        if self.index is None:
            return iter([self._only_chunk])
        return saved_query_chunks(self.inline, self.schema, self.per_scan)

    @cached_property
    def _only_chunk(self) -> list[SavedQuery]:
        return next(saved_query_chunks(self.inline, self.schema, self.per_scan))

    def _by_chunk(self, scan: Callable[[list[SavedQuery]], DataFrame]) -> DataFrame:
        """Union the results of ``scan`` per chunk, holding at most two chunks of predicates."""
        chunks, materialized_dfs = self._chunks(), []
        current_df = scan(next(chunks))
        for chunk in chunks:
            materialized_dfs.append(materialize(current_df))
            current_df = scan(chunk)
        return reduce(DataFrame.union, materialized_dfs, current_df)

    def matches(self, films: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``query_id`` and the ``keep`` columns for each matching query and film pair."""

        def match_chunk(chunk: list[SavedQuery]) -> DataFrame:
            return films.select(
                F.explode(matching_query_ids(chunk)).alias("query_id"), *keep
            )

        if self.index is None:
            return self._by_chunk(match_chunk)
        query_ids_df = self.index.queries.select("filter_id", "query_id")
        joined_df = lookup(
            self.index.matches(films, keep), query_ids_df, ["filter_id"], spread_by=keep
        )
        return self._by_chunk(match_chunk).union(joined_df.select("query_id", *keep))

    def counts(self, films: DataFrame) -> DataFrame:
        """Return each query's status, skipped condition count and match count (null if invalid)."""
        counts_df = self._by_chunk(lambda chunk: _count_matches(chunk, films))
        if self.index is not None:
            indexed_counts_df = self.index.queries.join(
                self.index.counts(films), "filter_id", "left"
            )
            counts_df = counts_df.unionByName(indexed_counts_df.drop("filter_id"))
        match_count = F.when(F.col("status") == "ok", F.zeroifnull("count"))
        return counts_df.withColumn("total_films_found", match_count).drop("count")


def count_saved_query_matches(
    saved_queries: DataFrame, films: DataFrame, queries_per_scan: int = QUERIES_PER_SCAN
) -> DataFrame:
    """Return each query's status, skipped condition count and match count (null if invalid)."""
    return SavedQueries.of(saved_queries, films.schema, queries_per_scan).counts(films)


def _count_matches(queries: Sequence[SavedQuery], films: DataFrame) -> DataFrame:
    matches_df = repartition_if_small(films).select(
        F.explode(matching_query_ids(queries)).alias("query_id")
    )
    status_rows = [
        (query.query_id, query.status, query.skipped_conditions) for query in queries
    ]
    counts_df = matches_df.groupBy("query_id").count()
    status_df = literal_table(films.sparkSession, status_rows, _RESULT_COLUMNS)
    return status_df.join(counts_df, "query_id", "left")
