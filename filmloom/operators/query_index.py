"""An inverted index that matches films to saved queries with a join.

Each query is indexed on one of its conditions. Its keys are the listed values, the leading n-gram
of a search term, or the aligned (dyadic) blocks that cover a range. Each film emits a key for each
of its values, n-grams and blocks, so the join yields only candidate queries, whose conditions are
then evaluated on the joined rows. Identical queries are indexed once. Queries are never collected
to the driver or embedded in a query plan.

Column values and operands are both encoded as *value structs* with ``whole``, ``real`` and ``text``
fields; the column's type determines which one is set. A search term anchored to the start of the
string has ``whole`` set to 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from filmloom.functions.base import bind_once, column, with_costly
from filmloom.functions.cells import DECIMAL_PATTERN
from filmloom.functions.patterns import NON_LITERAL_SYNTAX_PATTERN
from filmloom.operators.filters import OPERATORS
from filmloom.scaling.joins import lookup, repartition_if_small
from filmloom.sources.scratch import materialize

_KINDS = {
    "truth": BooleanType,
    "whole": IntegralType,
    "real": NumericType,
    "text": StringType,
}
_VALUE_FIELD_TYPES = {"whole": "decimal(21, 1)", "real": "double", "text": "string"}
_LISTS = ["equals", "in"]
_SEARCHES = ["contains", "not_contains"]
_RANGE_OPERATORS = ["between", "greater_than", "less_than"]
# A query is indexed on the first of these that it uses; earlier ones tend to be more selective.
_INDEXED_OPERATORS = [*_LISTS, "contains", *_RANGE_OPERATORS]
_NGRAM_LENGTH = 5
_RANK_BITS = 32


def has_regex_condition() -> Column:
    """Test whether a row's ``conditions`` use a regex other than an alternation of literals."""

    def is_regex(condition: Column) -> Column:
        has_regex_syntax = F.get(condition["operands"], 0).rlike(
            NON_LITERAL_SYNTAX_PATTERN
        )
        return condition["op"].isin(_SEARCHES) & has_regex_syntax

    return F.coalesce(F.exists("conditions", is_regex), F.lit(False))


def _column_kinds(schema: StructType) -> dict[str, str]:
    return {
        field.name: next(
            (
                kind
                for kind, spark_type in _KINDS.items()
                if isinstance(field.dataType, spark_type)
            ),
            "",
        )
        for field in schema
    }


def _value_struct(**values: Column) -> Column:
    fields = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _VALUE_FIELD_TYPES.items()
    )
    return F.struct(*fields)


def _column_value(name: str, kind: str) -> Column:
    fields = {"whole" if kind == "truth" else kind: column(name)}
    return F.when(column(name).isNotNull(), _value_struct(**fields))


def _to_integer_comparable(number: Column) -> Column:
    """Convert a decimal string to an integer or half-integer string.

    The result compares with every 64-bit integer the same way as the input does.
    """
    pattern = r"(\d*)\.?(\d*)(?:[eE](.*))?\z"
    integer_part, fraction, exponent = (
        F.regexp_extract(number, pattern, n) for n in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    point_pos = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    point_pos = F.least(F.greatest(point_pos, F.lit(0)), F.lit(20)).cast("int")
    half_suffix = F.when(
        F.substr(digits, point_pos + 1).rlike("[1-9]"), ".5"
    ).otherwise("")
    sign = F.when(number.startswith("-"), "-0").otherwise("0")
    return F.concat(sign, F.rpad(digits, point_pos, "0"), half_suffix)


def _parse_operand(text: Column, kind: Column) -> Column:
    """Parse an operand into a value struct of its column's kind, or null if null or unparseable."""
    trimmed = F.trim(text)
    is_number = F.trim(text).rlike(rf"\A{DECIMAL_PATTERN}\z")
    bool_value = F.when(F.lower(trimmed) == "true", 1).when(
        F.lower(trimmed) == "false", 0
    )
    return (
        F.when((kind == "text") & text.isNotNull(), _value_struct(text=text))
        .when(
            (kind == "truth") & bool_value.isNotNull(), _value_struct(whole=bool_value)
        )
        .when(
            (kind == "whole") & is_number,
            _value_struct(whole=_to_integer_comparable(trimmed)),
        )
        # Adding zero normalizes -0.0 to 0.0.
        .when(
            (kind == "real") & is_number,
            _value_struct(real=trimmed.try_cast("double") + 0.0),
        )
    )


def _search_texts(pattern: Column) -> Column:
    def parse_term(term: Column) -> Column:
        return _value_struct(
            whole=term.startswith("^"), text=F.replace(term, F.lit("^"))
        )

    return F.coalesce(F.transform(F.split(pattern, r"\|"), parse_term), F.array())


def _parse_conditions(kinds: dict[str, str]) -> Column:
    """Return the supported ``conditions`` with their operands parsed into value structs."""
    kind_by_column = F.map_from_arrays(F.lit([*kinds]), F.lit([*kinds.values()]))

    def parse_condition(condition: Column) -> Column:
        name = condition["column_name"]
        op = condition["op"]
        operands = F.coalesce(condition["operands"], F.array().cast("array<string>"))
        used_operands = F.when(op == "in", operands).otherwise(
            F.slice(operands, 1, _required_operand_count(op))
        )
        values = F.array_compact(
            F.transform(
                used_operands, lambda text: _parse_operand(text, kind_by_column[name])
            )
        )
        pattern = F.when(kind_by_column[name] == "text", F.get(operands, 0))
        values = F.when(op.isin(_SEARCHES), _search_texts(pattern)).otherwise(values)
        matches_null = (op == "not_contains") | (op == "in") & F.exists(
            operands, lambda x: x.isNull()
        )
        fields = {"name": name, "op": op, "values": values, "takes_null": matches_null}
        return F.struct(
            *(field.alias(field_name) for field_name, field in fields.items())
        )

    def is_supported(condition: Column) -> Column:
        return condition["column_name"].isin(*kinds) & condition["op"].isin(*OPERATORS)

    return F.transform(
        F.filter(F.coalesce("conditions", F.array()), is_supported), parse_condition
    )


def _required_operand_count(op: Column) -> Column:
    return F.when(op == "between", 2).otherwise(1)


def _evaluate_condition(test: Column) -> Column:
    cell = F.col("cells")[test["name"]]
    op = test["op"]
    first = F.get(test["values"], 0)
    second = F.get(test["values"], 1)

    def matches_term(term: Column) -> Column:
        prefix_match = F.when(term["whole"] == 1, cell["text"].startswith(term["text"]))
        return prefix_match.otherwise(cell["text"].contains(term["text"]))

    return (
        F.when(cell.isNull(), test["takes_null"])
        .when(op.isin(_LISTS), F.array_contains(test["values"], cell))
        .when(op == "between", cell.between(first, second))
        .when(op == "greater_than", (cell > first) & ~F.isnan(cell["real"]))
        .when(op == "less_than", cell < first)
        .otherwise(F.exists(test["values"], matches_term) == (op == "contains"))
    )


def _rank(value: Column) -> Column:
    """Map a value struct to a 32-bit rank that is monotonically non-decreasing in the value."""
    number = F.coalesce(value["whole"].cast("double"), value["real"])
    magnitude = F.floor(F.log1p(F.least(F.abs(number), F.lit(1e308))) * 2**21)
    hex_prefix = F.hex(F.substring(value["text"].cast("binary"), 1, _RANK_BITS // 8))
    text_rank = F.conv(F.rpad(hex_prefix, _RANK_BITS // 4, "0"), 16, 10).cast("bigint")
    return F.coalesce(
        text_rank,
        F.when(number < 0, -magnitude).otherwise(magnitude) + 2 ** (_RANK_BITS - 1),
    )


def _shift_right(rank: Column, bits: Column) -> Column:
    return F.call_function("shiftright", rank, bits)


def _index_key(name: Column, key_type: str, width: Column, item: Column) -> Column:
    """Build a struct of the hashed join ``key`` and the ``path`` for deriving it from a film."""
    path = F.struct(
        name.alias("name"),
        F.lit(key_type).alias("way"),
        width.cast("int").alias("width"),
    )
    return F.struct(path.alias("path"), F.xxhash64(path, item).alias("key"))


def _query_keys(test: Column) -> Column:
    """Build the index keys for a condition. A matching film emits exactly one of them."""
    name = test["name"]
    op = test["op"]
    values = test["values"]
    match_values = F.when(test["takes_null"], F.array_append(values, None)).otherwise(
        values
    )
    ngram = F.substring(F.get(values, 0)["text"], 1, _NGRAM_LENGTH)
    low = F.when(op == "less_than", 0).otherwise(_rank(F.get(values, 0)))
    high = _rank(F.get(values, _required_operand_count(op) - 1))
    high = F.when(op == "greater_than", 2**_RANK_BITS - 1).otherwise(high)

    def build_block_keys(bits: Column) -> Column:
        """Build keys for the in-range blocks of size ``2**bits`` whose parent is not in range."""
        first = -_shift_right(-low, bits)
        last = _shift_right(high + 1, bits) - 1
        edge_blocks = F.array(
            F.when(first % 2 == 1, first), F.when(last % 2 == 0, last)
        )
        blocks_in_range = F.filter(
            edge_blocks, lambda block: block.isNotNull() & (first <= last)
        )
        return F.transform(
            blocks_in_range, lambda block: _index_key(name, "block", bits, block)
        )

    return F.array_distinct(
        F.when(
            op.isin(_LISTS),
            F.transform(
                match_values, lambda value: _index_key(name, "value", F.lit(0), value)
            ),
        )
        .when(
            op.isin(_RANGE_OPERATORS),
            F.flatten(F.transform(F.lit([*range(_RANK_BITS + 1)]), build_block_keys)),
        )
        .when(ngram != "", F.array(_index_key(name, "gram", F.length(ngram), ngram)))
        .otherwise(F.array(_index_key(F.lit(""), "all", F.lit(0), F.lit(0))))
    )


def _film_keys(name: str, key_type: str, widths: Sequence[int]) -> Column:
    """Build a film's join keys for one column and key type."""
    cell = F.col("cells")[name]

    def build_keys(width: Column, items: Column) -> Column:
        return F.transform(
            items, lambda item: _index_key(F.lit(name), key_type, width, item)["key"]
        )

    def extract_ngrams(width: Column) -> Column:
        pattern = F.format_string("(?s)(?=(.{%d}))", width)
        return F.array_distinct(
            F.regexp_extract_all(F.coalesce(cell["text"], F.lit("")), pattern)
        )

    def build_block_keys(rank: Column) -> Column:
        return F.transform(
            F.lit(widths),
            lambda bits: build_keys(bits, F.array(_shift_right(rank, bits))),
        )

    if key_type == "gram":
        return F.flatten(
            F.transform(
                F.lit(widths), lambda width: build_keys(width, extract_ngrams(width))
            )
        )
    if key_type == "block":
        return F.flatten(bind_once(_rank(cell), build_block_keys))
    return build_keys(F.lit(0), F.array(cell if key_type == "value" else F.lit(0)))


@dataclass(frozen=True)
class QueryIndex:
    """Materialized ``queries``, their deduplicated ``filters``, and the filters' ``postings``.

    ``paths`` and ``columns`` describe the keys and columns needed from films. Their sizes are
    bounded by the schema.
    """

    queries: DataFrame
    filters: DataFrame
    postings: DataFrame
    paths: list[Row]
    columns: dict[str, str]

    @classmethod
    def build(cls, saved_queries: DataFrame, schema: StructType) -> "QueryIndex":
        """Index rows of ``query_id`` and ``conditions`` for a schema. Regexes are not supported."""

        def has_required_operands(test: Column) -> Column:
            return test["op"].isin(_LISTS) | (
                F.size(test["values"]) >= _required_operand_count(test["op"])
            )

        def get_indexable_conditions(op: Column) -> Column:
            # Indexing a query on multiple search terms could join it to the same film repeatedly.
            op_conditions = F.filter("tests", lambda test: test["op"] == op)
            return F.filter(
                op_conditions,
                lambda test: (op != "contains") | (F.size(test["values"]) == 1),
            )

        kinds = _column_kinds(schema)
        is_valid = F.forall("tests", has_required_operands)
        skipped_count = F.zeroifnull(F.array_size("conditions")) - F.size("tests")
        queries_df = materialize(
            with_costly(saved_queries, "tests", _parse_conditions(kinds)).select(
                "query_id",
                F.when(is_valid, "ok").otherwise("invalid").alias("status"),
                skipped_count.alias("skipped_conditions"),
                F.when(is_valid, F.unhex(F.sha2(F.to_json("tests"), 224))).alias(
                    "filter_id"
                ),
                "tests",
            )
        )
        valid_df = queries_df.select("filter_id", "tests").dropna()
        filters_df = materialize(valid_df.dropDuplicates(["filter_id"]))
        indexed_condition = F.get(
            F.flatten(F.transform(F.lit(_INDEXED_OPERATORS), get_indexable_conditions)),
            0,
        )
        postings_df = materialize(
            filters_df.select(
                "filter_id", F.inline(bind_once(indexed_condition, _query_keys))
            )
        )
        paths = (
            postings_df.groupBy("path.name", "path.way")
            .agg(F.collect_set("path.width"))
            .collect()
        )
        column_names = filters_df.select(F.explode("tests.name")).distinct().collect()
        columns = {name: kinds[name] for (name,) in column_names}
        return cls(
            queries_df.drop("tests"),
            filters_df,
            postings_df.drop("path"),
            paths,
            columns,
        )

    def matches(self, films: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``filter_id`` and ``keep_cols`` for each matching filter and film pair."""
        map_entries = [
            (F.lit(name), _column_value(name, kind))
            for name, kind in self.columns.items()
        ]
        value_map = F.create_map(
            *(part for entry in map_entries for part in entry),
            F.lit(""),
            _value_struct(),
        )
        keys = F.concat(
            F.array().cast("array<bigint>"), *(_film_keys(*p) for p in self.paths)
        )
        encoded_df = films.select(
            *keep_cols, value_map.alias("cells"), F.spark_partition_id().alias("origin")
        )
        keyed_df = encoded_df.withColumn("key", F.explode_outer(keys))
        candidates_df = lookup(keyed_df, self.postings, ["key"], spread_by=["origin"])
        with_conditions_df = lookup(
            candidates_df, self.filters, ["filter_id"], spread_by=["origin"]
        )
        return with_conditions_df.filter(F.forall("tests", _evaluate_condition)).select(
            "filter_id", *keep_cols
        )

    def counts(self, films: DataFrame) -> DataFrame:
        """Count matching films per ``filter_id``, pre-aggregating on the filtered columns."""
        grouped_df = films.groupBy(*map(column, self.columns)).agg(
            F.count("*").alias("_films")
        )
        grouped_df = repartition_if_small(
            materialize(grouped_df), F.hash(*map(column, grouped_df.columns))
        )
        matches_df = self.matches(grouped_df, ["_films"])
        return matches_df.groupBy("filter_id").agg(F.sum("_films").alias("count"))
