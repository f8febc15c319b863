"""URL filtering with a small set of host and path rules and an arbitrarily large blocklist.

The blocklist is stored as canonical URLs with a blocked Bloom filter (Putze, Sanders and Singler,
WEA 2007). The filter has a bounded size and is broadcast, so nearly all unlisted URLs are ruled out
without a shuffle. The remaining candidates are hash joined with the blocklist to remove false
positives. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once, with_costly
from filmloom.llm.corpus import ascii_lower, pack_rows, unpack_rows
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize, materialize_and_count

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 12
MAX_FILTER_BYTES = 32 << 20
# A block is one cache line of eight 64-bit words. A key sets one bit in each word.
_WORD_COLUMNS = [f"word_{n}" for n in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM = (
    r"(?i)\A(?:utm_\w*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(?:=|\z)"
)
_INDEX_PAGE = r"/index\.(?:html?|php)\z"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = F.substring(chunk, 1, 3)
        rest = F.substr(chunk, F.lit(4))
        char = F.char(F.conv(F.substring(chunk, 2, 2), 16, 10).cast("int"))
        normalized = F.when(char.rlike(r"[\w.~-]"), char).otherwise(F.upper(escape))
        return F.when(
            chunk.rlike(r"\A%\p{XDigit}{2}"), F.concat(normalized, rest)
        ).otherwise(chunk)

    decoded = F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")
    return F.when(text.contains("%"), decoded).otherwise(text)


def _normalize_path_segments(path: Column) -> Column:
    """Split a path into segments, dropping empty ones and resolving ``.`` and ``..``."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(path.contains("/.."), resolved).otherwise(segments)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, leading ``www.``, fragment, index page, trailing
    slash and tracking parameters. Lowercases the host, resolves dot segments, normalizes percent
    encoding and sorts the query parameters. The scheme is optional, as blocklists often omit it.
    """

    def canonicalize(full_url: Column) -> Column:
        _, path, query = (
            F.regexp_extract(full_url, _HOST_PATH_QUERY, n) for n in (1, 2, 3)
        )
        host = F.substring_index(url_host(full_url), "@", -1)
        host = F.regexp_replace(host, r"\Awww\.|\.?(?::(?:80|443)?)?\z", "")
        segments = bind_once(
            F.regexp_replace(path, _INDEX_PAGE, ""), _normalize_path_segments
        )
        params = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
        )
        sorted_query = F.array_join(F.sort_array(params), "&")
        base_url = F.concat_ws("/", host, segments)
        return F.when(
            host != "",
            F.concat_ws("?", base_url, F.when(sorted_query != "", sorted_query)),
        )

    trimmed = F.btrim(url, F.lit(" \t\n\v\f\r"))
    schemeless = F.regexp_replace(
        trimmed, r"\A(?:(?:[A-Za-z][A-Za-z\d+.-]*+:)?//)?", "://"
    )
    return bind_once(bind_once(schemeless, _normalize_percent_encoding), canonicalize)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, with the non-empty ones materialized in ``blocks``."""

    blocks: DataFrame
    size: int

    @staticmethod
    def _place(key: Column, num_blocks: int) -> tuple[Column, dict[str, Column]]:
        """Return a key's block index and its bit mask for each word of that block."""
        one = F.lit(1).cast("bigint")
        bit_hash = F.xxhash64(F.lit("bits"), key)
        shifts = (
            F.shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(len(_WORD_COLUMNS))
        )
        masks = (F.call_function("shiftleft", one, shift) for shift in shifts)
        return F.pmod(F.xxhash64(key), F.lit(num_blocks)), dict(
            zip(_WORD_COLUMNS, masks)
        )

    @classmethod
    def of(cls, df: DataFrame, key_col: str, num_blocks: int) -> "BlockedBloomFilter":
        """Build a filter from the values of ``key_col``."""
        block, masks = cls._place(F.col(key_col), num_blocks)
        words = (F.bit_or(mask).alias(word) for word, mask in masks.items())
        return cls(
            materialize(df.groupBy(block.alias("block")).agg(*words)), num_blocks
        )

    def screen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``possible`` column, true for all keys in the filter and a few false positives."""
        block, masks = self._place(F.col(key_col), self.size)
        bit_checks = (
            F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
        )
        joined = df.withColumn("block", block).join(
            F.broadcast(self.blocks), "block", "left"
        )
        might_contain = reduce(and_, bit_checks, F.col(key_col).isNotNull())
        return joined.select(*df.columns, might_contain.alias("possible"))


@dataclass(frozen=True)
class Blocklist:
    """A materialized table of distinct ``canonical_url`` values and its Bloom filter."""

    urls: DataFrame
    bloom: BlockedBloomFilter

    @classmethod
    def of(
        cls,
        blocked_urls: DataFrame,
        bits_per_url: int = BITS_PER_URL,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "Blocklist":
        """Build a blocklist from a ``url`` column, dropping duplicates and entries without a host.

        The Bloom filter is capped at ``max_bytes``. A list too large for that cap sends more false
        positives to the join, which is slower but does not change any verdict.
        """
        canonicalized = with_costly(
            blocked_urls[["url"]], "canonical_url", canonical_url(F.col("url"))
        )
        urls, num_urls = materialize_and_count(
            canonicalized.select("canonical_url").dropna().distinct()
        )
        num_blocks = max(
            min(num_urls * bits_per_url // 8, max_bytes) // _BLOCK_BYTES, 1
        )
        return cls(urls, BlockedBloomFilter.of(urls, "canonical_url", num_blocks))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``listed`` column that is true where ``canonical_url`` is in the blocklist."""
        screened = self.bloom.screen(df, "canonical_url")
        join_keys = ["canonical_url"]
        unlisted = screened.filter("NOT possible")
        candidates = screened.filter("possible")
        # Deduplicate the candidates so that a very frequent URL cannot skew the join.
        matches = self.urls.join(
            candidates.select(join_keys).distinct().hint("shuffle_hash"), join_keys
        )
        matches = materialize(matches.withColumn("listed", F.lit(True)))
        candidates = candidates.withColumn("origin", F.spark_partition_id())
        checked = lookup(candidates, matches, join_keys, "left", spread_by=["origin"])
        combined = checked.unionByName(unlisted, allowMissingColumns=True)
        return combined.select(*df.columns, F.col("listed").isNotNull().alias("listed"))


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule must allow or block a host given in lower case: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a ``[name, verdict]`` array for the longest rule matching ``host`` and ``path``."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    matches = (
        F.when(
            host.endswith(f".{r.host}") & path.startswith(r.path),
            F.lit([r.name, r.verdict]),
        )
        for r in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _with_verdicts(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule]
) -> DataFrame:
    url = F.col("url").cast("string")
    packed = with_costly(
        pack_rows(pages, url.alias("url")), "canonical_url", canonical_url(url)
    )
    rule = _longest_matching_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return (
        blocklist.mark(packed)
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(
            {"rule": rule[0], "verdict": F.coalesce(rule[1], blocklist_verdict)}
        )
    )


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked, keeping all rows and columns.

    Adds ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``, replacing any
    columns of the same name. The longest matching rule wins; ties go to the longer host, then to
    the blocking rule. If no rule matches, a URL is blocked when it is in the blocklist. A null or
    empty URL has an empty host and path and is allowed. URLs may be of any length, duplicate rows
    are preserved, and empty input produces empty output.
    """
    added_cols = ("host", "path", "rule", "verdict", "canonical_url", "listed")
    return unpack_rows(
        _with_verdicts(pages, blocklist, rules),
        {name: F.col(name) for name in added_cols},
    )


def drop_blocked(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with only their original columns."""
    return unpack_rows(
        _with_verdicts(pages, blocklist, rules).filter(F.col("verdict") == ALLOW)
    )
