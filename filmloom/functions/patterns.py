"""Text search with user-supplied patterns, which always use Java regex syntax.

Java's regex engine recurses on each iteration of a repeated group, so such patterns overflow the
stack on long input, and some take exponential time. They are translated for Arrow's RE2 engine,
which processes whole batches and never backtracks. Java still validates the pattern and resolves
every character class and escape, so the semantics are the same on every engine.

RE2 does not support lookarounds, backreferences or possessive quantifiers. Translated patterns that
use them fall back to the ``regex`` module, which keeps its backtracking state on the heap.
"""

import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import batched
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
import regex
from py4j.java_gateway import JavaObject
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Only \n is a line terminator, and \w, \d and \s are Unicode-aware.
FLAGS = "dU"
# A pattern with none of this syntax is an alternation of literals, each optionally anchored by ^.
NON_LITERAL_SYNTAX_PATTERN = r"[\\$.?*+()\[\]{}]|[^|]\^"
_MAX_LITERAL_ALTERNATIVES = 8

_REPEATED_GROUP = re.compile(r"\)\s*[*+{]")
_QUOTED = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_IGNORED = re.compile(r"\s|#[^\n]*", re.ASCII)
_TOKEN = re.compile(
    r"""(?P<flags> \(\? [a-zA-Z]* (?:-[a-zA-Z]*)? [:)] )
    | (?P<open> \( (?: \?<\w+> | \?<?[=!] | \?> )? )
    | (?P<same> [|)] | (?: [*+?] | \{\d+,?\d*\} ) [?+]? )
    | (?P<anchor> [$^] | \\[AGZzBRX] | \\b(?:\{g\})? )
    | (?P<reference> \\[1-9]\d* | \\k<\w+> )
    | (?P<character> \\[pPNx]\{[^}]*\} | \\[pPc]. | \\x.. | \\0[0-3]?[0-7]{1,2}
        | \\u[dD][89abAB]..\\u.... | \\u.... | \\?. )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_SURROGATES = range(0xD800, 0xE000)
_CODE_POINTS = range(0x110000)


def _compile_java_pattern(pattern: str) -> JavaObject | None:
    try:
        return SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return None


def is_pattern(pattern: str) -> bool:
    """Check whether the string is a valid Java regular expression."""
    return _compile_java_pattern(f"(?{FLAGS}){pattern}") is not None


@cache
def _build_all_characters_string() -> JavaObject:
    text = "".join(chr(code) for code in _CODE_POINTS if code not in _SURROGATES)
    return SparkSession.active()._jvm.java.lang.StringBuilder(text)


def _escape_code_point(code: int) -> str:
    return chr(code) if code > 0x7F or chr(code).isalnum() else f"\\x{code:02x}"


@cache
def _build_character_class(single: str, flags: str) -> str:
    """Expand a single-character Java pattern into an equivalent explicit character class."""
    atom = f"(?{flags}:{single})"
    matcher = _compile_java_pattern(
        rf"[\s\S]*?({atom}){atom}*+([\s\S])?|[\s\S]++"
    ).matcher(_build_all_characters_string())
    # The replacement keeps only the start (inclusive) and end (exclusive) of each matching range.
    bounds = [*map(ord, matcher.replaceAll("$1$2")), _CODE_POINTS.stop]
    ranges = (
        f"{_escape_code_point(start)}-{_escape_code_point((_SURROGATES.start if end == _SURROGATES.stop else end) - 1)}"
        for start, end in batched(bounds[: len(bounds) // 2 * 2], 2)
    )
    empty_class = f"^{_escape_code_point(0)}-{_escape_code_point(_CODE_POINTS[-1])}"
    return f"[{''.join(ranges) or empty_class}]"


def _translate_anchor(token: str, flags: str, is_last: bool) -> str:
    """Translate a Java anchor or line break token. Raises ``KeyError`` if it is unsupported."""
    # At the end of the pattern, consuming a trailing newline is equivalent to a lookahead.
    end = r"\n?\z" if is_last else r"(?=\n?\z)"
    translations = {
        r"\A": r"\A",
        r"\G": r"\A",
        r"\z": r"\z",
        r"\R": "\r\n|" + _build_character_class(r"\v", ""),
    }
    if "d" in flags:
        multiline_anchors = (
            {"^": r"(?m:^)(?!\z)", "$": "(?m:$)"} if "m" in flags else {}
        )
        translations |= {"^": r"\A", "$": end, r"\Z": end} | multiline_anchors
    if "U" in flags and token in (r"\b", r"\B"):
        word = _build_character_class(r"\w", FLAGS)
        boundary = f"(?<={word})(?!{word})|(?<!{word})(?={word})"
        translations |= {r"\b": boundary, r"\B": f"(?!{boundary})"}
    return f"(?:{translations[token]})"


def _translate_tokens(pattern: str) -> Iterator[str]:
    def escape_quoted(match: re.Match) -> str:
        return (
            match[0]
            if match[1] is None
            else "".join(f"\\x{{{ord(c):x}}}" for c in match[1])
        )

    # The stack holds the active flags of each open group. Setting or clearing U also affects u.
    pattern, pos, flag_stack = _QUOTED.sub(escape_quoted, pattern), 0, [FLAGS + "u"]
    while match := _TOKEN.match(pattern, pos):
        kind, token, flags = match.lastgroup, match[0], flag_stack[-1]
        if "x" in flags and (ignored := _IGNORED.match(pattern, pos)):
            kind, token = None, ignored[0]
        elif token == "[":
            ends = (end + 1 for end in range(pos, len(pattern)) if pattern[end] == "]")
            candidates = (pattern[pos:end] for end in ends)
            token = next(
                text
                for text in candidates
                if _compile_java_pattern(f"(?{flags}){text}") is not None
            )
        pos += len(token)
        if kind == "flags":
            enabled, _, disabled = token[2:-1].replace("U", "Uu").partition("-")
            if token.endswith(":"):
                flag_stack.append(flags)
                yield "(?:"
            flag_stack[-1] = "".join(sorted(set(flags + enabled) - set(disabled)))
        elif kind == "open":
            flag_stack.append(flags)
            yield re.sub(r"\?(?=<\w)", "?P", token)
        elif kind == "same":
            flag_stack = flag_stack[:-1] if token == ")" else flag_stack
            yield token
        elif kind == "anchor":
            yield _translate_anchor(
                token, flags, len(flag_stack) == 1 and pattern[pos : pos + 1] in "|"
            )
        elif kind == "reference":
            yield rf"(?{'i' * ('i' in flags)}:\g<{token[1:].removeprefix('k<').rstrip('>')}>)"
        elif kind == "character":
            is_literal = len(token) == 1 and token != "." and "i" not in flags
            yield (
                _escape_code_point(ord(token))
                if is_literal
                else _build_character_class(token, flags.replace("m", ""))
            )


def respelt(pattern: str) -> str | None:
    """Translate a valid Java pattern into the syntax shared by RE2 and ``regex``.

    Returns None if there is no translation, as for grapheme clusters and for anchors used after
    the default flags are disabled.
    """
    try:
        return regex.compile(
            "".join(_translate_tokens(pattern)), regex.VERSION0
        ).pattern
    except (KeyError, regex.error):
        return None


def is_regular(translated: str) -> bool:
    """Check whether RE2 supports a translated pattern, so that it needs no backtracking."""
    try:
        return bool(pc.match_substring_regex([""], translated))
    except pa.ArrowInvalid:
        return False


def has_pattern(text: Column, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the text. Returns null for null text."""
    if pattern.count("|") < _MAX_LITERAL_ALTERNATIVES and not re.search(
        NON_LITERAL_SYNTAX_PATTERN, pattern
    ):
        # Substring predicates are faster and can be pushed down to Parquet dictionary filtering.
        alternatives = pattern.split("|")
        predicates = (
            text.startswith(alt[1:]) if "^" in alt else text.contains(alt)
            for alt in alternatives
        )
        return reduce(or_, predicates)
    translated = (
        respelt(pattern)
        if _REPEATED_GROUP.search(pattern) and is_pattern(pattern)
        else None
    )
    if translated is None:
        return text.rlike(f"(?{FLAGS}){pattern}")

    @F.arrow_udf("boolean")
    def search_batch(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, translated)

    @F.arrow_udf("boolean")
    def search_per_row(texts: pa.Array) -> pa.Array:
        search = regex.compile(translated, regex.VERSION0).search
        matches = (
            None if value is None else bool(search(value))
            for value in texts.to_pylist()
        )
        return pa.array(matches, pa.bool_())

    return (search_batch if is_regular(translated) else search_per_row)(
        F.make_valid_utf8(text)
    )
