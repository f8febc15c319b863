"""Format-preserving pseudonymisation of personal and account numbers, dates, addresses and keys.

A value that passes its format's validation is parsed into symbols, each an integer with a range. A
keyed Feistel network permutes the symbols within those ranges, and they are written back in the
same layout. Pseudonyms therefore pass the same validation as the original, never collide, and are
consistent across documents and layouts, with no mapping table and no shuffle.

Only built-in Spark expressions are used. A key derived from the secret is a literal in the plan,
so treat query plans and event logs as being as confidential as the secret.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once
from filmloom.llm.corpus import pack_rows, unpack_rows

FEISTEL_ROUNDS = 10
# Dates in a non-leap year, encoded as 100 * month + day, whose day cannot be mistaken for a month.
_NON_LEAP_YEAR_DATES = [date(1900, 1, 1) + timedelta(n) for n in range(365)]
_UNAMBIGUOUS_MONTH_DAYS = [
    100 * day.month + day.day for day in _NON_LEAP_YEAR_DATES if day.day > 12
]
# The first and last character of each character class: digits, then the Latin, Greek, Cyrillic,
# Armenian, Hebrew, Arabic, Devanagari, Thai, Georgian, kana, Chinese and Korean letters.
_LOCAL_PART_CLASSES = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "àö",
    "øþ",
    "Āɏ",
    "Ḁỿ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЏ",
    "АЯ",
    "ая",
    "ѐџ",
    "ԱՖ",
    "աֆ",
    "\u05d0\u05ea",
    "\u0621\u064a",
    "अह",
    "กฮ",
    "აჺ",
    "ぁゖ",
    "ァヺ",
    "一龥",
    "가힣",
)
# SEPA country codes, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
# Any digit except the trunk prefix "(0)" of a phone number.
_DIGIT = r"(?<!\()\d|\d(?!\))"
_KEY_LABEL = r"""(?i:token|secret|password|(?:api|access)[_-]?key)["']? ?[=:] ?["']?"""


def feistel_permute(
    values: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to an array of integers, each in ``[0, radix)``.

    The even and odd indices form the network's two halves. Each round shifts one half by offsets
    derived with SHA-256 from the key and the other half, so the rounds can be undone in reverse.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_active_half(seed: Column) -> Column:
            def shift(value: Column, index: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", seed, index), 256)
                offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
                shifted = F.pmod(
                    value - offset if inverse else value + offset, radices[index]
                )
                return F.when(is_active(index), shifted.cast("int")).otherwise(value)

            return F.transform(state, shift)

        inactive_half = F.filter(state, lambda _, index: ~is_active(index))
        return bind_once(
            F.concat_ws(
                "|", key, F.to_json(radices), round_index, F.to_json(inactive_half)
            ),
            shift_active_half,
        )

    return F.aggregate(
        F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse)), values, apply_round
    )


@dataclass(frozen=True)
class PiiFormat:
    """The regex, parser and formatter for one text format of a PII type.

    ``read`` parses a match into symbols, or null if it is invalid. ``write`` takes the match and
    new values for its symbols, and returns the replacement text.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _symbol(value: Column, low: Column | int, high: Column | int) -> Column:
    fields = {"value": value, "low": F.lit(low), "high": F.lit(high)}
    return F.struct(*(field.cast("int").alias(name) for name, field in fields.items()))


def _range_preserving_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """Build a symbol bounded by the range containing the value, or a fixed one if none does."""
    candidates = (
        F.when(value.between(*bounds), _symbol(value, *bounds)) for bounds in ranges
    )
    return F.coalesce(*candidates, _symbol(value, value, value))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of the pattern with the corresponding element of ``replacements``."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, new: F.concat_ws("", segment, new)
        ),
        "",
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit(_DIGIT), 0).cast("array<int>")


def _extract_numbers(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit(r"\d+"), 0).cast("array<int>")


def _replace_last_digits(match: Column, digits: Column) -> Column:
    prefix = F.slice(
        _extract_digits(match), 1, F.size(_extract_digits(match)) - F.size(digits)
    )
    return _replace_matches(match, _DIGIT, F.concat(prefix, digits))


def _symbols_with_fixed_prefix(digits: Column, prefix_length: int) -> Column:
    """Convert digits to symbols, keeping the first ``prefix_length`` of them fixed."""
    return F.transform(
        digits,
        lambda d, i: F.when(i < prefix_length, _symbol(d, d, d)).otherwise(
            _symbol(d, 0, 9)
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).otherwise(doubled[d])
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _luhn_group_width(digits: Column) -> Column:
    """Return the width of the digit groups whose Luhn sum is preserved.

    A 16-digit card preserves the sum of each group of four. This stops some of a pseudonym's groups
    from forming a valid card with adjacent numbers, which would be matched instead on restore.
    """
    return F.when(F.size(digits) == 16, 4).otherwise(F.size(digits))


def _read_card(match: Column) -> Column:
    def to_symbols(digits: Column) -> Column:
        payload = F.filter(
            digits, lambda _, i: (i + 1) % _luhn_group_width(digits) != 0
        )
        return F.when(_luhn_sum(digits) == 0, _symbols_with_fixed_prefix(payload, 1))

    return bind_once(_extract_digits(match), to_symbols)


def _write_card(match: Column, payload: Column) -> Column:
    def add_check_digits(original_digits: Column) -> Column:
        width = _luhn_group_width(original_digits)

        def build_group(i: Column) -> Column:
            group_payload = F.slice(payload, i * (width - 1) + 1, width - 1)
            start = i * width + 1
            luhn_diff = _luhn_sum(F.slice(original_digits, start, width)) - _luhn_sum(
                F.array_append(group_payload, 0)
            )
            return F.array_append(group_payload, F.pmod(luhn_diff, 10))

        group_indices = F.sequence(
            F.lit(0), (F.size(original_digits) / width - 1).cast("int")
        )
        return F.flatten(F.transform(group_indices, build_group))

    return _replace_last_digits(
        match, bind_once(_extract_digits(match), add_check_digits)
    )


def _merge_card_groups(groups: Column, separator: Column) -> Column:
    """Merge each run of four 4-digit groups that forms a valid card, scanning left to right."""

    def join_window(index: Column) -> Column:
        return F.concat_ws(
            "", F.transform(F.slice(groups, index + 1, 4), prepend_separator)
        )

    def prepend_separator(group: Column, index: Column) -> Column:
        return F.when(index == 0, group).otherwise(F.concat(separator, group))

    def flag_card(digits: Column) -> Column:
        is_card = (F.size(digits) == 16) & (digits[0] > 0) & (_luhn_sum(digits) == 0)
        return F.when(is_card, "c").otherwise("-")

    def build_token(marker: Column, index: Column) -> Column:
        return F.when(marker == "c", join_window(index)).when(
            marker == "-", groups[index]
        )

    flags = F.transform(
        groups,
        lambda _, index: bind_once(_extract_digits(join_window(index)), flag_card),
    )
    markers = F.split(F.regexp_replace(F.array_join(flags, ""), "c...", "c+++"), "")
    return F.array_compact(F.transform(markers, build_token))


def _read_american_phone(match: Column) -> Column:
    # An area code or exchange is only valid if it starts with 2 to 9, so preserve that property.
    def to_symbol(digit: Column, index: Column) -> Column:
        leading_symbol = _range_preserving_symbol(digit, (0, 1), (2, 9))
        return F.when(index.isin(0, 3), leading_symbol).otherwise(_symbol(digit, 0, 9))

    return F.transform(F.slice(_extract_digits(match), -10, 10), to_symbol)


def _read_other_phone(match: Column) -> Column:
    # Preserve the country code, which has at most three digits.
    return _symbols_with_fixed_prefix(_extract_digits(match), 3)


def _read_ssn(match: Column) -> Column:
    # Valid areas are 1 to 899 excluding 666. The group and serial must be non-zero.
    area, group, serial = (_extract_numbers(match)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - (area > 666).cast("int")
    symbols = (
        _symbol(area_rank, 1, 898),
        _symbol(group, 1, 99),
        _symbol(serial, 1, 9999),
    )
    return F.when(is_valid, F.array(*symbols))


def _write_ssn(_: Column, values: Column) -> Column:
    area = values[0] + (values[0] >= 666).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1], values[2])


def _read_ip(match: Column) -> Column:
    octets = _extract_numbers(match)
    is_valid = (F.array_max(octets) <= 255) & (_write_ip(match, octets) == match)
    ranges = (0, 9), (10, 99), (100, 255)
    return F.when(
        is_valid,
        F.transform(octets, lambda octet: _range_preserving_symbol(octet, *ranges)),
    )


def _write_ip(_: Column, octets: Column) -> Column:
    return F.array_join(octets.cast("array<string>"), ".")


def _class_preserving_symbols(text: Column, *char_classes: str) -> Column:
    """Convert characters to symbols bounded by their class, given as its first and last character."""
    lows, highs = (
        F.lit([ord(char) for char in bounds]) for bounds in zip(*char_classes)
    )

    def to_symbol(code: Column) -> Column:
        candidates = F.zip_with(
            lows,
            highs,
            lambda lo, hi: F.when(code.between(lo, hi), _symbol(code, lo, hi)),
        )
        return F.coalesce(
            F.get(F.array_compact(candidates), 0), _symbol(code, code, code)
        )

    return F.transform(
        F.transform(F.split(text, ""), lambda char: F.ascii(char)), to_symbol
    )


def _decode_code_points(codes: Column) -> Column:
    hex_codes = F.transform(codes, lambda code: F.lpad(F.hex(code), 8, "0"))
    return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")


def _read_email(match: Column) -> Column:
    return _class_preserving_symbols(
        F.substring_index(match, "@", 1), *_LOCAL_PART_CLASSES
    )


def _write_email(match: Column, codes: Column) -> Column:
    return F.concat_ws(
        "@", _decode_code_points(codes), F.substring_index(match, "@", -1)
    )


def _read_key(match: Column) -> Column:
    # A to F form a separate class so that hexadecimal keys remain hexadecimal.
    key = F.regexp_replace(match, f"^{_KEY_LABEL}", "")
    return _class_preserving_symbols(key, "09", "AF", "GZ", "af", "gz")


def _write_key(match: Column, codes: Column) -> Column:
    return F.concat(
        F.regexp_extract(match, f"^{_KEY_LABEL}", 0), _decode_code_points(codes)
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits, mapping A to Z to 10 to 35."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(value < 10, 10).otherwise(100) + value) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _read_iban(match: Column) -> Column:
    compact = F.translate(match, " ", "")
    account = F.substr(compact, F.lit(5))
    is_valid = _build_iban(F.substring(match, 1, 2), account) == compact
    return F.when(is_valid, _class_preserving_symbols(account, "09", "AZ"))


def _write_iban(match: Column, codes: Column) -> Column:
    compact = _build_iban(F.substring(match, 1, 2), _decode_code_points(codes))
    return _replace_matches(match, r"\w", F.split(compact, ""))


def _date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a date format. All share one permutation; days above 12 stay above 12 for dd/mm/yyyy."""

    def extract_fields(match: Column) -> list[Column]:
        return [_extract_numbers(match)[field_order.index(field)] for field in "yMd"]

    def select_by_day(
        match: Column, ambiguous: list, leap_day: list, unambiguous: list
    ) -> Column:
        _, month, day = extract_fields(match)
        cases = F.when(day <= 12, F.array(ambiguous)).when(
            (month == 2) & (day == 29), F.array(leap_day)
        )
        return cases.otherwise(F.array(unambiguous))

    def unambiguous_days() -> Column:
        return F.from_json(F.lit(str(_UNAMBIGUOUS_MONTH_DAYS)), "array<int>")

    def read(match: Column) -> Column:
        year, month, day = extract_fields(match)
        year_symbol = _symbol(year, 1900, 2099)
        rank = F.array_position(unambiguous_days(), 100 * month + day)
        symbols = select_by_day(
            match,
            ambiguous=[year_symbol, _symbol(12 * month + day - 13, 0, 143)],
            leap_day=[_symbol(year / 4, 1904 // 4, 2096 // 4)],
            unambiguous=[
                year_symbol,
                _symbol(rank - 1, 0, len(_UNAMBIGUOUS_MONTH_DAYS) - 1),
            ],
        )
        return F.when(
            F.concat_ws("-", year, month, day).try_cast("date").isNotNull(), symbols
        )

    def write(match: Column, values: Column) -> Column:
        year, rank = values[0], F.get(values, 1)
        month_day = F.get(unambiguous_days(), rank)
        new_fields = select_by_day(
            match,
            ambiguous=[year, F.floor(rank / 12) + 1, rank % 12 + 1],
            leap_day=[4 * year, F.lit(2), F.lit(29)],
            unambiguous=[year, F.floor(month_day / 100), month_day % 100],
        )
        field_indices = F.lit(["yMd".index(field) for field in field_order])
        formatted = F.transform(
            field_indices, lambda index: F.format_string("%02d", new_fields[index])
        )
        return _replace_matches(match, r"\d+", formatted)

    return PiiFormat("date", pattern, read, write)


_YEAR = r"(?:19|20)\d\d"
_CARD = r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
# A country code or a parenthesised area code identifies a phone number, even an undiallable one.
_AMERICAN_PHONE = (
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
    r"|(?:1[ .-]?)?(?:\(\d{3}\) ?\d|[2-9]\d\d[ .-][2-9])\d\d[ .-]\d{4}"
)
_OTHER_PHONE = (
    r"\+[2-9](?:\d{0,2} ?\((?:0|\d{2,4})\)(?:[ -]?\d){5,12}|(?:[ -]?\d){7,14})"
)
# Five or more four-digit groups, any of which may start a card number.
_CARD_GROUP_SEQUENCE = (
    r"\d{4}(?:(?: \d{4}(?![-/.]?\d| \d{6})){4,}+|(?:-\d{4}(?!\.?\d)){4,}+)"
)
_NUMBER_FORMATS = (
    PiiFormat("card", _CARD, _read_card, _write_card),
    PiiFormat("phone", _AMERICAN_PHONE, _read_american_phone, _replace_last_digits),
    PiiFormat("phone", _OTHER_PHONE, _read_other_phone, _replace_last_digits),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ip, _write_ip),
    _date_format(rf"{_YEAR}-\d\d-\d\d|{_YEAR}/\d\d/\d\d", "yMd"),
    _date_format(rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR}", "dMy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "Mdy"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "dMy"),
)
# Scripts whose words may adjoin an email address with no space between. A local part uses either
# these scripts or the others, never both.
_UNSPACED_SCRIPTS = r"\x{E00}-\x{EFF}\x{3040}-\x{D7FF}"
_LOCAL_PART_CHAR = rf"[\w.%+\-[\pL\pM&&[^{_UNSPACED_SCRIPTS}]]]"
_DOMAIN = rf"@(?:[A-Za-z\d\-[\pL&&[^{_UNSPACED_SCRIPTS}]]]++\.){{1,16}}[A-Za-z]{{2,}}"
_LOCAL_PART = rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+|[{_UNSPACED_SCRIPTS}&&\pL]{{1,64}}+"
_EMAIL = PiiFormat("email", rf"(?:{_LOCAL_PART}){_DOMAIN}", _read_email, _write_email)
_IBAN_LAYOUTS = [
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
]
_IBAN = PiiFormat("iban", "|".join(_IBAN_LAYOUTS), _read_iban, _write_iban)
_KEY = PiiFormat(
    "key", rf"{_KEY_LABEL}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{16,}}+", _read_key, _write_key
)
FORMATS = (_EMAIL, _KEY, _IBAN, *_NUMBER_FORMATS)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
# Numbers are not matched inside a word, a longer number or a decimal fraction.
_CANDIDATE = (
    rf"{_EMAIL.pattern}|{_KEY.pattern}(?![\w.%+-]{{0,64}}+@)"
    rf"|(?=[A-Z][A-Z]\d)(?<![A-Za-z\d])(?:{_IBAN.pattern})(?![A-Za-z\d])"
    r"|(?=[\d(+])(?<![A-Za-z\d])(?<!\d\.)"
    rf"(?:{_CARD_GROUP_SEQUENCE}|{'|'.join(fmt.pattern for fmt in _NUMBER_FORMATS)})(?!\.?\d)"
)


def _replace(match: Column, key: str, inverse: bool) -> Column:
    """Return a match's ``kind`` and new ``text``. An invalid match is unchanged, with a null kind."""

    def dispatch(
        format_index: Column, handler: Callable[[PiiFormat], Column]
    ) -> Column:
        return F.coalesce(
            *(F.when(format_index == i, handler(fmt)) for i, fmt in enumerate(FORMATS))
        )

    def build_replacement(format_index: Column, symbols: Column) -> Column:
        kind = F.lit([fmt.kind for fmt in FORMATS])[format_index]
        values = F.transform(symbols, lambda symbol: symbol["value"] - symbol["low"])
        radices = F.transform(
            symbols, lambda symbol: symbol["high"] - symbol["low"] + 1
        )
        tweaked_key = F.concat(F.lit(key), kind)
        permuted = bind_once(
            radices,
            lambda radices: feistel_permute(values, radices, tweaked_key, inverse),
        )
        new_values = F.zip_with(
            permuted, symbols, lambda value, symbol: value + symbol["low"]
        )
        text = bind_once(
            new_values,
            lambda new: dispatch(format_index, lambda fmt: fmt.write(match, new)),
        )
        return F.when(
            symbols.isNotNull(), F.struct(kind.alias("kind"), text.alias("text"))
        )

    def parse_and_replace(format_index: Column) -> Column:
        parsed = dispatch(format_index, lambda fmt: fmt.read(match))
        return bind_once(
            parsed, lambda symbols: build_replacement(format_index, symbols)
        )

    matching_indices = (
        F.when(match.rlike(f"^(?:{fmt.pattern})$"), i) for i, fmt in enumerate(FORMATS)
    )
    unchanged = F.struct(F.lit(None).cast("string").alias("kind"), match.alias("text"))
    return F.coalesce(
        bind_once(F.coalesce(*matching_indices), parse_and_replace), unchanged
    )


def _replace_in_candidate(match: Column, key: str, inverse: bool) -> Column:
    """Return the ``kinds`` and new ``text`` of a candidate, which may be a run of digit groups."""
    separator = F.substring(match, 5, 1)

    def join_tokens(tokens: Column) -> Column:
        text = F.call_function("array_join", tokens["text"], separator)
        return F.struct(
            F.array_compact(tokens["kind"]).alias("kinds"), text.alias("text")
        )

    merged_groups = bind_once(
        F.split(match, "[ -]"), lambda groups: _merge_card_groups(groups, separator)
    )
    tokens = F.when(match.rlike(f"^{_CARD_GROUP_SEQUENCE}$"), merged_groups).otherwise(
        F.array(match)
    )
    return bind_once(
        F.transform(tokens, lambda token: _replace(token, key, inverse)), join_tokens
    )


def _rewrite_pii(docs: DataFrame, secret: str, inverse: bool) -> DataFrame:
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = F.col("row.text").cast("string")
    changes = F.col("changes")
    candidates = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(_CANDIDATE), 0)
    )
    replacements = F.transform(
        candidates, lambda match: _replace_in_candidate(match, key, inverse)
    )
    packed_df = pack_rows(docs).withColumn(
        "changes", F.coalesce(replacements, F.array())
    )
    new_text = F.when(
        F.size(changes) > 0, _replace_matches(text, _CANDIDATE, changes["text"])
    )
    kinds = F.flatten(changes["kinds"])
    return unpack_rows(packed_df, {"text": new_text.otherwise(text), "replaced": kinds})


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise PII in ``text`` and list the kinds in ``replaced``, in order of appearance.

    - ``card``: 13 to 19 digits with a valid Luhn check digit. The first (network) digit is kept.
      16-digit cards are also detected among other numbers, and each group keeps its Luhn sum.
    - ``iban``: European account numbers with valid check digits. The country code is kept.
    - ``phone``: North American numbers, and others that start with ``+`` and a country code.
      Without ``+1`` or parentheses, the area code and exchange must be diallable.
    - ``ssn``: social security numbers that could have been issued.
    - ``ip``: IPv4 addresses. Each octet keeps its number of digits.
    - ``date``: valid dates from 1900 to 2099 as yyyy-mm-dd, yyyy/mm/dd, mm/dd/yyyy or dd.mm.yyyy,
      and as dd/mm/yyyy if the day is above 12. A leap day maps to another leap day.
    - ``email``: the local part keeps its punctuation, case and script. The domain is kept.
    - ``key``: 16 or more characters with a digit, assigned to a token, secret, password or API key.

    Text length is preserved. Matches that fail validation, and null and empty texts, are left
    unchanged. Rows are processed independently, so empty input gives empty output. An existing
    ``replaced`` column is overwritten.
    """
    return _rewrite_pii(docs, secret, inverse=False)


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same secret."""
    return _rewrite_pii(docs, secret, inverse=True)
