"""All PII and secrets in these tests are synthetic."""

import hashlib
import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from filmloom.llm.pseudonyms import feistel_permute, pseudonymise, restore
from filmloom.sources.scratch import materialize
from tests.comparing import collect_rows, collect_values
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, LONG_TEXT, make_documents

SECRET = "made up"
PII_VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "+1 (316) 555-0121": "phone",
    "316.555.0121": "phone",
    "+1 (017) 555-0113": "phone",
    "(136) 055-0179": "phone",
    "+44 20 7946 0958": "phone",
    "+44 (0)20 7946 0958": "phone",
    "+49 (30) 5550123": "phone",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "667-45-6789": "ssn",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "25/12/1990": "date",
    'token = "00ff00ff00ff00ff00ff"': "key",
    "API_KEY: Made-up_key_number_1": "key",
    "Ann.Lee+7@mail.example.com": "email",
    "ann.lee+7@mail.example.com": "email",
}


@pytest.fixture
def hide(corpus):
    def pseudonymise_texts(texts, secret=SECRET):
        return collect_values(pseudonymise(corpus(texts), secret), "text", "doc_id")

    return pseudonymise_texts


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_feistel_network_permutes_entire_domain(table):
    domain = [
        list(values) for values in product(range(3), range(10), range(1), range(7))
    ]
    df = table(enumerate(domain), "n int, values array<int>")
    permuted_col = feistel_permute(F.col("values"), F.lit([3, 10, 1, 7]), F.lit(SECRET))
    permuted = collect_values(df.withColumn("image", permuted_col), "image", "n")
    assert (
        sorted(permuted) == domain and sum(a == b for a, b in zip(domain, permuted)) < 8
    )


def test_pseudonyms_are_format_preserving_valid_and_consistent(hide):
    pseudonyms = dict(zip(PII_VALUES, hide(PII_VALUES)))
    assert all(
        original != pseudonym and shape(original) == shape(pseudonym)
        for original, pseudonym in pseudonyms.items()
    )
    for card in (
        extract_digits(pseudonyms[original])
        for original, pii_type in PII_VALUES.items()
        if pii_type == "card"
    ):
        assert (
            sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(reversed(card)))
            % 10
            == 0
        )
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (316) 555-0121"]) == "1" + extract_digits(
        pseudonyms["316.555.0121"]
    )
    assert pseudonyms["+44 20 7946 0958"].startswith("+44") and ip_address(
        pseudonyms["192.0.2.17"]
    )
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["02/29/2020"], pseudonyms["29.02.2020"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )
    assert (
        pseudonyms["Ann.Lee+7@mail.example.com"].lower()
        == pseudonyms["ann.lee+7@mail.example.com"]
    )
    assert not set(hide(PII_VALUES, "another")) & set(pseudonyms.values())


def test_distinct_dates_map_to_distinct_valid_dates(hide):
    days = [
        str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73_049, 50), 73_048]
    ]
    assert len({date.fromisoformat(day) for day in hide(days)}) == len(days)


def test_unambiguous_day_first_dates_stay_unambiguous_and_distinct(hide):
    days = [date(2019, 1, 1) + timedelta(n) for n in range(731)]
    day_first_texts = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    pseudonyms = hide(day_first_texts)
    parsed_dates = {datetime.strptime(text, "%d/%m/%Y") for text in pseudonyms}
    assert (
        len(parsed_dates) == len(day_first_texts)
        and min(day.day for day in parsed_dates) > 12
    )
    assert sum(a == b for a, b in zip(day_first_texts, pseudonyms)) < 3


def test_ibans_get_valid_check_digits_and_exclude_trailing_text(hide):
    spaced, compact, with_suffix = hide(
        [
            "GB82 WEST 1234 5698 7654 32",
            "GB82WEST12345698765432",
            "BE68 5390 0754 7034 THEN",
        ]
    )
    assert spaced.replace(" ", "") == compact and "WEST" not in compact
    assert (
        with_suffix.startswith("BE")
        and with_suffix.endswith(" THEN")
        and "5390" not in with_suffix
    )
    for iban in (compact, with_suffix.removesuffix("THEN").replace(" ", "")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_api_key_keeps_label_and_charset_and_is_consistent_across_labels(hide):
    key = "0123456789abcdef" * 2
    first, second = hide([f'token = "{key}"', f"CLIENT_SECRET={key.upper()}"])
    pseudonym = re.fullmatch('token = "([0-9a-f]{32})"', first)[1]
    assert pseudonym != key and second == f"CLIENT_SECRET={pseudonym.upper()}"


def test_card_number_is_detected_among_other_numbers_and_restored(corpus, hide):
    card = "4111 1111 1111 1111"
    texts = [
        f"order 1234 {card}",
        f"0001 0002 {card} {card} 0003 2020-02-29",
        card,
        "2020-02-29",
    ]
    order_text, row_text, card_pseudonym, date_pseudonym = hide(texts)
    assert (order_text, row_text) == (
        f"order 1234 {card_pseudonym}",
        f"0001 0002 {card_pseudonym} {card_pseudonym} 0003 {date_pseudonym}",
    )
    texts = [f"{number} {card}" for number in range(4000, 4040)]
    pseudonymised_df = materialize(pseudonymise(corpus(texts), SECRET))
    assert not any(
        card in text for text in collect_values(pseudonymised_df, "text", "doc_id")
    )
    assert collect_values(restore(pseudonymised_df, SECRET), "text", "doc_id") == texts


def test_pseudonyms_are_consistent_across_formats(hide):
    texts = [
        "1990-12-25",
        "25/12/1990",
        "12/25/1990",
        "+44 (0)20 7946 0958",
        "+44 20 7946 0958",
    ]
    iso, day_first, month_first, with_trunk_prefix, phone = hide(texts)
    day = date.fromisoformat(iso)
    assert (day_first, month_first) == (f"{day:%d/%m/%Y}", f"{day:%m/%d/%Y}")
    assert with_trunk_prefix == phone.replace("+44 ", "+44 (0)")


def test_email_local_part_is_fully_replaced_in_any_script(hide):
    names = ["josé.garcía", "иван.петров", "王小明", "请写给ann", "ann"]
    latin, cyrillic, chinese, mixed_script, ascii_only = (
        text.removesuffix("@example.com")
        for text in hide([f"{n}@example.com" for n in names])
    )
    assert (
        re.fullmatch("[a-z]{3}[à-ö][.][a-z]{4}[à-ö][a-z]", latin)
        and "garc" not in latin
    )
    assert re.fullmatch("[а-я]{4}[.][а-я]{6}", cyrillic) and "иван" not in cyrillic
    assert (
        len(chinese) == 3
        and "王" not in chinese
        and mixed_script == f"请写给{ascii_only}"
    )


def test_ssn_pseudonym_matches_reference_feistel_network(hide):
    key = hashlib.sha256(SECRET.encode()).hexdigest() + "ssn"
    radices = [898, 99, 9999]
    state = [123 - 1, 45 - 1, 6789 - 1]
    for round_index in range(10):
        parts = (
            key,
            json.dumps(radices),
            round_index,
            json.dumps(state[1 - round_index % 2 :: 2]),
        )
        for position in range(round_index % 2, 3, 2):
            seed = "|".join(map(str, (*parts, position))).replace(" ", "")
            state[position] += int(hashlib.sha256(seed.encode()).hexdigest()[:15], 16)
            state[position] %= radices[position]
    area, group, serial = (value + 1 for value in state)
    assert hide(["SSN 123-45-6789."]) == [
        f"SSN {area + (area >= 666):03}-{group:02}-{serial:04}."
    ]


def test_non_pii_lookalikes_are_unchanged(hide):
    texts = [
        "4111111111111112",
        "0.4111111111111111",
        "666-45-6789",
        "256.1.1.1",
        "1.2.3.4.5",
    ]
    texts += [
        "2021-02-29",
        "1899-12-31",
        "116-555-0121",
        "CC BY-NC 4.0.",
        "a@b",
        "9" * 100_000,
    ]
    texts += [
        "GB83WEST12345698765432",
        "31/04/2020",
        "29/02/1900",
        "token: incomprehensibility",
    ]
    assert hide(texts) == texts


def test_pseudonymise_and_restore_round_trip_on_edge_cases(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, f"{LONG_TEXT} {', '.join(PII_VALUES)}.")]
    docs = make_documents(spark, rows)
    pseudonymised_df = materialize(pseudonymise(docs, SECRET))
    assert pseudonymised_df.columns == [*docs.columns, "replaced"]
    (text, pii_types), *other_rows = collect_rows(
        pseudonymised_df.filter("size(replaced) > 0"), "text", "replaced"
    )
    assert (
        pii_types == list(PII_VALUES.values())
        and not other_rows
        and not any(original in text for original in PII_VALUES)
    )
    assert Counter(
        collect_rows(restore(pseudonymised_df, SECRET), "doc_id", "text")
    ) == Counter(rows)
    rerun_df = pseudonymise(pseudonymised_df.limit(0), SECRET)
    assert rerun_df.columns == pseudonymised_df.columns and rerun_df.collect() == []
