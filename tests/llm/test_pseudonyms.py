"""Tests for format-preserving, consistent pseudonymization. All PII and keys here are synthetic."""

import re
import unicodedata
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from portolan.llm import queries
from portolan.llm.pseudonyms import pseudonymize, scrub_documents
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

VALID_PII = {
    "Ada.Byron_77@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "123-45-6789": "social_security",
    "192.0.2.17": "ip_address",
    "+1 (555) 555-0100": "phone",
    "555-555-0100": "phone",
    "555 555 0100": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
}
INVALID_PII = ["4111111111111112", "666-45-6789", "192.0.2.256", "1.2.3.4.5"]
INVALID_PII += ["1983-02-29", "1492-10-12"]
INVALID_PII += [
    "a4111111111111111",
    "0.4111111111111111",
    "version 4.0, page 12",
    "@home",
    "a@b",
]


def scrub_texts(spark, texts, key="first key") -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            scrub_documents(make_documents_df(spark, texts), key)
        )
    ]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    doubled = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(term // 10 + term % 10 for term in doubled) % 10 == 0


def test_pseudonyms_preserve_format_and_are_consistent_across_formats(spark):
    rows = collect_sorted_rows(
        pseudonymize(make_documents_df(spark, VALID_PII), "first key")
    )
    assert [kinds for _, _, kinds in rows] == [[kind] for kind in VALID_PII.values()]
    pseudonyms = {original: text for original, (_, text, _) in zip(VALID_PII, rows)}
    assert all(
        original != text and shape(original) == shape(text)
        for original, text in pseudonyms.items()
    )
    assert all(
        passes_luhn(pseudonyms[original])
        for original, kind in VALID_PII.items()
        if kind == "card"
    )
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (555) 555-0100"]) == "1" + extract_digits(
        pseudonyms["555-555-0100"]
    )
    assert pseudonyms["Ada.Byron_77@mail.example.com"].endswith("@mail.example.com")

    (long_date,) = scrub_texts(spark, ["February 29, 1984"])
    date_formats = {
        pseudonyms["1984-02-29"]: "%Y-%m-%d",
        pseudonyms["29.02.1984"]: "%d.%m.%Y",
        long_date: "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(*text_and_format)
                for text_and_format in date_formats.items()
            }
        )
        == 1
    )

    template = f"{generate_text(1, 20_000)} ({{}}),\né {{}}."
    texts = [template.format(original, original) for original in VALID_PII]
    assert scrub_texts(spark, texts) == [
        template.format(text, text) for text in pseudonyms.values()
    ]
    assert not set(scrub_texts(spark, VALID_PII, "second key")) & set(
        pseudonyms.values()
    )


def reference_feistel(kind: str, digits: list[int], radices: list[int]) -> list[int]:
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    secret = "pseudonym-secret-" + digest(f"first key|{kind}")
    digits = list(digits)
    for round_num in range(1, 11):
        round_hash = digest(
            secret + digest(f"{round_num}|{radices}|{digits[1 - round_num % 2 :: 2]}")
        )
        for i in range(round_num % 2, len(digits), 2):
            shift = xxh64_intdigest(
                i.to_bytes(4, "little"), xxh64_intdigest(round_hash.encode(), 42)
            )
            digits[i] = (digits[i] + (shift ^ 2**63) - 2**63) % radices[i]
    return digits


def test_pseudonyms_match_reference_feistel_network(spark):
    def permute_digits(kind: str, number: str) -> str:
        return "".join(
            map(
                str, reference_feistel(kind, list(map(int, number)), [10] * len(number))
            )
        )

    def permute_local_part(local_part: str) -> str:
        blocks = (
            map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
            for char in local_part
        )
        alphabets = [
            [
                candidate
                for candidate in block
                if unicodedata.category(candidate) == unicodedata.category(char)
            ]
            for char, block in zip(local_part, blocks)
        ]
        indices = reference_feistel(
            "email", map(list.index, alphabets, local_part), [*map(len, alphabets)]
        )
        return "".join(map(list.__getitem__, alphabets, indices))

    def permute_date(day: date, is_after_12th: bool) -> date:
        high, low = reference_feistel(
            "date", divmod((day - date(1900, 1, 1)).days, 4297), [17, 4297]
        )
        permuted = date(1900, 1, 1) + timedelta(high * 4297 + low)
        return (
            permuted
            if (permuted.day > 12) == is_after_12th
            else permute_date(permuted, is_after_12th)
        )

    card_payload = "4" + permute_digits("card", "1" * 14)
    area, group, serial = reference_feistel(
        "social_security", [122, 44, 6788], [898, 99, 9999]
    )
    octets = reference_feistel("ip_address", [92, 0, 2, 7], [156, 10, 10, 90])
    days = [date(1984, 2, 1) + timedelta(n) for n in range(29)]
    expected = {
        "4111111111111111": next(
            filter(passes_luhn, (f"{card_payload}{n}" for n in range(10)))
        ),
        "+33612345678": "+33" + permute_digits("phone", "612345678"),
        "123-45-6789": f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}",
        "192.0.2.17": f"{octets[0] + 100}.{octets[1]}.{octets[2]}.{octets[3] + 10}",
        **{
            f"{user}@example.com": f"{permute_local_part(user)}@example.com"
            for user in ("Zoë7", "иван", "用户")
        },
        **{str(day): str(permute_date(day, day.day > 12)) for day in days},
    }
    assert scrub_texts(spark, expected) == list(expected.values())
    assert all(original != pseudonym for original, pseudonym in expected.items())


def test_surrounding_text_does_not_affect_detection_or_pseudonym(spark):
    card = "4111 1111 1111 1111"
    cases = [
        ("paid in 2024 {}", card),
        ("2024 {0} {0}-2031", card),
        ("1000 " * 20_000 + "2024 {}", card),
        ("1000 1000 1000 1000 {}", "3782 822463 10005"),
        ("1000 1000 1000 1000 {}", "1984-02-29"),
        ("{}T10:00:00Z", "1984-02-29"),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("请联系{}", "someone@example.com"),
    ]
    pseudonyms = scrub_texts(spark, [value for _, value in cases])
    assert not set(pseudonyms) & {value for _, value in cases}
    expected = [
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, pseudonyms)
    ]
    assert (
        scrub_texts(spark, [template.format(value) for template, value in cases])
        == expected
    )


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [date(1950, 1, 1) + timedelta(n) for n in range(7300)]
    date_strings = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    pseudonyms = scrub_texts(spark, date_strings)
    assert (
        len(set(pseudonyms)) == len(date_strings)
        and sum(map(str.__eq__, pseudonyms, date_strings)) < 5
    )


def test_query_plan_does_not_leak_key_or_secrets(spark, capsys, setting):
    setting("spark.sql.redaction.string.regex", "hidden before")
    pseudonymize(
        make_documents_df(spark, []).filter("text != 'hidden before'"), "first key"
    ).explain(True)
    assert not re.search(
        "first key|hidden before|[0-9a-f]{32}", capsys.readouterr().out
    )


def test_pseudonymization_permutes_all_values_of_a_format(spark):
    addresses = [
        f"{letter}{digit}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    pseudonyms = scrub_texts(spark, addresses)
    assert (
        sorted(pseudonyms) == addresses
        and sum(map(str.__eq__, pseudonyms, addresses)) < 8
    )


def test_pseudonyms_are_valid_and_distinct(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73049, 199), 73048)
    ]
    ssns = [f"{area:03}-01-0001" for area in (*range(600, 666), *range(667, 900))]
    ip_addresses = [f"{octet}.0.99.255" for octet in range(256)]
    pseudonyms = scrub_texts(spark, days + ssns + ip_addresses)
    assert len(set(pseudonyms)) == len(pseudonyms)
    second_pass_df = pseudonymize(make_documents_df(spark, pseudonyms), "first key")
    assert second_pass_df.filter("size(pii_kinds) != 1").isEmpty()


def test_non_pii_is_unchanged_and_plan_has_no_shuffle_or_python_udf(spark, capsys):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *INVALID_PII, "7" * 5000]),
        (50, "x"),
        (50, "x"),
    ]
    docs_df = add_conflicting_columns(table(spark, DOCS_SCHEMA, rows), "pii_kinds")
    result_df = pseudonymize(docs_df, "first key")
    assert collect_sorted_rows(result_df, "doc_id", "text", "pii_kinds") == [
        (*row, []) for row in rows
    ]
    assert collect_sorted_rows(
        scrub_documents(docs_df, "first key")
    ) == collect_sorted_rows(docs_df)
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_empty_input_and_missing_key(spark):
    assert pseudonymize(make_documents_df(spark, []), "first key").isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), "")
    with pytest.warns(UserWarning, match="not set"):
        queries.get_pseudonym_key(spark)


def test_query_replaces_all_pii_in_stored_corpus(spark, medium_dir, setting):
    setting(queries.PSEUDONYM_SECRET_CONF, "first key")
    scrubbed_by_id = dict(
        collect_sorted_rows(
            queries.pseudonymized_texts(spark, medium_dir), "doc_id", "text"
        )
    )
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id text"):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in scrubbed_by_id[doc_id] for value in pii_values)
        assert pii_values or scrubbed_by_id[doc_id] == text
