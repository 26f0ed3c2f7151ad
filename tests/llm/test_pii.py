"""Test PII pseudonymization. All names, numbers, addresses and credentials in this file are synthetic."""

import re

import pytest
import regex

from reachmill.llm import queries
from reachmill.llm.pii import pseudonymize_pii
from reachmill.llm.pii_patterns import GIVEN_NAMES
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, collect_sorted_rows

# Each case is (text with one entity, entity type, regex that the pseudonymized text must match).
ENTITY_CASES = [
    (
        "Mail jo.27@mail3.example.com.",
        "email",
        r"Mail [a-z]{2}\.\d\d@[a-z]{4}\d\.example\.com\.",
    ),
    ("<ÉVA@FIRM.ORG>", "email", r"<[A-Z]{3}@[A-Z]{4}\.ORG>"),
    ("at 203.0.113.9, then", "ipv4", r"at 10(\.\d{1,3}){3}, then"),
    ("at 2001:db8::8a2e:7334", "ipv6", r"at 2001:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    ("call +1 (017) 555-7713%%", "phone", r"call \+1 \(\d{3}\) \d{3}-\d{4}%%"),
    ("call +49 30 1234567", "phone", r"call \+49 \d\d \d{7}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ('TOKEN = "0CF1BBC67AB39B2D"', "secret", r'TOKEN = "[0-9A-F]{16}"'),
    (
        "use ghp_madeUpMadeUp0123456789",
        "secret",
        r"use ghp_[a-z]{4}[A-Z][a-z][A-Z][a-z]{3}[A-Z][a-z]\d{10}",
    ),
]
PII_FREE_TEXTS = [
    "Version 3. CC BY-NC 4.0. On 2019-04-15, 1.2.3.4.5 and 999.1.1.1",
    "The Public License",
    "key = value",
]
PERSON_NAME_TEXTS = [
    "Anna Smith met John Smith. Later Mrs. Smith thanked John.",
    "Ольга Петрова и Иван Петров",
    "Anna Smith paid with 4111-1111-1111-1111 as JO.27@MAIL3.EXAMPLE.COM",
]
TEXTS = [*(text for text, _, _ in ENTITY_CASES), *PII_FREE_TEXTS, *PERSON_NAME_TEXTS]


def pseudonymize_texts(spark, texts, key="test"):
    rows = pseudonymize_pii(documents(spark, texts), key).collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.fixture(scope="module")
def rewritten(spark):
    return pseudonymize_texts(spark, TEXTS)


@pytest.mark.parametrize(("text", "kind", "form"), ENTITY_CASES)
def test_replaces_entity_and_preserves_format(rewritten, text, kind, form):
    row = rewritten[text]
    assert (
        row.text != text
        and re.fullmatch(form, row.text)
        and (row.n_replaced, row.pii_kinds) == (1, [kind])
    )


def test_texts_without_pii_are_unchanged(rewritten):
    assert [
        (rewritten[text].text, rewritten[text].n_replaced) for text in PII_FREE_TEXTS
    ] == [(text, 0) for text in PII_FREE_TEXTS]


def test_check_digits_are_valid(rewritten):
    card_digits = [
        int(digit) for digit in rewritten["4111 1111 1111 1111"].text.replace(" ", "")
    ]
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = rewritten["DE89 3704 0044 0532 0130 00"].text.replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_names_preserve_gender_script_and_coreference(rewritten):
    english, russian, payment = (rewritten[text].text for text in PERSON_NAME_TEXTS)
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later Mrs\. \2 thanked \3\.", english
    ).groups()
    assert (
        female_name in GIVEN_NAMES["female", "Latin"]
        and male_name in GIVEN_NAMES["male", "Latin"]
    )
    assert surname.istitle() and not {female_name, male_name, surname} & {
        "Anna",
        "John",
        "Smith",
    }
    assert regex.fullmatch(
        r"\p{Cyrillic}+ \p{Cyrillic}{4}ова и \p{Cyrillic}+ \p{Cyrillic}{4}ов", russian
    )
    assert (
        russian.split()[0] in GIVEN_NAMES["female", "Cyrillic"]
        and "Петров" not in russian
    )
    card = rewritten["4111 1111 1111 1111"].text.replace(" ", "-")
    email = rewritten[TEXTS[0]].text[5:-1].upper()
    assert payment == f"{female_name} {surname} paid with {card} as {email}"


def test_surrogates_depend_on_key_but_not_row_order(spark, rewritten):
    reordered = pseudonymize_texts(spark, TEXTS[::-1])
    rekeyed = pseudonymize_texts(spark, TEXTS, key="other")
    assert all(reordered[text].text == rewritten[text].text for text in TEXTS)
    assert all(
        rekeyed[text].text != rewritten[text].text for text, _, _ in ENTITY_CASES
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    texts = [
        f"Mr. {consonant}{vowel}" for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"
    ]
    surrogates = {row.text for row in pseudonymize_texts(spark, texts).values()}
    assert len(surrogates) == len(texts) and not surrogates & set(texts)


def test_query_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}|\d{16}|\(\d+\) \d+-\d+"
    )
    before = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    after = queries.pseudonymized_documents(spark, data_dir).collect()
    assert len(after) == len(before) and any(row.n_replaced for row in after)
    for row in after:
        pii_values = pii_pattern.findall(before[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(before[row.doc_id])


def test_edge_cases_and_empty_input(spark):
    pii_row = (None, f"{LONG_TEXT} 078-05-1120", None, None, None)
    docs = make_edge_case_documents(spark, [*EDGE_CASE_ROWS, pii_row, pii_row])
    pseudonymized_df = pseudonymize_pii(docs, "test")
    assert_rows_equal(
        pseudonymized_df.filter("n_replaced = 0").drop("n_replaced", "pii_kinds"),
        make_edge_case_documents(spark).collect(),
    )
    first, second = (
        row.text for row in pseudonymized_df.filter("n_replaced = 1").collect()
    )
    assert first == second != pii_row[1] and first.startswith(LONG_TEXT)
    assert pseudonymize_pii(docs.limit(0), "test").isEmpty()
