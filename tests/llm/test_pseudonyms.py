"""Tests for PII pseudonymization. All numbers, addresses and secrets are synthetic."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, physical_plan, settings, read_source_rows
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, TEXTS_SCHEMA
from tillhouse.llm import queries
from tillhouse.llm.feistel import FeistelCipher
from tillhouse.llm.pseudonyms import pseudonymize, restore

SECRET = "made up"

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = [
    "+1 (415) 555-0132",
    "415-555-0132",
    "(415) 555.0132",
    "+14155550132",
    "+49 30 123456",
]
IBANS = [
    *[
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
    ],
    *[
        "NO9386011117947",
        "FR14 2004 1010 0505 0001 3M02 606",
        "PL61109010140000071219812874",
    ],
]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "2024/02/29": "%Y/%m/%d",
    "02/29/2024": "%m/%d/%Y",
    "29.02.2024": "%d.%m.%Y",
}
VALID_PII = {
    "card": CARDS,
    "iban": IBANS,
    "phone": PHONES,
    "date": [*DATES, "1900-01-01"],
    "ip": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "ssn": ["123-45-6789", "001-01-0001", "667-01-0001", "899-99-9999"],
    "email": [
        "jo.doe42@example.com",
        "Jo.DOE42@Example.com",
        f"{'é' + 'a' * 30}@mail.example.org",
    ],
}
INVALID_PII = [
    *[
        "4111111111111112",
        "0000000000000000",
        "x4111111111111111",
        "0.4111111111111111",
    ],
    *["DE88370400440532013000", "DE8937040044053201300", "XDE89370400440532013000"],
    *["2023-02-29", "13/13/2024", "1899-12-31", "256.1.1.1", "01.2.3.4", "1.2.3.4.5"],
    *["666-12-3456", "123-00-4567", "900-12-3456", "+123", "a@b", "version 2.0", "42"],
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    rearranged = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def values(frame):
    all_values = [
        *(value for examples in VALID_PII.values() for value in examples),
        *INVALID_PII,
    ]
    return frame(
        "value string, text string", [(value, f"See {value}.") for value in all_values]
    )


@pytest.fixture(scope="module")
def outcomes(values):
    return {row.value: row for row in pseudonymize(values, SECRET).collect()}


@pytest.fixture(scope="module")
def new(outcomes):
    return {
        value: row.text.removeprefix("See ")[:-1] for value, row in outcomes.items()
    }


@pytest.mark.parametrize(("high", "low"), [(10, 1), (13, 77), (100, 10)])
def test_feistel_cipher_is_invertible_permutation(spark, high, low):
    cipher_args = lit(high), lit(low), lit("tweak")
    permuted_df = spark.range(high * low).withColumn(
        "new", FeistelCipher(SECRET).permute(col("id"), *cipher_args)
    )
    restored_col = FeistelCipher(SECRET, inverse=True).permute(col("new"), *cipher_args)
    original, permuted, restored = map(
        list, zip(*permuted_df.withColumn("back", restored_col).collect())
    )
    assert sorted(permuted) == original == restored


def test_replaces_only_valid_pii_and_preserves_format(outcomes, new):
    for kind, examples in VALID_PII.items():
        for value in examples:
            assert (outcomes[value].n_replaced, outcomes[value].replaced_kinds) == (
                1,
                [kind],
            )
            assert new[value] != value and shape(new[value]) == shape(value)
    for value in INVALID_PII:
        assert (new[value], outcomes[value].n_replaced) == (value, 0)


def test_pseudonyms_are_valid_and_consistent_across_formats(new):
    assert all(passes_luhn(new[card]) and new[card][0] == card[0] for card in CARDS)
    assert all(passes_mod_97(new[iban]) and new[iban][:2] == iban[:2] for iban in IBANS)
    assert new[IBANS[0]].replace(" ", "") == new[IBANS[1]]
    assert all(ipaddress.ip_address(new[address]) for address in VALID_PII["ip"])
    assert len({re.sub(r"\D", "", new[card]) for card in CARDS[:3]}) == 1
    assert len({re.sub(r"\D", "", new[phone])[-10:] for phone in PHONES[:4]}) == 1
    assert (
        len({datetime.strptime(new[date_str], fmt) for date_str, fmt in DATES.items()})
        == 1
    )
    assert len({new[address].lower() for address in VALID_PII["email"][:2]}) == 1


def test_restore_requires_correct_secret(values):
    pseudonymized_df = pseudonymize(values, SECRET)
    assert_rows_equal(
        restore(pseudonymized_df, SECRET).select("value", "text"), values.collect()
    )
    assert restore(pseudonymized_df, "another").filter(
        "contains(text, value)"
    ).count() == len(INVALID_PII)


def test_replaces_adjacent_values_in_long_text(frame, new):
    template = "{} {},{} at {}T10:00:00\n"
    pii_values = [PHONES[0], CARDS[0], "192.0.2.17", "2024-02-29"]
    text = template.format(*pii_values)
    expected_text = template.format(*map(new.get, pii_values))
    assert_rows_equal(
        pseudonymize(frame(TEXTS_SCHEMA, [(1, text * 2000)]), SECRET),
        [(1, expected_text * 2000, 8000, ["card", "date", "ip", "phone"])],
    )


def test_corpus_round_trips_without_shuffle_or_python_udfs(spark, corpus_dir):
    spark.conf.set(queries.SECRET_CONF_KEY, "")
    with settings(spark, {queries.SECRET_CONF_KEY: SECRET}):
        pseudonymized_df = queries.pseudonymized_documents(spark, corpus_dir)
    originals = [
        (row["doc_id"], row["text"])
        for row in read_source_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(
        restore(pseudonymized_df, SECRET).select("doc_id", "text"), originals
    )
    assert pseudonymized_df.filter("n_replaced > 0").count() > 20
    assert not re.search("Python|Exchange", physical_plan(pseudonymized_df))


def test_handles_edge_case_rows(odd_docs):
    assert_rows_equal(
        pseudonymize(odd_docs, SECRET),
        [(*row, *CONFLICTING_COLUMNS, 0, []) for row in EDGE_CASE_DOCUMENTS],
    )
    assert_rows_equal(pseudonymize(odd_docs.limit(0), SECRET), [])
