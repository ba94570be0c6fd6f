"""Tests for PII pseudonymization. All values and keys are synthetic or published test numbers."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from logscope.llm.feistel import permute
from logscope.llm.pii import pseudonymize
from logscope.llm.queries import pseudonymized_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    read_document_texts,
)

PII_TYPE_BY_VALUE = {
    "Ann.Lee42@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "219-09-9999": "ssn",
    "192.0.2.41": "ip",
    "1987-06-05": "date",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymize_texts(spark, texts, key="first key"):
    return collect_column_by_id(
        pseudonymize(make_documents_df(spark, texts), key), "pseudonymized"
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def test_feistel_network_permutes_entire_domain(spark):
    number = col("id")
    digits = array(number % 3, floor(number / 3) % 10, floor(number / 30))
    pairs_df = spark.range(210).select(
        digits, permute(digits, lit([3, 10, 7]), "key", lit(""))
    )
    inputs, outputs = zip(*pairs_df.collect())
    assert sorted(outputs) == sorted(inputs)
    assert sum(original == permuted for original, permuted in zip(inputs, outputs)) < 6


def test_pseudonyms_preserve_format_and_validity(spark):
    def get_format_mask(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    result = pseudonymize(
        make_documents_df(spark, ["; ".join(PII_TYPE_BY_VALUE)]), "first key"
    ).first()
    assert result["pii_kinds"] == list(PII_TYPE_BY_VALUE.values())
    for (value, kind), pseudonym in zip(
        PII_TYPE_BY_VALUE.items(), result["pseudonymized"].split("; "), strict=True
    ):
        assert pseudonym != value and get_format_mask(pseudonym) == get_format_mask(
            value
        )
        if kind == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        if kind == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(symbol, 36)) for symbol in rotated)) % 97 == 1
    second_pass = pseudonymize(
        make_documents_df(spark, [result["pseudonymized"]]), "first key"
    ).first()
    assert second_pass["pii_kinds"] == result["pii_kinds"]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    texts = [
        "4111-1111-1111-1111",
        "4111111111111111",
        "+1 (202) 555-0143",
        "202.555.0143",
    ]
    texts += [f"{date(1987, 6, 15):{fmt}}" for fmt in formats]
    card, same_card, phone, same_phone, *dates = pseudonyms = pseudonymize_texts(
        spark, texts
    )
    assert extract_digits(card) == same_card and extract_digits(
        phone
    ) == "1" + extract_digits(same_phone)
    assert (
        len({datetime.strptime(value, fmt) for value, fmt in zip(dates, formats)}) == 1
    )
    assert not set(pseudonyms) & set(pseudonymize_texts(spark, texts, key="second key"))


def test_unpadded_hyphenated_and_abbreviated_dates_map_to_same_date(spark):
    formats = {
        "1987-06-15": "%Y-%m-%d",
        "15/6/1987": "%d/%m/%Y",
        "15.6.1987": "%d.%m.%Y",
        "06-15-1987": "%m-%d-%Y",
        "15-06-1987": "%d-%m-%Y",
        "Jun 15, 1987": "%b %d, %Y",
        "15 Jun 1987": "%d %b %Y",
    }
    dates = set(
        map(datetime.strptime, pseudonymize_texts(spark, [*formats]), formats.values())
    )
    assert len(dates) == 1 and datetime(1987, 6, 15) not in dates


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days=n))
        for n in [*range(0, 73_049, 97), 73_048]
    ]
    pseudonyms = pseudonymize_texts(spark, [" ".join(dates)])[0].split()
    assert len(set(pseudonyms)) == len(dates)
    assert all(1900 <= date.fromisoformat(value).year <= 2099 for value in pseudonyms)


def test_invalid_values_are_unchanged(spark):
    invalid = (
        "4111111111111112, 666-12-3456, 2023-02-30, 1899-12-31, 256.1.1.1, 1.2.3.4.5, "
    )
    texts = [
        invalid + "DE00370400440532013000, version 4.0, a@b",
        "1" * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_replaces_all_pii_in_sample_corpus(spark, sample_tables):
    pii_regex = re.compile(r"\b\d{16}\b|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[\w.]+@")
    result = pseudonymized_documents(spark, sample_tables)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    match_count = 0
    for old, new in zip(
        read_document_texts(sample_tables),
        collect_column_by_id(result, "text"),
        strict=True,
    ):
        assert pii_regex.sub("", old) == pii_regex.sub("", new)
        numbers = filter(str.isdigit, pii_regex.findall(old))
        invalid_cards = {
            n for n in numbers if n[0] not in "23456" or not passes_luhn(n)
        }
        assert (
            set(pii_regex.findall(old)) & set(pii_regex.findall(new)) == invalid_cards
        )
        match_count += len(pii_regex.findall(old))
    assert match_count > 50


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), "")
