import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from tastemap.llm import feistel
from tastemap.llm.pseudonyms import pseudonymize
from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import rows

# All values below are synthetic or are published examples from the relevant standards.
SECRET = "made up for the test"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("social_security", "078-05-1120"),
    ("ip_address", "192.0.2.55"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "February 29, 1984"),
    ("email", "Zoé.Doe7@mail3.example.com"),
    ("hex_secret", "0123456789abcdef" * 2),
    ("hex_secret", "0123456789ABCDEF" * 2),
]
INVALID_PII = (
    "4111111111111112, GB83 WEST 1234 5698 7654 32, 666-05-1120, 256.1.1.1, 1.2.3.4.5, 1983-02-29, "
    "1850-01-01, 0.4111111111111111, x4111111111111111, version 4.0, a@b, 42"
)


@pytest.fixture(scope="module")
def docs(spark):
    input_rows = [
        (i, f"see ({value})%% now.") for i, (_, value) in enumerate(VALID_PII)
    ]
    long_text = (
        f"{generate_text(0, 20_000)} 4111111111111111 4111111111111111 1984-02-29T10:00"
    )
    return documents(
        spark, [*input_rows, (50, INVALID_PII), (51, long_text), *odd_rows(100)]
    )


@pytest.fixture(scope="module")
def cleaned(docs):
    return {row.doc_id: row for row in pseudonymize(docs, SECRET, "kinds").collect()}


@pytest.fixture(scope="module")
def new(cleaned):
    return {value: cleaned[i].text[5:-8] for i, (_, value) in enumerate(VALID_PII)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_valid_pii_and_preserves_format(cleaned, new):
    for i, (kind, value) in enumerate(VALID_PII):
        assert cleaned[i].kinds == [kind]
        assert cleaned[i].text == f"see ({new[value]})%% now." and new[value] != value
        if "February" not in value:
            assert re.sub(r"\w", "x", new[value]) == re.sub(r"\w", "x", value)


def test_pseudonyms_pass_checksum_and_format_validation(new):
    for card in ("4111111111111111", "3782-822463-10005"):
        reversed_digits = enumerate(map(int, extract_digits(new[card])[::-1]))
        assert (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in reversed_digits) % 10 == 0
        )
    iban = new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(new["192.0.2.55"])
    assert re.fullmatch(
        r"[A-Z]\w\w\.[A-Z]\w\w\d@\w{4}\d\.\w{7}\.com", new[VALID_PII[12][1]]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(cleaned, new):
    card = new["4111111111111111"]
    date = datetime.date.fromisoformat(new["1984-02-29"])
    assert extract_digits(new["4111 1111 1111 1111"]) == card
    assert extract_digits(new["+1 (202) 555-0143"]) == "1" + extract_digits(
        new["202-555-0143"]
    )
    assert new["29.02.1984"] == f"{date:%d.%m.%Y}"
    assert new["February 29, 1984"] == f"{date:%B} {date.day}, {date.year}"
    assert cleaned[51].text == f"{generate_text(0, 20_000)} {card} {card} {date}T10:00"


def test_text_without_valid_pii_is_unchanged(docs, cleaned):
    assert (cleaned[50].text, cleaned[50].kinds) == (INVALID_PII, [])
    non_pii_docs = docs.filter("doc_id IS NULL OR doc_id >= 100")
    assert pseudonymize(non_pii_docs, SECRET).collect() == non_pii_docs.collect()
    assert pseudonymize(docs.limit(0), SECRET).isEmpty()


def test_pseudonymization_is_reversible_only_with_correct_secret(spark, cleaned):
    pseudonymized = documents(
        spark, [(i, cleaned[i].text) for i in range(len(VALID_PII))]
    )
    for secret, should_restore in ((SECRET, True), ("another", False)):
        texts = rows(
            pseudonymize(pseudonymized, secret, reverse=True), "doc_id", "text"
        )
        assert {text[5:-8] == VALID_PII[i][1] for i, text in texts} == {should_restore}


def test_feistel_network_permutes_its_domain(spark):
    symbols = F.array(*(F.col("id") % radix for radix in (7, 10, 3)))
    permuted = feistel.permute(symbols, F.lit([7, 10, 3]), F.lit("made-up key"))
    before, after = zip(*spark.range(210).select(symbols, permuted).collect())
    assert before != after and sorted(before) == sorted(after)
