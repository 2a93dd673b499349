"""All numbers, dates, addresses and secrets in these tests are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lendsight.llm.feistel import permute
from lendsight.llm.pseudonyms import SECRET_CONF_KEY, pseudonymize, get_session_secret
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, random_text
from tests.support import assert_same_rows

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
PHONES = ["+1 (202) 555-0143", "202-555-0143", "1.202.555.0143", "+44 20 7946 0958"]
IBANS = [
    "GB82WEST12345698765432",
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
]
IP_ADDRESSES = ["192.0.2.17", "203.0.113.255", "010.001.2.3"]
OTHER_PII = ["219-09-9999", "Jo.Doe+7@mail.example.com"]
DATES = {
    "1984-02-29": "%Y-%m-%d",
    "02/29/1984": "%m/%d/%Y",
    "29.02.1984": "%d.%m.%Y",
    "February 29, 1984": "%B %d, %Y",
    "29 February 1984": "%d %B %Y",
}
VALID_PII = [*CARDS, *PHONES, *IBANS, *IP_ADDRESSES, *OTHER_PII, *DATES]
NON_PII = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "256.1.1.1",
        "1.2.3.4.5",
        "666-12-3456",
    ),
    *(
        "2023-02-29",
        "version 4.0",
        "a4111111111111111",
        "0.4111111111111111",
        "+12 apples",
        "a@b",
    ),
]


def collect_texts(df):
    return [row.text for row in sorted(df.collect())]


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonym(spark):
    rows = enumerate(f"é ({value}), then" for value in VALID_PII + NON_PII)
    pseudonymized = collect_texts(
        pseudonymize(make_documents_df(spark, rows), "secret")
    )
    return {
        value: text[3:-7]
        for value, text in zip(VALID_PII + NON_PII, pseudonymized, strict=True)
    }


def test_replaces_only_valid_pii(pseudonym):
    assert [value for value in pseudonym if pseudonym[value] != value] == VALID_PII


def test_pseudonyms_preserve_format(pseudonym):
    def get_format(value):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))

    for value in CARDS + PHONES + IBANS + IP_ADDRESSES + OTHER_PII:
        assert get_format(pseudonym[value]) == get_format(value)
    assert pseudonym[PHONES[-1]].startswith("+44")


def test_pseudonyms_are_valid(pseudonym):
    for card in CARDS:
        digits = [int(digit) for digit in reversed(extract_digits(pseudonym[card]))]
        assert (
            sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]])
            % 10
            == 0
        )
    for iban in IBANS:
        normalized = pseudonym[iban].replace(" ", "")
        assert (
            int(
                "".join(
                    str(int(symbol, 36)) for symbol in normalized[4:] + normalized[:4]
                )
            )
            % 97
            == 1
        )
    for address in IP_ADDRESSES[:2]:
        ipaddress.IPv4Address(pseudonym[address])


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    for variants in (CARDS[:3], PHONES[:3], IBANS[:2]):
        assert len({extract_digits(pseudonym[value])[-10:] for value in variants}) == 1
    assert (
        len({datetime.strptime(pseudonym[value], DATES[value]) for value in DATES}) == 1
    )


def test_pseudonyms_depend_on_secret_and_are_reversible(spark, pseudonym):
    dates_text = " ".join(
        str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73_049, 397)
    )
    texts = [
        " ".join(CARDS[:1] + IP_ADDRESSES + PHONES[:1] + OTHER_PII),
        "; ".join(VALID_PII + NON_PII),
        dates_text,
    ]
    documents = make_documents_df(spark, enumerate(texts))
    pseudonymized = collect_texts(pseudonymize(documents, "secret"))
    assert pseudonymized[0] == " ".join(
        map(pseudonym.get, CARDS[:1] + IP_ADDRESSES + PHONES[:1] + OTHER_PII)
    )
    assert not set(pseudonymized) & set(
        collect_texts(pseudonymize(documents, "another"))
    )
    restored_df = pseudonymize(
        make_documents_df(spark, enumerate(pseudonymized)), "secret", inverse=True
    )
    assert collect_texts(restored_df) == texts


def test_feistel_network_permutes_mixed_radix_domain(spark):
    symbols = F.array(F.col("id") % 3, F.col("id") % 10, F.col("id") % 7)
    rows = (
        spark.range(210)
        .select(symbols, permute(symbols, F.lit([3, 10, 7]), F.lit("key")))
        .collect()
    )
    assert sorted(permuted for _, permuted in rows) == sorted(
        original for original, _ in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 10


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, pseudonym, written_plans, tmp_path
):
    card = CARDS[0]
    long_text = random_text(200_000, 1)
    rows = [
        (None, card),
        (None, card),
        (1, None),
        (2, ""),
        (3, f"{long_text} {card}"),
        (4, "7" * 99_999),
    ]
    documents = make_documents_df(spark, rows, [*CONFLICTING_COLUMNS, "n_pseudonyms"])
    result = pseudonymize(documents, "secret")
    assert_same_rows(
        result,
        [
            (
                doc_id,
                text and text.replace(card, pseudonym[card]),
                *CONFLICTING_COLUMNS,
                count,
            )
            for (doc_id, text), count in zip(rows, [1, 1, 0, 0, 1, 0], strict=True)
        ],
    )
    assert pseudonymize(make_documents_df(spark, []), "secret").collect() == []
    result.write.parquet(f"{tmp_path}/result")
    assert not re.search("Python|Pandas|Arrow|Exchange", "".join(written_plans))


def test_warns_when_secret_is_missing(spark, configure):
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_session_secret(spark)
    configure(SECRET_CONF_KEY, "mine")
    assert get_session_secret(spark) == "mine"
