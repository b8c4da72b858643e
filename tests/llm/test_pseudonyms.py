"""Pseudonymisation is deterministic, one-to-one and format-preserving, and produces valid values."""

import hashlib
import random
import re
from datetime import date, datetime, timedelta

import pytest

from foldwise.llm.corpus import PSEUDONYM_KEY_CONF
from foldwise.llm.jobs import pseudonymised_documents
from foldwise.llm.pseudonyms import pseudonymise, restore
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import load, get_physical_plan


def luhn_checksum(number: str) -> int:
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int(
            "".join(
                str(int(symbol, 36))
                for symbol in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
    )


def card(body: str) -> str:
    return f"{body}{-luhn_checksum(body + '0') % 10}"


def iban(country: str, account: str) -> str:
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def shape(text: str) -> str:
    return re.sub(
        "[à-öø-ÿ]",
        "ä",
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))),
    )


# All PII in this module is synthetic test data.
ACCOUNT_TEMPLATES = {"DE": "{:018}", "GB": " TEST 0000 0000 {:04} 00"}
PHONE_TEMPLATES = (
    "+1 (202) 555-01{:02}",
    "+1 (013) 555-01{:02}",
    "+44 20 7946 09{:02}",
)
PII_SAMPLES = {
    "card": [
        card(body.format(i))
        for i in range(100)
        for body in ("400000000000{:03}", "5100-0000-0000-{:03}")
    ],
    "iban": [
        iban(country, account.format(i))
        for i in range(100)
        for country, account in ACCOUNT_TEMPLATES.items()
    ],
    "social_security": [
        f"{area:03}-01-0001" for area in range(600, 900) if area != 666
    ],
    "ip_address": [f"192.0.{i % 20}.{i}" for i in range(256)],
    "date": [str(date(1999, 12, 1) + timedelta(days)) for days in range(200)]
    + ["1900-01-01", "2099-12-31"],
    "phone": [template.format(i) for i in range(50) for template in PHONE_TEMPLATES],
    "email": [f"Jo.Müller_{i}@mail.example.com" for i in range(200)],
}
PII_VALIDATORS = {
    "card": lambda value: luhn_checksum(value) == 0 and value[0] in "45",
    "iban": lambda value: iban_remainder(value) == 1,
    "social_security": lambda value: re.fullmatch(
        r"(?!000|666|9)...-(?!00)..-(?!0000)....", value
    ),
    "ip_address": lambda value: all(
        str(int(octet) % 256) == octet for octet in value.split(".")
    ),
    "date": lambda value: 1900 <= date.fromisoformat(value).year <= 2099,
    "phone": lambda value: re.match(r"\+44|\+1 \(0|\+1 \([2-9]..\) [2-9]", value),
    "email": lambda value: value.endswith("@mail.example.com"),
}
NON_PII_TEXT = (
    "4000000000000001 DE00000000000000000000 666-12-3456 300.1.2.3 1.2.3.04 1.2.3.4.5 2023-02-30 1850-01-01 "
    f"version 3.14 costs 1200 at 12:30, id{PII_SAMPLES['card'][0]} @handle a@b"
)


def pseudonymise_texts(spark, texts, key: str = "one key") -> list:
    return collect_sorted_by_id(pseudonymise(documents(spark, texts), key))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    """Return pseudonyms by PII type, extracted by span from two documents that list all samples in opposite orders."""
    values = [value for samples in PII_SAMPLES.values() for value in samples]
    texts = [f"😀 {', é '.join(order)}." for order in (values, values[::-1])]
    rows = pseudonymise_texts(spark, texts)
    forward, backward = (
        [(kind, row.text[start:end]) for kind, start, end in row.pii_spans]
        for row in rows
    )
    assert forward == backward[::-1] and [shape(row.text) for row in rows] == list(
        map(shape, texts)
    )
    return {
        kind: [value for detected_kind, value in forward if detected_kind == kind]
        for kind in PII_SAMPLES
    }


@pytest.mark.parametrize("kind", PII_SAMPLES)
def test_pseudonyms_are_valid_unique_and_differ_from_originals(pseudonyms, kind):
    assert all(map(PII_VALIDATORS[kind], pseudonyms[kind])) and len(
        set(pseudonyms[kind])
    ) == len(PII_SAMPLES[kind])
    assert not any(map(str.__eq__, pseudonyms[kind], PII_SAMPLES[kind]))


def test_pseudonymisation_permutes_small_value_space(spark):
    addresses = [f"{i:03}@example.org" for i in range(1000)]
    (row,) = pseudonymise_texts(spark, [" ".join(addresses)])
    assert row.text.split() != addresses == sorted(row.text.split())


def test_restore_with_same_key_recovers_original_texts(spark, sample_dir):
    overlong_phones = ", ".join(f"+1 202 555 01{i:03}" for i in range(100))
    pii_texts = [
        *map(", ".join, PII_SAMPLES.values()),
        overlong_phones,
        "On 03.02.2001 or 02/03/2001.",
    ]
    texts = [
        *pii_texts,
        NON_PII_TEXT,
        *EDGE_CASE_TEXTS,
        *load(sample_dir, "documents").text,
    ]
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert not any(map(str.__eq__, pii_texts, pseudonymised))
    assert [
        row.text
        for row in collect_sorted_by_id(
            restore(documents(spark, pseudonymised), "one key")
        )
    ] == texts


def test_pseudonyms_are_consistent_across_formats(spark):
    variants = [
        "2001-02-03",
        "03.02.2001",
        "02/03/2001",
        "+1 202-555-0100",
        "(202) 555-0100",
    ]
    variants += ["Jo@Example.org", "jo@example.org"]
    iso, dotted, slashed, international, national, upper, lower = (
        row.text for row in pseudonymise_texts(spark, variants)
    )
    assert datetime.fromisoformat(iso) == datetime.strptime(dotted, "%d.%m.%Y")
    assert datetime.fromisoformat(iso) == datetime.strptime(slashed, "%m/%d/%Y")
    assert (
        re.sub(r"\D", "", international) == "1" + re.sub(r"\D", "", national)
        and upper.lower() == lower != variants[-1]
    )


def test_preserves_non_pii_text_and_columns_without_python_udfs_or_shuffle(
    spark, no_docs
):
    texts = [*EDGE_CASE_TEXTS, NON_PII_TEXT, NON_PII_TEXT]
    docs = with_conflicting_columns(
        documents(spark, [*texts, f"{EDGE_CASE_TEXTS[-1]} 192.0.2.1"]),
        "found",
        "pii_spans",
    )
    pseudonymised = pseudonymise(docs, "one key")
    *rows, pii_row = collect_sorted_by_id(pseudonymised)
    assert [(row.text, row.pii_spans, row.found) for row in rows] == [
        (text, [], "mine") for text in texts
    ]
    assert pii_row.text.startswith(EDGE_CASE_TEXTS[-1]) and not pii_row.text.endswith(
        "192.0.2.1"
    )
    assert pseudonymised.columns == docs.columns and not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(pseudonymised)
    )
    assert pseudonymise(no_docs, "one key").collect() == []


def test_job_reads_key_from_spark_conf(spark, as_folder, caplog):
    input_dir = as_folder(documents=documents(spark, PII_SAMPLES["card"][:1]))
    spark.conf.set(PSEUDONYM_KEY_CONF, "one key")
    result_with_key = pseudonymised_documents(spark, input_dir)
    spark.conf.unset(PSEUDONYM_KEY_CONF)
    assert PSEUDONYM_KEY_CONF not in caplog.text
    assert (
        result_with_key.first().text
        != pseudonymised_documents(spark, input_dir).first().text
        and PSEUDONYM_KEY_CONF in caplog.text
    )


def reference_feistel(
    symbols: list[int], radices: list[int], tweak: str, key: str = "one key"
) -> list[int]:
    def sha256_hex(*parts) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    state = list(symbols)
    for round_num in range(1, 11):
        seed = sha256_hex(
            sha256_hex(key),
            tweak,
            len(state),
            round_num,
            ",".join(map(str, state[1 - round_num % 2 :: 2])),
        )
        for i in range(round_num % 2, len(state), 2):
            state[i] = (state[i] + int(sha256_hex(seed, i)[:15], 16)) % radices[i]
    return state


def cards_replaced_by_hand(groups: list[str]) -> str:
    """Pseudonymise cards in a left-to-right scan of four-group windows, skipping a year if a full card could follow."""
    output, remaining = [], list(groups)
    while remaining:
        number = "".join(remaining[:4])
        is_year = remaining[0].startswith("20") and len(remaining) > 4
        if (
            len(number) == 16
            and number[0] in "23456"
            and luhn_checksum(number) == 0
            and not is_year
        ):
            encrypted_digits = reference_feistel(
                list(map(int, number[1:-1])), [10] * 14, f"card|{number[0]}"
            )
            output += re.findall(
                "....", card(number[0] + "".join(map(str, encrypted_digits)))
            )
            remaining = remaining[4:]
        else:
            output.append(remaining.pop(0))
    return " ".join(output)


def test_cards_among_other_numbers_match_reference_and_round_trip(spark):
    rng = random.Random(0)

    def generate_digit_groups() -> list[str]:
        number = (
            card(f"4{rng.randrange(10**14):014}")
            if rng.random() < 0.3
            else f"{rng.randrange(10_000):04}"
        )
        return re.findall("....", number)

    rows = [
        [group for _ in range(size) for group in generate_digit_groups()]
        for size in [*range(1, 60), 1000]
    ]
    rows.append(["4242"] * 999)
    texts = list(map(" ".join, rows))
    pseudonymised = pseudonymise(documents(spark, texts), "one key").cache()
    assert [row.text for row in collect_sorted_by_id(pseudonymised)] == list(
        map(cards_replaced_by_hand, rows)
    )
    assert [
        row.text for row in collect_sorted_by_id(restore(pseudonymised, "one key"))
    ] == texts


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    # All values are synthetic test data.
    cases = [
        ("in 2024 {} was used", "4111 1111 1111 1111"),
        ("{} 100 EUR", "BE68 5390 0754 7034"),
        ("{}T10:00:00Z", "1984-03-07"),
        ("{0}-{0}", "10.1.2.3"),
        ("{0}/{0}", "2020-02-29"),
        ("born {}.", "25/12/1990"),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("{} 24 hours", "+45 20 12 34 56"),
        ("<{}>", "иван@example.org"),
        ("to {}", "山田.Γιώργος.łukasz@example.org"),
    ]
    rows = pseudonymise_texts(
        spark,
        [text for template, value in cases for text in (value, template.format(value))],
    )
    for (template, value), standalone, embedded in zip(cases, rows[::2], rows[1::2]):
        assert standalone.text != value and [
            span[1:] for span in standalone.pii_spans
        ] == [(0, len(value))]
        assert embedded.text == template.format(standalone.text)
    restored = collect_sorted_by_id(
        restore(documents(spark, [row.text for row in rows[::2]]), "one key")
    )
    assert [row.text for row in restored] == [value for _, value in cases]


def test_pseudonyms_are_consistent_for_day_first_dates_and_non_latin_case(spark):
    variants = [
        "1990-12-25",
        "25/12/1990",
        "12/25/1990",
        "1990/12/25",
        "ИВАН@example.org",
        "иван@example.org",
    ]
    *dates, upper, lower = (row.text for row in pseudonymise_texts(spark, variants))
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    dates,
                    ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%Y/%m/%d"],
                )
            )
        )
        == 1
    )
    assert upper.lower() == lower != upper and re.fullmatch(
        "[Ѐ-ѿ]{4}@example.org", lower
    )


def test_unchanged_value_has_no_pii_span(spark):
    assert pseudonymise_texts(spark, ["_@example.org"])[0].pii_spans == []
