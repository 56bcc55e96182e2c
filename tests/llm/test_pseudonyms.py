"""Test that pseudonyms are format-preserving, consistent and reversible. All PII and keys are fake."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from fevertrace.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_appends_columns,
    to_multiset,
    documents,
    in_order,
    prose,
    create_docs_from_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

KEY = "made-up key"
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "41111111111111111111111",
        "x4111111111111111",
        "0.4111111111111111",
    ),
    *("000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"),
    *(
        "2021-02-29",
        "2020-13-01",
        "31.04.2020",
        "1899-12-31",
        "2100-01-01",
        "0000-00-00",
    ),
    *("256.1.1.1", "1.2.3.04", "1.2.3.4.5", "4.0", "+12 34", "..@example.org", "a@b"),
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall("[0-9]", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def generate_fake_pii(kind, rng):
    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randint(0, 9)), template)

    if kind == "card":
        prefix = fill_digits(
            rng.choice(["4##############", "5###-####-####-###", "37## ###### ####"])
        )
        return next(filter(passes_luhn, (prefix + digit for digit in "0123456789")))
    if kind == "ssn":
        area = rng.choice([1, 665, 667, 899])
        return f"{area:03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
    if kind == "date":
        return str(
            date(1900, 1, 1) + timedelta(rng.choice([0, 73_048, rng.randrange(73_049)]))
        )
    if kind == "ipv4":
        return str(IPv4Address(rng.getrandbits(32)))
    if kind == "phone":
        return fill_digits(
            rng.choice(["+1 (###) 555-####", "###-555-####", "+49 ## #### ####"])
        )
    return fill_digits(f"{prose(rng.random(), 1).title()}.##@mail.example.org")


PSEUDONYM_VALIDATORS = {
    "card": lambda old, new: passes_luhn(new) and old[0] == new[0],
    "ssn": lambda _, new: re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", new),
    "date": lambda _, new: 1900 <= date.fromisoformat(new).year <= 2099,
    "ipv4": lambda _, new: IPv4Address(new),
    "phone": lambda old, new: old[:-8] == new[:-8],
    "email": lambda _, new: new.endswith("@mail.example.org"),
}


def pseudonymise_values(spark, values, key=KEY, kinds=None):
    return in_order(
        pseudonymise(create_docs_from_texts(spark, values), key, kinds), "text"
    )


@pytest.mark.parametrize("kind", PSEUDONYM_VALIDATORS)
def test_pseudonyms_are_valid_unique_and_format_preserving(spark, kind):
    rng = random.Random(kind)
    values = sorted({generate_fake_pii(kind, rng) for _ in range(300)})
    pairs = list(zip(values, pseudonymise_values(spark, values), strict=True))
    assert all(
        PSEUDONYM_VALIDATORS[kind](old, new) and shape(old) == shape(new)
        for old, new in pairs
    )
    assert len({new for old, new in pairs if new != old}) == len(values)


def test_mapping_is_a_permutation_of_a_small_domain(spark):
    values = [f"{number:03}@example.org" for number in range(1000)]
    result = pseudonymise_values(spark, values)
    assert sorted(result) == values
    assert (
        sum(prev[0] == curr[0] for prev, curr in zip(result, result[1:], strict=False))
        < 150
    )


def test_round_trip_restores_original_text(spark):
    rng = random.Random(0)

    def generate_fragment():
        value = generate_fake_pii(rng.choice(list(PSEUDONYM_VALIDATORS)), rng)
        return rng.choice(
            [value, value, rng.choice(INVALID_IDENTIFIERS), "é"]
        ) + rng.choice(" \n,.-(/")

    docs = create_docs_from_texts(
        spark, ["".join(generate_fragment() for _ in range(12)) for _ in range(300)]
    )
    pseudonymised_df = pseudonymise(docs, KEY)
    unchanged = to_multiset(pseudonymised_df.select("text")) & to_multiset(
        docs.select("text")
    )
    assert len(unchanged) == pseudonymised_df.where("n_replaced = 0").count() < 15
    assert in_order(depseudonymise(pseudonymised_df, KEY), "text") == in_order(
        docs, "text"
    )


def test_pseudonym_is_consistent_across_documents_and_formats(spark):
    cards = ["4111111111111111", "Card 4111 1111 1111 1111.", "(4111-1111-1111-1111)"]
    phones = ["+1 (212) 555-0147", "212.555.0147", "+12125550147"]
    date_formats = ["%Y-%m-%d", "born %d.%m.%Y.", "%m/%d/%Y"]
    result = pseudonymise_values(
        spark, [*cards, *phones, *map(date(1984, 2, 29).strftime, date_formats)]
    )
    digits = [re.sub("[^0-9]", "", text) for text in result]
    assert len(set(digits[:3])) == len({number[-10:] for number in digits[3:6]}) == 1
    assert len(set(map(datetime.strptime, result[6:], date_formats))) == 1
    assert pseudonymise_values(spark, cards[:1], "another made-up key") != result[:1]


def test_replaces_values_inside_timestamps_and_cidr_blocks(spark):
    standalone = pseudonymise_values(spark, ["2020-03-04", "10.20.30.40"])
    result = pseudonymise_values(spark, ["2020-03-04T10:30", "10.20.30.40/24"])
    assert result == [f"{standalone[0]}T10:30", f"{standalone[1]}/24"]


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    result = in_order(
        pseudonymise(create_docs_from_texts(spark, INVALID_IDENTIFIERS), KEY),
        "text",
        "n_replaced",
    )
    assert result == [(value, 0) for value in INVALID_IDENTIFIERS]
    (text,) = pseudonymise_values(spark, ["2020-03-04 10.20.30.40"], kinds=["ipv4"])
    assert text.startswith("2020-03-04 ") and not text.endswith("10.20.30.40")


def test_edge_case_rows_conflicting_columns_and_empty_table(spark):
    long_text = f"{prose(1, 60_000)} {'7' * 50_000} {'10.20.30.40 ' * 499}{'x' * 50_000}@example.org"
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (950, long_text)]), "n_replaced"
    )
    result = pseudonymise(docs, KEY)
    assert_appends_columns(result, docs, "text", "n_replaced")
    assert to_multiset(
        result.where("n_replaced = 0").select("doc_id", "text")
    ) == to_multiset(row[:2] for row in EDGE_CASE_ROWS)
    text, n_replaced = in_order(result, "text", "n_replaced")[-1]
    assert (len(text), n_replaced, "10.20.30.40" in text) == (
        len(long_text),
        500,
        False,
    )
    assert pseudonymise(create_docs_from_texts(spark, []), KEY).collect() == []


def test_rejects_empty_key_and_invalid_kinds(spark):
    for key, kinds in [("", None), (KEY, []), (KEY, ["card", "name"])]:
        with pytest.raises(ValueError, match="key"):
            pseudonymise(create_docs_from_texts(spark, []), key, kinds)


def test_plan_has_no_python_udf_or_shuffle(spark, larger_dir):
    plan = get_physical_plan(
        pseudonymise(spark.read.parquet(f"{larger_dir}/documents.parquet"), KEY)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
