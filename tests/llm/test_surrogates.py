"""Tests for replacing PII with surrogates. All names, numbers, addresses and credentials here are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest
import regex

from siftwell.llm import surrogates
from siftwell.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_edge_case_rows, create_documents_df

KEY = b"made up for the tests"

# Each case is (PII kind, preceding text, value).
FORMATTED_PII_CASES = [
    ("email", "write to ", "Ann.Lee7@mail.test"),
    ("email", "", "иван@почта.test"),
    ("phone", "+1 ", "(524) 555-5024"),
    ("phone", "call ", "524.555.5024"),
    ("phone", "+44 ", "20 7946 0958"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "4111111111111111"),
    ("card", "mistyped as ", "4111111111111112"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "", "219-09-9999"),
    ("ipv4", "from ", "192.0.2.44"),
    ("ipv6", "from ", "2001:db8::8a2e:370"),
    ("secret", "AKIA", "MADEUP0TEST0KEY0"),
    ("secret", 'token = "', "00ff11ee22dd33cc"),
    ("secret", "password=", "hunter2hunter"),
]
PERSON_NAME_TEXTS = [
    "Anna Quill met Mr. Stave. Later QUILL left, and Anna wrote to Stave.",
    "Dr. Robert Quill and Mrs Zelda Stave.",
    "Ольга Петрова и Иван Петров.",
    "Η Ελένη Παπαδοπούλου.",
]
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0, on 2024-01-31 at 12:30:45.",
    "Order 1735689600000 of 3.14159 kg; see std::vector and version 1.2.3.4.5.",
    "The token: something that a password protects. Anna Anna went @ home.",
]


def get_format_mask(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", text))
    )


def run_pii_replacement(spark, texts, key=KEY):
    """Replace PII and return (rewritten text, [(kind, surrogate), ...]) for each input text."""
    documents = create_documents_df(
        spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    rows = sorted(
        collect_rows(
            surrogates.replace_personal_data(documents, key).select(
                "doc_id", "text", "entities"
            )
        )
    )
    return [
        (text, [(e["kind"], text[e["start"] : e["end"]]) for e in entities])
        for _, text, entities in rows
    ]


@pytest.fixture(scope="module")
def results(spark):
    texts = (
        [f"🙂 {before}{value}, then." for _, before, value in FORMATTED_PII_CASES]
        + PERSON_NAME_TEXTS
        + PII_FREE_TEXTS
    )
    return dict(
        zip(
            [value for *_, value in FORMATTED_PII_CASES]
            + PERSON_NAME_TEXTS
            + PII_FREE_TEXTS,
            run_pii_replacement(spark, texts),
        )
    )


@pytest.mark.parametrize("kind, before, value", FORMATTED_PII_CASES)
def test_surrogate_is_valid_and_preserves_kind_and_format(results, kind, before, value):
    text, [(actual_kind, surrogate)] = results[value]
    assert (actual_kind, text) == (kind, f"🙂 {before}{surrogate}, then.")
    assert surrogate != value and surrogate.isascii() == value.isascii()
    assert (
        ipaddress.ip_address(surrogate)
        if kind == "ipv6"
        else get_format_mask(surrogate) == get_format_mask(value)
    )
    [(_, _, [mention])] = surrogates.find_mentions(pa.array([text]))
    assert (mention.kind, text[mention.start : mention.end]) == (kind, surrogate)


@pytest.mark.parametrize(
    "spellings",
    [("(524) 555-5024", "524.555.5024"), ("4111 1111 1111 1111", "4111111111111111")],
)
def test_number_format_variants_get_same_surrogate_digits(results, spellings):
    assert len({re.sub(r"\D", "", results[value][1][0][1]) for value in spellings}) == 1


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    def get_given_names(script, gender):
        return surrogates.GIVEN_NAMES[script, gender].split()

    first, second, russian, greek = (
        [name for _, name in results[text][1]] for text in PERSON_NAME_TEXTS
    )
    anna, quill, stave = first[:3]
    assert first == [anna, quill, stave, quill.upper(), anna, stave] and second[
        1::2
    ] == [quill, stave]
    assert len({anna, quill, stave, "Anna", "Quill", "Stave"}) == 6
    assert (
        anna in get_given_names("LATIN", "female")
        and second[0] in get_given_names("LATIN", "male")
        and second[2].endswith("a")
    )
    assert russian[0] in get_given_names("CYRILLIC", "female") and russian[
        2
    ] in get_given_names("CYRILLIC", "male")
    assert regex.fullmatch(
        r"\p{Cyrillic}+ова \p{Cyrillic}+ов", f"{russian[1]} {russian[3]}"
    )
    assert greek[0] in get_given_names("GREEK", "female") and regex.fullmatch(
        r"\p{Greek}+ου", greek[1]
    )


def test_pii_free_texts_are_unchanged(results):
    assert [results[text] for text in PII_FREE_TEXTS] == [
        (text, []) for text in PII_FREE_TEXTS
    ]


def test_surrogates_are_deterministic_per_key(spark, results):
    assert (
        run_pii_replacement(spark, PERSON_NAME_TEXTS[:1])
        == [results[PERSON_NAME_TEXTS[0]]]
        != run_pii_replacement(spark, PERSON_NAME_TEXTS[:1], b"another key")
    )


def test_no_surrogate_collisions_in_dense_value_space(spark, settings):
    """The input uses a seventh of all addresses in this format, so many surrogates collide on the first attempt."""
    addresses = [
        ".".join(str(number)) for number in range(1111, 2400) if "0" not in str(number)
    ]
    with settings({BROADCAST_LIMIT_SETTING: "-1"}):
        pairs = [
            text.split()
            for text, _ in run_pii_replacement(
                spark, [f"{address} {addresses[0]}" for address in addresses]
            )
        ]
    per_doc_surrogates, shared_surrogates = map(set, zip(*pairs))
    assert (
        len(per_doc_surrogates) == len(addresses)
        and per_doc_surrogates.isdisjoint(addresses)
        and shared_surrogates == {pairs[0][0]}
    )
    assert ipaddress.ip_address(
        surrogates.generate_surrogate(KEY, "ipv4", "216.201.202.129", attempt=20)
    )
    assert [
        len(surrogates.generate_surrogate(KEY, "ssn", "219099999", attempt))
        for attempt in (20, 64)
    ] == [9, 10]


def test_replaces_all_pii_in_sample_and_preserves_other_text(spark, sample):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|\d{16}|(?:\d+\.){3}\d+|AKIA\w{16}|[0-9a-f]{18,}"
    )
    actual = dict(
        collect_rows(
            surrogates.surrogate_texts(spark, sample.path).select("doc_id", "text")
        )
    )
    assert sum(bool(pii_pattern.search(row["text"])) for row in sample.documents) > 50
    for row in sample.documents:
        pii_values, text = pii_pattern.findall(row["text"]), actual[row["doc_id"]]
        assert len(text) == len(row["text"]) and not any(
            value in text for value in pii_values
        )
        assert pii_values or text == row["text"]


def test_edge_cases_and_empty_input_pass_through(spark):
    documents = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            {"text": "a@" * 50_000 + "1." * 50_000 + "token" * 20_000},
        ],
    )
    actual = surrogates.replace_personal_data(documents, KEY)
    assert actual.columns == documents.columns
    assert_same_rows(
        collect_rows(actual.drop("entities")), collect_rows(documents.drop("entities"))
    )
    assert surrogates.replace_personal_data(documents.limit(0), KEY).collect() == []


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Dunstan Okoro met Ingrith Mehlhorn, and Okoro left.",
            "Dunstan Okoro Ingrith Mehlhorn Okoro",
        ),
        ("Signed: JOHN QUILL", "JOHN QUILL"),
        ("Mr. Ludolf van Stavenhoven plays.", "Ludolf Stavenhoven"),
        ("你好，王小伟先生。我认识王小伟。", "王小伟 王小伟"),
        ("قال السيد سمير حداد.", "سمير حداد"),
        ("Иван Петров ушёл. Ивана Петрова нет.", "Иван Петров Ивана Петрова"),
        ("Mr. White left the White House, said White.", "White White"),
        (
            "The Supreme Court said so, and Acme Rubber Company replied. Then Quill said no.",
            "",
        ),
        ("Order number 4111111111111112, or call 555 123 4567.", "555 123 4567"),
    ],
)
def test_detects_full_names_without_false_positives(text, expected):
    mentions = [
        mention
        for *_, doc_mentions in surrogates.find_mentions(pa.array([text]))
        for mention in doc_mentions
    ]
    assert (
        " ".join(text[mention.start : mention.end] for mention in mentions) == expected
    )


def test_infers_gender_from_titles_across_corpus_and_preserves_inflection(spark):
    texts = [
        "Mrs Zelda Stave",
        "Dr. Zelda Stave",
        "Mrs Jean Quill",
        "Иван Петров, у Петрова",
        "王小伟先生",
    ]
    mrs_zelda, dr_zelda, mrs_jean, russian, han = (
        [name for _, name in entities]
        for _, entities in run_pii_replacement(spark, texts)
    )
    assert (
        mrs_zelda == dr_zelda
        and mrs_zelda[0].endswith("na")
        and mrs_jean[0].endswith("na")
    )
    assert (
        russian[2] == russian[1] + "а"
        and regex.fullmatch(r"\p{Han}{3}", han[0])
        and han != ["王小伟"]
    )
