"""Splitting hot keys preserves all matches and limits the candidate count. All terms and addresses are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwell.functions import spelling
from siftwell.operators import crowds, dictionary
from siftwell.operators.dictionary import candidate_terms, passing_terms
from siftwell.sources.dictionary import PersistedDictionary
from tests.brute_force import basics as b
from tests.compare import assert_same_rows, collect_rows
from tests.test_dictionary import (
    compute_expected_matches,
    create_predicates_df,
    create_tokens_df,
)
from tests.test_scale import NO_BROADCASTS
from tests.test_written_dictionary import build_test_index, create_named_objects_df


def generate_single_edits(word, char):
    for position in range(len(word) + 1):
        prefix, suffix = word[:position], word[position:]
        yield from (
            prefix + char + suffix,
            prefix + char + suffix[1:],
            prefix + suffix[1:],
            prefix + suffix[1::-1] + suffix[2:],
        )


def test_misspellings_share_join_key_with_remainders_within_edit_distance(spark):
    pairs = set()
    for term in ("abcdefg🙂ijk"[:length] for length in range(12)):
        for word in set(generate_single_edits(term, "x")):
            pairs |= {
                (term, term, 0),
                (term, word, 1),
                *((term, variant, 2) for variant in generate_single_edits(word, "y")),
            }
    term, word, key_index, edit_pattern = map(F.col, ("term", "word", "number", "way"))
    remainders_df = (
        spark.createDataFrame(
            pa.table(dict(zip(["term", "word", "edits"], zip(*pairs))))
        )
        .repartition(8)
        .withColumn("number", F.explode(F.lit(list(range(spelling.NUM_SEGMENT_KEYS)))))
        .withColumn("way", F.explode(spelling.edit_patterns(F.col("edits"))))
        .where(
            spelling.segment_key(term, key_index)
            == spelling.fuzzy_join_key(word, edit_pattern)
        )
        .select(
            term,
            word,
            "edits",
            spelling.segment_remainder(term, key_index),
            spelling.fuzzy_key_remainder(word, edit_pattern),
        )
    )
    assert {
        row[:3]
        for row in set(collect_rows(remainders_df))
        if b.edits(*row[3:]) <= row[2]
    } == pairs


@pytest.mark.parametrize("changed", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_hot_key_splitting_with_low_threshold_matches_brute_force(
    spark, settings, monkeypatch, changed
):
    monkeypatch.setattr(crowds, "_FEW_PAIRS", 40)
    monkeypatch.setattr(crowds, "_PAIRS_PER_KEY", 0)
    rng = random.Random(3)
    stems = ["".join(rng.choices("ab🙂", k=rng.randrange(7))) for _ in range(100)]
    terms = [
        template.format(stem[:3], stem[3:])
        for template, stem in product(["{}{}", "{}{}@ab.ba", "{}-abba-{}"], stems)
    ]
    predicates = [
        {"expression": "(aab|b🙂).*(ab@|🙂-).*"},
        {"wildcard": "*"},
        {"resembles": "", "edits": 2},
    ]
    for i, term in enumerate(terms[::5]):
        word = term
        for _ in range(i % 3):
            word = rng.choice(list(generate_single_edits(word, "a")))
        pattern = "".join(rng.choice([char] * 5 + ["*", "?"]) for char in term)
        predicates += [{"resembles": word, "edits": i % 3}, {"wildcard": pattern}]
    tokens_df = create_tokens_df(spark, [*terms, None]).union(
        create_tokens_df(spark, terms, tenant="other")
    )
    with settings(changed):
        matches = collect_rows(
            passing_terms(tokens_df, create_predicates_df(spark, predicates)).select(
                "test", "term"
            )
        )
    assert_same_rows(matches, compute_expected_matches(predicates, terms))


def test_hot_key_splitting_preserves_matches_in_persisted_dictionary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowds, "_FEW_PAIRS", 200)
    monkeypatch.setattr(crowds, "_PAIRS_PER_KEY", 0)
    rng = random.Random(6)
    terms = [
        "".join(rng.choices("abc", k=7)) + suffix
        for suffix in ("@ab.example", "/path" * 13) * 100
    ]
    predicates = [{"resembles": term[1:], "edits": 2} for term in terms[:50]]
    predicates += [{"wildcard": f"*{term[:3]}*{term[3:9]}*"} for term in terms]
    persisted_dictionary = PersistedDictionary(
        build_test_index(create_named_objects_df(spark, terms), tmp_path)
    )
    matches_df = passing_terms(
        persisted_dictionary,
        create_predicates_df(spark, predicates).withColumn("field", F.lit("name")),
    )
    assert_same_rows(
        collect_rows(matches_df.select("test", "term")),
        compute_expected_matches(predicates, terms),
    )


def candidates_per_test(spark, terms, predicates):
    return candidate_terms(
        create_tokens_df(spark, terms), create_predicates_df(spark, predicates)
    ).count() / len(predicates)


def test_prunes_fuzzy_candidates_with_long_common_prefix_infix_or_suffix(
    spark, monkeypatch
):
    rng = random.Random(4)
    templates = [
        "{}{}@customers.mail.example.org",
        "https://example.org/people/{}{}",
        "{}-one-and-the-same-{}",
    ]
    fragment_pairs = (
        ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(2)]
        for _ in range(12_000)
    )
    terms = [
        templates[i % 3].format(*fragments)
        for i, fragments in enumerate(fragment_pairs)
    ]
    predicates = [{"resembles": word, "edits": 2} for word in terms[:600]]
    pruned_avg = candidates_per_test(spark, terms, predicates)
    monkeypatch.setattr(dictionary, "_FEW_TESTS", 10 * len(predicates))
    assert pruned_avg < candidates_per_test(spark, terms, predicates) / 50


def test_prunes_numeric_wildcard_candidates_when_all_ngrams_are_common(
    spark, monkeypatch
):
    rng = random.Random(5)
    terms = ["".join(rng.choices("01234", k=12)) for _ in range(20_000)]
    predicates = [
        {"wildcard": f"*{term[1:5]}*{term[7:11]}*"} for term in terms[:10_000]
    ]
    pruned_avg = candidates_per_test(spark, terms, predicates)
    monkeypatch.setattr(dictionary, "_FEW_TESTS", 10 * len(predicates))
    assert pruned_avg < candidates_per_test(spark, terms, predicates) / 8


def test_hot_key_is_not_split_when_two_edits_can_replace_entire_term(spark):
    terms = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=2)]
    predicates_df = create_predicates_df(
        spark, [{"resembles": f"{term}z", "edits": 2} for term in terms]
    )
    assert (
        candidate_terms(create_tokens_df(spark, terms), predicates_df)
        .distinct()
        .count()
        == len(terms) ** 2
    )
