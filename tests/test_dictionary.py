"""Compare pattern, fuzzy and range lookups with brute force and check candidate counts. All terms are synthetic."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from siftwell.operators import dictionary
from siftwell.operators.dictionary import (
    candidate_terms,
    passing_terms,
    find_range_candidates,
    terms_in_ranges,
)
from siftwell.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.brute_force import basics as b
from tests.compare import assert_same_rows, collect_rows
from tests.test_scale import NO_BROADCASTS, NO_COALESCING

PREDICATE_COLUMNS = ["wildcard", "expression", "resembles", "at_least", "below"]


def create_tokens_df(spark, terms, tenant="t"):
    terms_df = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))
    return terms_df.withColumns({"tenant": F.lit(tenant), "field": F.lit("f")})


def create_predicates_df(spark, predicates):
    column_types = {
        **dict.fromkeys(PREDICATE_COLUMNS, pa.string()),
        "edits": pa.int32(),
    }
    used_columns = {
        name: dtype
        for name, dtype in column_types.items()
        if any(name in predicate for predicate in predicates)
    }
    schema = pa.schema(
        {
            "test": pa.int64(),
            "tenant": pa.string(),
            "field": pa.string(),
            **used_columns,
        }
    )
    rows = [
        {"test": i, "tenant": "t", "field": "f", **predicate}
        for i, predicate in enumerate(predicates)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def matches_predicate(predicate, term):
    if "wildcard" in predicate:
        return b.wildcard(predicate["wildcard"])(term)
    if "expression" in predicate:
        return regex.fullmatch(predicate["expression"], term, regex.S)
    if "resembles" in predicate:
        return (
            b.close(predicate["resembles"], term)
            and b.edits(predicate["resembles"], term) <= predicate["edits"]
        )
    return (predicate["at_least"] or "") <= term and (
        predicate["below"] is None or term < predicate["below"]
    )


def compute_expected_matches(predicates, terms):
    return [
        (i, term)
        for i, predicate in enumerate(predicates)
        for term in set(terms) - {None}
        if matches_predicate(predicate, term)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(1)
    return sorted(
        {
            "".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(5, 10)))
            for _ in range(20_000)
        }
    )


@pytest.mark.parametrize("changed", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_pattern_and_fuzzy_lookups_match_brute_force(spark, settings, changed):
    rng = random.Random(2)
    terms = [
        "".join(rng.choices("aab🙂*?\\\x02\x03\n", k=rng.randrange(7)))
        for _ in range(400)
    ]
    terms += [None, "a" * 900]
    predicates = [
        {"wildcard": "".join(rng.choices("aab🙂**?\\\x03", k=rng.randrange(7)))}
        for _ in range(150)
    ]
    predicates += [{"wildcard": "a*" * 200}, {"wildcard": "?" * 900}]
    expressions = [
        "",
        ".*",
        "(a|b🙂)+.?",
        "[ab]{2}(a|.*b)",
        "(aab)?[^a]",
        "a[*?\\\\].*",
        "(a|b)" * 5,
        "a{900}",
    ]
    predicates += [{"expression": expression} for expression in expressions]
    predicates += [
        {"resembles": word, "edits": i % 3}
        for i, word in enumerate(["", "", "", *terms[:60]])
    ]
    tokens_df = create_tokens_df(spark, terms).union(
        create_tokens_df(spark, ["ab", "zzz"], tenant="other")
    )
    with settings(changed):
        matches = collect_rows(
            passing_terms(tokens_df, create_predicates_df(spark, predicates)).select(
                "test", "term"
            )
        )
    assert_same_rows(matches, compute_expected_matches(predicates, terms))


def test_pattern_candidates_are_limited_to_terms_with_rarest_ngram(spark, vocabulary):
    terms = [f"{word}.common" for word in vocabulary]
    predicates = [
        {"wildcard": "*abc*"},
        {"wildcard": "*abc*.common"},
        {"wildcard": "??ab*"},
    ]
    predicates += [
        {"expression": ".*(abc|de[fg]).+"},
        {"wildcard": "*abc*xyz*"},
        {"wildcard": "ab*?"},
    ]
    candidates = b.group_by(
        collect_rows(
            candidate_terms(
                create_tokens_df(spark, terms), create_predicates_df(spark, predicates)
            )
        ),
        lambda row: row[0],
    )
    for i, ngram_regex in enumerate(["abc", "abc", "ab", "abc|def|deg", "xyz", "^ab"]):
        assert {row[-1] for row in candidates[i]} == {
            term for term in terms if regex.search(ngram_regex, term)
        }
        assert len(candidates[i]) < 0.02 * len(terms)


def test_fuzzy_lookup_is_selective_despite_common_prefix(spark, vocabulary):
    terms = [
        f"user-{word}{suffix}" for word, suffix in zip(vocabulary, reversed(vocabulary))
    ] + vocabulary
    predicates = [{"resembles": word, "edits": 2} for word in terms[::400]]
    candidate_counts = Counter(
        row[0]
        for row in collect_rows(
            candidate_terms(
                create_tokens_df(spark, terms), create_predicates_df(spark, predicates)
            )
        )
    )
    assert len(candidate_counts) == len(
        predicates
    ) and candidate_counts.total() < 0.002 * len(terms) * len(predicates)


def test_range_lookups_match_brute_force(spark, settings, monkeypatch):
    monkeypatch.setattr(dictionary, "TERMS_PER_BUCKET", 4)
    monkeypatch.setattr(dictionary, "_BUCKETS_PER_STRETCH", 3)
    terms = [
        "".join(chars)
        for length in range(4)
        for chars in product("\0a￿🙂", repeat=length)
    ] * 2 + [None]
    bounds = [None, "", "\0", "a", "a\0", "b", "￿", "🙂", "🙂🙂🙂🙂"]
    predicates = [
        {"at_least": low, "below": high} for low, high in product(bounds, bounds)
    ]
    tokens_df = (
        create_tokens_df(spark, terms)
        .union(create_tokens_df(spark, ["a"], "s"))
        .union(create_tokens_df(spark, ["a"], "u"))
    )
    with settings(NO_COALESCING):
        matches = collect_rows(
            terms_in_ranges(tokens_df, create_predicates_df(spark, predicates)).select(
                "test", "term"
            )
        )
    assert_same_rows(matches, compute_expected_matches(predicates, terms))


def test_range_join_prunes_buckets_and_balances_tenant_across_partitions(
    spark, settings, vocabulary
):
    """A third of the ranges target the same few terms to simulate skew."""
    starts = [
        random.Random(i).randrange(len(vocabulary) - 20) if i % 3 else 640
        for i in range(3000)
    ]
    predicates = [
        {"at_least": vocabulary[start], "below": vocabulary[start + 20]}
        for start in starts
    ]
    with settings(NO_BROADCASTS | NO_COALESCING):
        candidates_df = find_range_candidates(
            create_tokens_df(spark, vocabulary), create_predicates_df(spark, predicates)
        )
        pairs = collect_rows(candidates_df.select("test", F.spark_partition_id()))
    assert (
        max(Counter(predicate_id for predicate_id, _ in pairs).values())
        <= 2 * dictionary.TERMS_PER_BUCKET
    )
    partition_sizes = Counter(partition_id for _, partition_id in pairs)
    assert len(partition_sizes) >= 8 and max(partition_sizes.values()) < 0.25 * len(
        pairs
    )


def test_empty_terms_or_predicates_return_no_matches(spark):
    predicates_df = create_predicates_df(
        spark, [{"wildcard": "*", "at_least": None, "below": None}]
    )
    tokens_df = create_tokens_df(spark, ["a"])
    for lookup in (passing_terms, terms_in_ranges):
        assert (
            lookup(tokens_df.limit(0), predicates_df).count()
            == lookup(tokens_df, predicates_df.limit(0)).count()
            == 0
        )


def test_prunes_keyed_terms_when_predicates_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    captured_dfs = []
    original_keyed_terms = dictionary._keyed_terms
    monkeypatch.setattr(
        dictionary,
        "_keyed_terms",
        lambda *args: captured_dfs.append(original_keyed_terms(*args))
        or captured_dfs[-1],
    )
    term = F.md5(F.col("id").cast("string"))
    field = F.when(F.col("id") < 1000, "asked").otherwise("other")
    terms_df = spark.range(3000).select(
        F.lit("t").alias("tenant"), field.alias("field"), term.alias("term")
    )
    predicates_df = terms_df.where(F.col("id") < 20).withColumns(
        {"test": F.col("term"), "edits": F.lit(2)}
    )
    with settings({BROADCAST_LIMIT_SETTING: "30000"}):
        matches = collect_rows(
            passing_terms(
                terms_df, predicates_df.withColumnRenamed("term", "resembles")
            ).select("test", "term")
        )

    assert len(matches) == 20 and all(
        predicate_id == term for predicate_id, term in matches
    )
    assert {field for field, in collect_rows(captured_dfs[0].select("field"))} == {
        "asked"
    } and captured_dfs[0].count() < 1500
