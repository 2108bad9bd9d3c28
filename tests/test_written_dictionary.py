"""Test the persisted term dictionary against brute-force matching and verify scan pruning. All terms are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from siftwell import Searcher, SearchIndex, Writer
from siftwell.__main__ import main
from siftwell.operators.dictionary import passing_terms
from siftwell.sources.dictionary import PersistedDictionary
from tests.compare import assert_same_rows, collect_rows, run_concurrently
from tests.test_dictionary import compute_expected_matches, create_predicates_df
from tests.test_scale import NO_BROADCASTS
from tests.test_written_tables import get_parquet_mtimes


def create_named_objects_df(spark, names, tenant="t"):
    rows = [(tenant, str(n), name) for n, name in enumerate(names)]
    return spark.createDataFrame(rows, "tenant string, id string, name string")


def build_test_index(objects, path):
    index = SearchIndex(objects.sparkSession, path)
    index.write(objects, with_postings=True)
    PersistedDictionary(index).update()
    return index


def collect_hit_names(hits):
    return sorted(name for (name,) in collect_rows(hits.objects.select("name")))


def collect_name_terms(index):
    terms = PersistedDictionary(index).terms(index.objects())
    return sorted(
        term
        for (term,) in collect_rows(
            terms.where(F.col("field") == "name").select("term")
        )
    )


def test_lookup_matches_brute_force_for_persisted_added_and_pending_terms(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    terms = [
        "".join(rng.choices("aab🙂*?\\\x02\x03\n", k=rng.randrange(7)))
        for _ in range(300)
    ]
    terms[::100] = ["a" * 900, "ab" * 40, "🙂" * 17]
    other_tenant_df = create_named_objects_df(spark, ["aab", "zzz"], tenant="")
    index = build_test_index(
        create_named_objects_df(spark, terms[:100]).union(other_tenant_df), tmp_path
    )
    Writer(index, "t").put(
        {"id": f"added {n}", "name": term} for n, term in enumerate(terms[100:200])
    )
    PersistedDictionary(index).update()
    Writer(index, "t").put(
        {"id": f"pending {n}", "name": term} for n, term in enumerate(terms[200:])
    )

    predicates = [
        {"wildcard": "".join(rng.choices("aab🙂**?\\\x03", k=rng.randrange(7)))}
        for _ in range(150)
    ]
    predicates += [{"wildcard": pattern} for pattern in ("*aaaa*", "*baba*", "🙂🙂🙂*")]
    predicates += [
        {"expression": pattern}
        for pattern in ("", ".*", "(aab|b🙂a)+.?", "[ab]{2}(a|.*b)", "a{900}")
    ]
    predicates += [
        {"resembles": word, "edits": n % 3}
        for n, word in enumerate([*terms[1::7], "🙂" * 16])
    ]
    for conf_overrides in ({}, NO_BROADCASTS):
        with settings(conf_overrides):
            matches_df = passing_terms(
                PersistedDictionary(index),
                create_predicates_df(spark, predicates).withColumn(
                    "field", F.lit("name")
                ),
            )
            assert_same_rows(
                collect_rows(matches_df.select("test", "term")),
                compute_expected_matches(predicates, terms),
            )


def test_searches_reflect_writes_even_when_dictionary_is_stale(spark, tmp_path):
    index = build_test_index(
        create_named_objects_df(spark, ["red hat", "red hut", "re*d"]), tmp_path
    )
    dictionary = PersistedDictionary(index)
    Writer(index, "t").put(
        [{"id": "1", "name": "red cap"}, {"id": "7", "name": "red hat"}]
    )
    index.compact()

    searcher = Searcher(index, "t")
    expected_hits = {
        (searcher.find_wildcard, "name", "*ed ?a*"): ["red cap", "red hat", "red hat"],
        (searcher.find_prefix, "name", "red h"): ["red hat", "red hat"],
        (searcher.find_prefix, "name", "re*"): ["re*d"],
        (searcher.find_query, r"name:red\ cup~1 OR name:/re[*]./"): ["re*d", "red cap"],
    }
    for search, future in run_concurrently(
        lambda search: collect_hit_names(search[0](None, *search[1:])), expected_hits
    ).items():
        assert future.result() == expected_hits[search]

    dictionary.update()
    release = index.release
    dictionary.update()
    assert index.release == release and len(release["dictionary"]["additions"]) == 1
    assert collect_name_terms(index) == ["re*d", "red cap", "red hat", "red hut"]
    main(["dictionary", "--index", index.path, "--anew"])
    assert collect_name_terms(SearchIndex(spark, index.path)) == [
        "re*d",
        "red cap",
        "red hat",
    ]


@pytest.fixture(scope="module")
def large_index(spark, tmp_path_factory):
    """Build an index whose names share a suffix, so a pattern can include trigrams that occur in every name."""
    name = F.concat(
        F.substring(F.md5(F.col("id").cast("string")), 1, 8), F.lit(".common")
    )
    objects = spark.range(70_000).select(
        F.lit("t").alias("tenant"), F.col("id").cast("string"), name.alias("name")
    )
    return build_test_index(objects, tmp_path_factory.mktemp("large"))


@pytest.fixture
def reads(large_index, monkeypatch):
    """Capture the first DataFrame returned by each read method during the test."""
    first_results = {}

    def spy_on(cls, method):
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls, method, lambda *args: first_results.setdefault(method, original(*args))
        )

    spy_on(PersistedDictionary, "holders")
    spy_on(PersistedDictionary, "keyed_terms")
    spy_on(SearchIndex, "postings")
    return first_results


def get_scan_node(df):
    return df._jdf.queryExecution().executedPlan().collectLeaves().head()


def get_postings_scan_fraction(index, df):
    total_bytes = sum(
        path.stat().st_size for path in get_parquet_mtimes(f"{index.path}/postings")
    )
    return get_scan_node(df).selectedPartitions().totalFileSize() / total_bytes


def test_leading_wildcard_scans_small_fraction_of_dictionary_and_postings(
    spark, large_index, reads
):
    assert collect_hit_names(
        Searcher(large_index, "t").find_wildcard(None, "name", "*ca4238.common")
    ) == ["c4ca4238.common"]
    assert reads.keys() == {"holders", "postings"}

    reads["holders"].collect()
    total_rows = spark.read.parquet(f"{large_index.path}/dictionary/holders").count()
    assert (
        get_scan_node(reads["holders"]).metrics().apply("numOutputRows").value()
        < 0.002 * total_rows
    )
    assert get_postings_scan_fraction(large_index, reads["postings"]) < 0.1


def test_wildcard_reads_only_long_terms_containing_rarest_trigram(
    spark, tmp_path, monkeypatch
):
    url = F.concat(
        F.lit("https://example.org/articles/archive/"),
        F.md5(F.col("id").cast("string")),
    )
    objects = spark.range(20_000).select(
        F.lit("t").alias("tenant"), F.col("id").cast("string"), url.alias("name")
    )
    index = build_test_index(objects, tmp_path)
    scans = {}
    original_read = PersistedDictionary._read
    monkeypatch.setattr(
        PersistedDictionary,
        "_read",
        lambda *args: scans.setdefault(args[1], original_read(*args)),
    )

    hit_names = collect_hit_names(
        Searcher(index, "t").find_wildcard(None, "name", "*archive/c4ca4238*")
    )
    assert hit_names == [
        "https://example.org/articles/archive/c4ca4238a0b923820dcc509a6f75849b"
    ]
    assert "terms" not in scans and 0 < scans["long_terms"].count() < 200


@pytest.mark.parametrize("low, high, is_narrow", [(12345, 12347, True), (2, 3, False)])
def test_only_wide_ranges_scan_all_tenant_postings(
    large_index, reads, low, high, is_narrow
):
    expected = [(str(n),) for n in range(70_000) if str(low) < str(n) <= str(high)]
    hits = Searcher(large_index, "t").find_query(None, f"id:{{{low} TO {high}]")
    assert_same_rows(collect_rows(hits.objects.select("id")), expected)
    assert (
        get_postings_scan_fraction(large_index, reads["postings"]) < 0.2
    ) == is_narrow


def test_dictionary_supports_empty_index_but_requires_postings(spark, tmp_path):
    index = build_test_index(create_named_objects_df(spark, []), tmp_path / "empty")
    assert Searcher(index, "t").find_wildcard(None, "name", "*abc*").total() == 0
    with pytest.raises(ValueError, match="no postings"):
        PersistedDictionary(SearchIndex(spark, tmp_path / "plain")).update()


def test_counts_table_has_one_row_per_field_and_trigram(spark, tmp_path):
    names = [f"{n:012b}" for n in range(2000)] + ["01" * 40]
    dictionary = PersistedDictionary(
        build_test_index(create_named_objects_df(spark, names), tmp_path)
    )
    counts = spark.read.parquet(f"{tmp_path}/dictionary/counts")
    terms = (
        dictionary.terms(dictionary.index.objects()).select("field", "term").collect()
    )
    trigrams = {
        (field, f"\x02{term}\x03"[i : i + 3])
        for field, term in terms
        for i in range(len(term))
    }
    assert counts.count() == len(trigrams)


def test_incremental_update_counts_only_trigrams_of_new_terms(spark, tmp_path):
    index = build_test_index(create_named_objects_df(spark, ["red hat"]), tmp_path)
    Writer(index, "t").put([{"id": "0", "name": "aaaaaaaa"}])
    PersistedDictionary(index).update()
    (partition,) = index.release["dictionary"]["additions"]
    terms = (
        spark.read.parquet(f"{tmp_path}/dictionary/terms/part={partition}")
        .select("field", "term")
        .collect()
    )
    trigrams = {
        (field, f"\x02{term}\x03"[i : i + 3])
        for field, term in terms
        for i in range(len(term))
    }
    assert ("name", "aaa") in trigrams
    assert spark.read.parquet(
        f"{tmp_path}/dictionary/counts/part={partition}"
    ).count() == len(trigrams)
