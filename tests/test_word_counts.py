"""Tests for per-task word counts and their incremental updates. All text is synthetic, and some is malformed."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siftwell.functions.text import words
from siftwell.operators import documents
from siftwell.sources.index import read_latest_snapshot, publish_release
from siftwell.streaming import feeds, swaps
from tests.compare import assert_matches_brute_force, assert_same_rows, collect_rows
from tests.test_streams import create_out_of_order_stream

ASCII_CHARS = [*"aabZ19__..,,::;''  \t\n\r\x00\x1f!?()\"-"]
NON_ASCII_CHARS = [*"éÉΣİK’·٣́ 漢"]


@pytest.mark.parametrize("at_once", [1, 2**24])
def test_word_counts_match_tokenizer_on_arbitrary_text(
    spark, settings, monkeypatch, at_once
):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(ASCII_CHARS + NON_ASCII_CHARS * (n % 3 == 0), k=n % 40)
        ).encode()
        for n in range(4000)
    ]
    values = [
        None,
        *[b" .. "] * 400,
        b"ab\x80cd ab",
        b"\xff",
        bytes(range(128)),
        *random_texts,
    ]
    rows = [
        (rng.choice(["a", "", None]), rng.choice([1, -1]), value) for value in values
    ]
    texts = spark.createDataFrame(
        rows, "tenant string, sign int, value binary"
    ).coalesce(2)
    texts = texts.withColumn("value", F.col("value").cast("string"))

    doc_freqs = Counter()
    term_freqs = Counter()
    first_token_freqs = Counter()
    for tenant, sign, tokens in collect_rows(
        texts.where("value IS NOT NULL").select("tenant", "sign", words("value"))
    ):
        for counter, terms in (
            (doc_freqs, set(tokens)),
            (term_freqs, tokens),
            (first_token_freqs, tokens[:1]),
        ):
            for term in terms:
                counter[tenant, term] += sign

    monkeypatch.setattr(documents, "_COUNTED_AT_ONCE", at_once)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        counts = collect_rows(documents.word_counts(texts, ["tenant"], F.col("sign")))
    assert_same_rows(
        counts,
        [
            (*key, doc_freqs[key], term_freqs[key], first_token_freqs[key])
            for key in doc_freqs
        ],
    )


def test_word_counts_do_not_explode_tokens(spark):
    texts = spark.range(1000).select(
        F.lit("root").alias("tenant"),
        F.repeat(F.lit("To be, or é. "), 9).alias("value"),
    )
    counts = documents.word_counts(texts, ["tenant"])
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(counts.where("term = 'to'")) == [
        ("root", "to", 1000, 9000, 1000)
    ]


def test_group_count_limits_python_calls_for_millions_of_objects():
    assert swaps.compute_group_count(4_000_000) < 4000


def test_state_skips_objects_without_text_and_handles_delimiters_in_keys(
    spark, make_tables, tmp_path
):
    def make_version(object_id, text):
        return {"id": object_id, "properties": {"text": text}}

    object_ids = ["a\tb", "a\nb", 'a"\\n', "é"]
    objects = [
        {"docid": n, "tenant": 'x"\ty', **make_version(object_id, "old\tone\nold")}
        for n, object_id in enumerate(object_ids)
    ]
    objects += [
        {"docid": 10 + n, "tenant": 'x"\ty', **make_version(str(n), None)}
        for n in range(50)
    ]
    versions = [
        make_version("a\nb", "new\none"),
        make_version("0", "gained"),
        make_version("é", None),
        make_version("a\nb", "last\tone"),
    ]
    changes = [
        {"seq": n - 2, "op": "index", "app": 'x"\ty', "arrived_at": 0, **fields}
        for n, fields in enumerate(versions)
    ]
    tables = make_tables(indexed_objects=objects, object_changes=changes)
    initial_df = spark.read.parquet(f"{tables.path}/indexed_objects.parquet")
    feed = create_out_of_order_stream(
        spark, tmp_path / "feed", "object_changes", changes
    )
    query = feeds.start_word_frequencies_stream(feed, initial_df, f"{tmp_path}/words")
    query.awaitTermination()

    frequencies = feeds.read_word_frequencies(spark, f"{tmp_path}/words")
    assert (
        assert_matches_brute_force("stream_document_frequencies", frequencies, tables)
        == 4
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(object_ids) + 1

    publish_release(
        spark,
        f"{tmp_path}/words",
        read_latest_snapshot(spark, f"{tmp_path}/words"),
        state_format=None,
    )
    with pytest.raises(ValueError, match="earlier format"):
        feeds.start_word_frequencies_stream(feed, initial_df, f"{tmp_path}/words")
