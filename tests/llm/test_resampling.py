"""Tests for importance resampling against a brute-force Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from siftwell.llm.resampling import (
    IMPORTANCE_SAMPLE_SQL,
    select_resampled_documents,
    importance_sample,
    kth_smallest,
    importance_resample,
)
from tests.compare import assert_same_rows, collect_rows, run_concurrently
from tests.llm.corpus import (
    LOWER_ASCII,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
)


def tokenize_row(row):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (row.get("text") or "").translate(LOWER_ASCII),
    )


def brute_force_resample(
    documents, target, percent=10, min_words=20, buckets=10_000, longest_run=1
):
    def hash_ngrams(row):
        words = tokenize_row(row)
        ngrams = (
            words[i : i + size]
            for size in range(1, longest_run + 1)
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(bucket for row in rows for bucket in hash_ngrams(row))
        for rows in (documents, target)
    )
    raw_total = raw_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    results, candidates = [], []
    for row in documents:
        features = hash_ngrams(row)
        digest = hashlib.sha256(f"2024:{row['doc_id']}".encode()).hexdigest()
        log_weight = sum(map(log_ratios.get, features))
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        results.append(
            [
                row["doc_id"],
                len(features),
                log_weight,
                None if row["doc_id"] is None else score,
                None,
            ]
        )
        if row["doc_id"] is not None and len(tokenize_row(row)) >= min_words:
            candidates.append(results[-1])
    candidates.sort(key=lambda result: (-result[3], result[0], result[1]))
    for rank, result in enumerate(candidates[: percent * len(candidates) // 100], 1):
        result[4] = rank
    return list(map(tuple, results))


def test_job_matches_brute_force_and_reference_sql(spark, sample):
    actual = collect_rows(importance_sample(spark, sample.path))
    assert_same_rows(actual, brute_force_resample(sample.documents, sample.benchmark))
    assert sum(row[4] is not None for row in actual) > 50
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample.path}/{table}.parquet'")
        assert_same_rows(actual, conn.sql(IMPORTANCE_SAMPLE_SQL).fetchall())


def test_resampled_documents_keep_all_columns(spark):
    rows = [
        (n, ("wanted " if n % 10 == 3 else "other ") * 20, "own") for n in range(50)
    ] + [(None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    actual = select_resampled_documents(
        documents, create_documents_df(spark, [{"text": "wanted " * 50_000}])
    )
    assert_same_rows(collect_rows(actual), rows[3::10])


@pytest.mark.parametrize(
    "options",
    [
        {"percent": 100, "min_words": 0},
        {"percent": 37, "longest_run": 3, "buckets": 97},
    ],
)
def test_handles_edge_cases(spark, options):
    rng = random.Random(1)
    rows = [
        {"doc_id": n, "text": f"İÉ Don't_STOP {generate_text(rng, n % 40)}"}
        for n in range(120)
    ] + make_edge_case_rows()
    target = [{"text": generate_text(rng, 300, "ka lo mi")}, {"text": None}]
    actual = importance_resample(
        create_documents_df(spark, rows), create_documents_df(spark, target), **options
    )
    assert_same_rows(
        collect_rows(actual), brute_force_resample(rows, target, **options)
    )


def test_sample_cutoff_within_large_group_of_duplicates(spark):
    rows = [{"doc_id": 7, "text": "wanted " * 20}] * 300 + [
        {"doc_id": n, "text": "other " * 20} for n in range(600)
    ]
    target = [{"text": "wanted " * 50_000}]
    actual = collect_rows(
        importance_resample(
            create_documents_df(spark, rows), create_documents_df(spark, target)
        )
    )
    assert_same_rows(actual, brute_force_resample(rows, target))
    assert sorted((row[0], row[4]) for row in actual if row[4]) == [
        (7, rank) for rank in range(1, 91)
    ]


def test_handles_empty_input(spark):
    rows = [{"doc_id": n, "text": "word " * 30} for n in range(20)]
    empty_df = create_documents_df(spark, [])
    assert_same_rows(
        collect_rows(importance_resample(create_documents_df(spark, rows), empty_df)),
        brute_force_resample(rows, []),
    )
    assert importance_resample(empty_df, create_documents_df(spark, rows)).count() == 0


def test_quickselect_matches_sort_with_ties_and_any_pivot_count(spark):
    rng = random.Random(2)
    keys = [
        (rng.randrange(-20, 20), rng.choice([-(2**63), 0, 1, 2**63 - 1]))
        for _ in range(900)
    ]
    keys += [(3, 3)] * 450
    keys_df = spark.createDataFrame(keys, "a long, b long").cache()

    def select_kth(case):
        return tuple(
            spark.range(1).select(kth_smallest(keys_df, ["a", "b"], *case)).first()[0]
        )

    for (k, _), future in run_concurrently(
        select_kth, [(1, 1), (200, 1), (700, 3), (1200, 3), (1350, 63)]
    ).items():
        assert future.result() == sorted(keys)[k - 1]
    with pytest.raises(ValueError):
        select_kth((1351, 63))
