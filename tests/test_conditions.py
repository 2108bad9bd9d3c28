"""A batch of selective searches with broad predicates must not cost O(searches * documents). All rows are synthetic."""

import threading

import pytest
from pyspark.sql import functions as F

from siftwell.operators import scaling
from siftwell.operators.dictionary import count_tokens_in_ranges
from siftwell.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    repartition_by_workload,
    apply_bloom_filter,
)
from tests.compare import collect_rows

OBJECTS, CREATORS = 600, 100


@pytest.fixture(scope="module")
def tables(make_tables):
    """Build tables where each creator's search has a distinct range that matches most objects."""
    objects = [
        {
            "docid": n,
            "tenant": "root",
            "id": f"o{n}",
            "type": "post" if n % 7 else "note",
            "timestamp": 1000 + n,
        }
        | {
            "creatorid": f"c{n % CREATORS}",
            "properties": {"text": f"one two w{n % 9}", "number": n},
        }
        | {"nstd": [{"name": "child", "properties": {"number": n + 1}}] * (n % 10 == 0)}
        for n in range(OBJECTS)
    ]
    queries = [
        f"creatorid:c{n} AND timestamp:[{1000 + 2 * n} TO *]" for n in range(CREATORS)
    ]
    queries += [
        "type:post AND timestamp:{1005 TO 1009]",
        "creatorid:c3 -timestamp:[* TO 1303}",
        "creatorid:c4 OR id:o4",
    ]
    queries += [
        "creatorid:c5 AND [w3 TO w5]",
        "name:child AND properties.number:[10 TO 12]",
        "type:post",
        "id:o8",
    ]
    queries += [
        '"two w4" AND timestamp:[1100 TO 1500]',
        "creatorid:c6 AND timestamp:[9 TO 1]",
    ]
    calls = [{"api": "query", "query_text": query} for query in queries]
    for n in range(CREATORS):
        terms = [
            {"term_key": "creatorid", "text_value": f"c{n}"},
            {"term_key": "timestamp>", "number_value": 1000 + n},
        ]
        calls.append(
            {"api": "terms", "type": "post" if n % 2 else None, "terms": terms}
        )
    calls = [{"search_id": n, "called_at": 5, **call} for n, call in enumerate(calls)]
    change = {
        "seq": 1,
        "op": "index",
        "arrived_at": 1,
        "id": "o1",
        "creatorid": "c2",
        "timestamp": 1900,
    }
    return make_tables(
        indexed_objects=objects,
        store_objects=objects,
        object_changes=[change],
        apps=[{"tenant": "root"}],
        search_calls=calls,
        saved_searches=calls,
    )


def test_counts_tokens_in_ranges_without_enumerating_them(spark):
    type_col = F.when(F.col("id") % 2 == 0, "even")
    tokens_df = spark.range(100).select(
        F.lit("t"), F.lit("f"), (F.col("id") % 10).cast("string"), type_col
    )
    ranges = [
        (0, None, "2", "5"),
        (1, "even", "2", "5"),
        (2, None, None, "1"),
        (3, None, "9", None),
        (4, "x", "", "9"),
    ]
    predicates_df = spark.createDataFrame(
        ranges, "test long, scope_type string, at_least string, below string"
    )
    predicates_df = predicates_df.withColumns(
        {"tenant": F.lit("t"), "field": F.lit("f")}
    )
    counts_df = count_tokens_in_ranges(
        tokens_df.toDF("tenant", "field", "term", "type"), predicates_df
    )
    assert dict(collect_rows(counts_df)) == {0: 30, 1: 20, 2: 10, 3: 10, 4: 0}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, settings):
    with settings({BROADCAST_LIMIT_SETTING: "20000"}):
        matched_keys = {
            key
            for key, in collect_rows(
                apply_bloom_filter(
                    spark.range(20_000), spark.range(0, 20_000, 40), ["id"]
                )
            )
        }
    assert matched_keys >= set(range(0, 20_000, 40)) and len(matched_keys) < 2000


def test_partition_count_scales_with_workload(spark):
    parallelism = scaling.get_parallelism(spark)
    assert (
        repartition_by_workload(
            spark.range(9), 5 * parallelism * scaling.ROWS_PER_TASK, "id"
        ).rdd.getNumPartitions()
        > 5 * parallelism
    )
