"""Tests for which rows and columns are shuffled when partitioning an index into shards."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siftwell import SearchIndex
from siftwell.functions.text import words
from siftwell.operators.documents import build_postings
from siftwell.operators.scaling import BROADCAST_LIMIT_SETTING
from siftwell.operators.term_keys import term_keys
from siftwell.sources import layout
from siftwell.sources.dictionary import PersistedDictionary
from tests.compare import assert_same_rows, collect_rows
from tests.test_scale import get_formatted_plan


def test_postings_shuffle_excludes_derived_columns(spark, make_tables):
    objects = [
        {
            "docid": n,
            "tenant": "root",
            "id": str(n),
            "properties": {"text": f"a w{n} a b"},
        }
        for n in range(9)
    ]
    path = make_tables(indexed_objects=objects).path
    postings_df = build_postings(
        spark.read.parquet(f"{path}/indexed_objects.parquet"), words
    )
    assigned_df, repartitioned_df = (
        shard_fn(postings_df, "postings", {"root": 4})
        for shard_fn in (layout.with_shards, layout.in_shards)
    )

    assert_same_rows(
        collect_rows(repartitioned_df.select(assigned_df.columns)),
        collect_rows(assigned_df),
    )
    [shuffled_columns] = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(repartitioned_df)
    )
    assert "positions" in shuffled_columns and not re.search(
        "slot|frequency|leading", shuffled_columns
    )


def multi_tenant_objects(spark):
    """Create synthetic objects, with half in one tenant and the rest spread across many tenants."""
    row_id = F.col("id")
    num_tenants = 2 * spark.sparkContext.defaultParallelism
    tenant = F.when(row_id % 2 == 0, "large").otherwise(
        F.repeat(F.lit("t"), (row_id / 2 % num_tenants).cast("int"))
    )
    properties = F.struct(
        F.concat(F.lit("a b a w"), row_id).alias("text"), row_id.alias("number")
    )
    return spark.range(400).select(
        tenant.alias("tenant"),
        row_id.cast("string").alias("id"),
        properties.alias("properties"),
    )


@pytest.fixture
def shuffled_tenants(monkeypatch):
    """Record, per table, the tenants whose rows are shuffled into shards during the test."""
    tenants_by_table = {}
    original_in_shards = layout.in_shards

    def in_shards_spy(df, table, counts):
        tenants_by_table[table] = {
            tenant for tenant, in collect_rows(df.select("tenant").distinct())
        }
        return original_in_shards(df, table, counts)

    monkeypatch.setattr(layout, "in_shards", in_shards_spy)
    return tenants_by_table


def test_postings_are_built_in_write_task(spark, tmp_path, shuffled_tenants):
    index = SearchIndex(spark, tmp_path)
    index.write(multi_tenant_objects(spark), with_postings=True)

    assert shuffled_tenants["postings"] == {"large"}
    expected_df = build_postings(index.objects(), words)
    assert_same_rows(
        collect_rows(index.postings().select(expected_df.columns)),
        collect_rows(expected_df),
    )


def test_limits_batches_per_tenant_and_rows_per_task():
    batch_size = layout._ROWS_PER_BATCH
    tasks = layout._assign_batches_to_tasks(
        {"huge": 33 * batch_size, "large": 2.5 * batch_size, "small": 9, "tiny": 1},
        cores=4,
    )
    assert {tenant: len(set(task_ids)) for tenant, task_ids in tasks.items()} == {
        "large": 3,
        "small": 1,
        "tiny": 1,
    }
    assert not set(tasks["large"]) & {*tasks["small"], *tasks["tiny"]}


def test_term_keys_are_built_in_write_task(spark, tmp_path, shuffled_tenants):
    index = SearchIndex(spark, tmp_path)
    index.write(multi_tenant_objects(spark), with_postings=True)
    dictionary = PersistedDictionary(index)
    dictionary.update()

    assert shuffled_tenants["holders"] == {"large"}
    expected_df = term_keys(
        index.postings().select("tenant", "field", "term").distinct()
    )
    actual_df = dictionary.holders(expected_df.select("tenant", "key"))
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_sorted_postings_compress_well(spark, tmp_path):
    index = SearchIndex(spark, tmp_path)
    objects_df = (
        spark.range(4000)
        .select(F.lit("t"), "id", F.col("id").cast("string"))
        .toDF("tenant", "docid", "id")
    )
    index.write(objects_df, with_postings=True)

    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("postings/**/*.parquet")
    ]
    chunks = [
        footer.row_group(0).column(footer.schema.names.index(name))
        for footer in footers
        for name in ("docid", "slot")
    ]
    assert (
        sum(chunk.total_compressed_size for chunk in chunks)
        < 6 * index.postings().count()
    )


def test_unchanged_rows_skip_shuffle_when_changes_exceed_broadcast_limit(
    spark, tmp_path, settings
):
    def to_object_keys(ids_df):
        return ids_df.select(F.lit("t").alias("tenant"), F.col("id").cast("string"))

    index = SearchIndex(spark, tmp_path)
    index.write(to_object_keys(spark.range(5000)))
    index.apply(
        to_object_keys(spark.range(0, 5000, 10)).withColumn("op", F.lit("unindex"))
    )
    with settings(
        {BROADCAST_LIMIT_SETTING: "15000", "spark.sql.adaptive.enabled": "false"}
    ):
        remaining_df = index.objects().select("id")
        assert sorted(int(row.id) for row in remaining_df.collect()) == [
            n for n in range(5000) if n % 10
        ]

    def count_shuffled_rows(node):
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffled_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    assert count_shuffled_rows(remaining_df._jdf.queryExecution().executedPlan()) < 4000
