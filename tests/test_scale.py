"""Tests that force the code paths for large or skewed data to run on small datasets."""

import random
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siftwell import Searcher, SearchIndex
from siftwell.operators import dictionary, matching, ranking
from siftwell.operators.calls import with_scope_and_pagination
from siftwell.operators.matching import find_matching_documents
from siftwell.operators.ranking import (
    rank_all,
    range_partition_and_sort,
    with_new_docids,
)
from siftwell.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    ensure_checkpoint_dir,
    new_work_dir,
    spread,
)
from siftwell.plans import listings
from siftwell.plans.saved_searches import list_clauses
from siftwell.schema import TABLE_SCHEMAS
from tests.brute_force.basics import Tables
from tests.compare import (
    JOBS,
    assert_matches_brute_force,
    collect_rows,
    run_concurrently,
)

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AGGRESSIVE_SKEW_HANDLING = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def assert_jobs_match(spark, tables, *job_names):
    for name, future in run_concurrently(
        lambda name: JOBS[name](spark, tables.path).toArrow(), job_names
    ).items():
        assert assert_matches_brute_force(name, future.result(), tables) > 0


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the query plans of intermediate DataFrames checkpointed during the test."""
    plans, df_class = [], type(spark.range(1))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_formatted_plan(df)) or checkpoint(df),
    )
    return plans


def test_multi_stage_shard_merge_returns_same_pages(spark, odd, settings, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_PER_SHARD", 5)
    monkeypatch.setattr(ranking, "_DEEP", 2**62)
    with settings({"spark.sql.shuffle.partitions": "130"}):
        assert_jobs_match(
            spark, odd, "find_by_words", "list_sorted_page", "search_long_documents"
        )


def test_hit_counts_are_correct_across_arrow_batches(spark, odd, settings):
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_jobs_match(spark, odd, "find_by_words", "find_by_clauses")


@pytest.mark.parametrize("name", ["find_by_words", "find_by_terms", "list_sorted_page"])
def test_page_limit_is_applied_before_first_shuffle(
    spark, odd, monkeypatch, checkpointed_plans, name
):
    monkeypatch.setattr(f"{JOBS[name].__module__}.spread", lambda scan, key: scan)
    JOBS[name](spark, odd.path)
    assert (
        "MapInArrow" in checkpointed_plans[-1]
        and "indexed_objects" in checkpointed_plans[-1]
    )
    assert not re.search(
        r"partitioning\([^)]*(search_id|docid|shard)", checkpointed_plans[-1]
    )


def test_top_k_limits_task_output_and_distributes_deep_pages(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(ranking, "_ROWS_PER_SHARD", 1000)
    hits = spark.range(40_000, numPartitions=4).select(
        F.lit(1).alias("search_id"), F.col("id").alias("docid")
    )
    assert (
        ranking.local_top_k_per_group(
            hits.withColumn("depth", F.lit(30)), "search_id", ["docid"]
        ).count()
        == 4 * 31
    )
    with settings(NO_COALESCING):
        deep_page_df = ranking.top_k_objects_per_group(
            hits.withColumn("depth", F.lit(30_000)), "search_id", ["docid"]
        )
        valid_df = deep_page_df.where(
            (F.col("hit_rank") == F.col("docid") + 1) & (F.col("total") == 40_000)
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                valid_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == deep_page_df.count() == 30_000
        and max(partition_sizes) < 8000
    )


@pytest.mark.parametrize(
    "changed", [{}, NO_BROADCASTS], ids=["among their bounds", "among the sorted terms"]
)
def test_bucketed_range_join_handles_hundreds_of_ranges(
    spark, make_tables, settings, changed
):
    rng = random.Random(13)
    objects = [
        {"docid": n, "tenant": "root", "id": str(n), "votes": rng.randrange(-50, 900)}
        for n in range(400)
    ]
    calls = []
    for n in range(300):
        low, operators = rng.randrange(-50, 900), rng.choice(
            [(">=", "<"), (">", "<="), (">",), ("<",)]
        )
        terms = [
            {"term_key": f"votes {op}", "number_value": low + 9 * i}
            for i, op in enumerate(operators)
        ]
        calls.append({"search_id": n, "api": "count", "terms": terms})
    with settings(changed):
        assert_jobs_match(
            spark,
            make_tables(indexed_objects=objects, saved_searches=calls),
            "count_by_terms",
        )


def test_wildcards_switch_from_scan_to_dictionary_above_threshold(
    spark, odd, monkeypatch
):
    dictionary_calls = []
    passing_terms = matching.passing_terms
    monkeypatch.setattr(
        matching,
        "passing_terms",
        lambda *args: dictionary_calls.append(args) or passing_terms(*args),
    )
    assert_jobs_match(spark, odd, "find_by_wildcard")
    assert not dictionary_calls
    monkeypatch.setattr(matching, "_FEW_WILDCARDS", 1)
    assert_jobs_match(spark, odd, "find_by_wildcard")
    assert len(dictionary_calls) == 1


def test_keyset_pagination_with_many_objects_per_block(spark, odd, monkeypatch):
    monkeypatch.setattr(listings, "_DOCID_BLOCKS", 40)
    assert_jobs_match(spark, odd, "list_after_key")


def test_broadcasts_only_when_measured_size_is_within_limit(spark, settings):
    with settings({BROADCAST_LIMIT_SETTING: "1000"}):
        small_df, large_df = (
            spark.range(10).withColumn("text", F.lit("x" * length))
            for length in (1, 100)
        )
        assert "BroadcastHashJoin" in get_formatted_plan(
            spark.range(10**9).join(broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_formatted_plan(
            spark.range(10**9).join(broadcast_if_small(large_df), "id")
        )


def test_repartitions_only_inputs_with_fewer_files_than_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files in {1, cores}:
        spark.range(100).repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files} files"
        )
        shuffled = "Exchange" in get_formatted_plan(
            spread(spark.read.parquet(f"{tmp_path}/{num_files} files"), "id")
        )
        assert shuffled == (num_files < cores)


def test_skewed_group_is_ranked_in_balanced_partitions(spark, settings):
    id_col = F.col("id")
    tenant = F.when(id_col % 3 == 0, -1).otherwise(id_col % 50)
    df = spark.range(30_000).withColumns({"tenant": tenant, "tie": F.lit(0)})
    with settings(NO_COALESCING):
        partitioned_df = range_partition_and_sort(df, ["tenant", "tie", "id"])
        ranked_df = rank_all(df, ["tenant"], ["tie", "id"])
        assert (
            max(
                size
                for _, size in collect_rows(partitioned_df.groupBy("slice").count())
            )
            < 6000
        )
        assert (
            ranked_df.where(
                (F.col("tenant") == -1) & (F.col("hit_rank") == id_col / 3 + 1)
            ).count()
            == 10_000
        )


def test_new_docids_are_independent_of_row_order(spark):
    df = spark.range(5000)
    docids, shuffled_docids = (
        dict(collect_rows(with_new_docids(input_df, 77, ["id"])))
        for input_df in (df, df.orderBy(F.rand(1)).repartition(3))
    )
    assert (
        docids == shuffled_docids
        and len(set(docids.values())) == 5000
        and min(docids.values()) > 77
    )


def test_hot_tenant_is_written_across_tasks_with_unique_docids(spark, tmp_path):
    rows = [
        {"tenant": "hot" if n % 3 == 0 else f"t{n % 20}", "id": str(n)}
        for n in range(6000)
    ]
    index = SearchIndex(spark, tmp_path)
    index.write(spark.createDataFrame(rows, TABLE_SCHEMAS["store_objects"]))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("objects/*/tenant=hot/*/*.parquet")
    ]
    assert sum(row_counts) == 2000 and max(row_counts) < 1200
    assert index.objects().select("docid").distinct().count() == 6000


def test_hot_lookup_id_triggers_skew_join(spark, odd, tmp_path, settings):
    spark.read.parquet(f"{odd.path}/indexed_objects.parquet").write.parquet(
        f"{tmp_path}/indexed_objects.parquet"
    )
    hot_id = odd.by_tenant["root"][-1]["id"]
    lookups = spark.range(20_000).select(
        F.col("id").alias("call_id"), F.lit([hot_id]).alias("ids")
    )
    lookups.write.parquet(f"{tmp_path}/id_lookups.parquet")
    with settings(AGGRESSIVE_SKEW_HANDLING | NO_COALESCING):
        result_df = JOBS["find_by_ids"](spark, str(tmp_path))
        assert len(result_df.collect()) == 20_000 and "skew=true" in get_formatted_plan(
            result_df
        )


def test_required_clauses_can_exceed_bitmask_width(spark, make_tables):
    tags = [f"t{n}" for n in range(70)]
    objects = [
        {"docid": n, "tenant": "root", "id": str(n), "tags": tags[n:]} for n in range(3)
    ]
    tables = make_tables(
        indexed_objects=objects,
        saved_searches=[{"search_id": 1, "api": "tagged", "value_list": tags[1:]}],
    )
    assert_jobs_match(spark, tables, "find_tagged")


def test_thread_search_handles_deep_chains_and_long_cycles(spark, make_tables):
    def make_child(object_id, parent_id):
        return {
            "tenant": "t",
            "id": object_id,
            "parentid": parent_id,
            "properties": {"text": "velora"},
        }

    objects = [make_child(f"c{n}", f"c{n - 1}") for n in range(3000)] + [
        make_child(f"r{n}", f"r{(n + 1) % 500}") for n in range(600)
    ]
    tables = make_tables(
        indexed_objects=[{"docid": n, **o} for n, o in enumerate(objects)]
    )
    assert collect_rows(JOBS["search_threads"](spark, tables.path)) == [
        ("t", "c0", None, 3000, 2999)
    ]


def test_search_pushes_down_tenant_field_and_term_filters_to_postings(
    spark, make_tables, tmp_path, settings
):
    call = {
        "search_id": 1,
        "api": "in_list",
        "app": "x",
        "field": "name",
        "value_list": ["ann", "bob"],
    }
    objects = [{"docid": 1, "tenant": "x", "id": "a", "name": "ann"}]
    data_dir = make_tables(indexed_objects=objects, saved_searches=[call]).path
    index = SearchIndex(spark, tmp_path, start=f"{data_dir}/indexed_objects.parquet")
    index.write(index.objects(), with_postings=True)
    searcher = Searcher(index, "x")
    clauses = list_clauses(
        with_scope_and_pagination(
            spark.read.parquet(f"{data_dir}/saved_searches.parquet")
        )
    )
    plan = get_formatted_plan(
        find_matching_documents(searcher.objects, clauses, index=searcher.index)
    )
    assert "/objects/" not in plan and re.search(
        r"PartitionFilters: .*xxhash64\(.*tenant.*shard", plan
    )
    assert "EqualTo(field,name)" in plan and re.search(r"In\(slot, \[\d+,\d+\]\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "find_tagged",
        "autocomplete_tags",
        "newest_per_type",
        "comments_per_post",
        "recount_tags",
    ],
)
def test_unused_text_column_is_pruned(spark, odd, checkpointed_plans, name):
    final_plan = get_formatted_plan(JOBS[name](spark, odd.path))
    read_schemas = re.findall(
        r"ReadSchema: .*", "\n".join([*checkpointed_plans, final_plan])
    )
    assert read_schemas and not any(
        re.search(r"\btext:", schema) for schema in read_schemas
    )


def test_checkpoints_and_work_dirs_use_configured_checkpoint_dir(
    spark, settings, tmp_path
):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with settings(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ), settings(checkpoint_conf):
        assert new_work_dir(spark, "test").startswith(str(tmp_path))
        assert str(tmp_path) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
