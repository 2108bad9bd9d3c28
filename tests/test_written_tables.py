"""Tests for persisted job output: releases, tenant partitions, idempotency and failure recovery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siftwell import SearchIndex, Writer
from siftwell.operators.documents import explode_field_values, tokens
from siftwell.plans import json_uploads, listings, maintenance, reconciliation, threads
from siftwell.schema import INDEXED_OBJECTS_SCHEMA
from tests.brute_force import basics as b
from tests.brute_force import searches, writes
from tests.compare import assert_matches_brute_force, assert_same_rows, collect_rows


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_failed_write_is_not_committed_and_concurrent_writer_is_rejected(
    spark, tmp_path
):
    objects_df = spark.createDataFrame(
        [{"docid": n, "tenant": "t", "id": str(n)} for n in range(3)],
        INDEXED_OBJECTS_SCHEMA,
    )
    index = SearchIndex(spark, tmp_path)
    concurrent_index = SearchIndex(spark, tmp_path)
    index.write(objects_df)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        index.write(objects_df.withColumn("name", F.raise_error("id").cast("string")))
    with pytest.raises(FileExistsError):
        concurrent_index.write(objects_df.limit(1))
    assert (
        index.objects().count() == SearchIndex(spark, tmp_path).objects().count() == 3
    )


def test_reads_latest_partition_per_tenant_regardless_of_tenant_name(spark, tmp_path):
    for docid, tenants in enumerate(
        [["a/b%", "", "007"], ["a/b%", ""], ["a/b%"], ["a/b%"]]
    ):
        objects_df = spark.createDataFrame(
            [{"docid": docid, "tenant": tenant} for tenant in tenants],
            INDEXED_OBJECTS_SCHEMA,
        )
        SearchIndex(spark, tmp_path).write(objects_df, changed=tenants)
    current_df = SearchIndex(spark, tmp_path).objects()
    assert_same_rows(
        collect_rows(current_df.select("docid", "tenant")),
        [(0, "007"), (1, ""), (3, "a/b%")],
    )
    assert len({Path(file).parents[2] for file in current_df.inputFiles()}) == 3


def test_rebuild_after_failure_completes_and_overwrites_existing_data(
    spark, odd, tmp_path
):
    index = SearchIndex(spark, tmp_path)
    Writer(index, "idle").put([{"id": "left over", "latlng": "1,2"}])
    store_df = spark.read.parquet(f"{odd.path}/store_objects.parquet")
    failing_df = store_df.withColumn("name", F.raise_error("id").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        maintenance.rebuild_tenant(index, failing_df, "lumovek")
    assert SearchIndex(spark, tmp_path).objects().count() == 1

    assert_matches_brute_force(
        "rebuild_index", maintenance.rebuild_index(spark, odd.path, str(tmp_path)), odd
    )
    docids = collect_rows(SearchIndex(spark, tmp_path).objects().select("docid"))
    assert len(set(docids)) == len(docids)


def test_rebuilding_one_tenant_writes_only_its_partition(spark, odd, tmp_path, caplog):
    SearchIndex(spark, tmp_path).write(
        spark.read.parquet(f"{odd.path}/indexed_objects.parquet")
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    with caplog.at_level("INFO", "siftwell"):
        for _ in range(2):
            result_df = maintenance.rebuild_one_tenant(
                spark, odd.path, str(tmp_path), app=" lumovek"
            )
    assert_matches_brute_force("rebuild_one_tenant", result_df, odd)
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        path.parents[1].name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"tenant=lumovek"}
    assert (
        f"Indexed {sum(tenant == 'lumovek' for tenant, _ in odd.store)} objects"
        in caplog.text
    )
    with pytest.raises(ValueError):
        maintenance.rebuild_one_tenant(spark, odd.path, app=" ")


def test_dropping_deleted_apps_writes_no_data_files_and_is_idempotent(
    spark, odd, tmp_path
):
    SearchIndex(spark, tmp_path).write(
        spark.read.parquet(f"{odd.path}/indexed_objects.parquet")
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    first_run_df, second_run_df = (
        maintenance.drop_deleted_apps(spark, odd.path, str(tmp_path)) for _ in range(2)
    )
    assert_matches_brute_force("drop_deleted_apps", first_run_df, odd)
    assert_same_rows(
        collect_rows(second_run_df.drop("objects_before")),
        collect_rows(first_run_df.drop("objects_before")),
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "job", [maintenance.upsert_objects, maintenance.delete_objects]
)
def test_applying_a_batch_is_idempotent(spark, odd, tmp_path, job):
    source_mtimes = get_parquet_mtimes(odd.path)
    job(spark, odd.path, str(tmp_path))
    assert_matches_brute_force(job.__name__, job(spark, odd.path, str(tmp_path)), odd)
    assert get_parquet_mtimes(odd.path) == source_mtimes
    assert SearchIndex(spark, tmp_path).is_written


def test_docids_are_stable_across_runs(spark, odd, tmp_path):
    first_run_rows, second_run_rows = (
        collect_rows(maintenance.assign_docids(spark, odd.path, str(tmp_path)))
        for _ in range(2)
    )
    assert any(is_new for *_, is_new in first_run_rows)
    assert_same_rows(
        second_run_rows, [(*assignment, False) for *assignment, _ in first_run_rows]
    )


def test_repair_index_is_idempotent(spark, odd, tmp_path):
    expected = collect_rows(
        reconciliation.repair_index(spark, odd.path, str(tmp_path)).withColumn(
            "action", F.lit("kept")
        )
    )
    assert_same_rows(
        collect_rows(reconciliation.repair_index(spark, odd.path, str(tmp_path))),
        expected,
    )


def test_repairing_existing_index_writes_only_changed_objects(spark, odd, tmp_path):
    SearchIndex(spark, tmp_path).write(
        spark.read.parquet(f"{odd.path}/indexed_objects.parquet")
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    repaired_table = reconciliation.repair_index(
        spark, odd.path, str(tmp_path)
    ).toArrow()
    assert_matches_brute_force("repair_index", repaired_table, odd)

    actions = {
        (tenant, object_id): action
        for tenant, object_id, action in collect_rows(
            repaired_table.select(["tenant", "id", "action"])
        )
    }
    changed_keys = [
        key for key in odd.index.keys() | actions.keys() if actions.get(key) != "kept"
    ]
    written_table = pq.read_table(
        list(get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()),
        columns=["tenant", "id"],
    )
    assert_same_rows(collect_rows(written_table), changed_keys)


def test_release_limits_number_of_per_tenant_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("siftwell.sources.index.MAX_OWN_VERSIONS", 1)
    objects_df = spark.createDataFrame(
        [{"docid": n, "tenant": tenant} for n, tenant in enumerate("abc")],
        INDEXED_OBJECTS_SCHEMA,
    )
    index = SearchIndex(spark, tmp_path)
    index.write(objects_df)
    index.write(
        objects_df.where(F.col("tenant") != "a").withColumn("name", F.lit("new")),
        changed=["a", "b"],
    )
    assert index.release["tenants"] == {}
    assert_same_rows(
        collect_rows(index.objects().select("tenant", "name")),
        [("b", "new"), ("c", None)],
    )


def test_remove_orphans_supports_dry_run_and_is_idempotent(spark, odd, tmp_path):
    index_path = str(tmp_path / "index")
    report_path = str(tmp_path / "report")
    reconciliation.remove_orphans(
        spark, odd.path, index_path, report_path, report_only=True
    )
    assert_matches_brute_force("remove_orphans", spark.read.parquet(report_path), odd)
    assert SearchIndex(spark, index_path).objects().count() == len(odd.index)
    reconciliation.remove_orphans(spark, odd.path, index_path)
    remaining_rows = [row for row in writes.remove_orphans(odd) if not row[-1]]
    assert_same_rows(
        collect_rows(reconciliation.remove_orphans(spark, odd.path, index_path)),
        remaining_rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.delete_by_terms,
        maintenance.erase_user_content,
        threads.delete_descendants,
    ],
)
def test_delete_jobs_remove_exactly_the_objects_reported_as_deleted(
    spark, odd, tmp_path, job
):
    report_rows = job(spark, odd.path, str(tmp_path)).collect()
    deleted_keys = {
        (row.tenant, row.id) for row in report_rows if row.asDict().get("deleted", True)
    }
    assert_same_rows(
        collect_rows(SearchIndex(spark, tmp_path).objects().select("tenant", "id")),
        odd.index.keys() - deleted_keys,
    )


def test_docid_of_deleted_object_is_not_reused(spark, tmp_path):
    Writer(SearchIndex(spark, tmp_path)).put([{"id": "a"}])
    original_docid = SearchIndex(spark, tmp_path).objects().first().docid
    SearchIndex(spark, tmp_path).write(
        spark.createDataFrame([], INDEXED_OBJECTS_SCHEMA)
    )
    Writer(SearchIndex(spark, tmp_path)).put([{"id": "a"}])
    assert SearchIndex(spark, tmp_path).objects().first().docid > original_docid


def test_orphaned_search_hits_are_reported_per_tenant(spark, odd, tmp_path):
    reconciliation.search_from_store(spark, odd.path, f"{tmp_path}/met")
    tenant_by_search_id = {
        search["search_id"]: b.tenant(search["app"]) for search in odd.saved_searches
    }
    orphans_by_tenant = b.group_by(
        (row for row in searches.search_from_store(odd) if row[3] == "orphan"),
        lambda row: tenant_by_search_id[row[0]],
    )
    expected = [
        (tenant, len({row[1] for row in rows}), len(rows))
        for tenant, rows in orphans_by_tenant.items()
    ]
    assert expected
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/met")), expected)


def test_listing_files_are_in_rank_order(spark, odd, tmp_path, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        listings.export_sorted_listing(spark, odd.path, str(tmp_path / "listing"))
    files = sorted((tmp_path / "listing" / "tenant=lumovek").glob("*.parquet"))
    ranks = [
        rank
        for file in files
        for rank in pq.ParquetFile(file).read()["hit_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, len(odd.by_tenant["lumovek"]) + 1))


def test_restore_index_skips_blank_lines_in_export(spark, tmp_path):
    partition_dir = tmp_path / "export" / "tenant=t"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text(
        '\n{"docid":1,"id":"a"}\n  \n\n{"docid":2,"id":"b"}\n'
    )
    index = SearchIndex(spark, tmp_path / "index")
    maintenance.restore_index(index, f"{tmp_path}/export")
    assert_same_rows(
        collect_rows(index.objects().select("tenant", "id")), [("t", "a"), ("t", "b")]
    )


def test_loading_files_quarantines_invalid_uploads_and_is_idempotent(spark, tmp_path):
    """The upload bodies and the corrupt record are synthetic test data."""
    valid_body = '{"id":"a","type":"t","n":2,"nstd":[7,{"x":{"y":true}}]}'
    bodies = ['{"id":"a","n":1}', valid_body, '{"id":"b","n":"1"}', '{"id":']
    lines = [
        json.dumps({"upload_id": n, "body": body}) for n, body in enumerate(bodies)
    ]
    (tmp_path / "uploads.json").write_text(
        "\n".join([*lines, lines[1], "", "not a record"])
    )
    index_path = f"{tmp_path}/index"
    for _ in range(2):
        json_uploads.load_upload_files(spark, f"{tmp_path}/uploads.json", index_path)
    objects_df = SearchIndex(spark, index_path).objects()
    assert collect_rows(objects_df.select("tenant", "id", "source")) == [
        ("root", "a", valid_body)
    ]
    assert objects_df.select("children.source").first()[0] == [None, '{"x":{"y":true}}']
    parent_fields = [(-1, "id", "a"), (-1, "type", "t"), (-1, "n", "2")]
    child_fields = [(1, "x.y", "true"), (1, "type", "t"), (1, "nstdparentid", "a")]
    assert_same_rows(
        collect_rows(
            explode_field_values(objects_df, []).select("child_pos", "field", "value")
        ),
        parent_fields + child_fields,
    )
    rejected_rows = [
        (bodies[2], "conflict"),
        (bodies[3], "malformed"),
        ("not a record", "damaged_line"),
    ]
    assert_same_rows(
        collect_rows(
            json_uploads.read_quarantine(spark, index_path).select("body", "reason")
        ),
        rejected_rows,
    )
