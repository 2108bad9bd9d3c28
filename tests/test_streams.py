"""Tests for streaming query failure, recovery and compaction."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siftwell import Searcher, SearchIndex
from siftwell.functions.fields import child_count
from siftwell.plans.json_uploads import read_quarantine
from siftwell.plans.maintenance import delete_objects, upsert_objects
from siftwell.schema import TABLE_SCHEMAS, TEXT
from siftwell.sources import index as index_module
from siftwell.streaming import feeds
from tests.brute_force import writes
from tests.compare import (
    assert_matches_brute_force,
    assert_same_rows,
    collect_rows,
    run_concurrently,
)
from tests.odd_tables import write_table

STREAMING_JOBS = [
    feeds.stream_change_feed,
    feeds.stream_type_counts,
    feeds.stream_document_frequencies,
    feeds.stream_json_uploads,
    feeds.stream_search_alerts,
    feeds.stream_lookup_orphans,
]


def assert_streams_fail(spark, tables, work_dir, jobs):
    for future in run_concurrently(
        lambda job: job(spark, tables.path, f"{work_dir}/{job.__name__}"), jobs
    ).values():
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            future.result()


def assert_streams_resume(spark, tables, work_dir, jobs):
    for job, future in run_concurrently(
        lambda job: job(spark, tables.path, f"{work_dir}/{job.__name__}"), jobs
    ).items():
        assert_matches_brute_force(job.__name__, future.result(), tables)


def test_streams_recover_from_failure_after_batch_write(
    spark, odd, tmp_path, monkeypatch
):
    """The second micro-batch is written but not committed to the checkpoint, so Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    with monkeypatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        assert_streams_fail(spark, odd, tmp_path, STREAMING_JOBS)
    assert_streams_resume(spark, odd, tmp_path, STREAMING_JOBS)


def test_streams_recover_from_failure_between_write_and_publish(
    spark, odd, tmp_path, monkeypatch
):
    original_publish = index_module.publish_release
    publishing_jobs = STREAMING_JOBS[:4]

    def fail_on_second_release(session, root, previous, **updates):
        if previous["number"] == 1:
            raise InterruptedError("stopped by the test")
        return original_publish(session, root, previous, **updates)

    with monkeypatch.context() as patch:
        for module in (index_module, feeds):
            patch.setattr(module, "publish_release", fail_on_second_release)
        assert_streams_fail(spark, odd, tmp_path, publishing_jobs)
    assert_streams_resume(spark, odd, tmp_path, publishing_jobs)


def create_out_of_order_stream(spark, source_dir, table_name, rows):
    """Create a file stream in which the second half of the rows arrives first."""
    for n, chunk in enumerate([rows[len(rows) // 2 :], rows[: len(rows) // 2]]):
        (source_dir / str(n)).mkdir(parents=True)
        write_table(source_dir / str(n), table_name, chunk)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{source_dir}/*")
    )


def test_stale_changes_are_ignored_after_compaction(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 1)
    index = SearchIndex(
        spark, tmp_path / "index", start=f"{odd.path}/indexed_objects.parquet"
    )
    initial_df = index.objects()
    feed = create_out_of_order_stream(
        spark, tmp_path / "feed", "object_changes", odd.object_changes
    )
    for query in [
        feeds.start_changes_stream(feed, index),
        feeds.start_type_counts_stream(feed, initial_df, f"{tmp_path}/counts"),
        feeds.start_word_frequencies_stream(feed, initial_df, f"{tmp_path}/words"),
    ]:
        query.awaitTermination()

    index = SearchIndex(spark, tmp_path / "index")
    assert index.pending_changes().isEmpty()
    summary = index.objects().select(
        "tenant", "id", "seq", "type", "name", "updated", TEXT, child_count()
    )
    assert_matches_brute_force("stream_change_feed", summary, odd)
    assert_matches_brute_force(
        "stream_type_counts", feeds.read_type_counts(spark, tmp_path / "counts"), odd
    )
    frequencies = feeds.read_word_frequencies(spark, tmp_path / "words")
    assert_matches_brute_force("stream_document_frequencies", frequencies, odd)
    new_docids = [
        row.docid for row in index.objects().where(F.col("seq").isNotNull()).collect()
    ]
    assert len(set(new_docids)) == len(new_docids) and min(new_docids) > max(
        o["docid"] for o in odd.indexed_objects
    )


@pytest.mark.parametrize("fold_from_share", [0.0, 100.0])
def test_stale_uploads_are_ignored_and_invalid_uploads_quarantined_once(
    spark, odd, tmp_path, monkeypatch, fold_from_share
):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 1)
    monkeypatch.setattr(feeds, "FOLD_FROM_SHARE", fold_from_share)
    index_path = f"{tmp_path}/index"
    feed = create_out_of_order_stream(
        spark, tmp_path / "feed", "json_uploads", odd.json_uploads
    )
    feeds.start_uploads_stream(feed, SearchIndex(spark, index_path)).awaitTermination()

    versions = SearchIndex(spark, index_path).objects().select("tenant", "id", "docid")
    assert_same_rows(
        collect_rows(versions), [row[:3] for row in writes.stream_json_uploads(odd)]
    )
    invalid_uploads = [
        (upload["upload_id"], upload["flaw"])
        for upload in writes.uploads(odd)
        if upload["flaw"]
    ]
    assert_same_rows(
        collect_rows(read_quarantine(spark, index_path).select("upload_id", "reason")),
        invalid_uploads,
    )


def test_pending_changes_are_visible_to_searches_and_batch_jobs(
    spark, make_tables, tmp_path
):
    keys = ["xa", "xb", "xc", "ya"]
    objects = [
        {"docid": n, "tenant": tenant, "id": object_id, "type": "old"}
        for n, (tenant, object_id) in enumerate(keys)
    ]
    changes = [
        {"seq": 1, "op": "index", "app": "x", "id": "a", "type": "new"},
        {"seq": 2, "op": "unindex", "app": "x", "id": "b"},
        {"seq": 3, "op": "index", "app": "y", "id": "z", "type": "new"},
    ]
    initial_df = spark.read.parquet(
        f"{make_tables(indexed_objects=objects).path}/indexed_objects.parquet"
    )
    index = SearchIndex(spark, tmp_path / "index")
    index.write(initial_df, with_postings=True)
    feed = create_out_of_order_stream(
        spark, tmp_path / "feed", "object_changes", changes
    )
    feeds.start_changes_stream(feed, index).awaitTermination()
    index.compact(least_share=1.0)
    assert index.pending_changes().count() == 3
    for object_type, object_id in {"old": "c", "new": "a"}.items():
        assert collect_rows(
            Searcher(index, "x")
            .find_terms(None, {"type": object_type})
            .objects.select("id")
        ) == [(object_id,)]

    # Replaying duplicate changes must not restore a tenant's deleted objects.
    index.write(index.objects().limit(0), changed=["y"])
    (tmp_path / "feed" / "copies").mkdir()
    write_table(tmp_path / "feed" / "copies", "object_changes", changes)
    feeds.start_changes_stream(feed, index).awaitTermination()
    assert_same_rows(
        collect_rows(index.objects().select("tenant", "id", "type")),
        [("x", "c", "old"), ("x", "a", "new")],
    )


def test_streamed_change_does_not_overwrite_newer_batch_change(
    spark, make_tables, tmp_path
):
    batch_changes = [
        {"seq": 10, "op": "index", "id": "a", "name": "batch"},
        {"seq": 11, "op": "unindex", "id": "b"},
    ]
    tables = make_tables(
        indexed_objects=[{"docid": 1, "tenant": "root", "id": "b"}],
        object_changes=batch_changes,
    )
    for job in (upsert_objects, delete_objects):
        job(spark, tables.path, f"{tmp_path}/index")
    late_changes = [
        {"seq": 5 + n, "op": "index", "id": object_id, "name": "stream"}
        for n, object_id in enumerate("abc")
    ]
    index = SearchIndex(spark, tmp_path / "index")
    feeds.start_changes_stream(
        create_out_of_order_stream(
            spark, tmp_path / "feed", "object_changes", late_changes
        ),
        index,
    ).awaitTermination()
    assert_same_rows(
        collect_rows(index.objects().select("id", "name")),
        [("a", "batch"), ("c", "stream")],
    )


def test_table_replay_preserves_arrival_order(spark, odd, tmp_path):
    table_path = f"{odd.path}/object_changes.parquet"
    feed = feeds.replay_as_stream(
        spark, table_path, TABLE_SCHEMAS["object_changes"], f"{tmp_path}/files"
    )
    batches = []
    writer = feed.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df.select("arrived_at")))
    )
    writer.option("checkpointLocation", f"{tmp_path}/stream").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 3 and sum(map(len, batches)) == len(odd.object_changes)
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))


def test_micro_batch_accesses_state_only_for_changed_keys(spark, make_tables, tmp_path):
    """The initial state files are deliberately corrupted, so rereading any of them would fail the batch."""
    objects = [
        {"docid": n, "tenant": "root", "id": str(n), "type": "old"} for n in range(2000)
    ]
    initial_df = spark.read.parquet(
        f"{make_tables(indexed_objects=objects).path}/indexed_objects.parquet"
    )
    feed = create_out_of_order_stream(
        spark,
        tmp_path / "feed",
        "object_changes",
        [{"seq": 1, "op": "unindex", "id": "0"}],
    )
    feeds.start_type_counts_stream(
        feed, initial_df, f"{tmp_path}/counts"
    ).awaitTermination()

    for file in tmp_path.glob("counts/start/*/*.parquet"):
        file.write_bytes(b"damaged")
    sparse_changes = [
        {"seq": 2 + n, "op": "index", "id": str(n % 20 * 100), "type": f"new {n // 20}"}
        for n in range(400)
    ]
    (tmp_path / "feed" / "later").mkdir()
    write_table(tmp_path / "feed" / "later", "object_changes", sparse_changes)
    query = feeds.start_type_counts_stream(feed, initial_df, f"{tmp_path}/counts")
    query.awaitTermination()

    [state_op] = query.lastProgress.stateOperators
    assert (state_op.numRowsTotal, state_op.numRowsUpdated) == (
        2000,
        20,
    ) and state_op.customMetrics["rocksdbGetCount"] <= 3 * 20
    counts = feeds.read_type_counts(spark, f"{tmp_path}/counts")
    assert_same_rows(
        collect_rows(counts.select("type", "objects")), [("old", 1980), ("new 19", 20)]
    )
