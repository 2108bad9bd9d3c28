"""Structured Streaming jobs that incrementally update materialized tables from change, upload and lookup feeds.

Each `start_..._stream` function starts a streaming query, and each `stream_...` function runs it over a
recorded table and returns the final state. Checkpoints are stored next to the output, so the same call
resumes a stopped job. Spark then replays the unfinished batch, which is safe: the feeds already contain
duplicates, and every job ignores rows it has processed before. Late rows are never dropped for lateness.
"""

import uuid
from collections.abc import Callable, Mapping
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell import sql
from siftwell.functions.fields import child_count
from siftwell.functions.text import is_filled
from siftwell.operators.calls import (
    last_changes,
    resolve_tenant,
    valid_changes,
    with_scope_and_pagination,
)
from siftwell.operators.documents import word_counts
from siftwell.operators.matching import (
    find_matching_documents,
    build_plain_clauses,
    term_clauses,
)
from siftwell.operators.ranking import with_new_docids
from siftwell.operators.scaling import (
    checkpoint_for_join,
    ensure_checkpoint_dir,
    new_work_dir,
    session_settings,
    spread,
)
from siftwell.plans.json_uploads import (
    add_uploads,
    to_searchable_objects,
    read_quarantine,
)
from siftwell.schema import (
    ID_LOOKUPS_SCHEMA,
    INDEXED_OBJECTS_SCHEMA,
    JSON_UPLOADS_SCHEMA,
    OBJECT_KEY,
    OBJECT_CHANGES_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    STORE_OBJECTS_SCHEMA,
    TEXT,
)
from siftwell.sources.index import (
    COMPACT_EVERY,
    FOLD_FROM_SHARE,
    SearchIndex,
    read_latest_snapshot,
    publish_release,
)
from siftwell.sources.uploads import parse_uploads
from siftwell.streaming.swaps import (
    STATE_FORMAT_VERSION,
    STATE_STORE_SETTINGS,
    compute_group_count,
    track_state_transitions,
)

# The default trigger stops once the backlog is processed. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_TYPE_COUNTS_SCHEMA = "tenant string, type string, objects bigint, documents bigint"
_FREQUENCIES_SCHEMA = "tenant string, term string, doc_freq bigint, total_freq bigint"
_ALERTS_SCHEMA = "search_id bigint, seq bigint, tenant string, id string"
_ORPHAN_LOOKUPS_SCHEMA = (
    "tenant string, id string, call_id bigint, called_at timestamp_ntz"
)
_CALL_TYPE = "struct<called_at:timestamp_ntz,call_id:bigint>"
_ORPHAN_REPORT_SCHEMA = f"tenant string, id string, calls bigint, first_call {_CALL_TYPE}, last_call {_CALL_TYPE}"


def replay_as_stream(
    spark: SparkSession,
    table_path: str,
    schema: str,
    work_path: str,
    arrival: str = "arrived_at",
    batches: int = 3,
) -> DataFrame:
    """Replay a recorded Parquet table as a stream of about `batches` micro-batches.

    A table with enough files is read in place. Otherwise it is first split by `arrival` time range into
    files under `work_path`. The split happens only once, so a resumed stream sees the same files.
    """
    table = spark.read.schema(schema).parquet(table_path)
    if len(table.inputFiles()) < batches:
        snapshot = read_latest_snapshot(spark, work_path)
        if snapshot["number"] == 0:
            folder = uuid.uuid4().hex
            arrival_micros = F.coalesce(
                F.unix_micros(F.col(arrival).cast("timestamp")), F.lit(0)
            )
            boundaries = table.agg(
                F.percentile_approx(
                    arrival_micros, [i / batches for i in range(1, batches)]
                )
            ).first()[0]
            # The file source processes files in the order they were written.
            for lower, upper in pairwise([-(2**63), *(boundaries or []), 2**63 - 1]):
                table.where(
                    (arrival_micros > lower) & (arrival_micros <= upper)
                ).write.mode("append").parquet(f"{work_path}/{folder}")
            snapshot = publish_release(spark, work_path, snapshot, folder=folder)
        table_path = f"{work_path}/{snapshot['folder']}"
    num_files = len(spark.read.schema(schema).parquet(table_path).inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", ceil(num_files / batches))
        .parquet(table_path)
    )


def start_changes_stream(
    changes: DataFrame, index: SearchIndex, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start applying a stream of index and unindex calls. The highest seq per object wins, even if it arrives late."""

    def apply_changes(batch: DataFrame, _: int) -> None:
        latest_changes = index.not_overtaken(
            last_changes(batch), batch.agg(F.min("seq")).first()[0]
        )
        index.add_changes(with_new_docids(latest_changes, index.top_docid(), ["seq"]))
        if len(index.release["changes"]) >= COMPACT_EVERY:
            index.compact(FOLD_FROM_SHARE)

    writer = changes.writeStream.foreachBatch(apply_changes).option(
        "checkpointLocation", f"{index.path}/_stream"
    )
    return writer.trigger(**trigger).start()


def stream_change_feed(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Apply the change feed to an index initialized from `indexed_objects`, and return its final objects."""
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    changes = replay_as_stream(
        spark,
        f"{data_dir}/object_changes.parquet",
        OBJECT_CHANGES_SCHEMA,
        f"{index_path}/replay",
    )

    start_changes_stream(changes, index).awaitTermination()
    return index.objects().select(
        *OBJECT_KEY,
        "seq",
        "type",
        "name",
        "updated",
        TEXT,
        child_count().alias("children"),
    )


def _write_initial_state(start: DataFrame, path: str) -> dict:
    """Write the initial `state` of every key, which the first batch loads into the state store.

    Returns the metadata for the first snapshot: the data location, and the state store's group count and format.
    """
    folder = f"start/{uuid.uuid4().hex}"
    start.write.parquet(f"{path}/{folder}")
    saved_state = start.sparkSession.read.schema(start.schema).parquet(
        f"{path}/{folder}"
    )
    return {
        "start": folder,
        "groups": compute_group_count(saved_state.count()),
        "state_format": STATE_FORMAT_VERSION,
    }


def _start_transitions_stream(
    changes: DataFrame,
    state: Column,
    path: str,
    trigger: Mapping,
    update_fn: Callable[[DataFrame, dict], dict],
) -> StreamingQuery:
    """Start passing each batch's state transitions to `update_fn`, which returns the next snapshot's metadata."""
    spark = changes.sparkSession
    state_updates = valid_changes(changes).select(
        *OBJECT_KEY, "seq", F.when(F.col("op") == "index", state).alias("state")
    )
    startup_snapshot = read_latest_snapshot(spark, path)
    if startup_snapshot.get("state_format") != STATE_FORMAT_VERSION:
        raise ValueError(
            f"The stream in {path} keeps its state in an earlier format. Start it in a new folder."
        )
    initial_state = spark.readStream.schema(state_updates.drop("seq").schema).parquet(
        f"{path}/{startup_snapshot['start']}"
    )

    def publish_batch(transitions: DataFrame, batch_id: int) -> None:
        snapshot = read_latest_snapshot(spark, path)
        transitions_path = f"{path}/swaps/{uuid.uuid4().hex}"
        # Evaluating a batch advances the state store, so evaluate it exactly once, even when it is a replay.
        transitions.write.parquet(transitions_path)
        if snapshot.get("batch") != batch_id:
            metadata = update_fn(
                spark.read.schema(transitions.schema).parquet(transitions_path),
                snapshot,
            )
            publish_release(spark, path, snapshot, **metadata, batch=batch_id)

    writer = track_state_transitions(
        initial_state, state_updates, startup_snapshot["groups"]
    ).writeStream.foreachBatch(publish_batch)
    with session_settings(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        },
    ):
        return (
            writer.option("checkpointLocation", f"{path}/_stream")
            .trigger(**trigger)
            .start()
        )


def start_type_counts_stream(
    changes: DataFrame,
    objects: DataFrame,
    output_path: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start publishing the `objects` and `documents` counts per tenant and type after each batch of changes."""
    spark = objects.sparkSession
    state = F.struct("type", (child_count() + 1).alias("size"))

    snapshot = read_latest_snapshot(spark, output_path)
    if snapshot["number"] == 0:
        initial_state = objects.select(*OBJECT_KEY, state.alias("state"))
        folder = uuid.uuid4().hex
        initial_counts = (
            initial_state.where(is_filled("state.type"))
            .groupBy("tenant", "state.type")
            .agg(F.count("*").alias("objects"), F.sum("state.size").alias("documents"))
        )
        initial_counts.write.parquet(f"{output_path}/counts/{folder}")
        publish_release(
            spark,
            output_path,
            snapshot,
            **_write_initial_state(initial_state, output_path),
            counts=folder,
        )

    def update_counts(transitions: DataFrame, _: dict) -> dict:
        signed_states = F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after"))
        counts = (
            transitions.select("tenant", signed_states.alias("objects", "state"))
            .select(
                "tenant",
                "state.type",
                "objects",
                (F.col("objects") * F.col("state.size")).alias("documents"),
            )
            .where(is_filled("type"))
            .unionByName(read_type_counts(spark, output_path))
            .groupBy("tenant", "type")
            .agg(
                F.sum("objects").alias("objects"), F.sum("documents").alias("documents")
            )
            .where(F.col("objects") > 0)
        )
        folder = uuid.uuid4().hex
        counts.write.parquet(f"{output_path}/counts/{folder}")
        return {"counts": folder}

    return _start_transitions_stream(
        changes, state, output_path, trigger, update_counts
    )


def read_type_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest counts published by `start_type_counts_stream`."""
    snapshot = read_latest_snapshot(spark, output_path)
    return spark.read.schema(_TYPE_COUNTS_SCHEMA).parquet(
        f"{output_path}/counts/{snapshot['counts']}"
    )


def stream_type_counts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Update the counts per tenant and type from the recorded changes, and return the final counts."""
    output_path = output_path or new_work_dir(spark, "type-counts")
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    changes = replay_as_stream(
        spark,
        f"{data_dir}/object_changes.parquet",
        OBJECT_CHANGES_SCHEMA,
        f"{output_path}/replay",
    )

    start_type_counts_stream(changes, objects, output_path).awaitTermination()
    return read_type_counts(spark, output_path)


def start_word_frequencies_stream(
    changes: DataFrame,
    objects: DataFrame,
    output_path: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start updating the word frequencies of the main text field from a stream of changes.

    The vocabulary is large, so each batch writes only its deltas, which are summed on read.
    """
    spark = objects.sparkSession
    # An object with no text is equivalent to a deleted one, so it needs no state.
    parent_and_child_texts = F.array_compact(
        F.array_prepend(f"nstd.{TEXT}", F.col(TEXT))
    )
    texts = F.when(F.array_size("nstd") > 0, parent_and_child_texts).when(
        F.col(TEXT).isNotNull(), F.array(TEXT)
    )
    initial_state = objects.select(*OBJECT_KEY, texts.alias("state"))

    snapshot = read_latest_snapshot(spark, output_path)
    if snapshot["number"] == 0:
        metadata = _write_initial_state(initial_state, output_path)
        folder = f"frequencies/{uuid.uuid4().hex}"
        saved_state = spread(
            spark.read.schema(initial_state.schema).parquet(
                f"{output_path}/{metadata['start']}"
            ),
            "id",
        )
        initial_counts = word_counts(
            saved_state.select("tenant", F.explode("state").alias("value")), ["tenant"]
        )
        initial_counts.drop("leading").write.parquet(f"{output_path}/{folder}")
        publish_release(spark, output_path, snapshot, **metadata, frequencies=[folder])

    def update_frequencies(transitions: DataFrame, snapshot: dict) -> dict:
        signed_states = F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after"))
        signed_texts = transitions.select(
            "tenant", signed_states.alias("sign", "state")
        ).withColumn("value", F.explode("state"))
        deltas = word_counts(signed_texts, ["tenant"], F.col("sign")).drop("leading")
        updates = deltas.where((F.col("doc_freq") != 0) | (F.col("total_freq") != 0))
        previous_folders = snapshot["frequencies"]
        folder = f"frequencies/{uuid.uuid4().hex}"
        if len(previous_folders) >= COMPACT_EVERY:
            updates = updates.unionByName(read_word_frequencies(spark, output_path))
            previous_folders = []
        updates.write.parquet(f"{output_path}/{folder}")
        return {"frequencies": [*previous_folders, folder]}

    return _start_transitions_stream(
        changes, texts, output_path, trigger, update_frequencies
    )


def read_word_frequencies(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the `doc_freq` and `total_freq` per tenant and term, as maintained by `start_word_frequencies_stream`."""
    folders = read_latest_snapshot(spark, output_path)["frequencies"]
    return (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(*(f"{output_path}/{folder}" for folder in folders))
        .groupBy("tenant", "term")
        .agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("total_freq").alias("total_freq")
        )
        .where(F.col("doc_freq") > 0)
    )


def stream_document_frequencies(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Update the word frequencies used by similarity search from the recorded changes, and return them."""
    output_path = output_path or new_work_dir(spark, "frequencies")
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    changes = replay_as_stream(
        spark,
        f"{data_dir}/object_changes.parquet",
        OBJECT_CHANGES_SCHEMA,
        f"{output_path}/replay",
    )

    start_word_frequencies_stream(changes, objects, output_path).awaitTermination()
    return read_word_frequencies(spark, output_path)


def start_alerts_stream(
    changes: DataFrame,
    saved_searches: DataFrame,
    output_path: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start matching every upserted object against the saved term searches and plain queries.

    Each match is appended once to the Parquet table `alerts` in the output folder.
    """
    spark = saved_searches.sparkSession
    alerts_path = f"{output_path}/alerts"
    ensure_checkpoint_dir(spark)
    searches = with_scope_and_pagination(saved_searches)
    clauses = (
        term_clauses(searches.where(F.col("api") == "terms"))
        .unionByName(
            build_plain_clauses(searches.where(F.col("api") == "query")),
            allowMissingColumns=True,
        )
        .checkpoint()
    )
    spark.createDataFrame([], _ALERTS_SCHEMA).limit(0).write.mode("append").parquet(
        alerts_path
    )

    def write_alerts(batch: DataFrame, _: int) -> None:
        upserts = (
            valid_changes(batch)
            .where(F.col("op") == "index")
            .withColumnRenamed("seq", "docid")
        )
        matches = find_matching_documents(upserts, clauses, carried=OBJECT_KEY).select(
            "search_id", F.col("docid").alias("seq"), *OBJECT_KEY
        )
        min_seq = batch.agg(F.min("seq")).first()[0]
        existing_alerts = (
            spark.read.schema(_ALERTS_SCHEMA)
            .parquet(alerts_path)
            .where(F.col("seq") >= F.lit(min_seq))
        )
        matches.distinct().join(
            existing_alerts, ["search_id", "seq"], "left_anti"
        ).write.mode("append").parquet(alerts_path)

    writer = changes.writeStream.foreachBatch(write_alerts).option(
        "checkpointLocation", f"{output_path}/_stream"
    )
    return writer.trigger(**trigger).start()


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Emit an alert for each recorded upsert that matches a saved search, and return all alerts."""
    output_path = output_path or new_work_dir(spark, "alerts")
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )
    changes = replay_as_stream(
        spark,
        f"{data_dir}/object_changes.parquet",
        OBJECT_CHANGES_SCHEMA,
        f"{output_path}/replay",
    )

    start_alerts_stream(changes, saved_searches, output_path).awaitTermination()
    return spark.read.schema(_ALERTS_SCHEMA).parquet(f"{output_path}/alerts")


def start_uploads_stream(
    uploads: DataFrame, index: SearchIndex, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start indexing a stream of uploads. The highest upload_id per object wins; invalid uploads are quarantined."""
    spark = uploads.sparkSession
    ensure_checkpoint_dir(spark)

    def index_batch(batch: DataFrame, _: int) -> None:
        parsed = parse_uploads(batch).checkpoint()
        min_upload_id = parsed.agg(F.min("upload_id")).first()[0]
        latest_objects = (
            to_searchable_objects(parsed.where(F.col("flaw").isNull()))
            .withColumn(
                "recency",
                F.row_number().over(
                    Window.partitionBy(OBJECT_KEY).orderBy(F.desc("seq"))
                ),
            )
            .where(F.col("recency") == 1)
            .withColumn("op", F.lit("index"))
        )
        quarantined = read_quarantine(spark, index.path)
        quarantine_folders = index.release.get("quarantine", [])
        rejected = (
            parsed.where(F.col("flaw").isNotNull())
            .select("upload_id", "tenant", "body", F.col("flaw").alias("reason"))
            .join(
                quarantined.where(F.col("upload_id") >= F.lit(min_upload_id)),
                "upload_id",
                "left_anti",
            )
        )
        if len(quarantine_folders) >= COMPACT_EVERY:
            rejected = rejected.unionByName(quarantined)
            quarantine_folders = []

        folder = f"quarantine/{uuid.uuid4().hex}"
        rejected.write.parquet(f"{index.path}/{folder}")
        index.add_changes(
            index.not_overtaken(latest_objects, min_upload_id),
            quarantine=[*quarantine_folders, folder],
        )
        if len(index.release["changes"]) >= COMPACT_EVERY:
            index.compact(FOLD_FROM_SHARE)

    writer = uploads.writeStream.foreachBatch(index_batch).option(
        "checkpointLocation", f"{index.path}/_upload_stream"
    )
    return writer.trigger(**trigger).start()


def stream_json_uploads(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Index the recorded uploads as a stream, and return the latest version of each object with its field names."""
    index_path = index_path or new_work_dir(spark, "index")
    uploads = replay_as_stream(
        spark,
        f"{data_dir}/json_uploads.parquet",
        JSON_UPLOADS_SCHEMA,
        f"{index_path}/replay",
    )

    index = SearchIndex(spark, index_path)
    start_uploads_stream(uploads, index).awaitTermination()
    return index.objects().select(
        *OBJECT_KEY,
        F.col("seq").alias("upload_id"),
        "type",
        F.sort_array(F.array_distinct("fields.field")).alias("fields"),
        F.size(F.array_compact("children")).alias("children"),
    )


def start_validated_uploads_stream(
    uploads: DataFrame, index_path: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Like `start_uploads_stream`, but also quarantine uploads that conflict with a field's established type.

    Each batch is one `add_uploads` call, so a field's type is set by the lowest upload_id in the first batch
    that contains the field, and replaying a batch after a restart is a no-op.
    """

    def index_batch(batch: DataFrame, _: int) -> None:
        add_uploads(batch, index_path)

    writer = uploads.writeStream.foreachBatch(index_batch).option(
        "checkpointLocation", f"{index_path}/_checked_stream"
    )
    return writer.trigger(**trigger).start()


def stream_checked_uploads(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    resumed_at: str = "2026-01-08",
) -> DataFrame:
    """Run `start_validated_uploads_stream` on uploads that arrived before `resumed_at`, then resume with the rest.

    Returns `upload_id`, `tenant` and `status`. The status is 'indexed' for each upload in the final index,
    and the rejection reason for each quarantined upload.
    """
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")

    is_before_cutoff = F.col("arrived_at") < F.lit(resumed_at).cast("timestamp_ntz")
    inbox_path = f"{index_path}/inbox"
    for arrival_filter in (is_before_cutoff, ~is_before_cutoff):
        uploads.where(arrival_filter).write.mode("append").parquet(inbox_path)
        start_validated_uploads_stream(
            spark.readStream.schema(JSON_UPLOADS_SCHEMA).parquet(inbox_path), index_path
        ).awaitTermination()

    indexed = (
        SearchIndex(spark, index_path)
        .objects()
        .select("seq", "tenant", F.lit("indexed"))
    )
    quarantined = read_quarantine(spark, index_path).select(
        "upload_id", "tenant", F.col("reason").alias("status")
    )
    return quarantined.union(indexed)


def start_orphan_lookups_stream(
    lookups: DataFrame,
    orphans: DataFrame,
    output_path: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start counting the id lookups that match one of `orphans` by tenant and id.

    Each batch appends its new matches to the Parquet table `meetings`, partitioned by day, and publishes
    the report that `read_orphan_report` returns. Duplicates of a call fall on the same day, so a batch reads
    only the partitions for its own days, however late a call arrives. Spark's state store is not used.
    """
    spark = orphans.sparkSession
    matches_path = f"{output_path}/meetings"
    orphan_keys = checkpoint_for_join(orphans.select(OBJECT_KEY).where(is_filled("id")))
    schema = f"{_ORPHAN_LOOKUPS_SCHEMA}, batch bigint, day date"
    spark.createDataFrame([], schema).limit(0).write.mode("append").partitionBy(
        "day"
    ).parquet(matches_path)

    def update_report(batch: DataFrame, batch_id: int) -> None:
        snapshot = read_latest_snapshot(spark, output_path)
        if snapshot.get("batch") == batch_id:
            return
        # Rows appended by an interrupted attempt at this same batch have not been counted yet.
        days = batch.agg(F.collect_set(F.to_date("called_at"))).first()[0]
        existing_matches = spark.read.schema(schema).parquet(matches_path)
        counted_matches = existing_matches.where(
            F.col("day").isin(days) & (F.col("batch") < batch_id)
        )
        new_matches = (
            batch.select(
                resolve_tenant("app").alias("tenant"),
                F.explode("ids").alias("id"),
                "call_id",
                "called_at",
            )
            .join(orphan_keys, OBJECT_KEY, "left_semi")
            .distinct()
            .join(counted_matches, [*OBJECT_KEY, "call_id"], "left_anti")
            .withColumns(
                {"batch": F.lit(batch_id).cast("bigint"), "day": F.to_date("called_at")}
            )
            .checkpoint()
        )
        new_matches.write.mode("append").partitionBy("day").parquet(matches_path)

        call = F.struct("called_at", "call_id")
        folder = f"report/{uuid.uuid4().hex}"
        report = (
            new_matches.select(
                *OBJECT_KEY,
                F.lit(1).alias("calls"),
                call.alias("first_call"),
                call.alias("last_call"),
            )
            .unionByName(read_orphan_report(spark, output_path))
            .groupBy(OBJECT_KEY)
            .agg(
                F.sum("calls").alias("calls"),
                F.min("first_call").alias("first_call"),
                F.max("last_call").alias("last_call"),
            )
        )
        report.write.parquet(f"{output_path}/{folder}")
        publish_release(spark, output_path, snapshot, report=[folder], batch=batch_id)

    writer = lookups.writeStream.foreachBatch(update_report).option(
        "checkpointLocation", f"{output_path}/_stream"
    )
    return writer.trigger(**trigger).start()


def read_orphan_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the `calls`, `first_call` and `last_call` of each orphan matched by `start_orphan_lookups_stream`."""
    folders = read_latest_snapshot(spark, output_path).get("report", [])
    return spark.read.schema(_ORPHAN_REPORT_SCHEMA).parquet(
        *(f"{output_path}/{folder}" for folder in folders)
    )


def stream_lookup_orphans(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Report the orphans (objects indexed but missing from the store) requested by the recorded id lookups."""
    output_path = output_path or new_work_dir(spark, "orphans")
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    lookups = replay_as_stream(
        spark,
        f"{data_dir}/id_lookups.parquet",
        ID_LOOKUPS_SCHEMA,
        f"{output_path}/replay",
        "called_at",
    )

    expected_in_store = objects.where(
        (F.col("appid") == F.col("tenant")) & F.col("stored")
    )
    start_orphan_lookups_stream(
        lookups, expected_in_store.join(store, OBJECT_KEY, "left_anti"), output_path
    ).awaitTermination()

    return read_orphan_report(spark, output_path).select(
        *OBJECT_KEY,
        "calls",
        F.col("first_call.call_id").alias("first_call_id"),
        F.col("last_call.call_id").alias("last_call_id"),
    )


# DuckDB reference queries that the tests compare these jobs against.

STREAM_CHANGE_FEED_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, id, seq, type, name, updated, properties.text AS text, children FROM changed_objects
"""

STREAM_TYPE_COUNTS_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, type, count(*) AS objects, sum(1 + children)::BIGINT AS documents
FROM changed_objects WHERE regexp_matches(type, {sql.NON_BLANK_PATTERN}) GROUP BY tenant, type
"""

STREAM_DOCUMENT_FREQUENCIES_SQL = f"""{sql.COMMON_CTES},
texts AS (
    SELECT tenant, properties.text AS text FROM changed_objects
    UNION ALL
    SELECT tenant, unnest(list_transform(nstd, lambda child: child.properties.text)) FROM changed_objects
),
numbered AS (SELECT *, row_number() OVER () AS text_no FROM texts)
SELECT tenant, term, count(DISTINCT text_no) AS doc_freq, count(*) AS total_freq
FROM (SELECT tenant, text_no, unnest({sql.words('text')}) AS term FROM numbered)
GROUP BY tenant, term
"""

STREAM_LOOKUP_ORPHANS_SQL = f"""{sql.COMMON_CTES},
sought AS (
    SELECT DISTINCT call_id, called_at, unnest(ids) AS id,
        regexp_replace(coalesce(app, 'root'), {sql.TRIM_PATTERN}, '', 'g') AS tenant
    FROM id_lookups
),
orphans AS (SELECT * FROM objects ANTI JOIN store_objects USING (tenant, id) WHERE appid = tenant AND "stored")
SELECT tenant, id, count(*) AS calls, first(call_id ORDER BY called_at, call_id) AS first_call_id,
    last(call_id ORDER BY called_at, call_id) AS last_call_id
FROM sought JOIN orphans USING (tenant, id) WHERE tenant <> '' AND regexp_matches(id, {sql.NON_BLANK_PATTERN}) GROUP BY tenant, id
"""
