"""Jobs for free-form JSON uploads: field extraction, schema inference, ingestion and search.

Uploads are deduplicated. Each field sorts as either 'number' or 'text', as determined by the first upload
to write it within a tenant. The index stores these field kinds and enforces them on later loads.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.fields import list_sort_key
from siftwell.functions.text import is_filled
from siftwell.operators.calls import resolve_tenant
from siftwell.operators.documents import normalize_to_free_form
from siftwell.operators.scaling import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    checkpoint_with_size,
    new_work_dir,
)
from siftwell.plans.search_calls import answer_calls
from siftwell.schema import (
    DEFAULT_TENANT,
    FREE_FORM_CONTENT_SCHEMA,
    JSON_UPLOADS_SCHEMA,
    OBJECT_KEY,
    KEYWORD_NAMES,
    SAVED_SEARCHES_SCHEMA,
    SORTED_SEARCHES_SCHEMA,
)
from siftwell.sources.index import COMPACT_EVERY, SearchIndex, read_latest_snapshot
from siftwell.sources.uploads import parse_uploads

QUARANTINE_SCHEMA = "upload_id bigint, tenant string, body string, reason string"
FIELD_KINDS_SCHEMA = (
    "tenant string, field string, settled_kind string, settled_by bigint"
)

_NUMERIC_KINDS = ("long", "double")


def flatten_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the scalars of every valid upload, at any depth, into typed fields with dotted names."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )

    return (
        parse_uploads(uploads, parts=["fields"])
        .where(F.col("flaw").isNull())
        .select("upload_id", F.inline("fields"))
        .where(F.col("kind") != "array")
        .withColumn(
            "text_value", F.when(F.col("kind") != "double", F.col("text_value"))
        )
        .drop("elements")
    )


def json_array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the arrays of every valid upload into multi-valued fields, each with its sort value."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )

    return (
        parse_uploads(uploads, parts=["fields"])
        .where(F.col("flaw").isNull())
        .select("upload_id", F.inline("fields"))
        .withColumn("elements", F.filter("elements", is_filled))
        .where((F.col("kind") == "array") & (F.size("elements") > 0))
        .select(
            "upload_id",
            "field",
            "elements",
            list_sort_key("elements").alias("sort_value"),
        )
    )


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tenant's schema: its fields, how they are indexed and which value types they contain."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )

    # Append each upload's distinct field names with a null kind to avoid a distinct count.
    entries = F.arrays_zip(
        F.concat("fields.field", F.array_distinct("fields.field")), "fields.kind"
    )
    field, kind = F.col("field"), F.col("kind")
    field_class = (
        F.when(field == "id", "id")
        .when(field == "latlng", "geo")
        .when(field.isin(*KEYWORD_NAMES), "keyword")
    )
    return (
        parse_uploads(uploads, parts=["fields"])
        .where(F.col("flaw").isNull())
        .select("tenant", "upload_id", F.inline(entries).alias("field", "kind"))
        .groupBy("tenant", "field")
        .agg(
            field_class.otherwise("text").alias("field_class"),
            F.count_if(kind.isNull()).alias("uploads"),
            F.min("upload_id").alias("first_upload_id"),
            F.count_if(kind == "string").alias("strings"),
            F.count_if(kind.isin(*_NUMERIC_KINDS)).alias("numbers"),
            F.count_if(kind == "boolean").alias("booleans"),
            F.count_if(kind == "array").alias("arrays"),
        )
    )


def _extract_sortable_field_kinds(df: DataFrame) -> DataFrame:
    """Return each sortable `field` and its `found_kind` from rows with `upload_id`, the object key and `fields`."""
    found_kind = F.when(F.col("kind").isin(*_NUMERIC_KINDS), "number").otherwise("text")
    return (
        df.select("upload_id", *OBJECT_KEY, F.inline("fields"))
        .where((F.col("kind") != "array") | is_filled(F.array_join("elements", "")))
        .select("upload_id", "field", *OBJECT_KEY, found_kind.alias("found_kind"))
    )


def _resolve_field_kinds(
    kinds: DataFrame, earlier_kinds: DataFrame | None = None
) -> DataFrame:
    """Resolve the kind of each field in use and return checkpointed `FIELD_KINDS_SCHEMA` rows.

    Fields in `earlier_kinds` keep their kind, and the rest are flagged `is_new`. A field is flagged
    `contested` if any row has a conflicting kind.
    """
    is_number = F.col("found_kind") == "number"
    first_number = F.col("first_number")
    first_text = F.col("first_text")
    fields = kinds.groupBy("tenant", "field").agg(
        F.min(F.when(is_number, F.col("upload_id"))).alias("first_number"),
        F.min(F.when(~is_number, F.col("upload_id"))).alias("first_text"),
    )
    earlier_kinds = (
        kinds.sparkSession.read.schema(FIELD_KINDS_SCHEMA).parquet()
        if earlier_kinds is None
        else earlier_kinds
    )
    first_upload_id = F.least(first_number, first_text)
    kind = F.coalesce(
        "settled_kind",
        F.when(first_number == first_upload_id, "number").otherwise("text"),
    )
    return (
        fields.join(earlier_kinds, ["tenant", "field"], "left")
        .select(
            "tenant",
            "field",
            kind.alias("settled_kind"),
            F.when(F.isnull("settled_kind"), first_upload_id)
            .otherwise(F.col("settled_by"))
            .alias("settled_by"),
            F.isnull("settled_kind").alias("is_new"),
            F.when(kind == "number", first_text)
            .otherwise(first_number)
            .isNotNull()
            .alias("contested"),
        )
        .checkpoint()
    )


def _find_kind_conflicts(kinds: DataFrame, resolved_kinds: DataFrame) -> DataFrame:
    """Return the upload fields that conflict with their resolved kind. Only `contested` fields are joined."""
    return (
        kinds.join(
            broadcast_if_small(resolved_kinds.where(F.col("contested"))),
            ["tenant", "field"],
        )
        .where(F.col("found_kind") != F.col("settled_kind"))
        .select(*kinds.columns, "settled_kind", "settled_by")
        .distinct()
    )


def field_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploads that have text in a field first written as a number, or vice versa."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    ensure_checkpoint_dir(spark)

    parsed = parse_uploads(uploads, parts=["id", "fields"]).drop("body").checkpoint()
    kinds = _extract_sortable_field_kinds(parsed.where(F.col("flaw").isNull()))
    return _find_kind_conflicts(kinds, _resolve_field_kinds(kinds))


class _LoadResult(NamedTuple):
    """A prepared load. Each upload's status is 'indexed', 'superseded', 'conflict' or its validation error."""

    statuses: DataFrame
    objects: DataFrame
    rejected: DataFrame
    new_kinds: DataFrame


def _read_json_lines(spark: SparkSession, input_path: str) -> DataFrame:
    reader = spark.read.schema(
        "upload_id bigint, app string, body string, damaged_line string"
    )
    return reader.json(
        input_path, mode="PERMISSIVE", columnNameOfCorruptRecord="damaged_line"
    )


def _prepare_load(
    records: DataFrame, default_tenant: str, earlier_kinds: DataFrame | None
) -> _LoadResult:
    ensure_checkpoint_dir(records.sparkSession)
    if "damaged_line" not in records.columns:
        records = records.select(
            "upload_id", "app", "body", F.lit(None).cast("string").alias("damaged_line")
        )
    is_well_formed = F.col("damaged_line").isNull() & F.col("upload_id").isNotNull()
    parsed = parse_uploads(records.where(is_well_formed), default_tenant).checkpoint()

    kinds = _extract_sortable_field_kinds(parsed.where(F.col("flaw").isNull()))
    resolved_kinds = _resolve_field_kinds(kinds, earlier_kinds)
    conflicts = (
        _find_kind_conflicts(kinds, resolved_kinds)
        .select("upload_id", F.lit("conflict").alias("conflict"))
        .distinct()
    )
    validated = (
        parsed.select("upload_id", *OBJECT_KEY, "flaw")
        .join(conflicts, "upload_id", "left")
        .select("upload_id", *OBJECT_KEY, F.coalesce("flaw", "conflict").alias("flaw"))
        .checkpoint()
    )
    latest = (
        validated.where(F.col("flaw").isNull())
        .groupBy(OBJECT_KEY)
        .agg(F.max("upload_id").alias("upload_id"))
    )
    statuses = (
        validated.join(
            latest.select("upload_id", F.lit("indexed").alias("won")),
            "upload_id",
            "left",
        )
        .select(
            "upload_id",
            *OBJECT_KEY,
            F.coalesce("flaw", "won", F.lit("superseded")).alias("status"),
        )
        .checkpoint()
    )

    excluded = broadcast_if_small(
        statuses.where(F.col("status") != "indexed").select("upload_id", "status")
    )
    # Spark only detects corrupt records in the columns it parses, so read all of them here too.
    corrupt_records = records.where(~is_well_formed).select(
        "upload_id",
        resolve_tenant("app", default_tenant).alias("tenant"),
        F.coalesce("damaged_line", "body").alias("body"),
        F.lit("damaged_line").alias("reason"),
    )
    rejected = (
        parsed.join(excluded, "upload_id")
        .where(F.col("status") != "superseded")
        .select("upload_id", "tenant", "body", F.col("status").alias("reason"))
        .unionByName(corrupt_records, allowMissingColumns=True)
    )
    new_kinds = resolved_kinds.where(F.col("is_new")).drop("is_new", "contested")
    return _LoadResult(
        statuses,
        to_searchable_objects(parsed.join(excluded, "upload_id", "left_anti")),
        rejected,
        new_kinds,
    )


def _write_part(df: DataFrame, index_path: str, table: str) -> str:
    part_dir = f"{table}/{uuid.uuid4().hex}"
    df.write.parquet(f"{index_path}/{part_dir}")
    return part_dir


def _append_part(
    index: SearchIndex, table: str, existing_rows: DataFrame, new_rows: DataFrame
) -> dict:
    """Append rows to the kinds or quarantine table, compacting as needed, and return the metadata to publish them."""
    parts = index.release.get(table)
    if parts is None or len(parts) >= COMPACT_EVERY:
        return {
            table: [_write_part(existing_rows.unionByName(new_rows), index.path, table)]
        }
    return (
        {}
        if new_rows.isEmpty()
        else {table: [*parts, _write_part(new_rows, index.path, table)]}
    )


def load_upload_files(
    spark: SparkSession,
    input_path: str,
    index_path: str,
    default_tenant: str = DEFAULT_TENANT,
    with_postings: bool = False,
) -> DataFrame:
    """Overwrite an index with the uploads in JSON Lines files, and return the `status` of each upload.

    The status is 'indexed', 'superseded', 'conflict' or the upload's validation error. Invalid uploads and
    corrupt records are quarantined while the rest are loaded. The result is a regular `SearchIndex` that
    uses upload_id as the docid.
    """
    load = _prepare_load(
        _read_json_lines(spark, input_path), default_tenant, earlier_kinds=None
    )
    SearchIndex(spark, index_path).write(
        load.objects,
        with_postings=with_postings,
        quarantine=[_write_part(load.rejected, index_path, "quarantine")],
        kinds=[_write_part(load.new_kinds, index_path, "kinds")],
    )
    return load.statuses


def read_field_kinds(index: SearchIndex) -> DataFrame:
    """Read an index's field kinds (`FIELD_KINDS_SCHEMA`), or infer them from its objects if none are stored yet."""
    if "kinds" in index.release:
        part_paths = [f"{index.path}/{part}" for part in index.release["kinds"]]
        return index.spark.read.schema(FIELD_KINDS_SCHEMA).parquet(*part_paths)
    return _clear_settled_by(
        _resolve_field_kinds(_infer_object_field_kinds(index.objects()))
    )


def _infer_object_field_kinds(objects: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(objects.sparkSession)
    empty_content = objects.sparkSession.read.schema(FREE_FORM_CONTENT_SCHEMA).parquet()
    normalized = normalize_to_free_form(
        objects.unionByName(empty_content, allowMissingColumns=True)
    )
    return _extract_sortable_field_kinds(
        normalized.withColumnRenamed("docid", "upload_id")
    )


def _clear_settled_by(resolved_kinds: DataFrame) -> DataFrame:
    return resolved_kinds.select(
        "tenant",
        "field",
        "settled_kind",
        F.lit(None).cast("bigint").alias("settled_by"),
    )


def check_field_kinds(objects: DataFrame, index: SearchIndex) -> tuple[DataFrame, dict]:
    """Validate non-upload objects against an index's field kinds. The lowest `docid` determines a new field's kind.

    Returns the keys of the conflicting objects, and the snapshot metadata that publishes the new kinds
    when the remaining objects are written.
    """
    earlier_kinds = read_field_kinds(index)
    kinds = _infer_object_field_kinds(objects)
    resolved_kinds = _resolve_field_kinds(kinds, earlier_kinds)
    metadata = _append_part(
        index,
        "kinds",
        earlier_kinds,
        _clear_settled_by(resolved_kinds.where(F.col("is_new"))),
    )
    return (
        _find_kind_conflicts(kinds, resolved_kinds).select(OBJECT_KEY).distinct(),
        metadata,
    )


def add_upload_files(
    spark: SparkSession,
    input_path: str,
    index_path: str,
    default_tenant: str = DEFAULT_TENANT,
) -> DataFrame:
    """Run `add_uploads` on JSON Lines files. Corrupt records are quarantined."""
    return add_uploads(_read_json_lines(spark, input_path), index_path, default_tenant)


def add_uploads(
    uploads: DataFrame, index_path: str, default_tenant: str = DEFAULT_TENANT
) -> DataFrame:
    """Upsert uploads (`upload_id`, `app`, `body`) into an index, enforcing its existing field kinds.

    Returns the `status` of each upload: its validation error or 'conflict', in which case it is quarantined and
    removes nothing; 'superseded' by a higher upload_id in this or an earlier load; 'unchanged' if the same
    upload is already indexed; otherwise 'replacing' or 'added'.

    A load reads the index's field kinds and the shards for its own keys. It writes only changed data and
    publishes objects, kinds and quarantine atomically, so adding the same uploads again is a no-op. A new
    index is created with postings.
    """
    spark = uploads.sparkSession
    index = SearchIndex(spark, index_path)
    earlier_kinds = read_field_kinds(index)
    quarantined = read_quarantine(spark, index_path)
    load = _prepare_load(uploads, default_tenant, earlier_kinds)
    min_upload_id = load.statuses.agg(F.min("upload_id")).first()[0]
    upload_id = F.col("upload_id")

    accepted = load.statuses.where(F.col("status") == "indexed").select(
        *OBJECT_KEY, upload_id.alias("seq")
    )
    pending, size_bytes = checkpoint_with_size(
        index.not_overtaken(accepted, min_upload_id)
    )
    existing = (
        index.objects_by_key(accepted)
        .groupBy(OBJECT_KEY)
        .agg(F.max("seq").alias("held_seq"), F.lit(True).alias("held"))
    )
    outcome = (
        F.when(F.col("acts"), F.when(F.col("held"), "replacing").otherwise("added"))
        .when(F.col("held_seq") == F.col("seq"), "unchanged")
        .otherwise("superseded")
    )
    outcomes = (
        accepted.join(existing, OBJECT_KEY, "left")
        .join(pending.select("seq", F.lit(True).alias("acts")), "seq", "left")
        .select(F.col("seq").alias("upload_id"), outcome.alias("outcome"))
    )

    def with_row_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("entry", F.md5(F.to_json(F.struct(*quarantined.columns))))

    may_be_duplicate = (F.col("reason") == "damaged_line") | (
        upload_id >= F.lit(min_upload_id)
    )
    rejected = (
        with_row_hash(load.rejected)
        .join(with_row_hash(quarantined.where(may_be_duplicate)), "entry", "left_anti")
        .drop("entry")
    )
    metadata = _append_part(index, "kinds", earlier_kinds, load.new_kinds)
    metadata |= _append_part(index, "quarantine", quarantined, rejected.checkpoint())

    upserts = load.objects.join(
        broadcast_if_small(pending, size_bytes), "seq", "left_semi"
    )
    if index.release["number"] == 0:
        index.write(upserts, with_postings=True, **metadata)
    elif size_bytes:
        index.apply(upserts.withColumn("op", F.lit("index")), **metadata)
    elif metadata:
        index.publish(**metadata)
    return load.statuses.join(outcomes, "upload_id", "left").select(
        upload_id, *OBJECT_KEY, F.coalesce("outcome", "status").alias("status")
    )


def append_json_files(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    second_load_start: str = "2026-01-08",
) -> DataFrame:
    """Export the recorded uploads as two batches split by arrival time, and load each with `add_upload_files`.

    Returns each upload's `load_no`, key and `status`, plus an `in_index` flag for whether it is in the final index.
    """
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    staging_path = new_work_dir(spark, "uploads")
    index_path = index_path or new_work_dir(spark, "index")

    is_first_load = F.col("arrived_at") < F.lit(second_load_start).cast("timestamp_ntz")
    loads = []
    for load_no, load_filter in enumerate([is_first_load, ~is_first_load], 1):
        uploads.where(load_filter).write.json(f"{staging_path}/{load_no}")
        statuses = add_upload_files(spark, f"{staging_path}/{load_no}", index_path)
        loads.append(
            statuses.select(
                "upload_id", F.lit(load_no).alias("load_no"), *OBJECT_KEY, "status"
            )
        )

    objects = SearchIndex(spark, index_path).objects()
    indexed_uploads = objects.select(
        F.col("seq").alias("upload_id"), F.lit(True).alias("in_index")
    )
    return (
        loads[0]
        .union(loads[1])
        .join(indexed_uploads, "upload_id", "left")
        .fillna({"in_index": False})
    )


def ingest_json_files(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Export the recorded uploads as JSON Lines files and load them with `load_upload_files`."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    staging_path = new_work_dir(spark, "uploads")
    uploads.write.json(staging_path)

    return load_upload_files(
        spark, staging_path, index_path or new_work_dir(spark, "index")
    )


def ingest_and_search_uploads(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Load the recorded uploads into a persisted index with postings, and run the search calls against it.

    Calls can search and sort on any field of the objects. Each result has `search_id`, `api`,
    `total`, the page's `ids`, and `next_key`, the upload_id used as the cursor for the next page.
    """
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    calls = spark.read.schema(SORTED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/upload_searches.parquet"
    )
    staging_path = new_work_dir(spark, "uploads")
    index_path = index_path or new_work_dir(spark, "index")

    uploads.write.json(staging_path)
    load_upload_files(spark, staging_path, index_path, with_postings=True)

    index = SearchIndex(spark, index_path)
    results = answer_calls(calls, index.objects(), index)
    return results.withColumn("next_key", F.try_element_at("docids", F.lit(-1))).drop(
        "docids"
    )


def read_quarantine(spark: SparkSession, index_path: str) -> DataFrame:
    """Read the uploads that an index has rejected, using `QUARANTINE_SCHEMA`."""
    parts = read_latest_snapshot(spark, index_path).get("quarantine", [])
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        *(f"{index_path}/{part}" for part in parts)
    )


def get_field_entry(name: str) -> Column:
    """Return the entry with the given name from an uploaded object's `fields`, or null if there is none."""
    return F.get(F.filter("fields", lambda entry: entry["field"] == name), 0)


def to_searchable_objects(parsed: DataFrame) -> DataFrame:
    """Convert valid uploads to free-form objects, with the columns that searches use to sort and locate hits."""

    def get_top_level_string(name: str) -> Column:
        return F.when(
            get_field_entry(name)["kind"] == "string",
            get_field_entry(name)["text_value"],
        ).alias(name)

    return parsed.select(
        F.col("upload_id").alias("docid"),
        F.col("upload_id").alias("seq"),
        *OBJECT_KEY,
        "type",
        get_field_entry("timestamp")["text_value"]
        .try_cast("bigint")
        .alias("timestamp"),
        get_top_level_string("parentid"),
        get_top_level_string("latlng"),
        F.col("body").alias("source"),
        "fields",
        "children",
    )


def search_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search against the latest valid upload of each object, on any of its fields."""
    uploads = spark.read.schema(JSON_UPLOADS_SCHEMA).parquet(
        f"{data_dir}/json_uploads.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )
    ensure_checkpoint_dir(spark)

    latest = (
        parse_uploads(uploads)
        .where(F.col("flaw").isNull())
        .withColumn(
            "recency",
            F.row_number().over(
                Window.partitionBy(OBJECT_KEY).orderBy(F.desc("upload_id"))
            ),
        )
        .where(F.col("recency") == 1)
    )
    return answer_calls(
        saved_searches, to_searchable_objects(latest).checkpoint()
    ).drop("docids")
