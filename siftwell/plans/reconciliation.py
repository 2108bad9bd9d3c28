"""Jobs that reconcile the index with the system of record (the store).

An orphan is an indexed object that is missing from the store despite being marked as stored by its own tenant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import child_count
from siftwell.functions.text import is_filled
from siftwell.operators.calls import with_scope_and_pagination
from siftwell.operators.matching import (
    find_matching_documents,
    build_plain_clauses,
    rank_hits,
)
from siftwell.operators.scaling import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    new_work_dir,
    spread,
)
from siftwell.schema import (
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    OBJECT_TYPES,
    SAVED_SEARCHES_SCHEMA,
    STORE_OBJECTS_SCHEMA,
    TEXT,
)
from siftwell.sources.index import SearchIndex


def _detect_drift(indexed: DataFrame, store: DataFrame) -> DataFrame:
    """Return the key, `status`, `changed` columns and `orphan` flag of objects that differ between index and store."""
    compare_cols = sorted(set(OBJECT_TYPES) - set(OBJECT_KEY))
    # Hash array and struct columns to avoid shuffling their lists and text.
    nested_cols = [
        name
        for name in compare_cols
        if OBJECT_TYPES[name].startswith(("array", "struct"))
    ]
    values = F.struct(
        *(
            (
                F.unhex(F.sha2(F.to_json(c), 256)).alias(c)
                if c in nested_cols
                else F.col(c)
            )
            for c in compare_cols
        )
    )
    expected_in_store = (F.col("appid") == F.col("tenant")) & F.col("stored")
    joined = indexed.select(
        *OBJECT_KEY, values.alias("indexed"), expected_in_store.alias("meant_for_store")
    ).join(store.select(*OBJECT_KEY, values.alias("recorded")), OBJECT_KEY, "full")

    index_values = F.col("indexed")
    store_values = F.col("recorded")
    status = (
        F.when(index_values.isNull(), "not_indexed")
        .when(store_values.isNull(), "not_stored")
        .otherwise("stale")
    )
    changed_cols = F.array_compact(
        F.array(
            *(
                F.when(~index_values[c].eqNullSafe(store_values[c]), c)
                for c in compare_cols
            )
        )
    )
    return joined.where(~index_values.eqNullSafe(store_values)).select(
        *OBJECT_KEY,
        status.alias("status"),
        F.when(status == "stale", changed_cols).otherwise(F.array()).alias("changed"),
        (store_values.isNull() & F.col("meant_for_store").eqNullSafe(True)).alias(
            "orphan"
        ),
    )


def index_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects that are 'not_indexed', 'not_stored' or 'stale', with the changed columns for stale objects."""
    indexed = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )

    return _detect_drift(indexed, store).select(*OBJECT_KEY, "status", "changed")


def repair_index(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Upsert missing and stale objects and delete orphans, then return all indexed objects with the `action` taken.

    Objects that already match the store keep their docid. A new index is initialized from `indexed_objects`.
    """
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    ensure_checkpoint_dir(spark)

    status = F.col("status")
    drift = _detect_drift(index.objects(), store)
    to_repair = (
        drift.where((status != "not_stored") | F.col("orphan"))
        .select(*OBJECT_KEY, "status")
        .checkpoint()
    )
    repair_lookup = broadcast_if_small(to_repair)
    upserts = store.join(repair_lookup, OBJECT_KEY, "left_semi").withColumn(
        "op", F.lit("index")
    )
    deletes = to_repair.where(status == "not_stored").select(
        *OBJECT_KEY, F.lit("unindex").alias("op")
    )
    index.apply(upserts.unionByName(deletes, allowMissingColumns=True))

    action = (
        F.when(status == "not_indexed", "added")
        .when(status == "stale", "refreshed")
        .otherwise("kept")
    )
    return (
        index.objects()
        .join(repair_lookup, OBJECT_KEY, "left")
        .select(
            *OBJECT_KEY,
            "docid",
            action.alias("action"),
            "type",
            "name",
            "updated",
            TEXT,
            child_count().alias("children"),
        )
    )


def remove_orphans(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    report_path: str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Write a report of indexed objects missing from the store to a new directory, then delete the orphans.

    Set `report_only` for a dry run: the index is unchanged and `removed` flags the objects that would be deleted.
    """
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    report_path = report_path or new_work_dir(spark, "orphans")

    expected_in_store = (
        (F.col("appid") == F.col("tenant")) & F.col("stored")
    ).eqNullSafe(True)
    # Avoid an anti join: Spark would push it below the child count projection and shuffle the children themselves.
    not_stored = (
        index.objects()
        .select(
            *OBJECT_KEY,
            "docid",
            "type",
            child_count().alias("children"),
            expected_in_store.alias("removed"),
        )
        .join(
            store.select(*OBJECT_KEY, F.lit(True).alias("in_store")), OBJECT_KEY, "left"
        )
        .where(F.col("in_store").isNull())
        .drop("in_store")
    )
    not_stored.write.parquet(report_path)
    report = spark.read.schema(not_stored.schema).parquet(report_path)

    if not report_only:
        index.apply(
            report.where(F.col("removed")).select(
                *OBJECT_KEY, F.lit("unindex").alias("op")
            )
        )
    return report


def search_from_store(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Run the plain saved searches against the index and return each hit's current values from the store.

    `origin` is 'store' for hits found there. Other hits fall back to their indexed values, with origin 'orphan'
    or 'index'. Counts of the orphans among the hits are written to a new directory, one row per tenant.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )
    ensure_checkpoint_dir(spark)

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "query"))
    matches = find_matching_documents(
        spread(objects, "docid"),
        build_plain_clauses(searches),
        carried=[*OBJECT_KEY, "timestamp"],
    )
    hits = rank_hits(matches).select("search_id", *OBJECT_KEY, "hit_rank").checkpoint()

    # Fetch values only for objects on a result page to avoid shuffling the text of all other objects.
    hit_keys = broadcast_if_small(hits.select(OBJECT_KEY).distinct())
    values = F.struct("name", "votes", TEXT)
    index_rows = objects.join(hit_keys, OBJECT_KEY, "left_semi").select(
        *OBJECT_KEY, "appid", "stored", values.alias("indexed")
    )
    store_rows = store.join(hit_keys, OBJECT_KEY, "left_semi").select(
        *OBJECT_KEY, values.alias("recorded")
    )
    expected_in_store = (F.col("appid") == F.col("tenant")) & F.col("stored")
    origin = (
        F.when(F.col("recorded").isNotNull(), "store")
        .when(expected_in_store, "orphan")
        .otherwise("index")
    )
    results = (
        hits.join(index_rows.join(store_rows, OBJECT_KEY, "left"), OBJECT_KEY)
        .withColumns({"origin": origin, "values": F.coalesce("recorded", "indexed")})
        .select("search_id", *OBJECT_KEY, "hit_rank", "origin", "values")
        .checkpoint()
    )

    orphan_counts = (
        results.where(F.col("origin") == "orphan")
        .groupBy("tenant")
        .agg(F.count_distinct("id").alias("orphans"), F.count("*").alias("hits"))
    )
    orphan_counts.write.parquet(report_path or new_work_dir(spark, "orphans-met"))
    return results.select("search_id", "id", "hit_rank", "origin", "values.*")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parent and creator ids missing from the index, with their `referrers` count and `in_store` flag."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )

    # Aggregate before joining to avoid skew from heavily referenced ids.
    reference_counts = (
        objects.unpivot(["tenant", "docid"], ["parentid", "creatorid"], "field", "id")
        .where(is_filled("id"))
        .groupBy(*OBJECT_KEY, "field")
        .agg(F.count("*").alias("referrers"), F.min("docid").alias("first_docid"))
    )
    return (
        reference_counts.join(objects, OBJECT_KEY, "left_anti")
        .join(
            store.select(*OBJECT_KEY, F.lit(True).alias("in_store")), OBJECT_KEY, "left"
        )
        .select(
            "tenant",
            "field",
            F.col("id").alias("missing_id"),
            "referrers",
            "first_docid",
            "in_store",
        )
        .fillna({"in_store": False})
    )


# DuckDB reference queries that the tests use to verify these jobs.

REMOVE_ORPHANS_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, id, docid, type, children, (appid = tenant AND "stored") IS TRUE AS removed
FROM objects ANTI JOIN store_objects USING (tenant, id)
"""

SEARCH_FROM_STORE_SQL = f"""{sql.COMMON_CTES},
hits AS (SELECT * FROM plain_matches)
SELECT search_id, o.id, hit_rank,
    CASE WHEN s.id IS NOT NULL THEN 'store' WHEN o.appid = o.tenant
        AND o."stored" THEN 'orphan' ELSE 'index' END AS origin,
    if(origin = 'store', s.name, o.name) AS name, if(origin = 'store', s.votes, o.votes) AS votes,
    if(origin = 'store', s.properties.text, o.properties.text) AS text
FROM {sql.HITS_PAGE_SUBQUERY} JOIN objects o USING (docid) LEFT JOIN store_objects s ON s.tenant = o.tenant AND s.id = o.id
"""

DANGLING_REFERENCES_SQL = f"""{sql.COMMON_CTES},
named AS (
    SELECT tenant, docid, unnest(['parentid', 'creatorid']) AS field, unnest([parentid, creatorid]) AS id FROM objects
),
dangling AS (SELECT * FROM named ANTI JOIN objects USING (tenant, id) WHERE regexp_matches(id, {sql.NON_BLANK_PATTERN}))
SELECT d.tenant, field, d.id AS missing_id, count(*) AS referrers, min(docid) AS first_docid,
    count(s.id) > 0 AS in_store
FROM dangling d LEFT JOIN store_objects s ON s.tenant = d.tenant AND s.id = d.id GROUP BY d.tenant, field, d.id
"""
