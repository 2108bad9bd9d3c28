"""Jobs that build, batch-update or export the persisted index.

Update jobs operate on the index at `index_path`. If none exists there yet, it is initialized from the
`indexed_objects` table. Children are nested in their parent's row, so they are always replaced and
deleted with it. `SearchIndex.write` writes one partition per tenant, while `SearchIndex.apply` writes only
a batch's changes. Both assign docids and commit atomically, so an interrupted job can simply be rerun.
"""

import logging
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import child_count
from siftwell.operators.calls import (
    last_changes,
    resolve_tenant_name,
    resolve_tenant,
    valid_changes,
)
from siftwell.operators.documents import documents
from siftwell.operators.matching import (
    SEARCH_COLUMNS,
    find_matching_documents,
    term_clauses,
)
from siftwell.operators.ranking import with_new_docids
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    new_work_dir,
    get_parallelism,
)
from siftwell.schema import (
    APPS_SCHEMA,
    FREE_FORM_COLUMNS,
    FREE_FORM_CONTENT_SCHEMA,
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    OBJECT_CHANGES_SCHEMA,
    ROOT_DOCUMENT_POS,
    PURGE_RULES_SCHEMA,
    STORE_OBJECTS_SCHEMA,
    TEXT,
)
from siftwell.sources.index import SearchIndex

log = logging.getLogger(__name__)


def _describe_snapshots(snapshots: list[SearchIndex]) -> DataFrame:
    """Compute statistics for snapshots that share the same base data (`foundation`), scanning each table once."""
    history = snapshots[-1].history
    release_numbers = sorted({snapshot.release["number"] for snapshot in snapshots})
    group_cols = ["tenant", "release"]
    release = F.col("release")

    def is_visible_in(number: Column | int) -> Column:
        return (F.isnull("since") | (F.col("since") <= number)) & (
            F.isnull("until") | (F.col("until") > number)
        )

    def group_by_release(table: str) -> GroupedData:
        return (
            history(table)
            .withColumn("release", F.explode(F.lit(release_numbers)))
            .where(is_visible_in(release))
            .groupBy(group_cols)
        )

    object_counts = group_by_release("objects").agg(
        F.count("*").alias("objects"), F.sum(child_count()).alias("children")
    )
    point_counts = group_by_release("points").agg(F.count("*").alias("points"))
    # Aggregate the per-release counts into an array so each term is shuffled only once.
    term_counts = (
        history("postings")
        .dropna(subset=["term"])
        .groupBy("tenant", "field", "term")
        .agg(
            F.array(
                *(F.count_if(is_visible_in(number)) for number in release_numbers)
            ).alias("counts")
        )
        .select(
            "tenant",
            F.explode(F.map_from_arrays(F.lit(release_numbers), "counts")).alias(
                "release", "count"
            ),
        )
        .groupBy(group_cols)
        .agg(
            F.count_if(F.col("count") > 0).alias("terms"),
            F.sum("count").alias("postings"),
        )
    )
    return (
        object_counts.join(term_counts, group_cols, "left")
        .join(point_counts, group_cols, "left")
        .fillna(0)
    )


def describe_index(index: SearchIndex | list[SearchIndex]) -> DataFrame:
    """Count `objects`, `children`, distinct `terms`, `postings` and `points` per tenant of an index with postings.

    Given a list of `as_of` snapshots, oldest first, return counts for each, with its number in `release`.
    Snapshots that differ only by appended changes share a single scan of their files.
    """
    if isinstance(index, SearchIndex):
        return _describe_snapshots([index]).drop("release")
    snapshots_by_base = groupby(index, key=lambda snapshot: snapshot.foundation)
    return reduce(
        DataFrame.unionByName,
        (_describe_snapshots(list(snapshots)) for _, snapshots in snapshots_by_base),
    )


def rebuild_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    word_rule: str | None = None,
) -> DataFrame:
    """Reindex every active app from the store, including postings and points.

    Returns per-app counts of `objects`, `children`, distinct `terms`, `postings` and `points`.
    """
    apps = spark.read.schema(APPS_SCHEMA).parquet(f"{data_dir}/apps.parquet")
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    index = SearchIndex(
        spark, index_path or new_work_dir(spark, "index"), word_rule=word_rule
    )

    active_apps = apps.where(F.col("deleted_at").isNull()).select("tenant")
    active_lookup = broadcast_if_small(active_apps)
    active_objects = store.join(active_lookup, "tenant", "left_semi")
    unchanged_objects = index.objects().join(active_lookup, "tenant", "left_anti")
    index.write(
        unchanged_objects.unionByName(active_objects, allowMissingColumns=True),
        changed=active_apps,
        with_postings=True,
    )
    return active_apps.join(describe_index(index), "tenant", "left").fillna(0)


def rebuild_tenant(index: SearchIndex, store: DataFrame, app: str) -> int:
    """Overwrite one app's index with its objects from the store and return the number of objects indexed."""
    tenant = resolve_tenant_name(app)
    if tenant is None:
        raise ValueError("The app to rebuild must not be blank.")
    if not index.is_written:
        index.write(index.objects())

    tenant_filter = F.col("tenant") == tenant
    index.write(store.where(tenant_filter), changed=[tenant])
    indexed_count = index.objects().where(tenant_filter).count()
    log.info("Indexed %d objects of tenant %r.", indexed_count, tenant)
    return indexed_count


def rebuild_one_tenant(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    app: str = "lumovek",
) -> DataFrame:
    """Rebuild only the given app's partition from the store, then return all indexed objects."""
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")

    rebuild_tenant(index, store, app)
    return index.objects().select(
        *OBJECT_KEY,
        "docid",
        "type",
        "name",
        "updated",
        TEXT,
        child_count().alias("children"),
    )


def upsert_objects(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Upsert the latest 'index' change (highest `seq`) per object in one batch, then return all indexed objects."""
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")

    index.apply(last_changes(changes.where(F.col("op") == "index")))

    num_children = child_count().alias("children")
    return index.objects().select(
        *OBJECT_KEY, "docid", "seq", "type", "name", "updated", TEXT, num_children
    )


def assign_docids(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Assign docids to unindexed store objects and append them. Existing docids and files are unchanged."""
    store = spark.read.schema(STORE_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/store_objects.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")

    # Anti join only the keys first to avoid shuffling the text of objects that are already indexed.
    missing_keys = store.select(OBJECT_KEY).join(
        index.objects(), OBJECT_KEY, "left_anti"
    )
    previous_max_docid = index.top_docid()
    new_objects = with_new_docids(
        store.join(checkpoint_for_join(missing_keys), OBJECT_KEY, "left_semi"),
        previous_max_docid,
        OBJECT_KEY,
    )
    index.add_changes(new_objects.withColumn("op", F.lit("index")))

    return index.objects().select(
        *OBJECT_KEY, "docid", (F.col("docid") > previous_max_docid).alias("is_new")
    )


def delete_objects(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Apply the 'unindex' changes in one batch and return the remaining documents."""
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")

    deletes = valid_changes(changes).where(F.col("op") == "unindex")
    index.apply(deletes.groupBy(*OBJECT_KEY, "op").agg(F.max("seq").alias("seq")))

    return documents(index.objects(), ["name"]).select(
        *OBJECT_KEY, "child_pos", "docid", "type", "doc.name"
    )


def find_objects_to_purge(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the key and lowest matching `rule_id` of each object whose root document matches a purge rule.

    A rule with no terms matches every object in its tenant. A rule with only invalid terms matches nothing.
    """
    searches = rules.withColumns(
        {
            "search_id": F.col("rule_id"),
            "tenant": resolve_tenant("app"),
            "scope_type": F.lit(None).cast("string"),
            "skip": F.lit(0),
            "depth": F.lit(1),
        }
    )
    has_no_terms = F.coalesce(F.array_size("terms"), F.lit(0)) == 0
    match_all_clauses = searches.where(has_no_terms).select(
        *SEARCH_COLUMNS, F.lit("id").alias("field")
    )
    return (
        find_matching_documents(
            objects,
            term_clauses(searches).unionByName(
                match_all_clauses, allowMissingColumns=True
            ),
            carried=OBJECT_KEY,
        )
        .where(F.col("child_pos") == ROOT_DOCUMENT_POS)
        .groupBy(OBJECT_KEY)
        .agg(F.min("search_id").alias("rule_id"))
    )


def delete_by_terms(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Apply all purge rules and return each object's key, `deleted` flag and matching `rule_id`."""
    rules = spark.read.schema(PURGE_RULES_SCHEMA).parquet(
        f"{data_dir}/purge_rules.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    ensure_checkpoint_dir(spark)

    objects_before = index.objects()
    to_purge = find_objects_to_purge(objects_before, rules).checkpoint()
    index.apply(to_purge.withColumn("op", F.lit("unindex")))

    objects_with_rule = objects_before.join(
        broadcast_if_small(to_purge), OBJECT_KEY, "left"
    )
    return objects_with_rule.select(
        *OBJECT_KEY, F.col("rule_id").isNotNull().alias("deleted"), "rule_id"
    )


def erase_user_content(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Delete users whose latest change is 'unindex', along with everything they created. Return the deleted objects."""
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    ensure_checkpoint_dir(spark)

    objects = index.objects()
    deletes = last_changes(changes).where(F.col("op") == "unindex")
    deleted_users = objects.where(F.col("type") == "user").join(
        deletes, OBJECT_KEY, "left_semi"
    )

    # Match objects to deleted users on `id` or `creatorid`. If both match, `id` takes precedence.
    user_refs = objects.select(
        *OBJECT_KEY,
        "type",
        child_count().alias("children"),
        F.posexplode(F.array("id", "creatorid")).alias("way", "user_id"),
    )
    to_erase = (
        user_refs.join(
            checkpoint_for_join(
                deleted_users.select("tenant", F.col("id").alias("user_id"))
            ),
            ["tenant", "user_id"],
        )
        .groupBy(*OBJECT_KEY, "type", "children")
        .agg(F.min_by("user_id", "way").alias("user_id"))
        .checkpoint()
    )
    index.apply(to_erase.select(*OBJECT_KEY, F.lit("unindex").alias("op")))
    return to_erase.select(*OBJECT_KEY, "type", "user_id", "children")


def drop_deleted_apps(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Drop deleted apps from the index without rewriting any objects. Return per-tenant counts before and after."""
    apps = spark.read.schema(APPS_SCHEMA).parquet(f"{data_dir}/apps.parquet")
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    if not index.is_written:
        index.write(index.objects())

    objects = index.objects()
    apps = apps.select("tenant", F.col("deleted_at").isNotNull().alias("dropped"))
    deleted_apps = apps.where(F.col("dropped"))
    # Overwrite only the deleted apps' partitions, using an empty DataFrame to clear them.
    index.write(objects.limit(0), changed=deleted_apps)

    counts_before = objects.groupBy("tenant").agg(F.count("*").alias("objects_before"))
    counts_after = (
        index.objects()
        .groupBy("tenant")
        .agg(
            F.count("*").alias("objects_after"),
            F.sum(child_count()).alias("children_after"),
        )
    )
    return (
        apps.join(counts_before, "tenant", "full")
        .join(counts_after, "tenant", "left")
        .fillna(0)
        .fillna(False)
    )


def export_index(index: SearchIndex, output_path: str) -> None:
    """Export objects, with their nested children, as JSON Lines to a new directory partitioned by tenant."""
    # Range partitioning limits the number of tenants each task writes and splits large tenants across tasks.
    repartitioned = (
        index.objects()
        .drop("seq")
        .repartitionByRange(get_parallelism(index.spark), "tenant", "docid")
    )
    repartitioned.write.partitionBy("tenant").json(output_path)


def restore_index(index: SearchIndex, export_path: str) -> None:
    """Populate a new index, including postings, from an export. Docids are preserved."""
    if index.release["number"] > 0:
        raise FileExistsError(f"There already is an index in {index.path}.")
    exported = index.spark.read.schema(
        f"{INDEXED_OBJECTS_SCHEMA}, {FREE_FORM_CONTENT_SCHEMA}"
    ).json(export_path, mode="FAILFAST")
    if exported.limit(1).where(F.col("fields").isNotNull()).isEmpty():
        exported = exported.drop(*FREE_FORM_COLUMNS)
    index.write(exported.fillna({"tenant": ""}), with_postings=True)


def export_and_reload_objects(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export all indexed objects as JSON Lines and return the objects read back from the export.

    Blank lines are skipped on read, but a malformed record fails the job.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    output_path = output_path or new_work_dir(spark, "export")

    objects.repartitionByRange(
        get_parallelism(spark), "tenant", "docid"
    ).write.partitionBy("tenant").json(output_path)

    restored = spark.read.schema(INDEXED_OBJECTS_SCHEMA).json(
        output_path, mode="FAILFAST"
    )
    # Spark reads an empty-string partition value back as null, so restore the empty tenant name.
    return restored.fillna({"tenant": ""}).select(objects.columns)


# DuckDB reference queries that the tests use to verify these jobs.

DELETE_OBJECTS_SQL = f"""{sql.COMMON_CTES},
all_documents AS (
    SELECT tenant, id, -1 AS child_pos, docid, type, name FROM objects
    UNION ALL
    SELECT tenant, id, child_pos, docid, type, child.name FROM nested
)
SELECT * FROM all_documents ANTI JOIN (FROM valid_changes WHERE op = 'unindex') USING (tenant, id)
"""

ERASE_USER_CONTENT_SQL = f"""{sql.COMMON_CTES},
erased AS (
    SELECT tenant, id FROM objects
    SEMI JOIN (FROM last_changes WHERE op = 'unindex') USING (tenant, id) WHERE type = 'user'
)
SELECT o.tenant, o.id, type, coalesce(itself.id, creator.id) AS user_id, children FROM objects o
LEFT JOIN erased itself ON itself.tenant = o.tenant AND itself.id = o.id
LEFT JOIN erased creator ON creator.tenant = o.tenant AND creator.id = o.creatorid
WHERE user_id IS NOT NULL
"""

DROP_DELETED_APPS_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, deleted_at IS NOT NULL AS dropped, count(id) AS objects_before,
    count(id) FILTER (deleted_at IS NULL) AS objects_after,
    coalesce(sum(children) FILTER (deleted_at IS NULL), 0)::BIGINT AS children_after
FROM apps FULL JOIN objects USING (tenant) GROUP BY tenant, deleted_at
"""
