"""Jobs that traverse `parentid` hierarchies of any depth in O(log depth) passes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import has_any_token
from siftwell.functions.text import is_filled
from siftwell.operators.calls import last_changes
from siftwell.operators.documents import documents
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    new_work_dir,
    spread,
)
from siftwell.schema import (
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    OBJECT_CHANGES_SCHEMA,
    TEXT,
)
from siftwell.sources.index import SearchIndex

_HOPS_PER_PASS = 3
_BYTES_PER_EDGE = 64


def _find_root_ancestors(objects: DataFrame) -> DataFrame:
    """Traverse from each object up to the first one that has no parent or whose `stop` column is true.

    Returns `docid`, `top` (the root's docid) and `depth` (the distance to the root). Objects whose
    path leads into a cycle are excluded. Uses pointer jumping: each pass follows the previous pass's links,
    quadrupling the distance covered. If a pass resolves no paths, only cycles remain.
    """
    ensure_checkpoint_dir(objects.sparkSession)

    # Join each object to its parent. Objects without one use their own id, to avoid skew from null join keys.
    has_parentid = is_filled("parentid")
    join_key = F.when(has_parentid, F.col("parentid")).otherwise(F.col("id"))
    parents = objects.select(
        "tenant", F.col("id").alias("sought"), F.col("docid").alias("parent")
    )
    is_root = F.col("ends") | F.col("parent").isNull()
    paths = (
        objects.select(
            "tenant",
            "docid",
            join_key.alias("sought"),
            (~has_parentid | F.col("stop")).alias("ends"),
        )
        .join(parents, ["tenant", "sought"], "left")
        .select(
            "docid",
            F.when(is_root, F.col("docid")).otherwise(F.col("parent")).alias("top"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            is_root.alias("done"),
        )
    )

    resolved, prev_num_unresolved = None, None
    while True:
        # Repartition by docid so the children of a hot parent do not skew the next pass.
        progress = Observation()
        links = (
            paths.repartition("docid")
            .observe(progress, F.count_if(~F.col("done")).alias("walking"))
            .checkpoint()
        )
        num_unresolved = progress.get["walking"]
        newly_resolved = links.where(F.col("done"))
        paths = links.where(~F.col("done"))
        resolved = (
            newly_resolved if resolved is None else resolved.unionByName(newly_resolved)
        )
        if num_unresolved in (0, prev_num_unresolved):
            return resolved.select("docid", "top", F.col("depth").cast("int"))
        prev_num_unresolved = num_unresolved

        # Only links referenced by an unresolved path are needed, so there is at most one per path.
        frontier = broadcast_if_small(
            paths.select("top").distinct(), num_unresolved * _BYTES_PER_EDGE
        )
        next_hops = resolved.unionByName(paths).toDF(
            "top", "next_top", "next_depth", "next_done"
        )
        next_hops = checkpoint_for_join(next_hops.join(frontier, "top", "left_semi"))
        for _ in range(_HOPS_PER_PASS):
            paths = paths.join(next_hops, "top", "left").select(
                "docid",
                F.coalesce("next_top", "top").alias("top"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_done", "done").alias("done"),
            )


def search_threads(
    spark: SparkSession, data_dir: str, any_of: Sequence[str] = ("velora", "tamrin")
) -> DataFrame:
    """Count the objects containing any of the words per thread root. Cyclic threads have no root and are excluded."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    hits = (
        documents(spread(objects, "docid"), [TEXT])
        .where(has_any_token(TEXT, *any_of))
        .select("docid")
        .distinct()
    )
    threads = (
        _find_root_ancestors(objects.withColumn("stop", F.lit(False)))
        .join(hits, "docid")
        .groupBy("top")
        .agg(F.count("*").alias("hits"), F.max("depth").alias("max_depth"))
    )
    return objects.join(threads, F.col("docid") == F.col("top")).select(
        "tenant",
        F.col("id").alias("root_id"),
        F.col("type").alias("root_type"),
        "hits",
        "max_depth",
    )


def delete_descendants(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Cascade-delete the objects whose latest change is a delete, and return all removed objects.

    Each row has its `depth` below the nearest explicitly deleted object, `cause_id`.
    A new index is initialized from `indexed_objects`.
    """
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    index_path = index_path or new_work_dir(spark, "index")
    index = SearchIndex(spark, index_path, start=f"{data_dir}/indexed_objects.parquet")
    ensure_checkpoint_dir(spark)

    deleted_keys = (
        last_changes(changes)
        .where(F.col("op") == "unindex")
        .select(*OBJECT_KEY, F.lit(True).alias("stop"))
    )
    flagged_objects = (
        index.objects()
        .select(*OBJECT_KEY, "docid", "type", "parentid")
        .join(deleted_keys, OBJECT_KEY, "left")
        .fillna({"stop": False})
        .checkpoint()
    )
    deleted_roots = flagged_objects.where(F.col("stop")).select(
        F.col("docid").alias("top"), F.col("id").alias("cause_id")
    )
    removed = (
        _find_root_ancestors(flagged_objects)
        .join(deleted_roots, "top")
        .join(flagged_objects, "docid")
        .select(*OBJECT_KEY, "type", "depth", "cause_id")
        .checkpoint()
    )

    index.apply(removed.select(*OBJECT_KEY, F.lit("unindex").alias("op")))
    return removed


# DuckDB reference queries that the tests use to verify these jobs.

SEARCH_THREADS_SQL = f"""{sql.COMMON_CTES}
SELECT * FROM (
WITH RECURSIVE descent AS (
    SELECT tenant, id, id AS root_id, type AS root_type, 0 AS depth FROM objects o
    WHERE NOT EXISTS (
        FROM objects p WHERE p.tenant = o.tenant AND p.id = o.parentid AND regexp_matches(p.id, {sql.NON_BLANK_PATTERN})
    )
    UNION ALL
    SELECT o.tenant, o.id, root_id, root_type, depth + 1
    FROM descent d JOIN objects o ON o.tenant = d.tenant AND o.parentid = d.id AND regexp_matches(d.id, {sql.NON_BLANK_PATTERN})
),
hits AS (SELECT * FROM tokens WHERE field = 'properties.text' AND term IN ('velora', 'tamrin'))
SELECT tenant, root_id, root_type, count(*) AS hits, max(depth) AS max_depth
FROM descent SEMI JOIN hits USING (tenant, id) GROUP BY ALL
)
"""

DELETE_DESCENDANTS_SQL = f"""{sql.COMMON_CTES}
SELECT * FROM (
WITH RECURSIVE causes AS (
    SELECT tenant, id, type FROM objects SEMI JOIN (FROM last_changes WHERE op = 'unindex') USING (tenant, id)
),
below AS (SELECT * FROM objects ANTI JOIN causes USING (tenant, id) WHERE regexp_matches(parentid, {sql.NON_BLANK_PATTERN})),
descent AS (
    SELECT *, 0 AS depth, id AS cause_id FROM causes
    UNION ALL
    SELECT o.tenant, o.id, o.type, depth + 1, cause_id
    FROM descent d JOIN below o ON o.tenant = d.tenant AND o.parentid = d.id
)
SELECT * FROM descent
)
"""
