"""Jobs for tag counts, autocompletion, search facets and tag suggestions.

A tag is a non-blank element of an object's `tags`. An object of type 'tag' stores one tag's usage count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.text import is_filled, words
from siftwell.operators.calls import last_changes, with_scope_and_pagination
from siftwell.operators.matching import find_matching_documents, build_plain_clauses
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    spread,
)
from siftwell.schema import (
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    OBJECT_CHANGES_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    TEXT,
    TITLE,
)

_TAG_KEY = ["tenant", "tag"]

# A term predicts a tag if it raises the tag's probability by at least this much and by at least half its prior.
_MIN_GAIN = 0.05
# Pseudo-count of posts without the tag, added for each term to down-weight rare terms.
_SMOOTHING = 3


def recount_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `objects` with each tag and compare the result to the count stored on its latest tag object."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    actual_counts = (
        objects.select("tenant", F.explode(F.array_distinct("tags")).alias("tag"))
        .where(is_filled("tag"))
        .groupBy(_TAG_KEY)
        .agg(F.count("*").alias("objects"))
    )
    stored_counts = (
        objects.where((F.col("type") == "tag") & is_filled("tag"))
        .groupBy(_TAG_KEY)
        .agg(
            F.max_by("id", "docid").alias("tag_id"),
            F.max_by("count", "docid").alias("stored_count"),
        )
    )
    joined_counts = actual_counts.join(stored_counts, _TAG_KEY, "full").fillna(
        {"objects": 0}
    )
    return joined_counts.withColumn(
        "in_sync", F.col("stored_count").eqNullSafe(F.col("objects"))
    )


def tag_prefix_table(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Precompute the `total` number of matching tags and the most used `completions` for every tag `prefix`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    prefix_key = ["tenant", "prefix"]
    prefixes = (
        objects.where((F.col("type") == "tag") & is_filled("tag"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("tag"))))
        .select(
            "tenant", F.left("tag", "length").alias("prefix"), "tag", "count", "docid"
        )
    )

    # Short prefixes are hot keys, but each map task shuffles only a partial count and its local top tags.
    totals = prefixes.groupBy(prefix_key).agg(F.count("*").alias("total"))
    usage_window = Window.partitionBy(prefix_key).orderBy(
        F.coalesce("count", F.lit(0)).desc(), "docid"
    )
    completions = (
        prefixes.withColumn("place", F.row_number().over(usage_window))
        .where(F.col("place") <= limit)
        .groupBy(prefix_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"].alias(
                "completions"
            )
        )
    )
    return totals.join(completions, prefix_key)


def search_tag_counts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top tag facets for each plain-text saved search, with their `tag_rank` and number of `hits`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "query"))
    tagged_objects = (
        spread(objects, "docid")
        .where(F.size("tags") > 0)
        .withColumn("own_tags", F.array_distinct("tags"))
    )
    rank_window = Window.partitionBy("search_id").orderBy(F.desc("hits"), "tag")
    return (
        find_matching_documents(
            tagged_objects, build_plain_clauses(searches), carried=["own_tags"]
        )
        .select("search_id", "docid", "own_tags")
        .distinct()
        .select("search_id", F.explode("own_tags").alias("tag"))
        .where(is_filled("tag"))
        .groupBy("search_id", "tag")
        .agg(F.count("*").alias("hits"))
        .select(
            "search_id",
            "tag",
            F.row_number().over(rank_window).alias("tag_rank"),
            "hits",
        )
        .where(F.col("tag_rank") <= limit)
    )


def fit_term_tag_gains(posts: DataFrame) -> DataFrame:
    """Compute the `gain` of each predictive (`term`, `tag`) pair from the tagged posts of all tenants.

    The gain is the smoothed P(tag | term) minus the prior P(tag). One co-occurrence is discounted
    as noise. The minimum gain bounds how many tags a common term can predict.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    tagged_posts = posts.withColumn(
        "tags", F.array_distinct(F.filter("tags", is_filled))
    ).where(F.size("tags") > 0)
    # Append a null sentinel tag to every post, so the same aggregations yield overall and per-term post counts.
    exploded_tag = F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias(
        "tag"
    )
    tag_counts = tagged_posts.select(exploded_tag).groupBy("tag").count().checkpoint()
    tag_priors = tag_counts.select(
        "tag", (F.col("count") / tag_counts.agg(F.max("count")).scalar()).alias("share")
    )

    cooccurrences = (
        tagged_posts.select(
            "tags",
            F.explode(F.array_distinct(words(F.concat_ws(" ", TITLE, TEXT)))).alias(
                "term"
            ),
        )
        .select("term", exploded_tag)
        .groupBy("term", "tag")
        .count()
        .where(F.col("count") > 1)
        .checkpoint()
    )
    doc_frequencies = cooccurrences.where(F.col("tag").isNull()).select(
        "term", F.col("count").alias("posts")
    )
    return (
        cooccurrences.join(doc_frequencies, "term")
        .join(broadcast_if_small(tag_priors), "tag")
        .withColumn(
            "gain",
            (F.col("count") - 1) / (F.col("posts") + _SMOOTHING) - F.col("share"),
        )
        .where(F.col("gain") >= F.greatest(F.lit(_MIN_GAIN), F.col("share") / 2))
        .select("term", "tag", "gain")
    )


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `suggested_tag` with the highest total gain for each new post, among its tenant's post tags.

    `confidence` is that tag's gain divided by the sum of all gains plus 1, which reserves weight for no tag
    applying. A post with no predictive terms falls back to its tenant's most used tag with confidence 0.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    ensure_checkpoint_dir(spark)

    is_post = F.col("type") == "post"
    term_tag_gains = fit_term_tag_gains(spread(objects, "docid").where(is_post))
    tag_counts = (
        objects.where(is_post)
        .select("tenant", F.explode(F.array_distinct("tags")).alias("tag"))
        .where(is_filled("tag"))
        .groupBy(_TAG_KEY)
        .count()
        .checkpoint()
    )
    fallback_tags = tag_counts.groupBy("tenant").agg(
        F.min(F.struct(-F.col("count"), "tag"))["tag"].alias("most_used")
    )

    # Avoid an anti join: Spark would push it below the latest-change deduplication, where frequently
    # updated objects are still hot keys.
    new_posts = (
        last_changes(changes)
        .where((F.col("op") == "index") & is_post)
        .select(*OBJECT_KEY, F.concat_ws(" ", TITLE, TEXT).alias("text"))
        .join(objects.select(*OBJECT_KEY, "docid"), OBJECT_KEY, "left")
        .where(F.col("docid").isNull())
        .checkpoint()
    )
    predictions = (
        new_posts.select(
            *OBJECT_KEY, F.explode(F.array_distinct(words("text"))).alias("term")
        )
        .join(checkpoint_for_join(term_tag_gains), "term")
        .join(broadcast_if_small(tag_counts), _TAG_KEY, "left_semi")
        .groupBy(*OBJECT_KEY, "tag")
        .agg(F.round(F.sum("gain"), 9).alias("gain"))
        .groupBy(OBJECT_KEY)
        .agg(
            F.min(F.struct(-F.col("gain"), "tag"))["tag"].alias("most_voted"),
            (F.max("gain") / (F.sum("gain") + 1)).alias("part"),
        )
    )
    return (
        new_posts.select(OBJECT_KEY)
        .join(predictions, OBJECT_KEY, "left")
        .join(broadcast_if_small(fallback_tags), "tenant", "left")
        .select(
            *OBJECT_KEY,
            F.coalesce("most_voted", "most_used").alias("suggested_tag"),
            F.when(
                F.col("most_used").isNotNull(), F.coalesce("part", F.lit(0.0))
            ).alias("confidence"),
        )
    )


# DuckDB reference queries that the tests compare these jobs' results against.

RECOUNT_TAGS_SQL = f"""{sql.COMMON_CTES},
carried AS (
    SELECT tenant, tag, count(*) AS carriers
    FROM (SELECT DISTINCT tenant, id, unnest(filled_tags) AS tag FROM objects) GROUP BY ALL
),
counters AS (
    SELECT tenant, tag, id AS tag_id, "count" AS stored_count FROM objects
    WHERE type = 'tag' AND regexp_matches(tag, {sql.NON_BLANK_PATTERN}) QUALIFY docid = max(docid) OVER (PARTITION BY tenant, tag)
)
SELECT tenant, tag, coalesce(carriers, 0) AS objects, tag_id, stored_count,
    stored_count IS NOT DISTINCT FROM coalesce(carriers, 0) AS in_sync
FROM carried FULL JOIN counters USING (tenant, tag)
"""

TAG_PREFIX_TABLE_SQL = f"""{sql.COMMON_CTES},
prefixes AS (
    SELECT *, left(tag, unnest(generate_series(1, length(tag)))) AS prefix
    FROM objects WHERE type = 'tag' AND regexp_matches(tag, {sql.NON_BLANK_PATTERN})
)
SELECT tenant, prefix, count(*) AS total, (list(tag ORDER BY coalesce("count", 0) DESC, docid))[:10] AS completions
FROM prefixes GROUP BY tenant, prefix
"""

SEARCH_TAG_COUNTS_SQL = f"""{sql.COMMON_CTES},
carried AS (
    SELECT DISTINCT search_id, docid, unnest(filled_tags) AS tag FROM plain_matches JOIN objects USING (docid)
)
SELECT search_id, tag, (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, tag))::INT AS tag_rank,
    count(*) AS hits
FROM carried GROUP BY search_id, tag QUALIFY tag_rank <= 10
"""
