"""Jobs that count, sort and paginate a tenant's objects, optionally by type, without a search query."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import (
    DOCID_FIELD,
    SORT_FIELDS,
    child_count,
    list_sort_key,
    default_sort_order,
    sort_value,
)
from siftwell.functions.text import is_filled, trim_text
from siftwell.operators.calls import with_scope_and_pagination
from siftwell.operators.ranking import (
    top_k_objects_per_group,
    salted_top_k_per_group,
    rank_all,
)
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    new_work_dir,
    spread,
    get_parallelism,
    estimate_size_bytes,
)
from siftwell.schema import (
    DEFAULT_PAGE_SIZE,
    INDEXED_OBJECTS_SCHEMA,
    INTEGER_FIELDS,
    OBJECT_KEY,
    PAGE_REQUESTS_SCHEMA,
)

_DOCID_BLOCKS = 4096


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `scope`: its type (if not blank) and '' for the whole tenant."""
    scopes = F.when(is_filled("type"), F.array("type", F.lit(""))).otherwise(
        F.array(F.lit(""))
    )
    return df.withColumn("scope", F.explode(scopes))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `objects` and `documents` (objects plus children) per tenant and type. Type '' holds the tenant total."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    document_counts = objects.select(
        "tenant", "type", (child_count() + 1).alias("documents")
    )
    return (
        _explode_scopes(document_counts)
        .groupBy("tenant", F.col("scope").alias("type"))
        .agg(F.count("*").alias("objects"), F.sum("documents").alias("documents"))
    )


def newest_per_type(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Precompute the first page, in the default sort order, and the `total` count for each tenant and type."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    # Compute totals separately from the ranking so each map task only shuffles its local first page.
    typed_objects = objects.where(is_filled("type"))
    group_cols = ["tenant", "type"]
    totals = typed_objects.groupBy(group_cols).agg(F.count("*").alias("total"))
    return (
        typed_objects.withColumn(
            "hit_rank",
            F.row_number().over(
                Window.partitionBy(group_cols).orderBy(*default_sort_order())
            ),
        )
        .where(F.col("hit_rank") <= page_size)
        .join(totals, group_cols)
        .select(
            *group_cols, F.col("hit_rank").cast("bigint"), "id", "timestamp", "total"
        )
    )


def comments_per_post(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Precompute each post's direct comment count (`comments`) and latest comment ids (`newest_ids`)."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    # Even for a post with many comments, each map task only shuffles a partial count and one page.
    thread_key = ["tenant", "parentid"]
    comments = objects.where(
        (F.col("type") == "comment") & F.col("parentid").isNotNull()
    )
    counts = comments.groupBy(thread_key).agg(F.count("*").alias("comments"))
    pages = (
        comments.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(thread_key).orderBy(*default_sort_order())
            ),
        )
        .where(F.col("place") <= page_size)
        .groupBy(thread_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "id")))["id"].alias(
                "newest_ids"
            )
        )
    )
    return (
        objects.where(F.col("type") == "post")
        .select(OBJECT_KEY)
        .join(
            counts.join(pages, thread_key).withColumnRenamed("parentid", "id"),
            OBJECT_KEY,
            "left",
        )
        .withColumns(
            {
                "comments": F.coalesce("comments", F.lit(0)),
                "newest_ids": F.coalesce("newest_ids", F.array()),
            }
        )
    )


def parse_sort_keys(sortby: Column, descending: Column) -> Column:
    """Parse a sort specification into an array of (field, descending) structs.

    A single field (`timestamp` if blank) takes its direction from `descending`. In a comma-separated
    list, each item sorts descending unless it ends in ':asc'.
    """

    def parse_item(item: Column) -> Column:
        field = trim_text(F.regexp_replace(item, r":(?:asc|desc)\z", ""))
        return F.struct(
            field.alias("field"), (~item.endswith(":asc")).alias("descending")
        )

    single_key = F.struct(
        F.when(is_filled(sortby), sortby).otherwise("timestamp").alias("field"),
        F.coalesce(descending, F.lit(True)).alias("descending"),
    )
    return F.when(
        sortby.contains(","), F.transform(F.split(sortby, ","), parse_item)
    ).otherwise(F.array(single_key))


def list_sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve sorted offset pagination requests, returning `request_id`, `id`, `hit_rank` and `total`.

    Requests with the same scope and sort order share one listing, ranked only up to the last requested row.
    A single window ranks all listings, regardless of their sort fields and directions.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    requests = spark.read.schema(PAGE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/page_requests.parquet"
    )
    ensure_checkpoint_dir(spark)

    # Unknown and duplicate sort fields don't affect the order, and out-of-range pages need no listing.
    requested_keys = parse_sort_keys(F.col("sortby"), F.col("descending"))
    sort_keys = F.filter(
        requested_keys,
        lambda key, i: key["field"].isin(*SORT_FIELDS)
        & (F.array_position(requested_keys["field"], key["field"]) == i + 1),
    )
    totals = (
        _explode_scopes(objects)
        .groupBy("tenant", "scope")
        .agg(F.count("*").alias("total"))
    )
    pages = (
        with_scope_and_pagination(
            requests.where(F.col("last_key").isNull() | (F.col("page_no") > 1))
        )
        .withColumn("scope", F.coalesce("scope_type", F.lit("")))
        .join(totals, ["tenant", "scope"])
        .where(F.col("skip") < F.col("total"))
        .select(
            "request_id",
            "tenant",
            "scope",
            "skip",
            "depth",
            "total",
            sort_keys.alias("keys"),
        )
        .withColumn(
            "listing", F.unhex(F.md5(F.to_json(F.struct("tenant", "scope", "keys"))))
        )
    )
    page_stats = Observation()
    pages = pages.observe(
        page_stats,
        estimate_size_bytes(pages),
        F.max(F.size("keys")).alias("key_count"),
        F.max("depth").alias("deepest"),
        *(
            F.bool_or(F.array_contains("keys.field", field)).alias(f"by {field}")
            for field in SORT_FIELDS
        ),
    ).checkpoint()
    fields = [field for field in SORT_FIELDS if page_stats.get[f"by {field}"]]

    # Encode numbers as order-preserving strings so a single column can hold any field's sort value.
    encoded_values = [
        (
            F.lpad(F.hex(sort_value(field).bitwiseXOR(F.lit(-(2**63)))), 16, "0")
            if field == DOCID_FIELD or field in INTEGER_FIELDS
            else sort_value(field)
        )
        for field in fields
    ]

    # A listing's nth sort key populates up_n (ascending) or down_n (descending). The other column stays null.
    slots, sort_order = {}, []
    for i in range(page_stats.get["key_count"] or 0):
        key = F.get("keys", i)
        slot = F.array_position(F.lit(fields), key["field"]).cast("int") - 1
        slots |= {
            f"up_{i}": F.when(~key["descending"], slot),
            f"down_{i}": F.when(key["descending"], slot),
        }
        sort_order += [F.asc_nulls_first(f"up_{i}"), F.desc_nulls_last(f"down_{i}")]
    sort_order.append(F.asc("docid"))

    listings = (
        pages.groupBy("listing", "tenant", "scope", "keys")
        .agg(F.max("depth").alias("depth"))
        .withColumns(slots)
    )
    entries = (
        spread(objects, "docid")
        .select(
            "tenant", "type", "id", "docid", F.array(*encoded_values).alias("values")
        )
        .join(broadcast_if_small(listings, page_stats.get["size"]), "tenant")
        .where((F.col("scope") == "") | (F.col("scope") == F.col("type")))
        .select(
            "listing",
            "depth",
            "id",
            "docid",
            *(F.col("values")[F.col(slot)].alias(slot) for slot in slots),
        )
    )
    return (
        top_k_objects_per_group(entries, "listing", sort_order)
        .select("listing", "id", "hit_rank")
        .join(broadcast_if_small(pages, page_stats.get["size"]), "listing")
        .where(F.col("hit_rank").between(F.col("skip") + 1, F.col("depth")))
        .select("request_id", "id", "hit_rank", "total")
    )


def list_after_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve keyset pagination requests, returning `request_id`, `id`, `docid`, `place`, `next_key` and `total`.

    Row counts per docid block identify the blocks that cover a page, so each request joins only to those.
    A request returns no rows if its cursor (`last_key`) is not a docid in its tenant.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    requests = spark.read.schema(PAGE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/page_requests.parquet"
    )

    is_keyset_request = F.col("last_key").isNotNull() & (
        F.coalesce("page_no", F.lit(1)) <= 1
    )
    requests = with_scope_and_pagination(requests.where(is_keyset_request)).select(
        "request_id",
        "tenant",
        F.coalesce("scope_type", F.lit("")).alias("scope"),
        "last_key",
        F.col("descending").eqNullSafe(False).alias("upward"),
        "depth",
    )
    docids = objects.select("tenant", F.col("docid").alias("last_key"))
    valid_requests = docids.join(broadcast_if_small(requests), ["tenant", "last_key"])

    min_docid, max_docid = objects.agg(F.min("docid"), F.max("docid")).first()
    block_bits = (((max_docid or 0) - (min_docid or 0)) // _DOCID_BLOCKS).bit_length()
    block_key = ["tenant", "scope", "block"]
    objects_with_block = _explode_scopes(objects).withColumn(
        "block", F.shiftright("docid", block_bits)
    )
    block_stats = objects_with_block.groupBy(block_key).agg(
        F.count("*").alias("size"),
        F.min("docid").alias("low"),
        F.max("docid").alias("high"),
    )

    def to_sort_key(col_name: str) -> Column:
        """Return a key that increases in the request's sort direction. Unlike negation, bitwise NOT cannot overflow."""
        return F.when(F.col("upward"), F.col(col_name)).otherwise(
            F.bitwise_not(col_name)
        )

    request_window = Window.partitionBy("request_id")
    preceding_blocks = request_window.orderBy(to_sort_key("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_after_cursor = F.least(
        to_sort_key("low"), to_sort_key("high")
    ) > to_sort_key("last_key")
    ends_after_cursor = F.greatest(
        to_sort_key("low"), to_sort_key("high")
    ) > to_sort_key("last_key")
    required_blocks = (
        valid_requests.join(block_stats, ["tenant", "scope"])
        .withColumn("scope_size", F.sum("size").over(request_window))
        .withColumn(
            "filled",
            F.sum(F.when(starts_after_cursor, F.col("size"))).over(preceding_blocks),
        )
        .where(ends_after_cursor & (F.coalesce("filled", F.lit(0)) < F.col("depth")))
    )
    candidates = (
        objects_with_block.select(*block_key, "id", "docid")
        .join(checkpoint_for_join(required_blocks), block_key)
        .where(to_sort_key("docid") > to_sort_key("last_key"))
        .withColumn("shard", F.pmod(F.hash("docid"), F.lit(get_parallelism(spark))))
    )
    return salted_top_k_per_group(
        candidates, ["request_id"], [to_sort_key("docid")]
    ).select(
        "request_id",
        "id",
        "docid",
        F.col("hit_rank").alias("place"),
        F.max_by("docid", "hit_rank").over(request_window).alias("next_key"),
        F.col("scope_size").alias("total"),
    )


def walk_all_pages(
    spark: SparkSession, data_dir: str, object_type: str = "post", page_size: int = 10
) -> DataFrame:
    """Paginate each tenant's objects of the given type by docid, including the cursors needed to resume at any page."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    ranked = rank_all(
        objects.where(F.col("type") == object_type).select(*OBJECT_KEY, "docid"),
        ["tenant"],
        ["docid"],
    )

    # Duplicate the last row of each full page into the next page to provide that page's `last_key`.
    is_page_end = F.col("hit_rank") % page_size == 0
    page_rows = ranked.withColumn(
        "pages_ahead", F.explode(F.sequence(F.lit(0), is_page_end.cast("int")))
    )
    is_on_page = F.col("pages_ahead") == 0
    return (
        page_rows.groupBy(
            "tenant",
            (F.ceil(F.col("hit_rank") / page_size) + F.col("pages_ahead")).alias(
                "page_no"
            ),
        )
        .agg(
            F.count_if(is_on_page).cast("int").alias("objects"),
            F.sort_array(F.collect_list(F.when(is_on_page, F.struct("docid", "id"))))[
                "id"
            ].alias("ids"),
            F.max(F.when(~is_on_page, F.col("docid"))).alias("last_key"),
            F.max("docid").alias("next_key"),
        )
        .where(F.col("objects") > 0)
    )


def export_sorted_listing(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Rank each tenant's objects by type, then votes and tags descending, and write them in that order.

    The output is a new directory partitioned by tenant. Within a partition, file name order matches rank order.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    output_path = output_path or new_work_dir(spark, "listing")

    with_sort_keys = objects.select(
        *OBJECT_KEY,
        "docid",
        "type",
        sort_value("votes").alias("votes"),
        list_sort_key("tags").alias("tag_key"),
    )
    sort_order = [
        F.asc_nulls_first("type"),
        F.desc("votes"),
        F.desc_nulls_last("tag_key"),
        F.asc("docid"),
    ]
    listing = rank_all(with_sort_keys, ["tenant"], sort_order).select(
        *OBJECT_KEY,
        "hit_rank",
        F.ceil(F.col("hit_rank") / page_size).alias("page_no"),
        "tag_key",
    )

    sorted_listing = listing.repartitionByRange(
        "tenant", "hit_rank"
    ).sortWithinPartitions("tenant", "hit_rank")
    sorted_listing.write.partitionBy("tenant").parquet(output_path)
    # Spark reads an empty-string partition value back as null, so restore the empty tenant name.
    return (
        spark.read.schema(listing.schema)
        .parquet(output_path)
        .fillna({"tenant": ""})
        .select(listing.columns)
    )


# DuckDB reference queries that the tests use to verify these jobs.

COUNT_BY_TYPE_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, type, count(*) AS objects, sum(1 + children)::BIGINT AS documents
FROM objects WHERE regexp_matches(type, {sql.NON_BLANK_PATTERN}) GROUP BY tenant, type
UNION ALL
SELECT tenant, '', count(*), sum(1 + children)::BIGINT FROM objects GROUP BY tenant
"""

NEWEST_PER_TYPE_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, type, row_number() OVER (PARTITION BY tenant, type ORDER BY recency) AS hit_rank, id, "timestamp",
    count(*) OVER (PARTITION BY tenant, type) AS total
FROM objects WHERE regexp_matches(type, {sql.NON_BLANK_PATTERN}) QUALIFY hit_rank <= 30
"""

COMMENTS_PER_POST_SQL = f"""{sql.COMMON_CTES}
SELECT p.tenant, p.id, count(c.id) AS comments,
    coalesce((list(c.id ORDER BY c.recency) FILTER (c.id IS NOT NULL))[:30], []) AS newest_ids
FROM objects p LEFT JOIN objects c ON c.tenant = p.tenant AND c.parentid = p.id AND c.type = 'comment'
WHERE p.type = 'post' GROUP BY p.tenant, p.id
"""

LIST_AFTER_KEY_SQL = f"""{sql.COMMON_CTES},
scoped AS (
    SELECT request_id, o.id, o.docid, if(page_size >= 1, page_size, 30) AS page_length,
        if(descending IS FALSE, o.docid - last_key, last_key - o.docid) AS ahead,
        count(*) OVER (PARTITION BY request_id) AS total
    FROM page_requests r
    JOIN objects k ON k.docid = last_key
        AND k.tenant = nullif(regexp_replace(coalesce(app, 'root'), {sql.TRIM_PATTERN}, '', 'g'), '')
    JOIN objects o ON o.tenant = k.tenant AND (regexp_matches(r.type, {sql.NON_BLANK_PATTERN}) IS NOT TRUE OR o.type = r.type)
    WHERE coalesce(page_no, 1) <= 1
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ahead) AS place
    FROM scoped WHERE ahead > 0 QUALIFY place <= page_length
)
SELECT request_id, id, docid, place, arg_max(docid, place) OVER (PARTITION BY request_id) AS next_key, total FROM kept
"""

WALK_ALL_PAGES_SQL = f"""{sql.COMMON_CTES},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant ORDER BY docid) + 9) // 10 AS page_no
    FROM objects WHERE type = 'post'
)
SELECT tenant, page_no, count(*)::INT AS objects, list(id ORDER BY docid) AS ids,
    lag(max(docid)) OVER (PARTITION BY tenant ORDER BY page_no) AS last_key, max(docid) AS next_key
FROM paged GROUP BY tenant, page_no
"""

EXPORT_SORTED_LISTING_SQL = f"""{sql.COMMON_CTES},
keyed AS (SELECT *, nullif(array_to_string(filled_tags, ','), '') || ',' AS tag_key FROM objects),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant ORDER BY type NULLS FIRST, coalesce(votes, 0) DESC, tag_key DESC NULLS LAST, docid
    ) AS hit_rank FROM keyed
)
SELECT tenant, id, hit_rank, (hit_rank + 29) // 30 AS page_no, tag_key FROM ranked
"""
