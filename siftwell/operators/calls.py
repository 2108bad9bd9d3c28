"""Resolve the tenant, pagination and target object of incoming API calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.text import TRIM_CHARS, is_filled, trim_text
from siftwell.schema import DEFAULT_PAGE_SIZE, DEFAULT_TENANT, OBJECT_KEY, MAX_PAGE_NO


def resolve_tenant(app: Column | str, default_tenant: str = DEFAULT_TENANT) -> Column:
    """Return a call's tenant: the trimmed `app`, the default if `app` is null, or null if it is blank."""
    return F.nullif(trim_text(F.coalesce(app, F.lit(default_tenant))), F.lit(""))


def resolve_tenant_name(
    app: str | None, default_tenant: str = DEFAULT_TENANT
) -> str | None:
    """Apply the `resolve_tenant` rules to a Python value instead of a column."""
    return (default_tenant if app is None else app).strip(TRIM_CHARS) or None


def with_scope_and_pagination(
    calls: DataFrame, default_tenant: str = DEFAULT_TENANT
) -> DataFrame:
    """Add scope and pagination columns to search or listing calls.

    Adds `tenant`, `scope_type` (null for all types), and the page's rank bounds: `skip` (exclusive)
    and `depth` (inclusive). An invalid page number or size falls back to the default.
    """
    page_size = (
        F.when(F.col("page_size") >= 1, F.col("page_size"))
        .otherwise(DEFAULT_PAGE_SIZE)
        .cast("bigint")
    )
    page_no = F.when(
        F.col("page_no").between(1, MAX_PAGE_NO), F.col("page_no")
    ).otherwise(1)
    return calls.withColumns(
        {
            "tenant": resolve_tenant("app", default_tenant),
            "scope_type": F.when(is_filled("type"), F.col("type")),
            "skip": (page_no - 1) * page_size,
            "depth": page_no * page_size,
        }
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Keep write calls that have a tenant, an id and a known op, replacing `app` with `tenant`."""
    is_valid = (
        F.col("tenant").isNotNull()
        & F.col("id").isNotNull()
        & F.col("op").isin("index", "unindex")
    )
    return (
        changes.withColumn("tenant", resolve_tenant("app")).where(is_valid).drop("app")
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per object by `seq`, regardless of arrival order or duplicates.

    Spark pushes the rank limit down to the map side, so a hot key shuffles only one row per map task.
    """
    recency = F.row_number().over(Window.partitionBy(OBJECT_KEY).orderBy(F.desc("seq")))
    return (
        valid_changes(changes)
        .withColumn("recency", recency)
        .where(F.col("recency") == 1)
        .drop("recency")
    )
