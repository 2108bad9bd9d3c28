"""On-disk layout of the index tables, designed so that a lookup reads only the relevant files.

Every row has a `slot`, the hash of its key: id for objects, field and term for postings, grid cell for points. Each
tenant partition is split into `shard=N` partitions by slot range, and each file is sorted by slot. Lookups hash
their keys the same way, which enables partition pruning in Spark and page skipping in Parquet. The shard count
scales with tenant size, so a small tenant has a single shard.

Derived tables such as postings have far more rows than their sources, so the source rows are shuffled instead, in
single-tenant batches. Each batch writes its own files to the shards. The number of files per shard is bounded.
"""

import heapq
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.constants import constant, is_in_integers
from siftwell.operators.scaling import ROWS_PER_TASK, get_parallelism

# The shard key of each table, and the sort order within its files.
SHARD_KEYS = {
    "objects": ["id"],
    "postings": ["field", "term"],
    "points": ["cell"],
    "terms": ["field", "term"],
}
SHARD_KEYS |= {
    "holders": ["key"],
    "long_terms": ["digest"],
    "long_holders": ["key"],
    "counts": ["key"],
}
SORT_COLUMNS = {
    "objects": ["slot", "id"],
    "postings": ["field", "slot", "docid"],
    "points": ["slot"],
    "counts": ["slot"],
}
SORT_COLUMNS |= {"terms": ["field", "term"], "holders": ["slot", "term"]}
SORT_COLUMNS |= {"long_terms": ["field", "slot"], "long_holders": ["slot"]}
_SLOT_BITS = 31

# A lookup decodes one page per column, so use pages much smaller than the default.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# The files are sorted, so they benefit from the delta encoding in Parquet v2.
_FILE_OPTIONS = _SMALL_PAGE_OPTIONS | {
    "compression": "zstd",
    "parquet.writer.version": "v2",
}

# Grid cell width for geo points.
CELL_KM = 64.0

# Shard at most this many tenants, largest first.
MAX_SHARDED_TENANTS = 10_000

# Spark's own limit.
MAX_BUCKETS = 100_000

# A tenant with n**2 times this many objects gets n shards.
_SHARD_SCALING_DIVISOR = 256
_MIN_SHARD_SIZE = 256
_SHARDS_PER_TASK = 4

# A single task derives and sorts each batch, and a lookup opens files from every batch of its tenant.
_ROWS_PER_BATCH = 4 * ROWS_PER_TASK
_MOST_BATCHES = 32

# A lookup batch that exceeds these limits disables partition pruning or slot-based page skipping, respectively.
_MAX_PUSHED_PARTITIONS = 100_000
_MAX_PUSHED_SLOTS = 200
# Likewise, a batch with more fields than this reads the postings of all fields.
_MAX_PUSHED_FIELDS = 200
# By default, Spark pushes IN lists up to this length to Parquet value by value, and longer ones as a min/max range.
_SLOTS_PER_IN_FILTER = 10


def compute_shard_counts(objects: DataFrame, index_size: int) -> dict[str, int]:
    """Return the shard count, a power of two, for each tenant that needs more than one shard.

    The count grows with the square root of the tenant size to balance file size against file count, and is
    high enough to spread the write over the tenant's share of all tasks. `objects` may be a subset of an
    index with `index_size` objects.
    """
    tenant_sizes = dict(
        objects.groupBy("tenant")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_SHARDED_TENANTS)
        .collect()
    )
    target_shard_size = max(sum(tenant_sizes.values()), index_size) / (
        _SHARDS_PER_TASK * get_parallelism(objects.sparkSession)
    )
    counts = {}
    for tenant, size in tenant_sizes.items():
        target_count = int(
            max(
                math.sqrt(size / _SHARD_SCALING_DIVISOR),
                size / max(target_shard_size, _MIN_SHARD_SIZE),
            )
        )
        if target_count > 1:
            counts[tenant] = 2 ** (target_count.bit_length() - 1)
    return counts


def by_tenant(values: Mapping[str, object], default: object) -> Column:
    """Map each row's tenant to its entry in `values`, or to `default`. Assumes few distinct values."""
    tenants_by_value = {}
    for tenant, value in values.items():
        tenants_by_value.setdefault(value, []).append(tenant)
    return F.coalesce(
        *(
            F.when(F.col("tenant").isin(tenants), value)
            for value, tenants in tenants_by_value.items()
        ),
        F.lit(default),
    )


def _hash_slot(table: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*SHARD_KEYS[table]), 64 - _SLOT_BITS)


def with_shards(rows: DataFrame, table: str, counts: Mapping[str, int]) -> DataFrame:
    """Add `slot` and `shard` to the rows of a table, or to lookups with the same key columns."""
    slot = _hash_slot(table)
    shard = F.shiftright(slot * by_tenant(counts, 1), _SLOT_BITS)
    return rows.withColumns({"slot": slot.cast("int"), "shard": shard.cast("int")})


def with_bucket_key(rows: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """Apply `with_shards` to objects or their keys, and add the bucket key `folder`, a hash of tenant and shard."""
    return with_shards(rows, "objects", counts).withColumn(
        "folder", F.xxhash64("tenant", "shard")
    )


def repartition_by_shard(objects: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """Repartition objects by shard into `get_parallelism` partitions, each sorted in write order."""
    repartitioned = with_bucket_key(objects, counts).repartition(
        get_parallelism(objects.sparkSession), "folder"
    )
    return repartitioned.sortWithinPartitions(
        "tenant", "shard", *SORT_COLUMNS["objects"]
    )


def in_shards(rows: DataFrame, table: str, counts: Mapping[str, int]) -> DataFrame:
    """Rebalance rows by tenant and shard. Derived columns are computed afterwards to keep them out of the shuffle."""
    derived_columns = {"slot": _hash_slot(table).cast("int")}
    if table == "postings":
        derived_columns |= {
            "frequency": F.size("positions"),
            "leading": F.col("positions")[0] == 0,
        }
    return (
        with_shards(rows, table, counts)
        .drop(*derived_columns)
        .hint("rebalance", "tenant", "shard")
        .withColumns(derived_columns)
    )


def _write_sorted(sharded_df: DataFrame, table: str, path: str) -> None:
    sorted_df = sharded_df.sortWithinPartitions("tenant", "shard", *SORT_COLUMNS[table])
    sorted_df.write.partitionBy("tenant", "shard").options(**_FILE_OPTIONS).parquet(
        path
    )


def write_shards(
    rows: DataFrame, table: str, counts: Mapping[str, int], path: str
) -> None:
    """Write any table other than objects. Adaptive query execution splits skewed shards across tasks."""
    _write_sorted(in_shards(rows, table, counts), table, path)


def _assign_batches_to_tasks(
    tenant_sizes: Mapping[str, float], cores: int
) -> dict[str, list[int]]:
    """Return the task ID for each batch of each tenant, given estimated row counts. Larger batches are assigned first.

    A tenant is omitted if it would need too many batches, or if its batches would become stragglers.
    """
    total_rows = sum(tenant_sizes.values())
    batch_counts = {
        tenant: max(math.ceil(size / _ROWS_PER_BATCH), 1)
        for tenant, size in tenant_sizes.items()
    }
    batch_sizes = {
        tenant: tenant_sizes[tenant] / count
        for tenant, count in batch_counts.items()
        if count <= _MOST_BATCHES
    }
    batch_sizes = {
        tenant: batch_size
        for tenant, batch_size in batch_sizes.items()
        if batch_size <= total_rows / cores
    }
    batched_row_count = sum(tenant_sizes[tenant] for tenant in batch_sizes)
    load_heap = [
        (0, task_id)
        for task_id in range(max(math.ceil(batched_row_count / ROWS_PER_TASK), cores))
    ]
    assignments = {}
    for tenant in sorted(batch_sizes, key=batch_sizes.get, reverse=True):
        for _ in range(batch_counts[tenant]):
            load, task_id = load_heap[0]
            heapq.heapreplace(load_heap, (load + batch_sizes[tenant], task_id))
            assignments.setdefault(tenant, []).append(task_id)
    return assignments


def write_derived(
    source_df: DataFrame,
    key: str,
    size: Column,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    counts: Mapping[str, int],
    path: str,
) -> None:
    """Write the output of `transform` like `write_shards`, but shuffle only the source rows.

    Source rows are hashed into batches by `key`. The aggregate expression `size` estimates the output row count.
    For tenants unsuited to batching, the derived rows are shuffled to their shards instead.
    """
    spark = source_df.sparkSession
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    tenant_sizes = (
        source_df.groupBy("tenant").agg(size.alias("size")).orderBy(F.desc("size"))
    )
    tenant_sizes = dict(tenant_sizes.limit(MAX_SHARDED_TENANTS + 1).collect())
    assignments = _assign_batches_to_tasks(
        {
            tenant: row_count or 0
            for tenant, row_count in tenant_sizes.items()
            if tenant is not None
        },
        cores,
    )

    parts = []
    is_batched = F.coalesce(F.col("tenant").isin(list(assignments)), F.lit(False))
    if assignments:
        tenant_tasks = F.explode(constant(assignments, "map<string,array<int>>")).alias(
            "tenant", "tasks"
        )
        task_id = F.col("tasks")[F.pmod(F.xxhash64(key), F.size("tasks")).cast("int")]
        batched_df = (
            source_df.join(F.broadcast(spark.range(1).select(tenant_tasks)), "tenant")
            .select(*source_df.columns, task_id.alias("task"))
            .repartitionById(max(map(max, assignments.values())) + 1, "task")
        )
        parts.append(with_shards(transform(batched_df.drop("task")), table, counts))
    if (
        not assignments
        or len(assignments) < len(tenant_sizes)
        or len(tenant_sizes) > MAX_SHARDED_TENANTS
    ):
        unbatched_df = source_df.where(~is_batched)
        # Without a repartition, Spark would pack the largest files of a small table into one task.
        if source_df.select(key).rdd.getNumPartitions() <= 2 * cores:
            unbatched_df = unbatched_df.repartition(cores, key)
        parts.append(in_shards(transform(unbatched_df), table, counts))
    _write_sorted(reduce(DataFrame.unionByName, parts), table, path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping an external table keeps its files."""
    name = f"siftwell_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_objects(objects: DataFrame, buckets: int | None, path: str) -> None:
    """Write objects prepared by `repartition_by_shard`. With `buckets`, each shard is one file in one bucket."""
    writer = objects.write.partitionBy("tenant", "shard").options(**_FILE_OPTIONS)
    if buckets is None:
        writer.parquet(path)
        return
    with _temp_table_name(objects.sparkSession) as name:
        bucketed_writer = writer.bucketBy(buckets, "folder").sortBy(
            *SORT_COLUMNS["objects"]
        )
        bucketed_writer.saveAsTable(
            name, "parquet", path=_to_absolute_path(objects.sparkSession, path)
        )


@contextmanager
def bucketed_objects(like: DataFrame, buckets: int, path: str) -> Iterator[DataFrame]:
    """Yield all versions under `path` as a table with the schema of `like`, bucketed to join on `folder` unshuffled."""
    spark = like.sparkSession
    location = _to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({like.schema.toNullable().toDDL()}) USING parquet LOCATION '{location}' "
            f"PARTITIONED BY (version, tenant, shard) CLUSTERED BY (folder) INTO {buckets} BUCKETS"
        )
        spark.catalog.recoverPartitions(name)
        yield spark.table(name)


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against the warehouse directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _build_in_filter(column: str, values: Iterable) -> Column:
    """Build an IN predicate, split into lists short enough for Parquet page skipping."""
    values, predicate = sorted(values), F.lit(False)
    for offset in range(0, len(values), _SLOTS_PER_IN_FILTER):
        predicate |= F.col(column).isin(values[offset : offset + _SLOTS_PER_IN_FILTER])
    return predicate


def build_pushdown_filter(
    lookups: DataFrame, table: str, counts: Mapping[str, int], by_field: bool = False
) -> Column:
    """Build a scan filter that keeps every row matching a key in `lookups`, with few false positives.

    A lookup with a null or missing key matches its whole tenant. Postings are sorted by field, so `by_field` skips
    the pages of unrequested fields even for such lookups, or when there are too many keys to push down.
    """
    last_key = SHARD_KEYS[table][-1]
    field_columns = (
        ["field"]
        if by_field and table == "postings" and "field" in lookups.columns
        else []
    )
    targets = lookups.select(
        F.xxhash64("tenant").alias("folder"), F.lit(None).alias("slot"), *field_columns
    )
    if last_key in lookups.columns:
        shard, slot = (
            F.when(F.col(last_key).isNotNull(), F.col(name))
            for name in ("shard", "slot")
        )
        sharded_lookups = with_shards(lookups, table, counts)
        targets = sharded_lookups.select(
            F.xxhash64("tenant", shard).alias("folder"),
            slot.alias("slot"),
            *field_columns,
        )
    targets = targets.withColumn("whole", F.isnull("slot"))

    target_rows, page_filter = targets.distinct().limit(
        _MAX_PUSHED_SLOTS + 1
    ).collect(), F.lit(True)
    within_slot_limit = len(target_rows) <= _MAX_PUSHED_SLOTS
    if within_slot_limit and not any(row.whole for row in target_rows):
        page_filter = _build_in_filter("slot", {row.slot for row in target_rows})
    elif field_columns:
        field_rows = (
            target_rows
            if within_slot_limit
            else lookups.select(field_columns)
            .distinct()
            .limit(_MAX_PUSHED_FIELDS + 1)
            .collect()
        )
        fields = {row.field for row in field_rows}
        if None not in fields and len(fields) <= _MAX_PUSHED_FIELDS:
            page_filter = _build_in_filter("field", fields)
    if not within_slot_limit:
        target_rows = (
            targets.select("folder", "whole")
            .distinct()
            .limit(_MAX_PUSHED_PARTITIONS + 1)
            .collect()
        )
    if len(target_rows) > _MAX_PUSHED_PARTITIONS:
        return page_filter
    tenant_filter = is_in_integers(
        "xxhash64(tenant)", (row.folder for row in target_rows if row.whole)
    )
    return page_filter & (
        tenant_filter
        | is_in_integers(
            "xxhash64(tenant, shard)",
            (row.folder for row in target_rows if not row.whole),
        )
    )
