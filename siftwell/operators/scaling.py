"""Helpers that adapt to cluster and data size: checkpoint directories, parallelism and join strategies."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.siftwell.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024**2
_BYTES_PER_VALUE = 16
_BYTES_PER_BLOOM_FILTER_ROW = 128
# Target number of rows for a task to sort or aggregate in memory.
ROWS_PER_TASK = 1_000_000
_SPARK_CONF_LOCK = threading.RLock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory from `spark.checkpoint.dir` and return its path.

    Only local sessions fall back to a temporary directory when none is configured. On a cluster, that
    directory would be lost along with its node.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="siftwell-")
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs called without an output path."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table whose files would load the cores unevenly, ahead of expensive per-row work.

    Larger tables, and those with one file per task, are returned unchanged, so this never shuffles
    more than two input splits per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select(key).rdd.getNumPartitions()
    if num_splits > 2 * num_cores or num_cores <= num_splits == len(df.inputFiles()):
        return df
    return df.repartition(num_cores, key)


def repartition_by_workload(df: DataFrame, total_rows: int, *keys: str) -> DataFrame:
    """Repartition by key for a step that processes `total_rows` rows, scaling task count rather than task size."""
    if total_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(
        max(total_rows // ROWS_PER_TASK + 1, get_parallelism(df.sparkSession)), *keys
    )


def estimate_size_bytes(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate column `size` that estimates the in-memory size of all rows, or those matching `condition`.

    Spark's own estimate is based on file sizes and is far too low once text or arrays are exploded.
    """
    size_exprs = [f"{_BYTES_PER_VALUE * len(df.schema)}L"]
    for field in df.schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(to_json({quoted_name})), 0)")
    row_size = F.expr(" + ".join(size_exprs))
    return F.coalesce(
        F.sum(row_size if condition is None else F.when(condition, row_size)), F.lit(0)
    ).alias("size")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast limit."""
    return size_bytes <= _get_broadcast_limit(spark)


def apply_bloom_filter(
    df: DataFrame,
    build_df: DataFrame,
    join_keys: list[str],
    num_lanes: int = 1,
    inverted: bool = False,
) -> DataFrame:
    """Keep the rows whose key appears in `build_df`, plus a few false positives, without shuffling `df`.

    Each key sets one bit in a Bloom filter of bounded size, so `build_df` can be far too large to broadcast.
    Each filter row has `num_lanes` 64-bit lanes, up to eight. More lanes accommodate more keys.
    If `inverted` is set, return the rows that would otherwise be dropped.
    """
    num_buckets = _get_broadcast_limit(df.sparkSession) // _BYTES_PER_BLOOM_FILTER_ROW
    if num_buckets < 1:
        return df.limit(0) if inverted else df
    key_hash = F.xxhash64(*join_keys)
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(num_buckets))
    lane = F.shiftrightunsigned(key_hash, 56) % num_lanes
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.array(
        *(F.bit_or(F.when(lane == i, bit_mask).otherwise(0)) for i in range(num_lanes))
    )
    bloom_filter = build_df.groupBy(bucket.alias("sieve_place")).agg(
        bitmap.alias("sieve_bits")
    )
    is_set = (bucket == F.col("sieve_place")) & (
        F.col("sieve_bits")[lane.cast("int")].bitwiseAND(bit_mask) != 0
    )
    return df.join(
        F.broadcast(bloom_filter), is_set, "left_anti" if inverted else "left_semi"
    )


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit, or a sort-merge join hint otherwise.

    Adaptive query execution splits skewed keys in a sort-merge join. If `size_bytes` is omitted, measuring
    it executes the plan once, so use this for DataFrames that are cheap to compute.
    """
    if size_bytes is None:
        size_bytes = df.agg(estimate_size_bytes(df)).first()["size"]
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and estimate its size in bytes in a single pass."""
    ensure_checkpoint_dir(df.sparkSession)
    observation = Observation()
    checkpointed = df.observe(observation, estimate_size_bytes(df)).checkpoint()
    return checkpointed, observation.get["size"]


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is expensive to compute, then apply `broadcast_if_small`."""
    return broadcast_if_small(*checkpoint_with_size(df))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    right_size_bytes: int | None,
    join_keys: list[str],
    spread_by: str,
) -> DataFrame:
    """Inner join two DataFrames, distributing the skewed keys of `left` across tasks.

    `right` is broadcast if its size is known and within the limit. Otherwise `left` is salted by
    `spread_by` and read twice, so that `right` rows are replicated only to the salts that occur with their key.
    """
    spark = left.sparkSession
    if right_size_bytes is not None and fits_broadcast(spark, right_size_bytes):
        return left.join(F.broadcast(right), join_keys)
    num_partitions = get_parallelism(spark)
    salted_keys = [*join_keys, "salt"]
    salted = left.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(num_partitions))
    )
    replicated = (
        salted.select(salted_keys).distinct().join(right.hint("merge"), join_keys)
    )
    return (
        salted.repartition(num_partitions, *salted_keys)
        .join(replicated.hint("merge"), salted_keys)
        .drop("salt")
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configs for queries planned inside the block, and restore them on exit."""
    with _SPARK_CONF_LOCK:
        original_values = {name: spark.conf.get(name, None) for name in values}
        for name, value in values.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
