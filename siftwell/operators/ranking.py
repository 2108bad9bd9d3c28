"""Top-k, ranking and ID assignment that spread large groups across tasks to avoid skew.

For a constant limit of up to 1000 rows, jobs use a plain `row_number` window, because Spark pushes that
limit down to each map task, before the shuffle. This module handles limits that vary by group, and
ranking without a limit.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from siftwell.operators.scaling import (
    checkpoint_for_join,
    ensure_checkpoint_dir,
    get_parallelism,
)

# Number of shards per group that a task merges in each round of `salted_top_k_per_group`.
_FAN_IN = 64

# Target rows per task in `top_k_objects_per_group`. Groups with a depth above `_DEEP` are ranked by range partitioning.
_ROWS_PER_SHARD = 200_000
_DEEP = 10_000

# Buckets are hash-partitioned across tasks. Using several per task reduces skew from collisions.
_HASH_BUCKETS_PER_TASK = 8


def salted_top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return the top `depth` rows of each group, with their `hit_rank` and the group's `total` row count.

    Requires the columns `depth` (at least 1) and `shard`, a salt less than `shards`, which defaults to
    `get_parallelism`. Each shard keeps its local top rows, and shards are merged in rounds, so a merge task
    sees at most 64 times `depth` rows per group. If `weight_col` is given, `total` is the sum of that column.
    """
    df = df.withColumns(
        {"total": F.col(weight_col) if weight_col else F.lit(1), "hit_rank": F.lit(1)}
    )
    shards = shards or get_parallelism(df.sparkSession)
    while True:
        rank_window = Window.partitionBy(
            group_cols if shards == 1 else [*group_cols, "shard"]
        ).orderBy(*order_by)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Every row holds its shard's total, so sum only each shard's first row to avoid double counting.
        total = F.sum(F.when(F.col("hit_rank") == 1, F.col("total"))).over(total_window)
        df = df.withColumns(
            {
                "total": total,
                "hit_rank": F.row_number().over(rank_window).cast("bigint"),
            }
        )
        df = df.where(F.col("hit_rank") <= F.col("depth"))
        if shards == 1:
            return df.drop("shard")
        shards = ceil(shards / _FAN_IN)
        df = df.withColumn("shard", F.col("shard") % shards)


def local_top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prune each partition to its top `depth` objects per group, without a shuffle.

    A few extra rows are kept to hold the combined `weight` of the dropped objects. Spark's built-in window
    group limit cannot do this, because it requires a constant limit and does not count the rows it drops.
    """

    def prune_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row, last_rank = None, 0
        for batch in filter(len, batches):
            is_new_group, is_new_object = (
                np.append(
                    last_row is None or batch[c][0] != last_row[c][0],
                    pc.not_equal(batch[c][1:], batch[c][:-1]),
                )
                for c in (group_col, "docid")
            )
            last_row, distinct_idx = batch.slice(len(batch) - 1), np.flatnonzero(
                is_new_group | is_new_object
            )
            if not len(distinct_idx):
                continue
            positions = np.arange(len(distinct_idx))
            is_new_group = is_new_group[distinct_idx]
            ranks = (
                1
                + positions
                - np.maximum.accumulate(np.where(is_new_group, positions, -last_rank))
            )
            keep_mask = (ranks <= batch["depth"].to_numpy()[distinct_idx]) | np.append(
                is_new_group[1:], True
            )
            weights = np.diff(
                batch["weight"].to_numpy()[distinct_idx].cumsum()[keep_mask], prepend=0
            )
            last_rank = ranks[-1]
            yield batch.take(distinct_idx[keep_mask]).set_column(
                batch.schema.names.index("weight"), "weight", pa.array(weights)
            )

    weight = F.col("weight") if "weight" in df.columns else F.lit(1)
    weighted_df = df.withColumn("weight", weight.cast("bigint"))
    return weighted_df.sortWithinPartitions(group_col, *order_by).mapInArrow(
        prune_partition, weighted_df.schema.toNullable()
    )


def top_k_objects_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top `depth` objects of each group, with their `hit_rank` and the group's `total`.

    Requires the columns `depth` and `docid`, and `docid` must be the last sort key. An optional `weight` column
    replaces the default count of 1. An object may have duplicate rows in a group if they all share a partition.
    Only each partition's local top rows are shuffled, and groups with a large depth are range-partitioned across tasks.
    """
    spark = df.sparkSession
    is_deep = F.col("depth") > _DEEP
    ensure_checkpoint_dir(spark)
    row_counts = Observation()
    candidates = local_top_k_per_group(df, group_col, order_by)
    candidates = candidates.observe(
        row_counts, F.count("*").alias("all"), F.count_if(is_deep).alias("deep")
    ).checkpoint()

    shards = min(row_counts.get["all"] // _ROWS_PER_SHARD + 1, get_parallelism(spark))
    salted_df = candidates.withColumn("shard", F.pmod(F.hash("docid"), F.lit(shards)))
    if row_counts.get["deep"] <= _ROWS_PER_SHARD:
        return salted_top_k_per_group(
            salted_df, [group_col], order_by, "weight", shards
        ).drop("weight")

    totals = checkpoint_for_join(
        candidates.where(is_deep).groupBy(group_col).agg(F.sum("weight").alias("total"))
    )
    ranked_df = rank_all(candidates.where(is_deep), [group_col], order_by)
    deep_hits = ranked_df.where(F.col("hit_rank") <= F.col("depth")).join(
        totals, group_col
    )
    return (
        salted_top_k_per_group(
            salted_df.where(~is_deep), [group_col], order_by, "weight", shards
        )
        .unionByName(deep_hits)
        .drop("weight")
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as `slice` and a sequence number within it as `place`.

    Partition boundaries are sampled, so the result is checkpointed to give all consumers the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    return indexed_df.checkpoint()


def rank_all(
    df: DataFrame, group_cols: list[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `hit_rank` within each group. Large groups span partitions, offset by cumulative row counts."""
    partitioned_df = range_partition_and_sort(df, [*group_cols, *order_by])
    sizes = partitioned_df.groupBy(*group_cols, "slice").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(group_cols).orderBy("slice")
    ) - F.col("size")
    offsets = sizes.select(
        *group_cols, "slice", (rows_before - F.col("first_place") + 1).alias("shift")
    )
    joined_df = partitioned_df.join(
        checkpoint_for_join(offsets), [*group_cols, "slice"]
    )
    return joined_df.select(
        *df.columns, (F.col("place") + F.col("shift")).alias("hit_rank")
    )


def with_new_docids(
    df: DataFrame, max_existing_docid: int, unique_by: list[str]
) -> DataFrame:
    """Assign each row a unique `docid` greater than `max_existing_docid`.

    Rows are numbered independently within each hash bucket, and the buckets' IDs are interleaved. The assignment
    is deterministic, so a task retried after an executor failure produces the same IDs.
    """
    num_buckets = _HASH_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*unique_by), F.lit(num_buckets))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_by))
        .cast("bigint")
    )
    return df.withColumn(
        "docid", (row_num - 1) * num_buckets + bucket + (max_existing_docid + 1)
    )
