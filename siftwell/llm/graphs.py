"""Joins and connected components for skewed data, where one key or node may appear in a large share of the rows."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from siftwell.operators.scaling import (
    ensure_checkpoint_dir,
    fits_broadcast,
    new_work_dir,
    get_parallelism,
    estimate_size_bytes,
)


def checkpoint_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame to the shared directory and estimate its size in bytes, in a single pass."""
    ensure_checkpoint_dir(df.sparkSession)
    observation = Observation()
    checkpointed = df.observe(observation, estimate_size_bytes(df)).checkpoint()
    return checkpointed, observation.get["size"]


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    key: str,
    spread_by: str,
    how: str,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, without sending all rows of a hot key to one task.

    The lookup table is broadcast if it is small enough. Otherwise `df` is salted by `spread_by`, and each
    lookup row is replicated only for the salts that occur with its key, which avoids needless copies of rare keys.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, lookup_bytes):
        return df.join(F.broadcast(lookup), key, how)
    salted = df.withColumn(
        "key_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_parallelism(spark)))
    )
    salted_lookup = (
        salted.select(key, "key_salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "key_salt"], how).drop(
        "key_salt"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component_id`, the smallest reachable node. That node itself gets no row.

    `edges` has two integer columns. Each iteration hooks a node to its smallest neighbour, shortcuts to that
    neighbour's smallest neighbour (pointer jumping), and moves its other edges to its ancestors. Path lengths
    halve, so the iteration count is logarithmic in a component's diameter, and the edge count never grows.
    """
    spark = edges.sparkSession
    work_dir = new_work_dir(spark, "components")
    edges = edges.toDF("one", "other").withColumn("moved", F.lit(True))
    for iteration in count():
        (
            edges.where(F.col("one") != F.col("other"))
            .groupBy(
                F.greatest("one", "other").cast("long").alias("node"),
                F.least("one", "other").cast("long").alias("parent"),
            )
            .agg(F.max("moved").alias("moved"))
            .write.parquet(f"{work_dir}/{iteration}")
        )
        parent_edges = spark.read.schema(
            "node long, parent long, moved boolean"
        ).parquet(f"{work_dir}/{iteration}")
        if not parent_edges.agg(F.max("moved")).first()[0]:
            return parent_edges.select("node", F.col("parent").alias("component_id"))

        min_parents, size_bytes = checkpoint_and_measure(
            parent_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        parent_edges = skew_join(
            parent_edges,
            min_parents,
            size_bytes,
            "node",
            spread_by="parent",
            how="inner",
        )
        parent_edges = skew_join(
            parent_edges,
            min_parents.toDF("parent", "above"),
            size_bytes,
            "parent",
            spread_by="node",
            how="left",
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        edges = parent_edges.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("lowest"))
            .alias("one"),
            F.coalesce("above", "parent").alias("other"),
            (~is_min_parent | F.col("above").isNotNull()).alias("moved"),
        )
