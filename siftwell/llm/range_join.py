"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, cosine similarity >= c is equivalent to distance <= r = sqrt(2 - 2c). Pivots partition
the sphere into Voronoi cells, and a vector's primary cell is that of its nearest pivot. The vector is also
replicated to each higher-indexed cell where the triangle inequality cannot rule out a neighbor within r.
Every pair within r is then compared in exactly one cell, so cells can be joined independently.

Pivots are a bounded sample of the vectors. They affect performance, but never which pairs are found.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.graphs import checkpoint_and_measure, connected_components, skew_join
from siftwell.operators.scaling import ensure_checkpoint_dir

# Rounding error may add an unnecessary replica, but must never drop a required one.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _group_rows_by_space(spaces: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = spaces.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def cells_of(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield each vector's cell IDs: its primary cell, then the higher-indexed cells it must be replicated to.

    If y is within r of x and closer to pivot q than to x's pivot p, then
    d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p). The segment from x to y also crosses the
    bisecting hyperplane of p and q, so that hyperplane is within r of x.
    """
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * _cosine_similarities(pivots, pivots), 0)
    )
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distances = np.sqrt(
            np.maximum(
                2
                - 2
                * _cosine_similarities(
                    vectors[start : start + _ROWS_PER_BATCH], pivots
                ),
                0,
            )
        )
        primary_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        near_pivot = distances <= min_distances + 2 * radius + _TOLERANCE
        near_plane = (
            distances**2 - min_distances**2
            <= 2 * radius * pivot_distances[primary_cells] + _TOLERANCE
        )
        yield from map(
            np.flatnonzero,
            near_pivot
            & near_plane
            & (np.arange(len(pivots)) >= primary_cells[:, None]),
        )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a block of a cell's primary vectors (`as_resident`) with a block of all its members (`as_member`).

    Pairs are aggregated within the task rather than emitted: each linked vector gets its local link count
    and the smallest node ID in its local connected component. Primary vectors count their links on the
    primary side of the join, and replicas on the member side.
    """
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    copy_counts = tile["copies"].to_numpy()
    primaries, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("as_resident", "as_member")
    )
    is_replica = ~tile["at_home"].to_numpy()[members]
    n_links = np.zeros(len(tile), np.int64)
    roots = tile["node"].to_numpy().copy()
    for start in range(0, len(primaries), _ROWS_PER_BATCH):
        rows = primaries[start : start + _ROWS_PER_BATCH]
        adjacency = (
            _cosine_similarities(vectors[rows], vectors[members]) >= min_cosine
        ) & (rows[:, None] != members)
        for i in np.flatnonzero(adjacency.any(axis=1)):
            row, neighbors = rows[i], members[adjacency[i]]
            n_links[row] += copy_counts[neighbors].sum()
            n_links[members[adjacency[i] & is_replica]] += copy_counts[row]
            roots_to_merge = np.append(roots[neighbors], roots[row])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    result = pa.table(
        {
            "fingerprint": tile["fingerprint"],
            "node": tile["node"],
            "n_links": n_links,
            "reached": roots,
        }
    )
    return result.filter(n_links > 0)


def cosine_classes(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    max_pivots: int = 2048,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster vectors by linking pairs with the same `label` and dimension and cosine similarity >= `min_cosine`.

    Similarity is computed in double precision. Returns one row per input row with `vec_id`, `n_links` (the
    number of other rows linked directly), `component_id` (the smallest ID in its connected component) and
    `kept` (whether the row has that ID).

    A row has no links and is kept if its ID, label or vector is null, or if the vector is empty, all zeros,
    or contains a null or non-finite value. Duplicate rows are treated like any other copy of a vector.
    Different vectors sharing an ID may end up in different components. Other columns are ignored, and empty
    input returns no rows. `max_pivots` and `block_rows` (the block size used to split large cells) do not
    affect the result.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    space = F.when(
        is_valid,
        F.concat(
            F.size("embedding").cast("string"),
            F.lit(":"),
            F.col("label").cast("string"),
        ),
    )
    hashes = [F.xxhash64(F.lit(seed), "space", "embedding") for seed in (1, 2)]
    fingerprinted = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", space.alias("space")
    ).withColumn(
        "fingerprint",
        F.when(F.col("space").isNotNull(), F.format_string("%016x%016x", *hashes)),
    )
    unique_vectors = (
        fingerprinted.dropna(subset=["space"])
        .groupBy("space", "fingerprint")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .checkpoint()
    )

    # Uniform sampling allocates pivots in proportion to each label's size. A label with no pivots forms a single cell.
    n_pivots = min(max_pivots, math.isqrt(unique_vectors.count()) // 2)
    sample = (
        unique_vectors.orderBy("fingerprint")
        .limit(n_pivots)
        .select("space", "embedding")
        .toArrow()
    )
    pivots = {
        name: _to_scaled_matrix(sample["embedding"].combine_chunks().take(rows))
        for name, rows in _group_rows_by_space(sample["space"].combine_chunks())
    }
    radius = math.sqrt(2 - 2 * min_cosine)

    @F.arrow_udf("array<long>")
    def compute_cell_ids(spaces: pa.Array, batch: pa.Array) -> pa.Array:
        assignments = [np.zeros(1, np.int64)] * len(batch)
        for name, rows in _group_rows_by_space(spaces):
            if name in pivots:
                for row, cell_ids in zip(
                    rows,
                    cells_of(_to_scaled_matrix(batch.take(rows)), pivots[name], radius),
                ):
                    assignments[row] = cell_ids
        return pa.array(assignments, pa.list_(pa.int64()))

    members = (
        unique_vectors.withColumn("cells", compute_cell_ids("space", "embedding"))
        .checkpoint()
        .select(*unique_vectors.columns, F.posexplode("cells").alias("place", "cell"))
        .withColumn("at_home", F.col("place") == 0)
    )
    cell_blocks, size = checkpoint_and_measure(
        members.groupBy(F.struct("space", "cell").alias("cell_key"))
        .agg(
            F.ceil(F.count_if("at_home") / block_rows).alias("resident_blocks"),
            F.ceil(F.count("*") / block_rows).alias("member_blocks"),
        )
        .where(F.col("resident_blocks") > 0)
    )
    members = members.withColumn("cell_key", F.struct("space", "cell"))
    members = skew_join(
        members, cell_blocks, size, "cell_key", spread_by="fingerprint", how="inner"
    )

    # Split each cell into a grid of tiles. Every member hashes to one grid column, and primary vectors also to one row.
    grid_row = F.pmod(F.xxhash64("fingerprint"), "resident_blocks")
    grid_column = F.pmod(F.xxhash64("fingerprint"), "member_blocks")
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("resident_blocks") - 1),
        lambda row: row * F.col("member_blocks") + grid_column,
    )
    row_tiles = F.sequence(
        grid_row * F.col("member_blocks"), (grid_row + 1) * F.col("member_blocks") - 1
    )
    tile_ids = F.when(
        F.col("at_home"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    tiles = members.withColumn("tile", F.explode(tile_ids)).select(
        "cell_key",
        "tile",
        "fingerprint",
        "node",
        "copies",
        "embedding",
        "at_home",
        (
            F.col("at_home")
            & (F.floor(F.col("tile") / F.col("member_blocks")) == grid_row)
        ).alias("as_resident"),
        (F.col("tile") % F.col("member_blocks") == grid_column).alias("as_member"),
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tile_results = (
        tiles.groupBy("cell_key", "tile")
        .applyInArrow(
            join_tile, "fingerprint string, node long, n_links long, reached long"
        )
        .checkpoint()
    )
    cluster_assignments, size = checkpoint_and_measure(
        unique_vectors.select(
            "fingerprint", "node", (F.col("copies") - 1).alias("n_links")
        )
        .where(F.col("n_links") > 0)
        .unionByName(tile_results.drop("reached"))
        .groupBy("fingerprint", "node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            connected_components(tile_results.select("node", "reached")), "node", "left"
        )
        .select(
            "fingerprint",
            "n_links",
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(
        fingerprinted,
        cluster_assignments,
        size,
        "fingerprint",
        spread_by="vec_id",
        how="left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking those with the same label and cosine similarity >= 0.98."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cosine_classes(embeddings, min_cosine=0.98)
