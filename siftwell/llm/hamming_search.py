"""Exact nearest neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. Two codes at Hamming distance d must be
within d // m of each other in some segment. A search therefore increases the probe radius one table at a
time, and each step guarantees that all codes at one more distance have been found. It stops as soon as
the k-th smallest verified distance is covered.

Codes are hash-partitioned into shards of bounded size, and queries into blocks. Each task indexes one shard
for one block, and the per-shard results are merged. Sharding by id prevents skew from duplicate codes.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.arrays import flatten_to_bytes

_RESULT_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("code", pa.binary()),
        ("id", pa.int64()),
        ("distance", pa.int32()),
    ]
)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


class MultiIndex:
    """Per-segment hash tables over one shard's distinct codes, given as the rows of a byte matrix."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        bits = np.unpackbits(codes, axis=1)
        # Segments of log2(n) bits give about one code per bucket, which balances probing and verification costs.
        width = max(round(math.log2(len(codes))), 4)
        self.segments = np.array_split(
            np.arange(bits.shape[1]), math.ceil(bits.shape[1] / width)
        )
        self.tables = []
        for segment, keys in zip(self.segments, self._keys(bits)):
            masks = np.arange(2 ** len(segment))
            masks_by_radius = [
                masks[np.bitwise_count(masks) == radius]
                for radius in range(len(segment) + 1)
            ]
            sizes = np.bincount(keys, minlength=len(masks))
            self.tables.append(
                (np.argsort(keys), np.cumsum(sizes) - sizes, sizes, masks_by_radius)
            )
        self._seen = np.zeros(len(codes), bool)

    def _keys(self, bits: np.ndarray) -> list[np.ndarray]:
        return [
            bits[..., segment] @ (1 << np.arange(len(segment)))
            for segment in self.segments
        ]

    def search(
        self, query: np.ndarray, k: int, row_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the codes within the k-th smallest distance, including ties.

        Code i represents `row_counts[i]` rows.
        """
        keys = self._keys(np.unpackbits(query))
        found, distances = np.empty((2, 0), np.int64)
        for covered_distance in count():
            radius, table_idx = divmod(covered_distance, len(self.tables))
            code_indices, starts, sizes, masks_by_radius = self.tables[table_idx]
            buckets = masks_by_radius[radius] ^ keys[table_idx]
            candidates = code_indices[_concat_ranges(starts[buckets], sizes[buckets])]
            candidates = candidates[~self._seen[candidates]]
            self._seen[candidates] = True
            candidate_distances = np.bitwise_count(self.codes[candidates] ^ query).sum(
                axis=1, dtype=np.int64
            )
            found = np.append(found, candidates)
            distances = np.append(distances, candidate_distances)
            # An unseen code is outside every table's probe radius, so its total distance exceeds `covered_distance`.
            is_covered = (distances <= covered_distance) | (
                len(found) == len(self.codes)
            )
            if row_counts[found[is_covered]].sum() >= k or len(found) == len(
                self.codes
            ):
                self._seen[found] = False
                return found[is_covered], distances[is_covered]


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the k nearest rows in one shard for each query in one block."""
    rows = rows.group_by(["is_query", "id", "code"], use_threads=False).aggregate([])
    queries = rows.filter(pc.field("is_query"))
    shard = rows.filter(~pc.field("is_query")).sort_by("id")
    if not len(queries) or not len(shard):
        return _RESULT_SCHEMA.empty_table()

    encoded = shard["code"].combine_chunks().dictionary_encode()
    index = MultiIndex(
        flatten_to_bytes(encoded.dictionary)[0].reshape(len(encoded.dictionary), -1)
    )
    row_counts = np.bincount(encoded.indices.to_numpy())
    ids_by_code = shard["id"].to_numpy()[
        np.argsort(encoded.indices.to_numpy(), kind="stable")
    ]
    id_offsets = np.cumsum(row_counts) - row_counts

    results = []
    for query in (
        queries.group_by("code", use_threads=False)
        .aggregate([("id", "list")])
        .to_pylist()
    ):
        codes, distances = index.search(
            np.frombuffer(query["code"], np.uint8), k, row_counts
        )
        # Ties are broken by the smaller id, so only the first k rows of a code can be among the nearest.
        capped_counts = np.minimum(row_counts[codes], k)
        ids = ids_by_code[_concat_ranges(id_offsets[codes], capped_counts)]
        distances = np.repeat(distances, capped_counts)
        top_k = np.lexsort((ids, distances))[:k]
        nearest = list(zip(ids[top_k].tolist(), distances[top_k].tolist()))
        results += [
            (query_id, query["code"], *neighbour)
            for query_id in query["id_list"]
            for neighbour in nearest
        ]
    return pa.table(list(map(list, zip(*results))), schema=_RESULT_SCHEMA)


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_bytes: int = 8 * 1024**2,
    block_queries: int = 16_384,
) -> DataFrame:
    """Find the exact k nearest `codes` for each query by Hamming distance. Both inputs have `id` and a binary `code`.

    Returns `query_id`, a 1-based `rank`, `id` and `distance`. Ties are broken by the smaller id, and a query
    that is also in `codes` matches itself. A query is compared with all codes of the same length, and gets
    fewer rows if there are fewer than k. Rows with a null id or a null or empty code are dropped, duplicate
    rows count once, and other columns are ignored. If either input is empty, the result is empty.
    """
    spark = codes.sparkSession
    is_valid = F.col("id").isNotNull() & (F.octet_length("code") > 0)
    codes, queries = (
        df.select(F.col("id").cast("long"), "code").where(is_valid)
        for df in (codes, queries)
    )

    total_bytes = codes.agg(F.sum(F.octet_length("code") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    n_blocks = max(
        math.ceil(queries.count() / block_queries),
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
    )
    replicated_codes = codes.select(
        "*",
        F.lit(False).alias("is_query"),
        F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
    )
    replicated_queries = queries.select(
        "*",
        F.lit(True).alias("is_query"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"),
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, k)

    # Codes are small but expensive to search, so the partition count must not be based on data size alone.
    n_partitions = min(
        2 * n_shards * n_blocks, 16 * spark.sparkContext.defaultParallelism
    )
    shard_results = (
        replicated_codes.unionByName(replicated_queries)
        .withColumn("code_bytes", F.octet_length("code"))
        .repartition(n_partitions, "shard", "block")
        .groupBy("shard", "block", "code_bytes")
        .applyInArrow(search_shard, "query_id long, code binary, id long, distance int")
    )
    rank_window = Window.partitionBy("query_id", "code").orderBy("distance", "id")
    return (
        shard_results.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def sign_code(vector: Column) -> Column:
    """Binary-quantize a vector to one bit per component, set if positive, and zero-pad to whole bytes.

    Null and NaN components map to 0. A null or empty vector returns null.
    """
    bits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


def hamming_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 50
) -> DataFrame:
    """Find the k nearest embeddings by sign bits for each embedding whose id is divisible by `query_stride`.

    Returns `query_id`, `rank`, `vec_id` and `distance`.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    queries = codes.where(F.col("id") % query_stride == 0)
    return find_nearest_codes(codes, queries, k).withColumnRenamed("id", "vec_id")
