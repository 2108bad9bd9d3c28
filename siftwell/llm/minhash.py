"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-graph candidate pairs.

1. Each text gets a signature from a single hash of its shingles, and identical shingle sets are deduplicated.
2. Texts that match in a band of the signature share a bucket. Each member is compared only with the
   bucket's centre, so a bucket of n texts costs n - 1 comparisons. The centre is the member whose buckets
   have the largest total size, which among near duplicates is the one closest to the original.
3. Two members may be similar to each other but not to the centre. Buckets that still contain several
   clusters are therefore resolved by exact comparison, in tiles of bounded size.
4. The verified edges are grouped into connected components.

Every edge is verified on the full sets of (64-bit hashed) shingles. An edge is missed only if its texts
share no bucket, which at the threshold happens to fewer than `MAX_MISS_RATE` of the pairs.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.arrays import (
    hash_strings,
    limit_batch_bytes,
    splitmix64,
    split_words,
    iter_text_slices,
)
from siftwell.llm.graphs import checkpoint_and_measure, connected_components, skew_join
from siftwell.operators.scaling import checkpoint_for_join, ensure_checkpoint_dir

NUM_BINS = 256
MAX_MISS_RATE = 3e-4

_BIN_STARTS = np.arange(NUM_BINS, dtype=np.uint64) * np.uint64(2**64 // NUM_BINS)
_BIN_MULTIPLIERS = splitmix64(np.arange(NUM_BINS)) | 1
# Entry (i, j) is the attempt at which bin i probes bin j. Every bin has its own random probe order.
_PROBE_ATTEMPTS = (
    splitmix64(np.arange(NUM_BINS**2))
    .reshape(NUM_BINS, NUM_BINS)
    .argsort(axis=1)
    .astype(np.uint8)
)
# Fixed cost per text, measured in shingles, which bounds the number of short texts in a tile.
_TEXT_OVERHEAD = 500


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct shingles.

    A text with fewer than `shingle_words` words has one shingle, or none if it has no words.
    """
    for chunk in iter_text_slices(texts, 768 * 1024):
        vocabulary, words, offsets = split_words(pc.ascii_lower(chunk))
        shingles = hashes = hash_strings(vocabulary)[words]
        words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
        for shift in range(1, shingle_words):
            shingles = splitmix64(shingles) + np.roll(hashes, -shift) * (
                words_left > shift
            )
        shingles = splitmix64(shingles)
        for start, stop in pairwise(offsets.tolist()):
            sorted_hashes = np.sort(
                shingles[start : max(stop - shingle_words + 1, min(start + 1, stop))]
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def compute_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a one-permutation MinHash signature with optimal densification from non-empty, sorted hashes.

    The hash range is split into bins, and each keeps its minimum value. An empty bin copies the value
    of the first non-empty bin in its own probe order, which is the same for all texts.
    """
    min_indices = shingles.searchsorted(_BIN_STARTS)
    is_filled = min_indices < np.append(min_indices[1:], len(shingles))
    filled = is_filled.nonzero()[0]
    min_indices[~is_filled] = min_indices[
        filled[_PROBE_ATTEMPTS[~is_filled].take(filled, axis=1).argmin(axis=1)]
    ]
    return shingles[min_indices]


def rows_per_band(min_percent: int) -> int:
    """Return the largest band size that stays within `MAX_MISS_RATE`, to minimize false positive candidates."""
    valid = [
        rows
        for rows in range(1, 33)
        if (1 - (min_percent / 100) ** rows) ** (NUM_BINS // rows) <= MAX_MISS_RATE
    ]
    return max(valid, default=1)


def _sketch_texts(
    texts: pa.Array, shingle_words: int, band_rows: int
) -> pa.StructArray:
    sizes = np.zeros(len(texts), np.int64)
    fingerprints = [None] * len(texts)
    buckets = np.zeros((len(texts), NUM_BINS // band_rows), np.uint64)
    for row, shingles in enumerate(iter_shingle_sets(texts, shingle_words)):
        if len(shingles):
            sizes[row], fingerprints[row] = (
                len(shingles),
                hashlib.sha256(shingles).digest()[:16],
            )
            weighted = compute_signature(shingles) * _BIN_MULTIPLIERS
            buckets[row] = (
                weighted[: NUM_BINS - NUM_BINS % band_rows]
                .reshape(-1, band_rows)
                .sum(axis=1)
            )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * buckets.shape[1]
    return pa.StructArray.from_arrays(
        [
            sizes,
            pa.array(fingerprints, pa.binary()),
            pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
        ],
        ["n_shingles", "fingerprint", "buckets"],
    )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Merge a tile's clusters by exact Jaccard similarity, using each text outside the main cluster as a centre.

    Near duplicates share most of their shingles, so each text is encoded as a diff against the tile's
    majority shingles: those it is missing, and any extra shingles it shares with another text.
    Returns at most one edge per cluster.
    """
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    row_ids = np.repeat(np.arange(len(tile), dtype=np.int32), sizes)
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(codes)
    is_majority = doc_freq > len(tile) / 2
    majority_codes = np.flatnonzero(is_majority)

    is_missing = np.ones((len(tile), len(majority_codes)), bool)
    in_majority = is_majority[codes]
    is_missing[
        row_ids[in_majority], (np.cumsum(is_majority) - 1)[codes[in_majority]]
    ] = False
    missing_rows, missing_columns = np.nonzero(is_missing)
    is_extra = ~in_majority & (doc_freq > 1)[codes]
    diff_rows = np.concatenate([missing_rows, row_ids[is_extra]])
    diff_codes = np.concatenate([majority_codes[missing_columns], codes[is_extra]])
    majority_counts = len(majority_codes) - is_missing.sum(axis=1)

    cluster_ids = tile["part"].to_numpy()
    merged_ids = cluster_ids.copy()
    in_centre_diff = np.zeros(len(doc_freq), bool)
    for centre in np.flatnonzero(cluster_ids != tile["main_part"].to_numpy()):
        in_other_cluster = merged_ids != merged_ids[centre]
        if not in_other_cluster.any():
            break
        centre_diff = diff_codes[diff_rows == centre]
        in_centre_diff[centre_diff] = True
        shared_diff_counts = np.bincount(
            diff_rows[in_centre_diff[diff_codes]], minlength=len(tile)
        )
        in_centre_diff[centre_diff] = False
        overlap = (
            majority_counts
            + majority_counts[centre]
            - len(majority_codes)
            + shared_diff_counts
        )
        is_match = in_other_cluster & (
            100 * overlap >= min_percent * (sizes + sizes[centre] - overlap)
        )
        if is_match.any():
            ids_to_merge = np.append(merged_ids[is_match], merged_ids[centre])
            merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
    edges = pa.table({"doc_id": cluster_ids, "centre": merged_ids}).filter(
        cluster_ids != merged_ids
    )
    return edges.group_by(["doc_id", "centre"], use_threads=False).aggregate([])


def _verify_star_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Return edges whose `doc_id` and `centre` meet the Jaccard threshold. Centres of large buckets are salted."""
    n_salts = F.ceil(F.max("bucket_shingles") / tile_shingles)
    edges = star_edges.groupBy("doc_id", "centre", "company").agg(
        F.pmod(F.xxhash64("doc_id"), n_salts).alias("salt")
    )
    centres = (
        edges.select("centre", "salt")
        .distinct()
        .join(shingle_sets.toDF("centre", "others").hint("merge"), "centre")
    )
    pairs = edges.join(shingle_sets.hint("merge"), "doc_id").join(
        centres.hint("merge"), ["centre", "salt"]
    )
    # 100 * overlap >= min_percent * (total_size - overlap), rearranged so the sets are intersected only once.
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    return pairs.where(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select(edges.columns)


def _find_remaining_links(
    star_edges: DataFrame,
    shingle_sets: DataFrame,
    verified_edges: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between bucket members that comparison with the centre alone missed.

    Members with the same best verified centre form a cluster (`part`). Members of a bucket's main cluster
    need not be compared with each other; all others are compared with every member, one block pair per tile.
    """
    clusters = verified_edges.groupBy("doc_id").agg(
        F.max(F.struct("company", "centre"))["centre"].alias("part")
    )
    members = star_edges.join(clusters, "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part")
    )
    cluster_costs = members.groupBy("bucket", "part").agg(
        F.sum(F.col("n_shingles") + _TEXT_OVERHEAD).alias("cost"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    # Different bands often produce buckets with identical members, so deduplicate by membership hash (`roster`).
    unresolved_buckets, size = checkpoint_and_measure(
        cluster_costs.groupBy("bucket")
        .agg(
            F.max_by("part", "cost").alias("main_part"),
            F.ceil(F.max("cost") / tile_shingles).alias("main_blocks"),
            F.ceil((F.sum("cost") - F.max("cost")) / tile_shingles).alias(
                "stray_blocks"
            ),
            F.bit_xor("roster").alias("roster"),
        )
        .where(F.col("stray_blocks") > 0)
        .dropDuplicates(["roster"])
    )

    in_main_cluster = F.col("part") == F.col("main_part")
    n_other_blocks = F.col("stray_blocks")
    block = F.when(
        in_main_cluster, n_other_blocks + F.pmod(F.xxhash64("doc_id"), "main_blocks")
    ).otherwise(F.pmod(F.xxhash64("doc_id"), n_other_blocks))
    n_blocks_to_compare = F.when(in_main_cluster, n_other_blocks).otherwise(
        n_other_blocks + F.col("main_blocks")
    )
    tiles = (
        skew_join(
            members, unresolved_buckets, size, "bucket", spread_by="doc_id", how="inner"
        )
        .join(shingle_sets.hint("merge"), "doc_id")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks_to_compare - 1)))
        .where(F.col("block") != F.col("partner"))
        .select(
            "bucket",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            "part",
            "main_part",
            "shingles",
        )
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_percent)

    return tiles.groupBy("bucket", "low_block", "high_block").applyInArrow(
        link_tile, "doc_id long, centre long"
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 2**21,
) -> DataFrame:
    """Cluster texts whose sets of word shingles have a Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A to Z lowercased. For each input row, returns `doc_id`,
    `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).

    Rows with null text, no words or a null id match nothing and are kept.
    Texts are never truncated. Rows that share an id count as one document with the union of their
    edges. Columns other than `doc_id` and `text` are ignored. `tile_shingles` sets the size of the blocks
    into which a large bucket is split, and never changes the result. Empty input returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batch_bytes(documents.sparkSession)
    band_rows = rows_per_band(min_percent)

    @F.arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return _sketch_texts(texts, shingle_words, band_rows)

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.view(np.int64)
                for hashes in iter_shingle_sets(texts, shingle_words)
            ],
            pa.list_(pa.int64()),
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = (
        texts.select("doc_id", sketch_udf("text").alias("sketch"))
        .select("doc_id", "sketch.*")
        .checkpoint()
    )

    duplicate_groups, size = checkpoint_and_measure(
        sketches.dropna(subset=["fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_copy"), F.count("doc_id").alias("copies"))
        .where(F.col("copies") > 1)
    )
    doc_nodes = skew_join(
        sketches, duplicate_groups, size, "fingerprint", spread_by="doc_id", how="left"
    ).withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_copy", "doc_id"))
    )

    representatives = doc_nodes.where(
        (F.col("doc_id") == F.col("node")) & (F.col("n_shingles") > 0)
    )
    members = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    candidate_buckets, size = checkpoint_and_measure(
        members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("bucket_shingles"))
        .where(F.col("texts") > 1)
    )
    candidates = (
        skew_join(
            members, candidate_buckets, size, "bucket", spread_by="doc_id", how="inner"
        )
        .withColumn("own_company", F.sum("texts").over(Window.partitionBy("doc_id")))
        .distinct()
        .checkpoint()
    )
    best = F.max(
        F.struct(F.col("own_company").alias("company"), F.col("doc_id").alias("centre"))
    )
    centres, size = checkpoint_and_measure(
        candidates.groupBy("bucket").agg(best.alias("best")).select("bucket", "best.*")
    )
    star_edges = skew_join(
        candidates, centres, size, "bucket", spread_by="doc_id", how="inner"
    )
    star_edges = star_edges.where(F.col("doc_id") != F.col("centre"))

    # Only texts that share a bucket need their full shingle sets.
    candidate_ids = checkpoint_for_join(candidates.select("doc_id").distinct())
    shingle_sets = texts.join(candidate_ids, "doc_id", "left_semi").select(
        "doc_id", shingles_udf("text").alias("shingles")
    )
    shingle_sets = shingle_sets.checkpoint()
    verified_edges = _verify_star_edges(
        star_edges, shingle_sets, min_percent, tile_shingles
    ).checkpoint()
    remaining_edges = _find_remaining_links(
        star_edges, shingle_sets, verified_edges, min_percent, tile_shingles
    )
    edges = verified_edges.select("doc_id", "centre").unionByName(remaining_edges)

    components, size = checkpoint_and_measure(connected_components(edges))
    component_id = F.coalesce("component_id", "node")
    return skew_join(
        doc_nodes, components, size, "node", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_near_duplicates` cluster, with all its columns.

    Retained rows are deduplicated on id and text. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, min_percent)
    duplicate_ids = checkpoint_for_join(
        clusters.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    repeated_docs = documents.join(
        duplicate_ids.where(F.col("kept")).select("doc_id"), "doc_id", "left_semi"
    )
    unique_docs = documents.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster, using an 85% Jaccard threshold on three-word shingles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_near_duplicates(documents, shingle_words=3, min_percent=85)
