"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are shuffled by seed and treated as one circular token (word) sequence, split into
equal-sized blocks. Blocks are allocated to sources by the highest quotient target / (2 * allocated + 1).
Filling the shards sequentially gives every source an integer quota per shard. Each source's quotas are
then filled with consecutive blocks from a seeded starting block, wrapping around for multiple epochs if
the source is upsampled. This keeps documents intact, except at the start and end of the selection.

Only one token count per source is collected to the driver. Token offsets are computed with a two-level
prefix sum, so no task holds an entire source.
"""

import heapq
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    get_parallelism,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Like the caller's weights, the plan has one entry per source. Exceeding this limit raises an error.
MAX_SOURCES = 200_000
# Each target spans at least this many blocks to keep rounding error small. Sources that are too small for the
# default block size are apportioned separately, dividing the block size by `_BLOCK_RATIO` as often as needed.
MIN_BLOCKS_PER_SOURCE = 500
_BLOCK_RATIO = 16


@dataclass
class MixPlan:
    """Block allocation for each source and shard. All arrays have one row per source."""

    sizes: np.ndarray
    targets: np.ndarray
    block_tokens: np.ndarray
    quotas: np.ndarray  # Block counts with shape (source, shard)
    first_blocks: np.ndarray


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: int
) -> np.ndarray:
    """Split a budget by weight, capping targets at `max_epochs` times the source size and redistributing the excess."""
    targets = np.zeros(len(sizes))
    limits = max_epochs * sizes
    active = weights > 0
    while active.any():
        targets[active] = (
            (budget - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        active &= ~over_limit
    return targets


def allocate_sainte_lague(
    weights: np.ndarray, total: int, counts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Increment `counts` by highest quotient until they sum to `total` or every source reaches its limit.

    Quotients above a safe divisor are allocated in bulk, so the cost does not depend on `total`.
    """
    if weights.any():
        lower_bounds = np.floor(
            weights * max(total - len(weights), 0) / weights.sum() + 0.5
        ).astype(np.int64)
        counts = np.minimum(np.maximum(counts, lower_bounds), limits)
    quotients = [
        (-weights[source] / (2 * counts[source] + 1), source)
        for source in np.flatnonzero(weights)
    ]
    heapq.heapify(quotients)
    remaining = total - counts.sum()
    while remaining > 0 and quotients:
        _, source = heapq.heappop(quotients)
        if counts[source] < limits[source]:
            counts[source] += 1
            remaining -= 1
            heapq.heappush(
                quotients, (-weights[source] / (2 * counts[source] + 1), source)
            )
    return counts


def plan_mix(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget_share: float,
    max_epochs: int,
    shards: int,
    max_block_tokens: int,
    seed: int,
) -> MixPlan:
    """Compute each source's token target, shard quotas and seeded starting block, in the order of `sizes`."""
    tokens = np.array(list(sizes.values()), np.int64)
    source_weights = np.array([weights.get(source, 0) for source in sizes], float)
    targets = capped_targets(
        tokens, source_weights, budget_share * tokens.sum(), max_epochs
    )

    default_block_size = (
        targets.sum()
        / max(np.count_nonzero(targets), 1)
        / _BLOCK_RATIO
        / MIN_BLOCKS_PER_SOURCE
    )
    block_tokens = np.full(
        len(sizes), int(np.clip(default_block_size, 1, max_block_tokens))
    )
    while (
        too_coarse := (block_tokens > 1)
        & (0 < targets)
        & (targets < MIN_BLOCKS_PER_SOURCE * block_tokens)
    ).any():
        block_tokens[too_coarse] = np.maximum(
            block_tokens[too_coarse] // _BLOCK_RATIO, 1
        )

    counts = np.zeros((shards + 1, len(sizes)), np.int64)
    limits = max_epochs * tokens // block_tokens
    for size in np.unique(block_tokens):
        mask = (block_tokens == size) & (targets > 0)
        total = min(round(targets[mask].sum() / size), int(limits[mask].sum()))
        for shard in range(1, shards + 1):
            previous = counts[shard - 1, mask]
            counts[shard, mask] = allocate_sainte_lague(
                targets[mask], total * shard // shards, previous, limits[mask]
            )
    first_tokens = [
        int(random.Random(repr((seed, name))).random() * size)
        for name, size in sizes.items()
    ]
    first_blocks = np.array(first_tokens, np.int64) // block_tokens
    return MixPlan(
        tokens, targets, block_tokens, np.diff(counts, axis=0).T, first_blocks
    )


def _selected_spans(
    offset: Column, size: Column, source_size: Column, shard_ends: Column
) -> Column:
    """Return the selected word spans of a document that starts `offset` tokens after its source's starting block."""

    def get_pass_spans(pass_idx: Column) -> Column:
        doc_start = offset + pass_idx * source_size

        def build_span(shard_end: Column, shard: Column) -> Column:
            start = F.greatest(doc_start, F.get(shard_ends, shard - 1), F.lit(0))
            stop = F.least(doc_start + size, shard_end)
            word_range = (start - doc_start).alias("first_word"), (stop - start).alias(
                "n_words"
            )
            return F.struct(shard.alias("shard"), pass_idx.alias("lap"), *word_range)

        return F.filter(
            F.transform(shard_ends, build_span), lambda span: span["n_words"] > 0
        )

    last_pass = F.call_function(
        "div", F.element_at(shard_ends, -1) - offset, F.greatest(source_size, F.lit(1))
    )
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(last_pass.cast("int"), F.lit(0))),
            get_pass_spans,
        )
    )


def _collect_sources(df: DataFrame) -> list:
    """Collect a DataFrame with one row per `source`, sorted by code point with nulls last."""
    rows = df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them before giving them weights."
        )
    return rows


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    carry: Sequence[str] = ("doc_id",),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 16,
    max_block_tokens: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Sample `budget_share` times the total word count into `shards` equal shards, using the given source weights.

    Returns one row per input row with: `document`, a struct of the `carry` columns; its `size` in words;
    its source's `source_size` and `target`; `spans`, the selected word ranges, each with `shard`, `lap`
    (the index of the pass over the source), `first_word` and `n_words`; and `taken`, their total word
    count. No word is selected more than `max_epochs` times.

    Null texts have size 0 and are never selected, a null source is treated as a separate source, and
    sources without a weight contribute nothing. Texts can be any length and may span multiple blocks.
    Duplicate rows and rows with a null ID are included. Quotient ties are broken by source name in code
    point order. The result depends on the seed but not on partitioning, and extra input columns never
    cause name collisions. Empty input returns no rows.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    # Buckets (`stretch`) are ranges of the seeded sort key (`turn`), so the bucket count does not affect token offsets.
    bucket_bits = (4 * get_parallelism(spark)).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    doc_sizes = documents.select(
        F.struct(*carry).alias("document"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        sort_key.alias("turn"),
        F.shiftright(sort_key, 64 - bucket_bits).alias("stretch"),
    )
    bucket_sizes = (
        doc_sizes.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .checkpoint()
    )

    sizes = dict(_collect_sources(bucket_sizes.groupBy("source").agg(F.sum("size"))))
    plan = plan_mix(
        sizes, weights, budget_share, max_epochs, shards, max_block_tokens, seed
    )
    shard_ends = plan.quotas.cumsum(axis=1) * plan.block_tokens[:, None]
    sources = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(list(sizes), pa.string()),
                "source_no": np.arange(len(sizes)),
                "source_size": plan.sizes,
                "target": plan.targets,
                "first_token": plan.first_blocks * plan.block_tokens,
                "shard_ends": pa.array(list(shard_ends), pa.list_(pa.int64())),
            }
        )
    )

    source_window = Window.partitionBy("source_no").orderBy("stretch")
    bucket_offset = (
        F.sum("size").over(source_window) - F.col("size") - F.col("first_token")
    )
    bucket_key = F.struct("source", "stretch").alias("stretch_key")
    bucket_offsets = checkpoint_for_join(
        bucket_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
            bucket_key,
            "source_no",
            "source_size",
            "target",
            bucket_offset.alias("stretch_begin"),
        )
    )
    bucket_window = (
        Window.partitionBy("stretch_key")
        .orderBy("turn", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = (
        doc_sizes.select(bucket_key, "document", "size", "turn")
        .join(bucket_offsets, "stretch_key")
        .withColumn(
            "begin",
            F.col("stretch_begin") + F.sum("size").over(bucket_window) - F.col("size"),
        )
    )

    spans = _selected_spans(*map(F.col, ("begin", "size", "source_size", "shard_ends")))
    shard_bounds = broadcast_if_small(
        sources.select("source_no", "shard_ends"), 2 * shard_ends.nbytes
    )
    doc_spans = doc_offsets.join(shard_bounds, "source_no").withColumn("spans", spans)
    n_selected = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    return doc_spans.select(
        "document", "size", "source_size", "target", n_selected.alias("taken"), "spans"
    )


def materialize_mix(
    documents: DataFrame, weights: Mapping[str | None, float], **options
) -> DataFrame:
    """Return the sampled rows of `documents`, repeated once per selection. See `mix_sources`.

    The rows at the start and end of each source's selection are truncated to the selected words.
    """
    mix = mix_sources(documents, weights, carry=["*"], **options)
    pass_spans = F.filter("spans", lambda span: span.lap == F.col("lap"))
    samples = mix.withColumn("lap", F.explode(F.array_distinct("spans.lap"))).select(
        "document",
        "size",
        pass_spans[0].first_word.cast("int").alias("first_word"),
        F.aggregate(
            pass_spans, F.lit(0), lambda acc, span: acc + span.n_words.cast("int")
        ).alias("n_words"),
    )
    words = F.regexp_extract_all(
        "document.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    excerpt = F.array_join(F.slice(words, F.col("first_word") + 1, "n_words"), "")
    text = F.when(F.col("n_words") == F.col("size"), F.col("document.text")).otherwise(
        excerpt
    )
    return samples.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def cycling_weights(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> dict[str | None, float]:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = _collect_sources(documents.select("source").distinct())
    return {row["source"]: weight for row, weight in zip(sources, cycle(weights))}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents using round-robin source weights of 1, 2 and 3, with at most three epochs per source.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` and `spans`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(
        documents, cycling_weights(documents), budget_share=1.0, max_epochs=3
    )
    return mix.select(
        "document.doc_id", "size", "source_size", "target", "taken", "spans"
    )
