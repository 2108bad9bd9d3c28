"""Importance resampling: sample the documents whose words are more likely under a target than under the corpus.

1. Hash word n-grams into buckets and count them over the corpus and over the target texts.
2. Build a lookup array of per-bucket log ratios. A document's weight is the sum of its features' log ratios.
3. Add Gumbel noise, which reduces sampling without replacement to a top-k selection.
4. Find the cutoff key with a distributed quickselect, so only the selected documents are sorted and ranked.

Weights and scores are integers in thousandths of a nat, so their sums do not depend on summation order.
The texts are scanned twice, in Arrow batches, and never shuffled.
"""

import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.constants import constant
from siftwell.llm.arrays import scoped_batch_limit
from siftwell.operators.ranking import rank_all
from siftwell.operators.scaling import checkpoint_for_join, ensure_checkpoint_dir

MAX_BUCKETS = 2**20

# A word is a sequence of ASCII alphanumeric or non-ASCII characters. This table maps every other byte
# to a space and lowercases A to Z.
_WORD_CHAR_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_CHAR_BYTES else ord(" ") for byte in range(256)
).lower()

_PIVOTS_PER_PASS = 63


def _hash_ngram_features(
    text: bytes | None, buckets: int, longest_run: int
) -> tuple[int, np.ndarray]:
    """Return the word count and the hash bucket of each space-joined n-gram of up to `longest_run` words."""
    words = (text or b"").translate(_NORMALIZATION_TABLE).split()
    ngrams = (
        map(b" ".join, zip(*(words[offset:] for offset in range(n))))
        for n in range(2, longest_run + 1)
    )
    return (
        len(words),
        np.fromiter(map(zlib.crc32, chain(words, *ngrams)), np.int64) % buckets,
    )


def _count_bucket_features(
    texts: DataFrame, buckets: int, longest_run: int
) -> np.ndarray:
    """Count the features per bucket across all texts. Each task shuffles at most one row per bucket."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(buckets, np.int64)
        for text in chain.from_iterable(batch["text"] for batch in batches):
            np.add.at(
                local_counts,
                _hash_ngram_features(text.as_py(), buckets, longest_run)[1],
                1,
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(local_counts),
                "features": local_counts[local_counts > 0],
            }
        )

    partial_counts = texts.select(F.col("text").cast("binary")).mapInArrow(
        count_features, "bucket long, features long"
    )
    with scoped_batch_limit(texts.sparkSession):
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    documents: DataFrame, target: DataFrame, buckets: int, longest_run: int
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing."""
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"The gains travel with every task, so there can be at most {MAX_BUCKETS} buckets."
        )
    corpus_counts, target_counts = (
        _count_bucket_features(df, buckets, longest_run) for df in (documents, target)
    )
    ratios = (
        (target_counts + 1.0)
        * float(corpus_counts.sum() + buckets)
        / ((corpus_counts + 1.0) * float(target_counts.sum() + buckets))
    )
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def kth_smallest(
    df: DataFrame, key_cols: Sequence[str], k: int, n_pivots: int = _PIVOTS_PER_PASS
) -> Column:
    """Return the k-th smallest (1-based) struct of the integer columns `key_cols` as a literal. Scans `df` repeatedly.

    Each pass samples random pivots from the remaining candidate keys and counts exactly how many keys fall
    below, at and above each. Either a pivot is the result, or the search narrows to the range between two
    pivots, reducing the candidates by a factor of about `n_pivots / 2`. No global sort is needed, and only
    pivots and counts are collected to the driver.
    """
    key = F.col("key")
    candidates = df.select(F.struct(*key_cols).alias("key"))
    key_type = candidates.schema["key"].dataType.simpleString()
    for iteration in count():
        sampled_rows = (
            candidates.orderBy(F.xxhash64(key, F.lit(iteration)))
            .limit(n_pivots)
            .collect()
        )
        pivots = [pivot.asDict() for pivot in sorted({row.key for row in sampled_rows})]
        pivot_array = constant(pivots, f"array<{key_type}>")

        # Bin 2i holds the keys between pivots i - 1 and i; bin 2i + 1 holds the keys equal to pivot i.
        bin_col = 2 * F.size(
            F.filter(pivot_array, lambda pivot: pivot < key)
        ) + F.array_contains(pivot_array, key).cast("int")
        for bin_index, bin_size in sorted(
            candidates.groupBy(bin_col.alias("part")).count().collect()
        ):
            if 1 <= k <= bin_size:
                break
            k -= bin_size
        else:
            raise ValueError("k must lie between 1 and the number of rows.")

        upper_index, is_pivot = divmod(bin_index, 2)
        if is_pivot:
            return constant(pivots[upper_index], key_type)
        if upper_index > 0:
            candidates = candidates.where(
                key > constant(pivots[upper_index - 1], key_type)
            )
        if upper_index < len(pivots):
            candidates = candidates.where(key < constant(pivots[upper_index], key_type))


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    buckets: int = 10_000,
    longest_run: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Sample `percent` of the documents with at least `min_words` words (rounded down), weighted by importance.

    Both inputs need a `text` column. Returns one row per row of `documents`, with `doc_id`, `n_features`,
    `weight`, `score` and, for selected rows, a 1-based `rank` by descending score, then ascending id.

    Null or empty texts have no features and a weight of 0. Long texts are not truncated. Rows with a null
    id contribute to the corpus counts, but have no score and are never selected. Duplicate rows are counted
    and ranked individually, so they get consecutive ranks. An empty target is treated as uniform over the
    buckets. Other columns are ignored, and an empty `documents` returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    log_ratios = compute_bucket_log_ratios(documents, target, buckets, longest_run)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def compute_weights(texts: pa.Array) -> pa.Array:
        hashed = (
            _hash_ngram_features(text.as_py(), buckets, longest_run) for text in texts
        )
        rows = np.array(
            [
                (n_words, len(features), log_ratios[features].sum())
                for n_words, features in hashed
            ],
            np.int64,
        ).reshape(-1, 3)
        return pa.StructArray.from_arrays(
            list(rows.T), ["n_words", "n_features", "weight"]
        )

    doc_id = F.col("doc_id")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    eligible_metrics = Observation()
    scored = (
        documents.select(
            doc_id.cast("long"),
            compute_weights(F.col("text").cast("binary")).alias("weighed"),
        )
        .select(doc_id, "weighed.*")
        .withColumn("competes", doc_id.isNotNull() & (F.col("n_words") >= min_words))
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("row", F.monotonically_increasing_id())
        .observe(eligible_metrics, F.count_if("competes").alias("documents"))
    )
    with scoped_batch_limit(documents.sparkSession):
        scored = scored.checkpoint().withColumns(
            {"demerit": -F.col("score"), "rank": F.lit(None).cast("long")}
        )

    output_cols = ["doc_id", "n_features", "weight", "score", "rank"]
    if (k := percent * eligible_metrics.get["documents"] // 100) == 0:
        return scored.select(output_cols)
    sort_cols = ["demerit", "doc_id", "n_features", "row"]
    is_selected = F.col("competes") & (
        F.struct(*sort_cols)
        <= kth_smallest(scored.where(F.col("competes")), sort_cols, k)
    )
    selected = rank_all(scored.where(is_selected), ["competes"], sort_cols).withColumn(
        "rank", F.col("hit_rank")
    )
    return selected.select(output_cols).unionByName(
        scored.where(~is_selected).select(output_cols)
    )


def select_resampled_documents(
    documents: DataFrame, target: DataFrame, **options
) -> DataFrame:
    """Return the documents selected by `importance_resample`, with all columns. Keeps every row with a selected id."""
    selected_ids = (
        importance_resample(documents, target, **options)
        .dropna(subset=["rank"])
        .select("doc_id")
        .distinct()
    )
    return documents.join(checkpoint_for_join(selected_ids), "doc_id", "left_semi")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its lexical similarity to the benchmark and sample 10% of the eligible ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return importance_resample(documents, benchmark)


# DuckDB reference query that the tests compare the job against. DuckDB has no CRC-32, so it is implemented inline.
IMPORTANCE_SAMPLE_SQL = rf"""
WITH features AS MATERIALIZED (
    SELECT doc_id, in_corpus, unnest(regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, true AS in_corpus, text FROM documents UNION ALL SELECT NULL, false, text FROM benchmark)
),
crc_table AS (
    SELECT list(list_reduce(range(8), lambda crc, _: xor(crc >> 1, (crc & 1) * 3988292384), n) ORDER BY n) AS steps
    FROM range(256) AS bytes(n)
),
hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(word), '..')],
        lambda crc, byte: xor(crc >> 8, steps[(xor(crc, byte) & 255) + 1]), 4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM features), crc_table
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM (
        SELECT bucket, count_if(in_corpus)::DOUBLE AS s, count_if(NOT in_corpus)::DOUBLE AS t
        FROM features JOIN hashed USING (word) GROUP BY bucket
    )
),
weights AS (
    SELECT doc_id, count(*) AS words, sum(gain) AS total
    FROM features JOIN hashed USING (word) JOIN gains USING (bucket) WHERE in_corpus GROUP BY doc_id
),
scored AS (
    SELECT doc_id, coalesce(words, 0) AS n_features, coalesce(total, 0)::BIGINT AS weight, weight + floor(
        -1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296))
    )::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
),
placed AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS "rank" FROM scored WHERE n_features >= 20
    QUALIFY "rank" <= 10 * count(*) OVER () // 100
)
FROM scored LEFT JOIN placed USING (doc_id)
"""
