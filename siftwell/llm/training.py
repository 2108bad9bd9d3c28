"""Shared training utilities: bounded labelled sampling, corpus-wide count aggregation and an optimiser."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.arrays import limit_batch_bytes, iter_text_slices
from siftwell.operators.scaling import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    get_parallelism,
)

PAGE_CELLS = 2**15
# Each task flushes its count table after this many bytes of text, well before a 32-bit cell could overflow.
_FLUSH_BYTES = 128 * 1024**2


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_documents` untruncated texts, totalling at most `max_bytes`, for fitting a classifier.

    `labels` has `doc_id` and `label`. Classes are roughly balanced and sampled in text hash order,
    so the sample is independent of ids and partitioning. Texts are deduplicated and a null text is
    treated as empty. Rows with a null label or id are skipped, as are texts larger than a tenth
    of `max_bytes`.

    Returns `turn` (the sampling order), `text`, `label` and `weight` (the number of texts in its
    class that the row represents).
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64("text").alias("digest")
    )
    candidates = (
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
        .where(F.col("size") <= max_bytes // 10)
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .groupBy("digest", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        .checkpoint()
    )
    class_sizes = candidates.groupBy("label").agg(F.count("*").alias("class_size"))
    approx_rank_in_class = (F.col("digest") / 2.0**64 + 0.5) * F.col("class_size")
    ranked = candidates.join(broadcast_if_small(class_sizes), "label").orderBy(
        approx_rank_in_class, "digest", "label"
    )

    sample = ranked.limit(max_documents).toArrow()
    sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes)
    _, class_indices, sample_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    sample = sample.append_column(
        "weight",
        pa.array(sample["class_size"].to_numpy() / sample_counts[class_indices]),
    )
    sample = sample.append_column("turn", pa.array(np.arange(len(sample))))
    return (
        texts.join(F.broadcast(spark.createDataFrame(sample)), ["doc_id", "digest"])
        .select("turn", "text", "label", "weight")
        .distinct()
    )


def count_over_corpus(
    documents: DataFrame,
    n_cells: int,
    add_counts: Callable[[np.ndarray, pa.Array], None],
    finalize_page: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Aggregate a table of `n_cells` counters, a multiple of `PAGE_CELLS`, over the `text` column.

    Each task fills a local table via `add_counts(table, texts)` and shuffles its non-zero cells by page.
    Each page's partial counts are summed as they stream in, with a salted pre-aggregation if there are more
    tasks than pages. `finalize_page` then converts the sums into one model value per cell. Only those values
    are collected, so the result has `n_cells` entries regardless of corpus size.
    """
    limit_batch_bytes(documents.sparkSession)
    default_page = finalize_page(np.zeros(PAGE_CELLS, np.int64))

    def encode_page(page: int, counts: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(counts).astype(np.uint16)
        # Most counts are small, so use the narrowest dtype that fits to reduce shuffle size.
        nonzero = counts[cells].astype(
            np.min_scalar_type(-int(np.abs(counts).max()) - 1)
        )
        row = {
            "page": page,
            "cells": cells.tobytes(),
            "counts": nonzero.tobytes(),
            "type": nonzero.dtype.str,
        }
        return pa.RecordBatch.from_pylist([row])

    def encode_nonzero_pages(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        return (
            encode_page(page, counts)
            for page, counts in enumerate(table.reshape(-1, PAGE_CELLS))
            if counts.any()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bytes_read = np.zeros(n_cells, np.int32), 0
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                add_counts(table, texts)
                bytes_read += texts.nbytes
                if bytes_read > _FLUSH_BYTES:
                    yield from encode_nonzero_pages(table)
                    table[:], bytes_read = 0, 0
        yield from encode_nonzero_pages(table)

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(PAGE_CELLS, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                sums[np.frombuffer(row["cells"], np.uint16)] += np.frombuffer(
                    row["counts"], row["type"]
                )
        return sums

    def merge_salted_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield encode_page(key[0].as_py(), sum_partials(batches))

    def aggregate_page(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "page": [key[0].as_py()],
                "values": [finalize_page(sum_partials(batches)).tobytes()],
            }
        )

    partial_schema = "page long, cells binary, counts binary, type string"
    partials = documents.select("text").mapInArrow(count_partition, partial_schema)
    if (
        num_salts := math.ceil(
            get_parallelism(documents.sparkSession) * PAGE_CELLS / n_cells
        )
    ) > 1:
        salted = partials.withColumn(
            "share", F.pmod(F.xxhash64("counts"), F.lit(num_salts))
        )
        partials = salted.groupBy("page", "share").applyInArrow(
            merge_salted_group, partial_schema
        )
    pages = partials.groupBy("page").applyInArrow(
        aggregate_page, "page long, values binary"
    )
    table = np.tile(default_page, (n_cells // PAGE_CELLS, 1))
    for page, values in pages.collect():
        table[page] = np.frombuffer(values, table.dtype)
    return table.ravel()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in an overflow-safe form."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates the weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray], decay: float = 0.0):
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for name, values in self.weights.items():
            self.means[name] += 0.1 * (gradients[name] - self.means[name])
            self.squares[name] += 0.01 * (gradients[name] ** 2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.steps)
            v_hat = self.squares[name] / (1 - 0.99**self.steps)
            values -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-8) + self.decay * values
            )
