"""Utilities for converting Arrow text columns to NumPy arrays, for models that run inside Spark tasks."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from siftwell.operators.scaling import session_settings

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = str(2 * 1024**2)
LARGE_BATCH = str(64 * 1024**2)
_ROW_OVERHEAD_BYTES = 256


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Spark's default suits narrow rows. A batch of full texts is held in memory several times, by the JVM
    and by a Python worker that retains its peak memory for later tasks.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SMALL_BATCH)


def scoped_batch_limit(spark: SparkSession) -> AbstractContextManager:
    """Apply `limit_batch_bytes` only to the Spark jobs that run inside the `with` block."""
    return session_settings(
        spark,
        {BATCH_BYTES_CONFIG_KEY: spark.conf.get(BATCH_BYTES_CONFIG_KEY, SMALL_BATCH)},
    )


@contextmanager
def large_batches(spark: SparkSession) -> Iterator[None]:
    """Raise the limit set by `limit_batch_bytes`, only for the Spark jobs that run inside the `with` block."""
    limit_batch_bytes(spark)
    previous_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY,
        LARGE_BATCH if previous_limit == SMALL_BATCH else previous_limit,
    )
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_limit)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = 2 * 1024**2
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, replacing nulls with empty strings.

    A slice holds at most `max_bytes` in addition to its first text, which bounds the size of derived arrays.
    """
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the strings: string i is `data[offsets[i]:offsets[i + 1]]`."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace into `(vocabulary, words, offsets)`.

    The words of text i are `words[offsets[i]:offsets[i + 1]]`, dictionary-encoded as vocabulary indices
    so that expensive work is done once per distinct word.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers with pseudorandom output."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_to_bytes(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(positions * 256 + data))]
    )
    return splitmix64(np.diff(prefix_sums[offsets]))
