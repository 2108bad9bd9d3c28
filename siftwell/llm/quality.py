"""Document quality scoring with random-indexing word vectors and a temperature-calibrated two-layer network.

Random indexing assigns each word a fixed, sparse index vector and embeds a word as the sum of its
neighbors' index vectors across the corpus. This takes a single unsupervised pass of additions.
Word shapes (case, digits and trailing punctuation) are embedded the same way and added to the word
vector, so words too rare to have a reliable vector still provide signal.

Each document's word vectors are pooled into a feature vector. The network is trained on a bounded sample.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.arrays import (
    flatten_to_bytes,
    hash_strings,
    limit_batch_bytes,
    splitmix64,
    split_words,
    iter_text_slices,
)
from siftwell.llm.training import (
    Adam,
    count_over_corpus,
    sample_labelled_documents,
    sigmoid,
)

# Words and shapes are hashed to rows, which fixes the embedding table size at 9 MB.
WORD_ROWS = 2**15
SHAPE_ROWS = 2**12
DIMENSIONS = 64
INDEX_SIGNS = (1, -1, 1, -1)
CONTEXT_WINDOW = 1
HIDDEN_SIZE = 32
QUALITY_THRESHOLD = 0.3

POOL_SIZE = 2 * DIMENSIONS + 3
_WORDS_PER_BATCH = 4096
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass
class QualityModel:
    """Word vectors, network weights, and the temperature used to scale the logits."""

    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float


def _embedding_indices(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices for each word and its shape.

    A shape combines the word's bucketed length with the character classes of its first byte and last two bytes.
    """
    data, offsets = flatten_to_bytes(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.minimum(np.diff(offsets) // 4, 4)
    for byte_idx in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 8 | _BYTE_SHAPES[data[byte_idx]]
    word_rows = hash_strings(vocabulary) % WORD_ROWS
    shape_rows = WORD_ROWS + splitmix64(shapes) % SHAPE_ROWS
    return word_rows.astype(np.int64), shape_rows.astype(np.int64)


def add_neighbours(table: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's neighbors in the same text to its word and shape rows, in place."""
    vocabulary, words, offsets = split_words(texts)
    word_rows, shape_rows = _embedding_indices(vocabulary)
    hashes = hash_strings(vocabulary)
    index_dims = [
        (splitmix64(hashes + i) % DIMENSIONS).astype(np.uint8)
        for i in range(len(INDEX_SIGNS))
    ]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for distance in range(1, CONTEXT_WINDOW + 1):
        same_text = text_ids[:-distance] == text_ids[distance:]
        left = words[:-distance][same_text].astype(np.intp)
        right = words[distance:][same_text].astype(np.intp)
        for target, context in ((left, right), (right, left)):
            word_offsets = word_rows[target] * DIMENSIONS
            shape_offsets = shape_rows[target] * DIMENSIONS
            for dims, sign in zip(index_dims, INDEX_SIGNS):
                context_dims = dims[context]
                np.add.at(table, word_offsets + context_dims, table.dtype.type(sign))
                np.add.at(table, shape_offsets + context_dims, table.dtype.type(sign))


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Fit L2-normalized random-indexing vectors on the full corpus. Unused rows are zero."""

    def normalize_rows(table: np.ndarray) -> np.ndarray:
        rows = table.reshape(-1, DIMENSIONS).astype(np.float64)
        return (
            (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9))
            .astype(np.float32)
            .ravel()
        )

    table_size = (WORD_ROWS + SHAPE_ROWS) * DIMENSIONS
    vectors = count_over_corpus(
        documents, table_size, add_neighbours, normalize_rows
    ).reshape(-1, DIMENSIONS)
    # All words co-occur with the most frequent words. Removing that shared component makes vectors far more distinct.
    is_used = vectors.any(axis=1)
    vectors[is_used] -= vectors.sum(axis=0) / (is_used.sum() + 1)
    return normalize_rows(vectors).reshape(-1, DIMENSIONS)


def pool_texts(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool all word vectors of each text into one feature row. Texts with no words get a row of zeros.

    The features are the mean and standard deviation of the word vectors, the L2 norm of the mean, the
    fraction of words that repeat the previous word, and log1p of the word count.
    """
    features = []
    for chunk in iter_text_slices(texts):
        vocabulary, words, offsets = split_words(chunk)
        word_rows, shape_rows = _embedding_indices(vocabulary)
        sums, sum_squares = np.zeros((2, len(chunk), DIMENSIONS))
        repeats = np.zeros((len(chunk), 1))
        for text_idx, (start, stop) in enumerate(pairwise(offsets)):
            text_words = words[start:stop]
            repeats[text_idx] = np.count_nonzero(text_words[1:] == text_words[:-1])
            for batch_start in range(0, len(text_words), _WORDS_PER_BATCH):
                batch = text_words[batch_start : batch_start + _WORDS_PER_BATCH]
                batch_vectors = vectors.take(word_rows[batch], axis=0) + vectors.take(
                    shape_rows[batch], axis=0
                )
                sums[text_idx] += np.einsum("wd->d", batch_vectors)
                sum_squares[text_idx] += np.einsum(
                    "wd,wd->d", batch_vectors, batch_vectors
                )
        n_words = np.diff(offsets)[:, None]
        mean, mean_square, repeats = (
            total / np.maximum(n_words, 1) for total in (sums, sum_squares, repeats)
        )
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        mean_norm = np.linalg.norm(mean, axis=1, keepdims=True)
        features.append(np.hstack([mean, std, mean_norm, repeats, np.log1p(n_words)]))
    return np.vstack(features)


def _forward(weights: dict, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def train_network(
    features: np.ndarray,
    y: np.ndarray,
    sample_weight: np.ndarray,
    steps: int,
    seed: int,
) -> dict:
    """Train the network by minimizing weighted log loss. Input standardization is folded into the first layer."""
    rng = np.random.default_rng(seed)
    weights = {
        "hidden": rng.normal(0, 0.3 / np.sqrt(POOL_SIZE), (POOL_SIZE, HIDDEN_SIZE)),
        "hidden_bias": np.zeros(HIDDEN_SIZE),
        "output": np.zeros(HIDDEN_SIZE),
        "output_bias": np.log(
            [(sample_weight[y].sum() + 1) / (sample_weight[~y].sum() + 1)]
        ),
    }
    if y.all() or not y.any():
        return weights

    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    optimizer = Adam(weights, decay=0.1)
    for step in range(steps):
        batch = rng.integers(len(features), size=128)
        # Add input noise to avoid overfitting a small sample.
        inputs = (features[batch] - mean) / scale + rng.normal(
            0, 0.3, (len(batch), POOL_SIZE)
        )
        hidden, logits = _forward(weights, inputs)
        d_logits = (
            (sigmoid(logits) - y[batch])
            * sample_weight[batch]
            / sample_weight[batch].sum()
        )
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        gradients = {
            "hidden": inputs.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        optimizer.step(gradients, 0.01 * (1 - step / steps))
    weights["hidden"] /= scale[:, None]
    weights["hidden_bias"] -= mean @ weights["hidden"]
    return weights


def fit_temperature(
    logits: np.ndarray, y: np.ndarray, sample_weight: np.ndarray
) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly classified sample.
    """
    if y.all() or not y.any():
        return 1.0
    targets = np.where(y, 1 - 1 / (y.sum() + 2), 1 / ((~y).sum() + 2))
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        sample_weight @ (np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 256 * 1024**2,
    steps: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all documents and train the network on at most `max_documents` labeled documents.

    `documents` has `doc_id` and `text`; `labels` has `doc_id` and `quality` (0 or 1). The sampled texts,
    capped at `max_bytes`, are pooled on the executors. Every fifth example of each class is held out for
    temperature calibration. Null labels are ignored and texts are deduplicated. With fewer than two classes,
    the model predicts the smoothed positive rate for every text, which is 0.5 when there are no examples.
    """
    vectors = fit_word_vectors(documents)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_texts(vectors, texts)], pa.binary()
        )

    labels = labels.select("doc_id", (F.col("quality") == 1).alias("label"))
    sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
    sample = (
        sample.select("turn", "label", "weight", extract_features("text").alias("pool"))
        .toArrow()
        .sort_by("turn")
    )
    features = np.frombuffer(b"".join(sample["pool"].to_pylist())).reshape(
        -1, POOL_SIZE
    )
    y = sample["label"].to_numpy()
    sample_weight = sample["weight"].to_numpy()

    held_out = np.where(y, np.cumsum(y), np.cumsum(~y)) % 5 == 0
    weights = train_network(
        features[~held_out], y[~held_out], sample_weight[~held_out], steps, seed
    )
    _, logits = _forward(weights, features[held_out])
    return QualityModel(
        vectors, weights, fit_temperature(logits, y[held_out], sample_weight[held_out])
    )


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return the calibrated probability that a text is high quality.

    Texts are never truncated. Null or empty texts are scored using an all-zero feature vector. The score
    depends only on the text: duplicate rows get the same score, and no other column is read or overwritten.
    """
    limit_batch_bytes(SparkSession.active())

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        _, logits = _forward(model.weights, pool_texts(model.vectors, texts))
        return pa.array(sigmoid(logits / model.temperature))

    return quality(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the labels and score every document.

    Returns `doc_id`, `held_out` (whether its label was excluded from training), `score` and `predicted`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    model = fit_quality_model(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_quality(F.col("text"), model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
