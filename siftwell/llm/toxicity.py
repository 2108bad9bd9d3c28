"""Toxicity scoring with a bidirectional gated recurrent network (GRU) and attention pooling.

Each word is represented by two vectors: its word embedding and the sum of its character n-gram embeddings,
which generalizes to out-of-vocabulary forms. A text is split into overlapping windows and takes the maximum
window score, so an insult counts the same regardless of its position or the length of the text.

The network is trained in NumPy on a bounded sample, in a single task that returns only the weights to the
driver. Scoring is one pass over the corpus without a shuffle.
"""

import io
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.arrays import (
    flatten_to_bytes,
    hash_strings,
    limit_batch_bytes,
    split_words,
    iter_text_slices,
)
from siftwell.llm.training import Adam, sample_labelled_documents, sigmoid

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 12
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
TOXICITY_THRESHOLD = 0.5

_COMMON_WORDS, _TELLING_KEYS = 256, 4096
_WINDOWS_PER_BATCH = 512
_TOXIC_PER_STEP, _CLEAN_PER_STEP = 12, 24
_PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"
_EMPTY_TRAINING_SET = pa.schema(
    {"text": pa.string(), "label": pa.bool_()}
).empty_table()


@dataclass
class ToxicityModel:
    """The word and n-gram embedding keys and the network weights. A few megabytes at most."""

    word_keys: np.ndarray
    gram_keys: np.ndarray
    weights: dict[str, np.ndarray]


@dataclass
class Windows:
    """Texts encoded as sliding windows of token ids. Words with no known features share id 0 with padding."""

    entries: np.ndarray  # token ids, shaped (window, position)
    offsets: np.ndarray  # text i spans windows offsets[i]:offsets[i + 1]
    word_rows: np.ndarray  # word embedding row for each token id
    gram_entries: np.ndarray  # token id for each n-gram embedding row in gram_rows
    gram_rows: np.ndarray


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with `split_words`, then lowercase the words and strip surrounding punctuation."""
    vocabulary, word_ids, offsets = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), _PUNCTUATION
    ).dictionary_encode()
    return normalized.dictionary, normalized.indices.to_numpy()[word_ids], offsets


def _iter_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, keys) for each n-gram length. A key packs the n-gram's bytes; spaces mark word boundaries."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    )
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), np.diff(offsets))
    keys = data.astype(np.uint64)
    for length in range(2, LONGEST_GRAM + 1):
        keys = keys[:-1] << 8 | data[length - 1 :]
        if length >= SHORTEST_GRAM:
            within_word = word_ids[: len(keys)] == word_ids[length - 1 :]
            yield word_ids[: len(keys)][within_word], keys[within_word]


def cut_windows(
    model: ToxicityModel,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    offsets: np.ndarray,
) -> Windows:
    """Build overlapping windows that cover every word. A text with no words gets one window of padding."""
    word_rows = (
        pc.index_in(hash_strings(vocabulary), pa.array(model.word_keys))
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    gram_word_ids, gram_rows = [], []
    for source_word_ids, keys in _iter_char_ngrams(vocabulary):
        rows = pc.index_in(keys, pa.array(model.gram_keys)).fill_null(-1).to_numpy()
        gram_word_ids.append(source_word_ids[rows >= 0])
        gram_rows.append(rows[rows >= 0])
    gram_word_ids = np.concatenate(gram_word_ids)
    gram_rows = np.concatenate(gram_rows)
    is_known = word_rows > 0
    is_known[gram_word_ids] = True
    word_to_token = (np.cumsum(is_known) * is_known).astype(np.int32)

    window_counts = (
        1
        + np.maximum(np.diff(offsets) - WINDOW_WORDS + WINDOW_STRIDE - 1, 0)
        // WINDOW_STRIDE
    )
    window_offsets = np.concatenate([[0], np.cumsum(window_counts)])
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - window_offsets[text_ids]) * WINDOW_STRIDE
    )
    padded = np.concatenate([word_to_token[word_ids], np.zeros(WINDOW_WORDS, np.int32)])
    token_ids = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_WORDS)[starts]
    token_ids[np.arange(WINDOW_WORDS) >= (offsets[text_ids + 1] - starts)[:, None]] = 0
    return Windows(
        token_ids,
        window_offsets,
        np.append(0, word_rows[is_known]),
        word_to_token[gram_word_ids],
        gram_rows,
    )


def _embed_entries(weights: dict, windows: Windows) -> np.ndarray:
    char_embeddings = np.zeros((len(windows.word_rows), EMBEDDING_SIZE), np.float32)
    np.add.at(
        char_embeddings, windows.gram_entries, weights["grams"][windows.gram_rows]
    )
    return np.hstack([weights["words"][windows.word_rows], char_embeddings])


def forward(weights: dict, inputs: np.ndarray, cache: dict | None = None) -> np.ndarray:
    """Compute the logit of each window from inputs shaped (window, position, feature).

    Both directions are computed together, as arrays shaped (direction, feature, window). If given, `cache`
    is populated with the activations that `backward` needs.
    """
    inputs = inputs.transpose(1, 2, 0)
    inputs = np.ascontiguousarray(np.stack([inputs, inputs[::-1]], axis=1))
    hidden = np.zeros((len(inputs) + 1, 2, HIDDEN_SIZE, inputs.shape[-1]), inputs.dtype)
    steps, gates_size = [], 2 * HIDDEN_SIZE
    for t, step_input in enumerate(inputs):
        input_proj = weights["input"] @ step_input + weights["bias"]
        hidden_proj = weights["recurrent"] @ hidden[t]
        gates = sigmoid(input_proj[:, :gates_size] + hidden_proj[:, :gates_size])
        update = gates[:, :HIDDEN_SIZE]
        reset = gates[:, HIDDEN_SIZE:]
        candidate_proj = hidden_proj[:, gates_size:]
        candidate = np.tanh(input_proj[:, gates_size:] + reset * candidate_proj)
        hidden[t + 1] = candidate + update * (hidden[t] - candidate)
        if cache is not None:
            steps.append((update, reset, candidate_proj, candidate))

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    energy = weights["attention"] @ states
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("pw,pfw->fw", attention, states)
    if cache is not None:
        cache.update(
            inputs=inputs,
            hidden=hidden,
            steps=steps,
            states=states,
            attention=attention,
            pooled=pooled,
        )
    return weights["output"] @ pooled + weights["output_bias"]


def backward(
    weights: dict, cache: dict, d_logits: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Compute the weight and input gradients using backpropagation through time."""
    inputs = cache["inputs"]
    hidden = cache["hidden"]
    states = cache["states"]
    attention = cache["attention"]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("fw,pfw->pw", d_pooled, states)
    d_energy = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = (
        attention[:, None] * d_pooled
        + d_energy[:, None] * weights["attention"][:, None]
    )
    d_outputs = np.stack(
        [d_states[:, :HIDDEN_SIZE], d_states[::-1, HIDDEN_SIZE:]], axis=1
    )

    d_input_proj = np.empty(
        (len(inputs), 2, 3 * HIDDEN_SIZE, len(d_logits)), inputs.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_hidden = 0.0
    for t in reversed(range(len(inputs))):
        update, reset, candidate_proj, candidate = cache["steps"][t]
        d_hidden = d_hidden + d_outputs[t]
        d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
        d_update = d_hidden * (hidden[t] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj[t] = np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1
        )
        d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[t]

    d_inputs = weights["input"].mT @ d_input_proj
    gradients = {
        "input": (d_input_proj @ inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ hidden[:-1].mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("pw,pfw->f", d_energy, states),
        "output": cache["pooled"] @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(2, 0, 1)


def _window_logits(
    weights: dict, embeddings: np.ndarray, token_ids: np.ndarray
) -> np.ndarray:
    batches = np.split(
        token_ids, range(_WINDOWS_PER_BATCH, len(token_ids), _WINDOWS_PER_BATCH)
    )
    return np.concatenate(
        [forward(weights, embeddings.take(batch, axis=0)) for batch in batches]
    )


def _select_toxic_features(
    keys: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys strongly overrepresented in toxic texts (by a likelihood-ratio test) and their log ratios."""
    encoded_keys = pa.array(keys).dictionary_encode()
    toxic, clean = (
        np.bincount(encoded_keys.indices.to_numpy(), counts)
        for counts in (toxic_counts, clean_counts)
    )
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    log_ratios = np.log((toxic / prior + 2) / (clean / (1 - prior) + 2))
    candidates = np.flatnonzero(log_ratios > np.log(5))
    toxic = toxic[candidates]
    clean = clean[candidates] + 1e-9
    test_stats = toxic * np.log(toxic / (toxic + clean) / prior) + clean * np.log(
        clean / (toxic + clean) / (1 - prior)
    )
    top_indices = np.argsort(-test_stats, kind="stable")[:_TELLING_KEYS]
    selected = candidates[
        top_indices[test_stats[top_indices] > np.log(len(log_ratios) + 1)]
    ]
    return encoded_keys.dictionary.to_numpy()[selected], log_ratios[selected]


def _init_model(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize a model that embeds the most frequent words (for context) and words and n-grams predictive of toxicity.

    Embedding every rare word would make the network overfit the training examples.
    """
    doc_freqs = np.zeros((2, len(vocabulary)), np.float32)
    for label, start, stop in zip(is_toxic, offsets, offsets[1:]):
        doc_freqs[int(label), word_ids[start:stop]] += 1
    clean_counts, toxic_counts = doc_freqs
    hashes = hash_strings(vocabulary)
    toxic_words, word_log_ratios = _select_toxic_features(
        hashes, toxic_counts, clean_counts
    )
    common_words = np.setdiff1d(
        hashes[np.argsort(-doc_freqs.sum(axis=0), kind="stable")[:_COMMON_WORDS]],
        toxic_words,
    )
    gram_features = [
        _select_toxic_features(keys, toxic_counts[ids], clean_counts[ids])
        for ids, keys in _iter_char_ngrams(vocabulary)
    ]
    gram_keys, gram_log_ratios = map(np.concatenate, zip(*gram_features))

    weights = {
        "words": rng.normal(
            0, 0.02, (1 + len(toxic_words) + len(common_words), EMBEDDING_SIZE)
        ),
        "grams": rng.normal(0, 0.02, (len(gram_keys), EMBEDDING_SIZE)),
        "input": rng.normal(0, 0.3, (2, 3 * HIDDEN_SIZE, 2 * EMBEDDING_SIZE)),
        "recurrent": rng.normal(0, 0.1, (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE)),
        "bias": np.zeros((2, 3 * HIDDEN_SIZE, 1)),
        "attention": rng.normal(0, 0.3, 2 * HIDDEN_SIZE),
        "output": np.zeros(2 * HIDDEN_SIZE),
        "output_bias": np.zeros(1),
    }
    weights["words"][1 : 1 + len(toxic_words), 0] = word_log_ratios / 3
    weights["grams"][:, 0] = gram_log_ratios / 10
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    return ToxicityModel(
        np.concatenate([toxic_words, common_words]), gram_keys, weights
    )


def train_network(
    texts: pa.Array, is_toxic: np.ndarray, steps: int, seed: int
) -> ToxicityModel:
    """Train the network to minimize text-level log loss, backpropagating through each text's top-scoring window."""
    rng = np.random.default_rng(seed)
    vocabulary, word_ids, offsets = _split_normalized_words(texts)
    model = _init_model(vocabulary, word_ids, offsets, is_toxic, rng)
    weights = model.weights
    if is_toxic.all() or not is_toxic.any():
        weights["output_bias"][:] = 30 if is_toxic.any() else -30
        return model

    windows = cut_windows(model, vocabulary, word_ids, offsets)
    windows_by_text = np.split(windows.entries, windows.offsets[1:-1])
    optimizer = Adam(
        {
            name: values
            for name, values in weights.items()
            if name not in ("words", "grams")
        },
        decay=0.01,
    )
    for step in range(steps):
        batch = np.append(
            rng.choice(np.flatnonzero(is_toxic), _TOXIC_PER_STEP),
            rng.choice(np.flatnonzero(~is_toxic), _CLEAN_PER_STEP),
        )
        embeddings = _embed_entries(weights, windows)
        logits = _window_logits(
            weights, embeddings, np.concatenate([windows_by_text[i] for i in batch])
        )
        logits = np.split(
            logits, np.cumsum([len(windows_by_text[i]) for i in batch[:-1]])
        )
        top_windows = np.stack(
            [
                windows_by_text[i][text_logits.argmax()]
                for i, text_logits in zip(batch, logits)
            ]
        )

        cache = {}
        errors = (
            sigmoid(forward(weights, embeddings[top_windows], cache)) - is_toxic[batch]
        )
        gradients, d_inputs = backward(weights, cache, errors / len(batch))
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, top_windows, d_inputs)

        # Update embeddings with plain SGD, because Adam would give rare words updates as large as frequent ones.
        lr_scale = min(1.0, 2 * (1 - step / steps))
        optimizer.step(gradients, 0.02 * lr_scale)
        embedding_updates = 0.1 * lr_scale * d_embeddings
        np.subtract.at(
            weights["words"],
            windows.word_rows[1:],
            embedding_updates[1:, :EMBEDDING_SIZE],
        )
        np.subtract.at(
            weights["grams"],
            windows.gram_rows,
            embedding_updates[windows.gram_entries, EMBEDDING_SIZE:],
        )
    return model


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 * 1024**2,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the network on at most `max_documents` untruncated texts, up to `max_bytes` in total.

    `documents` has `doc_id` and `text`; `labels` has `doc_id` and `toxic` (0 or 1). Null labels are
    ignored and texts are deduplicated. If the training set is empty or has no toxic examples, the model
    scores every text 0; if all examples are toxic, it scores every text 1.
    """
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("label"))

    def train_and_serialize(batches: Iterable[pa.RecordBatch]) -> bytes:
        examples = pa.concat_tables(
            [
                _EMPTY_TRAINING_SET,
                *(
                    pa.table(batch).cast(_EMPTY_TRAINING_SET.schema)
                    for batch in batches
                ),
            ]
        )
        model = train_network(
            examples["text"].combine_chunks(), examples["label"].to_numpy(), steps, seed
        )
        np.savez(
            buffer := io.BytesIO(),
            word_keys=model.word_keys,
            gram_keys=model.gram_keys,
            **model.weights,
        )
        return buffer.getvalue()

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [train_and_serialize(batches)]})

    sample = (
        sample_labelled_documents(documents, labels, max_documents, max_bytes)
        .coalesce(1)
        .sortWithinPartitions("turn")
    )
    # Spark runs no task if it knows the sample is empty, so the result may have no rows.
    model_rows = (
        sample.select("text", "label")
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    weights = dict(
        np.load(
            io.BytesIO(model_rows[0].model if model_rows else train_and_serialize([]))
        )
    )
    return ToxicityModel(weights.pop("word_keys"), weights.pop("gram_keys"), weights)


def score_texts(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    """Return each text's `score` and `worst_word`, the starting word index of its top-scoring window."""
    scores, top_window_starts = [], []
    for chunk in iter_text_slices(texts, 768 * 1024):
        windows = cut_windows(model, *_split_normalized_words(chunk))
        logits = _window_logits(
            model.weights, _embed_entries(model.weights, windows), windows.entries
        )
        first_indices = windows.offsets[:-1]
        top_indices = np.lexsort(
            (-logits, np.repeat(first_indices, np.diff(windows.offsets)))
        )[first_indices]
        scores.append(sigmoid(logits[top_indices].astype(np.float64)))
        top_window_starts.append((top_indices - first_indices) * WINDOW_STRIDE)
    return pa.StructArray.from_arrays(
        [np.concatenate(scores), np.concatenate(top_window_starts)],
        ["score", "worst_word"],
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of `score` (0 to 1) and `worst_word`, the starting word index of the top-scoring window.

    Every window is scored, regardless of text length. A null or empty text is scored as a window of unknown
    words. The result depends only on the text: duplicates get the same score, and no other column is read
    or overwritten.
    """
    limit_batch_bytes(SparkSession.active())

    @F.arrow_udf("score double, worst_word long")
    def toxicity(texts: pa.Array) -> pa.Array:
        return score_texts(model, texts)

    return toxicity(F.make_valid_utf8(text))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on an 80% training split and score every document.

    Returns `doc_id`, `held_out` (its label was excluded from training), `score`, `predicted` and `worst_word`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    model = fit_toxicity_model(documents, labels.where(~is_held_out))
    scored = documents.select(
        "doc_id", predict_toxicity(F.col("text"), model).alias("toxicity")
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.worst_word",
    )
