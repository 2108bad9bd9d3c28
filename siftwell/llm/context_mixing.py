"""Language model scoring with online logistic context mixing, as used by the best general-purpose compressors.

A text is predicted bit by bit. Four predictors, each with its own hashed context, look up how often
the next bit was 0 or 1 in the training corpus. A mixer sums their log-odds using weights selected by a
gate, and an adaptive probability map calibrates the result. The mixer and calibration map are trained
online: they are reset for each text and updated after each block, so a bit's probability depends only
on the corpus and on the preceding part of the same text.

The counts cover the whole training corpus. An exact unigram score with add-one smoothing is also computed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.arrays import (
    flatten_to_bytes,
    large_batches,
    split_words,
    iter_text_slices,
)
from siftwell.llm.training import count_over_corpus
from siftwell.operators.scaling import ensure_checkpoint_dir

# The contexts are the last 1, 2 and 4 bytes, and the current word's prefix, limited to its last 6 bytes.
CONTEXT_ORDERS = (1, 2, 4)
HISTORY_BYTES = 6
# Each context has 2**bits slots of 64 bytes, 38 MB in total. A slot predicts the four bits of a nibble.
SLOT_BITS = (13, 16, 18, 18)
INITIAL_WEIGHTS = (0.05, 0.15, 0.3, 0.5)
# The calibration map is piecewise linear, with knots at these log-odds and their negatives, and flat beyond the last.
CALIBRATION_KNOTS = (1.0, 3.0, 12.0)
MIXER_RATE, MAP_RATE = 0.1, 0.03

END_OF_TEXT = "\n"
# The most frequent words are sent to every task, which keeps hot keys out of the join on the remaining words.
COMMON_WORDS, LONGEST_COMMON_WORD = 2**18, 64

_LOG_ODDS_UNIT = 1 / 16
_NUM_GATES = 8
_ONE_HOT = np.eye(_NUM_GATES, dtype=np.float32)
# Shape (input, bit): sums each bit's log-odds over the contexts. The transpose propagates a bit's error to each context.
_CONTEXT_SUM_MATRIX = np.tile(
    np.eye(8, dtype=np.float32) * _LOG_ODDS_UNIT, (len(INITIAL_WEIGHTS), 1)
)
_CONTEXT_EXPAND_MATRIX = _CONTEXT_SUM_MATRIX.T.copy()
# Chunk sizes that keep the working arrays in a core's cache. They do not affect scores.
_BYTES_AT_ONCE, _EVENTS_AT_ONCE = 3072, 8192
# Shape (context, depth in the word): bitmasks selecting the bytes of an event that belong to the context.
_CONTEXT_MASKS = np.array(
    [[(256**order - 1) << 8] * HISTORY_BYTES for order in CONTEXT_ORDERS]
    + [[(256 ** (depth + 1) - 1) << 8 for depth in range(HISTORY_BYTES)]],
    np.uint64,
)


@dataclass
class ContextModel:
    """Fixed-size predictor tables, plus exact word counts that remain distributed on the cluster."""

    log_odds: (
        np.ndarray
    )  # (slot, nibble): four signed bytes holding the log-odds of that nibble's bits
    slot_bits: Sequence[int]
    word_counts: DataFrame


def encode_byte_events(
    vocabulary: pa.Array, words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed integer event per byte of the texts, and each text's length in bytes.

    A text is normalized to its words joined by single spaces, followed by `END_OF_TEXT`. Starting at the most
    significant byte, an event holds the byte's depth in its word, the preceding bytes that any context needs,
    and the byte itself. Most events are duplicates, so the tables are accessed once per distinct event.
    """
    word_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), vocabulary.cast(pa.string()).take(words)
    )
    data, bounds = flatten_to_bytes(
        pc.binary_join_element_wise(
            END_OF_TEXT * 7, pc.binary_join(word_lists, " "), END_OF_TEXT, ""
        )
    )
    events = np.ndarray(len(data) - 7, ">u8", data, strides=1).astype("<u8")
    event_bytes = events.view(np.uint8).reshape(-1, 8)

    is_word_byte = (data != ord(" ")) & (data != ord(END_OF_TEXT))
    depth = np.zeros(len(events), np.uint8)
    in_word = np.ones(len(events), bool)
    for lag in range(1, HISTORY_BYTES):
        in_word &= is_word_byte[7 - lag : -lag]
        depth += in_word
        if lag >= max(CONTEXT_ORDERS):
            event_bytes[:, lag + 1] = data[6 - lag : -lag - 1] * in_word
    event_bytes[:, 7] = depth
    return np.delete(events, bounds[1:-1, None] - np.arange(1, 8)), np.diff(bounds) - 7


def _cell_indices(events: np.ndarray, slot_bits: Sequence[int]) -> np.ndarray:
    """Return the table index for each nibble of each event's byte, with shape (context, nibble, event)."""
    high, low = events >> 4 & 15, events & 15
    bits = np.array(slot_bits, np.uint64)[:, None, None]
    hashes = (
        _CONTEXT_MASKS.take((events >> 56).view(np.int64), axis=1) & events
    ) * np.uint64(0x9E3779B97F4A7C15)
    cells = np.stack(
        [hashes, hashes + (high + 1) * np.uint64(0xBF58476D1CE4E5B9)], axis=1
    )
    cells >>= 64 - bits
    cells += np.cumsum(1 << bits, axis=0) - (1 << bits)
    cells <<= 4
    cells |= np.stack([high, low])
    return cells.view(np.int64)


def log_odds_of(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-odds for the four bits of each nibble in each slot, conditioned on the preceding bits."""
    counts = counts.reshape(-1, 16)
    nibbles = np.arange(16)
    per_bit = []
    for shift in (3, 2, 1, 0):
        log_counts = np.log(
            counts.reshape(len(counts), -1, 1 << shift).sum(axis=2) + 0.1
        )
        per_bit.append(
            log_counts[:, nibbles >> shift] - log_counts[:, nibbles >> shift ^ 1]
        )
    quantized = np.rint(np.stack(per_bit, axis=2) / _LOG_ODDS_UNIT).clip(-127, 127)
    return quantized.astype(np.int8).ravel().view(np.uint32)


def count_contexts(
    table: np.ndarray, texts: pa.Array, slot_bits: Sequence[int]
) -> None:
    """Count every nibble of the texts in each of its contexts, updating `table` in place."""
    events, _ = encode_byte_events(*split_words(pc.ascii_lower(texts)))
    events, counts = np.unique(events, return_counts=True)
    for start in range(0, len(events), _EVENTS_AT_ONCE):
        chunk = slice(start, start + _EVENTS_AT_ONCE)
        increments = np.tile(counts[chunk].astype(table.dtype), 2 * len(slot_bits))
        np.add.at(table, _cell_indices(events[chunk], slot_bits).ravel(), increments)


def predict_events(
    events: np.ndarray, log_odds: np.ndarray, slot_bits: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's predicted log-odds, eight per context, and the gate that selects the mixer weights.

    The gate encodes whether each of the two long contexts has a nonzero prediction, and whether the byte
    is near the start of a word.
    """
    chunks = np.split(events, range(_EVENTS_AT_ONCE, len(events), _EVENTS_AT_ONCE))
    packed = [
        log_odds.take(_cell_indices(chunk, slot_bits)).reshape(-1, len(chunk)).T.copy()
        for chunk in chunks
    ]
    inputs = np.concatenate(packed).view(np.int8)
    gates = (inputs[:, -16] != 0) + 2 * (inputs[:, -8] != 0) + 4 * (events >> 56 < 3)
    return inputs, gates.astype(np.uint8)


def _init_mixer_weights() -> np.ndarray:
    """Return initial weights with shape (gate, input), normalized over the contexts that have a prediction."""
    weights = (
        np.array([[1, 1, gate & 1, gate >> 1 & 1] for gate in range(_NUM_GATES)])
        * INITIAL_WEIGHTS
    )
    return np.repeat(weights / weights.sum(axis=1, keepdims=True), 8, axis=1).astype(
        np.float32
    )


def _mix_block(
    predictions: np.ndarray, gates: np.ndarray, weights: np.ndarray, slopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss in nats and the mixer and calibration map update directions for one block of each text.

    `predictions`, with shape (text, byte, input), are the log-odds of the observed bits. The mixer is linear
    and the map is symmetric, so this is equivalent to predicting a 1 and then comparing with the observed bit.
    """
    n_texts = len(predictions)
    inputs = predictions.astype(np.float32)
    terms = weights.reshape(-1, inputs.shape[2]).take(
        np.arange(n_texts)[:, None] * _NUM_GATES + gates, axis=0
    )
    terms *= inputs
    mixed = (terms @ _CONTEXT_SUM_MATRIX).reshape(n_texts, -1)

    ramps = np.empty((len(CALIBRATION_KNOTS), *mixed.shape), np.float32)
    for ramp, knot in zip(ramps, CALIBRATION_KNOTS):
        mixed.clip(-knot, knot, out=ramp)
    ramps = ramps.swapaxes(0, 1)
    odds_against = np.exp(-slopes @ ramps)
    inverse_probs = 1 + odds_against
    errors = np.divide(odds_against, inverse_probs, out=odds_against)
    nats = np.log(inverse_probs, out=inverse_probs).sum(axis=(1, 2))

    inputs *= np.matmul(
        errors.reshape(n_texts, -1, 8), _CONTEXT_EXPAND_MATRIX, out=terms
    )
    return nats, _ONE_HOT.take(gates, axis=0).mT @ inputs, errors @ ramps.mT


def compute_total_bits(
    events: np.ndarray,
    lengths: np.ndarray,
    log_odds: np.ndarray,
    slot_bits: Sequence[int],
) -> np.ndarray:
    """Return the total log loss in bits of each text encoded by `encode_byte_events`.

    The texts are processed together, block by block, and sorted longest first so that the active ones are always
    the leading rows. The mixer and calibration map use AdaGrad, and each gate has separate weights per bit position.
    """
    encoded = pa.array(events).dictionary_encode()
    event_ids = encoded.indices.to_numpy()
    predictions, event_gates = predict_events(
        encoded.dictionary.to_numpy(), log_odds, slot_bits
    )
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]

    weights = np.tile(_init_mixer_weights(), (len(order), 1, 1))
    slopes = np.tile(
        np.eye(len(CALIBRATION_KNOTS), dtype=np.float32)[-1], (len(order), 1, 1)
    )
    weight_grad_sq = np.full_like(weights, 10)
    slope_grad_sq = np.full_like(slopes, 10)
    bits, position = np.zeros(len(order)), 0
    while n_active := np.count_nonzero(lengths > position):
        # The model learns most from the first bytes, so blocks start small and grow.
        offsets = np.arange(position, position + min(max(position // 8, 128), 1024))
        position = offsets[-1] + 1
        is_padding = offsets >= lengths[:n_active, None]
        rows = event_ids.take(starts[:n_active, None] + offsets, mode="clip").astype(
            np.intp
        )
        inputs, gates = predictions.take(rows, axis=0), event_gates.take(rows)
        # With zero inputs, a padding bit past the end of a text has no gradient and costs exactly one bit.
        inputs[is_padding] = 0

        bounds = [*range(0, n_active, max(_BYTES_AT_ONCE // len(offsets), 1)), n_active]
        chunks = [slice(start, stop) for start, stop in pairwise(bounds)]
        results = [
            _mix_block(inputs[chunk], gates[chunk], weights[chunk], slopes[chunk])
            for chunk in chunks
        ]
        nats, weight_grads, slope_grads = map(np.concatenate, zip(*results))

        bits[order[:n_active]] += nats / np.log(2) - 8 * is_padding.sum(axis=1)
        weight_grad_sq[:n_active] += weight_grads**2
        weights[:n_active] += (
            MIXER_RATE * weight_grads / np.sqrt(weight_grad_sq[:n_active])
        )
        slope_grad_sq[:n_active] += slope_grads**2
        slopes[:n_active] += MAP_RATE * slope_grads / np.sqrt(slope_grad_sq[:n_active])
    return bits


def fit_context_model(
    documents: DataFrame, slot_bits: Sequence[int] = SLOT_BITS
) -> ContextModel:
    """Fit a model by counting the contexts and words in `text`. Nulls count as empty, and rows are not deduplicated.

    `slot_bits`, each at least 11, set the sizes of the four tables. With no training text, every bit has probability 1/2.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def count_words(batches):
        for batch in batches:
            for texts in iter_text_slices(batch["text"], 8 * 1024**2):
                vocabulary, words, _ = split_words(pc.ascii_lower(texts))
                vocabulary = pa.concat_arrays(
                    [vocabulary, pa.array([END_OF_TEXT], vocabulary.type)]
                )
                yield pa.record_batch(
                    {
                        "word": vocabulary,
                        "count": np.append(np.bincount(words), len(texts)),
                    }
                )

    def add_counts(table: np.ndarray, texts: pa.Array) -> None:
        count_contexts(table, texts, slot_bits)

    with large_batches(documents.sparkSession):
        word_counts = (
            documents.select("text")
            .mapInArrow(count_words, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .checkpoint()
        )
        log_odds = count_over_corpus(
            documents, sum(16 << bits for bits in slot_bits), add_counts, log_odds_of
        )
    return ContextModel(log_odds, slot_bits, word_counts)


def _most_frequent_words(word_counts: DataFrame) -> pa.Table:
    """Collect at most `COMMON_WORDS` of the most frequent short words, using a count histogram to find the cutoff."""
    short_words = word_counts.where(F.octet_length("word") <= LONGEST_COMMON_WORD)
    level = F.floor(8 * F.log2("count"))
    histogram = sorted(
        short_words.groupBy(level.alias("level")).count().collect(), reverse=True
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_levels = [
        row["level"]
        for row, n_words in zip(histogram, running_totals)
        if n_words <= COMMON_WORDS
    ]
    return short_words.where(level.isin(top_levels)).toArrow()


def score_documents(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Score each input row, tokenized as its ASCII-lowercased words plus one end-of-text token.

    Returns `doc_id`; `n_tokens`; `n_known`, the number of tokens seen in training; `train_tokens`; `base_score`,
    the log10 probability under add-one unigrams; `score`, the same under the mixing model; and `bits_per_byte`.

    A null or empty text has only the end-of-text token, and long texts are never truncated. Rows are
    scored independently, so duplicate rows and rows with a null id are scored like any other.
    Other columns are ignored.
    """
    log_odds = model.log_odds
    slot_bits = model.slot_bits
    word_counts = model.word_counts
    train_tokens, distinct_tokens, end_count = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)),
        F.count("*"),
        F.coalesce(
            F.sum(F.when(F.col("word") == END_OF_TEXT, F.col("count"))), F.lit(0)
        ),
    ).first()
    common_counts = _most_frequent_words(word_counts)
    common_words = common_counts["word"].combine_chunks()
    common_log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 1), 0)

    def score_slice(texts: pa.Array) -> pa.StructArray:
        vocabulary, words, offsets = split_words(pc.ascii_lower(texts))
        events, lengths = encode_byte_events(vocabulary, words, offsets)
        common_idx = (
            pc.index_in(vocabulary, common_words).fill_null(-1).to_numpy()[words]
        )
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        rare_idx = np.flatnonzero(common_idx < 0)
        columns = {
            "n_words": np.diff(offsets),
            "common_log": np.bincount(
                text_idx, common_log_counts[common_idx], len(texts)
            ).astype(np.float64),
            "rare_words": pa.ListArray.from_arrays(
                rare_idx.searchsorted(offsets), vocabulary.take(words[rare_idx])
            ),
            "n_bytes": lengths,
            "bits": compute_total_bits(events, lengths, log_odds, slot_bits),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @F.arrow_udf(
        "n_words long, common_log double, rare_words array<string>, n_bytes long, bits double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    with large_batches(documents.sparkSession):
        doc_stats = (
            documents.select("doc_id", score_texts("text").alias("measures"))
            .select(
                "doc_id", "measures.*", F.monotonically_increasing_id().alias("row")
            )
            .checkpoint()
        )
    rare_totals = (
        doc_stats.select("row", F.explode("rare_words").alias("word"))
        .join(word_counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("common_log") + F.col("rare_log") + float(np.log10(end_count + 1))
    )
    return (
        doc_stats.withColumn("n_common", F.col("n_words") - F.size("rare_words"))
        .join(rare_totals, "row", "left")
        .fillna(0, ["rare_known", "rare_log"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("n_common") + F.col("rare_known") + min(end_count, 1)).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - n_tokens * float(np.log10(train_tokens + distinct_tokens + 1))
            ).alias("base_score"),
            (F.col("bits") * float(np.log10(0.5))).alias("score"),
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about six sevenths of the documents and score them all. `held_out` marks those not used for training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2

    scores = score_documents(documents, fit_context_model(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
