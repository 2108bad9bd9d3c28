"""Tests for the context-mixing model: probability normalization, learning and the exact unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm import arrays, context_mixing
from siftwell.llm.arrays import split_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    assign_fold,
    generate_text,
    tokenize_words,
)

SLOT_BITS = (11, 12, 14, 14)
TRAINING_TEXTS = [generate_text(random.Random(seed), 300) for seed in range(30)]


def compute_unigram_scores(train_rows, rows):
    counts = Counter(
        token for row in train_rows for token in [*tokenize_words(row["text"]), None]
    )
    total = counts.total()
    for row in rows:
        token_counts = [counts[token] for token in [*tokenize_words(row["text"]), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield row["doc_id"], len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


@pytest.fixture(scope="module")
def log_odds():
    counts = np.zeros(sum(16 << bits for bits in SLOT_BITS), np.int32)
    context_mixing.count_contexts(counts, pa.array(TRAINING_TEXTS), SLOT_BITS)
    return context_mixing.log_odds_of(counts)


def bits_of(log_odds, *texts):
    return context_mixing.compute_total_bits(
        *context_mixing.encode_byte_events(*split_words(pa.array(texts))),
        log_odds,
        SLOT_BITS
    )


def test_language_model_scores_on_sample(spark, sample):
    actual = context_mixing.language_model_scores(spark, sample.path).toArrow()
    train_rows = [row for row in sample.documents if assign_fold(row["doc_id"], 7) != 2]
    baseline = actual.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert_same_rows(
        collect_rows(baseline), compute_unigram_scores(train_rows, sample.documents)
    )
    rows = actual.to_pylist()
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 7) == 2)
        and -math.inf < row["score"] < 0
        for row in rows
    )
    assert np.median([row["bits_per_byte"] for row in rows if row["held_out"]]) < 2.6


@pytest.mark.parametrize("length", [1, 128, 129, 700])
def test_next_byte_probabilities_sum_to_one(log_odds, length):
    events, _ = context_mixing.encode_byte_events(
        *split_words(pa.array([generate_text(random.Random(99), 200)]))
    )
    prefix_bits = context_mixing.compute_total_bits(
        events[:length], np.array([length]), log_odds, SLOT_BITS
    )
    extended = np.tile(events[: length + 1], (256, 1))
    extended[:, -1] = extended[:, -1] >> 8 << 8 | np.arange(256, dtype=np.uint64)
    extended_bits = context_mixing.compute_total_bits(
        extended.ravel(), np.full(256, length + 1), log_odds, SLOT_BITS
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=2e-3)


def test_fluent_text_costs_fewer_bits_and_texts_are_scored_independently(log_odds):
    rng = random.Random(100)
    fluent = generate_text(rng, 400)
    shuffled = "".join(rng.sample(fluent, len(fluent)))
    batch_bits = bits_of(log_odds, shuffled, "", fluent, generate_text(rng, 3000))
    assert batch_bits[0] > 2 * batch_bits[2] and batch_bits[2] == pytest.approx(
        bits_of(log_odds, fluent)[0], rel=1e-5
    )


def compute_reference_bits(log_odds, text):
    """Return the total bits for one text, running the mixer and calibration map byte by byte in double precision."""
    events, _ = context_mixing.encode_byte_events(*split_words(pa.array([text])))
    predictions, gates = context_mixing.predict_events(events, log_odds, SLOT_BITS)
    weights = context_mixing._init_mixer_weights().reshape(8, 4, 8).astype(float)
    slopes = np.array([0.0, 0.0, 1.0])
    weight_sq_grads = 10.0
    slope_sq_grads = 10.0
    bits = 0.0
    start = 0
    while start < len(events):
        stop = start + min(max(start // 8, 128), 1024)
        weight_grads = np.zeros_like(weights)
        slope_grads = np.zeros_like(slopes)
        for inputs, gate in zip(
            predictions[start:stop].reshape(-1, 4, 8) / 16, gates[start:stop]
        ):
            logits = (weights[gate] * inputs).sum(axis=0)
            ramps = np.array(
                [logits.clip(-knot, knot) for knot in context_mixing.CALIBRATION_KNOTS]
            )
            probabilities = 1 / (1 + np.exp(-slopes @ ramps))
            bits -= np.log2(probabilities).sum()
            weight_grads[gate] += inputs * (1 - probabilities)
            slope_grads += ramps @ (1 - probabilities)
        weight_sq_grads = weight_sq_grads + weight_grads**2
        slope_sq_grads = slope_sq_grads + slope_grads**2
        weights += context_mixing.MIXER_RATE * weight_grads / np.sqrt(weight_sq_grads)
        slopes += context_mixing.MAP_RATE * slope_grads / np.sqrt(slope_sq_grads)
        start = stop
    return bits


@pytest.mark.parametrize("bytes_at_once", [1, 700, 10**6])
def test_batched_scoring_matches_bytewise_reference(
    log_odds, monkeypatch, bytes_at_once
):
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", bytes_at_once)
    rng = random.Random(102)
    texts = [
        generate_text(rng, n_words, "ka lo mi tus")
        for n_words in (30, 0, 1, 1500, 200, 30, 70)
    ] + ["x" * 127, "x" * 128]
    expected = [compute_reference_bits(log_odds, text) for text in texts]
    assert bits_of(log_odds, *texts) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    "resting, learning", [("MIXER_RATE", "MAP_RATE"), ("MAP_RATE", "MIXER_RATE")]
)
def test_mixer_and_calibration_map_each_adapt_to_out_of_domain_text(
    log_odds, monkeypatch, resting, learning
):
    text = generate_text(random.Random(101), 1000, "ka lo ner tus av od")
    monkeypatch.setattr(context_mixing, resting, 0.0)
    adapted_bits = bits_of(log_odds, text)
    monkeypatch.setattr(context_mixing, learning, 0.0)
    assert adapted_bits < 0.99 * bits_of(log_odds, text)


@pytest.mark.parametrize("partitions", ["8", "50"])
def test_distributed_counts_match_local_counts(spark, log_odds, settings, partitions):
    documents = create_documents_df(
        spark, [{"text": text} for text in TRAINING_TEXTS]
    ).repartition(5)
    with settings({"spark.sql.shuffle.partitions": partitions}):
        assert np.array_equal(
            context_mixing.fit_context_model(documents, SLOT_BITS).log_odds, log_odds
        )


def test_scores_edge_cases_when_most_words_use_join_lookup(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "COMMON_WORDS", 100)
    rows = make_edge_case_rows() + [{"doc_id": 1, "text": "KA lo unseen"}]
    model = context_mixing.fit_context_model(
        create_documents_df(spark, rows[:-1]), SLOT_BITS
    )
    actual = collect_rows(
        context_mixing.score_documents(create_documents_df(spark, rows), model)
    )
    assert_same_rows(
        [row[:5] for row in actual], compute_unigram_scores(rows[:-1], rows)
    )
    assert all(-math.inf < score < 0 for *_, score, _ in actual)


@pytest.mark.parametrize(
    "before, within, after",
    [
        (None, arrays.LARGE_BATCH, arrays.SMALL_BATCH),
        (arrays.SMALL_BATCH, arrays.LARGE_BATCH, arrays.SMALL_BATCH),
        ("5000000", "5000000", "5000000"),
    ],
)
def test_large_batches_does_not_leak_or_override_user_config(
    spark, settings, before, within, after
):
    with settings({arrays.BATCH_BYTES_CONFIG_KEY: before or arrays.SMALL_BATCH}):
        if before is None:
            spark.conf.unset(arrays.BATCH_BYTES_CONFIG_KEY)
        with arrays.large_batches(spark):
            assert spark.conf.get(arrays.BATCH_BYTES_CONFIG_KEY) == within
        assert spark.conf.get(arrays.BATCH_BYTES_CONFIG_KEY) == after


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = create_documents_df(spark, [])
    documents = create_documents_df(spark, [{"doc_id": 1, "text": "a  b"}])
    model = context_mixing.fit_context_model(empty_df, SLOT_BITS)
    actual = collect_rows(context_mixing.score_documents(documents, model))
    assert actual == [
        pytest.approx((1, 3, 0, 0, 0.0, 32 * math.log10(0.5), 8.0), rel=1e-4)
    ]
    assert context_mixing.score_documents(empty_df, model).collect() == []
