"""Tests for the toxicity, quality and language classifiers: held-out accuracy, numerical correctness and edge cases.

All texts, including the insults, are synthetic.
"""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwell.llm import language_id, quality, toxicity
from siftwell.llm.training import sample_labelled_documents, sigmoid
from tests.compare import collect_rows, run_concurrently
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    assign_fold,
    create_labels_df,
    generate_text,
)

INSULTS = [f"grimbl{ending}" for ending in "ax ox ux et it ut er or".split()]
SYLLABLES = {
    "aa": "ka lo mi ren sut va",
    "bb": "sch tzi ung ei pf ach",
    "ru": "жо ви ла ду ще ны",
    "zh": "瓦 洛 天 山 水",
}


@pytest.fixture(scope="module")
def results(spark, large_sample):
    jobs = [
        toxicity.toxicity_scores,
        quality.quality_scores,
        language_id.language_labels,
    ]
    return run_concurrently(
        lambda job: job(spark, large_sample.path).toArrow().to_pylist(), jobs
    )


@pytest.mark.parametrize(
    "job, column, threshold",
    [
        (toxicity.toxicity_scores, "toxic", 0.5),
        (quality.quality_scores, "quality", 0.3),
    ],
)
def test_per_class_recall_on_held_out_documents(
    results, large_sample, job, column, threshold
):
    rows = results[job].result()
    labels = {row["doc_id"]: row[column] for row in large_sample.labels}
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in large_sample.documents
    )
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) > 0.85


def test_language_accuracy_on_held_out_documents(results, large_sample):
    rows = results[language_id.language_labels].result()
    true_langs = {
        document["doc_id"]: document["lang"] for document in large_sample.documents
    }
    assert len(rows) == len(true_langs) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.99
    )


def test_training_sample_is_bounded_balanced_and_independent_of_ids(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 20) for _ in range(600)]

    def draw_sample(first_id, max_bytes):
        documents = create_documents_df(
            spark,
            [{"doc_id": first_id + n, "text": text} for n, text in enumerate(texts)],
        )
        labels = create_labels_df(
            spark, "label", {first_id + n: int(n < 20) for n in range(600)}
        )
        return sorted(
            collect_rows(sample_labelled_documents(documents, labels, 100, max_bytes))
        )

    sampled = draw_sample(0, 10**6)
    assert sampled == draw_sample(5000, 10**6) and len(sampled) == 100
    assert sum(label for _, _, label, _ in sampled) == 20 and sum(
        row[-1] for row in sampled
    ) == pytest.approx(600)
    assert 2500 < sum(len(text) for _, text, _, _ in draw_sample(0, 3000)) <= 3000


@pytest.fixture(scope="module")
def insult_model():
    rng = random.Random(2)
    labels = np.arange(300) % 4 == 0
    insults = [rng.choice(INSULTS) if is_toxic else "" for is_toxic in labels]
    texts = [
        f"{generate_text(rng, n % 50)} {insult} {generate_text(rng, 30)}"
        for n, insult in enumerate(insults)
    ]
    return toxicity.train_network(pa.array(texts), labels, steps=150, seed=0)


def test_detects_insults_at_any_position_and_unseen_variants(insult_model):
    words = generate_text(random.Random(3), 5000).split()
    positions = [0, 23, 24, 31, 32, 2500, 4999, 5000]
    texts = [
        " ".join([*words[:position], "Grimblax!", *words[position:]])
        for position in positions
    ]
    texts += ["ka grimblish lo", " ".join(words)]
    *injected, unseen, clean = toxicity.score_texts(
        insult_model, pa.array(texts)
    ).to_pylist()
    assert clean["score"] < 0.5 < unseen["score"]
    for position, prediction in zip(positions, injected):
        assert (
            prediction["score"] > 0.5
            and 0 <= position - prediction["worst_word"] < toxicity.WINDOW_WORDS
        )


def test_rnn_gradients_match_finite_differences(insult_model):
    rng = np.random.default_rng(4)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in insult_model.weights.items()
    }
    inputs = rng.normal(size=(3, 6, 2 * toxicity.EMBEDDING_SIZE))
    d_outputs = rng.normal(size=3)
    cache = {}
    baseline = d_outputs @ toxicity.forward(weights, inputs, cache)
    gradients, d_inputs = toxicity.backward(weights, cache, d_outputs)
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_diff = (
            d_outputs
            @ toxicity.forward(weights | {name: weights[name] + delta}, inputs)
            - baseline
        )
        assert finite_diff == pytest.approx((gradient * delta).sum(), rel=1e-3)
    delta = rng.normal(0, 1e-7, inputs.shape)
    assert d_outputs @ toxicity.forward(
        weights, inputs + delta
    ) - baseline == pytest.approx((d_inputs * delta).sum(), rel=1e-3)


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        f"{left} {word} {right}"
        for word in ("cat", "dog")
        for left, right in [("a", "ran"), ("my", "sat")]
    ]
    documents = create_documents_df(
        spark, [{"text": text} for text in [*texts, "some red wine"]]
    ).repartition(3)
    vectors = quality.fit_word_vectors(documents)
    cat, dog, red = vectors[
        quality._embedding_indices(pa.array(["cat", "dog", "red"]))[0]
    ]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and cat @ red < 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert quality.fit_temperature(
        3 * logits, labels, np.ones(len(labels))
    ) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    "labels", [{}, {9000: 0, 9001: 1, 9003: None, 9006: 0, 9007: 0, 9008: 1, 77: 1}]
)
def test_scoring_handles_edge_cases_and_empty_input(spark, labels):
    documents = create_documents_df(spark, make_edge_case_rows())
    text_col = F.col("text")
    train_df = documents if labels else documents.limit(0)
    toxicity_model = toxicity.fit_toxicity_model(
        train_df, create_labels_df(spark, "toxic", labels), steps=3
    )
    toxicity_col = toxicity.predict_toxicity(text_col, toxicity_model)
    quality_col = quality.predict_quality(
        text_col,
        quality.fit_quality_model(
            train_df, create_labels_df(spark, "quality", labels), steps=3
        ),
    )
    scores = collect_rows(documents.select(toxicity_col.score, quality_col))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for pair in scores for score in pair
    )
    assert scores[0] == pytest.approx(scores[1]) == scores[2] and scores[
        -1
    ] == pytest.approx(scores[-2])
    assert labels or all(pair == pytest.approx((0, 0.5)) for pair in scores)
    assert documents.limit(0).select(toxicity_col, quality_col).collect() == []


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(6)
    lengths = [0, 1, 6, 3, 0, 7, 2]
    scores = rng.normal(0, 2, (sum(lengths), 3))
    offsets = np.cumsum([0, *lengths])

    def score_path(emissions, path):
        return sum(
            row[state] for row, state in zip(emissions, path)
        ) - 1.5 * np.count_nonzero(np.diff(path))

    actual = language_id.viterbi(scores, offsets, 1.5)
    for start, stop in itertools.pairwise(offsets):
        best_path = max(
            itertools.product(range(3), repeat=stop - start),
            key=lambda path: score_path(scores[start:stop], path),
        )
        assert tuple(actual[start:stop]) == best_path


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(7)
    langs = ["aa"] * 30 + ["bb", "ru", "zh"] * 20
    rows = [
        {"doc_id": n, "lang": lang, "text": generate_text(rng, 60, SYLLABLES[lang])}
        for n, lang in enumerate(langs)
    ]
    return language_id.fit_language_model(
        create_documents_df(spark, rows + make_edge_case_rows())
    )


def test_detects_spans_in_mixed_language_text(spark, language_model):
    rng = random.Random(8)
    word_counts = {"aa": 30, "bb": 80, "zh": 1, "ru": 9}
    segments = {
        lang: generate_text(rng, n_words, SYLLABLES[lang])
        for lang, n_words in word_counts.items()
    }
    text = "🙂 " + ". 42, ".join(segments.values())
    text_with_foreign_word = f"{segments['aa']} ei {segments['aa']}"
    documents = create_documents_df(
        spark, [{"text": text}, {"text": text_with_foreign_word}]
    )
    (mixed,), (monolingual,) = collect_rows(
        documents.select(language_id.detect_language(F.col("text"), language_model))
    )
    assert {
        span["lang"]: text[span["start"] : span["end"]] for span in mixed["spans"]
    } == segments
    assert mixed["lang"] == "bb" and 0.5 < mixed["score"] < 0.9
    assert monolingual["spans"] == [
        {"start": 0, "end": len(text_with_foreign_word), "lang": "aa"}
    ]


def test_language_detection_handles_edge_cases_and_empty_training_set(
    spark, language_model
):
    documents = create_documents_df(
        spark, [*make_edge_case_rows(), {"text": "́"}, {"text": "שלום"}]
    )
    actual = [
        row
        for (row,) in collect_rows(
            documents.select(language_id.detect_language(F.col("text"), language_model))
        )
    ]
    undetermined = [
        n
        for n, row in enumerate(actual)
        if row == {"lang": "und", "score": 0, "spans": []}
    ]
    assert undetermined == [0, 1, 2, 4, 11] and actual[7]["lang"] == "aa"
    assert (actual[-1]["lang"], actual[-1]["score"]) == ("aa", 0.25)

    untrained_col = language_id.detect_language(
        F.col("text"), language_id.fit_language_model(documents.limit(0))
    )
    assert set(collect_rows(documents.select(untrained_col.lang))) == {("und",)}
    assert documents.limit(0).select(untrained_col).collect() == []
