"""Language identification that labels the spans of mixed-language text.

A word is a run of letters of one script. The script narrows its candidates to the languages that are
written in it, and character n-grams score those candidates. The Viterbi algorithm then finds the best
sequence of languages for the whole text, with a penalty for every language switch.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.arrays import limit_batch_bytes, iter_text_slices
from siftwell.llm.training import sample_labelled_documents

UNDETERMINED = "und"

# The Unicode blocks of each script. All letters outside them share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK_BIT = 0x80

GRAM_BITS, LONGEST_GRAM = 16, 4
# A language is a candidate for a script if more than this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02

_EXCLUDED_SCORE = -1e4
_SCORES_PER_BATCH = 2**19
_SPANS_SCHEMA = "array<struct<start:long,end:long,lang:string>>"


@dataclass
class LanguageModel:
    """Character n-gram model: 256 kB per language, plus a 1 MB script table. The most frequent language is first."""

    languages: list[str]
    gram_scores: np.ndarray  # (hashed n-gram, language): log probability
    script_scores: np.ndarray  # (script, language): 0 for a candidate
    script_of: np.ndarray  # script id, indexed by code point


@cache
def _build_script_table() -> np.ndarray:
    """Map code points to script ids. A combining mark gets its block's script with `_COMBINING_MARK_BIT` set."""
    categories = np.frombuffer(
        "".join(
            unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)
        ).encode(),
        "S1",
    )
    scripts = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script
    is_mark = (categories == b"M") & (scripts != _OTHER_SCRIPT)
    return np.select(
        [categories == b"L", is_mark],
        [scripts, scripts | _COMBINING_MARK_BIT],
        _NO_LETTER,
    )


def _find_words(
    script_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as one array of lowercase code points, plus the start, end and script of each word.

    Each text is prefixed with a space, and non-word characters are replaced with spaces.
    """
    joined = " ".join(["", *pc.utf8_lower(texts).to_pylist(), " " * LONGEST_GRAM])
    characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    script_codes = script_table[characters]
    scripts = script_codes & (_COMBINING_MARK_BIT - 1)
    bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    has_letter = np.logical_or.reduceat(
        (script_codes != _NO_LETTER) & (script_codes < _COMBINING_MARK_BIT), bounds
    )[:-1]
    starts = bounds[:-1][has_letter]
    ends = bounds[1:][has_letter]
    return (
        np.where(scripts != _NO_LETTER, characters, ord(" ")),
        starts,
        ends,
        scripts[starts],
    )


def _hash_ngrams(characters: np.ndarray) -> list[np.ndarray]:
    """Hash the n-grams of each length from 2 to `LONGEST_GRAM`, at every position where the longest one fits."""
    multiplier = np.uint32(0x9E3779B1)
    count = len(characters) - LONGEST_GRAM + 1
    running_hash = characters[:count] * multiplier
    hashes = []
    for offset in range(1, LONGEST_GRAM):
        running_hash = (running_hash + characters[offset : offset + count]) * multiplier
        hashes.append(running_hash >> (32 - GRAM_BITS))
    return hashes


def fit_language_model(
    documents: DataFrame, max_documents: int = 8000, max_bytes: int = 16 * 1024**2
) -> LanguageModel:
    """Fit per-language script and n-gram scores on at most `max_documents` whole texts, up to `max_bytes` in total.

    `documents` has `doc_id`, `text` and `lang`. Rows with a null in any of these are ignored, and duplicate
    texts count once. With no training examples, the model labels every text 'und'.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(
        documents.where(F.col("text").isNotNull()), labels, max_documents, max_bytes
    ).toArrow()
    weights = sample.group_by("label").aggregate([("weight", "sum")]).to_pylist()
    languages = [
        row["label"]
        for row in sorted(
            weights, key=lambda row: (-round(row["weight_sum"]), row["label"])
        )
    ]
    languages = languages or [UNDETERMINED]

    ngram_counts = np.zeros((2**GRAM_BITS, len(languages)), np.float32)
    script_counts = np.zeros((_OTHER_SCRIPT + 1, len(languages)))
    for lang_index, language in enumerate(languages):
        for texts in iter_text_slices(
            sample.filter(pc.field("label") == language)["text"].combine_chunks()
        ):
            characters, _, _, scripts = _find_words(_build_script_table(), texts)
            script_counts[:, lang_index] += np.bincount(
                scripts, minlength=len(script_counts)
            )
            for hashes in _hash_ngrams(characters):
                ngram_counts[:, lang_index] += np.bincount(
                    hashes, minlength=len(ngram_counts)
                )

    # Ignore runs of digits, symbols and spaces, which carry no language signal.
    ngram_counts[
        np.concatenate(_hash_ngrams(np.full(LONGEST_GRAM, ord(" "), np.uint32)))
    ] = 0
    # Use the same smoothing floor for all languages, so unseen n-grams favour none. Each character appears
    # in several n-grams, and dividing by the n-gram length compensates for the overcounting.
    ngram_scores = (
        np.log(ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1) + 1e-6)
        / LONGEST_GRAM
    )
    uses_script = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    script_scores = np.where(uses_script, 0, _EXCLUDED_SCORE).astype(np.float32)
    return LanguageModel(languages, ngram_scores, script_scores, _build_script_table())


def _score_words(
    model: LanguageModel,
    characters: np.ndarray,
    starts: np.ndarray,
    scripts: np.ndarray,
) -> np.ndarray:
    """Return (word, language) log probabilities of the n-grams from the space before each word to the next word."""
    scores = model.script_scores[scripts]
    bounds = np.append(starts - 1, len(characters) - LONGEST_GRAM)
    batch_starts = np.flatnonzero(
        np.diff(starts // max(_SCORES_PER_BATCH // len(model.languages), 1), prepend=-1)
    )
    for first, stop in pairwise([*batch_starts, len(starts)]):
        batch_chars = characters[bounds[first] : bounds[stop] + LONGEST_GRAM - 1]
        char_scores = sum(
            model.gram_scores.take(hashes, axis=0)
            for hashes in _hash_ngrams(batch_chars)
        )
        scores[first:stop] += np.add.reduceat(
            char_scores, bounds[first:stop] - bounds[first]
        )
    scores[model.script_scores.max(axis=1)[scripts] < 0] = 0
    return scores


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's language index on the best path through its text, `scores[offsets[i]:offsets[i + 1]]`.

    Texts are decoded as one batch, sorted by descending length, so the active texts are always the first rows.
    Ties prefer staying in the same language, then the lowest language index.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0)), side="left"
    ).tolist()
    rows = np.arange(len(order))

    # Backpointers for each word, in step order: the best previous language, and which languages did not switch.
    best_prev = np.empty(len(scores), np.intp)
    no_switch = np.empty(scores.shape, bool)
    path_scores = np.zeros((len(order), scores.shape[1]))
    cursor = 0
    for position, count in enumerate(active_counts):
        active = path_scores[:count]
        step = slice(cursor, cursor + count)
        switch_scores = (
            active[rows[:count], active.argmax(axis=1, out=best_prev[step])]
            - switch_penalty
        )[:, None]
        np.greater_equal(active, switch_scores, out=no_switch[step])
        np.maximum(active, switch_scores, out=active)
        active += scores.take(starts[:count] + position, axis=0)
        cursor += count

    path = np.zeros(len(scores), np.int64)
    current = path_scores.argmax(axis=1)
    for position in reversed(range(len(active_counts))):
        count = active_counts[position]
        active = current[:count]
        step = slice(cursor - count, cursor)
        path[starts[:count] + position] = active
        active[:] = np.where(
            no_switch[step][rows[:count], active], active, best_prev[step]
        )
        cursor -= count
    return path


def label_texts(
    model: LanguageModel, texts: pa.Array, switch_penalty: float
) -> pa.StructArray:
    """Predict `lang`, `score` and `spans` for non-null texts."""
    n_texts = len(texts)
    n_languages = len(model.languages)
    characters, starts, ends, scripts = _find_words(model.script_of, texts)
    text_starts = np.concatenate(
        [[1], 1 + np.cumsum(pc.utf8_length(texts).to_numpy() + 1)]
    )
    offsets = np.searchsorted(starts, text_starts)
    text_ids = np.repeat(np.arange(n_texts), np.diff(offsets))
    scores = _score_words(model, characters, starts, scripts)
    path = viterbi(scores, offsets, switch_penalty)

    first_words = np.flatnonzero(np.diff(text_ids * n_languages + path, prepend=-1))
    last_words = np.append(first_words, len(path))[1:] - 1
    span_text_ids = text_ids[first_words]
    span_langs = path[first_words]
    span_letter_counts = np.add.reduceat(ends - starts, first_words)
    span_scores = np.add.reduceat(scores, first_words)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(first_words)), span_langs] / likelihoods.sum(
        axis=1
    )

    letter_counts, weighted_counts = np.zeros((2, n_texts, n_languages))
    np.add.at(letter_counts, (span_text_ids, span_langs), span_letter_counts)
    np.add.at(
        weighted_counts, (span_text_ids, span_langs), span_letter_counts * confidence
    )
    dominant_lang = letter_counts.argmax(axis=1)
    score = weighted_counts[np.arange(n_texts), dominant_lang] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    origins = text_starts[span_text_ids]
    spans = pa.StructArray.from_arrays(
        [
            starts[first_words] - origins,
            ends[last_words] - origins,
            labels.take(span_langs),
        ],
        ["start", "end", "lang"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(first_words, offsets).astype(np.int32), spans
    )
    language = labels.take(
        np.where(letter_counts.any(axis=1), dominant_lang, n_languages)
    )
    return pa.StructArray.from_arrays(
        [language, score, spans], ["lang", "score", "spans"]
    )


def detect_language(
    text: Column, model: LanguageModel, switch_penalty: float = 20.0
) -> Column:
    """Return a struct column of `lang`, `score` and `spans`, computed on the full text without truncation.

    A span has a `lang` and zero-based character offsets `start` and `end` (exclusive). The text's `lang`
    is the one with the most letters; ties go to the language that was more frequent in training. `score`
    is its fraction of all letters, each weighted by the probability of its span's language.

    A text that is null or has no letters is 'und', with score 0 and no spans. Words in a script that no
    language uses join an adjacent span, and all languages tie on a text with only such words.
    The result depends only on the text: duplicate rows get the same labels, and no other column is read or replaced.
    """
    limit_batch_bytes(SparkSession.active())
    slice_bytes = 16 * 1024**2 // max(len(model.languages), 4)

    @F.arrow_udf(f"lang string, score double, spans {_SPANS_SCHEMA}")
    def language_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                label_texts(model, chunk, switch_penalty)
                for chunk in iter_text_slices(texts, slice_bytes)
            ]
        )

    return language_udf(F.make_valid_utf8(text))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the `lang` labels of an 80% split, then predict the language of every document.

    Returns `doc_id`, `held_out` (excluded from training), `lang_pred`, `score` and `spans`.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    model = fit_language_model(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", detect_language(F.col("text"), model).alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )
