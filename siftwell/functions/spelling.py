"""Column expressions for fuzzy matching: edit distance, and join keys shared by similar words.

An edit inserts, deletes or substitutes a character, or transposes two adjacent characters. All expressions
run in roughly linear time in the length of the words.
"""

from itertools import combinations, product

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.constants import constant

MAX_EDITS = 2

# Number of segments per term. A misspelling leaves all but `MAX_EDITS` of them intact.
_NUM_SEGMENTS = 4
_EDITED_SEGMENTS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))
NUM_SEGMENT_KEYS = len(_EDITED_SEGMENTS)

# Characters consumed from each word by a substitution, a deletion, an insertion and a transposition.
_EDIT_SHAPES = [(1, 1), (1, 0), (0, 1), (2, 2)]

# Spark's `levenshtein` is quadratic, so the prefilter only applies it to short words.
_MAX_PREFILTER_LENGTH = 64


def passes_edit_prefilter(left: Column, right: Column) -> Column:
    """Apply a cheap, codegen-friendly prefilter that accepts every pair of words within `MAX_EDITS`.

    The threshold is doubled because a transposition costs two Levenshtein edits.
    """
    similar_length = F.abs(F.length(left) - F.length(right)) <= MAX_EDITS
    return similar_length & (
        (F.length(left) > _MAX_PREFILTER_LENGTH)
        | (F.levenshtein(left, right, 2 * MAX_EDITS) >= 0)
    )


def _trimmed_edit_distance(cores: Column) -> Column:
    """Return the edit distance of `cores`, a pair of words stripped of their common prefix and suffix.

    The words differ in both their first and last characters, so each end requires an edit.
    """
    left, right = cores[0], cores[1]
    left_len = F.length(left)
    right_len = F.length(right)
    one = F.lit(1)
    two = F.lit(2)
    start_transposed, end_transposed = (
        take(left, two) == F.reverse(take(right, two)) for take in (F.left, F.right)
    )

    def middle_matches(edits: Column) -> Column:
        left_mid_len = left_len - edits[0] - edits[2]
        right_mid_len = right_len - edits[1] - edits[3]
        is_valid = (left_mid_len == right_mid_len) & (left_mid_len >= 0)
        is_valid &= ((edits[0] < 2) | start_transposed) & (
            (edits[2] < 2) | end_transposed
        )
        return is_valid & (
            left.substr(edits[0] + 1, left_mid_len)
            == right.substr(edits[1] + 1, right_mid_len)
        )

    edit_pairs = constant(
        [first + last for first, last in product(_EDIT_SHAPES, repeat=2)],
        "array<array<int>>",
    )
    is_gapped_transposition = (left_len * right_len == 6) & (left_len + right_len == 5)
    is_gapped_transposition &= (F.left(left, one) == F.right(right, one)) & (
        F.right(left, one) == F.left(right, one)
    )
    return (
        F.when(F.greatest(left_len, right_len) <= 1, F.greatest(left_len, right_len))
        .when((left_len == 2) & (right_len == 2) & start_transposed, 1)
        .when(is_gapped_transposition | F.exists(edit_pairs, middle_matches), 2)
    )


def edit_distance(left: Column, right: Column) -> Column:
    """Return the Damerau-Levenshtein distance between two words, or null if it exceeds `MAX_EDITS`.

    Instead of filling a dynamic programming table, this strips the common prefix and suffix. The text between
    the edits at either end must then match along one diagonal of the narrow band those edits can reach.
    """
    min_len = F.least(F.length(left), F.length(right))
    bits = F.sequence(F.length(F.bin(min_len)) - 1, F.lit(0))
    strides = F.transform(bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit))

    def extend_prefix(prefix: Column, stride: Column) -> Column:
        matches = (prefix + stride <= min_len) & (
            F.left(left, prefix + stride) == F.left(right, prefix + stride)
        )
        return F.when(matches, prefix + stride).otherwise(prefix)

    def strip_common_affixes(prefix: Column) -> Column:
        def extend_suffix(suffix: Column, stride: Column) -> Column:
            matches = (prefix + suffix + stride <= min_len) & (
                F.right(left, suffix + stride) == F.right(right, suffix + stride)
            )
            return F.when(matches, suffix + stride).otherwise(suffix)

        def trim_words(suffix: Column) -> Column:
            return F.array(
                *(
                    word.substr(prefix + 1, F.length(word) - prefix - suffix)
                    for word in (left, right)
                )
            )

        return F.aggregate(strides, F.lit(0), extend_suffix, trim_words)

    return F.transform(
        F.array(F.aggregate(strides, F.lit(0), extend_prefix, strip_common_affixes)),
        _trimmed_edit_distance,
    )[0]


def _segment_boundary(length: Column, segment: Column) -> Column:
    return F.call_function(
        "div", length.cast("bigint") * segment, F.lit(_NUM_SEGMENTS)
    ).cast("int")


def _edited_segments(key_index: Column) -> list[Column]:
    return [F.lit(list(segments))[key_index] for segments in zip(*_EDITED_SEGMENTS)]


def segment_key(term: Column, key_index: Column) -> Column:
    """Return one of an indexed term's `NUM_SEGMENT_KEYS` join keys: a hash of its length and all but two segments."""
    length, (first, second) = F.length(term), _edited_segments(key_index)
    middle_start = _segment_boundary(length, first + 1)
    prefix = term.substr(F.lit(1), _segment_boundary(length, first))
    suffix = term.substr(_segment_boundary(length, second + 1) + 1, length)
    return F.xxhash64(
        length,
        first,
        second,
        prefix,
        term.substr(middle_start + 1, _segment_boundary(length, second) - middle_start),
        suffix,
    )


def segment_remainder(term: Column, key_index: Column) -> Column:
    """Return the characters of a term that are excluded from its `segment_key`."""
    length = F.length(term)
    spans = (
        (_segment_boundary(length, segment), _segment_boundary(length, segment + 1))
        for segment in _edited_segments(key_index)
    )
    return F.concat(*(term.substr(start + 1, stop - start) for start, stop in spans))


def _enumerate_edit_patterns(num_edits: int) -> list[dict]:
    """List every effect that `num_edits` edits can have on the intact segments of a term.

    `longer` is the net change in length, and `shift` is the offset of the segments between the edited ones.
    A transposition across a segment boundary counts as an edit of the later segment. It moves the character
    before the boundary one position to the right, which is flagged in `late`.
    """
    patterns = []
    for (first, second), length_delta, shift, *transposed in product(
        _EDITED_SEGMENTS, range(-num_edits, num_edits + 1), (-1, 0, 1), (0, 1), (0, 1)
    ):
        has_gap = second > first + 1
        is_valid = (
            abs(length_delta - shift) <= 1 if has_gap else shift == transposed[1] == 0
        )
        # A single edit leaves one half of the term intact.
        is_needed = num_edits == MAX_EDITS or (first, second) in [(0, 1), (2, 3)]
        if is_valid and is_needed and (first or not transposed[0]):
            patterns.append(
                {
                    "edited": [first, second],
                    "longer": length_delta,
                    "shift": shift,
                    "late": transposed,
                }
            )
    return patterns


def edit_patterns(num_edits: Column) -> Column:
    """Return the patterns by which `num_edits` edits can turn a term into a word."""
    schema = (
        "array<array<struct<edited:array<int>,longer:int,shift:int,late:array<int>>>>"
    )
    return constant(
        [_enumerate_edit_patterns(n) for n in range(MAX_EDITS + 1)], schema
    )[num_edits]


def _intact_spans(word: Column, pattern: Column) -> list[tuple[Column, Column, Column]]:
    """Return `(start, length, transposed)` for the spans before, between and after the edited segments.

    `transposed` is 1 if a transposition moved the span's last character one position to the right.
    """
    term_len = F.length(word) - pattern["longer"]
    first = pattern["edited"][0]
    second = pattern["edited"][1]
    middle_start = _segment_boundary(term_len, first + 1)
    suffix_start = _segment_boundary(term_len, second + 1)
    return [
        (F.lit(0), _segment_boundary(term_len, first), pattern["late"][0]),
        (
            middle_start + pattern["shift"],
            _segment_boundary(term_len, second) - middle_start,
            pattern["late"][1],
        ),
        (suffix_start + pattern["longer"], term_len - suffix_start, F.lit(0)),
    ]


def fuzzy_join_key(word: Column, pattern: Column) -> Column:
    """Return the `segment_key` of the terms that can produce the word under one of the `edit_patterns`."""

    def extract_span(start: Column, length: Column, transposed: Column) -> Column:
        return F.concat(
            word.substr(start + 1, length - 1),
            word.substr(start + length + transposed, F.least(length, F.lit(1))),
        )

    prefix_span, middle_span, (_, suffix_len, _) = _intact_spans(word, pattern)
    parts = (
        extract_span(*prefix_span),
        extract_span(*middle_span),
        F.right(word, suffix_len),
    )
    return F.xxhash64(
        F.length(word) - pattern["longer"],
        pattern["edited"][0],
        pattern["edited"][1],
        *parts
    )


def fuzzy_key_remainder(word: Column, pattern: Column) -> Column:
    """Return the characters of a word that are excluded from its `fuzzy_join_key`.

    The edits that turn a term into the word also turn the term's `segment_remainder` into this remainder.
    """

    def is_excluded(_: Column, pos: Column) -> Column:
        is_intact = F.lit(False)
        for start, length, transposed in _intact_spans(word, pattern):
            is_intact |= pos.between(start, start + length - 2) | (
                (length > 0) & (pos == start + length - 1 + transposed)
            )
        return ~is_intact

    return F.array_join(F.filter(F.split(word, ""), is_excluded), "")


def fuzzy_join_keys(word: Column, max_edits: Column) -> Column:
    """Return the word's distinct join keys. Every term within `max_edits` has one of them as a `segment_key`."""
    return F.array_distinct(
        F.transform(
            edit_patterns(max_edits), lambda pattern: fuzzy_join_key(word, pattern)
        )
    )
