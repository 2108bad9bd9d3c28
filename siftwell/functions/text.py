"""Column expressions for text: trimming, tokenization, wildcard patterns and phrase matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the space and all control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_MAX_JVM_PATTERN_LENGTH = 256

# A word is a run of letters, digits and underscores that is not underscores alone. Some punctuation
# joins two letters (can't, u.s.a) or two digits (3.14). All quantifiers are possessive, so the JVM
# matches a word of any length without backtracking or recursion.
_LETTERS = r"[\p{L}\p{M}]++(?:[.:'’·](?=[\p{L}\p{M}]))?+"
_DIGITS = r"\p{N}++(?:[,;.'](?=\p{N}))?+"
_ANY_WORD = rf"(?<!_)_*+(?:(?:{_LETTERS}|{_DIGITS})_*+)++"
# Fast path: handling plain words and common separators without the Unicode classes halves the runtime.
_WORD = rf"[a-z]++(?=[ ,\n]|\. )|(?![ ,.\n]){_ANY_WORD}"
# Equivalent pattern for Python's `re`, which lacks the Unicode classes. Only valid for lowercase ASCII text.
ASCII_WORD = _ANY_WORD.replace(r"[\p{L}\p{M}]", "[a-z]").replace(r"\p{N}", "[0-9]")


def trim_text(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_filled(text: Column | str) -> Column:
    """Check whether the text is non-empty after trimming. Never returns null."""
    return F.isnotnull(text) & F.rlike(text, F.lit(r"[^\x00-\x20]"))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates. Returns null for null input."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def is_plain(query: Column | str) -> Column:
    """Check whether a query contains only letters, digits and spaces, with no boolean operators."""
    text = trim_text(query)
    return text.rlike(r"\A[\p{L}\p{N} ]+\z") & ~text.rlike(
        r"(?:\A| )(?:AND|OR|NOT)(?: |\z)"
    )


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regular expression that matches whole tokens.

    `*` matches any sequence of characters, `?` matches one character, and a backslash escapes. Each segment
    between two stars becomes an atomic group that takes its earliest match, so a pattern with many stars
    cannot backtrack. Spark constant-folds the expression for a literal pattern.
    """
    quoted = F.regexp_replace(pattern, r"(?s)\\(.)|([^*?])", r"\\Q$1$2\\E")
    with_dots = F.regexp_replace(quoted, r"(?<!\\Q)\?", ".")
    with_groups = F.regexp_replace(with_dots, r"(?<!\\Q)\*", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>"), with_groups, F.lit(r"\z)"))


def build_wildcard_matchers(pattern: Column) -> tuple[Column, Column]:
    """Convert a wildcard pattern of any length to either a JVM `regex` or an `expression`; the other is null.

    The JVM recurses once for each part of a pattern, so long patterns fall back to `functions.expressions`.
    """
    quoted = F.regexp_replace(pattern, r"(?s)\\(.)|([^*?])|(.)", r"[\\$1$2]$3")
    translated = F.replace(
        F.replace(quoted, F.lit(r"[\]?"), F.lit(".")), F.lit(r"[\]*"), F.lit(".*")
    )
    expression = F.regexp_replace(translated, r"\[\\([a-z])\]", "$1")
    is_short = F.length(pattern) <= _MAX_JVM_PATTERN_LENGTH
    return F.when(is_short, wildcard_to_regex(pattern)), F.when(~is_short, expression)


def wildcard_prefix(pattern: Column) -> Column:
    """Return the pattern's literal prefix, which every matching token starts with. May be empty."""
    return F.regexp_extract(pattern, r"\A[^*?\\]*", 0)


def prefix_or_wildcard(pattern: Column) -> tuple[Column, Column]:
    """Return the pattern as a `prefix` if it is a pure prefix query, otherwise as a `wildcard`; the other is null."""
    is_prefix = pattern.rlike(r"\A[^*?\\]*+\*++\z")
    return F.when(is_prefix, wildcard_prefix(pattern)).alias("prefix"), F.when(
        ~is_prefix, pattern
    ).alias("wildcard")


def wildcard_infix(pattern: Column) -> Column:
    """Return the pattern's longest literal substring, which every matching token contains."""
    literals = F.split(pattern, r"(?s)\\.?|[*?]")
    by_length = F.transform(
        literals,
        lambda text: F.struct(F.length(text).alias("length"), text.alias("text")),
    )
    return F.array_max(by_length)["text"]


def min_phrase_slop(text_words: Column, phrase: Column, max_slop: Column) -> Column:
    """Return the minimum slop at which the text matches the phrase, or null if it exceeds `max_slop`.

    A token at position p that matches word i of the phrase implies that the phrase starts at p - i.
    The slop is the range (max - min) of these implied starts. For each candidate minimum start, every
    phrase word greedily matches its earliest unused occurrence within the slop window.
    """
    offsets = F.transform(phrase, lambda _, offset: offset)

    def compute_min_slop(tokens: Column) -> Column:
        def get_implied_starts(pos: Column) -> Column:
            matching_offsets = F.filter(
                offsets, lambda offset: F.get(phrase, offset) == F.get(tokens, pos)
            )
            return F.transform(matching_offsets, lambda offset: pos - offset)

        def compute_slop_from(start: Column) -> Column:
            def match_next_word(matched: Column, word: Column) -> Column:
                after_last_match = (
                    F.array_max(
                        F.filter(matched, lambda pos: F.get(tokens, pos) == word)
                    )
                    + 1
                )
                earliest = F.greatest(
                    start + F.size(matched), after_last_match, F.lit(0)
                )
                window_size = F.least(max_slop, F.size(tokens)) + 1
                window_pos = F.array_position(
                    F.slice(tokens, earliest + 1, window_size), word
                ).cast("int")
                return F.concat(
                    matched, F.array(F.when(window_pos > 0, earliest + window_pos - 1))
                )

            def finalize_slop(matched: Column) -> Column:
                max_start = F.array_max(
                    F.transform(matched, lambda pos, offset: pos - offset)
                )
                return F.when(
                    F.forall(matched, F.isnotnull) & (max_start - start <= max_slop),
                    max_start - start,
                )

            return F.aggregate(
                phrase, F.array().cast("array<int>"), match_next_word, finalize_slop
            )

        positions = F.array_compact(
            F.transform(
                tokens, lambda word, pos: F.when(F.array_contains(phrase, word), pos)
            )
        )
        return F.array_min(
            F.transform(
                F.flatten(F.transform(positions, get_implied_starts)), compute_slop_from
            )
        )

    # Bind the tokens to a lambda argument so the text is tokenized once rather than once per word.
    return F.transform(F.array(text_words), compute_min_slop)[0]


def matches_phrase(word_positions: Column, max_slop: Column) -> Column:
    """Check whether a text matches a phrase within `max_slop`, given the position list of each phrase word.

    As in `min_phrase_slop`, every word matches its earliest unused position from each candidate minimum start.
    """

    def has_match(position_lists: Column) -> Column:
        def matches_from(start: Column) -> Column:
            def match_next_word(matched: Column, positions: Column) -> Column:
                earliest = start + F.size(matched)
                in_window = F.filter(
                    positions, lambda pos: pos.between(earliest, earliest + max_slop)
                )
                unused = F.array_except(in_window, matched)
                return F.array_append(matched, F.array_min(unused))

            return F.forall(
                F.aggregate(
                    position_lists, F.array().cast("array<int>"), match_next_word
                ),
                F.isnotnull,
            )

        starts = F.transform(
            position_lists,
            lambda positions, offset: F.transform(positions, lambda pos: pos - offset),
        )
        shared_starts = F.aggregate(
            starts, position_lists[0], lambda acc, x: F.array_intersect(acc, x)
        )
        return (
            F.when(
                F.exists(position_lists, lambda positions: F.size(positions) == 0),
                False,
            )
            .when(max_slop == 0, F.size(shared_starts) > 0)
            .otherwise(F.exists(F.flatten(starts), matches_from))
        )

    return F.transform(F.array(word_positions.cast("array<array<int>>")), has_match)[0]
