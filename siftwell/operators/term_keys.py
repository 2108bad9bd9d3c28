"""Join keys for a field's terms: character n-grams for pattern matching and segments for fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.spelling import NUM_SEGMENT_KEYS, segment_key

FIELD_KEY = ["tenant", "field"]

MAX_NGRAM_LENGTH = 3
# A key's kind is its n-gram length, or this sentinel for segment keys.
SEGMENT_KIND = 0
# Shorter n-grams match so many terms that a full scan costs little more.
PERSISTED_KEY_KINDS = (SEGMENT_KIND, MAX_NGRAM_LENGTH)

# Boundary markers let n-grams capture the start and end of a term. They may also occur inside a term.
_START, _END = "\x02", "\x03"
_CHUNK_LENGTH = 64


def _add_boundary_markers(text: Column) -> Column:
    return F.concat(F.lit(_START), text, F.lit(_END))


def extract_pattern_ngrams(pattern: Column) -> Column:
    """Return the longest n-grams that every term matching a wildcard pattern must contain (always at least one).

    Escaped wildcard characters are also treated as wildcards, which only loses a few n-grams.
    """
    unescaped = _add_boundary_markers(F.regexp_replace(pattern, r"(?s)\\(.)", "$1"))
    ngrams = F.when(F.lit(False), None)
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        regex = f"[^*?]{{{length}}}"
        ngrams = ngrams.when(
            unescaped.rlike(regex),
            F.regexp_extract_all(unescaped, F.lit(f"(?s)(?=({regex}))."), 1),
        )
    return F.array_distinct(ngrams)


def term_keys(
    terms: DataFrame,
    kinds: Sequence[int] = PERSISTED_KEY_KINDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per term and `key` of the given kinds. An optional `kinds` bitmask column limits them per term."""
    term = F.col("term")
    kind = F.col("kind")
    position = F.col("place")
    # Indexing into a string scans from its start, so long terms are split into overlapping chunks.
    chunk_regex = F.lit(
        f"(?s)(?=(.{{1,{_CHUNK_LENGTH + MAX_NGRAM_LENGTH - 1}}})).{{1,{_CHUNK_LENGTH}}}"
    )
    is_single_chunk = (kind == SEGMENT_KIND) | (F.octet_length(term) < _CHUNK_LENGTH)
    chunks = F.when(is_single_chunk, F.array(_add_boundary_markers(term))).otherwise(
        F.regexp_extract_all(_add_boundary_markers(term), chunk_regex, 1)
    )
    num_positions = F.when(kind == SEGMENT_KIND, NUM_SEGMENT_KEYS).otherwise(
        F.length("piece") - kind + 1
    )
    key = F.xxhash64(F.col("piece").substr(position + 1, kind))
    if SEGMENT_KIND in kinds:
        key = F.when(kind == SEGMENT_KIND, segment_key(term, position)).otherwise(key)
    return (
        terms.withColumn("kind", F.explode(F.lit(list(kinds))))
        .where(
            F.getbit("kinds", kind) == 1 if "kinds" in terms.columns else F.lit(True)
        )
        .withColumn("piece", F.explode(chunks))
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), num_positions)).alias(
                "place", "filler"
            ),
        )
        .select(*FIELD_KEY, term, *carried, F.xxhash64(*FIELD_KEY, key).alias("key"))
    )
