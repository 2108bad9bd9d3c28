"""Split hot join keys shared by many tests and many terms to avoid a quadratic number of candidate pairs.

Ids, numbers and e-mail addresses use small alphabets or share long substrings. Even a pattern's rarest n-gram
then occurs in a fixed fraction of the field's terms, and all addresses at one domain share half their text. A key
is hot if testing its pairs costs more than rekeying both sides. Hot keys are split iteratively without losing matches:

    patterns      Extend the key with the n-gram that is rarest under the hot key, so the pattern joins only
                  to terms that contain both. Stop when this no longer halves the number of terms.
    fuzzy words   Strip the characters covered by the key, then the prefix and suffix common to all of the hot
                  key's terms. Neither step increases the edit distance. The remaining `core`, at most about
                  half the length, is rekeyed by its own segments.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from siftwell.functions.spelling import (
    MAX_EDITS,
    NUM_SEGMENT_KEYS,
    fuzzy_join_key,
    fuzzy_key_remainder,
    segment_key,
    segment_remainder,
    edit_patterns,
)
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    checkpoint_with_size,
    get_parallelism,
    estimate_size_bytes,
)
from siftwell.operators.term_keys import FIELD_KEY, SEGMENT_KIND, term_keys

# Keys with at most this many candidate pairs are not worth another split.
_FEW_PAIRS = 2**14
# Cost of shuffling and counting one new key, expressed as a number of pair comparisons.
_PAIRS_PER_KEY = 2
_KEYS_PER_WORD = 64


def _init_hot_key_columns(df: DataFrame, text: str) -> DataFrame:
    """Initialise `core` to the full text and `crowd` (the parent hot key) to null."""
    core = F.col(text) if text in df.columns else F.lit(None).cast("string")
    return df.withColumns({"core": core, "crowd": F.lit(None).cast("bigint")})


def _can_refine_key() -> Column:
    return (F.col("kind") == SEGMENT_KIND) | (F.size("spare") > 0)


def _find_hot_keys(terms: DataFrame, tests: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return each hot `key` with its `kind` and term count (`holders`), ready to join, and the set of their kinds."""
    is_segment_key = F.col("kind") == SEGMENT_KIND
    test_count = F.col("askers")
    term_count = F.col("holders")
    test_stats = (
        tests.where(_can_refine_key())
        .groupBy("key", "kind")
        .agg(F.count("*").alias("askers"), F.sum(F.size("spare")).alias("asked_grams"))
    )
    term_stats = terms.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.sum(F.length("term")).alias("held_grams"),
        F.min(F.length("core")).alias("core_length"),
    )
    num_ngrams = F.col("held_grams") + F.col("asked_grams")
    num_keys = F.when(
        is_segment_key, NUM_SEGMENT_KEYS * term_count + _KEYS_PER_WORD * test_count
    ).otherwise(num_ngrams)
    is_hot = test_count.cast("double") * term_count > F.greatest(
        _PAIRS_PER_KEY * num_keys, F.lit(_FEW_PAIRS)
    )
    # A core of at most MAX_EDITS characters can be replaced entirely, so splitting would not shorten it.
    can_split = (term_count > 1) & (
        ~is_segment_key | (F.col("core_length") > MAX_EDITS)
    )
    hot_keys = (
        term_stats.join(test_stats, "key")
        .where(is_hot & can_split)
        .select("key", "kind", "holders")
    )

    metrics = Observation()
    hot_keys = hot_keys.observe(
        metrics, estimate_size_bytes(hot_keys), F.collect_set("kind").alias("kinds")
    ).checkpoint()
    return broadcast_if_small(hot_keys, metrics.get["size"]), set(metrics.get["kinds"])


def _rekey_by_ngram(
    terms: DataFrame, patterns: DataFrame, kinds: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Rekey both sides by the hot key plus one more n-gram. Terms keep only keys that some pattern could select."""
    patterns = patterns.withColumn("crowd", F.col("key")).drop("key")
    candidates = patterns.withColumn("gram", F.explode("spare")).withColumn(
        "key", F.xxhash64("crowd", "gram")
    )
    lookup_keys, size_bytes = checkpoint_with_size(candidates.select("key").distinct())

    kind_mask = F.call_function("shiftleft", F.lit(1), F.col("kind"))
    rekeyed = (
        term_keys(
            terms.withColumns({"crowd": F.col("key"), "kinds": kind_mask}),
            kinds,
            carried=["crowd"],
        )
        .select(*FIELD_KEY, "term", F.xxhash64("crowd", "key").alias("key"))
        .join(broadcast_if_small(lookup_keys, size_bytes), "key", "left_semi")
        .distinct()
        .checkpoint()
    )
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "gram")
    ).alias("rarest")
    has_halved = 2 * F.col("rarest.count") <= F.col("holders")
    remaining_keys = F.when(
        has_halved, F.array_remove("spare", F.col("rarest.gram"))
    ).otherwise(F.array())
    with_counts = candidates.join(
        broadcast_if_small(rekeyed.groupBy("key").count(), 2 * size_bytes),
        "key",
        "left",
    )
    selected = with_counts.groupBy(patterns.columns).agg(rarest)
    return _init_hot_key_columns(rekeyed, "term"), selected.withColumns(
        {"key": F.col("rarest.key"), "spare": remaining_keys}
    )


def _common_prefix_length(texts: Column) -> Column:
    """Aggregate a group of differing, equal-length strings to the length of their common prefix."""
    char_matches = F.zip_with(
        F.split(F.min(texts), ""),
        F.split(F.max(texts), ""),
        lambda left, right: left == right,
    )
    return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast("int")


def _rekey_by_segments(
    terms: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rekey both sides by the hot key plus the segments of the substring that still distinguishes its terms."""
    core, remainder, key_index, edit_pattern = map(
        F.col, ("core", "rest", "number", "way")
    )
    key_indices = F.explode(F.lit(list(range(NUM_SEGMENT_KEYS))))
    exploded_edits = F.explode(edit_patterns(F.col("edits")))

    def qualify_key(key: Column) -> Column:
        """Hash with the field and parent hot key. Nulls are skipped, so without a parent this matches `term_keys`."""
        return F.xxhash64(*FIELD_KEY, "crowd", key)

    terms = (
        terms.withColumn("number", key_indices)
        .where(qualify_key(segment_key(core, key_index)) == F.col("key"))
        .withColumn("rest", segment_remainder(core, key_index))
    )
    words = (
        words.repartition(get_parallelism(words.sparkSession), "test")
        .withColumn("way", exploded_edits)
        .where(qualify_key(fuzzy_join_key(core, edit_pattern)) == F.col("key"))
        .withColumn("rest", fuzzy_key_remainder(core, edit_pattern))
    )
    affix_aggs = _common_prefix_length(remainder).alias("head"), _common_prefix_length(
        F.reverse(remainder)
    ).alias("tail")
    affix_lengths = checkpoint_for_join(terms.groupBy("key").agg(*affix_aggs))

    trimmed_core = remainder.substr(
        F.col("head") + 1, F.length(remainder) - F.col("head") - F.col("tail")
    )
    refined_columns = {"core": trimmed_core, "crowd": F.col("key")}
    terms, words = (
        side.join(affix_lengths, "key").withColumns(refined_columns)
        for side in (terms, words)
    )
    terms = terms.withColumn("number", key_indices).withColumn(
        "key", qualify_key(segment_key(core, key_index))
    )
    words = words.withColumn("way", exploded_edits).withColumn(
        "key", qualify_key(fuzzy_join_key(core, edit_pattern))
    )
    return terms.select(*FIELD_KEY, "term", "key", *refined_columns).checkpoint(), words


def _union(parts: Sequence[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.union, (part.select(columns) for part in parts))


def split_hot_keys(
    terms: DataFrame, tests: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Split the hot keys of a join on `key`. Return both sides and an upper bound on the bytes added to `tests`.

    Both inputs must be checkpointed. `terms` holds distinct `term_keys` rows. Each test has its key's `kind` and the
    keys of its other n-grams in `spare`; fuzzy tests also have `resembles` and `edits`. A test may yield several rows.
    """
    term_columns = terms.columns
    test_columns = tests.columns
    terms = _init_hot_key_columns(terms, "term")
    tests = _init_hot_key_columns(tests, "resembles")

    # Terms keep their earlier keys because tests that cannot be refined still join on them.
    all_terms = [terms]
    finished_tests = []
    added_bytes = 0
    hot_keys, kinds = _find_hot_keys(terms, tests)
    while kinds:
        flagged_tests = tests.join(hot_keys, ["key", "kind"], "left")
        needs_rekey, is_segment_key = (
            F.isnotnull("holders") & _can_refine_key(),
            F.col("kind") == SEGMENT_KIND,
        )
        finished_tests.append(flagged_tests.where(~needs_rekey))

        sides, rekeyed_parts = (
            terms.join(hot_keys, "key"),
            flagged_tests.where(needs_rekey),
        ), []
        if SEGMENT_KIND in kinds:
            rekeyed_parts.append(
                _rekey_by_segments(*(side.where(is_segment_key) for side in sides))
            )
        if ngram_kinds := sorted(kinds - {SEGMENT_KIND}):
            rekeyed_parts.append(
                _rekey_by_ngram(
                    *(side.where(~is_segment_key) for side in sides), ngram_kinds
                )
            )
        new_terms, new_tests = zip(*rekeyed_parts)
        terms = _union(new_terms, terms.columns)
        tests, size_bytes = checkpoint_with_size(
            _union(new_tests, tests.columns).distinct()
        )
        all_terms.append(terms)
        added_bytes += size_bytes
        hot_keys, kinds = _find_hot_keys(terms, tests)
    return (
        _union(all_terms, term_columns),
        _union([*finished_tests, tests], test_columns),
        added_bytes,
    )
