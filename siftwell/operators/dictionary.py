"""Match a field's terms against many predicates (tests) at once, without a cross join.

`tokens` has `tenant`, `field` and `term`, and may contain duplicates. A test has `tenant`, `field`, a `test` id, and:

    wildcard, expression  a pattern, joined to the terms that contain its rarest character n-gram.
    resembles, edits      a fuzzy word, joined to a term if it contains half of that term's segments.
    at_least, below       a range, joined to the buckets of sorted terms that it overlaps.

`operators.crowds` splits hot keys that would still join many tests to many terms. Only the remaining candidates
are evaluated, once each. Tests are broadcast if their measured size allows. Otherwise the joins are
salted to spread a common n-gram or a hot bucket across tasks.

Pattern and fuzzy lookups also accept `KeyedTerms` instead of tokens, in which case they read only their candidates.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from siftwell.functions.constants import constant
from siftwell.functions.expressions import Expression
from siftwell.functions.spelling import (
    edit_distance,
    passes_edit_prefilter,
    fuzzy_join_key,
    edit_patterns,
)
from siftwell.functions.text import (
    wildcard_infix,
    wildcard_prefix,
    build_wildcard_matchers,
)
from siftwell.operators.crowds import split_hot_keys
from siftwell.operators.ranking import range_partition_and_sort
from siftwell.operators.scaling import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    fits_broadcast,
    skew_join,
    apply_bloom_filter,
    get_parallelism,
    estimate_size_bytes,
)
from siftwell.operators.term_keys import (
    FIELD_KEY,
    MAX_NGRAM_LENGTH,
    SEGMENT_KIND,
    PERSISTED_KEY_KINDS,
    extract_pattern_ngrams,
    term_keys,
)

PATTERN_TESTS = ("wildcard", "expression", "resembles")

TERMS_PER_BUCKET = 64
_BUCKETS_PER_STRETCH = 4096

_KEY_BYTES, _FIELD_BYTES = 32, 96
_PREFILTER_LANES = 8

# Up to this many tests, evaluating every candidate term is cheaper than detecting hot keys.
_FEW_TESTS = 64


class KeyedTerms(Protocol):
    """A term source with persisted `term_keys` for most of its terms, as in `sources.dictionary`."""

    def holder_counts(self, keys: DataFrame) -> DataFrame: ...

    def holders(self, keys: DataFrame) -> DataFrame: ...

    def keyed_terms(self, lookups: DataFrame) -> DataFrame: ...

    def unkeyed_terms(self, lookups: DataFrame) -> DataFrame: ...


Terms = DataFrame | KeyedTerms


def _outlines(expression: Column | str) -> Column:
    @F.arrow_udf("array<string>")
    def extract_outlines(expressions: pa.Array) -> pa.Array:
        outlines = [
            None if text is None else Expression(text).outlines
            for text in expressions.to_pylist()
        ]
        return pa.array(outlines, pa.list_(pa.string()))

    return extract_outlines(expression)


def _build_lookups(tests: DataFrame, vocabulary: DataFrame | None) -> DataFrame:
    """Build one row per match alternative of a test, with the `keys` of one `kind` that a term must all have.

    If all tests are fuzzy words, a Bloom filter on `vocabulary` prunes most alternatives that match none of its terms.
    """
    outlines = (
        [F.when(F.isnotnull("wildcard"), F.array("wildcard"))]
        if "wildcard" in tests.columns
        else []
    )
    outlines += [_outlines("expression")] if "expression" in tests.columns else []
    if "resembles" in tests.columns:
        # Fuzzy words are tiny but expand to many keys. Repartition so Spark does not put thousands in one task.
        tests = tests.repartition(get_parallelism(tests.sparkSession), "test")
    lookups = tests.distinct()
    keys = []
    kind = F.lit(SEGMENT_KIND)
    if outlines:
        lookups = lookups.withColumn("grams", F.explode_outer(F.coalesce(*outlines)))
        lookups = lookups.withColumn("grams", extract_pattern_ngrams(F.col("grams")))
        keys.append(
            F.transform(
                "grams", lambda ngram: F.xxhash64(*FIELD_KEY, F.xxhash64(ngram))
            )
        )
        kind = F.coalesce(F.length(F.col("grams")[0]), kind)
    if "resembles" in tests.columns:
        fuzzy_edit_patterns = F.when(
            F.isnotnull("resembles"), edit_patterns(F.col("edits"))
        )
        # One row per edit pattern enables codegen for the keys. Exploding a one-element array evaluates each key once.
        lookups = (
            lookups.withColumn("way", F.explode_outer(fuzzy_edit_patterns))
            .withColumn(
                "key",
                F.xxhash64(
                    *FIELD_KEY, fuzzy_join_key(F.col("resembles"), F.col("way"))
                ),
            )
            .withColumn("key", F.explode(F.array("key")))
        )
        if vocabulary is not None and not outlines:
            vocabulary_keys = term_keys(
                vocabulary.select(*FIELD_KEY, "term"), [SEGMENT_KIND]
            ).select("key")
            lookups = apply_bloom_filter(
                lookups, vocabulary_keys, ["key"], _PREFILTER_LANES
            )
        keys.append(F.array("key"))
    lookups = lookups.select(
        *tests.columns, kind.alias("kind"), F.coalesce(*keys).alias("keys")
    )
    if "resembles" in tests.columns:
        lookups = lookups.distinct()
    if "wildcard" not in tests.columns:
        return lookups
    pattern = F.col("wildcard")
    wildcard_regex, wildcard_expr = build_wildcard_matchers(pattern)
    expression = (
        F.coalesce("expression", wildcard_expr)
        if "expression" in tests.columns
        else wildcard_expr
    )
    matcher_columns = {
        "prefix": wildcard_prefix(pattern),
        "infix": wildcard_infix(pattern),
        "regex": wildcard_regex,
    }
    return lookups.withColumns({**matcher_columns, "expression": expression}).drop(
        "wildcard"
    )


def _precomputed_lookup_keys(lookups: DataFrame) -> DataFrame:
    return lookups.where(F.col("kind").isin(*PERSISTED_KEY_KINDS)).select(
        "tenant", F.explode("keys").alias("key")
    )


def _find_unkeyed_terms(
    tokens: Terms, lookups: DataFrame, kinds: list[int]
) -> DataFrame:
    """Return the terms whose keys are not persisted, with a bitmask of the missing key kinds in `lacking`."""
    if isinstance(tokens, DataFrame):
        return tokens.select(*FIELD_KEY, "term", F.lit(-1).alias("lacking")).dropna(
            subset=["term"]
        )
    terms = tokens.unkeyed_terms(lookups).withColumn("lacking", F.lit(-1))
    if missing_kinds := sorted(set(kinds) - set(PERSISTED_KEY_KINDS)):
        keyed_terms = tokens.keyed_terms(
            lookups.where(F.col("kind").isin(missing_kinds))
        )
        terms = terms.unionByName(
            keyed_terms.withColumn(
                "lacking", F.lit(sum(1 << kind for kind in missing_kinds))
            )
        )
    return terms


def _keyed_terms(tokens: Terms, lookups: DataFrame, summary: dict) -> DataFrame:
    """Build the dictionary index: one row per distinct term and `key`, for the key kinds its field needs."""
    spark = lookups.sparkSession
    terms = _find_unkeyed_terms(tokens, lookups, summary["kinds"])
    if fits_broadcast(spark, summary["field_bytes"]):
        kind_mask = F.bit_or(
            F.call_function("shiftleft", F.lit(1), F.col("kind"))
        ).alias("kinds")
        terms = terms.join(
            F.broadcast(lookups.groupBy(FIELD_KEY).agg(kind_mask)), FIELD_KEY
        )
    else:
        terms = terms.withColumn("kinds", F.lit(-1))

    terms_to_index = terms.select(
        *FIELD_KEY, "term", F.col("kinds").bitwiseAND(F.col("lacking")).alias("kinds")
    )
    term_index = term_keys(
        terms_to_index.where(F.col("kinds") != 0).distinct(), summary["kinds"]
    )
    if not isinstance(tokens, DataFrame):
        term_index = term_index.unionByName(
            tokens.holders(_precomputed_lookup_keys(lookups))
        )
    lookup_keys = lookups.select(F.explode("keys").alias("key"))
    if fits_broadcast(spark, _KEY_BYTES * summary["keys"]):
        term_index = term_index.join(F.broadcast(lookup_keys), "key", "left_semi")
    else:
        term_index = apply_bloom_filter(term_index, lookup_keys, ["key"])
    return term_index.distinct().checkpoint()


def _with_rarest_key(lookups: DataFrame, counts: DataFrame, summary: dict) -> DataFrame:
    """Reduce each lookup's `keys` to the one with the lowest `count`. `counts` must contain only lookup keys."""
    key_counts = broadcast_if_small(counts, _KEY_BYTES * summary["keys"])
    # The fraction breaks ties deterministically, so every consumer of the plan picks the same key.
    rarest = F.min_by(
        "key", F.coalesce("count", F.lit(0)) + F.col("key") / 2.0**65
    ).alias("key")
    grouped = (
        lookups.withColumn("key", F.explode("keys"))
        .join(key_counts, "key", "left")
        .groupBy(lookups.columns)
    )
    return grouped.agg(rarest).withColumn("keys", F.array("key")).drop("key")


def _candidates_and_summary(
    tokens: Terms, tests: DataFrame, is_kept: bool = False
) -> tuple[DataFrame, dict]:
    ensure_checkpoint_dir(tests.sparkSession)
    lookups, metrics = _build_lookups(tests, tokens if is_kept else None), Observation()
    num_fields = F.approx_count_distinct(F.xxhash64(*FIELD_KEY))
    max_field_bytes = F.max(F.octet_length(F.concat(*FIELD_KEY)))
    lookups = lookups.observe(
        metrics,
        estimate_size_bytes(lookups),
        F.coalesce(num_fields * (max_field_bytes + _FIELD_BYTES), F.lit(0)).alias(
            "field_bytes"
        ),
        F.coalesce(F.sum(F.size("keys")), F.lit(0)).alias("keys"),
        F.bool_or(F.size("keys") > 1).alias("has_choice"),
        F.collect_set("kind").alias("kinds"),
        F.approx_count_distinct(F.xxhash64("test")).alias("tests"),
        *(
            F.count(name).alias(name)
            for name in ("infix", "expression", "resembles")
            if name in lookups.columns
        ),
    ).checkpoint()
    summary = metrics.get | {
        "kinds": sorted(metrics.get["kinds"]) or [MAX_NGRAM_LENGTH]
    }

    lookups, has_persisted_keys = lookups.withColumn(
        "spare", F.col("keys")
    ), not isinstance(tokens, DataFrame)
    if summary["has_choice"] and has_persisted_keys:
        # Pick the rarest key from persisted counts before reading any terms, so a common n-gram costs one row.
        lookup_keys = _precomputed_lookup_keys(lookups)
        distinct_keys = broadcast_if_small(
            lookup_keys.select("key").distinct(), _KEY_BYTES * summary["keys"]
        )
        counts = (
            tokens.holder_counts(lookup_keys)
            .join(distinct_keys, "key", "left_semi")
            .groupBy("key")
        )
        lookups = _with_rarest_key(
            lookups, counts.agg(F.sum("count").alias("count")), summary
        ).checkpoint()
    term_index = _keyed_terms(tokens, lookups, summary)
    if summary["has_choice"] and not has_persisted_keys:
        lookups = _with_rarest_key(lookups, term_index.groupBy("key").count(), summary)

    join_key = F.col("keys")[0]
    size_bytes = summary["size"]
    keyed_tests = lookups.withColumns(
        {"key": join_key, "spare": F.array_remove("spare", join_key)}
    ).drop("keys")
    if summary["tests"] > _FEW_TESTS:
        term_index, keyed_tests, added_bytes = split_hot_keys(
            term_index, keyed_tests.checkpoint()
        )
        size_bytes += added_bytes
    pairs = skew_join(
        term_index,
        keyed_tests.drop("kind", "spare"),
        size_bytes,
        [*FIELD_KEY, "key"],
        spread_by="term",
    )
    return pairs.drop("key"), summary


def candidate_terms(tokens: Terms, tests: DataFrame) -> DataFrame:
    """Return the unverified (`test`, `term`) candidate pairs that the index yields for patterns and fuzzy words."""
    return _candidates_and_summary(tokens, tests)[0].select("test", *FIELD_KEY, "term")


def passing_terms(tokens: Terms, tests: DataFrame, is_kept: bool = False) -> DataFrame:
    """Return each pattern or fuzzy `test` paired with every matching `term` in its `tenant` and `field`.

    For fuzzy words, `distance` is the edit distance. Each has over a hundred keys, few of which match any term.
    Set `is_kept` if `tokens` is materialised and cheap to rescan, so unmatched keys are pruned as they are generated.
    """
    candidates, summary = _candidates_and_summary(tokens, tests, is_kept)
    term, word = F.col("term"), F.col("resembles")
    if summary.get("infix"):
        is_match = (
            term.startswith(F.col("prefix"))
            & term.contains(F.col("infix"))
            & F.rlike(term, F.col("regex"))
        )
        candidates = candidates.where(F.coalesce(is_match, F.lit(True)))
    if summary.get("resembles"):
        candidates = candidates.where(word.isNull() | passes_edit_prefilter(term, word))
    if summary.get("resembles") or summary.get("expression"):
        candidates = candidates.distinct()

    if summary.get("expression"):

        @F.arrow_udf("boolean")
        def matches(expressions: pa.Array, terms: pa.Array) -> pa.Array:
            compiled = {
                text: Expression(text)
                for text in expressions.drop_null().unique().to_pylist()
            }
            pairs = zip(expressions.to_pylist(), terms.to_pylist())
            return pa.array(
                [text is None or compiled[text].matches(token) for text, token in pairs]
            )

        # Mark the UDF nondeterministic so Spark does not push the filter down below the deduplication.
        candidates = candidates.where(matches.asNondeterministic()("expression", term))
    if not summary.get("resembles"):
        return candidates.select(
            "test", *FIELD_KEY, term, F.lit(None).cast("int").alias("distance")
        )
    # The exact edit distance does not support codegen. Exploding it keeps it out of the join condition.
    candidates = candidates.withColumn(
        "distance",
        F.explode(F.array(F.when(word.isNotNull(), edit_distance(term, word)))),
    )
    return candidates.where(
        word.isNull() | (F.col("distance") <= F.col("edits"))
    ).select("test", *FIELD_KEY, term, "distance")


def bucket_number(term: Column, borders: list[str], strict: bool = False) -> Column:
    """Count the sorted `borders` that are <= `term` (< `term` if `strict`) using binary search."""
    boundaries = constant(borders, "array<string>")

    def advance(position: Column, stride: Column) -> Column:
        boundary = F.get(boundaries, position + stride - 1)
        return F.when(
            boundary < term if strict else boundary <= term, position + stride
        ).otherwise(position)

    strides = constant(
        [2**bit for bit in reversed(range(len(borders).bit_length()))], "array<int>"
    )
    return F.aggregate(strides, F.lit(0), advance)


def _explode_range_bounds() -> Column:
    """Explode a range into two rows, with `end` (0 for lower, 1 for upper) and the bound as a binary `term`."""
    # No UTF-8 string starts with 0xFF, so it sorts after every term.
    lower_bound = F.coalesce(F.col("at_least").cast("binary"), F.lit(b""))
    upper_bound = F.coalesce(F.col("below").cast("binary"), F.lit(b"\xff"))
    return F.posexplode(F.array(lower_bound, upper_bound)).alias("end", "term")


def count_tokens_in_ranges(tokens: DataFrame, tests: DataFrame) -> DataFrame:
    """For each range `test`, count the in-range tokens of its `scope_type` as `size`, without enumerating them.

    The count is the difference between the running totals at the two bounds, so cost is independent of range width.
    """
    sort_keys = [*FIELD_KEY, "scope_type", "term", F.asc_nulls_last("test")]
    scope_keys = [*FIELD_KEY, "scope_type"]
    scoped = tokens.withColumn(
        "scope_type", F.explode(F.array_distinct(F.array("type", F.lit(None))))
    )
    counts = (
        apply_bloom_filter(scoped, tests, scope_keys)
        .groupBy(*scope_keys, F.col("term").cast("binary").alias("term"))
        .count()
    )
    combined = counts.unionByName(
        tests.select(*scope_keys, "test", _explode_range_bounds()),
        allowMissingColumns=True,
    )
    sorted_df = range_partition_and_sort(combined.fillna(0, ["count"]), sort_keys)

    partition_counts = dict(sorted_df.groupBy("slice").agg(F.sum("count")).collect())
    offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=0,
    )
    local_running_total = F.sum("count").over(
        Window.partitionBy("slice").orderBy("place")
    )
    running_total = (
        constant(list(offsets), "array<bigint>")[F.col("slice")] + local_running_total
    )
    bounds = sorted_df.withColumn("earlier", running_total).where(
        F.col("test").isNotNull()
    )
    return bounds.groupBy("test").agg(
        F.sum(F.col("earlier") * (2 * F.col("end") - 1)).alias("size")
    )


def rank_terms_and_ranges(
    tokens: DataFrame, tests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sort the distinct terms and range bounds together, in balanced partitions regardless of field size.

    Returns the terms with their rank as `number`, and the ranks that each `test` covers: from `first`
    (inclusive) to `stop` (exclusive). A null bound leaves that side unbounded.
    """
    terms = tokens.select(*FIELD_KEY, F.col("term").cast("binary")).dropna().distinct()
    combined = terms.unionByName(
        tests.select(*FIELD_KEY, "test", _explode_range_bounds()).distinct(),
        allowMissingColumns=True,
    )
    sorted_df = range_partition_and_sort(
        combined, [*FIELD_KEY, "term", F.asc_nulls_last("test")]
    )

    is_term = F.col("test").isNull()
    partition_counts = dict(
        sorted_df.groupBy("slice").agg(F.count_if(is_term)).collect()
    )
    offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=0,
    )
    partition_offset = constant(list(offsets), "array<bigint>")[F.col("slice")]
    # Each `slice` is one partition, so this counts the partition's preceding rows that passed the same filter.
    local_index = F.monotonically_increasing_id() % 2**33
    terms_before_bound = partition_offset + F.col("place") % 2**33 - local_index
    ranked_terms = sorted_df.where(is_term).withColumn(
        "number", partition_offset + local_index
    )
    bounds = sorted_df.where(~is_term).withColumn("number", terms_before_bound)
    first, stop = (
        F.max(F.when(F.col("end") == bound_index, F.col("number")))
        for bound_index in (0, 1)
    )
    ranges = bounds.groupBy("test").agg(
        first.alias("first"), F.greatest(first, stop).alias("stop")
    )
    return (
        ranked_terms.select(*FIELD_KEY, F.col("term").cast("string"), "number"),
        ranges,
    )


def find_range_candidates(tokens: DataFrame, tests: DataFrame) -> DataFrame:
    """Join each range to the terms in the buckets it overlaps. Only the first and last can hold out-of-range terms."""
    terms, ranges = rank_terms_and_ranges(tokens, tests)

    def get_bucket(rank: Column) -> Column:
        return F.call_function("div", rank, F.lit(TERMS_PER_BUCKET))

    first, stop = F.col("first"), F.col("stop")
    # Explode in two stages so that no single row or task holds all the buckets of a wide range.
    chunk_starts = F.explode(
        F.sequence(get_bucket(first), get_bucket(stop - 1), F.lit(_BUCKETS_PER_STRETCH))
    )
    chunk_end = F.least(
        F.col("stretch") + _BUCKETS_PER_STRETCH - 1, get_bucket(stop - 1)
    )
    range_buckets = (
        ranges.where(first < stop)
        .withColumn("stretch", chunk_starts)
        .repartition(get_parallelism(tokens.sparkSession), "test", "stretch")
        .select(
            "test",
            first,
            stop,
            F.explode(F.sequence("stretch", chunk_end)).alias("bucket"),
        )
    )
    bucketed_terms = terms.withColumn("bucket", get_bucket(F.col("number")))
    return skew_join(range_buckets, bucketed_terms, None, ["bucket"], spread_by="test")


def terms_in_ranges(tokens: DataFrame, tests: DataFrame) -> DataFrame:
    """Return each lexicographic range `test` paired with every in-range `term` of its `tenant` and `field`."""
    is_in_range = (F.col("number") >= F.col("first")) & (
        F.col("number") < F.col("stop")
    )
    return (
        find_range_candidates(tokens, tests)
        .where(is_in_range)
        .select("test", *FIELD_KEY, "term")
    )
