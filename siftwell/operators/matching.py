"""Match a batch of searches with a single join between their clauses and the objects' tokens.

A clause is a row with the `SEARCH_COLUMNS` of its search, plus any of the following:

    field, field_class  the fields to search: a single field, or all "text" or all "keyword" fields
    equals, prefix      the exact token or prefix to match. A predicate from `operators.dictionary`
                        can be used instead. A clause with no predicate matches every token
    clause_no, needed   the clause number, and how many clauses a document must match (default 1)
    forbidden           true if documents that match the clause are excluded

Patterns and fuzzy terms are first expanded to their matching terms. Tokens are then joined on their exact
text, their prefix and their range bucket. If the clauses are too large to broadcast, prefixes and ranges are
also expanded to terms, and the join uses exact tokens only.
If a batch has only a few wildcard patterns per field, they are evaluated in the join, which avoids any shuffle.
A persisted dictionary resolves patterns, prefixes and narrow ranges, so only the matching terms' postings are read.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from siftwell.functions.fields import default_sort_order
from siftwell.functions.text import (
    is_filled,
    is_plain,
    trim_text,
    wildcard_infix,
    wildcard_prefix,
    build_wildcard_matchers,
    words,
)
from siftwell.operators import documents
from siftwell.operators.dictionary import (
    PATTERN_TESTS,
    Terms,
    bucket_number,
    passing_terms,
    terms_in_ranges,
)
from siftwell.operators.ranking import top_k_objects_per_group
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    fits_broadcast,
    checkpoint_with_size,
    apply_bloom_filter,
    estimate_size_bytes,
)
from siftwell.operators.term_keys import FIELD_KEY, MAX_NGRAM_LENGTH
from siftwell.schema import ALL_FIELDS, KEYWORD_FIELDS, KEYWORD_NAMES, TEXT_FIELDS
from siftwell.sources.dictionary import PersistedDictionary
from siftwell.sources.index import SearchIndex

SEARCH_COLUMNS = ["search_id", "tenant", "scope_type", "skip", "depth"]
PAGE_COLUMNS = ["search_id", "id", "hit_rank", "total"]

_RANGE_PREDICATES = ("prefix", "at_least", "below")
CLAUSE_PREDICATES = (
    "field",
    "field_class",
    "equals",
    *_RANGE_PREDICATES,
    *PATTERN_TESTS,
    "edits",
)
_CLAUSE_DEFAULTS = {"clause_no": 0, "needed": 1, "forbidden": False}

# A clause's anchor is its join key: the exact token, the buckets of its range, or the start of its prefix.
# Each anchor length in use adds one lookup per token, so only a few lengths are supported.
_WHOLE_TOKEN, _BUCKET = -1, -2
_ANCHOR_LENGTHS = (8, 2, 1, 0)
_ANCHOR_KEY = [*FIELD_KEY, "anchor_length", "anchor"]

# With many range bounds, only a sample become bucket boundaries. False positives are limited to ranges ending in a token's bucket.
_FEWEST_BORDERS, _BOUNDS_PER_BUCKET = 127, 16

# Up to this many wildcards per tenant and field, testing a token directly is cheaper than adding it to a dictionary.
_FEW_WILDCARDS = 16

_BITS_IN_MASK = 64
_SCOPE_BYTES = 96


def build_plain_clauses(
    searches: DataFrame, text: Column | str = "query_text"
) -> DataFrame:
    """Build clauses for plain-text searches: match any word in a text field, or the full text in a keyword field."""
    word_clauses = F.transform(
        F.array_distinct(words(text)), lambda word: F.struct(F.lit("text"), word)
    )
    keyword_clause = F.struct(
        F.lit("keyword"), F.regexp_replace(trim_text(text), " +", " ")
    )
    array_type = "array<struct<field_class:string,equals:string>>"
    all_clauses = F.concat(
        word_clauses.cast(array_type), F.array(keyword_clause).cast(array_type)
    )
    return searches.where(is_plain(text)).select(*SEARCH_COLUMNS, F.inline(all_clauses))


def term_clauses(searches: DataFrame) -> DataFrame:
    """Build one clause per valid entry of `terms`. All must match, or at least one if `match_all` is false.

    A key ending in a comparison operator defines a range if its value is numeric. Ranges compare
    numbers lexicographically as decimal strings, so "9" is greater than "10".
    """

    def get_value(entry: Column) -> Column:
        return F.coalesce(entry["number_value"].cast("string"), entry["text_value"])

    valid_entries = F.filter(
        "terms",
        lambda entry: is_filled(entry["term_key"]) & get_value(entry).isNotNull(),
    )
    min_matches = F.when(~F.col("match_all"), 1).otherwise(F.array_size(valid_entries))
    entries = searches.select(
        *SEARCH_COLUMNS,
        min_matches.alias("needed"),
        F.posexplode(valid_entries).alias("clause_no", "entry"),
    )

    key = F.col("entry.term_key")
    value = get_value(F.col("entry"))
    operator = F.when(F.col("entry.number_value").isNull(), "").otherwise(
        F.regexp_extract(trim_text(key), r"[<>]=?\z", 0)
    )
    successor = F.concat(value, F.lit("\0"))
    return entries.withColumns(
        {
            "field": F.when(operator == "", key).otherwise(
                F.regexp_replace(key, r"[<>=\s]+\z", "")
            ),
            "equals": F.when(operator == "", value),
            "at_least": F.when(operator == ">=", value).when(
                operator == ">", successor
            ),
            "below": F.when(operator == "<", value).when(operator == "<=", successor),
        }
    ).drop("entry")


def class_of(field: Column) -> Column:
    """Return the `field_class` of a field."""
    return F.when(field.isin(*KEYWORD_NAMES), "keyword").otherwise("text")


def expand_field_classes(
    clauses: DataFrame, objects: DataFrame, index: SearchIndex | None
) -> DataFrame:
    """Expand each `field_class` clause to one clause per field. Free-form fields are discovered from the data."""
    field_class = F.col("field_class")
    if "fields" not in objects.columns:
        members = F.when(field_class == "text", F.lit(list(TEXT_FIELDS))).otherwise(
            F.lit(list(KEYWORD_FIELDS))
        )
        return clauses.withColumn(
            "field",
            F.explode(
                F.when(field_class.isNull(), F.array("field")).otherwise(members)
            ),
        )
    if index is None:
        fields_df = documents.explode_field_values(objects, ALL_FIELDS)
    else:
        fields_df = index.postings(
            clauses.where(field_class.isNotNull()).select("tenant")
        )
    member_class = class_of(F.col("field"))
    members = fields_df.select(
        "tenant", member_class.alias("field_class"), F.col("field").alias("member")
    ).distinct()
    joined_df = clauses.join(
        checkpoint_for_join(members), ["tenant", "field_class"], "left"
    )
    return joined_df.withColumn("field", F.coalesce("member", "field")).drop("member")


def get_field_tokens(
    objects: DataFrame, queried_fields: DataFrame, index: SearchIndex | None
) -> DataFrame:
    """Return one row per document and distinct token for each `tenant` and `field` in `queried_fields`."""
    queried_fields = queried_fields.select(FIELD_KEY).dropna().distinct()
    observation = Observation()
    known_fields = F.collect_set(
        F.when(F.col("field").isin(*ALL_FIELDS), F.col("field"))
    ).alias("known_fields")
    queried_fields = queried_fields.observe(
        observation, estimate_size_bytes(queried_fields), known_fields
    ).checkpoint()
    if index is None:
        tokens = documents.tokens(objects, sorted(observation.get["known_fields"]))
    else:
        tokens = _read_candidate_postings(
            index,
            queried_fields.withColumn("equals", F.lit(None).cast("string")),
            observation.get,
        )
    return tokens.join(
        broadcast_if_small(queried_fields, observation.get["size"]),
        FIELD_KEY,
        "left_semi",
    )


def _is_pattern(clauses: DataFrame) -> Column:
    return F.coalesce(
        F.lit(None), *(name for name in PATTERN_TESTS if name in clauses.columns)
    ).isNotNull()


def _prepare_clauses(clauses: DataFrame) -> tuple[DataFrame, dict]:
    """Add join keys to the clauses and checkpoint them, collecting summary statistics in the same pass."""
    prefix = F.coalesce("prefix", F.lit(""))
    is_range = F.coalesce("at_least", "below").isNotNull()
    anchor_length = F.coalesce(
        F.when(F.col("equals").isNotNull() | _is_pattern(clauses), _WHOLE_TOKEN),
        F.when(is_range, _BUCKET),
        *(F.when(F.length(prefix) >= length, length) for length in _ANCHOR_LENGTHS),
    )
    keyed_df = clauses.dropna(subset=FIELD_KEY).withColumns(
        {
            "anchor_length": anchor_length,
            "anchor": F.coalesce("equals", F.left(prefix, anchor_length)),
        }
    )

    observation = Observation()
    scope = [*FIELD_KEY, "scope_type"]
    num_scopes = F.approx_count_distinct(F.xxhash64(*scope))
    max_scope_bytes = F.max(F.octet_length(F.concat_ws("", *scope)))
    observed_df = keyed_df.observe(
        observation,
        estimate_size_bytes(keyed_df),
        estimate_size_bytes(keyed_df, is_range).alias("range_size"),
        (F.count("at_least") + F.count("below")).alias("bounds"),
        F.collect_set(F.when(F.col("field").isin(*ALL_FIELDS), F.col("field"))).alias(
            "known_fields"
        ),
        F.collect_set("anchor_length").alias("anchor_lengths"),
        F.coalesce(num_scopes * (max_scope_bytes + _SCOPE_BYTES), F.lit(0)).alias(
            "scope_size"
        ),
        F.bool_or(F.col("forbidden") | (F.col("needed") > 1)).alias("needs_counting"),
        F.bool_and((F.col("needed") == 1) | (F.col("clause_no") < _BITS_IN_MASK)).alias(
            "fits_mask"
        ),
        *(
            F.count(name).alias(name)
            for name in _RANGE_PREDICATES + PATTERN_TESTS
            if name in keyed_df.columns
        ),
    )
    ensure_checkpoint_dir(clauses.sparkSession)
    keyed_df, summary = observed_df.checkpoint(), observation.get
    # A range clause is replicated once for each bucket boundary it crosses.
    num_boundaries = max(
        min(summary["bounds"], _FEWEST_BORDERS), summary["bounds"] // _BOUNDS_PER_BUCKET
    )
    bucketed_size = summary["size"] + num_boundaries * summary["range_size"]
    return keyed_df, summary | {
        "borders": num_boundaries,
        "size_in_buckets": bucketed_size,
    }


def _filter_to_queried_fields(
    df: DataFrame, clauses: DataFrame, summary: dict
) -> DataFrame:
    """Add the anchor `lengths` to join on to field values or postings, and prune unqueried rows where possible.

    If the queried scopes can be broadcast, drop rows whose tenant, field and type no clause targets,
    and give each field only the lengths it needs.
    """
    if not fits_broadcast(df.sparkSession, min(summary["size"], summary["scope_size"])):
        return df.withColumn(
            "lengths", F.lit(sorted(summary["anchor_lengths"])).cast("array<int>")
        )
    queried_fields = clauses.groupBy(FIELD_KEY).agg(
        F.collect_set("anchor_length").alias("lengths"),
        F.collect_set("scope_type").alias("types"),
        F.bool_or(F.col("scope_type").isNull()).alias("any_type"),
    )
    return df.join(F.broadcast(queried_fields), FIELD_KEY).where(
        F.col("any_type") | F.array_contains("types", F.col("type"))
    )


def _read_candidate_postings(
    index: SearchIndex, clauses: DataFrame, summary: dict
) -> DataFrame:
    """Read the persisted postings that could match the clauses. Files are sorted by field, which enables data skipping."""
    postings = index.postings(clauses.select(*FIELD_KEY, F.col("equals").alias("term")))
    return (
        postings
        if index.is_free_form
        else postings.where(F.col("field").isin(sorted(summary["known_fields"])))
    )


def _should_skip_dictionary(clauses: DataFrame, summary: dict) -> bool:
    """Return whether evaluating the patterns on every token is cheaper than building a term dictionary."""
    active_predicates = [name for name in PATTERN_TESTS if summary.get(name)]
    if active_predicates != ["wildcard"] or not fits_broadcast(
        clauses.sparkSession, 8 * summary["size_in_buckets"]
    ):
        return False
    regex, _ = build_wildcard_matchers(F.col("wildcard"))
    is_cheap = (F.count("*") <= _FEW_WILDCARDS) & (F.count(regex) == F.count("*"))
    by_field = (
        clauses.dropna(subset=["wildcard"])
        .groupBy(FIELD_KEY)
        .agg(is_cheap.alias("is_cheap"))
    )
    return by_field.where(~F.col("is_cheap")).isEmpty()


def _rewrite_prefixes_as_patterns(clauses: DataFrame) -> DataFrame:
    """Rewrite a prefix as a wildcard pattern if, counting the start-of-term marker, it fills a persisted n-gram."""
    is_long = F.length("prefix") >= MAX_NGRAM_LENGTH - 1
    pattern = F.when(
        is_long, F.concat(F.regexp_replace("prefix", r"[*?\\]", r"\\$0"), F.lit("*"))
    )
    wildcard = (
        pattern.otherwise(F.col("wildcard"))
        if "wildcard" in clauses.columns
        else pattern
    )
    return clauses.withColumns(
        {"wildcard": wildcard, "prefix": F.when(~is_long, F.col("prefix"))}
    )


def _expand_to_term_clauses(
    clauses: DataFrame, summary: dict, tokens: Terms, patterns: bool
) -> DataFrame:
    """Expand patterns (or prefixes and ranges, if `patterns` is false) to one clause per matching term in the field."""
    predicate_cols = [
        name
        for name in (*_RANGE_PREDICATES, *PATTERN_TESTS, "edits")
        if name in clauses.columns
    ]
    hashed_df = clauses.withColumn(
        "sought", F.unhex(F.md5(F.to_json(F.struct(*FIELD_KEY, *predicate_cols))))
    )
    predicate_id = F.col("sought").alias("test")
    if patterns:
        active_predicates = [name for name in PATTERN_TESTS if summary.get(name)] + [
            "edits"
        ] * bool(summary.get("resembles"))
        matched_terms = passing_terms(
            tokens, hashed_df.select(predicate_id, *FIELD_KEY, *active_predicates)
        )
    else:
        # 0xFF never occurs in UTF-8, so appending it gives an exclusive upper bound for all terms with the prefix.
        prefix_upper_bound = F.concat(F.col("prefix").cast("binary"), F.lit(b"\xff"))
        bounds = F.coalesce("at_least", "prefix"), F.coalesce(
            F.col("below").cast("binary"), prefix_upper_bound
        )
        fields, size = checkpoint_with_size(clauses.select(FIELD_KEY).distinct())
        if fits_broadcast(clauses.sparkSession, size):
            tokens = tokens.join(F.broadcast(fields), FIELD_KEY, "left_semi")
        matched_terms = terms_in_ranges(
            tokens,
            hashed_df.select(predicate_id, *FIELD_KEY, *bounds).toDF(
                "test", *FIELD_KEY, "at_least", "below"
            ),
        )
    source_clauses = broadcast_if_small(
        hashed_df.drop("equals", *predicate_cols), summary["size"]
    )
    return (
        matched_terms.select("test", "term")
        .toDF("sought", "equals")
        .join(source_clauses, "sought")
        .drop("sought")
    )


def _needs_expansion(clauses: DataFrame, patterns: bool) -> Column:
    return _is_pattern(clauses) if patterns else F.col("equals").isNull()


def _resolve_clauses(
    clauses: DataFrame, summary: dict, tokens: Terms, patterns: bool
) -> tuple[DataFrame, dict]:
    """Expand patterns (or prefixes and ranges, if `patterns` is false) and return all clauses with a new summary."""
    is_unresolved = _needs_expansion(clauses, patterns)
    expanded_df = _expand_to_term_clauses(
        clauses.where(is_unresolved), summary, tokens, patterns
    )
    remaining_df = clauses.where(~is_unresolved).drop(*PATTERN_TESTS, "edits")
    return _prepare_clauses(
        remaining_df.unionByName(expanded_df, allowMissingColumns=True)
    )


def _bucket_range_clauses(
    clauses: DataFrame, count: int
) -> tuple[DataFrame, list[str]]:
    """Replicate each range clause per bucket it overlaps. Also return the bucket boundaries, up to `count` sampled bounds."""
    ranges = clauses.select("at_least", "below").dropna("all").collect()
    bounds = sorted(bound for row in ranges for bound in row if bound is not None)
    boundaries = sorted({bounds[i * len(bounds) // count] for i in range(count)})
    first_bucket = bucket_number(F.col("at_least"), boundaries)
    last_bucket = F.when(F.col("below").isNull(), len(boundaries)).otherwise(
        bucket_number(F.col("below"), boundaries, True)
    )
    buckets = F.when(
        first_bucket <= last_bucket,
        F.sequence(first_bucket, last_bucket).cast("array<string>"),
    )
    anchors = F.when(F.col("anchor_length") == _BUCKET, buckets).otherwise(
        F.array("anchor")
    )
    return clauses.withColumn("anchor", F.explode(anchors)), boundaries


def _join_tokens_to_clauses(
    tokens: DataFrame, clauses: DataFrame, summary: dict
) -> DataFrame:
    """Join tokens to clauses on the anchor key, then filter by object type and the residual predicates."""
    term = F.col("term")
    length = F.col("anchor_length")
    anchor = F.when(length == _WHOLE_TOKEN, term).when(length == 0, "")
    if summary["bounds"]:
        clauses, boundaries = _bucket_range_clauses(clauses, summary["borders"])
        anchor = anchor.when(
            length == _BUCKET, bucket_number(term, boundaries).cast("string")
        )
    if summary["anchor_lengths"] == [_WHOLE_TOKEN]:
        tokens = tokens.withColumns(
            {"anchor_length": F.lit(_WHOLE_TOKEN), "anchor": term}
        )
    else:
        # Explode a single-element array to evaluate the anchor once. Spark would otherwise inline it into later filters.
        tokens = tokens.withColumn("anchor_length", F.explode("lengths"))
        tokens = tokens.withColumn(
            "anchor", F.explode(F.array(anchor.otherwise(F.left(term, length))))
        )

    condition = F.col("scope_type").isNull() | (F.col("scope_type") == F.col("type"))
    predicates = (
        term.startswith(F.col("prefix")),
        term >= F.col("at_least"),
        term < F.col("below"),
    )
    for name, predicate in zip(_RANGE_PREDICATES, predicates):
        if summary[name]:
            condition &= F.col(name).isNull() | predicate
    if "regex" in clauses.columns:
        condition &= F.isnull("regex") | (
            term.contains(F.col("infix")) & F.rlike(term, F.col("regex"))
        )
    if not fits_broadcast(tokens.sparkSession, summary["size_in_buckets"]):
        tokens = apply_bloom_filter(tokens, clauses, _ANCHOR_KEY)
    clauses = broadcast_if_small(clauses.drop("equals"), summary["size_in_buckets"])
    return tokens.join(clauses, _ANCHOR_KEY).where(condition)


def _match_clauses_with_summary(
    objects: DataFrame,
    clauses: DataFrame,
    index: SearchIndex | None,
    carried: Sequence[str],
    with_positions: bool,
) -> tuple[DataFrame, dict]:
    null_string = F.lit(None).cast("string")
    missing_cols = {
        name: null_string
        for name in ("field", "equals", *_RANGE_PREDICATES)
        if name not in clauses.columns
    }
    missing_cols |= {
        name: F.lit(value)
        for name, value in _CLAUSE_DEFAULTS.items()
        if name not in clauses.columns
    }
    clauses = clauses.withColumns(missing_cols).fillna(_CLAUSE_DEFAULTS)
    if "field_class" in clauses.columns:
        clauses = expand_field_classes(clauses, objects, index).drop("field_class")
    dictionary = (
        PersistedDictionary(index)
        if index and PersistedDictionary(index).exists
        else None
    )
    clauses, summary = _prepare_clauses(
        _rewrite_prefixes_as_patterns(clauses) if dictionary else clauses
    )
    if not dictionary and _should_skip_dictionary(clauses, summary):
        pattern = F.col("wildcard")
        predicates = {
            "infix": wildcard_infix(pattern),
            "regex": build_wildcard_matchers(pattern)[0],
        }
        clauses = clauses.withColumns(
            {"prefix": F.coalesce("prefix", wildcard_prefix(pattern)), **predicates}
        )
        clauses, summary = _prepare_clauses(clauses.drop("wildcard"))

    def has_patterns() -> bool:
        return any(summary.get(name) for name in PATTERN_TESTS)

    def has_too_many_ranges() -> bool:
        all_exact = set(summary["anchor_lengths"]) <= {_WHOLE_TOKEN}
        return not all_exact and not fits_broadcast(
            objects.sparkSession, summary["size_in_buckets"]
        )

    keep_cols = list(
        dict.fromkeys([*FIELD_KEY, "type", "docid", *carried, "child_pos", "lengths"])
    )
    if index is None:
        # Re-tokenize on each use. Persisting the tokens would take many times the disk space of the objects.
        values = documents.explode_field_values(
            objects, sorted(summary["known_fields"])
        )
        terms = (
            documents.tokenize_value()
            if with_positions
            else F.array_distinct(documents.tokenize_value())
        )

    while (patterns := has_patterns()) or has_too_many_ranges():
        unresolved = clauses.where(_needs_expansion(clauses, patterns))
        if dictionary:
            tokens = dictionary if patterns else dictionary.terms(unresolved)
        elif index is not None:
            tokens = _read_candidate_postings(index, unresolved, summary)
        else:
            tokens = _filter_to_queried_fields(values, unresolved, summary).withColumn(
                "term", F.explode(terms)
            )
        clauses, summary = _resolve_clauses(clauses, summary, tokens, patterns)
    if dictionary and set(summary["anchor_lengths"]) - {_WHOLE_TOKEN} == {_BUCKET}:
        range_terms = dictionary.few_terms_between(
            clauses.where(_needs_expansion(clauses, patterns=False))
        )
        if range_terms is not None:
            clauses, summary = _resolve_clauses(
                clauses, summary, range_terms, patterns=False
            )

    if index is not None:
        tokens = _filter_to_queried_fields(
            _read_candidate_postings(index, clauses, summary), clauses, summary
        )
    elif with_positions:
        tokens = documents.postings(
            _filter_to_queried_fields(values, clauses, summary), terms, keep_cols
        )
    else:
        tokens = _filter_to_queried_fields(values, clauses, summary).select(
            *keep_cols, F.explode(terms).alias("term")
        )
    return _join_tokens_to_clauses(tokens, clauses, summary), summary


def clause_matches(
    objects: DataFrame,
    clauses: DataFrame,
    index: SearchIndex | None = None,
    with_positions: bool = False,
) -> DataFrame:
    """Return one row per matching token and clause, with the columns of both and, optionally, the token's `positions`."""
    return _match_clauses_with_summary(
        objects, clauses, index, ("id", "timestamp"), with_positions
    )[0]


def find_matching_documents(
    objects: DataFrame,
    clauses: DataFrame,
    carried: Sequence[str] = ("id", "timestamp"),
    index: SearchIndex | None = None,
) -> DataFrame:
    """Find the documents that match each search. Duplicates are possible, but all rows of a hit share a partition.

    Returns `search_id`, `skip`, `depth`, `docid`, the object columns named in `carried`, and `child_pos`.
    If an `index` is given, its postings are searched and the objects are not read.
    """
    matches, summary = _match_clauses_with_summary(
        objects, clauses, index, carried, with_positions=False
    )
    doc_cols = ["search_id", "skip", "depth", "docid", *carried, "child_pos"]
    if index is not None or not fits_broadcast(objects.sparkSession, summary["size"]):
        # Several tokens can match the same clause. A bitmask counts distinct clauses without an extra shuffle.
        clause_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.col("clause_no")
        )
        match_count = (
            F.bit_count(F.bit_or(clause_bit))
            if summary["fits_mask"]
            else F.count_distinct("clause_no")
        )
        return (
            matches.repartition("search_id", "docid")
            .groupBy(doc_cols)
            .agg(
                match_count.alias("met"),
                F.max("needed").alias("needed"),
                F.bool_or("forbidden").alias("barred"),
            )
            .where((F.col("met") >= F.col("needed")) & ~F.col("barred"))
            .select(doc_cols)
        )
    if not summary["needs_counting"]:
        return matches.select(doc_cols)

    # A broadcast join keeps each object's rows contiguous, so they can be aggregated without a shuffle.
    def filter_matching_docs(table: pa.Table) -> list[pa.RecordBatch]:
        aggregations = [
            ("clause_no", "count_distinct"),
            ("needed", "max"),
            ("forbidden", "any"),
        ]
        counts = table.group_by(doc_cols, use_threads=False).aggregate(aggregations)
        has_min_matches = pc.field("clause_no_count_distinct") >= pc.field("needed_max")
        return (
            counts.filter(has_min_matches & ~pc.field("forbidden_any"))
            .select(doc_cols)
            .to_batches()
        )

    def count_clauses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            table = pa.concat_tables([*pending, pa.table(batch)])
            is_last_object = pc.equal(table["docid"], batch["docid"][-1])
            pending = [table.filter(is_last_object)]
            yield from filter_matching_docs(table.filter(pc.invert(is_last_object)))
        for table in pending:
            yield from filter_matching_docs(table)

    return matches.select(*doc_cols, *_CLAUSE_DEFAULTS).mapInArrow(
        count_clauses, matches.select(doc_cols).schema.toNullable()
    )


def rank_hits(matches: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate matching documents by object and return each search's requested page, newest first by default.

    Adds `hit_rank` and the exact `total`. All rows of a hit must share a partition. Each task counts
    its hits locally and emits only as many as the page needs.
    """
    ranked_df = top_k_objects_per_group(
        matches.drop("child_pos"), "search_id", order_by or default_sort_order()
    )
    return ranked_df.where(F.col("hit_rank") > F.col("skip"))
