"""Standalone cross-tenant searches that also return match details: tokens, positions or distances.

The default arguments serve as usage examples. Tokenization is the main cost, so where possible
a job first prefilters the texts with a cheap substring check.
"""

import re
from collections.abc import Mapping, Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import child_count, has_any_token
from siftwell.functions.spelling import MAX_EDITS, edit_distance, passes_edit_prefilter
from siftwell.functions.text import min_phrase_slop, wildcard_to_regex, words
from siftwell.operators.documents import (
    documents,
    explode_field_values,
    tokens,
    tokenize_value,
)
from siftwell.operators.ranking import salted_top_k_per_group
from siftwell.operators.scaling import spread, get_parallelism
from siftwell.schema import (
    CONVERSATIONS_SCHEMA,
    DEFAULT_PAGE_SIZE,
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    PROSE_DOCUMENTS_SCHEMA,
    TEXT,
    TEXT_FIELDS,
    TITLE,
)


class Range(NamedTuple):
    """A range filter on a field. A bound of None leaves that side unbounded."""

    field: str
    low: str | int | None
    high: str | int | None
    with_low: bool = True
    with_high: bool = True

    def holds(self, value: Column, data_type: str) -> Column:
        """Return whether the value is in range, after casting it and the bounds to `data_type`."""
        value, low, high = (
            F.lit(operand).cast(data_type) for operand in (value, self.low, self.high)
        )
        meets_lower_bound = value >= low if self.with_low else value > low
        meets_upper_bound = value <= high if self.with_high else value < high
        return (low.isNull() | meets_lower_bound) & (high.isNull() | meets_upper_bound)


class _TokenSearch(NamedTuple):
    """A predicate on the `term` column for one field. Every matching token contains the substring `infix`."""

    field: str
    test: Column
    infix: str = ""


_PHRASE = ("tamrin", "na", "koshel")
_PATTERN_CLAUSES = (
    "properties.text:VELO*",
    "properties.title:K?sh*L",
    "name:K*",
    "tags:ke?v*",
)
_REGEXES = {TEXT: "(k[ao]sh[ae]l|brund)[a-z]{0,2}", "email": "[a-m][^@]*@.*[.]test"}
_TOKEN_RANGES = {
    "inclusive": Range(TEXT, "tamren", "tamrin"),
    "exclusive": Range(TEXT, "velo", "velorim", with_low=False, with_high=False),
    "open": Range("name", "Z", None),
}
_NUMBER_RANGES = {
    "year": Range("timestamp", 1735689600000, 1767225600000, with_high=False),
    "votes": Range("votes", 10, 250, with_low=False),
}


def range_as_text_and_number(
    spark: SparkSession, data_dir: str, ranges: Mapping[str, Range] = _NUMBER_RANGES
) -> DataFrame:
    """Evaluate ranges on integer fields both lexicographically, as searches do, and numerically."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    range_results = (
        F.struct(
            F.lit(name).alias("range_name"),
            F.col(bounds.field).cast("bigint").alias("value"),
            bounds.holds(F.col(bounds.field), "string").alias("by_text"),
            bounds.holds(F.col(bounds.field), "bigint").alias("by_number"),
        )
        for name, bounds in ranges.items()
    )
    return (
        objects.select(*OBJECT_KEY, F.inline(F.array(*range_results)))
        .where(F.col("by_text") | F.col("by_number"))
        .select("range_name", *OBJECT_KEY, "value", "by_text", "by_number")
    )


def _find_matching_terms(
    objects: DataFrame, searches: Mapping[str, _TokenSearch]
) -> DataFrame:
    """Return the sorted, distinct matching `terms` for each named `search` and object, in a single scan."""
    prefilter, match_labels = F.lit(False), []
    for name, (field, predicate, infix) in searches.items():
        in_field = F.col("field") == field
        may_match = (
            F.lower("value").contains(infix)
            if infix and field in TEXT_FIELDS
            else F.lit(True)
        )
        prefilter |= in_field & may_match
        match_labels.append(F.when(in_field & predicate, name))
    return (
        explode_field_values(
            objects, sorted({search.field for search in searches.values()})
        )
        .where(prefilter)
        .withColumn("term", F.explode(F.array_distinct(tokenize_value())))
        .withColumn("search", F.explode(F.array(*match_labels)))
        .where(F.col("search").isNotNull())
        .groupBy("search", *OBJECT_KEY, "docid")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
        .drop("docid")
    )


def token_range_search(
    spark: SparkSession, data_dir: str, ranges: Mapping[str, Range] = _TOKEN_RANGES
) -> DataFrame:
    """For each lexicographic range, return the objects with a token in range and their matching tokens."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    searches = {}
    for name, bounds in ranges.items():
        common_prefix = commonprefix([str(bounds.low or ""), str(bounds.high or "")])
        searches[name] = _TokenSearch(
            bounds.field, bounds.holds(F.col("term"), "string"), common_prefix
        )
    return _find_matching_terms(spread(objects, "docid"), searches).withColumnRenamed(
        "search", "range_name"
    )


def fielded_pattern_search(
    spark: SparkSession, data_dir: str, clauses: Sequence[str] = _PATTERN_CLAUSES
) -> DataFrame:
    """Find the objects with a token matching each `field:pattern`. Only keyword fields are case-sensitive."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    searches = {}
    for clause in clauses:
        field, pattern = clause.split(":", 1)
        pattern = pattern.lower() if field in TEXT_FIELDS else pattern
        longest_literal = max(re.split(r"(?s)\\.?|[*?]", pattern), key=len)
        is_match = F.col("term").contains(longest_literal) & F.rlike(
            "term", wildcard_to_regex(F.lit(pattern))
        )
        searches[clause] = _TokenSearch(field, is_match, longest_literal)
    return _find_matching_terms(spread(objects, "docid"), searches).withColumnRenamed(
        "search", "clause"
    )


def regex_search(
    spark: SparkSession, data_dir: str, regexes: Mapping[str, str] = _REGEXES
) -> DataFrame:
    """Find the objects with a token that fully matches the regular expression given for its field."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    searches = {
        field: _TokenSearch(field, F.col("term").rlike(rf"(?s)\A(?:{regex})\z"))
        for field, regex in regexes.items()
    }
    return _find_matching_terms(spread(objects, "docid"), searches).withColumnRenamed(
        "search", "field"
    )


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews, and posts without an excluded tag, whose text contains either of two words but not a third.

    A single document must satisfy the whole condition. `documents` counts each object's matching documents.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    kind_filter = has_any_token("name", "review") | (
        has_any_token("type", "post") & ~has_any_token("tags", "zubrel")
    )
    text_filter = has_any_token(TEXT, "velora", "brundi") & ~has_any_token(
        TEXT, "salvek"
    )
    return (
        documents(spread(objects, "docid"))
        .where(kind_filter & text_filter)
        .groupBy(*OBJECT_KEY, "docid", "type")
        .agg(F.count("*").cast("int").alias("documents"))
        .drop("docid")
    )


def same_child_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parents of a review or note that has a number and one of two words, all in the same child."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    children = objects.select(
        *OBJECT_KEY,
        "type",
        child_count().alias("children"),
        F.posexplode("nstd").alias("child_pos", "doc"),
    )
    child_filter = (
        F.col("doc.name").isin("review", "note")
        & F.col("doc.properties.number").isNotNull()
    )
    return (
        children.where(child_filter & has_any_token(TEXT, "tamrin", "koshel"))
        .groupBy(*OBJECT_KEY, "type", "children")
        .agg(
            F.count("*").cast("int").alias("matching"),
            F.min("child_pos").alias("first_pos"),
        )
    )


def find_phrase_positions(text_tokens: Column, phrase: Column) -> Column:
    """Return the zero-based start positions of exact phrase matches."""

    def find_start_positions(tokens: Column) -> Column:
        def position_if_match(word: Column, pos: Column) -> Column:
            return F.when(
                (word == F.get(phrase, 0))
                & (F.slice(tokens, pos + 1, F.size(phrase)) == phrase),
                pos,
            )

        return F.array_compact(F.transform(tokens, position_if_match))

    # Bind the tokens to a lambda argument so the text is tokenized once rather than once per word.
    return F.transform(F.array(text_tokens), find_start_positions)[0]


def phrase_search(
    spark: SparkSession, data_dir: str, phrase: Sequence[str] = _PHRASE
) -> DataFrame:
    """Find an exact lowercase phrase in titles and texts, returning its occurrence count and first position."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    texts = explode_field_values(spread(objects, "docid"), [TITLE, TEXT])
    for word in sorted(phrase, key=len, reverse=True):
        texts = texts.where(F.lower("value").contains(word))
    return (
        texts.withColumn(
            "start",
            F.explode(find_phrase_positions(words("value"), F.lit(list(phrase)))),
        )
        .groupBy(*OBJECT_KEY, "docid", "child_pos", "field")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.min("start").alias("first_position"),
        )
        .drop("docid")
    )


def proximity_search(
    spark: SparkSession,
    data_dir: str,
    phrase: Sequence[str] = _PHRASE,
    max_slop: int = 4,
) -> DataFrame:
    """Find the objects whose text matches the phrase within `max_slop`, with the minimum `slop` for each."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    texts = explode_field_values(spread(objects, "docid"), [TEXT])
    for word in sorted(phrase, key=len, reverse=True):
        texts = texts.where(F.lower("value").contains(word))
    slop = min_phrase_slop(words("value"), F.lit(list(phrase)), F.lit(max_slop))
    return (
        texts.groupBy(*OBJECT_KEY, "docid")
        .agg(F.min(slop).alias("slop"))
        .where(F.col("slop").isNotNull())
        .drop("docid")
    )


def fuzzy_search(
    spark: SparkSession,
    data_dir: str,
    query_words: Sequence[str] = ("velora", "tamrin"),
) -> DataFrame:
    """For each query word, find the objects whose text contains a term within an edit distance of two.

    Each hit has the minimum distance (`edits`), the closest term (`best_term`) and the matching term count (`terms`).
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    # An edit adds at most one character and removes at most one, which cheaply filters out most terms.
    term, candidates = F.col("term"), []
    for word in query_words:
        char_class = "".join(f"\\x{{{ord(char):x}}}" for char in word or " ")
        has_few_extra_chars = term.rlike(
            rf"\A[{char_class}]*+(?:[^{char_class}][{char_class}]*+){{0,{MAX_EDITS}}}+\z"
        )
        num_missing = sum(
            ((~term.contains(char)).cast("int") for char in sorted(set(word))), F.lit(0)
        )
        candidates.append(
            F.when(
                has_few_extra_chars
                & (num_missing <= MAX_EDITS)
                & passes_edit_prefilter(term, F.lit(word)),
                word,
            )
        )
    candidate_pairs = (
        tokens(spread(objects, "docid"), [TEXT])
        .withColumn("query_word", F.explode(F.array(*candidates)))
        .where(F.col("query_word").isNotNull())
        .select("query_word", *OBJECT_KEY, "docid", "term")
        .distinct()
        .withColumn("edits", edit_distance(term, F.col("query_word")))
    )
    fuzzy_match = F.when(F.col("edits").isNotNull(), F.struct("edits", "term"))
    return (
        candidate_pairs.groupBy("query_word", *OBJECT_KEY, "docid")
        .agg(
            F.min(fuzzy_match).alias("best"),
            F.count("edits").cast("int").alias("terms"),
        )
        .where(F.col("terms") > 0)
        .select(
            "query_word",
            *OBJECT_KEY,
            "best.edits",
            F.col("best.term").alias("best_term"),
            "terms",
        )
    )


def search_long_documents(
    spark: SparkSession,
    data_dir: str,
    any_of: Sequence[str] = ("thtion", "ering", "heoron"),
    lang: str = "en",
    page_no: int = 2,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the prose documents in `lang` that contain any of the words, longest first."""
    prose_docs = spark.read.schema(PROSE_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )

    prefilter = F.lit(False)
    for word in any_of:
        prefilter |= F.lower("text").contains(word)
    has_word = prefilter & F.arrays_overlap(words("text"), F.lit(list(any_of)))
    # Spark would push a plain filter below the repartition; filtering on an exploded column prevents that.
    hits = (
        spread(prose_docs.where(F.col("lang") == lang), "doc_id")
        .withColumn("is_hit", F.explode(F.array(has_word)))
        .where(F.col("is_hit"))
        .withColumns(
            {
                "depth": F.lit(page_no * page_size),
                "shard": F.pmod(F.hash("doc_id"), F.lit(get_parallelism(spark))),
            }
        )
    )
    ranked = salted_top_k_per_group(
        hits, ["lang"], [F.coalesce("n_chars", F.lit(0)).desc(), "doc_id"]
    )
    page = ranked.where(F.col("hit_rank") > (page_no - 1) * page_size)
    return page.select("doc_id", "hit_rank", "source", "n_chars", "total")


def search_conversations(
    spark: SparkSession,
    data_dir: str,
    all_of: Sequence[str] = ("thble", "the"),
    role: str = "assistant",
) -> DataFrame:
    """Find the conversations in which a single turn of the given role contains all the words."""
    turns = spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )

    prefilter = F.col("role") == role
    for word in all_of:
        prefilter &= F.lower("text").contains(word)
    matches = F.when(
        prefilter, F.size(F.array_except(F.lit(list(all_of)), words("text"))) == 0
    )
    return (
        turns.select("conv_id", "turn", matches.alias("matches"))
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("children"),
            F.count_if("matches").alias("matching"),
            F.min(F.when(F.col("matches"), F.col("turn"))).alias("first_turn"),
        )
        .where(F.col("matching") > 0)
    )


# DuckDB reference queries that the tests use to verify these jobs.

RANGE_AS_TEXT_AND_NUMBER_SQL = f"""{sql.COMMON_CTES},
tested AS (
    SELECT 'year' AS range_name, tenant, id, "timestamp" AS "value",
        "timestamp"::TEXT >= '1735689600000' AND "timestamp"::TEXT < '1767225600000' AS by_text,
        "timestamp" >= 1735689600000 AND "timestamp" < 1767225600000 AS by_number
    FROM objects
    UNION ALL
    SELECT 'votes', tenant, id, votes, votes::TEXT > '10'
        AND votes::TEXT <= '250', votes > 10 AND votes <= 250 FROM objects
)
SELECT * FROM tested WHERE by_text OR by_number
"""

TOKEN_RANGE_SEARCH_SQL = f"""{sql.COMMON_CTES}
SELECT CASE
        WHEN field = 'properties.text' AND term BETWEEN 'tamren' AND 'tamrin' THEN 'inclusive'
        WHEN field = 'properties.text' AND term > 'velo' AND term < 'velorim' THEN 'exclusive'
        WHEN field = 'name' AND term >= 'Z' THEN 'open'
    END AS range_name, tenant, id, list_sort(list(DISTINCT term)) AS terms
FROM tokens WHERE range_name IS NOT NULL GROUP BY ALL
"""

FIELDED_PATTERN_SEARCH_SQL = f"""{sql.COMMON_CTES}
SELECT CASE
        WHEN field = 'properties.text' AND term LIKE 'velo%' THEN 'properties.text:VELO*'
        WHEN field = 'properties.title' AND term LIKE 'k_sh%l' THEN 'properties.title:K?sh*L'
        WHEN field = 'name' AND term LIKE 'K%' THEN 'name:K*'
        WHEN field = 'tags' AND term LIKE 'ke_v%' THEN 'tags:ke?v*'
    END AS clause, tenant, id, list_sort(list(DISTINCT term)) AS terms
FROM tokens WHERE clause IS NOT NULL GROUP BY ALL
"""

REGEX_SEARCH_SQL = f"""{sql.COMMON_CTES}
SELECT field, tenant, id, list_sort(list(DISTINCT term)) AS terms FROM tokens
WHERE (field = 'properties.text' AND regexp_full_match(term, '(k[ao]sh[ae]l|brund)[a-z]{{0,2}}'))
    OR (field = 'email' AND regexp_full_match(term, '(?s)[a-m][^@]*@.*[.]test'))
GROUP BY ALL
"""

BOOLEAN_SEARCH_SQL = f"""{sql.COMMON_CTES},
held AS (
    SELECT tenant, id, type, list(field || ':' || term) AS pairs FROM tokens GROUP BY tenant, id, type, child_pos
)
SELECT tenant, id, type, count(*)::INT AS documents FROM held
WHERE list_has_any(pairs, ['properties.text:velora', 'properties.text:brundi'])
    AND NOT list_contains(pairs, 'properties.text:salvek')
    AND (list_contains(pairs, 'name:review') OR (type = 'post' AND NOT list_contains(pairs, 'tags:zubrel')))
GROUP BY ALL
"""

SAME_CHILD_SEARCH_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, id, type, children, count(*)::INT AS matching, min(child_pos) AS first_pos FROM nested
WHERE child.name IN ('review', 'note') AND child.properties.number IS NOT NULL
    AND list_has_any({sql.words('child.properties.text')}, ['tamrin', 'koshel'])
GROUP BY ALL
"""

PHRASE_SEARCH_SQL = f"""{sql.COMMON_CTES},
starts AS (
    SELECT tenant, id, child_pos, field, place + 1 - list_position(['tamrin', 'na', 'koshel'], term) AS phrase_start
    FROM occurrences WHERE field IN ('properties.title', 'properties.text') AND term IN ('tamrin', 'na', 'koshel')
    GROUP BY ALL HAVING count(*) = 3
)
SELECT tenant, id, child_pos, field, count(*)::INT AS occurrences, min(phrase_start)::INT AS first_position
FROM starts GROUP BY ALL
"""

PROXIMITY_SEARCH_SQL = f"""{sql.COMMON_CTES},
text_words AS (SELECT * FROM occurrences WHERE field = 'properties.text')
SELECT tenant, id, min(greatest(a.place, b.place - 1, c.place - 2) - least(a.place, b.place - 1, c.place - 2)) AS slop
FROM text_words a JOIN text_words b USING (tenant, id, child_pos) JOIN text_words c USING (tenant, id, child_pos)
WHERE a.term = 'tamrin' AND b.term = 'na' AND c.term = 'koshel' GROUP BY tenant, id HAVING slop <= 4
"""

SEARCH_LONG_DOCUMENTS_SQL = f"""
SELECT doc_id, row_number() OVER (ORDER BY coalesce(n_chars, 0) DESC, doc_id) AS hit_rank, source, n_chars,
    count(*) OVER () AS total
FROM documents WHERE lang = 'en' AND list_has_any({sql.words('text')}, ['thtion', 'ering', 'heoron'])
QUALIFY hit_rank BETWEEN 31 AND 60
"""

SEARCH_CONVERSATIONS_SQL = f"""
WITH tested AS (
    SELECT *, role = 'assistant' AND list_has_all({sql.words('text')}, ['thble', 'the']) AS is_match
    FROM conversations
)
SELECT conv_id, count(*) AS children, count(*) FILTER (is_match) AS matching, min(turn) FILTER (is_match) AS first_turn
FROM tested GROUP BY conv_id HAVING matching > 0
"""
