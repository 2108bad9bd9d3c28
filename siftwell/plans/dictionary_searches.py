"""Jobs that run pattern and fuzzy lookups against an index's persisted term dictionary.

Each job builds the index at `index_path` from the input tables if it does not exist, then updates its
dictionary. After that, a batch reads the candidate terms for its patterns and the postings for its hits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.text import is_filled
from siftwell.operators.calls import last_changes, with_scope_and_pagination
from siftwell.operators.dictionary import passing_terms
from siftwell.operators.matching import clause_matches
from siftwell.operators.scaling import broadcast_if_small, checkpoint_with_size
from siftwell.operators.term_keys import FIELD_KEY
from siftwell.plans.saved_searches import prefix_clauses, wildcard_clauses
from siftwell.plans.written_index import index_of_table
from siftwell.schema import OBJECT_CHANGES_SCHEMA, SEARCH_CALLS_SCHEMA
from siftwell.sources.dictionary import PersistedDictionary
from siftwell.sources.index import SearchIndex

_TERM_KEY = [*FIELD_KEY, "term"]


def find_pattern_hits(index: SearchIndex, calls: DataFrame) -> DataFrame:
    """Return all hits for the prefix and wildcard calls: `search_id`, `id` and the sorted matching `terms`."""
    searches = with_scope_and_pagination(calls)
    api = F.col("api")
    prefixes = prefix_clauses(searches.where(api == "prefix"))
    clauses = wildcard_clauses(searches.where(api == "wildcard")).unionByName(
        prefixes, allowMissingColumns=True
    )
    matches = clause_matches(index.objects(), clauses, index)
    return matches.groupBy("search_id", "id").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )


def find_patterns_after_changes(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Apply the recorded changes to an index and its dictionary, then run `find_pattern_hits` on the logged calls.

    The dictionary is updated incrementally with terms from the changes. The job is idempotent.
    """
    changes = spark.read.schema(OBJECT_CHANGES_SCHEMA).parquet(
        f"{data_dir}/object_changes.parquet"
    )
    calls = spark.read.schema(SEARCH_CALLS_SCHEMA).parquet(
        f"{data_dir}/search_calls.parquet"
    )
    index = index_of_table(spark, data_dir, index_path)
    dictionary = PersistedDictionary(index)
    dictionary.update()

    pending, size_bytes = checkpoint_with_size(
        index.not_overtaken(last_changes(changes), changes.agg(F.min("seq")).first()[0])
    )
    if size_bytes:
        index.apply(pending)
        dictionary.update()
    return find_pattern_hits(index, calls)


def tag_spellings(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """List the indexed spelling variants of each `tag` in the logged tag searches, for query expansion.

    A `spelling` is one of the `tenant`'s tags at edit distance `edits`: zero for tags under four characters, at most
    one for four to seven, and at most two otherwise. Rows also count the tag's `calls` and the spelling's `documents`.
    """
    calls = spark.read.schema(SEARCH_CALLS_SCHEMA).parquet(
        f"{data_dir}/search_calls.parquet"
    )
    index = index_of_table(spark, data_dir, index_path)
    dictionary = PersistedDictionary(index)
    dictionary.update()

    tag = F.col("tag")
    max_edits = F.when(F.length(tag) < 4, 0).when(F.length(tag) < 8, 1).otherwise(2)
    fuzzy_queries = (
        with_scope_and_pagination(calls.where(F.col("api") == "tagged"))
        .select("search_id", "tenant", F.explode("value_list").alias("tag"))
        .where(is_filled(tag) & F.col("tenant").isNotNull())
        .groupBy("tenant", tag)
        .agg(F.count_distinct("search_id").alias("calls"))
        .select(F.struct(tag, "calls"), "tenant", F.lit("tags"), tag, max_edits)
        .toDF("test", *FIELD_KEY, "resembles", "edits")
    )
    similar_terms, size_bytes = checkpoint_with_size(
        passing_terms(dictionary, fuzzy_queries)
    )
    # Joining to the postings drops stale terms. Aggregate before the join so a common tag is a single row.
    doc_counts = (
        index.postings(similar_terms.select(_TERM_KEY))
        .where(F.col("field") == "tags")
        .groupBy(_TERM_KEY)
        .count()
    )
    spellings = doc_counts.join(
        broadcast_if_small(similar_terms, size_bytes), _TERM_KEY
    ).select("tenant", "test.*", "term", "distance", "count")
    return spellings.toDF("tenant", "tag", "calls", "spelling", "edits", "documents")


# DuckDB reference queries that the tests compare these jobs against.

_LOGGED_CALLS_CTE = f"""logged AS (
    SELECT * EXCLUDE (type), if(regexp_matches(type, {sql.NON_BLANK_PATTERN}), type, NULL) AS scope_type,
        nullif(regexp_replace(coalesce(app, 'root'), {sql.TRIM_PATTERN}, '', 'g'), '') AS tenant
    FROM search_calls
)"""

FIND_PATTERNS_AFTER_CHANGES_SQL = rf"""
WITH after_changes AS MATERIALIZED (
    {sql.COMMON_CTES}
    SELECT * EXCLUDE (docid, children, filled_tags, recency), row_number() OVER () AS docid FROM changed_objects
)
FROM (WITH indexed_objects AS (FROM after_changes) FROM (
    {sql.COMMON_CTES}, {_LOGGED_CALLS_CTE},
    patterns AS (
        SELECT search_id, tenant, scope_type, field, array_to_string([
            CASE WHEN api = 'wildcard' AND part = '*' THEN '.*' WHEN api = 'wildcard' AND part = '?' THEN '.'
                ELSE printf('\x{{%x}}', unicode(part[-1])) END
            FOR part IN regexp_extract_all(query_text, if(api = 'wildcard', '(?s)\\.|.', '(?s).'))
        ], '') || if(api = 'prefix', '.*', '') AS regex
        FROM logged WHERE api IN ('prefix', 'wildcard') AND regexp_matches(query_text, {sql.NON_BLANK_PATTERN})
    ),
    fitting AS MATERIALIZED (
        FROM (SELECT DISTINCT tenant, field, regex FROM patterns)
        JOIN (SELECT DISTINCT tenant, field, term FROM tokens) USING (tenant, field)
        WHERE regexp_full_match(term, '(?s)' || regex)
    )
    SELECT search_id, id, list_sort(list(DISTINCT term)) AS terms
    FROM patterns JOIN fitting USING (tenant, field, regex) JOIN tokens USING (tenant, field, term)
    WHERE scope_type IS NULL OR scope_type = type GROUP BY ALL
))
"""

# DuckDB computes edit distance on bytes, so each distinct character in a pair is first mapped to a single byte.
TAG_SPELLINGS_SQL = f"""{sql.COMMON_CTES}, {_LOGGED_CALLS_CTE},
asked AS (
    SELECT tenant, tag, count(DISTINCT search_id) AS calls
    FROM (SELECT search_id, tenant, unnest(value_list) AS tag FROM logged WHERE api = 'tagged')
    WHERE regexp_matches(tag, {sql.NON_BLANK_PATTERN}) GROUP BY ALL
),
in_use AS (SELECT tenant, term AS spelling, count(*) AS documents FROM tokens WHERE field = 'tags' GROUP BY ALL),
pairs AS (
    SELECT *, list_distinct(string_split(tag || spelling, '')) AS letters,
        damerau_levenshtein(
            array_to_string([chr(list_position(letters, c)) FOR c IN string_split(tag, '')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN string_split(spelling, '')], '')
        )::INT AS edits
    FROM asked JOIN in_use USING (tenant) WHERE abs(length(tag) - length(spelling)) <= 2
)
SELECT tenant, tag, calls, spelling, edits, documents FROM pairs
WHERE edits <= CASE WHEN length(tag) < 4 THEN 0 WHEN length(tag) < 8 THEN 1 ELSE 2 END
"""
