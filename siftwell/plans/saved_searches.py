"""Batch jobs that each evaluate all saved searches of one type.

Each job converts its searches to clauses, which `operators.matching` joins to the objects' tokens. Unless
noted otherwise, a job returns one row per search and hit on the requested page: `search_id`, the object's
`id`, its `hit_rank` among all hits (newest first), and the exact `total` hit count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.fields import (
    SORT_FIELDS,
    child_count,
    default_sort_order,
    sort_value,
)
from siftwell.functions.segmentation import unicode_words
from siftwell.functions.text import is_filled, is_plain, prefix_or_wildcard, trim_text
from siftwell.operators.calls import resolve_tenant, with_scope_and_pagination
from siftwell.operators.matching import (
    PAGE_COLUMNS,
    SEARCH_COLUMNS,
    find_matching_documents,
    build_plain_clauses,
    rank_hits,
    term_clauses,
)
from siftwell.operators.scaling import (
    fits_broadcast,
    skew_join,
    checkpoint_with_size,
    spread,
)
from siftwell.schema import (
    ID_LOOKUPS_SCHEMA,
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    KEYWORD_NAMES,
    MULTISCRIPT_SEARCHES_SCHEMA,
    MULTISCRIPT_TEXTS_SCHEMA,
    ROOT_DOCUMENT_POS,
    SAVED_SEARCHES_SCHEMA,
)

_FIELD_CLAUSE = r"\A([+-]?)([\p{L}.]+):([\p{L}\p{N}]+)(\*?)\z"


def build_word_clauses(searches: DataFrame) -> DataFrame:
    """Build clauses for plain-text and match-all queries. A lone `*` matches on `id`, which every object has."""
    match_all = searches.where(trim_text("query_text") == "*").select(
        *SEARCH_COLUMNS, F.lit("id").alias("field")
    )
    return build_plain_clauses(searches).unionByName(
        match_all, allowMissingColumns=True
    )


def find_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match any query word in any text field, or the full query in any keyword field. `*` matches all objects."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "query"))
    matches = find_matching_documents(
        spread(objects, "docid"), build_word_clauses(searches)
    )
    return rank_hits(matches).select(PAGE_COLUMNS)


def find_sorted_hits(
    spark: SparkSession,
    data_dir: str,
    sort_by: Sequence[tuple[str, bool]] = (("votes", True), ("name", False)),
) -> DataFrame:
    """Match as in `find_by_words`, but order hits by the `(field, descending)` pairs in `sort_by`.

    Integer fields sort numerically with null as 0; other fields sort as text with null lowest. Unknown
    fields are ignored, and ties are broken by ascending docid.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    sort_keys = {
        f"key_{i}": key for i, key in enumerate(sort_by) if key[0] in SORT_FIELDS
    }
    keyed = spread(objects, "docid").withColumns(
        {name: sort_value(field) for name, (field, _) in sort_keys.items()}
    )
    sort_order = [
        F.desc(name) if descending else F.asc(name)
        for name, (_, descending) in sort_keys.items()
    ]

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "query"))
    matches = find_matching_documents(
        keyed, build_word_clauses(searches), carried=["id", *sort_keys]
    )
    return rank_hits(matches, [*sort_order, F.asc("docid")]).select(PAGE_COLUMNS)


def hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each plain-text search.

    `documents` counts matching documents, `total` counts matching objects, and `child_only` counts
    objects that match only through a child document.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(
        saved_searches.where((F.col("api") == "query") & is_plain("query_text"))
    )
    matches = find_matching_documents(
        spread(objects, "docid"), build_plain_clauses(searches), carried=[]
    )
    hits = matches.groupBy("search_id", "docid").agg(
        F.count_distinct("child_pos").alias("documents"),
        F.min("child_pos").alias("first_document"),
    )
    totals = hits.groupBy("search_id").agg(
        F.sum("documents").alias("documents"),
        F.count("*").alias("total"),
        F.count_if(F.col("first_document") != ROOT_DOCUMENT_POS).alias("child_only"),
    )
    return searches.select("search_id").join(totals, "search_id", "left").fillna(0)


def is_fielded_query(query_col: str) -> Column:
    """Return whether a query consists only of field clauses such as `+field:word` or `-field:prefix*`."""
    return F.forall(
        F.split(trim_text(query_col), " +"), lambda clause: clause.rlike(_FIELD_CLAUSE)
    )


def build_boolean_clauses(searches: DataFrame) -> DataFrame:
    """Parse fielded queries into required (`+`), forbidden (`-`) and optional (unsigned) clauses.

    Optional clauses apply only when the query has no required clause.
    """
    raw_clauses = F.split(trim_text("query_text"), " +")
    required_count = F.size(
        F.filter(raw_clauses, lambda clause: clause.startswith("+"))
    )
    exploded_clauses = searches.where(is_fielded_query("query_text")).select(
        *SEARCH_COLUMNS,
        required_count.alias("required"),
        F.posexplode(raw_clauses).alias("clause_no", "piece"),
    )
    sign, field, value, wildcard = (
        F.regexp_extract("piece", _FIELD_CLAUSE, group) for group in range(1, 5)
    )
    token = F.when(field.isin(*KEYWORD_NAMES), value).otherwise(F.lower(value))
    return exploded_clauses.where((F.col("required") == 0) | (sign != "")).select(
        *SEARCH_COLUMNS,
        "clause_no",
        F.greatest("required", F.lit(1)).alias("needed"),
        (sign == "-").alias("forbidden"),
        field.alias("field"),
        F.when(wildcard == "", token).alias("equals"),
        F.when(wildcard == "*", token).alias("prefix"),
    )


def find_by_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate queries made only of required, optional and forbidden clauses, such as `+type:post -tags:old*`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "query"))
    matches = find_matching_documents(
        spread(objects, "docid"), build_boolean_clauses(searches)
    )
    return rank_hits(matches).select(PAGE_COLUMNS)


def build_nested_clauses(searches: DataFrame) -> DataFrame:
    """Build clauses for `field:text`, where `text` is a plain-text query.

    The field applies only to the first space-separated term; the rest is searched as plain text.
    """
    valid_searches = searches.where(is_filled("field") & is_plain("query_text"))
    query_parts = F.split(trim_text("query_text"), " +", 2)
    token = F.when(F.col("field").isin(*KEYWORD_NAMES), query_parts[0]).otherwise(
        F.lower(query_parts[0])
    )
    field_clauses = valid_searches.select(
        *SEARCH_COLUMNS, "field", token.alias("equals")
    )
    return field_clauses.unionByName(
        build_plain_clauses(valid_searches, F.get(query_parts, 1)),
        allowMissingColumns=True,
    )


def find_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a word in one field of an object or any of its children. Each hit includes its `children` count."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "nested"))
    parents = spread(objects, "docid").withColumn("children", child_count())
    matches = find_matching_documents(
        parents, build_nested_clauses(searches), carried=["id", "timestamp", "children"]
    )
    return rank_hits(matches).select(*PAGE_COLUMNS, "children")


def find_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by exact terms and lexicographic ranges. A single document must match all or any, per `match_all`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "terms"))
    matches = find_matching_documents(spread(objects, "docid"), term_clauses(searches))
    return rank_hits(matches).select(PAGE_COLUMNS)


def bounded_hit_totals(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the `total` hit count and an `over_limit` flag for each term search.

    Callers may only rely on totals up to the limit. All searches share one scan, so early termination
    would save nothing and larger totals are exact too.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "terms"))
    matches = find_matching_documents(
        spread(objects, "docid"), term_clauses(searches), carried=[]
    )
    totals = matches.groupBy("search_id").agg(F.count_distinct("docid").alias("total"))
    all_totals = (
        searches.select("search_id").join(totals, "search_id", "left").fillna(0)
    )
    return all_totals.withColumn("over_limit", F.col("total") > limit)


def count_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `documents` matching all terms of each count query. Child documents are counted separately."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(
        saved_searches.where(F.col("api") == "count")
    ).withColumn("match_all", F.lit(True))
    matches = find_matching_documents(
        spread(objects, "docid"), term_clauses(searches), carried=[]
    )
    counts = (
        matches.distinct().groupBy("search_id").agg(F.count("*").alias("documents"))
    )
    return searches.select("search_id").join(counts, "search_id", "left").fillna(0)


def list_clauses(searches: DataFrame) -> DataFrame:
    """Build one clause per distinct non-null value in `value_list`. At least one must match."""
    values = F.array_distinct(F.array_compact("value_list"))
    return searches.select(*SEARCH_COLUMNS, "field", F.explode(values).alias("equals"))


def find_term_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose field contains any value in the search's list. The list has no size limit."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(
        saved_searches.where(F.col("api") == "in_list")
    )
    matches = find_matching_documents(spread(objects, "docid"), list_clauses(searches))
    return rank_hits(matches).select(PAGE_COLUMNS)


def tag_clauses(searches: DataFrame) -> DataFrame:
    """Build one clause per distinct non-null tag in `value_list`. All must match."""
    tags = F.array_distinct(F.array_compact("value_list"))
    return searches.select(
        *SEARCH_COLUMNS,
        F.lit("tags").alias("field"),
        F.array_size(tags).alias("needed"),
        F.posexplode(tags).alias("clause_no", "equals"),
    )


def find_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that have every tag in the search's list."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "tagged"))
    matches = find_matching_documents(objects, tag_clauses(searches))
    return rank_hits(matches).select(PAGE_COLUMNS)


def prefix_clauses(searches: DataFrame) -> DataFrame:
    """Build a prefix clause from each search's verbatim query text. Blank queries match nothing."""
    return searches.where(is_filled("query_text")).select(
        *SEARCH_COLUMNS, "field", F.col("query_text").alias("prefix")
    )


def find_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose field contains a token starting with the search's prefix."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "prefix"))
    matches = find_matching_documents(
        spread(objects, "docid"), prefix_clauses(searches)
    )
    return rank_hits(matches).select(PAGE_COLUMNS)


def wildcard_clauses(searches: DataFrame) -> DataFrame:
    """Build a wildcard clause from each search's verbatim query text. Blank queries match nothing."""
    pattern = F.col("query_text")
    return searches.where(is_filled(pattern)).select(
        *SEARCH_COLUMNS, "field", *prefix_or_wildcard(pattern)
    )


def find_by_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose field contains a token that fully matches a pattern. Leading wildcards are allowed."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(
        saved_searches.where(F.col("api") == "wildcard")
    )
    matches = find_matching_documents(
        spread(objects, "docid"), wildcard_clauses(searches)
    )
    return rank_hits(matches).select(PAGE_COLUMNS)


def completion_clauses(searches: DataFrame) -> DataFrame:
    """Build wildcard clauses that match `<query_text>*` against the `tag` field of tag objects."""
    overrides = {
        "scope_type": F.lit("tag"),
        "field": F.lit("tag"),
        "query_text": F.concat("query_text", F.lit("*")),
    }
    return wildcard_clauses(
        searches.where(is_filled("query_text")).withColumns(overrides)
    )


def autocomplete_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each saved keyword against its tenant's tag objects. Each hit includes its `tag`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    saved_searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/saved_searches.parquet"
    )

    searches = with_scope_and_pagination(saved_searches.where(F.col("api") == "tags"))
    tag_objects = objects.where(F.col("type") == "tag")
    matches = find_matching_documents(
        tag_objects, completion_clauses(searches), carried=["id", "timestamp", "tag"]
    )
    return rank_hits(matches).select(*PAGE_COLUMNS, "tag")


def find_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all objects requested by each distinct id lookup, ranked newest first within the call.

    Both sides are unbounded, so this uses a shuffle join and relies on adaptive execution to split skewed ids.
    Each call is ranked in a single task, but its hit count is bounded by the number of ids in its row.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    lookups = spark.read.schema(ID_LOOKUPS_SCHEMA).parquet(
        f"{data_dir}/id_lookups.parquet"
    )

    requested_ids = (
        lookups.select("call_id", resolve_tenant("app").alias("tenant"), "ids")
        .dropna(subset=["tenant"])
        .distinct()
        .select("call_id", "tenant", F.explode(F.array_distinct("ids")).alias("id"))
        .where(is_filled("id"))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("call_id").orderBy(*default_sort_order()))
        .cast("bigint")
    )
    return requested_ids.join(objects.hint("merge"), OBJECT_KEY).select(
        "call_id", "id", rank.alias("hit_rank"), "type", "name"
    )


def search_multiscript_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts in any script using full Unicode word segmentation, matching any token or an exact phrase.

    Hits are identified by `docid` instead of `id`. A phrase is joined on its first bigram, which is far
    more selective than one ideograph, then verified with a substring check, so no positions are shuffled.
    Lookups too large to broadcast are first joined to the texts' keys only, then to the candidate texts.
    """
    texts = spark.read.schema(MULTISCRIPT_TEXTS_SCHEMA).parquet(
        f"{data_dir}/multiscript_texts.parquet"
    )
    searches = spark.read.schema(MULTISCRIPT_SEARCHES_SCHEMA).parquet(
        f"{data_dir}/multiscript_searches.parquet"
    )

    # Tokens never contain spaces, so a phrase match is a substring match on the space-joined tokens.
    joined_tokens = F.concat(F.lit(" "), F.array_join("tokens", " "), F.lit(" "))
    bigrams = F.transform(
        "tokens", lambda token, i: F.concat(token, F.lit(" "), F.get("tokens", i + 1))
    )
    is_phrase = F.col("as_phrase") & (F.size("tokens") > 1)
    lookups = (
        with_scope_and_pagination(searches.withColumn("type", F.lit("")))
        .withColumn("tokens", unicode_words("query_text"))
        .withColumn(
            "key",
            F.explode(
                F.when(is_phrase, F.slice(bigrams, 1, 1)).otherwise(
                    F.array_distinct("tokens")
                )
            ),
        )
        .select(
            "search_id",
            "tenant",
            "skip",
            "depth",
            "key",
            F.when(is_phrase, joined_tokens).alias("phrase"),
        )
    )
    lookups, lookups_size = checkpoint_with_size(lookups)
    # Explode a single-element array to tokenize only once. Spark would inline a plain column into later filters.
    tokenized = (
        spread(texts, "docid")
        .withColumn("tokens", F.explode(F.array(unicode_words("text"))))
        .select(
            "tenant",
            "docid",
            "timestamp",
            joined_tokens.alias("spaced"),
            F.array_union("tokens", bigrams).alias("keys"),
        )
    )
    if fits_broadcast(spark, lookups_size):
        candidates = tokenized.withColumn("key", F.explode_outer("keys")).join(
            F.broadcast(lookups), ["tenant", "key"]
        )
    else:
        tokenized = tokenized.checkpoint()
        text_keys = tokenized.select("tenant", "docid", F.explode("keys").alias("key"))
        key_matches = skew_join(
            text_keys, lookups, lookups_size, ["tenant", "key"], spread_by="docid"
        )
        candidates = key_matches.join(tokenized.hint("merge"), "docid")
    matches = (
        candidates.where(
            F.col("phrase").isNull() | F.col("spaced").contains(F.col("phrase"))
        )
        .select("search_id", "skip", "depth", "docid", "timestamp")
        .distinct()
    )
    return rank_hits(matches).select("search_id", "docid", "hit_rank", "total")


# DuckDB reference queries that the tests compare these jobs' results against.

FIND_BY_WORDS_SQL = f"""{sql.COMMON_CTES},
hits AS (
    SELECT search_id, docid FROM plain_matches
    UNION ALL
    SELECT search_id, docid FROM calls JOIN objects USING (tenant)
    WHERE api = 'query' AND joined_pieces = '*' AND (scope_type IS NULL OR scope_type = type)
)
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

FIND_SORTED_HITS_SQL = f"""{sql.COMMON_CTES},
hits AS (
    SELECT search_id, docid FROM plain_matches
    UNION
    SELECT search_id, docid FROM calls JOIN objects USING (tenant)
    WHERE api = 'query' AND joined_pieces = '*' AND (scope_type IS NULL OR scope_type = type)
)
SELECT search_id, id,
    row_number() OVER (PARTITION BY search_id ORDER BY coalesce(votes, 0) DESC, name NULLS FIRST, docid) AS hit_rank,
    count(*) OVER (PARTITION BY search_id) AS total
FROM hits JOIN objects USING (docid) JOIN calls USING (search_id)
QUALIFY hit_rank > page_end - page_length AND hit_rank <= page_end
"""

HIT_TOTALS_SQL = f"""{sql.COMMON_CTES}
SELECT search_id, count(docid) AS documents, count(DISTINCT docid) AS total,
    count(DISTINCT docid) - count(*) FILTER (child_pos = -1) AS child_only
FROM calls LEFT JOIN plain_matches USING (search_id) WHERE api = 'query' AND is_plain GROUP BY search_id
"""

FIND_BY_CLAUSES_SQL = rf"""{sql.COMMON_CTES},
clauses AS (
    SELECT search_id, piece, regexp_extract(piece, '^[+-]?') AS sign,
        regexp_extract(piece, '[\p{{L}}.]+') AS token_field, rtrim(split_part(piece, ':', 2), '*') AS wanted,
        count(*) FILTER (piece LIKE '+%') OVER (PARTITION BY search_id) AS required
    FROM (
        SELECT DISTINCT search_id, unnest(string_split(joined_pieces, ' ')) AS piece FROM calls
        WHERE api = 'query' AND regexp_full_match(joined_pieces || ' ', '([+-]?[\p{{L}}.]+:[\p{{L}}\p{{N}}]+\*? )+')
    )
),
hits AS (
    SELECT search_id, docid FROM scoped_tokens JOIN clauses USING (search_id, token_field)
    WHERE term LIKE if(is_text, lower(wanted), wanted) || if(piece LIKE '%*', '%', '')
    GROUP BY search_id, docid, child_pos, required
    HAVING count(DISTINCT piece) FILTER (sign = '+') = required AND NOT bool_or(sign = '-')
)
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

FIND_NESTED_SQL = f"""{sql.COMMON_CTES},
bound AS (
    SELECT search_id, split_part(joined_pieces, ' ', 1) AS head, regexp_extract(joined_pieces, ' (.*)', 1) AS rest,
        {sql.words('rest')} AS rest_words
    FROM calls WHERE api = 'nested' AND is_plain AND regexp_matches(field, {sql.NON_BLANK_PATTERN})
),
hits AS (
    SELECT search_id, docid FROM scoped_tokens JOIN bound USING (search_id)
    WHERE (token_field = field AND term = if(is_text, lower(head), head))
        OR (rest <> '' AND if(is_text, list_contains(rest_words, term), term = rest))
)
SELECT search_id, id, hit_rank, total, children FROM {sql.HITS_PAGE_SUBQUERY} JOIN objects USING (docid, id)
"""

FIND_BY_TERMS_SQL = f"""{sql.COMMON_CTES},
hits AS (SELECT * FROM term_matches WHERE api = 'terms')
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

BOUNDED_HIT_TOTALS_SQL = f"""{sql.COMMON_CTES}
SELECT search_id, count(DISTINCT docid) AS total, count(DISTINCT docid) > 100 AS over_limit
FROM calls LEFT JOIN term_matches USING (search_id, api) WHERE api = 'terms' GROUP BY search_id
"""

COUNT_BY_TERMS_SQL = f"""{sql.COMMON_CTES}
SELECT search_id, count(docid) AS documents
FROM calls LEFT JOIN term_matches USING (search_id, api) WHERE api = 'count' GROUP BY search_id
"""

FIND_TERM_IN_LIST_SQL = f"""{sql.COMMON_CTES},
hits AS (
    SELECT * FROM scoped_tokens WHERE api = 'in_list' AND token_field = field AND list_contains(value_list, term)
)
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

FIND_TAGGED_SQL = f"""{sql.COMMON_CTES},
hits AS (
    SELECT search_id, docid FROM calls JOIN objects USING (tenant)
    WHERE api = 'tagged' AND (scope_type IS NULL OR scope_type = type)
        AND list_count(value_list) > 0 AND list_has_all(filled_tags, value_list)
)
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

FIND_BY_PREFIX_SQL = f"""{sql.COMMON_CTES},
hits AS (
    SELECT * FROM scoped_tokens
    WHERE api = 'prefix' AND token_field = field
        AND regexp_matches(query_text, {sql.NON_BLANK_PATTERN}) AND starts_with(term, query_text)
)
SELECT search_id, id, hit_rank, total FROM {sql.HITS_PAGE_SUBQUERY}
"""

FIND_BY_IDS_SQL = f"""{sql.COMMON_CTES},
sought AS (
    SELECT DISTINCT call_id, unnest(ids) AS id,
        regexp_replace(coalesce(app, 'root'), {sql.TRIM_PATTERN}, '', 'g') AS tenant
    FROM id_lookups
)
SELECT call_id, id, row_number() OVER (PARTITION BY call_id ORDER BY recency) AS hit_rank, type, name
FROM sought JOIN objects USING (tenant, id) WHERE tenant <> '' AND regexp_matches(id, {sql.NON_BLANK_PATTERN})
"""
