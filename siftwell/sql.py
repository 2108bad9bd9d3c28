"""Shared SQL fragments for the jobs' reference queries.

Many job modules end with equivalent DuckDB queries over the input tables. The queries are simple
enough to verify by inspection, and the tests compare job output against them on small datasets.
"""

NON_BLANK_PATTERN = r"'[^\x00-\x20]'"
TRIM_PATTERN = r"'\A[\x00-\x20]+|[\x00-\x20]+\z'"
_LETTER_OR_DIGIT = r"[\p{L}\p{M}](?:[.:''’·][\p{L}\p{M}])*|\p{N}(?:[,;.'']\p{N})*"


def words(column: str) -> str:
    """Build SQL that tokenizes text. Final sigma is handled first because DuckDB's `lower` lacks that Unicode rule."""
    lowercased = (
        rf"lower(regexp_replace({column}, '(\p{{L}})Σ(\P{{L}}|\z)', '\1ς\2', 'g'))"
    )
    return f"regexp_extract_all({lowercased}, '_*(?:{_LETTER_OR_DIGIT})(?:{_LETTER_OR_DIGIT}|_)*')"


# CTEs for changes, objects, tokens, calls and matches.
COMMON_CTES = rf"""
WITH
valid_changes AS (
    SELECT DISTINCT *, regexp_replace(coalesce(app, 'root'), {TRIM_PATTERN}, '', 'g') AS tenant,
        coalesce(list_count(nstd), 0)::INT AS children
    FROM object_changes
    WHERE tenant <> '' AND id IS NOT NULL AND op IN ('index', 'unindex')
),
last_changes AS (
    SELECT * FROM valid_changes QUALIFY seq = max(seq) OVER (PARTITION BY tenant, id)
),
objects AS (
    SELECT *, coalesce(list_count(nstd), 0)::INT AS children,
        list_filter(tags, lambda t: regexp_matches(t, {NON_BLANK_PATTERN})) AS filled_tags,
        row_number() OVER (ORDER BY coalesce("timestamp", 0) DESC, docid) AS recency
    FROM indexed_objects
),
-- The objects once every last change is applied.
changed_objects AS (
    SELECT * FROM objects ANTI JOIN last_changes USING (tenant, id)
    UNION ALL BY NAME
    SELECT * FROM last_changes WHERE op = 'index'
),
nested AS (
    SELECT * FROM (SELECT *, unnest(nstd) AS child, (generate_subscripts(nstd, 1) - 1)::INT AS child_pos FROM objects)
    WHERE child IS NOT NULL
),
document_fields AS (
    SELECT docid, -1 AS child_pos, unnest(map_entries(MAP {{
        'id': id, 'type': type, 'appid': appid, 'name': name, 'timestamp': "timestamp"::TEXT, 'updated': updated::TEXT,
        'parentid': parentid, 'creatorid': creatorid, 'votes': votes::TEXT, 'email': email, 'groups': "groups",
        'tag': tag, 'latlng': if(contains(latlng, ','), NULL, latlng), 'stored': "stored"::TEXT, 'count': "count"::TEXT,
        'address': address, 'country': country, 'properties.title': properties.title,
        'properties.text': properties.text, 'properties.number': properties.number::TEXT
    }}), recursive := true)
    FROM objects
    UNION ALL
    SELECT docid, -1, 'tags', unnest(filled_tags) FROM objects
    UNION ALL
    SELECT docid, child_pos, unnest(map_entries(MAP {{
        'type': type, 'nstdparentid': id, 'name': child.name,
        'properties.text': child.properties.text, 'properties.number': child.properties.number::TEXT
    }}), recursive := true)
    FROM nested
),
occurrences AS (
    SELECT tenant, id, type, docid, child_pos, field, is_text,
        unnest(terms) AS term, (generate_subscripts(terms, 1) - 1)::INT AS place
    FROM (
        SELECT docid, child_pos, "key" AS field,
            field IN ('stored', 'count', 'address', 'country') OR field LIKE 'properties.%' AS is_text,
            if(is_text, {words('value')}, ["value"]) AS terms
        FROM document_fields WHERE "value" IS NOT NULL
    ) JOIN objects USING (docid)
),
tokens AS (
    SELECT DISTINCT * EXCLUDE (place) FROM occurrences
),
calls AS (
    SELECT * EXCLUDE (type),
        nullif(regexp_replace(coalesce(app, 'root'), {TRIM_PATTERN}, '', 'g'), '') AS tenant,
        if(regexp_matches(type, {NON_BLANK_PATTERN}), type, NULL) AS scope_type,
        regexp_replace(regexp_replace(query_text, {TRIM_PATTERN}, '', 'g'), ' +', ' ', 'g') AS joined_pieces,
        regexp_full_match(joined_pieces, '[\p{{L}}\p{{N}} ]+')
            AND NOT list_has_any(string_split(joined_pieces, ' '), ['AND', 'OR', 'NOT']) AS is_plain,
        if(page_size >= 1, page_size, 30)::BIGINT AS page_length,
        if(page_no BETWEEN 1 AND 1000, page_no, 1) * page_length AS page_end
    FROM saved_searches
),
scoped_tokens AS NOT MATERIALIZED (
    SELECT c.*, t.id, t.docid, t.child_pos, t.field AS token_field, t.is_text, t.term
    FROM calls c JOIN tokens t ON t.tenant = c.tenant AND (c.scope_type IS NULL OR c.scope_type = t.type)
),
term_entries AS (
    SELECT search_id, entry_no, coalesce(entry.number_value::TEXT, entry.text_value) AS wanted,
        if(entry.number_value IS NULL, '', regexp_extract(entry.term_key, '([<>]=?)[\x00-\x20]*\z', 1)) AS sign,
        if(sign = '', entry.term_key, regexp_replace(entry.term_key, '[<>=\s]+\z', '')) AS token_field,
        count(*) OVER (PARTITION BY search_id) AS entries
    FROM (SELECT search_id, unnest(terms) AS entry, generate_subscripts(terms, 1) AS entry_no FROM calls)
    WHERE regexp_matches(entry.term_key, {NON_BLANK_PATTERN}) AND wanted IS NOT NULL
),
term_matches AS (
    SELECT search_id, api, docid, child_pos
    FROM scoped_tokens JOIN term_entries USING (search_id, token_field)
    WHERE api IN ('terms', 'count') AND CASE sign
        WHEN '<' THEN term < wanted WHEN '<=' THEN term <= wanted
        WHEN '>' THEN term > wanted WHEN '>=' THEN term >= wanted ELSE term = wanted END
    GROUP BY search_id, api, docid, child_pos, match_all, entries
    HAVING count(DISTINCT entry_no) = entries OR (api = 'terms' AND match_all IS FALSE)
),
plain_matches AS (
    SELECT DISTINCT search_id, docid, child_pos
    FROM scoped_tokens JOIN (
        SELECT search_id, true AS is_text, unnest({words('query_text')}) AS term FROM calls
        UNION ALL
        SELECT search_id, false, joined_pieces FROM calls
    ) USING (search_id, is_text, term)
    WHERE api = 'query' AND is_plain
)"""

# Ranks and paginates the `hits` CTE, which the enclosing query must define.
HITS_PAGE_SUBQUERY = """(
    SELECT search_id, id, row_number() OVER (PARTITION BY search_id ORDER BY recency) AS hit_rank,
        count(*) OVER (PARTITION BY search_id) AS total, docid
    FROM (SELECT DISTINCT search_id, docid FROM hits) JOIN objects USING (docid) JOIN calls USING (search_id)
    QUALIFY hit_rank > page_end - page_length AND hit_rank <= page_end
)"""
