"""The object model: its columns, searchable field categories and input table schemas."""

DEFAULT_TENANT = "root"
DEFAULT_PAGE_SIZE = 30
MAX_PAGE_NO = 1000

# An id is unique only within its tenant.
OBJECT_KEY = ["tenant", "id"]

# The child_pos of an object's root document. Child positions start at 0.
ROOT_DOCUMENT_POS = -1

OBJECT_TYPES = {
    "id": "string",
    "type": "string",
    "appid": "string",
    "name": "string",
    "timestamp": "bigint",
    "updated": "bigint",
    "parentid": "string",
    "creatorid": "string",
    "votes": "int",
    "tags": "array<string>",
    "stored": "boolean",
    "email": "string",
    "groups": "string",
    "tag": "string",
    "count": "int",
    "address": "string",
    "country": "string",
    "latlng": "string",
    "properties": "struct<title:string,text:string,number:bigint>",
    "nstd": "array<struct<id:string,name:string,properties:struct<text:string,number:bigint>>>",
}
OBJECT_COLUMNS = list(OBJECT_TYPES)

TITLE = "properties.title"
TEXT = "properties.text"
NUMBER = "properties.number"

# A field with one of these names is a keyword field: its whole value is one case-sensitive token.
# All others are text fields, whose values are tokenized into lowercase words.
KEYWORD_NAMES = tuple(
    "id type appid name timestamp updated parentid creatorid votes tags email groups tag latlng nstdparentid "
    "key password identifier token".split()
)

# The keyword and text fields of fixed-schema objects. Free-form objects can have arbitrary fields.
KEYWORD_FIELDS = (
    *(name for name in OBJECT_COLUMNS if name in KEYWORD_NAMES),
    "nstdparentid",
)
TEXT_FIELDS = ("stored", "count", "address", "country", TITLE, TEXT, NUMBER)
ALL_FIELDS = TEXT_FIELDS + KEYWORD_FIELDS

# The only fields available in a nested child document.
CHILD_FIELDS = ("name", TEXT, NUMBER, "type", "nstdparentid")

# Fields that sort numerically. All others sort lexicographically.
INTEGER_FIELDS = ("timestamp", "updated", "votes", "count", NUMBER)

_OBJECT_DDL = ", ".join(
    f"`{name}` {data_type}" for name, data_type in OBJECT_TYPES.items()
)
_TERMS_DDL = "terms array<struct<term_key:string,text_value:string,number_value:bigint>>, match_all boolean"

# A free-form object stores its source JSON, its flattened fields, and the same for each of its children.
_FIELDS_TYPE = "array<struct<field:string,kind:string,text_value:string,number_value:double,elements:array<string>>>"
FREE_FORM_CONTENT_SCHEMA = f"source string, fields {_FIELDS_TYPE}, children array<struct<source:string,fields:{_FIELDS_TYPE}>>"
FREE_FORM_COLUMNS = ["source", "fields", "children"]

INDEXED_OBJECTS_SCHEMA = f"docid bigint, tenant string, {_OBJECT_DDL}"
STORE_OBJECTS_SCHEMA = f"tenant string, {_OBJECT_DDL}"
OBJECT_CHANGES_SCHEMA = (
    f"seq bigint, op string, app string, arrived_at timestamp_ntz, {_OBJECT_DDL}"
)
JSON_UPLOADS_SCHEMA = (
    "upload_id bigint, app string, arrived_at timestamp_ntz, body string"
)
ID_LOOKUPS_SCHEMA = (
    "call_id bigint, app string, called_at timestamp_ntz, ids array<string>"
)
APPS_SCHEMA = (
    "tenant string, title string, created_at timestamp_ntz, deleted_at timestamp_ntz"
)
SAVED_SEARCHES_SCHEMA = (
    "search_id bigint, api string, app string, type string, field string, query_text string, "
    f"value_list array<string>, {_TERMS_DDL}, exclude_id string, lat double, lng double, radius_km int, "
    "page_no int, page_size int"
)
SORTED_SEARCHES_SCHEMA = (
    f"{SAVED_SEARCHES_SCHEMA}, sortby string, descending boolean, last_key bigint"
)
SEARCH_CALLS_SCHEMA = f"{SORTED_SEARCHES_SCHEMA}, called_at timestamp_ntz"
MULTISCRIPT_TEXTS_SCHEMA = "docid bigint, tenant string, timestamp bigint, text string"
MULTISCRIPT_SEARCHES_SCHEMA = "search_id bigint, app string, query_text string, as_phrase boolean, page_no int, page_size int"
PAGE_REQUESTS_SCHEMA = (
    "request_id bigint, app string, type string, sortby string, descending boolean, "
    "page_no int, page_size int, last_key bigint"
)
PURGE_RULES_SCHEMA = f"rule_id bigint, app string, {_TERMS_DDL}"
PROSE_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SAMPLE_TEXTS_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Input schemas by table name. Each table is a Parquet file or directory called NAME.parquet.
TABLE_SCHEMAS = {
    "indexed_objects": INDEXED_OBJECTS_SCHEMA,
    "store_objects": STORE_OBJECTS_SCHEMA,
    "object_changes": OBJECT_CHANGES_SCHEMA,
    "json_uploads": JSON_UPLOADS_SCHEMA,
    "id_lookups": ID_LOOKUPS_SCHEMA,
    "apps": APPS_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
    "search_calls": SEARCH_CALLS_SCHEMA,
    "upload_searches": SORTED_SEARCHES_SCHEMA,
    "multiscript_texts": MULTISCRIPT_TEXTS_SCHEMA,
    "multiscript_searches": MULTISCRIPT_SEARCHES_SCHEMA,
    "page_requests": PAGE_REQUESTS_SCHEMA,
    "purge_rules": PURGE_RULES_SCHEMA,
    "documents": PROSE_DOCUMENTS_SCHEMA,
    "benchmark": SAMPLE_TEXTS_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}
