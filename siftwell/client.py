"""Python client for individual search and write requests, scoped to one app.

Each request builds a single-row batch and runs it through the same joins as the batch jobs.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from siftwell.functions.fields import (
    DOCID_FIELD,
    SORT_FIELDS,
    list_sort_key,
    sort_value,
)
from siftwell.functions.text import TRIM_CHARS, is_filled
from siftwell.operators.calls import resolve_tenant_name, with_scope_and_pagination
from siftwell.operators.documents import documents
from siftwell.operators.matching import find_matching_documents, term_clauses
from siftwell.operators.ranking import with_new_docids
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    checkpoint_with_size,
)
from siftwell.plans.geography import objects_in_circles
from siftwell.plans.json_uploads import check_field_kinds, get_field_entry
from siftwell.plans.listings import parse_sort_keys
from siftwell.plans.maintenance import find_objects_to_purge
from siftwell.plans.query_strings import query_documents, read_query
from siftwell.plans.saved_searches import (
    completion_clauses,
    list_clauses,
    prefix_clauses,
    tag_clauses,
    wildcard_clauses,
)
from siftwell.plans.similarity import similar_clauses
from siftwell.schema import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_TENANT,
    FREE_FORM_CONTENT_SCHEMA,
    OBJECT_KEY,
    MAX_PAGE_NO,
    OBJECT_COLUMNS,
    ROOT_DOCUMENT_POS,
    PURGE_RULES_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    STORE_OBJECTS_SCHEMA,
)
from siftwell.sources.index import COMPACT_EVERY, FOLD_FROM_SHARE, SearchIndex
from siftwell.sources.uploads import parse_body

Terms = Mapping[str, str | int | bool | None]


def is_valid_query(text: str | None) -> bool:
    """Return whether a query string parses. Blank text, leading wildcards and syntax errors are invalid."""
    return "problem" not in read_query((text or "").strip(TRIM_CHARS))


def _is_blank(text: str | None) -> bool:
    return not (text or "").strip(TRIM_CHARS)


def _to_token(value: object) -> str | None:
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def _build_term_entries(terms: Terms | None) -> list[dict]:
    return [
        {
            "term_key": key,
            "text_value": _to_token(value),
            "number_value": value if type(value) is int else None,
        }
        for key, value in (terms or {}).items()
    ]


def _conform_to_type(value: object, data_type: DataType) -> object:
    """Conform a value to a Spark type, dropping unknown fields and replacing incompatible values with None."""
    if isinstance(data_type, StructType) and isinstance(value, Mapping):
        return {
            key: _conform_to_type(item, data_type[key].dataType)
            for key, item in value.items()
            if key in data_type.names
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_conform_to_type(element, data_type.elementType) for element in value]
    if type(value) is int:
        return (
            value
            if value.bit_length()
            < {"int": 32, "bigint": 64}.get(data_type.simpleString(), 0)
            else None
        )
    return (
        value
        if {str: "string", bool: "boolean"}.get(type(value)) == data_type.simpleString()
        else None
    )


@dataclass(frozen=True)
class Page:
    """Pagination and sort options.

    Attributes:
        number: page number, from 1 to 1000. Out-of-range values select the first page.
        size: hits per page.
        sort_by: a field, '_docid', or a list such as 'type:asc,votes:desc'. Defaults to the timestamp.
        descending: sort direction for a single sort field or for keyset pagination.
        after: docid cursor for keyset pagination, used only on the first page. Sorts by docid and ignores `sort_by`.
    """

    number: int = 1
    size: int = DEFAULT_PAGE_SIZE
    sort_by: str | None = None
    descending: bool = True
    after: int | None = None


@dataclass(frozen=True)
class Hits:
    """Search results: `objects` holds the distinct, unordered hits and `searched` holds all objects in scope."""

    objects: DataFrame
    searched: DataFrame

    def total(self) -> int:
        """Return the exact number of hits."""
        return self.objects.count()

    def page(self, page: Page = Page(), store: DataFrame | None = None) -> DataFrame:
        """Return one sorted page of hits. The last hit's `docid` is the cursor for the next page.

        If `store` (the system of record) is given, refresh the hits from it and add an `origin` column.
        """
        hits, docid = self.objects, F.col("docid")
        if page.after is not None and page.number <= 1:
            cursor_exists = self.searched.where(docid == page.after).exists()
            hits = hits.where(
                cursor_exists
                & (docid < page.after if page.descending else docid > page.after)
            )
            page = replace(page, sort_by=DOCID_FIELD)

        sort_columns, order = {}, []
        sort_keys = parse_sort_keys(F.lit(page.sort_by or ""), F.lit(page.descending))
        for key in hits.sparkSession.range(1).select(sort_keys).first()[0]:
            for value in self._sort_values(key.field):
                name = f"sort_{len(order)}"
                sort_columns[name] = value
                order.append(F.desc(name) if key.descending else F.asc(name))
        offset = (page.number - 1) * page.size if 1 <= page.number <= MAX_PAGE_NO else 0
        page_hits = (
            hits.withColumns(sort_columns)
            .orderBy(*order, docid)
            .offset(offset)
            .limit(page.size)
        )

        if store is not None:
            value_columns = [name for name in OBJECT_COLUMNS if name != "id"]
            store_rows = store.join(
                checkpoint_for_join(page_hits.select(OBJECT_KEY)),
                OBJECT_KEY,
                "left_semi",
            )
            in_store = F.col("recorded").isNotNull()
            expected_in_store = (F.col("appid") == F.col("tenant")) & F.col("stored")
            page_hits = (
                page_hits.join(
                    store_rows.select(
                        *OBJECT_KEY, F.struct(*value_columns).alias("recorded")
                    ),
                    OBJECT_KEY,
                    "left",
                )
                .withColumn(
                    "origin",
                    F.when(in_store, "store")
                    .when(expected_in_store, "orphan")
                    .otherwise("index"),
                )
                .withColumns(
                    {
                        c: F.when(in_store, F.col("recorded")[c]).otherwise(F.col(c))
                        for c in value_columns
                    }
                )
                .orderBy(*order, docid)
            )
        return page_hits.drop("recorded", *sort_columns)

    def _sort_values(self, field: str) -> list[Column]:
        """Return a field's sort expressions. Unknown fields have no effect; free-form fields may be numeric or text."""
        if "fields" not in self.objects.columns or field == DOCID_FIELD:
            return [sort_value(field)] if field in SORT_FIELDS else []
        entry = get_field_entry(field)
        text = F.coalesce(entry["text_value"], list_sort_key(entry["elements"]))
        return [
            F.coalesce(entry["number_value"], F.lit(0.0)),
            F.when(entry["number_value"].isNull(), text),
        ]


class Searcher:
    """Searches one app's objects in a persisted index or a DataFrame. A blank object type matches all types."""

    def __init__(
        self,
        source: SearchIndex | DataFrame,
        app: str | None = None,
        default_tenant: str = DEFAULT_TENANT,
    ):
        self.tenant = resolve_tenant_name(app, default_tenant)
        is_index = isinstance(source, SearchIndex)
        self.objects = (source.objects() if is_index else source).where(
            F.col("tenant") == F.lit(self.tenant)
        )
        # Copy the index to pin it to the same release as `self.objects`.
        self.index = copy(source) if is_index and source.has_postings else None

    def find_by_id(self, object_id: str | None) -> Hits:
        """Find an object by id, regardless of type."""
        return self.find_by_ids([object_id])

    def find_by_ids(self, ids: Sequence[str | None] | None) -> Hits:
        """Find objects by id, ignoring blank ids."""
        if self.index is None:
            return Hits(
                self.objects.where(F.col("id").isin(list(ids or [])) & is_filled("id")),
                self.objects,
            )
        keys = self._search(None, value_list=list(ids or [])).select(
            "tenant", F.explode("value_list").alias("id")
        )
        return Hits(
            self.index.objects_by_key(keys.where(is_filled("id"))), self.objects
        )

    def find_query(self, object_type: str | None, query: str | None) -> Hits:
        """Search by query string (see `plans.query_strings` for the syntax). An invalid query matches everything."""
        return self._hits(
            query_documents(
                self.objects, self._search(object_type, query_text=query), self.index
            )
        )

    def find_nested(
        self, object_type: str | None, field: str | None, query: str | None
    ) -> Hits:
        """Run the query `field:query`. As with all searches, nested children are included."""
        return self.find_query(
            object_type,
            None if _is_blank(field) or _is_blank(query) else f"{field}:{query}",
        )

    def find_terms(
        self, object_type: str | None, terms: Terms | None, match_all: bool = True
    ) -> Hits:
        """Find objects by exact field values. A key such as 'votes >=' with an integer is a lexicographic range."""
        return self._find(
            term_clauses,
            object_type,
            terms=_build_term_entries(terms),
            match_all=match_all,
        )

    def find_term_in_list(
        self, object_type: str | None, field: str | None, values: Sequence | None
    ) -> Hits:
        """Find objects whose field contains any of the given values."""
        return self._find(
            list_clauses,
            object_type,
            field=field,
            value_list=list(map(_to_token, values or [])),
        )

    def find_prefix(
        self, object_type: str | None, field: str | None, prefix: str | None
    ) -> Hits:
        """Find objects whose field contains a token starting with the prefix."""
        return self._find(prefix_clauses, object_type, field=field, query_text=prefix)

    def find_wildcard(
        self, object_type: str | None, field: str | None, pattern: str | None
    ) -> Hits:
        """Find objects whose field contains a token that fully matches the wildcard pattern."""
        return self._find(
            wildcard_clauses, object_type, field=field, query_text=pattern
        )

    def find_tagged(self, object_type: str | None, tags: Sequence[str] | None) -> Hits:
        """Find objects that have all of the given tags."""
        return self._find(tag_clauses, object_type, value_list=list(tags or []))

    def find_tags(self, keyword: str | None) -> Hits:
        """Find tag objects that autocomplete a keyword."""
        return self._find(completion_clauses, None, query_text=keyword)

    def find_similar(
        self,
        object_type: str | None,
        text: str | None,
        field: str | None = None,
        exclude_id: str | None = None,
    ) -> Hits:
        """Find objects whose field (`name` by default) contains most of the top-ranked terms in a sample text."""
        search = self._search(
            object_type, field=field, query_text=text, exclude_id=exclude_id
        )
        clauses = similar_clauses(self.objects, search, self.index)
        return self._hits(
            find_matching_documents(self.objects, clauses, index=self.index)
        )

    def find_nearby(
        self,
        object_type: str | None,
        lat: float,
        lng: float,
        radius_km: int,
        query: str | None = None,
    ) -> Hits:
        """Find addresses within a radius or, for other types, their parents whose root document matches the query."""
        search = self._search(
            object_type, lat=float(lat), lng=float(lng), radius_km=radius_km
        )
        nearby_hits = self._hits(objects_in_circles(self.objects, search, self.index))
        if object_type == "address" or _is_blank(query):
            return nearby_hits
        matches = query_documents(
            nearby_hits.objects, self._search(object_type, query_text=query)
        )
        return self._hits(matches.where(F.col("child_pos") == ROOT_DOCUMENT_POS))

    def find_where(self, condition: Column) -> Hits:
        """Find objects with a document matching a condition built from the `has_...` predicates in `functions.fields`."""
        return self._hits(documents(self.objects).where(condition))

    def count(self, object_type: str | None = None, terms: Terms | None = None) -> int:
        """Count documents of a type, including nested children. If `terms` is given, all terms must match."""
        if terms is None:
            all_docs = query_documents(
                self.objects, self._search(object_type, query_text="*"), self.index
            )
            return all_docs.distinct().count()
        clauses = term_clauses(
            self._search(object_type, terms=_build_term_entries(terms))
        )
        return (
            find_matching_documents(self.objects, clauses, index=self.index)
            .distinct()
            .count()
        )

    def _search(self, object_type: str | None, **params) -> DataFrame:
        """Build a single-row request batch. Uses an Arrow table, which unlike a list needs no Python worker to read."""
        request = {
            "search_id": 0,
            "app": self.tenant or "",
            "type": object_type,
            **params,
        }
        schema = StructType.fromDDL(SAVED_SEARCHES_SCHEMA)
        table = pa.Table.from_pylist([request], to_arrow_schema(schema))
        return with_scope_and_pagination(
            self.objects.sparkSession.createDataFrame(table, schema)
        )

    def _find(
        self,
        build_clauses: Callable[[DataFrame], DataFrame],
        object_type: str | None,
        **params,
    ) -> Hits:
        clauses = build_clauses(self._search(object_type, **params))
        return self._hits(
            find_matching_documents(self.objects, clauses, index=self.index)
        )

    def _hits(self, matches: DataFrame) -> Hits:
        matched_keys, size = checkpoint_with_size(
            matches.select("docid", "id", F.lit(self.tenant or "").alias("tenant"))
        )
        objects = (
            self.index.objects_by_key(matched_keys) if self.index else self.objects
        )
        return Hits(
            objects.join(broadcast_if_small(matched_keys, size), "docid", "left_semi"),
            self.objects,
        )


class Writer:
    """Writes one app's objects to a persisted index. Each call commits immediately, or is a no-op if the app is blank.

    Writes are stored as deltas on top of the index and compacted periodically.
    """

    def __init__(
        self,
        index: SearchIndex,
        app: str | None = None,
        default_tenant: str = DEFAULT_TENANT,
    ):
        self.index = index
        self.tenant = resolve_tenant_name(app, default_tenant)

    def put(self, objects: Iterable[Mapping | None]) -> list[str]:
        """Upsert objects by id, skipping those without an id.

        Objects that do not conform to the declared schema are also stored as JSON, with all fields
        searchable. Raises ValueError if such an object's id is not a string or its `nstd` is not a list.

        Once an upload ingest has established the index's field kinds, objects with a conflicting kind are rejected
        and leave existing data unchanged. The rest are still written. Returns the ids of the rejected objects.
        """
        declared_schema = StructType.fromDDL(STORE_OBJECTS_SCHEMA)
        rows_by_id = {}
        for obj in objects:
            if obj and obj.get("id") is not None:
                row = _conform_to_type(obj, declared_schema)
                if row != obj or "tenant" in obj:
                    source = json.dumps(dict(obj), ensure_ascii=False)
                    row |= {"source": source, **parse_body(source)}
                if "flaw" in row:
                    raise ValueError(
                        f"The object {obj['id']!r} cannot be indexed: {row['flaw']}."
                    )
                rows_by_id[obj["id"]] = row | {"tenant": self.tenant}
        has_free_form = any("source" in row for row in rows_by_id.values())
        schema = (
            f"{STORE_OBJECTS_SCHEMA}, {FREE_FORM_CONTENT_SCHEMA}"
            if has_free_form
            else STORE_OBJECTS_SCHEMA
        )
        numbered_rows = [
            row | {"docid": row_number}
            for row_number, row in enumerate(rows_by_id.values())
        ]
        df = self.index.spark.createDataFrame(numbered_rows, f"{schema}, docid bigint")
        rejected_ids = []
        metadata = {}
        if self.tenant and "kinds" in self.index.release:
            conflicts, metadata = check_field_kinds(df, self.index)
            rejected_ids = sorted(row.id for row in conflicts.collect())
        self._change("index", df.where(~F.col("id").isin(rejected_ids)), **metadata)
        return rejected_ids

    def remove(self, ids: Iterable[str]) -> None:
        """Delete objects and their nested children."""
        keys = [(self.tenant, object_id) for object_id in set(ids) - {None}]
        self._change(
            "unindex",
            self.index.spark.createDataFrame(keys, "tenant string, id string"),
        )

    def remove_matching(self, terms: Terms | None, match_all: bool = True) -> None:
        """Delete objects that match the terms. If no terms are given, delete all of the app's objects."""
        rule = self.index.spark.createDataFrame(
            [(0, self.tenant or "", _build_term_entries(terms), match_all)],
            PURGE_RULES_SCHEMA,
        )
        tenant_objects = self.index.objects().where(
            F.col("tenant") == F.lit(self.tenant)
        )
        self._change("unindex", find_objects_to_purge(tenant_objects, rule))

    def _change(self, op: str, objects: DataFrame, **metadata) -> None:
        if self.tenant:
            changes = with_new_docids(
                objects.withColumn("op", F.lit(op)), self.index.top_docid(), OBJECT_KEY
            )
            self.index.add_changes(changes, **metadata)
        if len(self.index.release["changes"]) >= COMPACT_EVERY:
            self.index.compact(FOLD_FROM_SHARE)
