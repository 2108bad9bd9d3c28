"""Brute-force reference implementations of saved searches, lookups and listings."""

import operator
from collections import Counter

import regex

from tests.brute_force import basics as b

COMPARISONS = {"<=": operator.le, ">=": operator.ge, "<": operator.lt, ">": operator.gt}
CLAUSE_PATTERN = regex.compile(r"([+-]?)([\p{L}.]+):([\p{L}\p{N}]+)(\*?)")


def split_on_spaces(text):
    return [part for part in b.trim(text or "").split(" ") if part]


def plain(text):
    parts = split_on_spaces(text)
    return bool(parts) and all(
        regex.fullmatch(r"[\p{L}\p{N}]+", p) and p not in ("AND", "OR", "NOT")
        for p in parts
    )


def star(text):
    return b.trim(text or "") == "*"


def only_clauses(text):
    return bool(split_on_spaces(text)) and all(
        map(CLAUSE_PATTERN.fullmatch, split_on_spaces(text))
    )


def build_text_predicate(text):
    query_terms = set(b.words(text))
    phrase = " ".join(split_on_spaces(text))
    return lambda doc: any(
        query_terms.intersection(t) if b.is_text(f) else phrase in t
        for f, t in doc.items()
    )


def build_token_predicate(field, test):
    return lambda doc: any(map(test, doc.get(field, [])))


def normalize_query_term(field, text):
    return text.lower() if field in b.TEXT_FIELDS else text


def clauses_test(text):
    predicates = {"+": [], "-": [], "": []}
    for sign, field, term, wildcard in (
        CLAUSE_PATTERN.fullmatch(clause).groups() for clause in split_on_spaces(text)
    ):
        predicates[sign].append(
            build_token_predicate(
                field, b.wildcard(normalize_query_term(field, term) + wildcard)
            )
        )
    return lambda doc: (
        all(predicate(doc) for predicate in predicates["+"])
        and not any(predicate(doc) for predicate in predicates["-"])
        and any(predicate(doc) for predicate in predicates["+"] or predicates[""])
    )


def build_term_predicate(term):
    field = term["term_key"]
    number = term["number_value"]
    for symbol, compare in COMPARISONS.items():
        if number is not None and b.trim(field).endswith(symbol):
            return build_token_predicate(
                regex.sub(r"[<>=\s]+$", "", field),
                lambda token: compare(token, str(number)),
            )
    return build_token_predicate(
        field, (term["text_value"] if number is None else str(number)).__eq__
    )


def build_terms_predicate(terms, match_all):
    keyed_terms = [t for t in terms or [] if t and not b.blank(t["term_key"])]
    predicates = [
        build_term_predicate(t)
        for t in keyed_terms
        if (t["number_value"], t["text_value"]) != (None, None)
    ]
    return lambda doc: bool(predicates) and (any if match_all is False else all)(
        p(doc) for p in predicates
    )


def build_document_predicate(tables, call):
    """Return the document predicate for a search call, or None if the call cannot match anything."""
    api, field, text = call["api"], call["field"], call["query_text"]
    values = {value for value in call["value_list"] or [] if value is not None}
    if api in ("terms", "count"):
        return build_terms_predicate(call["terms"], api == "count" or call["match_all"])
    if api == "in_list":
        return build_token_predicate(field, values.__contains__)
    if api == "tagged":
        return lambda doc: values and values <= set(doc.get("tags", []))
    if b.blank(text):
        return None
    if api == "query" and star(text):
        return lambda doc: True
    if api == "query":
        return (
            build_text_predicate(text)
            if plain(text)
            else clauses_test(text) if only_clauses(text) else None
        )
    if api == "nested" and plain(text) and not b.blank(field):
        first, *rest = split_on_spaces(text)
        matches_rest = build_text_predicate(" ".join(rest))
        return lambda doc: normalize_query_term(field, first) in doc.get(field, []) or (
            rest and matches_rest(doc)
        )
    if api == "prefix":
        return build_token_predicate(field, lambda token: token.startswith(text))
    if api == "wildcard":
        return build_token_predicate(field, b.wildcard(text))
    if api == "tags":
        return build_token_predicate("tag", b.wildcard(text + "*"))
    if api == "similar":
        field = "name" if b.blank(field) else field
        top_terms = set(
            dict(
                b.top_scoring_words(
                    b.words(text),
                    b.tenant_weights(tables, b.tenant(call["app"]), field),
                )
            )
        )
        return lambda doc: b.meets_min_should_match(
            len(top_terms.intersection(doc.get(field, []))), len(top_terms)
        )
    return None


def is_hit(obj, test):
    return test is not None and any(map(test, b.documents(obj).values()))


def get_nearby_hits(tables, call):
    lat = call["lat"]
    lng = call["lng"]
    radius = call["radius_km"]
    text = call["query_text"]
    if (
        b.blank(call["type"])
        or None in (lat, lng, radius)
        or not (abs(lat) <= 90 and abs(lng) <= 180)
    ):
        return []
    address_points = b.addresses(tables.scope({**call, "type": "address"}))
    nearby_addresses = [
        address
        for address, point in address_points
        if b.distance(point, (lat, lng)) <= radius
    ]
    if call["type"] == "address":
        return nearby_addresses
    parent_ids = {
        address["parentid"]
        for address in nearby_addresses
        if not b.blank(address["parentid"])
    }
    parents = [o for o in tables.scope(call) if o["id"] in parent_ids]
    if b.blank(text) or star(text):
        return parents
    return [
        o
        for o in parents
        if plain(text) and build_text_predicate(text)(b.documents(o)[-1])
    ]


def hits(tables, call):
    if call["api"] == "nearby":
        return b.sort_newest_first(get_nearby_hits(tables, call))
    predicate = build_document_predicate(tables, call)
    excluded_id = (
        call["exclude_id"]
        if call["api"] == "similar" and not b.blank(call["exclude_id"])
        else None
    )
    scope = tables.scope({**call, "type": "tag"} if call["api"] == "tags" else call)
    return b.sort_newest_first(
        o for o in scope if o["id"] != excluded_id and is_hit(o, predicate)
    )


def calls(tables, api, query_filter=lambda text: True):
    return [
        call
        for call in tables.saved_searches
        if call["api"] == api and query_filter(call["query_text"])
    ]


def paginate_hits(tables, search_calls, *column_getters):
    for call in search_calls:
        matches = hits(tables, call)
        for rank, obj in b.page(call, matches):
            yield call["search_id"], obj["id"], rank, len(matches), *(
                getter(obj) for getter in column_getters
            )


def find_by_words(tables):
    return paginate_hits(
        tables, calls(tables, "query", lambda text: plain(text) or star(text))
    )


def find_by_clauses(tables):
    return paginate_hits(tables, calls(tables, "query", only_clauses))


def find_by_terms(tables):
    return paginate_hits(tables, calls(tables, "terms"))


def find_term_in_list(tables):
    return paginate_hits(tables, calls(tables, "in_list"))


def find_by_prefix(tables):
    return paginate_hits(tables, calls(tables, "prefix"))


def find_by_wildcard(tables):
    return paginate_hits(tables, calls(tables, "wildcard"))


def find_tagged(tables):
    return paginate_hits(tables, calls(tables, "tagged"))


def autocomplete_tags(tables):
    return paginate_hits(tables, calls(tables, "tags"), lambda o: o["tag"])


def find_nested(tables):
    return paginate_hits(tables, calls(tables, "nested"), lambda o: len(b.children(o)))


def find_nearby(tables):
    return paginate_hits(tables, calls(tables, "nearby"))


def find_similar(tables):
    return paginate_hits(tables, calls(tables, "similar"))


def get_matching_documents(tables, call):
    predicate = build_document_predicate(tables, call)
    return [
        (o["id"], pos)
        for o in tables.scope(call)
        for pos, doc in b.documents(o).items()
        if predicate(doc)
    ]


def count_by_terms(tables):
    return [
        (call["search_id"], len(get_matching_documents(tables, call)))
        for call in calls(tables, "count")
    ]


def hit_totals(tables):
    for call in calls(tables, "query", plain):
        matches = get_matching_documents(tables, call)
        total = len({object_id for object_id, _ in matches})
        yield call["search_id"], len(matches), total, total - sum(
            pos == -1 for _, pos in matches
        )


def bounded_hit_totals(tables):
    return [
        (call["search_id"], total, total > 100)
        for call in calls(tables, "terms")
        for total in [len(hits(tables, call))]
    ]


def run_search_file(tables):
    apis = (
        "query nested terms in_list prefix wildcard tagged tags nearby similar".split()
    )
    yield from (
        (search_id, "count", count, []) for search_id, count in count_by_terms(tables)
    )
    for call in tables.saved_searches:
        is_supported = any(
            check(call["query_text"]) for check in (b.blank, star, plain, only_clauses)
        )
        if call["api"] in apis and (call["api"] != "query" or is_supported):
            matches = hits(tables, call)
            yield call["search_id"], call["api"], len(matches), [
                o["id"] for _, o in b.page(call, matches)
            ]


def search_from_store(tables):
    for search_id, object_id, rank, _, obj in paginate_hits(
        tables, calls(tables, "query", plain), lambda o: o
    ):
        source = tables.store.get(b.key(obj), obj)
        expected_in_store = obj["appid"] == obj["tenant"] and obj["stored"]
        origin = (
            "store" if source is not obj else "orphan" if expected_in_store else "index"
        )
        yield search_id, object_id, rank, origin, source["name"], source[
            "votes"
        ], b.value(source, b.TEXT)


def search_tag_counts(tables):
    for call in calls(tables, "query", plain):
        counts = Counter(tag for o in hits(tables, call) for tag in set(b.tags(o)))
        for rank, tag in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name))[:10], 1
        ):
            yield call["search_id"], tag, rank, counts[tag]


def saved_search_changes(tables):
    updated_by_tenant = b.group_by(tables.changed_index.values(), lambda o: o["tenant"])
    for call in calls(tables, "terms"):
        tenant, predicate = b.tenant(call["app"]), build_document_predicate(
            tables, call
        )
        old_ids = {o["id"] for o in hits(tables, call)}
        new_ids = {
            o["id"]
            for o in updated_by_tenant[tenant]
            if b.in_scope(call, o) and is_hit(o, predicate)
        }
        for object_id in old_ids ^ new_ids:
            yield call["search_id"], object_id, (
                "gained" if object_id in new_ids else "lost"
            ), tables.last_changes[tenant, object_id]["seq"]


def stream_search_alerts(tables):
    upserts_by_tenant = b.group_by(
        (c for c in tables.valid_changes if c["op"] == "index"), lambda c: c["tenant"]
    )
    for call in calls(tables, "terms") + calls(tables, "query", plain):
        predicate = build_document_predicate(tables, call)
        for change in upserts_by_tenant[b.tenant(call["app"])]:
            if b.in_scope(call, change) and is_hit(change, predicate):
                yield call["search_id"], change["seq"], *b.key(change)


def lookup_objects_by_id(tables, call):
    keys = {
        (b.tenant(call["app"]), object_id)
        for object_id in call["ids"] or []
        if not b.blank(object_id)
    }
    return b.sort_newest_first(tables.index[key] for key in keys if key in tables.index)


def find_by_ids(tables):
    for call in b.distinct(tables.id_lookups, "call_id"):
        for rank, obj in enumerate(lookup_objects_by_id(tables, call), 1):
            yield call["call_id"], obj["id"], rank, obj["type"], obj["name"]


def tag_key(obj):
    return "".join(tag + "," for tag in b.tags(obj)) or None


def sorted_by(objects, keys):
    """Sort by (field, descending) pairs, applying a stable sort for each key from last to first."""

    def sort_value(obj, field):
        if field in (
            "timestamp",
            "updated",
            "votes",
            "count",
            "properties.number",
            "_docid",
        ):
            return b.value(obj, field.strip("_")) or 0
        value = tag_key(obj) if field == "tags" else b.value(obj, field)
        return (
            []
            if value is None or (field == "latlng" and "," in value)
            else [b.to_text(value)]
        )

    ordered = sorted(objects, key=lambda o: o["docid"])
    for field, descending in reversed(keys):
        if field in ("_docid", *b.KEYWORD_FIELDS, *b.TEXT_FIELDS):
            ordered.sort(key=lambda o: sort_value(o, field), reverse=descending)
    return ordered


def find_sorted_hits(tables):
    for call in calls(tables, "query", lambda text: plain(text) or star(text)):
        ordered = sorted_by(hits(tables, call), [("votes", True), ("name", False)])
        yield from (
            (call["search_id"], o["id"], rank, len(ordered))
            for rank, o in b.page(call, ordered)
        )


def parse_sort_order(request):
    sortby = "timestamp" if b.blank(request["sortby"]) else request["sortby"]
    if "," not in sortby:
        return [(sortby, request["descending"] is not False)]
    return [
        (b.trim(regex.sub(r":(asc|desc)\Z", "", key)), not key.endswith(":asc"))
        for key in sortby.split(",")
    ]


def list_sorted_page(tables):
    for request in tables.page_requests:
        if request["last_key"] is None or (request["page_no"] or 0) > 1:
            ordered = sorted_by(tables.scope(request), parse_sort_order(request))
            yield from (
                (request["request_id"], o["id"], rank, len(ordered))
                for rank, o in b.page(request, ordered)
            )


def list_after_key(tables):
    for request in tables.page_requests:
        last_key, direction = request["last_key"], (
            1 if request["descending"] is False else -1
        )
        if (request["page_no"] or 0) <= 1 and any(
            o["docid"] == last_key for o in tables.scope({**request, "type": None})
        ):
            scope = sorted(tables.scope(request), key=lambda o: direction * o["docid"])
            page = [o for o in scope if direction * o["docid"] > direction * last_key][
                : b.page_size(request)
            ]
            for rank, obj in enumerate(page, 1):
                yield request["request_id"], obj["id"], obj["docid"], rank, page[-1][
                    "docid"
                ], len(scope)


def group_by_tenant_and_type(objects):
    return b.group_by(
        (o for o in objects if not b.blank(o["type"])),
        lambda o: (o["tenant"], o["type"]),
    )


def sizes(groups):
    return [
        (*group, len(objects), sum(1 + len(b.children(o)) for o in objects))
        for group, objects in groups.items()
    ]


def count_by_type(tables):
    return sizes(group_by_tenant_and_type(tables.indexed_objects)) + sizes(
        b.group_by(tables.indexed_objects, lambda o: (o["tenant"], ""))
    )


def stream_type_counts(tables):
    return sizes(group_by_tenant_and_type(tables.changed_index.values()))


def newest_per_type(tables):
    for group, objects in group_by_tenant_and_type(tables.indexed_objects).items():
        for rank, obj in enumerate(b.sort_newest_first(objects)[:30], 1):
            yield *group, rank, obj["id"], obj["timestamp"], len(objects)


def comments_per_post(tables):
    comments = b.group_by(
        (o for o in tables.indexed_objects if o["type"] == "comment"),
        lambda o: (o["tenant"], o["parentid"]),
    )
    for key in (key for key, o in tables.index.items() if o["type"] == "post"):
        yield *key, len(comments[key]), [
            o["id"] for o in b.sort_newest_first(comments[key])[:30]
        ]


def export_sorted_listing(tables):
    for objects in tables.by_tenant.values():
        for offset, obj in enumerate(
            sorted_by(objects, [("type", False), ("votes", True), ("tags", True)])
        ):
            yield *b.key(obj), offset + 1, offset // 30 + 1, tag_key(obj)


def walk_all_pages(tables):
    for tenant, objects in tables.by_tenant.items():
        posts = sorted_by((o for o in objects if o["type"] == "post"), [])
        for start in range(0, len(posts), 10):
            page, last_key = posts[start : start + 10], (
                posts[start - 1]["docid"] if start else None
            )
            yield tenant, start // 10 + 1, len(page), [
                o["id"] for o in page
            ], last_key, page[-1]["docid"]
