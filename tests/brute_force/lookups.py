"""Reference implementations for the term dictionary and for loads, batch updates and lookups on a persisted index."""

from collections import Counter
from datetime import datetime
from functools import cache
from unittest.mock import patch

import regex

from siftwell.functions import segmentation
from tests.brute_force import basics as b
from tests.brute_force import calls, searches, writes
from tests.brute_force.contents import iter_field_tokens

# Segmentation is tested separately, so reuse its pattern and only translate it to Python regex syntax.
SEGMENT_PATTERN = regex.compile(
    "(?V1)" + regex.sub(r"\\x\{(\w+)\}", r"\\U000\1", segmentation._SEGMENT)
)


@cache
def entries(t):
    """Map each (tenant, field) to its terms and their document frequencies."""
    dictionary = {}
    for obj in t.indexed_objects:
        for doc in b.documents(obj).values():
            for field, tokens in doc.items():
                dictionary.setdefault((obj["tenant"], field), Counter()).update(
                    set(tokens)
                )
    return dictionary


def match_dictionary_terms(t, queries, build_matcher):
    for (tenant, field, pattern), count in Counter(
        query[1:] for query in set(queries)
    ).items():
        matcher, doc_freqs = build_matcher(pattern), entries(t).get((tenant, field), {})
        yield from (
            (tenant, field, pattern, count, term, doc_freqs[term])
            for term in filter(matcher, doc_freqs)
        )


def expand_wildcards(t):
    wildcard_calls = [
        call
        for call in t.search_calls
        if call["api"] == "wildcard" and not b.blank(call["query_text"])
    ]
    queries = [
        (call["search_id"], b.tenant(call["app"]), call["field"], call["query_text"])
        for call in wildcard_calls
    ]
    return match_dictionary_terms(t, queries, b.wildcard)


def expand_expressions(t):
    queries = [
        (
            call["search_id"],
            b.tenant(call["app"]),
            field,
            pattern.lower() if b.is_text(field) else pattern,
        )
        for call in t.search_calls
        # Skip malformed queries, which are the only ones that match an empty document.
        if call["api"] == "query"
        and not calls.parse_query_predicate(call["query_text"])({})
        for field, pattern in regex.findall(r"([\w.]+):/([^/]*)/", call["query_text"])
    ]
    return match_dictionary_terms(
        t, queries, lambda pattern: regex.compile(pattern, regex.S).fullmatch
    )


def range_term_counts(t):
    for call in (
        call
        for call in t.search_calls
        if call["api"] in ("terms", "count") and b.tenant(call["app"])
    ):
        term_filters = [
            entry
            for entry in call["terms"] or []
            if entry and not b.blank(entry["term_key"])
        ]
        for pos, entry in enumerate(
            e
            for e in term_filters
            if (e["number_value"], e["text_value"]) != (None, None)
        ):
            if entry["number_value"] is not None and regex.search(
                r"[<>]=?$", b.trim(entry["term_key"])
            ):
                field, predicate = regex.sub(
                    r"[<>=\s]+$", "", entry["term_key"]
                ), searches.build_term_predicate(entry)
                matches = [
                    term
                    for term in entries(t).get((b.tenant(call["app"]), field), ())
                    if predicate({field: [term]})
                ]
                bounds = min(matches, default=None), max(matches, default=None)
                yield call["search_id"], pos, field, len(matches), *bounds


def correct_rare_words(t):
    for (tenant, _), doc_freqs in (
        item for item in entries(t).items() if item[0][1] == b.TEXT
    ):
        frequent_terms = [term for term in doc_freqs if doc_freqs[term] >= 5]
        for word in (
            term for term in doc_freqs if doc_freqs[term] <= 2 and len(term) >= 4
        ):
            candidates = [
                (b.edits(word, other), -doc_freqs[other], other)
                for other in frequent_terms
                if b.close(word, other)
            ]
            if candidates and (best := min(candidates))[0] <= (
                1 if len(word) < 8 else 2
            ):
                yield tenant, word, best[2], best[0], -best[1]


def lookalike_keywords(t):
    for (tenant, field), doc_freqs in (
        item for item in entries(t).items() if item[0][1] in ("email", "name", "tags")
    ):
        for term in doc_freqs:
            candidates = (
                (b.edits(term, other), other)
                for other in doc_freqs
                if other != term and b.close(term, other)
            )
            if matches := sorted(pair for pair in candidates if pair[0] <= 2):
                yield tenant, field, term, len(matches), sum(
                    doc_freqs[other] for _, other in matches
                ), *matches[0][::-1]


def append_json_files(t):
    field_types, index, rows = {}, {}, []
    for load_no in (1, 2):
        batch = [
            u
            for u in writes.uploads(t)
            if (u["arrived_at"] < datetime(2026, 1, 8)) == (load_no == 1)
        ]
        previous_index = dict(index)
        for upload in batch:
            sortable = [
                (name, v)
                for name, v in upload["fields"]
                if not isinstance(v, list) or writes.elements(v)
            ]
            inferred_types = sorted(
                (name, "number" if type(value) in (int, float) else "text")
                for name, value in sortable
            )
            if [
                name
                for name, dtype in inferred_types
                if field_types.setdefault((upload["tenant"], name), dtype) != dtype
            ]:
                upload["flaw"] = "conflict"
            if not upload["flaw"]:
                index[b.key(upload)] = max(
                    upload["upload_id"], index.get(b.key(upload), upload["upload_id"])
                )
        for upload in batch:
            key = b.key(upload)
            upload_id = upload["upload_id"]
            status = (
                "superseded"
                if index.get(key) != upload_id
                else "replacing" if key in previous_index else "added"
            )
            rows.append((upload_id, load_no, *key, upload["flaw"] or status))
    indexed_ids = set(index.values())
    return [(*row, row[0] in indexed_ids) for row in rows]


def maintain_written_index(t):
    def get_batch_no(change):
        return 1 + sum(
            change["arrived_at"] >= cutoff
            for cutoff in (datetime(2026, 1, 8), datetime(2026, 1, 14, 23))
        )

    index, last_applied_seq = dict(t.index), {}
    for batch_no in (1, 2, 3):
        op_counts = Counter()
        for key, change in {
            b.key(c): c for c in t.valid_changes if get_batch_no(c) == batch_no
        }.items():
            if key not in last_applied_seq or last_applied_seq[key] < change["seq"]:
                last_applied_seq[key] = change["seq"]
                op_counts[key[0], change["op"], index.pop(key, None) is not None] += 1
                index |= {key: change} if change["op"] == "index" else {}
        by_tenant = b.group_by(index.values(), lambda o: o["tenant"])
        for tenant in {row["tenant"] for row in t.indexed_objects + t.valid_changes}:
            tenant_counts = [
                op_counts[tenant, *case]
                for case in [("index", False), ("index", True), ("unindex", True)]
            ]
            objects = by_tenant[tenant]
            postings = [
                (field, term)
                for _, _, field, tokens in iter_field_tokens(objects)
                for term in set(tokens)
            ]
            num_children = sum(len(b.children(o)) for o in objects)
            num_points = sum(b.point(o) is not None for o in objects)
            yield batch_no, tenant, *tenant_counts, len(objects), num_children, len(
                set(postings)
            ), len(postings), num_points


def fetch_from_written_index(t):
    results = [
        ("id", call["call_id"], searches.lookup_objects_by_id(t, call))
        for call in b.distinct(t.id_lookups, "call_id")
    ]
    for call in t.search_calls:
        if lookup_type := {"in_list": "token", "nearby": "place"}.get(call["api"]):
            results.append(
                (
                    lookup_type,
                    call["search_id"],
                    searches.hits(t, call | {"query_text": "*"}),
                )
            )
    for lookup_type, call_id, hits in results:
        for o in hits:
            yield lookup_type, call_id, o["docid"], o["id"], o["type"], o[
                "name"
            ], b.value(o, b.TEXT), len(b.children(o))


@cache
def words_in_any_script(text):
    return [
        word[i : i + 255]
        for word in SEGMENT_PATTERN.findall((text or "").lower())
        for i in range(0, len(word), 255)
    ]


def search_unicode_index(t):
    texts = [
        {
            **row,
            "type": None,
            "documents": {-1: {b.TEXT: words_in_any_script(row["text"])}},
        }
        for row in t.multiscript_texts
    ]
    objects = [
        {name: value for name, value in o.items() if name != "documents"}
        for o in t.indexed_objects
    ]
    query_calls = [("calls", call) for call in t.search_calls if call["api"] == "query"]
    query_calls += [
        ("multiscript", call | {"type": None}) for call in t.multiscript_searches
    ]
    state = calls.build_state(objects + texts)
    rows = []
    with patch.object(b, "words", words_in_any_script):
        for source, call in query_calls:
            text = call["query_text"] or ""
            query = (
                '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
                if call.get("as_phrase")
                else text
            )
            predicate = None if b.blank(text) else calls.parse_query_predicate(query)
            hits = b.sort_newest_first(
                o for o in state.scope(call) if searches.is_hit(o, predicate)
            )
            rows.append(
                (
                    source,
                    call["search_id"],
                    len(hits),
                    [o["docid"] for _, o in b.page(call, hits)],
                )
            )
    return rows


def find_patterns_after_changes(t):
    by_tenant = b.group_by(t.changed_index.values(), lambda obj: obj["tenant"])
    for call in t.search_calls:
        if call["api"] in ("prefix", "wildcard") and not b.blank(
            text := call["query_text"]
        ):
            matcher = (
                b.wildcard(text)
                if call["api"] == "wildcard"
                else regex.compile(regex.escape(text)).match
            )
            for obj in (
                obj for obj in by_tenant[b.tenant(call["app"])] if b.in_scope(call, obj)
            ):
                tokens = {
                    token
                    for doc in b.documents(obj).values()
                    for token in doc.get(call["field"], [])
                }
                if terms := sorted(filter(matcher, tokens)):
                    yield call["search_id"], obj["id"], terms


def tag_spellings(t):
    tagged_calls = [
        call
        for call in t.search_calls
        if call["api"] == "tagged" and b.tenant(call["app"])
    ]
    call_counts = Counter(
        (b.tenant(call["app"]), tag)
        for call in tagged_calls
        for tag in set(call["value_list"] or [])
    )
    for (tenant, tag), count in call_counts.items():
        for term, doc_freq in entries(t).get((tenant, "tags"), {}).items():
            if (
                not b.blank(tag)
                and b.close(tag, term)
                and b.edits(tag, term) <= min(len(tag) // 4, 2)
            ):
                yield tenant, tag, count, term, b.edits(tag, term), doc_freq


def stream_checked_uploads(t):
    for upload_id, _, tenant, _, status, in_index in append_json_files(t):
        if in_index or status not in ("added", "replacing", "superseded", "unchanged"):
            yield upload_id, tenant, "indexed" if in_index else status
