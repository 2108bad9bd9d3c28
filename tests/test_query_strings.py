"""Tests for the full query string syntax and for searches over free-form JSON objects."""

import itertools
import json
import random

import pytest
import regex
from siftwell.plans.json_uploads import search_json_uploads
from tests.brute_force import basics as b
from tests.brute_force import searches
from tests.brute_force.calls import execute_calls
from tests.brute_force.contents import find_min_slop
from tests.brute_force.searches import build_token_predicate
from tests.brute_force.writes import COLUMNS
from tests.compare import assert_same_rows, collect_rows

INVALID_QUERIES = [
    "?a",
    "name:*",
    "a AND",
    "OR a",
    "a AND OR b",
    "(a",
    "a)",
    "()",
    '"a',
    "a:",
    "a:b:c",
    "+",
    "a\\",
    "a~1.5",
    "a^",
    "[a b]",
    "/a(/",
    "/a)/",
    "/[a/",
]
UNSUPPORTED_REGEXES = ["/(?i)a/", "/a{2,1}/", "/[]a]/"]


def phrase(words, slop, fields=(b.TEXT,)):
    return lambda doc: any(
        find_min_slop(doc.get(field, []), words.split(), slop) is not None
        for field in fields
    )


def build_any_field_predicate(text_predicate, keyword_predicate):
    return lambda doc: any(
        any(
            map(text_predicate if field in b.TEXT_FIELDS else keyword_predicate, tokens)
        )
        for field, tokens in doc.items()
    )


# Single-clause queries mapped to their equivalent document predicates.
LEAF_QUERIES = {
    "*:*": lambda doc: True,
    "type:post": build_token_predicate("type", "post".__eq__),
    "(Ann Smith)": searches.build_text_predicate("Ann Smith"),
    "(brundi - salvek)": searches.build_text_predicate("brundi salvek"),
    "(VELORA)^2": searches.build_text_predicate("VELORA"),
    'name:"Ann Smith"': build_token_predicate("name", "Ann Smith".__eq__),
    "name:a\\*b": build_token_predicate("name", "a*b".__eq__),
    "properties.text:(Brundi salvek)": build_token_predicate(
        b.TEXT, {"brundi", "salvek"}.__contains__
    ),
    "properties.text:the-ering^0.5": build_token_predicate(
        b.TEXT, {"the", "ering"}.__contains__
    ),
    '"Tamrin, na koshel"': phrase("tamrin na koshel", 0, b.TEXT_FIELDS),
    'properties.text:"koshel tamrin"~3': phrase("koshel tamrin", 3),
    'properties.text:"na na"~2': phrase("na na", 2),
    "K?l*": build_any_field_predicate(b.wildcard("k?l*"), b.wildcard("K?l*")),
    "tags:ke\\*?": build_token_predicate("tags", b.wildcard("ke\\*?")),
    "properties.text:Velora~1": build_token_predicate(
        b.TEXT, lambda token: b.close("velora", token) and b.edits("velora", token) <= 1
    ),
    "zubrle~": build_any_field_predicate(
        lambda token: b.close("zubrle", token), lambda token: b.close("zubrle", token)
    ),
    "properties.text:/Ko?a?sh[a-e]l.{0,2}/": build_token_predicate(
        b.TEXT, regex.compile("ko?a?sh[a-e]l.{0,2}").fullmatch
    ),
    "name:/(Z|K)e./": build_token_predicate("name", regex.compile("[ZK]e.").fullmatch),
    "properties.text:/ve+?l**o.{1}{2}|5$/": build_token_predicate(
        b.TEXT, regex.compile(r"ve*l*o..|5\$").fullmatch
    ),
    "name:/a[*&]b/": build_token_predicate("name", "a*b".__eq__),
    "votes:[10 TO 30}": build_token_predicate(
        "votes", lambda token: "10" <= token < "30"
    ),
    "name:{Kel TO *]": build_token_predicate("name", lambda token: token > "Kel"),
    'properties.text:{VELO TO "VELORIM"]': build_token_predicate(
        b.TEXT, lambda token: "velo" < token <= "velorim"
    ),
    "colour:red": lambda doc: False,
}

# Templates that combine three clauses. AND binds only adjacent clauses, and OR does not have lower precedence.
QUERY_TEMPLATES = {
    "{} OR {} || {}": lambda x, y, z: x or y or z,
    "{} AND ({} {})": lambda x, y, z: x and (y or z),
    "({} OR {}) AND NOT {}": lambda x, y, z: (x or y) and not z,
    "+{} {} -{}": lambda x, y, z: x and not z,
    "{} {} !{}": lambda x, y, z: (x or y) and not z,
    "{} OR {} && {}": lambda x, y, z: y and z,
    "{} (-{} NOT {})": lambda x, y, z: x,
}


def generate_random_query(rng, depth):
    if depth == 0:
        return rng.choice(list(LEAF_QUERIES.items()))
    template, combine = rng.choice(list(QUERY_TEMPLATES.items()))
    subqueries, predicates = zip(
        *(generate_random_query(rng, rng.randrange(depth)) for _ in range(3))
    )
    return f"({template.format(*subqueries)})", lambda doc: combine(
        *(predicate(doc) for predicate in predicates)
    )


def make_search_calls(queries):
    return [
        {
            "search_id": n,
            "api": "query",
            "app": "lumovek",
            "query_text": query,
            "page_size": 999,
        }
        for n, query in enumerate(queries)
    ]


def test_json_upload_search_matches_typed_object_search(spark, odd, make_tables):
    objects = [o for o in odd.indexed_objects if o["tenant"]]
    uploads = [
        {
            "upload_id": o["docid"],
            "app": o["tenant"],
            "body": json.dumps({c: o[c] for c in COLUMNS}),
        }
        for o in objects
    ]
    no_sort_options = dict.fromkeys(["sortby", "descending", "last_key"])
    expected = [
        result[:4]
        for result in execute_calls(
            odd, [call | no_sort_options for call in odd.saved_searches]
        )
    ]
    tables = make_tables(json_uploads=uploads, saved_searches=odd.saved_searches)
    assert_same_rows(collect_rows(search_json_uploads(spark, tables.path)), expected)


@pytest.fixture(scope="module")
def free_form_answers(spark, make_tables):
    bodies = [
        {"id": "a", "colour": "stale"},
        {
            "id": "a",
            "colour": "Dark Red",
            "size": {"width": 2.5},
            "key": "Big One",
            "settings": {"secret": "hidden"},
        },
        {
            "id": "b",
            "colour": ["red", "dark blue"],
            "nstd": [{"id": "inner", "shade": "pale"}],
            "token": ["X y", "z"],
        },
    ]
    uploads = [
        {"upload_id": n, "app": "lumovek", "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]
    tables = make_tables(
        json_uploads=uploads, saved_searches=make_search_calls(FREE_FORM_QUERIES)
    )
    return {
        list(FREE_FORM_QUERIES)[row.search_id]: "".join(row.ids)
        for row in search_json_uploads(spark, tables.path).collect()
    }


FREE_FORM_QUERIES = {
    "RED": "ab",
    '"dark red"': "a",
    "size.width:2.5": "a",
    "Big One": "a",
    "key:big": "",
    'token:"X y"': "b",
    "shade:pal*": "b",
    "+shade:pale +colour:red": "",
    "stale hidden": "",
    "id:inner": "",
}


@pytest.mark.parametrize("query", FREE_FORM_QUERIES)
def test_free_form_object_fields_are_searchable(free_form_answers, query):
    assert free_form_answers[query] == FREE_FORM_QUERIES[query]
