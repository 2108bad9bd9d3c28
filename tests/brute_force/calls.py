"""Mixed search calls with full query syntax and per-call sorting, run on objects, uploads and historical states."""

from itertools import pairwise

import numpy as np
import regex

from tests.brute_force import basics as b
from tests.brute_force import searches, writes
from tests.brute_force.contents import find_min_slop

APIS = "query nested terms count in_list prefix wildcard tagged tags nearby similar".split()
TERM = r"""(?:\\.|[^\s!():^\[\]"{}~/\\+-])(?:\\.|[^\s!():^\[\]"{}~/\\])*"""
DELIMITED_TERM = (
    r""" "(?:\\.|[^"\\])*"(?:~\d+)? | /(?:\\.|[^/\\])*/ | [\[{][^\]}]*[\]}] """
)
TOKEN = regex.compile(rf"(?sx) {DELIMITED_TERM} | {TERM}(?::|~\d*)? | \^[\d.]+ | \S")
BOOLEAN_OPERATORS = {"AND": "AND", "&&": "AND", "OR": "OR", "||": "OR"}


def unescape(text):
    return regex.sub(r"(?s)\\(.)", r"\1", text)


def build_token_predicate(token):
    """Convert a query token to a predicate that takes a field's tokens and whether it is a text field."""

    def normalize(text, is_text):
        return text.lower() if is_text else text

    if match := regex.fullmatch(r'(?s)"(.*)"(?:~(\d+))?', token):
        phrase = unescape(match[1])
        slop = int(match[2] or 0)
        phrase_terms = b.words(phrase)
        return lambda terms, is_text: (
            phrase_terms and find_min_slop(terms, phrase_terms, slop) is not None
            if is_text
            else phrase in terms
        )
    if match := regex.fullmatch(r"(?s)/(.*)/", token):
        return lambda terms, is_text: any(
            regex.fullmatch(normalize(match[1], is_text), t, regex.S) for t in terms
        )
    if match := regex.fullmatch(r"([\[{])(\S+) TO (\S+)([\]}])", token):

        def in_range(text, is_text):
            low = normalize(match[2], is_text)
            high = normalize(match[3], is_text)
            meets_lower_bound = (
                low == "*" or text > low or (text == low and match[1] == "[")
            )
            return meets_lower_bound and (
                high == "*" or text < high or (text == high and match[4] == "]")
            )

        return lambda terms, is_text: any(in_range(t, is_text) for t in terms)
    if (
        token[0] in '*?"/[]{}()^~:+-!'
        or token.endswith(":")
        or token in (*BOOLEAN_OPERATORS, "NOT")
    ):
        raise SyntaxError(token)
    if match := regex.fullmatch(r"(?s)(.*)~(\d*)", token):
        word = unescape(match[1])
        max_edits = int(match[2] or 2)
        return lambda terms, is_text: any(
            b.close(w := normalize(word, is_text), t) and b.edits(w, t) <= max_edits
            for t in terms
        )
    if regex.search(r"(?<!\\)[*?]", token):
        matchers = {
            is_text: b.wildcard(normalize(token, is_text)) for is_text in (True, False)
        }
        return lambda terms, is_text: any(map(matchers[is_text], terms))
    literal = unescape(token)
    return lambda terms, is_text: (
        set(b.words(literal)).intersection(terms) if is_text else literal in terms
    )


def parse_group_predicate(tokens, field):
    """Parse one group into a predicate, consuming tokens up to and including its closing parenthesis."""
    clauses = []
    while (token := tokens.pop(0)) != ")":
        clause = {"joiner": None, "sign": None, "field": None}
        if token in BOOLEAN_OPERATORS and clauses:
            clause["joiner"], token = BOOLEAN_OPERATORS[token], tokens.pop(0)
        if token in ("+", "-", "!", "NOT"):
            clause["sign"], token = token, tokens.pop(0)
        if token.endswith(":") and token[0] not in ":*":
            clause["field"], token = unescape(token[:-1]), tokens.pop(0)
        clause["body"] = (
            parse_group_predicate(tokens, clause["field"] or field)
            if token == "("
            else token
        )
        boost = tokens[0].startswith("^") and tokens.pop(0)
        is_term = (
            regex.fullmatch(TERM, token)
            and not regex.search(r"(?<!\\)[*?]", token)
            and token not in BOOLEAN_OPERATORS
        )
        has_modifier = boost or clause["joiner"] or clause["sign"] or clause["field"]
        clauses.append(clause | {"bare": is_term and not has_modifier})

    merged = []
    for clause, next_clause in pairwise([clauses[0], *clauses[1:], {"joiner": None}]):
        clause["bare"] = clause["bare"] and not next_clause["joiner"]
        if clause["bare"] and merged and merged[-1]["bare"]:
            merged[-1]["body"] += " " + clause["body"]
        else:
            merged.append(
                clause
                | {"beside_and": "AND" in (clause["joiner"], next_clause["joiner"])}
            )

    def build_clause_predicate(body, clause_field):
        if callable(body):
            return body
        predicate = build_token_predicate(body)
        return lambda doc: any(
            predicate(doc.get(name, []), b.is_text(name))
            for name in ([clause_field] if clause_field else doc)
        )

    required, optional, prohibited = [], [], []
    for clause in merged:
        is_required = clause["sign"] == "+" or clause["beside_and"]
        predicates = (
            prohibited
            if clause["sign"] in ("-", "!", "NOT")
            else required if is_required else optional
        )
        predicates.append(
            build_clause_predicate(clause["body"], clause["field"] or field)
        )
    return lambda doc: (
        all(predicate(doc) for predicate in required)
        and not any(predicate(doc) for predicate in prohibited)
        and (bool(required) or any(predicate(doc) for predicate in optional))
    )


def parse_query_predicate(text):
    tokens = [*TOKEN.findall(b.trim(text or "").removeprefix("*")), ")"]
    try:
        predicate = parse_group_predicate(tokens, None)
    except (SyntaxError, IndexError):
        return lambda doc: True
    return (lambda doc: True) if tokens else predicate


def build_state(objects):
    state = b.Tables("")
    state.indexed_objects = list(objects)
    return state


def find_hits(state, call):
    api, text = call["api"], call["query_text"]
    if api == "nearby":
        nearby_hits, predicate = searches.get_nearby_hits(
            state, {**call, "query_text": None}
        ), parse_query_predicate(text)
        return [
            o
            for o in nearby_hits
            if call["type"] == "address" or predicate(b.documents(o)[-1])
        ]
    if api not in ("query", "nested"):
        return searches.hits(state, call)
    if b.blank(text) or (api == "nested" and b.blank(call["field"])):
        return []
    predicate = parse_query_predicate(
        text if api == "query" else f"{call['field']}:{text}"
    )
    return [o for o in state.scope(call) if searches.is_hit(o, predicate)]


def execute_call(state, call, sort=searches.sorted_by):
    """Return a call's total hit count and the objects on the requested page."""
    if call["api"] == "count":
        return len(searches.get_matching_documents(state, call)), []
    hits = find_hits(state, call)
    cursor = call["last_key"]
    if cursor is None or (call["page_no"] or 0) > 1:
        return len(hits), [
            o for _, o in b.page(call, sort(hits, searches.parse_sort_order(call)))
        ]
    if not any(
        o["docid"] == cursor and "op" not in o
        for o in state.scope({**call, "type": None})
    ):
        return 0, []
    direction = 1 if call["descending"] is False else -1
    remaining = sorted(
        (o for o in hits if direction * o["docid"] > direction * cursor),
        key=lambda o: direction * o["docid"],
    )
    return len(hits), remaining[: b.page_size(call)]


def execute_calls(state, calls, sort=searches.sorted_by):
    for call in (call for call in calls if call["api"] in APIS):
        total, page = execute_call(state, call, sort)
        yield call["search_id"], call["api"], total, [o["id"] for o in page], (
            page[-1]["docid"] if page else None
        )


def answer_search_calls(t):
    return execute_calls(t, t.search_calls)


def search_written_postings(t):
    active_tenants = {app["tenant"] for app in t.apps if app["deleted_at"] is None}
    state = build_state(
        dict(o) for o in t.store_objects if o["tenant"] in active_tenants
    )
    for call in (
        call
        for call in t.search_calls
        if call["api"] == "query" and not b.blank(call["query_text"])
    ):
        predicate = parse_query_predicate(call["query_text"])
        for obj in state.scope(call):
            if child_positions := [
                pos for pos, doc in b.documents(obj).items() if predicate(doc)
            ]:
                yield call["search_id"], obj["id"], len(
                    child_positions
                ), -1 not in child_positions


def replay_search_log(t):
    max_docid = max((o["docid"] for o in t.indexed_objects), default=0)
    changes = [
        {**change, "docid": max_docid + offset}
        for offset, change in enumerate(t.valid_changes, 1)
    ]
    changes = b.group_by(changes, lambda change: change["tenant"])
    for call in (call for call in t.search_calls if call["api"] in APIS):
        tenant = b.tenant(call["app"])
        visible_changes = [
            change
            for change in changes[tenant]
            if change["arrived_at"] <= call["called_at"]
        ]
        snapshot = {
            o["id"]: o for o in [*t.by_tenant.get(tenant, []), *visible_changes]
        }
        total, page = execute_call(
            build_state(o for o in snapshot.values() if o.get("op") != "unindex"), call
        )
        yield call["search_id"], call["api"], total, [o["id"] for o in page], sum(
            "op" in o for o in page
        )


def to_json_text(value):
    if not isinstance(value, float):
        return b.to_text(value)
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, trim="0")
    return (
        np.format_float_scientific(value, trim="0", exp_digits=1)
        .replace("e+", "e")
        .upper()
    )


def tokenize_free_form_fields(fields):
    tokens_by_field = {}
    for field, value in fields:
        for text in (
            writes.elements(value) if isinstance(value, list) else [to_json_text(value)]
        ):
            if not (field == "latlng" and "," in text):
                tokens_by_field.setdefault(field, []).extend(
                    b.words(text) if b.is_text(field) else [text]
                )
    return {field: tokens for field, tokens in tokens_by_field.items() if tokens}


def to_free_form_object(upload):
    content = upload["content"]
    string_fields = {key: content.get(key) for key in ("type", "parentid", "latlng")}
    string_fields = {
        key: value if isinstance(value, str) else None
        for key, value in string_fields.items()
    }
    inherited = {
        "id": None,
        "type": string_fields["type"],
        "nstdparentid": upload["id"],
    }
    documents = {-1: tokenize_free_form_fields(upload["fields"])}
    for child_pos, child in enumerate(content.get("nstd") or []):
        if isinstance(child, dict):
            child_fields = [
                (field, value)
                for field, value in writes.leaves(child)
                if field not in inherited
            ]
            documents[child_pos] = tokenize_free_form_fields(
                [*child_fields, *writes.leaves(inherited)]
            )
    return {
        **upload,
        **string_fields,
        "docid": upload["upload_id"],
        "timestamp": None,
        "documents": documents,
    }


def free_form_sorted(objects, keys):
    def get_sort_key(obj, field):
        values = (
            [obj["docid"]]
            if field == "_docid"
            else [value for name, value in obj["fields"] if name == field]
        )
        numbers = [(value, []) for value in values if type(value) in (int, float)]
        lists = [
            ",".join([*writes.elements(value), ""])
            for value in values
            if isinstance(value, list)
        ]
        scalars = [
            b.to_text(value) for value in values if isinstance(value, str | bool)
        ]
        texts = [
            *filter(None, lists),
            *(text for text in scalars if field != "latlng" or "," not in text),
        ]
        return min(numbers + [(0, [text]) for text in texts], default=(0, []))

    ordered = sorted(objects, key=lambda o: o["docid"])
    for field, descending in reversed(keys):
        ordered.sort(key=lambda o: get_sort_key(o, field), reverse=descending)
    return ordered


def ingest_and_search_uploads(t):
    indexed_ids = {
        row[0] for row in writes.ingest_json_files(t) if row[-1] == "indexed"
    }
    state = build_state(
        to_free_form_object(upload)
        for upload in writes.uploads(t)
        if upload["upload_id"] in indexed_ids
    )
    return execute_calls(state, t.upload_searches, free_form_sorted)
