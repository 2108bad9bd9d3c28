"""Reference implementations for index contents, standalone text searches, similarity, tags and geospatial queries."""

from collections import Counter
from itertools import product

import regex

from tests.brute_force import basics as b
from tests.brute_force.searches import calls, plain

PHRASE = ["tamrin", "na", "koshel"]


def iter_field_tokens(objects):
    """Yield (object, child_pos, field, tokens) for each field of each document."""
    return (
        (o, pos, f, tokens)
        for o in objects
        for pos, doc in b.documents(o).items()
        for f, tokens in doc.items()
    )


def text_postings(t):
    for obj, child_pos, field, tokens in iter_field_tokens(t.indexed_objects):
        for term, positions in b.positions(
            tokens if field in b.TEXT_FIELDS else []
        ).items():
            yield obj["tenant"], field, term, obj["docid"], child_pos, len(
                positions
            ), positions


def keyword_dictionary(t):
    postings = (
        (o, f, term)
        for o, _, f, tokens in iter_field_tokens(t.indexed_objects)
        if f in b.KEYWORD_FIELDS
        for term in set(tokens)
    )
    for term_key, term_postings in b.group_by(
        postings, lambda p: (p[0]["tenant"], *p[1:])
    ).items():
        docids = [obj["docid"] for obj, _, _ in term_postings]
        yield *term_key, len(docids), len(set(docids)), min(docids)


def group_token_lists(objects):
    """Group per-document token lists by tenant and field."""
    groups = b.group_by(
        iter_field_tokens(objects), lambda row: (row[0]["tenant"], row[2])
    )
    return {group: [row[3] for row in rows] for group, rows in groups.items()}


def frequencies(token_lists):
    occurrences = Counter(term for tokens in token_lists for term in tokens)
    return [
        (term, n, occurrences[term])
        for term, n in Counter(
            term for tokens in token_lists for term in set(tokens)
        ).items()
    ]


def term_statistics(t):
    for (tenant, field), token_lists in group_token_lists(t.indexed_objects).items():
        if field in (b.TITLE, b.TEXT):
            idf = b.weights(token_lists)
            yield from (
                (tenant, field, *row, len(token_lists), idf[row[0]])
                for row in frequencies(token_lists)
            )


def stream_document_frequencies(t):
    by_field = group_token_lists(t.changed_index.values())
    return [
        (tenant, *row)
        for (tenant, field), token_lists in by_field.items()
        if field == b.TEXT
        for row in frequencies(token_lists)
    ]


def range_as_text_and_number(t):
    ranges = [
        (
            "year",
            "timestamp",
            lambda v, cast: cast(1735689600000) <= cast(v) < cast(1767225600000),
        ),
        ("votes", "votes", lambda v, cast: cast(10) < cast(v) <= cast(250)),
    ]
    for obj, (name, field, in_range) in product(t.indexed_objects, ranges):
        if obj[field] is not None and (
            in_range(obj[field], str) or in_range(obj[field], int)
        ):
            yield name, *b.key(obj), obj[field], in_range(obj[field], str), in_range(
                obj[field], int
            )


def passing_terms(t, queries):
    for obj, (name, field, predicate) in product(t.indexed_objects, queries):
        if terms := sorted(
            {
                term
                for tokens in b.texts(obj, field)
                for term in tokens
                if predicate(term)
            }
        ):
            yield name, *b.key(obj), terms


def token_range_search(t):
    return passing_terms(
        t,
        [
            ("inclusive", b.TEXT, lambda term: "tamren" <= term <= "tamrin"),
            ("exclusive", b.TEXT, lambda term: "velo" < term < "velorim"),
            ("open", "name", lambda term: term >= "Z"),
        ],
    )


def fielded_pattern_search(t):
    return passing_terms(
        t,
        [
            ("properties.text:VELO*", b.TEXT, b.wildcard("velo*")),
            ("properties.title:K?sh*L", b.TITLE, b.wildcard("k?sh*l")),
            ("name:K*", "name", b.wildcard("K*")),
            ("tags:ke?v*", "tags", b.wildcard("ke?v*")),
        ],
    )


def regex_search(t):
    patterns = {
        b.TEXT: "(k[ao]sh[ae]l|brund)[a-z]{0,2}",
        "email": "[a-m][^@]*@.*[.]test",
    }
    return passing_terms(
        t,
        [
            (field, field, regex.compile(pattern).fullmatch)
            for field, pattern in patterns.items()
        ],
    )


def fuzzy_search(t):
    queries = [
        (word, b.TEXT, lambda term, word=word: b.close(word, term))
        for word in ("velora", "tamrin")
    ]
    for word, tenant, object_id, terms in passing_terms(t, queries):
        yield word, tenant, object_id, *min(
            (b.edits(word, term), term) for term in terms
        ), len(terms)


def boolean_search(t):
    def matches(doc):
        text = doc.get(b.TEXT, [])
        matches_filter = doc.get("name") == ["review"] or (
            doc.get("type") == ["post"] and "zubrel" not in doc.get("tags", [])
        )
        return (
            ("velora" in text or "brundi" in text)
            and "salvek" not in text
            and matches_filter
        )

    match_counts = (
        (o, sum(map(matches, b.documents(o).values()))) for o in t.indexed_objects
    )
    return [(*b.key(o), o["type"], count) for o, count in match_counts if count]


def same_child_search(t):
    def matches(child):
        has_word = {"tamrin", "koshel"}.intersection(b.words(b.value(child, b.TEXT)))
        return (
            child["name"] in ("review", "note")
            and has_word
            and b.value(child, "properties.number") is not None
        )

    for obj in t.indexed_objects:
        if child_positions := [pos for pos, child in b.children(obj) if matches(child)]:
            yield *b.key(obj), obj["type"], len(b.children(obj)), len(
                child_positions
            ), child_positions[0]


def phrase_search(t):
    for obj, child_pos, field, tokens in iter_field_tokens(t.indexed_objects):
        starts = [
            start for start in range(len(tokens)) if tokens[start : start + 3] == PHRASE
        ]
        if starts and field in (b.TITLE, b.TEXT):
            yield *b.key(obj), child_pos, field, len(starts), starts[0]


def find_min_slop(tokens, phrase, max_slop):
    """Find the minimum slop by trying all distinct position combinations near each occurrence of the first word."""
    positions, slops = b.positions(tokens), []
    for first_pos in positions.get(phrase[0], []):
        candidates = (
            [
                p
                for p in positions.get(word, [])
                if abs(p - first_pos) <= max_slop + len(phrase)
            ]
            for word in phrase[1:]
        )
        for alignment in product([first_pos], *candidates):
            starts = [pos - offset for offset, pos in enumerate(alignment)]
            if (
                len(set(alignment)) == len(phrase)
                and max(starts) - min(starts) <= max_slop
            ):
                slops.append(max(starts) - min(starts))
    return min(slops, default=None)


def proximity_search(t):
    for obj in t.indexed_objects:
        if slops := {find_min_slop(tokens, PHRASE, 4) for tokens in b.texts(obj)} - {
            None
        }:
            yield *b.key(obj), min(slops)


def get_ancestor_chain(t, obj):
    """Return the object and its ancestors, nearest first, and whether the chain ends in a cycle."""
    chain = {}
    while obj and obj["id"] not in chain:
        chain[obj["id"]] = obj
        obj = (
            None
            if b.blank(obj["parentid"])
            else t.index.get((obj["tenant"], obj["parentid"]))
        )
    return list(chain.values()), obj is not None


def search_threads(t):
    hits = [
        o
        for o in t.indexed_objects
        if any({"velora", "tamrin"}.intersection(tokens) for tokens in b.texts(o))
    ]
    chains = [
        chain
        for chain, has_cycle in (get_ancestor_chain(t, o) for o in hits)
        if not has_cycle
    ]
    for root, thread_chains in b.group_by(
        chains, lambda chain: b.key(chain[-1])
    ).items():
        yield *root, t.index[root]["type"], len(thread_chains), max(
            map(len, thread_chains)
        ) - 1


def search_long_documents(t):
    hits = [
        d
        for d in t.documents
        if d["lang"] == "en"
        and {"thtion", "ering", "heoron"}.intersection(b.words(d["text"]))
    ]
    hits.sort(key=lambda d: (-(d["n_chars"] or 0), d["doc_id"]))
    return [
        (d["doc_id"], rank, d["source"], d["n_chars"], len(hits))
        for rank, d in enumerate(hits[30:60], 31)
    ]


def search_conversations(t):
    for conv_id, turns in b.group_by(
        t.conversations, lambda turn: turn["conv_id"]
    ).items():
        if matching_turns := [
            x["turn"]
            for x in turns
            if x["role"] == "assistant" and {"thble", "the"} <= set(b.words(x["text"]))
        ]:
            yield conv_id, len(turns), len(matching_turns), min(
                set(matching_turns) - {None}, default=None
            )


def compute_related_posts(t):
    """Yield each post, its query term count and its (related post, matched term count) pairs, newest first."""
    for tenant, objects in t.by_tenant.items():
        posts = [
            (o, set(b.words(b.value(o, b.TEXT))))
            for o in b.sort_newest_first(objects)
            if o["type"] == "post"
        ]
        for post, _ in posts:
            query_terms = set(
                dict(
                    b.top_scoring_words(
                        b.words(b.value(post, b.TEXT)), b.tenant_weights(t, tenant)
                    )
                )
            )
            candidates = (
                (other, len(query_terms & terms))
                for other, terms in posts
                if other is not post
            )
            yield post, len(query_terms), [
                (other, overlap)
                for other, overlap in candidates
                if b.meets_min_should_match(overlap, len(query_terms))
            ]


def related_posts(t):
    for post, num_terms, related in compute_related_posts(t):
        for rank, (other, overlap) in enumerate(related[:30], 1):
            yield *b.key(post), other["id"], rank, overlap, num_terms


def approx_related_posts(t):
    return [
        (*b.key(post), other["id"], overlap)
        for post, _, related in compute_related_posts(t)
        for other, overlap in related
    ]


def similar_documents(t):
    terms_by_doc = {d["doc_id"]: set(b.words(d["text"])) for d in t.documents}
    idf = b.weights(terms_by_doc.values())
    for sample in t.benchmark:
        query_terms = set(dict(b.top_scoring_words(b.words(sample["text"]), idf)))
        for doc_id, terms in terms_by_doc.items():
            if b.meets_min_should_match(len(query_terms & terms), len(query_terms)):
                yield sample["item_id"], doc_id, len(query_terms & terms), len(
                    query_terms
                )


def fit_term_weights(t):
    for change in t.valid_changes:
        if (change["op"], change["type"]) == ("index", "post"):
            top_terms = b.top_scoring_words(
                b.words(b.value(change, b.TEXT)), b.tenant_weights(t, change["tenant"])
            )
            yield from (
                (change["seq"], term, rank, score)
                for rank, (term, score) in enumerate(top_terms, 1)
            )


def spelling_suggestions(t):
    vocabularies = {
        tenant: Counter(w for o in objects for x in b.texts(o) for w in set(x))
        for tenant, objects in t.by_tenant.items()
    }
    for call in calls(t, "query", plain):
        vocabulary = vocabularies.get(b.tenant(call["app"]), {})
        for word in (
            word for word in set(b.words(call["query_text"])) if word not in vocabulary
        ):
            candidates = sorted(
                (b.edits(word, term), -count, term)
                for term, count in vocabulary.items()
                if b.close(word, term)
            )
            for rank, (edit_distance, _, term) in enumerate(candidates[:3], 1):
                yield call["search_id"], word, term, rank, edit_distance, vocabulary[
                    term
                ]


def get_tag_objects(t):
    return [
        o for o in t.indexed_objects if o["type"] == "tag" and not b.blank(o["tag"])
    ]


def recount_tags(t):
    usage = Counter(
        (o["tenant"], tag) for o in t.indexed_objects for tag in set(b.tags(o))
    )
    tag_objects = {
        (o["tenant"], o["tag"]): o
        for o in sorted(get_tag_objects(t), key=lambda o: o["docid"])
    }
    for tag in {*usage, *tag_objects}:
        tag_object = tag_objects.get(tag, {})
        yield *tag, usage[tag], tag_object.get("id"), tag_object.get(
            "count"
        ), tag_object.get("count") == usage[tag]


def tag_prefix_table(t):
    ordered = sorted(get_tag_objects(t), key=lambda o: (-(o["count"] or 0), o["docid"]))
    entries = (
        (o["tenant"], o["tag"][: end + 1], o["tag"])
        for o in ordered
        for end in range(len(o["tag"]))
    )
    return [
        (*group, len(rows), [row[2] for row in rows[:10]])
        for group, rows in b.group_by(entries, lambda e: e[:2]).items()
    ]


def parse_geo_points(t):
    for obj in (o for o in t.indexed_objects if o["latlng"] is not None):
        is_pair = "," in obj["latlng"]
        status = "point" if b.point(obj) else "out_of_range" if is_pair else "keyword"
        yield *b.key(obj), status, *(
            b.point(obj) or (None, None)
        ), is_pair and None in b.parse_latlng(obj["latlng"])


def addresses_in_radius(t):
    centres = {"inland": (41.5, 23.25), "dateline": (-16.8, 180), "pole": (89.9, 10)}
    for (obj, point), (name, centre) in product(
        b.addresses(t.indexed_objects), centres.items()
    ):
        if b.distance(point, centre) <= 25:
            yield name, *b.key(obj), b.distance(point, centre)


def nearby_address_counts(t):
    for addresses in map(b.addresses, t.by_tenant.values()):
        for obj, point in addresses:
            distances = [
                km
                for other, other_point in addresses
                if other is not obj and (km := b.distance(point, other_point)) <= 2
            ]
            yield *b.key(obj), len(distances), min(distances, default=None)


def nearby_posts_per_user(t):
    for objects in t.by_tenant.values():
        addresses = b.group_by(
            (a for a in b.addresses(objects) if not b.blank(a[0]["parentid"])),
            lambda a: a[0]["parentid"],
        )
        parents_by_type = b.group_by(
            (o for o in b.sort_newest_first(objects) if o["id"] in addresses),
            lambda o: o["type"],
        )
        for user in parents_by_type["user"]:
            post_distances = (
                (
                    post["id"],
                    min(
                        b.distance(x, y)
                        for (_, x), (_, y) in product(
                            addresses[user["id"]], addresses[post["id"]]
                        )
                    ),
                )
                for post in parents_by_type["post"]
            )
            nearby = [(post_id, km) for post_id, km in post_distances if km <= 5]
            yield from (
                (*b.key(user), post_id, rank, km, len(nearby))
                for rank, (post_id, km) in enumerate(nearby[:30], 1)
            )
