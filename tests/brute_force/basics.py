"""Reference data model: tenants, tokenization, documents, geo points and sort orders."""

import math
from collections import Counter, defaultdict
from functools import cache, cached_property

import pyarrow.parquet as pq
import regex

KEYWORD_FIELDS = (
    "id type appid name timestamp updated parentid creatorid votes tags email groups tag latlng nstdparentid"
).split()
TEXT_FIELDS = "stored count address country properties.title properties.text properties.number".split()
TEXT = "properties.text"
TITLE = "properties.title"

WORD = regex.compile(
    r"(?:[\p{L}\p{M}](?:[.:'’·][\p{L}\p{M}])*|\p{N}(?:[,;.']\p{N})*|_)+"
)
DECIMAL = regex.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TRIM_CHARS = "".join(map(chr, range(33)))


class Tables:
    """Lazily load the Parquet tables in a directory, exposing each by name as a list of dicts."""

    def __init__(self, path):
        self.path = str(path)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        setattr(self, name, pq.read_table(f"{self.path}/{name}.parquet").to_pylist())
        return getattr(self, name)

    @cached_property
    def index(self):
        return {key(o): o for o in self.indexed_objects}

    @cached_property
    def store(self):
        return {key(o): o for o in self.store_objects}

    @cached_property
    def by_tenant(self):
        return group_by(self.indexed_objects, lambda o: o["tenant"])

    @cached_property
    def valid_changes(self):
        changes = [
            {**c, "tenant": tenant(c["app"])}
            for c in distinct(self.object_changes, "seq")
        ]
        return [
            c
            for c in changes
            if c["tenant"] and c["id"] is not None and c["op"] in ("index", "unindex")
        ]

    @cached_property
    def last_changes(self):
        return {key(c): c for c in self.valid_changes}

    @cached_property
    def changed_index(self):
        return {
            k: o
            for k, o in {**self.index, **self.last_changes}.items()
            if o.get("op") != "unindex"
        }

    def scope(self, call):
        return [
            o for o in self.by_tenant.get(tenant(call["app"]), []) if in_scope(call, o)
        ]


def key(row):
    return row["tenant"], row["id"]


def group_by(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def distinct(rows, number):
    """Deduplicate rows on the column named by `number` and sort by it in ascending order."""
    return [row for _, row in sorted({row[number]: row for row in rows}.items())]


def trim(text):
    return text.strip(TRIM_CHARS)


def blank(text):
    return text is None or not trim(text)


def tenant(app):
    return "root" if app is None else trim(app) or None


def is_text(field):
    return field not in KEYWORD_FIELDS and field not in (
        "key",
        "password",
        "identifier",
        "token",
    )


def in_scope(call, obj):
    return tenant(call["app"]) == obj["tenant"] and (
        blank(call["type"]) or call["type"] == obj["type"]
    )


@cache
def words(text):
    return [w for w in WORD.findall(text.lower()) if w.strip("_")] if text else []


def value(row, field):
    for part in field.split("."):
        row = row.get(part) if row else None
    return row


def to_text(scalar):
    return str(scalar).lower() if isinstance(scalar, bool) else str(scalar)


def tags(obj):
    return [tag for tag in obj.get("tags") or [] if not blank(tag)]


def children(obj):
    return [
        (pos, child) for pos, child in enumerate(obj["nstd"] or []) if child is not None
    ]


def _tokenize_row(row):
    tokens_by_field = {"tags": tags(row)}
    for field in KEYWORD_FIELDS + TEXT_FIELDS:
        scalar = value(row, field)
        if (
            scalar is not None
            and field != "tags"
            and not (field == "latlng" and "," in scalar)
        ):
            tokens_by_field[field] = (
                words(to_text(scalar)) if field in TEXT_FIELDS else [to_text(scalar)]
            )
    return {field: tokens for field, tokens in tokens_by_field.items() if tokens}


def documents(obj):
    """Map each child_pos of an object to that document's tokens by field."""
    if "documents" not in obj:
        inherited = {"type": obj["type"], "nstdparentid": obj["id"], "id": None}
        obj["documents"] = {
            -1: _tokenize_row(obj),
            **{
                pos: _tokenize_row({**child, **inherited})
                for pos, child in children(obj)
            },
        }
    return obj["documents"]


def texts(obj, field=TEXT):
    return [doc[field] for doc in documents(obj).values() if field in doc]


def positions(tokens):
    return {
        term: [pos for pos, _ in pairs]
        for term, pairs in group_by(enumerate(tokens), lambda p: p[1]).items()
    }


def sort_newest_first(objects):
    return sorted(objects, key=lambda o: (-(o["timestamp"] or 0), o["docid"]))


def page_size(call):
    return call["page_size"] if (call["page_size"] or 0) >= 1 else 30


def page(call, sorted_hits):
    """Return the (rank, object) pairs on the requested page."""
    page_no = call["page_no"] if 1 <= (call["page_no"] or 0) <= 1000 else 1
    return list(enumerate(sorted_hits, 1))[
        (page_no - 1) * page_size(call) : page_no * page_size(call)
    ]


def parse_latlng(latlng):
    return [
        float(coord) if DECIMAL.fullmatch(coord) else None
        for coord in map(trim, latlng.split(",", 1))
    ]


def point(obj):
    if "," not in (obj["latlng"] or ""):
        return None
    lat, lng = (coord or 0.0 for coord in parse_latlng(obj["latlng"]))
    return (lat, lng) if abs(lat) <= 90 and abs(lng) <= 180 else None


def addresses(objects):
    return [(o, point(o)) for o in objects if o["type"] == "address" and point(o)]


def distance(a, b):
    (lat1, lng1), (lat2, lng2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371.0087714 * math.asin(min(1.0, math.sqrt(h)))


@cache
def edits(a, b):
    """Compute the unrestricted Damerau-Levenshtein distance using the Lowrance-Wagner recurrence."""
    table = [
        [i + j if not (i and j) else 0 for j in range(len(b) + 1)]
        for i in range(len(a) + 1)
    ]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            costs = [
                table[i - 1][j] + 1,
                table[i][j - 1] + 1,
                table[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            ]
            k = a.rfind(b[j - 1], 0, i - 1)
            m = b.rfind(a[i - 1], 0, j - 1)
            if k >= 0 and m >= 0:
                costs.append(table[k][m] + (i - k - 2) + 1 + (j - m - 2))
            table[i][j] = min(costs)
    return table[-1][-1]


def close(a, b):
    return abs(len(a) - len(b)) <= 2 and len(set(a) - set(b)) <= 2 and edits(a, b) <= 2


def wildcard(pattern):
    parts = regex.findall(r"(?s)\\.|.", pattern)
    return regex.compile(
        "(?s)"
        + "".join({"*": ".*", "?": "."}.get(p) or regex.escape(p[-1]) for p in parts)
    ).fullmatch


def weights(token_lists):
    token_lists = [tokens for tokens in token_lists if tokens]
    doc_freqs = Counter(term for tokens in token_lists for term in set(tokens))
    return {
        term: math.log((len(token_lists) + 1) / (count + 1)) + 1
        for term, count in doc_freqs.items()
    }


@cache
def tenant_weights(tables, name, field=TEXT):
    return weights(
        tokens for o in tables.by_tenant.get(name, []) for tokens in texts(o, field)
    )


def top_scoring_words(tokens, idf):
    """Return the top 25 (word, score) pairs by TF-IDF."""
    scores = [
        (word, count * idf[word])
        for word, count in Counter(tokens).items()
        if word in idf
    ]
    return sorted(scores, key=lambda pair: (-round(pair[1], 9), pair[0]))[:25]


def meets_min_should_match(num_matched, num_terms):
    return num_matched >= max(1, 7 * num_terms // 10)
