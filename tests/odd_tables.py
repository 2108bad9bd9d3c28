"""Small edge-case tables with nulls, blanks, duplicates, ties, cycles and a skewed tenant distribution.

All content, including names, addresses, chat turns and malformed JSON, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.schema import TABLE_SCHEMAS, TEXT

START_TIME = datetime(2026, 1, 1)
TENANTS = ["lumovek"] * 6 + ["root", "root", "Lumovek", "a/b é", "007", ""]
APPS = ["lumovek"] * 8 + [
    " lumovek",
    "lumovek\n",
    None,
    None,
    "root",
    "Lumovek",
    "a/b é",
    "007",
    "",
    "\t",
    "unknown",
]
TYPES = (
    ["post"] * 4
    + ["address"] * 4
    + ["comment", "comment", "user", "user", "tag", "tag", "Post", "", " ", None]
)
IDS = [f"k{number}" for number in range(330)] + ["", " ", "k1 ", "K1", "k1#0", "velora"]
POPULAR_IDS = IDS[:30]
NAMES = [
    "review",
    "note",
    "Ann Smith",
    "Kel",
    "Zed",
    "élan",
    "velora",
    "na",
    "a*b",
    "a\\",
    "",
    " ",
    None,
    "x\ny",
    "🙂",
]
TAGS = [
    "zubrel",
    "kelvari",
    "kel vari",
    "Kelvari",
    "ke🙂v",
    "ke*l",
    "ke%l",
    " zubrel",
    "velora",
    "",
    " ",
    None,
]
WORDS = (
    "velora Velora vleora evlroa vélora vlxeora velo velorim tamrin tamrin tamren amtrin na na koshel koshel kashalim "
    "brundi salvek thble the ering can't u.s.a 3.14 1,5 a.5 -5 _ __ _x a_b ka:lo ΟΔΟΣ жови 瓦洛 𝒜.𝒜 é 🙂 true"
).split()
RARE_WORDS = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnp"]
NUMBERS = [None, 0, 1, 2, 9, 10, 11, 30, 250, 1000, -5]
TIMESTAMPS = [
    None,
    0,
    -1,
    -(2**63),
    2**63 - 1,
    1740000000,
    1735689600000,
    1750000000000,
    1750000000000,
    1767225600000,
]
COORDINATES = [(41.5, 23.25), (41.5, 23.25), (-16.8, 180.0), (89.98, 10.0), (0.0, 0.0)]
EDGE_CASE_LATLNG = [
    "",
    "here",
    "0,0",
    "41.5,23.25",
    "41.5,23.25",
    "n/a,0.01",
    "1e-2,",
    " +41.5 , .2325E2\t",
    "91,0",
    "1,2,3",
    "NaN,1d",
]
FIELDS = (
    [TEXT] * 4
    + "name name tags id type votes nstdparentid latlng stored properties.number colour".split()
)
SORT_KEYS = [
    None,
    " ",
    "votes",
    "name",
    "tags",
    "stored",
    "latlng",
    "_docid",
    "colour",
    "votes:asc",
    " votes",
    "properties.number",
]
MULTI_KEY_SORTS = [
    "type:asc,votes:desc,name",
    "name:asc,",
    "tags:asc, timestamp",
    "name:asc ,id",
    "votes:asc,votes,_docid",
    ",",
]
QUERIES = [
    "*",
    " * ",
    "",
    " ",
    None,
    "Ann  Smith ",
    "review",
    "10",
    "true",
    "kel vari",
    "na AND velora",
    "vel*",
    "velor",
    "tmarin na",
]
APIS = "query query query nested terms count in_list prefix wildcard tagged tags nearby nearby similar other".split()
CLAUSES = [
    "type:post",
    "name:review",
    "name:K*",
    "properties.text:VELO*",
    "properties.text:na",
    "tags:zubrel",
    "colour:red",
]
PATTERNS = [
    "*",
    "v*",
    "*a",
    "*el*",
    "k?sh*l",
    "ke?v",
    "a\\*b",
    "a\\",
    "ke%l",
    "k1",
    "K",
    "?",
    "*a*a*",
    "x?y",
    "velo",
    " ",
    None,
]
QUERY_PARTS = [
    *CLAUSES,
    *"velora brundi K?l* vel*a Velora~1 zubrle~ /ko?a?sh[a-e]l.{0,2}/ name:/(Z|K)e./ name:a\\*b id:k1* na^2".split(),
    '"tamrin na"',
    '"Ann Smith"',
    'properties.text:"koshel tamrin"~3',
    '"na na"~2',
    "votes:[10 TO 30}",
    "name:{Kel TO *]",
    "properties.text:(the ering -na)",
    "(Ann Smith OR (+na -koshel))",
    "size.width:12.5",
    "identifier:Kel",
    "codes:z",
]
MALFORMED_QUERIES = [
    "(na",
    "na)",
    "na AND",
    "OR na",
    "?a",
    "name:*",
    '"na',
    "name:",
    "()",
]
WIDTHS = [
    12.5,
    12,
    1.25,
    -12.5,
    -12,
    -1,
    0,
    0.0,
    2e7,
    1.5e-7,
    10**30,
    10**30 + 1,
    -(10**30),
    2**53 + 1,
    2**53,
    None,
]
INVALID_JSON_BODIES = [
    None,
    "",
    "null",
    "[1]",
    '{"id":"k1"',
    '{"id":"k1"} x',
    '{"id":"k1","n":NaN}',
    "{'id':'k1'}",
    '{"id":7}',
    "{}",
]
JSON_VALUES = [
    1,
    -0.5,
    2**63 - 1,
    2**63,
    "7",
    "",
    "é\n",
    True,
    None,
    [],
    [" ", None],
    ["a", 2, False, {"z": 1, "a": "é"}, [None]],
]


def write_table(output_dir, table_name, rows):
    """Write rows to the named Parquet input table, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
    )


class EdgeCaseRowGenerator(random.Random):
    def some(self, factory, max_size):
        """Return a list of up to `max_size` values from `factory`, or occasionally None."""
        return (
            None
            if self.random() < 0.15
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def mostly(self, value):
        return None if self.random() < 0.1 else value

    def text(self):
        if self.random() < 0.25:
            duplicate_text = self.choice(
                ["na", "Tamrin, NA\nkoshel", " ".join(RARE_WORDS[:30])]
            )
            return duplicate_text + self.choice(["", f" u{self.random()}"])
        count = self.choice([0, 1, 3, 6, 12, 40])
        words = self.choices(WORDS, k=count) + self.sample(RARE_WORDS, count // 2)
        return self.mostly(
            "".join(
                word + self.choice([" ", " ", ", ", "\n", ". ", "\xa0"])
                for word in words
            )
        )

    def place(self):
        lat, lng = self.choice(COORDINATES)
        lng_offset = self.uniform(-180, 180) if lat > 89 else self.gauss(0, 0.03)
        return min(90.0, round(lat + self.gauss(0, 0.03), 4)), round(
            (lng + lng_offset + 180) % 360 - 180, 4
        )

    def child(self):
        properties = self.mostly({"text": self.text(), "number": self.choice(NUMBERS)})
        return self.mostly(
            {
                "id": self.choice(IDS),
                "name": self.choice(NAMES[:3] + NAMES),
                "properties": properties,
            }
        )

    def object(self, tenant, object_id):
        return {
            "id": object_id,
            "type": self.choice(
                ["user", "post"] if object_id in POPULAR_IDS else TYPES
            ),
            "appid": self.choice([tenant, tenant, f" {tenant}", None]),
            "name": self.choice(NAMES),
            "timestamp": self.choice(TIMESTAMPS),
            "updated": self.choice(TIMESTAMPS),
            "parentid": self.choice(
                [
                    "k0",
                    None,
                    " ",
                    object_id,
                    *self.choices(IDS, k=4),
                    *self.choices(POPULAR_IDS, k=6),
                ]
            ),
            "creatorid": self.mostly(self.choice(POPULAR_IDS)),
            "votes": self.choice(NUMBERS),
            "tags": self.some(lambda: self.choice(TAGS), 4),
            "stored": self.choice([True, True, False, None]),
            "email": self.choice(
                [
                    None,
                    "ann@mail.test",
                    "Ann@mail.test",
                    "ann@mail.test\n",
                    "zed@mail.test",
                ]
            ),
            "groups": self.choice([None, "users"]),
            "tag": self.choice(TAGS),
            "count": self.choice(NUMBERS),
            "address": self.choice([None, "10 Velora Rd."]),
            "country": self.choice([None, "XA"]),
            "latlng": self.mostly(
                self.choice(EDGE_CASE_LATLNG)
                if self.random() < 0.25
                else "{},{}".format(*self.place())
            ),
            "properties": self.mostly(
                {
                    "title": self.text(),
                    "text": self.text(),
                    "number": self.choice(NUMBERS),
                }
            ),
            "nstd": self.some(self.child, 3),
        }

    def terms(self):
        exact_terms = [
            ("type", "post"),
            ("name", "review"),
            ("name", ""),
            ("properties.text", "na"),
            ("properties.text", "Na"),
        ]
        invalid_terms = [
            ("votes >", "1"),
            (" ", "x"),
            (None, "x"),
            ("type", None),
            (" type", "post"),
        ]
        keys = [
            "votes",
            "votes >",
            "votes<=",
            "properties.number >= ",
            "properties.text<",
            "count =<",
            " votes >",
            "votes =",
        ]
        entries = [
            {"term_key": key, "text_value": text}
            for key, text in exact_terms * 2 + invalid_terms
        ]
        entries += [
            {"term_key": key, "text_value": "x", "number_value": self.choice(NUMBERS)}
            for key in keys
        ]
        return {
            "terms": self.some(lambda: self.mostly(self.choice(entries)), 3),
            "match_all": self.choice([True, False, None]),
        }

    def paged_call(self):
        return {
            "app": self.choice(APPS),
            "type": self.choice([None, None, " ", "post", "address", "user"]),
            "page_no": self.choice([None, 1, 1, 1, 0, -1, 2, 3, 1000, 1001]),
            "page_size": self.choice([None, 0, 1, 2, 5, 2000, 2**31 - 1]),
        }

    def search(self, api):
        queries_by_api = {
            "query": [
                *QUERIES,
                *(
                    " ".join(
                        self.choice(["", "+", "-"]) + c
                        for c in self.choices(CLAUSES, k=n)
                    )
                    for n in [1, 2, 3] * 3
                ),
            ],
            "prefix": [
                "v",
                "vel",
                "velor",
                "Velo",
                "k",
                "k1",
                "K",
                "1",
                "n",
                "a*",
                " z",
                "t",
                "po",
                " ",
                None,
            ],
            "nested": ["VELORA", "review", "review na", "10 Ann Smith", "vel*", None],
            "nearby": [None, "*", "na", "Ann Smith", "zubrel", "vel*"],
            "similar": [self.text(), self.text(), "Note, review", "zubrel kelvari"],
        }
        lat, lng = self.choice(
            [
                self.place(),
                self.place(),
                self.place(),
                COORDINATES[0],
                (91.0, 0.0),
                (float("nan"), None),
            ]
        )
        return {
            **self.paged_call(),
            **self.terms(),
            "api": api,
            "field": self.mostly(self.choice(FIELDS)),
            "query_text": self.choice(queries_by_api.get(api, PATTERNS)),
            "value_list": self.some(
                lambda: self.choice(TAGS if api == "tagged" else TAGS + NAMES + WORDS),
                3,
            ),
            "exclude_id": self.mostly(self.choice(IDS)),
            "lat": lat,
            "lng": lng,
            "radius_km": self.choice([None, -1, 0, 3, 3, 25, 6000, 30000]),
        }

    def query(self):
        if self.random() < 0.15:
            return self.choice(MALFORMED_QUERIES + QUERIES)
        operators = ["", "", "", "+", "-", "NOT "]
        clauses = [
            self.choice(operators) + self.choice(QUERY_PARTS)
            for _ in range(self.randint(1, 3))
        ]
        return self.choice([" ", " ", " AND ", " OR "]).join(clauses)

    def sorted_search(self, api, cursor_keys):
        search = self.search(api)
        if api == "query" or (api == "nearby" and self.random() < 0.6):
            search["query_text"] = self.query()
        return search | {
            "sortby": self.choice(
                [
                    *SORT_KEYS,
                    *MULTI_KEY_SORTS,
                    "size.width",
                    "size.width",
                    "codes,size.width:asc",
                ]
            ),
            "descending": self.choice([True, False, None]),
            "last_key": self.choice([None, None, None, self.choice(cursor_keys)]),
        }

    def free_form(self, obj):
        """Serialize an object to JSON with extra fields, one of which may use both a nested and a dotted path."""
        extra_fields = {
            "size": {"width": self.choice(WIDTHS)},
            "identifier": self.choice(NAMES),
            "codes": JSON_VALUES[-1],
        }
        dotted_field = (
            {"size.width": self.choice(WIDTHS)} if self.random() < 0.2 else {}
        )
        return json.dumps(
            obj | dict(self.sample(list(extra_fields.items()), 2)) | dotted_field
        )

    def call_tables(self, objects):
        """Generate search logs, a misspelled document, and full-object uploads with their own tenant and searches."""
        docids = range(997, 2900, 3)
        upload_ids = range(10_000, 10_400)
        misspelled_text = "veloar tmarinna kösshell bürndi"
        return {
            "search_calls": [
                {
                    "search_id": n,
                    "called_at": START_TIME + timedelta(hours=n % 170),
                    **self.sorted_search(api, docids),
                }
                for n, api in enumerate(APIS * 50)
            ],
            "upload_searches": [
                {
                    "search_id": n,
                    **self.sorted_search(api, upload_ids),
                    "app": self.choice(["whole"] * 30 + APPS),
                }
                for n, api in enumerate(APIS * 50)
            ],
            "json_uploads": [
                {
                    "upload_id": n,
                    "app": "whole",
                    "arrived_at": START_TIME,
                    "body": self.free_form(obj),
                }
                for n, obj in zip(upload_ids, objects)
            ],
            "indexed_objects": [
                {
                    "docid": 999,
                    "tenant": "root",
                    "id": "typos",
                    "properties": {"text": misspelled_text},
                }
            ],
            "multiscript_texts": [],
            "multiscript_searches": [],
        }

    def body(self):
        if self.random() < 0.15:
            return self.choice(
                [
                    *INVALID_JSON_BODIES,
                    '{"id":1,"id":"k1","a":{"b":1},"a":{"c":1e2},"\\u0061b":-0}',
                ]
            )
        keys = self.sample(
            ["votes", "type", "a.b", "latlng", "tags", "settings", "", "nstd"], 3
        )
        payload = {
            "id": self.choice(IDS[:40]),
            **{key: self.choice(JSON_VALUES) for key in keys},
        }
        payload[self.choice(["a", "datatypes"])] = {
            "b": self.choice(JSON_VALUES),
            "nstd": {"settings": {"deep": 1}},
        }
        return json.dumps(payload, indent=self.choice([None, 1]))

    def feed(self, count, id_col, timestamp_col, row_factory):
        """Generate events in arrival order, including late arrivals, with duplicates appended at the end."""
        rows = [
            {
                id_col: n * 7,
                timestamp_col: START_TIME
                + timedelta(hours=n // 5 + self.choice([0, 0, 0, 90])),
                **row_factory(),
            }
            for n in range(count)
        ]
        return sorted(rows, key=lambda row: row[timestamp_col]) + self.sample(
            rows, count // 8
        )

    def change(self):
        app = self.choice(APPS)
        op = self.choice(["index"] * 6 + ["unindex"] * 3 + ["INDEX"])
        return {
            "app": app,
            "op": op,
            **self.object(
                app, self.mostly(self.choice(["k0", *self.choices(IDS, k=2)]))
            ),
        }

    def tables(self):
        keys = dict.fromkeys(
            (self.choice(TENANTS), self.choice(IDS)) for _ in range(900)
        )
        objects = [
            {"tenant": tenant, **self.object(tenant, object_id)}
            for tenant, object_id in keys
        ]
        objects += [
            {"tenant": "root", **self.object("root", f"c{n}"), "parentid": f"c{n - 1}"}
            for n in range(70)
        ]
        modified_objects = (
            {
                **o,
                **dict(self.sample(list(self.object(o["tenant"], o["id"]).items()), 2)),
            }
            for o in objects[60:200]
        )
        documents = [
            {
                "text": self.text(),
                "lang": self.mostly("en"),
                "n_chars": self.choice(NUMBERS),
            }
            for _ in range(400)
        ]
        changes = self.feed(400, "seq", "arrived_at", self.change)
        return {
            "indexed_objects": [
                {"docid": 1000 + 3 * n, **o}
                for n, o in enumerate(objects[:600] + objects[640:])
            ],
            "store_objects": [*modified_objects, *objects[200:]],
            "object_changes": [
                *changes,
                {"seq": 1, "op": "unindex", "arrived_at": START_TIME, "id": "c3"},
            ],
            "json_uploads": self.feed(
                300,
                "upload_id",
                "arrived_at",
                lambda: {"app": self.choice(APPS), "body": self.body()},
            ),
            "id_lookups": self.feed(
                200,
                "call_id",
                "called_at",
                lambda: {
                    "app": self.choice(APPS),
                    "ids": self.some(lambda: self.mostly(self.choice(IDS)), 40),
                },
            ),
            "apps": [
                *({"tenant": tenant} for tenant in ("lumovek", "007", "", "idle")),
                *(
                    {"tenant": tenant, "deleted_at": START_TIME}
                    for tenant in ("a/b é", "gone")
                ),
            ],
            "saved_searches": [
                {"search_id": n, **self.search(api)} for n, api in enumerate(APIS * 60)
            ],
            "page_requests": [
                {
                    **self.paged_call(),
                    "request_id": n,
                    "sortby": self.choice(SORT_KEYS + MULTI_KEY_SORTS),
                    "descending": self.choice([True, False, None]),
                    "last_key": self.choice(
                        [None, None, 5, *self.choices(range(1000, 2800, 3), k=2)]
                    ),
                }
                for n in range(250)
            ],
            "purge_rules": [
                {"rule_id": 99, "app": "007", "terms": []},
                {"rule_id": 98, "app": "a/b é", "terms": None},
                {"rule_id": 97, "app": " ", "terms": None},
                *(
                    rule
                    for n in range(16)
                    if (
                        rule := {"rule_id": n, "app": self.choice(APPS), **self.terms()}
                    )["terms"]
                ),
            ],
            "documents": [{"doc_id": n, **row} for n, row in enumerate(documents)],
            "benchmark": [{"item_id": n, "text": self.text()} for n in range(25)],
            "conversations": [
                {
                    "conv_id": n % 40,
                    "turn": self.choice(NUMBERS),
                    "role": self.mostly("assistant"),
                    "text": self.text(),
                }
                for n in range(300)
            ],
        }


def write_edge_case_tables(output_dir, seed=1):
    generator = EdgeCaseRowGenerator(seed)
    tables = generator.tables()
    call_tables = generator.call_tables(tables["store_objects"])
    for name in TABLE_SCHEMAS:
        write_table(output_dir, name, tables.get(name, []) + call_tables.get(name, []))
