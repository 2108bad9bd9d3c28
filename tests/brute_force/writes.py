"""Brute-force reference implementations of index maintenance, reconciliation, change feeds and JSON uploads."""

import json
from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force.contents import get_ancestor_chain, iter_field_tokens
from tests.brute_force.searches import lookup_objects_by_id, build_terms_predicate

# Placeholder for any docid greater than the maximum in indexed_objects.
NEW_DOCID = "new"

COLUMNS = (
    "id type appid name timestamp updated parentid creatorid votes tags stored email groups tag count "
    "address country latlng properties nstd"
).split()


def summary(obj):
    return (
        obj["type"],
        obj["name"],
        obj["updated"],
        b.value(obj, b.TEXT),
        len(b.children(obj)),
    )


def is_orphan(tables, obj):
    return (
        b.key(obj) not in tables.store
        and obj["appid"] == obj["tenant"]
        and obj["stored"] is True
    )


def get_changed_columns(indexed, stored):
    return sorted(column for column in COLUMNS if indexed[column] != stored[column])


def get_deleted_keys(tables):
    return {
        key
        for key, change in tables.last_changes.items()
        if change["op"] == "unindex" and key in tables.index
    }


def rebuild_index(tables):
    stored_by_tenant = b.group_by(tables.store_objects, lambda o: o["tenant"])
    for tenant in (app["tenant"] for app in tables.apps if app["deleted_at"] is None):
        objects = stored_by_tenant[tenant]
        postings = [
            (field, term)
            for _, _, field, tokens in iter_field_tokens(objects)
            for term in set(tokens)
        ]
        n_children = sum(len(b.children(o)) for o in objects)
        n_points = sum(b.point(o) is not None for o in objects)
        yield tenant, len(objects), n_children, len(set(postings)), len(
            postings
        ), n_points


def rebuild_one_tenant(tables):
    objects = [o for o in tables.indexed_objects if o["tenant"] != "lumovek"]
    objects += [o for o in tables.store_objects if o["tenant"] == "lumovek"]
    return [(*b.key(o), o.get("docid", NEW_DOCID), *summary(o)) for o in objects]


def upsert_objects(tables):
    merged = {
        **tables.index,
        **{b.key(c): c for c in tables.valid_changes if c["op"] == "index"},
    }
    return [
        (*key, o.get("docid", NEW_DOCID), o.get("seq"), *summary(o))
        for key, o in merged.items()
    ]


def delete_objects(tables):
    for key in tables.index.keys() - {
        b.key(c) for c in tables.valid_changes if c["op"] == "unindex"
    }:
        obj = tables.index[key]
        yield from (
            (*key, pos, obj["docid"], obj["type"], doc["name"])
            for pos, doc in [(-1, obj), *b.children(obj)]
        )


def delete_by_terms(tables):
    rules = b.group_by(tables.purge_rules, lambda rule: b.tenant(rule["app"]))
    for key, obj in tables.index.items():
        root_doc = b.documents(obj)[-1]
        matched_rule_ids = [
            r["rule_id"]
            for r in rules[obj["tenant"]]
            if not r["terms"]
            or build_terms_predicate(r["terms"], r["match_all"])(root_doc)
        ]
        yield *key, bool(matched_rule_ids), min(matched_rule_ids, default=None)


def erase_user_content(tables):
    deleted_users = {
        key for key in get_deleted_keys(tables) if tables.index[key]["type"] == "user"
    }
    for key, obj in tables.index.items():
        if user_ids := [
            user_id
            for user_id in (obj["id"], obj["creatorid"])
            if (obj["tenant"], user_id) in deleted_users
        ]:
            yield *key, obj["type"], user_ids[0], len(b.children(obj))


def delete_descendants(tables):
    deleted_keys = get_deleted_keys(tables)
    for key, obj in tables.index.items():
        if deleted_ancestors := [
            (depth, o["id"])
            for depth, o in enumerate(get_ancestor_chain(tables, obj)[0])
            if b.key(o) in deleted_keys
        ]:
            yield *key, obj["type"], *deleted_ancestors[0]


def drop_deleted_apps(tables):
    deleted_tenants = {
        app["tenant"] for app in tables.apps if app["deleted_at"] is not None
    }
    for tenant in {*tables.by_tenant, *(app["tenant"] for app in tables.apps)}:
        before = tables.by_tenant.get(tenant, [])
        after = [] if tenant in deleted_tenants else before
        yield tenant, tenant in deleted_tenants, len(before), len(after), sum(
            len(b.children(o)) for o in after
        )


def assign_docids(tables):
    return [
        (*key, o.get("docid", NEW_DOCID), key not in tables.index)
        for key, o in {**tables.store, **tables.index}.items()
    ]


def export_and_reload_objects(tables):
    return [
        tuple(o[column] for column in ["docid", "tenant", *COLUMNS])
        for o in tables.indexed_objects
    ]


def index_drift_report(tables):
    yield from (
        (*key, "not_indexed", []) for key in tables.store.keys() - tables.index.keys()
    )
    yield from (
        (*key, "not_stored", []) for key in tables.index.keys() - tables.store.keys()
    )
    for key in tables.index.keys() & tables.store.keys():
        if changed_columns := get_changed_columns(tables.index[key], tables.store[key]):
            yield *key, "stale", changed_columns


def repair_index(tables):
    for key, obj in {**tables.store, **tables.index}.items():
        if key not in tables.index:
            yield *key, NEW_DOCID, "added", *summary(obj)
        elif key in tables.store and get_changed_columns(obj, tables.store[key]):
            yield *key, NEW_DOCID, "refreshed", *summary(tables.store[key])
        elif not is_orphan(tables, obj):
            yield *key, obj["docid"], "kept", *summary(obj)


def remove_orphans(tables):
    return [
        (*k, o["docid"], o["type"], len(b.children(o)), is_orphan(tables, o))
        for k, o in tables.index.items()
        if k not in tables.store
    ]


def dangling_references(tables):
    for field in ("parentid", "creatorid"):
        for (tenant, target), objects in b.group_by(
            tables.indexed_objects, lambda o: (o["tenant"], o[field])
        ).items():
            if not b.blank(target) and (tenant, target) not in tables.index:
                yield tenant, field, target, len(objects), min(
                    o["docid"] for o in objects
                ), (tenant, target) in tables.store


def compact_change_feed(tables):
    effects = {
        ("index", True): "replace",
        ("index", False): "insert",
        ("unindex", True): "delete",
        ("unindex", False): "none",
    }
    for key, changes in b.group_by(tables.valid_changes, b.key).items():
        n_out_of_order = sum(
            any(
                x["seq"] > c["seq"] and x["arrived_at"] < c["arrived_at"]
                for x in changes
            )
            for c in changes
        )
        yield *key, len(changes), changes[-1]["seq"], changes[-1]["op"], effects[
            changes[-1]["op"], key in tables.index
        ], n_out_of_order


def build_postings_by_key(index):
    text_rows = (row for row in iter_field_tokens(index.values()) if row[2] == b.TEXT)
    return {
        (*b.key(o), doc_pos, term): positions
        for o, doc_pos, _, tokens in text_rows
        for term, positions in b.positions(tokens).items()
    }


def update_postings(tables):
    old = build_postings_by_key(tables.index)
    new = build_postings_by_key(tables.changed_index)
    for posting in old.keys() | new.keys():
        if old.get(posting) != new.get(posting):
            action = (
                "add"
                if posting not in old
                else "change" if posting in new else "remove"
            )
            yield *posting, action, new.get(posting, [])


def route_calls_to_tenants(tables):
    sources = [
        (tables.object_changes, "seq"),
        (tables.json_uploads, "upload_id"),
        (tables.id_lookups, "call_id"),
    ]
    calls = [
        (id_column, call["app"])
        for rows, id_column in sources
        for call in b.distinct(rows, id_column)
    ]
    for tenant, tenant_calls in b.group_by(
        calls, lambda call: b.tenant(call[1]) or ""
    ).items():
        source_counts, apps = Counter(id_column for id_column, _ in tenant_calls), [
            app for _, app in tenant_calls
        ]
        n_padded = sum(app is not None and app != b.trim(app) for app in apps)
        has_index = tenant != "" and tenant in tables.by_tenant
        yield tenant, *(
            source_counts[id_column] for _, id_column in sources
        ), apps.count(None), n_padded, has_index


def stream_change_feed(tables):
    return [
        (*key, o.get("seq"), *summary(o)) for key, o in tables.changed_index.items()
    ]


def stream_lookup_orphans(tables):
    calls = sorted(
        b.distinct(tables.id_lookups, "call_id"), key=lambda call: call["called_at"]
    )
    orphan_hits = (
        (b.key(o), call["call_id"])
        for call in calls
        for o in lookup_objects_by_id(tables, call)
        if is_orphan(tables, o)
    )
    return [
        (*key, len(hits), hits[0][1], hits[-1][1])
        for key, hits in b.group_by(orphan_hits, lambda h: h[0]).items()
    ]


def leaves(content, path=()):
    ignored = "settings datatypes deviceState deviceMetadata resourcePermissions validationConstraints".split()
    for name, value in content.items():
        if value is None or (
            not path
            and (name == "nstd" or (name in ignored and isinstance(value, dict)))
        ):
            continue
        yield from (
            leaves(value, (*path, name))
            if isinstance(value, dict)
            else [(".".join((*path, name)), value)]
        )


def uploads(tables):
    for row in b.distinct(tables.json_uploads, "upload_id"):
        try:
            content = json.loads(row["body"] or "", parse_constant=int)
        except ValueError:
            content = None
        object_id = (
            content["id"]
            if isinstance(content, dict) and isinstance(content.get("id"), str)
            else None
        )
        checks = {
            "no_tenant": b.tenant(row["app"]) is None,
            "malformed": not isinstance(content, dict),
            "no_id": object_id is None,
            "bad_nested": object_id is not None
            and not isinstance(content.get("nstd"), list | None),
        }
        error = next((reason for reason, failed in checks.items() if failed), None)
        fields = [] if error else list(leaves(content))
        yield {
            **row,
            "tenant": b.tenant(row["app"]),
            "id": object_id,
            "flaw": error,
            "content": content,
            "fields": fields,
        }


def iter_upload_fields(tables):
    return (
        (upload, field, value)
        for upload in uploads(tables)
        for field, value in upload["fields"]
    )


def elements(array):
    json_options = {"ensure_ascii": False, "separators": (",", ":")}
    serialized = (
        x if isinstance(x, str | None) else json.dumps(x, **json_options) for x in array
    )
    return [text for text in serialized if not b.blank(text)]


def flatten_json_fields(tables):
    for upload, field, value in iter_upload_fields(tables):
        if isinstance(value, str | bool):
            yield upload["upload_id"], field, (
                "string" if isinstance(value, str) else "boolean"
            ), b.to_text(value), None
        elif isinstance(value, int) and value in range(-(2**63), 2**63):
            yield upload["upload_id"], field, "long", str(value), float(value)
        elif not isinstance(value, list):
            yield upload["upload_id"], field, "double", None, float(value)


def json_array_fields(tables):
    for upload, field, value in iter_upload_fields(tables):
        if isinstance(value, list) and elements(value):
            yield upload["upload_id"], field, elements(value), ",".join(
                elements(value)
            ) + ","


def field_catalog(tables):
    keywords = "tag key name type tags email appid votes groups updated password parentid creatorid timestamp"
    field_types = {
        **dict.fromkeys(f"{keywords} identifier nstdparentid token".split(), "keyword"),
        "id": "id",
        "latlng": "geo",
    }
    for (tenant, field), rows in b.group_by(
        iter_upload_fields(tables), lambda f: (f[0]["tenant"], f[1])
    ).items():
        ids = {upload["upload_id"] for upload, _, _ in rows}
        type_counts = Counter(type(value) for _, _, value in rows)
        counts = (
            type_counts[str],
            type_counts[int] + type_counts[float],
            type_counts[bool],
            type_counts[list],
        )
        yield tenant, field, field_types.get(field, "text"), len(ids), min(ids), *counts


def field_kind_conflicts(tables):
    sortable_fields = (
        f
        for f in iter_upload_fields(tables)
        if not isinstance(f[2], list) or elements(f[2])
    )
    for (tenant, field), rows in b.group_by(
        sortable_fields, lambda f: (f[0]["tenant"], f[1])
    ).items():
        writes = sorted(
            {
                (
                    u["upload_id"],
                    "number" if type(v) in (int, float) else "text",
                    u["id"],
                )
                for u, _, v in rows
            }
        )
        first_upload_id, expected_kind, _ = writes[0]
        yield from (
            (upload_id, field, tenant, object_id, kind, expected_kind, first_upload_id)
            for upload_id, kind, object_id in writes
            if kind != expected_kind
        )


def ingest_json_files(tables):
    conflicting_ids = {row[0] for row in field_kind_conflicts(tables)}
    validated = [
        (u, u["flaw"] or ("conflict" if u["upload_id"] in conflicting_ids else None))
        for u in uploads(tables)
    ]
    latest_by_key = {b.key(u): u for u, error in validated if not error}
    return [
        (
            u["upload_id"],
            *b.key(u),
            error or ("indexed" if latest_by_key[b.key(u)] is u else "superseded"),
        )
        for u, error in validated
    ]


def stream_json_uploads(tables):
    for key, upload in {b.key(u): u for u in uploads(tables) if not u["flaw"]}.items():
        object_type, nested = (
            upload["content"].get("type"),
            upload["content"].get("nstd") or [],
        )
        field_names = sorted(dict(upload["fields"]))
        n_children = sum(isinstance(child, dict) for child in nested)
        yield *key, upload["upload_id"], (
            object_type if isinstance(object_type, str) else None
        ), field_names, n_children
