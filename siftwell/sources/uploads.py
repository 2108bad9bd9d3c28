"""Parse the free-form JSON bodies of uploads, for both batch and streaming jobs.

Parsing runs in Python because Spark's built-in JSON functions require a fixed depth or, with variants, reorder
keys, reject duplicate keys and accept trailing garbage. Nesting depth and number length are unlimited.
"""

import json
import math
import re
import sys
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from siftwell.operators.calls import resolve_tenant
from siftwell.operators.scaling import checkpoint_for_join, spread
from siftwell.schema import DEFAULT_TENANT, FREE_FORM_CONTENT_SCHEMA

# Serialize the parser with each task so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Objects under these top-level keys are stored but not indexed.
IGNORED_KEYS = (
    "settings",
    "datatypes",
    "deviceState",
    "deviceMetadata",
    "resourcePermissions",
    "validationConstraints",
)

_BODY_SCHEMA = f"flaw string, id string, type string, {FREE_FORM_CONTENT_SCHEMA}"

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[-+.\w]++|[^ \t\n\r]', re.DOTALL)


class _RawJson(str):
    """Already serialized JSON. Integers are stored this way because Python refuses to parse very long ones."""


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text if text.isascii() else _LONE_SURROGATE.sub("�", text)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_integer(digits: str) -> _RawJson:
    return _RawJson("0" if digits == "-0" else digits)


def _parse_json(text: str) -> object:
    return json.loads(text, parse_constant=_reject_constant, parse_int=_parse_integer)


def _parse_json_iteratively(text: str) -> object:
    """Parse like `_parse_json`, using an explicit stack for input nested too deeply for the standard parser."""
    root, key, expected = [], None, "value"
    stack = [root]
    for token in _TOKEN.findall(text):
        container = stack[-1]
        closing_token, member_start = (
            ("}", "key") if isinstance(container, dict) else ("]", "value")
        )
        if (
            token == closing_token
            and container is not root
            and expected == ("," if container else member_start)
        ):
            stack.pop()
            expected = ","
        elif expected in ",:" and token == expected and container is not root:
            expected = member_start if token == "," else "value"
        elif expected == "key" and token[0] == '"':
            key, expected = _parse_json(token), ":"
        elif expected == "value":
            value = {} if token == "{" else [] if token == "[" else _parse_json(token)
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
            expected = {"{": "key", "[": "value"}.get(token, ",")
            if expected != ",":
                stack.append(value)
        else:
            raise ValueError(f"expected {expected} but found {token[:20]}")
    if len(stack) > 1:
        raise ValueError("the text ends too early")
    return root[0]


def _format_float(number: float) -> str:
    """Format a float as its shortest decimal, e.g. 15.0, or 1.5E-7 for very small or large values."""
    if math.isinf(number):
        return "Infinity" if number > 0 else "-Infinity"
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def _to_text(value: object) -> str:
    """Return strings unquoted and serialize any other value as compact JSON."""
    if isinstance(value, str):
        return _sanitize_surrogates(str(value))
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list):
            is_object = isinstance(value, dict)
            members = (
                ((key, _RawJson(":"), child) for key, child in value.items())
                if is_object
                else zip(value)
            )
            parts = [part for member in members for part in (_RawJson(","), *member)][
                1:
            ]
            chunks.append("{" if is_object else "[")
            stack += [_RawJson("}" if is_object else "]"), *reversed(parts)]
        elif isinstance(value, float):
            chunks.append(_format_float(value))
        else:
            chunks.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return _sanitize_surrogates("".join(chunks))


def _to_typed_value(value: object) -> dict:
    if isinstance(value, list):
        return {
            "kind": "array",
            "elements": [_to_text(element) for element in value if element is not None],
        }
    if isinstance(value, bool):
        return {"kind": "boolean", "text_value": "true" if value else "false"}
    if type(value) is str:
        return {"kind": "string", "text_value": _sanitize_surrogates(value)}
    is_long = (
        isinstance(value, _RawJson)
        and len(value) <= 20
        and -(2**63) <= int(value) < 2**63
    )
    return {
        "kind": "long" if is_long else "double",
        "text_value": _to_text(value),
        "number_value": float(value),
    }


def _flatten_fields(content: dict) -> list[dict]:
    """Flatten nested objects into scalar and array fields, named by their dot-separated key paths."""
    fields = []
    stack = [
        (k, v)
        for k, v in content.items()
        if k != "nstd" and not (k in IGNORED_KEYS and isinstance(v, dict))
    ]
    while stack:
        name, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{name}.{key}", child) for key, child in value.items()]
        elif value is not None:
            fields.append(
                {"field": _sanitize_surrogates(name), **_to_typed_value(value)}
            )
    return fields[::-1]


def parse_body(body: str | None, include_children: bool = True) -> dict:
    """Return a body's `id`, `type`, `fields` and `children`, or its `flaw`: 'malformed', 'no_id' or 'bad_nested'."""
    try:
        try:
            content = _parse_json(body or "")
        except RecursionError:
            content = _parse_json_iteratively(body)
    except ValueError:
        return {"flaw": "malformed"}
    if not isinstance(content, dict):
        return {"flaw": "malformed"}

    metadata = {
        key: _sanitize_surrogates(content[key])
        for key in ("id", "type")
        if type(content.get(key)) is str
    }
    nested = content.get("nstd")
    if "id" not in metadata:
        return {"flaw": "no_id"}
    if not (nested is None or isinstance(nested, list)):
        return {"flaw": "bad_nested", **metadata}
    nested = nested if nested and include_children else []
    children = [
        (
            {"source": _to_text(c), "fields": _flatten_fields(c)}
            if isinstance(c, dict)
            else None
        )
        for c in nested
    ]
    return {**metadata, "fields": _flatten_fields(content), "children": children}


def parse_uploads(
    uploads: DataFrame,
    default_tenant: str = DEFAULT_TENANT,
    parts: Sequence[str] = ("id", "type", "fields", "children"),
) -> DataFrame:
    """Return one row per `upload_id` with its `tenant`, `body`, `flaw` and the requested `parts` from `parse_body`.

    `flaw` is null for a valid upload, and otherwise 'no_tenant', 'malformed', 'no_id' or 'bad_nested'.
    Only the bodies of duplicate upload ids are shuffled, and the Python UDF does not send bodies back to the JVM.
    """
    result_schema = StructType(
        [
            field
            for field in StructType.fromDDL(_BODY_SCHEMA)
            if field.name in ("flaw", *parts)
        ]
    )
    arrow_type = to_arrow_type(result_schema)
    include_children = "children" in parts

    @F.arrow_udf(result_schema)
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_body(body, include_children) for body in bodies.to_pylist()],
            arrow_type,
        )

    duplicate_ids = checkpoint_for_join(
        uploads.groupBy("upload_id")
        .count()
        .where(F.col("count") > 1)
        .select("upload_id")
    )
    rows = spread(uploads, "upload_id").select(
        "upload_id", resolve_tenant("app", default_tenant).alias("tenant"), "body"
    )
    unique_rows = rows.join(duplicate_ids, "upload_id", "left_anti")
    deduplicated_rows = rows.join(
        duplicate_ids, "upload_id", "left_semi"
    ).dropDuplicates(["upload_id"])
    # Mark the UDF nondeterministic, or Spark would parse each body again for every downstream filter on its result.
    return (
        unique_rows.unionByName(deduplicated_rows)
        .withColumn("read", parse_bodies.asNondeterministic()("body"))
        .select(*rows.columns, "read.*")
        .withColumn(
            "flaw",
            F.when(F.col("tenant").isNull(), "no_tenant").otherwise(F.col("flaw")),
        )
    )
