"""Column expressions for object fields: searchable text, sort values and search predicates.

The `has_...` predicates apply to rows of `operators.documents.documents`. They never return null, so
they can be combined safely with `&`, `|` and `~`. They return false if the document lacks the field.
Search values are compared without normalization, while tokens in text fields are lowercased.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.text import is_filled, min_phrase_slop, words
from siftwell.schema import (
    ALL_FIELDS,
    INTEGER_FIELDS,
    NUMBER,
    ROOT_DOCUMENT_POS,
    TEXT,
    TEXT_FIELDS,
)

DOCID_FIELD = "_docid"
SORT_FIELDS = (DOCID_FIELD, *(field for field in ALL_FIELDS if field != "nstdparentid"))

# Sort values are hex-encoded. Replacing each digit with its complement reverses the sort order.
_HEX_DIGITS = "0123456789ABCDEF"
# The first digit is a type prefix. Missing values sort as 0 among numbers and before all strings.
_NEGATIVE, _MISSING, _POSITIVE, _TEXT = "0123"


def child_count() -> Column:
    """Count an object's nested children (the non-null elements of `nstd`)."""
    return F.coalesce(F.array_size(F.array_compact("nstd")), F.lit(0))


def default_sort_order() -> list[Column]:
    """Return the default sort order: timestamp descending (null as 0), then docid ascending."""
    return [F.coalesce("timestamp", F.lit(0)).desc(), F.col("docid")]


def list_sort_key(elements: Column | str) -> Column:
    """Build a list's sort key: each non-blank element followed by a comma, or null if there are none."""
    return F.concat(
        F.nullif(F.array_join(F.filter(elements, is_filled), ","), F.lit("")),
        F.lit(","),
    )


def sort_value(field: str) -> Column:
    """Return the sort value for a field in `SORT_FIELDS`: a number (null as 0) or untokenized text."""
    if field == DOCID_FIELD:
        return F.col("docid")
    if field in INTEGER_FIELDS:
        return F.coalesce(F.col(field).cast("bigint"), F.lit(0))
    if field == "tags":
        return list_sort_key("tags")
    if field == "latlng":
        return F.when(~F.col("latlng").contains(","), F.col("latlng"))
    return F.col(field).cast("string")


def _encode_sortable_integer(number: Column) -> Column:
    number = number.cast("bigint")
    sign = F.when(number < 0, _NEGATIVE).when(number > 0, _POSITIVE)
    return F.concat(sign, F.lpad(F.hex(number), 16, "0"))


def _encode_sortable_decimal(number: Column) -> Column:
    """Encode an arbitrary-precision numeric string for sorting: sign, order of magnitude, then significant digits."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, r"(\d+)\.?(\d*)E?(.*)", group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    scale = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("bigint"), F.lit(0))
    )
    # Shift each digit up by one to reserve 0 as the terminator.
    magnitude = F.concat(
        F.hex(scale + 2**33),
        F.translate(F.rtrim(digits, F.lit("0")), _HEX_DIGITS, _HEX_DIGITS[1:]),
        F.lit("0"),
    )
    magnitude = F.when(number.endswith("Infinity"), "F").when(digits != "", magnitude)
    negative = F.concat(
        F.lit(_NEGATIVE), F.translate(magnitude, _HEX_DIGITS, _HEX_DIGITS[::-1])
    )
    signed = F.when(number.startswith("-"), negative).otherwise(
        F.concat(F.lit(_POSITIVE), magnitude)
    )
    return F.coalesce(signed, F.lit(_MISSING))


def typed_sort_values(requested_fields: Column, fields: Sequence[str]) -> Column:
    """Encode the `fields` that appear in `requested_fields` as (field, text) structs for `sort_key`."""

    def encode_field(field: str) -> Column:
        value = sort_value(field)
        is_number = field == DOCID_FIELD or field in INTEGER_FIELDS
        encoded = (
            _encode_sortable_integer(value)
            if is_number
            else F.concat(F.lit(_TEXT), F.hex(value))
        )
        return F.when(
            F.array_contains(requested_fields, field),
            F.struct(F.lit(field).alias("field"), encoded.alias("text")),
        )

    return F.array_compact(F.array(*map(encode_field, fields or [DOCID_FIELD])))


def free_form_sort_values(requested_fields: Column) -> Column:
    """Like `typed_sort_values`, but for free-form objects, where any field is sortable as a number or as text."""

    def encode_field(field: Column) -> Column:
        is_point = (field["field"] == "latlng") & field["text_value"].contains(",")
        value = F.coalesce(
            F.when(~is_point, field["text_value"]), list_sort_key(field["elements"])
        )
        encoded = F.when(
            field["number_value"].isNull(), F.concat(F.lit(_TEXT), F.hex(value))
        )
        return F.struct(
            field["field"].alias("field"),
            encoded.otherwise(_encode_sortable_decimal(value)).alias("text"),
        )

    entries = F.transform(
        F.filter(
            "fields", lambda field: F.array_contains(requested_fields, field["field"])
        ),
        encode_field,
    )
    entries = F.filter(entries, lambda entry: entry["field"] != DOCID_FIELD)
    return F.concat(entries, typed_sort_values(requested_fields, [DOCID_FIELD]))


def sort_key(keys: Column, sort_values: Column) -> Column:
    """Build an ascending composite sort key string from `keys`, a per-row array of (field, descending).

    Absent fields sort as missing values. If a field has multiple values, the minimum is used.
    """

    def encode_key(key: Column) -> Column:
        min_value = F.array_min(
            F.filter(sort_values, lambda entry: entry["field"] == key["field"])["text"]
        )
        encoded = F.concat(F.coalesce(min_value, F.lit(_MISSING)), F.lit("!"))
        return F.when(
            key["descending"],
            F.translate(encoded, f"!{_HEX_DIGITS}", f"~{_HEX_DIGITS[::-1]}"),
        ).otherwise(encoded)

    return F.array_join(F.transform(keys, encode_key), "")


def field_text(field: str) -> Column:
    """Return the searchable text of a document's single-valued field, or null if it has none."""
    if field in ("name", TEXT, NUMBER):
        return F.col(f"doc.{field}").cast("string")
    if field == "type":
        return F.col("type")
    if field not in ALL_FIELDS:
        return F.lit(None).cast("string")
    is_root = F.col("child_pos") == ROOT_DOCUMENT_POS
    if field == "nstdparentid":
        return F.when(~is_root, F.col("id"))
    if field == "latlng":
        return F.when(is_root & ~F.col("latlng").contains(","), F.col("latlng"))
    return F.when(is_root, F.col(field).cast("string"))


def field_tokens(field: str) -> Column:
    """Return the tokens of a document's field. The result is null or empty if it has none."""
    if field == "tags":
        return F.when(
            F.col("child_pos") == ROOT_DOCUMENT_POS, F.filter("tags", is_filled)
        )
    text = field_text(field)
    return (
        words(text) if field in TEXT_FIELDS else F.when(text.isNotNull(), F.array(text))
    )


def has_token(field: str, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any token in the field satisfies a predicate, such as `lambda token: token.startswith("an")`."""
    return F.coalesce(F.exists(field_tokens(field), predicate), F.lit(False))


def has_any_token(field: str, *terms: str) -> Column:
    """Check whether the field contains any of the tokens. Skips tokenization if none occurs as a substring."""
    passes_prefilter = F.lit(field not in TEXT_FIELDS)
    if field in TEXT_FIELDS:
        for term in terms:
            passes_prefilter |= F.lower(field_text(field)).contains(term)
    return F.coalesce(
        passes_prefilter & F.arrays_overlap(field_tokens(field), F.lit(list(terms))),
        F.lit(False),
    )


def has_all_tokens(field: str, *terms: str) -> Column:
    """Check whether the field contains all of the tokens."""
    missing = F.array_except(F.lit(list(terms)), field_tokens(field))
    return F.coalesce(F.array_size(missing) == 0, F.lit(False))


def has_phrase(field: str, phrase: str, slop: int = 0) -> Column:
    """Check whether a text field contains the phrase, allowing its words to be up to `slop` positions out of place."""
    return min_phrase_slop(
        field_tokens(field), words(F.lit(phrase)), F.lit(slop)
    ).isNotNull()
