"""Flatten objects into documents and field values, and derive tokens, postings and geo points from them.

Each object produces one root document, plus a child document for each non-null element of its `nstd` array.
A child has its own name, text and number, its parent's type, and its parent's id as `nstdparentid`.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.fields import field_text
from siftwell.functions.segmentation import Tokenizer
from siftwell.functions.space import cell_of, position
from siftwell.functions.text import ASCII_WORD, is_filled, trim_text, words
from siftwell.schema import (
    ALL_FIELDS,
    CHILD_FIELDS,
    INTEGER_FIELDS,
    OBJECT_KEY,
    KEYWORD_FIELDS,
    KEYWORD_NAMES,
    NUMBER,
    ROOT_DOCUMENT_POS,
    TEXT,
    TEXT_FIELDS,
)

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Bytes of text to buffer before counting, roughly two million words.
_COUNTED_AT_ONCE = 16 * 1024**2
# Words never start or end with these characters. Stripping them reduces most whitespace-delimited chunks to plain words.
_OUTER_PUNCTUATION = ".,:;!?()'\""


def documents(objects: DataFrame, fields: Collection[str] = ALL_FIELDS) -> DataFrame:
    """Return one row per document, with the object's columns, `child_pos`, and the document's values in `doc`.

    Pass only the required `fields` so that unused text and child columns are pruned from the scan.
    """
    text = F.col(TEXT) if TEXT in fields else F.lit(None).cast("string")
    root_doc = F.struct(
        "id",
        "name",
        F.struct(text.alias("text"), F.col(NUMBER).alias("number")).alias("properties"),
    )
    if set(fields).isdisjoint(CHILD_FIELDS):
        return objects.withColumns(
            {"child_pos": F.lit(ROOT_DOCUMENT_POS), "doc": root_doc}
        )
    all_docs = F.concat(F.array(root_doc), F.coalesce("nstd", F.array()))
    return (
        objects.select("*", F.posexplode(all_docs).alias("child_pos", "doc"))
        .where(F.col("doc").isNotNull())
        .withColumn("child_pos", F.col("child_pos") + ROOT_DOCUMENT_POS)
    )


def explode_field_values(objects: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per document and populated field, adding `child_pos`, `field` and the string `value`.

    Array fields also get their non-blank `elements`. Free-form objects store their fields in a `fields`
    array instead of separate columns, and all of those fields are returned.
    """
    if "fields" in objects.columns:
        return _explode_free_form_values(objects)
    tags = (
        F.filter("tags", is_filled)
        if "tags" in fields
        else F.lit(None).cast("array<string>")
    )
    tags_marker = F.when(
        (F.col("child_pos") == ROOT_DOCUMENT_POS) & (F.array_size("tags") > 0), ""
    )
    values = F.array(
        *(tags_marker if field == "tags" else field_text(field) for field in fields)
    ).cast("array<string>")
    return (
        documents(objects.withColumn("tags", tags), fields)
        .select("*", F.posexplode(values).alias("field", "value"))
        .where(F.col("value").isNotNull())
        .withColumn("field", F.lit(list(fields)).cast("array<string>")[F.col("field")])
        .withColumn("elements", F.when(F.col("field") == "tags", F.col("tags")))
    )


def to_field_entry(field: str, value: Column) -> Column:
    """Convert a typed column value to an entry of a free-form object's `fields` array."""
    kind = (
        "long"
        if field in INTEGER_FIELDS
        else {"tags": "array", "stored": "boolean"}.get(field, "string")
    )
    return F.struct(
        F.lit(field).alias("field"),
        F.lit(kind).alias("kind"),
        (F.lit(None) if kind == "array" else value).cast("string").alias("text_value"),
        (value if kind == "long" else F.lit(None)).cast("double").alias("number_value"),
        (value if kind == "array" else F.lit(None))
        .cast("array<string>")
        .alias("elements"),
    )


def normalize_to_free_form(objects: DataFrame) -> DataFrame:
    """Populate `fields` and `children` for objects with only typed columns, so all objects can be read the same way."""

    def to_field_entries(values: dict[str, Column]) -> Column:
        entries = (
            F.when(value.isNotNull(), to_field_entry(field, value))
            for field, value in values.items()
        )
        return F.array_compact(F.array(*entries))

    def normalize_child(child: Column) -> Column:
        values = {
            "name": child["name"],
            TEXT: child["properties"]["text"],
            NUMBER: child["properties"]["number"],
        }
        return F.when(
            child.isNotNull(),
            F.struct(
                F.to_json(child).alias("source"),
                to_field_entries(values).alias("fields"),
            ),
        )

    root_fields = to_field_entries(
        {field: F.col(field) for field in ALL_FIELDS if field != "nstdparentid"}
    )
    children = F.coalesce("children", F.transform("nstd", normalize_child), F.array())
    return objects.withColumns(
        {"fields": F.coalesce("fields", root_fields), "children": children}
    )


def _explode_free_form_values(objects: DataFrame) -> DataFrame:
    def build_child_fields(child: Column) -> Column:
        own_fields = F.filter(
            child["fields"],
            lambda entry: ~entry["field"].isin("id", "type", "nstdparentid"),
        )
        return F.concat(
            own_fields,
            F.array(
                to_field_entry("type", F.col("type")),
                to_field_entry("nstdparentid", F.col("id")),
            ),
        )

    def merge_entries(name: Column) -> Column:
        matching_entries = F.filter("listed", lambda entry: entry["field"] == name)
        values = F.transform(
            matching_entries,
            lambda entry: F.coalesce(entry["elements"], F.array(entry["text_value"])),
        )
        array_entry = matching_entries[0].withField(
            "text_value", F.lit(None).cast("string")
        )
        merged = array_entry.withField("elements", F.flatten(values))
        return F.when(F.size(matching_entries) == 1, matching_entries[0]).otherwise(
            merged
        )

    # Different paths can resolve to the same field name, in which case their values are merged.
    names = F.array_distinct("listed.field")
    entries = F.when(F.size(names) == F.size("listed"), F.col("listed")).otherwise(
        F.transform(names, merge_entries)
    )
    is_latlng = F.col("field") == "latlng"
    fields_per_doc = F.concat(
        F.array("fields"), F.transform("children", build_child_fields)
    )
    return (
        objects.select("*", F.posexplode(fields_per_doc).alias("child_pos", "listed"))
        .withColumn("child_pos", F.col("child_pos") + ROOT_DOCUMENT_POS)
        .select("*", F.inline(entries))
        .withColumn(
            "elements",
            F.filter(
                "elements",
                lambda text: is_filled(text) & ~(is_latlng & text.contains(",")),
            ),
        )
        .withColumn("value", F.coalesce("text_value", F.array_join("elements", " ")))
        .where(F.col("value").isNotNull() & ~(is_latlng & F.col("value").contains(",")))
    )


def tokenize_value(word_rule: Tokenizer = words) -> Column:
    """Tokenize a row from `explode_field_values`, preserving token order and duplicates."""
    keyword_tokens = F.coalesce("elements", F.array("value"))
    return F.when(F.col("field").isin(*KEYWORD_NAMES), keyword_tokens).otherwise(
        word_rule("value")
    )


def tokens(objects: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Return one row per document, field and distinct token, adding `child_pos`, `field`, `term` and `leading`.

    `leading` flags the first token of each value, so counting it gives the number of values with at least one token.
    """
    exploded_terms = F.posexplode(F.array_distinct(tokenize_value())).alias(
        "leading", "term"
    )
    return (
        explode_field_values(objects, fields)
        .select("*", exploded_terms)
        .withColumn("leading", F.col("leading") == 0)
    )


def postings(df: DataFrame, terms: Column, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct element of the `terms` array, with `keep_cols`, `term`, `frequency` and `positions`.

    Equal terms are grouped by sorting within each row, which avoids shuffling every occurrence.
    """
    # Explode a single-element array to evaluate the expression once. Spark would otherwise inline it into later filters.
    terms_df = df.select(*keep_cols, F.explode(F.array(terms)).alias("terms")).where(
        F.array_size("terms") > 0
    )
    term_positions = F.arrays_zip("terms", F.sequence(F.lit(0), F.size("terms") - 1))
    sorted_pairs = F.sort_array(term_positions).cast(
        "array<struct<term:string,position:int>>"
    )
    pairs_df = terms_df.select(
        *keep_cols, F.explode(F.array(sorted_pairs)).alias("pairs")
    )

    # Boundaries are the indices where a run of equal terms starts or the array ends.
    pairs = F.col("pairs")
    boundaries = F.col("borders")
    indices = F.sequence(F.lit(0), F.size(pairs))
    boundaries_df = pairs_df.withColumn(
        "borders",
        F.filter(
            indices,
            lambda i: ~F.get(pairs, i)["term"].eqNullSafe(F.get(pairs, i - 1)["term"]),
        ),
    )
    run_ends = F.slice(boundaries, 2, F.size(boundaries))
    runs = F.transform(
        run_ends, lambda end, i: F.slice(pairs, boundaries[i] + 1, end - boundaries[i])
    )
    return boundaries_df.select(*keep_cols, F.explode(runs).alias("run")).select(
        *keep_cols,
        F.col("run")[0]["term"].alias("term"),
        F.size("run").alias("frequency"),
        F.col("run.position").alias("positions"),
    )


def build_postings(objects: DataFrame, word_rule: Tokenizer) -> DataFrame:
    """Build postings for all fields, including filter and sort columns so that searches need not read the objects.

    A match-all search queries for any id. A free-form object with no id entry in `fields` therefore still gets
    an id posting, with a null term that no predicate matches.
    """
    keep_cols = ["tenant", "docid", "id", "type", "timestamp", "child_pos", "field"]
    if "fields" in objects.columns:
        multi_token_values = explode_field_values(objects, ALL_FIELDS)
        null_id_cols = {
            "child_pos": F.lit(ROOT_DOCUMENT_POS),
            "field": F.lit("id"),
            "value": F.lit(None).cast("string"),
        }
        single_token_values = objects.where(
            ~F.array_contains("fields.field", "id")
        ).withColumns(null_id_cols)
    else:
        multi_token_values = explode_field_values(objects, [*TEXT_FIELDS, "tags"])
        single_token_values = explode_field_values(
            objects, [field for field in KEYWORD_FIELDS if field != "tags"]
        )
    single_token_postings = single_token_values.select(
        *keep_cols,
        F.col("value").alias("term"),
        F.lit(1).alias("frequency"),
        F.array(F.lit(0)).alias("positions"),
    )
    multi_token_postings = postings(
        multi_token_values, tokenize_value(word_rule), keep_cols
    )
    return multi_token_postings.unionByName(single_token_postings).withColumn(
        "leading", F.col("positions")[0] == 0
    )


def word_counts(
    texts: DataFrame, scope: list[str], sign: Column | int = 1
) -> DataFrame:
    """Compute `doc_freq`, `total_freq` and `leading` per scope and `term` for the texts in `value`.

    `leading` counts the texts that start with the term, so it sums to the number of texts. Texts with `sign` -1
    are subtracted. Each task pre-aggregates a bounded buffer of text in Arrow and emits only per-term counts,
    so Spark never materializes a row per occurrence. Words never span whitespace, so each distinct
    whitespace-delimited chunk is tokenized only once. Non-ASCII text is pre-tokenized in Spark.
    """
    metrics = ["doc_freq", "total_freq", "leading"]
    max_buffer_bytes = _COUNTED_AT_ONCE
    word_regex = re.compile(ASCII_WORD)

    def tokenize_texts(values: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return the source text index and the term for every word occurrence, in order."""
        chunk_lists = pc.ascii_split_whitespace(pc.ascii_lower(values))
        chunks = chunk_lists.flatten().dictionary_encode()
        trimmed = pc.ascii_trim(chunks.dictionary, _OUTER_PUNCTUATION).to_pylist()
        chunk_words = [
            (
                [chunk]
                if chunk.isalpha() or not chunk.isascii()
                else word_regex.findall(chunk)
            )
            for chunk in trimmed
        ]
        chunk_words = pa.array(chunk_words, pa.list_(values.type))
        terms = chunk_words.flatten().dictionary_encode()
        codes = pa.ListArray.from_arrays(chunk_words.offsets, terms.indices).take(
            chunks.indices
        )
        text_ids = chunk_lists.value_parent_indices().take(codes.value_parent_indices())
        return text_ids.to_numpy(), pa.DictionaryArray.from_arrays(
            codes.flatten(), terms.dictionary
        )

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        columns = {
            name: pa.concat_arrays([batch[name] for batch in batches])
            for name in batches[0].schema.names
        }
        text_ids, terms = tokenize_texts(columns["value"])
        if not len(terms):
            return []
        codes = terms.indices.to_numpy()
        vocab_size = len(terms.dictionary)
        is_first = np.diff(text_ids, prepend=-1) > 0
        first_codes = np.zeros(len(columns["value"]), np.int32)
        first_codes[text_ids[is_first]] = codes[is_first]
        pair_keys, term_freqs = np.unique(
            text_ids * vocab_size + codes, return_counts=True
        )
        text_ids, codes = np.divmod(pair_keys, vocab_size)
        keys = {
            name: columns[name].dictionary_encode().take(text_ids) for name in scope
        }
        keys["term"] = pa.DictionaryArray.from_arrays(
            codes.astype(np.int32), terms.dictionary
        )
        signs = columns["sign"].to_numpy()[text_ids]
        per_text = pa.table(
            keys
            | dict(
                zip(
                    metrics,
                    [
                        signs,
                        signs * term_freqs,
                        signs * (codes == first_codes[text_ids]),
                    ],
                )
            )
        )
        sums = per_text.group_by(list(keys), use_threads=False).aggregate(
            [(name, "sum") for name in metrics]
        )
        decoded_keys = {
            name: sums[name].cast(values.type.value_type)
            for name, values in keys.items()
        }
        return pa.table(
            decoded_keys | {name: sums[f"{name}_sum"] for name in metrics}
        ).to_batches()

    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from aggregate_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    # Only ASCII and invalid UTF-8 count as one character per byte.
    is_ascii = (F.octet_length("value") == F.length("value")) & F.is_valid_utf8("value")
    value = F.when(is_ascii, F.col("value")).otherwise(
        F.array_join(words("value"), " ")
    )
    input_df = texts.select(
        *scope,
        F.lit(sign).cast("bigint").alias("sign"),
        F.coalesce(value, F.lit("")).alias("value"),
    )
    schema = f"{input_df.select(scope).schema.toNullable().toDDL()}, term string, {' bigint, '.join(metrics)} bigint"
    return (
        input_df.mapInArrow(count_partition_words, schema)
        .groupBy(*scope, "term")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def with_coordinates(objects: DataFrame) -> DataFrame:
    """Return the objects with a non-null `latlng`, parsed into `status`, `lat`, `lng` and `defaulted`.

    A value without a comma has status 'keyword'. Otherwise an unparseable coordinate defaults to 0 (`defaulted`),
    and the status is 'point' or 'out_of_range'. `lat` and `lng` are set only for points.
    """
    parts = [trim_text(F.get(F.split("latlng", ",", 2), i)) for i in (0, 1)]
    coordinates = F.struct(
        *(F.when(part.rlike(_DECIMAL), part.try_cast("double")) for part in parts)
    )
    # Explode a single-element array to parse once. Spark would otherwise inline the expressions into later filters.
    parsed_df = objects.where(F.col("latlng").isNotNull()).select(
        "*", F.inline(F.array(coordinates)).alias("lat", "lng")
    )
    is_pair = F.col("latlng").contains(",")
    lat = F.coalesce("lat", F.lit(0.0))
    lng = F.coalesce("lng", F.lit(0.0))
    is_point = is_pair & lat.between(-90, 90) & lng.between(-180, 180)
    return parsed_df.withColumns(
        {
            "status": F.when(is_point, "point")
            .when(is_pair, "out_of_range")
            .otherwise("keyword"),
            "lat": F.when(is_point, lat),
            "lng": F.when(is_point, lng),
            "defaulted": is_pair & (F.col("lat").isNull() | F.col("lng").isNull()),
        }
    )


def build_geo_points(objects: DataFrame, cell_km: float) -> DataFrame:
    """Return the objects' valid geo points, each with its `cell` in a grid of `cell_km`-wide cells."""
    points = with_coordinates(objects).where(F.col("status") == "point")
    cell = cell_of(position("lat", "lng"), cell_km).alias("cell")
    return points.select(*OBJECT_KEY, "docid", "type", "parentid", "lat", "lng", cell)
