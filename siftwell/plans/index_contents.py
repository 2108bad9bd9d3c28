"""Jobs that derive index structures from indexed objects: child documents, postings and dictionaries."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import sql
from siftwell.functions.segmentation import unicode_words
from siftwell.functions.text import words
from siftwell.operators.documents import (
    explode_field_values,
    postings,
    tokens,
    word_counts,
)
from siftwell.operators.scaling import (
    checkpoint_for_join,
    ensure_checkpoint_dir,
    new_work_dir,
    spread,
    get_parallelism,
)
from siftwell.schema import (
    CHILD_FIELDS,
    INDEXED_OBJECTS_SCHEMA,
    KEYWORD_FIELDS,
    TEXT,
    TEXT_FIELDS,
    TITLE,
)

_POSTING_COLUMNS = [
    "tenant",
    "field",
    "term",
    "docid",
    "child_pos",
    "frequency",
    "positions",
]

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_REGISTER_BITS = 14


def nested_child_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per nested object, with a `child_id` hashed from the parent key and child position.

    A readable ID such as 'parent#0' could collide with another object's ID.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    children = objects.select(
        "*", F.posexplode("nstd").alias("child_pos", "child")
    ).where(F.col("child").isNotNull())
    return children.select(
        "tenant",
        F.col("id").alias("nstdparentid"),
        "child_pos",
        F.sha2(F.to_json(F.struct("tenant", "id", "child_pos")), 256).alias("child_id"),
        "type",
        F.col("name").alias("parent_name"),
        "child.name",
        "child.properties.text",
        "child.properties.number",
    )


def text_postings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the inverted index of all text fields, partitioned by tenant and sorted by term.

    The output directory must not already exist.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    output_path = output_path or new_work_dir(spark, "postings")

    # Shuffle only the raw text, which is far smaller than its postings. Range partitioning gives each task
    # few tenants to write and splits large tenants across many tasks.
    partitioned = objects.repartitionByRange(get_parallelism(spark), "tenant", "docid")
    texts = explode_field_values(partitioned, TEXT_FIELDS)
    inverted_index = postings(
        texts, words("value"), ["tenant", "docid", "child_pos", "field"]
    ).select(_POSTING_COLUMNS)
    inverted_index.sortWithinPartitions("tenant", "field", "term").write.partitionBy(
        "tenant"
    ).parquet(output_path)

    # Spark reads an empty-string partition value back as null.
    return (
        spark.read.schema(inverted_index.schema)
        .parquet(output_path)
        .fillna({"tenant": ""})
        .select(_POSTING_COLUMNS)
    )


def unicode_word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings for all text fields using full Unicode word segmentation, which handles ideographs and emoji."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    texts = explode_field_values(spread(objects, "docid"), TEXT_FIELDS)
    return postings(
        texts, unicode_words("value"), ["tenant", "docid", "child_pos", "field"]
    ).select(_POSTING_COLUMNS)


def keyword_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values per tenant and keyword field, with their `documents`, `objects` and `first_docid`."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    # A term can repeat within an object only in the few fields that children also have. The other fields
    # skip the per-object pre-aggregation.
    objects = spread(objects, "docid")
    term_key = ["tenant", "field", "term"]
    shared_field_tokens = tokens(
        objects, [field for field in KEYWORD_FIELDS if field in CHILD_FIELDS]
    )
    parent_only_tokens = tokens(
        objects, [field for field in KEYWORD_FIELDS if field not in CHILD_FIELDS]
    )
    return (
        shared_field_tokens.groupBy(*term_key, "docid")
        .count()
        .unionByName(
            parent_only_tokens.select(*term_key, "docid", F.lit(1).alias("count"))
        )
        .groupBy(term_key)
        .agg(
            F.sum("count").alias("documents"),
            F.count("*").alias("objects"),
            F.min("docid").alias("first_docid"),
        )
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequencies and IDF `weight` of every term in each tenant's title and text fields."""
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )
    ensure_checkpoint_dir(spark)

    field_key = ["tenant", "field"]
    term_counts = word_counts(
        explode_field_values(spread(objects, "docid"), [TITLE, TEXT]), field_key
    ).checkpoint()
    field_doc_counts = term_counts.groupBy(field_key).agg(
        F.sum("leading").alias("field_docs")
    )
    idf = F.log((F.col("field_docs") + 1) / (F.col("doc_freq") + 1)) + 1
    return term_counts.join(checkpoint_for_join(field_doc_counts), field_key).select(
        *field_key, "term", "doc_freq", "total_freq", "field_docs", idf.alias("weight")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact `documents` count and a HyperLogLog estimate of `distinct_terms` per tenant and field.

    Only sketches are shuffled. Terms are hashed first because the sketch ignores empty strings.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    sketch = F.hll_sketch_agg(F.xxhash64("term"), _REGISTER_BITS)
    return (
        tokens(spread(objects, "docid"))
        .groupBy("tenant", "field")
        .agg(
            F.count_if("leading").alias("documents"),
            F.hll_sketch_estimate(sketch).alias("distinct_terms"),
        )
    )


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find words that make up at least `min_support` of a tenant's `total_words`, with estimated `occurrences`.

    Only frequent-items sketches are shuffled. A sketch with n counters has an error of at most 3.5 / n of the
    total, here half of `max_error`. So no word that reaches `min_support` is missed, and no word more than
    `max_error` below it is reported.
    """
    objects = spark.read.schema(INDEXED_OBJECTS_SCHEMA).parquet(
        f"{data_dir}/indexed_objects.parquet"
    )

    top_k = ceil(1 / (min_support - max_error))
    num_counters = ceil(7 / max_error)
    sketch = F.call_function(
        "approx_top_k", F.col("term"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        explode_field_values(spread(objects, "docid"), [TEXT])
        .select("tenant", F.explode(words("value")).alias("term"))
        .groupBy("tenant")
        .agg(sketch.alias("most_frequent"), F.count("*").alias("total_words"))
        .select(
            "tenant",
            F.inline("most_frequent").alias("term", "occurrences"),
            "total_words",
        )
        .where(
            F.col("occurrences") >= F.col("total_words") * (min_support - max_error / 2)
        )
    )


# DuckDB reference queries that the tests compare these jobs against.

TEXT_POSTINGS_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, field, term, docid, child_pos, count(*)::INT AS frequency, list(place ORDER BY place) AS positions
FROM occurrences WHERE is_text GROUP BY ALL
"""

KEYWORD_DICTIONARY_SQL = f"""{sql.COMMON_CTES}
SELECT tenant, field, term, count(*) AS documents, count(DISTINCT docid) AS objects, min(docid) AS first_docid
FROM tokens WHERE NOT is_text GROUP BY ALL
"""
