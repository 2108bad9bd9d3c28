"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. Its output
is written to Parquet and read back by the next stage, so losing an executor recomputes at most one stage.
All stages except the last preserve their input columns. Every stage processes text of any length without
truncation, returns no rows for empty input, and accepts extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.byte_bpe import encode_and_decode, read_ranks
from siftwell.llm.minhash import drop_near_duplicates
from siftwell.llm.mixing import cycling_weights, materialize_mix
from siftwell.llm.surrogates import replace_personal_data
from siftwell.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    predict_toxicity,
)
from siftwell.operators.scaling import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic.

    20% of the labels are held out for evaluation. Null text is scored as empty text, and duplicate rows
    get the same result. If there are no toxic training examples, nothing is dropped.
    """
    examples = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity_model(
        examples, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    )
    return docs.where(predict_toxicity(F.col("text"), model).score < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster.

    Documents with no words or no id are not clustered and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values, recomputing `n_chars` only where the text changed.

    All rows are kept, including duplicates and rows with no id. Null or empty text is left unchanged.
    """
    masked = replace_personal_data(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    document = (
        F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return masked.select(*[document[name].alias(name) for name in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2 and 3, using the input word count as the budget.

    A document sampled twice produces two rows with the same id. Documents with no words are dropped.
    A null source is treated as a separate source.
    """
    mixed = materialize_mix(docs, cycling_weights(docs), budget_share=1.0, max_epochs=3)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each row, with digests of the ids and the decoded text.

    Null or empty text produces no tokens. Duplicate rows and rows with no id are encoded as usual.
    """
    return encode_and_decode(docs, read_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the output of the last stage.

    Each stage's output is saved under `output_dir`, which defaults to a new directory in `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
