"""Tests for fill-in-the-middle examples against a reference implementation that splits each text into a list of units."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwell.llm import infilling
from siftwell.llm.infilling import (
    Sentinels,
    fill_in_middle,
    find_split_points,
    restore_text,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_edge_case_rows, create_documents_df

UNIT_PATTERNS = {
    "code_point": re.compile(r"(?s)."),
    "word": re.compile(r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+"),
    "line": re.compile(r"[^\n]*\n|[^\n]+"),
}


def split_prefix_middle_suffix(text, draws, unit):
    units = UNIT_PATTERNS[unit].findall(text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def build_expected_example(row, unit, sentinels=Sentinels()):
    text = row.get("text") or ""
    digest = hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    n_units, prefix, middle, suffix = split_prefix_middle_suffix(text, draws[:2], unit)
    if (
        row["doc_id"] is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= 90
    ):
        return row["doc_id"], n_units, "plain", None, None, text, text
    form = "spm" if draws[3] % 100 < 20 else "psm"
    segments = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    return (
        row["doc_id"],
        n_units,
        form,
        len(prefix),
        len(middle),
        "".join(map(segments.get, form)),
        text,
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 16, 128])
@pytest.mark.parametrize("unit", infilling.UNITS)
def test_split_points_match_reference_for_any_block_size(unit, block_bytes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab é瓦🙂\n\t", k=rng.choice([0, 1, 2, 9, 300])))
        for _ in range(400)
    ]
    draws = np.array([[rng.randrange(2**32) for _ in texts] for _ in range(2)])
    for text, text_draws, actual in zip(
        texts,
        draws.T,
        find_split_points(pa.array(texts), draws, unit, block_bytes).to_pylist(),
    ):
        n_units, prefix, middle, _ = split_prefix_middle_suffix(text, text_draws, unit)
        assert list(actual.values()) == [
            n_units,
            len(prefix),
            len(middle),
            len(prefix.encode()),
            len(middle.encode()),
        ]


@pytest.mark.parametrize(
    "unit, sentinels",
    [
        ("code_point", Sentinels()),
        ("word", Sentinels()),
        ("line", Sentinels("«1»", "«2»", "«3»")),
    ],
)
def test_edge_case_texts_round_trip(spark, unit, sentinels):
    rng = random.Random(2)
    # These synthetic texts contain many partial sentinels, which a split or an adjacent sentinel could complete.
    fragments = ["<", ">", "P", "S>", "<M", "é", "🙂 ", "\n", "«", "1"]
    rows = [
        {"doc_id": n - 50, "text": "".join(rng.choices(fragments, k=n % 12))}
        for n in range(600)
    ] + make_edge_case_rows()
    examples = fill_in_middle(
        create_documents_df(spark, rows), unit=unit, sentinels=sentinels
    )
    actual = collect_rows(
        examples.withColumn(
            "restored", restore_text(F.col("output"), F.col("form"), sentinels)
        )
    )
    assert_same_rows(
        actual, [build_expected_example(row, unit, sentinels) for row in rows]
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in actual
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert fill_in_middle(create_documents_df(spark, [])).count() == 0
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("8061FF")).cast("string").alias("text"),
    )
    restored_df = fill_in_middle(invalid_df).select(
        "n", restore_text(F.col("output"), F.col("form"))
    )
    assert collect_rows(restored_df) == [(3, "�a�")]


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("ab", "bc", "d"), ("", "b", "c")],
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks).check()


def test_job_matches_reference_sql_without_shuffle(spark, sample):
    actual = infilling.infilling_round_trip(spark, sample.path)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample.path}/documents.parquet'")
        expected = conn.sql(infilling.INFILLING_ROUND_TRIP_SQL)
        assert expected.columns == actual.columns
        assert_same_rows(collect_rows(actual), expected.fetchall())
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
