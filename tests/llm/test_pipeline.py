"""End-to-end test of the corpus pipeline and edge-case tests for each stage."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows, run_concurrently
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    create_labels_df,
    tokenize_words,
)
from tests.llm.test_duplicates import compute_expected_text_clusters

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, sample, tmp_path):
    tokens = corpus_pipeline.run(spark, sample.path, str(tmp_path))
    filtered, deduped, masked, mixed = (
        pq.read_table(tmp_path / name).to_pylist() for name in list(STAGES)[:4]
    )
    assert all(
        list(rows[0]) == list(sample.documents[0])
        for rows in (filtered, deduped, masked, mixed)
    )

    retained_ids = {row["doc_id"] for row in filtered}
    for toxic, min_rate, max_rate in [(0, 0.97, 1), (1, 0, 0.15)]:
        is_retained = [
            row["doc_id"] in retained_ids
            for row in sample.labels
            if row["toxic"] == toxic
        ]
        assert min_rate <= sum(is_retained) / len(is_retained) <= max_rate

    representatives = [
        doc_id
        for doc_id, _, _, is_retained in compute_expected_text_clusters(filtered, 5, 80)
        if is_retained
    ]
    assert (
        sorted(row["doc_id"] for row in deduped)
        == sorted(representatives)
        == sorted(row["doc_id"] for row in masked)
    )
    assert len(deduped) < len(filtered)
    assert [
        any("example.com" in row["text"] for row in rows) for rows in (deduped, masked)
    ] == [True, False]

    masked_texts = {row["doc_id"]: row["text"] for row in masked}
    assert all(
        row["text"] in masked_texts[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    assert len({row["doc_id"] for row in mixed}) < min(len(mixed), len(masked))
    words_before, words_after = (
        sum(len(tokenize_words(row["text"])) for row in rows)
        for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.001)

    expected = [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in mixed
    ]
    assert_same_rows(collect_rows(tokens.select("doc_id", "decoded_sha256")), expected)


@pytest.fixture(scope="module")
def awkward_results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    documents = create_documents_df(spark, make_edge_case_rows())
    documents.write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, "toxic", {9000: None, 9003: 0}).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    def run_stage(name):
        return [
            STAGES[name](spark, df, str(data_dir)).toArrow()
            for df in (documents, documents.limit(0))
        ]

    return documents.columns, run_concurrently(run_stage, STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(awkward_results, name):
    columns, futures = awkward_results
    actual, empty_result = futures[name].result()
    assert len(empty_result) == 0 and (
        actual.column_names == empty_result.column_names == columns
        or name == "byte_bpe"
    )
    ids = [(row["doc_id"],) for row in make_edge_case_rows()]
    if name == "mixing":
        assert (
            {(9007,), (9008,)}
            <= set(collect_rows(actual.select(["doc_id"])))
            <= set(ids[3:])
        )
    else:
        assert_same_rows(
            collect_rows(actual.select(["doc_id"])),
            set(ids) if name == "near_duplicates" else ids,
        )
