"""Tests that held-out labels do not leak into classifier training."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siftwell.llm.quality import quality_scores
from siftwell.llm.toxicity import toxicity_scores
from tests.compare import assert_same_rows, collect_rows, run_concurrently
from tests.llm.corpus import assign_fold


@pytest.mark.parametrize("job", [toxicity_scores, quality_scores])
def test_flipping_held_out_labels_does_not_change_scores(
    spark, data_root, tmp_path, job
):
    source_dir = data_root / "sf0.001"
    labels = pq.read_table(source_dir / "labels.parquet")
    flipped_labels = [
        row
        | {
            column: 1 - row[column]
            for column in ("quality", "toxic")
            if assign_fold(row["doc_id"], 5) == 0
        }
        for row in labels.to_pylist()
    ]
    assert flipped_labels != labels.to_pylist()
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(source_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    futures = run_concurrently(
        lambda data_dir: collect_rows(job(spark, str(data_dir))), [source_dir, tmp_path]
    )
    assert_same_rows(*(future.result() for future in futures.values()))
