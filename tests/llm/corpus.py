"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "score size row count word bucket document turn label kept entities spans start rows".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def tokenize_words(text):
    return WORD_PATTERN.findall((text or "").translate(LOWER_ASCII))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_text(rng, n_words, syllables="ka lo mi ren sut va do pel"):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id=9000):
    """Return edge-case document rows.

    Covers null, empty and blank text, special characters, a very long text and word, a duplicate row and a null ID.
    """
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "12 + 3",
        "É\x00  🙂\xa0ΟΔΟΣ\x1c",
        "w" * 70_000,
        generate_text(random.Random(0), 40_000),
    ]
    rows = [
        {"doc_id": first_id + offset, "text": text} for offset, text in enumerate(texts)
    ]
    duplicate_row = {
        "doc_id": first_id + len(texts),
        "text": "the very same row twice",
        "source": "twice",
    }
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": duplicate_row["text"]},
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with nulls for missing values and `CONFLICTING_COLUMNS` appended."""
    table = pa.Table.from_pylist(rows, _SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def create_labels_df(spark, label_column, labels_by_id):
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(
        pa.table([list(labels_by_id), list(labels_by_id.values())], schema=schema)
    )


def find_connected_components(nodes, edges):
    """Find connected components by propagating the minimum label along edges until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
