"""Tests for text and embedding deduplication and Hamming search against brute-force all-pairs references."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwell.llm import hamming_search, minhash, range_join
from siftwell.llm.arrays import splitmix64
from siftwell.llm.graphs import connected_components
from siftwell.operators.scaling import BROADCAST_LIMIT_SETTING
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    find_connected_components,
    tokenize_words,
)

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_shingles(text, size):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def compute_expected_text_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = {
        row["doc_id"]: get_shingles(row["text"], shingle_size) for row in rows
    }
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets.items()
        if doc_id is not None and shingles
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(valid_docs, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    cluster_ids = find_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in (row["doc_id"] for row in rows)
    ]


def edited(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["x", "y"])
    return words


def test_minhash_clusters_match_brute_force(spark, sample):
    expected = compute_expected_text_clusters(sample.documents, 3, 85)
    assert_same_rows(
        collect_rows(minhash.minhash_duplicates(spark, sample.path)), expected
    )
    assert sum(not is_representative for *_, is_representative in expected) > 50


def test_minhash_handles_near_threshold_pairs_chains_and_edge_cases(spark, settings):
    """Most variants of the base text do not match their bucket's centre, and the small tile size splits every bucket."""
    rng = random.Random(1)
    base = generate_text(rng, 120).split()
    chain = [generate_text(rng, 100).split()]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    boundary_texts = [[f"t{n}" for n in range(size)] for size in (22, 19, 16)]
    texts = (
        [edited(rng, base, rng.choice([1, 2, 2, 3, 3, 4])) for _ in range(150)]
        + chain
        + boundary_texts
    )
    texts += [["Two", "words"], ["two", "WORDS"], ["É"], ["é"]] + [chain[3]] * 30
    rng.shuffle(texts)
    rows = [
        {"doc_id": n - 20, "text": " ".join(words)} for n, words in enumerate(texts)
    ] + make_edge_case_rows()
    with settings(NO_BROADCASTS):
        actual = collect_rows(
            minhash.cluster_near_duplicates(
                create_documents_df(spark, rows), 3, 85, tile_shingles=12_000
            )
        )
    assert_same_rows(actual, compute_expected_text_clusters(rows, 3, 85))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    agreement = []
    for trial in range(300):
        hashes = splitmix64(np.arange(size) + trial * size)
        left = np.sort(hashes[: size * 3 // 4])
        right = np.sort(hashes[size // 4 :])
        agreement.append(
            np.mean(minhash.compute_signature(left) == minhash.compute_signature(right))
        )
    assert (
        np.mean(agreement) == pytest.approx(0.5, abs=0.02) and np.std(agreement) < 0.06
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 700)
    edges = [
        *itertools.pairwise(nodes[:150]),
        *((max(nodes), node) for node in nodes[400:600]),
        (nodes[-1], nodes[-1]),
    ]
    edges += [tuple(rng.sample(nodes[150:400], 2)) for _ in range(130)]
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    table = pa.table(list(zip(*edges)), names=["a", "b"])
    assert_same_rows(
        collect_rows(connected_components(spark.createDataFrame(table))), expected
    )


def create_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    extra_cols = {
        name: F.lit("extra")
        for name in ("space", "node", "cell", "copies", "kept", "code", "id")
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).withColumns(
        extra_cols
    )


def compute_expected_vector_clusters(rows, min_cosine):
    def is_valid(row):
        vector = row["embedding"] or []
        return (
            None not in (row["vec_id"], row["label"], *vector)
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    def is_similar(left, right):
        a, b = (
            np.array(row["embedding"], np.float32).astype(float)
            for row in (left, right)
        )
        return (
            len(a) == len(b)
            and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= min_cosine
        )

    pairs = itertools.combinations(
        [n for n, row in enumerate(rows) if is_valid(row)], 2
    )
    edges = [
        (m, n)
        for m, n in pairs
        if rows[m]["label"] == rows[n]["label"] and is_similar(rows[m], rows[n])
    ]
    ids = [row["vec_id"] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    cluster_ids = find_connected_components(ids, [(ids[m], ids[n]) for m, n in edges])
    return [
        (vec_id, int(degree), cluster_ids[vec_id], cluster_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, degrees)
    ]


def test_embedding_clusters_match_brute_force(spark, sample):
    actual = range_join.embedding_duplicates(spark, sample.path)
    assert_same_rows(
        collect_rows(actual), compute_expected_vector_clusters(sample.embeddings, 0.98)
    )


def test_cosine_clustering_handles_cross_cell_pairs_dense_clusters_and_edge_cases(
    spark, settings
):
    """In four dimensions many pairs cross a cell boundary. The last two valid vectors have a cosine of exactly 0.98."""
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(size=(500, 4)).tolist(),
        *(1 + rng.normal(0, 0.2, (150, 4))).tolist(),
    ]
    vectors += [vectors[0]] * 20 + [
        [3e37 * x for x in vectors[1]],
        [1, 2],
        [2, 4],
        [1, 0, 0, 0, 0],
        [49, 9, 3, 3, 0],
    ]
    vectors += [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
    ]
    rows = [
        {"vec_id": n, "embedding": vector, "label": int(n % 5 == 0 and n < 500)}
        for n, vector in enumerate(vectors)
    ]
    rows += [
        rows[7],
        {**rows[8], "vec_id": None},
        *({**rows[9], "vec_id": n, "label": None} for n in (-1, -2)),
    ]
    with settings(NO_BROADCASTS):
        actual = collect_rows(
            range_join.cosine_classes(create_embeddings_df(spark, rows), block_rows=40)
        )
    assert_same_rows(actual, compute_expected_vector_clusters(rows, 0.98))


def test_assign_cells_prunes_distant_cells():
    rng = np.random.default_rng(4)
    assignments = list(
        range_join.cells_of(rng.normal(size=(1000, 3)), rng.normal(size=(40, 3)), 0.05)
    )
    assert 1 < np.mean([len(cells) for cells in assignments]) < 1.5


def brute_force_nearest_neighbors(codes, queries, k):
    for query_id, query in queries:
        candidates = [
            (code_id, code) for code_id, code in codes if len(code) == len(query)
        ]
        ranked = sorted(
            ((int.from_bytes(code) ^ int.from_bytes(query)).bit_count(), n)
            for n, code in candidates
        )
        yield from (
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        )


def test_hamming_neighbours_match_brute_force(spark, large_sample):
    codes = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in large_sample.embeddings
    ]
    expected = brute_force_nearest_neighbors(
        codes, [row for row in codes if row[0] % 50 == 0], 10
    )
    assert_same_rows(
        collect_rows(hamming_search.hamming_neighbours(spark, large_sample.path)),
        expected,
    )


def test_sharded_search_handles_ties_duplicates_and_mixed_code_lengths(spark):
    rng = random.Random(5)
    codes = (
        [rng.randbytes(size) for size in [2] * 400 + [17] * 200]
        + [b"\x00\x00"] * 300
        + [b"\x00", b"\xff"]
    )
    rng.shuffle(codes)
    rows = list(enumerate(codes))
    table = pa.table(
        list(zip(*rows, rows[0], (None, b"ab"), (-7, None), (-14, b""))),
        names=["id", "code"],
    )
    table = spark.createDataFrame(table).withColumns(
        {"shard": F.lit("extra"), "distance": F.lit("extra")}
    )
    queries = table.where((F.col("id") % 7 == 0) | (F.length("code") == 1))
    actual = hamming_search.find_nearest_codes(
        table, queries, k=5, shard_bytes=3000, block_queries=50
    )
    expected = brute_force_nearest_neighbors(
        rows, [row for row in rows if row[0] % 7 == 0 or len(row[1]) == 1], 5
    )
    assert_same_rows(collect_rows(actual), expected)


def test_sign_code_handles_edge_cases(spark):
    vectors = [[1, -1, 0, None, math.nan, math.inf, 2, 3, 4], [-1], [], None]
    embeddings = create_embeddings_df(
        spark, [{"embedding": vector} for vector in vectors]
    )
    codes = embeddings.select(hamming_search.sign_code(F.col("embedding")))
    assert collect_rows(codes) == [(b"\x87\x80",), (b"\x00",), (None,), (None,)]


def test_empty_input_returns_no_rows(spark):
    embeddings = create_embeddings_df(spark, [])
    codes = embeddings.select(
        F.col("vec_id").alias("id"),
        hamming_search.sign_code(F.col("embedding")).alias("code"),
    )
    assert (
        minhash.cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
    )
    assert (
        range_join.cosine_classes(embeddings).collect()
        == hamming_search.find_nearest_codes(codes, codes).collect()
        == []
    )
