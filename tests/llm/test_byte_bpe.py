"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from siftwell.llm import byte_bpe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_edge_case_rows, create_documents_df


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


def test_round_trip_digests_match_tiktoken(spark, sample, encode):
    expected = [
        (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed, row["text"].encode())
            ),
        )
        for row in sample.documents
        for ids in [encode(row["text"])]
        for packed in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert_same_rows(
        collect_rows(byte_bpe.bpe_round_trip(spark, sample.path)), expected
    )


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(16, 16), (37, 19), (65_536, 256)]
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, ranks, encode, chunk_chars, overlap_chars
):
    """Use synthetic text so chunk boundaries fall inside contractions, runs of spaces and pieces longer than a chunk."""
    rng = random.Random(chunk_chars)
    parts = [
        "'",
        "'ll",
        "'re",
        "'s",
        "l",
        "the",
        " ",
        "  ",
        "\n",
        "\xa0",
        "1",
        "!",
        "é",
        "瓦",
        "🙂",
        "<|endoftext|>",
    ]
    texts = [
        "".join(
            rng.choice(parts) * rng.choice([1] * 12 + [2, 15, 70])
            for _ in range(rng.randrange(70))
        )
        for _ in range(300)
    ]
    rows = [
        {"doc_id": n // 2, "text": text} for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    encoded_df = byte_bpe.encode_texts(
        create_documents_df(spark, rows), ranks, chunk_chars, overlap_chars
    )
    actual = collect_rows(
        encoded_df.withColumn(
            "decoded", byte_bpe.decode_to_bytes(F.col("token_ids"), ranks)
        )
    )
    assert_same_rows(
        actual,
        [
            (row["doc_id"], encode(row["text"] or ""), (row["text"] or "").encode())
            for row in rows
        ],
    )


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark, ranks):
    id_lists = pa.array(
        [[ranks[b"\xc3"]], [], None, [-1], [len(ranks)], [0, None]],
        pa.list_(pa.int32()),
    )
    decoded_df = spark.createDataFrame(pa.table({"ids": id_lists})).select(
        byte_bpe.decode_to_bytes(F.col("ids"), ranks)
    )
    assert [data for (data,) in collect_rows(decoded_df)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark, ranks, tmp_path):
    assert byte_bpe.encode_texts(create_documents_df(spark, []), ranks).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        byte_bpe.encode_texts(create_documents_df(spark, []), ranks, overlap_chars=2)
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_ranks(tmp_path / "ranks")


@pytest.mark.parametrize(
    "members, neighbour", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"[^\s\p{L}\p{N}]", "!")]
)
def test_character_classes_match_tiktoken_for_all_code_points(members, neighbour):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    class_encoding = tiktoken.Encoding(
        "class", pat_str=members, mergeable_ranks=byte_ranks, special_tokens={}
    )
    same_class_chars = (
        char for char in all_chars if len(byte_bpe.split_pieces(neighbour + char)) == 1
    )
    assert (
        "".join(same_class_chars)
        == bytes(class_encoding.encode_ordinary(all_chars)).decode()
    )
