"""Byte-level byte-pair encoding (BPE) over overlapping chunks, and the matching decoder.

A text is split into slightly overlapping chunks, and any task can independently split a chunk into pieces
(pre-tokens). A chunk that starts mid-piece splits its first characters incorrectly, but the split pattern
has no lookbehind, so adjacent chunks agree from their first shared boundary onward. The chunks are
stitched at that boundary, and then the pieces are encoded. The token ids are identical to those from
encoding the text in a single pass.

Most texts fit in one chunk. They need no stitching and are encoded map-side, without a shuffle.
"""

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.llm.arrays import flatten_to_bytes, limit_batch_bytes, iter_text_slices

# Pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Code points added after Unicode 16: letters first, then digits. tiktoken treats them as neither,
# regardless of how the `regex` package classifies them.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_UNICODE_RANGES = [
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _NEWER_UNICODE_CODE_POINTS.split()
]
_NEWER_UNICODE_RE = re.compile(f"[{''.join(_NEWER_UNICODE_RANGES)}]")
_NEWER_UNICODE_PREFILTER_RE = re.compile(
    f"[{''.join(char_range for char_range in _NEWER_UNICODE_RANGES if ord(char_range[0]) < 2**16)}\U00010000-\U0010ffff]"
)
_PIECE_RE = regex.compile(SPLIT_PATTERN)

# A boundary this close to the end of a chunk may move when more text follows.
_UNSTABLE_TAIL_CHARS = 3
_MIN_OVERLAP_CHARS = 16
_SHORT_PIECE_BYTES = 32
_CACHE_BYTES = 20 * 1024**2
_CACHE_ENTRY_BYTES = 160
_NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-id mapping from a file with a base64 token and its rank on each line.

    Defaults to `RANKS_FILE` in the directory given by the `TOKENIZER_DIR` environment variable.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    return ranks


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize text with `SPLIT_PATTERN`, using the Unicode 16 definitions of letters and digits."""
    if text.isascii() or not _NEWER_UNICODE_PREFILTER_RE.search(text):
        return _PIECE_RE.findall(text)
    offsets = accumulate(
        map(len, _PIECE_RE.findall(_NEWER_UNICODE_RE.sub("#", text))), initial=0
    )
    return [text[start:end] for start, end in pairwise(offsets)]


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the adjacent parts that form the lowest-ranked token, leftmost first, until no merge applies.

    The heap keeps the runtime near linear in the length, even for a piece of a million bytes.
    """
    size, get_rank = len(piece), ranks.get
    # Doubly linked list: the part starting at i ends at ends[i], and its predecessor starts at previous[i].
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heapq.heappush(merges, (rank, previous[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def build_merge_table(ranks: dict[bytes, int]) -> pd.Series:
    """Build a lookup from a pair of token ids, packed as `left << 32 | right`, to the id of the merged token."""
    return pd.Series(
        {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        },
        dtype=np.int64,
    )


class PieceEncoder:
    """Per-task BPE encoder that caches the packed token ids of each piece, up to `_CACHE_BYTES`."""

    def __init__(self, ranks: dict[bytes, int], merges: pd.Series):
        self.ranks = ranks
        self.pairs = merges.index
        self.merged = np.append(merges.to_numpy(), _NO_MERGE)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, piece_lists: list[list[str]]) -> pa.ListArray:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        short_pieces = []
        for piece in set().union(*piece_lists).difference(self.known):
            data = piece.encode()
            self.known_bytes += _CACHE_ENTRY_BYTES + 4 * len(data)
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > _SHORT_PIECE_BYTES:
                self.known[piece] = np.array(
                    merge_long_piece(data, self.ranks), "<i4"
                ).tobytes()
            else:
                short_pieces.append(piece)
        self._merge_short_pieces(np.array(short_pieces, object))
        packed = (
            b"".join(map(self.known.__getitem__, pieces)) for pieces in piece_lists
        )
        return pa.array(
            [np.frombuffer(ids, "<i4") for ids in packed], pa.list_(pa.int32())
        )

    def _merge_short_pieces(self, pieces: np.ndarray) -> None:
        """Apply the same merges as `merge_long_piece`, vectorized over many pieces, and cache the results.

        Pieces with the same number of parts form a matrix. After one merge each, they join the next narrower matrix.
        """
        data, offsets = flatten_to_bytes(pa.array(pieces, pa.string()))
        lengths = np.diff(offsets)
        pending, ids = np.empty((2, 0), np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            pending = np.append(pending, new_indices)
            ids = np.append(
                ids, self.byte_ids[data[offsets[new_indices, None] + np.arange(width)]]
            ).reshape(-1, width)
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            merged = np.full(ids.shape, _NO_MERGE)
            merged[:, :-1] = self.merged[self.pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            rows = np.arange(len(ids))
            merge_pos = merged.argmin(axis=1)
            is_done = merged[rows, merge_pos] == _NO_MERGE
            packed_ids = ids[is_done].astype("<i4").ravel().view(f"V{4 * width}")
            self.known.update(zip(pieces[pending[is_done]], packed_ids.tolist()))
            ids[rows, merge_pos] = merged[rows, merge_pos]
            pending = pending[~is_done]
            ids = ids[~is_done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)]


def _segment_long_texts(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Pre-tokenize long texts chunk by chunk.

    Returns contiguous, non-overlapping segments that cover each text and start at true piece boundaries.
    The columns are `document`, `rows` (the number of input rows with that id and text), `segment` (its
    sequence number), `text` and `boundaries` (the start offsets of its pieces).
    """

    @F.arrow_udf("array<string>")
    def split_into_chunks(batch: pa.Array) -> pa.Array:
        chunks = [
            [
                text[pos : pos + chunk_chars + overlap_chars]
                for pos in range(0, len(text) - overlap_chars, chunk_chars)
            ]
            for text in batch.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def find_piece_boundaries(batch: pa.Array, starts: pa.Array) -> pa.Array:
        boundaries = [
            np.fromiter(
                accumulate(
                    map(len, split_pieces(chunk.as_py())[:-1]), initial=start.as_py()
                ),
                np.int32,
            )
            for chunk, start in zip(batch, starts)
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    document_key = F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    # Every text has chunks. The outer explode only stops Spark from running the UDF twice to filter out empty arrays.
    chunks = (
        texts.select(
            document_key.alias("document"), split_into_chunks("text").alias("chunks")
        )
        .select("document", F.posexplode_outer("chunks").alias("number", "chunk"))
        .groupBy("document", (F.col("number") * chunk_chars).alias("start"))
        .agg(F.first("chunk").alias("chunk"), F.count("*").alias("rows"))
        .withColumn("boundaries", find_piece_boundaries("chunk", "start"))
    )

    doc_window = Window.partitionBy("document").orderBy("start")
    start = F.col("start")
    next_start = F.lead("start").over(doc_window)
    overlap_boundaries = F.filter(
        "boundaries", lambda pos: pos < start + overlap_chars - _UNSTABLE_TAIL_CHARS
    )
    shared_boundary = F.array_min(
        F.array_intersect("boundaries", F.lead(overlap_boundaries).over(doc_window))
    )
    # Without a shared boundary, a single piece spans the overlap. The next chunk then continues from the
    # middle of that piece and still finds its correct end, and both chunks form one segment.
    stop = F.coalesce(
        shared_boundary, next_start + overlap_chars // 2, start + F.length("chunk")
    )
    trimmed_chunks = (
        chunks.withColumn("stop", stop)
        .withColumn("first", F.lag("stop", default=0).over(doc_window))
        .withColumn(
            "text",
            F.col("chunk").substr(
                F.col("first") - start + 1, F.col("stop") - F.col("first")
            ),
        )
        .withColumn(
            "boundaries",
            F.filter(
                "boundaries",
                lambda pos: (pos >= F.col("first")) & (pos < F.col("stop")),
            ),
        )
        .withColumn(
            "segment",
            F.count_if(F.get("boundaries", 0) == F.col("first")).over(doc_window),
        )
    )
    return (
        trimmed_chunks.repartition("document", "segment")
        .groupBy("document", "rows", "segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "text", "boundaries"))).alias(
                "parts"
            )
        )
        .select(
            "document",
            "rows",
            "segment",
            F.array_join("parts.text", "").alias("text"),
            F.flatten("parts.boundaries").alias("boundaries"),
        )
    )


def encode_texts(
    documents: DataFrame,
    ranks: dict[bytes, int],
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each input row, without special tokens.

    Null or empty text yields no ids. Texts are never truncated, and the chunk and overlap sizes do not
    affect the ids. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null id are
    encoded like any other, and other columns are ignored. Empty input yields no rows.
    """
    if not _MIN_OVERLAP_CHARS <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must lie between {_MIN_OVERLAP_CHARS} characters and the size of a chunk."
        )
    limit_batch_bytes(documents.sparkSession)
    merges = build_merge_table(ranks)

    @F.arrow_udf("array<int>")
    def encode_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(ranks, merges)
        for batch in batches:
            parts = iter_text_slices(batch, 384 * 1024)
            yield pa.concat_arrays(
                [
                    encoder.encode(list(map(split_pieces, part.to_pylist())))
                    for part in parts
                ]
            )

    def split_at_boundaries(text: str, boundaries: np.ndarray) -> list[str]:
        return [
            text[start:end]
            for start, end in pairwise(
                [*(boundaries - boundaries[0]).tolist(), len(text)]
            )
        ]

    @F.arrow_udf("array<int>")
    def encode_segment(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = PieceEncoder(ranks, merges)
        for batch in batches:
            segments = (
                split_at_boundaries(text.as_py(), offsets.values.to_numpy())
                for text, offsets in zip(*batch)
            )
            yield pa.concat_arrays([encoder.encode([pieces]) for pieces in segments])

    texts = documents.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    is_long = F.length("text") > chunk_chars + overlap_chars
    encoded_short = texts.where(~is_long).select(
        "doc_id", encode_chunk("text").alias("token_ids")
    )
    encoded_long = (
        _segment_long_texts(texts.where(is_long), chunk_chars, overlap_chars)
        .select(
            "document",
            "rows",
            "segment",
            encode_segment("text", "boundaries").alias("ids"),
        )
        .groupBy("document", "rows")
        .agg(F.sort_array(F.collect_list(F.struct("segment", "ids"))).alias("segments"))
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select("document.doc_id", F.flatten("segments.ids").alias("token_ids"))
    )
    return encoded_short.unionByName(encoded_long)


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = np.append(
        0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )


def decode_to_bytes(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to raw bytes. The result is binary because a token sequence may end mid-character.

    Returns null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    tokens = _tokens_by_id(ranks)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, tokens)

    return decode(token_ids)


def encode_and_decode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Run `encode_texts` and add `n_tokens`, plus checksums for comparing two runs or a run with its input.

    `ids_sha256` hashes the ids as little-endian 32-bit integers, and `decoded_sha256` hashes the
    decoded bytes.
    """
    tokens = _tokens_by_id(ranks)

    # This is the only consumer of the ids and has the encoder's UDF type, so both run in the same Python worker.
    @F.arrow_udf(
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            columns = {
                "token_ids": id_lists,
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in id_lists
                ],
                "decoded_sha256": [
                    hashlib.sha256(data.as_buffer()).hexdigest()
                    for data in _decode(id_lists, tokens)
                ],
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    decoded = encode_texts(documents, ranks).select(
        "doc_id", decode("token_ids").alias("decoded")
    )
    return decoded.select("doc_id", "decoded.*")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning `doc_id`, `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(documents, read_ranks(ranks_path)).drop("token_ids")
