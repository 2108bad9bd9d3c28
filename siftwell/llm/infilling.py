"""Fill-in-the-middle (FIM) examples: each text is split at two points, and its middle moves to the end.

Split points fall between units, which are code points, words or lines, but texts are stored as UTF-8 bytes. A
Fenwick tree over fixed-size byte blocks counts the units and code points that start in them. Binary lifting
finds the block containing a split point, and only that block is scanned for the boundary. No text is decoded
or tokenized, there is no shuffle, and the Python UDF returns only a few integers per text.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.arrays import flatten_to_bytes, iter_text_slices

UNITS = ("code_point", "word", "line")
BLOCK_BYTES = 128

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject sentinels that are empty or can overlap each other or themselves, as parsing would be ambiguous."""
        for (index, sentinel), (other_index, other) in product(
            enumerate(self), repeat=2
        ):
            tails = (
                sentinel[start:] for start in range(index == other_index, len(sentinel))
            )
            if not other or any(
                other.startswith(tail) or tail.startswith(other) for tail in tails
            ):
                raise ValueError(
                    f"The sentinels {sentinel!r} and {other!r} can overlap."
                )


class BlockFenwickTree:
    """A Fenwick tree over byte blocks. `boundary_mask` has two rows: unit starts and code point starts.

    All methods are vectorized, so the texts of a batch are processed together.
    """

    def __init__(self, boundary_mask: np.ndarray, block_bytes: int):
        self.block_bytes = block_bytes
        self.n_blocks = boundary_mask.shape[1] // block_bytes + 1
        padding = self.n_blocks * block_bytes - boundary_mask.shape[1]
        self.blocks = np.pad(boundary_mask, [(0, 0), (0, padding)]).reshape(
            2, self.n_blocks, block_bytes
        )

        # Node i sums the k blocks ending at the i-th, where k is the lowest set bit of i. Node 0 stays zero.
        self.tree = np.pad(np.count_nonzero(self.blocks, axis=2), [(0, 0), (1, 0)])
        for step in 1 << np.arange(self.n_blocks.bit_length()):
            parents = np.arange(2 * step, self.n_blocks + 1, 2 * step)
            self.tree[:, parents] += self.tree[:, parents - step]

    def before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        nodes, offsets_in_block = np.divmod(byte_offsets, self.block_bytes)
        counts = self._within(nodes, offsets_in_block)
        while nodes.any():
            counts += self.tree[:, nodes]
            nodes &= nodes - 1
        return counts

    def locate(self, unit_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting byte offset and code point offset for each zero-based unit index."""
        block = np.zeros(len(unit_indices), np.int64)
        counts = np.zeros((2, len(unit_indices)), np.int64)
        for step in 1 << np.arange(self.n_blocks.bit_length())[::-1]:
            next_counts = counts + self.tree[:, np.minimum(block + step, self.n_blocks)]
            can_advance = (block + step <= self.n_blocks) & (
                next_counts[0] <= unit_indices
            )
            block = block + step * can_advance
            counts = np.where(can_advance, next_counts, counts)
        offsets_in_block = (
            self.blocks[0, block].cumsum(axis=1) > (unit_indices - counts[0])[:, None]
        ).argmax(axis=1)
        return (
            block * self.block_bytes + offsets_in_block,
            counts[1] + self._within(block, offsets_in_block)[1],
        )

    def _within(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.count_nonzero(
            self.blocks[:, blocks] & (np.arange(self.block_bytes) < lengths[:, None]),
            axis=2,
        )


def _mark_boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return masks of unit and code point starts. Each text start and the end of the data count as unit starts."""
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    if unit == "code_point":
        return np.stack([is_char_start, is_char_start])
    if unit == "line":
        is_unit_start = np.append(False, data == ord("\n"))
    else:
        is_unit_start = np.append(False, _IS_SPACE[data]) & np.append(
            ~_IS_SPACE[data], True
        )
    is_unit_start[offsets] = True
    return np.stack([is_unit_start, is_char_start])


def find_split_points(
    texts: pa.Array, draws: np.ndarray, unit: str, block_bytes: int = BLOCK_BYTES
) -> pa.StructArray:
    """Return each text's unit count `n` and the lengths of its prefix and middle.

    The split points are the two rows of random `draws`, taken modulo n + 1.
    """
    data, offsets = flatten_to_bytes(texts)
    tree = BlockFenwickTree(_mark_boundaries(data, offsets, unit), block_bytes)
    unit_offsets, char_offsets = tree.before(offsets)
    n = np.diff(unit_offsets)
    low, high = unit_offsets[:-1] + np.sort(draws % (n + 1), axis=0)
    (low_byte, low_char), (high_byte, high_char) = tree.locate(low), tree.locate(high)
    return pa.StructArray.from_arrays(
        [
            n,
            low_char - char_offsets[:-1],
            high_char - low_char,
            low_byte - offsets[:-1],
            high_byte - low_byte,
        ],
        ["n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes"],
    )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    unit: str = "code_point",
    fim_percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to `fim_percent` of the texts, deriving split points and form from the SHA-256 of seed and `doc_id`.

    Returns `doc_id`, the unit count `n`, the `output` and its `form` for each row: 'psm' for prefix, suffix and
    middle, each after its sentinel, 'spm' for suffix first, or 'plain' for the unchanged text. Unless it is
    plain, `prefix_chars` and `middle_chars` count the code points of those segments. A word includes its trailing
    ASCII whitespace, a line includes its line break, and leading whitespace counts as a separate word.

    Null text is treated as empty. Rows with empty text, a sentinel in the text or a null id stay plain. Texts are
    never truncated, equal split points give an empty middle, and duplicate rows give the same example. Invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {UNITS}.")
    sentinels.check()

    @F.arrow_udf(
        "n long, prefix_chars long, middle_chars long, prefix_bytes long, middle_bytes long"
    )
    def split_points_udf(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        draws = np.stack([draws_a.fill_null(0), draws_b.fill_null(0)])
        results = []
        offset = 0
        for chunk in iter_text_slices(texts):
            results.append(
                find_split_points(chunk, draws[:, offset : offset + len(chunk)], unit)
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    doc_id, text = F.col("doc_id"), F.col("text")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    draw_a, draw_b, fim_draw, spm_draw = (
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    )
    is_plain = doc_id.isNull() | (text == "") | (fim_draw % 100 >= fim_percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(spm_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    with_splits = (
        documents.select(
            doc_id,
            F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text"),
            digest.alias("digest"),
        )
        .select(
            doc_id,
            text,
            form.alias("form"),
            split_points_udf(text, draw_a, draw_b).alias("cuts"),
        )
        .select(doc_id, text, "form", "cuts.*")
    )

    def build_segment(sentinel: str, start: Column, length: Column) -> Column:
        segment_bytes = text.cast("binary").substr(
            (start + 1).cast("int"), length.cast("int")
        )
        return F.concat(F.lit(sentinel), segment_bytes.cast("string"))

    low = F.col("prefix_bytes")
    high = F.col("prefix_bytes") + F.col("middle_bytes")
    prefix = build_segment(sentinels.prefix, F.lit(0), low)
    middle = build_segment(sentinels.middle, low, high - low)
    suffix = build_segment(sentinels.suffix, high, F.octet_length(text) - high)
    form = F.col("form")
    psm = F.concat(prefix, suffix, middle)
    spm = F.concat(suffix, prefix, middle)
    return with_splits.select(
        doc_id,
        "n",
        form,
        *(
            F.when(form != "plain", F.col(name)).alias(name)
            for name in ("prefix_chars", "middle_chars")
        ),
        F.when(form == "psm", psm)
        .when(form == "spm", spm)
        .otherwise(text)
        .alias("output"),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a `fill_in_middle` output and its form."""

    def extract(start_sentinel: str, end_sentinel: str | None = None) -> Column:
        remainder = F.substring_index(output, start_sentinel, -1)
        return (
            F.substring_index(remainder, end_sentinel, 1) if end_sentinel else remainder
        )

    prefix, suffix, middle = sentinels
    return (
        F.when(
            form == "psm",
            F.concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            form == "spm",
            F.concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .otherwise(output)
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an example from every document, and return the digests of the output and of the restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    restored = restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return fill_in_middle(documents).withColumns(digests).drop("output")


# DuckDB reference query that the tests compare the job's output against.
INFILLING_ROUND_TRIP_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(whole, 1, low) AS head, '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE whole END)
        AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
