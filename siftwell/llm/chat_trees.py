"""Tokenize conversations into prefix trees, so that a model processes shared leading turns only once.

1. Conversations are sorted using only the digests and sizes of their turns. This gives the depth-first
   order of the prefix tree of all conversations without shuffling any text.
2. The sorted conversations are split into trees of bounded size, so a system prompt that starts a third
   of all conversations is shared within each tree without sending them all to one task.
3. Texts are shuffled by tree, common prefixes are merged, and each turn is emitted once, depth-first.
4. A conversation that is too long for one task is range-partitioned into slices, which are encoded in parallel.

A token attends to the `ancestors` of its turn and to the earlier tokens of that turn, and its position id is
its offset in its own conversation. Its context is therefore the same as if the conversation were formatted alone.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.llm.arrays import flatten_to_bytes
from siftwell.llm.byte_bpe import PieceEncoder, build_merge_table, split_pieces
from siftwell.operators.ranking import rank_all, range_partition_and_sort
from siftwell.operators.scaling import (
    broadcast_if_small,
    checkpoint_for_join,
    ensure_checkpoint_dir,
    checkpoint_with_size,
    get_parallelism,
)

# The turn template is TURN_START, role, newline, text, TURN_END, newline. Each marker is one special token.
TURN_START = b"<|im_start|>"
TURN_END = b"<|im_end|>"
_TEMPLATE_TOKENS = 4

TREE_TURN_SCHEMA = (
    "tree_id long, start long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>, "
    "ancestors array<struct<start:long,stop:long>>, weight long, conv_ids array<long>"
)
CONVERSATION_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, shared_tokens long"
)

_DIGEST_BYTES = 16
_CHARS_PER_CHUNK = 384 * 1024
_ROWS_PER_BATCH = 1024


@dataclass
class _TurnNode:
    """A prefix tree node. `weight` counts the conversations that contain it; `conv_ids` lists those that end at it."""

    tree_id: int
    depth: int
    role: str = ""
    text: str = ""
    weight: int = 0
    conv_ids: list[int] = field(default_factory=list)
    replies: dict = field(default_factory=dict)


def get_special_token_ids(ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the token ids of `TURN_START` and `TURN_END`, which follow the largest vocabulary id."""
    return (start_id := max(ranks.values()) + 1), start_id + 1


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _ROWS_PER_BATCH))
            )


def _count_shared_turns(path: bytes, other_path: bytes) -> int:
    offsets = range(0, len(path), _DIGEST_BYTES)
    mismatches = (
        i
        for i in offsets
        if path[i : i + _DIGEST_BYTES] != other_path[i : i + _DIGEST_BYTES]
    )
    return next(mismatches, len(path)) // _DIGEST_BYTES


def _partition_into_trees(
    conv_paths: Iterable[tuple], tree_bytes: int
) -> Iterator[list[int]]:
    """Yield the conversation ids of each tree.

    In depth-first order, a conversation adds only the turns after its common prefix with the previous one.
    """
    conv_ids, used_bytes, prev_path = [], 0, b""
    for _, conv_id, path, sizes in conv_paths:
        added_bytes = sum(sizes[_count_shared_turns(path, prev_path) :])
        if used_bytes + added_bytes > tree_bytes:
            yield conv_ids
            conv_ids = []
            used_bytes = 0
            added_bytes = sum(sizes)
        conv_ids.append(conv_id)
        used_bytes = used_bytes + added_bytes
        prev_path = path
    yield conv_ids


def _digest_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's text with a `digest` and a `size`, and checkpoint the result."""
    digest = F.unhex(F.md5(F.concat("role", F.lit("\n"), "text")))
    size = (
        F.octet_length("role").cast("long") + F.octet_length("text") + _TEMPLATE_TOKENS
    )
    return turns.select(
        "conv_id", "turn", "role", digest.alias("digest"), size.alias("size")
    ).checkpoint()


def _assign_tree_ids(
    turn_digests: DataFrame, tree_bytes: int, tree_conversations: int
) -> DataFrame:
    """Return `conv_id` and `tree_id` for conversations that share a tree. Each must fit within `tree_bytes`."""
    # A conversation whose turn order can only be resolved by comparing texts gets its own tree.
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "digest", "size"))
    )
    sort_keys, content_keys = (
        F.array_distinct(F.arrays_zip("turns.turn", name))
        for name in ("turns.role", "turns.digest")
    )
    conv_paths = (
        turn_digests.dropna(subset=["conv_id"])
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .where(F.size(sort_keys) == F.size(content_keys))
        .select(
            "conv_id",
            F.col("turns")[0]["digest"].alias("opening"),
            F.unhex(
                F.array_join(
                    F.transform("turns.digest", lambda digest: F.hex(digest)), ""
                )
            ).alias("path"),
            F.col("turns.size").alias("sizes"),
        )
    )

    def assign_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignments = []
        for _, bucket_rows in groupby(_iter_rows(batches), itemgetter(0)):
            for conv_ids in _partition_into_trees(bucket_rows, tree_bytes):
                tree_id = min(conv_ids)
                assignments += [
                    {"conv_id": conv_id, "tree_id": tree_id}
                    for conv_id in conv_ids
                    if len(conv_ids) > 1
                ]
            if len(assignments) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(assignments)
                assignments = []
        if assignments:
            yield pa.RecordBatch.from_pylist(assignments)

    # Each bucket is a contiguous range of the depth-first order and is split into trees independently.
    bucket_key = F.concat_ws(
        "/", F.hex("opening"), F.floor((F.col("hit_rank") - 1) / tree_conversations)
    )
    return (
        rank_all(conv_paths, ["opening"], ["path", "conv_id"])
        .withColumn("stretch", bucket_key)
        .repartition("stretch")
        .sortWithinPartitions("stretch", "hit_rank")
        .select("stretch", "conv_id", "path", "sizes")
        .mapInArrow(assign_trees, "conv_id long, tree_id long")
    )


def _iter_turns_depth_first(rows: Iterable[tuple]) -> Iterator[_TurnNode]:
    """Yield each tree's distinct turns depth-first, given sorted (tree_id, is_alone, conv_id, role, text) rows."""
    for (tree_id, is_alone), tree_rows in groupby(rows, itemgetter(0, 1)):
        if is_alone:
            # A single conversation has nothing to merge, so it can be streamed regardless of its length.
            for depth, ((*_, conv_id, role, text), next_row) in enumerate(
                pairwise(chain(tree_rows, [None]))
            ):
                yield _TurnNode(
                    tree_id, depth, role, text, 1, [] if next_row else [conv_id]
                )
            continue
        root = _TurnNode(tree_id, -1)
        for conv_id, turns in groupby(tree_rows, itemgetter(2)):
            node = root
            for *_, role, text in turns:
                node = node.replies.setdefault(
                    (role, text), _TurnNode(tree_id, node.depth + 1, role, text)
                )
                node.weight += 1
            node.conv_ids.append(conv_id)
        stack = list(reversed(root.replies.values()))
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.replies.values())


def _chunk_turns(turns: Iterable[_TurnNode]) -> Iterator[list[_TurnNode]]:
    chunk, n_chars = [], 0
    for turn in turns:
        chunk.append(turn)
        n_chars += len(turn.role) + len(turn.text)
        if n_chars >= _CHARS_PER_CHUNK or len(chunk) >= _ROWS_PER_BATCH:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _encode_turns(
    turns: Iterable[_TurnNode], encoder: PieceEncoder, loss_role: str
) -> Iterator[list[tuple]]:
    """Tokenize turns given in depth-first order and yield chunks of `TREE_TURN_SCHEMA` rows."""
    (start_id, end_id), newline_id = (
        get_special_token_ids(encoder.ranks),
        encoder.ranks[b"\n"],
    )
    prefix, separator, suffix = (
        np.array(ids, np.int32)
        for ids in ([start_id], [newline_id], [end_id, newline_id])
    )
    # Each stack entry holds the first position id and the ancestors for the turns at one depth. It is
    # popped as soon as a single child accounts for all its weight.
    stack, start = [], 0
    for chunk in _chunk_turns(turns):
        encoded = encoder.encode(
            [split_pieces(part) for turn in chunk for part in (turn.role, turn.text)]
        )
        parts = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
        rows = []
        for turn, role_ids, text_ids in zip(chunk, parts[::2], parts[1::2]):
            if turn.depth == 0:
                stack, start = [(0, 0, [], turn.weight)], 0
            while stack[-1][0] > turn.depth:
                stack.pop()
            _, position, ancestors, parent_weight = stack[-1]

            ids = np.concatenate([prefix, role_ids, separator, text_ids, suffix])
            mask = np.zeros(len(ids), bool)
            stop = start + len(ids)
            mask[len(role_ids) + 2 : -2] = unquote_plus(turn.role) == loss_role
            positions = np.arange(position, position + len(ids))
            rows.append(
                (
                    turn.tree_id,
                    start,
                    ids,
                    positions,
                    mask,
                    ancestors,
                    turn.weight,
                    turn.conv_ids,
                )
            )

            follows_parent = ancestors and ancestors[-1][1] == start
            spans = (
                [*ancestors[:-1], (ancestors[-1][0], stop)]
                if follows_parent
                else [*ancestors, (start, stop)]
            )
            if turn.weight == parent_weight:
                stack.pop()
            stack.append((turn.depth + 1, position + len(ids), spans, turn.weight))
            start = stop
        yield rows


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, dtype) for column, dtype in zip(zip(*rows), schema.types)],
        schema=schema,
    )


def _format_in_slices(turns: DataFrame, encode_batches: Callable) -> DataFrame:
    """Encode each conversation slice independently, then offset it by the token count of the preceding slices."""
    slices = range_partition_and_sort(
        turns, ["conv_id", F.asc_nulls_last("turn"), "role", "text", "row"]
    )
    tree_rows = slices.select(
        F.col("conv_id").alias("tree_id"),
        F.lit(True).alias("is_alone"),
        "conv_id",
        "role",
        "text",
    )
    encoded = (
        tree_rows.mapInArrow(encode_batches, TREE_TURN_SCHEMA)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )

    # A struct join key is null-safe: it still matches when the id is null.
    join_key = F.struct("tree_id", "slice")
    window = Window.partitionBy("tree_id").orderBy("slice")
    sizes = encoded.groupBy("tree_id", "slice").agg(
        F.sum(F.size("token_ids")).alias("tokens")
    )
    offset = F.sum("tokens").over(window) - F.col("tokens")
    is_last = F.lead("slice").over(window).isNull()
    offsets = checkpoint_for_join(
        sizes.select(join_key, offset, is_last).toDF("part", "shift", "is_last")
    )

    start = F.col("start") + F.col("shift")
    prefix_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), start.alias("stop"))
    )
    shifted = {
        "start": start,
        "position_ids": F.sequence(start, start + F.size("token_ids") - 1),
        "ancestors": F.when(start > 0, prefix_span).otherwise(F.array()),
        "conv_ids": F.when(F.col("is_last"), F.col("conv_ids")).otherwise(F.array()),
    }
    return (
        encoded.withColumn("part", join_key)
        .join(offsets, "part")
        .withColumns(shifted)
        .drop("slice", *offsets.columns)
    )


def format_chat_trees(
    turns: DataFrame,
    ranks: dict[bytes, int],
    tree_bytes: int = 64 * 1024,
    tree_conversations: int = 64,
    loss_role: str = "assistant",
    task_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as prefix trees using a byte-level BPE vocabulary.

    Returns one row per distinct turn of a tree, with its `tree_id` and:

        start         the offset of the turn's first token within the tree
        token_ids     with their `position_ids`, and a `loss_mask` that covers the texts of `loss_role`
        ancestors     the spans of earlier tokens in the tree that the turn attends to
        weight        the number of conversations containing the turn, to be used as its loss multiplier
        conv_ids      the conversations that end at this turn
        is_sliced     if false, the tree's rows are contiguous and in depth-first order

    A tree holds at most `tree_conversations` conversations and `tree_bytes` tokens; any overflow starts the
    next tree. A longer conversation gets its own tree and is not truncated. One larger than `task_bytes` is
    split across tasks, which does not affect its tokens or positions. To prevent special token injection,
    `<|` in a text is escaped with a backslash between the two characters, and roles are URL-encoded.

    A null text or role is treated as empty. Rows are ordered by turn, nulls last, then by role and text.
    Duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation. Invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    merges = build_merge_table(ranks)
    schema = to_arrow_schema(StructType.fromDDL(TREE_TURN_SCHEMA))
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    escaped = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.url_encode(role).alias("role"),
        F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|").alias("text"),
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _encode_turns(
            _iter_turns_depth_first(_iter_rows(batches)),
            PieceEncoder(ranks, merges),
            loss_role,
        ):
            yield _to_record_batch(rows, schema)

    turn_digests = _digest_turns(escaped)
    sizes = turn_digests.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("bytes")
    )
    oversized_ids, id_table_bytes = checkpoint_with_size(
        sizes.where(F.col("bytes") > tree_bytes)
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    within_limit = turn_digests.join(
        broadcast_if_small(oversized_ids, id_table_bytes), join_condition, "left_anti"
    )
    assignments = checkpoint_for_join(
        _assign_tree_ids(within_limit, tree_bytes, tree_conversations)
    )

    def format_unsliced(df: DataFrame) -> DataFrame:
        return (
            df.join(assignments, "conv_id", "left")
            .withColumns(
                {
                    "is_alone": F.isnull("tree_id"),
                    "tree_id": F.coalesce("tree_id", "conv_id"),
                }
            )
            .repartition(get_parallelism(spark), "tree_id")
            .sortWithinPartitions(
                "tree_id", "conv_id", F.asc_nulls_last("turn"), "role", "text"
            )
            .select("tree_id", "is_alone", "conv_id", "role", "text")
            .mapInArrow(encode_batches, TREE_TURN_SCHEMA)
            .withColumn("is_sliced", F.lit(False))
        )

    ids_to_slice = broadcast_if_small(
        oversized_ids.where(F.col("bytes") > task_bytes), id_table_bytes
    )
    if not id_table_bytes or ids_to_slice.isEmpty():
        return format_unsliced(escaped)
    # A unique row id lets a slice boundary fall between duplicates of the same turn.
    numbered = escaped.withColumn("row", F.monotonically_increasing_id())
    sliced = _format_in_slices(
        numbered.join(ids_to_slice, join_condition, "left_semi"), encode_batches
    ).withColumn("is_sliced", F.lit(True))
    return format_unsliced(
        escaped.join(ids_to_slice, join_condition, "left_anti")
    ).unionByName(sliced)


class _Reading:
    """Running counts and digests for a conversation, decoded up to token offset `stop` in its tree."""

    def __init__(self):
        self.stop = self.weight = self.n_turns = self.loss_chars = (
            self.formatted_chars
        ) = 0
        self.n_tokens = self.shared_tokens = 0
        self.turns_digest = hashlib.sha256()
        self.loss_digest = hashlib.sha256()

    def continued(
        self, formatted: bytes, loss_text: bytes, start: int, size: int, weight: int
    ) -> "_Reading":
        updated = copy(self)
        updated.turns_digest, updated.loss_digest = (
            self.turns_digest.copy(),
            self.loss_digest.copy(),
        )
        for turn in formatted.split(TURN_START)[1:]:
            role, _, text = turn.partition(TURN_END)[0].partition(b"\n")
            updated.turns_digest.update(
                b"%b\n%b\n" % (unquote_plus(role.decode()).encode(), _unescape(text))
            )
            updated.n_turns += 1
        updated.loss_digest.update(loss_text := _unescape(loss_text))
        updated.loss_chars += len(loss_text.decode())
        updated.formatted_chars += len(formatted.decode())
        updated.n_tokens += size
        updated.shared_tokens += size if weight > 1 else 0
        updated.stop, updated.weight = start + size, weight
        return updated

    def summary(self) -> tuple:
        turns = (self.n_turns, self.turns_digest.hexdigest())
        loss = (self.loss_chars, self.loss_digest.hexdigest())
        return *turns, *loss, self.formatted_chars, self.n_tokens, self.shared_tokens


def _unescape(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*+)\|", rb"<\1|", text) if b"<\\" in text else text


def _decode_batch(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[list[bytes], list[bytes]]:
    """Return each row's decoded bytes, both for all its tokens and for those selected by its loss mask."""
    ids = batch["token_ids"].flatten().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    row_offsets = np.append(0, np.cumsum(batch["token_ids"].value_lengths().to_numpy()))

    def decode_rows(token_ids: np.ndarray, token_offsets: np.ndarray) -> list[bytes]:
        data, byte_offsets = flatten_to_bytes(vocabulary.take(token_ids))
        return [
            data[start:stop].tobytes()
            for start, stop in pairwise(byte_offsets[token_offsets].tolist())
        ]

    return decode_rows(ids, row_offsets), decode_rows(
        ids[mask], np.append(0, np.cumsum(mask))[row_offsets]
    )


def decode_conversations(
    trees: DataFrame, ranks: dict[bytes, int], in_order: bool = False
) -> DataFrame:
    """Decode each conversation from the tokens its last turn attends to into a `CONVERSATION_SUMMARY_SCHEMA` row.

    One digest covers each turn's role and text, each followed by a newline, and the other covers all text
    selected by the loss mask. `shared_tokens` counts tokens shared with another conversation. Set `in_order`
    for rows that come directly from `format_chat_trees`, so that only the sliced ones are shuffled. Partial
    digests cannot be merged, so each tree is streamed through a single task.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()} | dict(
        zip(get_special_token_ids(ranks), (TURN_START, TURN_END))
    )
    vocabulary = pa.array(
        [tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SUMMARY_SCHEMA))

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack = []
        for chunk in (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            metadata = _iter_rows(
                [chunk.select(["start", "size", "parent_stop", "weight", "conv_ids"])]
            )
            rows = []
            for (start, size, parent_stop, weight, conv_ids), *texts in zip(
                metadata, *_decode_batch(chunk, vocabulary)
            ):
                if parent_stop is None:
                    stack = [_Reading()]
                while stack[-1].stop != (parent_stop or 0):
                    stack.pop()
                parent = stack.pop() if stack[-1].weight == weight else stack[-1]
                stack.append(parent.continued(*texts, start, size, weight))
                rows += [(conv_id, *stack[-1].summary()) for conv_id in conv_ids]
            if rows:
                yield _to_record_batch(rows, schema)

    needs_shuffle = F.col("is_sliced") if in_order else F.lit(True)
    shuffled = (
        trees.where(needs_shuffle)
        .repartition("tree_id")
        .sortWithinPartitions("tree_id", "start")
    )
    ordered = trees.where(~needs_shuffle).unionByName(shuffled)
    derived_cols = {
        "size": F.size("token_ids"),
        "parent_stop": F.try_element_at("ancestors", F.lit(-1))["stop"],
    }
    input_cols = [
        "start",
        *derived_cols,
        "weight",
        "conv_ids",
        "token_ids",
        "loss_mask",
    ]
    return (
        ordered.withColumns(derived_cols)
        .select(input_cols)
        .mapInArrow(summarize_batches, CONVERSATION_SUMMARY_SCHEMA)
    )
