"""Flatten conversation prefix trees into training examples.

In depth-first order, the tokens that attend to a turn form a contiguous range: the turn and its descendants. One
integer per token therefore encodes a tree's entire attention mask. `format_chat_trees` emits the turns of a tree
together, so they are concatenated within each partition, without another shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.llm.byte_bpe import read_ranks
from siftwell.llm.chat_trees import format_chat_trees
from siftwell.operators.scaling import new_work_dir

EXAMPLE_SCHEMA = (
    "tree_id long, start long, token_ids array<int>, position_ids array<long>, loss_weights array<long>, "
    "seen_until array<long>, conv_ids array<long>"
)

_TURN_COLUMNS = ("tree_id", "start", "weight", "conv_ids")
_TOKEN_COLUMNS = ("token_ids", "position_ids", "loss_mask")
_TOKENS_PER_BATCH = 256 * 1024


def build_attention_mask(seen_until: np.ndarray) -> np.ndarray:
    """Build the attention mask for one example, where `[i, j]` is true if token i attends to token j."""
    indices = np.arange(len(seen_until))
    return (indices <= indices[:, None]) & (indices[:, None] < seen_until)


def _iter_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in _TURN_COLUMNS}
        columns |= {
            name: batch[name].to_numpy(zero_copy_only=False) for name in _TOKEN_COLUMNS
        }
        yield from (dict(zip(columns, values)) for values in zip(*columns.values()))


def _group_turns(turns: Iterable[dict], token_limit: int) -> Iterator[list[dict]]:
    """Group consecutive turns of the same tree, closing a group once it reaches `token_limit` tokens."""
    run, size = [], 0
    for turn in turns:
        if run and (
            size >= token_limit
            or (turn["tree_id"], turn["start"] - size)
            != (run[0]["tree_id"], run[0]["start"])
        ):
            yield run
            run, size = [], 0
        run.append(turn)
        size += len(turn["token_ids"])
    if run:
        yield run


def _build_example(run: list[dict]) -> dict:
    columns = {
        name: np.concatenate([turn[name] for turn in run]) for name in _TOKEN_COLUMNS
    }
    sizes = np.array([len(turn["token_ids"]) for turn in run])
    starts = np.cumsum(sizes) - sizes
    stops = np.full(len(run), sizes.sum())
    # Position ids increase along every path, so a turn closes all open subtrees that start at or after its position.
    positions = columns["position_ids"][starts]
    stack = []
    for turn_index, position in enumerate(positions):
        while stack and positions[stack[-1]] >= position:
            stops[stack.pop()] = starts[turn_index]
        stack.append(turn_index)
    weights = np.repeat([turn["weight"] for turn in run], sizes)
    columns["conv_ids"] = [conv_id for turn in run for conv_id in turn["conv_ids"]]
    return (
        run[0]
        | columns
        | {
            "loss_weights": weights * columns["loss_mask"],
            "seen_until": np.repeat(stops, sizes),
        }
    )


def chat_examples(
    turns: DataFrame, ranks: dict[bytes, int], tree_bytes: int = 64 * 1024, **options
) -> DataFrame:
    """Return one `EXAMPLE_SCHEMA` row per tree from `format_chat_trees`, whose options and edge-case handling apply.

        token_ids, position_ids  the model inputs
        loss_weights             per-token loss multiplier: the number of conversations sharing it, or 0 if masked
        seen_until               token i attends to token j if j <= i < seen_until[j]; see `build_attention_mask`
        conv_ids                 the conversations that end in this row

    The weighted loss of a row equals the summed loss of its conversations. A conversation too long to share a tree
    may be split into several rows at turn boundaries. Each row records its `start` offset in the conversation and
    attends to all of its earlier rows in full. Empty input yields no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def concat_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_tokens = [], 0
        for example in map(
            _build_example, _group_turns(_iter_turns(batches), tree_bytes)
        ):
            buffer.append(example)
            num_tokens += len(example["token_ids"])
            if num_tokens >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, num_tokens = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    trees = format_chat_trees(turns, ranks, tree_bytes, **options)
    return trees.select(*_TURN_COLUMNS, *_TOKEN_COLUMNS).mapInArrow(
        concat_turns, EXAMPLE_SCHEMA
    )


def write_chat_examples(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write `chat_examples` for all conversations as Parquet, by default to a new work directory, and return them."""
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    output_path = output_path or new_work_dir(spark, "chat-examples")

    chat_examples(conversations, read_ranks()).write.parquet(output_path)
    return spark.read.schema(EXAMPLE_SCHEMA).parquet(output_path)
