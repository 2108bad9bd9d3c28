"""Derive before/after state transitions from a stream of full object versions, using Spark's keyed state store.

These transitions are enough to incrementally maintain an aggregate over all objects. Each state entry accessed costs
a Python call, so the objects of a large index are hashed into groups that share an entry. The number of groups scales
with the index while their size does not, so a batch reads and writes at most one small entry per key at any index size.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from siftwell.schema import OBJECT_KEY

# The default provider keeps all state on the heap. RocksDB keeps it on disk and checkpoints only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keys and states are serialized as JSON, which has no raw tabs or newlines, so Python never needs to parse them.
# An entry alternates key and version lines. A version is a seq (empty for initial state), a tab and an optional state.
_SWAP = "name binary, before binary, after binary"
_ENTRY = "versions binary, size bigint"
# A stream can only be resumed with the state format it was started with.
STATE_FORMAT_VERSION = 2

_OBJECTS_PER_GROUP = 1024
# Up to `_FEW_OBJECTS`, each object gets its own entry. Above that, use at least `_FEWEST_GROUPS` to allow for growth.
_FEW_OBJECTS, _FEWEST_GROUPS = 4096, 1024


def compute_group_count(num_objects: int) -> int | None:
    """Return the number of hash groups for `num_objects`, or None if there are too few to share state entries."""
    return (
        None
        if num_objects <= _FEW_OBJECTS
        else max(num_objects // _OBJECTS_PER_GROUP, _FEWEST_GROUPS)
    )


def track_state_transitions(
    initial_state: DataFrame, changes: DataFrame, num_groups: int | None = None
) -> DataFrame:
    """Emit the `tenant` and the `before` and `after` state of each object modified by a batch.

    Both streams have the object key and a `state` (struct or array). All of `initial_state` must be in the first batch.
    Each change also has a `seq`, and a null state marks a delete. A change applies only if its seq exceeds all earlier
    ones for that object, so duplicate and stale rows are ignored. Deleted objects keep their seq as a tombstone.
    `num_groups` must not change when a stream is resumed.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep the latest row per key in each Arrow batch, so a hot key does not send all its rows to one task."""
        for batch in batches:
            sorted_batch = batch.sort_by("seq")
            positions = (
                pa.table(sorted_batch)
                .select(OBJECT_KEY)
                .append_column("place", pa.array(np.arange(len(batch))))
            )
            yield sorted_batch.take(
                positions.group_by(OBJECT_KEY)
                .aggregate([("place", "max")])["place_max"]
                .combine_chunks()
            )

    def update_group_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Store each object's latest version and emit transitions. Only objects in the batch are inspected."""
        codec, stored_lines = pa.Codec("zstd", 1), []
        if group_state.exists:
            stored_lines = codec.decompress(*group_state.get, asbytes=True).split(b"\n")
        versions = dict(zip(stored_lines[::2], stored_lines[1::2]))
        latest_changes = {}
        for pdf in pdfs:
            for record in pdf["line"].tolist():
                key, _, version = record.partition(b"\n")
                if version.startswith(b"\t"):
                    versions[key] = version
                    continue
                seq = int(version.partition(b"\t")[0])
                if key not in latest_changes or seq > latest_changes[key][0]:
                    latest_changes[key] = seq, version
        transitions = []
        is_modified = not group_state.exists
        for key, (seq, version) in latest_changes.items():
            stored_seq, _, before = versions.get(key, b"").partition(b"\t")
            if not stored_seq or seq > int(stored_seq):
                versions[key], is_modified, after = (
                    version,
                    True,
                    version.partition(b"\t")[2],
                )
                if after != before:
                    transitions.append((key, before or None, after or None))
        if is_modified:
            serialized = b"\n".join(chain.from_iterable(versions.items()))
            group_state.update(
                (codec.compress(serialized, asbytes=True), len(serialized))
            )
        if transitions:
            yield pd.DataFrame(
                transitions, columns=["name", "before", "after"], dtype=object
            )

    key_json = F.to_json(F.array(*OBJECT_KEY))
    group_key = (
        key_json
        if num_groups is None
        else F.pmod(F.xxhash64(*OBJECT_KEY), F.lit(num_groups))
    )
    state_json = F.coalesce(F.to_json("state"), F.lit("")).alias("state")
    record = F.concat(key_json, F.lit("\n"), "seq", F.lit("\t"), "state").cast("binary")
    versions = changes.select(
        *OBJECT_KEY, F.coalesce("seq", F.lit(-(2**63))).alias("seq"), state_json
    )
    transitions = (
        versions.mapInArrow(deduplicate_batches, versions.schema.toNullable())
        .withColumn("seq", F.col("seq").cast("string"))
        .union(
            initial_state.where(F.col("state").isNotNull()).select(
                *OBJECT_KEY, F.lit(""), state_json
            )
        )
        .select(group_key.alias("group"), record.alias("line"))
        .groupBy("group")
        .applyInPandasWithState(
            update_group_state, _SWAP, _ENTRY, "append", GroupStateTimeout.NoTimeout
        )
    )
    state_type = changes.schema["state"].dataType
    return transitions.select(
        F.from_json(F.col("name").cast("string"), "array<string>")[0].alias("tenant"),
        *(
            F.from_json(F.col(column).cast("string"), state_type).alias(column)
            for column in ("before", "after")
        ),
    )
