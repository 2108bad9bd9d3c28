"""The persisted search index: plain Parquet, partitioned by tenant and versioned by a small release manifest.

    objects/version=V/tenant=T    objects with their children, sharded as described in `sources.layout`
    postings/version=V/tenant=T   precomputed search data; optional, as is points/
    changes/version=V             change log of upserts and deletes, merged with the objects on read
    changed_postings/version=V    postings for those upserts; changed_points/ holds their points
    _releases/N.json              manifest listing the current versions

Nothing is overwritten or deleted. A job writes a new version and then publishes the next release, so
writes are atomic for readers and a failed job can simply be rerun.

Once a free-form object has been added, the index always includes the `FREE_FORM_COLUMNS`.
"""

import copy
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.segmentation import TOKENIZERS, Tokenizer
from siftwell.operators.documents import (
    normalize_to_free_form,
    build_geo_points,
    build_postings,
)
from siftwell.operators.ranking import with_new_docids
from siftwell.operators.scaling import (
    broadcast_if_small,
    fits_broadcast,
    checkpoint_with_size,
    session_settings,
    apply_bloom_filter,
    get_parallelism,
    estimate_size_bytes,
)
from siftwell.schema import (
    FREE_FORM_COLUMNS,
    FREE_FORM_CONTENT_SCHEMA,
    INDEXED_OBJECTS_SCHEMA,
    OBJECT_KEY,
    OBJECT_COLUMNS,
)
from siftwell.sources import layout

# `seq` is the sequence number of the change that wrote the object, if any.
COLUMNS = ["docid", "tenant", *OBJECT_COLUMNS, "seq"]

# Compact the change log after this many small writes. The main tables are only rewritten once pending
# changes reach a fraction of their row count, which keeps the cost per change independent of table size.
COMPACT_EVERY = 50
FOLD_FROM_SHARE = 0.1

# Maximum number of per-tenant version overrides in a release. Exceeding it triggers a full rewrite.
MAX_OWN_VERSIONS = 10_000

# Approximate bytes of object data per posting, used to estimate posting counts.
_BYTES_PER_POSTING = 20

_SCHEMAS = {
    "objects": f"{INDEXED_OBJECTS_SCHEMA}, seq bigint, {FREE_FORM_CONTENT_SCHEMA}",
    "changes": f"{INDEXED_OBJECTS_SCHEMA}, seq bigint, {FREE_FORM_CONTENT_SCHEMA}, op string, logged_in string",
    "postings": (
        "tenant string, docid bigint, id string, type string, timestamp bigint, child_pos int, field string, "
        "term string, frequency int, positions array<int>, `leading` boolean"
    ),
    "points": "tenant string, docid bigint, id string, type string, parentid string, lat double, lng double, cell long",
}


def read_latest_snapshot(spark: SparkSession, root: str, named: str = "*") -> dict:
    """Return the latest release under `root` matching the glob `named`, or an empty release with `number` 0."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_releases/{named}.json")
    file_system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    sorted_files = file_system.globStatus(pattern)
    if not sorted_files:
        return {"number": 0}
    stream = file_system.open(sorted_files[len(sorted_files) - 1].getPath())
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_release(spark: SparkSession, root: str, previous: dict, **changed) -> dict:
    """Publish and return the release after `previous`, with the `changed` entries applied.

    The manifest is committed atomically by a rename. Raises FileExistsError if another writer published first.
    """
    release = {**previous, **changed, "number": previous["number"] + 1}
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{root}/_releases/.draft-{uuid.uuid4().hex}"
    )
    final_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{root}/_releases/{release['number']:012d}.json"
    )
    file_system = temp_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(release).encode())
    finally:
        stream.close()
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise FileExistsError(
            f"Another writer has published release {release['number']} in {root}."
        )
    return release


class SearchIndex:
    """A search index stored in one directory. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: str | None = None,
        word_rule: str | None = None,
    ):
        """Open the index. A new index is seeded from the Parquet table `start` if given, and is otherwise empty.

        The seed table is read in place until the first `write` and is never modified. For a new index, `word_rule`
        selects one of the `TOKENIZERS`. The choice is permanent and applies to both indexed text and queries.
        """
        self.spark = spark
        self.path = str(path).rstrip("/")
        defaults = {
            "start": start,
            # The version used by every tenant, unless `tenants` overrides it with a later one.
            "base": None,
            "tenants": {},
            # The change log versions, and an upper bound on the size of the pending keys.
            "changes": [],
            "changed_bytes": 0,
            "with_postings": False,
            "free_form": False,
            # The highest seq in the tenant partitions.
            "top_seq": None,
            "word_rule": word_rule or "simple",
            # Layout: the shard count per sharded tenant, and the object and bucket counts of the last full write.
            "shards": {},
            "size": 0,
            "buckets": None,
            # The change log versions that have postings and points.
            "changed_postings": [],
        }
        published = read_latest_snapshot(spark, self.path)
        if published.get("base") and "shards" not in published:
            raise ValueError(
                f"The index in {path} has the layout of siftwell 0.2. Export it there and restore it."
            )
        self.release = defaults | published
        if (
            word_rule not in (None, self.release["word_rule"])
            or self.release["word_rule"] not in TOKENIZERS
        ):
            raise ValueError(
                f"An index keeps its first word rule, which is one of {list(TOKENIZERS)}."
            )
        if start and self.release["number"] == 0:
            self.release = publish_release(spark, self.path, self.release)

    @property
    def is_written(self) -> bool:
        """Whether the objects have been written to this index's tenant partitions."""
        return self.release["base"] is not None

    @property
    def has_postings(self) -> bool:
        """Whether the index stores postings and points."""
        return self.release["with_postings"]

    @property
    def is_free_form(self) -> bool:
        """Whether the objects have a `fields` column."""
        return self.release["free_form"]

    @property
    def words(self) -> Tokenizer:
        """The tokenizer used by this index."""
        return TOKENIZERS[self.release["word_rule"]]

    @property
    def foundation(self) -> tuple:
        """The versions that changes are applied on top of. Stable until the index is rewritten or compacted."""
        return (
            self.release["base"],
            self.release["tenants"],
            self.release["changes"][:1],
        )

    def as_of(self, number: int) -> "SearchIndex":
        """Return a snapshot of the index at the given release, intended for reads only."""
        snapshot = copy.copy(self)
        snapshot.release = read_latest_snapshot(self.spark, self.path, f"{number:012d}")
        if snapshot.release["number"] != number:
            raise FileNotFoundError(f"There is no release {number} in {self.path}")
        return snapshot

    def objects(self) -> DataFrame:
        """Return the current objects: `docid`, `tenant`, the object columns and `seq`."""
        return self._with_changes(
            self._as_objects(self._folded_objects()),
            lambda: self._of_changes("objects"),
        )

    def objects_by_key(self, keys: DataFrame) -> DataFrame:
        """Look up current objects by `tenant` and `id`. The objects of a written index are not shuffled.

        If the keys are small enough to broadcast, only their shards are read. Larger key sets are shuffled to match
        the bucketing of the objects, which is available when the index has postings.
        """
        keys, key_bytes = checkpoint_with_size(
            keys.select(OBJECT_KEY).dropna().distinct()
        )
        lookup_keys = broadcast_if_small(keys, key_bytes)
        shards = self.release["shards"]
        buckets = self.release["buckets"]
        if buckets and not fits_broadcast(self.spark, key_bytes):
            template = self._read_versions("objects", []).withColumn(
                "folder", F.lit(0).cast("bigint")
            )
            # Without this setting, Spark only uses bucketing when the bucket columns cover all join keys.
            with (
                session_settings(
                    self.spark,
                    {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
                ),
                layout.bucketed_objects(
                    template, buckets, f"{self.path}/objects"
                ) as stored,
            ):
                current = self._only_current(
                    stored.fillna({"tenant": ""}), "objects", keys
                )
                bucketed_keys = layout.with_bucket_key(keys, shards).hint(
                    "shuffle_hash"
                )
                matched = self._as_objects(
                    current.join(bucketed_keys, ["folder", *OBJECT_KEY], "left_semi")
                ).checkpoint()
        else:
            stored = (
                self._current("objects", keys)
                if self.is_written
                else self._folded_objects()
            )
            matched = self._as_objects(
                stored.join(lookup_keys, OBJECT_KEY, "left_semi")
            )
        return self._with_changes(
            matched,
            lambda: self._of_changes("objects").join(
                lookup_keys, OBJECT_KEY, "left_semi"
            ),
        )

    def postings(self, lookups: DataFrame | None = None) -> DataFrame | None:
        """Return the current postings for all fields, or None if the index stores none.

        Passing `lookups` (`tenant`, `field`, `term`) prunes most non-matching rows. A null term matches any term.
        """
        return self._derived("postings", lookups)

    def postings_since(
        self, release_number: int, tenants: DataFrame | None = None
    ) -> DataFrame | None:
        """Return postings from versions published after a release, including superseded postings, or None."""
        base_versions = {self.release["base"], *self.release["tenants"].values()}
        result = None
        for prefix, versions in {
            "": base_versions,
            "changed_": self.release["changed_postings"],
        }.items():
            if newer_versions := sorted(
                version
                for version in versions
                if int(version.partition("-")[0]) > release_number
            ):
                df = self._read_versions("postings", newer_versions, prefix)
                result = df if result is None else result.unionByName(df)
        return (
            result
            if result is None or tenants is None
            else result.where(layout.build_pushdown_filter(tenants, "postings", {}))
        )

    def points(self, lookups: DataFrame | None = None) -> DataFrame | None:
        """Return the current geo points. Like `postings`, but `lookups` is keyed by `tenant` and `cell`."""
        return self._derived("points", lookups)

    def history(self, table: str) -> DataFrame:
        """Return the objects, postings or points of all releases so far that share this `foundation`, each row once.

        A row is valid from release `since` (inclusive) to release `until` (exclusive). Null means unbounded.
        """
        base_rows = self._current(table).withColumn("since", F.lit(None).cast("bigint"))
        if not (key_bytes := self.release["changed_bytes"]):
            return base_rows.withColumn("until", F.col("since"))
        tenant_version = layout.by_tenant(self.release["tenants"], self.release["base"])
        release_number = F.substring_index("logged_in", "-", 1).cast("bigint")
        change_log = (
            self.changes()
            .where(F.col("logged_in") > tenant_version)
            .withColumn("since", release_number)
        )

        first_changes = change_log.groupBy(OBJECT_KEY).agg(
            F.min("since").alias("until")
        )
        if fits_broadcast(self.spark, key_bytes):
            base_rows = base_rows.join(F.broadcast(first_changes), OBJECT_KEY, "left")
        else:
            candidates = apply_bloom_filter(base_rows, first_changes, OBJECT_KEY).join(
                first_changes.hint("merge"), OBJECT_KEY, "left"
            )
            base_rows = apply_bloom_filter(
                base_rows, first_changes, OBJECT_KEY, inverted=True
            ).unionByName(candidates, allowMissingColumns=True)

        next_change = F.lead("since").over(
            Window.partitionBy(OBJECT_KEY).orderBy("since")
        )
        upserts = change_log.withColumn("until", next_change).where(
            F.col("op") == "index"
        )
        if table != "objects":
            validity_ranges = broadcast_if_small(
                upserts.select("docid", "since", "until"), key_bytes
            )
            upserts = self._read_versions(
                table, self.release["changed_postings"], "changed_"
            ).join(validity_ranges, "docid")
        return base_rows.unionByName(upserts.select(base_rows.columns))

    def changes(self) -> DataFrame:
        """Return the change log. Changes already merged into the objects retain at least their key and `seq`."""
        paths = [
            f"{self.path}/changes/version={version}"
            for version in self.release["changes"]
        ]
        return self.spark.read.schema(_SCHEMAS["changes"]).parquet(*paths)

    def top_docid(self) -> int:
        """Return the highest docid ever assigned. Docids of deleted objects are not reused."""
        if "top_docid" not in self.release:
            self.release["top_docid"] = (
                self.objects().agg(F.max("docid")).first()[0] or 0
            )
        return self.release["top_docid"]

    def write(
        self,
        objects: DataFrame,
        changed: DataFrame | list[str] | None = None,
        with_postings: bool = False,
        **metadata,
    ) -> None:
        """Replace the index contents with `objects`. Rows without a `docid` get one higher than any assigned before.

        On a written index, `changed` restricts the write to the given tenants, as a list of names or a DataFrame.
        Only their objects are read and replaced; other tenants are unaffected. The first write that sets
        `with_postings` rewrites all tenants, and the index maintains postings and points from then on.
        Any `metadata` is published in the same release.
        """
        adds_postings = with_postings and not self.release["with_postings"]
        with_postings = with_postings or self.release["with_postings"]
        free_form = self.release["free_form"] or "fields" in objects.columns
        version = self._next_version()
        updates = {"start": None, "base": version, "tenants": {}, "changed_bytes": 0}
        if changed is not None and self.is_written and not adds_postings:
            if isinstance(changed, list):
                changed = self.spark.range(1).select(
                    F.explode(F.lit(changed).cast("array<string>")).alias("tenant")
                )
            if (tenant_names := self._few_tenants(changed)) is None:
                unchanged = self.objects().join(changed, "tenant", "left_anti")
                objects = objects.join(changed, "tenant", "left_semi").unionByName(
                    unchanged, allowMissingColumns=True
                )
            else:
                objects = objects.where(F.col("tenant").isin(tenant_names))
                updates = {
                    "tenants": self.release["tenants"]
                    | dict.fromkeys(tenant_names, version)
                }

        shards = layout.compute_shard_counts(
            objects, 0 if "base" in updates else self.release["size"]
        )
        buckets = None
        if "base" not in updates:
            shards |= {
                tenant: count
                for tenant, count in self.release["shards"].items()
                if tenant not in tenant_names
            }
            buckets = self.release["buckets"]
        elif with_postings:
            buckets = min(get_parallelism(self.spark), layout.MAX_BUCKETS)

        # Each task numbers its sorted rows from a disjoint sequence, so a retried task assigns the same docids.
        num_tasks = get_parallelism(self.spark)
        max_docid = self.top_docid()
        columns = [
            (
                F.col(field.name)
                if field.name in objects.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in StructType.fromDDL(_SCHEMAS["objects"])
            if free_form or field.name in COLUMNS
        ]
        sorted_objects = layout.repartition_by_shard(objects.select(columns), shards)
        row_in_task = F.monotonically_increasing_id() % 2**33
        new_docid = max_docid + 1 + row_in_task * num_tasks + F.spark_partition_id()
        with_docids = sorted_objects.withColumn("docid", F.coalesce("docid", new_docid))
        metrics = (
            F.count("*").alias("size"),
            F.greatest(F.max("docid"), F.lit(max_docid)).alias("top_docid"),
            F.greatest(F.max("seq"), F.lit(self.release["top_seq"])).alias("top_seq"),
        )
        # observe() can hide the sort order from the writer. Bucketed writes re-sort anyway, so only use it there.
        observation = Observation()
        with_docids = (
            with_docids.observe(observation, *metrics) if buckets else with_docids
        )
        layout.write_objects(
            with_docids, buckets, f"{self.path}/objects/version={version}"
        )

        written = self._read_versions("objects", [version])
        if with_postings:
            self._write_postings_and_points(written, free_form, shards, version)
        row_count, max_docid, max_seq = (
            observation.get.values() if buckets else written.agg(*metrics).first()
        )
        updates |= {
            "with_postings": with_postings,
            "free_form": free_form,
            "top_docid": max_docid,
            "top_seq": max_seq,
        }
        updates |= (
            {"size": row_count, "buckets": buckets, "changed_postings": []}
            if "base" in updates
            else {}
        )
        self.publish(**updates, shards=shards, **metadata)

    def publish(self, **entries) -> None:
        """Publish the next release with the given entries updated. Jobs can also store their own metadata there."""
        self.release = publish_release(self.spark, self.path, self.release, **entries)

    def apply(self, changes: DataFrame, **metadata) -> None:
        """Publish a batch of changes in the format of `add_changes`, but without docids.

        On a written index, this writes only the upserted objects and the deleted keys. An index that has
        not been written yet also gets a one-time full write into tenant partitions.
        """
        self.add_changes(
            with_new_docids(changes, self.top_docid(), OBJECT_KEY), **metadata
        )
        if not self.is_written:
            self.write(self.objects())
        elif len(self.release["changes"]) >= COMPACT_EVERY:
            self.compact(FOLD_FROM_SHARE)

    def add_changes(self, changes: DataFrame, **metadata) -> None:
        """Append changes to the change log, at a cost independent of the index size.

        Expects one row per object, with its key, a new `docid`, the `op`, and any object columns.
        Any `metadata` is published in the same release.
        """
        version = self._next_version()
        output_path = f"{self.path}/changes/version={version}"
        present_columns = [name for name in COLUMNS if name in changes.columns]
        free_form_columns = FREE_FORM_COLUMNS if "fields" in changes.columns else []
        changes.select(
            *present_columns,
            *free_form_columns,
            "op",
            F.lit(version).alias("logged_in"),
        ).write.parquet(output_path)
        written = self.spark.read.schema(_SCHEMAS["changes"]).parquet(output_path)
        max_docid, key_bytes = written.agg(
            F.max("docid"), estimate_size_bytes(written.select(OBJECT_KEY))
        ).first()
        free_form = self.is_free_form or bool(free_form_columns)
        if self.has_postings:
            self._write_postings_and_points(
                written.where(F.col("op") == "index"),
                free_form,
                {},
                version,
                "changed_",
            )
        self.publish(
            changes=[*self.release["changes"], version],
            changed_postings=(
                [*self.release["changed_postings"], version]
                if self.has_postings
                else []
            ),
            changed_bytes=self.release["changed_bytes"] + key_bytes,
            top_docid=max(self.top_docid(), max_docid or 0),
            free_form=free_form,
            **metadata,
        )

    def not_overtaken(self, changes: DataFrame, min_seq: int | None) -> DataFrame:
        """Drop stale changes, whose object was already written or deleted with the same or a higher `seq`.

        Only rows with a `seq` of at least `min_seq` can supersede a change, so Parquet statistics skip older
        files, and the tenant partitions are only scanned if they contain a row that recent.
        """
        applied = self.changes().select(*OBJECT_KEY, "seq")
        if (
            None not in (min_seq, self.release["top_seq"])
            and self.release["top_seq"] >= min_seq
        ):
            applied = applied.unionByName(
                self._folded_objects().select(*OBJECT_KEY, "seq")
            )
        elif not self.release["changes"]:
            return changes
        applied = applied.where(F.col("seq") >= F.lit(min_seq))
        same_object = (changes["tenant"] == applied["tenant"]) & (
            changes["id"] == applied["id"]
        )
        return changes.join(
            applied, same_object & (changes["seq"] <= applied["seq"]), "left_anti"
        )

    def compact(self, least_share: float = 0.0) -> None:
        """Compact the change log, merging pending changes into the objects once they reach `least_share` of them.

        Query results are unaffected. The seq of each merged change is kept, so stale changes are still rejected.
        """
        if not self.release["changes"]:
            return
        pending = self.pending_changes()
        compacted = (
            self.changes()
            .groupBy(OBJECT_KEY)
            .agg(F.max("seq").alias("seq"))
            .dropna(subset=["seq"])
        )
        keep_pending = pending.count() < least_share * self._folded_objects().count()
        if keep_pending:
            compacted = pending.unionByName(compacted, allowMissingColumns=True)
        else:
            self._fold(pending)
        version = self._next_version()
        tables = ("postings", "points") if keep_pending and self.has_postings else ()
        compacted.sortWithinPartitions("seq").write.parquet(
            f"{self.path}/changes/version={version}"
        )
        for table in tables:
            layout.write_shards(
                self._of_changes(table),
                table,
                {},
                f"{self.path}/changed_{table}/version={version}",
            )
        self.publish(changes=[version], changed_postings=[version] if tables else [])

    def pending_changes(self) -> DataFrame:
        """Return the latest change for each object, if it was logged after its tenant partition was written."""
        tenant_version = layout.by_tenant(
            self.release["tenants"], self.release["base"] or ""
        )
        change_log = self.changes().where(F.col("logged_in") > tenant_version)
        recency_rank = F.row_number().over(
            Window.partitionBy(OBJECT_KEY).orderBy(F.desc("logged_in"))
        )
        return (
            change_log.withColumn("recency", recency_rank)
            .where(F.col("recency") == 1)
            .drop("recency")
        )

    def _fold(self, pending: DataFrame) -> None:
        """Rewrite and reshard the tenants with pending changes. Text is only re-tokenized on a full rewrite."""
        tenant_names = self._few_tenants(pending) if self.is_written else None
        if tenant_names is None:
            self.write(self.objects())
            return
        version = self._next_version()
        is_affected = F.col("tenant").isin(tenant_names)
        objects = self.objects().where(is_affected)
        shards = {
            tenant: count
            for tenant, count in self.release["shards"].items()
            if tenant not in tenant_names
        }
        shards |= layout.compute_shard_counts(objects, self.release["size"])

        sorted_objects = layout.repartition_by_shard(objects, shards)
        layout.write_objects(
            sorted_objects,
            self.release["buckets"],
            f"{self.path}/objects/version={version}",
        )
        for table, df in {"postings": self.postings(), "points": self.points()}.items():
            if df is not None:
                layout.write_shards(
                    df.where(is_affected),
                    table,
                    shards,
                    f"{self.path}/{table}/version={version}",
                )
        self.publish(
            tenants=self.release["tenants"] | dict.fromkeys(tenant_names, version),
            shards=shards,
            changed_bytes=0,
        )

    def _few_tenants(self, df: DataFrame) -> list[str] | None:
        """Return the distinct tenants in `df`, or None if adding them would exceed `MAX_OWN_VERSIONS`."""
        tenant_names = [
            row.tenant
            for row in df.select("tenant")
            .distinct()
            .limit(MAX_OWN_VERSIONS + 1)
            .collect()
        ]
        return (
            tenant_names
            if len({*tenant_names, *self.release["tenants"]}) <= MAX_OWN_VERSIONS
            else None
        )

    def _next_version(self) -> str:
        """Return a version ID that sorts in release order. The random suffix avoids collisions with failed attempts."""
        return f"{self.release['number'] + 1:012d}-{uuid.uuid4().hex[:12]}"

    def _write_postings_and_points(
        self,
        df: DataFrame,
        free_form: bool,
        shards: dict,
        version: str,
        prefix: str = "",
    ) -> None:
        objects = df.select(*COLUMNS, *(FREE_FORM_COLUMNS if free_form else []))
        points = build_geo_points(objects, layout.CELL_KM)
        layout.write_shards(
            points, "points", shards, f"{self.path}/{prefix}points/version={version}"
        )

        def derive_postings(batch: DataFrame) -> DataFrame:
            return build_postings(
                normalize_to_free_form(batch) if free_form else batch, self.words
            )

        estimated_rows = estimate_size_bytes(objects) / _BYTES_PER_POSTING
        output_path = f"{self.path}/{prefix}postings/version={version}"
        layout.write_derived(
            objects,
            "docid",
            estimated_rows,
            derive_postings,
            "postings",
            shards,
            output_path,
        )

    def _read_versions(
        self, table: str, versions: list[str], prefix: str = ""
    ) -> DataFrame:
        table_path = f"{self.path}/{prefix}{table}"
        reader = self.spark.read.schema(
            f"{_SCHEMAS[table]}, slot int, version string, shard int"
        )
        reader = reader.option("basePath", table_path) if versions else reader
        # Spark reads an empty-string partition value back as null.
        return reader.parquet(
            *(f"{table_path}/version={version}" for version in versions)
        ).fillna({"tenant": ""})

    def _current(self, table: str, lookups: DataFrame | None = None) -> DataFrame:
        versions = sorted({self.release["base"], *self.release["tenants"].values()})
        return self._only_current(self._read_versions(table, versions), table, lookups)

    def _only_current(
        self, scan: DataFrame, table: str, lookups: DataFrame | None
    ) -> DataFrame:
        """Prune superseded tenant partitions, and shards not needed by `lookups`, from a multi-version scan."""
        base = self.release["base"]
        overrides = self.release["tenants"]
        shards = self.release["shards"]
        partition_key = F.concat_ws("/", "version", "tenant")
        in_override = partition_key.isin(
            [f"{version}/{tenant}" for tenant, version in overrides.items()]
        )
        in_base = (F.col("version") == base) & ~F.col("tenant").isin(list(overrides))
        lookup_filter = (
            F.lit(True)
            if lookups is None
            else layout.build_pushdown_filter(lookups, table, shards, self.is_free_form)
        )
        return scan.where((in_override | in_base) & lookup_filter).drop(
            "version", "shard", "slot"
        )

    def _folded_objects(self) -> DataFrame:
        if self.is_written:
            return self._current("objects")
        if self.release["start"]:
            return self.spark.read.schema(_SCHEMAS["objects"]).parquet(
                self.release["start"]
            )
        return self.spark.createDataFrame([], _SCHEMAS["objects"]).limit(0)

    def _as_objects(self, df: DataFrame) -> DataFrame:
        if self.release["free_form"]:
            return normalize_to_free_form(df.select(*COLUMNS, *FREE_FORM_COLUMNS))
        return df.select(COLUMNS)

    def _of_changes(self, table: str, lookups: DataFrame | None = None) -> DataFrame:
        """Return the rows that pending changes add to a table."""
        upserts = self.pending_changes().where(F.col("op") == "index")
        if table == "objects":
            return self._as_objects(upserts)
        changed_rows = self._read_versions(
            table, self.release["changed_postings"], "changed_"
        )
        changed_rows = (
            changed_rows
            if lookups is None
            else changed_rows.where(
                layout.build_pushdown_filter(lookups, table, {}, self.is_free_form)
            )
        )
        docids = broadcast_if_small(
            upserts.select("docid"), self.release["changed_bytes"]
        )
        return changed_rows.join(docids, "docid", "left_semi").drop(
            "version", "shard", "slot"
        )

    def _derived(self, table: str, lookups: DataFrame | None) -> DataFrame | None:
        if not self.has_postings:
            return None
        return self._with_changes(
            self._current(table, lookups), lambda: self._of_changes(table, lookups)
        )

    def _with_changes(
        self, base_rows: DataFrame, get_upserts: Callable[[], DataFrame]
    ) -> DataFrame:
        """Drop the rows of objects with pending changes and add their latest versions from `get_upserts`."""
        if not self.release["changed_bytes"]:
            return base_rows
        changed_keys = self.pending_changes().select(OBJECT_KEY)
        key_bytes = self.release["changed_bytes"]
        if fits_broadcast(self.spark, key_bytes):
            unchanged = base_rows.join(
                F.broadcast(changed_keys), OBJECT_KEY, "left_anti"
            )
        else:
            # Most rows are unchanged, and a Bloom filter lets them bypass the shuffle.
            false_positives = apply_bloom_filter(
                base_rows, changed_keys, OBJECT_KEY
            ).join(changed_keys.hint("merge"), OBJECT_KEY, "left_anti")
            unchanged = apply_bloom_filter(
                base_rows, changed_keys, OBJECT_KEY, inverted=True
            ).unionByName(false_positives)
        return get_upserts().unionByName(unchanged).select(base_rows.columns)
