"""An index's persisted term dictionary, which makes pattern search cost scale with matches rather than field size.

    dictionary/terms/part=P/tenant=T         distinct `field` and `term` pairs, sorted and sharded by `sources.layout`
    dictionary/holders/part=P/tenant=T       inverted index from each `key` (trigram or segment) to those terms
    dictionary/long_terms/part=P/tenant=T    terms too long to duplicate per key, such as URLs, keyed by `digest`
    dictionary/long_holders/part=P/tenant=T  inverted index from each key to the digests of long terms
    dictionary/counts/part=P/tenant=T        term count per trigram, so that only the most selective one is read

The dictionary only supplies candidate terms, which are verified against the postings, so it may contain stale terms.
It may also lag behind the index: terms from later writes are read from their postings, so results never depend on
when it was last updated.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.spelling import NUM_SEGMENT_KEYS
from siftwell.operators.scaling import (
    broadcast_if_small,
    ensure_checkpoint_dir,
    checkpoint_with_size,
    get_parallelism,
)
from siftwell.operators.term_keys import (
    FIELD_KEY,
    MAX_NGRAM_LENGTH,
    PERSISTED_KEY_KINDS,
    term_keys,
)
from siftwell.sources import layout
from siftwell.sources.index import COMPACT_EVERY, SearchIndex

MAX_INLINE_TERM_BYTES = 64
_FORMAT_VERSION = 2

# Above these range and term counts, too few Parquet pages of the postings can be skipped.
_FEW_RANGES, _FEW_TERMS = 32, 200

_TERM_KEY = [*FIELD_KEY, "term"]
_SCHEMAS = {
    "terms": "field string, term string",
    "holders": "field string, term string, key bigint",
    "long_terms": "field string, term string, digest bigint",
    "long_holders": "digest bigint, key bigint",
    "counts": "key bigint, count bigint",
}


def _with_digest(terms: DataFrame) -> DataFrame:
    """Add a `digest` of field and term. A hash collision only makes two terms candidates for each other's keys."""
    return terms.withColumn("digest", F.xxhash64("field", "term"))


def _build_long_term_keys(
    terms: DataFrame, kinds: Sequence[int] = PERSISTED_KEY_KINDS
) -> DataFrame:
    """Return the distinct keys per `digest`. Partitioning by digest first avoids shuffling keys to deduplicate them."""
    repartitioned = terms.repartition(get_parallelism(terms.sparkSession), "digest")
    return (
        term_keys(repartitioned, kinds, carried=["digest"])
        .select("tenant", "digest", "key")
        .distinct()
    )


class PersistedDictionary:
    """The term dictionary of an index with postings. Once `update` has written it, all searches of the index use it."""

    def __init__(self, index: SearchIndex):
        self.index = index

    @property
    def exists(self) -> bool:
        """Whether the index has a dictionary. Older formats are ignored and replaced by the next update."""
        return self.index.release.get("dictionary", {}).get("format") == _FORMAT_VERSION

    @property
    def _notes(self) -> dict:
        """Metadata: the `main` part and its `shards`, unsharded `additions`, and the last release covered (`up_to`)."""
        return self.index.release["dictionary"]

    def update(self, force_rebuild: bool = False) -> None:
        """Incrementally add new terms, reading only the postings written since the last update.

        The dictionary is fully rebuilt on the first update, after an index rebuild, after many additions, or if
        `force_rebuild` is set. This also drops stale terms. Parts are published atomically, like any other write.
        """
        index = self.index
        if not index.has_postings:
            raise ValueError(
                f"The index in {index.path} has no postings to make a dictionary of."
            )
        ensure_checkpoint_dir(index.spark)

        def materialize(terms: DataFrame) -> DataFrame:
            return terms.repartition(
                get_parallelism(index.spark), *_TERM_KEY
            ).checkpoint()

        needs_rebuild = not self.exists or self._notes["base"] != index.release["base"]
        if (
            force_rebuild
            or needs_rebuild
            or len(self._notes["additions"]) >= COMPACT_EVERY
        ):
            shards = index.release["shards"]
            main_part = self._write(
                materialize(index.postings().select(_TERM_KEY).distinct()), shards
            )
            metadata = {
                "base": index.release["base"],
                "main": main_part,
                "shards": shards,
                "additions": [],
            }
        elif (new_postings := index.postings_since(self._notes["up_to"])) is None:
            return
        else:
            incoming_terms = new_postings.select(_TERM_KEY).distinct().checkpoint()
            new_terms = materialize(
                incoming_terms.join(
                    self._written_terms(_with_digest(incoming_terms)),
                    _TERM_KEY,
                    "left_anti",
                )
            )
            new_parts = [] if new_terms.isEmpty() else [self._write(new_terms, {})]
            metadata = self._notes | {"additions": self._notes["additions"] + new_parts}
        index.publish(
            dictionary=metadata
            | {"up_to": index.release["number"], "format": _FORMAT_VERSION}
        )

    def holder_counts(self, keys: DataFrame) -> DataFrame:
        """Return `key` and `count` for the given `tenant` and trigram `key` pairs.

        A few other keys may be included. Sum a key's counts to get its total.
        """
        return self._read("counts", keys).drop("tenant")

    def holders(self, keys: DataFrame) -> DataFrame:
        """Look up `field` and `term` for the given `tenant` and `key` pairs. A few other keys may be included."""
        short_terms = self._read("holders", keys)
        digests = self._read("long_holders", keys).join(
            broadcast_if_small(keys.select("key")), "key", "left_semi"
        )
        digests, size = checkpoint_with_size(digests)
        if not size:
            return short_terms
        long_terms = self._read("long_terms", digests).join(
            broadcast_if_small(digests, size), ["tenant", "digest"]
        )
        return short_terms.unionByName(long_terms.drop("digest"))

    def keyed_terms(self, lookups: DataFrame) -> DataFrame:
        """Return the terms covered by `holders` for each `tenant` in `lookups`."""
        return self._written_terms(lookups.select("tenant"))

    def unkeyed_terms(self, lookups: DataFrame) -> DataFrame:
        """Return the terms written since the last update for each `tenant` in `lookups`. May contain duplicates."""
        new_postings = self.index.postings_since(
            self._notes["up_to"], lookups.select("tenant")
        )
        if new_postings is None:
            return lookups.limit(0).select(
                *(F.lit(None).cast("string").alias(name) for name in _TERM_KEY)
            )
        return new_postings.select(_TERM_KEY)

    def terms(self, lookups: DataFrame) -> DataFrame:
        """Return all terms for each `tenant` in `lookups`."""
        return self.keyed_terms(lookups).unionByName(self.unkeyed_terms(lookups))

    def few_terms_between(self, ranges: DataFrame) -> DataFrame | None:
        """Return the terms in the ranges using Parquet page skipping, or None if there are too many ranges or terms.

        Each range has `tenant`, `field`, and the bounds `at_least` and `below`. A null bound means unbounded.
        """
        range_rows = (
            ranges.select(*FIELD_KEY, "at_least", "below")
            .distinct()
            .limit(_FEW_RANGES + 1)
            .collect()
        )
        if len(range_rows) > _FEW_RANGES:
            return None
        term, in_any_range = F.col("term"), F.lit(False)
        for tenant, field, lower_bound, upper_bound in range_rows:
            predicate = (
                (F.col("tenant") == tenant)
                & (F.col("field") == field)
                & (term >= (lower_bound or ""))
            )
            in_any_range |= (
                predicate if upper_bound is None else predicate & (term < upper_bound)
            )
        matching_terms = (
            self.terms(ranges).where(in_any_range).limit(_FEW_TERMS + 1).checkpoint()
        )
        return matching_terms if matching_terms.count() <= _FEW_TERMS else None

    def _written_terms(self, lookups: DataFrame) -> DataFrame:
        return self._read("terms", lookups).unionByName(
            self._read("long_terms", lookups).drop("digest")
        )

    def _folder(self, table: str, part: str) -> str:
        return f"{self.index.path}/dictionary/{table}/part={part}"

    def _write(self, terms: DataFrame, shards: dict[str, int]) -> str:
        part = uuid.uuid4().hex
        is_long = F.octet_length("term") > MAX_INLINE_TERM_BYTES
        short_terms = terms.where(~is_long)
        long_terms = _with_digest(terms.where(is_long))
        for table, df in {
            "terms": short_terms,
            "long_terms": long_terms,
            "long_holders": _build_long_term_keys(long_terms),
        }.items():
            layout.write_shards(df, table, shards, self._folder(table, part))
        estimated_key_count = F.sum(F.length("term") + NUM_SEGMENT_KEYS)
        layout.write_derived(
            short_terms,
            "term",
            estimated_key_count,
            term_keys,
            "holders",
            shards,
            self._folder("holders", part),
        )
        # Fuzzy lookups read all their keys, so only trigrams need counts. Segments would add six rows per term.
        trigram_dfs = term_keys(short_terms, [MAX_NGRAM_LENGTH]), _build_long_term_keys(
            long_terms, [MAX_NGRAM_LENGTH]
        )
        counts = (
            DataFrame.union(*(df.select("tenant", "key") for df in trigram_dfs))
            .groupBy("tenant", "key")
            .count()
        )
        layout.write_shards(counts, "counts", shards, self._folder("counts", part))
        return part

    def _scan(self, table: str, parts: list[str]) -> DataFrame:
        reader = self.index.spark.read.schema(
            f"{_SCHEMAS[table]}, slot int, part string, tenant string, shard int"
        )
        reader = reader.option("basePath", f"{self.index.path}/dictionary/{table}")
        # Spark reads an empty-string tenant partition value back as null.
        return reader.parquet(*(self._folder(table, part) for part in parts)).fillna(
            {"tenant": ""}
        )

    def _read(self, table: str, lookups: DataFrame) -> DataFrame:
        df = self._scan(table, [self._notes["main"]]).where(
            layout.build_pushdown_filter(lookups, table, self._notes["shards"])
        )
        if additions := self._notes["additions"]:
            df = df.unionByName(
                self._scan(table, additions).where(
                    layout.build_pushdown_filter(lookups, table, {})
                )
            )
        return df.drop("part", "shard", "slot")
