"""Upserts and deletes on plain Parquet."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from partlife.operators.keyed import first_per_key, lookup, union_all, without_repeats
from partlife.session import empty_table, get_shuffle_partitions
from partlife.storage.catalog import (
    BucketSpec,
    read_bucketed,
    read_selected_buckets,
    write_bucketed,
)
from partlife.storage.pages import MAX_IN_FILTER_VALUES, is_among
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize_with_metric

DELETED = "_deleted"

_BASE = "base"
# The lookup columns as one struct. Unlike the individual columns it is never null, so it works in
# a plain equi-join, the only kind of join that can use bucketing.
_KEY = "_key"
_KEY_BYTES = "key_bytes"
_PART = "_part"
_MIN_ROWS_PER_PART = 2000
_MOST_BROADCAST_BYTES = 2**23


class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    IDs are random, so even a few changes touch nearly every file, and copy-on-write would amount
    to a full rebuild. A merge therefore writes only a change set, which reads apply on top of the
    base. The base is bucketed by key, so it is not shuffled, and key lookups open only the matching
    buckets. After `max_change_sets` merges, changes are compacted into one set if they are small
    and into a new base otherwise. The base is also rewritten once changes exceed its row count.

    Spark gets bucketing metadata only from a catalog table. Reads create one only when the
    measured size of the changed or requested keys is too large to broadcast.

    For a table that is mostly read in small groups, such as one component's rows, set `lookup_by`
    to the grouping columns. The table is then bucketed by those, and only a full scan shuffles.
    For mostly bulk reads, set `in_bulk` to use large pages and leave change sets unpartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
        lookup_by: Sequence[str] | None = None,
        in_bulk: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.lookup_by = list(lookup_by or keys)
        self.in_bulk = in_bulk

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which increases with every write and is 0 before the first."""
        release = Release.find(self.spark, self.root)
        return release.number if release else 0

    def note(self, name: str) -> int | None:
        """Return a metadata value, such as the last applied `batch_id` or one given to `replace`."""
        release = Release.find(self.spark, self.root)
        return release.notes.get(name) if release else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later merges do not affect the result."""
        return self._rows(Release.current(self.spark, self.root, version))

    def read_or_empty(
        self, schema: StructType | str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows or those matching `keys`; return an empty DataFrame if never written."""
        if not self.exists():
            return empty_table(self.spark, schema)
        return self.read() if keys is None else self.rows_for(keys)

    def rows_for(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose `lookup_by` columns (by default the key) match a row in `keys`.

        Large key sets are joined against all buckets. Smaller ones use bucket pruning and a
        broadcast join, and up to a few hundred keys also enable Parquet page skipping.
        """
        release = Release.current(self.spark, self.root, version)
        # Hashes depend on the data type, so cast the keys to the stored type.
        key = (
            self._key()
            .cast(release.schema(_BASE).toNullable()[_KEY].dataType)
            .alias(_KEY)
        )
        key_stats = F.struct(
            F.count("*"),
            _sum_key_bytes(_KEY),
            F.collect_set(_get_bucket_spec(release).number()),
        )
        lookup_keys, (key_count, key_bytes, buckets) = materialize_with_metric(
            keys.select(key).distinct(), key_stats
        )
        if key_bytes > _MOST_BROADCAST_BYTES:
            return self._rows(
                release, lambda rows: rows.join(lookup_keys, _KEY, "semi")
            )
        page_filter = (
            _build_key_prefilter(lookup_keys)
            if 0 < key_count <= MAX_IN_FILTER_VALUES
            else F.lit(True)
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows.filter(page_filter).join(F.broadcast(lookup_keys), _KEY, "semi")

        return self._rows(release, filter_by_keys, set(buckets))

    def keys_changed(self, start_version: int, end_version: int) -> DataFrame:
        """Return the keys of all rows that differ between two versions, and possibly others."""
        releases = [
            Release.current(self.spark, self.root, n)
            for n in range(start_version, end_version + 1)
        ]
        if releases[-1].notes["replaced_at"] > start_version:
            return union_all([self.read(start_version), self.read(end_version)]).select(
                *self.keys
            )
        change_sets = [
            release.read(f"changes-{len(release.tables) - 1}")
            for release in releases[1:]
            if len(release.tables) > 1
        ]
        return union_all([releases[0].read(_BASE).limit(0), *change_sets]).select(
            *self.keys
        )

    def rows_changed(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows identified by `keys_changed`."""
        keys = self.keys_changed(start_version, end_version)
        old, new = (
            Release.current(self.spark, self.root, number)
            for number in (start_version, end_version)
        )
        if (
            new.notes["replaced_at"] > start_version
            or not old.tables.items() < new.tables.items()
        ):
            return self.rows_for(keys, start_version), self.rows_for(keys, end_version)
        new_changes = self._changes(new).filter(F.col("_set") >= len(old.tables))
        latest_changes = self._latest(
            new_changes, _changed_key_bytes(new) > _MOST_BROADCAST_BYTES
        )
        before = self.rows_for(keys, start_version)
        return before, union_all(
            [before.limit(0), _drop_tombstones(latest_changes).drop(_KEY)]
        )

    def replace(self, rows: DataFrame, **notes: int) -> None:
        """Overwrite the table with `rows`."""
        self._publish_base(rows, notes | {"replaced_at": self.version() + 1})

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> bool:
        """Apply `changes` atomically. Return False if the batch was already applied.

        Each row is upserted, unless the optional `DELETED` column marks it as a delete. If a key
        has both, the upsert takes precedence. Streaming jobs pass their `batch_id` so that a batch
        replayed after a restart is skipped.
        """
        current = Release.find(self.spark, self.root)
        notes = dict(current.notes) if current else {}
        if batch_id is not None:
            if batch_id <= notes.get("batch_id", -1):
                return False
            notes["batch_id"] = batch_id
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if current is None:
            self.replace(_drop_tombstones(changes), **notes)
            return True

        draft = Release.draft(self.spark, self.root)
        draft.tables, draft.notes = dict(current.tables), notes
        self._add_changes(draft, changes)
        base_count = draft.row_count(_BASE)
        change_count = sum(map(draft.row_count, draft.tables)) - base_count
        at_change_set_limit = len(draft.tables) > self.max_change_sets
        if change_count > (base_count / 8 if at_change_set_limit else base_count):
            self._publish_base(self._rows(draft), notes)
        elif at_change_set_limit:
            compacted = Release.draft(self.spark, self.root)
            compacted.tables, compacted.notes = {_BASE: draft.tables[_BASE]}, notes
            self._add_changes(compacted, self._latest(self._changes(draft)).drop(_KEY))
        return True

    def revert(self, version: int) -> None:
        """Roll the table back to `version`, for example after an interrupted run."""
        if version != self.version():
            target_release = Release.current(self.spark, self.root, version)
            draft = Release.draft(self.spark, self.root)
            draft.tables = target_release.tables
            draft.notes = target_release.notes | {"replaced_at": draft.number}
            draft.publish()

    def _key(self) -> Column:
        return F.struct(*self.lookup_by).alias(_KEY)

    def _publish_base(self, rows: DataFrame, notes: dict[str, int]) -> None:
        buckets = BucketSpec(_KEY, get_shuffle_partitions(self.spark))
        draft = Release.draft(self.spark, self.root)
        draft.notes = notes | {"buckets": buckets.count}
        write_fn = partial(
            write_bucketed, buckets=buckets, small_pages=not self.in_bulk
        )
        draft.write(_BASE, rows.select("*", self._key()), write_fn)
        draft.publish()

    def _add_changes(self, draft: Release, changes: DataFrame) -> None:
        name = f"changes-{len(draft.tables)}"
        num_partitions = _count_change_parts(draft)
        metrics = [_sum_key_bytes(F.struct(*self.keys)).alias(_KEY_BYTES)]
        if num_partitions == 1 or self.in_bulk:
            draft.write(name, changes, measures=metrics)
        else:
            keyed = changes.select("*", self._key())
            partitioned = keyed.withColumn(
                _PART, _get_bucket_spec(draft).number() % num_partitions
            ).drop(_KEY)
            draft.write_parts(
                name,
                partitioned.hint("rebalance", _PART),
                _PART,
                self.lookup_by,
                metrics,
            )
        draft.publish()

    def _rows(
        self,
        release: Release,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Merge the base with its change sets, optionally limited by `key_filter` and `buckets`."""
        read_args = self.spark, release.path(_BASE), release.schema(_BASE)
        has_changes = len(release.tables) > 1
        exceeds_broadcast_limit = _changed_key_bytes(release) > _MOST_BROADCAST_BYTES
        if buckets is not None:
            rows = read_selected_buckets(*read_args, buckets)
        elif key_filter or (exceeds_broadcast_limit and self.lookup_by == self.keys):
            rows = read_bucketed(*read_args, _get_bucket_spec(release))
        else:
            rows = release.read(_BASE)
        is_large_input = exceeds_broadcast_limit and not key_filter
        key_filter = key_filter or (lambda df: df)
        rows = key_filter(rows)
        if not has_changes:
            return rows.drop(_KEY)

        # Unless the lookup columns are part of the key, any change may move a row between groups.
        if set(self.lookup_by) <= set(self.keys):
            changes = key_filter(self._changes(release, buckets))
            latest_changes = self._latest(changes, is_large_input)
        else:
            changes = self._changes(release)
            latest_changes = key_filter(self._latest(changes))
        maybe_broadcast = (
            (lambda keys: keys) if exceeds_broadcast_limit else F.broadcast
        )
        if self.lookup_by == self.keys:
            unchanged = rows.join(maybe_broadcast(changes.select(_KEY)), _KEY, "anti")
        else:
            unchanged = lookup(
                rows, maybe_broadcast(changes.select(*self.keys)), self.keys, "anti"
            )
        return union_all([unchanged, _drop_tombstones(latest_changes)]).drop(_KEY)

    def _changes(
        self, release: Release, buckets: Collection[int] | None = None
    ) -> DataFrame:
        partitions = (
            None
            if buckets is None
            else {bucket % _count_change_parts(release) for bucket in buckets}
        )
        change_sets = (
            release.read(f"changes-{number}", partitions).withColumn(
                "_set", F.lit(number)
            )
            for number in range(1, len(release.tables))
        )
        return union_all(change_sets).drop(_PART).select("*", self._key())

    def _latest(self, changes: DataFrame, is_large_input: bool = False) -> DataFrame:
        keys = [_KEY] if self.lookup_by == self.keys else self.keys
        deduplicate = (
            without_repeats if is_large_input and self.in_bulk else first_per_key
        )
        return deduplicate(changes, keys, F.desc("_set"), DELETED).drop("_set")


def _get_bucket_spec(release: Release) -> BucketSpec:
    return BucketSpec(_KEY, release.notes["buckets"])


def _sum_key_bytes(key: Column | str) -> Column:
    return F.zeroifnull(F.sum(F.octet_length(F.to_json(key))))


def _changed_key_bytes(release: Release) -> float:
    """Return the total key size of all change sets, treating an unrecorded size as infinite."""
    change_set_metadata = (
        metadata for name, metadata in release.tables.items() if name != _BASE
    )
    return sum(metadata.get(_KEY_BYTES, math.inf) for metadata in change_set_metadata)


def _count_change_parts(release: Release) -> int:
    """Return the change set partition count, scaled to the base since changes can grow as large."""
    return min(
        release.notes["buckets"], release.row_count(_BASE) // _MIN_ROWS_PER_PART + 1
    )


def _build_key_prefilter(lookup_keys: DataFrame) -> Column:
    """Build a pushdown prefilter for a small key set, using its string and integer fields."""

    def iter_filterable_fields(struct: StructType, prefix: str = "") -> Iterator[str]:
        for field in struct:
            if isinstance(field.dataType, StructType):
                yield from iter_filterable_fields(
                    field.dataType, f"{prefix}{field.name}."
                )
            elif isinstance(field.dataType, StringType | IntegralType):
                yield prefix + field.name

    keys = lookup_keys.select(f"{_KEY}.*")
    fields = list(iter_filterable_fields(keys.schema))
    values = map(set, zip(*keys.select(*fields).collect()))
    return reduce(and_, map(is_among, fields, values), F.lit(True))


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED)).drop(DELETED)
