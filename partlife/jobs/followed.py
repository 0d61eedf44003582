"""Incrementally maintain the relations as folders change, at a cost proportional to the change.

The state stored alongside the relations consists of the folders' typed records, an inverted index
from id to folders, each component's placement, and lifetime group membership. Changes propagate
from the changed records to their ids, then to any components mounted on them, and finally to the
affected lifetime groups. Every step reads stored rows by key and writes only the changed rows.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.upkeep import apply_differences
from partlife.operators import open_columns
from partlife.operators.keyed import lookup, union_all
from partlife.operators.sieve import (
    prefilter_by_keys,
    apply_bloom_filter,
    build_bloom_filter,
)
from partlife.plans import folder_changes as reach
from partlife.plans import normalize
from partlife.plans.histories import (
    placements,
    get_placements_from_details,
    deduplicate_installations,
)
from partlife.plans.history_changes import get_first_entries
from partlife.plans.lists import deduplicate_bikes
from partlife.plans.normalize import BASE_TABLES, SOURCE_COLUMN, USAGE_TYPES
from partlife.plans.relations import as_relations
from partlife.plans.summary import (
    LIFETIME_KEY,
    LIFETIMES,
    SUMMARY,
    SUMMARY_COLUMNS,
    analyze_lifetimes,
    build_lifetime_inputs,
    summarize,
)
from partlife.session import run_concurrently
from partlife.sources.folders import EXPLICIT_NULL_FIELDS
from partlife.sources.saves import FILE_KEY, build_snapshot_from_records
from partlife.sources.schemas import INSTALLATION_FIELDS
from partlife.sources.tables import Snapshot
from partlife.storage.keyed_table import KeyedTable
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize, materialize_with_metric

_RECORDS = "records"
_MENTIONS = "mentions"
_PLACEMENTS = "placements"
_LIFETIME_MEMBERS = "lifetime_members"
_PAYLOAD_KEYS = "payload_keys"
_DYNAMIC_SCHEMA_TABLES = ("bike_usage", "bike_strava", "component_usage")

# Each table's primary key, and its lookup columns if rows are fetched by a subset of that key.
_TABLE_KEYS = {
    _RECORDS: ((*FILE_KEY, "pos"), ["folder"]),
    _MENTIONS: (("role", "id", "folder"), ["role", "id"]),
    _PLACEMENTS: (("component_id",), None),
    _LIFETIME_MEMBERS: (("bike", "id"), ["bike"]),
    LIFETIMES: (LIFETIME_KEY, None),
    **{
        name: ((SOURCE_COLUMN if name in _DYNAMIC_SCHEMA_TABLES else "id",), None)
        for name in BASE_TABLES
    },
}
# The column that holds the component id in each of the summary's component-level source tables.
_COMPONENT_ID_COLUMNS = {
    "components": "id",
    "component_usage": f"{SOURCE_COLUMN}.id",
    "installations": "component_id",
}
# Limit on cross-folder mount traversal. Beyond it, all component placements are recomputed.
_MAX_FOLDER_HOPS = 8


class IncrementalTables:
    """Tables under `root`. A release pins each table's version, so readers never see partial runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            name: KeyedTable(spark, f"{root}/{name}", keys, lookup_by=lookup_by)
            for name, (keys, lookup_by) in _TABLE_KEYS.items()
        }
        self.records, self.mentions = self.tables[_RECORDS], self.tables[_MENTIONS]

    def are_in(self, release: Release | None) -> bool:
        return release is not None and self.tables.keys() <= release.notes.keys()

    def relations(self, release: Release) -> dict[str, DataFrame]:
        """Return the eight relations, keyed by name.

        Extra payload keys are stored together and expanded into columns on read, using a running
        count of their types. Adding or removing a key, or changing its type, needs no table rewrite.
        """
        return _as_relations(self._stored(release), release)

    def changed_parts(
        self, before: Release, after: Release
    ) -> list[dict[str, DataFrame]]:
        """Return the `relations` of two releases, with most unchanged rows filtered out."""
        release_tables = [self._stored(before), self._stored(after)]
        changed_keys = {
            name: self.tables[name].keys_changed(before.notes[name], after.notes[name])
            for name in release_tables[0]
        }
        filtered_tables = [
            {
                name: prefilter_by_keys(tables[name], keys, keys.columns)
                for name, keys in changed_keys.items()
            }
            for tables in release_tables
        ]
        bike_ids = changed_keys["bikes"].toDF("bike_id")
        component_id_dfs = [
            changed_keys["components"],
            changed_keys["component_usage"].select(f"{SOURCE_COLUMN}.id"),
            prefilter_by_keys(
                release_tables[0]["components"], bike_ids, ["bike_id"]
            ).select("id"),
            *(
                filtered["installations"].selectExpr("component_id AS id")
                for filtered in filtered_tables
            ),
        ]
        bloom_filter = materialize(
            build_bloom_filter(union_all(component_id_dfs), ["id"])
        )

        def build_filtered_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
            candidates = {
                name: apply_bloom_filter(tables[name], bloom_filter, [id_col])
                for name, id_col in _COMPONENT_ID_COLUMNS.items()
            }
            return summarize({**tables, **candidates}).select(*SUMMARY_COLUMNS)

        return [
            _as_relations(filtered, release) | {SUMMARY: build_filtered_summary(tables)}
            for release, tables, filtered in zip(
                (before, after), release_tables, filtered_tables
            )
        ]

    def rebuild(self, records: DataFrame, draft: Release) -> None:
        """Fully rebuild every table from the `get_valid_folder_records` output for all folders."""
        snapshot = build_snapshot_from_records(records)
        merged_df = normalize.merge_records(snapshot.bike_list, snapshot.component_list)

        def overwrite_tables(tables: Mapping[str, DataFrame]) -> None:
            run_concurrently(
                self.spark,
                *(partial(self.tables[n].replace, tables[n]) for n in tables),
            )

        def write_history_tables() -> DataFrame:
            history_df = materialize(
                deduplicate_installations(snapshot.details, *INSTALLATION_FIELDS)
            )
            placements_df = materialize(placements(history_df))
            overwrite_tables(
                {
                    "installations": normalize.build_installations(history_df),
                    _PLACEMENTS: placements_df,
                }
            )
            return placements_df

        placements_df, merged_df, *_ = run_concurrently(
            self.spark,
            write_history_tables,
            partial(materialize, merged_df),
            lambda: overwrite_tables(
                _build_bike_tables(materialize(deduplicate_bikes(snapshot.bike_list)))
            ),
            lambda: overwrite_tables(
                {_RECORDS: records, _MENTIONS: reach.mentions(records)}
            ),
        )
        tables = _build_component_tables(merged_df, placements_df)
        members_df = materialize(
            build_lifetime_inputs(tables | {"bikes": self.tables["bikes"].read()})
        )
        overwrite_tables(
            tables
            | {_LIFETIME_MEMBERS: members_df, LIFETIMES: analyze_lifetimes(members_df)}
        )
        self._conclude(
            draft,
            [
                _payload_key_counts(n, self.tables[n].read(), 1)
                for n in _DYNAMIC_SCHEMA_TABLES
            ],
        )

    def update(
        self, folders: DataFrame, records: DataFrame, previous: Release, draft: Release
    ) -> None:
        """Replace the records of `folders` with their new valid records and propagate the changes."""
        for name, table in self.tables.items():
            table.revert(previous.notes[name])
        existing_records = self.records.rows_for(folders)
        record_changes, _ = run_concurrently(
            self.spark,
            partial(apply_differences, self.records, existing_records, records),
            partial(
                apply_differences,
                self.mentions,
                *map(reach.mentions, (existing_records, records)),
            ),
        )
        affected_ids = materialize(
            reach.mentions(_select_change_images(record_changes, "before", "after"))
        )
        bike_changes, component_changes, _ = run_concurrently(
            self.spark,
            partial(self._follow_bikes, reach.filter_by_role(affected_ids, reach.BIKE)),
            partial(self._follow_components, affected_ids),
            partial(
                self._follow_installations,
                reach.filter_by_role(affected_ids, reach.INSTALLATION),
            ),
        )
        changes = bike_changes | component_changes
        self._follow_lifetimes(self._follow_members(changes, previous))
        counts = [
            _payload_key_counts(
                name, _select_change_images(changes[name], image_col), weight
            )
            for name in _DYNAMIC_SCHEMA_TABLES
            for image_col, weight in {"before": -1, "after": 1}.items()
        ]
        self._conclude(draft, [previous.read(_PAYLOAD_KEYS), *counts])

    def _stored(self, release: Release) -> dict[str, DataFrame]:
        names = (*BASE_TABLES, LIFETIMES)
        return {name: self.tables[name].read(release.notes[name]) for name in names}

    def _conclude(self, draft: Release, counts: list[DataFrame]) -> None:
        grouped_counts = union_all(counts).groupBy("relation", "key", "kind")
        draft.write(
            _PAYLOAD_KEYS,
            grouped_counts.agg(F.sum("rows").alias("rows")).filter("rows > 0"),
        )
        draft.notes = {name: table.version() for name, table in self.tables.items()}

    def _holding(self, ids: DataFrame) -> Snapshot:
        """Return a snapshot of all folders that reference any of the given (`role`, `id`) pairs."""
        return build_snapshot_from_records(
            self.records.rows_for(self.mentions.rows_for(ids))
        )

    def _make_equal(
        self, keys: DataFrame, updates: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Replace each table's rows for `keys` with `updates` and return its `diff_by_key` result."""

        def sync_table(name: str) -> DataFrame:
            table = self.tables[name]
            return apply_differences(table, table.rows_for(keys), updates[name])

        return dict(
            zip(
                updates,
                run_concurrently(
                    self.spark, *(partial(sync_table, n) for n in updates)
                ),
            )
        )

    def _follow_bikes(self, ids: DataFrame) -> dict[str, DataFrame]:
        bikes_df = materialize(
            deduplicate_bikes(self._holding(ids).bike_list.join(ids, "id", "semi"))
        )
        return self._make_equal(
            ids.withColumn(SOURCE_COLUMN, F.struct("id")), _build_bike_tables(bikes_df)
        )

    def _follow_installations(self, ids: DataFrame) -> None:
        history_df = get_first_entries(
            self._holding(ids).details, ids, *INSTALLATION_FIELDS
        )
        self._make_equal(
            ids, {"installations": normalize.build_installations(history_df)}
        )

    def _follow_components(self, affected_ids: DataFrame) -> dict[str, DataFrame]:
        moved_ids = self._follow_placements(affected_ids).selectExpr(
            "component_id AS id"
        )
        ids = moved_ids.union(
            reach.filter_by_role(affected_ids, reach.COMPONENT).select("id")
        )
        snapshot, placements_df = run_concurrently(
            self.spark,
            partial(self._holding, ids.withColumn("role", F.lit(reach.COMPONENT))),
            partial(self.tables[_PLACEMENTS].rows_for, ids.toDF("component_id")),
        )
        merged_df = materialize(
            normalize.merge_records(snapshot.bike_list, snapshot.component_list, ids)
        )
        return self._make_equal(
            _component_keys(ids), _build_component_tables(merged_df, placements_df)
        )

    def _follow_placements(self, affected_ids: DataFrame) -> DataFrame:
        hierarchy_records = self._hierarchy_around(affected_ids)
        candidate_ids = affected_ids.unionByName(
            reach.mentions(hierarchy_records.filter("may_move"))
        )
        component_ids = materialize(
            reach.filter_by_role(candidate_ids, reach.HISTORY).selectExpr(
                "id AS component_id"
            )
        )
        placements_df = get_placements_from_details(
            build_snapshot_from_records(hierarchy_records).details
        )
        updates = {
            _PLACEMENTS: placements_df.join(component_ids, "component_id", "semi")
        }
        return self._make_equal(component_ids, updates)[_PLACEMENTS]

    def _hierarchy_around(self, affected_ids: DataFrame) -> DataFrame:
        """Return the records flagged `may_move`, plus those needed to resolve their placements.

        Mounts rarely cross folders, so each hop loads whole folders regardless of hierarchy depth.
        """
        all_records = self.records.read().withColumn("may_move", F.lit(True))
        record_batches = [all_records.limit(0)]
        frontier = reach.get_initial_lookup_keys(affected_ids)
        visited = record_batches[0].select("folder", "may_move")
        is_visited = F.expr("folder = known_folder AND may_move <= known_to_move")
        for _ in range(_MAX_FOLDER_HOPS):
            matched_folders = _aggregate_by_folder(
                self.mentions.rows_for(frontier).join(
                    frontier.distinct(), ["role", "id"]
                )
            )
            new_folders, new_folder_count = materialize_with_metric(
                matched_folders.join(
                    visited.toDF("known_folder", "known_to_move"), is_visited, "anti"
                ),
                F.count("*"),
            )
            if not new_folder_count:
                # Deduplicate folders fetched twice: first as a dependency, then with `may_move` set.
                return union_all(record_batches).join(
                    materialize(_aggregate_by_folder(visited)), visited.columns, "semi"
                )
            visited = visited.unionByName(new_folders)
            detail_records = self.records.rows_for(new_folders).filter(
                "file_name IS NOT NULL"
            )
            record_batches.append(
                materialize(lookup(detail_records, new_folders, ["folder"], "inner"))
            )
            referenced_ids = lookup(
                reach.mentions(record_batches[-1]), new_folders, ["folder"], "inner"
            )
            frontier = materialize(reach.get_related_lookup_keys(referenced_ids))
        return all_records

    def _follow_members(
        self, changes: Mapping[str, DataFrame], previous: Release
    ) -> DataFrame:
        """Apply component changes and bike renames to lifetime group members and return the diff."""
        members_table = self.tables[_LIFETIME_MEMBERS]
        usage_changes = changes["component_usage"]
        ids = (
            changes["components"]
            .select("id")
            .union(usage_changes.select(f"{SOURCE_COLUMN}.id"))
        )
        renamed_bikes = (
            changes["bikes"]
            .filter("NOT before.name <=> after.name")
            .selectExpr(
                "id AS bike_id", "before.name AS bike", "after.name AS new_name"
            )
        )

        def build_members_as_of(versions: Mapping[str, int]) -> DataFrame:
            def fetch_rows(name: str, keys: DataFrame) -> DataFrame:
                return self.tables[name].rows_for(keys, versions.get(name))

            component_tables = {
                n: fetch_rows(n, _component_keys(ids))
                for n in ("components", "component_usage")
            }
            bikes_df = fetch_rows(
                "bikes", component_tables["components"].selectExpr("bike_id AS id")
            )
            return build_lifetime_inputs(component_tables | {"bikes": bikes_df})

        before, after, old_name_members = run_concurrently(
            self.spark,
            partial(build_members_as_of, previous.notes),
            partial(build_members_as_of, {}),
            partial(members_table.rows_for, renamed_bikes),
        )
        rename_only_members = lookup(
            old_name_members, renamed_bikes, ["bike_id", "bike"], "inner"
        ).join(ids, "id", "anti")
        return apply_differences(
            members_table,
            before.unionByName(rename_only_members.drop("new_name")),
            after.unionByName(
                rename_only_members.drop("bike").withColumnRenamed("new_name", "bike")
            ),
        )

    def _follow_lifetimes(self, member_changes: DataFrame) -> None:
        group_keys = (
            _select_change_images(member_changes, "before", "after")
            .select(*LIFETIME_KEY)
            .distinct()
        )
        members_df = lookup(
            self.tables[_LIFETIME_MEMBERS].rows_for(group_keys),
            group_keys,
            LIFETIME_KEY,
            "semi",
        )
        self._make_equal(group_keys, {LIFETIMES: analyze_lifetimes(members_df)})


def _as_relations(
    stored_tables: Mapping[str, DataFrame], release: Release
) -> dict[str, DataFrame]:
    tables = dict(stored_tables)
    key_counts = release.read(_PAYLOAD_KEYS).collect()
    for name in _DYNAMIC_SCHEMA_TABLES:
        key_types = [(row.key, row.kind) for row in key_counts if row.relation == name]
        tables[name] = open_columns.widen(
            open_columns.deserialize_extra(tables[name]), key_types
        )
    return as_relations(tables, tables[LIFETIMES])


def _aggregate_by_folder(rows: DataFrame) -> DataFrame:
    return rows.groupBy("folder").agg(F.max("may_move").alias("may_move"))


def _build_bike_tables(deduplicated_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "bikes": normalize.build_bikes(deduplicated_df, EXPLICIT_NULL_FIELDS),
        "bike_usage": open_columns.serialize_extra(
            normalize.bike_usage(deduplicated_df)
        ),
        "bike_strava": open_columns.serialize_extra(
            normalize.build_bike_profiles(deduplicated_df)
        ),
    }


def _build_component_tables(
    merged_df: DataFrame, placements_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "components": normalize.components(
            merged_df, placements_df, EXPLICIT_NULL_FIELDS
        ),
        "component_usage": open_columns.serialize_extra(
            normalize.component_usage(merged_df)
        ),
    }


def _component_keys(ids: DataFrame) -> DataFrame:
    """Return all possible `components` and `component_usage` keys for the given component ids."""
    usage_keys = ids.withColumn("usage_type", F.explode(F.lit(list(USAGE_TYPES))))
    return usage_keys.withColumn(SOURCE_COLUMN, F.struct("id", "usage_type"))


def _select_change_images(changes: DataFrame, *image_cols: str) -> DataFrame:
    """Return the non-null `before` and/or `after` row images of a `diff_by_key` result."""
    return changes.select(F.inline(F.array_compact(F.array(*image_cols))))


def _payload_key_counts(relation: str, rows: DataFrame, weight: int) -> DataFrame:
    key_types = open_columns.get_value_kinds(open_columns.deserialize_extra(rows))
    return key_types.withColumns({"relation": F.lit(relation), "rows": F.lit(weight)})
