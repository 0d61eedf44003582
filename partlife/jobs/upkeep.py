"""Incremental maintenance of stored tables after a refresh, recomputing only affected rows.

Each table records the last detail store version it processed, so it can catch up on any
refreshes it missed.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.cycle import details_root
from partlife.jobs.sync import create_store, detail_store, stored_documents, sync
from partlife.operators.keyed import diff_by_key, lookup, union_all
from partlife.plans import normalize, refresh
from partlife.plans.histories import (
    TARGET_FIELDS,
    deduplicate_installations_low_shuffle,
)
from partlife.plans.history_changes import (
    get_affected_placements,
    find_changed_entries,
    get_first_entries,
)
from partlife.plans.lists import explode_embedded_components, deduplicate_bikes
from partlife.plans.summary import (
    LIFETIME_KEY,
    LIFETIMES,
    analyze_lifetimes,
    summarize_snapshot,
)
from partlife.session import use_zstd_compression, run_concurrently
from partlife.sources.schemas import INSTALLATION_FIELDS
from partlife.sources.tables import Snapshot, read_snapshot, read_table
from partlife.storage.keyed_table import DELETED, KeyedTable
from partlife.storage.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)


def apply_differences(
    table: KeyedTable, stored: DataFrame, wanted: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Diff `stored` against `wanted` by key, merge the changes into `table`, and return them."""
    changes, change_count = materialize_with_metric(
        diff_by_key(stored, wanted, table.keys), F.count("*")
    )
    updates = changes.selectExpr(
        "coalesce(after, before) AS row", f"change = 'delete' AS {DELETED}"
    )
    if change_count or batch_id is not None:
        table.merge(updates.select("row.*", DELETED), batch_id)
    return changes


def _refresh_store(
    table: KeyedTable,
    data_dir: str,
    warehouse: str,
    build_table: Callable[[DataFrame, int], None],
) -> KeyedTable:
    """Refresh the detail store, concurrently building a missing table from the prior version."""
    store = detail_store(table.spark, details_root(warehouse))
    create_store(store, data_dir)
    base_version = store.version()

    def create_table() -> None:
        if not table.exists():
            build_table(store.read(base_version), base_version)

    with use_zstd_compression(table.spark):
        run_concurrently(table.spark, create_table, lambda: sync(store, data_dir))
    return store


def _entries_changed_since(
    store: KeyedTable, last_version: int, version: int, *fields: str
) -> DataFrame:
    return materialize(
        find_changed_entries(*store.rows_changed(last_version, version), *fields)
    )


def merge_installations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the detail store, merge into the installations table, and return the changes."""
    warehouse = output or new_scratch_path(spark, "warehouse")
    table = KeyedTable(spark, f"{warehouse}/installations", ["id"], in_bulk=True)

    def build_table(details: DataFrame, version: int) -> None:
        history = deduplicate_installations_low_shuffle(details, *INSTALLATION_FIELDS)
        table.replace(normalize.build_installations(history), batch_id=version)

    store = _refresh_store(table, data_dir, warehouse, build_table)
    version = store.version()
    changed = _entries_changed_since(
        store, table.note("batch_id"), version, *INSTALLATION_FIELDS
    )
    history = get_first_entries(store.read(version), changed, *INSTALLATION_FIELDS)
    recomputed = normalize.build_installations(history)
    changes = apply_differences(table, table.rows_for(changed), recomputed, version)
    return changes.withColumn("row", F.coalesce("after", "before")).selectExpr(
        "id",
        "change",
        "row.component_id",
        "row.target_id",
        "row.added_at",
        "row.removed_at",
        "before.removed_at AS previous_removed_at",
    )


def lifetime_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the detail store, update the affected lifetime aggregates, and return the changes.

    Installation history affects the table only through a component's bike assignment. Group
    members are therefore stored too, and only groups that gain or lose one are reaggregated. The
    source lists have no change tracking, so any change to them triggers a full recompute.
    """
    warehouse = output or new_scratch_path(spark, "warehouse")
    table = KeyedTable(spark, f"{warehouse}/{LIFETIMES}", LIFETIME_KEY)
    members = KeyedTable(spark, f"{warehouse}/lifetime_members", ["id"], in_bulk=True)
    snapshot = read_snapshot(spark, data_dir)
    lists_fingerprint = _fingerprint_lists(snapshot)

    def rebuild_all_groups(details: DataFrame, version: int) -> DataFrame:
        summary = summarize_snapshot(replace(snapshot, details=details))
        member_rows = summary.drop(
            "user_id", "name", "added_at", "parent_component_id", "bike_id"
        )
        members.replace(member_rows, batch_id=version, lists=lists_fingerprint)
        return analyze_lifetimes(members.read())

    def build_table(details: DataFrame, version: int) -> None:
        table.replace(rebuild_all_groups(details, version), batch_id=version)

    store = _refresh_store(table, data_dir, warehouse, build_table)
    last_version = table.note("batch_id")
    version = store.version()
    if (members.note("batch_id"), members.note("lists")) == (
        last_version,
        lists_fingerprint,
    ):
        with use_zstd_compression(spark):
            changed = _entries_changed_since(
                store, last_version, version, *TARGET_FIELDS
            )
            placements = get_affected_placements(store.read(version), changed)
            moved = _find_moved_members(members, placements, snapshot.bike_list)
            members.merge(moved.drop("former_bike"), version)
        affected_keys = moved.select(
            F.explode(F.array("bike", "former_bike")).alias("bike"), "type"
        )
        stored = table.rows_for(affected_keys)
        recomputed = analyze_lifetimes(
            lookup(members.read(), affected_keys.distinct(), LIFETIME_KEY, "semi")
        )
    else:
        stored = table.read()
        recomputed = rebuild_all_groups(store.read(version), version)
    return apply_differences(table, stored, recomputed, version).selectExpr(
        *LIFETIME_KEY,
        "change",
        "before.total_components AS components_before",
        "after.total_components AS components_after",
        "before.avg_km_at_retirement AS km_before",
        "after.avg_km_at_retirement AS km_after",
    )


def _fingerprint_lists(snapshot: Snapshot) -> int:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).alias("hash")
    lists = (snapshot.bike_list, snapshot.component_list)
    return (
        union_all(df.select(row_hash) for df in lists).agg(F.bit_xor("hash")).first()[0]
        or 0
    )


def _find_moved_members(
    members: KeyedTable, placements: DataFrame, bike_list: DataFrame
) -> DataFrame:
    """Return members whose bike name changes under `placements`; `former_bike` is the old name."""
    embedded_ids = explode_embedded_components(bike_list).select("id").distinct()
    bike_names = deduplicate_bikes(bike_list).selectExpr(
        "id AS bike_id", "name AS bike"
    )
    assignments = materialize(
        lookup(placements.join(embedded_ids, "id", "anti"), bike_names, ["bike_id"])
    )
    previous = members.rows_for(assignments).withColumnRenamed("bike", "former_bike")
    return materialize(
        previous.join(assignments.drop("bike_id"), "id").filter(
            "NOT bike <=> former_bike"
        )
    )


def compact_detail_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the detail store to one file per component and return each file's `verdict`.

    Changing a component's type or reactivating a retired one leaves a second file, which would
    cause its history to be loaded twice.
    """
    store = detail_store(spark, output)
    details = stored_documents(store, data_dir)
    component_list = read_table(spark, data_dir, "component_list")
    plan = materialize(refresh.plan_compaction(component_list, details))
    store.replace(
        details.join(plan.filter("verdict = 'superseded'"), "file_name", "anti")
    )
    return plan
