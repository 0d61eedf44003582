"""Tests for the detail store sync, the daily pipeline, and incremental downstream updates."""

import logging

import pytest

from partlife.cli import main
from partlife.jobs import cycle, drills, upkeep
from partlife.jobs.sync import detail_store, sync_details
from partlife.plans import history_changes
from partlife.reports.syncs import refresh_plan
from partlife.sources.tables import read_snapshot
from partlife.storage.keyed_table import KeyedTable
from partlife.storage.releases import Release
from tests.building import (
    add_file,
    bike,
    detail,
    make_fetch_responses,
    make_successful_feed_requests,
    make_listing,
    make_installation,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture
def data_dir(tmp_path) -> str:
    retired_suffix = "chain--RETIRED"
    return write_tables(
        tmp_path / "raw",
        component_list=[
            make_listing("skipped", "retired"),
            make_listing("retired", "retired"),
            make_listing("reactivated", "installed"),
            make_listing("updated", "installed"),
            make_listing("inserted", "not_installed"),
            make_listing("update-failed", "installed"),
            make_listing("retire-failed", "retired"),
            make_listing("held-back", "retired", run_id=2),
        ],
        component_details=[
            detail("skipped", suffix=retired_suffix),
            detail("retired"),
            detail("reactivated", suffix=retired_suffix),
            detail("updated", make_installation("updated", "B1")),
            detail("update-failed"),
            detail("retire-failed"),
            detail("held-back"),
            detail("unlisted"),
        ],
        detail_responses=[
            *make_fetch_responses("skipped"),
            *make_fetch_responses("retired"),
            *make_fetch_responses("reactivated"),
            *make_fetch_responses("updated", make_installation("updated", "B2")),
            *make_fetch_responses("inserted"),
            make_fetch_responses("update-failed")[0],
            make_fetch_responses("retire-failed")[1],
            *make_fetch_responses("held-back", run_id=2),
        ],
        feed_requests=[
            *make_successful_feed_requests(),
            *make_successful_feed_requests(2, ("bikes", "installed", "retired")),
        ],
    )


def test_refresh_plan_assigns_expected_actions(spark, data_dir):
    assert dict(rows_of(refresh_plan(spark, data_dir), "component_id", "action")) == {
        "skipped": "skip",
        "retired": "retire",
        "reactivated": "reactivate",
        "updated": "update",
        "inserted": "insert",
        "update-failed": "update",
        "retire-failed": "retire",
        "held-back": "retire",
    }


def test_sync_applies_changes_and_is_idempotent(spark, data_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "partlife")
    store_root = str(tmp_path / "store")
    assert rows_of(
        sync_details(spark, data_dir, store_root), "file_name", "component_name"
    ) == [
        ("held-back--chain.json", "old"),
        ("inserted--chain.json", "new"),
        ("reactivated--chain.json", "new"),
        ("retired--chain--RETIRED.json", "new"),
        ("skipped--chain--RETIRED.json", "old"),
        ("unlisted--chain.json", "old"),
        ("update-failed--chain.json", "old"),
        ("updated--chain.json", "new"),
    ]
    assert "4 downloaded, 2 updated, 1 skipped, 2 failed" in caplog.text

    documents = rows_of(detail_store(spark, store_root).read())
    sync_details(spark, data_dir, store_root)
    assert rows_of(detail_store(spark, store_root).read()) == documents


def test_run_command_respects_update_and_convert_flags(spark, data_dir, tmp_path):
    warehouse = tmp_path / "warehouse"

    def run_cli(*flags: str) -> None:
        main(["run", data_dir, str(warehouse), *flags], spark)

    def get_updated_component_bike_id() -> str:
        return spark.table("components").filter("id = 'updated'").first().bike_id

    run_cli()
    assert not warehouse.exists()

    run_cli("--update", "--convert")
    assert [path.name for path in warehouse.iterdir()] == ["relations"]
    assert get_updated_component_bike_id() == "B1"

    run_cli("--update")
    assert get_updated_component_bike_id() == "B1"
    run_cli("--convert")
    assert get_updated_component_bike_id() == "B2"


@pytest.mark.parametrize(
    "job, name, keys",
    [
        (upkeep.merge_installations, "installations", ["id"]),
        (upkeep.lifetime_table_upsert, "component_lifetime_analysis", ["bike", "type"]),
    ],
)
def test_incremental_merge_matches_full_rebuild(
    spark, hostile_dir, tmp_path, job, name, keys
):
    warehouse = str(tmp_path)
    assert job(spark, hostile_dir, warehouse).count() > 0
    assert job(spark, hostile_dir, warehouse).count() == 0

    cycle.run(spark, hostile_dir, warehouse, convert=True)
    rebuilt_df = Release.current(spark, cycle.relations_root(warehouse)).read(name)
    assert rows_of(KeyedTable(spark, f"{warehouse}/{name}", keys).read()) == rows_of(
        rebuilt_df
    )


def test_merge_installations_applies_missed_changes_on_retry(
    spark, data_dir, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    warehouse = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upkeep, "apply_differences", raise_storage_error)
        upkeep.merge_installations(spark, data_dir, warehouse)
    changes_df = upkeep.merge_installations(spark, data_dir, warehouse)
    assert rows_of(changes_df, "id", "change") == [
        ("updated on B1", "delete"),
        ("updated on B2", "insert"),
    ]


def test_compaction_is_idempotent(spark, hostile_dir, tmp_path):
    first_run_df = upkeep.compact_detail_store(spark, hostile_dir, str(tmp_path))
    second_run_df = upkeep.compact_detail_store(spark, hostile_dir, str(tmp_path))
    assert second_run_df.count() < first_run_df.count()
    assert rows_of(second_run_df) == rows_of(
        first_run_df.filter("verdict != 'superseded'")
    )


def test_response_with_trailing_text_after_json_is_not_stored(spark, tmp_path):
    # The malformed response body is synthetic.
    record_response, history_response = make_fetch_responses("c1")
    data_dir = write_tables(
        tmp_path,
        component_list=[make_listing("c1", "installed")],
        component_details=[detail("c1")],
        detail_responses=[
            record_response | {"body": '{"name":"x"},"error":"boom"'},
            history_response,
        ],
        feed_requests=make_successful_feed_requests(),
    )
    assert rows_of(sync_details(spark, data_dir), "component_name") == [("old",)]


@pytest.mark.parametrize("feed", ["installed", "retired"])
def test_partial_sync_applies_only_a_subset_of_changes(spark, tmp_path, feed):
    data_dir = write_tables(
        tmp_path / "raw",
        component_list=[
            make_listing(component_id, feed) for component_id in ("c1", "c2")
        ],
        detail_responses=[*make_fetch_responses("c1"), *make_fetch_responses("c2")],
        feed_requests=make_successful_feed_requests(),
    )
    store = detail_store(spark, str(tmp_path / "store"))
    drills.run_partial_sync(store, data_dir)
    assert store.read().count() == 1


@pytest.fixture
def moved_wheel(tmp_path) -> str:
    """Write source tables where a sync moves a wheel and its tire and refetches an unchanged chain."""
    parent_by_component = {
        "wheel": "B1",
        "tire": "wheel",
        "chain": "B1",
        "saddle": "B2",
    }
    return write_tables(
        tmp_path / "raw",
        bike_list=[bike("B1"), bike("B2")],
        component_list=[
            make_listing(name, "installed", type=name) for name in parent_by_component
        ],
        component_details=[
            detail(name, make_installation(name, parent), suffix=name)
            for name, parent in parent_by_component.items()
        ],
        detail_responses=[
            *make_fetch_responses("wheel", make_installation("wheel", "B2")),
            *make_fetch_responses("chain", make_installation("chain", "B1")),
        ],
        feed_requests=make_successful_feed_requests(),
    )


@pytest.fixture
def recomputed(monkeypatch) -> list:
    """Capture the keys of the rows recomputed by each upsert."""
    recomputed_keys = []
    original_apply_differences = upkeep.apply_differences

    def spy_apply_differences(table, stored_df, desired_df, version):
        recomputed_keys.append(rows_of(desired_df, *table.keys))
        return original_apply_differences(table, stored_df, desired_df, version)

    monkeypatch.setattr(upkeep, "apply_differences", spy_apply_differences)
    return recomputed_keys


def test_only_changed_installations_are_recomputed(spark, moved_wheel, recomputed):
    assert upkeep.merge_installations(spark, moved_wheel).count() == 2
    assert recomputed == [[("wheel on B2",)]]


def test_only_affected_groups_are_recomputed_until_listings_change(
    spark, moved_wheel, recomputed, tmp_path, monkeypatch
):
    scanned_component_ids = []
    original_placements = history_changes.placements

    def spy_placements(installations_df):
        scanned_component_ids.extend(rows_of(installations_df, "component_id"))
        return original_placements(installations_df)

    monkeypatch.setattr(history_changes, "placements", spy_placements)
    warehouse = str(tmp_path / "warehouse")
    assert upkeep.lifetime_table_upsert(spark, moved_wheel, warehouse).count() == 4
    assert scanned_component_ids == [("tire",), ("wheel",)]
    assert recomputed == [[("B2", "tire"), ("B2", "wheel")]]

    add_file(
        moved_wheel,
        "component_list",
        [make_listing("bell", "retired", type="bell", list_pos=9)],
    )
    changes_df = upkeep.lifetime_table_upsert(spark, moved_wheel, warehouse)
    assert rows_of(changes_df, "bike", "type", "change") == [(None, "bell", "insert")]


def test_null_installation_id_unassigns_component_from_bike(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        component_details=[detail("c1", make_installation("c1", "B1", id=None))],
    )
    changed_df = spark.sql("SELECT 'c1 on B1' AS id, 'c1' AS component_id")
    placements_df = history_changes.get_affected_placements(
        read_snapshot(spark, data_dir).details, changed_df
    )
    assert rows_of(placements_df) == [("c1", None)]
