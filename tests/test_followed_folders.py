"""Tests for incrementally updating relations as folders change. All files are synthetic."""

from collections import Counter

import pytest

from partlife.jobs import folders, followed
from partlife.plans.relations import derive_relations
from partlife.sources import saves as saved
from partlife.sources.tables import read_table
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize
from tests.building import add_file, at, component, make_installation, write_tables
from tests.comparing import rows_of
from tests.test_account_folders import INSTALLED, RETIRED, make_detail_save, save


def assert_matches_full_rebuild(release: Release, saves_df) -> None:
    parsed_df = materialize(saved.parse_folder_files(saved.get_current_files(saves_df)))
    rebuilt = derive_relations(
        saved.build_snapshot_from_records(saved.get_valid_folder_records(parsed_df))
    )
    for name, df in folders.open_incremental_relations(release).items():
        assert (df.dtypes, rows_of(df)) == (
            rebuilt[name].dtypes,
            rows_of(rebuilt[name]),
        ), name
    assert rows_of(release.read(folders.INVALID_FILES)) == rows_of(
        saved.unsound_files(parsed_df)
    )


def test_incremental_update_matches_full_rebuild_on_adversarial_data(
    spark, hostile_dir, tmp_path
):
    counts = folders.reconvert_changed_folders(
        spark, hostile_dir, str(tmp_path)
    ).collect()
    assert (
        sum(row.added > 0 and 0 < row.removed < row.rows_before for row in counts) >= 5
    )
    saves_df = read_table(spark, hostile_dir, "account_files")
    assert_matches_full_rebuild(Release.current(spark, str(tmp_path)), saves_df)


def test_change_propagates_across_folders_to_affected_rows_only(
    spark, tmp_path, monkeypatch
):
    rows = [
        save(f"other {n}", RETIRED, [component(f"x{n}", type=f"{n}")])
        for n in range(20)
    ]
    rows += [
        make_detail_save(f"other {n}", f"x{n}", make_installation(f"x{n}", "gone"))
        for n in range(20)
    ]
    rows += [
        save(
            "a",
            "bikes.json",
            [{"id": "B1", "name": "Road"}, {"id": "B2", "name": "Gravel"}],
        ),
        save("a", INSTALLED, [component("wheel", usage={"_source": 1, "watts": 2})]),
        make_detail_save("a", "wheel", make_installation("wheel", "B1")),
        make_detail_save("b", "tire", make_installation("tire", "wheel")),
        make_detail_save("c", "valve", make_installation("valve", "tire")),
        make_detail_save("d", "bell", make_installation("bell", "B1")),
        make_detail_save("e", "fork", make_installation("fork", "B2")),
        save(
            "f", INSTALLED, [component("valve"), component("bell", usage={"_key": 1})]
        ),
    ]
    data_dir = write_tables(tmp_path, account_files=rows)
    output = str(tmp_path / "output")
    folders.convert_changed_folders(
        read_table(spark, data_dir, "account_files"), output
    )
    updates = [
        save(
            "a",
            "bikes.json",
            [{"id": "B1", "name": "Race"}, {"id": "B2", "name": "Gravel"}],
        ),
        save("a", INSTALLED, [component("wheel", usage={"_source": "text"})]),
        make_detail_save("a", "wheel", make_installation("wheel", "fork")),
    ]
    updates = [
        row | {"file_id": -n, "saved_at": at(days=1)} for n, row in enumerate(updates)
    ]
    add_file(data_dir, "account_files", updates)
    saves_df = read_table(spark, data_dir, "account_files")

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(followed.IncrementalTables, "_follow_bikes")
        folders.convert_changed_folders(saves_df, output)
    recomputed_counts = Counter()
    original_apply = followed.apply_differences

    def apply_spy(table, stored_df, desired_df):
        recomputed_counts[table.root.rpartition("/")[2]] = desired_df.count()
        return original_apply(table, stored_df, desired_df)

    monkeypatch.setattr(followed, "apply_differences", apply_spy)
    release = folders.convert_changed_folders(saves_df, output)
    assert release.number == 2
    assert_matches_full_rebuild(release, saves_df)
    table_names = (
        "bikes",
        "installations",
        "placements",
        "components",
        "component_lifetime_analysis",
    )
    assert [recomputed_counts[name] for name in table_names] == [1, 1, 3, 2, 2]
    relations = folders.open_incremental_relations(release)
    assert relations["component_usage"].dtypes[-2:] == [
        ("_key", "bigint"),
        ("_source", "string"),
    ]
    assert rows_of(
        relations["component_summary"].dropna(subset="bike"), "name", "bike"
    ) == [
        ("bell", "Race"),
        ("valve", "Gravel"),
        ("wheel", "Gravel"),
    ]

    previous_release = Release.current(spark, output, 1)
    changed_subsets = followed.IncrementalTables(spark, output).changed_parts(
        previous_release, release
    )
    for name, rows in folders.open_incremental_relations(previous_release).items():
        old = Counter(rows_of(rows))
        new = Counter(rows_of(relations[name]))
        old_subset, new_subset = (
            Counter(rows_of(subset[name])) for subset in changed_subsets
        )
        assert old_subset.total() <= 3 and new_subset.total() <= 3, name
        if rows.columns == relations[name].columns:
            assert (old_subset - new_subset, new_subset - old_subset) == (
                old - new,
                new - old,
            ), name
