"""Test converting and syncing multiple account folders. Malformed files are synthetic test data."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from partlife.cli import main
from partlife.jobs import folder_sync, folders
from partlife.jobs.convert import open_relations
from partlife.sources import saves as saved
from partlife.sources.tables import read_table
from partlife.storage.folder_copies import write_folders
from partlife.storage.folder_edits import read_release_edits, with_edits
from partlife.storage.releases import Release
from tests import plain_folders
from tests.building import (
    add_file,
    at,
    component,
    make_fetch_responses,
    make_successful_feed_requests,
    make_installation,
    write_tables,
)
from tests.comparing import rows_of
from tests.plain_folders import read_sample_rows

INSTALLED = "components-installed.json"
RETIRED = "components-retired.json"


def save(folder: str, path: str, content: object, **overrides: object) -> dict:
    body = json.dumps(content, indent=1)
    return {
        "folder": folder,
        "run_id": 1,
        "path": path,
        "saved_at": at(),
        "body": body,
        **overrides,
    }


def make_detail_save(folder: str, component_id: str, *installations: dict) -> dict:
    content = {
        "component": component(component_id, name="old"),
        "installations": installations,
    }
    return save(folder, f"component_details/{component_id}--chain.json", content)


SAVES = [
    save("a é+1", "bikes.json", [{"id": "B1", "name": "Road", "default": None}, 7]),
    save(
        "a é+1", INSTALLED, None, body='[{"id": "lost", "id": "c1", "type": "chain"}]'
    ),
    save("a é+1", RETIRED, [component("c2"), component("no/file")]),
    make_detail_save("a é+1", "c1", make_installation("c1", "c3", ride_tags=None)),
    make_detail_save("a é+1", "c2"),
    save("a é+1", "component_details/old/c9.json", None, body="{"),
    save("a é+1", "notes.txt", None, body="ride more"),
    save("b", INSTALLED, [component("c1", name="loses"), component("c3")], run_id=2),
    make_detail_save("b", "c3", make_installation("c3", "B1")),
    save("c", INSTALLED, [component("c4")]),
    save("c", RETIRED, None, body=None),
    save("_old", ".x", None, body=None),
    make_detail_save("_old", "_x"),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    responses = make_fetch_responses("c2", make_installation("c2", "B1", colour=None))
    log_tables = {
        "detail_responses": responses,
        "feed_requests": make_successful_feed_requests(),
    }
    return write_tables(tmp_path / "raw", account_files=SAVES, **log_tables)


@pytest.fixture
def root(spark, data_dir, tmp_path) -> Path:
    write_folders(
        read_table(spark, data_dir, "account_files"), str(tmp_path / "the accounts")
    )
    return tmp_path / "the accounts"


def read_text_files(root: Path) -> dict[str, str]:
    files = (file for file in root.rglob("*") if file.is_file())
    return {
        str(file.relative_to(root)): file.read_text(encoding="utf-8") for file in files
    }


def test_conversion_matches_python_reference_on_sample_data(spark, sample_dir):
    files_by_folder = plain_folders.build_folders_from_saves(
        read_sample_rows(sample_dir, "account_files")
    )
    result_df = folders.convert_json_folders(spark, sample_dir)
    assert Counter(rows_of(result_df)) == Counter(
        plain_folders.get_expected_converted_components(files_by_folder)
    )


def test_sync_matches_python_reference_on_sample_data(spark, sample_dir):
    tables = ("account_files", "feed_requests", "detail_responses")
    expected = plain_folders.get_expected_synced_details(
        *(read_sample_rows(sample_dir, name) for name in tables)
    )
    assert Counter(
        rows_of(folder_sync.sync_json_folders(spark, sample_dir))
    ) == Counter(expected)


def test_folders_read_from_disk_match_table_rows(spark, data_dir, root):
    disk_df = saved.read_saves(spark, str(root))
    table_df = read_table(spark, data_dir, "account_files")
    assert rows_of(disk_df, "folder", "path", "body") == rows_of(
        table_df, "folder", "path", "body"
    )


def test_invalid_file_excludes_entire_folder(spark, root, tmp_path, caplog):
    main(["convert-folders", str(root), str(tmp_path / "warehouse")], spark)
    release = Release.current(spark, str(tmp_path / "warehouse/relations"))
    assert rows_of(release.read(folders.INVALID_FILES)) == [("c", RETIRED)]
    assert rows_of(release.read("components"), "id", "name", "bike_id") == [
        ("c1", None, "B1"),
        ("c2", "c2", None),
        ("c3", "c3", "B1"),
        ("no/file", "no/file", None),
    ]
    assert rows_of(release.read("installations"), "ride_tags") == [("[]",), ("null",)]
    assert rows_of(release.read("rejected_records"), "relation") == [("bikes",)]
    assert "bikes.json is missing in 3 folders" in caplog.text


def test_sync_of_on_disk_folders_persists_only_changes(
    spark, data_dir, root, tmp_path, capsys
):
    runs_csv = tmp_path / "runs.csv"
    output_dir = tmp_path / "output"
    files_before = read_text_files(root)
    runs_csv.write_text("folder,run_id\na é+1,1\nb,2\nc,1\n", encoding="utf-8")
    command = ["sync-folders", str(root), data_dir, str(runs_csv)]
    main(command, spark)
    assert "|retire" in capsys.readouterr().out and not output_dir.exists()

    main([*command, "--output", str(output_dir), "--copy"], spark)
    release = Release.current(spark, str(output_dir))
    files_after = read_text_files(
        Path(release.path(folder_sync.FOLDERS).removeprefix("file:"))
    )
    written_detail = json.loads(
        files_after.pop("a é+1/component_details/c2--chain--RETIRED.json")
    )
    assert written_detail["installations"] == [
        make_installation("c2", "B1", colour=None)
    ]
    assert read_text_files(root) == files_before
    assert files_after == {
        path: text for path, text in files_before.items() if "c2--" not in path
    }
    assert rows_of(release.read(folder_sync.COUNTERS)) == [("a é+1", 1, 1, 0, 1, 1)]
    assert rows_of(release.read(folder_sync.DEFERRED), "folder", "reason") == [
        ("_old", "its run is incomplete"),
        ("b", "its run is incomplete"),
        ("c", f"{RETIRED} is unsound"),
    ]

    assert rows_of(read_release_edits(release), "path", "is_removal") == [
        ("component_details/c2--chain--RETIRED.json", False),
        ("component_details/c2--chain.json", True),
    ]

    main([*command, "--output", str(output_dir)], spark)
    second_release = Release.current(spark, str(output_dir))
    assert (
        second_release.number == 2 and read_release_edits(second_release).count() == 0
    )
    refreshed_df = with_edits(
        saved.read_saves(spark, str(root)), second_release
    ).withColumn("run_id", F.lit(1))
    plan = folder_sync.plan_folders(
        refreshed_df, read_table(spark, data_dir, "feed_requests")
    )
    assert rows_of(plan.actions.filter("component_id = 'c2'"), "action") == [("skip",)]


def test_write_folders_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a", "../../escaped", "")], ["folder", "path", "body"]
    )
    with pytest.raises(Exception, match="outside its folder"):
        write_folders(files_df, str(tmp_path / "target"))


def test_incremental_conversion_matches_full_rebuild(
    spark, data_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "followed")
    original_parse = saved.parse_folder_files
    parsed_folders = []
    folders.convert_changed_folders(
        read_table(spark, data_dir, "account_files"), output_dir
    )

    def spy_on_parse(files_df):
        parsed_folders.append({folder for (folder,) in rows_of(files_df, "folder")})
        return original_parse(files_df)

    monkeypatch.setattr(saved, "parse_folder_files", spy_on_parse)
    new_saves = [
        save("b", RETIRED, {"error": "busy"}, file_id=100),
        save("c", RETIRED, [component("c5", usage={"watts": 9})], file_id=101),
    ]
    add_file(data_dir, "account_files", new_saves)
    counts_df = folders.reconvert_changed_folders(spark, data_dir, output_dir)
    assert {row[0]: row[1:] for row in counts_df.collect()} == {
        "bikes": (1, 1, 0, 0),
        "bike_usage": (0, 0, 0, 0),
        "bike_strava": (0, 0, 0, 0),
        "components": (4, 5, 3, 2),
        "component_usage": (0, 1, 1, 0),
        "installations": (2, 1, 0, 1),
        "component_summary": (4, 5, 3, 2),
        "component_lifetime_analysis": (2, 1, 1, 2),
    }
    saves_df = read_table(spark, data_dir, "account_files")
    incremental_release = folders.convert_changed_folders(saves_df, output_dir)
    assert incremental_release.number == 2 and parsed_folders == [{"b", "c"}]

    rebuilt_dfs = open_relations(folders.convert_folders(saves_df, None))
    for name, df in folders.open_incremental_relations(incremental_release).items():
        assert (df.dtypes, rows_of(df)) == (
            rebuilt_dfs[name].dtypes,
            rows_of(rebuilt_dfs[name]),
        )
