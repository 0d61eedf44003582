"""End-to-end conversion tests for one account's downloaded JSON files, checked against manually
computed rows. All records and malformed files are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pytest

from partlife.cli import main
from partlife.jobs.convert import convert, open_relations
from partlife.plans.validation import find_orphaned_foreign_keys
from partlife.service import UNSET_TIME
from partlife.sources.folders import (
    DETAIL_FOLDER,
    LIST_FILES,
    read_detail_files,
    read_packed_details,
    read_snapshot_folder,
)
from partlife.storage.releases import Release
from tests.building import component, make_installation
from tests.comparing import rows_of


def make_usage_totals(
    rides: int, distance: int, moving_time: int, elevation_gain: int
) -> dict:
    return dict(
        rides=rides,
        distance=distance,
        moving_time=moving_time,
        elevation_gain=elevation_gain,
    )


def to_midnight_timestamp(date_str: str) -> str:
    return f"{date_str}T00:00:00Z"


LISTS = {
    "bikes": [
        {
            "id": "B1",
            "name": "Road",
            "user_id": "u1",
            "default": True,
            "retired_at": UNSET_TIME,
            "usage": make_usage_totals(100, 5_000_000, 720_000, 40_000)
            | {"calories": 9},
            "strava_bike": {
                "strava_id": "s1",
                "brand_name": "Acme",
                "model_name": "Aero",
            },
            "components": [
                component("c1", usage=make_usage_totals(10, 1234, 3600, 50))
            ],
        },
        {
            "id": "B2",
            "name": "Gravel",
            "user_id": "u1",
            "usage": {},
            "strava_bike": None,
            "components": [
                component(
                    "c1", notes="loses", initial_usage=make_usage_totals(9, 9, 9, 9)
                ),
                component("c2", type="wheel", retired_at=UNSET_TIME, usage={}),
            ],
        },
        {"id": "B3", "name": "Road", "user_id": "u1", "default": None},
    ],
    "installed": [
        component(
            "c1",
            usage=make_usage_totals(7, 7, 7, 7),
            initial_usage=make_usage_totals(1, 234, 600, 10),
        ),
        component(
            "c2", type="wheel", usage=make_usage_totals(20, 400_000, 72_000, 900)
        ),
        component("c3", type="tire", usage=make_usage_totals(5, 100_000, 18_000, 200)),
    ],
    "retired": [
        component(
            "c4",
            retired_at=to_midnight_timestamp("2022-01-01"),
            usage=make_usage_totals(40, 2_000_000, 288_000, 1000),
        ),
        component(
            "c5",
            retired_at=to_midnight_timestamp("2024-01-01"),
            usage=make_usage_totals(45, 3_000_020, 432_000, 2000),
        ),
        component(
            "c6",
            type="tire",
            retired_at="2023-05-01T08:00:00Z",
            usage=make_usage_totals(8, 150_000, 27_000, 300),
        ),
        component("c7", type="tire", retired_at="2023-05-01T20:00:00Z", usage=None),
    ],
    "not_installed": [
        component("c8", type="brake pad/rear", notes=None),
        component("c9", type="cable", retired_at=to_midnight_timestamp("2020-06-01")),
    ],
}

HISTORIES = {
    "c1": [
        make_installation(
            "c1",
            "B2",
            added_at=to_midnight_timestamp("2024-01-02"),
            ride_tags=["wet", "雨"],
        )
    ],
    "c2": [
        make_installation(
            "c2", "B2", added_at=to_midnight_timestamp("2023-01-01"), ride_tags=None
        )
    ],
    "c3": [
        make_installation(
            "c3",
            "c2",
            added_at=to_midnight_timestamp("2023-06-01"),
            removed_at=UNSET_TIME,
        )
    ],
    "c4": [
        make_installation("c4", "B1", added_at=UNSET_TIME),
        make_installation("c4", "B2", added_at=to_midnight_timestamp("2021-01-01")),
    ],
    "c5": [make_installation("c5", "B3", added_at=to_midnight_timestamp("2022-01-01"))],
    "c6": [
        make_installation("c6", "c99", added_at=to_midnight_timestamp("2022-03-01")),
        make_installation("c6", "c2"),
    ],
    "c7": [make_installation("c7", "c2", added_at=to_midnight_timestamp("2022-05-01"))],
    "c8": [],
    "c9": [make_installation("c9", "c9", added_at=UNSET_TIME)],
}


def save(path: Path, content: object) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(content, indent=1), encoding="utf-8")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    account_dir = tmp_path_factory.mktemp("accounts") / "first account"
    for feed, records in LISTS.items():
        save(account_dir / LIST_FILES[feed], records)
    for component_id, history in HISTORIES.items():
        document = {"component": component(component_id), "installations": history}
        save(account_dir / DETAIL_FOLDER / f"{component_id}--part.json", document)
    return account_dir


@pytest.fixture(scope="module")
def relations(spark, folder) -> dict:
    return open_relations(
        convert(read_snapshot_folder(spark, str(folder)), None, strict=True)
    )


def test_bikes_preserve_explicit_nulls_and_unset_time_sentinel(relations):
    assert rows_of(relations["bikes"], "id", "is_default", "retired_at") == [
        ("B1", True, UNSET_TIME),
        ("B2", False, None),
        ("B3", None, None),
    ]


def test_only_non_empty_payloads_produce_rows(relations):
    assert rows_of(relations["bike_usage"]) == [
        ("B1", 100, 5_000_000, 720_000, 40_000, 9)
    ]
    assert rows_of(relations["bike_strava"]) == [("B1", "s1", "Acme", "Aero")]


def test_resolves_component_bike_and_parent_ids(relations):
    columns = ("id", "notes", "status", "bike_id", "parent_component_id")
    assert rows_of(relations["components"], *columns) == [
        ("c1", "", "installed", "B1", None),
        ("c2", "", "installed", "B2", None),
        ("c3", "", "installed", "B2", "c2"),
        ("c4", "", "retired", "B1", None),
        ("c5", "", "retired", "B3", None),
        ("c6", "", "retired", "B2", "c99"),
        ("c7", "", "retired", "B2", "c2"),
        ("c8", None, "not_installed", None, None),
        ("c9", "", "not_installed", None, "c9"),
    ]
    assert rows_of(find_orphaned_foreign_keys(relations)) == [
        ("components.parent_component_id", "c99", 1)
    ]


def test_missing_embedded_usage_falls_back_to_installed_list(relations):
    usage_df = relations["component_usage"].filter("component_id IN ('c1', 'c2')")
    assert rows_of(usage_df) == [
        ("c1", "current", 10, 1234, 3600, 50),
        ("c1", "initial", 1, 234, 600, 10),
        ("c2", "current", 20, 400_000, 72_000, 900),
    ]


def test_installations_distinguish_missing_tags_from_null_tags(relations):
    installations_df = relations["installations"].filter("component_id <= 'c3'")
    assert rows_of(
        installations_df, "component_id", "bike_id", "removed_at", "ride_tags"
    ) == [
        ("c1", "B2", None, '["wet","雨"]'),
        ("c2", "B2", None, "null"),
        ("c3", None, None, "[]"),
    ]


def test_summary_is_sorted_by_added_at_descending(relations):
    columns = ("name", "bike", "added_at", "distance_km", "moving_time_hours")
    summary = [
        tuple(row[name] for name in columns)
        for row in relations["component_summary"].collect()
    ]
    assert summary[:7] == [
        ("c1", "Road", to_midnight_timestamp("2024-01-02"), 1.23, 1.0),
        ("c3", "Gravel", to_midnight_timestamp("2023-06-01"), 100.0, 5.0),
        ("c2", "Gravel", to_midnight_timestamp("2023-01-01"), 400.0, 20.0),
        ("c7", "Gravel", to_midnight_timestamp("2022-05-01"), None, None),
        ("c6", "Gravel", to_midnight_timestamp("2022-03-01"), 150.0, 7.5),
        ("c5", "Road", to_midnight_timestamp("2022-01-01"), 3000.02, 120.0),
        ("c4", "Road", to_midnight_timestamp("2021-01-01"), 2000.0, 80.0),
    ]
    assert sorted(summary[7:]) == [
        ("c8", None, None, None, None),
        ("c9", None, None, None, None),
    ]


def test_lifetime_analysis_groups_bikes_by_name(relations):
    lifetimes = [
        tuple(row) for row in relations["component_lifetime_analysis"].collect()
    ]
    lifetimes[:2] = sorted(lifetimes[:2])
    assert [row[:6] for row in lifetimes] == [
        (None, "brake pad/rear", 1, 0, 0, 1),
        (None, "cable", 1, 0, 0, 1),
        ("Gravel", "tire", 3, 1, 2, 0),
        ("Gravel", "wheel", 1, 1, 0, 0),
        ("Road", "chain", 3, 1, 2, 0),
    ]
    assert [row[6:14] for row in lifetimes[2:]] == [
        (150.0, 150.0, 150.0, 7.5, 8.0, 100.0, 5.0, 5.0),
        (None, None, None, None, None, 400.0, 20.0, 20.0),
        (2500.01, 2000.0, 3000.02, 100.0, 43.0, 1.23, 1.0, 10.0),
    ]
    assert [row[14:] for row in lifetimes] == [
        (None, None, 0, None),
        (date(2020, 6, 1), date(2020, 6, 1), 1, None),
        (date(2023, 5, 1), date(2023, 5, 1), 2, None),
        (None, None, 0, None),
        (date(2022, 1, 1), date(2024, 1, 1), 2, 2.0),
    ]


def test_cli_converts_multiple_accounts_and_exports_query_results(
    spark, folder, tmp_path
):
    other_bike = {"id": "B9", "name": "Tandem", "user_id": "u2"}
    save(folder.parent / "second account" / LIST_FILES["bikes"], [other_bike])
    warehouse = str(tmp_path / "warehouse")
    export_dir = tmp_path / "export"
    main(["convert-folder", f"{folder.parent}/*", warehouse], spark)

    sql = "SELECT (SELECT count(*) FROM bikes) AS bikes, count(*) AS mounts FROM installations"
    main(["sql", warehouse, sql, "--export", str(export_dir)], spark)
    assert [file.read_text() for file in export_dir.glob("*.csv")] == [
        "bikes,mounts\n4,10\n"
    ]


def test_missing_files_log_warnings_and_produce_empty_relations(
    spark, tmp_path, caplog
):
    empty_relations = open_relations(
        convert(read_snapshot_folder(spark, str(tmp_path)), None)
    )
    assert [df.count() for df in empty_relations.values()] == [0] * 8
    assert caplog.text.count("is missing") == len(LIST_FILES)


@pytest.mark.parametrize(
    "name", [LIST_FILES["retired"], f"{DETAIL_FOLDER}/c1--chain.json"]
)
def test_conversion_fails_on_truncated_file(spark, tmp_path, name):
    (tmp_path / DETAIL_FOLDER).mkdir()
    (tmp_path / name).write_text('[{"id": "c1"')
    with pytest.raises(Exception, match="Malformed JSON in"):
        convert(read_snapshot_folder(spark, str(tmp_path)), str(tmp_path / "out"))
    assert Release.find(spark, str(tmp_path / "out")) is None


@pytest.mark.parametrize("read", [read_detail_files, read_packed_details])
def test_reads_only_top_level_json_files(spark, tmp_path, read):
    assert read(spark, str(tmp_path / "absent")).count() == 0
    expected_name = "c1--Zubehör +50%.json"
    for name in (
        expected_name,
        "notes.txt",
        "old/c2.json",
        "day=1/c3.json",
        "nested.json/c4.json",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps({"file_name": name}))
    assert rows_of(read(spark, str(tmp_path)), "file_name") == [(expected_name,)]

    (tmp_path / "broken.json").write_text('{"file_name": "cut')
    with pytest.raises(Exception, match="Malformed"):
        read(spark, str(tmp_path)).collect()
