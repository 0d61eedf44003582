"""Check that export jobs fully overwrite their previous output and preserve every field."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from partlife.jobs import exports, relations
from partlife.storage.releases import Release
from tests.building import bike, component, make_listing, usage, write_tables
from tests.comparing import rows_of


def read_backup_records(spark, output: str, feed: str) -> list[dict]:
    folder = Path(urlparse(Release.current(spark, output).path(feed)).path)
    texts = (file.read_text(encoding="utf-8") for file in folder.glob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_backup_writes_nested_json_and_replaces_previous_backup(spark, tmp_path):
    output = str(tmp_path / "backup")
    old_dir = write_tables(
        tmp_path / "old", component_list=[make_listing("c0", "retired")]
    )
    exports.backup_lists_json(spark, old_dir, output)
    assert [
        record["id"] for record in read_backup_records(spark, output, "retired")
    ] == ["c0"]

    nested_component = component(
        "c1", notes="läuft\n", retired_at="", usage=usage(5), initial_usage=None
    )
    new_dir = write_tables(
        tmp_path / "new", bike_list=[bike("B1", components=[nested_component, None])]
    )
    exports.backup_lists_json(spark, new_dir, output)
    assert [
        record["components"] for record in read_backup_records(spark, output, "bikes")
    ] == [[nested_component, None]]
    assert read_backup_records(spark, output, "retired") == []


@pytest.mark.parametrize(
    "job, table",
    [
        (relations.normalize_bike_usage, "bike_usage"),
        (relations.normalize_bike_profiles, "bike_strava"),
        (relations.normalize_component_usage, "component_usage"),
    ],
)
def test_dynamic_schema_tables_store_one_column_per_key(spark, tmp_path, job, table):
    payloads = [
        json.dumps({"weight": 8.5, "calories": 70}),
        json.dumps({"weight": "light"}),
    ]
    bikes = [
        bike(
            f"B{n}",
            usage=payload,
            strava_bike=payload,
            components=[component(f"c{n}", usage=payload)],
        )
        for n, payload in enumerate(payloads)
    ]
    output = str(tmp_path / "output")
    job(spark, write_tables(tmp_path / "raw", bike_list=bikes), output)
    stored_df = Release.current(spark, output).read(table)
    assert rows_of(stored_df, "calories", "weight") == [(None, '"light"'), (70, "8.5")]


def test_dynamic_schema_has_no_column_limit(spark, tmp_path):
    bikes = [bike(f"B{n}", usage=json.dumps({f"k{n:04}": n})) for n in range(1500)]
    output = str(tmp_path / "output")
    relations.normalize_bike_usage(
        spark, write_tables(tmp_path / "raw", bike_list=bikes), output
    )
    stored_df = Release.current(spark, output).read("bike_usage")
    assert stored_df.columns[5:] == [f"k{n:04}" for n in range(1500)]
    assert rows_of(stored_df.filter("k1499 IS NOT NULL"), "bike_id", "k1499") == [
        ("B1499", 1499)
    ]
