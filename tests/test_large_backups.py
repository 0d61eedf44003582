"""Tests for bike backup records that exceed the VARIANT size limit. All files are synthetic."""

import json

import pytest

from partlife.jobs.ingest import read_bike_backups
from partlife.jobs.restore import restore_from_backups
from partlife.reports.inputs import backup_schema_drift
from partlife.storage.releases import Release
from tests.building import at, backup, component, write_tables
from tests.comparing import rows_of

COMPONENT_COUNT = 2800
PADDING = "n" * 50_000
OLDER_BACKUP = backup("bikes", [{"id": "old", "components": [component("gone")]}])


def read_quarantined_rows(spark, output_dir: str) -> list[tuple]:
    quarantine_df = Release.current(spark, output_dir).read("quarantine")
    return rows_of(quarantine_df.selectExpr("pos", "reason", "left(content, 12)"))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    components = [
        component(f"c{n}", manual=PADDING, usage={"distance": n + 0.5})
        for n in range(COMPONENT_COUNT)
    ]
    oversized_bike = {
        "id": "stand",
        "name": "Ständer",
        "components": components,
        "default": None,
        "bay": 3,
    }
    records = [
        None,
        oversized_bike,
        "text",
        7,
        {"id": "small", "components": [component("bell")]},
    ]
    newer_backup = backup(
        "bikes", None, body=json.dumps(records, indent=1), taken_at=at(days=1)
    )
    return write_tables(
        tmp_path_factory.mktemp("large"), list_backups=[OLDER_BACKUP, newer_backup]
    )


def test_reads_all_embedded_components(spark, data_dir, tmp_path):
    backup_df = read_bike_backups(spark, data_dir, str(tmp_path)).filter("file_id = 2")
    columns = (
        "bike_pos",
        "bike_name",
        "is_default",
        "component_pos",
        "component_distance",
    )
    assert rows_of(backup_df, *columns) == [
        *((1, "Ständer", None, n, n + 0.5) for n in range(COMPONENT_COUNT)),
        (4, None, False, 0, None),
    ]
    assert read_quarantined_rows(spark, str(tmp_path)) == [
        (0, "not_an_object", "null"),
        (2, "not_an_object", '"text"'),
        (3, "not_an_object", "7"),
    ]


def test_restore_does_not_fall_back_to_older_backup(spark, data_dir):
    restored = rows_of(restore_from_backups(spark, data_dir), "id", "bike_id")
    assert restored == sorted(
        [("bell", "small"), *((f"c{n}", "stand") for n in range(COMPONENT_COUNT))]
    )


def test_unknown_keys_are_reported_as_schema_drift(spark, data_dir):
    drift_df = backup_schema_drift(spark, data_dir)
    assert rows_of(drift_df, "key_name", "with_value", "explicit_null", "absent") == [
        ("bay", 1, 0, 2),
        ("components", 3, 0, 0),
        ("default", 0, 1, 2),
        ("id", 3, 0, 0),
        ("name", 1, 0, 2),
    ]


def test_quarantines_bike_that_is_oversized_without_components(spark, tmp_path):
    backups = [
        OLDER_BACKUP,
        backup(
            "bikes", [{"id": "B", "components": [], "log": [PADDING] * COMPONENT_COUNT}]
        ),
    ]
    data_dir = write_tables(tmp_path / "raw", list_backups=backups)
    output_dir = str(tmp_path / "output")
    assert rows_of(read_bike_backups(spark, data_dir, output_dir), "bike_id") == [
        ("old",)
    ]
    assert read_quarantined_rows(spark, output_dir) == [
        (None, "element_too_large", '[{"id": "B",')
    ]
