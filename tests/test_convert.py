"""Tests for the conversion job's handling of invalid input, failures and restarts."""

import pytest
from pyspark.sql import DataFrameWriter

from partlife.jobs import convert as job
from partlife.jobs.ingest import read_component_backups
from partlife.jobs.relations import normalize_installations
from partlife.jobs.restore import restore_from_backups
from partlife.plans.relations import RELATIONS
from partlife.session import ALLOW_DUPLICATE_KEYS_SETTING
from partlife.sources.tables import read_snapshot
from partlife.storage.releases import Release
from tests.building import (
    add_file,
    at,
    backup,
    bike,
    component,
    detail,
    make_listing,
    make_installation,
    usage,
    write_tables,
)
from tests.comparing import get_physical_plan, rows_of


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "relations")


@pytest.fixture
def clean(spark, tmp_path):
    return read_snapshot(
        spark, write_tables(tmp_path / "clean", bike_list=[bike("B0", usage=usage(1))])
    )


@pytest.fixture
def dirty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "dirty",
        bike_list=[
            bike("B1", usage=usage(1, calories=5), components=[component("c1"), None]),
            bike("B1", name="renamed"),
        ],
        component_list=[
            make_listing("c1", "installed"),
            make_listing("c1", "retired", name=None),
        ],
        component_details=[
            detail("c1", make_installation("c1", "B1"), make_installation("c1", "B1"))
        ],
    )
    return read_snapshot(spark, data_dir)


def test_new_run_replaces_rows_columns_and_views(spark, clean, dirty, output):
    job.convert(clean, output)
    release = job.convert(dirty, output)
    assert rows_of(spark.sql("SELECT bike_id, calories FROM bike_usage")) == [("B1", 5)]
    assert rows_of(spark.table("component_summary"), "name", "bike") == [("c1", "B1")]
    assert rows_of(release.read(job.REJECTED), "relation", "reason", "id") == [
        ("bikes", "repeated_id", "B1"),
        ("components", "missing_id", None),
        ("components", "repeated_id", "c1"),
        ("installations", "repeated_id", "c1 on B1"),
    ]
    assert rows_of(
        release.read(job.INCOMPLETE), "source", "location", "pos", "missing_fields"
    ) == [
        ("embedded", "1", 1, "id,name,type,user_id"),
        ("listed", "2", None, "name"),
    ]


def test_strict_mode_failure_preserves_previous_release(spark, clean, dirty, output):
    job.convert(clean, output, strict=True)
    with pytest.raises(job.InvalidSnapshot):
        job.convert(dirty, output, strict=True)
    assert rows_of(Release.current(spark, output).read("bikes"), "id") == [("B0",)]


def test_restart_writes_only_missing_tables(spark, clean, dirty, output, monkeypatch):
    job.convert(clean, output)
    original_write = Release.write
    written_tables = []
    failing_tables = {"components"}

    def flaky_write(release, name, df):
        if name in failing_tables:
            raise OSError("storage went away")
        written_tables.append(name)
        original_write(release, name, df)

    monkeypatch.setattr(Release, "write", flaky_write)
    with pytest.raises(OSError):
        job.convert(dirty, output, run_key="today")
    assert "bikes" in written_tables
    assert rows_of(Release.current(spark, output).read("bikes"), "id") == [("B0",)]

    failing_tables.clear()
    written_tables.clear()
    job.convert(dirty, output, run_key="today")
    assert written_tables == ["components", "component_lifetime_analysis"]
    assert rows_of(Release.current(spark, output).read("bikes"), "id") == [("B1",)]


def test_missing_tables_read_as_empty_but_missing_folder_raises(
    spark, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError):
        job.convert_snapshot(spark, str(tmp_path / "typo"))
    add_file(tmp_path, "bike_list", [bike("B1", list_pos=1)])
    report_df = job.convert_snapshot(spark, str(tmp_path))
    counts = dict(rows_of(report_df, "relation", "row_count"))
    assert counts == dict.fromkeys(RELATIONS, 0) | {"bikes": 1}
    assert caplog.text.count("is missing") == 2


def test_restore_falls_back_to_latest_readable_backup(spark, tmp_path, output):
    # The truncated body is synthetic.
    files = [
        backup("retired", [component("outdated")]),
        backup("retired", [component("c1", notes=None)], taken_at=at(days=1)),
        backup("retired", [component("c2"), component("c1")], taken_at=at(days=1)),
        backup("retired", None, body='[{"id": "c3"', taken_at=at(days=2)),
    ]
    restored_df = restore_from_backups(
        spark, write_tables(tmp_path, list_backups=files), output
    )
    assert rows_of(restored_df, "id", "notes") == [("c1", None), ("c2", "")]
    quarantine_df = Release.current(spark, f"{output}/unreadable_files").read(
        "quarantine"
    )
    assert rows_of(quarantine_df, "file_id", "content") == [(4, '[{"id": "c3"')]


def test_unreadable_files_and_elements_are_quarantined_with_reason(
    spark, tmp_path, output
):
    # The malformed bodies are synthetic.
    files = [
        backup("installed", [None, {"id": 7}, component("c1")]),
        backup("installed", []),
        backup("installed", {"error": "busy"}),
        backup("installed", None, body=None),
        backup("installed", None, body="[{"),
    ]
    records_df = read_component_backups(
        spark, write_tables(tmp_path, list_backups=files), output
    )
    assert rows_of(records_df, "file_id", "pos", "id") == [(1, 2, "c1")]
    quarantine_df = Release.current(spark, output).read("quarantine")
    assert rows_of(quarantine_df, "file_id", "pos", "reason", "content") == [
        (1, 0, "not_an_object", "null"),
        (1, 1, "missing_id", '{"id":7}'),
        (3, None, "not_an_array", '{"error": "busy"}'),
        (4, None, "empty_body", None),
        (5, None, "malformed_array", "[{"),
    ]


def test_restore_writes_same_relations_as_conversion(spark, sample_dir, output):
    restore_from_backups(spark, sample_dir, output)
    restored = job.open_relations(Release.current(spark, f"{output}/relations"))
    assert all(not restored[name].isEmpty() for name in RELATIONS)
    assert rows_of(restored["installations"]) == rows_of(
        normalize_installations(spark, sample_dir)
    )
    assert restored["bikes"].filter("is_default IS NULL").isEmpty()


def test_duplicate_json_key_keeps_last_value_in_any_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(ALLOW_DUPLICATE_KEYS_SETTING)
    files = [
        backup("retired", None, body='[{"id":"c2","name":"a","name":"b"},{"id":"c3"}]')
    ]
    records_df = read_component_backups(
        session, write_tables(tmp_path, list_backups=files)
    )
    assert rows_of(records_df, "id", "name") == [("c2", "b"), ("c3", None)]


def test_each_input_is_scanned_at_most_twice(dirty, output, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    original_collect = type(dirty.details).collect

    def write_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def collect_spy(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(type(dirty.details), "collect", collect_spy)
    job.convert(dirty, output)
    for table in ("bike_list", "component_list", "component_details"):
        assert "".join(plans).count(f"/{table}.parquet]") == 2
