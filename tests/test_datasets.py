"""Tests for storing conversion output as a portable dataset that can be copied and opened by path."""

import re
import shutil
from pathlib import Path

import pytest

from partlife.jobs.convert import open_relations
from partlife.jobs.datasets import (
    IncompleteDataset,
    describe_dataset,
    open_dataset,
    store_dataset,
)
from partlife.sources.tables import read_snapshot
from partlife.storage.folder_copies import copy_folder
from partlife.storage.releases import Release
from tests.building import (
    bike,
    detail,
    make_listing,
    make_installation,
    usage,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("dataset")
    data_dir = write_tables(
        base_dir / "raw",
        bike_list=[bike("B1", usage=usage(5, bike_id=""))],
        component_list=[
            make_listing("c1", "retired", usage=usage(1500, _source="app")),
            make_listing("c2", "installed", usage=usage(9, component_id="c1")),
        ],
        component_details=[
            detail(
                "c1",
                make_installation("c1", "B1"),
                make_installation("c2", "gone"),
                make_installation("c2", "B9"),
            )
        ],
    )
    store_dataset(read_snapshot(spark, data_dir), str(base_dir / "original"))
    return base_dir / "original"


def test_copied_dataset_is_queryable_from_its_own_files(spark, original, tmp_path):
    copy_dir = tmp_path / "the copy"
    session = spark.newSession()
    copy_folder(spark, str(original), str(copy_dir))
    paths_before = sorted(copy_dir.rglob("*"))
    dataset = open_dataset(session, str(copy_dir))
    for name, expected_df in open_relations(
        Release.current(spark, str(original))
    ).items():
        actual_df = session.sql(f"SELECT * FROM {name}")
        assert (actual_df.dtypes, rows_of(actual_df)) == (
            expected_df.dtypes,
            rows_of(expected_df),
        )
        assert all(
            file.startswith(copy_dir.as_uri()) for file in actual_df.inputFiles()
        )
    assert rows_of(session.sql("SELECT _source FROM component_usage")) == [
        (None,),
        ("app",),
    ]
    assert rows_of(describe_dataset(dataset)) == [
        ("bike_strava", "table", None, "bike_id>bikes", 0, 0),
        ("bike_usage", "table", None, "bike_id>bikes", 1, 1),
        ("bikes", "table", "id", "", 1, 0),
        ("component_lifetime_analysis", "table", None, "", 2, 0),
        ("component_summary", "view", None, "", 2, 0),
        ("component_usage", "table", None, "component_id>components", 2, 0),
        (
            "components",
            "table",
            "id",
            "bike_id>bikes,parent_component_id>components",
            2,
            1,
        ),
        ("installations", "table", "id", "bike_id>bikes,component_id>components", 3, 1),
    ]
    assert sorted(copy_dir.rglob("*")) == paths_before
    assert (
        str(original.parent) not in next(copy_dir.glob("published/*.json")).read_text()
    )


@pytest.mark.parametrize(
    "lost", ["published", "inventory", "installations", "one file"]
)
def test_incomplete_copy_is_rejected(spark, original, tmp_path, lost):
    if lost == "one file":
        lost = next(original.glob("data/*/components/*.parquet")).name
    shutil.copytree(original, tmp_path / "copy", ignore=shutil.ignore_patterns(lost))
    with pytest.raises(IncompleteDataset, match=f"lacks .*{re.escape(lost)}"):
        open_dataset(spark, str(tmp_path / "copy"))


def test_truncated_file_is_rejected(spark, original, tmp_path):
    shutil.copytree(original, tmp_path / "copy")
    file = next(tmp_path.glob("copy/data/*/bikes/*.parquet"))
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(IncompleteDataset, match=re.escape(f"bikes/{file.name}")):
        open_dataset(spark, str(tmp_path / "copy"))
