"""Tests for unusual file names, large directory trees and large files. All contents are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.functions import documents
from partlife.sources import saves as saved
from partlife.sources.folders import read_list_file
from partlife.sources.listing import list_files, read_matching_files
from tests.comparing import rows_of

LARGE_JSON_RECORD = json.dumps(
    {"id": "c1", "component_id": "c1", "notes": "n" * 50_000}
)


def create(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def test_wide_and_deep_directory_trees_are_listed_on_executors(
    spark, tmp_path, monkeypatch
):
    names = [f"_{n}/.hidden/day={n}/é %20[x]*.json" for n in range(150)]
    names += ["d/" * 90 + "last", "top"]
    root = create(tmp_path, {name: "x" * (len(name) % 3) for name in names})
    with monkeypatch.context() as patch:
        for method in ("collect", "inputFiles", "toArrow", "toLocalIterator"):
            patch.delattr(type(spark.range(1)), method)
            patch.delattr(DataFrame, method)
        files_df = list_files(spark, root)
    assert rows_of(files_df, "name", "size") == sorted(
        (name, len(name) % 3) for name in names
    )
    assert rows_of(
        read_matching_files(spark, f"{root}/_1?0/*/*/*.json"), "name"
    ) == sorted((names[n],) for n in range(100, 150, 10))


def test_query_opens_only_required_files(spark, tmp_path):
    root = create(tmp_path, {"a/bikes.json": "[]", "b/bikes.json": "[1]"})
    saves_df = saved.read_saves(spark, root)
    (tmp_path / "b/bikes.json").rename(tmp_path / "b/moved")
    assert saves_df.select("file_id").distinct().count() == 2
    keys_df = spark.createDataFrame([("a",)], "folder string")
    assert rows_of(
        saved.filter_saves_by_keys(saves_df, keys_df, ["folder"]), "body"
    ) == [("[]",)]
    with pytest.raises(FileNotFoundError):
        saved.read_saves(spark, f"{root}/absent")


def test_reads_all_rows_from_200_mb_list_file(spark, tmp_path):
    path = (
        create(tmp_path, {"list.json": f"[{','.join([LARGE_JSON_RECORD] * 4000)}]"})
        + "/list.json"
    )
    notes_length = F.length(documents.string_at("record", "$.notes"))
    stats_df = read_list_file(spark, path).agg(
        F.count("*"), F.max("list_pos.pos"), F.min(notes_length)
    )
    assert rows_of(stats_df) == [(4000, 3999, 50_000)]

    size = Path(path).stat().st_size
    for length in (size + 1, size - 1):
        with open(path, "a") as file:
            file.write("]")
            file.truncate(length)
        with pytest.raises(Exception, match="Malformed JSON in"):
            read_list_file(spark, path).count()


@pytest.mark.parametrize(
    "path, fields, members",
    [
        ("bikes.json", '"id": "huge", "default": null', "bike.components"),
        ("component_details/c.json", '"component": {"id": "huge"}', "installations"),
    ],
)
def test_parses_record_exceeding_variant_size_limit(
    spark, tmp_path, path, fields, members
):
    record = f'{{{fields}, "{members.split(".")[-1]}": [{",".join([LARGE_JSON_RECORD] * 2800)}, 7]}}'
    root = create(tmp_path, {f"fleet/{path}": record if "/" in path else f"[{record}]"})
    parsed_df = saved.parse_folder_files(
        saved.with_file_roles(saved.read_saves(spark, root))
    )
    record_id_expr = "coalesce(bike.id, component.id)"
    actual_df = parsed_df.selectExpr(
        "is_sound", record_id_expr, "bike.is_default", f"{members}.id"
    )
    assert rows_of(actual_df) == [(True, "huge", None, ["c1"] * 2800 + [None])]
