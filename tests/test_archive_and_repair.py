"""Tests for archiving and repairing download folders. The corrupt files are synthetic."""

import hashlib
import json
from pathlib import Path

import pytest

from partlife.cli import main
from partlife.jobs import repair
from partlife.jobs.archive import FolderArchive, archive_download_folders
from partlife.jobs.folders import LAST_FULL_CONVERSION
from partlife.sources import saves as saved
from partlife.sources.folders import LIST_FILES
from partlife.sources.tables import read_table
from partlife.storage.folder_edits import read_release_edits, with_edits
from partlife.storage.releases import Release
from tests import plain_folders
from tests.building import at, write_tables
from tests.comparing import rows_of
from tests.plain_folders import read_sample_rows

BIKES, INSTALLED, RETIRED, SPARE = LIST_FILES.values()
DETAIL_PATH = "component_details/_c1--chain.json"


def read_binary_files(root: Path) -> dict[str, bytes]:
    files = (file for file in root.rglob("*") if file.is_file())
    return {str(file.relative_to(root)): file.read_bytes() for file in files}


def create(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_sample_archive_matches_python_reference(spark, sample_dir):
    tables = ("account_files", "feed_requests", "detail_responses")
    saves, *logs = (read_sample_rows(sample_dir, name) for name in tables)

    def compute_digests(save_rows: list[dict]) -> dict:
        return {
            (folder, path): hashlib.sha256((body or "").encode()).hexdigest()
            for folder, files in plain_folders.build_folders_from_saves(
                save_rows
            ).items()
            for path, body in files.items()
        }

    old_digests = compute_digests(
        [save for save in saves if save["saved_at"] < LAST_FULL_CONVERSION]
    )
    new_digests = compute_digests(saves)
    expected = [
        (1, *file_key, "added", None, digest)
        for file_key, digest in old_digests.items()
    ]
    for file_key, digest in new_digests.items() - old_digests.items():
        change = "changed" if file_key in old_digests else "added"
        expected.append((2, *file_key, change, old_digests.get(file_key), digest))
    for folder, name, _, outcome, *_ in plain_folders.get_expected_synced_details(
        saves, *logs
    ):
        file_key = folder, f"component_details/{name}"
        if outcome in ("written", "removed"):
            change = outcome.replace(
                "written", "changed" if file_key in new_digests else "added"
            )
            expected.append((3, *file_key, change, new_digests.get(file_key), None))
    assert rows_of(archive_download_folders(spark, sample_dir)) == sorted(expected)


def test_archived_folders_are_restored_byte_for_byte(spark, tmp_path, monkeypatch):
    old_files = {
        "_old/.x": b"",
        "a é/photo.gz": bytes(range(256)),
        f"a é/{BIKES}": b"[]\r\n",
    }
    new_files = old_files | {f"a é/{BIKES}": b"[", "c/_SUCCESS": b""}
    old_files["b/x"] = b"1"
    archive = FolderArchive(spark, str(tmp_path / "archive"))
    main(
        ["archive-folders", create(tmp_path / "first", old_files), archive.root], spark
    )
    new_saves_df = saved.read_saves(spark, create(tmp_path / "second", new_files))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Release, "publish")
        archive.add_state(new_saves_df)
    assert [archive.add_state(new_saves_df), archive.add_state(archive.restore())] == [
        2,
        3,
    ]

    assert rows_of(
        archive.changes().filter("state_no > 1"), "folder", "change", "body"
    ) == [
        ("a é", "changed", "["),
        ("b", "removed", None),
        ("c", "added", None),
    ]
    for name, options, expected_files in (
        ("oldest", ["--state", "1"], old_files),
        ("newest", [], new_files),
        ("one", ["--state", "1", "--folder", "b"], {"b/x": b"1"}),
    ):
        main(["restore-folders", archive.root, str(tmp_path / name), *options], spark)
        assert read_binary_files(tmp_path / name) == expected_files
    with pytest.raises(ValueError, match="no state 4"):
        archive.restore(4)

    output = str(tmp_path / "repairs")
    main(
        ["repair-folders", str(tmp_path / "second"), output, "--archive", archive.root],
        spark,
    )
    repaired_df = saved.get_current_files(
        with_edits(new_saves_df, Release.current(spark, output))
    )
    assert rows_of(repaired_df.filter("feed = 'bikes'"), "body") == [("[]\r\n",)]
    assert read_binary_files(tmp_path / "second") == new_files


def test_repair_matches_hand_computed_result(spark, tmp_path):
    bodies = [
        (BIKES, json.dumps([{"id": "old"}])),
        (BIKES, json.dumps([None, {"id": "B1"}, {"id": "B1"}])),
        (BIKES, "{}"),
        (BIKES, "[] junk"),
        (INSTALLED, "null"),
        (RETIRED, "[{"),
        (RETIRED, "[]"),
        (DETAIL_PATH, '{"component": null}'),
        (DETAIL_PATH, None),
        ("component_details/.json", " "),
        ("component_details/old/stray.json", "{"),
    ]
    rows = [
        {
            "folder": "a",
            "run_id": 1,
            "path": path,
            "saved_at": at(days=index // 2),
            "body": body,
        }
        for index, (path, body) in enumerate(bodies)
    ]
    saves_df = read_table(
        spark, write_tables(tmp_path, account_files=rows), "account_files"
    )
    release = repair.repair_folders(saves_df, str(tmp_path / "output"))
    assert rows_of(release.read(repair.REPAIRS).drop("folder")) == [
        (BIKES, "malformed", "restored", 2, 3),
        ("component_details/.json", "malformed", "refetch", None, None),
        (DETAIL_PATH, "empty", "restored", 8, None),
        (INSTALLED, "wrong_kind", "refetch", None, None),
        (SPARE, "missing", "refetch", None, None),
    ]
    quarantine_df = release.read(repair.QUARANTINE)
    assert rows_of(quarantine_df, "body") == [(None,), (" ",), ("[] junk",), ("null",)]
    assert (
        release.row_count(repair.TO_FETCH),
        read_release_edits(release).count(),
    ) == (3, 4)

    repaired_df = with_edits(saves_df, release)
    files_df = saved.get_current_files(repaired_df)
    assert rows_of(files_df, "path", "body") == sorted(bodies[n] for n in (1, 6, 7, 10))
    assert saved.unsound_files(saved.parse_folder_files(files_df)).count() == 0
    rerun_release = repair.repair_folders(repaired_df, str(tmp_path / "output"))
    assert (
        read_release_edits(rerun_release).count()
        == rerun_release.row_count(repair.QUARANTINE)
        == 0
    )
    assert rows_of(rerun_release.read(repair.TO_FETCH), "path") == [
        (INSTALLED,),
        (SPARE,),
    ]
    assert with_edits(repaired_df, rerun_release).count() == repaired_df.count()
