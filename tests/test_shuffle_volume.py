"""Test that jobs do not shuffle unchanged rows. All input data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from partlife.jobs.archive import FolderArchive
from partlife.jobs.sync import detail_store
from partlife.jobs.upkeep import merge_installations
from partlife.operators import keyed, sieve
from partlife.operators.keyed import (
    first_per_key,
    lookup,
    sparse_lookup,
    without_repeats,
)
from partlife.plans.history_changes import get_first_entries
from partlife.plans.screening import ScreenedSnapshot
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage import keyed_table
from partlife.storage.keyed_table import DELETED, KeyedTable
from tests.building import at, detail, make_installation, write_tables
from tests.comparing import rows_of, measure_shuffle_writes

ENTRY_COUNT = 5000


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def long_histories(tmp_path) -> str:
    """Write many installations, of which only `c0 on B0` is duplicated."""
    details = [
        detail(
            f"c{n}",
            *(make_installation(f"c{n}", f"B{bike_index}") for bike_index in range(50)),
        )
        for n in range(ENTRY_COUNT // 50)
    ]
    return write_tables(
        tmp_path,
        component_details=[*details, detail("z", make_installation("c0", "B0"))],
    )


@pytest.mark.parametrize("words", [1, 2**19])
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(200).selectExpr("nullif(id % 170, 0) AS key", "id")
    lookup_df = spark.range(0, 200, 5).selectExpr(
        "nullif(id % 150, 0) AS key", "id AS found"
    )
    for how in ("inner", "left", "semi", "anti"):
        expected = rows_of(lookup(df, lookup_df, ["key"], how))
        assert rows_of(sparse_lookup(df, lookup_df, ["key"], how)) == expected
    expected = rows_of(first_per_key(df, ["key"], F.desc("id")))
    assert rows_of(without_repeats(df, ["key"], F.desc("id"))) == expected


def test_installation_lookup_shuffles_only_matching_rows(spark, long_histories):
    details_df = read_snapshot(spark, long_histories).details
    result_df = get_first_entries(details_df, spark.sql("SELECT 'c0 on B0' AS id"))
    assert measure_shuffle_writes(spark, result_df.collect).rows < 20
    assert rows_of(result_df, "place.file_name") == [("c0--chain.json",)]


def test_reading_heavily_updated_store_does_not_shuffle_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MOST_BROADCAST_BYTES", 0)
    text_expr = "array_join(transform(sequence(1, 30), n -> md5(concat(id, '/', n))), '') AS text"
    documents_df = spark.range(1000).selectExpr("string(id) AS file_name", text_expr)
    store = detail_store(spark, str(tmp_path))
    store.replace(documents_df)
    store.merge(documents_df.filter("file_name != '7'"))
    store.merge(spark.sql("SELECT '8' AS file_name, 'last' AS text"))
    rows = []
    assert (
        measure_shuffle_writes(spark, lambda: rows.extend(store.read().collect())).bytes
        < 100_000
    )
    assert len(rows) == 1000 and dict(rows)["8"] == "last"


def test_changed_rows_are_tracked_with_and_without_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2, in_bulk=True)
    table.replace(spark.range(50).withColumn("value", F.lit(0)))
    for value, (key, is_deleted) in enumerate([(1, False), (2, True), (1, False)], 1):
        table.merge(
            spark.sql(
                f"SELECT {key}L AS id, {value} AS value, {is_deleted} AS {DELETED}"
            )
        )
    assert list(map(rows_of, table.rows_changed(1, 3))) == [[(1, 0), (2, 0)], [(1, 1)]]
    assert list(map(rows_of, table.rows_changed(2, 3))) == [[(2, 0)], []]
    latest_version = table.version()
    assert list(map(rows_of, table.rows_changed(1, latest_version))) == [
        [(1, 0), (2, 0)],
        [(1, 3)],
    ]
    assert list(map(rows_of, table.rows_changed(2, latest_version))) == [
        [(1, 1), (2, 0)],
        [(1, 3)],
    ]


def test_conversion_shuffles_one_hash_per_history_entry(spark, long_histories):
    snapshot = ScreenedSnapshot(read_snapshot(spark, long_histories))
    assert measure_shuffle_writes(spark, snapshot.entries).rows < ENTRY_COUNT + 20
    assert snapshot.entries().count() == ENTRY_COUNT + 1
    duplicates_df = snapshot.entries().filter("is_repeat")
    assert rows_of(duplicates_df, "id", "place.file_name") == [
        ("c0 on B0", "z--chain.json")
    ]


def test_read_after_small_merge_does_not_shuffle_large_grouped_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["folder", "id"], lookup_by=["folder"])
    table.replace(spark.range(ENTRY_COUNT).selectExpr("id DIV 10 AS folder", "id"))
    table.merge(spark.sql(f"SELECT 0L AS folder, 3L AS id, true AS {DELETED}"))
    assert measure_shuffle_writes(spark, table.read().collect).rows < 20
    assert table.read().count() == ENTRY_COUNT - 1


def test_installations_are_shuffled_once_per_target_table(spark, tmp_path):
    rng, payload_bytes = random.Random(1), 2_000_000
    details = [
        detail(
            f"c{n}",
            make_installation(
                f"c{n}", "B1", ride_tags=[rng.randbytes(payload_bytes // 400).hex()]
            ),
        )
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, component_details=details)
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: merge_installations(spark, data_dir).collect()
    )
    assert payload_bytes < shuffle_writes.bytes < 2.5 * payload_bytes


@pytest.mark.parametrize("most_bytes", [0, 2**22])
def test_archiving_does_not_shuffle_single_version_files(
    spark, tmp_path, monkeypatch, most_bytes
):
    monkeypatch.setattr(keyed, "_MOST_BROADCAST_BYTES", most_bytes)
    rng = random.Random(1)
    files = [
        {"folder": "a", "path": f"{n % 100}", "saved_at": at(days=n), "body": text}
        for n, text in enumerate(rng.randbytes(10_000).hex() for _ in range(101))
    ]
    file_versions_df = read_table(
        spark, write_tables(tmp_path, account_files=files), "account_files"
    )
    archive = FolderArchive(spark, str(tmp_path / "archive"))
    restored = []

    def archive_and_restore() -> None:
        archive.add_state(file_versions_df.filter(F.col("saved_at") < at(days=100)))
        archive.add_state(file_versions_df)
        restored.extend(rows_of(archive.restore(), "path", "body"))

    assert measure_shuffle_writes(spark, archive_and_restore).bytes < 400_000
    assert restored == sorted((file["path"], file["body"]) for file in files[1:])
