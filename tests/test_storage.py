"""Test releases, keyed tables, text files, bucketed tables and scratch space."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from partlife.storage import catalog, keyed_table
from partlife.storage.catalog import (
    BucketSpec,
    aggregate_bucketed,
    register_external_table,
    write_bucketed,
)
from partlife.storage.keyed_table import DELETED, KeyedTable
from partlife.storage.releases import Release, publish_table
from partlife.storage.scratch import (
    CHECKPOINT_SETTING,
    discard,
    materialize,
    new_scratch_path,
)
from partlife.storage.text_files import FORMATS, read_text_files, write_text_files
from tests.comparing import get_physical_plan, rows_of


def test_readers_see_only_published_releases(spark, tmp_path):
    root = str(tmp_path / "with space")
    with pytest.raises(FileNotFoundError):
        Release.current(spark, root)
    first_release_df = publish_table(spark.range(1), "numbers", root)

    draft = Release.draft(spark, root)
    draft.write("numbers", spark.range(2).toDF("renamed"))
    assert Release.current(spark, root).read("numbers").columns == ["id"]

    draft.publish()
    assert Release.current(spark, root).read("numbers").columns == ["renamed"]
    assert first_release_df.count() == 1


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first_draft, second_draft = (Release.draft(spark, str(tmp_path)) for _ in range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_merges_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    expected = {}
    batches = [
        [("a", 1, False), (None, 1, False), ("never", None, True)],
        [("a", None, True), ("b", 2, False)],
        [("a", 3, False), (None, 3, False)],
        [(None, None, True), ("b", None, True), ("b", 4, False)],
        [],
    ]
    schema = f"key string, value int, {DELETED} boolean"
    for batch_id, batch in enumerate(batches):
        assert table.merge(spark.createDataFrame(batch, schema), batch_id)
        assert not table.merge(
            spark.createDataFrame([("replayed", 0, False)], schema), batch_id
        )
        for key, value, is_deleted in batch:
            expected[key] = value
            if is_deleted:
                del expected[key]
        actual = rows_of(table.read())
        assert dict(actual) == expected and len(actual) == len(expected)


@pytest.fixture
def with_many_keys(as_on_a_cluster, monkeypatch):
    """Treat any set of keys as too large to broadcast."""
    monkeypatch.setattr(keyed_table, "_MOST_BROADCAST_BYTES", 0)


def test_small_key_lookup_prunes_files_and_bypasses_catalog(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path / "a table"), ["key"])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    table.replace(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key", "'old' AS value")
    )
    monkeypatch.setattr(spark, "sql", None)
    changes_df = spark.range(0, 20_000, 2).selectExpr(
        "nullif(id, 0) AS key", "'new' AS value"
    )
    table.merge(changes_df.withColumn(DELETED, F.col("key").eqNullSafe(4)))
    assert len(list(tmp_path.rglob("*.parquet"))) == 16
    for key, expected_values in {None: ["new"], 3: ["old"], 4: [], -1: []}.items():
        result_df = table.rows_for(
            spark.range(1).select(F.lit(key).cast("int").alias("key"))
        )
        assert [row.value for row in result_df.collect()] == expected_values
        assert sum("a%20table" in file for file in result_df.inputFiles()) == 2
    assert table.rows_for(spark.range(0).toDF("key")).inputFiles() == []
    batch_df = table.rows_for(spark.range(5, 20_000, 1000).toDF("key"))
    assert batch_df.count() == 20 and "PushedFilters: [Or(In(key" in get_physical_plan(
        batch_df
    )


@pytest.mark.parametrize("lookup_by", [None, ["value"]])
def test_full_scan_after_small_merge_bypasses_catalog(
    spark, as_on_a_cluster, tmp_path, monkeypatch, lookup_by
):
    table = KeyedTable(spark, str(tmp_path), ["key"], lookup_by=lookup_by)
    table.replace(spark.range(5).selectExpr("nullif(id, 0) AS key", "'old' AS value"))
    monkeypatch.setattr(spark, "sql", None)
    changes = [(None, "new", False), (1, None, True), (7, "new", False)]
    table.merge(
        spark.createDataFrame(changes, f"key long, value string, {DELETED} boolean")
    )
    assert rows_of(table.read()) == [
        (None, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
        (7, "new"),
    ]
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(table.read())


def test_broadcast_threshold_applies_to_total_size_of_changed_keys(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MOST_BROADCAST_BYTES", 1500)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.range(5).selectExpr("string(id) AS key"))
    for letter, is_broadcast in (("a", True), ("b", False)):
        table.merge(spark.range(1).select(F.lit(letter * 1000).alias("key")))
        assert ("Broadcast" in get_physical_plan(table.read())) == is_broadcast
    assert table.read().count() == 7


def test_small_merges_never_rewrite_the_base_and_can_be_reverted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2)
    table.replace(spark.range(100))
    base_path = Release.current(spark, table.root).path("base")
    for key in (100, 5, 101):
        table.merge(spark.range(key, key + 1).withColumn(DELETED, F.lit(key == 5)))
    release = Release.current(spark, table.root)
    assert release.path("base") == base_path and len(release.tables) == 2
    assert rows_of(table.read()) == [(key,) for key in range(102) if key != 5]
    table.revert(2)
    assert rows_of(table.read()) == [(key,) for key in range(101)]


def test_merge_on_read_does_not_shuffle_base_table(spark, with_many_keys, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.range(100).selectExpr("nullif(id, 0) AS key", "'old' AS value"))
    table.merge(spark.range(3).selectExpr("nullif(id, 0) AS key", "'new' AS value"))
    matched_df = table.rows_for(spark.range(0, 9, 3).selectExpr("nullif(id, 0) AS key"))
    for df in (table.read(), matched_df):
        plan = get_physical_plan(df)
        assert (
            "Bucketed: true" in plan
            and "Exchange" not in plan[: plan.index("Scan parquet")]
        )
    assert rows_of(matched_df) == [(None, "new"), (3, "old"), (6, "old")]


def test_group_lookup_does_not_shuffle_unmatched_rows(
    spark, with_many_keys, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], lookup_by=["team"])
    table.replace(spark.range(100).selectExpr("id", "nullif(id DIV 3, 0) AS team"))
    changes = [(1, None, True), (3, 9, False), (50, 1, False), (100, None, False)]
    table.merge(
        spark.createDataFrame(changes, f"id long, team long, {DELETED} boolean")
    )
    teams_df = spark.createDataFrame([(None,), (1,), (1,)], "team long")
    matched_df = table.rows_for(teams_df)
    plan = get_physical_plan(matched_df)
    assert "Bucketed: true" in plan
    assert (
        "Exchange" not in plan[: plan.index("Scan parquet")].rpartition("LeftSemi")[2]
    )
    assert rows_of(matched_df, "id") == [(0,), (2,), (4,), (5,), (50,), (100,)]
    assert table.read().count() == 100
    monkeypatch.undo()
    assert rows_of(table.rows_for(teams_df)) == rows_of(matched_df)


def test_changed_keys_are_tracked_across_compactions_but_not_replacements(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=1)
    table.replace(spark.range(5))
    for key in (7, 8):
        table.merge(spark.range(key, key + 1))
    assert rows_of(table.keys_changed(1, table.version())) == [(7,), (8,)]
    assert table.read(version=1).count() == 5
    table.replace(spark.range(4, 6))
    assert table.keys_changed(1, table.version()).distinct().count() == 6


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_text(spark, tmp_path, file_format):
    tokens = [
        "",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "NULL",
        "🔧",
        "﻿",
        "\0",
        " ",
    ]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=3)})
    rows = [(text, n, text) for n, text in enumerate([None, "x" * 2_000_000, *texts])]
    source_df = spark.createDataFrame(rows, "first string, n int, last string")
    write_text_files(source_df, str(tmp_path / "out"), file_format)
    reloaded_df = read_text_files(
        spark, str(tmp_path / "out"), file_format, source_df.schema
    )
    assert [tuple(row) for row in reloaded_df.orderBy("n").collect()] == rows


def replace_bucketed_table(
    df, name: str, key: str, num_buckets: int, path: str
) -> None:
    write_bucketed(df, path, BucketSpec(key, num_buckets))
    register_external_table(
        df.sparkSession, name, path, df.schema, BucketSpec(key, num_buckets)
    )


def test_bucketed_tables_are_replaced_pruned_and_joined_without_shuffle(
    spark, as_on_a_cluster, tmp_path
):
    for num_rows, num_buckets in ((5, 2), (50, 4), (500, 4)):
        df = spark.range(num_rows).selectExpr("nullif(id, 0) AS key")
        replace_bucketed_table(
            df, "bucketed", "key", num_buckets, str(tmp_path / str(num_rows))
        )
    bucketed_df = spark.table("bucketed")
    assert bucketed_df.count() == 500
    assert list((tmp_path / "5").glob("*.parquet"))

    def explain_query(sql: str) -> str:
        return spark.sql(f"EXPLAIN {sql}").first()[0]

    assert "SelectedBucketsCount: 1 out of 4" in explain_query(
        "SELECT DISTINCT key FROM bucketed WHERE key = 7"
    )
    assert "Exchange" not in explain_query(
        "SELECT * FROM bucketed JOIN bucketed b USING (key)"
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_aggregation_avoids_bucketed_scan_to_handle_skew(spark, tmp_path, copies):
    df = spark.range(900).select(F.greatest("id", F.lit(copies - 1)).alias("key"))
    replace_bucketed_table(df, "counted", "key", 8, str(tmp_path / "table"))
    counts_df = aggregate_bucketed(spark.table("counted"), "key", F.count("*"))
    assert "Bucketed: true" not in get_physical_plan(counts_df)
    assert rows_of(counts_df) == [
        (copies - 1, copies),
        *((key, 1) for key in range(copies, 900)),
    ]


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError):
        replace_bucketed_table(
            spark.range(1), "managed", "id", 2, str(tmp_path / "new")
        )
    assert spark.table("managed").count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_discard_deletes_only_dataframes_returned_by_materialize(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    published_df = publish_table(spark.range(3), "n", str(tmp_path))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    discard(published_df)
    discard(materialized_df.filter("id > 0"))
    assert published_df.count() == materialized_df.count() == 3
    discard(materialized_df)
    assert not any(file.exists() for file in files)


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_rejects_cluster_with_unshared_default_warehouse(monkeypatch):
    def make_stub_session(master: str, warehouse: str) -> SimpleNamespace:
        settings = {catalog.WAREHOUSE_SETTING: warehouse}
        return SimpleNamespace(
            conf=settings, sparkContext=SimpleNamespace(master=master)
        )

    default_warehouse = f"file:{Path.cwd() / 'spark-warehouse'}"
    monkeypatch.setattr(catalog, "is_shared", lambda *_: False)
    with pytest.raises(RuntimeError, match=catalog.WAREHOUSE_SETTING):
        catalog.get_persistent_folder(
            make_stub_session("yarn", default_warehouse), "fleet"
        )
    for master, warehouse in (
        ("local[2]", default_warehouse),
        ("yarn", "file:/mounted/spark-warehouse"),
    ):
        assert catalog.get_persistent_folder(
            make_stub_session(master, warehouse), "fleet"
        ).startswith(warehouse)
    monkeypatch.setattr(catalog, "is_shared", lambda *_: True)
    assert (
        catalog.get_persistent_folder(
            make_stub_session("yarn", default_warehouse), "fleet"
        )
        == f"{default_warehouse}/partlife/fleet"
    )


def test_is_shared_requires_output_from_every_task(spark, tmp_path, monkeypatch):
    assert catalog.is_shared(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet

    def write_and_delete_one_file(writer, path):
        original_write(writer, path)
        next(tmp_path.rglob("*.parquet")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_one_file)
    assert not catalog.is_shared(spark, str(tmp_path))
    assert not list(tmp_path.rglob("*.parquet"))
