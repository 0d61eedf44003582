"""Tests for publishing relations under stable catalog names and for lookups by key."""

import json
import re

import pytest
from pyspark.sql import functions as F

from partlife.jobs import lookups
from partlife.jobs.convert import convert, open_relations
from partlife.jobs.exports import clustered_component_tables
from partlife.jobs.publish import publish_named_relations, publish_to_catalog
from partlife.plans.normalize import BASE_TABLES
from partlife.plans.relations import RELATIONS
from partlife.sources.tables import read_snapshot
from partlife.storage.catalog import WAREHOUSE_SETTING
from partlife.storage.releases import Release
from tests.building import bike, make_listing, usage, write_tables
from tests.comparing import get_physical_plan, rows_of


@pytest.fixture(scope="module")
def release(spark, hostile_dir, tmp_path_factory) -> Release:
    root = tmp_path_factory.mktemp("named") / "it's here"
    return convert(read_snapshot(spark, hostile_dir), str(root))


def test_new_session_reads_latest_published_release(
    spark, release, tmp_path, caplog, monkeypatch
):
    payload = {"rides": 1, "a.b": None, "_source": "app", "_key": 1, "_rank": 1}
    bikes = [bike("B1", name=None, usage=json.dumps(payload))]
    report_df = publish_named_relations(
        spark, write_tables(tmp_path, bike_list=bikes), None, "fleet"
    )
    column_stats = {row[:2]: row[2:] for row in report_df.collect()}
    assert {relation for relation, _ in column_stats} == set(RELATIONS)
    assert (
        column_stats["bikes", "name"]
        == column_stats["bike_usage", "a.b"]
        == ("table", 1, 0)
    )
    assert {column_stats["bike_usage", key] for key in payload.keys() - {"a.b"}} == {
        ("table", 1, 1)
    }
    assert column_stats["component_summary", "bike"] == ("view", 0, 0)
    assert len(column_stats) == 7 + 9 + 4 + 9 + 6 + 11 + 10 + 18
    assert "end with this process" in caplog.text

    new_session = spark.newSession()
    original_sql = spark.sql
    dir_counts = []

    def get_source_dirs(name: str) -> set[str]:
        return {
            file.split("/")[-3]
            for file in new_session.table(f"fleet.{name}").inputFiles()
        }

    def sql_spy(statement: str):
        result = original_sql(statement)
        if re.match("CREATE OR REPLACE|DROP|ALTER", statement):
            dir_counts.append([len(get_source_dirs(name)) for name in RELATIONS])
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    publish_to_catalog(release, "fleet")
    assert len(dir_counts) > 8 and all(counts == [1] * 8 for counts in dir_counts)
    assert {table.name for table in new_session.catalog.listTables("fleet")} == set(
        RELATIONS
    )
    assert len(new_session.catalog.listTables("fleet_versions")) == 7
    for name, expected_df in open_relations(release).items():
        published_df = new_session.sql(f"SELECT * FROM fleet.{name}")
        assert published_df.dtypes == expected_df.dtypes
        assert name not in BASE_TABLES or rows_of(published_df) == rows_of(expected_df)


def test_published_summary_reads_usage_by_catalog_name(spark, tmp_path):
    listings = [
        make_listing("c1", "retired", usage=usage(1000)),
        make_listing("c2", "retired", usage=usage(3000, component_id="c1")),
        make_listing("c3", "retired", initial_usage=usage(8000, usage_type="current")),
    ]
    publish_named_relations(
        spark, write_tables(tmp_path, component_list=listings), None, "a_shop"
    )
    distances = rows_of(spark.table("a_shop.component_summary"), "name", "distance_km")
    assert distances == [("c1", 1), ("c1", 3), ("c2", None), ("c3", 8)]
    lifetimes_df = spark.table("a_shop.component_lifetime_analysis")
    assert rows_of(lifetimes_df, "total_components", "avg_km_at_retirement") == [
        (4, 4.0)
    ]

    _, backing_table = spark.sql(
        "SHOW TBLPROPERTIES a_shop.component_usage ('partlife.table')"
    ).first()
    spark.sql(
        f"CREATE OR REPLACE VIEW a_shop.component_usage AS SELECT * FROM {backing_table} LIMIT 0"
    )
    assert (
        rows_of(spark.table("a_shop.component_summary"), "distance_km") == [(None,)] * 3
    )


def test_catalog_tables_never_reference_scratch_space(spark, tmp_path):
    with pytest.raises(ValueError, match="scratch"):
        publish_to_catalog(Release.draft(spark, None), "fleeting")
    clustered_component_tables(
        spark, write_tables(tmp_path, bike_list=[bike("B", usage=usage(1))])
    )
    table_metadata = dict(
        rows_of(spark.sql("DESC EXTENDED components_by_component").drop("comment"))
    )
    assert table_metadata["Location"].startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


@pytest.fixture
def default_warehouse(spark, tmp_path, monkeypatch) -> str:
    """Patch the session to simulate a cluster with its default warehouse on a shared filesystem."""
    warehouse = tmp_path / "spark-warehouse"
    original_get = spark.conf.get

    def get_conf(key: str, *default):
        return (
            f"file:{warehouse}"
            if key == WAREHOUSE_SETTING
            else original_get(key, *default)
        )

    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(spark.conf, "get", get_conf)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return warehouse.as_uri()


def test_cluster_writes_clustered_tables_to_shared_default_warehouse(
    spark, tmp_path, default_warehouse
):
    data_dir = write_tables(
        tmp_path / "raw", component_list=[make_listing("c1", "retired")]
    )
    assert rows_of(clustered_component_tables(spark, data_dir), "id") == [("c1",)]
    files = spark.table("components_by_component").inputFiles()
    assert files and all(file.startswith(default_warehouse) for file in files)


def test_cluster_publishes_to_shared_default_warehouse(
    spark, tmp_path, default_warehouse
):
    data_dir = write_tables(tmp_path / "raw", bike_list=[bike("B1")])
    report_df = publish_named_relations(spark, data_dir, None, "shared_fleet")
    assert ("bikes", "id", "table", 1, 1) in rows_of(report_df)
    files = spark.newSession().table("shared_fleet.bikes").inputFiles()
    assert files and all(file.startswith(default_warehouse) for file in files)


def test_lookups_match_equivalent_filters(spark, release, hostile_dir, tmp_path):
    report = lookups.lookup_by_key(spark, hostile_dir, str(tmp_path)).collect()
    lookup_release = Release.current(spark, str(tmp_path))
    relations = open_relations(release)
    for lookup in lookups.LOOKUPS:
        table, column = lookup.split(".")
        rows = relations[table].collect()
        ids_by_value = {
            row[column]: [r[0] for r in rows if r[column] == row[column]]
            for row in rows
        }
        ids_by_value.pop(None, None)
        assert {row[1]: row[2:] for row in report if row.lookup == lookup} == {
            value: (len(ids), min(ids), max(ids)) for value, ids in ids_by_value.items()
        }
        values = [min(ids_by_value), max(ids_by_value), None, "unknown value"]
        expected_df = relations[table].filter(F.col(column).isin(values))
        assert rows_of(lookups.find(lookup_release, lookup, values)) == rows_of(
            expected_df
        )
        assert lookup_release.row_count(table) == len(rows)

    assert "EqualTo(type,chain)" in get_physical_plan(
        lookups.find(lookup_release, "components.type", ["chain"])
    )
    chains_df = lookups.find_many(
        lookup_release, "components.type", spark.sql("SELECT 'chain' AS value")
    )
    assert rows_of(chains_df) == rows_of(
        relations["components"].filter("type = 'chain'")
    )


def test_rare_value_lookup_reads_one_file_in_large_account(spark, tmp_path):
    listings = [
        make_listing(f"c{n}", "retired", type="bell" if n == 77 else "chain")
        for n in range(600)
    ]
    bikes = [bike("B1", usage=usage(1, part=2, value=3, _source=4))]
    data_dir = write_tables(tmp_path / "raw", component_list=listings, bike_list=bikes)
    lookup_release = lookups.store_lookups(
        read_snapshot(spark, data_dir), str(tmp_path / "lookups")
    )
    assert len(lookup_release.read("components").inputFiles()) == 12
    assert lookup_release.row_count("components_index") == 12 + 12 + 1

    bell_df = lookups.find(lookup_release, "components.type", ["bell"])
    assert rows_of(bell_df, "id") == [("c77",)] and len(bell_df.inputFiles()) == 1
    assert lookups.find(lookup_release, "components.type", ["horn"]).inputFiles() == []
    assert lookups.find(lookup_release, "installations.bike_id", [None]).count() == 0
    assert rows_of(lookups.find(lookup_release, "bike_usage.bike_id", ["B1"]))[0][
        -3:
    ] == (4, 2, 3)
