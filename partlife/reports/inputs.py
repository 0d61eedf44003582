"""Profiling and data quality reports for the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import entries_at, json_type, parse_object
from partlife.functions.times import utc_month
from partlife.operators.keyed import lookup, union_all
from partlife.plans.relations import build_base_tables
from partlife.plans.validation import (
    find_incomplete_records,
    find_orphaned_foreign_keys,
    find_duplicate_ids,
)
from partlife.service import BIKES, FEEDS, INSTALLED, NOT_INSTALLED, RETIRED
from partlife.sources.backups import extract_backup_records, filter_by_feeds
from partlife.sources.tables import Snapshot, read_snapshot, read_table
from partlife.storage.releases import publish_table
from partlife.storage.scratch import materialize


def count_inputs(snapshot: Snapshot) -> DataFrame:
    """Count list records, detail files and their components and installations as (`metric`, `n`)."""
    feed = F.col("feed")
    totals = [
        snapshot.bike_list.agg(F.count("*").alias("bikes")),
        snapshot.component_list.agg(
            F.count_if(feed == INSTALLED).alias("components_installed"),
            F.count_if(feed == RETIRED).alias("components_retired"),
            F.count_if(feed == NOT_INSTALLED).alias("components_notinstalled"),
        ),
        snapshot.details.agg(
            F.count("*").alias("detail_files"),
            F.count_distinct("component.id").alias("detailed_components"),
            F.expr("coalesce(sum(array_size(installations.id)), 0) AS installations"),
        ),
    ]
    return union_all(total.unpivot([], None, "metric", "n") for total in totals)


def count_payload_keys(payloads: DataFrame) -> DataFrame:
    """Count `payload` strings and distinct accounts per `source`, key and JSON type."""
    entries = F.posexplode(entries_at(parse_object("payload"))).alias(
        "pos", "key_name", "value"
    )
    key_counts = materialize(
        payloads.select("source", "user_id", entries)
        .groupBy("source", "key_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("payloads"),
            F.count_distinct("user_id").alias("accounts"),
            F.expr("count_if(pos = 0) AS as_first_key"),
        )
    )
    # Every non-empty payload has exactly one first key, so this sum counts those payloads.
    totals = key_counts.groupBy("source").agg(F.sum("as_first_key").alias("total"))
    return lookup(key_counts, totals, ["source"]).selectExpr(
        "source",
        "key_name",
        "json_type",
        "payloads",
        "accounts",
        "payloads / total AS share",
    )


def count_keys_by_month(records: DataFrame) -> DataFrame:
    """Count backup records where each key is populated, null or absent, per kind and month."""
    key_counts = materialize(
        records.select(
            F.when(F.col("feed") == BIKES, "bike")
            .otherwise("component")
            .alias("record_kind"),
            utc_month("taken_at").alias("month"),
            F.explode(entries_at("record")).alias("key_name", "value"),
        )
        .groupBy("record_kind", "month", "key_name")
        .agg(
            F.count_if(~F.is_variant_null("value")).alias("with_value"),
            F.count_if(F.is_variant_null("value")).alias("explicit_null"),
        )
    )
    # Every record has an id, so its count is the monthly total. The month count bounds the list.
    monthly_totals = (
        key_counts.filter("key_name = 'id'")
        .groupBy("record_kind")
        .agg(F.expr("collect_list(struct(month, with_value AS records)) AS months"))
    )
    keys = key_counts.groupBy("record_kind", "key_name").agg(
        F.min("month").alias("first_month")
    )
    return (
        lookup(keys, monthly_totals, ["record_kind"])
        .selectExpr("record_kind", "key_name", "first_month", "inline(months)")
        .join(key_counts, ["record_kind", "month", "key_name"], "left")
        .fillna(0)
        .selectExpr(
            *key_counts.columns,
            "records - with_value - explicit_null AS absent",
            "first_month"
        )
    )


def validate_accounts(snapshot: Snapshot) -> DataFrame:
    """Count each account's incomplete records and duplicate ids; set `loadable` if both are 0."""
    tables = (snapshot.bike_list, snapshot.component_list, snapshot.details)
    findings = [
        *(table.selectExpr("user_id AS account") for table in tables),
        find_incomplete_records(snapshot).select("account", "missing_fields"),
        find_duplicate_ids(snapshot, per_account=True).select("account", "occurrences"),
    ]
    return (
        union_all(findings)
        .groupBy(F.col("account").alias("user_id"))
        .agg(
            F.count("missing_fields").alias("incomplete_records"),
            F.count("occurrences").alias("repeated_ids"),
        )
        .withColumn("loadable", F.expr("incomplete_records = 0 AND repeated_ids = 0"))
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count of each conversion input, before any cleaning."""
    return count_inputs(read_snapshot(spark, data_dir))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of the schemaless payloads, since each key becomes a table column."""
    sources = {
        "bike_list": {"usage": "bike_usage", "strava_bike": "bike_profile"},
        "component_list": {
            "usage": "component_usage",
            "initial_usage": "component_initial_usage",
        },
    }
    payloads = union_all(
        read_table(spark, data_dir, table)
        .withColumnsRenamed(column_mapping)
        .unpivot("user_id", list(column_mapping.values()), "source", "payload")
        for table, column_mapping in sources.items()
    )
    return count_payload_keys(payloads)


def backup_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the service's records. A fixed schema would silently drop new keys."""
    files = filter_by_feeds(read_table(spark, data_dir, "list_backups"), FEEDS)
    return count_keys_by_month(extract_backup_records(files, with_bikes=True))


def required_field_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that are missing a required field and return their locations."""
    violations = find_incomplete_records(read_snapshot(spark, data_dir))
    quarantine = publish_table(violations, "quarantine", output)
    return quarantine.select("source", "location", "pos", "missing_fields")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that would violate the primary key of bikes, components or installations."""
    return find_duplicate_ids(read_snapshot(spark, data_dir))


def account_load_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account would pass a strict load on its own, with violation counts."""
    return validate_accounts(read_snapshot(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned bike and component references in the base tables. They never fail a load."""
    return find_orphaned_foreign_keys(build_base_tables(read_snapshot(spark, data_dir)))
