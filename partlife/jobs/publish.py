"""Register the relations under stable catalog names for later sessions and SQL clients.

Spark cannot replace a Parquet table's schema in one statement, but it can replace a view. Each
publish therefore registers its tables under versioned names in `<namespace>_versions`, and each
stable name is a pass-through view over the current version.
"""

import logging
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.convert import convert
from partlife.operators.keyed import union_all
from partlife.plans.normalize import BASE_TABLES, drop_source_column
from partlife.plans.relations import RELATIONS
from partlife.plans.summary import (
    LIFETIMES,
    SUMMARY,
    analyze_lifetimes,
    build_summary_sql,
)
from partlife.sources.tables import read_snapshot
from partlife.storage import catalog
from partlife.storage.catalog import quote_identifier
from partlife.storage.releases import Release

log = logging.getLogger(__name__)

_STORED_TABLE = "partlife.table"
_TABLES = (*BASE_TABLES, LIFETIMES)


def publish_to_catalog(release: Release, namespace: str) -> None:
    """Point the eight views in `namespace` at a completed conversion in persistent storage.

    The summary reads the base tables through their public views. These omit the source record of
    each usage row, so usage is attributed to the component id in the row itself, and the lifetime
    table is recomputed to match.

    Each view is swapped in a single statement after all tables are written. If the job is
    interrupted, every view remains queryable against this release or the previous one, and the
    summary never mixes the two. Rerunning completes the cutover.
    """
    spark = release.root.spark
    version = uuid.uuid4().hex
    if release.root.is_temporary():
        raise ValueError(
            f"{release.root} is scratch space and will not outlive this application"
        )
    if not catalog.is_catalog_persistent(spark):
        log.warning(
            "The catalog is in memory, so the names in %s end with this process",
            namespace,
        )
    public_ns = quote_identifier(namespace)
    versions_ns = quote_identifier(f"{namespace}_versions")
    view_names = {name: f"{public_ns}.{name}" for name in RELATIONS}
    versioned_tables = {name: f"{versions_ns}.{name}_{version}" for name in _TABLES}
    for ns in (public_ns, versions_ns):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    for name in view_names.values():
        catalog.require_replaceable(spark, name, may_be_view=True)

    for name in BASE_TABLES:
        _register_table_version(release, name, versioned_tables[name])
    _register_table_version(
        _get_lifetimes_release(release, versioned_tables),
        LIFETIMES,
        versioned_tables[LIFETIMES],
    )

    catalog.replace_view(
        spark, view_names[SUMMARY], build_summary_sql().format_map(versioned_tables)
    )
    for name, table in versioned_tables.items():
        catalog.replace_view(
            spark, view_names[name], f"SELECT * FROM {table}", {_STORED_TABLE: table}
        )
    catalog.replace_view(
        spark, view_names[SUMMARY], build_summary_sql().format_map(view_names)
    )

    old_version_pattern = re.compile(
        rf"({'|'.join(_TABLES)})_(?!{version})[0-9a-f]{{32}}"
    )
    for table in spark.sql(f"SHOW TABLES IN {versions_ns}").collect():
        if old_version_pattern.fullmatch(table.tableName):
            catalog.drop_external_table(spark, f"{versions_ns}.{table.tableName}")


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the row count and non-null count (`filled`) per published relation and column.

    `kind` indicates whether the relation is backed by a stored table or is a computed view.
    """

    def describe_relation(name: str) -> DataFrame:
        qualified_name = f"{quote_identifier(namespace)}.{name}"
        df = spark.sql(f"SELECT * FROM {qualified_name}")
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        relation_type = "table" if _STORED_TABLE in properties else "view"
        non_null_counts = F.array(
            *(F.count(quote_identifier(column)) for column in df.columns)
        )
        counts_df = df.agg(
            F.count("*"), F.map_from_arrays(F.lit(df.columns), non_null_counts)
        )
        return (
            counts_df.toDF("row_count", "columns")
            .select("row_count", F.explode("columns").alias("column_name", "filled"))
            .withColumns({"relation": F.lit(name), "kind": F.lit(relation_type)})
        )

    stats_df = union_all(map(describe_relation, RELATIONS))
    return stats_df.select("relation", "column_name", "kind", "row_count", "filled")


def publish_named_relations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = "partlife",
) -> DataFrame:
    """Run the conversion, publish to `namespace`, and describe the result from a new session.

    If `output` is omitted, data is written under the session's warehouse directory, which must be
    shared by all executors. Spark's default directory works as long as it is shared.
    """
    root = output or catalog.get_persistent_folder(spark, f"{namespace}/relations")
    publish_to_catalog(convert(read_snapshot(spark, data_dir), root), namespace)
    return describe_namespace(spark.newSession(), namespace)


def _register_table_version(release: Release, name: str, table: str) -> None:
    schema = drop_source_column(release.read(name)).schema
    catalog.register_external_table(
        release.root.spark, table, release.path(name), schema
    )


def _get_lifetimes_release(release: Release, tables: Mapping[str, str]) -> Release:
    spark = release.root.spark
    summary_df = spark.sql(build_summary_sql(is_ordered=False).format_map(tables))
    lifetimes_release = Release.draft(spark, f"{release.root}/named")
    lifetimes_release.write(LIFETIMES, analyze_lifetimes(summary_df))
    lifetimes_release.publish()
    return lifetimes_release
