"""Catalog tables over Parquet folders, and hash bucketing as a substitute for indexes.

All tables created here are external, so dropping or replacing one never affects its data.
"""

import re
import uuid
from collections.abc import Collection, Mapping
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partlife.functions import unique_column_name
from partlife.storage.location import Location
from partlife.storage.pages import SMALL_PAGE_OPTIONS

WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


class BucketSpec(NamedTuple):
    """Bucket layout. A filter on `key` reads one bucket, and a join on it avoids a table shuffle."""

    key: str
    count: int

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to a row."""
        return F.pmod(F.hash(self.key), F.lit(self.count))


def quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def get_persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a warehouse path for catalog table data, which must outlive the application.

    Spark's default warehouse is in the driver's working directory. The path alone does not show
    whether a cluster's executors share that directory, so this is checked with a test write.
    """
    warehouse = spark.conf.get(WAREHOUSE_SETTING)
    is_default = unquote(warehouse) == f"file:{Path.cwd() / 'spark-warehouse'}"
    is_cluster = not spark.sparkContext.master.startswith("local")
    if is_default and is_cluster and not is_shared(spark, warehouse):
        raise RuntimeError(
            f"Set {WAREHOUSE_SETTING} to a folder that all executors share"
        )
    return f"{warehouse}/partlife/{name}"


def is_shared(spark: SparkSession, folder: str) -> bool:
    """Return whether all rows that the executors write under `folder` can be read back."""
    probe_location = Location(spark, folder).make_temporary_folder("_trial") / "rows"
    num_tasks = spark.sparkContext.defaultParallelism
    probe_df = spark.range(num_tasks, numPartitions=num_tasks)
    try:
        probe_df.write.parquet(str(probe_location))
        return (
            spark.read.schema(probe_df.schema).parquet(str(probe_location)).count()
            == num_tasks
        )
    finally:
        probe_location.remove_if_temporary()


def write_bucketed(
    rows: DataFrame, path: str, buckets: BucketSpec, small_pages: bool = True
) -> None:
    """Write `rows` to a new folder in sorted hash buckets, via the table that Spark requires."""
    # Rebalancing limits the buckets, and thus the files, per task and splits skewed buckets.
    bucket_col = unique_column_name("_bucket", rows.columns)
    writer = (
        rows.withColumn(bucket_col, buckets.number())
        .hint("rebalance", bucket_col)
        .drop(bucket_col)
        .write
    )
    temp_table = _generate_unique_name("writing")
    writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key).saveAsTable(
        temp_table, "parquet", path=path, **(SMALL_PAGE_OPTIONS if small_pages else {})
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, buckets: BucketSpec
) -> DataFrame:
    """Read the output of `write_bucketed`, exposing its bucketing to the query planner."""
    temp_table = _generate_unique_name("reading")
    _create_external_table(spark, temp_table, path, schema, buckets)
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def read_selected_buckets(
    spark: SparkSession, path: str, schema: StructType, numbers: Collection[int]
) -> DataFrame:
    """Read the given buckets of `write_bucketed` output by file name, bypassing the catalog."""
    table = spark.read.schema(schema).parquet(path)
    file_names = (file.rpartition("/")[2] for file in table.inputFiles())
    bucket_paths = [
        f"{path}/{name}"
        for name in file_names
        if int(re.search(r"_(\d+)\.", name)[1]) in numbers
    ]
    return (
        spark.read.schema(schema).parquet(*bucket_paths)
        if bucket_paths
        else table.limit(0)
    )


def is_catalog_persistent(spark: SparkSession) -> bool:
    """Return whether the session's catalog entries outlive this process."""
    is_built_in = spark.catalog.currentCatalog() == "spark_catalog"
    return (
        not is_built_in
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


def require_replaceable(
    spark: SparkSession, name: str, may_be_view: bool = False
) -> None:
    if _get_table_type(spark, name) not in (
        None,
        "EXTERNAL",
        "VIEW" if may_be_view else None,
    ):
        raise ValueError(
            f"{name} is not an external table, so replacing it would delete its data"
        )


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop `name` from the catalog only if it is an external table. Its files are preserved."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")


def replace_view(
    spark: SparkSession,
    name: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a view. This is a single statement unless `name` is currently a table."""
    properties_sql = ", ".join(
        " = ".join(map(_quote_literal, item)) for item in (properties or {}).items()
    )
    drop_external_table(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {properties_sql and f'TBLPROPERTIES ({properties_sql})'} AS {query}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    buckets: BucketSpec | None = None,
) -> None:
    """Register an existing folder as the external table `name`. Previous files are preserved.

    If the schema and bucketing are unchanged, this is a single statement. Otherwise the old table
    is renamed, and is dropped only once the new one is in place.
    """
    require_replaceable(spark, name)
    if not spark.catalog.tableExists(name):
        _create_external_table(spark, name, path, schema, buckets)
    elif _get_table_layout(spark, name) == (schema.simpleString(), buckets):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")
    else:
        staging_table = _generate_unique_name(name)
        backup_table = _generate_unique_name(name)
        _create_external_table(spark, staging_table, path, schema, buckets)
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_table}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
        spark.sql(f"DROP TABLE {backup_table}")
    spark.catalog.refreshTable(name)


def aggregate_bucketed(table: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate a bucketed table by its bucket key, which may be skewed.

    Spark reads each bucket in a single task. Grouping by a struct hides the bucketing from the
    planner, so many tasks can process a skewed bucket, at the cost of shuffling partial aggregates.
    """
    return (
        table.groupBy(F.struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, F.col(key)[key])
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    buckets: BucketSpec | None,
) -> None:
    bucket_clause = ""
    if buckets:
        key = quote_identifier(buckets.key)
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets.count} BUCKETS"
        )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION {_quote_literal(path)}"
    )


def _get_table_layout(spark: SparkSession, name: str) -> tuple[str, BucketSpec | None]:
    metadata = {row[0]: row[1] for row in spark.sql(f"DESC EXTENDED {name}").collect()}
    buckets = None
    if metadata.get("Num Buckets", "").isdigit():
        buckets = BucketSpec(
            metadata["Bucket Columns"].strip("[`]"), int(metadata["Num Buckets"])
        )
    return spark.table(name).schema.simpleString(), buckets
