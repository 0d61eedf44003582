"""Look up records by account, bike, type or parent component without a full table scan.

Each table is stored once, range-partitioned by account and bike into partitions of similar size. A
compact secondary index maps each value of each indexed column to the partitions that contain it,
and is itself hash-bucketed by value. A lookup reads one index bucket and the partitions it lists.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions import unique_column_name
from partlife.operators.keyed import union_all
from partlife.operators.open_columns import widen
from partlife.plans.normalize import get_source_column, drop_source_column
from partlife.plans.screening import ScreenedSnapshot
from partlife.session import run_concurrently
from partlife.sources.tables import Snapshot, read_snapshot
from partlife.storage.pages import is_among
from partlife.storage.releases import Release
from partlife.storage.scratch import discard, materialize_with_metric

SEARCHED_COLUMNS = {
    "bikes": ("user_id",),
    "bike_usage": ("bike_id",),
    "components": ("user_id", "type", "bike_id", "parent_component_id"),
    "installations": ("target_id", "bike_id"),
}
LOOKUPS = tuple(
    f"{table}.{name}" for table, names in SEARCHED_COLUMNS.items() for name in names
)

# Components on the same bike or parent usually share an owner, so they span one or two partitions.
_CLUSTERED_BY = {
    "bikes": ("user_id",),
    "bike_usage": ("bike_id",),
    "components": ("user_id", "bike_id"),
    "installations": ("user_id", "target_id"),
}
_MIN_PARTITIONS = 12


def store_lookups(
    snapshot: Snapshot, output: str | None, rows_per_partition: int = 2_000_000
) -> Release:
    """Atomically replace the four tables and their indexes. No rows are dropped from the tables."""
    draft = Release.draft(snapshot.spark, output)
    screened_snapshot = ScreenedSnapshot(snapshot)

    def write_indexed_table(table: str) -> None:
        df, row_count = materialize_with_metric(
            widen(screened_snapshot.base_table(table)), F.count("*")
        )
        num_partitions = draft.notes[table] = max(
            _MIN_PARTITIONS, row_count // rows_per_partition
        )
        # Ending the range key with a unique column avoids skew, even for one very large account.
        partitioned_df = df.repartitionByRange(
            num_partitions, *_CLUSTERED_BY[table], get_source_column(df) or "id"
        )
        partition_col = unique_column_name("part", df.columns)
        output_df = drop_source_column(partitioned_df).withColumn(
            partition_col, F.spark_partition_id()
        )
        draft.write_parts(table, output_df, partition_col, _CLUSTERED_BY[table])
        discard(df)

        entries_df = draft.read(table).unpivot(
            partition_col, list(SEARCHED_COLUMNS[table]), "column", "value"
        )
        entries_df = entries_df.toDF("part", "column", "value").dropna().distinct()
        bucket = _hash_bucket(F.col("value"), num_partitions)
        index_df = entries_df.withColumn("slot", bucket).hint("rebalance", "slot")
        draft.write_parts(
            _index_table_name(table), index_df, "slot", ("column", "value")
        )

    run_concurrently(
        snapshot.spark,
        *(partial(write_indexed_table, table) for table in SEARCHED_COLUMNS),
    )
    draft.publish()
    return draft


def find(release: Release, lookup: str, values: Sequence[str | None]) -> DataFrame:
    """Return the full rows whose indexed column equals one of `values`. Nulls never match."""
    table, column = _parse_lookup(lookup)
    non_null_values = [value for value in values if value is not None]
    buckets = F.array(
        *(_hash_bucket(F.lit(value), release.notes[table]) for value in non_null_values)
    )
    (buckets,) = release.root.spark.sql("VALUES 1").select(buckets).first()
    index_df = _entries(release, lookup, buckets).filter(
        is_among("value", non_null_values)
    )
    # This collects at most one id per partition to the driver, however frequent a value is.
    (partition_ids,) = index_df.agg(F.collect_set("part")).first()
    matched_df = release.read(table, partition_ids).filter(
        is_among(column, non_null_values)
    )
    return matched_df.drop(release.part_column(table))


def find_many(
    release: Release, lookup: str, values: DataFrame | None = None
) -> DataFrame:
    """Like `find`, but for a `value` column of any size. Defaults to all indexed values."""
    table, column = _parse_lookup(lookup)
    index_df = _entries(release, lookup)
    df = release.read(table)
    partition_col = release.part_column(table)
    if values is not None:
        index_df = index_df.join(values, "value", "semi")
    # Including the partition id in the join key keeps frequent values from becoming hot keys.
    join_condition = (df[partition_col] == index_df["part"]) & (
        df[column] == index_df["value"]
    )
    return df.join(index_df, join_condition, "semi").drop(partition_col)


def lookup_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the indexed tables and return the row count and id range for each lookup value."""
    release = store_lookups(read_snapshot(spark, data_dir), output)

    def get_matches(lookup: str) -> DataFrame:
        table, column = _parse_lookup(lookup)
        id_col = "bike_id" if table == "bike_usage" else "id"
        matched_df = find_many(release, lookup).select(F.lit(lookup), column, id_col)
        return matched_df.toDF("lookup", "lookup_value", "id")

    return (
        union_all(map(get_matches, LOOKUPS))
        .groupBy("lookup", "lookup_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def _parse_lookup(lookup: str) -> list[str]:
    if lookup not in LOOKUPS:
        raise ValueError(f"{lookup} is not one of {', '.join(LOOKUPS)}")
    return lookup.split(".")


def _entries(
    release: Release, lookup: str, buckets: Sequence[int] | None = None
) -> DataFrame:
    table, column = _parse_lookup(lookup)
    return release.read(_index_table_name(table), buckets).filter(
        F.col("column") == column
    )


def _index_table_name(table: str) -> str:
    return f"{table}_index"


def _hash_bucket(value: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(value), F.lit(num_buckets))
